SELECT range::DATE AS day FROM range(DATE '2023-11-01', DATE '2024-03-04', INTERVAL 1 DAY)
