-- uses: topic_sales
SELECT *, transaction_date::DATE AS sale_date FROM topic_sales
