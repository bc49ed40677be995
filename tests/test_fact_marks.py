"""Test that the fact watermark tracks the latest load, even if no stored row has its load time."""

from __future__ import annotations

import pytest

from tests.builders import utc_timestamp, loaded, sale
from tests.support import to_sorted_rows
from tillhouse.plans.facts import apply_new_loads


def make_watermarks(load_date: str) -> dict[str, float]:
    return {"sales": utc_timestamp(load_date).timestamp() * 10**6}


@pytest.mark.parametrize(
    "last",
    [sale("T2", "2023-01-01"), sale("T2", None), sale("T1", product_id=None)],
    ids=["late", "undated", "withdrawn"],
)
def test_initial_watermark_includes_load_absent_from_latest_partition(shop, lake, last):
    shop.add(
        "sales_staging", loaded(sale("T1"), "2024-03-02"), loaded(last, "2024-03-03")
    )
    assert apply_new_loads(lake, shop.raw).marks() == make_watermarks("2024-03-03")


def test_watermark_advances_on_retractions_and_ignores_empty_loads(shop, lake):
    assert apply_new_loads(lake, shop.raw).marks() == {}
    shop.add(
        "sales_staging", *2 * [loaded(sale("T1")), loaded(sale("T2", customer_id=None))]
    )
    apply_new_loads(lake, shop.raw)
    shop.add("sales_staging", *2 * [loaded(sale("T2", None), "2024-03-03")])
    shop.add("sales_staging", loaded(sale("T1", store_id=None), "2024-03-04"))
    for _ in range(2):
        fact = apply_new_loads(lake, shop.raw)
        assert to_sorted_rows(fact.read(), "transaction_id", "sale_date") == [
            ("T2", None)
        ]
        assert fact.marks() == make_watermarks("2024-03-04")
