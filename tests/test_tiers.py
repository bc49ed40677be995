"""Check that propagating tier changes to the fact table matches a rebuild, even after a crash."""

from __future__ import annotations

import pytest

from tests.builders import loaded, sale
from tests.support import Stopped, to_sorted_rows, stopped_while_publishing
from tillhouse.plans.facts import fact_table, update_facts


def test_interrupted_tier_update_loses_no_fact_rows(shop, lake):
    def run_update() -> list[tuple]:
        raw = shop.raw
        table = update_facts(
            lake, raw.sales, raw.master, raw.customers, follow_tiers=True
        )
        return to_sorted_rows(table.read(), "transaction_id", "loyalty_tier")

    def set_tier(tier: str, load_date: str) -> None:
        shop.add(
            "customer_staging",
            loaded({"customer_id": "C1", "loyalty_tier": tier}, load_date),
        )

    shop.add("sales_staging", loaded(sale("T1")), loaded(sale("T2", customer_id="C2")))
    set_tier("Bronze", "2024-03-02")
    run_update()
    set_tier("Gold", "2024-03-03")
    with stopped_while_publishing(fact_table(lake)), pytest.raises(Stopped):
        run_update()
    assert run_update() == [("T1", "Gold"), ("T2", None)]
