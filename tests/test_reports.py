"""Test report logic on datasets small enough to verify by hand."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from tests.builders import utc_timestamp, loaded, sale, stock
from tests.support import to_sorted_rows
from tillhouse.analytics import back_room, customers, revenue, stock_performance
from tillhouse.periods import Period
from tillhouse.quality import completeness

MARCH_START = date(2024, 3, 1)
FOUR_DAYS = Period(MARCH_START, date(2024, 3, 4))
STORE_PRODUCT_KEY = {"product_id": "P1", "store_id": 1}


def test_turnover_counts_only_sales_with_inventory_records(spark, shop):
    shop.add("inventory_staging", loaded(stock("I1", 10, "2024-03-03 08:00")))
    sales = [sale("counts", "2024-03-03", quantity=2), sale("too early", "2024-03-02")]
    sales.append(sale("no record", product_id="P2", quantity=5))
    shop.add("sales_staging", *map(loaded, sales))
    # Daily inventory value is 0, 0, 40 and 40. Cost of goods sold is 8 and revenue is 10.
    assert to_sorted_rows(
        stock_performance.stock_turnover(spark, shop.dir, FOUR_DAYS)
    ) == [
        (1, MARCH_START, 4, 20.0, 8, 24, 8 / 20 * 365 / 4, 2 / 20 * 365 / 4),
        (2, MARCH_START, 4, 0.0, 0, 0, None, None),
    ]


def test_stockout_requires_all_store_product_records_to_be_zero(spark, shop):
    inventory = [stock("I1", 5, "2024-02-01"), stock("I2", 0, "2024-02-02")]
    shop.add("inventory_staging", *map(loaded, inventory))
    shop.add(
        "inventory_staging", loaded(stock("I1", 0, "2024-03-02 18:00"), "2024-03-03")
    )
    sales = [sale("T1", quantity=6), sale("T2", "2024-03-04")]
    shop.add("sales_staging", *map(loaded, sales))
    lost_sales_df = stock_performance.stockout_lost_sales(spark, shop.dir, FOUR_DAYS)
    assert to_sorted_rows(lost_sales_df) == [(1, "P1", 2, 1, 3.0, 5.0, 50.0)]


def test_reorder_point_includes_lead_time_demand_and_safety_stock(spark, shop):
    shop.add(
        "inventory_staging",
        loaded(stock("I1", 1)),
        loaded(stock("I2", 1, min_stock_level=4)),
    )
    sales = [sale("T1", quantity=4), sale("T2", "2024-03-02", quantity=4)]
    shop.add("sales_staging", *map(loaded, sales))
    # Daily demand is 4, 4, 0 and 0, so a four-day lead time needs 8 + 1.645 * 2 * 2 units.
    reorder_points_df = stock_performance.reorder_points(
        spark, shop.dir, FOUR_DAYS, lead_days=4
    )
    assert to_sorted_rows(reorder_points_df) == [(1, "P1", 14, 2.0, 2.0, 15, True)]


def test_tier_transitions_distinguish_signups_opening_balance_and_lost_tiers(
    spark, shop
):
    def make_version(
        customer_id: str, registered_at: str, tier: str | None, loaded_at: str
    ) -> dict:
        fields = {
            "customer_id": customer_id,
            "registration_date": utc_timestamp(registered_at),
            "loyalty_tier": tier,
        }
        return loaded(fields, loaded_at)

    tiers = {"2024-01-02": "Gold", "2024-02-02": None, "2024-03-02": " gold"}
    shop.add(
        "customer_staging",
        *[make_version("old", "2020-05-05", tier, day) for day, tier in tiers.items()],
    )
    tiers = {"2024-02-01": "Bronze", "2024-03-02": "Silver"}
    shop.add(
        "customer_staging",
        *[make_version("new", "2024-01-31", tier, day) for day, tier in tiers.items()],
    )
    transitions = to_sorted_rows(customers.loyalty_tier_moves(spark, shop.dir))
    assert [(month.month, *rest) for month, *rest in transitions] == [
        (1, "joined", None, "bronze", 1, None),
        (1, "opening_balance", None, "gold", 1, None),
        (2, "tier_lost", "gold", None, 1, None),
        (3, "rose", "bronze", "silver", 1, 1),
        (3, "tier_found", None, "gold", 1, None),
    ]


def test_revenue_bridge_decomposes_weekly_change(spark, shop):
    prior_week_sales = [
        sale("T1", "2024-02-19"),
        sale("T2", "2024-02-20", product_id="P2"),
    ]
    current_week_sale = sale("T3", "2024-02-26", quantity=3, total_amount=Decimal(27))
    shop.add("sales_staging", *map(loaded, [*prior_week_sales, current_week_sale]))
    period = Period(date(2024, 2, 19), date(2024, 3, 3))
    # Volume: two more units at the old price. Price: 1.00 less on each of three. One product lost.
    [bridge_row] = to_sorted_rows(
        revenue.weekly_revenue_bridge(spark, shop.dir, period)
    )
    assert bridge_row[2:] == (20, 27, 20, -3, 0, -10)


def test_loads_are_classified_as_on_time_late_repeated_or_missing(spark, shop):
    load_times = [
        "2024-03-02 02:00",
        "2024-03-03 09:00",
        "2024-03-04 02:00",
        "2024-03-04 02:05",
    ]
    shop.add(
        "sales_staging", *[loaded(sale("T1"), loaded_at) for loaded_at in load_times]
    )
    arrivals_df = completeness.check_load_arrivals(shop.raw, FOUR_DAYS).filter(
        "table_name = 'sales_staging'"
    )
    statuses = [
        status for _, status in to_sorted_rows(arrivals_df, "business_day", "status")
    ]
    assert statuses == ["on_time", "late", "repeated", "missing"]


def test_arrival_delay_uses_first_load_of_each_sale(spark, shop):
    on_time_sales = [loaded(sale(f"T{n}")) for n in range(3)]
    shop.add(
        "sales_staging",
        *on_time_sales,
        *[loaded(sale(sale_id), "2024-03-04") for sale_id in ("T0", "T3")],
    )
    curve_df = completeness.late_arrival_curve(spark, shop.dir)
    assert to_sorted_rows(curve_df) == [(1, 0, 3, 30, 0.75), (1, 2, 1, 10, 1.0)]


def test_every_sale_is_in_fact_table_or_has_exclusion_reason(spark, shop):
    overrides = [
        {},
        {"store_id": 9},
        {"product_id": " p1"},
        {"product_id": "X"},
        {"product_id": None},
    ]
    shop.add(
        "sales_staging",
        *[loaded(sale(f"T{n}", **fields)) for n, fields in enumerate(overrides)],
    )
    outcomes = [
        "in_fact",
        "unknown_store",
        "misspelt_product",
        "unknown_product",
        "no_product",
    ]
    coverage = to_sorted_rows(
        completeness.fact_coverage(spark, shop.dir), "outcome", "sale_count"
    )
    assert dict(coverage) == dict.fromkeys(outcomes, 1)


def test_stock_movement_at_count_time_belongs_to_previous_period(spark, shop):
    stock_counts = [(1, 20), (2, 99), (2, 21), (3, 24)]
    for count_id, (day, units) in enumerate(stock_counts):
        count = {
            "count_id": count_id,
            "quantity": units,
            "counted_at": utc_timestamp(f"2024-03-0{day}"),
        }
        shop.add("stock_counts", loaded(count | STORE_PRODUCT_KEY))
    delivery = {
        "delivery_id": 1,
        "units_received": 6,
        "received_at": utc_timestamp("2024-03-01 09:00"),
    }
    shop.add("deliveries", *[loaded(delivery | STORE_PRODUCT_KEY)] * 2)
    units_sold = {"2024-03-01": 7, "2024-03-02": 2, "2024-03-02 10:00": -1}
    shop.add(
        "sales_staging",
        *[loaded(sale(t, t, quantity=units)) for t, units in units_sold.items()],
    )
    periods = [
        row[4:] for row in to_sorted_rows(back_room.stock_shrinkage(spark, shop.dir))
    ]
    assert periods == [(20, 6, 2, 21, 3, 12), (21, 0, -1, 24, -2, -8)]


def test_lead_times_exclude_open_and_backdated_orders(spark, shop):
    receipts = [("2024-03-02", 5), ("2024-03-04", 30), ("2024-02-01", -3), (None, None)]
    for delivery_id, (received_at, units) in enumerate(receipts):
        order = {
            "delivery_id": delivery_id,
            "units_ordered": 10,
            "ordered_at": utc_timestamp("2024-03-01"),
        }
        receipt = {
            "received_at": received_at and utc_timestamp(received_at),
            "units_received": units,
        }
        shop.add("deliveries", loaded(order | receipt | STORE_PRODUCT_KEY))
    lead_times_df = back_room.delivery_lead_times(spark, shop.dir)
    assert to_sorted_rows(lead_times_df) == [("P1", 4, 1, 2.0, 1.0, 3.0, 0.5)]
