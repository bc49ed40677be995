"""Test that schema evolution adds optional CDC fields and quarantines incompatible records."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import change, sale
from tests.support import (
    run_query,
    to_sorted_rows,
    sample_data_dir,
    stopped_while_publishing,
)
from tillhouse.streaming.evolution import SALES_BASELINE, EvolvingSales, evolving_sales


def test_adds_new_columns_to_both_tables_and_recovers_from_crash(shop, lake):
    def make_change_with_fields(offset: int, row: dict, *extra_fields: str) -> dict:
        return change(offset, row, layout=[*SALES_BASELINE, *extra_fields])

    def ingest_changes(*records: dict) -> None:
        shop.add("sales_cdc", *records)
        pipeline.start(every=None).wait()

    pipeline = EvolvingSales(shop.raw.stream("sales_cdc"), lake, SALES_BASELINE)
    ingest_changes(
        make_change_with_fields(0, sale("T1")),
        make_change_with_fields(1, sale("T2", undeclared=1)),
    )
    compatible_change = make_change_with_fields(
        2, sale("T1", till=7, gift=True), "till:int16:true", "gift:boolean:true"
    )
    breaking_change = make_change_with_fields(
        3, sale("T2", quantity=9, lane=1), "lane:int32:false"
    )
    with stopped_while_publishing(pipeline.current), pytest.raises(
        StreamingQueryException
    ):
        ingest_changes(
            compatible_change,
            breaking_change,
            change(4, sale("T3"), msg_value="made-up junk"),
        )
    ingest_changes(
        compatible_change,
        make_change_with_fields(5, sale("T4")),
        change(6, sale("T4"), deleted=True),
    )

    assert pipeline.current.read_rows().dtypes[9:] == [
        ("gift", "boolean"),
        ("till", "smallint"),
    ]
    assert to_sorted_rows(
        pipeline.current.read(), "transaction_id", "quantity", "till", "gift"
    ) == [
        ("T1", 1, 7, True),
        ("T2", 1, None, None),
    ]
    landed_rows = to_sorted_rows(pipeline.landed.read(), "msg_offset", "till")
    assert landed_rows == [(0, None), (1, None), (2, 7), (5, None)]
    quarantined_rows = to_sorted_rows(pipeline.held_back.read(), "msg_offset", "reason")
    assert quarantined_rows == [(3, "incompatible"), (4, "malformed")]


def test_adds_coupon_code_column_from_sample_data(spark):
    data_dir = sample_data_dir("sf0.01")
    expected_sql = """
        -- uses: sales_changes
        WITH accepted AS (
            FROM sales_changes SEMI JOIN (
                FROM sales_cdc WHERE msg_value IS NULL OR (
                    contains(msg_value, '"int32","optional":true,"field":"quantity"')
                    AND NOT contains(msg_value, '"optional":false,"field":"till_no"')
                )
            ) USING (msg_partition, msg_offset)
        ),
        stored AS (
            SELECT 'landed' AS name, * FROM accepted
            UNION ALL
            SELECT 'current', * FROM accepted QUALIFY row_number() OVER (
                PARTITION BY transaction_id ORDER BY msg_offset DESC, msg_partition DESC
            ) = 1
        )
        SELECT name, 'coupon_code', true, count(*), count(coupon_code), count(DISTINCT coupon_code)
        FROM stored WHERE NOT tombstone GROUP BY name
    """
    assert to_sorted_rows(
        evolving_sales(spark, data_dir).filter("added")
    ) == to_sorted_rows(run_query(data_dir, expected_sql))
