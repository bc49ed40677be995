"""Test message encoding and decoding. The malformed payloads are synthetic and intentional."""

from __future__ import annotations

import json
import math
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from tests.builders import utc_timestamp, change, make_exported_sale, message, sale
from tests.support import run_query, to_sorted_rows, sample_data_dir
from tillhouse.functions import json_fields
from tillhouse.schemas import SALES
from tillhouse.sources.kafka import KafkaTopic, decode_kafka_records
from tillhouse.sources.messages import (
    may_contain_duplicates,
    decode_changes,
    decode_sales,
)
from tillhouse.sources.publisher import encode_messages, publish_sales_json

FIELD_CASES = {
    "text": (
        json_fields.as_text,
        {
            '" a\\u00e9 "': " aé ",
            '""': "",
            '"NaN"': "NaN",
            "NaN": None,
            "1": None,
            "{}": None,
        }
        | {f'"\\"{"7" * 1500}"': '"' + "7" * 1500},
    ),
    "integer": (
        lambda field: json_fields.as_integer(field, "int"),
        {
            **{
                "-7": -7,
                '"7"': 7,
                "7.0": 7,
                "1e2": 100,
                "1e7": 10**7,
                '"-1.5E9"': -15 * 10**8,
            },
            **dict.fromkeys(
                ["7.5", "1e-7", "2147483648", "1e300", "9" * 1500, "true", '""']
            ),
        },
    ),
    "money": (
        json_fields.as_money,
        {
            "1.005": Decimal("1.01"),
            '"-1.005"': Decimal("-1.01"),
            "1e2": Decimal(100),
            "99999999.994": Decimal("99999999.99"),
            "99999999.995": None,
            '"1,5"': None,
            "NaN": None,
            "-Infinity": None,
        },
    ),
    "iso_time": (
        json_fields.as_iso_time,
        {
            '"2024-02-24T16:03:57"': utc_timestamp("2024-02-24 16:03:57"),
            '"2024-02-24T16:03:57.000001"': utc_timestamp("2024-02-24 16:03:57.000001"),
            '"2024-02-24T16:03:57+01:00"': utc_timestamp("2024-02-24 15:03:57"),
            '"2024-02-30T00:00:00"': None,
            '"16:03:57"': None,
            '"NaT"': None,
            "2024": None,
        },
    ),
    "epoch_time": (
        json_fields.as_epoch_time,
        {
            "-1": utc_timestamp("1969-12-31 23:59:59.999"),
            str(2**63 - 1): None,
            '"soon"': None,
        },
    ),
    "packed_money": (
        json_fields.as_packed_money,
        {
            '"ATo="': Decimal("3.14"),
            '"/sY="': Decimal("-3.14"),
            '"AA=="': Decimal(0),
            '"/w=="': Decimal("-0.01"),
            '"gA=="': Decimal("-1.28"),
            '"AIA="': Decimal("1.28"),
            '"AlQL4/8="': Decimal("99999999.99"),
            '"AlQL5AA="': None,
            '"AAAAAAAAAAAAAAE6"': Decimal("3.14"),
            '"AQAAAAAAAAAAAAE6"': None,
            '"//////////////7G"': Decimal("-3.14"),
            '"AP///////sY="': None,
            '"/wAAAAAAATo="': None,
            '"not base64"': None,
            '""': None,
            "1234": None,
        },
    ),
}


@pytest.mark.parametrize("kind", FIELD_CASES)
def test_field_parser_returns_typed_value_or_null(spark, kind):
    parser, cases = FIELD_CASES[kind]
    rows = [(field, f'{{"v": {field}}}') for field in cases]
    json_df = spark.createDataFrame(rows, "field string, text string")
    parsed_df = json_df.withColumn(
        "body", json_fields.parse_json_object("text", "v variant")
    )
    assert (
        dict(to_sorted_rows(parsed_df.select("field", parser(col("body.v"))))) == cases
    )


def test_payload_must_be_a_single_complete_json_object(shop):
    payload = '{"transaction_id": "T1"}'
    valid = [
        payload,
        f" {payload}\n",
        '{"transaction_id": "", "quantity": [], "x": NaN}',
    ]
    valid += [
        f'{payload[:-1]}, "x": {"7" * 1500}}}',
        payload[:-1] + ', "quantity": {"a":1,"a":2}}',
    ]
    malformed = [
        payload[:-1],
        f"{payload} x",
        payload * 2,
        f"{payload},{payload}",
        f"{payload}]",
        f"[{payload}]",
    ]
    malformed += [
        payload.replace('"', "'"),
        '{"transaction_id": null}',
        "{}",
        "null",
        "",
        None,
    ]
    malformed += [
        payload + ",null]} junk",
        payload + ',{"_seal":0}]} junk',
        payload + '],"more":[0',
    ]
    shop.add(
        "sales_topic", *[message(n, text) for n, text in enumerate(valid + malformed)]
    )
    decoded_df = decode_sales(shop.raw.table("sales_topic"))
    assert dict(to_sorted_rows(decoded_df, "msg_value", "readable")) == {
        text: text in valid for text in valid + malformed
    }


def test_cdc_uses_message_key_and_never_treats_malformed_records_as_deletes(shop):
    shop.add(
        "sales_cdc",
        change(0, sale("T1"), msg_key='{"payload": {"transaction_id": "K"}}'),
        change(1, sale("T1"), deleted=True),
        change(2, sale("T1"), msg_value=""),
        change(3, sale("T1"), msg_value='{"payload": null}'),
        change(4, sale("T1"), msg_value='{"payload": [1]}'),
        change(5, sale("T1"), msg_value='{"payload": {}}'),
        change(6, sale("T1"), msg_key=None),
        change(
            7, sale("T1"), deleted=True, msg_key='{"payload": {"transaction_id": "T1"}'
        ),
    )
    decoded_df = decode_changes(shop.raw.table("sales_cdc"), SALES)
    assert to_sorted_rows(
        decoded_df, "msg_offset", "change_type", "transaction_id", "quantity"
    ) == [
        (0, "upsert", "K", 1),
        (1, "delete", "T1", None),
        (2, "malformed", "T1", None),
        (3, "malformed", "T1", None),
        (4, "malformed", "T1", None),
        (5, "upsert", "T1", None),
        (6, "malformed", None, None),
        (7, "malformed", None, None),
    ]


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_published_messages_match_source_rows(spark, awkward_dir, data):
    def to_json_value(value):
        if isinstance(value, float) and not math.isfinite(value):
            return None
        return value.isoformat() if hasattr(value, "isoformat") else value

    data_dir = awkward_dir if data == "awkward" else sample_data_dir("sf0.01")
    source_rows = run_query(
        data_dir, "SELECT * FROM oltp_sales ORDER BY transaction_id"
    ).to_pylist()
    published_rows = to_sorted_rows(publish_sales_json(spark, data_dir))
    for row, (*fields, payload) in zip(source_rows, published_rows, strict=True):
        expected = [(name, to_json_value(value)) for name, value in row.items()]
        assert list(json.loads(payload).items()) == expected
        assert fields == [value for _, value in expected]


def test_sales_message_encode_decode_round_trip(shop):
    fields = {"payment_method": ' "a"\n\\ \U0001f6d2', "customer_id": None}
    shop.add(
        "oltp_sales", make_exported_sale("T1", "2024-03-01 12:00:00.000500", **fields)
    )
    decoded_df = decode_sales(encode_messages(shop.raw.export(SALES)))
    expected = sale("T1", "2024-03-01 12:00:00.000500", **fields)
    assert to_sorted_rows(decoded_df, *SALES.columns) == [tuple(expected.values())]


def test_decoded_kafka_records_match_message_log_schema(spark, shop):
    records_df = spark.createDataFrame(
        [("é".encode(), None, "sales", 3, 17, utc_timestamp("2024-03-01"))],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp",
    )
    messages_df = decode_kafka_records(records_df)
    assert messages_df.dtypes == shop.raw.table("sales_cdc").dtypes
    assert to_sorted_rows(messages_df) == [
        (17, 3, utc_timestamp("2024-03-01"), "é", None)
    ]


def test_kafka_topic_accepts_extra_options_and_omits_them_from_repr():
    # The broker address and password are dummy values.
    options = {"kafka.sasl.jaas.config": "password=secret", "startingOffsets": "latest"}
    topic = KafkaTopic("broker.example:9093", "shop.sales", options)
    assert (
        topic.read_options().items() >= {"subscribe": "shop.sales", **options}.items()
    )
    assert "secret" not in repr(topic)


@pytest.mark.parametrize("from_kafka", [False, True])
def test_only_non_kafka_sources_require_stateful_deduplication(shop, from_kafka):
    stream_df = shop.raw.stream("sales_cdc")
    if from_kafka:
        stream_df = decode_kafka_records(
            stream_df.toDF("offset", "partition", "timestamp", "key", "value")
        )
    assert may_contain_duplicates(decode_changes(stream_df, SALES)) != from_kafka
