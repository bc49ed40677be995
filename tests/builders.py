"""Builders for small raw test tables. All names, ids and messages are synthetic."""

from __future__ import annotations

import base64
import json
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from tillhouse.schemas import MONEY_TYPE, RAW_TABLES
from tillhouse.sources.raw import RawData

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    MONEY_TYPE: pa.decimal128(10, 2),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
}


def utc_timestamp(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC timestamp."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def write_raw_file(
    raw_dir: Path, table_name: str, records: Iterable[dict], replace: bool = False
) -> None:
    """Append a Parquet file to a raw table, or overwrite its latest file. Omitted columns are null."""
    schema = pa.schema(
        {
            column: _ARROW_TYPES[dtype]
            for column, dtype in RAW_TABLES[table_name].items()
        }
    )
    table_dir = raw_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir())) - replace
    pq.write_table(
        pa.Table.from_pylist(list(records), schema),
        table_dir / f"{file_index:04}.parquet",
    )


class Shop:
    """Build a directory of raw tables, initially empty except for two stores and two products."""

    def __init__(self, spark: SparkSession, raw_dir: Path) -> None:
        self.folder = raw_dir
        self.dir = str(raw_dir)
        self.raw = RawData(spark, self.dir)
        seed_rows = {
            "stores": [
                {"store_id": n, "store_name": f"S{n}", "region": "North"}
                for n in (1, 2)
            ],
            "products": [make_product("P1"), make_product("P2")],
        }
        for table_name in RAW_TABLES:
            self.add(table_name, *seed_rows.get(table_name, []))

    def add(self, table_name: str, *records: dict) -> None:
        """Append records to a table as a new file."""
        write_raw_file(self.folder, table_name, records)

    def replace_last(self, table_name: str, *records: dict) -> None:
        """Overwrite a table's latest file with the given records."""
        write_raw_file(self.folder, table_name, records, replace=True)


def make_product(product_id: str, **fields) -> dict:
    """Build a product with a default unit cost of 4.00 and list price of 10.00."""
    prices = {"unit_cost": Decimal(4), "unit_price": Decimal(10)}
    return {"product_id": product_id, "product_category": "Toys", **prices, **fields}


def sale(
    transaction_id: str | None, when: str | None = "2024-03-01 12:00", **fields
) -> dict:
    """Build a sale, by default one unit of P1 sold to C1 in store 1 for 10.00."""
    return {
        "transaction_id": transaction_id,
        "store_id": 1,
        "product_id": "P1",
        "customer_id": "C1",
        "quantity": 1,
        "unit_price": Decimal(10),
        "total_amount": Decimal(10),
        "transaction_date": when and utc_timestamp(when),
        "payment_method": "Cash",
        **fields,
    }


def make_exported_sale(
    transaction_id: str, when: str | None = "2024-03-01 12:00", **fields
) -> dict:
    """Build the default sale with float amounts, as exported by the OLTP database."""
    return sale(
        transaction_id, when, **{"unit_price": 10.0, "total_amount": 10.0, **fields}
    )


def stock(
    inventory_id: str, quantity: int | None, when: str = "2024-03-01 12:00", **fields
):
    """Build an inventory record, by default for P1 in store 1 with min/max stock levels of 10/100."""
    return {
        "inventory_id": inventory_id,
        "product_id": "P1",
        "store_id": 1,
        "quantity": quantity,
        "last_updated": utc_timestamp(when),
        "min_stock_level": 10,
        "max_stock_level": 100,
        **fields,
    }


def loaded(record: dict, when: str = "2024-03-02 02:00") -> dict:
    """Return the record as a staging row with an ETL load timestamp."""
    return {**record, "_etl_loaded_at": utc_timestamp(when)}


def message(
    offset: int, value: dict | str | None, sent: str = "2024-03-01 12:00", **fields
):
    """Build a sales topic message from a sale or raw text."""

    def to_json_value(field: datetime | Decimal) -> str | float:
        if isinstance(field, Decimal):
            return float(field)
        return field.replace(tzinfo=None).isoformat()

    payload = (
        json.dumps(value, default=to_json_value) if isinstance(value, dict) else value
    )
    metadata = {
        "msg_offset": offset,
        "msg_partition": 0,
        "msg_time": utc_timestamp(sent),
    }
    return {**metadata, "msg_value": payload, **fields}


def change(
    offset: int, row: dict, deleted: bool = False, layout: Iterable[str] = (), **fields
):
    """Build a CDC message. ``layout`` lists its schema fields as ``field:type:optional``."""

    def to_json_value(field: datetime | Decimal) -> str | int:
        if isinstance(field, datetime):
            return (field - utc_timestamp("1970-01-01")) // timedelta(milliseconds=1)
        cents = int(field * 100)
        return base64.b64encode(
            cents.to_bytes(cents.bit_length() // 8 + 1, signed=True)
        ).decode()

    schema_fields = [
        {"field": name, "type": dtype, "optional": optional == "true"}
        for name, dtype, optional in (entry.split(":") for entry in layout)
    ]
    key_column = next(iter(row))
    value = json.dumps(
        {"schema": {"fields": schema_fields}, "payload": row}, default=to_json_value
    )
    message_fields = {
        "msg_key": json.dumps({"payload": {key_column: row[key_column]}}),
        **fields,
    }
    return message(offset, None if deleted else value, **message_fields)
