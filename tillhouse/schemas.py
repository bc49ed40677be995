"""Schemas for the retail entities and their raw tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

MONEY_TYPE = "decimal(10,2)"
LOADED_AT = "_etl_loaded_at"

# Composite key identifying a product in a store.
STORE_PRODUCT_KEY = ["store_id", "product_id"]


@dataclass(frozen=True, eq=False)
class Entity:
    """A source database table, with its schema and its name in each pipeline layer."""

    name: str
    key: str
    changed_at: str
    columns: Mapping[str, str]
    source_table: str
    staging_table: str
    staged_model: str
    extract_only: tuple[str, ...] = ()

    @property
    def model_columns(self) -> dict[str, str]:
        """The columns retained in models, excluding those used only for extraction."""
        return {
            name: dtype
            for name, dtype in self.columns.items()
            if name not in self.extract_only
        }


SALES = Entity(
    name="sales",
    key="transaction_id",
    changed_at="transaction_date",
    columns={
        "transaction_id": "string",
        "store_id": "bigint",
        "product_id": "string",
        "customer_id": "string",
        "quantity": "int",
        "unit_price": MONEY_TYPE,
        "total_amount": MONEY_TYPE,
        "transaction_date": "timestamp",
        "payment_method": "string",
    },
    source_table="oltp_sales",
    staging_table="sales_staging",
    staged_model="stg_sales",
)

CUSTOMERS = Entity(
    name="customer",
    key="customer_id",
    changed_at="last_updated",
    columns={
        "customer_id": "string",
        "first_name": "string",
        "last_name": "string",
        "email": "string",
        "phone": "string",
        "address": "string",
        "city": "string",
        "state": "string",
        "zip_code": "string",
        "registration_date": "timestamp",
        "loyalty_tier": "string",
        "last_updated": "timestamp",
    },
    source_table="oltp_customers",
    staging_table="customer_staging",
    staged_model="stg_customers",
    extract_only=("last_updated",),
)

INVENTORY = Entity(
    name="inventory",
    key="inventory_id",
    changed_at="last_updated",
    columns={
        "inventory_id": "string",
        "product_id": "string",
        "store_id": "bigint",
        "quantity": "int",
        "last_updated": "timestamp",
        "min_stock_level": "int",
        "max_stock_level": "int",
    },
    source_table="oltp_inventory",
    staging_table="inventory_staging",
    staged_model="stg_inventory",
)

ENTITIES = (SALES, CUSTOMERS, INVENTORY)

CUSTOMER_ATTRIBUTES = tuple(
    name for name in CUSTOMERS.model_columns if name != CUSTOMERS.key
)

PRODUCT_COLUMNS = {
    "product_id": "string",
    "product_name": "string",
    "product_category": "string",
    "product_subcategory": "string",
    "unit_cost": MONEY_TYPE,
    "unit_price": MONEY_TYPE,
}
STORE_COLUMNS = {
    "store_id": "bigint",
    "store_name": "string",
    "region": "string",
    "store_format": "string",
}
_AUDIT_TIMESTAMP_COLUMNS = {"last_updated": "timestamp", LOADED_AT: "timestamp"}
DELIVERY_COLUMNS = {
    "delivery_id": "bigint",
    "product_id": "string",
    "store_id": "bigint",
    "units_ordered": "int",
    "units_received": "int",
    "ordered_at": "timestamp",
    "received_at": "timestamp",
    **_AUDIT_TIMESTAMP_COLUMNS,
}
COUNT_COLUMNS = {
    "count_id": "bigint",
    "product_id": "string",
    "store_id": "bigint",
    "quantity": "int",
    "counted_at": "timestamp",
    **_AUDIT_TIMESTAMP_COLUMNS,
}
_MESSAGE_HEADER = {
    "msg_offset": "bigint",
    "msg_partition": "int",
    "msg_time": "timestamp",
}
TOPIC_COLUMNS = {**_MESSAGE_HEADER, "msg_value": "string"}
CHANGE_LOG_COLUMNS = {**_MESSAGE_HEADER, "msg_key": "string", "msg_value": "string"}

# Maps warehouse types to the looser types used in source database exports.
_EXPORT_TYPES = {"int": "bigint", MONEY_TYPE: "double", "timestamp": "timestamp_ntz"}


def _get_export_schema(entity: Entity) -> dict[str, str]:
    return {
        name: _EXPORT_TYPES.get(dtype, dtype) for name, dtype in entity.columns.items()
    }


RAW_TABLES: Mapping[str, Mapping[str, str]] = {
    **{entity.source_table: _get_export_schema(entity) for entity in ENTITIES},
    **{
        entity.staging_table: {**entity.columns, LOADED_AT: "timestamp"}
        for entity in ENTITIES
    },
    "deliveries": DELIVERY_COLUMNS,
    "stock_counts": COUNT_COLUMNS,
    "products": PRODUCT_COLUMNS,
    "stores": STORE_COLUMNS,
    "store_location_lines": {"line_no": "bigint", "line_text": "string"},
    "sales_topic": TOPIC_COLUMNS,
    "sales_cdc": CHANGE_LOG_COLUMNS,
    "inventory_cdc": CHANGE_LOG_COLUMNS,
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format columns as a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())
