"""Generate small, random, synthetic raw tables that cover the edge cases of their column types.

Values are sampled from short lists, so ties, nulls, boundaries, extremes and duplicate keys are
common. The data is skewed: the first value of each list appears in about a third of the rows.
"""

from __future__ import annotations

import math
import random
from collections.abc import Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

from tests.builders import write_raw_file, utc_timestamp, change, message

STORE_IDS = [1, 2, 3, 4, 5, 2**40, 99, None]
PRODUCT_IDS = ["P1", "P2", "P3", "P4", "P5", "", "Ａ", "\U0001f6d2", "p1", "P1 ", None]
CUSTOMER_IDS = [*(f"C{n}" for n in range(1, 30)), "", "c1", "Cé", "Cé", None]
QUANTITIES = [1, 2, 2, 3, 5, 40, 0, -1, 2**31 - 1, -(2**31), None]
STOCK_LEVELS = [0, 3, 10, 14, 15, 27, 28, 90, 91, 400, -2, 2**31 - 1, -(2**31), None]
AMOUNTS = [
    *map(
        Decimal, ["10", "10", "20", "0.01", "7.77", "0", "-10", "-1500", "99999999.99"]
    ),
    None,
]
PAYMENT_METHODS = [
    "Cash",
    "Credit",
    " debit ",
    "MOBILE",
    "\tCash",
    "",
    "  ",
    "Voucher",
    None,
]
BOUNDARY_TIMESTAMPS = [
    utc_timestamp(text)
    for text in (
        "2024-03-03 02:00",
        "2024-03-03 12:35",
        "2024-03-04 02:00",
        "2024-03-04",
        "2024-03-03",
        "2024-03-02",
        "2024-03-01",
        "2024-02-26",
        "2024-02-19",
        "2024-02-12",
        "2024-02-05",
        "2024-02-01",
        "2024-01-06",
        "2023-12-05",
        "2023-11-01",
        "2020-01-01",
        "1970-01-01",
    )
]
TIME_OFFSETS = [
    timedelta(minutes=minutes, microseconds=microseconds)
    for minutes in (0, 10, 30, 60, -30)
    for microseconds in (0, 0, 1, -1, 1000)
]
LOAD_TIMES = [
    day + timedelta(minutes=m)
    for day in BOUNDARY_TIMESTAMPS[3:15]
    for m in (0, 120, 125)
]
SCHEMA_VARIANTS = [
    ["id:string:false", "quantity:int32:true", "note:string:true"],
    ["note:string:true", "quantity:int32:true", "id:string:false"],
    ["id:string:false", "quantity:int32:true"],
    ["id:string:false", "quantity:int64:true", "note:string:true"],
    ["id:string:false", "quantity:int32:true", "note:string:true", "note2:string:true"],
    ["id:string:false", "quantity:int32:true", "note:string:true", "till:int32:false"],
    ["id:string:true", "quantity:int32:true", "note:string:true"],
    [],
]
# Intentionally malformed messages.
MALFORMED_MESSAGES = [
    None,
    "",
    "[]",
    "null",
    "7",
    "ping",
    '{"transaction_id": "T1"',
    '{"payload": {"a": 1}} x',
]
LOCATION_CSV_LINES = [
    "store_id,city,state,zip_code,latitude,longitude",
    "1,Old,AA,00001,1.5,-2.5",
    '1,"New, ""Town""",,00100,1e1,',
    "1,Bad,AA,1,north,2",
    "2, Padded ,BB,007,,",
    "",
    "3,Short,CC",
    "4,Long,DD,1,1,1,extra",
    "4,Trailing,DD,1,1,1,",
    '"5","",EE,"01","3",4',
    "x,Word,FF,1,1,1",
    ",Nobody,FF,1,1,1",
    "77,Unknown,GG,1,1,1",
]


class _EdgeCaseGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def pick[T](self, values: Sequence[T]) -> T:
        return values[0] if self.random.random() < 0.3 else self.random.choice(values)

    def time(self) -> datetime | None:
        return (
            None
            if self.random.random() < 0.05
            else self.pick(BOUNDARY_TIMESTAMPS) + self.pick(TIME_OFFSETS)
        )

    def sale(self, ids: int) -> dict:
        return {
            "transaction_id": f"T{self.pick(range(ids))}",
            "store_id": self.pick(STORE_IDS),
            "product_id": self.pick(PRODUCT_IDS),
            "customer_id": self.pick(CUSTOMER_IDS),
            "quantity": self.pick(QUANTITIES),
            "unit_price": self.pick(AMOUNTS),
            "total_amount": self.pick(AMOUNTS),
            "transaction_date": self.time(),
            "payment_method": self.pick(PAYMENT_METHODS),
        }

    def basket(self, basket_id: int) -> list[dict]:
        base_sale = self.sale(1) | {"quantity": 1}
        products = self.random.sample(PRODUCT_IDS, 6)
        return [
            base_sale | {"transaction_id": f"B{basket_id}{p}", "product_id": p}
            for p in products
        ]

    def customer(self) -> dict:
        suffix = self.random.randrange(25)
        return {
            "customer_id": self.pick(CUSTOMER_IDS[:-3]),
            "first_name": self.pick(["René", "René", "", None]),
            "email": self.pick(
                [None, f"u{suffix}@x.test", f" U{suffix}@X.test ", "", " "]
            ),
            "phone": self.pick(
                [None, f"555-01{suffix}", f"(555) 01{suffix + 1}", "none"]
            ),
            "address": self.pick(["1 Way\nTown", "1 Way\nTown", None]),
            "registration_date": self.pick(
                [BOUNDARY_TIMESTAMPS[-2], BOUNDARY_TIMESTAMPS[-2], None]
            ),
            "loyalty_tier": self.pick(["Gold", "gold", "Silver", None]),
            "last_updated": self.time(),
        }

    def stock(self) -> dict:
        return {
            "inventory_id": f"I{self.pick(range(90))}",
            "product_id": self.pick(PRODUCT_IDS),
            "store_id": self.pick(STORE_IDS),
            "quantity": self.pick(STOCK_LEVELS),
            "last_updated": self.time(),
            "min_stock_level": self.pick([10, 3, 27, 2**31 - 1, None]),
            "max_stock_level": self.pick([100, 30, 11, 2**31 - 1, None]),
        }

    def delivery(self) -> dict:
        units = {
            name: self.pick(QUANTITIES) for name in ("units_ordered", "units_received")
        }
        timestamps = {"ordered_at": self.time(), "received_at": self.time()}
        return {
            "delivery_id": self.pick(range(400)),
            **self.stock(),
            **units,
            **timestamps,
        }

    def count(self) -> dict:
        return {
            "count_id": self.pick(range(400)),
            **self.stock(),
            "counted_at": self.time(),
        }

    def with_repeats(self, records: list[dict]) -> list[dict]:
        records = records + self.random.choices(records[:20], k=len(records) // 5)
        self.random.shuffle(records)
        return records

    def staged(self, records: list[dict]) -> list[dict]:
        by_id_and_load_time = {
            (next(iter(r.values())), self.random.choice(LOAD_TIMES)): r for r in records
        }
        return self.with_repeats(
            [r | {"_etl_loaded_at": ts} for (_, ts), r in by_id_and_load_time.items()]
        )

    def exported(self, records: list[dict]) -> list[dict]:
        def to_oltp_value(name: str, value: object) -> object:
            use_edge_case = self.random.random() < 0.1
            if isinstance(value, Decimal):
                edge_case_floats = [
                    1.005,
                    -1.005,
                    0.004,
                    99999999.995,
                    math.nan,
                    -math.inf,
                    1e300,
                ]
                return (
                    self.random.choice(edge_case_floats)
                    if use_edge_case
                    else float(value)
                )
            return (
                2**31
                if use_edge_case and name in ("quantity", "max_stock_level")
                else value
            )

        by_id = {next(iter(record.values())): record for record in records}
        return [
            {name: to_oltp_value(name, value) for name, value in r.items()}
            for r in by_id.values()
        ]

    def logged(self, records: list[dict]) -> list[dict]:
        positions = self.random.sample(range(len(records) * 2), len(records))
        for record, position in zip(records, positions, strict=True):
            record.update(msg_offset=position // 3 * 1000, msg_partition=position % 3)
            for field in ("msg_key", "msg_value"):
                if field in record and self.random.random() < 0.05:
                    record[field] = self.random.choice(MALFORMED_MESSAGES)
        return self.with_repeats(records)

    def topic_message(self) -> dict:
        sale = self.sale(300)
        sent_at = max(
            sale["transaction_date"] or BOUNDARY_TIMESTAMPS[0], BOUNDARY_TIMESTAMPS[-2]
        ) + self.pick(TIME_OFFSETS)
        if self.random.random() < 0.2:
            sale |= self.random.choice(
                [
                    {"transaction_id": None},
                    {"quantity": "two", "total_amount": math.nan},
                    {"quantity": "3", "total_amount": "1.005", "extra": {"deep": [1]}},
                    {"unit_price": "1,5", "store_id": 2**70, "quantity": 2**31},
                    {"transaction_date": "2024-02-30T10:00:00", "total_amount": 1e12},
                ]
            )
        return message(0, sale, msg_time=sent_at)

    def row_change(self, row: dict) -> dict:
        deleted = self.random.random() < 0.15
        sent_at = self.time() or BOUNDARY_TIMESTAMPS[0]
        return change(0, row, deleted, self.pick(SCHEMA_VARIANTS), msg_time=sent_at)


def generate_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every raw table, keyed by table name."""
    generator = _EdgeCaseGenerator(seed)
    sales = [generator.sale(900) for _ in range(1500)] + [
        s for n in range(60) for s in generator.basket(n)
    ]
    customers = [generator.customer() for _ in range(200)]
    inventory = [generator.stock() for _ in range(500)]
    messages = [generator.topic_message() for _ in range(500)]
    return {
        "sales_staging": generator.staged(sales),
        "customer_staging": generator.staged(customers + customers[:100]),
        "inventory_staging": generator.staged(inventory),
        "oltp_sales": generator.exported(
            sales[1000:] + [generator.sale(2000) for _ in range(50)]
        ),
        "oltp_customers": generator.exported(customers),
        "oltp_inventory": generator.exported(inventory),
        "products": [
            {
                "product_id": product_id,
                "product_name": generator.pick(["Thing", None]),
                "product_category": generator.pick(["Toys", "TOYS", None]),
                "unit_cost": generator.pick(AMOUNTS),
                "unit_price": generator.pick(AMOUNTS),
            }
            for product_id in [*PRODUCT_IDS[:8], "unsold", "unsold too"]
        ],
        "stores": [
            {
                "store_id": store_id,
                "store_name": generator.pick(["Main", None]),
                "region": region,
            }
            for store_id, region in zip(
                [*STORE_IDS[:6], 6],
                ["N", "N", "N", "N", None, "n ", "idle"],
                strict=True,
            )
        ],
        "store_location_lines": [
            {"line_no": line_no, "line_text": text}
            for line_no, text in enumerate(LOCATION_CSV_LINES)
        ],
        "sales_topic": generator.logged(
            messages + [dict(duplicate) for duplicate in messages[:50]]
        ),
        "sales_cdc": generator.logged(
            [generator.row_change(generator.sale(150)) for _ in range(400)]
        ),
        "inventory_cdc": generator.logged(
            [generator.row_change(generator.stock()) for _ in range(400)]
        ),
        "deliveries": generator.staged([generator.delivery() for _ in range(700)]),
        "stock_counts": generator.staged([generator.count() for _ in range(700)]),
    }


def write_raw_tables(raw_dir: Path, seed: int) -> str:
    """Write every raw table to a directory and return its path."""
    for name, records in generate_tables(seed).items():
        write_raw_file(raw_dir, name, records)
    return str(raw_dir)
