"""Small shops on disk. All names, addresses and broken lines here are made up for the tests."""

from __future__ import annotations

import csv
import datetime as dt
import io
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_ID = pa.int64()
_TEXT = pa.string()
_DAY = pa.date32()
_MONEY = pa.float64()
_ITEM_SCHEMA = {
    "order_item_id": _ID,
    "order_id": _ID,
    "product_id": _ID,
    "quantity": pa.int32(),
    "price": _MONEY,
}
_RAW_SCHEMAS = {
    "customers": {
        "customer_id": _ID,
        "customer_name": _TEXT,
        "email": _TEXT,
        "join_date": _TEXT,
    },
    "products": {
        "product_id": _ID,
        "product_name": _TEXT,
        "category": _TEXT,
        "price": _MONEY,
    },
    "dates": {
        "date_id": _ID,
        "date": _TEXT,
        "day_of_week": _TEXT,
        "month": _TEXT,
        "year": pa.int32(),
    },
    "orders": {
        "order_id": _ID,
        "order_date": _TEXT,
        "customer_id": _ID,
        "total_amount": _MONEY,
    },
    "order_items": _ITEM_SCHEMA,
    "payments": {
        "payment_id": _ID,
        "order_id": _ID,
        "payment_date": _TEXT,
        "payment_amount": _MONEY,
    },
}
SCHEMAS = {
    f"raw_{name}": columns | {"drop_date": _DAY}
    for name, columns in _RAW_SCHEMAS.items()
} | {
    "priced_order_items": _ITEM_SCHEMA | {"item_total": _MONEY, "drop_date": _DAY},
    "customer_profiles": {"customer_id": _ID}
    | dict.fromkeys(
        ("first_name", "last_name", "email", "address", "city", "state", "zip_code"),
        _TEXT,
    )
    | {
        "join_date": _DAY,
        "ingestion_timestamp": pa.timestamp("us", "UTC"),
        "source_file": _TEXT,
    },
    "landing_lines": {"file_path": _TEXT, "line_no": _ID, "line_text": _TEXT},
    "landing_history": {
        "file_path": _TEXT,
        "line_no": _ID,
        "line_text": _TEXT,
        "landed_on": _DAY,
    },
}

_NAMES = [
    "ann LEE",
    "ANN lee",
    "Cher",
    " bob lee",
    "bob ",
    "bob  lee",
    "mary o'NEIL-jo",
    "émile\u00a0zola",
    "иван ПЕТРОВ",
    "",
    "  ",
    None,
]
_BAD_DATES = [
    "2023-1-5",
    "2023-02-30",
    "0000-01-01",
    " 2023-05-01",
    "2023-05-01 10:00:00",
    "20230501",
    "Na",
    "",
    None,
]
_UNEXPECTED_FILES = [
    "fact/orders_2024-02-01.csv.tmp",
    "fact/preorders_2024-13-01.csv",
    "fact/Orders_1.csv",
    "fact/orders_old/orders_2024-02-01.csv",
    "dim/orders_1.csv",
    "x.txt",
]
_MALFORMED_LINES = [
    "",
    "   ",
    ",,,",
    "7",
    "7,8,9,10,11,12",
    "1,2,3,4,",
    'two,"a, ""b""",N/A,"12,50"',
    "2.5,2023-05-01,99999999999999999999,$3.10",
    "3,4,5,3000000000,NaN",
    '"5","2023-05-02","6",1e999',
    "#8,2023-05-03,,12d",
    "+10,2023-05-31, 6,007",
    '9,"",2023-02-30,-1.5',
]


def write_shop(output_dir: Path, **tables: list[tuple]) -> str:
    """Write every shop table as Parquet and return the directory. Omitted tables are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, columns in SCHEMAS.items():
        records = [dict(zip(columns, row, strict=True)) for row in tables.get(name, ())]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(columns)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def generate_edge_case_rows(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for every table, including nulls, ties, duplicates and zero IDs.

    Join keys are skewed: one hot key in each join accounts for about a third of the rows.
    """
    rng = random.Random(seed)
    choice = rng.choice
    offsets = (0, 7, 8, 30, 31, 37, 60, 121, 122, 213, 240, 274, 275, 320)
    drop_dates = [dt.date(2023, 3, 1) + dt.timedelta(days) for days in offsets]

    def make_key(upper_bound: int, skewed: bool = False) -> int | None:
        if skewed and rng.random() < 1 / 3:
            return 1
        return (
            choice([None, 0, -3, 2**62 + 1, 2**62 + 2])
            if rng.random() < 0.1
            else rng.randrange(1, upper_bound)
        )

    def make_amount() -> float | None:
        return choice(
            [None, 0.0, -7.5, 0.01, 0.03, 19.99, 19.99, 19.99, 40.0, 400000.01]
        )

    def make_event_and_drop_dates() -> tuple[str | None, dt.date]:
        drop_date = choice(drop_dates)
        event_date = (
            drop_date - dt.timedelta(choice([-2, 0, 0, 0, 1, 2, 3, 7, 8, 30, 31, 364]))
        ).isoformat()
        return choice(_BAD_DATES) if rng.random() < 0.1 else event_date, drop_date

    def make_email() -> str | None:
        return choice(
            [
                None,
                "no-at-sign",
                "Shared@example.test",
                *[f" User{rng.randrange(60)}@example.test"] * 6,
            ]
        )

    def make_customer(join_date: str | None, drop_date: dt.date) -> tuple:
        return make_key(40), choice(_NAMES), make_email(), join_date, drop_date

    def make_product(_: str | None, drop_date: dt.date) -> tuple:
        name = choice(
            [
                None,
                "",
                "Big POT",
                "big pot",
                'Tent, 6" wide',
                " Ünï Lamp ",
                "back\\slash",
            ]
        )
        return (
            make_key(12),
            name,
            choice([None, "", "Toys", "TOYS", "toys ", "Garden", "ALL"]),
            make_amount(),
            drop_date,
        )

    def make_date_row(date_str: str | None, drop_date: dt.date) -> tuple:
        return (
            make_key(5),
            date_str,
            choice([None, "Monday", "FRIDAY"]),
            choice([None, "May", "JUNE"]),
            choice([None, 2023]),
            drop_date,
        )

    def make_order(order_date: str | None, drop_date: dt.date) -> tuple:
        return (
            make_key(150),
            order_date,
            make_key(45, skewed=True),
            make_amount(),
            drop_date,
        )

    def make_order_item(_: str | None, drop_date: dt.date) -> tuple:
        return (
            make_key(900),
            make_key(160, skewed=True),
            make_key(14, skewed=True),
            choice([None, -2, 0, 1, 1, 1, 2, 3, 7]),
            make_amount(),
            drop_date,
        )

    def make_payment(payment_date: str | None, drop_date: dt.date) -> tuple:
        return (
            make_key(400),
            make_key(160, skewed=True),
            payment_date,
            make_amount(),
            drop_date,
        )

    def make_profile(_: str | None, drop_date: dt.date) -> tuple:
        city_and_state = [
            choice([None, "", " ", "Elmby", "ELMBY ", "Oak\u00a0"]) for _ in range(2)
        ]
        ingested_at = dt.datetime.combine(choice(drop_dates[:3]), dt.time(10), dt.UTC)
        return (
            make_key(40),
            "A",
            "B",
            make_email(),
            "1 Test Way",
            *city_and_state,
            "000",
            choice([None, drop_date]),
            ingested_at,
            "profiles.csv",
        )

    def make_rows_with_duplicates(row_factory, count: int) -> list[tuple]:
        rows = [row_factory(*make_event_and_drop_dates()) for _ in range(count)]
        return rows + rng.sample(rows, count // 10)

    tables = {
        "raw_customers": make_rows_with_duplicates(make_customer, 110),
        "raw_products": make_rows_with_duplicates(make_product, 60),
        "raw_dates": make_rows_with_duplicates(make_date_row, 200),
        "raw_orders": [
            *make_rows_with_duplicates(make_order, 260),
            (1, "2023-05-01", 2, 40.0, drop_dates[0]),
        ],
        "raw_order_items": make_rows_with_duplicates(make_order_item, 1000),
        "raw_payments": make_rows_with_duplicates(make_payment, 420),
        "priced_order_items": [
            (*row[:-1], make_amount(), row[-1])
            for row in make_rows_with_duplicates(make_order_item, 900)
        ],
        "customer_profiles": make_rows_with_duplicates(make_profile, 90),
    }
    lines = _landing_lines(tables)
    return tables | {
        "landing_lines": lines,
        "landing_history": [(*line, _arrival_date(*line[:2])) for line in lines],
    }


def _arrival_date(path: str, line_no: int) -> dt.date:
    """Return a line's arrival date, simulating out-of-order and late-arriving data.

    Some newer drops arrive before older ones, no products arrive in April, and some lines arrive a day after
    the rest of their file.
    """
    month = (
        7 if "02-05" in path else 4 if "02-09" in path and "products" not in path else 6
    )
    return dt.date(2024, month, 30) + dt.timedelta(line_no % 3 == 0)


def _landing_lines(tables: dict[str, list[tuple]]) -> list[tuple]:
    files: dict[str, list[str | None]] = {}
    for name, columns in _RAW_SCHEMAS.items():
        prefix = (
            f"{'dim' if name in ('customers', 'products', 'dates') else 'fact'}/{name}"
        )
        header = ",".join(columns)
        lines = [_csv_line(row[:-1]) for row in tables[f"raw_{name}"]]
        files[f"{prefix}_2024-02-01_n00.csv"] = [
            header,
            *lines[0::3],
            header,
            *_MALFORMED_LINES,
        ]
        files[f"{prefix}_dirty_2024-02-05_a b+c%é.csv"] = [
            ",".join(reversed(columns)).upper(),
            *lines[1::3],
        ]
        files[f"{prefix}_2024-02-09_n00.csv"] = [
            None if name == "orders" else "",
            *lines[2::3],
        ]
        files[f"{prefix}_2024-02-09_n01.csv"] = [f"{header},note"]
    for unexpected_path in _UNEXPECTED_FILES:
        files[unexpected_path] = ["order_id", "77,2023-05-01,1,1.0"]
    return [
        (path, line_no, text)
        for path, file_lines in files.items()
        for line_no, text in enumerate(file_lines, 1)
        if text is not None
    ]


def _csv_line(row: tuple) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(row)
    return buffer.getvalue()
