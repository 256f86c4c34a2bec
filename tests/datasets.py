"""Test dataset builders. All data, including the malformed CSV lines, is synthetic.

Values are sampled from short lists so that nulls, ties, duplicates, boundary values and one skewed
key occur in every combination.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from orderloom import schemas

WIDE_SCHEMA = pa.schema(
    {
        "order_id": pa.int64(),
        "order_date": pa.timestamp("us"),
        "product_name": pa.string(),
        "category": pa.string(),
        "quantity": pa.int32(),
        "price": pa.float64(),
        "country": pa.string(),
        "processed_at": pa.timestamp("us"),
        "ship_to": pa.struct({"city": pa.string(), "postcode": pa.string()}),
        "coupons": pa.list_(pa.string()),
        "remark": pa.string(),
    }
)
TABLE_SCHEMAS = {
    "raw_orders": to_arrow_schema(schemas.ORDER),
    "order_feed": to_arrow_schema(schemas.DELIVERY),
    "order_changes": to_arrow_schema(schemas.CHANGE),
    "order_csv_lines": to_arrow_schema(schemas.CSV_LINE),
    "raw_orders_wide": WIDE_SCHEMA,
}
HEADER = ",".join(schemas.ORDER_COLUMNS)

NO_BREAK_SPACE = "\xa0"
ACUTE = "\N{COMBINING ACUTE ACCENT}"
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

DAYS = "1970-01-01 2023-12-31 2024-01-01 2024-01-07 2024-01-08 2024-01-28 2024-01-29 2024-02-29"
DAYS += " 2025-01-01 2025-02-28 2025-06-30 2025-12-31 2026-01-01 2026-03-08 2099-12-31"
PRICES = (
    "-5.00 0.00 0.01 0.50 9.99 10.00 10.00 99.99 100.00 499.99 500.00 9999999999.99"
)
COLUMN_VALUES = {
    "order_date": [None, *map(date.fromisoformat, DAYS.split())],
    "customer_id": [None, 7, 7, 7, 7, 0, -1, 2, 3, 4, 5, 2**62],
    "product_name": [
        None,
        "",
        " ",
        "Lamp",
        "Lamp",
        "Lamp",
        "lamp",
        'TV 27", flat',
        "Ｚ",
        "🌿",
    ]
    + ["Café", f"Cafe{ACUTE}", "CAFÉ ", "long " * 900],
    "category": [
        None,
        "",
        "Home",
        "Home",
        "Home",
        "home",
        f"Home{NO_BREAK_SPACE}",
        "Tools, Etc",
    ],
    "quantity": [None, -3, -1, 0, 1, 1, 1, 2, 4, 5, 9, 10, 2**31 - 1, -(2**31)],
    "price": [None, *map(Decimal, PRICES.split())],
    "country": [
        None,
        "",
        "  ",
        "Chile",
        "Chile",
        "Chile",
        "CHILE",
        "Perú",
        "Вельмарра",
    ],
}
# The second timestamp falls in New York's daylight saving time (DST) gap.
TIMESTAMPS = [
    datetime(2026, 1, 8, 23, 59, 59),
    datetime(2026, 3, 8, 2, 30),
    datetime(2026, 1, 9),
]

VALID_FIELDS = [
    ["1", "-0", "007", "", '""', '"42"', "9223372036854775807", "-9223372036854775808"],
    ["2024-02-29", '"2023-12-31"', "", "9999-12-31"],
    ["7", "", "0" * 30 + "5"],
    [
        "Lamp",
        " Lamp ",
        '"TV 27"", flat"',
        '""""',
        '","',
        "",
        "#1",
        "back\\slash",
        '"a\\"',
        "null",
    ],
    ["Home", '"Tools, Hardware"', '" "', "", "\t"],
    ["1", "-3", "2147483647", "", '"10"'],
    ["1", "0.5", "-0.05", "9999999999.99", "", '"100.00"'],
    ["Chile", "Вельмарра ", "", '""', '"x""y"', "🌿"],
]
INVALID_FIELDS = [
    ["ORD-1", "+1", " 1", "1.0", "1e3", "9223372036854775808", "-", "１"],
    [
        "15/01/2024",
        "2023-02-29",
        "2024-1-5",
        "2024-13-01",
        "2024-01-15 ",
        "0000-01-01",
        "2024",
    ],
    ["n/a", "null", "7 "],
    ['TV 27"', '"open', '"a"b', ' "a"', "one,too many"],
    ['"a" ', '"""'],
    ["two", "2.5", "2147483648", "1_0"],
    ["$5.00", '"28,50"', "29.997", "10000000000.00", "5.", ".5", "NaN", "1E2"],
    ['"', "a,"],
]


def random_csv_line(rng):
    """Generate a CSV line from eight random fields, some of which may be invalid."""
    field_choices = zip(VALID_FIELDS, INVALID_FIELDS)
    return ",".join(
        rng.choice(invalid if rng.random() < 0.1 else valid)
        for valid, invalid in field_choices
    )


def make_edge_case_tables(seed=1):
    rng = random.Random(seed)

    def random_order(id_upper_bound):
        order_id = rng.choice(
            [None, 5, 5, 5, *(rng.randrange(id_upper_bound) for _ in range(6))]
        )
        return {
            "order_id": order_id,
            **{name: rng.choice(choices) for name, choices in COLUMN_VALUES.items()},
        }

    def random_timestamp():
        return rng.choice(TIMESTAMPS) + timedelta(days=rng.choice([0, 0, 1]))

    raw_orders = [random_order(200) for _ in range(300)]
    raw_orders += rng.sample(raw_orders, 30) + [dict.fromkeys(raw_orders[0])] * 2
    raw_orders += [
        {
            **raw_orders[0],
            "customer_id": 7,
            "order_date": date(2024, 1, 8),
            "quantity": 2,
        }
    ] * 150

    feed_orders = [random_order(300) for _ in range(100)]
    feed_orders += (
        rng.sample(feed_orders, 20) + rng.sample(raw_orders, 10) + [feed_orders[0]] * 50
    )
    feed = [
        {
            "delivery_id": delivery_id,
            "batch_no": rng.choice([2, 3, 10]),
            "received_at": random_timestamp(),
            **row,
        }
        for delivery_id, row in zip(
            rng.sample(range(1000), len(feed_orders)), feed_orders
        )
    ]

    changed_orders = [random_order(260) for _ in range(150)] + rng.sample(
        raw_orders, 60
    )
    changes = [
        {
            "change_id": change_id,
            "batch_no": rng.choice([0, 2, 10]),
            "changed_at": random_timestamp(),
            **row,
        }
        for change_id, row in zip(
            rng.sample(range(1000), len(changed_orders)), changed_orders
        )
    ]
    changes += rng.sample(changes, 20) + [changes[0]] * 30

    csv_files = [
        [
            BYTE_ORDER_MARK + HEADER,
            *(random_csv_line(rng) for _ in range(300)),
            "",
            " ",
            HEADER,
            "END",
        ],
        [
            HEADER,
            "",
            *(",".join(map(rng.choice, VALID_FIELDS)) for _ in range(60)),
            ",,,,,,,",
        ],
        [HEADER],
    ]
    csv_lines = [
        {"file_id": file_id, "line_no": line_no, "line_text": text}
        for file_id, file_lines in enumerate(csv_files)
        for line_no, text in enumerate(file_lines, start=1)
    ]

    wide_orders = [
        {
            **random_order(50),
            "order_date": rng.choice([None, *TIMESTAMPS]),
            "price": rng.choice([None, float("nan"), -1.5, 99.99, 100.0, 500.0]),
            "processed_at": rng.choice([None, *TIMESTAMPS]),
            "ship_to": rng.choice([None, {}, {"city": "Lima", "postcode": "007"}]),
            "coupons": rng.choice([None, [], [None], ["A", "A"]]),
            "remark": rng.choice([None, "", 'two\nlines, "quoted"']),
        }
        for _ in range(40)
    ]
    return dict(zip(TABLE_SCHEMAS, (raw_orders, feed, changes, csv_lines, wide_orders)))


def write_table(path, name, rows):
    pq.write_table(
        pa.Table.from_pylist(rows, TABLE_SCHEMAS[name]), path, row_group_size=100
    )


def write_folder(folder, tables):
    """Write all input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)
