"""A small synthetic shop dataset full of edge cases.

Values are sampled from small pools, so nulls, duplicate rows, duplicate keys and ties are common.
Timestamps fall on, just before and just after the boundaries the jobs use, and some source clocks
are skewed ahead. The delivered CSV text is deliberately corrupted.
"""

import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillhouse.schema import CHANGE_COLUMNS, FEEDS, MONEY, SOURCES

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
    MONEY: pa.decimal128(18, 2),
}

SCHEMAS = {
    **{f"shop_{source}": columns for source, columns in SOURCES.items()},
    **{feed: CHANGE_COLUMNS | SOURCES[source] for source, feed in FEEDS.items()},
    "delivery_files": {
        "file_id": "bigint",
        "delivery_no": "int",
        **dict.fromkeys(("source_name", "file_name", "header_line"), "string"),
    },
    "delivery_lines": {"line_id": "bigint", "file_id": "bigint", "line_text": "string"},
    "check_rules": {
        "rule_id": "bigint",
        **dict.fromkeys(
            ("suite", "table_name", "kind", "column_name", "comparison"), "string"
        ),
        **dict.fromkeys(("threshold", "min_rows", "max_rows"), "bigint"),
        **dict.fromkeys(("fail_below", "warn_below"), "double"),
        "value_list": "array<string>",
    },
}

EDGE_CASE_TEXTS = [
    *(
        "",
        " ",
        "NA",
        "null",
        "None",
        " padded ",
        "\ttab\t",
        "#hash",
        "12",
        "-0.5",
        "1e3",
    ),
    *(
        '"',
        '""',
        'say "hi", then go',
        "back\\slash",
        'ends\\"',
        "a|b",
        "two\nlines",
        "ends\n",
    ),
    *(
        "carriage\rreturn",
        "both\r\nends",
        "\ufeffmarked",
        "été",
        "\uffee",
        "😀",
        "long " * 9000,
    ),
]

_DATES = [
    "2024-02-29",
    "2024-03-01",
    "2024-12-31",
    "2025-01-01",
    "2025-02-27",
    "2025-06-30",
]
_DATES += [
    "2025-09-30",
    "2025-10-01",
    "2025-10-31",
    "2025-11-01",
    "2026-01-31",
    "2026-02-01",
]
_AMOUNTS = [
    "-5.00",
    "0.00",
    "0.01",
    "2.00",
    "10.00",
    "10.00",
    "10.00",
    "10.01",
    "50.00",
    "50.01",
]

_COLUMN_VALUES = {
    "customer_id": [1] * 6 + list(range(-1, 24)),
    "product_id": [1] * 4 + list(range(0, 14)) + [2**40],
    "order_id": [7] * 12 + list(range(0, 60)),
    "item_id": list(range(400)),
    "store_id": [1, 1, 2, 3],
    "quantity": [-1, 0, 1, 1, 2, 3, 999_999_999],
    "country": ["FR", "DE", "UK", "US"] * 5
    + ["fr", "", "NA", " FR", "É", "\uffee", "😀"],
    "segment": ["retail", "vip", "enterprise"] * 5 + ["VIP", ""],
    "status": ["pending", "shipped", "cancelled"] * 6
    + ["", "NA", 'on "hold",\nsee note'],
    "category": ["electronics", "clothing", "sports", "home"] * 3 + ["Home", ""],
    "name": EDGE_CASE_TEXTS,
    **dict.fromkeys(
        ("order_date", "signup_date"), [date.fromisoformat(day) for day in _DATES]
    ),
    **dict.fromkeys(("unit_price", "cost"), [Decimal(amount) for amount in _AMOUNTS]),
}

_MICROSECOND = timedelta(microseconds=1)
_DAY = timedelta(hours=24)
_DELAYS = [
    _MICROSECOND,
    _MICROSECOND,
    _DAY / 8,
    _DAY * 0,
    _DAY,
    _DAY + _MICROSECOND,
    _DAY * 4,
    -_DAY * 5,
]

_HEADERS = {source: ",".join(columns) for source, columns in SOURCES.items()}
_CLEAN_DELIVERY = {
    "customers": [
        _HEADERS["customers"],
        "1,FR,2024-01-01,retail",
        "2,DE,2024-01-02,vip",
    ],
    "products": [_HEADERS["products"], '1,"Mug, ""big""",home,2.50', "2,Ball,sports,0"],
    "orders": [
        _HEADERS["orders"],
        "7,1,1,2025-01-01,shipped",
        "007,2,1,2025-01-02 00:00:00,pending",
    ],
    "order_items": [
        _HEADERS["order_items"],
        "1,7,1,3.0,1.5",
        "2,7,2, 2.5 ,-0.005",
        "2,7,2,1,+1",
    ],
}


def _make_delivery(**overrides: list[list[str]]) -> list[tuple[str, list[str]]]:
    """Return the clean delivery with the files of the given sources overridden."""
    files = {source: [lines] for source, lines in _CLEAN_DELIVERY.items()} | overrides
    return [
        (source, lines)
        for source, source_files in files.items()
        for lines in source_files
    ]


DELIVERIES = {
    # Builds, but an unknown customer and product fail mart tests. The headers need normalizing.
    2: _make_delivery(
        orders=[
            [
                '\ufeff"Order_ID", customer_id ,STORE_ID,order_date,status',
                "7,9,1,2025-01-01,shipped",
            ],
            [
                "order_date,order_id,customer_id,Gift Note,a.b,`c`,",
                "2025-03-01,8,1,x,y,z,w",
                "",
            ],
        ],
        order_items=[
            [
                *_CLEAN_DELIVERY["order_items"],
                '"1","7","1","3.0","1.5"',
                "9,7.0,99,1,1",
                "9,8,1,1,1",
            ]
        ],
        refunds=[["order_id,cost", "1,x", '"broken']],
    ),
    # Fails the quality gate because of schema drift and dirty data.
    3: _make_delivery(
        customers=[
            [
                "id,region,country,tier",
                "1,north,FR,vip",
                "1,south,FR,vip",
                '"NA",None',
                " ",
            ]
        ],
        products=[
            [
                *_CLEAN_DELIVERY["products"],
                "2,,toys,abc",
                ",,,",
                "N/A," + '"' + 'x""' * 20_000 + '"',
            ]
        ],
        order_items=[
            [_HEADERS["order_items"], "1,7,1,3,1.5", "1,7,1,3.0,1.5", "3,7,1,0.9,NaN"]
        ],
    ),
    # Passes every step.
    5: _make_delivery(),
    # Passes the quality gate, but malformed numbers and dates fail the build.
    6: _make_delivery(
        orders=[
            [
                *_CLEAN_DELIVERY["orders"],
                *("1,1,1.0,2025-02-30,shipped", "2,1,1,31/10/2025,shipped"),
                *("3,1,1,2025-1-1,shipped", "4,1,1,2025-01-01 00:00:01,shipped"),
            ]
        ],
        order_items=[
            [
                *_CLEAN_DELIVERY["order_items"],
                *(
                    '4,0,1,1,"12,50"',
                    "5,7,1,1e3,1",
                    "6,7,1,1234567890,1",
                    "7,7,1,3.,.5",
                ),
                *(
                    "8,7,1,٣,1",
                    f"9,7,1,999999999.5,0.{'9' * 30}",
                    f"{'1' * 19},7,1,1,1\\",
                ),
            ]
        ],
    ),
    # Fails ingestion: a source is missing, and some lines and headers cannot be parsed.
    9: _make_delivery(
        customers=[],
        products=[['product_id,"name', "1,Mug"]],
        orders=[[_HEADERS["orders"] + ", Status", "7,1,1,2025-01-01,shipped,shipped"]],
        order_items=[
            [
                *_CLEAN_DELIVERY["order_items"],
                '1,7,1,3,"1',
                '1,7,1,3,1"',
                '1,7,"1" ,3',
                ",,,,,",
                "4",
            ]
        ],
    ),
    # Has all four sources, but one has no rows and another has no columns.
    11: _make_delivery(customers=[[_HEADERS["customers"]]], products=[['"']]),
}


def _generate_row(rng: random.Random, source: str) -> list:
    return [
        None if rng.random() < 0.08 else rng.choice(_COLUMN_VALUES[name])
        for name in SOURCES[source]
    ]


def _add_duplicates(rng: random.Random, rows: list) -> list:
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    rng.shuffle(rows)
    return rows


def _generate_feed(rng: random.Random, source: str, n_rows: int) -> list:
    rows = []
    for change_id in range(n_rows):
        changed_at = (
            datetime(2026, 1, 27, tzinfo=UTC)
            + _DAY * rng.randrange(9)
            + timedelta(minutes=rng.choice([0, 0, 10, 60, -10]))
            + _MICROSECOND * rng.choice([0, 0, 1, -1])
        )
        delay = rng.choice(_DELAYS)
        op = rng.choice("IIIUUD")
        key, *values = _generate_row(rng, source)
        values = [None] * len(values) if op == "D" else values
        rows.append([change_id, op, changed_at, changed_at + delay, key, *values])
    return _add_duplicates(rng, rows)


def _generate_rule(rng: random.Random, rule_id: int) -> list:
    def or_none(*choices):
        return rng.choice([None, *choices])

    source = rng.choice([*SOURCES, *SOURCES, "refunds"])
    columns = list(SOURCES.get(source, ["amount"]))
    kinds = ["row_count", "missing", "duplicate", "invalid", "min"]
    kind = rng.choice([*kinds, *kinds, "schema", "unique"])
    value_lists = [[], [None], columns[:2], [columns[0], None], [columns[0].upper()]]
    if kind != "schema":
        value_lists = [
            [],
            ["FR", None, "home", "shipped"],
            ["1", "10.00", "2025-10-01", "x') OR ('1"],
        ]
    return [
        *(
            rule_id,
            rng.choice("abc"),
            f"shop_{source}",
            kind,
            or_none(*columns * 3, columns[0].upper()),
        ),
        *(or_none(*["=", "!=", "<", "<=", ">", ">="] * 2, "~"), or_none(0, 5, 50)),
        *(
            or_none(0, 40),
            or_none(45, 1000),
            or_none(-1.0, 0.0),
            or_none(0.0, 5.0),
            or_none(*value_lists),
        ),
    ]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list]:
    """Generate rows for all ten tables, keyed by table name."""
    rng = random.Random(seed)
    row_counts = {"customers": 40, "products": 20, "orders": 110, "order_items": 900}
    tables = {
        f"shop_{source}": _add_duplicates(
            rng, [_generate_row(rng, source) for _ in range(n_rows)]
        )
        + [[None] * len(SOURCES[source])] * 2
        for source, n_rows in row_counts.items()
    }
    tables["shop_products"] += [
        [100 + i, text, "home", None] for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    tables |= {feed: _generate_feed(rng, source, 400) for source, feed in FEEDS.items()}
    tables["check_rules"] = [
        _generate_rule(rng, rule_id) for rule_id in rng.sample(range(500), 120)
    ]

    files = []
    lines = [[-1, 999, "of no known file"]]
    line_ids = count()
    for delivery_no, delivery in DELIVERIES.items():
        for source, (header, *data_lines) in delivery:
            lines += [[next(line_ids), len(files), text] for text in data_lines]
            files.append([len(files), delivery_no, source, f"{len(files)}.csv", header])
    return tables | {"delivery_files": files, "delivery_lines": lines}


def write_tables(data_dir: Path, tables: dict[str, list]) -> str:
    """Write each table to ``data_dir`` as Parquet. Omitted tables are written with no rows."""
    for name, columns in SCHEMAS.items():
        schema = pa.schema(
            {column: _ARROW_TYPES[dtype] for column, dtype in columns.items()}
        )
        rows = [dict(zip(columns, row, strict=True)) for row in tables.get(name, [])]
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)
