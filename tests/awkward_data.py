"""Small edge-case tables: hot keys with a third of the rows, ties, extreme values and bad text.

All data here is synthetic, including the corrupted lines and documents.
"""

from __future__ import annotations

import json
import math
import random
from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from lapsewatch.sources.documents import DOCUMENT_FIELDS

HOT_USER_ID = 7
MAX_INT64 = 2**63 - 1

HEADER = (
    "Booking_ID,User_ID,Booking_Date,Service_Date,Service_ID,Price,Final_Payment,"
    "Discount_Applied,Booking_Status,Notes"
)
EDGE_CASE_DATES = [
    None,
    "",
    "TBD",
    "2023-02-29",
    "2024-02-29",
    "2024-1-5",
    " 2024-01-05",
    "2024-01-05 ",
    "2024-01-05\n",
    "2024-01-05T10:00:00",
    "2024-01-05 24:00:00",
    "2024-01-05 23:59:60",
    "2024",
    "2024-03-10 02:30:00",
    "2024-11-03 01:30:00",
    "1969-12-31 23:00:00",
    "2031-06-01",
    "٢٠٢٤-٠١-٠٥",
]
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "Active",
    "active",
    " Active",
    "Échu",
    "Échu",
    "it's",
    'say "hi"',
    "a,b",
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf\r",
    "(none)",
    "NULL",
    "￿",
    "🙂",
    "${x}",
    "__THIS__",
]
STATUSES = [
    None,
    "Completed",
    "Cancelled",
    "cancelled",
    "Cancelled ",
    "Rescheduled",
    "No Show",
]
EDGE_CASE_CSV_FIELDS = [
    "",
    '""',
    "NaN",
    '"N/A"',
    "NULL",
    "null",
    " 5",
    "+5",
    "-0",
    "007",
    '"12"',
    "1e3",
    "5.",
    ".5",
    "1.234",
    "-9999999999.99",
    "12345678901.00",
    str(MAX_INT64),
    str(MAX_INT64 + 1),
    str(-MAX_INT64 - 1),
    '"a,b"',
    '"a""b"',
    '""""',
    'a"b',
    '"a"b',
    '"open',
    "back\\",
    '"back\\"',
    "x,y",
    "a\nb",
    "a\r",
    "५",
]
EDGE_CASE_JSON_VALUES = [
    "null",
    "true",
    "5",
    "-0",
    "5.0",
    "1e2",
    "2.5",
    '"5"',
    '"2024-02-30"',
    '"2024-02-03"',
    "[1]",
    '{"user_id": 1}',
    '"\\u00e9\\n"',
    "2147483648",
    str(MAX_INT64),
    str(MAX_INT64 + 1),
    "1" + "0" * 40,
]
EDGE_CASE_JSON_BODIES = [
    None,
    "",
    " ",
    "[]",
    "5",
    "null",
    "{}",
    '{"user_id": 5',
    '{"user_id": 5} trailing',
    '{"user_id": 5}]',
    '{"user_id": 5},{"user_id": 6}',
    '[{"user_id": 5}]',
    "{'user_id': 5}",
    ' {"\\u0075ser_id": 5, "": 1, "User_ID": 6}\n',
]


def _random_user_id(rng):
    rare_id = rng.choice([None, MAX_INT64, *range(-5, 150)])
    return rng.choice([HOT_USER_ID, rng.randrange(60), rare_id])


def _date(rng):
    if rng.random() < 0.2:
        return rng.choice(EDGE_CASE_DATES)
    # Multiples of 67 days, plus or minus a second, fall on both sides of the 201-day threshold.
    offset = timedelta(
        days=67 * rng.randrange(-4, 16), seconds=rng.choice([-1, 0, 0, 1, 50_000])
    )
    return str(datetime(2022, 1, 1) + offset).removesuffix(" 00:00:00")


def _random_amount(rng):
    amounts = ["0", "0.1", "0.2", "-80", "80", "2000", "9999999999.99"]
    return rng.choice([None, *map(Decimal, amounts)])


def _generate_bookings(rng, rows):
    records = []
    for _ in range(rows):
        record = {
            "booking_id": rng.choice([None, 1, MAX_INT64 - rng.randrange(rows)]),
            "user_id": _random_user_id(rng),
            "booking_date": _date(rng),
            "service_date": _date(rng),
            "service_id": rng.choice([None, 1, 2, 3, -4, MAX_INT64, MAX_INT64 - 1]),
            "price": _random_amount(rng),
            "final_payment": _random_amount(rng),
            "discount_applied": _random_amount(rng),
            "booking_status": rng.choice(STATUSES),
            "notes": rng.choice(EDGE_CASE_STRINGS),
        }
        records.append(
            rng.choice(records) if records and rng.random() < 0.1 else record
        )
    return records


def _customers(rng, rows, schema):
    values_by_type = {
        pa.string(): EDGE_CASE_STRINGS,
        pa.int32(): [None, 0, 0, 0, 1, 1, 2],
        pa.int64(): [None, *range(-2, 9)],
        pa.float64(): [
            None,
            math.nan,
            math.inf,
            -math.inf,
            -0.5,
            -0.51,
            0.1 + 0.2,
            1e-7,
            3.0,
        ],
        pa.timestamp("us"): [
            None,
            datetime(2024, 3, 10, 2, 30, 0, 1),
            datetime(2022, 1, 1),
        ],
    }
    constant_columns = {"complaints_raised": 3, "cancellation_rate": math.nan}
    return [
        {field.name: rng.choice(values_by_type[field.type]) for field in schema}
        | {"user_id": _random_user_id(rng), **constant_columns}
        for _ in range(rows)
    ]


def random_csv_line(rng):
    """Generate a booking CSV line in which any field may be replaced by an edge-case value."""
    valid_fields = "1,7,2024-12-01,2024-12-02 10:00:00,3,9.5,9,0.50,Pending,ok".split(
        ","
    )
    line = ",".join(
        rng.choice(EDGE_CASE_CSV_FIELDS) if rng.random() < 0.12 else field
        for field in valid_fields
    )
    long_note_line = ",".join([*valid_fields[:-1], '"' + 'x"",' * 5000 + '"'])
    return (
        rng.choice(["", " ", HEADER, long_note_line, line[:20]])
        if rng.random() < 0.1
        else line
    )


def _generate_csv_lines(rng, rows):
    file_names = ["big.csv"] * 20 + [
        "",
        "a b+c%.csv",
        "É.csv",
        *(f"{n}.csv" for n in range(40)),
    ]
    lines = [
        {"file_name": rng.choice(file_names), "line_text": random_csv_line(rng)}
        for _ in range(rows)
    ]
    return lines and [*lines, {"file_name": "only-header.csv", "line_text": HEADER}]


def document(rng):
    """Generate a customer document with values of any JSON type, or an edge-case body."""
    if rng.random() < 0.15:
        return rng.choice(EDGE_CASE_JSON_BODIES)
    keys = [key for key, _ in DOCUMENT_FIELDS.values()] + [
        "Last_Booking_Date",
        "churn_label",
    ]
    fields = {key: rng.choice(EDGE_CASE_JSON_VALUES) for key in rng.sample(keys, 12)}
    fields |= {
        "flag": "true",
        "list": "[]",
        "nested": "{}",
        "number": rng.choice(["1", "1.0"]),
    }
    if rng.random() < 0.8:
        fields["user_id"] = json.dumps(_random_user_id(rng))
    return (
        "{"
        + ", ".join(f"{json.dumps(key)}: {value}" for key, value in fields.items())
        + "}"
    )


def _generate_scores(rng, rows):
    edge_case_probabilities = [None, math.nan, -1.0, 1.5, 0.0, 1.0, 0.5, 0.5, 0.3, 0.7]
    records = [
        {
            "score_id": score_id,
            "model_name": rng.choice(
                ["boosted", "boosted", "stacked", "stacked", "Stacked"]
            ),
            "scored_at": datetime(2024, 3, rng.choice([10] * 9 + [11, 12]), 2, 30),
            "user_id": _random_user_id(rng) or 0,
            "probability": rng.choice(
                [rng.choice(edge_case_probabilities), rng.random()]
            ),
            "outcome": rng.choice([None, 0, 0, 1, 1, 2]),
        }
        for score_id in rng.sample(range(-rows, rows), rows)
    ]
    for record in records:
        if record["scored_at"].day == 12:
            record["outcome"] = int(record["model_name"] == "boosted")
    return records + records[: rows // 10]


def write(output_dir, schema_dir, rows=900, seed=1):
    """Write the six tables to ``output_dir``, using the schemas of the tables in ``schema_dir``."""
    rng = random.Random(seed)
    generators = {
        "bookings": lambda _: _generate_bookings(rng, rows),
        "booking_csv_lines": lambda _: _generate_csv_lines(rng, rows),
        "user_profiles": lambda schema: _customers(rng, rows // 3, schema),
        "churn_customers": lambda schema: _customers(rng, rows // 3, schema),
        "customer_documents": lambda _: [
            {"body": document(rng)} for _ in range(rows // 3)
        ],
        "score_history": lambda _: _generate_scores(rng, rows),
    }
    for name, generate in generators.items():
        schema = pq.read_schema(f"{schema_dir}/{name}.parquet")
        records = generate(schema)
        row_ids = rng.sample(range(-(2**40), 2**40), len(records))
        records_with_ids = [
            {**record, "seq": row_id, "line_id": row_id, "_id": str(row_id)}
            for record, row_id in zip(records, row_ids)
        ]
        pq.write_table(
            pa.Table.from_pylist(records_with_ids, schema),
            f"{output_dir}/{name}.parquet",
        )
    return str(output_dir)
