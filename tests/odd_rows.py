"""Edge-case rows to append to the test tables. All of them, including the corrupted text, are synthetic."""

import json
import math
from datetime import date, datetime, timedelta
from itertools import cycle
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from creditgrove.schema import FEATURES, PAYLOAD_FIELD_NAMES

HOT_REQUEST_ID = "RQ-BUSY"
SECOND_WEEK = datetime(2025, 2, 10)

NUMERIC_STRINGS = [
    *(
        "",
        " ",
        "\t7\n",
        "+7",
        "007",
        "5.",
        ".5",
        "-.5",
        "-3.7",
        "1e2",
        "12f",
        "1.5D",
        "3000000000",
        "2147483647.9",
    ),
    *(
        "NaN",
        "nan",
        "inf",
        "-Infinity",
        "0x1p3",
        "-NaN",
        "1_000",
        "1,250.00",
        "１２",
        ".",
        "-",
        "1.2.3",
        "7\x7f",
    ),
]
EDGE_CASE_STRINGS = [
    "",
    " padded ",
    'say "hi", twice',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
    "NA",
    "#note",
    "é😀",
]


def _make_records(model):
    overrides = [
        {"age": text, "monthly_balance": text}
        for text in NUMERIC_STRINGS
        if "inf" not in text.lower()
    ]
    overrides += [
        {"annual_income": "inf"},
        {"outstanding_debt": "-Infinity"},
        {"total_emi_per_month": math.inf},
    ]
    overrides += [
        {"occupation": text, "payment_behaviour": text, "customer_name": text}
        for text in EDGE_CASE_STRINGS
    ]
    overrides += [{"num_credit_inquiries": value} for value in (math.nan, -0.0)]
    overrides += [
        {"num_of_loan": ""},
        {"customer_id": None},
        {"report_month": None},
        {"credit_score": "Doctor"},
    ]
    overrides += [
        {"credit_history_age": text}
        for text in (
            "-1 Years +2 Months",
            "9999999999 Years 1 Months",
            "a b c d",
            "3 MONTHS, 2  years",
            "1 Years\n",
        )
    ]
    overrides += [
        dict.fromkeys(model),
        dict.fromkeys(model) | {"customer_id": 1, "report_month": date(2023, 12, 1)},
    ]
    rows = [
        model | override | {"record_id": -index}
        for index, override in enumerate(overrides)
    ]
    return rows + [rows[-1]] * 3


def _make_lines(model):
    cells = ["77", "1", "2025-01-01", "Name", "30", "id", "Doctor", *["3"] * 20, "Good"]

    def make_line(**overrides):
        return ",".join(
            overrides.get(f"cell_{index}", cell) for index, cell in enumerate(cells)
        )

    lines = [
        model["line_text"],
        *("", "   ", "\t", ",", "," * 27, '"', make_line(), make_line() + ","),
        *(
            make_line(cell_3=name)
            for name in ('a"b', '"a"b', '"a""b"', '""', r'"a, \"b\" \\"')
        ),
        *(make_line(cell_0=record_id) for record_id in ('"77"', "", "9" * 20)),
        *(make_line(cell_2=month) for month in ("2025-02-30", "2025-1-1")),
        *(
            make_line(cell_8=number, cell_9=number)
            for number in ("NaN", "1e3", " 3", "+3")
        ),
        make_line(cell_9="3000000000", cell_13='"' + "long, " * 5000 + '"'),
    ]
    return [
        {"file_id": 99, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(lines, start=1)
    ]


def _make_training_rows(model):
    overrides = [{"age": value} for value in (None, math.nan, math.inf, -0.0)]
    overrides += [{"credit_score_numeric": label} for label in (None, 0, 4, -1)]
    overrides += [dict.fromkeys(FEATURES), dict.fromkeys(FEATURES, 0), *[{}] * 150]
    return [
        model | override | {"row_id": -index}
        for index, override in enumerate(overrides)
    ]


def _make_requests(model):
    rows = [model | {"age": text, "interest_rate": text} for text in NUMERIC_STRINGS]
    return [
        *rows,
        *(model | {"request_id": text} for text in EDGE_CASE_STRINGS),
        dict.fromkeys(model),
    ]


def _make_messages(model):
    def make_payload(value, request_id=HOT_REQUEST_ID):
        return json.dumps(
            dict.fromkeys(PAYLOAD_FIELD_NAMES.values(), value) | {"ID": request_id}
        ).encode()

    valid = make_payload("3")
    payloads = [
        None,
        b"",
        b" ",
        b"null",
        b"{'ID': 'a'}",
        b'{"ID": "\xff"}',
        b'{"ID": 7, "Age": [1], "id": "x"}',
    ]
    payloads += [
        b"[" + valid + b"]",
        valid + b" junk",
        valid + valid,
        valid[:-1],
        b" " + valid + b"\n",
    ]
    payloads += [
        b'{"ID":"a"}],"items":[{"ID":"b"}',
        b'{"ID":"a"},{"_seal":""}]}',
        b'{"ID": -0}',
    ]
    payloads += [make_payload(4), make_payload("3", "")]
    payloads += [make_payload(text, "RQ-TEXT") for text in NUMERIC_STRINGS]
    payloads += [make_payload(str(3 ** (index % 8))) for index in range(150)]
    return [
        model
        | {
            "partition_id": 90 + index % 2,
            "msg_offset": 2**18 - 100 + index**2 // 2 + index,
            "sent_at": SECOND_WEEK + timedelta(hours=(index * 37) % 101 - 50),
            "msg_value": payload,
        }
        for index, payload in enumerate(payloads)
    ] + [model | {"partition_id": 95, "msg_offset": 0}]


def _make_outcomes(model):
    cutoff = SECOND_WEEK + timedelta(days=30)
    reports = [
        ("Good", SECOND_WEEK),
        ("Good", None),
        *((label, cutoff) for label in ("Poor", "Poor", "poor")),
    ]
    reports += [
        (label, cutoff + timedelta(microseconds=1)) for label in ("Standard", "Good")
    ]
    rows = [
        {"request_id": HOT_REQUEST_ID, "credit_score": label, "reported_at": ts}
        for label, ts in reports
    ]
    return [*rows, model | {"request_id": ""}, model | {"request_id": None}]


def _make_arrivals(rows, event_time_col, id_col):
    """Add IDs and arrival timestamps: on time, late, early, and just inside and outside the one-day limit."""
    day = timedelta(days=1)
    microsecond = timedelta(microseconds=1)
    delays = cycle(
        [
            timedelta(0),
            day,
            day / 2,
            day + microsecond,
            -day,
            day / 24,
            -day - microsecond,
        ]
    )
    return [
        row
        | {
            id_col: -index,
            "arrived_at": (row[event_time_col] or SECOND_WEEK) + next(delays),
        }
        for index, row in enumerate(rows, start=1)
    ]


EDGE_CASE_BUILDERS = {
    "credit_records": _make_records,
    "record_lines": _make_lines,
    "training_rows": _make_training_rows,
    "score_requests": _make_requests,
    "request_messages": _make_messages,
    "request_outcomes": _make_outcomes,
    "message_feed": lambda model: _make_arrivals(
        _make_messages(model), "sent_at", "message_id"
    ),
    "outcome_feed": lambda model: _make_arrivals(
        _make_outcomes(model), "reported_at", "outcome_id"
    ),
    "forest_nodes": lambda model: [],
    "category_codes": lambda model: [],
}


def write_with_edge_cases(source_dir: Path, target_dir: Path) -> None:
    """Copy each table, appending edge-case rows that use its first row as a template."""
    for name, build_rows in EDGE_CASE_BUILDERS.items():
        table = pq.read_table(source_dir / f"{name}.parquet")
        edge_cases = pa.Table.from_pylist(
            build_rows(table.slice(0, 1).to_pylist()[0]), table.schema
        )
        pq.write_table(
            pa.concat_tables([table, edge_cases]), target_dir / f"{name}.parquet"
        )
