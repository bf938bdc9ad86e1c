"""Tests for column expressions. All dirty and corrupted text here is synthetic."""

import json
import math
import re
from datetime import date, datetime, timezone
from decimal import Decimal

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from creditgrove.execution import create_local_dataframe
from creditgrove.functions.categories import (
    class_code,
    class_name,
    lookup,
    replace_where,
)
from creditgrove.functions.csv_cells import split_cells, cast_cell
from creditgrove.functions.durations import positional_months, worded_months
from creditgrove.functions.numbers import double_array, to_float, to_int
from creditgrove.functions.payloads import parse_json_object, decode_payload, to_payload
from creditgrove.functions.times import to_utc_wall_clock
from tests.odd_rows import NUMERIC_STRINGS
from tests.support import column, evaluate_expression

PADDING = "".join(map(chr, range(0x21)))
DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)"
NUMBER_PIECES = st.sampled_from(
    [*"0179..+-eEfdxp_ \t\x00", "NaN", "nan", "Infinity", "inf", "2147483648", "0x1p"]
)
NUMBER_LIKE = st.lists(
    st.lists(NUMBER_PIECES, max_size=4).map("".join), min_size=300, max_size=300
)


def reference_parse_float(text):
    text = text.strip(PADDING)
    if re.fullmatch(rf"{DECIMAL_PATTERN}([eE][+-]?[0-9]+)?[fFdD]?", text):
        with np.errstate(over="ignore"):
            return float(np.float32(text.rstrip("fFdD")))
    return float(text) if re.fullmatch("nan|[+-]?inf(inity)?", text.lower()) else None


def reference_parse_int(text):
    text = text.strip(PADDING)
    truncated = int(Decimal(text)) if re.fullmatch(DECIMAL_PATTERN, text) else None
    return (
        truncated if truncated is not None and -(2**31) <= truncated < 2**31 else None
    )


def test_numeric_parsing(any_dialect):
    cases = {
        None: (None, None),
        "28_": (None, None),
        " 7 ": (7.0, 7),
        "-3.75": (-3.75, -3),
        "1e2": (100.0, None),
        "1.5f": (1.5, None),
        "1e99": (math.inf, None),
        "0x1p3": (None, None),
        "3000000000": (3e9, None),
        "0.99999999999999999999": (1.0, 0),
        "-2147483648.5": (-(2.0**31), -(2**31)),
    }
    assert evaluate_expression(
        any_dialect, F.struct(to_float("x"), to_int("x")), cases
    ) == list(cases.values())


@given(texts=NUMBER_LIKE)
def test_numeric_parsing_matches_reference_parsers(spark, texts):
    texts = NUMERIC_STRINGS + texts
    parsed = evaluate_expression(spark, F.struct(to_float("x"), to_int("x")), texts)
    assert {text: repr(tuple(row)) for text, row in zip(texts, parsed)} == {
        text: repr((reference_parse_float(text), reference_parse_int(text)))
        for text in texts
    }


def test_literal_doubles_are_exact(spark):
    values = [0.1, 1 / 3, -1e-320, 1.7976931348623157e308, math.inf, -math.inf]
    assert spark.range(1).select(double_array(values)).first()[0] == values


def test_duration_parsing(any_dialect):
    cases = {
        "NA": (0, 0),
        "na": (None, None),
        None: (None, None),
        "22 Years 1 Months": (265, 265),
        "22 Years and 1 Months": (264, 265),
        "1 Year 2 Months": (2, 14),
        "5 Years": (None, 60),
        "x Years 2 Months": (None, 2),
        "3  Years 2 Months": (0, 38),
        "-1 Years 2 Months": (-10, 14),
        "200000000 Years 0 Months": (None, None),
        "9" * 30 + " Years 1 Months": (None, None),
    }
    expression = F.struct(positional_months(F.col("x")), worded_months(F.col("x")))
    assert evaluate_expression(any_dialect, expression, cases) == list(cases.values())


def test_lookups_match_exactly(any_dialect):
    assert evaluate_expression(
        any_dialect, class_code(F.col("x")), ["Good", "Poor", "poor", "Poor ", None]
    ) == [1, 3, 0, 0, 0]
    assert evaluate_expression(
        any_dialect, class_name(F.col("x")), [0, 2, None], "int"
    ) == [None, "Standard", None]
    assert evaluate_expression(any_dialect, lookup(F.col("x"), {}, -1), ["a"]) == [-1]


@pytest.mark.parametrize(
    ("replacement", "expected"),
    [("new", ["new", "fine", None]), (None, ["bad", "fine", None])],
)
def test_replace_where(spark, replacement, expected):
    replaced = replace_where(F.col("x"), F.col("x") == "bad", replacement)
    assert evaluate_expression(spark, replaced, ["bad", "fine", None]) == expected


def test_utc_wall_clock_ignores_session_time_zone(spark):
    # DST ends at 04:30 UTC on this day in the session time zone, so local time repeats.
    instants = [
        datetime(2024, 11, 3, hour, 0, 0, 1, tzinfo=timezone.utc) for hour in (4, 5)
    ]
    assert evaluate_expression(
        spark, to_utc_wall_clock(F.col("x")), instants, "timestamp"
    ) == [t.replace(tzinfo=None) for t in instants]


def test_payload_must_be_single_json_object(any_dialect):
    cases = {
        b'{"a": "1", "b": "2", "c": 3}': ("1", "2"),
        b' {"b":"x"}\n': (None, "x"),
        b"{}": (None, None),
        b'{"A": "1", "c": {"a": "2"}}': (None, None),
        b'{"a": "1", "a": "2", "b": "3", "b": null}': ("2", None),
        b'{"a": 1e2, "b" :12345678.50}': ("1e2", "12345678.50"),
        b'{"a": true, "b": -7}': ("true", "-7"),
        b'{"a":{"k":1.5}, "b":-0}': ('{"k":1.5}', "-0"),
        b'{"a": [1e2, "3", {"k": -0.50}], "b": "<1>"}': (
            '[1e2,"3",{"k":-0.50}]',
            "<1>",
        ),
        b'{"a": "1", "c": '
        + b"9" * 1500
        + b', "d": "'
        + b'\\"' * 20_000
        + b'"}': ("1", None),
        b'{"a": ": 1.5,", "b": "x\\": 2.5}"}': (": 1.5,", 'x": 2.5}'),
    }
    malformed = [
        None,
        b"",
        b"42",
        b"null",
        b'"a"',
        b'[{"a": "1"}]',
        b'{"a": "1"',
        b'{"a": "1"} x',
        b'{"a": "1"}]}',
    ]
    malformed += [
        b"{}{}",
        b"{},{}",
        b"{'a': 1}",
        b'{"a": NaN}',
        b'{"a": 01.5}',
        b'{"a": 1,}',
        b'{"a": "\xff"}',
    ]
    malformed += [b'{"a": "\\q, "b": "1"}', b'{"a": "tab\there"}']
    malformed += [
        b'{"a":"1"}],"items":[{"a":"2"}',
        b'{"a":"1"}],"items":[{"_seal":""},{"a":"2"}',
    ]
    malformed += [b'{"a":"1"},{"_end_of_payload":""}]}', b'{"a":"1"},{"_seal":""}]}']
    cases |= dict.fromkeys(malformed)

    parsed = evaluate_expression(
        any_dialect,
        parse_json_object(decode_payload(F.col("x")), ["a", "b"]),
        cases,
        "binary",
    )
    assert {payload: row and row[:2] for payload, row in zip(cases, parsed)} == cases


def test_corrupted_payload_parsing_matches_strict_parser(spark):
    valid = '{"a": "x\\n", "c": [1, {"d": null}], "b": -1.50e2}'
    texts = [
        valid[:i] + replacement + valid[i + 1 :]
        for i in range(len(valid))
        for replacement in ("", *'"{}[],:\\ 0.')
    ]

    def parse_strict(text):
        try:
            fields = json.loads(text, parse_float=str, parse_int=str)
        except ValueError:
            return None
        return fields.get("a"), fields.get("b")

    parsed = evaluate_expression(
        spark, parse_json_object(F.col("x"), ["a", "b"]), texts
    )
    assert {text: row and row[:2] for text, row in zip(texts, parsed)} == {
        text: parse_strict(text) for text in texts
    }


@given(cells=st.lists(st.none() | st.text(), min_size=50, max_size=50))
def test_payload_round_trips_arbitrary_text(spark, cells):
    payloads = create_local_dataframe(
        spark, [(cell,) for cell in cells], "x string"
    ).select(to_payload({"x": "Field"}).alias("x"))
    expected = [cell or "" for cell in cells]

    assert [json.loads(payload) for payload in column(payloads)] == [
        {"Field": cell} for cell in expected
    ]
    assert (
        column(
            payloads.select(
                parse_json_object(decode_payload(F.col("x")), ["Field"])["Field"]
            )
        )
        == expected
    )


def test_split_cells(spark):
    cases = {
        "a, b ,": ["a", " b ", None],
        '"a,b","",c\\': ["a,b", None, "c\\"],
        r'"say \"hi\"","\\"': ['say "hi"', "\\"],
        "," * 50_000: [None] * 50_001,
        '"open,b': None,
        'a"b,c': None,
        '"a" ,b': None,
        r'"a\"': None,
    }
    assert evaluate_expression(spark, split_cells(F.col("x")), cases) == list(
        cases.values()
    )


@pytest.mark.parametrize(
    ("kind", "cells"),
    [
        ("int", {"-5": -5, "5.0": None, " 5": None, "3000000000": None}),
        ("bigint", {"3000000000": 3_000_000_000, "9" * 19: None}),
        ("double", {"1e3": 1000.0, ".5": 0.5, "NaN": None, "1f": None}),
        (
            "date",
            {
                "2024-02-29": date(2024, 2, 29),
                "2025-02-29": None,
                "2025-1-1": None,
                "0000-01-01": None,
            },
        ),
    ],
)
def test_cast_cell_accepts_only_well_formed_values(any_dialect, kind, cells):
    assert evaluate_expression(any_dialect, cast_cell(F.col("x"), kind), cells) == list(
        cells.values()
    )
