"""Numeric parsing of dirty strings and missing-value detection.

Functions that are applied to many columns take column names and build SQL strings. A SQL string needs one Py4J call,
whereas each Column API operator needs several.
"""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"[+-]?[0-9]++"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"

# Matches an optionally padded decimal with at least one digit. Captures the sign and the integer part.
_LENIENT_INT_PATTERN = (
    r"\A[\x00-\x20]*+([+-]?)(?=\.?[0-9])([0-9]*+)(?:\.[0-9]*+)?[\x00-\x20]*+\z"
)


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches the regex."""
    return text.rlike(rf"\A(?:{pattern})\z")


def to_float(name: str, allow_signed_nan: bool = False) -> Column:
    """Parse a string column as a 32-bit float. Accepts padding, an exponent, a type suffix, ``nan`` and ``inf``.

    Anything else, such as ``28_`` or ``1,250.00``, becomes null, as do ``+NaN`` and ``-NaN`` unless
    ``allow_signed_nan`` is set. A plain cast would accept signed NaN and hexadecimal numbers; rejecting them with
    substring checks is four times as fast as matching every value against a regex.
    """
    markers = ("x", "X") if allow_signed_nan else ("x", "X", "+N", "-N")
    reject_condition = " OR ".join(
        f"contains(`{name}`, '{marker}')" for marker in markers
    )
    return F.expr(f"IF({reject_condition}, NULL, try_cast(`{name}` AS float))")


def to_int(name: str) -> Column:
    """Parse a string column as an int, truncating toward zero. Exponents, invalid text and overflow yield null.

    Integers use a plain cast, guarded because it would also trim the DEL character. Other values fall back to a regex.
    """
    quoted_name = f"`{name}`"
    cast_sql = (
        f"IF(contains({quoted_name}, char(127)), NULL, try_cast({quoted_name} AS int))"
    )
    truncate_sql = f"try_cast(regexp_replace({quoted_name}, r'{_LENIENT_INT_PATTERN}', r'$1\\0$2') AS int)"
    return F.expr(
        f"coalesce({cast_sql}, IF({quoted_name} RLIKE r'{_LENIENT_INT_PATTERN}', {truncate_sql}, NULL))"
    )


def parse_strict_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse a string consisting only of an optional sign and ASCII digits."""
    return F.when(matches(text, INTEGER_PATTERN), text.try_cast(data_type))


def double_sql(value: float) -> str:
    """Return SQL that represents a double exactly, including infinities."""
    return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"


def double_array_sql(values: Iterable[float]) -> str:
    """Return SQL for an array of doubles. The values are parsed as one string literal and then constant-folded."""
    return f"CAST(split('{','.join(repr(float(value)) for value in values)}', ',') AS array<double>)"


def double_array(values: Iterable[float]) -> Column:
    """Return a literal array of doubles."""
    return F.expr(double_array_sql(values))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide, returning null on division by zero."""
    return F.try_divide(numerator, denominator)


def present_value(name: str) -> Column:
    """Cast the column to double and convert NaN to null, so that aggregates skip both."""
    return F.expr(f"nanvl(double(`{name}`), NULL)")


def null_count(columns: Sequence[str]) -> Column:
    """Count the columns that are null in each row."""
    return F.expr(sum_sql([f"int(`{name}` IS NULL)" for name in columns]))


def missing_count(columns: Sequence[str]) -> Column:
    """Count the columns that are null or NaN in each row."""
    return F.expr(sum_sql([f"int({_is_missing(name)})" for name in columns]))


def first_missing(columns: Sequence[str]) -> Column:
    """Return the name of the first column that is null or NaN, or null if there is none."""
    branches = " ".join(f"WHEN {_is_missing(name)} THEN '{name}'" for name in columns)
    return F.expr(f"CASE {branches} END")


def all_finite(columns: Sequence[str]) -> Column:
    """Check that none of the columns is null, NaN or infinite. Never returns null."""
    return F.expr(
        " AND ".join(
            f"`{name}` IS NOT NULL AND abs(double(`{name}`)) < double('inf')"
            for name in columns
        )
    )


def sum_sql(terms: Sequence[str]) -> str:
    """Return SQL that sums the terms from left to right, or ``0`` if there are none."""
    return " + ".join(terms) or "0"


def _is_missing(name: str) -> str:
    return f"(`{name}` IS NULL OR isnan(`{name}`))"
