"""Parsing of credit history duration strings into months."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from creditgrove.functions.numbers import matches, parse_strict_integer
from creditgrove.schema import HISTORY_PLACEHOLDER


def positional_months(text: Column) -> Column:
    """Parse years from the first two tokens and months from the next two, matching how deployed models were trained.

    ``22 Years 1 Months`` yields 265, but ``22 Years and 1 Months`` yields 264 because its fourth token is not a unit.
    Text with fewer than four tokens yields null, except for the placeholder, which yields 0.
    """
    tokens = F.split(text, " ")

    def parse_amount(index: int, unit: str) -> Column:
        has_unit = F.get(tokens, index + 1).contains(unit)
        return F.when(has_unit, parse_strict_integer(F.get(tokens, index))).when(
            ~has_unit, 0
        )

    return _default_placeholder_to_zero(
        _total_months(parse_amount(0, "Years"), parse_amount(2, "Months")), text
    )


def worded_months(text: Column) -> Column:
    """Parse each number by the unit after it, ignoring case and position. Returns null if neither unit is found."""
    years, months = (
        F.regexp_extract(text, rf"(?i)(?<![0-9])([0-9]++) ++{unit}", 1)
        for unit in ("year", "month")
    )
    total = _total_months(
        *(F.concat(F.lit("0"), digits).try_cast("bigint") for digits in (years, months))
    )
    return _default_placeholder_to_zero(
        F.when(F.concat(years, months) != "", total), text
    )


def parse_duration_months(text: Column, positional: bool = True) -> Column:
    """Parse a duration into months, either by token position or by unit keyword."""
    return positional_months(text) if positional else worded_months(text)


def is_valid_duration(text: Column) -> Column:
    """Check whether the text exactly matches either of the export's two expected duration formats."""
    return matches(text, "[0-9]+ Years (?:and )?[0-9]+ Months")


def _total_months(years: Column, months: Column) -> Column:
    return F.try_add(F.try_multiply(years, F.lit(12)), months).try_cast("int")


def _default_placeholder_to_zero(months: Column, text: Column) -> Column:
    return F.coalesce(months, F.when(text == HISTORY_PLACEHOLDER, 0))
