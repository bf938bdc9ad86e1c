"""Replace invalid category values with a donor value: the column's last value in a global ordering."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditgrove.functions.categories import replace_where
from creditgrove.functions.numbers import present_value
from creditgrove.operators.columns import unpivot_structs
from creditgrove.operators.encoding import CodeBook
from creditgrove.schema import OCCUPATION_PLACEHOLDER

Order = Sequence[Column | str]

REPAIRED_COLUMNS = ("occupation", "payment_behaviour")


def last_value(value: Column, order_by: Order, ignore_nulls: bool = True) -> Column:
    """Return an aggregate for the last row's value in ascending order, nulls first. Ties resolve to the greater value.

    Unlike an unpartitioned window, this needs no sort, and each task emits a single row.
    """
    sort_key = F.struct(*order_by, value.alias("_value"))
    return F.max(F.when(value.isNotNull(), sort_key) if ignore_nulls else sort_key)[
        "_value"
    ]


def repair_sentinel(
    df: DataFrame,
    column: str,
    sentinel: str,
    order_by: Order,
    valid_donor: bool = False,
) -> DataFrame:
    """Replace a sentinel with the column's last non-null value, which may be the sentinel itself.

    Set ``valid_donor`` to exclude the sentinel from the replacement candidates.
    """
    return _repair_from_last(
        df, column, F.col(column) == sentinel, order_by, valid_donor
    )


def repair_domain(
    df: DataFrame,
    column: str,
    allowed: Sequence[str],
    order_by: Order,
    valid_donor: bool = False,
) -> DataFrame:
    """Replace non-null values outside ``allowed``, choosing the replacement as ``repair_sentinel`` does."""
    return _repair_from_last(
        df,
        column,
        F.col(column).isNotNull() & ~F.col(column).isin(list(allowed)),
        order_by,
        valid_donor,
    )


def _repair_from_last(
    df: DataFrame, column: str, is_invalid: Column, order_by: Order, valid_donor: bool
) -> DataFrame:
    candidate = F.when(~is_invalid, F.col(column)) if valid_donor else F.col(column)
    replacement = df.agg(last_value(candidate, order_by)).first()[0]
    return df.withColumn(column, replace_where(F.col(column), is_invalid, replacement))


def donor_order() -> Order:
    """Return the sort keys for credit records: numeric age (missing ages first), then record ID."""
    return [present_value("age"), "record_id"]


def find_replacement_values(
    parsed_df: DataFrame, codes: CodeBook, listed_only: bool = False
) -> dict[str, str | None]:
    """Find both repaired columns' replacements in one scan. They may be invalid unless ``listed_only`` is set."""
    get_candidate = codes.listed_value if listed_only else F.col
    aggregations = (
        last_value(get_candidate(name), donor_order()).alias(name)
        for name in REPAIRED_COLUMNS
    )
    return parsed_df.agg(*aggregations).first().asDict()


def build_category_repairs(
    codes: CodeBook, replacements: Mapping[str, str | None]
) -> dict[str, Column]:
    """Return expressions, keyed by column name, that replace placeholder occupations and unknown payment behaviours."""
    return {
        name: replace_where(F.col(name), is_invalid, replacements[name])
        for name, is_invalid in _needs_repair(codes).items()
    }


def build_replacement_report(parsed_df: DataFrame, codes: CodeBook) -> DataFrame:
    """Report each repaired column's replacement value under three selection rules, and the affected row count."""
    order_by = donor_order()
    aggregations = [
        F.struct(
            last_value(F.col(name), order_by, ignore_nulls=False).alias("last_any"),
            last_value(F.col(name), order_by).alias("last_non_null"),
            last_value(codes.listed_value(name), order_by).alias("last_listed"),
            F.count_if(is_invalid).alias("rows_to_repair"),
        ).alias(name)
        for name, is_invalid in _needs_repair(codes).items()
    ]
    return unpivot_structs(parsed_df.agg(*aggregations))


def _needs_repair(codes: CodeBook) -> dict[str, Column]:
    return {
        "occupation": F.col("occupation") == OCCUPATION_PLACEHOLDER,
        "payment_behaviour": F.col("payment_behaviour").isNotNull()
        & ~codes.is_listed("payment_behaviour"),
    }
