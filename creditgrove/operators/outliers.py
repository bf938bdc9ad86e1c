"""Outlier removal with Tukey's fences: a value is kept if it lies in [Q1 - 1.5 * IQR, Q3 + 1.5 * IQR].

Computing fences takes several passes over the selected columns, so expensive inputs should be materialized first.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditgrove.execution import create_local_dataframe
from creditgrove.functions.numbers import double_sql, double_array, present_value
from creditgrove.operators.columns import (
    block_filter_pushdown,
    column_name_at,
    numeric_columns,
    with_parameters,
)
from creditgrove.operators.quantiles import QuantileSearch, complete, quantiles, refine

QUARTILES = (0.25, 0.75)
FENCE_FACTOR = 1.5


@dataclass(frozen=True)
class Fence:
    """A column's quartiles and inclusive bounds. A fence with undefined bounds rejects every value."""

    column: str
    q1: float | None = None
    q3: float | None = None
    lower: float | None = None
    upper: float | None = None

    @classmethod
    def around(
        cls,
        column: str,
        quartiles: Sequence[float] | None,
        factor: float = FENCE_FACTOR,
    ) -> "Fence":
        """Build a fence from Q1 and Q3. Its bounds are undefined if they are missing or both the same infinity."""
        if quartiles is None:
            return cls(column)
        q1, q3 = quartiles
        margin = factor * (q3 - q1)
        return (
            cls(column, q1, q3)
            if math.isnan(margin)
            else cls(column, q1, q3, q1 - margin, q3 + margin)
        )

    @property
    def quartiles(self) -> list[float] | None:
        """Both quartiles, or None for a column without values."""
        return None if self.q1 is None else [self.q1, self.q3]

    @property
    def limits(self) -> tuple[float, float]:
        """The lower and upper bounds, or an empty range if they are undefined."""
        return (math.inf, -math.inf) if self.lower is None else (self.lower, self.upper)


@dataclass(frozen=True)
class TrimStep:
    """The fences applied in one trimming iteration, with its input and output row counts."""

    fences: list[Fence]
    rows_in: int
    rows_out: int


def filter_between(df: DataFrame, name: str, lower: float, upper: float) -> DataFrame:
    """Keep the rows whose value lies within the inclusive bounds. Rows with null or NaN are always dropped."""
    return filter_within_fences(df, [Fence(name, lower=lower, upper=upper)])


def is_within_fences(fences: Sequence[Fence]) -> Column:
    """Return a predicate that is true for rows within all fences, and false or null otherwise."""
    return F.expr(
        " AND ".join(
            _between_sql(fence.column, *map(double_sql, fence.limits))
            for fence in fences
        )
        or "true"
    )


def filter_within_fences(df: DataFrame, fences: Sequence[Fence]) -> DataFrame:
    """Keep the rows that lie within all fences."""
    return df.where(is_within_fences(fences))


def independent_fences(
    df: DataFrame,
    names: Sequence[str],
    relative_error: float = 0.0,
    factor: float = FENCE_FACTOR,
) -> list[Fence]:
    """Compute each column's fence from the unfiltered input, so that column order does not matter."""
    quartiles_by_column = quantiles(df, names, QUARTILES, relative_error)
    return [
        Fence.around(name, quartiles, factor)
        for name, quartiles in quartiles_by_column.items()
    ]


def sequential_fences(
    df: DataFrame,
    names: Sequence[str],
    relative_error: float = 0.0,
    factor: float = FENCE_FACTOR,
) -> list[Fence]:
    """Compute each column's fence from the rows within all preceding fences.

    Processing columns one at a time would cost at least one scan each. Instead, every pass refines all unconverged
    columns, each over the rows within the current estimates of the preceding fences. A column converges once its
    quartiles are computed under estimates that proved correct. Small changes to a fence affect few rows, so only a few
    passes are needed.
    """
    values_df = df.select(*names)
    fences = _unbounded_fences(names)
    num_converged = 0
    searches = {name: QuantileSearch(QUARTILES, relative_error) for name in names}
    while num_converged < len(fences):
        refine(
            _with_fences_passed(values_df, fences, _settled=num_converged),
            searches,
            ("int(_settled)", "_passed"),
        )
        estimates_valid = True
        for index, estimate in enumerate(fences[num_converged:], start=num_converged):
            search = searches[estimate.column]
            fences[index] = Fence.around(estimate.column, search.values, factor)
            if estimates_valid and search.found:
                num_converged += 1
            estimates_valid = (
                estimates_valid and search.found and fences[index] == estimate
            )
    return fences


def remove_outliers(
    df: DataFrame,
    names: Sequence[str] | None = None,
    relative_error: float = 0.01,
    factor: float = FENCE_FACTOR,
    sequential: bool = True,
) -> DataFrame:
    """Drop rows with an outlier or missing value in any of the given columns (all numeric columns by default)."""
    compute_fences = sequential_fences if sequential else independent_fences
    return filter_within_fences(
        df,
        compute_fences(
            df, numeric_columns(df) if names is None else names, relative_error, factor
        ),
    )


def trim_until_stable(
    df: DataFrame, names: Sequence[str], max_steps: int = 10
) -> tuple[DataFrame, list[TrimStep]]:
    """Apply exact independent fences until no rows are dropped, up to ``max_steps``. Return the retained rows and steps.

    Each step's search starts from the previous step's quartiles, and its first pass also counts the retained rows.
    """
    searches = {name: QuantileSearch(QUARTILES) for name in names}
    combined_fences = _unbounded_fences(names)
    steps: list[TrimStep] = []
    trimmed_df, rows_in = df, df.count()
    for _ in range(max_steps):
        complete(trimmed_df, searches)
        fences = [
            Fence.around(name, search.values) for name, search in searches.items()
        ]
        combined_fences = list(map(_intersect_fences, combined_fences, fences))
        trimmed_df = _with_fences_passed(df, combined_fences).where(
            F.col("_passed") == len(names)
        )
        refine(trimmed_df, searches)
        rows_out = searches[names[0]].count
        steps.append(TrimStep(fences, rows_in, rows_out))
        if rows_out == rows_in:
            break
        rows_in = rows_out
    return filter_within_fences(df, combined_fences), steps


def get_rejected_rows(df: DataFrame, fences: Sequence[Fence]) -> DataFrame:
    """Return rows that violate a fence, with the first violation's ``column_name``, ``measure_value`` and ``reason``.

    The reason is ``missing``, ``low`` or ``high``.
    """
    return (
        _with_rejection_reasons(df, fences)
        .where(F.col("_passed") < len(fences))
        .drop("_passed")
    )


def build_fence_funnel(df: DataFrame, fences: Sequence[Fence]) -> DataFrame:
    """Return one row per fence, in order, with its bounds, input and output row counts, and rejections by reason."""
    count_rows = (
        _with_rejection_reasons(df, fences)
        .groupBy("column_name", "reason")
        .count()
        .collect()
    )
    counts = {(name, reason): count for name, reason, count in count_rows}
    steps, rows_in = [], sum(counts.values())
    for step_no, fence in enumerate(fences, start=1):
        rejected_counts = [
            counts.get((fence.column, reason), 0)
            for reason in ("missing", "low", "high")
        ]
        rows_out = rows_in - sum(rejected_counts)
        steps.append(
            (
                step_no,
                fence.column,
                fence.q1,
                fence.q3,
                fence.lower,
                fence.upper,
                rows_in,
                *rejected_counts,
                rows_out,
            )
        )
        rows_in = rows_out
    return create_local_dataframe(
        df.sparkSession,
        steps,
        "step_no int, column_name string, q1 double, q3 double, lower_fence double, upper_fence double, "
        "rows_in bigint, rows_missing bigint, rows_low bigint, rows_high bigint, rows_out bigint",
    )


def _with_rejection_reasons(df: DataFrame, fences: Sequence[Fence]) -> DataFrame:
    """Add the columns of ``get_rejected_rows`` to all rows. ``column_name`` is null for rows within all fences."""
    names = [fence.column for fence in fences]
    checked = _with_fences_passed(block_filter_pushdown(df, names), fences)
    value = F.get(F.array(*map(present_value, names)), "_passed").alias("measure_value")
    lower = F.get(double_array(fence.limits[0] for fence in fences), "_passed")
    reason = (
        F.when(F.isnull("measure_value"), "missing")
        .when(F.col("measure_value") < lower, "low")
        .otherwise("high")
    )
    return checked.select("*", column_name_at(names, "_passed"), value).withColumn(
        "reason", reason
    )


def _with_fences_passed(
    df: DataFrame, fences: Sequence[Fence], **parameters: float
) -> DataFrame:
    """Add ``_passed``: the number of fences a row passes before its first violation."""
    bounds, when_clauses = {}, []
    for index, fence in enumerate(fences):
        bounds[f"_lower{index}"], bounds[f"_upper{index}"] = fence.limits
        when_clauses.append(
            f"WHEN ({_between_sql(fence.column, f'_lower{index}', f'_upper{index}')}) IS NOT TRUE THEN {index}"
        )
    passed_sql = f"CASE {' '.join(when_clauses)} ELSE {len(fences)} END AS _passed"
    return with_parameters(df, bounds | parameters).select(
        *df.columns, *parameters, F.expr(passed_sql)
    )


def _between_sql(name: str, lower: str, upper: str) -> str:
    # Spark orders NaN above all other values, so it fails even an infinite upper bound.
    return f"`{name}` >= {lower} AND `{name}` <= {upper}"


def _unbounded_fences(names: Sequence[str]) -> list[Fence]:
    return [Fence(name, lower=-math.inf, upper=math.inf) for name in names]


def _intersect_fences(first: Fence, second: Fence) -> Fence:
    lower_bounds, upper_bounds = zip(first.limits, second.limits)
    return Fence(first.column, lower=max(lower_bounds), upper=min(upper_bounds))
