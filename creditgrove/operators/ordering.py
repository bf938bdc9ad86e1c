"""Ordered window operations that distribute skewed keys across tasks.

A standard window processes all rows of a key in one task. These operators use a bounded sample to detect skewed keys
and range-partition each into slices. The window runs per slice, and state is carried between slices through a
broadcast table with one row per slice. The input is read several times, so it should be a simple scan or a
materialized table.

Sort order is ascending with nulls first. Keys must not be null, and the ordering must have no ties within a key.
"""

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from creditgrove.operators.columns import block_filter_pushdown
from creditgrove.session import get_shuffle_partitions

# The carry-over tables have at most 1.5 rows per slice boundary, so this also limits the broadcast size.
MAX_CUTS = 20_000
SLICES_PER_TASK = 16
ROWS_PER_SLICE = 5_000_000
SAMPLES_PER_SLICE = 20
COPIES_PER_PIECE = 100_000

# Slice boundaries are serialized to JSON literals, and the default timestamp format would drop microseconds.
_MICROS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def with_nearest_non_null(
    rows: DataFrame,
    key: str,
    order: Sequence[str],
    earlier: Mapping[str, Column],
    later: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add each expression's nearest non-null value from the key's preceding (``earlier``) or following (``later``) rows."""
    sort_key = F.struct(*order)
    lookups = [(name, value, F.asc, F.max_by) for name, value in earlier.items()]
    lookups += [
        (name, value, F.desc, F.min_by) for name, value in (later or {}).items()
    ]

    slice_aggs, carry_exprs, window_exprs = [], {}, {}
    for name, value, direction, agg_func in lookups:
        slice_aggs.append(
            agg_func(value, F.when(value.isNotNull(), sort_key)).alias(f"_{name}")
        )
        carry_exprs[f"_{name}"] = F.last(f"_{name}", True).over(
            _preceding_rows_window([key], [direction("_slice")])
        )
        window_exprs[name] = F.last(value, True).over(
            _preceding_rows_window(
                [key, "_slice"], [direction(column) for column in order]
            )
        )

    joined = _apply_sliced_window(
        rows, key, order, window_exprs, slice_aggs, carry_exprs
    )
    return joined.withColumns(
        {name: F.coalesce(name, f"_{name}") for name in window_exprs}
    ).drop(*carry_exprs)


def with_preceding_sums(
    rows: DataFrame, key: str, order: Sequence[str], values: Mapping[str, Column]
) -> DataFrame:
    """Add each expression's cumulative sum per key, excluding the current row. A key's first row gets 0."""
    slice_aggs = [F.sum(value).alias(f"_{name}") for name, value in values.items()]
    carry_exprs = {
        f"_{name}": F.sum(f"_{name}").over(_preceding_rows_window([key], ["_slice"]))
        for name in values
    }
    window_exprs = {
        name: F.sum(value).over(_preceding_rows_window([key, "_slice"], order))
        for name, value in values.items()
    }

    joined = _apply_sliced_window(
        rows, key, order, window_exprs, slice_aggs, carry_exprs
    )
    return joined.withColumns(
        {name: F.zeroifnull(name) + F.zeroifnull(f"_{name}") for name in window_exprs}
    ).drop(*carry_exprs)


def collapse_duplicates(df: DataFrame) -> DataFrame:
    """Deduplicate rows, recording each row's occurrence count in ``copies``."""
    return df.groupBy(*df.columns).agg(F.count("*").alias("copies"))


def expand_duplicates(df: DataFrame, most_copies: int) -> DataFrame:
    """Reverse ``collapse_duplicates``. If a row has more copies than fit in one chunk, repartition the chunks first."""
    chunks = df.withColumn(
        "_start",
        F.explode(F.sequence(F.lit(0), F.col("copies") - 1, F.lit(COPIES_PER_PIECE))),
    )
    if most_copies > COPIES_PER_PIECE:
        chunks = chunks.repartition(
            get_shuffle_partitions(df.sparkSession), *chunks.columns
        )
    chunk_size = F.least(
        F.col("copies") - F.col("_start"), F.lit(COPIES_PER_PIECE)
    ).cast("int")
    return chunks.withColumn(
        "_copy", F.explode(F.array_repeat(F.lit(True), chunk_size))
    ).drop("copies", "_start", "_copy")


def _preceding_rows_window(
    keys: Sequence[str], order: Sequence[str | Column]
) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _apply_sliced_window(
    rows: DataFrame,
    key: str,
    order: Sequence[str],
    window_exprs: dict[str, Column],
    slice_aggs: Sequence[Column],
    carry_exprs: dict[str, Column],
) -> DataFrame:
    """Evaluate ``window_exprs`` per slice, and join ``carry_exprs`` computed over the other slices' ``slice_aggs``."""
    sliced, is_skewed = slice_skewed_keys(rows, key, order)
    carry_df = (
        sliced.where(is_skewed)
        .groupBy(key, "_slice")
        .agg(*slice_aggs)
        .withColumns(carry_exprs)
    )
    joined = sliced.withColumns(window_exprs).join(
        F.broadcast(carry_df), [key, "_slice"], "left"
    )
    return joined.select(*rows.columns, *window_exprs, *carry_exprs)


def slice_skewed_keys(
    rows: DataFrame, key: str, order: Sequence[str]
) -> tuple[DataFrame, Column]:
    """Return the rows with a ``_slice`` index, and a predicate that is true for skewed keys.

    The index is 0 for non-skewed keys and increases with the sort order within a skewed key.
    """
    row_count = max(rows.count(), 1)
    num_slices = min(
        max(
            SLICES_PER_TASK * get_shuffle_partitions(rows.sparkSession),
            row_count // ROWS_PER_SLICE,
        ),
        MAX_CUTS,
    )
    sort_key = F.struct(key, *order)
    sample = rows.select(sort_key.alias("position")).sample(
        min(num_slices * SAMPLES_PER_SLICE / row_count, 1.0), seed=0
    )

    sorted_sample = F.sort_array(F.collect_list("position"))
    bounds_df = sample.agg(
        F.filter(
            sorted_sample, lambda _, index: (index + 1) % SAMPLES_PER_SLICE == 0
        ).alias("cuts")
    )
    boundary_keys, bounds = bounds_df.select(
        F.col("cuts")[key], F.transform("cuts", lambda bound: F.to_json(bound, _MICROS))
    ).first()
    is_skewed = F.col(key).isin(
        [value for value, count in Counter(boundary_keys).items() if count > 1]
    )

    # Binary search for the number of boundaries at or before the row. Each level determines one bit of the index.
    slice_index = F.col("_slice")
    sliced = rows.withColumn("_slice", F.lit(0))
    for level in reversed(range(len(bounds).bit_length())):
        midpoints_json = f"[{','.join(bounds[2**level - 1 :: 2 ** (level + 1)])}]"
        midpoint = F.get(
            F.from_json(
                F.lit(midpoints_json), bounds_df.schema["cuts"].dataType, _MICROS
            ),
            slice_index,
        )
        sliced = sliced.withColumn(
            "_slice", 2 * slice_index + F.when(midpoint <= sort_key, 1).otherwise(0)
        )
    return (
        block_filter_pushdown(
            sliced.withColumn("_slice", F.when(is_skewed, slice_index).otherwise(0)),
            ["_slice"],
        ),
        is_skewed,
    )
