"""Value counts, modes and mode imputation. All columns are counted together in a single scan."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditgrove.execution import create_local_dataframe
from creditgrove.operators.columns import column_name_at, nan_as_null, numeric_columns
from creditgrove.operators.groups import find_skewed_keys

Mode = str | float


def value_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count the rows per column and value, including nulls. NaN is treated as null.

    Values of numeric columns are returned in ``number_value``, and all others in ``text_value``.
    """
    return _with_column_names(_count_values_by_slot(df, columns, by), columns, by)


def column_modes(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return each column's non-null mode (the smallest value on ties) and whether nulls outnumber it."""
    count = F.col("row_count")
    is_non_null = F.col("text_value").isNotNull() | F.col("number_value").isNotNull()
    sort_key = F.struct((-count).alias("rarity"), "text_value", "number_value")
    counts = _count_values_by_slot(df, columns, by)
    if not by:
        # Add a placeholder row per column so that every column is reported even for empty input.
        placeholders = create_local_dataframe(
            df.sparkSession, ((index,) for index in range(len(columns))), "slot int"
        )
        counts = counts.unionByName(placeholders.coalesce(1), allowMissingColumns=True)
    top_values = counts.groupBy(*by, "slot").agg(
        F.min(F.when(is_non_null, sort_key)).alias("best"),
        F.sum(F.when(~is_non_null, count)).alias("null_rows"),
    )
    modes = top_values.select(
        *by,
        "slot",
        F.col("best.text_value").alias("mode_text"),
        F.col("best.number_value").alias("mode_number"),
        F.zeroifnull(-F.col("best.rarity")).alias("mode_rows"),
        F.zeroifnull("null_rows").alias("null_rows"),
    )
    return _with_column_names(
        modes.withColumn("null_wins", F.col("null_rows") > F.col("mode_rows")),
        columns,
        by,
    )


def find_modes(
    df: DataFrame, columns: Sequence[str], null_competes: bool = True
) -> dict[str, Mode]:
    """Collect each column's mode for imputation. With ``null_competes``, omit columns where nulls outnumber the mode."""
    modes = column_modes(df, columns).where(
        "mode_rows > 0 AND NOT null_wins" if null_competes else "mode_rows > 0"
    )
    return {
        row.column_name: row.mode_number if row.mode_text is None else row.mode_text
        for row in modes.collect()
    }


def fill_missing(df: DataFrame, values: Mapping[str, Mode]) -> DataFrame:
    """Replace null and NaN with the value given for each column, preserving the column's type."""
    return df.na.fill(dict(values)) if values else df


def impute_mode(
    df: DataFrame, columns: Sequence[str] | None = None, null_competes: bool = True
) -> DataFrame:
    """Impute missing values in string and numeric columns with their modes. Any NaN not imputed becomes null."""
    columns = df.columns if columns is None else columns
    return fill_missing(
        nan_as_null(df, columns), find_modes(df, columns, null_competes)
    )


def impute_mode_by_key(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Impute missing values in numeric columns with the per-key mode, using the smallest value on ties.

    Non-skewed keys use a window function. Rows of the few skewed keys are never shuffled: their modes are computed
    with partial aggregation and broadcast, one row per key. Rows with a null key are not imputed.
    """
    df = nan_as_null(df, columns)
    is_skewed = F.col(key).isin(find_skewed_keys(df, key))
    key_window = Window.partitionBy(key)
    non_skewed_df = df.where(F.col(key).isNotNull() & ~is_skewed).withColumns(
        {
            f"_{name}": F.mode(F.col(name) + 0, deterministic=True).over(key_window)
            for name in columns
        }
    )
    skewed_modes = (
        column_modes(df.where(is_skewed), columns, by=[key])
        .groupBy(key)
        .pivot("column_name", list(columns))
        .agg(F.max("mode_number"))
        .toDF(key, *(f"_{name}" for name in columns))
    )
    skewed_df = df.where(F.col(key).isNull() | is_skewed).join(
        F.broadcast(skewed_modes), key, "left"
    )
    dtypes = dict(df.dtypes)
    imputed_columns = {
        name: F.expr(f"coalesce(`{name}`, CAST(`_{name}` AS {dtypes[name]}))")
        for name in columns
    }
    return (
        non_skewed_df.unionByName(skewed_df)
        .withColumns(imputed_columns)
        .select(*df.columns)
    )


def _count_values_by_slot(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    numeric_names = set(numeric_columns(df))
    stack_args = ", ".join(
        (
            f"{index}, string(NULL), nanvl(double(`{name}`), NULL) + 0"
            if name in numeric_names
            else f"{index}, string(`{name}`), double(NULL)"
        )
        for index, name in enumerate(columns)
    )
    stacked = df.selectExpr(
        *by, f"stack({len(columns)}, {stack_args}) AS (slot, text_value, number_value)"
    )
    return stacked.groupBy(*stacked.columns).agg(F.count("*").alias("row_count"))


def _with_column_names(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    remaining_columns = df.columns[len(by) + 1 :]
    return df.select(*by, column_name_at(columns), *remaining_columns)
