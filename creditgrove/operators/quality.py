"""Data quality validation and column profiling for raw records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditgrove.functions.durations import is_valid_duration
from creditgrove.functions.numbers import all_finite, to_float
from creditgrove.operators.columns import (
    block_filter_pushdown,
    column_name_at,
    require_columns,
)
from creditgrove.operators.encoding import CodeBook
from creditgrove.schema import (
    CATEGORIES,
    HISTORY_PLACEHOLDER,
    NUMERIC_FEATURES,
    MODEL_COLUMNS,
    OCCUPATION_PLACEHOLDER,
    RECORD_TYPES,
    STRING_NUMERIC_FEATURES,
)

_PLACEHOLDERS = {
    "occupation": OCCUPATION_PLACEHOLDER,
    "credit_history_age": HISTORY_PLACEHOLDER,
}


def split_by_validity(
    records: DataFrame, codes: CodeBook
) -> tuple[DataFrame, DataFrame]:
    """Validate the model columns and split the records into valid and invalid DataFrames.

    Invalid records get a ``faults`` array with the ``column_name``, ``problem`` and ``raw_value`` of each error.
    """
    require_columns(records, RECORD_TYPES, "the record table")
    error_columns = {f"_{name}": _classify_error(name, codes) for name in MODEL_COLUMNS}
    validated = block_filter_pushdown(
        records.withColumns(error_columns), list(error_columns)
    )
    is_valid = F.coalesce(*error_columns).isNull()
    errors_sql = f"array_compact(array({', '.join(map(_validation_error_sql, MODEL_COLUMNS))})) AS faults"
    return validated.where(is_valid).drop(*error_columns), validated.where(
        ~is_valid
    ).selectExpr(*records.columns, errors_sql)


def _validation_error_sql(name: str) -> str:
    # A numeric column only fails validation when its value is missing, so there is no raw value to report.
    raw_value_sql = name if RECORD_TYPES[name] == "string" else "string(NULL)"
    return f"IF(_{name} IS NULL, NULL, struct('{name}' AS column_name, _{name} AS problem, {raw_value_sql} AS raw_value))"


def _classify_error(name: str, codes: CodeBook) -> Column:
    value = F.col(name)
    error_type = F.when(
        (
            F.nanvl(value, F.lit(None)).isNull()
            if RECORD_TYPES[name] == "double"
            else value.isNull()
        ),
        "null",
    )
    if name in _PLACEHOLDERS:
        error_type = error_type.when(value == _PLACEHOLDERS[name], "placeholder")
    if name in STRING_NUMERIC_FEATURES:
        error_type = error_type.when(
            F.nanvl(to_float(name), F.lit(None)).isNull(), "not_a_number"
        )
    if name in CATEGORIES:
        error_type = error_type.when(~codes.is_listed(name), "unlisted")
    if name == "credit_history_age":
        error_type = error_type.when(~is_valid_duration(value), "bad_duration")
    return error_type


def profile_measures(records: DataFrame, by: str) -> DataFrame:
    """Profile each numeric feature per group: count null, finite and unparseable values, and summarize the finite ones."""

    def parse_numeric(name: str) -> Column:
        # Null marks a missing value and NaN marks an unparseable string.
        value = F.col(name)
        if name in STRING_NUMERIC_FEATURES:
            return F.when(
                value.isNotNull(),
                F.coalesce(to_float(name).cast("double"), F.lit(float("nan"))),
            )
        return F.nanvl(value.cast("double"), F.lit(None))

    unpivoted = records.select(
        by,
        F.posexplode(F.array(*map(parse_numeric, NUMERIC_FEATURES))).alias(
            "slot", "value"
        ),
    )
    finite_value = F.when(all_finite(["value"]), F.col("value"))
    statistics = unpivoted.groupBy(by, "slot").agg(
        F.count("*").alias("total_rows"),
        (F.count("*") - F.count("value")).alias("null_rows"),
        F.count(finite_value).alias("finite_rows"),
        (F.count("value") - F.count(finite_value)).alias("unreadable_rows"),
        F.count_if(finite_value < 0).alias("negative_rows"),
        F.min(finite_value).alias("min_value"),
        F.max(finite_value).alias("max_value"),
        F.avg(finite_value).alias("mean_value"),
        F.stddev_samp(finite_value).alias("stddev_value"),
    )
    return statistics.select(
        by, column_name_at(NUMERIC_FEATURES), *statistics.columns[2:]
    )
