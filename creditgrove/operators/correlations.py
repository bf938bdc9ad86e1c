"""Pairwise Pearson correlations between columns."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditgrove.execution import create_local_dataframe
from creditgrove.functions.numbers import double_sql


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the correlation of each column pair, or null if either column is constant. Values must be finite.

    Each task aggregates its rows into a small covariance matrix. Columns are min-max scaled to [0, 1] first, which
    preserves correlations but prevents Spark ML from treating a column of very small values as constant.
    """
    row_count, *ranges = df.selectExpr(
        "count(*)", *(f"array(min(`{name}`), max(`{name}`))" for name in columns)
    ).first()
    non_constant = {
        name: (low, high) for name, (low, high) in zip(columns, ranges) if low != high
    }
    correlations = {}
    if len(non_constant) > 1:
        scaled = (
            f"(`{name}` - {double_sql(low)}) / {double_sql(high - low)}"
            for name, (low, high) in non_constant.items()
        )
        vectors = df.select(
            array_to_vector(F.expr(f"array({', '.join(scaled)})")).alias("vector")
        )
        matrix = Correlation.corr(vectors, "vector").first()[0].toArray()
        correlations = {
            (a, b): float(matrix[i, j])
            for (i, a), (j, b) in combinations(enumerate(non_constant), 2)
        }
    return create_local_dataframe(
        df.sparkSession,
        (
            (a, b, row_count, correlations.get((a, b)))
            for a, b in combinations(columns, 2)
        ),
        "column_a string, column_b string, row_count bigint, correlation double",
    )
