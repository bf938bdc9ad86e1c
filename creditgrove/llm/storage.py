"""Materialization of intermediate results."""

from pyspark.sql import DataFrame

from creditgrove.session import temporary_defaults
from creditgrove.sources.scratch import RotatingScratchSpace

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def materialize(
    df: DataFrame, name: str, scratch_space: RotatingScratchSpace | None = None
) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, so it is computed once and survives executor loss.

    Upstream shuffle files are no longer needed after the write, so Spark cleans them up immediately.
    If ``scratch_space`` is given, the table previously materialized through it is deleted too.
    """
    with temporary_defaults(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return (scratch_space or RotatingScratchSpace()).materialize(df, name)
