"""Path-based tables: Parquet by default, or Delta if its connector is installed."""

import posixpath
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from creditgrove.execution import repartition_small_scan
from creditgrove.schema import to_ddl
from creditgrove.sources import files

# A stream that starts with a large backlog processes it in micro-batches of this size.
BYTES_PER_BATCH = 64 * 2**30

SUCCESS_MARKER = "_SUCCESS"


def read_table(
    spark: SparkSession, path: str, table_format: str = "parquet"
) -> DataFrame:
    """Read the table's current snapshot. For a table written by a streaming sink, only committed files are read."""
    return spark.read.format(table_format).load(path)


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write a Parquet table and read it back."""
    df.write.parquet(path, mode=mode)
    return _read_back(df, path)


def write_with_success_marker(
    df: DataFrame, path: str, partition_by: str | None = None
) -> None:
    """Write a Parquet directory followed by its ``_SUCCESS`` marker, overwriting any earlier partial output."""
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    writer.parquet(path, mode="overwrite", partitionBy=partition_by)


def has_success_marker(spark: SparkSession, path: str) -> bool:
    """Return whether the directory has the ``_SUCCESS`` marker of a completed write."""
    return files.exists(spark, f"{path}/{SUCCESS_MARKER}")


def require_plain_parquet(spark: SparkSession, path: str) -> None:
    """Raise ``ValueError`` if the path is a Delta table.

    A Delta directory includes logically deleted files, and writes that bypass the transaction log would corrupt it.
    """
    if files.exists(spark, f"{path}/_delta_log"):
        raise ValueError(
            f"{path} is a Delta table; this job only works on Parquet tables"
        )


def overwrite_partitions(df: DataFrame, path: str, partition_by: str) -> DataFrame:
    """Overwrite only the partitions present in ``df`` (dynamic partition overwrite) and return the full table.

    Rows are rebalanced first: a small partition becomes one file, and a large one is split across tasks.
    """
    require_plain_parquet(df.sparkSession, path)
    writer = df.hint("rebalance", partition_by).write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(path, mode="overwrite", partitionBy=partition_by)
    return _read_back(df, path)


def stream_table(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str],
    bytes_per_batch: int | None = BYTES_PER_BATCH,
) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a stream with an explicit schema.

    Each micro-batch reads whole files up to ``bytes_per_batch``, and always at least one. Pass None to read all
    available files.
    """
    rate_limit_options = (
        {"maxBytesPerTrigger": bytes_per_batch} if bytes_per_batch else {}
    )
    reader = spark.readStream.schema(to_ddl(types)).options(**rate_limit_options)
    if not files.is_file(spark, path):
        return reader.parquet(path)
    # The streaming file source rejects a file path, but accepts a glob that matches only that file.
    parent_dir, file_name = posixpath.split(path)
    return repartition_small_scan(
        reader.parquet(posixpath.join(parent_dir, f"{{{file_name}}}")),
        spark.read.schema(to_ddl(types)).parquet(path),
    )


def _read_back(df: DataFrame, path: str) -> DataFrame:
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
