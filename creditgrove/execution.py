"""Spark execution helpers: caching, bounded collects and concurrent jobs."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar
from urllib.parse import unquote

import pyarrow as pa
from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from creditgrove.sources import files

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 4

# Spark's minimum split size. Tables with more bytes per core than this keep most cores busy without a shuffle.
REPARTITION_BYTES_PER_CORE = 2**22


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of the ``with`` block. Lineage is preserved, so lost blocks are recomputed."""
    if df.storageLevel != StorageLevel.NONE:
        yield df
        return
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect ``df`` to the driver, raising ``ValueError`` if it has more than ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"{description} has more than {limit:,} rows")
    return rows


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows. Uses Arrow, so reading it does not start a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def repartition_small_scan(df: DataFrame, scan: DataFrame | None = None) -> DataFrame:
    """Repartition a small file scan across all cores before expensive per-row work.

    Only shuffles if the scan has fewer partitions than cores and its files are small, since large files can also be
    packed into slightly fewer partitions than cores. A streaming DataFrame has no partition count, so it needs a batch
    ``scan`` of the same files.
    """
    spark, scan = df.sparkSession, scan or df
    num_cores = spark.sparkContext.defaultParallelism
    if scan.rdd.getNumPartitions() >= num_cores:
        return df
    total_bytes = sum(files.size(spark, unquote(uri)) for uri in scan.inputFiles())
    return (
        df.repartition(num_cores)
        if total_bytes <= num_cores * REPARTITION_BYTES_PER_CORE
        else df
    )


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run an independent Spark job for each item on a bounded thread pool and return the results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent Spark jobs concurrently and return their results in input order."""
    return map_concurrently(spark, lambda job: job(), jobs)
