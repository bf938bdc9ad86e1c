"""Prediction table maintenance: inspection, compaction, reconciliation, backfills and upserts."""

from datetime import date

from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditgrove.functions.times import sent_date
from creditgrove.models.base import SCORE_COLUMNS, Forest
from creditgrove.operators.columns import preview
from creditgrove.operators.groups import latest_per_key
from creditgrove.operators.requests import has_request_id
from creditgrove.schema import OFFSET_COLUMNS, SEND_ORDER_COLUMNS
from creditgrove.sources.tables import (
    read_table,
    overwrite_partitions,
    require_plain_parquet,
)
from creditgrove.sources.versioned import KeyedTable
from creditgrove.streaming.scoring import score_messages


def show_table(
    spark: SparkSession, table: str, rows: int = 20, table_format: str = "parquet"
) -> DataFrame:
    """Print the output of ``inspect_table`` and return the full snapshot with ML vectors converted to arrays."""
    inspect_table(spark, table, rows, table_format).show(rows, truncate=False)
    snapshot = read_table(spark, table, table_format)
    vector_columns = [
        field.name for field in snapshot.schema if isinstance(field.dataType, VectorUDT)
    ]
    return snapshot.withColumns(
        {name: vector_to_array(F.col(name)) for name in vector_columns}
    )


def inspect_table(
    spark: SparkSession, table: str, rows: int = 20, table_format: str = "parquet"
) -> DataFrame:
    """Return the latest rows of the current snapshot, numbered from 1, each with the snapshot's total row count.

    Tables with another schema, such as plain Spark ML predictions, have no sort key and yield arbitrary rows unchanged.
    """
    snapshot = read_table(spark, table, table_format)
    if not {*SEND_ORDER_COLUMNS, "request_id", *SCORE_COLUMNS} <= set(snapshot.columns):
        return preview(snapshot, rows)
    latest = preview(snapshot, rows, [F.desc(name) for name in SEND_ORDER_COLUMNS])
    sorted_rows = F.sort_array(
        F.collect_list(F.struct(*SEND_ORDER_COLUMNS, "request_id", *SCORE_COLUMNS)),
        asc=False,
    )
    return latest.select(F.posexplode(sorted_rows).alias("place", "row")).select(
        (F.col("place") + 1).alias("row_no"),
        *(
            f"row.{name}"
            for name in (
                "partition_id",
                "msg_offset",
                "sent_at",
                "request_id",
                *SCORE_COLUMNS,
            )
        ),
        F.lit(snapshot.count()).cast("bigint").alias("table_rows"),
    )


def store_by_day(scored: DataFrame, table: str) -> DataFrame:
    """Write scored messages, overwriting only the affected ``sent_date`` partitions, and return the table."""
    return overwrite_partitions(
        scored.withColumn("sent_date", sent_date()), table, "sent_date"
    )


def compact_table(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Compact the small files of a streamed Parquet table into a few per date partition, and return the new table.

    The source is never modified, so an interrupted compaction can safely be rerun.
    """
    return store_by_day(_read_for_rewrite(spark, source, target), target)


def reconcile_table(
    messages: DataFrame, forest: Forest, source: str, target: str
) -> DataFrame:
    """Rewrite a Parquet prediction table with exactly one row per topic message, and return the new table.

    Only missing messages are scored. Existing rows are deduplicated and kept even if the topic no longer retains them.
    ``rows_before`` is each message's source row count. The source is never modified, so it is safe to interrupt a run.
    """
    existing = _read_for_rewrite(messages.sparkSession, source, target).drop(
        "rows_before"
    )
    deduplicated = latest_per_key(
        existing, OFFSET_COLUMNS, SCORE_COLUMNS, F.count("*").alias("rows_before")
    )
    missing = messages.join(
        existing.select(*OFFSET_COLUMNS), list(OFFSET_COLUMNS), "left_anti"
    )
    backfilled = score_messages(missing, forest).withColumn(
        "rows_before", F.lit(0).cast("bigint")
    )
    return store_by_day(
        deduplicated.unionByName(backfilled, allowMissingColumns=True), target
    )


def rescore_days(
    predictions: DataFrame, table: str, forest: Forest, first: date, last: date
) -> DataFrame:
    """Rescore an inclusive date range of ``predictions`` and overwrite those partitions of ``table``.

    Other date partitions are pruned from the scan. Returns the full updated table.
    """
    to_rescore = predictions.where(F.col("sent_date").between(first, last))
    return store_by_day(forest.score(to_rescore).select(*to_rescore.columns), table)


class CurrentClassTable:
    """A table of the current predicted class for each request id. Null and empty ids are excluded."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = KeyedTable(
            spark, path, ["request_id"], "request_id string, prediction int"
        )

    def merge_messages(self, scored: DataFrame) -> int:
        """Upsert the class of each id's latest scored message. Returns the new version."""
        keyed = scored.where(has_request_id()).select(
            "request_id", *SEND_ORDER_COLUMNS, "prediction"
        )
        return self.table.write(
            latest_per_key(keyed, ["request_id"], SEND_ORDER_COLUMNS)
        )

    def merge_requests(self, scored: DataFrame) -> int:
        """Upsert the highest class for each id, since scored requests are unordered. Returns the new version."""
        keyed = scored.where(has_request_id())
        return self.table.write(
            keyed.groupBy("request_id").agg(F.max("prediction").alias("prediction"))
        )

    def describe_merge(self, version: int) -> DataFrame:
        """Return the table as of ``version``, with each id's ``previous_prediction`` and merge ``action``."""
        previous = self.table.read(version - 1).withColumnRenamed(
            "prediction", "previous_prediction"
        )
        new = F.col("prediction")
        old = F.col("previous_prediction")
        action = (
            F.when(new.isNull(), "kept")
            .when(old.isNull(), "inserted")
            .when(new == old, "confirmed")
        )
        return previous.join(
            self.table.read_version(version), "request_id", "full"
        ).select(
            "request_id",
            F.coalesce(new, old).alias("prediction"),
            old,
            action.otherwise("updated").alias("action"),
        )


def _read_for_rewrite(spark: SparkSession, source: str, target: str) -> DataFrame:
    if source.rstrip("/") == target.rstrip("/"):
        raise ValueError("a table cannot be rewritten onto itself")
    require_plain_parquet(spark, source)
    # Different runs may have added different metadata columns, so merge schemas to keep them all.
    return spark.read.parquet(source, mergeSchema=True)
