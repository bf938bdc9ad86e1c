"""Streaming aggregations over requests, each upserted into its own table. They also work on batch DataFrames.

No watermark is set, so late messages are never dropped. Partial aggregation runs before the shuffle, so a skewed hour
or id is not a bottleneck, and the state has one entry per output row.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from creditgrove.functions.numbers import first_missing
from creditgrove.functions.times import sent_date
from creditgrove.operators.groups import latest_per_key
from creditgrove.operators.requests import has_request_id
from creditgrove.operators.sketches import extract_quartiles, sketch_quantiles
from creditgrove.schema import (
    FEATURES,
    NUMERIC_FEATURES,
    OFFSET_COLUMNS,
    PROBABILITY_COLUMNS,
    SEND_ORDER_COLUMNS,
)
from creditgrove.sources.versioned import KeyedTable
from creditgrove.streaming.sinks import StateStoreConfig, start_foreach_batch


@dataclass(frozen=True)
class Monitor:
    """A streaming aggregation, its upsert keys, and whether its state has an entry per request."""

    summarise: Callable[[DataFrame], DataFrame]
    keys: tuple[str, ...]
    large_state: bool = False

    def start(
        self,
        df: DataFrame,
        path: str,
        checkpoint: str,
        every: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start a query that upserts each micro-batch's updated aggregates into the table at ``path``."""
        table = KeyedTable(df.sparkSession, path, self.keys)
        state = StateStoreConfig(self.large_state, state_partitions)
        return start_foreach_batch(
            self.summarise(df), table.write, checkpoint, every, state=state
        )

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the current aggregates."""
        return KeyedTable(spark, path, self.keys).read()


def partition_counts(messages: DataFrame) -> DataFrame:
    """Return the message count and offset range per partition."""
    return messages.groupBy("partition_id").agg(
        _message_count(),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
    )


def sliding_fault_rate(decoded: DataFrame) -> DataFrame:
    """Return the rate of malformed or incomplete messages over six-hour windows that slide by one hour."""
    flags = decoded.select(
        "sent_at", "sound", first_missing(FEATURES).isNotNull().alias("has_gap")
    )
    counts = flags.groupBy(
        F.window("sent_at", "6 hours", "1 hour")["start"].alias("window_start")
    ).agg(
        _message_count(),
        F.count_if(~F.col("sound")).alias("unsound_count"),
        F.count_if(F.col("sound") & F.col("has_gap")).alias("incomplete_count"),
    )
    return counts.selectExpr(
        "*", "(unsound_count + incomplete_count) / message_count AS fault_rate"
    )


def daily_quartiles(decoded: DataFrame) -> DataFrame:
    """Estimate the quartiles of each numeric feature per send date. The state holds mergeable sketches, not values."""
    return extract_quartiles(
        sketch_quantiles(
            decoded.select(sent_date(), *NUMERIC_FEATURES),
            NUMERIC_FEATURES,
            by=["sent_date"],
        )
    )


def hourly_class_counts(scored: DataFrame) -> DataFrame:
    """Return the message count and mean confidence per send hour and predicted class."""
    return scored.groupBy(
        F.window("sent_at", "1 hour")["start"].alias("hour_start"), "prediction"
    ).agg(
        _message_count(),
        F.avg(F.greatest(*PROBABILITY_COLUMNS)).alias("mean_confidence"),
    )


def latest_predictions(scored: DataFrame) -> DataFrame:
    """Return the latest scores and the message count for each request id."""
    with_id = scored.where(has_request_id()).select(
        "request_id", *OFFSET_COLUMNS, "sent_at", "probability_3", "prediction"
    )
    return latest_per_key(with_id, ["request_id"], SEND_ORDER_COLUMNS, _message_count())


def _message_count() -> Column:
    return F.count("*").alias("message_count")


PARTITION_COUNTS = Monitor(partition_counts, ("partition_id",))
SLIDING_FAULT_RATE = Monitor(sliding_fault_rate, ("window_start",))
DAILY_QUARTILES = Monitor(daily_quartiles, ("sent_date", "column_name"))
HOURLY_CLASS_COUNTS = Monitor(hourly_class_counts, ("hour_start", "prediction"))
LATEST_PREDICTIONS = Monitor(latest_predictions, ("request_id",), large_state=True)
