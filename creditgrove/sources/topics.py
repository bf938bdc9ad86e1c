"""Message topics backed by Kafka, or by a Parquet directory when no broker is available.

Both publish binary ``key`` and ``value`` columns and return rows with the ``MESSAGE_TYPES`` schema.
"""

from dataclasses import dataclass
from datetime import datetime, timezone
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditgrove.functions.times import to_utc_wall_clock, timestamp_literal
from creditgrove.schema import MESSAGE_TYPES, to_ddl
from creditgrove.sources import files
from creditgrove.sources.tables import (
    BYTES_PER_BATCH,
    has_success_marker,
    stream_table,
    write_with_success_marker,
)

MESSAGES_PER_BATCH = 100_000_000

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = 2**33 - 1


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka`` connector. Readers skip expired offsets."""

    spark: SparkSession
    servers: str
    name: str

    def publish(self, messages: DataFrame) -> None:
        """Publish all messages, with tasks writing in parallel."""
        options = {"kafka.bootstrap.servers": self.servers, "topic": self.name}
        messages.select("key", "value").write.format("kafka").options(**options).save()

    def read(self) -> DataFrame:
        """Read all messages currently in the topic."""
        return from_kafka(
            self.spark.read.format("kafka").options(**self.reader_options()).load()
        )

    def stream(self) -> DataFrame:
        """Subscribe from the earliest offsets."""
        return self._subscribe(self.reader_options())

    def stream_from_latest(
        self, checkpoint: str, start_time: datetime | None = None
    ) -> DataFrame:
        """Subscribe from ``start_time`` or the latest offsets. The connector checkpoints the start offsets itself."""
        return self._subscribe(self.reader_options(start_time or "latest"))

    def unread(
        self, rows_read: Column, end_offsets: Column, latest_offsets: Column
    ) -> Column:
        """Return the total consumer lag across partitions. Both offset columns use the connector's JSON format."""
        offsets_schema = "map<string, map<string, bigint>>"
        consumed, latest = (
            F.from_json(offsets, offsets_schema)[self.name]
            for offsets in (end_offsets, latest_offsets)
        )
        lags = F.map_zip_with(
            latest,
            consumed,
            lambda _, latest_offset, offset: F.greatest(
                latest_offset - F.zeroifnull(offset), F.lit(0)
            ),
        )
        return F.aggregate(
            F.map_values(lags), F.lit(0).cast("bigint"), lambda acc, lag: acc + lag
        )

    def reader_options(self, start: str | datetime = "earliest") -> dict[str, str]:
        """Return connector options for reading from ``earliest``, ``latest`` or a UTC timestamp."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "failOnDataLoss": "false",
        }
        if isinstance(start, str):
            return options | {"startingOffsets": start}
        epoch_ms = round(start.replace(tzinfo=timezone.utc).timestamp() * 1000)
        return options | {
            "startingTimestamp": str(epoch_ms),
            "startingOffsetsByTimestampStrategy": "latest",
        }

    def _subscribe(self, options: dict[str, str]) -> DataFrame:
        reader = self.spark.readStream.format("kafka").options(
            maxOffsetsPerTrigger=MESSAGES_PER_BATCH, **options
        )
        return from_kafka(reader.load())


def from_kafka(records: DataFrame) -> DataFrame:
    """Map the Kafka connector's columns to the message schema."""
    return records.select(
        F.col("partition").cast("bigint").alias("partition_id"),
        F.col("offset").alias("msg_offset"),
        to_utc_wall_clock(F.col("timestamp")).alias("sent_at"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
    )


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a Parquet directory. Concurrent publishers are not supported."""

    spark: SparkSession
    path: str
    bytes_per_batch: int = BYTES_PER_BATCH

    def publish(self, messages: DataFrame) -> None:
        """Append all messages. Each task writes a new partition from offset 0, so offsets need no coordination."""
        max_partition_id = (
            self.read().agg(F.max("partition_id")).first()[0]
            if self._exists()
            else None
        )
        next_partition_id = 0 if max_partition_id is None else max_partition_id + 1
        self.replay(
            messages.select(
                (F.spark_partition_id().cast("bigint") + next_partition_id).alias(
                    "partition_id"
                ),
                F.monotonically_increasing_id()
                .bitwiseAND(_ROW_INDEX_MASK)
                .alias("msg_offset"),
                to_utc_wall_clock(F.current_timestamp()).alias("sent_at"),
                F.col("key").alias("msg_key"),
                F.col("value").alias("msg_value"),
            )
        )

    def replay(self, messages: DataFrame) -> None:
        """Append logged messages, preserving their partitions, offsets and timestamps."""
        messages.select(*MESSAGE_TYPES).write.parquet(self.path, mode="append")

    def read(self) -> DataFrame:
        """Read all messages currently in the topic."""
        return self.spark.read.schema(to_ddl(MESSAGE_TYPES)).parquet(self.path)

    def stream(self) -> DataFrame:
        """Subscribe from the earliest offsets, creating the directory if nothing has been published yet."""
        if not self._exists():
            files.ensure_directory(self.spark, self.path)
        return stream_table(self.spark, self.path, MESSAGE_TYPES, self.bytes_per_batch)

    def stream_from_latest(
        self, checkpoint: str, start_time: datetime | None = None
    ) -> DataFrame:
        """Subscribe from ``start_time`` or the latest offsets.

        Each partition starts at its first message sent at or after ``start_time``, or otherwise after its last message.
        These offsets are saved under ``checkpoint`` on the first run, so a restart skips no further messages.
        """
        messages = self.stream()
        offsets_path = f"{checkpoint}/start_offsets"
        if not has_success_marker(self.spark, offsets_path):
            start_offset = F.max("msg_offset") + 1
            if start_time is not None:
                start_offset = F.coalesce(
                    F.min(
                        F.when(
                            F.col("sent_at") >= timestamp_literal(start_time),
                            F.col("msg_offset"),
                        )
                    ),
                    start_offset,
                )
            write_with_success_marker(
                self.read()
                .groupBy("partition_id")
                .agg(start_offset.alias("start_offset")),
                offsets_path,
            )
        # Spark uses a broadcast join while the offset files are small, and a shuffle join otherwise.
        offsets_df = self.spark.read.schema(
            "partition_id bigint, start_offset bigint"
        ).parquet(offsets_path)
        is_unread = F.col("start_offset").isNull() | (
            F.col("msg_offset") >= F.col("start_offset")
        )
        return (
            messages.join(offsets_df, "partition_id", "left")
            .where(is_unread)
            .drop("start_offset")
        )

    def unread(
        self, rows_read: Column, end_offsets: Column, latest_offsets: Column
    ) -> Column:
        """Return the consumer lag as the current message count minus ``rows_read``, since messages never expire."""
        return self.read().count() - rows_read

    def _exists(self) -> bool:
        return files.exists(self.spark, self.path)


Topic = KafkaTopic | FolderTopic


def open_topic(spark: SparkSession, location: str) -> Topic:
    """Open ``kafka://host:port[,host:port]/name`` as a ``KafkaTopic`` and any other location as a ``FolderTopic``."""
    url = urlsplit(location)
    if url.scheme != "kafka":
        return FolderTopic(spark, location)
    topic_name = url.path.strip("/")
    if not url.netloc or not topic_name:
        raise ValueError(f"expected kafka://host:port/name, not {location}")
    return KafkaTopic(spark, url.netloc, topic_name)
