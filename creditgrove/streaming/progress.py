"""Persistent progress records for every micro-batch, and a report of each sink's lag behind its topic.

Records are stored with each sink's checkpoint. They survive restarts, and other jobs can read them while the sinks run.
"""

import json
import posixpath
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Event
from uuid import UUID

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import listener

from creditgrove.execution import create_local_dataframe
from creditgrove.functions.numbers import safe_divide
from creditgrove.sources import files
from creditgrove.sources.topics import Topic

_PROGRESS_SCHEMA = "sink string, batch_id bigint, input_rows bigint, seconds double, end_offsets string, latest_offsets string"
_LISTENER_TIMEOUT_SECONDS = 60


@contextmanager
def recording_batches(spark: SparkSession, checkpoint: str) -> Iterator[None]:
    """Record batch progress for queries that run within the block and checkpoint to ``checkpoint/<sink>``."""
    recorder = _ProgressRecorder(spark, checkpoint)
    spark.streams.addListener(recorder)
    try:
        yield
    finally:
        recorder.await_last_records()
        spark.streams.removeListener(recorder)


def build_batch_report(topic: Topic, checkpoint: str) -> DataFrame:
    """Return the input row count, duration, throughput and backlog for each sink and recorded batch.

    The backlog is the number of rows still unread after that batch, measured against a folder's current contents or
    the broker's latest offsets at the time. In a sink's last row it gives the sink's lag, and ``backlog_seconds``
    estimates the time to catch up at that batch's throughput.
    """
    spark = topic.spark
    progress_dirs = files.find(topic.spark, f"{checkpoint}/*/batches")
    records = (
        spark.read.schema(_PROGRESS_SCHEMA).json(progress_dirs)
        if progress_dirs
        else create_local_dataframe(spark, [], _PROGRESS_SCHEMA)
    )
    rows_read = F.sum("input_rows").over(Window.partitionBy("sink").orderBy("batch_id"))
    backlog = topic.unread(rows_read, F.col("end_offsets"), F.col("latest_offsets"))
    metrics = {
        "rows_per_second": safe_divide("input_rows", "seconds"),
        "backlog_rows": backlog,
        "backlog_seconds": safe_divide(backlog * F.col("seconds"), "input_rows"),
    }
    return records.withColumns(metrics).drop("end_offsets", "latest_offsets")


class _ProgressRecorder(listener.StreamingQueryListener):
    def __init__(self, spark: SparkSession, checkpoint: str) -> None:
        self._session = spark
        self._checkpoint = checkpoint
        self._folders: dict[UUID, str] = {}
        self._ended: dict[UUID, Event] = {}

    def onQueryStarted(self, event: listener.QueryStartedEvent) -> None:
        for metadata_path in files.find(
            self._session, f"{self._checkpoint}/*/metadata"
        ):
            if str(event.id) in files.read_text(self._session, metadata_path):
                self._folders[event.runId], self._ended[event.runId] = (
                    posixpath.dirname(metadata_path),
                    Event(),
                )

    def onQueryProgress(self, event: listener.QueryProgressEvent) -> None:
        progress = event.progress
        if (
            checkpoint_dir := self._folders.get(progress.runId)
        ) and "addBatch" in progress.durationMs:
            record = {
                "sink": posixpath.basename(checkpoint_dir),
                "batch_id": progress.batchId,
                "input_rows": progress.numInputRows,
                "seconds": progress.durationMs["triggerExecution"] / 1000,
                "end_offsets": progress.sources[0].endOffset,
                "latest_offsets": progress.sources[0].latestOffset,
            }
            # A batch that is replayed after a crash overwrites its own record.
            files.write_text(
                self._session,
                f"{checkpoint_dir}/batches/{progress.batchId}.json",
                json.dumps(record),
            )

    def onQueryTerminated(self, event: listener.QueryTerminatedEvent) -> None:
        if event.runId in self._ended:
            self._ended[event.runId].set()

    def await_last_records(self) -> None:
        """Wait for each query's termination event.

        Events arrive in order on another thread, so a query's records are complete once that event is received.
        """
        for terminated in self._ended.values():
            terminated.wait(_LISTENER_TIMEOUT_SECONDS)
