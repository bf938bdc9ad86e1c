"""Streaming sinks: a single table, fan-out to several tables, ``foreachBatch`` and the console."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from creditgrove.execution import cached
from creditgrove.session import (
    get_shuffle_partitions,
    temporary_defaults,
    temporary_settings,
)
from creditgrove.sources.versioned import VersionedTable
from creditgrove.streaming.runner import IMMEDIATE_TRIGGER, build_stream_writer

View = Callable[[DataFrame], DataFrame]

CONSOLE_ROWS = 20
CONSOLE_INTERVAL = "10 seconds"

# State with an entry per request outgrows the heap. RocksDB keeps it on disk and checkpoints only the changelog.
_LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StateStoreConfig:
    """State store settings for a query. Neither can be changed after the query first starts.

    Attributes:
        large: Whether the state has an entry per request, rather than per hour or day.
        partitions: The number of state store partitions. Defaults to the session's shuffle partition count. If that is
            unset, large state uses Spark's default of 200 and small state uses one partition per core.
    """

    large: bool = False
    partitions: int | None = None


SMALL_STATE = StateStoreConfig()


def start_table(
    rows: DataFrame,
    path: str,
    checkpoint: str,
    every: str | None = None,
    *,
    table_format: str = "parquet",
    state: StateStoreConfig = SMALL_STATE,
) -> StreamingQuery:
    """Append a stream to a Parquet or Delta table. Both formats commit each batch atomically and exactly once."""
    return _start(
        rows,
        build_stream_writer(rows, checkpoint, every)
        .format(table_format)
        .option("path", path),
        state,
    )


def start_foreach_batch(
    rows: DataFrame,
    write_batch: Callable[[DataFrame, int], object],
    checkpoint: str,
    every: str | None = None,
    *,
    state: StateStoreConfig = SMALL_STATE,
) -> StreamingQuery:
    """Pass each batch's new or updated rows and its id to ``write_batch``, which must be idempotent on replay."""
    return _start(
        rows,
        build_stream_writer(rows, checkpoint, every, "update").foreachBatch(
            write_batch
        ),
        state,
    )


def start_fan_out(
    rows: DataFrame,
    transforms_by_path: Mapping[str, View],
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Compute each batch once, and append each transform's output to the ``VersionedTable`` at its path."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            for path, transform in transforms_by_path.items():
                VersionedTable(batch.sparkSession, path).write(
                    transform(batch), batch_id
                )

    return start_foreach_batch(rows, write_batch, checkpoint, every)


def start_console(
    rows: DataFrame,
    checkpoint: str,
    every: str | None = CONSOLE_INTERVAL,
    transform: View | None = None,
) -> StreamingQuery:
    """Print the first rows of each batch, after applying ``transform`` if given.

    Spark's built-in console sink collects a whole batch on the driver to print twenty rows. This sink fetches only
    the rows it prints.
    """

    def show_batch(batch: DataFrame, batch_id: int) -> None:
        print(f"Batch {batch_id}")
        (transform(batch) if transform else batch).show(CONSOLE_ROWS)

    return start_foreach_batch(rows, show_batch, checkpoint, every)


def start_table_and_console(
    table_df: DataFrame,
    console_df: DataFrame,
    console_transform: View,
    table_path: str,
    checkpoint: str,
    every: str | None = None,
    table_format: str = "parquet",
) -> dict[str, StreamingQuery]:
    """Append ``table_df`` to a table and print the transformed ``console_df``. Return the queries by sink name.

    Both may be the same stream. The sinks read their source independently, each with its own checkpoint, so a slow
    console never blocks the table. ``every`` is the console's trigger interval; table batches run back to back.
    """
    table_query = start_table(
        table_df,
        table_path,
        f"{checkpoint}/table",
        every and IMMEDIATE_TRIGGER,
        table_format=table_format,
    )
    try:
        return {
            "table": table_query,
            "console": start_console(
                console_df, f"{checkpoint}/console", every, console_transform
            ),
        }
    except Exception:
        table_query.stop()
        raise


def _start(
    rows: DataFrame, writer: DataStreamWriter, state: StateStoreConfig
) -> StreamingQuery:
    # A query copies the session's settings when it starts.
    spark = rows.sparkSession
    partitions_key = "spark.sql.shuffle.partitions"
    defaults = (
        _LARGE_STATE_SETTINGS
        if state.large
        else {partitions_key: str(get_shuffle_partitions(spark))}
    )
    overrides = {partitions_key: str(state.partitions)} if state.partitions else {}
    with temporary_defaults(spark, defaults), temporary_settings(spark, overrides):
        return writer.start()
