"""Helpers for starting and supervising streaming queries.

Every ``start_*`` function in this package takes ``every``: a trigger interval such as ``"10 seconds"`` to keep running,
or None to process all available data and then stop.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

IMMEDIATE_TRIGGER = "0 seconds"
_POLL_SECONDS = 0.1


def build_stream_writer(
    df: DataFrame, checkpoint: str, every: str | None, output_mode: str = "append"
) -> DataStreamWriter:
    """Return a stream writer configured with a checkpoint location, trigger and output mode."""
    writer = df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint
    )
    return (
        writer.trigger(availableNow=True)
        if every is None
        else writer.trigger(processingTime=every)
    )


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all ``availableNow`` queries to finish. If one fails, stop the others and raise its error."""
    _await_and_stop_queries(queries, until_ended=len(queries))


def await_any(*queries: StreamingQuery) -> None:
    """Wait for one of the queries to finish or fail, then stop the rest. Other queries in the session are ignored."""
    _await_and_stop_queries(queries, until_ended=1)


def _await_and_stop_queries(
    queries: tuple[StreamingQuery, ...], until_ended: int
) -> None:
    try:
        while (
            sum(bool(query.awaitTermination(_POLL_SECONDS)) for query in queries)
            < until_ended
        ):
            continue
    finally:
        for query in queries:
            query.stop()
