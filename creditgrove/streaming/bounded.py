"""Track request IDs with bounded lateness, so that results can be finalized and old state evicted.

Rows are processed in order of ``arrived_at``, the ingestion time. A row is on time if its event time is within the
allowed lateness of its arrival time, in either direction. The watermark is the latest arrival time minus the allowed
lateness: no on-time row can still arrive with an earlier event time. Late and future-dated rows are stored with status
``untimely``. Spark's built-in watermarks would drop late rows instead, and a single producer with a fast clock would
advance the watermark for all keys.

Pending state is stored in a table with one new version per micro-batch, so a hot key does not overload a single task.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from creditgrove.execution import cached
from creditgrove.functions.categories import class_code
from creditgrove.functions.times import timestamp_literal
from creditgrove.operators.groups import latest_per_key
from creditgrove.operators.ordering import with_nearest_non_null
from creditgrove.operators.outcomes import (
    is_valid_outcome,
    match_outcomes,
    reporting_deadline,
)
from creditgrove.operators.requests import has_request_id
from creditgrove.sources.versioned import KeyedTable, VersionedTable
from creditgrove.streaming.sinks import start_foreach_batch

ALLOWED_LATENESS = timedelta(hours=24)

_MESSAGE_COLUMNS = ("message_id", "request_id", "sent_at", "prediction")
_OUTCOME_COLUMNS = ("outcome_id", "request_id", "reported_at", "label")
_ORDER_COLUMNS = ("sent_at", "message_id")


class WatermarkedClassChanges:
    """Detect predicted class changes between a request's consecutive on-time messages, and record ``untimely`` ones."""

    def __init__(
        self, spark: SparkSession, path: str, lateness: timedelta = ALLOWED_LATENESS
    ) -> None:
        message_ddl = "request_id string, sent_at timestamp_ntz, prediction int"
        change_ddl = f"status string, {message_ddl}, previous_sent_at timestamp_ntz, previous_prediction int"
        self._lateness = lateness
        self._results = VersionedTable(
            spark, f"{path}/results", f"message_id bigint, {change_ddl}"
        )
        self._last = KeyedTable(
            spark, f"{path}/last", ["request_id"], f"message_id bigint, {message_ddl}"
        )
        self._waiting = VersionedTable(
            spark, f"{path}/waiting", f"message_id bigint, {message_ddl}"
        )

    def start(
        self, scored_df: DataFrame, checkpoint: str, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query over scored messages."""
        messages = scored_df.where(has_request_id()).select(
            *_MESSAGE_COLUMNS, "arrived_at"
        )
        return start_foreach_batch(messages, self._add, checkpoint, trigger_interval)

    def waiting(self) -> DataFrame:
        """Return the pending on-time messages, for which an earlier message may still arrive."""
        return self._waiting.read_version(self._waiting.newest_version())

    def read(self) -> DataFrame:
        """Return finalized results plus provisional changes among pending messages, assuming no more data arrives."""
        version = self._waiting.newest_version()
        provisional_changes = self._changes(
            self._waiting.read_version(version), version
        )
        return self._results.read(version).unionByName(provisional_changes)

    def _add(self, batch_df: DataFrame, version: int) -> None:
        with cached(batch_df):
            is_on_time = _is_on_time(F.col("sent_at"), self._lateness)
            is_finalized = _is_before_watermark(
                F.col("sent_at"),
                batch_df.agg(F.max("arrived_at")).first()[0],
                self._lateness,
            )
            state_df = self._waiting.read_version(version - 1).unionByName(
                batch_df.where(is_on_time).select(*_MESSAGE_COLUMNS)
            )
            untimely_df = batch_df.where(~is_on_time).withColumn(
                "status", F.lit("untimely")
            )

            changes = self._changes(state_df.where(is_finalized), version - 1)
            self._results.write(
                changes.unionByName(untimely_df, allowMissingColumns=True), version
            )
            self._last.write(
                latest_per_key(
                    state_df.where(is_finalized), ["request_id"], _ORDER_COLUMNS
                ),
                version,
            )
            self._waiting.write(state_df.where(~is_finalized), version)

    def _changes(self, messages: DataFrame, state_version: int) -> DataFrame:
        """Detect class changes in ``messages``, which must all follow their request's last finalized message."""
        last_finalized_df = self._last.read(state_version).join(
            messages.select("request_id").distinct(), "request_id"
        )
        lag_columns = {
            "previous_sent_at": F.col("sent_at"),
            "previous_prediction": F.col("prediction"),
        }
        lagged_df = with_nearest_non_null(
            messages.unionByName(last_finalized_df),
            "request_id",
            _ORDER_COLUMNS,
            lag_columns,
        )
        return lagged_df.where("prediction != previous_prediction").withColumn(
            "status", F.lit("changed")
        )


class WatermarkedOutcomeMatches:
    """Join on-time messages to on-time outcomes reported within 30 days, and record unmatched and ``untimely`` rows."""

    def __init__(
        self, spark: SparkSession, path: str, lateness: timedelta = ALLOWED_LATENESS
    ) -> None:
        message_ddl = "request_id string, message_id bigint, sent_at timestamp_ntz, prediction int"
        event_ddl = f"status string, {message_ddl}, outcome_id bigint, reported_at timestamp_ntz, label int"
        self._lateness = lateness
        self._pairs = VersionedTable(
            spark, f"{path}/pairs", f"{event_ddl}, correct boolean"
        )
        self._singles = VersionedTable(spark, f"{path}/singles", event_ddl)
        self._waiting = VersionedTable(spark, f"{path}/waiting", event_ddl)

    def start(
        self,
        scored_df: DataFrame,
        outcomes: DataFrame,
        checkpoint: str,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start the streaming query that joins scored messages to outcomes."""
        # Flag invalid rows instead of dropping them, because their arrival times still advance the watermark.
        message_events = scored_df.select(
            *_MESSAGE_COLUMNS, "arrived_at", has_request_id().alias("counts")
        )
        labelled_df = outcomes.withColumn("label", class_code(F.col("credit_score")))
        outcome_events = labelled_df.select(
            *_OUTCOME_COLUMNS, "arrived_at", is_valid_outcome().alias("counts")
        )
        return start_foreach_batch(
            message_events.unionByName(outcome_events, allowMissingColumns=True),
            self._add,
            checkpoint,
            trigger_interval,
        )

    def waiting(self) -> DataFrame:
        """Return the pending rows for which an on-time match may still arrive, with their current status."""
        return self._waiting.read_version(self._waiting.newest_version())

    def read(self) -> DataFrame:
        """Return finalized results plus the pending rows that remain unmatched if no more data arrives."""
        version = self._waiting.newest_version()
        unmatched_df = self._singles.read(version).union(
            self._waiting.read_version(version).where("status = 'unmatched'")
        )
        return self._pairs.read(version).unionByName(
            unmatched_df, allowMissingColumns=True
        )

    def _add(self, batch_df: DataFrame, version: int) -> None:
        with cached(batch_df):
            is_on_time = _is_on_time(
                F.coalesce("sent_at", "reported_at"), self._lateness
            )
            pending_df = self._waiting.read_version(version - 1)
            events = batch_df.where("counts").withColumn(
                "status", F.when(is_on_time, "unmatched").otherwise("untimely")
            )
            new_df, untimely_df = (
                events.where(condition).select(*pending_df.columns)
                for condition in (is_on_time, ~is_on_time)
            )
            state_df = pending_df.union(new_df)

            matches = match_outcomes(
                _select_join_side(new_df, _MESSAGE_COLUMNS),
                _select_join_side(state_df, _OUTCOME_COLUMNS),
            )
            if version > 0:
                matches = matches.unionByName(
                    match_outcomes(
                        _select_join_side(pending_df, _MESSAGE_COLUMNS),
                        _select_join_side(new_df, _OUTCOME_COLUMNS),
                    )
                )
            self._pairs.write(matches.withColumn("status", F.lit("matched")), version)

            # The slower stream determines the watermark. A stream with no rows in this batch does not hold it back.
            latest_arrivals = (
                batch_df.groupBy(F.isnull("message_id"))
                .agg(F.max("arrived_at").alias("clock"))
                .collect()
            )
            stream_time = min((row.clock for row in latest_arrivals), default=None)
            is_expired = _is_before_watermark(
                F.coalesce(reporting_deadline(), "reported_at"),
                stream_time,
                self._lateness,
            )
            with cached(
                _with_match_status(state_df, self._pairs.read_version(version))
            ) as updated_df:
                self._singles.write(
                    updated_df.where(is_expired)
                    .where("status = 'unmatched'")
                    .unionByName(untimely_df),
                    version,
                )
                self._waiting.write(updated_df.where(~is_expired), version)


def _select_join_side(events: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    return events.where(F.isnotnull(columns[0])).select(*columns)


def _with_match_status(events: DataFrame, matches: DataFrame) -> DataFrame:
    """Set the status to ``matched`` for events that appear in ``matches``."""

    def join_match_status(join_key: str) -> DataFrame:
        matched_keys = matches.select(
            join_key, F.col("status").alias("paired")
        ).distinct()
        return events.where(F.isnotnull(join_key)).join(matched_keys, join_key, "left")

    joined_df = join_match_status("message_id").unionByName(
        join_match_status("outcome_id")
    )
    return joined_df.withColumn("status", F.coalesce("paired", "status")).drop("paired")


def _is_on_time(event_time: Column, lateness: timedelta) -> Column:
    return event_time.between(
        F.col("arrived_at") - F.lit(lateness), F.col("arrived_at") + F.lit(lateness)
    )


def _is_before_watermark(
    timestamp: Column, stream_time: datetime | None, lateness: timedelta
) -> Column:
    """Return whether ``timestamp`` is before the watermark. False for an empty batch, which has no ``stream_time``."""
    return (
        F.lit(False)
        if stream_time is None
        else timestamp < timestamp_literal(stream_time) - F.lit(lateness)
    )
