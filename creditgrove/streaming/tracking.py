"""Track predicted class changes and ground-truth outcomes per request id, with no limit on late data.

``bounded`` does the same with bounded lateness, which lets it evict old state.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from creditgrove.execution import cached
from creditgrove.functions.times import sent_date
from creditgrove.operators.groups import latest_per_key, salted_join
from creditgrove.operators.ordering import with_nearest_non_null
from creditgrove.operators.outcomes import (
    REPORTING_WINDOW_DAYS,
    match_outcomes,
    get_valid_outcomes,
)
from creditgrove.operators.requests import has_request_id
from creditgrove.schema import OFFSET_COLUMNS, SEND_ORDER_COLUMNS
from creditgrove.sources.versioned import KeyedTable, VersionedTable
from creditgrove.streaming.sinks import start_foreach_batch

_MESSAGE_SCHEMA = "partition_id bigint, msg_offset bigint, request_id string"
_SCORED_COLUMNS = (*SEND_ORDER_COLUMNS, "prediction")


class ClassChanges:
    """Tracks messages whose predicted class differs from that of the previous message with the same request id.

    An in-order message is compared against a table of the latest message per id. Only an out-of-order message needs
    the history, and only the partitions from its own date onward, because each history row also stores its
    predecessor. The history is a table rather than streaming state, where a hot key would become one unbounded value.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        scored_schema = f"{_MESSAGE_SCHEMA}, sent_at timestamp_ntz, prediction int"
        previous_field = "previous struct<sent_at: timestamp_ntz, partition_id: bigint, msg_offset: bigint, prediction: int>"
        comparison_schema = (
            f"{scored_schema}, previous_sent_at timestamp_ntz, previous_prediction int"
        )
        self._last = KeyedTable(spark, f"{path}/last", ["request_id"], scored_schema)
        self._history = VersionedTable(
            spark,
            f"{path}/history",
            f"{scored_schema}, {previous_field}, sent_date date",
            "sent_date",
        )
        self._comparisons = KeyedTable(
            spark, f"{path}/changes", OFFSET_COLUMNS, comparison_schema
        )

    def start(
        self, scored: DataFrame, checkpoint: str, every: str | None = None
    ) -> StreamingQuery:
        """Start tracking class changes in a stream of scored messages."""
        return start_foreach_batch(
            scored.where(has_request_id()).select("request_id", *_SCORED_COLUMNS),
            self.add,
            checkpoint,
            every,
        )

    def read(self) -> DataFrame:
        """Read the current class changes, excluding those invalidated by a late message."""
        return self._comparisons.read().where("prediction != previous_prediction")

    def add(self, batch: DataFrame, version: int) -> None:
        """Process a batch of scored messages that have a request id. Replaying the latest batch is idempotent."""
        with cached(batch):
            messages = batch.withColumn("is_new", F.lit(True))
            if version > 0:
                messages = messages.unionByName(
                    self._surroundings(batch, version - 1).withColumn(
                        "is_new", F.lit(False)
                    )
                )
            with cached(messages):
                self._store_links(messages, version)
                self._last.write(
                    latest_per_key(messages, ["request_id"], SEND_ORDER_COLUMNS).where(
                        "is_new"
                    ),
                    version,
                )

    def _store_links(self, messages: DataFrame, version: int) -> None:
        lag_columns = {
            "previous": F.struct(*_SCORED_COLUMNS),
            "follows_new": F.col("is_new"),
        }
        with cached(
            with_nearest_non_null(
                messages, "request_id", SEND_ORDER_COLUMNS, lag_columns
            ).where("is_new OR follows_new")
        ) as links:
            self._history.write(links.select("*", sent_date()), version)
            # Upsert an existing message with a new predecessor even if their classes match, to replace its stale row.
            updates = links.where(
                "NOT is_new OR prediction != previous.prediction"
            ).selectExpr(
                "*",
                "previous.sent_at AS previous_sent_at",
                "previous.prediction AS previous_prediction",
            )
            self._comparisons.write(updates, version)

    def _surroundings(self, batch: DataFrame, as_of_version: int) -> DataFrame:
        """Return stored messages for the batch's request ids, including all that are adjacent to a new message."""
        sort_key = F.struct(*SEND_ORDER_COLUMNS)
        earliest_new = batch.groupBy("request_id").agg(
            F.min(sort_key).alias("earliest")
        )
        latest_stored = self._last.read(as_of_version).join(earliest_new, "request_id")
        late_requests = latest_stored.where(sort_key > F.col("earliest"))
        start_date, end_date = late_requests.agg(
            F.min("earliest.sent_at").cast("date"), F.max(sent_date())
        ).first()
        if start_date is None:
            return latest_stored.drop("earliest")
        history = self._history.read(as_of_version).where(
            F.col("sent_date").between(start_date, end_date)
        )
        links = salted_join(
            history, late_requests.select("request_id", "earliest"), "request_id"
        ).where(sort_key > F.col("earliest"))
        linked_messages = links.select(
            "request_id",
            F.inline(F.array_compact(F.array(F.struct(*_SCORED_COLUMNS), "previous"))),
        )
        return linked_messages.unionByName(latest_stored.drop("earliest")).distinct()


class OutcomeMatches:
    """Joins scored messages to outcomes reported for the same request id within 30 days.

    Either side can arrive arbitrarily late, so a stream-stream join could never evict its state, and it would keep all
    rows of a hot key in one task. Both streams are therefore logged to a table partitioned by day, and each batch is
    joined with only the partitions that its rows can match.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        event_schema = f"{_MESSAGE_SCHEMA}, sent_at timestamp_ntz, prediction int, reported_at timestamp_ntz, label int, day date"
        pair_schema = f"{_MESSAGE_SCHEMA}, reported_at timestamp_ntz, prediction int, label int, correct boolean"
        self._log = VersionedTable(spark, f"{path}/log", event_schema, "day")
        self._pairs = VersionedTable(spark, f"{path}/pairs", pair_schema)

    def start(
        self,
        scored: DataFrame,
        outcomes: DataFrame,
        checkpoint: str,
        every: str | None = None,
    ) -> StreamingQuery:
        """Start matching a stream of scored messages with a stream of outcomes."""
        predictions = scored.where(has_request_id()).select(
            "request_id", *_SCORED_COLUMNS
        )
        events = predictions.unionByName(
            get_valid_outcomes(outcomes), allowMissingColumns=True
        )
        return start_foreach_batch(events, self.add, checkpoint, every)

    def read(self) -> DataFrame:
        """Read all prediction-outcome pairs matched so far."""
        return self._pairs.read()

    def add(self, events: DataFrame, version: int) -> None:
        """Process a batch of scored messages and valid outcomes. Replaying the latest batch is idempotent."""
        self._log.write(
            events.withColumn("day", F.coalesce("sent_at", "reported_at").cast("date")),
            version,
        )
        new_events = self._log.read_version(version)
        if version == 0:
            pairs = self._match(new_events, new_events)
        else:
            prior_events = self.within_reach(new_events, version - 1)
            pairs = self._match(
                new_events, new_events.unionByName(prior_events)
            ).unionByName(self._match(prior_events, new_events))
        self._pairs.write(pairs, version)

    def within_reach(self, new_events: DataFrame, as_of_version: int) -> DataFrame:
        """Read the log partitions within the reporting window after each new message or before each new outcome."""
        day_directions = (
            new_events.select(
                F.unix_date("day"), F.when(F.isnull("sent_at"), -1).otherwise(1)
            )
            .distinct()
            .collect()
        )
        candidate_days = {
            day + direction * offset
            for day, direction in day_directions
            for offset in range(REPORTING_WINDOW_DAYS + 1)
        }
        return self._log.read(as_of_version).where(
            F.unix_date("day").isin(sorted(candidate_days))
        )

    @staticmethod
    def _match(prediction_source: DataFrame, outcome_source: DataFrame) -> DataFrame:
        predictions = prediction_source.where("sent_at IS NOT NULL").select(
            "request_id", *_SCORED_COLUMNS
        )
        outcomes = outcome_source.where("reported_at IS NOT NULL").select(
            "request_id", "reported_at", "label"
        )
        return match_outcomes(predictions, outcomes)
