"""Test that streaming jobs produce the same tables regardless of arrival order, restarts and crashes."""

import threading
import time
from collections import Counter
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import IllegalArgumentException, StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from creditgrove.execution import create_local_dataframe
from creditgrove.functions.times import timestamp_literal
from creditgrove.jobs import serve
from creditgrove.jobs.serve import (
    run_daily_scoring,
    run_scoring_service,
    score_new_messages,
)
from creditgrove.models.node_forest import LEAF, Node, NodeForest
from creditgrove.operators.requests import decode_messages, has_request_id
from creditgrove.plans import (
    common_sql,
    dataset,
    deliveries_sql,
    stream_monitoring_sql,
    stream_scoring_sql,
)
from creditgrove.plans.message_steps import stream_console_sink
from creditgrove.plans.stream_scoring import fan_out, stream_sink_lag_report
from creditgrove.schema import (
    FEATURES,
    LINE_TYPES,
    MESSAGE_TYPES,
    OUTCOME_TYPES,
    OFFSET_COLUMNS,
    to_ddl,
)
from creditgrove.sources.csv_files import LOSSLESS
from creditgrove.sources.tables import read_table, stream_table
from creditgrove.sources.topics import FolderTopic
from creditgrove.sources.versioned import VersionedTable
from creditgrove.streaming import monitors
from creditgrove.streaming.bounded import (
    WatermarkedClassChanges,
    WatermarkedOutcomeMatches,
)
from creditgrove.streaming.progress import build_batch_report
from creditgrove.streaming.runner import await_all
from creditgrove.streaming.scoring import (
    score_messages,
    start_deduplicated_scoring,
    start_csv_scoring,
    start_scoring,
    start_validated_scoring,
)
from creditgrove.streaming.sinks import (
    StateStoreConfig,
    start_foreach_batch,
    start_table,
)
from creditgrove.streaming.tracking import ClassChanges, OutcomeMatches
from tests.odd_rows import SECOND_WEEK
from tests.support import (
    assert_same_rows,
    column,
    get_physical_plan,
    rank_error,
    run_sql,
)


def part(df, index):
    """Return one of two hash-based halves of the rows, so that many rows in the second half arrive late."""
    return df.where(F.pmod(F.xxhash64(*df.columns), F.lit(2)) == index)


def delete_last_commit(checkpoint):
    """Simulate a crash after a batch is written to the sink but before it is committed to the checkpoint."""
    commits_dir = Path(checkpoint, "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def wait_until(condition):
    deadline = time.monotonic() + 120
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.2)


@pytest.fixture
def log(data):
    return data.scan("request_messages")


@pytest.fixture
def topic(spark, out):
    return FolderTopic(spark, f"{out}/topic")


@pytest.fixture
def checkpoint(out):
    return f"{out}/checkpoint"


@pytest.fixture
def interrupted(log, topic, checkpoint):
    """Run a job on each half of its input, then restart it after a simulated crash to replay the last batch."""

    def run(start, publish=lambda index: topic.replay(part(log, index))):
        for index in (0, 1):
            publish(index)
            await_all(start())
        delete_last_commit(checkpoint)
        await_all(start())

    return run


@pytest.fixture
def assert_equals_statement(odd_dir):
    def check(actual_df, statement):
        expected = run_sql(odd_dir, statement)
        assert_same_rows(actual_df.select(*expected[0]), expected)

    return check


def test_scoring_writes_exactly_once(
    spark, live, topic, checkpoint, out, interrupted, assert_equals_statement
):
    interrupted(
        lambda: start_table(
            score_messages(topic.stream(), live), f"{out}/table", checkpoint
        )
    )
    assert_equals_statement(
        read_table(spark, f"{out}/table"), stream_scoring_sql.STREAM_SCORE_REQUESTS
    )


def test_deduplicates_redeliveries(
    spark, live, topic, checkpoint, out, interrupted, assert_equals_statement
):
    interrupted(
        lambda: start_deduplicated_scoring(
            topic.stream(), live, f"{out}/table", checkpoint
        )
    )
    assert_equals_statement(
        read_table(spark, f"{out}/table"), stream_scoring_sql.STREAM_DROP_REDELIVERIES
    )


def test_deduplication_state_matches_output_count_and_configured_partitions(
    spark, data, live, checkpoint, out
):
    query = start_deduplicated_scoring(
        data.topic().stream(), live, f"{out}/table", checkpoint, state_partitions=3
    )
    await_all(query)
    (state,) = query.lastProgress.stateOperators

    assert (state.numRowsTotal, state.numShufflePartitions) == (
        read_table(spark, f"{out}/table").count(),
        3,
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_large_state_uses_at_least_default_shuffle_partitions(
    spark, checkpoint, monkeypatch
):
    session = spark.newSession()
    session.conf.unset("spark.sql.shuffle.partitions")
    monkeypatch.setattr(
        DataStreamWriter,
        "start",
        lambda _: int(session.conf.get("spark.sql.shuffle.partitions")),
    )
    stream_df = session.readStream.format("rate").load()

    assert (
        start_foreach_batch(
            stream_df, print, checkpoint, state=StateStoreConfig(large=True)
        )
        == 200
    )
    assert (
        start_foreach_batch(stream_df, print, checkpoint)
        == spark.sparkContext.defaultParallelism
    )


def test_dlq_preserves_raw_payloads(
    spark, live, log, topic, checkpoint, out, interrupted, assert_equals_statement
):
    interrupted(
        lambda: start_validated_scoring(
            topic.stream(), live, f"{out}/table", f"{out}/dead", checkpoint
        )
    )
    scored_df, dlq_df = (
        VersionedTable(spark, f"{out}/{name}").read() for name in ("table", "dead")
    )

    assert_equals_statement(
        scored_df.unionByName(dlq_df, True),
        stream_scoring_sql.STREAM_QUARANTINE_MESSAGES,
    )
    assert dlq_df.select(*MESSAGE_TYPES).exceptAll(log).isEmpty()


def test_ingests_files_exactly_once(
    spark, data, live, checkpoint, out, interrupted, assert_equals_statement
):
    def start():
        lines_df = stream_table(spark, f"{out}/lines", LINE_TYPES)
        return start_csv_scoring(
            lines_df, live, data.codes(), f"{out}/table", f"{out}/refused", checkpoint
        )

    interrupted(
        start,
        lambda index: part(data.scan("record_lines"), index).write.parquet(
            f"{out}/lines", "append"
        ),
    )
    scored_df, rejected_df = (
        VersionedTable(spark, f"{out}/{name}").read() for name in ("table", "refused")
    )

    assert_equals_statement(scored_df, deliveries_sql.STREAM_SCORE_DELIVERED_RECORDS)
    assert_equals_statement(
        rejected_df,
        f"SELECT * EXCLUDE (cells) FROM {common_sql.SPLIT_LINES} WHERE status <> 'ok'",
    )


@pytest.mark.parametrize(
    ("monitor", "statement"),
    [
        (
            monitors.HOURLY_CLASS_COUNTS,
            stream_monitoring_sql.STREAM_HOURLY_CLASS_COUNTS,
        ),
        (
            monitors.LATEST_PREDICTIONS,
            stream_monitoring_sql.STREAM_UPSERT_LATEST_PREDICTION,
        ),
    ],
    ids=["hourly", "latest"],
)
def test_upserted_scores(
    spark,
    live,
    topic,
    checkpoint,
    out,
    interrupted,
    assert_equals_statement,
    monitor,
    statement,
):
    interrupted(
        lambda: monitor.start(
            score_messages(topic.stream(), live), f"{out}/table", checkpoint
        )
    )
    assert_equals_statement(monitor.read(spark, f"{out}/table"), statement)


def test_fault_rates_include_late_messages(
    spark, topic, checkpoint, out, interrupted, assert_equals_statement
):
    monitor = monitors.SLIDING_FAULT_RATE
    interrupted(
        lambda: monitor.start(
            decode_messages(topic.stream()), f"{out}/table", checkpoint
        )
    )
    assert_equals_statement(
        monitor.read(spark, f"{out}/table"),
        stream_monitoring_sql.STREAM_SLIDING_FAULT_RATE,
    )


def test_daily_quartiles_stay_within_rank_error_bound(
    spark, odd_dir, topic, checkpoint, out, interrupted
):
    monitor = monitors.DAILY_QUARTILES
    interrupted(
        lambda: monitor.start(
            decode_messages(topic.stream()), f"{out}/table", checkpoint
        )
    )
    messages = run_sql(odd_dir, common_sql.DECODED_MESSAGES)
    rows = monitor.read(spark, f"{out}/table").collect()

    assert len(rows) == 16 * len({message["sent_at"].date() for message in messages})
    for day, feature, count, *quartiles in rows:
        values = [
            m[feature]
            for m in messages
            if m["sent_at"].date() == day and m[feature] is not None
        ]
        assert count == len(values)
        assert all(
            rank_error(values, q, p) <= 0.01 * count + 1
            for q, p in zip(quartiles, (0.25, 0.5, 0.75))
        )


def test_late_messages_update_class_changes(
    spark, live, topic, checkpoint, out, interrupted, assert_equals_statement
):
    job = ClassChanges(spark, f"{out}/table")
    interrupted(lambda: job.start(score_messages(topic.stream(), live), checkpoint))
    assert_equals_statement(job.read(), stream_monitoring_sql.STREAM_CLASS_CHANGES)


def test_outcome_join_is_independent_of_arrival_order(
    spark, data, live, log, topic, checkpoint, out, interrupted, assert_equals_statement
):
    job = OutcomeMatches(spark, f"{out}/table")

    def publish(index):
        topic.replay(part(log, index))
        part(data.scan("request_outcomes"), index).write.parquet(
            f"{out}/outcomes", "append"
        )

    def start():
        outcomes_df = stream_table(spark, f"{out}/outcomes", OUTCOME_TYPES)
        return job.start(score_messages(topic.stream(), live), outcomes_df, checkpoint)

    interrupted(start, publish)
    assert_equals_statement(job.read(), stream_monitoring_sql.STREAM_JOIN_OUTCOMES)


def get_arrival_batch(feed_df, index):
    """Return the rows that arrived before SECOND_WEEK (index 0), or at or after it (index 1)."""
    return feed_df.where(
        (F.col("arrived_at") >= timestamp_literal(SECOND_WEEK)) == bool(index)
    )


def test_watermarked_class_changes_are_final_and_state_retains_only_last_day(
    spark, data, live, checkpoint, out, interrupted, assert_equals_statement
):
    job = WatermarkedClassChanges(spark, f"{out}/table")
    feed_df = data.scan("message_feed")
    interrupted(
        lambda: job.start(
            score_messages(
                stream_table(spark, f"{out}/feed", dict(feed_df.dtypes)), live
            ),
            checkpoint,
        ),
        lambda index: get_arrival_batch(feed_df, index).write.parquet(
            f"{out}/feed", "append"
        ),
    )

    assert_equals_statement(
        job.read(), stream_monitoring_sql.STREAM_CLASS_CHANGES_BOUNDED
    )
    max_arrived_at = (
        decode_messages(feed_df)
        .where(has_request_id())
        .agg(F.max("arrived_at"))
        .first()[0]
    )
    assert all(
        sent_at >= max_arrived_at - timedelta(days=1)
        for sent_at in column(job.waiting(), "sent_at")
    )


def test_watermarked_join_evicts_rows_that_can_no_longer_match(
    spark, checkpoint, out, interrupted
):
    def ts(hours):
        return SECOND_WEEK + timedelta(hours=hours)

    def make_source(name, key_col, time_col, value_types):
        types = {
            key_col: "bigint",
            "request_id": "string",
            time_col: "timestamp_ntz",
            "arrived_at": "timestamp_ntz",
        }
        return f"{out}/{name}", types | value_types

    sources = [
        make_source("messages", "message_id", "sent_at", {"prediction": "int"}),
        make_source(
            "outcomes", "outcome_id", "reported_at", {"credit_score": "string"}
        ),
    ]
    first = [(1, "a", 0, 0, 1), (2, "b", 0, 0, 1), (3, "c", 0, 3, 1)], [
        (1, "a", 1, 1, "Good"),
        (2, "d", 2, 3, "Poor"),
    ]
    second = [(4, "d", 1, 3, 1), (5, "e", 800, 800, 1)], [
        (3, "a", 720, 722, "Poor"),
        (4, "b", 799, 799, "Good"),
    ]

    def publish(index):
        for (path, types), events in zip(sources, (first, second)[index]):
            rows = [
                (key, req_id, ts(hour), ts(arrival), value)
                for key, req_id, hour, arrival, value in events
            ]
            create_local_dataframe(spark, rows, to_ddl(types)).write.parquet(
                path, "append"
            )

    job = WatermarkedOutcomeMatches(spark, f"{out}/table", lateness=timedelta(hours=2))
    interrupted(
        lambda: job.start(
            *(stream_table(spark, *source) for source in sources), checkpoint
        ),
        publish,
    )

    actual = Counter(job.read().select("status", "message_id", "outcome_id").collect())
    matched = [("matched", 1, 1), ("matched", 1, 3), ("matched", 4, 2)]
    unmatched = [
        ("unmatched", 2, None),
        ("untimely", 3, None),
        ("unmatched", 5, None),
        ("unmatched", None, 4),
    ]
    assert actual == Counter(matched + unmatched)
    assert set(job.waiting().select("message_id", "outcome_id").collect()) == {
        (5, None),
        (None, 4),
    }


def test_in_order_messages_do_not_read_history_table(spark, out, monkeypatch):
    job = ClassChanges(spark, out)
    read = VersionedTable.read
    tables_read = []
    monkeypatch.setattr(
        VersionedTable,
        "read",
        lambda self, up_to: tables_read.append(self.path) or read(self, up_to),
    )

    def add_message(version, day, prediction):
        schema = "request_id string, sent_at timestamp_ntz, partition_id long, msg_offset long, prediction int"
        job.add(
            create_local_dataframe(
                spark,
                [("a", SECOND_WEEK + timedelta(day), 0, version, prediction)],
                schema,
            ),
            version,
        )

    for version in range(20):
        add_message(version, 2 * version, 1 + version // 10)
    assert tables_read == []

    add_message(20, 19, 2)
    add_message(21, 19.5, 3)
    assert tables_read == [f"{out}/history"] * 2
    assert sorted(job.read().select("msg_offset", "previous_prediction").collect()) == [
        (10, 3),
        (20, 1),
        (21, 2),
    ]


def test_outlier_date_does_not_widen_partition_scan(spark, out):
    schema = "request_id string, partition_id long, msg_offset long, sent_at timestamp_ntz, prediction int"
    df = create_local_dataframe(
        spark,
        [("a", 0, day, SECOND_WEEK + timedelta(day), 1) for day in range(0, 200, 10)],
        schema,
    )
    job = OutcomeMatches(spark, out)
    job.add(
        df.selectExpr(
            "*", "CAST(NULL AS timestamp_ntz) AS reported_at", "int(NULL) AS label"
        ),
        0,
    )

    outcomes = [((SECOND_WEEK + timedelta(day)).date(), None) for day in (5, 150)]
    candidates_df = job.within_reach(
        create_local_dataframe(spark, outcomes, "day date, sent_at timestamp_ntz"), 0
    )
    assert sorted(column(candidates_df, "msg_offset")) == [0, 120, 130, 140, 150]
    assert "PartitionFilters: [unix_date(day" in get_physical_plan(candidates_df)


def test_consumer_skips_backlog_only_on_first_start(
    spark, live, log, topic, checkpoint, out
):
    for predicate in ("partition_id < 3", "partition_id >= 3"):
        topic.replay(log.where(predicate))
        score_new_messages(
            topic.stream_from_latest(checkpoint), live, f"{out}/table", checkpoint
        )

    expected_df = log.where("partition_id >= 3").select(*OFFSET_COLUMNS)
    assert_same_rows(
        read_table(spark, f"{out}/table").select(*OFFSET_COLUMNS), expected_df
    )


def test_service_writes_to_console_and_table_until_either_stops(
    spark, data, log, topic, checkpoint, out, capsys
):
    args = topic, data.path("forest_nodes"), f"{out}/table", checkpoint, "1 second"
    service = threading.Thread(
        target=run_scoring_service,
        args=args,
        kwargs={"model_name": "live"},
        daemon=True,
    )
    service.start()
    wait_until(lambda: len(spark.streams.active) == 2)
    topic.replay(log.coalesce(1))
    wait_until(
        lambda: all(
            any(p.numInputRows for p in query.recentProgress)
            for query in spark.streams.active
        )
    )

    spark.streams.active[0].stop()
    service.join(60)

    output_df = read_table(spark, f"{out}/table")
    assert not service.is_alive() and not spark.streams.active
    assert output_df.count() == log.count()
    assert {*FEATURES, "features", "votes", "probability_0", "prediction"} <= set(
        output_df.columns
    )
    assert "probability_3" in capsys.readouterr().out
    assert {path.name for path in Path(checkpoint).iterdir()} == {"console", "table"}


def test_sink_startup_failure_leaves_no_active_queries(
    spark, live, topic, checkpoint, out
):
    with pytest.raises(IllegalArgumentException):
        start_scoring(
            topic.stream(), live, f"{out}/table", checkpoint, every="now and then"
        )
    assert not spark.streams.active


def refuse(batch, batch_id):
    raise OSError("the disk is full")


def test_query_failure_stops_other_queries(data, checkpoint):
    healthy_query = start_foreach_batch(
        data.topic().stream(), lambda *_: None, f"{checkpoint}/healthy", "1 second"
    )
    with pytest.raises(StreamingQueryException, match="the disk is full"):
        await_all(
            healthy_query,
            start_foreach_batch(data.topic().stream(), refuse, f"{checkpoint}/failing"),
        )
    assert not healthy_query.isActive


def test_daily_scoring_retries_once_without_republishing(
    spark, data, live, topic, checkpoint, out, monkeypatch
):
    failures = [True, False, True, True]

    def flaky_start_table(df, path, checkpoint_dir, **options):
        if failures.pop(0):
            return start_foreach_batch(df, refuse, checkpoint_dir)
        return start_table(df, path, checkpoint_dir, **options)

    monkeypatch.setattr(serve, "start_table", flaky_start_table)
    args = data.as_csv("score_requests"), topic, live, f"{out}/table", checkpoint

    run_daily_scoring(*args, 1, reading=LOSSLESS, retry_delay=0)
    assert (
        read_table(spark, f"{out}/table").count()
        == topic.read().count()
        == data.scan("score_requests").count()
    )
    with pytest.raises(StreamingQueryException):
        run_daily_scoring(*args, 2, reading=LOSSLESS, retry_delay=0)


def test_each_sink_drains_backlog(spark, odd_dir, log):
    report = stream_sink_lag_report(spark, odd_dir).orderBy("batch_id").collect()

    for sink in ("console", "table"):
        batches = [row for row in report if row.sink == sink]
        backlog = log.count()
        assert len(batches) == 3
        for batch in batches:
            backlog -= batch.input_rows
            assert batch.backlog_rows == backlog
            assert batch.rows_per_second == pytest.approx(
                batch.input_rows / batch.seconds
            )
        assert backlog == 0


def test_fan_out_counts_all_messages_beyond_100_batches(spark, log, out):
    log.limit(210).coalesce(1).write.option("maxRecordsPerFile", 2).parquet(
        f"{out}/topic"
    )
    stump = NodeForest("stump", [Node(1, 1, -1, -1, LEAF, 0.0, [0.0, 1.0, 0.0, 0.0])])
    report_df = fan_out(FolderTopic(spark, f"{out}/topic", bytes_per_batch=1), stump)

    totals = report_df.groupBy("sink").agg(F.count("*"), F.sum("input_rows")).collect()
    assert sorted(totals) == [("console", 105, 210), ("table", 105, 210)]


def test_lagging_sink_reports_backlog(data, live, log, topic, checkpoint, out, capsys):
    topic.replay(part(log, 0))
    run_scoring_service(
        topic,
        data.path("forest_nodes"),
        f"{out}/table",
        checkpoint,
        None,
        model_name="live",
    )
    topic.replay(part(log, 1))
    score_new_messages(topic.stream(), live, f"{out}/table", checkpoint)

    backlogs = (
        build_batch_report(topic, checkpoint)
        .groupBy("sink")
        .agg(F.max_by("backlog_rows", "batch_id"))
        .collect()
    )
    assert dict(backlogs) == {"console": part(log, 1).count(), "table": 0}
    assert "|-- interest_rate: integer" in capsys.readouterr().out


def test_batch_bytes_are_capped_regardless_of_requested_batch_count(data, monkeypatch):
    monkeypatch.setattr(dataset, "BYTES_PER_BATCH", 1000)
    assert [data.topic(num_batches).bytes_per_batch for num_batches in (1, 2)] == [
        1000,
        1000,
    ]


def test_console_sink_prints_every_batch(spark, odd_dir, log, capsys):
    assert sum(column(stream_console_sink(spark, odd_dir), "input_rows")) == log.count()
    assert capsys.readouterr().out.count("sent_date") == 2
