"""Tests for file, topic and table storage, and for the jobs that modify stored tables."""

import csv
import json
import shutil
from collections import Counter
from datetime import date, datetime, timezone
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from creditgrove.execution import create_local_dataframe, repartition_small_scan
from creditgrove.functions.times import sent_date
from creditgrove.jobs import predictions
from creditgrove.jobs.deliveries import RecordStore, ingest_lines, prepare_deliveries
from creditgrove.jobs.predictions import (
    CurrentClassTable,
    compact_table,
    inspect_table,
    reconcile_table,
    rescore_days,
)
from creditgrove.jobs.serve import publish_request_file
from creditgrove.operators.cleaning import clean_records
from creditgrove.operators.requests import to_messages, zero_fill
from creditgrove.plans.prediction_tables import stream_to_prediction_table
from creditgrove.schema import LINE_TYPES, OFFSET_COLUMNS, PAYLOAD_FIELD_NAMES
from creditgrove.session import temporary_defaults
from creditgrove.sources import csv_files, versioned
from creditgrove.sources.csv_files import (
    LOSSLESS,
    STANDARD_CSV,
    read_csv,
    read_csv_by_name,
    write_csv,
)
from creditgrove.sources.files import exists
from creditgrove.sources.scratch import (
    RotatingScratchSpace,
    materialize,
    new_scratch_path,
)
from creditgrove.sources.tables import read_table
from creditgrove.sources.topics import FolderTopic, KafkaTopic, from_kafka, open_topic
from creditgrove.sources.versioned import KeyedTable, VersionedTable
from tests.odd_rows import EDGE_CASE_STRINGS
from tests.support import (
    assert_same_rows,
    column,
    collect_dicts,
    get_file_mtimes,
    get_physical_plan,
)

CELLS = st.none() | st.text(',"\\\n\r\t #aé', max_size=5)


@given(rows=st.lists(st.tuples(CELLS, CELLS), min_size=200, max_size=200))
def test_csv_round_trip_preserves_arbitrary_text(spark, rows):
    rows = [*rows, (None, None), *zip(EDGE_CASE_STRINGS, EDGE_CASE_STRINGS)]
    path = new_scratch_path(spark, "csv")
    write_csv(create_local_dataframe(spark, rows, "a string, b string"), path)

    assert Counter(
        read_csv(spark, path, {"a": "string", "b": "string"}, LOSSLESS).collect()
    ) == Counter(rows)


@pytest.mark.parametrize(("count", "lines"), [(2000, 20), (8000, 20), (500, 400)])
def test_write_csv_limits_file_size_regardless_of_row_count_or_width(
    spark, out, monkeypatch, count, lines
):
    monkeypatch.setattr(csv_files, "BYTES_PER_FILE", 50_000, raising=False)
    df = spark.range(count, numPartitions=1).withColumn(
        "a.note", F.lit("café\n" * lines)
    )
    write_csv(df, out)

    assert (
        25_000 < max(file.stat().st_size for file in Path(out).glob("*.csv")) <= 50_000
    )
    assert (
        sorted(read_csv(spark, out, dict(df.dtypes), LOSSLESS).collect())
        == df.collect()
    )


def test_write_csv_handles_empty_input_and_oversized_rows(spark, out, monkeypatch):
    monkeypatch.setattr(csv_files, "BYTES_PER_FILE", 10, raising=False)
    for num_rows in (0, 3):
        write_csv(
            spark.range(num_rows, numPartitions=1).select(
                F.lit("x" * 50).alias("note")
            ),
            out,
        )

        assert len(list(Path(out).glob("*.csv"))) == max(num_rows, 1)
        assert (
            read_csv(spark, out, {"note": "string"}, LOSSLESS).collect()
            == [("x" * 50,)] * num_rows
        )


def test_csv_column_types_can_be_inferred_or_specified_by_name(spark, out):
    Path(out, "file.csv").write_text('Note,Age,Rate\n"say ""hi""",28_,1.5\n,30,\n')

    assert read_csv(spark, out).dtypes == [
        ("Note", "string"),
        ("Age", "string"),
        ("Rate", "double"),
    ]
    assert collect_dicts(
        read_csv_by_name(spark, out, {"rate": "float", "age": "int"})
    ) == [
        {"note": 'say "hi"', "age": None, "rate": 1.5},
        {"note": None, "age": 30, "rate": None},
    ]


@pytest.mark.parametrize(
    "reading", [STANDARD_CSV, LOSSLESS], ids=["standard", "lossless"]
)
def test_csv_files_with_mismatched_headers_are_rejected(spark, out, reading):
    def read_rows():
        return (
            read_csv_by_name(spark, out, {"age": "int"}, reading)
            .select("age", "income")
            .collect()
        )

    Path(out, "one.csv").write_text(",Age,Income\n0,40,60000\n")
    Path(out, "two.csv").write_text(",age,income\n0,40,60000\n")
    assert read_rows() == [(40, "60000")] * 2

    Path(out, "three.csv").write_text(",income,age\n0,60000,40\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_rows()


def test_scratch_space_uses_shared_checkpoint_dir(spark):
    def make_stub_session(master, checkpoint_dir):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(
            conf={"spark.checkpoint.dir": checkpoint_dir}, sparkContext=context
        )

    assert new_scratch_path(
        make_stub_session("yarn", "hdfs:///shared/"), "x"
    ).startswith("hdfs:///shared/creditgrove/x-")
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            new_scratch_path(make_stub_session(master, None), "x")
    assert "Range" not in get_physical_plan(materialize(spark.range(3), "numbers"))


def test_rotating_scratch_space_deletes_its_previous_copy_after_successful_write(spark):
    scratch = RotatingScratchSpace()
    source_df = materialize(spark.range(3), "source")
    first_df = scratch.materialize(source_df, "first")
    with pytest.raises(Exception, match="on purpose"):
        scratch.materialize(
            first_df.where(F.raise_error("on purpose").isNull()), "failed"
        )
    second_df = scratch.materialize(first_df.where("id > 0"), "second")

    assert (source_df.count(), second_df.count()) == (3, 2)
    assert not any(exists(spark, path) for path in first_df.inputFiles())


def test_scan_is_repartitioned_only_when_it_has_too_few_partitions(spark):
    parallelism = spark.sparkContext.defaultParallelism
    df = spark.range(100, numPartitions=parallelism)

    assert repartition_small_scan(df) is df
    assert repartition_small_scan(df.coalesce(1)).rdd.getNumPartitions() == parallelism


@pytest.mark.parametrize(("count", "is_shuffled"), [(100, True), (1_500_000, False)])
def test_large_scan_is_not_repartitioned_despite_too_few_partitions(
    spark, out, count, is_shuffled
):
    session = spark.newSession()
    path = f"{out}/100% of the rows"
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    session.range(count, numPartitions=1).select(
        F.xxhash64("id").alias("value")
    ).write.parquet(path)
    df = read_table(session, path)

    assert df.rdd.getNumPartitions() == 1
    assert ("Exchange" in get_physical_plan(repartition_small_scan(df))) == is_shuffled


def test_temporary_defaults_do_not_override_session_config(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with temporary_defaults(spark, {configured_key: "99", unset_key: "5"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "5")
    assert (spark.conf.get(configured_key), spark.conf.get(unset_key, None)) == (
        "8",
        None,
    )


def test_published_messages_have_unique_partition_offset_pairs(spark, data, out):
    topic = FolderTopic(spark, f"{out}/topic")
    requests_df = data.scan("score_requests")
    for _ in range(2):
        topic.publish(to_messages(requests_df.repartition(3)))

    assert (
        topic.read().select(*OFFSET_COLUMNS).distinct().count()
        == 2 * requests_df.count()
    )
    assert {
        tuple(json.loads(value)) for value in column(topic.read(), "msg_value")
    } == {tuple(PAYLOAD_FIELD_NAMES.values())}


def test_request_file_is_read_as_standard_csv(spark, out):
    request = dict.fromkeys(PAYLOAD_FIELD_NAMES.values(), " 1,5 ") | {
        "ID": 'a/"b"\\2',
        "Age": "",
    }
    with open(f"{out}/requests.csv", "w", newline="") as file:
        csv.writer(file).writerows([request, request.values()])
    topic = FolderTopic(spark, f"{out}/topic")
    publish_request_file(f"{out}/requests.csv", topic)

    assert [json.loads(value) for value in column(topic.read(), "msg_value")] == [
        request
    ]


def test_kafka_uri_parsing_reader_options_and_column_mapping(spark):
    # The broker hostnames are placeholders; no connection is made.
    topic = open_topic(spark, "kafka://one.invalid:9092,two.invalid:9092/requests")
    kafka_df = create_local_dataframe(
        spark,
        [(None, b"{}", 3, 7, datetime(2025, 2, 10, tzinfo=timezone.utc))],
        "key binary, value binary, partition int, offset long, timestamp timestamp",
    )

    assert topic == KafkaTopic(spark, "one.invalid:9092,two.invalid:9092", "requests")
    assert {
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
    }.items() <= topic.reader_options("latest").items()
    assert topic.reader_options(datetime(1970, 1, 2))["startingTimestamp"] == "86400000"
    assert from_kafka(kafka_df).collect() == [
        (3, 7, datetime(2025, 2, 10), None, b"{}")
    ]
    assert open_topic(spark, "hdfs:///topic") == FolderTopic(spark, "hdfs:///topic")
    with pytest.raises(ValueError, match="expected kafka://"):
        open_topic(spark, "kafka://one.invalid:9092")


def test_keyed_table_returns_same_rows_before_and_after_snapshot(
    spark, out, monkeypatch
):
    monkeypatch.setattr(versioned, "VERSIONS_PER_SNAPSHOT", 3)
    table = KeyedTable(spark, out, ["key"], "key int, value int")
    expected_states = [{}]
    for upsert in ({1: 1, 2: 2}, {2: None, 3: 3}, {3: 30}, {}, {1: 10}):
        table.write(create_local_dataframe(spark, upsert.items(), table.schema))
        expected_states.append(expected_states[-1] | upsert)

    assert Path(out, "snapshot=3").exists()
    assert not any("version=0" in path for path in table.read().inputFiles())
    for version, expected in enumerate(expected_states, start=-1):
        assert sorted(table.read(version).collect()) == sorted(expected.items())


def test_versioned_table_ignores_uncommitted_and_duplicate_writes(spark, out):
    table = VersionedTable(spark, out)
    table.write(spark.range(1))
    table.write(spark.range(10, 20))
    Path(out, "version=1", "_SUCCESS").unlink()
    assert column(table.read()) == [0]

    table.write(spark.range(1, 2), 1)
    table.write(spark.range(50, 60), 1)
    assert sorted(column(table.read())) == [0, 1]
    with pytest.raises(ValueError, match="another checkpoint"):
        table.write(spark.range(1), 0)


def test_quarantined_lines_preserve_raw_text(spark, data, out):
    lines_df = data.scan("record_lines")
    ingest_lines(lines_df, f"{out}/records", f"{out}/refused")
    records_df = read_table(spark, f"{out}/records")
    quarantined_df = read_table(spark, f"{out}/refused")

    assert set(column(records_df, "status")) == {"ok"}
    assert set(column(quarantined_df, "status")) == {"broken", "short", "long"}
    assert quarantined_df.select(*LINE_TYPES).exceptAll(lines_df).isEmpty()


def test_incremental_and_repeated_merges_match_single_merge(spark, data, out):
    lines_df = data.scan("record_lines")
    bulk_store = RecordStore(spark, f"{out}/at_once")
    incremental_store = RecordStore(spark, f"{out}/in_turn")
    for store, predicates in (
        (bulk_store, ["true"]),
        (incremental_store, ["file_id <= 2", "file_id > 2", "true"]),
    ):
        store.load_export(data.scan("credit_records"))
        for predicate in predicates:
            store.merge_lines(lines_df.where(predicate), f"{out}/refused")
    quarantined_df = read_table(spark, f"{out}/refused")

    assert_same_rows(incremental_store.table.read(2), bulk_store.table.read())
    assert_same_rows(incremental_store.table.read(), bulk_store.table.read())
    assert set(column(quarantined_df, "status")) == {"broken", "short", "long", "no_id"}
    assert quarantined_df.count() == quarantined_df.distinct().count()


def test_prepare_deliveries_is_idempotent_per_file(spark, data, out):
    lines_df = data.scan("record_lines")
    rules_path = f"{out}/rules.json"
    clean_records(data.scan("credit_records"))[1].save(spark, rules_path)

    assert prepare_deliveries(
        lines_df.where("line_no = 1"), rules_path, f"{out}/twice"
    ).isEmpty()
    prepare_deliveries(lines_df.where("file_id <= 2"), rules_path, f"{out}/twice")
    assert_same_rows(
        prepare_deliveries(lines_df.where("file_id >= 2"), rules_path, f"{out}/twice"),
        prepare_deliveries(lines_df, rules_path, f"{out}/once"),
    )


@pytest.fixture(scope="module")
def streamed(data):
    return stream_to_prediction_table(data, commits=3).removeprefix("file:")


def test_inspect_table_ignores_uncommitted_files_and_is_read_only(
    spark, data, streamed
):
    initial_stats = inspect_table(spark, streamed).collect()
    shutil.copy(
        next(iter(get_file_mtimes(streamed))), Path(streamed, "part-unfinished.parquet")
    )
    mtimes_before = get_file_mtimes(streamed)

    assert inspect_table(spark, streamed).collect() == initial_stats
    assert initial_stats[0].table_rows == data.scan("request_messages").count()
    assert get_file_mtimes(streamed) == mtimes_before


def test_failed_compaction_preserves_source_table_and_can_be_retried(
    spark, streamed, out, monkeypatch
):
    original_rows = collect_dicts(read_table(spark, streamed))
    with monkeypatch.context() as patch, pytest.raises(Exception, match="power cut"):
        patch.setattr(
            predictions, "sent_date", lambda: F.raise_error("power cut").cast("date")
        )
        compact_table(spark, streamed, out)
    compacted_df = compact_table(spark, streamed, out)

    assert_same_rows(read_table(spark, streamed), original_rows)
    assert_same_rows(compacted_df.drop("sent_date"), original_rows)
    assert (
        len(get_file_mtimes(out)) == compacted_df.select("sent_date").distinct().count()
    )
    with pytest.raises(ValueError, match="onto itself"):
        compact_table(spark, streamed, f"{streamed}/")


def test_table_maintenance_rejects_delta_tables(spark, live, streamed, out):
    Path(out, "_delta_log").mkdir()
    day = date(2025, 2, 10)
    with pytest.raises(ValueError, match="is a Delta table"):
        compact_table(spark, out, f"{out}-compacted")
    with pytest.raises(ValueError, match="is a Delta table"):
        rescore_days(
            read_table(spark, streamed).select("*", sent_date()), out, live, day, day
        )


def test_reconciliation_scores_only_missing_messages_and_is_idempotent(
    spark, data, streamed, out
):
    predictions_df = read_table(spark, streamed)
    messages_df = data.scan("request_messages")
    predictions_df.where("partition_id != 90").union(
        predictions_df.where("partition_id = 91")
    ).write.parquet(f"{out}/faulty")
    topic_df = messages_df.where("partition_id != 95")
    candidate_model = data.forest("candidate")

    first_run_df = reconcile_table(
        topic_df, candidate_model, f"{out}/faulty", f"{out}/once"
    )
    second_run_df = reconcile_table(
        topic_df, candidate_model, f"{out}/once", f"{out}/twice"
    )

    assert_same_rows(
        first_run_df.select(*OFFSET_COLUMNS), messages_df.select(*OFFSET_COLUMNS)
    )
    edge_case_df = first_run_df.where("partition_id >= 90").select(
        "partition_id", "model_name", "rows_before"
    )
    assert set(edge_case_df.collect()) == {
        (90, "candidate", 0),
        (91, "live", 2),
        (95, "live", 1),
    }
    assert_same_rows(
        second_run_df.drop("rows_before"), first_run_df.drop("rows_before")
    )


def test_backfill_overwrites_only_target_partitions_and_is_idempotent(
    spark, data, streamed, out
):
    compact_table(spark, streamed, out)
    mtimes_before = get_file_mtimes(out)
    backfill_dates = (date(2025, 2, 8), date(2025, 2, 9))

    rescore_days(read_table(spark, out), out, data.forest("candidate"), *backfill_dates)
    first_run_rows = collect_dicts(read_table(spark, out))
    rescore_days(read_table(spark, out), out, data.forest("candidate"), *backfill_dates)

    rewritten_partitions = {
        path.parent.name
        for path, _ in mtimes_before.items() ^ get_file_mtimes(out).items()
    }
    assert rewritten_partitions == {f"sent_date={day}" for day in backfill_dates}
    assert_same_rows(read_table(spark, out), first_run_rows)


def test_merge_requests_is_idempotent(spark, data, live, streamed, out):
    class_table = CurrentClassTable(spark, out)
    scored_df = live.score(zero_fill(data.typed_requests()))
    class_table.merge_messages(read_table(spark, streamed))
    first_merge = class_table.merge_requests(scored_df)
    second_merge = class_table.merge_requests(scored_df)

    assert_same_rows(
        class_table.table.read(),
        class_table.describe_merge(first_merge).select("request_id", "prediction"),
    )
    assert set(column(class_table.describe_merge(second_merge), "action")) == {
        "kept",
        "confirmed",
    }
