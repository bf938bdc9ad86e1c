"""Tests that per-key operators return correct results and distribute work evenly under key skew."""

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import groupby, pairwise

import pytest
from pyspark.sql import functions as F

from creditgrove.execution import create_local_dataframe
from creditgrove.operators import ordering
from creditgrove.operators.groups import (
    earliest_per_key,
    find_skewed_keys,
    latest_per_key,
    salted_join,
)
from creditgrove.operators.modes import impute_mode_by_key
from creditgrove.operators.offsets import lost_offset_ranges
from creditgrove.operators.ordering import (
    collapse_duplicates,
    expand_duplicates,
    slice_skewed_keys,
    with_nearest_non_null,
    with_preceding_sums,
)
from creditgrove.operators.outcomes import match_outcomes
from tests.support import column, get_physical_plan

START = datetime(2025, 1, 1)
SCHEMA = "key string, time timestamp_ntz, id bigint, value int"
ORDER = ["time", "id"]


@pytest.fixture(scope="module")
def rows():
    """Generate rows where about half share one key. Values are sparse, so many of that key's slices are all null."""
    rng = random.Random(3)
    timestamps = [
        None,
        START,
        START + timedelta(microseconds=1),
        START + timedelta(days=1),
    ]
    return [
        (
            rng.choice(["heavy", f"light{rng.randrange(100)}"]),
            rng.choice(timestamps),
            2**60 + i,
            rng.randrange(5) if rng.random() < 0.01 else None,
        )
        for i in range(3000)
    ]


def histories(rows):
    sorted_rows = sorted(rows, key=lambda row: (row[0], row[1] or datetime.min, row[2]))
    return [list(group) for _, group in groupby(sorted_rows, key=lambda row: row[0])]


def test_skewed_key_is_split_into_small_slices(spark, rows):
    sliced_df, _ = slice_skewed_keys(
        create_local_dataframe(spark, rows, SCHEMA), "key", ORDER
    )
    assert (
        max(column(sliced_df.groupBy("key", "_slice").count(), "count"))
        < len(rows) / 10
    )


def test_nearest_non_null_values_are_found_across_slices(spark, rows):
    def first_non_null(candidates):
        return next((row[3] for row in candidates if row[3] is not None), None)

    value_col = F.col("value")
    result_df = with_nearest_non_null(
        create_local_dataframe(spark, rows, SCHEMA),
        "key",
        ORDER,
        {"before": value_col},
        {"after": value_col},
    )

    assert Counter(map(tuple, result_df.collect())) == Counter(
        (*row, first_non_null(reversed(history[:i])), first_non_null(history[i + 1 :]))
        for history in histories(rows)
        for i, row in enumerate(history)
    )


def test_running_totals_carry_across_slices(spark, rows):
    sum_exprs = {"rank": F.lit(1), "sum": F.col("value")}
    result_df = with_preceding_sums(
        create_local_dataframe(spark, rows, SCHEMA), "key", ORDER, sum_exprs
    )

    assert Counter(map(tuple, result_df.collect())) == Counter(
        (*row, i, sum(preceding_row[3] or 0 for preceding_row in history[:i]))
        for history in histories(rows)
        for i, row in enumerate(history)
    )


def test_preceding_sums_handle_empty_input(spark):
    assert (
        with_preceding_sums(
            create_local_dataframe(spark, [], SCHEMA), "key", ORDER, {"rank": F.lit(1)}
        ).collect()
        == []
    )


def test_expand_duplicates_distributes_copies_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(ordering, "COPIES_PER_PIECE", 10)
    values = ["a"] * 101 + ["b"] * 10 + [None] * 2 + ["c"]
    collapsed_df = collapse_duplicates(
        create_local_dataframe(spark, [(value,) for value in values], "x string")
    )

    assert collapsed_df.count() == 4
    expanded_df = expand_duplicates(collapsed_df, most_copies=101)
    assert Counter(column(expanded_df)) == Counter(values)
    assert (
        max(Counter(column(expanded_df.select(F.spark_partition_id()))).values())
        < len(values) / 2
    )


def test_salted_join_matches_inner_join_with_balanced_partitions(spark, rows):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    notes = [
        ("heavy", "a"),
        ("heavy", "b"),
        ("light1", "c"),
        ("absent", "d"),
        (None, "e"),
    ]
    left_df = create_local_dataframe(session, rows, SCHEMA)
    right_df = create_local_dataframe(session, notes, "key string, note string")
    joined_df = salted_join(left_df, right_df, "key")

    expected = Counter(
        (*row, note) for row in rows for key, note in notes if row[0] == key
    )
    assert Counter(map(tuple, joined_df.collect())) == expected
    assert (
        max(Counter(column(joined_df.select(F.spark_partition_id()))).values())
        < joined_df.count() / 3
    )


def test_match_outcomes_balances_partitions_when_both_sides_are_skewed(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")

    def make_events(id_col, time_col, day_offset, value_col):
        timestamp_expr = f"timestamp_ntz'2025-02-10' + make_dt_interval(int({day_offset})) AS {time_col}"
        return session.range(600).selectExpr(
            f"id AS {id_col}",
            "'busy' AS request_id",
            timestamp_expr,
            f"1 AS {value_col}",
        )

    day_offsets = [-1, 30, 30, 31]
    outcomes_df = make_events(
        "outcome", "reported_at", f"array{tuple(day_offsets)}[int(id % 4)]", "label"
    )
    matched_df = match_outcomes(
        make_events("message", "sent_at", 0, "prediction"), outcomes_df
    )

    assert dict(matched_df.groupBy("outcome").count().collect()) == {
        n: 600 for n in range(600) if day_offsets[n % 4] == 30
    }
    assert (
        max(column(matched_df.groupBy(F.spark_partition_id()).count(), "count"))
        < 300 * 600 / 3
    )


def test_earliest_and_latest_per_key_use_partial_aggregation(spark, rows):
    df = create_local_dataframe(spark, rows, SCHEMA)
    latest_df = latest_per_key(df, ["key"], ORDER, F.count("*").alias("n"))

    assert set(map(tuple, latest_df.collect())) == {
        (*history[-1], len(history)) for history in histories(rows)
    }
    assert set(map(tuple, earliest_per_key(df, ["key"], ORDER).collect())) == {
        h[0] for h in histories(rows)
    }
    assert "partial_max_by" in get_physical_plan(latest_df)


def test_imputes_per_key_mode_for_skewed_and_non_skewed_keys(spark):
    skewed_rows = [
        ("heavy", value) for value in [2.0] * 100 + [1.0] * 100 + [None] * 300
    ]
    non_skewed_rows = [
        (f"light{key}", value)
        for key in range(200)
        for value in (float(key), float("nan"))
    ]
    edge_case_rows = [(None, 7.0), (None, None), ("empty", None)]
    df = create_local_dataframe(
        spark,
        skewed_rows + non_skewed_rows + edge_case_rows,
        "key string, value double",
    )

    assert "heavy" in find_skewed_keys(df, "key")
    assert len(find_skewed_keys(df, "key")) <= 16
    assert Counter(map(tuple, impute_mode_by_key(df, "key", ["value"]).collect())) == (
        {("heavy", 2.0): 100, ("heavy", 1.0): 400}
        | {(f"light{key}", key): 2 for key in range(200)}
        | Counter(edge_case_rows)
    )


@pytest.mark.parametrize("block_bits", [0, 3, 18])
def test_lost_offsets_do_not_depend_on_block_size(spark, block_bits):
    offsets_by_partition = {
        partition: sorted(random.Random(partition).sample(range(-40, 200), 90))
        for partition in range(2)
    }
    offsets_by_partition |= {2: [5], 3: [0, 2**40]}

    def get_sent_at(offset):
        return START - timedelta(microseconds=offset)

    message_rows = [
        (partition, offset, get_sent_at(offset))
        for partition, offsets in offsets_by_partition.items()
        for offset in offsets
    ]
    messages_df = create_local_dataframe(
        spark, message_rows, "partition_id long, msg_offset long, sent_at timestamp_ntz"
    )
    gaps_df = lost_offset_ranges(messages_df, block_bits)

    assert sorted(gaps_df.collect()) == [
        (
            partition,
            low + 1,
            high - 1,
            high - low - 1,
            get_sent_at(low),
            get_sent_at(high),
        )
        for partition, offsets in offsets_by_partition.items()
        for low, high in pairwise(offsets)
        if high - low > 1
    ]
