"""Test that winnowing finds exactly the same overlaps as a brute-force n-gram comparison."""

import random
import re

import duckdb
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from creditgrove.execution import create_local_dataframe
from creditgrove.llm.decontamination import (
    BenchmarkIndex,
    drop_contaminated,
    mark_contamination,
)
from creditgrove.llm.queries import benchmark_contamination
from creditgrove.llm.queries_sql import BENCHMARK_CONTAMINATION
from tests.llm.corpus import (
    collect_and_check_passthrough,
    documents,
    lower,
    make_edge_case_rows,
    generate_text,
    get_ngrams,
    assert_same_rows,
)
from tests.support import get_physical_plan

ITEM_SCHEMA = "item_id long, text string"
WORDS = st.sampled_from(["a", "A,", "b", "b", "é"])
TEXTS = st.lists(st.lists(WORDS, max_size=25).map(" ".join), min_size=1, max_size=5)


def reference_overlap(text, items, window_words=10):
    def tokenize(raw_text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(raw_text))

    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        width = min(len(tokenize(item_text)), window_words)
        item_ngrams = set(get_ngrams(tokenize(item_text), width)) - {()}
        starts = [
            start
            for start, ngram in enumerate(get_ngrams(words, width))
            if ngram in item_ngrams
        ]
        hit_positions |= {start + offset for start in starts for offset in range(width)}
        matched_ids |= {item_id} if starts else set()
    return len(words), sorted(hit_positions), sorted(matched_ids - {None})


@settings(max_examples=200)
@given(TEXTS, TEXTS, st.integers(1, 8))
def test_overlap_has_no_false_negatives_or_positives(texts, items, window_words):
    index = BenchmarkIndex(
        pa.table({"item_id": range(len(items)), "text": items}), window_words
    )
    actual = [
        tuple(row.values())
        for row in pa.table(index.overlap(pa.array(texts))).to_pylist()
    ]
    assert actual == [
        reference_overlap(text, list(enumerate(items)), window_words) for text in texts
    ]


@pytest.fixture(scope="module")
def items():
    edge_cases = [
        (20, None),
        (21, "?!"),
        (22, "two-three"),
        (None, "ha " * 12),
        (3, generate_text(3, 30)),
        (23, generate_text(4, 15)),
    ]
    return [
        *((item_id, generate_text(item_id, 30)) for item_id in range(12)),
        *edge_cases,
    ]


@pytest.fixture(scope="module")
def rows():
    def generate_text_with_excerpts(seed):
        rng = random.Random(seed)
        excerpts = [
            generate_text(rng.randrange(12), 30).split()[seed % 9 :][: 7 + seed % 6]
            for _ in range(2)
        ]
        return f"{generate_text(-seed, 20)} {', '.join(excerpts[0]).replace('ka', 'KA')}. Then\n{' '.join(excerpts[1])}"

    return [
        (doc_id, generate_text_with_excerpts(doc_id)) for doc_id in range(100, 160)
    ] + make_edge_case_rows()


@pytest.mark.parametrize(
    "block_bytes", [10**6, 1200], ids=["one block", "three blocks"]
)
def test_mark_contamination_matches_brute_force(spark, rows, items, block_bytes):
    marked = mark_contamination(
        documents(spark, rows),
        create_local_dataframe(spark, items, ITEM_SCHEMA),
        block_bytes=block_bytes,
    )
    actual = (
        (row.doc_id, row.n_words, row.hit_words, row.item_ids)
        for row in collect_and_check_passthrough(marked)
    )
    assert_same_rows(
        actual, ((doc_id, *reference_overlap(text, items)) for doc_id, text in rows)
    )


def test_drop_contaminated_keeps_only_clean_rows_and_evaluates_udf_once(
    spark, rows, items
):
    docs = documents(spark, rows)
    clean_docs = drop_contaminated(
        docs, create_local_dataframe(spark, items, ITEM_SCHEMA)
    )

    assert (
        clean_docs.columns == docs.columns
        and get_physical_plan(clean_docs).count("ArrowEvalPython") == 1
    )
    assert_same_rows(
        (row[:2] for row in collect_and_check_passthrough(clean_docs)),
        (row for row in rows if not reference_overlap(row[1], items)[1]),
    )


def test_handles_empty_benchmark_and_empty_corpus(spark, rows, items):
    assert drop_contaminated(
        documents(spark, rows), create_local_dataframe(spark, [], ITEM_SCHEMA)
    ).count() == len(rows)
    assert (
        mark_contamination(
            documents(spark, []), create_local_dataframe(spark, items, ITEM_SCHEMA)
        ).collect()
        == []
    )


def test_query_matches_reference_sql(spark, data_root):
    data_dir = data_root / "sf0.001"
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        expected = connection.sql(BENCHMARK_CONTAMINATION).fetchall()

    assert any(contaminated for *_, contaminated in expected)
    assert_same_rows(benchmark_contamination(spark, str(data_dir)).collect(), expected)
