"""Compare chunk- and suffix-based deduplication against brute-force reference implementations."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from creditgrove.llm import suffix_dedup
from creditgrove.llm.chunk_dedup import (
    GEAR_TABLE,
    find_chunk_offsets,
    remove_repeated_chunks,
)
from creditgrove.llm.suffix_dedup import remove_repeated_passages
from creditgrove.llm.texts import Texts
from tests.llm.corpus import (
    collect_and_check_passthrough,
    documents,
    make_edge_case_rows,
    generate_text,
    rank,
    get_ngrams,
    assert_same_rows,
    split_words,
)


def reference_chunks(data, radius=16):
    hashes, rolling_hash = [], 0
    for byte in data:
        hashes.append(
            rolling_hash := (2 * rolling_hash + int(GEAR_TABLE[byte])) % 2**16
        )
    positions = range(radius + 15, len(data) - radius)
    boundaries = [
        pos
        for pos in positions
        if min(hashes[pos - radius : pos])
        > hashes[pos]
        <= min(hashes[pos + 1 : pos + radius + 1])
    ]
    starts = [
        start
        for low, high in zip([0, *boundaries], [*boundaries, len(data)])
        for start in range(low, high, 8 * radius)
    ]
    return list(zip(starts, [*starts[1:], len(data)]))


def merge_spans(spans):
    result = []
    for start, end in sorted(spans):
        if result and start <= result[-1][1]:
            start = result.pop()[0]
        result.append((start, end))
    return result


def find_duplicate_spans(rows, get_segments):
    """For each row, merge the spans of its ``(content, start, end)`` segments whose content also occurs under a smaller ID."""
    segments_by_row, min_rank = [list(get_segments(text or "")) for _, text in rows], {}
    for (doc_id, _), segments in zip(rows, segments_by_row):
        min_rank |= {
            content: min(min_rank.get(content, rank(doc_id)), rank(doc_id))
            for content, *_ in segments
        }
    return [
        merge_spans(
            span for content, *span in segments if min_rank[content] < rank(row[0])
        )
        for row, segments in zip(rows, segments_by_row)
    ]


def remove_spans(row, spans):
    data = bytearray((row[1] or "").encode())
    for start, end in reversed(spans):
        del data[start:end]
    return (
        row[0],
        row[1] and data.decode(),
        spans,
        sum(end - start for start, end in spans),
    )


def outcomes(df):
    return [
        (row.doc_id, row.text, list(map(tuple, row.removed_spans)), row.removed_bytes)
        for row in collect_and_check_passthrough(df)
    ]


@pytest.fixture(scope="module")
def rows():
    """Build rows where IDs 0-149 share a 52-word passage, 200-219 share a 12-word phrase, and near-duplicates start at 300."""
    passage_rows = [
        (
            n,
            f"{generate_text(n, n % 40)} {generate_text('passage', 52)}\n{generate_text(-n, 30)}",
        )
        for n in range(150)
    ]
    phrase_rows = [
        (
            n,
            f"{generate_text(n, 60)} {generate_text('phrase', 12)} {generate_text(-n, 60)}",
        )
        for n in range(200, 220)
    ]
    words = generate_text("original", 300).split()
    near_duplicates = [
        (300 + pos, " \t".join([*words[:pos], "changed", *words[pos + 1 :]]))
        for pos in range(0, 300, 37)
    ]
    return passage_rows + phrase_rows + near_duplicates + make_edge_case_rows()


def test_insertion_changes_only_nearby_chunks():
    text = generate_text("text", 2000)
    texts = Texts.of(pa.array([text, f"{text[:5000]}inserted{text[5000:]}"]))
    offsets = find_chunk_offsets(texts, 16)
    chunks = Texts(texts.data, offsets).to_arrow().to_pylist()
    n_original_chunks = np.searchsorted(offsets, texts.offsets[1])

    assert 28 < len(texts.data) / len(chunks) < 40
    assert (
        1 <= len(set(chunks[n_original_chunks:]) - set(chunks[:n_original_chunks])) <= 4
    )


def test_chunk_dedup_matches_brute_force(spark, rows):
    def get_chunks(text):
        data = text.encode()
        return ((data[start:end], start, end) for start, end in reference_chunks(data))

    def trim_to_utf8_boundaries(text, spans):
        for start, end in spans:
            span_bytes = text.encode()[start:end]
            trimmed = span_bytes.decode(errors="ignore").encode()
            if len(trimmed) >= 120:
                yield start + span_bytes.find(trimmed), start + span_bytes.find(
                    trimmed
                ) + len(trimmed)

    actual = outcomes(remove_repeated_chunks(documents(spark, rows)))

    expected = zip(rows, find_duplicate_spans(rows, get_chunks))
    assert_same_rows(
        actual,
        (
            remove_spans(row, list(trim_to_utf8_boundaries(row[1], spans)))
            for row, spans in expected
        ),
    )
    assert {
        doc_id
        for doc_id, *_, removed_bytes in actual
        if removed_bytes and doc_id in range(300)
    } == set(range(1, 150))


def reference_passage_dedup(rows, min_words):
    def get_windows(text):
        return (
            (window, pos, pos + min_words)
            for pos, window in enumerate(get_ngrams(split_words(text), min_words))
        )

    for row, spans in zip(rows, find_duplicate_spans(rows, get_windows)):
        word_offsets = [
            word.span()
            for word in re.finditer(rb"[^\x20\x09-\x0D]+", (row[1] or "").encode())
        ]
        yield remove_spans(
            row,
            [
                (word_offsets[start][0], word_offsets[end - 1][1])
                for start, end in spans
            ],
        )


def test_passage_dedup_matches_brute_force(spark, rows):
    actual = outcomes(remove_repeated_passages(documents(spark, rows)))

    assert_same_rows(actual, reference_passage_dedup(rows, 50))
    assert {
        doc_id
        for doc_id, *_, removed_bytes in actual
        if removed_bytes and doc_id in range(300)
    } == set(range(1, 150))


@pytest.mark.parametrize("largest_crowd", [10, 10**6], ids=["dense", "sparse"])
def test_overlapping_matches_are_exact_with_and_without_hot_prefixes(
    spark, monkeypatch, largest_crowd
):
    monkeypatch.setattr(suffix_dedup, "SMALLEST_CROWD", largest_crowd)
    monkeypatch.setattr(suffix_dedup, "LARGEST_CROWD", largest_crowd)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 37)
    rows = [
        (doc_id, " ".join(random.Random(doc_id).choices("ab", k=70)))
        for doc_id in range(60)
    ]

    actual = outcomes(
        remove_repeated_passages(documents(session, rows), min_words=14, head_words=4)
    )
    assert_same_rows(actual, reference_passage_dedup(rows, 14))


@pytest.mark.parametrize("operator", [remove_repeated_chunks, remove_repeated_passages])
def test_handles_empty_input(spark, operator):
    assert operator(documents(spark, [])).collect() == []
