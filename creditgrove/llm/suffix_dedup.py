"""Exact substring deduplication using a sparse word-level suffix array.

1. Keep only suffixes that start at a minimiser (anchors), about one in eighteen by default. Every window of
   ``min_words`` words contains an anchor, at the same relative offset in all of its occurrences.
2. Group suffixes by their leading n-gram, the head. Discard those whose head occurs in only one document.
3. Fetch the words of the remaining suffixes and sort by them. Comparing adjacent suffixes gives the longest common
   prefix (LCP) array, which identifies the runs of suffixes that match for any given length to the right.
4. Extend matches to the left one word at a time. A match is a duplicate if both sides together cover a full window.

Each suffix stores only the words of the windows that selected it. The windows of a longer match overlap, so merging
the spans reconstructs the full match. Words are compared by 32-bit hashes within each 64-bit head hash.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditgrove.llm.arrays import (
    from_list_array,
    parent_indices_at,
    ranges_to_list_array,
)
from creditgrove.llm.documents import (
    DOCUMENT_KEY_COLUMNS,
    NULL_ID_SENTINEL,
    Columns,
    select_keyed_texts,
    take_keys,
    map_text_batches,
    select_one_row_per_key,
)
from creditgrove.llm.minimisers import winnow
from creditgrove.llm.skew import with_group_aggregates
from creditgrove.llm.spans import remove_spans
from creditgrove.llm.storage import materialize
from creditgrove.llm.texts import Texts
from creditgrove.session import get_shuffle_partitions

# A head's suffixes are compared in memory if they fill at most half a partition, a limit clamped to these row counts.
SMALLEST_CROWD, LARGEST_CROWD = 100, 50_000

# Skew threshold as a fraction of a partition. It is low because all windows of a heavily duplicated text are equally
# frequent, and several can land in the same partition.
HEAVY_WINDOW_FILL = 0.125

_SPANS = "doc long, variant int, start long, end long"


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, head_words: int = 16
) -> DataFrame:
    """Remove from ``text`` every sequence of ``min_words`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace. Matching is case-sensitive but ignores the type and amount of whitespace.
    Every row is returned, with the columns added by ``remove_spans``. Repeats within a single document, null texts and
    texts shorter than ``min_words`` are left unchanged. Texts and matches may be any length. Rows that share an id
    count as one document, and null ids sort last. Input columns are preserved unless an output column has the same
    name. Empty input produces empty output.
    """
    if not 1 <= head_words <= min_words:
        raise ValueError("a head needs from one to min_words words")
    anchors = materialize(_select_anchors(docs, min_words, head_words), "anchors")
    anchors_with_stats = with_group_aggregates(
        anchors,
        "head",
        first_doc=F.min("doc"),
        last_doc=F.max("doc"),
        size=F.count("*"),
    )
    half_partition_size = anchors.count() // (
        2 * get_shuffle_partitions(docs.sparkSession)
    )
    is_skewed = F.col("size") > min(
        max(half_partition_size, SMALLEST_CROWD), LARGEST_CROWD
    )
    candidates = anchors_with_stats.where(
        F.col("first_doc") < F.col("last_doc")
    ).withColumn("crowded", is_skewed)

    suffixes = materialize(_with_context_words(docs, candidates), "suffixes")
    spans = _find_sparse_matches(suffixes.where(~F.col("crowded")), min_words)
    return remove_spans(
        docs,
        spans.union(_find_dense_matches(suffixes.where("crowded"), min_words)),
        in_words=True,
    )


def _select_anchors(docs: DataFrame, min_words: int, head_words: int) -> DataFrame:
    """Return each anchor's head hash, word position, and the left and right extent of its windows."""

    def winnow_batch(batch: pa.RecordBatch) -> Columns:
        words = Texts.of(batch["text"]).words()
        minimisers = winnow(words.hashes(), words.offsets, min_words, head_words)
        row_indices = parent_indices_at(words.offsets, minimisers.positions)
        return take_keys(batch, row_indices) | {
            "head": minimisers.hashes.view(np.int64),
            "position": minimisers.positions - words.offsets[row_indices],
            "left": minimisers.positions - minimisers.first_span,
            "right": minimisers.last_span + min_words - minimisers.positions,
        }

    schema = "head long, doc long, variant int, position int, left int, right int"
    return map_text_batches(select_keyed_texts(docs), winnow_batch, schema)


def _with_context_words(docs: DataFrame, anchors: DataFrame) -> DataFrame:
    """Add the word hashes of each anchor's ``suffix`` and of its left context, ``before``, ordered nearest first."""

    def extract_context(batch: pa.RecordBatch) -> Columns:
        words = Texts.of(batch["text"]).words()
        word_hashes = words.hashes().astype(np.int32)
        head, is_skewed, position, left, right = batch["anchors"].flatten().flatten()
        row_indices = np.repeat(np.arange(len(batch)), batch["anchors"].value_lengths())
        starts = words.offsets[row_indices] + position.to_numpy()
        return take_keys(batch, row_indices) | {
            "head": head,
            "crowded": is_skewed,
            "position": position,
            "before": ranges_to_list_array(
                word_hashes[::-1], len(word_hashes) - starts, left.to_numpy()
            ),
            "suffix": ranges_to_list_array(word_hashes, starts, right.to_numpy()),
        }

    anchor = F.struct("head", "crowded", "position", "left", "right")
    anchors_by_doc = anchors.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
        F.collect_set(anchor).alias("anchors")
    )
    texts = select_keyed_texts(
        select_one_row_per_key(docs.select("doc_id", "text"), anchors_by_doc), "anchors"
    )
    schema = "head long, crowded boolean, doc long, variant int, position long, before array<int>, suffix array<int>"
    return map_text_batches(texts, extract_context, schema)


def _find_sparse_matches(suffixes: DataFrame, min_words: int) -> DataFrame:
    def find_partition_matches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _find_duplicate_spans(batch, min_words)
            for batch in _rebatch_by_head(batches)
        )

    sorted_suffixes = (
        suffixes.drop("crowded")
        .repartition("head")
        .sortWithinPartitions("head", "suffix")
    )
    return sorted_suffixes.mapInArrow(find_partition_matches, _SPANS)


def _find_dense_matches(suffixes: DataFrame, min_words: int) -> DataFrame:
    """Find duplicate spans for skewed heads, which have too many suffixes for a single task.

    Every window around these anchors is hashed. Full windows need no match extension, so duplicates are found by
    aggregating on the hash, which can be distributed across any number of tasks.
    """
    words = F.concat(F.reverse("before"), "suffix").alias("words")
    contexts = suffixes.select(
        *DOCUMENT_KEY_COLUMNS,
        (F.col("position") - F.size("before")).alias("origin"),
        words,
    )
    window_starts = F.sequence(F.lit(1), F.size("words") - min_words + 1)
    digests = F.transform(
        window_starts, lambda start: F.xxhash64(F.slice("words", start, min_words))
    )
    exploded_df = contexts.select(
        *DOCUMENT_KEY_COLUMNS, "origin", F.posexplode(digests).alias("shift", "digest")
    )
    windows = materialize(
        exploded_df.select(
            *DOCUMENT_KEY_COLUMNS,
            "digest",
            (F.col("origin") + F.col("shift")).alias("start"),
        ),
        "windows",
    )
    windows_with_first_doc = with_group_aggregates(
        windows, "digest", HEAVY_WINDOW_FILL, first_doc=F.min("doc")
    )
    duplicates = windows_with_first_doc.where(F.col("doc") > F.col("first_doc"))
    return duplicates.select(
        *DOCUMENT_KEY_COLUMNS, "start", (F.col("start") + min_words).alias("end")
    )


def _rebatch_by_head(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted suffixes so that all rows with the same head are in one batch."""
    buffer = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*buffer, batch])
        heads = combined["head"].to_numpy()
        last_head_start = int(np.searchsorted(heads, heads[-1]))
        if last_head_start:
            yield combined[:last_head_start]
        buffer = [combined[last_head_start:]]
    yield from buffer


def _find_duplicate_spans(suffixes: pa.RecordBatch, min_words: int) -> pa.RecordBatch:
    """Given sorted suffixes, return the span around each whose windows also occur in documents with smaller ids."""
    doc_ids = suffixes["doc"].to_numpy()
    num_suffixes = len(suffixes)
    right_context, right_lengths = _to_padded_matrix(suffixes["suffix"])
    left_context, left_lengths = _to_padded_matrix(suffixes["before"])
    left_order = np.lexsort(left_context.T[::-1])
    right_lcp = _common_prefix_lengths(right_context)
    left_lcp = _common_prefix_lengths(left_context[left_order])

    left_run_ids = np.empty(num_suffixes, np.int64)
    left_extents, right_extents = np.zeros((2, num_suffixes), np.int64)
    for left in range(left_lengths.max() + 1):
        right = min_words - left
        right_run_ids, left_run_ids[left_order] = np.cumsum(
            right_lcp < right
        ), np.cumsum(left_lcp < left)
        candidates = np.flatnonzero((left <= left_lengths) & (right <= right_lengths))
        _, window_ids = np.unique(
            right_run_ids[candidates] * (num_suffixes + 1) + left_run_ids[candidates],
            return_inverse=True,
        )
        min_doc_ids = np.full(len(candidates), NULL_ID_SENTINEL)
        np.minimum.at(min_doc_ids, window_ids, doc_ids[candidates])
        duplicates = candidates[doc_ids[candidates] > min_doc_ids[window_ids]]
        left_extents[duplicates], right_extents[duplicates] = left, np.maximum(
            right_extents[duplicates], right
        )

    match_indices = np.flatnonzero(right_extents)
    positions = suffixes["position"].to_numpy()[match_indices]
    bounds = {
        "start": positions - left_extents[match_indices],
        "end": positions + right_extents[match_indices],
    }
    return pa.record_batch(take_keys(suffixes, match_indices) | bounds)


def _to_padded_matrix(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the lists as rows of a zero-padded matrix, along with their original lengths."""
    values, offsets = from_list_array(lists)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), max(lengths.max(), 1)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix, lengths


def _common_prefix_lengths(rows: np.ndarray) -> np.ndarray:
    """Return the length of the longest common prefix of each row and the previous row."""
    return np.append(
        0, np.logical_and.accumulate(rows[1:] == rows[:-1], axis=1).sum(axis=1)
    )
