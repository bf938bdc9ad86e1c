"""Detect benchmark contamination in training documents using winnowing.

Benchmark items and documents are reduced to fingerprints: the minimum n-gram hash in each window of words. The two
are joined on fingerprint, and each candidate match is extended word by word in both directions. A shared window
selects the same fingerprint in both texts, so there are no false negatives. The extension compares the actual words,
so there are no false positives.
"""

import string
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditgrove.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    parent_indices_at,
    iter_batch_slices,
    concat_ranges,
)
from creditgrove.llm.documents import (
    DOCUMENT_KEY_COLUMNS,
    Columns,
    select_keyed_texts,
    make_batched_udf,
    unique_column_name,
    with_struct_fields,
    join_document_results,
)
from creditgrove.llm.minimisers import winnow
from creditgrove.llm.storage import materialize
from creditgrove.llm.texts import Texts, make_byte_mask

# Words are runs of ASCII letters, ASCII digits and any non-ASCII characters. A-Z are lowercased first.
WORD_BYTES = make_byte_mask(
    (string.ascii_lowercase + string.digits).encode() + bytes(range(128, 256))
)

BLOCK_BYTES = 2**24
PAIRS_PER_BATCH = 2**18

_LIST_COLUMNS = ("hit_words", "item_ids")


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Annotate each row with its overlap with a benchmark that has ``item_id`` and ``text`` columns.

    A window is ``window_words`` consecutive words of an item, or the entire item if it is shorter. Adds ``n_words``,
    ``hit_words`` (zero-based positions of the words covered by a matching window) and ``item_ids`` (sorted ids of the
    matching items). Null texts have no words. Items with a null id produce hits but are not listed, and duplicate
    item ids are listed once. Each row is searched independently and in full, so duplicate rows get the same result
    and ids may be null. Other columns are preserved unless an output column has the same name. Either input may be
    empty.

    The benchmark is sent to tasks in blocks of about ``block_bytes``. A single block needs one scan of the documents
    and no shuffle. Each additional block needs another scan, and their hits are joined back in a single shuffle.
    """
    overlap_col = unique_column_name(docs, "_overlap")
    return with_struct_fields(
        _with_overlap(docs, overlap_col, benchmark, window_words, block_bytes),
        F.col(overlap_col),
    ).drop(overlap_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows in which ``mark_contamination`` finds no hits, preserving the input schema."""
    overlap_col = unique_column_name(docs, "_overlap")
    marked = _with_overlap(docs, overlap_col, benchmark, window_words, block_bytes)
    return marked.where(F.size(F.col(overlap_col)["hit_words"]) == 0).drop(overlap_col)


class WordIdSequences(NamedTuple):
    """Texts encoded as word ids from the benchmark vocabulary, with -1 for out-of-vocabulary words."""

    symbols: np.ndarray
    offsets: np.ndarray

    def fingerprints(self, window: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes and positions selected by winnowing with the given window size."""
        minimisers = winnow(self.symbols, self.offsets, window, gram=(window + 1) // 2)
        return minimisers.hashes, minimisers.positions


class BenchmarkIndex:
    """Index of one block of benchmark items, holding their word ids and sorted fingerprints per window size."""

    def __init__(self, items: pa.Table, window_words: int) -> None:
        words = Texts.of(items["text"].combine_chunks()).lower().words(WORD_BYTES)
        word_ids, self.vocabulary = words.numbered()
        self.item_ids = items["item_id"].combine_chunks()
        self.items = WordIdSequences(word_ids, words.offsets)
        self.fingerprints = {}
        window_sizes = np.minimum(np.diff(words.offsets), window_words)
        for window in np.unique(window_sizes[window_sizes > 0]).tolist():
            hashes, positions = self.items.fingerprints(window)
            indices = np.flatnonzero(
                window_sizes[parent_indices_at(words.offsets, positions)] == window
            )
            indices = indices[np.argsort(hashes[indices])]
            self.fingerprints[window] = hashes[indices], positions[indices]

    def overlap(self, texts: pa.Array) -> Columns:
        """Return the word count, matched word positions and matching item ids for each text."""
        words = Texts.of(texts).lower().words(WORD_BYTES)
        word_ids = (
            pc.index_in(words.spellings.to_arrow(), self.vocabulary)
            .fill_null(-1)
            .to_numpy()
        )
        docs = WordIdSequences(word_ids, words.offsets)

        is_hit = np.zeros(len(word_ids), bool)
        pairs = np.empty(0, np.int64)
        item_count = max(len(self.item_ids), 1)
        for window in self.fingerprints:
            for doc_pos, item_pos in self._join(docs, window):
                start, length = self._extend(docs, doc_pos, item_pos, window)
                is_match = length >= window
                is_hit[concat_ranges(start[is_match], length[is_match])] = True
                row = parent_indices_at(docs.offsets, doc_pos[is_match])
                item = parent_indices_at(self.items.offsets, item_pos[is_match])
                pairs = np.union1d(pairs, row * item_count + item)

        hits = np.flatnonzero(is_hit)
        hit_positions = hits - docs.offsets[parent_indices_at(docs.offsets, hits)]
        rows, items = np.divmod(pairs, item_count)
        return {
            "n_words": np.diff(docs.offsets),
            "hit_words": to_list_array(
                hit_positions, np.searchsorted(hits, docs.offsets)
            ),
            "item_ids": to_list_array(
                self.item_ids.take(items),
                np.searchsorted(rows, np.arange(len(docs.offsets))),
            ),
        }

    def _join(
        self, docs: WordIdSequences, window: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of document and item positions whose fingerprints match."""
        item_hashes, item_pos = self.fingerprints[window]
        doc_hashes, doc_pos = docs.fingerprints(window)
        starts = np.searchsorted(item_hashes, doc_hashes)
        has_match = item_hashes.take(starts, mode="clip") == doc_hashes
        starts = starts[has_match]
        doc_pos = doc_pos[has_match]
        counts = (
            np.searchsorted(item_hashes, doc_hashes[has_match], side="right") - starts
        )
        for batch in iter_batch_slices(lengths_to_offsets(counts), PAIRS_PER_BATCH):
            yield np.repeat(doc_pos[batch], counts[batch]), item_pos[
                concat_ranges(starts[batch], counts[batch])
            ]

    def _extend(
        self,
        docs: WordIdSequences,
        doc_pos: np.ndarray,
        item_pos: np.ndarray,
        window: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Extend each candidate match in both directions and return its start and length.

        Extension stops after one window, since more distant words are covered by other fingerprints.
        """
        row = parent_indices_at(docs.offsets, doc_pos)
        item = parent_indices_at(self.items.offsets, item_pos)
        max_left = np.minimum(
            doc_pos - docs.offsets[row], item_pos - self.items.offsets[item]
        )
        max_right = np.minimum(
            docs.offsets[row + 1] - doc_pos, self.items.offsets[item + 1] - item_pos
        )

        def count_matching_words(shifts: range, max_lengths: np.ndarray) -> np.ndarray:
            lengths = np.zeros(len(max_lengths), np.int64)
            active = np.arange(len(max_lengths))
            for shift in shifts:
                active = active[lengths[active] < max_lengths[active]]
                active = active[
                    docs.symbols[doc_pos[active] + shift]
                    == self.items.symbols[item_pos[active] + shift]
                ]
                lengths[active] += 1
            return lengths

        left_lengths = count_matching_words(range(-1, -window, -1), max_left)
        return doc_pos - left_lengths, left_lengths + count_matching_words(
            range(window), max_right
        )


def _with_overlap(
    docs: DataFrame,
    overlap_col: str,
    benchmark: DataFrame,
    window_words: int,
    block_bytes: int,
) -> DataFrame:
    """Add a struct column with each row's overlap, merged across all benchmark blocks."""
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    overlaps = _iter_block_overlaps(benchmark, window_words, block_bytes)
    marked = docs.withColumn(overlap_col, next(overlaps))
    overlap = F.col(overlap_col)
    if extra_hits := [
        _materialize_hits(docs, block_overlap) for block_overlap in overlaps
    ]:
        aggregations = [
            F.flatten(F.collect_list(field)).alias(field) for field in _LIST_COLUMNS
        ]
        hits = (
            reduce(DataFrame.union, extra_hits)
            .groupBy(*DOCUMENT_KEY_COLUMNS)
            .agg(*aggregations)
        )

        def merge_hits(doc_hits: Column) -> Column:
            combined = [
                F.coalesce(F.concat(overlap[field], doc_hits[field]), overlap[field])
                for field in _LIST_COLUMNS
            ]
            return F.struct(
                _overlap_struct(overlap["n_words"], *combined).alias(overlap_col)
            )

        marked = join_document_results(marked, hits, merge_hits)
    deduplicated = [
        F.sort_array(F.array_distinct(F.array_compact(overlap[field])))
        for field in _LIST_COLUMNS
    ]
    return marked.withColumn(
        overlap_col, _overlap_struct(overlap["n_words"], *deduplicated)
    )


def _overlap_struct(n_words: Column, hit_words: Column, item_ids: Column) -> Column:
    return F.struct(
        n_words.alias("n_words"),
        hit_words.alias("hit_words"),
        item_ids.alias("item_ids"),
    )


def _iter_block_overlaps(
    benchmark: DataFrame, window_words: int, block_bytes: int
) -> Iterator[Column]:
    """Yield an expression for the overlap of ``text`` with each benchmark block. There is always at least one."""
    items = benchmark.select("item_id", "text").where(F.col("text") != "")
    total_bytes = (
        items.agg(F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))).first()[0]
        or 1
    )
    num_blocks = -(-total_bytes // block_bytes)
    schema = f"n_words long, hit_words array<int>, item_ids array<{dict(items.dtypes)['item_id']}>"
    for block_id in range(num_blocks):
        block_items = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_id
        ).distinct()
        yield make_batched_udf(
            BenchmarkIndex(block_items.toArrow(), window_words).overlap, schema
        )(F.col("text"))


def _materialize_hits(docs: DataFrame, overlap: Column) -> DataFrame:
    hits = with_struct_fields(select_keyed_texts(docs), overlap).where(
        F.size("hit_words") > 0
    )
    return materialize(
        hits.select(*DOCUMENT_KEY_COLUMNS, *_LIST_COLUMNS).dropDuplicates(
            list(DOCUMENT_KEY_COLUMNS)
        ),
        "hits",
    )
