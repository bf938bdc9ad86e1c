"""Removal of byte or word spans from document text."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditgrove.llm.arrays import to_list_array, lengths_to_offsets, concat_ranges
from creditgrove.llm.documents import (
    DOCUMENT_KEY_COLUMNS,
    Columns,
    make_batched_udf,
    join_document_results,
)
from creditgrove.llm.texts import Texts

_RESULT = "text string, removed_spans array<struct<start: long, end: long>>, removed_bytes long"


def remove_spans(
    docs: DataFrame, spans: DataFrame, in_words: bool = False, min_bytes: int = 1
) -> DataFrame:
    """Remove spans from ``text`` and add ``removed_spans`` and their total size, ``removed_bytes``.

    ``spans`` holds the document key and a half-open range from ``start`` to ``end``, in bytes or words. Overlapping or
    adjacent spans are merged, and merged spans shorter than ``min_bytes`` are ignored. Reported spans are UTF-8 byte
    offsets into the original text and never split a character. Null text stays null.
    """

    def remove_batch_spans(column: pa.Array, span_lists: pa.ListArray) -> Columns:
        texts = Texts.of(column)
        row_indices, starts, ends = _byte_ranges(texts, span_lists, in_words)
        meets_min_length = ends - starts >= min_bytes
        row_indices = row_indices[meets_min_length]
        starts = starts[meets_min_length]
        ends = ends[meets_min_length]

        span_offsets = np.searchsorted(row_indices, np.arange(len(texts.offsets)))
        cumulative_removed = lengths_to_offsets(ends - starts)[span_offsets]
        cleaned = Texts(
            np.delete(texts.codes, concat_ranges(starts, ends - starts)).tobytes(),
            texts.offsets - cumulative_removed,
        )
        text_starts = texts.offsets[row_indices]
        removed_spans = pa.StructArray.from_arrays(
            [starts - text_starts, ends - text_starts], ["start", "end"]
        )
        return {
            "text": pc.if_else(column.is_valid(), cleaned.to_arrow(), None),
            "removed_spans": to_list_array(removed_spans, span_offsets),
            "removed_bytes": np.diff(cumulative_removed),
        }

    # Use collect_set so that duplicate rows add no spans and a document never has more spans than bytes.
    spans_by_doc = spans.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )
    return join_document_results(
        docs,
        spans_by_doc,
        lambda result: make_batched_udf(remove_batch_spans, _RESULT)(
            F.col("text"), result["spans"]
        ),
    )


def _byte_ranges(
    texts: Texts, span_lists: pa.ListArray, in_words: bool
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index and batch-relative start and end byte offsets of each merged span, in ascending order."""
    row_indices = np.repeat(
        np.arange(len(span_lists)), span_lists.value_lengths().fill_null(0)
    )
    row_indices, starts, ends = _merged(
        row_indices, *(bound.to_numpy() for bound in span_lists.flatten().flatten())
    )
    if in_words:
        words = texts.words()
        return (
            row_indices,
            words.starts[words.offsets[row_indices] + starts],
            words.ends[words.offsets[row_indices] + ends - 1],
        )

    starts = starts + texts.offsets[row_indices]
    ends = ends + texts.offsets[row_indices]
    is_continuation_byte = np.append(texts.codes >> 6 == 2, False)
    for _ in range(3):
        starts += is_continuation_byte[starts]
        ends -= is_continuation_byte[ends]
    return row_indices, starts, ends


def _merged(
    row_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges within each row. Starts and ends can safely be sorted independently."""
    starts = np.sort(row_indices << 32 | starts)
    ends = np.sort(row_indices << 32 | ends)
    has_gap = np.ones(len(starts) + 1, bool)
    has_gap[1:-1] = starts[1:] > ends[:-1]
    row_indices, starts = np.divmod(starts[has_gap[:-1]], 2**32)
    return row_indices, starts, ends[has_gap[1:]] % 2**32
