"""Substring deduplication by content-defined chunking with a gear rolling hash.

Chunk boundaries are placed at local minima of the rolling hash. They depend only on nearby bytes, so a passage
produces the same chunks in every document, regardless of its offset.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditgrove.llm.arrays import (
    mix64,
    parent_indices_at,
    subdivide_offsets,
    rolling_min,
)
from creditgrove.llm.documents import (
    DOCUMENT_KEY_COLUMNS,
    Columns,
    select_keyed_texts,
    take_keys,
    map_text_batches,
)
from creditgrove.llm.skew import with_group_aggregates
from creditgrove.llm.spans import remove_spans
from creditgrove.llm.storage import materialize
from creditgrove.llm.texts import Texts, hash_strings

# The gear hash is h = 2h + GEAR_TABLE[byte]. With a 16-bit hash, each byte is shifted out after 16 steps.
GEAR_TABLE = mix64(np.arange(256)).astype(np.uint16)
GEAR_WINDOW_BYTES = 16

# Text with a short repeating period has no local minima, so chunk size is capped at this multiple of ``reach``.
MAX_CHUNK_FACTOR = 8


def remove_repeated_chunks(
    docs: DataFrame, reach: int = 16, min_span_bytes: int = 120
) -> DataFrame:
    """Remove spans of chunks from each ``text`` that also occur in a document with a smaller id.

    Chunks average ``2 * reach + 1`` bytes and are compared by 64-bit digest. Spans shorter than ``min_span_bytes`` are
    kept to preserve common phrases. Partial chunks at either end of a passage (about 40 bytes each by default) do not
    match and are also kept, so the defaults detect passages of at least about 250 bytes, or 45 words.

    Returns every row, with the columns from ``remove_spans``. Duplicates within a document are kept. Null text stays
    null, and a fully duplicated text becomes empty regardless of length. Rows with the same id count as one document,
    and null ids rank last. Other columns pass through unless an output has the same name. Empty input stays empty.
    """
    if reach < 1:
        raise ValueError("the reach must be at least one byte")

    def chunk_batch(batch: pa.RecordBatch) -> Columns:
        texts = Texts.of(batch["text"])
        chunk_offsets = find_chunk_offsets(texts, reach)
        row_indices = parent_indices_at(texts.offsets, chunk_offsets[:-1])
        digests = hash_strings(Texts(texts.data, chunk_offsets).to_arrow()).view(
            np.int64
        )
        starts = chunk_offsets[:-1] - texts.offsets[row_indices]
        return take_keys(batch, row_indices) | {
            "digest": digests,
            "start": starts,
            "size": np.diff(chunk_offsets),
        }

    chunks_df = map_text_batches(
        select_keyed_texts(docs),
        chunk_batch,
        "digest long, doc long, variant int, start int, size int",
    )
    with_first_doc_df = with_group_aggregates(
        materialize(chunks_df, "chunks"), "digest", first_doc=F.min("doc")
    )
    duplicates_df = with_first_doc_df.where(F.col("doc") > F.col("first_doc"))
    spans_df = duplicates_df.select(
        *DOCUMENT_KEY_COLUMNS, "start", (F.col("start") + F.col("size")).alias("end")
    )
    return remove_spans(docs, spans_df, min_bytes=min_span_bytes)


def gear_hashes(byte_values: np.ndarray) -> np.ndarray:
    """Return the rolling gear hash at each byte. Combining half-window hashes takes only four passes."""
    hashes = GEAR_TABLE.take(byte_values)
    window_size = 1
    while window_size < GEAR_WINDOW_BYTES:
        hashes[window_size:] += hashes[:-window_size] << window_size
        window_size *= 2
    return hashes


def find_chunk_offsets(texts: Texts, reach: int) -> np.ndarray:
    """Return the chunk start offsets for all texts, followed by the final end offset."""
    hashes = gear_hashes(texts.codes)
    window_mins = rolling_min(hashes, reach)
    candidates = hashes[reach:-reach]
    boundaries = (
        np.flatnonzero(
            (candidates < window_mins[: len(candidates)])
            & (candidates <= window_mins[reach + 1 :])
        )
        + reach
    )

    # Discard boundaries that depend on bytes from an adjacent text.
    row_indices = parent_indices_at(texts.offsets, boundaries)
    within_text = (
        boundaries - reach - GEAR_WINDOW_BYTES + 1 >= texts.offsets[row_indices]
    ) & (boundaries + reach < texts.offsets[row_indices + 1])
    return subdivide_offsets(
        np.sort(np.concatenate([boundaries[within_text], texts.offsets])),
        MAX_CHUNK_FACTOR * reach,
    )
