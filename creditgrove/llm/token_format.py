"""Binary file format for documents stored as Simple-8b encoded token ids. All numbers are little-endian.

=================  ==========================  ===========================================================
Section            Type                        Content
=================  ==========================  ===========================================================
words              uint64[words]               Packed token ids of all documents, concatenated
block offsets      int64[blocks + 1, 3]        Token, word and escape offsets of each block
document offsets   int64[documents + 1]        Token offset of each document
document ids       int64[doc_ids]              Ids of the leading documents; the rest have null ids
escapes            uint32[escapes]             Token ids that overflowed their slots
trailer            int64[5], 8 bytes           words, blocks, documents, doc_ids, escapes; then ``MAGIC``
=================  ==========================  ===========================================================
"""

from collections.abc import Iterable
from typing import BinaryIO

import numpy as np
import pyarrow as pa

from creditgrove.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    parent_indices_at,
)
from creditgrove.llm.simple8b import pack, unpack

MAGIC = b"S8BIDS01"

_TRAILER_BYTES = 5 * 8 + len(MAGIC)


def write_documents(
    sink: BinaryIO, batches: Iterable[tuple[pa.Array, pa.ListArray]], end_id: int
) -> tuple[int, int]:
    """Write batches of document ids and token ids, appending ``end_id`` to each document. Null ids must come last.

    Packed words are streamed to the sink; only the index and escapes are buffered. Returns document and token counts.
    """
    block_sizes = [np.zeros((1, 3), np.int64)]
    lengths = []
    doc_ids = []
    escapes = []
    for batch_doc_ids, token_lists in batches:
        token_ids, offsets = from_list_array(token_lists)
        packed = pack(np.insert(token_ids, offsets[1:], end_id))
        sink.write(packed.words.astype("<u8").tobytes())
        block_sizes.append(packed.block_sizes)
        lengths.append(np.diff(offsets) + 1)
        doc_ids.append(batch_doc_ids.drop_null().to_numpy())
        escapes.append(packed.escapes)

    block_offsets = np.concatenate(block_sizes).cumsum(axis=0)
    doc_offsets = lengths_to_offsets(np.concatenate(lengths))
    non_null_ids = np.concatenate(doc_ids)
    num_tokens, num_words, num_escapes = block_offsets[-1].tolist()
    sink.write(
        np.concatenate([block_offsets.ravel(), doc_offsets, non_null_ids])
        .astype("<i8")
        .tobytes()
    )
    sink.write(np.concatenate(escapes).astype("<u4").tobytes())
    sink.write(
        np.array(
            [
                num_words,
                len(block_offsets) - 1,
                len(doc_offsets) - 1,
                len(non_null_ids),
                num_escapes,
            ],
            "<i8",
        ).tobytes()
    )
    sink.write(MAGIC)
    return len(doc_offsets) - 1, num_tokens


class TokenFile:
    """Random-access reader for an open token file. Document ``i`` spans the tokens ``offsets[i]:offsets[i + 1]``."""

    def __init__(self, source: BinaryIO) -> None:
        self._source = source
        source.seek(max(source.seek(0, 2) - _TRAILER_BYTES, 0))
        trailer = source.read()
        if len(trailer) < _TRAILER_BYTES or not trailer.endswith(MAGIC):
            raise ValueError("not a complete token file")
        num_words, num_blocks, num_docs, num_doc_ids, _ = np.frombuffer(
            trailer, "<i8", 5
        ).tolist()

        section_ends = np.cumsum([3 * (num_blocks + 1), num_docs + 1, num_doc_ids])
        block_offsets, self.offsets, doc_ids, _ = np.split(
            self._read(8 * num_words, "<i8", section_ends[-1]), section_ends
        )
        self.doc_ids = pa.concat_arrays(
            [pa.array(doc_ids), pa.nulls(num_docs - num_doc_ids, pa.int64())]
        )
        self._blocks = block_offsets.reshape(-1, 3)
        self._escapes_at = 8 * (num_words + section_ends[-1])

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions ``[start, stop)``, reading only the blocks that contain them."""
        block_starts = self._blocks[:, 0]
        token_start, word_start, escape_start = self._blocks[
            parent_indices_at(block_starts, start)
        ]
        _, word_stop, escape_stop = self._blocks[np.searchsorted(block_starts, stop)]
        words = self._read(8 * word_start, "<u8", word_stop - word_start)
        escapes = self._read(
            self._escapes_at + 4 * escape_start, "<u4", escape_stop - escape_start
        )
        return unpack(words, escapes)[start - token_start : stop - token_start]

    def _read(self, byte_offset: int, dtype: str, count: int) -> np.ndarray:
        self._source.seek(int(byte_offset))
        return np.frombuffer(
            self._source.read(int(count) * np.dtype(dtype).itemsize), dtype
        )
