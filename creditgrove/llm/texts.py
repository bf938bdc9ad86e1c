"""Text batches stored as contiguous UTF-8 buffers, with vectorized word splitting."""

from collections.abc import Container
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from creditgrove.llm.arrays import lengths_to_offsets

WHITE_SPACE = b" \t\n\v\f\r"


def make_byte_mask(byte_values: Container[int]) -> bytes:
    """Build a translation table that maps the given bytes to 1 and all others to 0."""
    return bytes(value in byte_values for value in range(256))


NOT_SPACE = make_byte_mask(set(range(256)) - set(WHITE_SPACE))


class Texts(NamedTuple):
    """A batch of UTF-8 texts, where text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Build a batch from an Arrow column, treating nulls as empty strings."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets_buffer, data = column.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
        )
        return cls(data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0])

    @property
    def codes(self) -> np.ndarray:
        return np.frombuffer(self.data, np.uint8)

    def to_arrow(self) -> pa.LargeBinaryArray:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)

    def lower(self) -> "Texts":
        """Lowercase ASCII letters, leaving all other characters unchanged."""
        return Texts(self.data.lower(), self.offsets)

    def words(self, byte_mask: bytes = NOT_SPACE) -> "Words":
        """Split each text into maximal runs of the bytes selected by ``byte_mask``."""
        is_word_byte = np.frombuffer(self.data.translate(byte_mask), bool)
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[self.offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        separators = bytes(value for value in range(256) if not byte_mask[value])
        word_texts = Texts(
            self.data.translate(None, separators), lengths_to_offsets(ends - starts)
        )
        return Words(word_texts, starts, ends, np.searchsorted(starts, self.offsets))


class Words(NamedTuple):
    """Words and their byte ranges in the batch. Text ``i`` contains the words ``offsets[i]:offsets[i + 1]``."""

    spellings: Texts
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def numbered(self) -> tuple[np.ndarray, pa.LargeBinaryArray]:
        """Dictionary-encode the words, returning their indices and the vocabulary."""
        encoded = self.spellings.to_arrow().dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        word_indices, vocabulary = self.numbered()
        return hash_strings(vocabulary)[word_indices]


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each byte string."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, strings.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(strings),
    )
