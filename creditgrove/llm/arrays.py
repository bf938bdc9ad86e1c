"""NumPy utilities for ragged arrays: variable-length sequences stored as a flat array with offsets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the SplitMix64 mixer. Distinct values never collide."""
    mixed = values.astype(np.uint64) + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    return mixed ^ (mixed >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the parent sequence index of every element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def parent_indices_at(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the parent sequence index of each given position."""
    return np.searchsorted(offsets, positions, side="right") - 1


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def subdivide_offsets(offsets: np.ndarray, max_length: int) -> np.ndarray:
    """Return offsets that drop empty sequences and split long ones every ``max_length`` elements."""
    part_counts = -(-np.diff(offsets) // max_length)
    starts = np.repeat(offsets[:-1], part_counts) + max_length * concat_ranges(
        np.zeros_like(part_counts), part_counts
    )
    return np.append(starts, offsets[-1])


def iter_batch_slices(offsets: np.ndarray, max_elements: int) -> Iterator[slice]:
    """Yield slices of whole sequences totalling at most ``max_elements``. An oversized sequence gets its own batch."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            int(parent_indices_at(offsets, offsets[start] + max_elements)), start + 1
        )
        yield slice(start, stop)
        start = stop


def rolling_min(values: np.ndarray, window_size: int) -> np.ndarray:
    """Compute the rolling minimum over ``window_size`` values by window doubling."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values


def rolling_sum(values: np.ndarray, window_size: int) -> np.ndarray:
    """Compute the rolling sum over ``window_size`` values by window doubling, preserving the input dtype."""
    if window_size == 1:
        return values
    half_size = window_size // 2
    half_sums = rolling_sum(values, half_size)
    sums = half_sums[:-half_size] + half_sums[half_size:]
    return sums[:-1] + values[window_size - 1 :] if window_size % 2 else sums


def hash_ngrams(symbols: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return a 64-bit hash of every n-gram of ``ngram_size`` symbols."""
    num_ngrams = max(len(symbols) - ngram_size + 1, 0)
    symbol_hashes = mix64(symbols)
    hashes = np.zeros(num_ngrams, np.uint64)
    for offset in range(ngram_size):
        hashes *= GOLDEN_GAMMA
        hashes += symbol_hashes[offset : offset + num_ngrams]
    return mix64(hashes)


def to_list_array(
    values: np.ndarray | pa.Array, offsets: np.ndarray, nulls: pa.Array | None = None
) -> pa.ListArray:
    """Build an Arrow list array from flat values, offsets and an optional null mask."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values, mask=nulls)


def ranges_to_list_array(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.ListArray:
    """Build an Arrow list array with one list per range of ``values``."""
    return to_list_array(
        values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
    )


def from_list_array(list_array: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of an Arrow list array, treating null lists as empty."""
    lengths = list_array.value_lengths().fill_null(0).to_numpy()
    return list_array.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(
        lengths
    )
