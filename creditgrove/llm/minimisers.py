"""Winnowing (Schleimer, Wilkerson and Aiken, 2003): content-defined selection of positions in a text.

Each sliding window of ``span`` words selects its minimiser: the n-gram with the smallest hash, leftmost on ties.
Identical windows therefore select the same n-gram at the same relative offset, and adjacent windows usually share one.
"""

from typing import NamedTuple

import numpy as np

from creditgrove.llm.arrays import hash_ngrams, concat_ranges, rolling_min

_LOW_32_BITS_MASK = np.uint64(2**32 - 1)


class Minimisers(NamedTuple):
    """Selected n-grams. Each is the minimiser of the windows starting at ``first_span`` through ``last_span``."""

    positions: np.ndarray
    hashes: np.ndarray
    first_span: np.ndarray
    last_span: np.ndarray


def winnow(
    symbols: np.ndarray, offsets: np.ndarray, span: int, gram: int
) -> Minimisers:
    """Return the minimisers of all windows within each sequence. Sequences shorter than ``span`` have none."""
    hashes = hash_ngrams(symbols, gram)
    # Replace the low 32 bits of each hash with its position, so the rolling minimum also gives the argmin.
    indexed_hashes = hashes & ~_LOW_32_BITS_MASK | np.arange(
        len(hashes), dtype=np.uint64
    )
    span_starts = concat_ranges(
        offsets[:-1], np.maximum(np.diff(offsets) - span + 1, 0)
    )
    min_positions = (
        rolling_min(indexed_hashes, span - gram + 1)[span_starts] & _LOW_32_BITS_MASK
    ).view(np.int64)
    run_offsets = np.flatnonzero(np.diff(min_positions, prepend=-1, append=-1))
    positions = min_positions[run_offsets[:-1]]
    return Minimisers(
        positions,
        hashes[positions],
        span_starts[run_offsets[:-1]],
        span_starts[run_offsets[1:] - 1],
    )
