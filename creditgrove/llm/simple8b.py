"""Simple-8b word-aligned encoding (Anh and Moffat, 2010) of 32-bit ids, with escapes and blocks.

The top four bits of each 64-bit word select how the other 60 are divided into slots, filled from the least significant
bit. An all-ones slot is an escape marker: its id is the next entry in a separate list, so one large id does not force
wide slots on its neighbours. Words never cross block boundaries, so any range of blocks can be decoded independently.
"""

from typing import NamedTuple

import numpy as np

from creditgrove.llm.arrays import concat_ranges, rolling_sum

# Slot count and bit width for each selector. Zero-width slots encode runs of zeros.
SLOTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60], np.uint64)
SELECTOR_SHIFT = 60
WORD_BITS, ESCAPE_BITS = 64, 32

BLOCK_IDS = 1024

_MASKS = (1 << WIDTHS) - 1
_COST_UNITS_PER_BIT = 32
_INFEASIBLE_COST = np.uint16(0xFFFF)


class PackedIds(NamedTuple):
    """Simple-8b encoded ids. ``block_sizes`` has one row per block: its id count, word count and escape count."""

    words: np.ndarray
    escapes: np.ndarray
    block_sizes: np.ndarray


def pack(ids: np.ndarray, ids_per_block: int = BLOCK_IDS) -> PackedIds:
    """Encode unsigned 32-bit ids."""
    block_offsets = np.append(np.arange(0, len(ids), ids_per_block), len(ids))
    remaining_in_block = (
        (np.repeat(block_offsets[1:], np.diff(block_offsets)) - np.arange(len(ids)))
        .clip(max=SLOTS.max())
        .astype(np.uint8)
    )
    best_selectors = _choose_selectors(ids, remaining_in_block)
    starts = _find_word_starts(best_selectors, block_offsets)
    selectors = best_selectors[starts]

    words = selectors.astype(np.uint64) << SELECTOR_SHIFT
    is_escaped = np.zeros(len(ids), bool)
    for selector in np.flatnonzero(WIDTHS):
        word_indices = np.flatnonzero(selectors == selector)
        slot_indices = np.arange(SLOTS[selector])[:, None]
        positions = starts[word_indices] + slot_indices
        values = np.minimum(ids[positions], _MASKS[selector])
        is_escaped[positions[values == _MASKS[selector]]] = True
        words[word_indices] |= np.bitwise_or.reduce(
            values << slot_indices.astype(np.uint64) * WIDTHS[selector]
        )

    escape_positions = np.flatnonzero(is_escaped)
    offsets = np.column_stack(
        [
            block_offsets,
            np.searchsorted(starts, block_offsets),
            np.searchsorted(escape_positions, block_offsets),
        ]
    )
    return PackedIds(words, ids[escape_positions], np.diff(offsets, axis=0))


def unpack(words: np.ndarray, escapes: np.ndarray) -> np.ndarray:
    """Decode the words and escapes of consecutive blocks in one vectorised pass."""
    selectors = (words >> SELECTOR_SHIFT).astype(np.intp)
    counts = SLOTS[selectors]
    shifts = concat_ranges(np.zeros_like(counts), counts).view(np.uint64) * np.repeat(
        WIDTHS[selectors], counts
    )
    masks = np.repeat(_MASKS[selectors], counts)
    ids = np.repeat(words, counts) >> shifts & masks
    ids[(ids == masks) & (masks > 0)] = escapes
    return ids.astype(np.uint32)


def _choose_selectors(ids: np.ndarray, remaining_in_block: np.ndarray) -> np.ndarray:
    """Return the selector with the fewest bits per id, including escapes, for a word starting at each position."""
    # Pack the cost and selector into 16 bits so that a single minimum tracks both.
    best_costs = np.full(len(ids), _INFEASIBLE_COST)
    padded_ids = np.pad(ids, (0, SLOTS.max()))
    for selector, (slots, mask) in enumerate(zip(SLOTS.tolist(), _MASKS.tolist())):
        overflow_counts = rolling_sum(
            (padded_ids >= max(mask, 1)).view(np.uint8), slots
        )[: len(ids)]
        word_cost, escape_cost = (
            _COST_UNITS_PER_BIT * bits // slots << 4
            for bits in (WORD_BITS, ESCAPE_BITS)
        )
        costs = overflow_counts * np.uint16(escape_cost) + np.uint16(
            word_cost + selector
        )
        is_infeasible = (
            remaining_in_block < slots
            if mask
            else (remaining_in_block < slots) | (overflow_counts > 0)
        )
        np.minimum(best_costs, costs | is_infeasible * _INFEASIBLE_COST, out=best_costs)
    return (best_costs & 0xF).astype(np.uint8)


def _find_word_starts(selectors: np.ndarray, block_offsets: np.ndarray) -> np.ndarray:
    """Return the position of each word's first id, advancing through all blocks in lockstep."""
    is_start = np.zeros(len(selectors), bool)
    positions = block_offsets[:-1]
    ends = block_offsets[1:]
    while len(positions):
        is_start[positions] = True
        positions = positions + SLOTS[selectors[positions]]
        in_bounds = positions < ends
        positions = positions[in_bounds]
        ends = ends[in_bounds]
    return np.flatnonzero(is_start)
