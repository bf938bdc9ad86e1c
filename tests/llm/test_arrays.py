"""Test the array primitives against pure-Python reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from creditgrove.llm.arrays import (
    hash_ngrams,
    lengths_to_offsets,
    iter_batch_slices,
    subdivide_offsets,
    rolling_min,
    rolling_sum,
)
from creditgrove.llm.minimisers import winnow
from creditgrove.llm.texts import Texts
from tests.llm.corpus import lower, split_words

many_examples = settings(max_examples=100)


@many_examples
@given(st.lists(st.none() | st.text("aBé \n\x0b\x00😀"), min_size=2))
def test_word_splitting_respects_text_boundaries(texts):
    words = Texts.of(pa.array(texts, pa.string())[1:]).lower().words()
    decoded_words = [word.decode() for word in words.spellings.to_arrow().to_pylist()]
    actual = [
        decoded_words[start:end] for start, end in zip(words.offsets, words.offsets[1:])
    ]
    assert actual == [split_words(lower(text)) for text in texts[1:]]


@many_examples
@given(st.lists(st.integers(0, 9)), st.integers(1, 12))
def test_rolling_min(values, width):
    expected = [
        min(values[start : start + width]) for start in range(len(values) - width + 1)
    ]
    assert rolling_min(np.array(values), width).tolist() == expected


@many_examples
@given(st.lists(st.integers(0, 9)), st.integers(1, 16))
def test_rolling_sum(values, width):
    expected = [
        sum(values[start : start + width]) for start in range(len(values) - width + 1)
    ]
    assert rolling_sum(np.array(values), width).tolist() == expected


def test_batches_respect_size_limit_unless_one_sequence_exceeds_it():
    assert list(iter_batch_slices(lengths_to_offsets([2, 2, 0, 9, 1, 4]), 4)) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 5),
        slice(5, 6),
    ]
    assert subdivide_offsets(np.array([0, 0, 7, 9]), 3).tolist() == [0, 3, 6, 7, 9]


@many_examples
@given(st.lists(st.lists(st.integers(0, 2), max_size=20), min_size=1, max_size=4))
def test_winnow_selects_leftmost_minimum_hash_per_span(sequences):
    symbols = np.array(sum(sequences, []), int)
    offsets = lengths_to_offsets(list(map(len, sequences)))
    hashes = hash_ngrams(symbols, 2) >> 32
    minimisers = winnow(symbols, offsets, span=6, gram=2)

    span_ranges = zip(minimisers.positions, minimisers.first_span, minimisers.last_span)
    actual = {
        span: position
        for position, first, last in span_ranges
        for span in range(first, last + 1)
    }
    spans = [
        span
        for start, end in zip(offsets, offsets[1:])
        for span in range(start, end - 5)
    ]
    assert actual == {span: span + hashes[span : span + 5].argmin() for span in spans}
