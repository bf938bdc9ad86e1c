"""Sampled segmentations follow the expected distribution, are deterministic, and decode losslessly."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from creditgrove.execution import create_local_dataframe
from creditgrove.llm.lattice import sample_pieces
from creditgrove.llm.piece_model import PieceModel
from creditgrove.llm.pieces import decode_pieces, encode_pieces
from creditgrove.llm.texts import Texts
from tests.llm.corpus import (
    collect_and_check_passthrough,
    documents,
    make_edge_case_rows,
    generate_text,
    assert_same_rows,
    tokenizer_path,
)


@pytest.fixture(scope="module")
def path():
    return tokenizer_path("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def model(path):
    return PieceModel(path)


@pytest.fixture(scope="module")
def library(path):
    return SentencePieceProcessor(model_file=path)


def sample(model, texts, seeds, alpha=1.0):
    ids, offsets = sample_pieces(
        model, Texts.of(pa.array(texts, pa.string())), np.array(seeds), alpha
    )
    return [tuple(ids[start:end].tolist()) for start, end in zip(offsets, offsets[1:])]


def all_segmentations(processor, text):
    if not text:
        return [()]
    prefix_ids = {
        end: processor.piece_to_id(text[:end].replace(" ", "▁"))
        for end in range(1, len(text) + 1)
    }
    return [
        (id_, *rest)
        for end, id_ in prefix_ids.items()
        if id_
        for rest in all_segmentations(processor, text[end:])
    ]


@pytest.mark.parametrize("alpha", [0.0, 0.2, 1.0, 50.0])
def test_sampled_segmentations_match_exact_distribution(model, library, alpha):
    text, n_samples = " then in", 40_000
    log_weights = {
        ids: alpha * model.log_probabilities[list(ids)].sum()
        for ids in all_segmentations(library, text)
    }
    log_normalizer = np.logaddexp.reduce(list(log_weights.values()))
    counts = Counter(
        sample(model, [text] * n_samples, np.arange(n_samples) * 1_000_003, alpha)
    )

    assert counts.keys() <= log_weights.keys()
    for ids, log_weight in log_weights.items():
        expected = n_samples * math.exp(log_weight - log_normalizer)
        assert abs(counts[ids] - expected) <= 4.5 * math.sqrt(expected) + 2


def test_repeated_words_are_sampled_independently(model):
    (ids,) = sample(model, [" the" * 2000], [5], alpha=0.0)
    assert len(set(ids)) == 10


@settings(max_examples=100)
@given(texts=st.lists(st.text() | st.text(" ▁a\n"), min_size=1, max_size=4))
def test_sampling_is_batch_independent_and_round_trips(model, texts):
    batch_ids = sample(model, texts, [7] * len(texts))

    assert batch_ids == [sample(model, [text], [7])[0] for text in texts]
    assert [
        model.spell(np.array(ids, int), np.array([0, len(ids)])).data.decode()
        for ids in batch_ids
    ] == texts


def test_encoding_round_trips_and_is_independent_of_partitioning(spark, path, library):
    rows = [
        *((doc_id, generate_text("same text", 50)) for doc_id in range(20)),
        *make_edge_case_rows(),
    ]
    docs = documents(spark, rows)
    encoded = collect_and_check_passthrough(encode_pieces(docs, path))

    assert all(
        row.lossless and row.n_pieces == len(row.piece_ids or []) for row in encoded
    )
    assert all(library.decode(row.piece_ids) == row.text for row in encoded if row.text)
    assert (
        len({tuple(row.piece_ids) for row in encoded if row.doc_id in range(20)}) == 20
    )
    assert_same_rows(encode_pieces(docs.coalesce(1), path).collect(), encoded)
    decoded_df = decode_pieces(encode_pieces(docs, path, seed=1).drop("text"), path)
    assert_same_rows(decoded_df.select("doc_id", "text").collect(), rows)
    assert encode_pieces(docs.where("doc_id = 3"), path, seed=1).first() not in encoded


def test_decoding_control_invalid_utf8_and_out_of_vocabulary_ids(spark, path, model):
    ids_df = create_local_dataframe(
        spark, [([1, 272, 2],), ([int(model.byte_ids[0xFF])],)], "piece_ids array<int>"
    )

    assert [row.text for row in decode_pieces(ids_df, path).collect()] == ["the", "�"]
    with pytest.raises(ValueError, match="outside the vocabulary"):
        model.spell(np.array([32_000]), np.array([0, 1]))


def test_handles_empty_input_and_null_text(spark, path):
    assert encode_pieces(documents(spark, []), path).collect() == []
    assert encode_pieces(documents(spark, [(1, None)]), path).first().piece_ids is None
