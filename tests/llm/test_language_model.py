"""Test that the sharded automaton's scores match the smoothing formula applied to raw n-gram counts."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from creditgrove.llm.arrays import mix64
from creditgrove.llm.automaton import Smoothing, Tokens, build_reachable_automaton
from creditgrove.llm.count_exchange import Totals
from creditgrove.llm.language_model import score_language_model
from tests.llm.corpus import (
    documents,
    lower,
    make_edge_case_rows,
    get_ngrams,
    split_words,
)
from tests.support import assert_same_rows

SMOOTHING = Smoothing(prior_scale=2.0, prior_growth=0.25)


def reference_scores(rows, is_training, order):
    tokenized_docs = [
        (doc_id, ["", *split_words(lower(text)), ""]) for doc_id, text in rows
    ]
    training_docs = [tokens for doc_id, tokens in tokenized_docs if is_training(doc_id)]
    unigram_counts = Counter(token for tokens in training_docs for token in tokens[1:])
    ngram_counts = Counter(
        ngram
        for tokens in training_docs
        for length in range(2, order + 1)
        for ngram in get_ngrams(tokens, length)
    )
    context_counts = Counter(ngram[:-1] for ngram in ngram_counts.elements())
    total_tokens = unigram_counts.total()

    def probability(ngram):
        if len(ngram) == 1:
            return (unigram_counts[ngram[0]] + 0.1) / (
                total_tokens + 0.1 * (len(unigram_counts) + 1)
            )
        prior_strength = 2 * max(context_counts[ngram[:-1]], 1) ** 0.25
        return (ngram_counts[ngram] + prior_strength * probability(ngram[1:])) / (
            context_counts[ngram[:-1]] + prior_strength
        )

    def log_probability(tokens, max_order):
        ends = range(2, len(tokens) + 1)
        return sum(
            math.log10(probability(tuple(tokens[max(end - max_order, 0) : end])))
            for end in ends
        )

    return [
        {
            "doc_id": doc_id,
            "training": is_training(doc_id),
            "n_tokens": len(tokens) - 1,
            "n_known": sum(token in unigram_counts for token in tokens[1:]),
            "train_tokens": total_tokens,
            "base_score": log_probability(tokens, 1),
            "score": log_probability(tokens, order),
        }
        for doc_id, tokens in tokenized_docs
    ]


def generate_sentence(seed):
    """Generate words that mostly follow a fixed cycle, so that context helps predict the next word."""
    rng, word_ids = random.Random(seed), [0]
    for _ in range(rng.choice([3, 40, 300])):
        word_ids.append((word_ids[-1] + rng.choice([1, 1, 1, 1, 2, 9])) % 30)
    return " ".join(f"W{word_id}" for word_id in word_ids)


@pytest.mark.parametrize(
    ("order", "block_bytes", "fan_out"),
    [(3, 2**22, 512), (2, 5000, 3)],
    ids=["flat", "levels"],
)
def test_scores_match_brute_force(spark, order, block_bytes, fan_out):
    rows = [
        (doc_id, generate_sentence(doc_id)) for doc_id in range(120)
    ] + make_edge_case_rows()
    expected = reference_scores(
        rows, lambda doc_id: doc_id is not None and doc_id % 5 != 0, order
    )
    is_training = F.col("doc_id") % 5 != 0
    scores = score_language_model(
        documents(spark, rows), is_training, order, SMOOTHING, block_bytes, fan_out
    )

    assert_same_rows(scores, expected)
    held_out = [
        row for row in expected if not row["training"] and row["doc_id"] in range(120)
    ]
    assert sum(row["score"] for row in held_out) > 0.4 * sum(
        row["base_score"] for row in held_out
    )


def test_transition_probabilities_sum_to_one():
    symbols = np.array([0, *np.random.default_rng(0).integers(1, 5, 60), 0])
    tokens = Tokens(mix64(symbols), np.array([0, len(symbols)]))
    counts_by_order = [
        np.unique(keys[ends > 0], return_counts=True)[1]
        for ends, keys in tokens.grams(4)
    ]
    automaton = build_reachable_automaton(
        tokens,
        [Totals(counts, counts.sum(), len(counts)) for counts in counts_by_order],
        SMOOTHING,
    )

    vocab_with_oov = mix64(np.arange(6))
    state = np.zeros(1, int)
    for token in tokens.hashes[:-1]:
        state, _ = automaton.step(state, np.array([token]))
        assert (
            10 ** automaton.step(state.repeat(6), vocab_with_oov)[1]
        ).sum() == pytest.approx(1)


def test_handles_empty_training_set_and_empty_corpus(spark):
    untrained_scores = score_language_model(documents(spark, [(1, None)]), F.lit(False))

    assert untrained_scores.collect() == [(1, False, 1, 0, 0, 0.0, 0.0)]
    assert (
        score_language_model(documents(spark, []), F.lit(True), order=1).collect() == []
    )
