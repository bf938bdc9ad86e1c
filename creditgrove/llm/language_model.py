"""Score documents with an n-gram language model trained on the corpus itself.

The model is unpruned, so it grows with the corpus and always stays distributed. Documents are packed into blocks,
the blocks exchange their counts, and each block then builds and traverses the part of the automaton it can reach.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditgrove.llm.arrays import to_list_array, lengths_to_offsets, concat_ranges
from creditgrove.llm.automaton import (
    Smoothing,
    Tokens,
    build_reachable_automaton,
    unigram_probabilities,
)
from creditgrove.llm.count_exchange import (
    FAN_OUT,
    Counts,
    Totals,
    exchange_counts,
    pack_integers,
    unpack_integers,
)
from creditgrove.llm.documents import Columns, map_text_batches
from creditgrove.llm.storage import materialize
from creditgrove.llm.texts import Texts, hash_strings

BLOCK_BYTES = 2**22

# Marks the start and end of a text. It uses the hash of the empty string, since real words are never empty.
BOUNDARY_TOKEN_HASH = hash_strings(pa.array([b""]))[0]

_BLOCK_SCHEMA = "doc_ids array<long>, training array<boolean>, lengths binary, vocabulary binary, words binary"
_SCORE_SCHEMA = "doc_id long, training boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def score_language_model(
    docs: DataFrame,
    training: Column,
    order: int = 3,
    smoothing: Smoothing = Smoothing(),
    block_bytes: int = BLOCK_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Train an n-gram model on the rows where ``training`` is true, and score every row.

    Texts are split on ASCII whitespace, A-Z are lowercased, and an end token is appended. Tokens are identified by
    64-bit hashes. Null texts are treated as empty, and duplicate rows are counted each time.

    Returns ``doc_id``, ``training``, ``n_tokens``, ``n_known`` (how many of those tokens were seen in training),
    ``train_tokens`` (the total training token count) and two log10 probabilities: ``base_score`` under the unigram
    model and ``score`` under the full model. Both are 0 if there are no training rows. Other columns are dropped.

    Texts are never truncated, null ids are preserved, a null ``training`` is treated as false, and empty input
    produces no rows.
    """
    if order < 1 or min(smoothing) <= 0 or fan_out < 2:
        raise ValueError(
            "the order and the smoothing must be positive, and the fan-out at least 2"
        )
    input_df = docs.select(
        F.col("doc_id").cast("long"),
        "text",
        training.eqNullSafe(True).alias("training"),
    )
    packed = map_text_batches(input_df, _pack_block, _BLOCK_SCHEMA, block_bytes)
    # Materialize the blocks because responses refer to them by id: a retried task must not change their boundaries.
    blocks = materialize(
        packed.withColumn("block", F.monotonically_increasing_id()), "blocks"
    )

    def exchange_ngram_counts(length: int) -> DataFrame:
        responses = exchange_counts(
            blocks.drop("doc_ids"), partial(_count_ngrams, length), fan_out
        )
        return materialize(responses.withColumn("length", F.lit(length)), "counts")

    def score_group(block: pa.Table, responses: pa.Table) -> pa.Table:
        lengths = responses["length"].to_numpy()
        counts = [
            Totals.of(responses.filter(lengths == length))
            for length in range(1, order + 1)
        ]
        return _score_block(block.to_pylist()[0], counts, smoothing)

    # Process one n-gram length at a time, so that only that length's keys are on the shuffle disks.
    responses = reduce(DataFrame.union, map(exchange_ngram_counts, range(1, order + 1)))
    return (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(score_group, _SCORE_SCHEMA)
    )


def _pack_block(batch: pa.RecordBatch) -> Columns:
    words = Texts.of(batch["text"]).lower().words()
    word_ids, vocabulary = words.numbered()
    block_offsets = np.array([0, len(batch)])
    return {
        "doc_ids": to_list_array(batch["doc_id"], block_offsets),
        "training": to_list_array(batch["training"], block_offsets),
        "lengths": [pack_integers(np.diff(words.offsets))],
        "vocabulary": [hash_strings(vocabulary).tobytes()],
        "words": [pack_integers(word_ids)],
    }


def _unpack_tokens(block: dict) -> Tokens:
    lengths = unpack_integers(block["lengths"])
    offsets = lengths_to_offsets(lengths + 2)
    hashes = np.full(offsets[-1], BOUNDARY_TOKEN_HASH)
    vocabulary = np.frombuffer(block["vocabulary"], np.uint64)
    hashes[concat_ranges(offsets[:-1] + 1, lengths)] = vocabulary[
        unpack_integers(block["words"])
    ]
    return Tokens(hashes, offsets)


def _count_ngrams(length: int, block: dict) -> Counts:
    """Return every n-gram of the given length in the block, with its count in the training rows.

    The start-of-text marker is not counted as a token.
    """
    tokens = _unpack_tokens(block)
    is_training_token = np.repeat(block["training"], np.diff(tokens.offsets))
    is_training_token[tokens.offsets[:-1]] = False
    *_, (ends, keys) = tokens.grams(length)
    unique_keys, counts = np.unique(keys, return_counts=True)
    excluded_keys, excluded_counts = np.unique(
        keys[~is_training_token[ends]], return_counts=True
    )
    counts[np.searchsorted(unique_keys, excluded_keys)] -= excluded_counts
    return Counts(unique_keys, counts)


def _score_block(block: dict, counts: list[Totals], smoothing: Smoothing) -> pa.Table:
    tokens = _unpack_tokens(block)
    unigrams = counts[0]
    _, keys = next(tokens.grams(1))
    token_counts = np.delete(
        unigrams.totals[np.unique(keys, return_inverse=True)[1]], tokens.offsets[:-1]
    )
    n_tokens = np.diff(tokens.offsets) - 1
    starts = lengths_to_offsets(n_tokens)[:-1]
    return pa.table(
        {
            "doc_id": pa.array(block["doc_ids"], pa.int64()),
            "training": block["training"],
            "n_tokens": n_tokens,
            "n_known": np.add.reduceat(token_counts > 0, starts),
            "train_tokens": np.full(len(starts), unigrams.grand_total),
            "base_score": np.add.reduceat(
                np.log10(unigram_probabilities(token_counts, unigrams, smoothing)),
                starts,
            ),
            "score": build_reachable_automaton(tokens, counts, smoothing).traverse(
                tokens
            ),
        }
    )
