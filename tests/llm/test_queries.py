"""Tests for the columns that queries derive from operator output: checksums, holdout splits and hex fingerprints."""

import zlib
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from creditgrove.llm import queries
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    assert_same_rows,
    tokenizer_path,
)
from tests.llm.test_language_model import reference_scores
from tests.llm.test_simhash import reference_simhash

ROWS = sorted(
    [
        *((doc_id, generate_text(doc_id % 40, 30)) for doc_id in range(60)),
        *make_edge_case_rows()[:9],
    ]
)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    documents(spark, ROWS).write.parquet(f"{path}/documents.parquet")
    return str(path)


def test_fingerprints_are_16_hex_digits(spark, folder):
    min_id_by_fingerprint = {
        reference_simhash(text): doc_id for doc_id, text in reversed(ROWS)
    }
    expected = (
        (
            doc_id,
            f"{reference_simhash(text):016x}",
            min_id_by_fingerprint[reference_simhash(text)],
        )
        for doc_id, text in ROWS
    )
    assert_same_rows(queries.simhash_components(spark, folder).collect(), expected)


def test_token_checksums_include_eos_token(spark, folder):
    tokenizer = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    ids = [
        np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for _, text in ROWS
    ]
    expected = zip(
        dict(ROWS),
        accumulate(map(len, ids), initial=0),
        map(len, ids),
        map(zlib.crc32, ids),
    )
    assert_same_rows(queries.token_file_contents(spark, folder).collect(), expected)


def test_language_model_training_excludes_held_out_split(spark, folder):
    expected_rows = reference_scores(
        ROWS, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 10 != 0, order=1
    )

    for actual, expected in zip(
        sorted(queries.language_model_scores(spark, folder).collect()),
        expected_rows,
        strict=True,
    ):
        assert actual.held_out != expected["training"]
        assert actual[2:6] == pytest.approx(tuple(expected.values())[2:6])
