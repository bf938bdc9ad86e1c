"""Tests for Simple-8b packing, the token file format, and round-tripping a corpus through token files."""

import io
import string
from itertools import accumulate, product
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

from creditgrove.llm import tokenizing
from creditgrove.llm.simple8b import pack, unpack
from creditgrove.llm.token_files import (
    to_arrow_uri,
    read_token_files,
    write_token_files,
)
from creditgrove.llm.token_format import TokenFile, write_documents
from creditgrove.llm.tokenizing import WordEncoder
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    rank,
    assert_same_rows,
    tokenizer_path,
)

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
EDGE_IDS = st.builds(
    lambda bits, offset: max(2**bits - offset, 0), st.integers(0, 32), st.integers(1, 2)
)


@settings(max_examples=150)
@given(
    st.lists(st.tuples(EDGE_IDS, st.sampled_from([1, 1, 2, 7, 130, 300]))),
    st.sampled_from([1, 5, 256, 1024]),
)
def test_pack_unpack_round_trip(runs, block_size):
    ids = np.array([value for value, count in runs for _ in range(count)], np.uint32)
    words, escapes, sizes = pack(ids, block_size)

    assert unpack(words, escapes).tolist() == ids.tolist()
    assert sizes.sum(axis=0).tolist() == [len(ids), len(words), len(escapes)]


@pytest.mark.parametrize(
    ("ids", "words", "escapes"),
    [
        ([0] * 360, [0 << 60, 1 << 60], []),
        (
            [40_000, 40_001, 40_002],
            [13 << 60 | 40_002 << 40 | 40_001 << 20 | 40_000],
            [],
        ),
        ([1] * 7 + [49_000] + [2] * 7, [0x5_2222222_F_1111111], [49_000]),
        ([2**32 - 1], [15 << 60 | 2**32 - 1], []),
    ],
)
def test_packed_word_bit_layout(ids, words, escapes):
    packed = pack(np.array(ids, np.uint32))
    assert (packed.words.tolist(), packed.escapes.tolist()) == (words, escapes)


def test_token_file_supports_random_access():
    rng, sink = np.random.default_rng(0), io.BytesIO()
    token_lists = [
        (rng.zipf(1.3, size) % 2**32).tolist() for size in (0, 5000, 3, 1023, 2500)
    ]
    doc_ids = pa.array([-4, 7, 7, 9, None])
    token_array = pa.array(token_lists, pa.list_(pa.uint32()))
    counts = write_documents(
        sink, [(doc_ids[:2], token_array[:2]), (doc_ids[2:], token_array[2:])], end_id=2
    )
    token_file = TokenFile(sink)
    ids = [token for tokens in token_lists for token in (*tokens, 2)]

    assert counts == (5, len(ids)) and token_file.doc_ids == doc_ids
    for start, stop in [
        (0, len(ids)),
        (1024, 2048),
        *np.sort(rng.integers(0, len(ids), (50, 2))),
    ]:
        assert token_file.ids(start, stop).tolist() == ids[start:stop]
    with pytest.raises(ValueError, match="not a complete token file"):
        TokenFile(io.BytesIO(sink.getvalue()[:-1]))


def test_word_encoder_matches_reference_tokenizer(monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_WORDS", 50)
    tokenizer = Tokenizer.from_file(tokenizer_path(WORD_BPE))
    encoder = WordEncoder(tokenizer.to_str())
    fragments = st.sampled_from(
        [*" \n\x0b\x1c\x85\xa0́eΣİ'7.", "'ll", "The", "<|endoftext|>"]
    ) | st.text(max_size=2)

    @settings(max_examples=150)
    @given(st.lists(st.lists(fragments).map("".join), max_size=5))
    def assert_ids_match(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == expected

    assert_ids_match()
    with pytest.raises(ValueError, match="encodes white space"):
        WordEncoder(Path(tokenizer_path(BYTE_BPE)).read_text())


def test_uncached_words_are_tokenized_once_in_batches(monkeypatch):
    tokenizer = Tokenizer.from_file(tokenizer_path(WORD_BPE))
    encoder = WordEncoder(tokenizer.to_str())
    tokenizer_spy = Mock(wraps=tokenizer)
    monkeypatch.setattr(encoder, "_tokenizer", tokenizer_spy)
    words = [f"word{i}" for i in range(3000)]
    for text in (" ".join(words[:2000]), " ".join(reversed(words))):
        assert encoder.encode(pa.array([text])).to_pylist() == [
            tokenizer.encode(text, add_special_tokens=False).ids
        ]

    tokenizer_inputs = [
        text
        for call in tokenizer_spy.encode_batch_fast.call_args_list
        for text in call.args[0]
    ]
    assert sum(text.count("word") for text in tokenizer_inputs) == len(words)
    assert len(tokenizer_inputs) < len(words) / 20


def test_case_and_punctuation_variants_share_one_encoding(monkeypatch):
    tokenizer = Tokenizer.from_file(tokenizer_path(WORD_BPE))
    encoder = WordEncoder(tokenizer.to_str())
    tokenizer_spy = Mock(wraps=tokenizer)
    monkeypatch.setattr(encoder, "_tokenizer", tokenizer_spy)
    text = "grove Grove, grove. Grove?! grove"

    assert encoder.encode(pa.array([text])).to_pylist() == [
        tokenizer.encode(text, add_special_tokens=False).ids
    ]
    assert str(tokenizer_spy.mock_calls).lower().count("grove") == 1


@pytest.mark.parametrize(
    "change", [None, "keeps case", "keeps words whole", "has an added word"]
)
def test_case_and_punctuation_handling_matches_reference_tokenizer(change):
    tokenizer = Tokenizer.from_file(tokenizer_path(WORD_BPE))
    if change == "keeps case":
        tokenizer.normalizer = normalizers.NFC()
    elif change == "keeps words whole":
        tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    elif change == "has an added word":
        tokenizer.add_tokens(["s.s"])
    # Synthetic texts that mix case, punctuation, Unicode and special-token fragments.
    fragments = [
        "",
        *" JIsé'.=7Σ\u030c\u0307\u0338",
        "<|",
        "|>",
        "endoftext",
        "Endoftext",
        "endofText",
    ]
    punctuation_cases = product(
        " ", string.ascii_letters, string.punctuation, ["", "s"]
    )
    texts = list(map("".join, [*product(fragments, repeat=3), *punctuation_cases]))

    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert (
        WordEncoder(tokenizer.to_str()).encode(pa.array(texts)).to_pylist() == expected
    )


@pytest.mark.parametrize(
    "vocabulary", [None, {"a": 0, "7": 1}], ids=["with a divider", "without one"]
)
def test_separator_like_and_zero_token_words_preserve_alignment(vocabulary):
    tokenizer = Tokenizer.from_file(tokenizer_path(WORD_BPE))
    if vocabulary:
        tokenizer = Tokenizer(models.BPE(vocabulary, []))
        tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    # These malformed words are synthetic test data.
    malformed_words = [
        "\x01",
        "a\x01",
        "\x01\x01a\x01",
        "`",
        "~",
        "\xa0",
        "\u2003\x85",
        "\u0301a",
        "a\xa0a",
        "<|endoftext|>",
        "'",
    ]
    texts = [
        text
        for i, word in enumerate(malformed_words)
        for text in (word, *(f"a{i}-{n}" for n in range(100)))
    ]

    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert (
        WordEncoder(tokenizer.to_str()).encode(pa.array(texts)).to_pylist() == expected
    )


@pytest.mark.parametrize(
    ("name", "word_by_word"), [(WORD_BPE, True), (BYTE_BPE, False)]
)
def test_corpus_round_trips_in_doc_id_order(spark, out, name, word_by_word):
    rows = [
        *((doc_id, generate_text(doc_id, doc_id)) for doc_id in range(200)),
        *make_edge_case_rows(),
    ]
    output_dir = f"{out}/token files"
    docs = documents(spark, rows)
    write_token_files(
        docs,
        output_dir,
        tokenizer_path(name),
        2,
        word_by_word,
        text_bytes_per_file=150_000,
    )
    assert len(list(Path(output_dir).glob("*.s8b"))) > 2

    Path(output_dir, "part-00000000-left-by-a-lost-task.s8b").write_bytes(
        b"half a file"
    )
    actual = sorted(
        read_token_files(spark, output_dir).collect(), key=lambda row: row.start
    )
    encode = Tokenizer.from_file(tokenizer_path(name)).encode

    expected = (
        (doc_id, [*encode(text or "", add_special_tokens=False).ids, 2])
        for doc_id, text in rows
    )
    assert_same_rows(
        ((row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in actual),
        expected,
    )
    assert [row.doc_id for row in actual] == sorted(
        (doc_id for doc_id, _ in rows), key=rank
    )
    assert [row.start + row.n_tokens for row in actual] == list(
        accumulate(len(row.ids) // 4 for row in actual)
    )


def test_handles_empty_input_and_rejects_overwrite(spark, out):
    write_token_files(documents(spark, []), out, tokenizer_path(WORD_BPE), 2)

    assert read_token_files(spark, out).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(
            documents(spark, [(1, "text")]), out, tokenizer_path(WORD_BPE), 2
        )


def test_converts_hadoop_uri_schemes_to_arrow():
    # These hosts and buckets are fictitious.
    assert (
        to_arrow_uri("s3a://corpus/s3a:tokens%20new") == "s3://corpus/s3a:tokens%20new"
    )
    for uri in ("file:/data/tokens", "hdfs://names:8020/tokens", "gs://corpus/tokens"):
        assert to_arrow_uri(uri) == uri
