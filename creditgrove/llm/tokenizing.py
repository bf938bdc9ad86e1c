"""Encode text as token ids using a Hugging Face ``tokenizers`` file."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from creditgrove.llm.arrays import to_list_array, from_list_array, lengths_to_offsets
from creditgrove.llm.letter_runs import pre_normalize, supports_pre_normalization
from creditgrove.llm.texts import Texts

MAX_REMEMBERED_WORDS = 1_000_000
TEXTS_PER_CALL = 2048
WORDS_PER_LINE = 64

_IDS = pa.list_(pa.uint32())
_PROBE = " It's  two\twords,\n\nor 3\r\f\v. "

# Rare characters used as delimiter candidates. The first that encodes to one token separates the words in a line.
_DIVIDERS = "\x01`~"


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return str(Path(folder, name))


class Encoder:
    """Encodes whole texts without special tokens, padding or truncation. Nulls are treated as empty strings."""

    def __init__(self, tokenizer_json: str) -> None:
        # Each Spark task gets one core, so stop the tokenizer from starting a thread for every core on the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        strings = texts.cast(pa.large_string()).fill_null("")
        encoded_batches = [pa.array([], _IDS)]
        for start in range(0, len(strings), TEXTS_PER_CALL):
            batch = (
                strings[start : start + TEXTS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            encoded_batches.append(
                pa.array([encoding.ids for encoding in encodings], _IDS)
            )
        return pa.concat_arrays(encoded_batches)


class WordEncoder(Encoder):
    """Produces the same ids as ``Encoder`` several times faster, for tokenizers that split on and discard whitespace.

    Such tokenizers encode words independently, so each distinct word is encoded once and cached. Cache misses are
    joined into delimited lines to amortize the tokenizer's per-text overhead. When ``letter_runs`` pre-normalization
    is supported, variants of a word share a cache entry and lowercase ASCII words go directly to the tokenizer model.
    """

    def __init__(self, tokenizer_json: str) -> None:
        super().__init__(tokenizer_json)
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], _IDS)
        self._by_letter_runs = supports_pre_normalization(tokenizer_json)
        candidates = zip(
            _DIVIDERS, super().encode(pa.array(list(_DIVIDERS))).to_pylist()
        )
        self._divider = next(
            ((f" {char} ", ids[0]) for char, ids in candidates if len(ids) == 1), None
        )
        if self.encode(pa.array([_PROBE])) != super().encode(pa.array([_PROBE])):
            raise ValueError(
                "this tokenizer encodes white space, so it cannot be applied word by word"
            )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        batch = Texts.of(texts)
        words = (pre_normalize(batch) if self._by_letter_runs else batch).words()
        word_indices, vocabulary = words.numbered()
        ids_per_word = self._ids_of(vocabulary).take(word_indices)
        return to_list_array(
            ids_per_word.values, ids_per_word.offsets.to_numpy()[words.offsets]
        )

    def _ids_of(self, vocabulary: pa.Array) -> pa.ListArray:
        vocab_indices = pc.index_in(self._words, vocabulary)
        cache_hits = vocab_indices.drop_null().to_numpy()
        cached_ids = self._ids.filter(vocab_indices.is_valid())
        order = np.full(len(vocabulary), -1)
        order[cache_hits] = np.arange(len(cache_hits))
        cache_misses = np.flatnonzero(order < 0)
        order[cache_misses] = np.arange(len(cache_hits), len(vocabulary))
        new_words = vocabulary.take(cache_misses)
        new_ids = self._encode_words(new_words.cast(pa.large_string()))
        if len(self._words) < MAX_REMEMBERED_WORDS:
            self._words, self._ids = pa.concat_arrays(
                [self._words, new_words]
            ), pa.concat_arrays([self._ids, new_ids])
        return pa.concat_arrays([cached_ids, new_ids]).take(order)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        if not self._by_letter_runs:
            return self._encode_in_lines(words)
        is_plain = pc.and_(pc.ascii_is_alpha(words), pc.ascii_is_lower(words)).to_numpy(
            zero_copy_only=False
        )
        plain_ids = self._encode_plain(words.filter(is_plain))
        other_ids = self._encode_in_lines(words.filter(~is_plain))
        order = (
            np.where(is_plain, is_plain.cumsum(), len(plain_ids) + (~is_plain).cumsum())
            - 1
        )
        return pa.concat_arrays([plain_ids, other_ids]).take(order)

    def _encode_plain(self, words: pa.Array) -> pa.ListArray:
        tokenize = self._tokenizer.model.tokenize
        ids = []
        offsets = [0]
        for word in words.to_numpy(zero_copy_only=False):
            ids += [token.id for token in tokenize(word)]
            offsets.append(len(ids))
        return to_list_array(pa.array(ids, pa.uint32()), np.array(offsets))

    def _encode_in_lines(self, words: pa.Array) -> pa.ListArray:
        if self._divider is None:
            return super().encode(words)
        delimiter, delimiter_id = self._divider
        strings = words.to_numpy(zero_copy_only=False)
        values = [np.zeros(0, np.uint32)]
        lengths = [np.zeros(0, np.int64)]
        for start in range(0, len(words), WORDS_PER_LINE):
            line = strings[start : start + WORDS_PER_LINE].tolist()
            [encoding] = self._tokenizer.encode_batch_fast(
                [delimiter.join(line) + delimiter], add_special_tokens=False
            )
            ids = np.array(encoding.ids, np.uint32)
            word_ends = np.flatnonzero(ids == delimiter_id)
            if len(word_ends) == len(line):
                ids = ids[ids != delimiter_id]
                offsets = np.append(0, word_ends - np.arange(len(word_ends)))
            else:
                # A word's tokens include the delimiter id, so fall back to encoding each word separately.
                ids, offsets = from_list_array(super().encode(pa.array(line)))
            values.append(ids)
            lengths.append(np.diff(offsets))
        return to_list_array(
            np.concatenate(values), lengths_to_offsets(np.concatenate(lengths))
        )
