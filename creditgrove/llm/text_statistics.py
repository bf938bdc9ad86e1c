"""Text quality statistics that separate prose from junk in any whitespace-delimited language."""

import string

import numpy as np

from creditgrove.llm.arrays import parent_indices
from creditgrove.llm.texts import Texts, Words, make_byte_mask

# Byte categories whose ratios are computed. Any ASCII byte not in an earlier category is a "symbol".
BYTE_KINDS = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": string.whitespace.encode(),
    "full_stop": b".",
    "pause": b",;:",
    "exclamation": b"!?",
    "quote": b"\"'()-",
    "non_ascii": bytes(range(128, 256)),
    "symbol": bytes(range(128)),
}
SHORT_WORD, LONG_WORD = 3, 15

_BYTE_TO_KIND = bytes(
    [value in members for members in BYTE_KINDS.values()].index(True)
    for value in range(256)
)
_IS_LETTER = np.frombuffer(
    make_byte_mask(string.ascii_letters.encode() + BYTE_KINDS["non_ascii"]), bool
)
_ENDS_SENTENCE = np.frombuffer(make_byte_mask(b'.!?"'), bool)
_NOT_NEWLINE = make_byte_mask(set(range(256)) - set(b"\r\n"))


def text_statistics(texts: Texts) -> dict[str, np.ndarray]:
    """Compute per-text statistics, keyed by name. Ratios with a zero denominator are 0, so all values are finite."""
    words = texts.words()
    return (
        _byte_statistics(texts)
        | _word_statistics(texts, words)
        | _repetition_statistics(words)
        | _line_statistics(texts)
    )


def _byte_statistics(texts: Texts) -> dict[str, np.ndarray]:
    sizes = np.diff(texts.offsets)
    bins = np.repeat(np.arange(len(sizes)) * len(BYTE_KINDS), sizes)
    bins += np.frombuffer(texts.data.translate(_BYTE_TO_KIND), np.uint8)
    counts = np.bincount(bins, minlength=len(sizes) * len(BYTE_KINDS)).reshape(
        len(sizes), -1
    )
    ratios = {
        f"{kind}_share": count / np.maximum(sizes, 1)
        for kind, count in zip(BYTE_KINDS, counts.T)
    }
    return {"bytes": sizes} | ratios


def _word_statistics(texts: Texts, words: Words) -> dict[str, np.ndarray]:
    lengths = words.ends - words.starts
    return {
        "words": np.diff(words.offsets),
        "mean_word_bytes": _mean_per_text(words, lengths),
        "short_word_share": _mean_per_text(
            words, (lengths > 1) & (lengths <= SHORT_WORD)
        ),
        "long_word_share": _mean_per_text(words, lengths >= LONG_WORD),
        "letter_first_share": _mean_per_text(
            words, _IS_LETTER[texts.codes[words.starts]]
        ),
        "letter_last_share": _mean_per_text(
            words, _IS_LETTER[texts.codes[words.ends - 1]]
        ),
    }


def _repetition_statistics(words: Words) -> dict[str, np.ndarray]:
    word_indices, vocabulary = words.numbered()
    text_word_keys = parent_indices(words.offsets) * len(vocabulary) + word_indices
    previous_words = np.append(0, word_indices + 1)
    previous_words[words.offsets] = 0
    return {
        "distinct_word_share": _distinct_ratio(words, text_word_keys),
        "distinct_pair_share": _distinct_ratio(
            words, text_word_keys * (len(vocabulary) + 1) + previous_words[:-1]
        ),
        "stutter_share": _mean_per_text(words, previous_words[:-1] == word_indices + 1),
    }


def _line_statistics(texts: Texts) -> dict[str, np.ndarray]:
    lines = texts.words(_NOT_NEWLINE)
    line_indices, distinct_lines = lines.numbered()
    return {
        "lines": np.diff(lines.offsets),
        "mean_line_bytes": _mean_per_text(lines, lines.ends - lines.starts),
        "finished_line_share": _mean_per_text(
            lines, _ENDS_SENTENCE[texts.codes[lines.ends - 1]]
        ),
        "distinct_line_share": _distinct_ratio(
            lines, parent_indices(lines.offsets) * len(distinct_lines) + line_indices
        ),
    }


def _mean_per_text(spans: Words, values: np.ndarray) -> np.ndarray:
    prefix_sums = np.append(0, np.cumsum(values))[spans.offsets]
    return np.diff(prefix_sums) / np.maximum(np.diff(spans.offsets), 1)


def _distinct_ratio(spans: Words, keys: np.ndarray) -> np.ndarray:
    """Return the ratio of distinct keys per text. Keys must increase across texts so sorting keeps them grouped."""
    return _mean_per_text(spans, np.diff(np.sort(keys), prepend=-1) != 0)
