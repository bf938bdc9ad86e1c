"""Pre-normalization for tokenizers that lowercase text and encode each run of letters independently.

Such a tokenizer produces the same ids for ``Word,`` and ``word ,``. Normalizing these variants reduces the number of
distinct words and lets them share one encoding.
"""

import json
import re
import string

import numpy as np

from creditgrove.llm.texts import Texts, make_byte_mask

_PIECE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _PIECE_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Added tokens are matched before any other step, so pre-normalization must neither break nor create one.
_ADDED_TOKEN_PATTERN = re.compile(r"<\|[a-z]+\|>")
_PUNCTUATION_BYTES = make_byte_mask(set(string.punctuation.encode()) - set(b"<|"))

# A combining mark may compose with a lowercase letter but not with its uppercase form.
# This is the lowest UTF-8 lead byte of any combining mark.
_FIRST_ACCENT_BYTE = 0xCC


def supports_pre_normalization(tokenizer_json: str) -> bool:
    """Return whether a tokenizer has the exact configuration under which ``pre_normalize`` preserves token ids.

    This configuration also passes words containing only a-z to the model unchanged.
    """
    config = json.loads(tokenizer_json)
    return (
        config.get("normalizer") == {"type": "Sequence", "normalizers": _NORMALIZERS}
        and config.get("pre_tokenizer")
        == {"type": "Sequence", "pretokenizers": _PRE_TOKENIZERS}
        and all(
            _ADDED_TOKEN_PATTERN.fullmatch(token["content"])
            for token in config.get("added_tokens", ())
        )
    )


def pre_normalize(texts: Texts) -> Texts:
    """Lowercase word-initial capitals and insert a space between a letter and following punctuation (ASCII only)."""
    codes = texts.codes.copy()
    lowercased = codes | 0x20
    is_letter = (lowercased >= ord("a")) & (lowercased <= ord("z"))

    initial_caps = 1 + np.flatnonzero(
        is_letter[1:-1] & (codes[1:-1] < ord("a")) & ~is_letter[:-2]
    )
    initial_caps = initial_caps[
        (codes[initial_caps - 1] != ord("|"))
        & (codes[initial_caps + 1] < _FIRST_ACCENT_BYTE)
    ]
    codes[initial_caps] = lowercased[initial_caps]

    split_points = 1 + np.flatnonzero(
        is_letter[:-1]
        & np.frombuffer(texts.data.translate(_PUNCTUATION_BYTES), bool)[1:]
    )
    return Texts(
        np.insert(codes, split_points, ord(" ")).tobytes(),
        texts.offsets + np.searchsorted(split_points, texts.offsets),
    )
