"""Small test corpora. All words, addresses and corrupted texts are synthetic."""

import os
import random
import re
import string
from itertools import product

from creditgrove.execution import create_local_dataframe
from creditgrove.llm.documents import NULL_ID_SENTINEL

VOCABULARY = [
    "".join(syllables)
    for syllables in product(["ka", "Lo", "mi", "né", "ßu", "to", "vy", "語"], repeat=3)
]

# Names that collide with the operators' temporary or output columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "doc",
    "variant",
    "_fields",
    "_found",
    "_doc",
    "_row",
    "start",
    "leaf",
    "head",
    "Leader",
    "a.b",
)

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed, num_words):
    return " ".join(random.Random(seed).choices(VOCABULARY, k=num_words))


def make_edge_case_rows():
    """Return edge-case ``(doc_id, text)`` rows whose ids are at least 1000, negative or null."""
    texts = [
        None,
        None,
        "",
        " \t\n",
        "one",
        "One  TWO\x0bthree\r\n",
        "\x00 😀 ▁ İ É\xa0x",
        "a" * 30_000,
        "ha " * 3000,
    ]
    rows = [
        *enumerate(texts, 1000),
        (1100, generate_text("long", 40_000)),
        (-(2**62), generate_text("negative", 80)),
    ]
    rows += [(1101, generate_text("repeated", 80))] * 2
    rows += [
        (1102, generate_text("first text", 80)),
        (1102, generate_text("second text", 80)),
        (1103, generate_text("second text", 80)),
    ]
    return [
        *rows,
        (None, generate_text("negative", 80)),
        (None, generate_text("nameless", 80)),
    ]


def documents(spark, rows):
    """Create a three-partition DataFrame of ``(doc_id, text)`` rows, plus ``CONFLICTING_COLUMNS``."""
    extra_fields = ", ".join(f"`{name}` string" for name in CONFLICTING_COLUMNS)
    return create_local_dataframe(
        spark,
        [(*row, *CONFLICTING_COLUMNS) for row in rows],
        f"doc_id long, text string, {extra_fields}",
    ).repartition(3)


def collect_and_check_passthrough(df):
    """Collect the rows and assert that the extra columns passed through unchanged."""
    rows = df.collect()
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    return rows


def assert_same_rows(actual, expected):
    assert sorted(map(tuple, actual), key=repr) == sorted(
        map(tuple, expected), key=repr
    )


def rank(doc_id):
    return NULL_ID_SENTINEL if doc_id is None else doc_id


def lower(text):
    return (text or "").translate(_LOWER)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_ngrams(words, length):
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
