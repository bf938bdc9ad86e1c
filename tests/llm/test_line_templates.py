"""Test that template lines are removed and other lines are preserved. All names and addresses are synthetic."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from creditgrove.llm.line_templates import remove_template_lines
from tests.llm.corpus import (
    VOCABULARY,
    collect_and_check_passthrough,
    documents,
    make_edge_case_rows,
    generate_text,
    rank,
    assert_same_rows,
    split_words,
)
from tests.support import get_physical_plan


def reference_fields(line):
    tokens = split_words(line)
    masked = ["<*>" if re.search("[0-9@]|://", token) else token for token in tokens]
    tokens = masked if set(masked) - {"<*>"} else tokens
    num_tokens = len(tokens)
    num_fields = min(len(tokens), 16)
    leaf_key = num_tokens, *tokens[:2]
    return [
        (
            leaf_key,
            i,
            *tokens[i * num_tokens // num_fields : (i + 1) * num_tokens // num_fields],
        )
        for i in range(num_fields)
    ]


def reference_line_dedup(rows, min_documents):
    lines = [
        (rank(doc_id), line)
        for doc_id, text in rows
        for line in (text or "").split("\n")
    ]
    support = Counter(field for _, line in lines for field in reference_fields(line))

    def extract_template(line):
        fields = sorted(reference_fields(line), key=support.get, reverse=True)
        core_support = (
            support[fields[math.ceil(7 * len(fields) / 10) - 1]] if fields else 0
        )
        constant_fields = (
            field
            for field in fields
            if support[field] >= min_documents and 2 * support[field] > core_support
        )
        return frozenset(constant_fields) if core_support >= min_documents else None

    docs_by_template = defaultdict(set)
    for doc_rank, line in lines:
        docs_by_template[extract_template(line)].add(doc_rank)
    docs_by_template[None] = set()
    for doc_id, text in rows:
        doc_lines = list(enumerate((text or "").split("\n")))
        docs_by_line = {
            line_no: docs_by_template[extract_template(line)]
            for line_no, line in doc_lines
        }
        removed = [
            line_no
            for line_no, docs in docs_by_line.items()
            if len(docs) >= min_documents and rank(doc_id) > min(docs)
        ]
        yield doc_id, text and "\n".join(
            line for line_no, line in doc_lines if line_no not in removed
        ), removed


def generate_page(doc_id):
    """Return a page's content lines, and the same lines interleaved with template lines."""
    content = [
        generate_text(doc_id, 12),
        "",
        f"{doc_id} 3.5 {doc_id * 7}",
        f"Posted by {generate_text(-doc_id - 1, 5)}",
    ]
    templates = [
        "All rights reserved.\r",
        f"Page {doc_id} of 90, mail user{doc_id}@example.com",
        f"Posted by {VOCABULARY[doc_id]} in the forum today",
    ]
    return content, [
        content[0],
        templates[0],
        content[1],
        content[2],
        templates[1],
        content[3],
        templates[2],
    ]


@pytest.mark.parametrize("keep_first", [True, False])
def test_removes_templates_with_variable_fields(spark, keep_first):
    rows = [(doc_id, "\n".join(generate_page(doc_id)[1])) for doc_id in range(70)]
    below_threshold = [
        (100, "Said again and again\n" * 9),
        *((101 + i, "In four documents only") for i in range(4)),
    ]
    cleaned = remove_template_lines(
        documents(spark, rows + below_threshold), keep_first=keep_first
    )

    expected = [
        (doc_id, "\n".join(generate_page(doc_id)[keep_first and doc_id == 0]))
        for doc_id in range(70)
    ]
    assert_same_rows(
        (row[:2] for row in collect_and_check_passthrough(cleaned)),
        expected + below_threshold,
    )
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(cleaned))


def test_matches_brute_force_on_random_and_edge_case_rows(spark):
    rng = random.Random(3)

    def generate_line():
        num_tokens = rng.choice([0, 1, 4, 5, 7, 10, 21, 40])
        return " ".join(
            rng.choices(
                ["a", "b", "c", "d", "7", "e\t"], [40, 3, 2, 1, 1, 1], k=num_tokens
            )
        )

    rows = [
        (doc_id, "\n".join(generate_line() for _ in range(6))) for doc_id in range(150)
    ] + make_edge_case_rows()
    rows += [rows[7], (8, rows[9][1]), (None, rows[10][1]), (1200, "a\n" * 20_000)]
    cleaned = collect_and_check_passthrough(
        remove_template_lines(documents(spark, rows), min_documents=3)
    )

    assert_same_rows(
        ((row.doc_id, row.text, row.removed_lines) for row in cleaned),
        reference_line_dedup(rows, 3),
    )


def test_handles_empty_corpus(spark):
    assert remove_template_lines(documents(spark, [])).collect() == []
