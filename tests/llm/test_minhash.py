"""MinHash fingerprints give unbiased estimates of shingle Jaccard similarity for both short and long texts."""

import re
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from creditgrove.execution import create_local_dataframe
from creditgrove.llm.minhash import MinHash, as_hex, with_fingerprints
from tests.llm.corpus import (
    collect_and_check_passthrough,
    documents,
    make_edge_case_rows,
    generate_text,
    get_ngrams,
)
from tests.support import column, get_physical_plan


def jaccard(left_text, right_text):
    left, right = (set(get_ngrams(text.split(), 5)) for text in (left_text, right_text))
    return len(left & right) / len(left | right)


@pytest.mark.parametrize(
    "shape", [MinHash(), MinHash(bins=512, bits=1)], ids=["four bits", "one bit"]
)
def test_estimated_similarity_approximates_exact_jaccard(spark, shape):
    cases = [(5, 0), (12, 9), (60, 0), (60, 54), (1000, 500)]
    pairs = [
        (
            generate_text(f"{n_words} {seed}", n_words),
            f"{generate_text(f'{n_words} {seed}', n_shared)} {generate_text(seed, n_words - n_shared)}",
        )
        for n_words, n_shared in cases
        for seed in range(30)
    ]
    similarity = shape.likeness(
        shape.fingerprint(F.col("one")), shape.fingerprint(F.col("other"))
    )
    estimates = column(
        create_local_dataframe(spark, pairs, "one string, other string").select(
            similarity
        )
    )
    errors = [estimate - jaccard(*pair) for estimate, pair in zip(estimates, pairs)]

    assert max(map(abs, errors)) < 0.15
    assert all(
        abs(fmean(errors[start : start + 30])) < 0.03
        for start in range(0, len(errors), 30)
    )


def test_fingerprints_edge_case_rows_without_python_udfs(any_dialect):
    rows = [*make_edge_case_rows(), (1, "one two THREE")]
    fingerprinted_df = with_fingerprints(
        documents(any_dialect, rows).withColumn("fingerprint", F.lit(0))
    )
    fingerprint = F.col("fingerprint")
    actual = collect_and_check_passthrough(
        fingerprinted_df.withColumns(
            {
                "hex": as_hex(fingerprint),
                "itself": MinHash().likeness(fingerprint, fingerprint),
            }
        )
    )
    hex_by_id = {row.doc_id: row.hex for row in actual}

    assert len(actual) == len(rows)
    assert all(
        re.fullmatch("[0-9a-f]{256}", row.hex) and row.itself == 1 for row in actual
    )
    assert (
        hex_by_id[1000] == hex_by_id[1002] == hex_by_id[1003] != hex_by_id[1004]
        and hex_by_id[1] == hex_by_id[1005]
    )
    assert len({(row.text, row.hex) for row in actual}) == len(
        {row.text for row in actual}
    )
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(fingerprinted_df))


def test_handles_empty_input_and_rejects_invalid_parameters(spark):
    assert with_fingerprints(documents(spark, [])).collect() == []
    for params in (
        {"bins": 100},
        {"bits": 3},
        {"bins": 8, "bits": 2},
        {"shingle_words": 0},
    ):
        with pytest.raises(ValueError):
            MinHash(**params)
