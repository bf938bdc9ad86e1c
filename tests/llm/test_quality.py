"""Tests for text statistics, boosted trees, and the quality classifier's accuracy on held-out documents."""

import zlib
from statistics import fmean

import numpy as np
import pyarrow as pa
import pytest

from creditgrove.execution import create_local_dataframe
from creditgrove.llm import quality
from creditgrove.llm.boosting import BoostingSettings, fit_boosted_trees
from creditgrove.llm.quality import drop_low_quality, fit_quality_model, score_quality
from creditgrove.llm.queries import quality_scores, table
from creditgrove.llm.text_statistics import text_statistics
from creditgrove.llm.texts import Texts
from tests.llm.corpus import (
    collect_and_check_passthrough,
    documents,
    make_edge_case_rows,
    generate_text,
    assert_same_rows,
)

LABEL_SCHEMA = "doc_id long, quality int"


def compute_text_statistics(*texts):
    columns = text_statistics(Texts.of(pa.array(texts, pa.string())))
    return [dict(zip(columns, values)) for values in zip(*columns.values())]


def test_statistics_of_a_small_text():
    (actual,) = compute_text_statistics("Go go go go!\n#1 ok\n#1 ok")
    expected = {
        "bytes": 24,
        "words": 8,
        "lines": 3,
        "upper_case_share": 1 / 24,
        "symbol_share": 2 / 24,
    }
    expected |= {
        "distinct_word_share": 5 / 8,
        "distinct_pair_share": 7 / 8,
        "stutter_share": 1 / 8,
    }
    expected |= {
        "finished_line_share": 1 / 3,
        "distinct_line_share": 2 / 3,
        "letter_first_share": 6 / 8,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)


def test_statistics_are_batch_independent():
    texts = ["one", "one one", *(text for _, text in make_edge_case_rows())]
    assert compute_text_statistics(*texts) == [
        compute_text_statistics(text)[0] for text in texts
    ]
    assert set(compute_text_statistics(None)[0].values()) == {0}


def test_boosted_trees_learn_xor_and_match_recursive_traversal():
    features = np.random.default_rng(0).normal(size=(3000, 4)).astype(np.float32)
    labels = ((features[:, 0] > 0.3) ^ (features[:, 2] > -0.3)).astype(int)
    model = fit_boosted_trees(
        features[:2000], labels[:2000], BoostingSettings(trees=30, depth=3)
    )

    def traverse(row, tree, node=0):
        if node >= 7:
            return model.leaf_values[tree, node - 7]
        return traverse(
            row,
            tree,
            2 * node
            + 1
            + int(row[model.features[tree, node]] > model.thresholds[tree, node]),
        )

    margins = np.array(
        [
            model.prior + sum(traverse(row, tree) for tree in range(30))
            for row in features[:50]
        ]
    )
    assert model.probabilities(features[:50]) == pytest.approx(
        1 / (1 + np.exp(-margins))
    )
    assert fmean((model.probabilities(features[2000:]) > 0.5) == labels[2000:]) > 0.97


def test_classifies_held_out_documents_accurately(spark, medium_dir):
    scores = quality_scores(spark, medium_dir).collect()
    labels = dict(
        table(spark, medium_dir, "labels").select("doc_id", "quality").collect()
    )

    assert len(scores) == table(spark, medium_dir).count()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in scores
    )
    for label in (0, 1):
        assert (
            fmean(
                row.predicted == label
                for row in scores
                if row.held_out and labels.get(row.doc_id) == label
            )
            > 0.9
        )


@pytest.fixture(scope="module")
def docs(spark):
    rows = [
        (
            doc_id,
            (
                generate_text(doc_id, 60)
                if doc_id % 2
                else f"{generate_text(doc_id, 1)} " * 60
            ),
        )
        for doc_id in range(200)
    ]
    return documents(spark, rows + make_edge_case_rows())


def test_handles_edge_case_rows_and_labels(spark, docs):
    labels = [(doc_id, doc_id % 2) for doc_id in range(100)]
    labels += [(1, 1), (3, None), (None, 1), (5, 7), (1000, 0), (9999, 1)]
    model = fit_quality_model(docs, create_local_dataframe(spark, labels, LABEL_SCHEMA))
    scored = collect_and_check_passthrough(
        score_quality(docs.withColumn("score", docs.text), model)
    )

    assert len(scored) == docs.count()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in scored
    )
    assert len({row.score for row in scored if not row.text}) == 1
    assert all(
        row.predicted == row.doc_id % 2 for row in scored if row.doc_id in range(200)
    )
    filtered = collect_and_check_passthrough(drop_low_quality(docs, model))
    assert_same_rows(
        (row[:2] for row in filtered), (row[:2] for row in scored if row.predicted)
    )


def test_training_sample_is_bounded_and_independent_of_partitioning(
    spark, docs, monkeypatch
):
    monkeypatch.setattr(
        quality, "fit_boosted_trees", lambda rows, labels, settings: rows
    )
    labels_df = create_local_dataframe(
        spark, [(doc_id, doc_id % 2) for doc_id in range(200)], LABEL_SCHEMA
    )
    sample, coalesced_sample = (
        fit_quality_model(df, labels_df, max_training_rows=30)
        for df in (docs, docs.coalesce(1))
    )

    assert len(sample) == 30 and np.array_equal(sample, coalesced_sample)


def test_handles_empty_labels_and_empty_input(spark, docs):
    model = fit_quality_model(docs, create_local_dataframe(spark, [], LABEL_SCHEMA))

    assert {
        row.score for row in score_quality(docs, model).select("score").collect()
    } == {0.5}
    assert score_quality(documents(spark, []), model).collect() == []
