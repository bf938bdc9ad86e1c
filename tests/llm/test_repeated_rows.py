"""Heavily duplicated rows are deduplicated before their text is shuffled, so no single task receives every copy."""

import pytest
from pyspark.sql import functions as F

from creditgrove.llm.documents import (
    DOCUMENT_KEY_COLUMNS,
    NULL_ID_SENTINEL,
    select_one_row_per_key,
)
from creditgrove.llm.simhash import drop_near_duplicates
from creditgrove.llm.suffix_dedup import remove_repeated_passages
from creditgrove.session import temporary_settings
from tests.llm.corpus import (
    collect_and_check_passthrough,
    documents,
    generate_text,
    assert_same_rows,
)

DISTINCT_ROWS = [(doc_id, generate_text(doc_id, 60)) for doc_id in range(40)]
REPEATED = (None, generate_text("repeated", 60))
COPIES = 400
FILES = 3

# Disable auto-broadcast to get large-table join plans, and AQE so the executed plan can be traversed.
NO_BROADCAST_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.fixture
def docs(spark, out):
    documents(spark, DISTINCT_ROWS + [REPEATED] * COPIES).repartition(
        FILES
    ).write.parquet(f"{out}/documents")
    with temporary_settings(spark, NO_BROADCAST_SETTINGS):
        yield spark.read.parquet(f"{out}/documents")


def count_shuffled_text_rows(df):
    """Return the row count of each shuffle with a string column. The DataFrame must already have been collected."""
    counts = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "Exchange" and "string" in node.schema().catalogString():
            counts.append(node.metrics().apply("shuffleRecordsWritten").value())
        stack.extend(node.children().apply(i) for i in range(node.children().size()))
    return counts


def test_near_dedup_shuffles_text_once_after_map_side_dedup(docs):
    deduplicated_df = drop_near_duplicates(docs)

    assert_same_rows(
        (
            (row.doc_id, row.text)
            for row in collect_and_check_passthrough(deduplicated_df)
        ),
        [*DISTINCT_ROWS, REPEATED],
    )
    (count,) = count_shuffled_text_rows(deduplicated_df)
    assert count <= len(DISTINCT_ROWS) + FILES


def test_selects_one_row_per_key_with_extra_columns(spark, docs):
    rows = [
        (*DISTINCT_ROWS[3], "third"),
        (NULL_ID_SENTINEL, REPEATED[1], "repeated"),
        (4, "another text under this id", "absent"),
    ]
    notes_df = spark.createDataFrame(rows, "doc long, text string, note string")
    keys_df = notes_df.withColumn("variant", F.hash("text")).select(
        *DOCUMENT_KEY_COLUMNS, F.length("note").alias("letters")
    )
    result_df = select_one_row_per_key(docs, keys_df)

    assert_same_rows(
        ((row.doc_id, row.letters) for row in collect_and_check_passthrough(result_df)),
        [(3, 5), (None, 8)],
    )
    assert result_df.columns == [*docs.columns, "letters"]
    (count,) = count_shuffled_text_rows(result_df)
    assert count <= len(DISTINCT_ROWS) + FILES


def test_removes_passage_from_every_duplicate_row(spark, docs):
    first_occurrence = (-1, REPEATED[1])
    cleaned = collect_and_check_passthrough(
        remove_repeated_passages(docs.union(documents(spark, [first_occurrence])))
    )

    assert_same_rows(
        ((row.doc_id, row.text) for row in cleaned),
        [first_occurrence, *DISTINCT_ROWS, *[(None, "")] * COPIES],
    )
