"""End-to-end tests that each pipeline stage operates on the previous stage's output."""

import pyarrow as pa
import pyarrow.parquet as pq
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    collect_and_check_passthrough,
    make_edge_case_rows,
    generate_text,
    tokenizer_path,
)

FOOTER = "Subscribe to our made-up newsletter."


def write_input_tables(input_dir, rows, labels, benchmark_items):
    document_types = {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "n_chars": pa.int64(),
    } | dict.fromkeys(CONFLICTING_COLUMNS, pa.string())
    tables = {
        "documents": (
            [
                (doc_id, text, len(text or ""), *CONFLICTING_COLUMNS)
                for doc_id, text in rows
            ],
            document_types,
        ),
        "labels": (labels, {"doc_id": pa.int64(), "quality": pa.int32()}),
        "benchmark": (benchmark_items, {"item_id": pa.int64(), "text": pa.string()}),
    }
    for name, (records, column_types) in tables.items():
        table = pa.Table.from_pylist(
            [dict(zip(column_types, record)) for record in records],
            pa.schema(column_types),
        )
        pq.write_table(table, f"{input_dir}/{name}.parquet")


def test_removes_low_quality_duplicate_and_contaminated_documents(spark, out):
    clean = {doc_id: generate_text(doc_id, 100 + 30 * doc_id) for doc_id in range(40)}
    with_footers = [
        (doc_id, f"{text}\n{FOOTER}" if doc_id < 10 else text)
        for doc_id, text in clean.items()
    ]
    low_quality = [(doc_id, "$$$ ### " * 4 * doc_id) for doc_id in range(100, 130)]
    duplicates = [(200, clean[20]), (201, f"{clean[39]} more"), (202, clean[5])]
    contaminated = [
        (
            300,
            f"{generate_text('before', 90)} {generate_text('item', 12)} {generate_text('after', 90)}",
        )
    ]
    labels = [
        *((doc_id, 1) for doc_id in range(0, 40, 2)),
        *((doc_id, 0) for doc_id in range(100, 130, 2)),
    ]
    write_input_tables(
        out,
        with_footers + low_quality + duplicates + contaminated + make_edge_case_rows(),
        labels,
        [(0, generate_text("item", 30))],
    )

    result = {
        row.doc_id: row
        for row in collect_and_check_passthrough(corpus_pipeline.run(spark, out))
        if row.doc_id in range(1000)
    }
    decode = SentencePieceProcessor(
        model_file=tokenizer_path("piece_bpe_32k.model")
    ).decode

    assert {
        doc_id: decode(row.piece_ids) for doc_id, row in result.items()
    } == clean | dict(with_footers[:1])
    assert result[3].n_chars == len(clean[3])


def test_empty_tables(spark, out):
    write_input_tables(out, [], [], [])
    assert corpus_pipeline.run(spark, out).collect() == []
