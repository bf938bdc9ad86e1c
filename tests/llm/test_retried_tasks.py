"""Results are unchanged when tasks fail partway through and are retried, e.g. after executor loss."""

from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from creditgrove.llm import token_files
from creditgrove.llm.chunk_dedup import remove_repeated_chunks
from creditgrove.llm.decontamination import mark_contamination
from creditgrove.llm.language_model import score_language_model
from creditgrove.llm.line_templates import remove_template_lines
from creditgrove.llm.minhash import with_fingerprints
from creditgrove.llm.pieces import encode_pieces
from creditgrove.llm.quality import fit_quality_model, score_quality
from creditgrove.llm.simhash import near_duplicate_groups
from creditgrove.llm.suffix_dedup import remove_repeated_passages
from creditgrove.llm.token_files import read_token_files, write_token_files
from creditgrove.llm.token_format import write_documents
from tests.llm.corpus import documents, generate_text, assert_same_rows, tokenizer_path

ROWS = [(doc_id, generate_text(doc_id % 40, 80)) for doc_id in range(60)]


def judged_by_own_labels(docs):
    labels_df = docs.select("doc_id", (F.col("doc_id") % 2).alias("quality"))
    return score_quality(docs, fit_quality_model(docs, labels_df))


OPERATORS = {
    "near copies": near_duplicate_groups,
    "quality": judged_by_own_labels,
    "lines": lambda docs: remove_template_lines(docs, min_documents=2),
    "chunks": remove_repeated_chunks,
    "passages": remove_repeated_passages,
    "leaks": lambda docs: mark_contamination(
        docs, docs.where("doc_id < 5").toDF("item_id", "text")
    ),
    "fingerprints": with_fingerprints,
    "language model": lambda docs: score_language_model(
        docs, F.lit(True), order=2, block_bytes=5000
    ),
    "pieces": lambda docs: encode_pieces(docs, tokenizer_path("piece_bpe_32k.model")),
}


def fail_first_attempt(docs, marker_path):
    """Return the same rows, but make each task's first attempt touch a marker file and fail partway through."""

    def inject_failure(batches):
        for batch in batches:
            yield batch[:5]
            if TaskContext.get().attemptNumber() == 0:
                marker_path.touch()
                raise OSError("broken off on purpose")
            yield batch[5:]

    return docs.mapInArrow(inject_failure, docs.schema)


@pytest.mark.parametrize("operator", OPERATORS.values(), ids=OPERATORS)
def test_results_are_unchanged_after_retrying_failed_reads(spark, tmp_path, operator):
    docs = documents(spark, ROWS).select("doc_id", "text")
    marker_path = tmp_path / "broken"

    assert_same_rows(
        operator(fail_first_attempt(docs, marker_path)).collect(),
        operator(docs).collect(),
    )
    assert marker_path.exists()


def test_ignores_token_files_from_failed_attempts(spark, out, monkeypatch):
    def write_and_fail(sink, batches, end_id):
        counts = write_documents(sink, batches, end_id)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("broken off on purpose")
        return counts

    docs = documents(spark, ROWS)
    tokenizer_file = tokenizer_path("word_bpe_49k.json")
    write_token_files(docs, f"{out}/calm", tokenizer_file, end_id=2)
    monkeypatch.setattr(token_files, "write_documents", write_and_fail)
    write_token_files(docs, f"{out}/retried", tokenizer_file, end_id=2)

    assert_same_rows(
        read_token_files(spark, f"{out}/retried").collect(),
        read_token_files(spark, f"{out}/calm").collect(),
    )
    assert len(list(Path(out).glob("retried/*.s8b"))) == 2 * len(
        list(Path(out).glob("calm/*.s8b"))
    )
