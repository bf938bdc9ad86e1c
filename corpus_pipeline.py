"""Corpus preprocessing pipeline: quality filtering, line dedup, near dedup, decontamination and tokenization.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` also contains the ``labels`` and ``benchmark`` tables. All
stages but the last preserve the input columns, and empty input produces empty output. Texts are processed in full.
Extra columns pass through regardless of their names or nulls, except that the last stage overwrites any that collide
with its output columns. Duplicate rows are treated identically until near dedup keeps one. Null ids sort last.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditgrove.llm.decontamination import drop_contaminated
from creditgrove.llm.documents import unique_column_name
from creditgrove.llm.line_templates import remove_template_lines
from creditgrove.llm.pieces import encode_pieces
from creditgrove.llm.quality import drop_low_quality, fit_quality_model
from creditgrove.llm.queries import PIECE_MODEL, table
from creditgrove.llm.simhash import drop_near_duplicates
from creditgrove.llm.storage import materialize
from creditgrove.llm.tokenizing import resolve_tokenizer_path
from creditgrove.session import build_session
from creditgrove.sources.scratch import RotatingScratchSpace


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and drop the documents it rejects.

    Null text is treated as empty. If no document has a label, no model can be trained and all rows are kept.
    """
    model = fit_quality_model(docs, table(spark, sf_dir, "labels"))
    return drop_low_quality(docs, model) if model.is_trained else docs


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines and update ``n_chars`` where the text changed. Keeps all rows, even with null text."""
    row_col = unique_column_name(docs, "_row")
    cleaned = remove_template_lines(
        docs.select("doc_id", "text", F.struct("*").dropFields("text").alias(row_col))
    )
    columns = {
        name: F.col("text") if name == "text" else F.col(row_col)[name]
        for name in docs.columns
    }
    if "n_chars" in columns:
        columns["n_chars"] = F.when(
            F.size("removed_lines") > 0, F.length("text")
        ).otherwise(columns["n_chars"])
    return cleaned.select(*(value.alias(name) for name, value in columns.items()))


def dedup_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Texts without words form a single cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram of a benchmark item, or all of a shorter item. Null texts are kept."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"), window_words=10)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with a sampled tokenization seeded by ``doc_id``. Null text yields null ``piece_ids``."""
    return encode_pieces(docs, resolve_tokenizer_path(PIECE_MODEL)).drop("text")


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_near_copies),
    ("decontamination", decontaminate),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output as Parquet in the shared directory.

    A stage's output is deleted once the next one is written, so at most two are stored at a time.
    """
    docs = table(spark, sf_dir)
    scratch = RotatingScratchSpace()
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name, scratch)
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("target", help="new Parquet folder for the encoded documents")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.tables).write.parquet(
        arguments.target
    )
