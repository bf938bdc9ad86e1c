"""Queries that run the corpus operators with production settings on a directory containing the ``documents``,
``labels`` and ``benchmark`` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditgrove.llm.chunk_dedup import remove_repeated_chunks
from creditgrove.llm.decontamination import mark_contamination
from creditgrove.llm.language_model import score_language_model
from creditgrove.llm.line_templates import remove_template_lines
from creditgrove.llm.pieces import encode_pieces
from creditgrove.llm.quality import fit_quality_model, score_quality
from creditgrove.llm.simhash import near_duplicate_groups
from creditgrove.llm.suffix_dedup import remove_repeated_passages
from creditgrove.llm.token_files import read_token_files, write_token_files
from creditgrove.llm.tokenizing import resolve_tokenizer_path
from creditgrove.sources.scratch import new_scratch_path
from creditgrove.sources.tables import read_table

WORD_TOKENIZER, END_ID = "word_bpe_49k.json", 2
PIECE_MODEL = "piece_bpe_32k.model"


def table(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return read_table(spark, f"{data_dir}/{name}.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of the ``doc_id`` string modulo ``num_folds`` is ``fold``. Null ids are in no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its connected component (Hamming distance <= 4)."""
    groups = near_duplicate_groups(
        table(spark, data_dir), shingle_words=4, max_distance=4
    )
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset, token count and checksum."""
    output_dir = new_scratch_path(spark, "tokens")
    write_token_files(
        table(spark, data_dir),
        output_dir,
        resolve_tokenizer_path(WORD_TOKENIZER),
        END_ID,
        word_by_word=True,
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a quality model trained with one of four folds held out."""
    docs = table(spark, data_dir)
    is_held_out = in_fold(2, 4)
    model = fit_quality_model(
        docs, table(spark, data_dir, "labels").where(~is_held_out)
    )
    return score_quality(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a SentencePiece segmentation of each document and flag whether it decodes to the original text."""
    encoded = encode_pieces(table(spark, data_dir), resolve_tokenizer_path(PIECE_MODEL))
    return encoded.select("doc_id", "piece_ids", "n_pieces", "lossless")


def line_deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template recurs across documents, and report the removed lines."""
    cleaned = remove_template_lines(table(spark, data_dir).select("doc_id", "text"))
    return cleaned.withColumn("n_removed", F.size("removed_lines").cast("long"))


def chunk_deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of content-defined chunks that occur in an earlier document, and report the removed spans."""
    return remove_repeated_chunks(table(spark, data_dir).select("doc_id", "text"))


def passage_deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that occur in an earlier document, and report the removed spans."""
    return remove_repeated_passages(
        table(spark, data_dir).select("doc_id", "text"), min_words=50
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words covered by a benchmark 10-gram and a digest of the matched item ids."""
    marked_docs = mark_contamination(
        table(spark, data_dir), table(spark, data_dir, "benchmark"), window_words=10
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return marked_docs.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained with one of ten folds held out."""
    scores = score_language_model(
        table(spark, data_dir), training=~in_fold(0, 10), order=3
    )
    return scores.withColumn("training", ~F.col("training")).withColumnRenamed(
        "training", "held_out"
    )
