"""Read and write a corpus as binary token id files. See ``token_format`` for the file layout."""

import uuid
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditgrove.llm.arrays import iter_batch_slices
from creditgrove.llm.documents import iter_text_batches
from creditgrove.llm.texts import Texts
from creditgrove.llm.token_format import TokenFile, write_documents
from creditgrove.llm.tokenizing import Encoder, WordEncoder
from creditgrove.sources import files

MANIFEST = "manifest.parquet"
TEXT_BYTES_PER_FILE = 2**26
TEXT_BYTES_AT_ONCE = 2**22
IDS_AT_ONCE = 2**19

# Hadoop URI schemes that have a different name in PyArrow.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def write_token_files(
    docs_df: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    word_by_word: bool = False,
    text_bytes_per_file: int = TEXT_BYTES_PER_FILE,
) -> None:
    """Tokenize every row, append ``end_id``, and write the token ids to a new folder in ascending ``doc_id`` order.

    Null text is treated as empty and produces only ``end_id``. Rows are not deduplicated. Null document ids sort last,
    and ties are broken by a hash of the text. A document is never split across files. Other columns are ignored,
    and empty input produces an empty manifest. Set ``word_by_word`` to use the faster ``WordEncoder``.

    Each task attempt writes to a unique file name. The manifest is written last and lists only files from
    attempts that Spark accepted, so orphaned files from a lost executor are never read.
    """
    spark = docs_df.sparkSession
    if files.exists(spark, f"{folder}/{MANIFEST}"):
        raise FileExistsError(f"{folder} already holds token files")
    tokenizer_json = Path(tokenizer_path).read_text("utf-8")
    encoder_cls = WordEncoder if word_by_word else Encoder
    files.ensure_directory(spark, folder)
    folder_uri = _resolve_folder_uri(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_batches = iter_text_batches(batches, TEXT_BYTES_AT_ONCE)
        if (first_batch := next(text_batches, None)) is None:
            return
        encoder = encoder_cls(tokenizer_json)
        encoded = (
            (batch["doc_id"], encoder.encode(batch["text"]))
            for batch in chain([first_batch], text_batches)
        )
        file_name = f"part-{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}.s8b"
        file_system, path = FileSystem.from_uri(f"{folder_uri}/{file_name}")
        with file_system.open_output_stream(path) as sink:
            num_docs, num_tokens = write_documents(sink, encoded, end_id)
        yield pa.record_batch(
            {"file": [file_name], "documents": [num_docs], "tokens": [num_tokens]}
        )

    text_df = docs_df.select(F.col("doc_id").cast("long"), "text")
    total_bytes = (
        text_df.agg(F.sum(F.zeroifnull(F.octet_length("text")) + 8)).first()[0] or 0
    )
    sort_keys = F.asc_nulls_last("doc_id"), F.hash("text")
    num_partitions = max(
        -(-total_bytes // text_bytes_per_file), spark.sparkContext.defaultParallelism
    )
    sorted_df = text_df.repartitionByRange(
        num_partitions, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    manifest_df = sorted_df.mapInArrow(
        write_partition, "file string, documents long, tokens long"
    )
    # An unpartitioned window is safe here because there is at most one row per task.
    start_offset = F.sum("tokens").over(Window.orderBy("file")) - F.col("tokens")
    manifest_df.withColumn("start", start_offset).write.parquet(f"{folder}/{MANIFEST}")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (token offset in the corpus), ``n_tokens`` and ``ids``.

    ``ids`` is a binary column of little-endian uint32 token ids, including the end-of-document id.
    """
    folder_uri = _resolve_folder_uri(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            file_system, path = FileSystem.from_uri(f"{folder_uri}/{entry['file']}")
            with file_system.open_input_file(path) as source:
                yield from _iter_document_batches(TokenFile(source), entry["start"])

    manifest_df = spark.read.parquet(f"{folder}/{MANIFEST}").select("file", "start")
    repartitioned_df = manifest_df.repartition(max(manifest_df.count(), 1))
    return repartitioned_df.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def to_arrow_uri(hadoop_uri: str) -> str:
    """Convert a Hadoop URI to its PyArrow equivalent."""
    scheme, rest = hadoop_uri.split(":", 1)
    return f"{_ARROW_SCHEMES.get(scheme, scheme)}:{rest}"


def _iter_document_batches(
    file: TokenFile, base_offset: int
) -> Iterator[pa.RecordBatch]:
    for doc_slice in iter_batch_slices(file.offsets, IDS_AT_ONCE):
        offsets = file.offsets[doc_slice.start : doc_slice.stop + 1]
        ids = Texts(
            file.ids(offsets[0], offsets[-1]).astype("<u4").tobytes(),
            4 * (offsets - offsets[0]),
        )
        columns = (
            file.doc_ids[doc_slice],
            base_offset + offsets[:-1],
            np.diff(offsets),
            ids.to_arrow().cast(pa.binary()),
        )
        yield pa.record_batch(list(columns), ["doc_id", "start", "n_tokens", "ids"])


def _resolve_folder_uri(spark: SparkSession, folder: str) -> str:
    """Return the folder's fully qualified URI, so tasks use the same file system as Spark."""
    file_system, hadoop_path = files.resolve_hadoop_path(spark, folder)
    return to_arrow_uri(file_system.makeQualified(hadoop_path).toUri().toASCIIString())
