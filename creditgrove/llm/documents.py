"""Helpers to run vectorized code over documents in bounded batches and join corpus-wide results back to their rows."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from creditgrove.llm.arrays import lengths_to_offsets, iter_batch_slices

# Limit the text per batch, since vectorized code needs tens of bytes of memory per byte of text.
BATCH_BYTES = 2**21

# Join key for per-document results; see ``document_key``.
DOCUMENT_KEY_COLUMNS = ("doc", "variant")
NULL_ID_SENTINEL = 2**63 - 1

Columns = dict[str, np.ndarray | pa.Array]


def document_key() -> dict[str, Column]:
    """Return the key expressions: ``doc`` is a non-null sort key, and ``variant`` distinguishes texts sharing an id."""
    return {
        "doc": F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID_SENTINEL)),
        "variant": F.hash("text"),
    }


def select_keyed_texts(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select only the document key, ``text`` and ``extra_cols``, to avoid name collisions with intermediate columns."""
    return docs.select(
        *(expr.alias(name) for name, expr in document_key().items()),
        "text",
        *extra_cols,
    )


def take_keys(batch: pa.RecordBatch, row_indices: np.ndarray) -> Columns:
    """Return the document key columns for the given rows of a batch."""
    return {name: batch[name].take(row_indices) for name in DOCUMENT_KEY_COLUMNS}


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it no longer collides with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns with the same names."""
    struct_col = unique_column_name(df, "_fields")
    struct_df = df.withColumn(struct_col, struct)
    return struct_df.withColumns(
        {
            field: F.col(struct_col)[field]
            for field in struct_df.schema[struct_col].dataType.names
        }
    ).drop(struct_col)


def join_document_results(
    docs: DataFrame, results: DataFrame, derive_fields: Callable[[Column], Column]
) -> DataFrame:
    """Left-join ``results`` on the document key and add the fields of the struct ``derive_fields(result_row)``.

    ``results`` must have at most one row per key. ``result_row`` is null for unmatched documents.
    """
    result_col = unique_column_name(docs, "_found")
    join_condition = [
        F.col(result_col)[name] == expr for name, expr in document_key().items()
    ]
    joined = docs.join(
        results.select(F.struct("*").alias(result_col)), join_condition, "left"
    )
    return with_struct_fields(joined, derive_fields(F.col(result_col))).drop(result_col)


def select_one_row_per_key(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one document row for each of the distinct keys in ``keys_df``, along with its non-key columns.

    Each task deduplicates locally before the only shuffle, so a heavily duplicated row does not skew a single task.
    """
    key_exprs = {
        unique_column_name(docs, f"_{name}"): expr
        for name, expr in document_key().items()
    }
    deduplicated = docs.withColumns(key_exprs).dropDuplicates(list(key_exprs))
    return deduplicated.join(
        keys_df.withColumnsRenamed(dict(zip(DOCUMENT_KEY_COLUMNS, key_exprs))),
        list(key_exprs),
    ).drop(*key_exprs)


def iter_text_batches(
    batches: Iterator[pa.RecordBatch], batch_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices with a bounded amount of ``text``, preserving row order."""
    for batch in batches:
        for row_slice in iter_batch_slices(
            _compute_row_offsets(batch["text"]), batch_bytes
        ):
            yield batch[row_slice]


def map_text_batches(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], Columns],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``batch_fn`` to batches with a bounded amount of ``text``. Each call may return any number of rows."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _to_record_batch(batch_fn(batch), arrow_schema)
            for batch in iter_text_batches(batches, batch_bytes)
        )

    return df.mapInArrow(process_batches, schema)


def make_batched_udf(
    batch_fn: Callable[..., Columns], schema: str, batch_bytes: int = BATCH_BYTES
) -> Callable[..., Column]:
    """Wrap a function of Arrow arrays as a UDF that returns one struct per row.

    Rows are batched by the size of the UDF's first argument, which must be a text or array column.
    """
    return_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(return_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_batch_slices(
                _compute_row_offsets(batch.field(0)), batch_bytes
            ):
                yield _to_record_batch(
                    batch_fn(*batch[row_slice].flatten()), arrow_schema
                ).to_struct_array()

    # The UDF is pure. Marking it nondeterministic stops the optimizer from re-evaluating it for a filter on its result.
    udf = F.arrow_udf(process_batches, return_type).asNondeterministic()
    return lambda *args: udf(
        F.struct(*(arg.alias(f"_{i}") for i, arg in enumerate(args)))
    )


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch with the columns ordered and cast to match ``schema``."""
    return pa.record_batch({name: columns[name] for name in schema.names}).cast(schema)


def _compute_row_offsets(column: pa.Array) -> np.ndarray:
    lengths = (
        column.value_lengths()
        if pa.types.is_list(column.type)
        else pc.binary_length(column)
    )
    return lengths_to_offsets(lengths.fill_null(0).to_numpy())
