"""Parsing of delivered CSV files stored as one row per line, with ``file_id``, ``line_no`` and ``line_text``.

Lines are parsed independently, so large files are processed in parallel and a malformed line cannot affect the next.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditgrove.execution import create_local_dataframe
from creditgrove.functions.csv_cells import split_cells, cast_cell
from creditgrove.functions.numbers import DECIMAL_PATTERN, matches
from creditgrove.operators.columns import block_filter_pushdown
from creditgrove.schema import LINE_TYPES, RECORD_TYPES

LINE_KEY = ("file_id", "line_no")
QUARANTINE_TYPES = LINE_TYPES | {"status": "string"}

# Candidate types for schema inference, narrowest first. A column that matches none falls back to string.
NUMERIC_TYPES = ("int", "bigint", "double")
INFERRED_TYPES = (*NUMERIC_TYPES, "date")


def split_lines(lines: DataFrame) -> DataFrame:
    """Skip headers and blank lines, split the rest into ``cells`` and add a ``status``: ok, short, long or broken."""
    data_lines = lines.where((F.col("line_no") != 1) & (F.trim("line_text") != ""))
    cell_count = F.size("cells")
    status = (
        F.when(F.col("cells").isNull(), "broken")
        .when(cell_count < len(RECORD_TYPES), "short")
        .when(cell_count > len(RECORD_TYPES), "long")
        .otherwise("ok")
    )
    tokenized = block_filter_pushdown(
        data_lines.withColumn("cells", split_cells(F.col("line_text"))), ["cells"]
    )
    return tokenized.withColumn("status", status)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each data line into a ``status`` and typed record columns, mapping cells to columns by position."""
    columns = [
        cast_cell(F.get("cells", index), dtype).alias(name)
        for index, (name, dtype) in enumerate(RECORD_TYPES.items())
    ]
    return split_lines(lines).select(*QUARANTINE_TYPES, *columns)


def select_valid_records(parsed: DataFrame) -> DataFrame:
    """Return the records from well-formed lines, with their source file id and line number."""
    return parsed.where(F.col("status") == "ok").select(*LINE_KEY, *RECORD_TYPES)


def refused_lines(parsed: DataFrame) -> DataFrame:
    """Return the malformed lines to quarantine, with their raw text and status."""
    return parsed.where(F.col("status") != "ok").select(*QUARANTINE_TYPES)


def infer_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type for each column that fits all its non-null values in well-formed lines."""
    records = split_lines(lines).where(F.col("status") == "ok")
    cells = records.select(F.posexplode("cells").alias("place", "text")).where(
        "text IS NOT NULL"
    )
    text = F.col("text")
    type_checks = {
        dtype: cast_cell(text, dtype).isNotNull() for dtype in ("int", "bigint", "date")
    }
    type_checks["double"] = matches(text, f"{DECIMAL_PATTERN}|NaN")
    counts = cells.groupBy((F.col("place") + 1).alias("column_no")).agg(
        F.count("*").alias("filled_cells"),
        *(
            F.count_if(~check).alias(f"not_{dtype}")
            for dtype, check in type_checks.items()
        ),
    )

    columns_df = create_local_dataframe(
        lines.sparkSession,
        enumerate(RECORD_TYPES, start=1),
        "column_no int, column_name string",
    )
    candidate_types = [
        F.when((F.col("filled_cells") > 0) & (F.col(f"not_{dtype}") == 0), dtype)
        for dtype in INFERRED_TYPES
    ]
    inferred_type = F.coalesce(*candidate_types, F.lit("string"))
    return (
        columns_df.join(counts, "column_no", "left")
        .na.fill(0)
        .select(
            "column_no",
            "column_name",
            inferred_type.alias("inferred_type"),
            inferred_type.isin(*NUMERIC_TYPES).alias("is_numeric"),
            "filled_cells",
            F.col("not_double").alias("non_numeric_cells"),
        )
    )
