"""Read and write CSV files with a header row."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from creditgrove.schema import to_ddl

# Multiline CSV files are not splittable, so cap the file size to limit the work per read task.
ROWS_PER_FILE = 2_000_000
BYTES_PER_FILE = 2**25

# Estimated size of a non-string field.
_NUMBER_BYTES = 12

# The reader needs a dedicated null sentinel to distinguish a quoted empty string from a missing value. This is a
# Unicode noncharacter, which is reserved for internal use.
_NULL_MARK = chr(0xFDD0)


@dataclass(frozen=True)
class CsvReading:
    """Options for parsing quoted CSV fields.

    Attributes:
        multi_line: Allow line breaks in quoted fields. Each file is then read by a single task.
        keep_empty_text: Read ``""`` as an empty string. An unquoted empty field is always null.
        escape: The character that escapes a quote inside a quoted field. Standard CSV doubles the quote.
    """

    multi_line: bool = False
    keep_empty_text: bool = False
    escape: str = '"'


STANDARD_CSV = CsvReading()

# The dialect of the raw export.
BACKSLASH_CSV = CsvReading(escape="\\")

# Round-trips data written by write_csv without loss.
LOSSLESS = CsvReading(multi_line=True, keep_empty_text=True)


def read_csv(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str] | None = None,
    reading: CsvReading = STANDARD_CSV,
) -> DataFrame:
    """Read a CSV file or directory with headers. Values are not trimmed, and those that fail to parse become null.

    ``types`` assigns column names and types by position. If omitted, the schema is inferred in an extra pass.
    """
    reader = _build_reader(spark, reading)
    return (
        reader.csv(path, schema=to_ddl(types))
        if types
        else reader.csv(path, inferSchema=True)
    )


def read_csv_by_name(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str],
    reading: CsvReading = STANDARD_CSV,
    id_column: str = "id",
) -> DataFrame:
    """Read CSV columns by case-insensitive header name. The job fails if column order differs between files.

    Column names are the lowercased headers, except that ``ID`` is renamed to ``id_column``. Columns missing from
    ``types`` are read as strings.
    """
    header = [name.lower() for name in spark.read.csv(path, header=True).columns]
    column_names = [id_column if name == "id" else name for name in header]
    # Each file's header is validated against the schema, so empty headers must not use Spark's generated _cN names.
    empty_name = _NULL_MARK if reading.keep_empty_text else ""
    field_names = (
        empty_name if name == f"_c{index}" else name
        for index, name in enumerate(header)
    )
    schema = to_ddl(
        {
            field_name: types.get(name, "string")
            for field_name, name in zip(field_names, column_names)
        }
    )
    return (
        _build_reader(spark, reading)
        .csv(path, schema=schema, enforceSchema=False)
        .toDF(*column_names)
    )


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a directory of standard CSV files with headers, preserving leading and trailing whitespace.

    Strings may contain line breaks, so a DataFrame with string columns is scanned first to estimate its row size,
    then split into files of about ``BYTES_PER_FILE``.
    """
    df.write.option("maxRecordsPerFile", _estimate_rows_per_file(df)).csv(
        path,
        mode=mode,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def _estimate_rows_per_file(df: DataFrame) -> int:
    renamed_df = df.toDF(*(f"_{index}" for index in range(len(df.columns))))
    string_columns = [name for name, dtype in renamed_df.dtypes if dtype == "string"]
    if not string_columns:
        return ROWS_PER_FILE
    string_bytes = sum(
        renamed_df.agg(
            *(
                F.zeroifnull(F.avg(F.zeroifnull(F.octet_length(name))))
                for name in string_columns
            )
        ).first()
    )
    row_bytes = (
        string_bytes
        + _NUMBER_BYTES * (len(df.columns) - len(string_columns))
        + len(df.columns)
    )
    return min(max(int(BYTES_PER_FILE / row_bytes), 1), ROWS_PER_FILE)


def _build_reader(spark: SparkSession, reading: CsvReading) -> DataFrameReader:
    reader = spark.read.options(
        header=True, multiLine=reading.multi_line, escape=reading.escape
    )
    return reader.option("nullValue", _NULL_MARK) if reading.keep_empty_text else reader
