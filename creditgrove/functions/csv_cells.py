"""Strict splitting and type casting of individual CSV lines.

In the delivery dialect a cell either contains no quotes or commas, or is fully enclosed in double quotes, within which
a backslash escapes a quote or a backslash. Spark's CSV reader parses lines that break these rules permissively;
these expressions detect such malformed lines so that they can be quarantined.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from creditgrove.functions.evaluation import evaluate_once
from creditgrove.functions.numbers import DECIMAL_PATTERN, matches, parse_strict_integer

_CELL_PATTERN = r'(?s:"(?:[^"\\]++|\\.)*+"|[^",]*+)'
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def split_cells(line: Column) -> Column:
    """Split a line into unquoted, untrimmed cells, with null for empty cells. Returns null for malformed quoting."""
    leading_cells = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(rf"\G({_CELL_PATTERN}),"), 1
    )
    return evaluate_once(
        leading_cells,
        lambda cells: F.when(
            F.array_join(cells, ",") == line, F.transform(cells, _unquote_cell)
        ),
    )


def _unquote_cell(cell: Column) -> Column:
    unquoted = F.regexp_replace(
        cell.substr(F.lit(2), F.length(cell) - 2), r'\\(["\\])', "$1"
    )
    return (
        F.when(cell.isin("", '""'), None)
        .when(cell.startswith('"'), unquoted)
        .otherwise(cell)
    )


def cast_cell(text: Column, data_type: str) -> Column:
    """Strictly cast a cell to ``string``, ``int``, ``bigint``, ``double`` or ``date``. Invalid values become null."""
    if data_type == "string":
        return text
    if data_type in ("int", "bigint"):
        return parse_strict_integer(text, data_type)
    return F.when(
        matches(text, {"double": DECIMAL_PATTERN, "date": _DATE_PATTERN}[data_type]),
        text.try_cast(data_type),
    )
