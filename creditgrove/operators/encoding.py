"""Feature encoding for raw records. All transformations are row-wise and support both batch and streaming input."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditgrove.execution import collect_at_most
from creditgrove.functions.categories import lookup
from creditgrove.functions.durations import parse_duration_months
from creditgrove.functions.numbers import to_float
from creditgrove.operators.columns import fill_numeric
from creditgrove.schema import (
    CATEGORIES,
    FEATURES,
    LABEL,
    STRING_NUMERIC_FEATURES,
    UNKNOWN_CATEGORY_CODES,
)

MAX_CODES = 1000


@dataclass(frozen=True)
class CodeBook:
    """Mapping from known categories to fixed integer codes for each categorical column."""

    codes: Mapping[str, Mapping[str, int]]

    @classmethod
    def from_table(cls, table: DataFrame) -> "CodeBook":
        """Load a table of ``source_column``, ``category`` and ``code``. It must be small enough to inline as literals."""
        codes = {column: {} for column in CATEGORIES}
        rows = collect_at_most(
            table.select("source_column", "code", "category"),
            MAX_CODES,
            "the code table",
        )
        for column, code, category in sorted(rows):
            codes.setdefault(column, {})[category] = code
        return cls(codes)

    def is_listed(self, column: str) -> Column:
        """Return whether the column's value is a known category. The result is never null."""
        return F.col(column).isNotNull() & F.col(column).isin(list(self.codes[column]))

    def listed_value(self, column: str) -> Column:
        """Return the column's value if it is a known category, otherwise null."""
        return F.when(self.is_listed(column), F.col(column))

    def encode(self, column: str) -> Column:
        """Return the column's integer code, aliased as ``<column>_numeric``."""
        return lookup(
            F.col(column), self.codes[column], UNKNOWN_CATEGORY_CODES.get(column, 0)
        ).alias(f"{column}_numeric")


STANDARD_CODES = CodeBook(
    {
        column: {category: code for code, category in enumerate(categories, start=1)}
        for column, categories in CATEGORIES.items()
    }
)


def parse_measures(
    records: DataFrame, columns: Sequence[str] = STRING_NUMERIC_FEATURES
) -> DataFrame:
    """Parse string-typed numeric features as floats."""
    return records.withColumns({name: to_float(name) for name in columns})


def encode_records(
    records: DataFrame,
    codes: CodeBook,
    passthrough: Sequence[str],
    positional: bool = True,
) -> DataFrame:
    """Return the passthrough columns, the 20 features and the label. Numeric features must already be parsed."""
    months = parse_duration_months(F.col("credit_history_age"), positional).alias(
        "credit_history_age_numeric"
    )
    return records.select("*", months, *map(codes.encode, CATEGORIES)).select(
        *passthrough, *FEATURES, LABEL
    )


def encode_serving_features(
    records: DataFrame,
    codes: CodeBook,
    passthrough: Sequence[str],
    positional: bool = True,
) -> DataFrame:
    """Encode raw records for serving. No rows are repaired or dropped, and missing features are filled with 0."""
    return fill_numeric(
        encode_records(parse_measures(records), codes, passthrough, positional),
        0,
        FEATURES,
    )
