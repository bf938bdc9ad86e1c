"""Training data cleaning: impute missing values, parse numbers, drop outliers, and repair and encode categories.

Only the modes, outlier fences and donor (replacement) values depend on the full table. ``clean_records`` computes them
and returns them as ``CleaningRules``, which can then be applied to new records row by row, without a shuffle.
"""

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditgrove.functions.categories import replace_where
from creditgrove.functions.durations import parse_duration_months
from creditgrove.functions.numbers import to_float
from creditgrove.operators.columns import (
    block_filter_pushdown,
    numeric_columns,
    require_columns,
)
from creditgrove.operators.encoding import STANDARD_CODES, CodeBook, parse_measures
from creditgrove.operators.modes import Mode, fill_missing, find_modes
from creditgrove.operators.outliers import (
    Fence,
    independent_fences,
    filter_within_fences,
    sequential_fences,
)
from creditgrove.operators.repair import last_value
from creditgrove.schema import (
    MODEL_COLUMNS,
    OCCUPATION_PLACEHOLDER,
    STRING_NUMERIC_FEATURES,
    NON_MODEL_COLUMNS,
)
from creditgrove.sources import files
from creditgrove.sources.scratch import materialize


@dataclass(frozen=True)
class TableSpec:
    """Column-specific cleaning configuration. Other columns are imputed and, if numeric, filtered for outliers.

    Attributes:
        keys: Columns that identify a row. Excluded from imputation and outlier filtering.
        drop: Columns to drop, if present.
        required: Additional columns that must be present.
        text_numbers: String columns to parse as floats.
        placeholders: Mapping from column name to the placeholder string to replace with a donor value.
        closed_lists: Columns in which any value not in the codebook is replaced with a donor value.
        donor_order: Sort columns for donor selection. The last value is used, with ties broken by the keys.
        encoded: Columns to replace with a ``<name>_numeric`` column, appended in this order.
        durations: Encoded columns to parse as durations in months. The rest are mapped to category codes.
        labels: Columns excluded from imputation when ``real_modes`` is set.
    """

    keys: tuple[str, ...] = ()
    drop: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    text_numbers: tuple[str, ...] = ()
    placeholders: Mapping[str, str] = field(default_factory=dict)
    closed_lists: tuple[str, ...] = ()
    donor_order: tuple[str, ...] = ()
    encoded: tuple[str, ...] = ()
    durations: tuple[str, ...] = ()
    labels: tuple[str, ...] = ()

    def needs_repair(self, codebook: CodeBook) -> dict[str, Column]:
        """Return a predicate for each repairable column that is true where the value must be replaced."""
        is_placeholder = {
            name: F.col(name) == placeholder
            for name, placeholder in self.placeholders.items()
        }
        return is_placeholder | {
            name: F.col(name).isNotNull() & ~codebook.is_listed(name)
            for name in self.closed_lists
        }


CREDIT_RECORDS_SPEC = TableSpec(
    keys=("record_id",),
    drop=tuple(name for name in NON_MODEL_COLUMNS if name != "record_id"),
    required=MODEL_COLUMNS,
    text_numbers=STRING_NUMERIC_FEATURES,
    placeholders={"occupation": OCCUPATION_PLACEHOLDER},
    closed_lists=("payment_behaviour",),
    donor_order=("age",),
    encoded=(
        "occupation",
        "credit_history_age",
        "payment_of_min_amount",
        "payment_behaviour",
        "credit_score",
    ),
    durations=("credit_history_age",),
    labels=("credit_score",),
)


@dataclass(frozen=True)
class CleaningOptions:
    """Cleaning options. The defaults reproduce the deployed models' training data; each flag fixes a known issue.

    Attributes:
        relative_error: Allowed quartile rank error, as a fraction of the row count. 0 is exact.
        real_modes: Parse numbers before imputing, exclude nulls when computing modes, and do not impute the label.
        order_free_fences: Compute all outlier fences on the full table, rather than on rows that pass earlier fences.
        valid_donors: Use only valid categories as donor values.
        full_history_months: Parse the credit history by unit name, which preserves the months after an ``and``.
    """

    relative_error: float = 0.01
    real_modes: bool = False
    order_free_fences: bool = False
    valid_donors: bool = False
    full_history_months: bool = False


DEFAULT_OPTIONS = CleaningOptions()
EXACT_OPTIONS = CleaningOptions(relative_error=0.0)
CORRECTED_OPTIONS = CleaningOptions(
    0.0,
    real_modes=True,
    order_free_fences=True,
    valid_donors=True,
    full_history_months=True,
)


@dataclass(frozen=True)
class CleaningRules:
    """The cleaning configuration and the statistics fitted on a table."""

    spec: TableSpec
    options: CleaningOptions
    codes: CodeBook
    columns: Sequence[str]
    modes: Mapping[str, Mode]
    fences: Sequence[Fence]
    donors: Mapping[str, str | None]

    def apply(self, raw_df: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
        """Clean raw records and drop outliers. Returns the ``keep`` columns (default: the keys) and cleaned columns."""
        measure_cols = self.spec.text_numbers
        if self.options.real_modes:
            imputed_df = fill_missing(parse_measures(raw_df, measure_cols), self.modes)
        else:
            imputed_df = parse_measures(fill_missing(raw_df, self.modes), measure_cols)
        return self.filter_and_encode(
            (
                block_filter_pushdown(imputed_df, measure_cols)
                if measure_cols
                else imputed_df
            ),
            keep,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the rules to a JSON file."""
        files.write_text(spark, path, json.dumps(asdict(self), indent=2))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CleaningRules":
        """Load rules written by ``save``. Files without a spec default to ``CREDIT_RECORDS_SPEC``."""
        payload = {
            "spec": asdict(CREDIT_RECORDS_SPEC),
            "columns": MODEL_COLUMNS,
        } | json.loads(files.read_text(spark, path))
        spec = {
            name: tuple(value) if isinstance(value, list) else value
            for name, value in payload["spec"].items()
        }
        nested_fields = {
            "spec": TableSpec(**spec),
            "options": CleaningOptions(**payload["options"]),
            "codes": CodeBook(**payload["codes"]),
            "fences": [Fence(**fence) for fence in payload["fences"]],
        }
        return cls(**payload | nested_fields)

    def filter_and_encode(
        self, imputed_df: DataFrame, keep: Sequence[str] | None = None
    ) -> DataFrame:
        """Run the outlier filtering, repair and encoding steps of ``apply`` on already imputed and parsed records."""
        conditions = self.spec.needs_repair(self.codes)
        repairs = {
            name: replace_where(F.col(name), is_invalid, self.donors[name])
            for name, is_invalid in conditions.items()
        }
        repaired_df = filter_within_fences(imputed_df, self.fences).withColumns(repairs)
        unencoded_cols = (
            name for name in self.columns if name not in self.spec.encoded
        )
        return repaired_df.select(
            *(keep or self.spec.keys),
            *unencoded_cols,
            *map(self._encode, self.spec.encoded),
        )

    def _encode(self, name: str) -> Column:
        if name not in self.spec.durations:
            return self.codes.encode(name)
        return parse_duration_months(
            F.col(name), positional=not self.options.full_history_months
        ).alias(f"{name}_numeric")


def clean_records(
    raw_df: DataFrame,
    options: CleaningOptions = DEFAULT_OPTIONS,
    codebook: CodeBook = STANDARD_CODES,
    spec: TableSpec = CREDIT_RECORDS_SPEC,
) -> tuple[DataFrame, CleaningRules]:
    """Fit cleaning rules on raw records and apply them. Returns the cleaned rows and the fitted rules.

    Outlier fences are computed in schema order. The input is scanned once and materialized as a columnar copy with
    both raw and parsed numeric strings. The modes, fences, donor values and output are all computed from that copy.
    """
    required_cols = chain(
        spec.keys,
        spec.required,
        spec.text_numbers,
        spec.donor_order,
        spec.needs_repair(codebook),
        spec.encoded,
    )
    require_columns(raw_df, dict.fromkeys(required_cols), "the record table")
    pruned_df = raw_df.drop(*spec.drop)
    columns = [name for name in pruned_df.columns if name not in spec.keys]
    imputed_df, modes = _impute_and_parse_measures(
        pruned_df, columns, spec, options.real_modes
    )

    compute_fences = (
        independent_fences if options.order_free_fences else sequential_fences
    )
    numeric_cols = numeric_columns(imputed_df.select(*columns))
    fences = compute_fences(imputed_df, numeric_cols, options.relative_error)
    donors = _find_donors(
        filter_within_fences(imputed_df, fences), spec, codebook, options.valid_donors
    )
    rules = CleaningRules(spec, options, codebook, columns, modes, fences, donors)
    return rules.filter_and_encode(imputed_df), rules


def _impute_and_parse_measures(
    df: DataFrame, columns: Sequence[str], spec: TableSpec, real_modes: bool
) -> tuple[DataFrame, dict[str, Mode]]:
    """Impute missing values and parse numeric strings. Returns the result and the modes used for imputation."""
    # Store unparseable strings as NaN to distinguish them from nulls in the parsed column. Outlier fences reject both.
    parsed_names = {name: f"_{name}_read" for name in spec.text_numbers}
    nan_literal = F.lit(math.nan).cast("float")
    parse_exprs = {
        alias: F.when(F.isnotnull(name), F.coalesce(to_float(name), nan_literal))
        for name, alias in parsed_names.items()
    }
    materialized_df = materialize(df.withColumns(parse_exprs), "records")
    parsed_df = materialized_df.drop(*parsed_names).withColumnsRenamed(
        {alias: name for name, alias in parsed_names.items()}
    )
    if real_modes:
        modes = find_modes(
            parsed_df,
            [name for name in columns if name not in spec.labels],
            null_competes=False,
        )
        return fill_missing(parsed_df, modes), modes

    modes = find_modes(materialized_df, columns)
    mode_literals = {
        parsed_names[name]: F.lit(mode)
        for name, mode in modes.items()
        if name in parsed_names
    }
    impute_exprs = {
        name: F.coalesce(name, to_float(alias))
        for name, alias in parsed_names.items()
        if alias in mode_literals
    }
    other_modes = {
        name: mode for name, mode in modes.items() if name not in parsed_names
    }
    return (
        fill_missing(
            parsed_df.withColumns(mode_literals)
            .withColumns(impute_exprs)
            .drop(*mode_literals),
            other_modes,
        ),
        modes,
    )


def _find_donors(
    inliers_df: DataFrame, spec: TableSpec, codebook: CodeBook, valid_only: bool
) -> dict[str, str | None]:
    def build_candidate(name: str, is_invalid: Column) -> Column:
        is_valid = codebook.is_listed(name) if name in codebook.codes else ~is_invalid
        return F.when(is_valid, F.col(name)) if valid_only else F.col(name)

    order_cols = [*spec.donor_order, *spec.keys]
    conditions = spec.needs_repair(codebook)
    donor_exprs = [
        last_value(build_candidate(name, is_invalid), order_cols).alias(name)
        for name, is_invalid in conditions.items()
    ]
    return inliers_df.agg(*donor_exprs).first().asDict() if donor_exprs else {}
