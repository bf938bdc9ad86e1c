"""Feature vector assembly, training row validation and train/test splitting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditgrove.functions.numbers import all_finite, first_missing, missing_count
from creditgrove.operators.columns import require_columns
from creditgrove.schema import CLASSES, FEATURES, LABEL

HOLDOUT_MODULUS = 5


def required_value(name: str) -> Column:
    """Cast a column to double. A null or NaN value fails the job with an error that names the column."""
    return F.expr(
        f"coalesce(nanvl(double(`{name}`), NULL), raise_error('feature {name} is missing'))"
    )


def feature_vector(
    feature_cols: Sequence[str] = FEATURES, strict: bool = False
) -> Column:
    """Combine the columns, in order, into an array of doubles. If ``strict``, a missing value fails the job."""
    if strict:
        return F.array(*map(required_value, feature_cols))
    return F.expr(f"array({', '.join(f'double(`{name}`)' for name in feature_cols)})")


def assemble(
    df: DataFrame, feature_cols: Sequence[str] = FEATURES, strict: bool = False
) -> DataFrame:
    """Add the ``features`` vector, plus ``missing_count`` and ``first_missing`` to report null or NaN features.

    A row with a missing feature gets a null vector. In strict mode it fails the job, and the error names the column.
    """
    require_columns(df, feature_cols)
    checked_df = df.withColumns(
        {
            "missing_count": missing_count(feature_cols),
            "first_missing": first_missing(feature_cols),
        }
    )
    vector = feature_vector(feature_cols, strict)
    return checked_df.withColumn(
        "features",
        vector if strict else F.when(F.col("first_missing").isNull(), vector),
    )


def is_usable(classes: Sequence[int] = CLASSES) -> Column:
    """Return a predicate that is true when all features are finite and the label is in ``classes``. Never null."""
    return F.col(LABEL).isNotNull() & F.col(LABEL).isin(*classes) & all_finite(FEATURES)


def filter_usable_rows(df: DataFrame, classes: Sequence[int] = CLASSES) -> DataFrame:
    """Return the rows that are valid for training."""
    require_columns(df, (*FEATURES, LABEL), "the training table")
    return df.where(is_usable(classes))


def filter_unusable_rows(df: DataFrame) -> DataFrame:
    """Return the rows that are invalid for training, with the rejection reason in ``problem``."""
    require_columns(df, (*FEATURES, LABEL), "the training table")
    rejection_reason = F.coalesce(
        F.concat(F.lit("missing "), first_missing(FEATURES)),
        F.when(all_finite(FEATURES), "label is no class").otherwise("infinite feature"),
    )
    return df.where(~is_usable()).withColumn("problem", rejection_reason)


def split_train_test(
    df: DataFrame, key: Column | str = "row_id"
) -> tuple[DataFrame, DataFrame]:
    """Split rows 80/20 into train and test sets by key. Assignments are stable as the table grows."""
    is_holdout = F.pmod(key, F.lit(HOLDOUT_MODULUS)) == 0
    return df.where(~is_holdout), df.where(is_holdout)
