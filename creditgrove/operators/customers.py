"""Customer history operators that tolerate skew, such as a pooled account with a large share of all rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditgrove.functions.categories import class_code, class_name
from creditgrove.functions.numbers import missing_count
from creditgrove.operators.encoding import CodeBook
from creditgrove.operators.groups import latest_per_key
from creditgrove.operators.modes import fill_missing, find_modes, impute_mode_by_key
from creditgrove.operators.ordering import (
    collapse_duplicates,
    expand_duplicates,
    with_nearest_non_null,
)
from creditgrove.operators.repair import REPAIRED_COLUMNS
from creditgrove.schema import CLASS_CODES, NUMERIC_FEATURES
from creditgrove.sources.scratch import materialize

HISTORY_ORDER = ("report_month", "record_id")


def impute_from_customer(records: DataFrame) -> DataFrame:
    """Impute numeric features with the customer's mode, falling back to the global mode. Add a ``filled_cells`` count."""
    global_modes = find_modes(records, NUMERIC_FEATURES, null_competes=False)
    imputed = impute_mode_by_key(
        records.withColumn("filled_cells", missing_count(NUMERIC_FEATURES)),
        "customer_id",
        NUMERIC_FEATURES,
    )
    return fill_missing(imputed, global_modes).withColumn(
        "filled_cells", F.col("filled_cells") - missing_count(NUMERIC_FEATURES)
    )


def fill_from_neighbouring_months(
    records: DataFrame, codes: CodeBook, columns: Sequence[str] = REPAIRED_COLUMNS
) -> DataFrame:
    """Replace unknown categories by forward-filling, then backward-filling, known values within each customer.

    Rows with a null customer id are excluded from filling. Values that cannot be filled become null.
    """
    df = records.select("record_id", "customer_id", "report_month", *columns)
    df = df.withColumns({name: codes.listed_value(name) for name in columns})
    histories = materialize(
        collapse_duplicates(df.where("customer_id IS NOT NULL")), "histories"
    )
    neighbours = with_nearest_non_null(
        histories,
        "customer_id",
        HISTORY_ORDER,
        earlier={f"earlier_{name}": F.col(name) for name in columns},
        later={f"later_{name}": F.col(name) for name in columns},
    )
    filled = neighbours.withColumns(
        {name: F.coalesce(name, f"earlier_{name}", f"later_{name}") for name in columns}
    )
    max_copies = histories.agg(F.max("copies")).first()[0] or 0
    return expand_duplicates(filled.select(*histories.columns), max_copies).unionByName(
        df.where("customer_id IS NULL")
    )


def count_class_transitions(records: DataFrame) -> DataFrame:
    """Count credit class transitions between each customer's consecutive reported months."""
    valid_records = records.where(
        F.col("customer_id").isNotNull()
        & F.col("report_month").isNotNull()
        & F.col("credit_score").isin(*CLASS_CODES)
    )
    # After this aggregation a customer has one row per month, so the window is small even for a pooled account.
    monthly_classes = valid_records.groupBy("customer_id", "report_month").agg(
        F.max_by(class_code(F.col("credit_score")), "record_id").alias("to_class")
    )
    customer_window = Window.partitionBy("customer_id").orderBy("report_month")
    transitions = (
        monthly_classes.withColumn(
            "from_class", F.lag("to_class").over(customer_window)
        )
        .where("from_class IS NOT NULL")
        .groupBy("report_month", "from_class", "to_class")
        .agg(F.count("*").alias("customer_count"))
    )
    from_class_total = F.sum("customer_count").over(
        Window.partitionBy("report_month", "from_class")
    )
    shares = transitions.withColumn(
        "from_share", F.col("customer_count") / from_class_total
    )
    return shares.withColumns(
        {name: class_name(F.col(name)) for name in ("from_class", "to_class")}
    )


def get_latest_records(records: DataFrame) -> DataFrame:
    """Return each customer's latest record, with their distinct record count as ``record_count``."""
    customer_records = records.where("customer_id IS NOT NULL")
    # Count separately so that only the two id columns go through the extra shuffle that a distinct count needs.
    counts = customer_records.groupBy("customer_id").agg(
        F.count_distinct("record_id").alias("record_count")
    )
    return latest_per_key(customer_records, ["customer_id"], HISTORY_ORDER).join(
        counts, "customer_id"
    )
