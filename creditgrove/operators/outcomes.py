"""Joins between requests and their delayed ground-truth labels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditgrove.functions.categories import class_code
from creditgrove.functions.numbers import all_finite
from creditgrove.operators.groups import earliest_per_key, find_skewed_keys, salted_join
from creditgrove.operators.requests import decode_requests, has_request_id
from creditgrove.schema import CLASS_CODES, FEATURES, LABEL, SEND_ORDER_COLUMNS

REPORTING_WINDOW_DAYS = 30


def is_valid_outcome() -> Column:
    """Return whether an outcome has a request id, a report timestamp and a known class."""
    return (
        has_request_id()
        & F.col("reported_at").isNotNull()
        & F.col("credit_score").isin(*CLASS_CODES)
    )


def get_valid_outcomes(outcomes: DataFrame) -> DataFrame:
    """Return the valid outcomes as ``request_id``, ``reported_at`` and ``label``."""
    label = class_code(F.col("credit_score")).alias("label")
    return outcomes.where(is_valid_outcome()).select("request_id", "reported_at", label)


def label_requests(messages: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return the first decoded message per request id with its latest reported label, or null if there is none.

    Timestamp ties resolve to the highest class code. Both sides are deduplicated by request id before the join, so a
    frequent id cannot cause skew.
    """
    first_requests = earliest_per_key(
        decode_requests(messages).where(has_request_id()),
        ["request_id"],
        SEND_ORDER_COLUMNS,
    )
    latest_label = F.max(F.struct("reported_at", "label"))["label"].alias(LABEL)
    return first_requests.join(
        get_valid_outcomes(outcomes).groupBy("request_id").agg(latest_label),
        "request_id",
        "left",
    )


def build_training_examples(labelled: DataFrame) -> DataFrame:
    """The labelled requests whose class is known, with infinite features set to 0 so that they can be fitted."""
    finite_features = {
        name: F.when(all_finite([name]), F.col(name).cast("double")).otherwise(0.0)
        for name in FEATURES
    }
    return labelled.where(F.col(LABEL).isNotNull()).withColumns(finite_features)


def reporting_deadline() -> Column:
    """Return the inclusive end of a message's outcome reporting window."""
    return F.col("sent_at") + F.make_dt_interval(F.lit(REPORTING_WINDOW_DAYS))


def match_outcomes(predictions: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Join each prediction to every valid outcome reported for its request id within 30 days after ``sent_at``.

    The result has the columns of both sides and a ``correct`` flag. The join key combines the request id with a
    send-time bucket, and each outcome is replicated to every bucket it could match. Buckets span 30 days, so most
    outcomes map to two. Ids that are skewed on both sides use one-day buckets to reduce unnecessary comparisons.
    """
    if skewed_ids := set(find_skewed_keys(outcomes, "request_id")):
        skewed_ids &= set(find_skewed_keys(predictions, "request_id"))
    bucket_days = F.when(F.col("request_id").isin(sorted(skewed_ids)), 1).otherwise(
        REPORTING_WINDOW_DAYS
    )

    def time_bucket(time_column: str, days_before: int = 0) -> Column:
        return F.floor(
            (F.unix_date(F.col(time_column).cast("date")) - days_before) / bucket_days
        )

    def with_join_key(df: DataFrame, buckets: Column) -> DataFrame:
        return df.withColumn("_meeting", buckets).withColumn(
            "_meeting", F.concat_ws(" ", "_meeting", "request_id")
        )

    outcome_buckets = F.explode(
        F.sequence(
            time_bucket("reported_at", REPORTING_WINDOW_DAYS),
            time_bucket("reported_at"),
        )
    )
    joined = salted_join(
        with_join_key(predictions, time_bucket("sent_at")),
        with_join_key(outcomes, outcome_buckets).drop("request_id"),
        "_meeting",
    )
    in_reporting_window = F.col("reported_at").between(
        F.col("sent_at"), reporting_deadline()
    )
    return (
        joined.where(in_reporting_window)
        .drop("_meeting")
        .withColumn("correct", F.col("prediction") == F.col("label"))
    )
