"""Serialize requests to messages and parse them into typed features. All steps support batch and streaming input."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditgrove.functions.numbers import first_missing, to_float, to_int
from creditgrove.functions.payloads import parse_json_object, decode_payload, to_payload
from creditgrove.operators.columns import (
    block_filter_pushdown,
    fill_numeric,
    require_columns,
)
from creditgrove.schema import FEATURE_TYPES, FEATURES, PAYLOAD_FIELD_NAMES


def to_messages(requests_df: DataFrame) -> DataFrame:
    """Serialize each request to binary ``key`` (always null) and ``value`` columns. Fields are sent as-is, as strings."""
    require_columns(requests_df, PAYLOAD_FIELD_NAMES, "the request table")
    return requests_df.select(
        F.lit(None).cast("binary").alias("key"),
        to_payload(PAYLOAD_FIELD_NAMES).alias("value"),
    )


def with_payload_fields(messages_df: DataFrame, output_column: str) -> DataFrame:
    """Add a struct of each payload's 21 fields under their JSON names. The struct is null for a malformed payload."""
    fields = parse_json_object(
        decode_payload(F.col("msg_value")), PAYLOAD_FIELD_NAMES.values()
    )
    return block_filter_pushdown(
        messages_df.withColumn(output_column, fields), [output_column]
    )


def parse_messages(messages_df: DataFrame) -> DataFrame:
    """Add ``request_id``, the features as strings, and ``sound``, which is true if the payload is one UTF-8 JSON object."""
    parsed_df = with_payload_fields(messages_df, "_fields")
    fields = (
        f"_fields.`{field}` AS {name}" for name, field in PAYLOAD_FIELD_NAMES.items()
    )
    return parsed_df.selectExpr("*", "_fields IS NOT NULL AS sound", *fields).drop(
        "_fields"
    )


def cast_features(requests_df: DataFrame, signed_nan: bool = False) -> DataFrame:
    """Cast each feature from string to float or int. Unparseable values become null."""
    require_columns(requests_df, FEATURES, "the request table")
    return requests_df.withColumns(
        {
            name: to_int(name) if dtype == "int" else to_float(name, signed_nan)
            for name, dtype in FEATURE_TYPES.items()
        }
    )


def zero_fill(requests_df: DataFrame) -> DataFrame:
    """Fill missing features with 0, matching the behaviour at serving time."""
    return fill_numeric(requests_df, 0, FEATURES)


def decode_messages(messages_df: DataFrame) -> DataFrame:
    """Add ``sound``, ``request_id`` and the typed features, without imputing missing values."""
    return cast_features(parse_messages(messages_df))


def decode_requests(messages_df: DataFrame) -> DataFrame:
    """Return one row per message, ready to score: log position, timestamp, ``request_id`` and zero-filled features."""
    return zero_fill(decode_messages(messages_df).drop("msg_key", "msg_value", "sound"))


def has_request_id() -> Column:
    """Check that ``request_id`` is neither null nor empty. The result is never null."""
    return F.col("request_id").isNotNull() & (F.col("request_id") != "")


def with_validation_status(decoded_df: DataFrame) -> DataFrame:
    """Add a ``status`` (unsound, no_id, incomplete or scored) and an incomplete request's ``first_missing`` feature."""
    status = (
        F.when(~F.col("sound"), "unsound")
        .when(~has_request_id(), "no_id")
        .when(F.col("first_missing").isNotNull(), "incomplete")
        .otherwise("scored")
    )
    missing_feature = F.when(has_request_id(), first_missing(FEATURES))
    return block_filter_pushdown(
        decoded_df.withColumn("first_missing", missing_feature).withColumn(
            "status", status
        ),
        ["status"],
    )
