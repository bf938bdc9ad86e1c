"""Serialization and parsing of message payloads: UTF-8 JSON objects with string fields."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from creditgrove.functions.evaluation import evaluate_once

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}
_SENTINEL_FIELD = "_seal"

# From the end of the previous match: all text and complete strings up to the next unquoted number, then that number.
_BEFORE_NUMBER_PATTERN = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)'
_NUMBER_PATTERN = (
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=\s*+[,}\]])"
)


def to_payload(fields: Mapping[str, str]) -> Column:
    """Serialize columns as a JSON object of strings. ``fields`` maps column names to JSON field names.

    Nulls are serialized as empty strings, like empty cells in a CSV file.
    """
    field_exprs = [
        F.expr(f"coalesce(string(`{column}`), '') AS `{field}`")
        for column, field in fields.items()
    ]
    return F.to_json(F.struct(*field_exprs)).cast("binary")


def decode_payload(payload: Column) -> Column:
    """Decode the payload bytes to a string, or null if they are not valid UTF-8."""
    return F.try_validate_utf8(payload.cast("string"))


def parse_json_object(text: Column, fields: Iterable[str]) -> Column:
    """Parse the given top-level fields into a struct of strings, or null unless the text is exactly one JSON object.

    Keys are case-sensitive, and the last occurrence of a duplicate key is used. Non-string values are returned as JSON
    text, with their original number formatting and no whitespace between tokens.

    ``from_json`` ignores trailing content, so the text is parsed in an array between two sentinel objects. These hold a
    hash of the text, which the text cannot contain, so it cannot close that array or open another undetected.
    ``from_json`` also normalizes numbers (``1e2`` to ``100.0``), so they are parsed as strings delimited by that hash.
    """
    names = list(fields)
    item_schema = StructType(
        [StructField(name, StringType()) for name in (*names, _SENTINEL_FIELD)]
    )
    envelope_schema = StructType(
        [
            StructField("items", ArrayType(item_schema)),
            StructField("fault", StringType()),
        ]
    )

    def parse(payload: Column) -> Column:
        digest = payload["seal"]
        is_plain = payload["is_plain"]
        replacement = F.concat(F.lit('$1"'), digest, F.lit("<$2>"), digest, F.lit('"'))
        marker_pattern = F.concat(
            F.lit('"?'), digest, F.lit("<|>"), digest, F.lit('"?')
        )
        quoted = F.regexp_replace(
            payload["text"],
            F.lit(_BEFORE_NUMBER_PATTERN + _NUMBER_PATTERN),
            replacement,
        )
        body = F.when(is_plain, payload["text"]).otherwise(quoted)
        sentinel = F.concat(F.lit(f'{{"{_SENTINEL_FIELD}":"'), digest, F.lit('"}'))
        wrapped = F.concat(
            F.lit('{"items":['),
            sentinel,
            F.lit(","),
            body,
            F.lit(","),
            sentinel,
            F.lit("]}"),
        )

        def extract_object(parsed: Column) -> Column:
            before, record, after = (
                F.get(parsed["items"], index) for index in range(3)
            )
            is_valid = (
                parsed["fault"].isNull()
                & (before[_SENTINEL_FIELD] == digest)
                & (after[_SENTINEL_FIELD] == digest)
                & record.isNotNull()
            )
            empty = F.lit("")
            unquoted = F.struct(
                *(
                    F.regexp_replace(record[name], marker_pattern, empty).alias(name)
                    for name in names
                )
            )
            return F.when(
                is_valid,
                F.when(is_plain, record.dropFields(_SENTINEL_FIELD)).otherwise(
                    unquoted
                ),
            )

        return evaluate_once(
            F.from_json(wrapped, envelope_schema, _STRICT_JSON_OPTIONS), extract_object
        )

    return evaluate_once(evaluate_once(text, _inspect_json_text), parse)


def _inspect_json_text(text: Column) -> Column:
    # Scanning for numbers costs as much as parsing, so skip it in the common case where a string follows every colon.
    is_plain = ~F.replace(F.replace(text, F.lit(': "')), F.lit(':"')).contains(":")
    return F.struct(
        text.alias("text"),
        F.left(F.sha2(text, 256), F.lit(32)).alias("seal"),
        is_plain.alias("is_plain"),
    )
