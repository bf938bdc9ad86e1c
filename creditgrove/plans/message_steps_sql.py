"""DuckDB reference SQL for the exactly reproducible queries in ``message_steps``."""

from creditgrove.plans.common_sql import (
    PARSED_MESSAGES,
    SERVED_MESSAGES,
    TYPED_REQUESTS,
    render_each,
    scoring,
)
from creditgrove.plans.requests_sql import PUBLISH_REQUESTS
from creditgrove.schema import FEATURE_TYPES, PAYLOAD_FIELD_NAMES

_INT_FEATURES = [name for name, dtype in FEATURE_TYPES.items() if dtype == "int"]
_WIRE_NAME_ALIASES = ", ".join(
    f"{name} AS {field}" for name, field in PAYLOAD_FIELD_NAMES.items()
)

LENIENT_INT_CAST = (
    f"SELECT request_id, {render_each('@', _INT_FEATURES)} FROM {TYPED_REQUESTS}"
)

JSON_ENCODE = f"SELECT msg_value AS payload FROM ({PUBLISH_REQUESTS})"

MESSAGE_PUBLISH = (
    f"SELECT msg_key, encode(msg_value) AS msg_value FROM ({PUBLISH_REQUESTS})"
)

DECODE_MESSAGE = """
SELECT partition_id, msg_offset, try(decode(msg_key)) AS msg_key, try(decode(msg_value)) AS msg_value
FROM request_messages
"""

JSON_PARSE = f"SELECT partition_id, msg_offset, sound, {render_each('@', PAYLOAD_FIELD_NAMES)} FROM {PARSED_MESSAGES}"

FLATTEN_STRUCT = (
    f"SELECT partition_id, msg_offset, {_WIRE_NAME_ALIASES} FROM {PARSED_MESSAGES}"
)

STREAM_TABLE_SINK = f"""
WITH RECURSIVE {scoring(SERVED_MESSAGES)}
SELECT partition_id, msg_offset, features, votes, prediction FROM scored
"""

PREDICTION_TABLE_SCAN = f"""
WITH RECURSIVE {scoring(SERVED_MESSAGES)}
SELECT model_name, prediction, count(*) AS row_count FROM scored GROUP BY ALL
"""

STREAM_TRIGGER = "SELECT partition_id, msg_offset FROM request_messages"

STREAM_CHECKPOINT_RESUME = (
    "SELECT partition_id, msg_offset, 1 AS run_no FROM request_messages"
)

STREAM_FANOUT = "SELECT unnest(['table', 'console']) AS sink, count(*) AS message_count FROM request_messages"
