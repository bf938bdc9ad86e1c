"""DuckDB reference SQL for the exact queries in ``requests``."""

from creditgrove.plans.common_sql import (
    WHITESPACE_PATTERN,
    SCORE_SELECT_LIST,
    SERVED_REQUESTS,
    render_each,
    scoring,
    cast_features,
)
from creditgrove.schema import FEATURES, PAYLOAD_FIELD_NAMES

_NULL_COUNT = render_each("(@ IS NULL)::INTEGER", FEATURES, " + ")
_NAN_UNSIGNED = render_each(
    f"if(regexp_full_match(@, '{WHITESPACE_PATTERN}[+-]NaN{WHITESPACE_PATTERN}'), 'NaN', @) AS @",
    FEATURES,
)
_FIELDS = ", ".join(
    f"'{field}', coalesce({name}, '')" for name, field in PAYLOAD_FIELD_NAMES.items()
)

LENIENT_NUMBER_CAST = f"""
SELECT request_id, {render_each("@", FEATURES)}, {_NULL_COUNT} - empty_cells AS unreadable_cells
FROM {cast_features(f"(SELECT * REPLACE ({_NAN_UNSIGNED}), {_NULL_COUNT} AS empty_cells FROM score_requests)")}
"""

BATCH_SCORE_REQUESTS = f"""
WITH RECURSIVE {scoring(SERVED_REQUESTS)}
SELECT request_id, votes, {SCORE_SELECT_LIST}, [NULL, 'Good', 'Standard', 'Poor'][prediction + 1] AS class_name FROM scored
"""

PUBLISH_REQUESTS = f"""
SELECT NULL::BLOB AS msg_key, json_object({_FIELDS})::VARCHAR AS msg_value, {render_each("coalesce(@, '') AS @", PAYLOAD_FIELD_NAMES)}
FROM score_requests
"""

DAILY_PUBLISH_AND_SCORE = f"""
WITH RECURSIVE {scoring(SERVED_REQUESTS)}
SELECT unnest([1, 2]) AS launch_no, coalesce(request_id, '') AS request_id, {SCORE_SELECT_LIST} FROM scored
"""
