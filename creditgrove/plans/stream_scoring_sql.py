"""DuckDB reference SQL for the exact queries in ``stream_scoring``."""

from creditgrove.plans.common_sql import (
    BOTH_MODELS,
    DECODED_MESSAGES,
    FIRST_MISSING,
    MISSING_COUNT,
    SCORE_SELECT_LIST,
    SERVED_MESSAGES,
    render_each,
    scoring,
    zero_fill,
)
from creditgrove.schema import FEATURES

STREAM_DECODE = f"""
SELECT partition_id, msg_offset, sent_at, request_id, {render_each("@", FEATURES)}, filled_count
FROM {zero_fill(f"(SELECT *, {MISSING_COUNT} AS filled_count FROM {DECODED_MESSAGES})")}
"""

STREAM_SCORE_REQUESTS = f"""
WITH RECURSIVE {scoring(SERVED_MESSAGES)}
SELECT partition_id, msg_offset, request_id, {render_each("@", FEATURES)}, {SCORE_SELECT_LIST} FROM scored
"""

STREAM_SCORE_RESTART = f"""
WITH RECURSIVE {scoring(SERVED_MESSAGES)}
SELECT partition_id, msg_offset, if(sent_at < '2025-02-10', 1, 2) AS run_no, request_id, probability_3, prediction
FROM scored
"""

STREAM_MODEL_SWAP = f"""
WITH RECURSIVE {scoring(SERVED_MESSAGES, BOTH_MODELS)}
SELECT partition_id, msg_offset, request_id, model_name, probability_3, prediction
FROM scored WHERE model_name = if(sent_at < '2025-02-10', 'live', 'candidate')
"""

STREAM_SCORE_FROM_LATEST = f"""
WITH RECURSIVE {scoring(SERVED_MESSAGES)}
SELECT partition_id, msg_offset, sent_at, request_id, probability_3, prediction FROM scored
QUALIFY msg_offset >= min(msg_offset) FILTER (sent_at >= '2025-02-10') OVER (PARTITION BY partition_id)
"""

STREAM_QUARANTINE_MESSAGES = f"""
WITH RECURSIVE screened AS (
    SELECT *, {FIRST_MISSING} AS gap,
        CASE WHEN NOT sound THEN 'unsound' WHEN coalesce(request_id, '') = '' THEN 'no_id'
            WHEN gap IS NOT NULL THEN 'incomplete' ELSE 'scored' END AS status
    FROM {DECODED_MESSAGES}),
{scoring(zero_fill("screened"))}
SELECT partition_id, msg_offset, request_id, status, CASE WHEN status = 'incomplete' THEN gap END AS first_missing,
    CASE WHEN status = 'scored' THEN prediction END AS prediction
FROM scored
"""

STREAM_DROP_REDELIVERIES = f"""
WITH RECURSIVE {scoring(SERVED_MESSAGES)}
SELECT DISTINCT ON (payload) payload, request_id, probability_3, prediction FROM scored WHERE request_id <> ''
"""
