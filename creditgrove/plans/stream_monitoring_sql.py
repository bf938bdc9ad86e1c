"""DuckDB reference SQL for the exact queries in ``stream_monitoring``."""

from creditgrove.plans.common_sql import (
    CLASS_CODE_EXPR,
    DECODED_MESSAGES,
    MISSING_COUNT,
    SERVED_FEED,
    SERVED_MESSAGES,
    VALID_OUTCOMES,
    scoring,
)

MESSAGE_STREAM_SOURCE = """
SELECT partition_id, count(*) AS message_count, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
FROM request_messages GROUP BY ALL
"""

STREAM_HOURLY_CLASS_COUNTS = f"""
WITH RECURSIVE {scoring(SERVED_MESSAGES)}
SELECT date_trunc('hour', sent_at) AS hour_start, prediction, count(*) AS message_count,
    avg(votes[prediction + 1] / trees) AS mean_confidence
FROM scored GROUP BY ALL
"""

STREAM_SLIDING_FAULT_RATE = f"""
WITH flags AS MATERIALIZED (SELECT sent_at, sound, {MISSING_COUNT} > 0 AS has_gap FROM {DECODED_MESSAGES})
SELECT date_trunc('hour', sent_at) - to_hours(back) AS window_start, count(*) AS message_count,
    count(*) FILTER (NOT sound) AS unsound_count, count(*) FILTER (sound AND has_gap) AS incomplete_count,
    avg((NOT sound OR has_gap)::INTEGER) AS fault_rate
FROM flags, range(6) hours(back) GROUP BY ALL
"""

STREAM_UPSERT_LATEST_PREDICTION = f"""
WITH RECURSIVE {scoring(SERVED_MESSAGES)}
SELECT request_id, partition_id, msg_offset, sent_at, probability_3, prediction,
    count(*) OVER (PARTITION BY request_id) AS message_count
FROM scored WHERE request_id <> ''
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY sent_at DESC, partition_id DESC, msg_offset DESC) = 1
"""

STREAM_CLASS_CHANGES = f"""
WITH RECURSIVE {scoring(SERVED_MESSAGES)}
SELECT partition_id, msg_offset, request_id, sent_at, prediction, lag(sent_at) OVER history AS previous_sent_at,
    lag(prediction) OVER history AS previous_prediction
FROM scored WHERE request_id <> ''
WINDOW history AS (PARTITION BY request_id ORDER BY sent_at, partition_id, msg_offset)
QUALIFY prediction <> previous_prediction
"""

STREAM_JOIN_OUTCOMES = f"""
WITH RECURSIVE {scoring(SERVED_MESSAGES)}
SELECT partition_id, msg_offset, request_id, reported_at, prediction, label, prediction = label AS correct
FROM scored JOIN {VALID_OUTCOMES} USING (request_id) WHERE reported_at BETWEEN sent_at AND sent_at + INTERVAL 30 DAY
"""

_TIMELINESS_CHECK = (
    "BETWEEN arrived_at - INTERVAL 24 HOUR AND arrived_at + INTERVAL 24 HOUR AS timely"
)
_FEED_CTES = f"""{scoring(SERVED_FEED)},
messages AS MATERIALIZED (
    SELECT request_id, message_id, sent_at, prediction, sent_at {_TIMELINESS_CHECK} FROM scored WHERE request_id <> '')"""

STREAM_CLASS_CHANGES_BOUNDED = f"""
WITH RECURSIVE {_FEED_CTES}
SELECT message_id, 'changed' AS status, request_id, sent_at, prediction,
    lag(sent_at) OVER history AS previous_sent_at, lag(prediction) OVER history AS previous_prediction
FROM messages WHERE timely WINDOW history AS (PARTITION BY request_id ORDER BY sent_at, message_id)
QUALIFY prediction <> previous_prediction
UNION ALL SELECT message_id, 'untimely', request_id, sent_at, prediction, NULL, NULL FROM messages WHERE NOT timely
"""

STREAM_JOIN_OUTCOMES_BOUNDED = f"""
WITH RECURSIVE {_FEED_CTES},
outcomes AS (
    SELECT request_id, outcome_id, reported_at, {CLASS_CODE_EXPR} AS label, reported_at {_TIMELINESS_CHECK} FROM outcome_feed
    WHERE request_id <> '' AND reported_at IS NOT NULL AND label > 0)
SELECT CASE WHEN m.timely AND o.timely THEN 'matched' WHEN m.timely OR o.timely THEN 'unmatched' ELSE 'untimely' END
        AS status,
    coalesce(m.request_id, o.request_id) AS request_id, message_id, sent_at, prediction, outcome_id, reported_at, label,
    prediction = label AS correct
FROM messages m FULL JOIN outcomes o ON m.request_id = o.request_id AND m.timely AND o.timely
    AND reported_at BETWEEN sent_at AND sent_at + INTERVAL 30 DAY
"""

LOST_OFFSET_RANGES = """
SELECT partition_id, lag(msg_offset) OVER log + 1 AS first_lost, msg_offset - 1 AS last_lost,
    msg_offset - first_lost AS lost_count, lag(sent_at) OVER log AS sent_before, sent_at AS sent_after
FROM request_messages WINDOW log AS (PARTITION BY partition_id ORDER BY msg_offset) QUALIFY lost_count > 0
"""
