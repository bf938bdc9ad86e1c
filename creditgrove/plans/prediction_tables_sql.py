"""DuckDB reference SQL for the queries in ``prediction_tables``."""

from creditgrove.plans.common_sql import (
    BOTH_MODELS,
    SCORE_SELECT_LIST,
    SERVED_MESSAGES,
    scoring,
)
from creditgrove.plans.requests_sql import BATCH_SCORE_REQUESTS
from creditgrove.plans.stream_monitoring_sql import STREAM_UPSERT_LATEST_PREDICTION

INSPECT_PREDICTION_TABLE = f"""
WITH RECURSIVE {scoring(SERVED_MESSAGES)}
SELECT (row_number() OVER (ORDER BY sent_at DESC, partition_id DESC, msg_offset DESC))::INTEGER AS row_no,
    partition_id, msg_offset, sent_at, request_id, {SCORE_SELECT_LIST}, count(*) OVER () AS table_rows
FROM scored QUALIFY row_no <= 20
"""

INSPECT_PLAIN_PREDICTION_TABLE = f"""
WITH RECURSIVE {scoring(SERVED_MESSAGES)}
SELECT request_id, features, votes AS raw_prediction, [vote / trees FOR vote IN votes] AS probability,
    prediction::DOUBLE AS prediction
FROM scored
"""

COMPACT_PREDICTION_TABLE = f"""
WITH RECURSIVE {scoring(SERVED_MESSAGES)}
SELECT sent_at::DATE AS sent_date, prediction, count(*) AS message_count, count(DISTINCT request_id) AS distinct_ids,
    avg(probability_3) AS mean_probability_3
FROM scored GROUP BY ALL
"""

BACKFILL_PREDICTIONS = f"""
WITH RECURSIVE {scoring(SERVED_MESSAGES, BOTH_MODELS)}
SELECT partition_id, msg_offset, sent_at::DATE AS sent_date, request_id, model_name, probability_3, prediction
FROM scored WHERE model_name = if(sent_date BETWEEN '2025-02-08' AND '2025-02-12', 'candidate', 'live')
"""

MERGE_BATCH_PREDICTIONS = f"""
WITH stored AS (SELECT request_id, prediction AS stored_class FROM ({STREAM_UPSERT_LATEST_PREDICTION})),
filed AS (
    SELECT request_id, max(prediction) AS filed_class FROM ({BATCH_SCORE_REQUESTS}) WHERE request_id <> '' GROUP BY ALL)
SELECT request_id, coalesce(filed_class, stored_class) AS prediction, stored_class AS previous_prediction,
    CASE WHEN stored_class IS NULL THEN 'inserted' WHEN filed_class IS NULL THEN 'kept'
        WHEN stored_class = filed_class THEN 'confirmed' ELSE 'updated' END AS action
FROM stored FULL JOIN filed USING (request_id)
"""
