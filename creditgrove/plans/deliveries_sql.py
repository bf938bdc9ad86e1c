"""DuckDB reference SQL for the queries in ``deliveries``."""

from creditgrove.plans.common_sql import (
    DECIMAL_PATTERN,
    DELIVERED_RECORDS,
    FILLED_AND_FILTERED,
    SCORE_SELECT_LIST,
    SPLIT_LINES,
    TYPED_LINES,
    encoded,
    impute_with_modes,
    cast_measures,
    replace_invalid_categories,
    scoring,
    within_fences,
    zero_fill,
)
from creditgrove.schema import RECORD_TYPES

_KEY_COLUMNS = "file_id, line_no, record_id"

CSV_INGEST_RECORDS = f"SELECT * FROM {TYPED_LINES}"

CSV_INFER_SCHEMA = f"""
WITH names AS (SELECT unnest(range(1, 29))::INTEGER AS column_no, unnest({list(RECORD_TYPES)}) AS column_name),
texts AS (SELECT unnest(range(1, 29)) AS column_no, unnest(cells) AS text FROM {SPLIT_LINES} WHERE status = 'ok'),
fits AS (
    SELECT column_no, regexp_full_match(text, '[+-]?[0-9]+') AS whole,
        whole AND TRY_CAST(text AS INTEGER) IS NOT NULL AS is_int,
        whole AND TRY_CAST(text AS BIGINT) IS NOT NULL AS is_bigint,
        regexp_full_match(text, '{DECIMAL_PATTERN}|NaN') AS is_double,
        regexp_full_match(text, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_CAST(text AS DATE) IS NOT NULL AS is_date
    FROM texts WHERE text <> '')
SELECT names.column_no, column_name,
    CASE WHEN bool_and(is_int) THEN 'int' WHEN bool_and(is_bigint) THEN 'bigint'
        WHEN bool_and(is_double) THEN 'double' WHEN bool_and(is_date) THEN 'date' ELSE 'string' END AS inferred_type,
    coalesce(bool_and(is_double), false) AS is_numeric, count(is_double) AS filled_cells,
    count(*) FILTER (NOT is_double) AS non_numeric_cells
FROM names LEFT JOIN fits ON names.column_no = fits.column_no GROUP BY ALL
"""

MERGE_DELIVERED_RECORDS = f"""
WITH winners AS MATERIALIZED (
    SELECT * EXCLUDE (file_id, line_no) FROM {DELIVERED_RECORDS} WHERE record_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY file_id DESC, line_no DESC) = 1)
SELECT *, if(record_id IN (SELECT record_id FROM credit_records), 'updated', 'inserted') AS action FROM winners
UNION ALL
SELECT DISTINCT *, 'kept' FROM credit_records WHERE record_id NOT IN (SELECT record_id FROM winners)
"""

PREPARE_DELIVERED_RECORDS = f"""
WITH {FILLED_AND_FILTERED},
delivered AS MATERIALIZED {cast_measures(impute_with_modes(DELIVERED_RECORDS, "records"))},
passed AS (FROM delivered WHERE {within_fences("fences")})
SELECT * FROM {encoded(replace_invalid_categories("passed", "survivors"), _KEY_COLUMNS)}
"""

STREAM_SCORE_DELIVERED_RECORDS = f"""
WITH RECURSIVE {scoring(zero_fill(encoded(cast_measures(DELIVERED_RECORDS), _KEY_COLUMNS)))}
SELECT {_KEY_COLUMNS}, {SCORE_SELECT_LIST} FROM scored
"""
