"""DuckDB reference SQL for the exact queries in ``profiling``."""

from creditgrove.plans.common_sql import RECORDS, float_reading, union_all
from creditgrove.schema import (
    CATEGORIES,
    NUMERIC_FEATURES,
    MODEL_COLUMNS,
    RECORD_TYPES,
    STRING_NUMERIC_FEATURES,
)

_TEXT_COLUMNS = [name for name in MODEL_COLUMNS if RECORD_TYPES[name] == "string"]
_NUMBER_COLUMNS = [name for name in MODEL_COLUMNS if RECORD_TYPES[name] != "string"]
_UNPIVOT_TEMPLATE = "SELECT record_id, report_month, '@' AS column_name, {} AS text_value, {} AS number_value FROM records"
_UNPIVOT_CTES = f"""records AS MATERIALIZED {RECORDS},
cells AS ({union_all(_UNPIVOT_TEMPLATE.format("@", "NULL::DOUBLE"), _TEXT_COLUMNS)}
    UNION ALL {union_all(_UNPIVOT_TEMPLATE.format("NULL", "@::DOUBLE"), _NUMBER_COLUMNS)})"""

VALIDATE_RAW_RECORDS = f"""
WITH {_UNPIVOT_CTES}
SELECT DISTINCT record_id, column_name,
    CASE WHEN text_value IS NULL AND number_value IS NULL THEN 'null'
        WHEN column_name || '=' || text_value IN ('occupation=_______', 'credit_history_age=NA') THEN 'placeholder'
        WHEN column_name IN {STRING_NUMERIC_FEATURES} AND nullif({float_reading("text_value")}, 'NaN') IS NULL THEN 'not_a_number'
        WHEN column_name IN {tuple(CATEGORIES)} AND code IS NULL THEN 'unlisted'
        WHEN column_name = 'credit_history_age'
            AND NOT regexp_full_match(text_value, '[0-9]+ Years (and )?[0-9]+ Months') THEN 'bad_duration'
    END AS problem,
    text_value AS raw_value
FROM cells LEFT JOIN category_codes ON source_column = column_name AND category = text_value
WHERE problem IS NOT NULL
"""

RAW_COLUMN_PROFILE = f"""
WITH {_UNPIVOT_CTES},
readings AS (
    SELECT *, text_value IS NULL AND number_value IS NULL AS is_null,
        coalesce(number_value, {float_reading("text_value")}) AS value,
        CASE WHEN isfinite(value) THEN value END AS finite
    FROM cells WHERE column_name IN {NUMERIC_FEATURES})
SELECT report_month, column_name, count(*) AS total_rows, count(*) FILTER (is_null) AS null_rows,
    count(finite) AS finite_rows, count(*) FILTER (NOT is_null AND finite IS NULL) AS unreadable_rows,
    count(*) FILTER (finite < 0) AS negative_rows, min(finite) AS min_value, max(finite) AS max_value,
    avg(finite) AS mean_value, stddev_samp(finite) AS stddev_value
FROM readings GROUP BY ALL
"""

VALUE_COUNTS = f"""
WITH {_UNPIVOT_CTES}
SELECT column_name, text_value, number_value, count(*) AS row_count FROM cells GROUP BY ALL
"""

COLUMN_MODES = f"""
WITH counts AS (
    SELECT *, text_value IS NULL AND number_value IS NULL AS is_null FROM ({VALUE_COUNTS})
    UNION ALL SELECT unnest({list(MODEL_COLUMNS)}), NULL, NULL, 0, true)
SELECT column_name, text_value AS mode_text, number_value AS mode_number, if(is_null, 0, row_count) AS mode_rows,
    max(if(is_null, row_count, 0)) OVER (PARTITION BY column_name) AS null_rows, null_rows > mode_rows AS null_wins
FROM counts
QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY is_null, row_count DESC, text_value, number_value) = 1
"""
