"""DuckDB SQL equivalents of the ``training`` queries that do not fit a model."""

from creditgrove.plans.common_sql import (
    FIRST_MISSING,
    MISSING_COUNT,
    USABLE_ROWS,
    render_each,
    nan_to_null,
)
from creditgrove.schema import FEATURES, LABEL

ASSEMBLE_FEATURES = f"""
SELECT row_id, credit_score_numeric AS label,
    CASE WHEN {MISSING_COUNT} = 0 THEN [{render_each("@::DOUBLE", FEATURES)}] END AS features,
    {MISSING_COUNT} AS missing_count, {FIRST_MISSING} AS first_missing
FROM {nan_to_null("training_rows")}
"""

_CORRELATION_COLUMNS = [*FEATURES, LABEL]

FEATURE_CORRELATIONS = f"""
WITH names AS (SELECT unnest(range(1, 22)) AS place, unnest({_CORRELATION_COLUMNS}) AS name),
vectors AS (SELECT [{render_each("@::DOUBLE", _CORRELATION_COLUMNS)}] AS vector FROM {USABLE_ROWS} WHERE credit_score_numeric > 0)
SELECT a.name AS column_a, b.name AS column_b, count(vector) AS row_count,
    nullif(corr(vector[a.place], vector[b.place]), 'NaN') AS correlation
FROM names a JOIN names b ON a.place < b.place LEFT JOIN vectors ON true GROUP BY ALL
"""
