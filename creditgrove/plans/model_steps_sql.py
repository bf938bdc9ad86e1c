"""DuckDB reference SQL for the queries in ``model_steps`` that do not train a model."""

from creditgrove.plans.common_sql import SCORE_SELECT_LIST, USABLE_ROWS, scoring

MODEL_LOAD = f"""
WITH RECURSIVE {scoring(USABLE_ROWS, "'candidate'")}
SELECT model_name, count(*) AS row_count, count(*) AS labelled_count,
    count(*) FILTER (prediction = credit_score_numeric) AS correct_count,
    avg((prediction = credit_score_numeric)::INTEGER) AS accuracy
FROM scored GROUP BY ALL
"""

SCORE = f"WITH RECURSIVE {scoring(USABLE_ROWS)} SELECT row_id, features, votes, {SCORE_SELECT_LIST} FROM scored"
