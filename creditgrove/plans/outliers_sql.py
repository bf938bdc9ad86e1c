"""DuckDB reference SQL for the queries in ``outliers``."""

from creditgrove.plans.common_sql import (
    CLASS_CODE_EXPR,
    FILLED_AND_FILTERED,
    MEASURED_RECORDS,
    render_each,
    compute_fences,
    one_pass_filter,
    union_all,
    within_fences,
)
from creditgrove.schema import NUMERIC_FEATURES

_FILTER_STEP_INPUTS = "\nUNION ALL ".join(
    f"SELECT record_id, '{name}' AS column_name, {name}::DOUBLE AS measure_value FROM kept_{step}"
    for step, name in enumerate(NUMERIC_FEATURES)
)
_FENCE_CHECK_CTES = f"""{FILLED_AND_FILTERED},
verdicts AS (
    SELECT record_id, column_name, measure_value,
        CASE WHEN measure_value IS NULL THEN 'missing' WHEN measure_value < lower_fence THEN 'low'
            WHEN measure_value > upper_fence THEN 'high' ELSE 'out' END AS reason
    FROM ({_FILTER_STEP_INPUTS}) JOIN fences USING (column_name))"""

OUTLIER_FENCE_FUNNEL = f"""
WITH {_FENCE_CHECK_CTES}
SELECT list_position({list(NUMERIC_FEATURES)}, column_name) AS step_no, column_name, q1, q3, lower_fence, upper_fence,
    count(reason) AS rows_in, {render_each("count(*) FILTER (reason = '@') AS rows_@", ["missing", "low", "high", "out"])}
FROM fences LEFT JOIN verdicts USING (column_name) GROUP BY ALL
"""

OUTLIER_REJECT_REASONS = (
    f"WITH {_FENCE_CHECK_CTES} SELECT * FROM verdicts WHERE reason <> 'out'"
)

OUTLIER_FILTER_ONE_PASS = f"""
WITH {one_pass_filter(MEASURED_RECORDS)}
SELECT record_id, {render_each("@", NUMERIC_FEATURES)} FROM survivors
"""

_TRIM_CTES = ", ".join(
    f"""fences_{iteration} AS MATERIALIZED ({union_all(compute_fences(f"left_{iteration - 1}", "@"), NUMERIC_FEATURES)}),
    left_{iteration} AS MATERIALIZED (FROM left_{iteration - 1} WHERE {within_fences(f"fences_{iteration}")}),
    report_{iteration} AS (
        SELECT {iteration} AS round_no, column_name, lower_fence, upper_fence,
            (SELECT count(*) FROM left_{iteration - 1}) AS rows_in, (SELECT count(*) FROM left_{iteration}) AS rows_out
        FROM fences_{iteration})"""
    for iteration in range(1, 11)
)

OUTLIER_FILTER_UNTIL_STABLE = f"""
WITH left_0 AS MATERIALIZED (SELECT {render_each("@", NUMERIC_FEATURES)} FROM {MEASURED_RECORDS}), {_TRIM_CTES},
reports AS MATERIALIZED ({union_all("FROM report_@", range(1, 11))})
SELECT * FROM reports WHERE round_no <= (SELECT coalesce(min(round_no), 10) FROM reports WHERE rows_in = rows_out)
"""

CLASS_DEBT_SUMMARY = f"""
WITH {FILLED_AND_FILTERED}
SELECT credit_score_numeric, raw_rows, coalesce(clean_rows, 0) AS clean_rows, mean_debt
FROM (SELECT {CLASS_CODE_EXPR} AS credit_score_numeric, count(*) AS raw_rows FROM kept_0 GROUP BY ALL)
LEFT JOIN (
    SELECT {CLASS_CODE_EXPR} AS credit_score_numeric, count(*) AS clean_rows, avg(outstanding_debt) AS mean_debt
    FROM survivors GROUP BY ALL) USING (credit_score_numeric)
"""
