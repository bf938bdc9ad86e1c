"""DuckDB reference SQL for the queries in ``customers``."""

from creditgrove.plans.common_sql import (
    MEASURED_RECORDS,
    render_each,
    encoded,
    impute_with_modes,
    is_known_category,
    scoring,
    zero_fill,
)
from creditgrove.schema import NUMERIC_FEATURES

_CUSTOMER_MODE_CONDITION = "m.@ IS NOT NULL AND m.customer_id = own.customer_id"
_MISSING_MEASURE_COUNT = render_each("(@ IS NULL)::INTEGER", NUMERIC_FEATURES, " + ")

CUSTOMER_MODE_IMPUTE = f"""
WITH records AS MATERIALIZED (SELECT *, {_MISSING_MEASURE_COUNT} AS gaps FROM {MEASURED_RECORDS})
SELECT record_id, customer_id, {render_each("@", NUMERIC_FEATURES)}, gaps - ({_MISSING_MEASURE_COUNT}) AS filled_cells
FROM {impute_with_modes(impute_with_modes("records own", "records", NUMERIC_FEATURES, _CUSTOMER_MODE_CONDITION), "records", NUMERIC_FEATURES, "m.@ IS NOT NULL")}
"""

_REPAIRED_COLUMNS = ["occupation", "payment_behaviour"]
_NEAREST_NON_NULL = """if(customer_id IS NULL, @, coalesce(
    last_value(@ IGNORE NULLS) OVER (history ROWS UNBOUNDED PRECEDING),
    first_value(@ IGNORE NULLS) OVER (history ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))) AS @"""

CUSTOMER_FORWARD_FILL = f"""
SELECT record_id, customer_id, report_month, {render_each(_NEAREST_NON_NULL, _REPAIRED_COLUMNS)}
FROM (SELECT * REPLACE ({render_each(f"CASE WHEN {is_known_category('@')} THEN @ END AS @", _REPAIRED_COLUMNS)}) FROM credit_records)
WINDOW history AS (PARTITION BY customer_id ORDER BY report_month NULLS FIRST, record_id)
"""

CUSTOMER_CLASS_MIGRATION = """
WITH monthly AS (
    SELECT customer_id, report_month, arg_max(credit_score, record_id) AS to_class FROM credit_records
    WHERE customer_id IS NOT NULL AND report_month IS NOT NULL AND credit_score IN ('Good', 'Standard', 'Poor')
    GROUP BY ALL),
pairs AS (SELECT *, lag(to_class) OVER (PARTITION BY customer_id ORDER BY report_month) AS from_class FROM monthly)
SELECT report_month, from_class, to_class, count(*) AS customer_count,
    count(*) / sum(count(*)) OVER (PARTITION BY report_month, from_class) AS from_share
FROM pairs WHERE from_class IS NOT NULL GROUP BY report_month, from_class, to_class
"""

_CUSTOMER_COLUMNS = "customer_id, record_id, report_month, record_count"

SCORE_CUSTOMER_PORTFOLIO = f"""
WITH RECURSIVE latest AS (
    SELECT *, count(DISTINCT record_id) OVER (PARTITION BY customer_id) AS record_count
    FROM {MEASURED_RECORDS} WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY report_month DESC NULLS LAST, record_id DESC) = 1),
{scoring(zero_fill(encoded("latest", _CUSTOMER_COLUMNS)))}
SELECT {_CUSTOMER_COLUMNS}, credit_score_numeric AS recorded_class, probability_3, prediction FROM scored
"""
