"""DuckDB reference SQL for the exact queries in ``record_steps``."""

from creditgrove.plans.cleaning_sql import REPAIR_CATEGORIES
from creditgrove.plans.common_sql import (
    MEASURED_RECORDS,
    code,
    render_each,
    compute_fences,
    float_reading,
    last_value_of,
    positional_months,
    sequential_filter,
    union_all,
    nan_to_null,
)
from creditgrove.schema import (
    CATEGORIES,
    FEATURES,
    LABEL,
    NUMERIC_FEATURES,
    MODEL_COLUMNS,
    RECORD_TYPES,
    STRING_NUMERIC_FEATURES,
)

_TRAINING_ROWS = nan_to_null("training_rows")
_TEXT_COLUMNS = [name for name, dtype in RECORD_TYPES.items() if dtype == "string"]
_NUMBER_COLUMNS = [
    name for name, dtype in RECORD_TYPES.items() if dtype not in ("string", "date")
]

CSV_SCAN = f"""SELECT * REPLACE ({render_each("nullif(@, '') AS @", _TEXT_COLUMNS)}) FROM credit_records"""

CSV_SINK = "SELECT * FROM training_rows"

DROP_COLUMNS = f"SELECT {render_each('@', MODEL_COLUMNS)} FROM credit_records"

NUMERIC_COLUMNS = f"SELECT {render_each('@', _NUMBER_COLUMNS)} FROM credit_records"

PREVIEW = "SELECT * FROM credit_records ORDER BY record_id DESC LIMIT 20"

LENIENT_FLOAT_CAST = f"SELECT record_id, {render_each(float_reading('@') + ' AS @', STRING_NUMERIC_FEATURES)} FROM credit_records"

RANGE_FILTER = (
    f"SELECT record_id, age FROM {MEASURED_RECORDS} WHERE age BETWEEN 18 AND 100"
)

CONDITIONAL_REPLACE = """
SELECT record_id, if(payment_of_min_amount NOT IN ('Yes', 'No'), 'NM', payment_of_min_amount) AS payment_of_min_amount
FROM credit_records
"""

FILL_CONSTANT = f"SELECT row_id, {render_each('coalesce(@, 0) AS @', [*FEATURES, LABEL])} FROM {_TRAINING_ROWS}"

_MODE_TEMPLATE = """(SELECT '@' AS column_name, @::DOUBLE AS mode_number, count(@) AS mode_rows
    FROM (SELECT @ FROM clean UNION ALL SELECT NULL) GROUP BY ALL ORDER BY mode_rows DESC, mode_number LIMIT 1)"""

COLUMN_MODE = (
    f"WITH clean AS MATERIALIZED {_TRAINING_ROWS} {union_all(_MODE_TEMPLATE, FEATURES)}"
)

IQR_BOUNDS = f"""
WITH clean AS MATERIALIZED {_TRAINING_ROWS}
SELECT column_name, lower_fence, upper_fence FROM ({union_all(compute_fences("clean", "@"), NUMERIC_FEATURES)})
"""

IQR_OUTLIER_FILTER = f"""
WITH {sequential_filter(MEASURED_RECORDS)}
SELECT record_id, {render_each("@", NUMERIC_FEATURES)} FROM survivors
"""

LAST_NON_NULL = f"""
WITH records AS MATERIALIZED {MEASURED_RECORDS}
SELECT {render_each(last_value_of("records", "@", "@ IS NOT NULL") + " AS @", CATEGORIES)}
"""

LAST_RESPECT_NULLS = f"""
WITH records AS MATERIALIZED {MEASURED_RECORDS}
SELECT {render_each(last_value_of("records", "@") + " AS @", CATEGORIES)}
"""

REPAIR_SENTINEL = f"SELECT record_id, occupation FROM ({REPAIR_CATEGORIES})"

REPAIR_DOMAIN = f"SELECT record_id, payment_behaviour FROM ({REPAIR_CATEGORIES})"

DURATION_TO_MONTHS = f"""
SELECT credit_history_age, count(*) AS row_count, {positional_months("credit_history_age")} AS months
FROM credit_records GROUP BY credit_history_age
"""

ENCODE_OCCUPATION = (
    f"SELECT record_id, occupation, {code('occupation')} FROM credit_records"
)

ENCODE_MIN_PAYMENT = f"SELECT record_id, payment_of_min_amount, {code('payment_of_min_amount')} FROM credit_records"

ENCODE_PAYMENT_BEHAVIOUR = f"SELECT record_id, payment_behaviour, {code('payment_behaviour')} FROM credit_records"

ENCODE_LABEL = (
    f"SELECT record_id, credit_score, {code('credit_score')} FROM credit_records"
)
