"""DuckDB reference SQL for the queries in ``cleaning``."""

from creditgrove.plans.common_sql import (
    MEASURED_RECORDS,
    RECORDS,
    code,
    render_each,
    impute_with_modes,
    last_value_of,
    is_known_category,
    positional_months,
    replace_invalid_categories,
    union_all,
    worded_months,
)
from creditgrove.schema import CATEGORIES, MODEL_COLUMNS

MODE_IMPUTE = f"""
WITH records AS MATERIALIZED {RECORDS}
SELECT record_id, {render_each("@", MODEL_COLUMNS)} FROM {impute_with_modes("records", "records")}
"""

HISTORY_AGE_MONTHS = f"""
SELECT record_id, credit_history_age, {positional_months("credit_history_age")} AS positional_months,
    {worded_months("credit_history_age")} AS worded_months
FROM credit_records
"""

_REPLACEMENT_TEMPLATE = f"""
SELECT '@' AS column_name, {last_value_of("records", "@")} AS last_any,
    {last_value_of("records", "@", "@ IS NOT NULL")} AS last_non_null, {last_value_of("records", "@", is_known_category("@"))} AS last_listed,
    (SELECT count(*) FROM records WHERE if('@' = 'occupation', @ = '_______', NOT {is_known_category("@")})) AS rows_to_repair
"""

CATEGORY_DONORS = f"""
WITH records AS MATERIALIZED {MEASURED_RECORDS}
{union_all(_REPLACEMENT_TEMPLATE, ["occupation", "payment_behaviour"])}
"""

REPAIR_CATEGORIES = f"""
WITH records AS MATERIALIZED (
    SELECT *, occupation AS old_occupation, payment_behaviour AS old_behaviour FROM {MEASURED_RECORDS})
SELECT record_id, occupation, payment_behaviour, occupation IS DISTINCT FROM old_occupation AS occupation_changed,
    payment_behaviour IS DISTINCT FROM old_behaviour AS behaviour_changed
FROM {replace_invalid_categories("records", "records")}
"""

ENCODE_CATEGORIES = (
    f"SELECT record_id, {', '.join(map(code, CATEGORIES))} FROM credit_records"
)
