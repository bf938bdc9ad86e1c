"""DuckDB reference SQL for the exactly reproducible queries in ``preparation``."""

from creditgrove.plans.common_sql import (
    FILLED_AND_FILTERED,
    MEASURED_RECORDS,
    RECORDS,
    encoded,
    impute_with_modes,
    is_known_category,
    one_pass_filter,
    replace_invalid_categories,
    worded_months,
)
from creditgrove.schema import MODEL_COLUMNS, RECORD_TYPES

PREPARE_TRAINING_TABLE_EXACT = f"""
WITH {FILLED_AND_FILTERED}
SELECT * FROM {encoded(replace_invalid_categories("survivors", "survivors"), "record_id")}
"""

_NON_LABEL_COLUMNS = [name for name in MODEL_COLUMNS if name != "credit_score"]

PREPARE_TRAINING_TABLE_CORRECTED = f"""
WITH records AS MATERIALIZED {MEASURED_RECORDS},
{one_pass_filter(impute_with_modes("records", "records", _NON_LABEL_COLUMNS, "@ IS NOT NULL"))}
SELECT *
FROM {encoded(replace_invalid_categories("survivors", "survivors", is_known_category("@")), "record_id", worded_months("credit_history_age"))}
"""

_EXPORT_COLUMNS = [
    f"nullif({name}, '') AS {name}" if RECORD_TYPES[name] == "string" else name
    for name in MODEL_COLUMNS
]

EXPORT_DEIDENTIFIED_CSV = f"SELECT {', '.join(_EXPORT_COLUMNS)} FROM {RECORDS}"
