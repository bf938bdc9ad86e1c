"""Fragments shared by the ``*_sql`` modules.

Those modules state in DuckDB's SQL what the queries beside them return. They are written for plainness, not for
speed, and serve only as an independent check: tests compare each query with its statement.
"""

from collections.abc import Iterable

from creditgrove.schema import (
    CATEGORIES,
    FEATURE_TYPES,
    FEATURES,
    NUMERIC_FEATURES,
    MODEL_COLUMNS,
    RECORD_TYPES,
    STRING_NUMERIC_FEATURES,
    PAYLOAD_FIELD_NAMES,
)

WHITESPACE_PATTERN = r"[\x00-\x20]*"
MANTISSA_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)"
DECIMAL_PATTERN = rf"{MANTISSA_PATTERN}([eE][+-]?[0-9]+)?"
CLASS_CODE_EXPR = "CASE credit_score WHEN 'Good' THEN 1 WHEN 'Standard' THEN 2 WHEN 'Poor' THEN 3 ELSE 0 END"
SCORE_SELECT_LIST = (
    "probability_0, probability_1, probability_2, probability_3, prediction"
)


def render_each(template: str, names: Iterable, joiner: str = ", ") -> str:
    """The template once for each name, which stands in for ``@``."""
    return joiner.join(template.replace("@", str(name)) for name in names)


def union_all(template: str, names: Iterable) -> str:
    """The union of a statement over all names."""
    return render_each(template, names, "\nUNION ALL ")


def float_reading(text: str) -> str:
    """Text as a float."""
    return f"""CASE
        WHEN regexp_full_match({text}, '{WHITESPACE_PATTERN}{DECIMAL_PATTERN}[fFdD]?{WHITESPACE_PATTERN}')
            THEN TRY_CAST(regexp_extract({text}, '{DECIMAL_PATTERN}') AS FLOAT)
        WHEN regexp_full_match(lower({text}), '{WHITESPACE_PATTERN}(nan|[+-]?inf(inity)?){WHITESPACE_PATTERN}')
            THEN TRY_CAST(regexp_extract(lower({text}), 'nan|-?inf') AS FLOAT) END"""


def int_reading(text: str) -> str:
    """Text as an int."""
    return rf"""CASE WHEN regexp_full_match({text}, '{WHITESPACE_PATTERN}{MANTISSA_PATTERN}{WHITESPACE_PATTERN}')
        THEN TRY_CAST(regexp_replace({text}, '^{WHITESPACE_PATTERN}([+-]?)([0-9]*).*', '\10\2', 's') AS INTEGER) END"""


def positional_months(text: str) -> str:
    """A credit history in months, by word position."""
    word = [f"string_split({text}, ' ')[{place}]" for place in range(1, 5)]
    number = [
        f"CASE WHEN regexp_full_match({w}, '[+-]?[0-9]+') THEN TRY_CAST({w} AS HUGEINT) END"
        for w in word
    ]
    return f"""CASE WHEN {text} = 'NA' THEN 0 WHEN {word[3]} IS NOT NULL THEN TRY_CAST(
        12 * if(contains({word[1]}, 'Years'), {number[0]}, 0) + if(contains({word[3]}, 'Months'), {number[2]}, 0)
        AS INTEGER) END"""


def worded_months(text: str) -> str:
    """A credit history in months, by unit word."""
    years, months = (
        f"TRY_CAST(regexp_extract(lower({text}), '([0-9]+) +{unit}', 1) AS HUGEINT)"
        for unit in ("year", "month")
    )
    return f"""CASE WHEN {text} = 'NA' THEN 0 WHEN coalesce({years}, {months}) IS NOT NULL
        THEN TRY_CAST(12 * coalesce({years}, 0) + coalesce({months}, 0) AS INTEGER) END"""


def is_known_category(column: str) -> str:
    """Whether a category column's value has a code; null for null."""
    return f"{column} IN (SELECT category FROM category_codes WHERE source_column = '{column}')"


def code(column: str) -> str:
    """A category column's code."""
    found = f"SELECT code FROM category_codes WHERE source_column = '{column}' AND category = {column}"
    return f"coalesce(({found}), {-1 if column == 'occupation' else 0}) AS {column}_numeric"


def exact_quantile(value: str, numerator: object, denominator: int) -> str:
    """An aggregate: the value at ascending rank ceil(n * numerator / denominator) of the n that are not null."""
    return f"list_sort(list({value}))[(count({value}) * {numerator} + {denominator - 1}) // {denominator}]::DOUBLE"


def cast_measures(records: str) -> str:
    """The records with their text measures as floats and NaN as null."""
    readings = ", ".join(
        f"nullif({float_reading(name)}, 'NaN') AS {name}"
        for name in STRING_NUMERIC_FEATURES
    )
    return f"(SELECT * REPLACE ({readings}) FROM {records})"


def impute_with_modes(
    records: str,
    learned_from: str,
    names: Iterable[str] = MODEL_COLUMNS,
    condition: str = "true",
) -> str:
    """The records with gaps filled by the modes of another relation, among its values that meet the condition."""
    mode = f"SELECT m.@ FROM {learned_from} m WHERE {condition} GROUP BY 1 ORDER BY count(*) DESC, 1 NULLS LAST LIMIT 1"
    return f"(SELECT * REPLACE ({render_each(f'coalesce(@, ({mode})) AS @', names)}) FROM {records})"


def compute_fences(rows: str, name: str) -> str:
    """One row with a column's exact quartiles and fences."""
    return f"""SELECT '{name}' AS column_name, q1, q3,
        q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
        FROM (SELECT {exact_quantile(name, 1, 4)} AS q1, {exact_quantile(name, 3, 4)} AS q3 FROM {rows})"""


def within_fences(fences: str, names: Iterable[str] = NUMERIC_FEATURES) -> str:
    """Whether a row passes the fences of the named columns."""
    lower, upper = (
        f"(SELECT {side}_fence FROM {fences} WHERE column_name = '@')"
        for side in ("lower", "upper")
    )
    return render_each(f"@::DOUBLE BETWEEN {lower} AND {upper}", names, " AND ")


def one_pass_filter(rows: str) -> str:
    """Table expressions ``unfiltered``, ``fences`` and ``survivors`` for fences from all rows."""
    return f"""unfiltered AS MATERIALIZED (FROM {rows}),
        fences AS MATERIALIZED ({union_all(compute_fences("unfiltered", "@"), NUMERIC_FEATURES)}),
        survivors AS MATERIALIZED (FROM unfiltered WHERE {within_fences("fences")})"""


def sequential_filter(rows: str, names: Iterable[str] = NUMERIC_FEATURES) -> str:
    """Table expressions ``kept_0``, ``kept_1`` and so on, ``fences`` and ``survivors`` for the filter by columns."""
    steps = [
        f"""fence_{step} AS MATERIALIZED ({compute_fences(f"kept_{step - 1}", name)}),
        kept_{step} AS MATERIALIZED (FROM kept_{step - 1} WHERE {within_fences(f"fence_{step}", [name])})"""
        for step, name in enumerate(names, start=1)
    ]
    return f"""kept_0 AS MATERIALIZED (FROM {rows}), {", ".join(steps)},
        fences AS MATERIALIZED ({union_all("FROM fence_@", range(1, len(steps) + 1))}),
        survivors AS MATERIALIZED (FROM kept_{len(steps)})"""


def encoded(
    records: str, keep: str, months: str = positional_months("credit_history_age")
) -> str:
    """The columns to keep, the features and the label of measured records."""
    return f"""(SELECT {keep}, {render_each("@", FEATURES)}, credit_score_numeric
        FROM (SELECT *, {", ".join(map(code, CATEGORIES))}, {months} AS credit_history_age_numeric FROM {records}))"""


def last_value_of(rows: str, column: str, condition: str = "true") -> str:
    """A column's last value by age and record id, among the measured rows that meet the condition."""
    return f"(SELECT {column} FROM {rows} WHERE {condition} ORDER BY age DESC NULLS LAST, record_id DESC LIMIT 1)"


def replace_invalid_categories(
    records: str, donors: str, donor_condition: str = "@ IS NOT NULL"
) -> str:
    """The records with bad occupations and payment behaviours replaced by the last values of ``donors``."""
    occupation, behaviour = (
        last_value_of(donors, name, donor_condition.replace("@", name))
        for name in ("occupation", "payment_behaviour")
    )
    return f"""(SELECT * REPLACE (
        coalesce(CASE WHEN occupation = '_______' THEN {occupation} END, occupation) AS occupation,
        coalesce(CASE WHEN NOT {is_known_category("payment_behaviour")} THEN {behaviour} END, payment_behaviour)
            AS payment_behaviour) FROM {records})"""


def cast_features(requests: str) -> str:
    """The requests with their features read as numbers. NaN stays."""
    readings = {"float": float_reading, "int": int_reading}
    columns = ", ".join(
        f"{readings[kind](name)} AS {name}" for name, kind in FEATURE_TYPES.items()
    )
    return f"(SELECT * REPLACE ({columns}) FROM {requests})"


def nan_to_null(rows: str, names: Iterable[str] = FEATURES) -> str:
    """The rows with null for NaN."""
    # NaN is recognised by its text, because DuckDB answers isnan from Parquet statistics, which leave NaN out.
    columns = render_each(
        "CASE WHEN NOT contains(@::VARCHAR, 'nan') THEN @ END AS @", names
    )
    return f"(SELECT * REPLACE ({columns}) FROM {rows})"


def zero_fill(rows: str) -> str:
    """The rows with 0 for null features."""
    return f"(SELECT * REPLACE ({render_each('coalesce(@, 0) AS @', FEATURES)}) FROM {rows})"


def scoring(rows: str, models: str = "'live'") -> str:
    """Recursive table expressions that score rows with each of the models.

    ``walk`` has every node that a row visits, and ``scored`` has the rows with their scores.
    """
    return f"""to_score AS MATERIALIZED (
            SELECT *, row_number() OVER () AS score_no, [{render_each("@::DOUBLE", FEATURES)}] AS features FROM {rows}),
        nodes AS MATERIALIZED (
            SELECT *, [count / list_sum(class_counts) FOR count IN class_counts] AS shares
            FROM forest_nodes WHERE model_name IN ({models})),
        walk AS (
            SELECT score_no, node_id, NULL::BIGINT AS parent_id FROM to_score, nodes
            WHERE node_id NOT IN (SELECT unnest([left_id, right_id]) FROM nodes WHERE feature_slot >= 0)
            UNION ALL
            SELECT score_no, if(features[feature_slot + 1] <= threshold, left_id, right_id), node_id
            FROM walk JOIN nodes USING (node_id) JOIN to_score USING (score_no) WHERE feature_slot >= 0),
        ballots AS (
            SELECT score_no, model_name, count(*) AS trees, [{render_each("sum(shares[@ + 1])", range(4))}] AS votes
            FROM walk JOIN nodes USING (node_id) WHERE feature_slot < 0 GROUP BY ALL),
        scored AS MATERIALIZED (
            SELECT *, {render_each("votes[@ + 1] / trees AS probability_@", range(4))},
                list_position(votes, list_max(votes)) - 1 AS prediction
            FROM to_score JOIN ballots USING (score_no))"""


def _cast_cell(text: str, kind: str) -> str:
    patterns = {
        "string": "(?s).+",
        "double": DECIMAL_PATTERN,
        "date": "[0-9]{4}-[0-9]{2}-[0-9]{2}",
    }
    pattern = patterns.get(kind, "[+-]?[0-9]+")
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN TRY_CAST({text} AS {kind}) END"


BOTH_MODELS = "'live', 'candidate'"
MISSING_COUNT = f"({render_each('(@ IS NULL)::INTEGER', FEATURES, ' + ')})"
FIRST_MISSING = "CASE " + render_each("WHEN @ IS NULL THEN '@'", FEATURES, " ") + " END"

RECORDS = nan_to_null(
    "credit_records", [name for name, kind in RECORD_TYPES.items() if kind == "double"]
)
MEASURED_RECORDS = cast_measures(RECORDS)
FILLED_AND_FILTERED = f"records AS MATERIALIZED {RECORDS}, {sequential_filter(cast_measures(impute_with_modes('records', 'records')))}"

USABLE_ROWS = f"""(FROM training_rows
    WHERE credit_score_numeric BETWEEN 0 AND 3 AND {render_each("isfinite(@::DOUBLE)", FEATURES, " AND ")})"""

TYPED_REQUESTS = nan_to_null(cast_features("score_requests"))
SERVED_REQUESTS = zero_fill(TYPED_REQUESTS)

# DuckDB would respell a bare number such as 1.50, whose text is what counts.
_PAYLOAD_WITH_QUOTED_NUMBERS = (
    r"""regexp_replace(payload, '(\w": *)(-?[0-9][0-9.eE+-]*)', '\1"\2"', 'g')"""
)
_FIELDS = ", ".join(
    f"object ->> '$.{field}' AS {name}" for name, field in PAYLOAD_FIELD_NAMES.items()
)
_PARSE_TEMPLATE = f"""(SELECT @, sent_at, payload, object IS NOT NULL AS sound, {_FIELDS}
    FROM (SELECT *, try(decode(msg_value)) AS payload,
              CASE WHEN try(json_type(payload)) = 'OBJECT' THEN {_PAYLOAD_WITH_QUOTED_NUMBERS} END AS object"""
PARSED_MESSAGES = f"{_PARSE_TEMPLATE.replace('@', 'partition_id, msg_offset')} FROM request_messages))"
SERVED_FEED = zero_fill(
    nan_to_null(
        cast_features(
            f"{_PARSE_TEMPLATE.replace('@', 'message_id, arrived_at')} FROM message_feed))"
        )
    )
)
DECODED_MESSAGES = nan_to_null(cast_features(PARSED_MESSAGES))
SERVED_MESSAGES = zero_fill(DECODED_MESSAGES)

VALID_OUTCOMES = f"""(SELECT request_id, reported_at, {CLASS_CODE_EXPR} AS label FROM request_outcomes
    WHERE request_id <> '' AND reported_at IS NOT NULL AND label > 0)"""

_CSV_FIELD_PATTERN = r'("(?:[^"\\]|\\.)*"|[^",]*),'
SPLIT_LINES = rf"""(SELECT file_id, line_no,
        CASE WHEN regexp_full_match(line_text || ',', '({_CSV_FIELD_PATTERN})+') THEN [
            if(cell LIKE '"%', regexp_replace(cell[2:-2], '\\(["\\])', '\1', 'g'), cell)
            FOR cell IN regexp_extract_all(line_text || ',', '{_CSV_FIELD_PATTERN}', 1)] END AS cells,
        CASE WHEN cells IS NULL THEN 'broken' WHEN len(cells) < 28 THEN 'short' WHEN len(cells) > 28 THEN 'long'
            ELSE 'ok' END AS status
    FROM record_lines WHERE line_no > 1 AND NOT regexp_full_match(line_text, ' *'))"""

_TYPED_COLUMNS = ", ".join(
    f"{_cast_cell(f'cells[{place}]', kind)} AS {name}"
    for place, (name, kind) in enumerate(RECORD_TYPES.items(), 1)
)
TYPED_LINES = f"(SELECT file_id, line_no, status, {_TYPED_COLUMNS} FROM {SPLIT_LINES})"
DELIVERED_RECORDS = (
    f"(SELECT * EXCLUDE (status) FROM {TYPED_LINES} WHERE status = 'ok')"
)
