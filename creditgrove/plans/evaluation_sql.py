"""DuckDB reference SQL for the exactly reproducible queries in ``evaluation``."""

from creditgrove.plans.common_sql import (
    BOTH_MODELS,
    MISSING_COUNT,
    SERVED_MESSAGES,
    SERVED_REQUESTS,
    TYPED_REQUESTS,
    USABLE_ROWS,
    VALID_OUTCOMES,
    render_each,
    exact_quantile,
    scoring,
    union_all,
    zero_fill,
)
from creditgrove.schema import FEATURES

_ONE_VS_REST = """SELECT model_name, @ AS class_code, probability_@ AS probability,
    credit_score_numeric = @ AS positive, prediction = @ AS predicted FROM scored"""
_FEATURE_CELLS = f"unnest({list(FEATURES)}) AS column_name, unnest([{render_each('@::DOUBLE', FEATURES)}]) AS feature_value"

CONFUSION_MATRIX = f"""
WITH RECURSIVE {scoring(USABLE_ROWS, BOTH_MODELS)},
counts AS (SELECT model_name, credit_score_numeric AS label, prediction, count(*) AS n FROM scored GROUP BY ALL),
grid AS (FROM unnest([{BOTH_MODELS}]) m(model_name), unnest([0, 1, 2, 3]) l(label), unnest([0, 1, 2, 3]) p(prediction))
SELECT model_name, label, prediction, coalesce(n, 0) AS row_count,
    row_count / sum(n) OVER (PARTITION BY model_name, label) AS label_share
FROM grid LEFT JOIN counts USING (model_name, label, prediction)
"""

CLASS_METRICS = f"""
WITH RECURSIVE {scoring(USABLE_ROWS, BOTH_MODELS)},
ranks AS (
    SELECT *, (rank() OVER curve + count(*) OVER curve) / 2 AS mid_rank FROM ({union_all(_ONE_VS_REST, [1, 2, 3])})
    WINDOW curve AS (PARTITION BY model_name, class_code ORDER BY round(probability, 9))),
sums AS (
    SELECT model_name, class_code, count(*) FILTER (positive) AS labelled_rows,
        count(*) FILTER (predicted) AS predicted_rows, count(*) FILTER (positive AND predicted) AS hits,
        count(*) FILTER (NOT positive) AS negatives, sum(mid_rank) FILTER (positive) AS rank_sum
    FROM (FROM unnest([{BOTH_MODELS}]) m(model_name), unnest([1, 2, 3]) c(class_code))
    LEFT JOIN ranks USING (model_name, class_code) GROUP BY ALL)
SELECT model_name, class_code, labelled_rows, predicted_rows, hits / nullif(predicted_rows, 0) AS precision_score,
    hits / nullif(labelled_rows, 0) AS recall_score, 2 * hits / nullif(predicted_rows + labelled_rows, 0) AS f1_score,
    (rank_sum - labelled_rows * (labelled_rows + 1) / 2) / nullif(labelled_rows * negatives, 0) AS auc
FROM sums
"""

PROBABILITY_CALIBRATION = f"""
WITH RECURSIVE {scoring(USABLE_ROWS, BOTH_MODELS)}
SELECT model_name, class_code, least(floor(10 * round(probability, 9)), 9)::INTEGER AS bin_no, count(*) AS row_count,
    avg(probability) AS mean_probability, avg(positive::INTEGER) AS observed_share
FROM ({union_all(_ONE_VS_REST, [1, 2, 3])}) GROUP BY ALL
"""

RISK_DECILE_GAINS = f"""
WITH RECURSIVE {scoring(USABLE_ROWS)},
ranks AS (SELECT *, row_number() OVER (ORDER BY round(probability_3, 9) DESC, row_id) AS place FROM scored),
tenths AS (
    SELECT (10 * (place - 1) // (SELECT count(*) FROM scored) + 1)::INTEGER AS decile, count(*) AS row_count,
        count(*) FILTER (credit_score_numeric = 3) AS poor_rows, min(probability_3) AS min_probability
    FROM ranks GROUP BY 1)
SELECT *, sum(poor_rows) OVER (ORDER BY decile) / nullif(sum(poor_rows) OVER (), 0) AS poor_captured,
    sum(row_count - poor_rows) OVER (ORDER BY decile) / nullif(sum(row_count - poor_rows) OVER (), 0) AS others_captured
FROM tenths
"""

COMPARE_FORESTS = f"""
WITH RECURSIVE {scoring(SERVED_REQUESTS, BOTH_MODELS)}
SELECT l.prediction AS live_prediction, c.prediction AS candidate_prediction, count(*) AS row_count,
    count(*) / (SELECT count(*) FROM score_requests) AS row_share,
    avg(abs(l.probability_3 - c.probability_3)) AS mean_gap, max(abs(l.probability_3 - c.probability_3)) AS max_gap
FROM scored l JOIN scored c USING (score_no) WHERE l.model_name = 'live' AND c.model_name = 'candidate' GROUP BY 1, 2
"""

DAILY_OUTCOME_ACCURACY = f"""
WITH RECURSIVE firsts AS (
    FROM {SERVED_MESSAGES} WHERE request_id <> ''
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY sent_at, partition_id, msg_offset) = 1),
verdicts AS (
    FROM {VALID_OUTCOMES}
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY reported_at DESC, label DESC) = 1),
{scoring("firsts", BOTH_MODELS)}
SELECT model_name, sent_at::DATE AS sent_date, count(*) AS request_count, count(label) AS labelled_count,
    count(*) FILTER (label = prediction) AS correct_count, avg((label = prediction)::INTEGER) AS accuracy
FROM scored LEFT JOIN verdicts USING (request_id) GROUP BY ALL
"""

PREDICTION_REASONS = f"""
WITH RECURSIVE {scoring(SERVED_REQUESTS)},
credits AS (
    SELECT score_no, parent.feature_slot AS slot, sum(child.shares[4] - parent.shares[4]) AS credit
    FROM walk JOIN nodes child USING (node_id) JOIN nodes parent ON parent.node_id = parent_id GROUP BY ALL),
contributions AS (
    SELECT *, coalesce(credit, 0) / trees AS contribution
    FROM (SELECT *, unnest(range(20)) AS slot FROM scored WHERE prediction = 3)
    LEFT JOIN credits USING (score_no, slot))
SELECT request_id, probability_3,
    (row_number() OVER (PARTITION BY score_no ORDER BY round(contribution, 9) DESC, slot))::INTEGER AS reason_rank,
    {list(FEATURES)}[slot + 1] AS column_name, contribution
FROM contributions QUALIFY reason_rank <= 3
"""

REFRESH_FOREST_COUNTS = f"""
WITH RECURSIVE {scoring(USABLE_ROWS)},
counts AS (
    SELECT node_id, tree_id, shares, nullif(count(score_no), 0) AS total,
        {render_each("count(*) FILTER (credit_score_numeric = @) AS rows_@", range(4))}
    FROM nodes LEFT JOIN (FROM walk JOIN to_score USING (score_no)) USING (node_id) GROUP BY ALL)
SELECT node_id, tree_id, {render_each("rows_@", range(4))},
    greatest({render_each("abs(rows_@ / total - shares[@ + 1])", range(4))}) AS share_shift
FROM counts
"""

FEATURE_DRIFT = f"""
WITH trained AS MATERIALIZED (SELECT {_FEATURE_CELLS} FROM {USABLE_ROWS}),
served AS MATERIALIZED (SELECT sent_at::DATE AS sent_date, {_FEATURE_CELLS} FROM {SERVED_MESSAGES}),
deciles AS (
    SELECT column_name, count(*) AS total,
        list_distinct([{render_each(exact_quantile("feature_value", "@", 10), range(1, 10))}]) AS cuts
    FROM trained GROUP BY ALL),
expected AS (
    SELECT column_name, len([cut FOR cut IN cuts IF cut < feature_value]) AS bin_no, count(*) / min(total) AS share
    FROM trained JOIN deciles USING (column_name) GROUP BY ALL),
actual AS (
    SELECT sent_date, column_name, len([cut FOR cut IN cuts IF cut < feature_value]) AS bin_no, count(*) AS n
    FROM served JOIN deciles USING (column_name) GROUP BY ALL),
bins AS (
    SELECT *, greatest(n / message_count, 0.0001) AS a, greatest(share, 0.0001) AS b
    FROM (
        SELECT sent_date, column_name, count(*) AS message_count, unnest(range(10)) AS bin_no FROM served GROUP BY 1, 2)
    LEFT JOIN actual USING (sent_date, column_name, bin_no) LEFT JOIN expected USING (column_name, bin_no))
SELECT sent_date, column_name, message_count, CASE WHEN count(share) > 0 THEN sum((a - b) * ln(a / b)) END AS psi
FROM bins GROUP BY ALL
"""

REQUESTS_OUTSIDE_TRAINING_RANGE = f"""
WITH ranges AS (
    SELECT column_name, min(feature_value) AS train_min, max(feature_value) AS train_max
    FROM (SELECT {_FEATURE_CELLS} FROM {USABLE_ROWS}) GROUP BY ALL)
SELECT request_id, column_name, feature_value, train_min, train_max
FROM (SELECT request_id, {_FEATURE_CELLS} FROM {TYPED_REQUESTS}) JOIN ranges USING (column_name)
WHERE feature_value NOT BETWEEN train_min AND train_max
"""

ZERO_FILL_IMPACT = f"""
WITH RECURSIVE incomplete AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_no, {MISSING_COUNT} AS missing_count
    FROM {TYPED_REQUESTS} WHERE missing_count > 0),
medians AS (SELECT {render_each(exact_quantile("@", 1, 2) + " AS @", FEATURES)} FROM {USABLE_ROWS}),
fillings AS (
    SELECT 'zero' AS filling, * FROM {zero_fill("incomplete")}
    UNION ALL
    SELECT 'median', i.* REPLACE ({render_each("coalesce(i.@, m.@, 0) AS @", FEATURES)}) FROM incomplete i, medians m),
{scoring("fillings")}
SELECT z.request_id, z.missing_count, z.prediction AS zero_prediction, z.probability_3 AS zero_probability_3,
    m.prediction AS median_prediction, m.probability_3 AS median_probability_3
FROM scored z JOIN scored m USING (row_no) WHERE z.filling = 'zero' AND m.filling = 'median'
"""

GROUP_FAIRNESS_AUDIT = f"""
WITH RECURSIVE {scoring(USABLE_ROWS, BOTH_MODELS)},
members AS MATERIALIZED (
    SELECT model_name, (prediction <> 3)::INTEGER AS passed, credit_score_numeric = 3 AS poor,
        unnest(['age', 'occupation']) AS attribute,
        unnest([len([start FOR start IN [25, 35, 45, 55, 65] IF start <= age]), occupation_numeric]) AS group_code
    FROM scored WHERE credit_score_numeric > 0),
rates AS (
    SELECT model_name, attribute, group_code, count(*) AS row_count, avg(passed) AS pass_rate,
        avg(1 - passed) FILTER (NOT poor) AS false_poor_rate, avg(passed) FILTER (poor) AS missed_poor_rate
    FROM members GROUP BY ALL)
SELECT model_name, attribute, group_code::INTEGER AS group_code, row_count, pass_rate,
    pass_rate / (
        SELECT nullif(avg(passed), 0) FROM members m
        WHERE m.model_name = r.model_name AND m.attribute = r.attribute AND m.group_code <> r.group_code
    ) AS impact_ratio, false_poor_rate, missed_poor_rate
FROM rates r
"""

_DECILES = ", ".join(
    exact_quantile("feature_value", decile, 10) for decile in range(1, 10)
)
_SET_TO_GRID = render_each("if(column_name = '@', grid_value, @) AS @", FEATURES)

PARTIAL_DEPENDENCE = f"""
WITH RECURSIVE grid AS MATERIALIZED (
    SELECT DISTINCT column_name, unnest(deciles) AS grid_value
    FROM (SELECT column_name, [{_DECILES}] AS deciles FROM (SELECT {_FEATURE_CELLS} FROM {USABLE_ROWS}) GROUP BY 1)),
{scoring(f"(SELECT column_name, grid_value, {_SET_TO_GRID} FROM grid, {USABLE_ROWS})")}
SELECT column_name, (rank() OVER (PARTITION BY column_name ORDER BY grid_value))::INTEGER AS point_no, grid_value,
    {render_each("avg(probability_@) AS mean_probability_@", range(4))}
FROM scored GROUP BY column_name, grid_value
"""
