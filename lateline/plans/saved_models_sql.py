"""DuckDB SQL equivalents of the job results in `lateline.plans.saved_models`."""

from lateline.functions.features import TREE_FEATURES
from lateline.plans.inputs_sql import (
    DELAYED_RECORDS,
    IS_DELAYED,
    LINEAR_PREDICTION,
    LATEST_MODEL,
    SCORED_BY_ACTIVE_MODEL,
    TREE_TRAVERSAL_CTE,
)

SCORE_SAVED_LINEAR = (
    f"SELECT record_id, label, model_batch_id, prediction FROM {SCORED_BY_ACTIVE_MODEL}"
)

SCORE_SAVED_TREE = f"""{TREE_TRAVERSAL_CTE}
SELECT record_id, label, node_id AS leaf_id, n_splits, prediction FROM at_leaf
"""

LINEAR_MODEL_LEADERBOARD = f"""
SELECT *, (row_number() OVER (ORDER BY mse, model_batch_id DESC))::INTEGER AS place
FROM (
    SELECT m.batch_id AS model_batch_id, count(*) AS n_records,
           avg(pow(label - {LINEAR_PREDICTION}, 2)) AS mse, avg({LINEAR_PREDICTION}) AS mean_prediction
    FROM {DELAYED_RECORDS}, linear_models m
    GROUP BY m.batch_id
)
"""

MODEL_ERRORS_BY_ROUTE = f"""{TREE_TRAVERSAL_CTE}
SELECT route_no, model_name, count(*) AS n_records, avg(pow(label - prediction, 2)) AS mse,
       avg(abs(label - prediction)) AS mae, avg((label <> prediction)::INTEGER) AS exact_match_error
FROM (
    SELECT route_no, label, 'tree' AS model_name, prediction FROM at_leaf
    UNION ALL
    SELECT route_no, label, 'linear', {LINEAR_PREDICTION} FROM delay_records, {LATEST_MODEL}
)
WHERE {IS_DELAYED}
GROUP BY route_no, model_name
"""

PREDICTION_CALIBRATION = f"""{TREE_TRAVERSAL_CTE}
SELECT decile, count(*) AS n_records, min(prediction) AS min_prediction, max(prediction) AS max_prediction,
       avg(prediction) AS mean_prediction, avg(label) AS mean_label, avg(pow(label - prediction, 2)) AS mse
FROM (
    SELECT label, prediction,
           (10 * (row_number() OVER (ORDER BY prediction, record_id) - 1) // count(*) OVER () + 1)::INTEGER
           AS decile
    FROM at_leaf
    WHERE {IS_DELAYED}
)
GROUP BY decile
"""

_NODE_STATS_CTE = f"""
reached AS (SELECT node_id, count(*) AS n, avg(label) AS mean FROM walk WHERE {IS_DELAYED} GROUP BY node_id)
"""

SAVED_TREE_REFRESH = f"""{TREE_TRAVERSAL_CTE}, {_NODE_STATS_CTE}
SELECT node_id, coalesce(n, 0) AS n_records, prediction AS old_prediction,
       coalesce(mean, prediction) AS new_prediction
FROM nodes LEFT JOIN reached USING (node_id)
"""

TREE_FEATURE_IMPORTANCE = f"""{TREE_TRAVERSAL_CTE}, {_NODE_STATS_CTE}, gains AS (
    SELECT feature_index, coalesce(l.n * r.n / (l.n + r.n) * pow(l.mean - r.mean, 2), 0) AS gain
    FROM nodes LEFT JOIN reached l ON l.node_id = left_child LEFT JOIN reached r ON r.node_id = right_child
    WHERE NOT is_leaf
)
SELECT *, gain / nullif(sum(gain) OVER (), 0) AS importance
FROM (
    SELECT feature, count(gain) AS n_splits, coalesce(sum(gain), 0) AS gain
    FROM (VALUES {", ".join(map(str, enumerate(TREE_FEATURES)))}) features(feature_index, feature)
    LEFT JOIN gains USING (feature_index)
    GROUP BY feature
)
"""
