"""DuckDB reference queries for the reports in `lateline.plans.features` that have exact results."""

from itertools import combinations

from lateline.functions.features import LINEAR_FEATURES, TREE_FEATURES
from lateline.plans.inputs_sql import DELAYED_RECORDS, LINEAR_INPUTS
from lateline.schemas import WEATHER

FEATURE_STATISTICS = " UNION ALL ".join(f"""
    SELECT '{name}' AS feature, count(*) AS n_records, count(*) FILTER (x = 0) AS n_zero,
           min(x) AS min_value, max(x) AS max_value, avg(x) AS mean_value, stddev_pop(x) AS std_value
    FROM (SELECT {expr}::DOUBLE AS x FROM {DELAYED_RECORDS})
    """ for name, expr in zip([*LINEAR_FEATURES, "label"], [*LINEAR_INPUTS, "label"]))

FEATURE_CORRELATIONS = " UNION ALL ".join(f"""
    SELECT '{a}' AS feature_a, '{b}' AS feature_b, count(*) AS n_records,
           CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END AS correlation
    FROM {DELAYED_RECORDS}
    """ for a, b in combinations([*TREE_FEATURES, "alert", "label"], 2))

_READINGS = " UNION ALL ".join(
    f"SELECT month_no, '{name}' AS feature, {name} AS x FROM {DELAYED_RECORDS}"
    for name in (*WEATHER, "label")
)

FEATURE_DRIFT = f"""
WITH readings AS (
    SELECT month_no, feature, x, count(*) AS n FROM ({_READINGS}) GROUP BY month_no, feature, x
), at_value AS (
    SELECT m.month_no, feature, x,
           sum(CASE WHEN r.month_no = m.month_no THEN n ELSE 0 END) AS inside,
           sum(CASE WHEN r.month_no = m.month_no THEN 0 ELSE n END) AS outside
    FROM (SELECT DISTINCT month_no, feature FROM readings) m JOIN readings r USING (feature)
    GROUP BY m.month_no, feature, x
), shares AS (
    SELECT month_no, feature, sum(inside) OVER whole AS n_month, sum(outside) OVER whole AS n_rest,
           sum(inside) OVER up_to / n_month - sum(outside) OVER up_to / nullif(n_rest, 0) AS gap
    FROM at_value
    WINDOW whole AS (PARTITION BY month_no, feature), up_to AS (PARTITION BY month_no, feature ORDER BY x)
)
SELECT month_no, feature, max(n_month)::BIGINT AS n_month, max(n_rest)::BIGINT AS n_rest, max(abs(gap)) AS drift
FROM shares
GROUP BY month_no, feature
"""
