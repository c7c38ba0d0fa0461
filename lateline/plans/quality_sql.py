"""DuckDB SQL equivalents of the reports in `lateline.plans.quality`."""

from lateline.plans.inputs_sql import (
    IS_DELAYED,
    IS_FINITE,
    REPORTS,
    ROUTE_NO,
    STOP_NO,
    VISIT_KEYS,
    VISITS,
)
from lateline.schemas import WEATHER

PARSE_IDS = f"""
SELECT *, CASE WHEN id_no IS NULL THEN 0 ELSE count(*) OVER (PARTITION BY kind, id_no) END AS n_sharing
FROM (
    SELECT 'route' AS kind, route_id AS raw_id, {ROUTE_NO} AS id_no, count(*) AS n_reports
    FROM observations GROUP BY route_id
    UNION ALL
    SELECT 'stop', stop_id, {STOP_NO}, count(*) FROM observations GROUP BY stop_id
)
WHERE raw_id IS NOT NULL
"""

BATCH_GATE_REPORT = f"""
SELECT batch_id, any_value(n) AS n_reports, count(*) FILTER (is_refined) AS n_refined,
       count(*) FILTER (is_refined AND {IS_DELAYED}) AS n_trainable,
       n_trainable > 0 AS gate_open, CASE WHEN gate_open THEN 0 ELSE n_refined END AS n_withheld
FROM (SELECT batch_id, count(*) AS n FROM observations GROUP BY batch_id) LEFT JOIN {VISITS} USING (batch_id)
GROUP BY batch_id
"""

LABEL_FILTER_FUNNEL = f"""
SELECT route_id, count(*) AS n_visits, count(*) FILTER (NOT is_refined) AS n_bad_id,
       count(*) FILTER (is_refined AND label < 0) AS n_early,
       count(*) FILTER (is_refined AND label = 0) AS n_on_time,
       count(*) FILTER (is_refined AND {IS_DELAYED}) AS n_trainable,
       count(*) FILTER (is_refined AND label >= 1500000) AS n_implausible
FROM {VISITS}
GROUP BY route_id
"""

REPEAT_LABEL_INFLATION = f"""
SELECT *, {IS_DELAYED} <> (label_once > 0 AND label_once < 1500000) AS flipped
FROM (
    SELECT batch_id, {VISIT_KEYS}, count(*) FILTER (NOT once) AS n_reports, count(*) FILTER (once) AS n_distinct,
           sum(departure_diff) FILTER (NOT once) AS label, sum(departure_diff) FILTER (once) AS label_once
    FROM (SELECT *, false AS once FROM {REPORTS} UNION ALL SELECT DISTINCT *, true FROM {REPORTS})
    GROUP BY batch_id, {VISIT_KEYS}
)
WHERE n_reports > n_distinct
"""

BATCH_INTERVAL_SENSITIVITY = " UNION ALL ".join(f"""
    SELECT {seconds} AS interval_s, count(*) AS n_visits, count(*) FILTER (part = 2) AS n_split,
           count(*) FILTER {IS_DELAYED} AS n_delayed, avg(label) FILTER {IS_DELAYED} AS mean_delay
    FROM (
        SELECT sum(departure_diff) AS label, row_number() OVER (PARTITION BY {VISIT_KEYS}) AS part
        FROM {REPORTS}
        GROUP BY floor(batch_id / {seconds}), {VISIT_KEYS}
    )
    """ for seconds in (1, 60, 3600, 86400))

ZERO_FILL_BIAS = " UNION ALL ".join(f"""
    SELECT coalesce(month_no, 0) AS month_no, '{name}' AS field_name, count(*) AS n_reports,
           count(*) FILTER ({name} IS NULL) AS n_missing,
           avg(coalesce({name}, 0)) AS mean_filled, avg({name}) AS mean_present
    FROM observations
    WHERE {IS_FINITE}
    GROUP BY 1
    """ for name in (*WEATHER, "departure_diff", "arrival_diff"))
