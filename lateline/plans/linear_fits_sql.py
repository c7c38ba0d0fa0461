"""DuckDB reference query for the baseline in `lateline.plans.linear_fits`."""

from lateline.plans.inputs_sql import DELAYED_RECORDS, IS_TRAIN

_MEAN = "count(*) AS n, avg(label) AS mean FROM training"

MEAN_DELAY_BASELINE = f"""
WITH training AS (SELECT * FROM {DELAYED_RECORDS} WHERE {IS_TRAIN})
SELECT record_id, label,
       CASE WHEN cell.n > 0 THEN 'route_stop_hour' WHEN hourly.n > 0 THEN 'route_hour'
            WHEN route.n > 0 THEN 'route' ELSE 'all' END AS basis,
       coalesce(cell.n, hourly.n, route.n, overall.n) AS n_basis,
       coalesce(cell.mean, hourly.mean, route.mean, overall.mean) AS prediction
FROM (SELECT * FROM {DELAYED_RECORDS} WHERE NOT {IS_TRAIN})
LEFT JOIN (SELECT route_no, stop_no, hour_no, {_MEAN} GROUP BY ALL) cell USING (route_no, stop_no, hour_no)
LEFT JOIN (SELECT route_no, hour_no, {_MEAN} GROUP BY ALL) hourly USING (route_no, hour_no)
LEFT JOIN (SELECT route_no, {_MEAN} GROUP BY ALL) route USING (route_no)
JOIN (SELECT {_MEAN}) overall ON true
"""
