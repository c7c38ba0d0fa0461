"""DuckDB SQL equivalents of the final tables produced by `lateline.streaming.monitors`."""

from lateline.plans.inputs_sql import (
    HAS_PLAUSIBLE_DELAY,
    IS_DELAYED,
    MEAN_WEATHER,
    REPORTS,
    SCORED_BY_ACTIVE_MODEL,
    VISIT_KEYS,
)

MERGED_VISITS = f"""
SELECT {VISIT_KEYS}, count(*) AS n_reports, min(batch_id) AS first_batch_id, max(batch_id) AS last_batch_id,
       {MEAN_WEATHER}, max(alert) AS alert, sum(departure_diff) AS label
FROM {REPORTS}
GROUP BY {VISIT_KEYS}
"""

ROUTE_WINDOWS = f"""
SELECT route_id, window_start, count(*) AS n_reports, count(*) FILTER (departure_diff > 0) AS n_delayed,
       count(*) FILTER (alert > 0) AS n_alerts,
       avg(departure_diff) AS mean_delay, max(departure_diff) AS max_delay
FROM (
    SELECT *, last_update_time - (last_update_time % 1800 + 1800) % 1800 - unnest([0, 1800]) AS window_start
    FROM observations
    WHERE route_id IS NOT NULL AND last_update_time IS NOT NULL AND {HAS_PLAUSIBLE_DELAY}
)
GROUP BY route_id, window_start
"""

TRIP_STATUS = f"""
SELECT trip_id, last_update_time, batch_id, departure_diff, route_id, stop_id
FROM observations
WHERE trip_id IS NOT NULL AND last_update_time IS NOT NULL AND {HAS_PLAUSIBLE_DELAY}
QUALIFY row_number() OVER (
    PARTITION BY trip_id
    ORDER BY last_update_time DESC, batch_id DESC, departure_diff DESC,
             route_id DESC NULLS LAST, stop_id DESC NULLS LAST
) = 1
"""

DAILY_MODEL_ERROR = f"""
SELECT day_no, n_records, squares / n_records AS mse, (sum(n_records) OVER so_far)::BIGINT AS n_so_far,
       sum(squares) OVER so_far / n_so_far AS mse_so_far
FROM (
    SELECT floor(batch_id / 86400)::BIGINT AS day_no, count(*) AS n_records,
           sum(pow(label - prediction, 2)) AS squares
    FROM {SCORED_BY_ACTIVE_MODEL}
    WHERE {IS_DELAYED} AND model_batch_id IS NOT NULL
    GROUP BY day_no
)
WINDOW so_far AS (ORDER BY day_no)
"""
