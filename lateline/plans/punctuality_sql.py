"""DuckDB SQL equivalents of the exact (non-approximate) reports in `lateline.plans.punctuality`."""

from lateline.plans.inputs_sql import (
    DELAYED_RECORDS,
    HAS_PLAUSIBLE_DELAY,
    IS_DELAYED,
    VISITS,
)

ROUTE_HOUR_DELAY_PROFILE = f"""
SELECT route_id, day_of_week, hour_no, count(*) AS n_visits, count(*) FILTER {IS_DELAYED} AS n_delayed,
       n_delayed / n_visits AS delayed_share,
       avg(label) FILTER {IS_DELAYED} AS mean_delay, max(label) FILTER {IS_DELAYED} AS max_delay
FROM {VISITS}
GROUP BY route_id, day_of_week, hour_no
"""

WORST_STOPS_PER_ROUTE = f"""
SELECT route_id,
       (row_number() OVER (PARTITION BY route_id ORDER BY total_delay DESC, stop_id))::INTEGER AS place,
       stop_id, n_delayed, total_delay,
       total_delay / sum(total_delay) OVER (PARTITION BY route_id) AS route_share
FROM (
    SELECT route_id, stop_id, count(*) AS n_delayed, sum(label) AS total_delay
    FROM {VISITS}
    WHERE {IS_DELAYED} AND route_id IS NOT NULL AND stop_id IS NOT NULL
    GROUP BY route_id, stop_id
)
QUALIFY place <= 5
"""

WEATHER_AND_ALERT_EFFECTS = f"""
WITH calm AS (
    SELECT route_no, hour_no, avg(label) AS baseline
    FROM {DELAYED_RECORDS}
    WHERE NOT (snow > 0 OR rain > 0 OR alert > 0)
    GROUP BY route_no, hour_no
), affected AS (
    SELECT *, 'snow' AS factor FROM {DELAYED_RECORDS} WHERE snow > 0
    UNION ALL SELECT *, 'rain' FROM {DELAYED_RECORDS} WHERE rain > 0
    UNION ALL SELECT *, 'alert' FROM {DELAYED_RECORDS} WHERE alert > 0
)
SELECT route_no, factor, count(*) AS n_records, count(baseline) AS n_matched,
       avg(label) FILTER (baseline IS NOT NULL) AS mean_delay, avg(baseline) AS calm_delay
FROM affected LEFT JOIN calm USING (route_no, hour_no)
GROUP BY route_no, factor
"""

SEGMENT_DELAY_GROWTH = f"""
WITH calls AS (
    SELECT route_id, trip_id, stop_id, last_update_time, max(departure_diff) AS delay
    FROM observations
    WHERE route_id IS NOT NULL AND trip_id IS NOT NULL AND stop_id IS NOT NULL
      AND last_update_time IS NOT NULL AND {HAS_PLAUSIBLE_DELAY}
    GROUP BY route_id, trip_id, stop_id, last_update_time
), runs AS (
    SELECT route_id, lag(stop_id) OVER trip AS from_stop, stop_id AS to_stop,
           delay - lag(delay) OVER trip AS growth
    FROM calls
    WINDOW trip AS (PARTITION BY route_id, trip_id ORDER BY last_update_time, stop_id)
)
SELECT route_id, from_stop, to_stop, count(*) AS n_runs, count(*) FILTER (growth > 0) AS n_worse,
       avg(growth) AS mean_growth, max(growth) AS max_growth
FROM runs
WHERE from_stop <> to_stop
GROUP BY route_id, from_stop, to_stop
"""
