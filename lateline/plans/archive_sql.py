"""DuckDB reference queries for `lateline.plans.archive`."""

from lateline.plans.inputs_sql import (
    IS_DELAYED,
    LINEAR_INPUTS,
    MEAN_WEATHER,
    REFINED_COLUMNS,
    REPORTS,
    ROUTE_NO,
    VISIT_KEYS,
    VISITS,
    build_visits_sql,
)

ROLLUP_OBSERVATIONS = f"""
SELECT batch_id, {VISIT_KEYS}, count(*) AS n_reports, {MEAN_WEATHER}, avg(feed_value) AS feed_value,
       sum(departure_diff) AS departure_diff, sum(arrival_diff) AS arrival_diff, max(alert) AS alert
FROM {REPORTS}
GROUP BY batch_id, {VISIT_KEYS}
"""

DELAYED_DEPARTURES = f"SELECT {REFINED_COLUMNS} FROM {build_visits_sql(VISIT_KEYS)} WHERE is_refined AND {IS_DELAYED}"

REFINE_BACKFILL = f"SELECT batch_id, {REFINED_COLUMNS} FROM {VISITS} WHERE is_refined"

GATED_REFINED_RECORDS = (
    f"{REFINE_BACKFILL} QUALIFY bool_or({IS_DELAYED}) OVER (PARTITION BY batch_id)"
)

ARRIVAL_DELAY_EXAMPLES = f"""
SELECT batch_id, label, {", ".join(f"{expr}::DOUBLE AS f{index}" for index, expr in enumerate(LINEAR_INPUTS))}
FROM {build_visits_sql(label="arrival_diff")}
WHERE is_refined AND {IS_DELAYED}
"""

ROUTE_LEVEL_RECORDS = f"""
SELECT month_no, day_of_week, hour_no, route_no, count(*) AS n_reports, {MEAN_WEATHER},
       max(alert) AS alert, avg(feed_value) AS feed_value
FROM (SELECT *, {ROUTE_NO} AS route_no FROM {REPORTS})
WHERE route_no IS NOT NULL
GROUP BY month_no, day_of_week, hour_no, route_no
"""

ENVELOPE_BACKFILL = r"""
SELECT DISTINCT ON (envelope_id)
       envelope_id, month_no, day_of_week,
       ((vehicle.last_update_time % 86400 + 86400) % 86400 // 3600)::INTEGER AS hour_no,
       vehicle.last_update_time, vehicle.route_id, vehicle.trip_id, vehicle.stop_id, vehicle.vehicle_model,
       weather.temperature, weather.humidity, weather.pressure,
       weather.snow_intensity AS snow, weather.rain_intensity AS rain,
       weather.visibility::DOUBLE AS visibility, vehicle.departure_diff::DOUBLE AS departure_diff,
       CASE WHEN regexp_full_match(trim(vehicle.arrival_diff, ' '), '[+-]?[0-9]+(\.[0-9]+)?')
            THEN trim(vehicle.arrival_diff, ' ')::DOUBLE END AS arrival_diff
FROM vehicle_envelopes
WHERE vehicle IS NOT NULL
"""

BATCH_PREVIEW = f"""
SELECT batch_id, (row_number() OVER (PARTITION BY batch_id ORDER BY record_id))::INTEGER AS slot,
       record_id, {REFINED_COLUMNS}
FROM delay_records
WHERE {IS_DELAYED}
QUALIFY slot <= 10
"""
