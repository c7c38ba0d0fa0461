"""DuckDB expressions and subqueries shared by the other SQL modules."""

from lateline.functions.features import LINEAR_FEATURES, TREE_FEATURES
from lateline.schemas import REPORT_DOUBLE_COLUMNS, REPORT_NUMERIC_COLUMNS, WEATHER

VISIT_KEYS = (
    "month_no, day_of_week, hour_no, last_update_time, route_id, trip_id, stop_id"
)
WEATHER_COLUMNS = ", ".join(WEATHER)
MEAN_WEATHER = ", ".join(f"avg({name}) AS {name}" for name in WEATHER)
REFINED_COLUMNS = f"month_no, day_of_week, hour_no, route_no, stop_no, {WEATHER_COLUMNS}, alert, label"

IS_DELAYED = "(label > 0 AND label < 1500000)"
HAS_PLAUSIBLE_DELAY = "(departure_diff > -1500000 AND departure_diff < 1500000)"
IS_FINITE = " AND ".join(
    f"isfinite(coalesce({name}, 0))" for name in REPORT_DOUBLE_COLUMNS
)
IS_TRAIN = """(
    ('0x' || left(md5(concat_ws('|', 42, batch_id, route_no, stop_no, month_no, day_of_week, hour_no)), 8))
    ::BIGINT % 100 < 70
)"""


def _parse_int_sql(token: str) -> str:
    return f"CASE WHEN regexp_full_match({token}, '[+-]?[0-9]+') THEN try_cast({token} AS INTEGER) END"


ROUTE_NO = _parse_int_sql("split_part(route_id, '_', 2)")
STOP_NO = _parse_int_sql("substr(split_part(stop_id, '_', 2), 2)")

REPORTS = f"""(
    SELECT * REPLACE ({", ".join(f"coalesce({name}, 0) AS {name}" for name in REPORT_NUMERIC_COLUMNS)})
    FROM observations
    WHERE {IS_FINITE}
)"""


def build_visits_sql(
    keys: str = f"batch_id, {VISIT_KEYS}", label: str = "departure_diff"
) -> str:
    """Build a subquery of visits grouped by ``keys``, with parsed ids and a flag for whether both are valid."""
    return f"""(
        SELECT *, route_no IS NOT NULL AND stop_no IS NOT NULL AS is_refined
        FROM (
            SELECT {keys}, {MEAN_WEATHER}, max(alert) AS alert, sum({label}) AS label,
                   {ROUTE_NO} AS route_no, {STOP_NO} AS stop_no
            FROM {REPORTS}
            GROUP BY {keys}
        )
    )"""


VISITS = build_visits_sql()

DELAYED_RECORDS = f"(SELECT * FROM delay_records WHERE {IS_DELAYED})"

LINEAR_INPUTS = [
    name.replace("precipitation", "(rain + snow)") for name in LINEAR_FEATURES
]
LINEAR_PREDICTION = "(intercept + ({}))".format(
    " + ".join(
        f"{expr} * weights[{position}]"
        for position, expr in enumerate(LINEAR_INPUTS, 1)
    )
)
LATEST_MODEL = (
    "(SELECT weights, intercept FROM linear_models ORDER BY batch_id DESC LIMIT 1)"
)
SCORED_BY_ACTIVE_MODEL = f"""(
    SELECT r.record_id, r.batch_id, r.label, m.batch_id AS model_batch_id, {LINEAR_PREDICTION} AS prediction
    FROM delay_records r ASOF LEFT JOIN linear_models m ON r.batch_id >= m.batch_id
)"""

# WITH clause defining ``nodes``, ``walk`` (one row per record and visited node) and ``at_leaf``.
TREE_TRAVERSAL_CTE = f"""
WITH RECURSIVE nodes AS (
    SELECT *, left_child + right_child + feature_index + threshold IS NULL AS is_leaf FROM tree_nodes
), walk AS (
    SELECT record_id, route_no, label, [{", ".join(TREE_FEATURES)}]::DOUBLE[] AS x,
           (SELECT min(node_id) FROM nodes) AS node_id, 0 AS n_splits
    FROM delay_records
    UNION ALL
    SELECT record_id, route_no, label, x,
           CASE WHEN x[feature_index + 1] <= threshold THEN left_child ELSE right_child END, n_splits + 1
    FROM walk JOIN nodes USING (node_id)
    WHERE NOT is_leaf
), at_leaf AS (
    SELECT walk.*, prediction FROM walk JOIN nodes USING (node_id) WHERE is_leaf
)"""
