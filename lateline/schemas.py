"""Table and message schemas, as mappings from column name to SQL type."""

from collections.abc import Mapping

Schema = Mapping[str, str]


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string, accepted wherever Spark takes a schema."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def to_struct_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL struct type for a nested column."""
    return f"struct<{to_ddl(schema)}>"


CALENDAR_COLUMNS = ("month_no", "day_of_week", "hour_no")
WEATHER = ("temperature", "humidity", "pressure", "snow", "rain", "visibility")

# One vehicle report. Delays are in seconds, negative when early; ``last_update_time`` is in Unix epoch seconds.
REPORT: Schema = {
    **dict.fromkeys(CALENDAR_COLUMNS, "int"),
    "last_update_time": "bigint",
    "route_id": "string",
    "trip_id": "string",
    "stop_id": "string",
    "vehicle_model": "string",
    **dict.fromkeys(WEATHER, "double"),
    "departure_diff": "double",
    "arrival_diff": "double",
    "alert": "tinyint",
    "feed_value": "double",
}
REPORT_NUMERIC_COLUMNS = tuple(
    name for name, dtype in REPORT.items() if dtype != "string"
)
REPORT_DOUBLE_COLUMNS = tuple(
    name for name, dtype in REPORT.items() if dtype == "double"
)

# Model features and label for one stop visit.
REFINED: Schema = {
    **dict.fromkeys(CALENDAR_COLUMNS, "int"),
    "route_no": "int",
    "stop_no": "int",
    **dict.fromkeys(WEATHER, "double"),
    "alert": "tinyint",
    "label": "double",
}

# Maps column names to JSON field names. Unlisted columns use the same name in both.
JSON_NAMES = {
    "month_no": "month",
    "day_of_week": "dayOfWeek",
    "hour_no": "hour",
    "last_update_time": "lastUpdateTime",
    "route_id": "routeId",
    "route_no": "routeId",
    "trip_id": "tripId",
    "stop_id": "stopId",
    "stop_no": "stopId",
    "vehicle_model": "vehicleModel",
    "departure_diff": "departureDiff",
    "arrival_diff": "arrivalDiff",
    "feed_value": "value",
}


def json_name(column: str) -> str:
    return JSON_NAMES.get(column, column)


# In every schema, ``batch_id`` is the row's arrival time in Unix epoch seconds.
OBSERVATIONS: Schema = {"batch_id": "bigint", **REPORT}
REFINED_BATCHES: Schema = {"batch_id": "bigint", **REFINED}
DELAY_RECORDS: Schema = {"record_id": "bigint", **REFINED_BATCHES}
MESSAGES: Schema = {"message_id": "bigint", "batch_id": "bigint", "payload": "string"}
QUARANTINE: Schema = {**MESSAGES, "stage": "string", "reason": "string"}

LINEAR_MODELS: Schema = {
    "batch_id": "bigint",
    "weights": "array<double>",
    "intercept": "double",
    "n_train": "bigint",
}

TREE_NODES: Schema = {
    "node_id": "bigint",
    "left_child": "bigint",
    "right_child": "bigint",
    "feature_index": "int",
    "threshold": "double",
    "prediction": "double",
}

_GEO = to_struct_ddl({"lat": "double", "lon": "double"})
_VEHICLE: Schema = {
    "geo": _GEO,
    "route_id": "string",
    "trip_id": "string",
    "vehicle_id": "string",
    "stop_id": "string",
    "last_update_time": "bigint",
    "stop_sequence": "int",
    "departure_time": "bigint",
    "estimated_departure_time": "bigint",
    "arrival_time": "bigint",
    "estimated_arrival_time": "bigint",
    "departure_diff": "bigint",
    "arrival_diff": "string",
    "vehicle_model": "string",
}
_WEATHER_READING: Schema = {
    "temperature": "double",
    "feels_like_temperature": "double",
    "humidity": "double",
    "pressure": "double",
    "rain_intensity": "double",
    "snow_intensity": "double",
    "visibility": "int",
    "geo": _GEO,
}
ENVELOPES: Schema = {
    "envelope_id": "bigint",
    "geo": _GEO,
    "vehicle": to_struct_ddl(_VEHICLE),
    "weather": to_struct_ddl(_WEATHER_READING),
    "sent_time": "bigint",
    "month_no": "int",
    "day_of_week": "int",
}

TABLES: Mapping[str, Schema] = {
    "observations": OBSERVATIONS,
    "observation_messages": MESSAGES,
    "example_messages": MESSAGES,
    "delay_records": DELAY_RECORDS,
    "vehicle_envelopes": ENVELOPES,
    "linear_models": LINEAR_MODELS,
    "tree_nodes": TREE_NODES,
}
