"""Flatten the feed's nested vehicle and weather reports into observations."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, regexp_extract

_PADDED_NUMBER = r"\A *([+-]?[0-9]+(?:\.[0-9]+)?) *\z"


def flatten_envelopes(envelopes: DataFrame) -> DataFrame:
    """Flatten each envelope that has a vehicle into one row, deduplicating redeliveries and preserving nulls.

    The envelope schema has no hour field, so it is derived from the vehicle's last update time, in UTC.
    """
    flattened = envelopes.filter(col("vehicle").isNotNull()).select(
        "envelope_id",
        "month_no",
        "day_of_week",
        expr("int(pmod(vehicle.last_update_time, 86400) div 3600)").alias("hour_no"),
        "vehicle.last_update_time",
        "vehicle.route_id",
        "vehicle.trip_id",
        "vehicle.stop_id",
        "vehicle.vehicle_model",
        "weather.temperature",
        "weather.humidity",
        "weather.pressure",
        col("weather.snow_intensity").alias("snow"),
        col("weather.rain_intensity").alias("rain"),
        col("weather.visibility").cast("double").alias("visibility"),
        col("vehicle.departure_diff").cast("double").alias("departure_diff"),
        regexp_extract("vehicle.arrival_diff", _PADDED_NUMBER, 1)
        .try_cast("double")
        .alias("arrival_diff"),
    )
    return flattened.distinct()


def empty_envelopes(envelopes: DataFrame) -> DataFrame:
    """Return the deduplicated envelopes that have no vehicle, with a ``reason`` column."""
    missing_vehicle = (
        envelopes.filter(col("vehicle").isNull()).drop("vehicle").distinct()
    )
    return missing_vehicle.withColumn("reason", lit("the envelope has no vehicle"))
