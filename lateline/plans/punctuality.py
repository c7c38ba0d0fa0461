"""Reports on where, when and why vehicles run late."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    inline,
    lit,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    try_divide,
    when,
    xxhash64,
)

from lateline.functions.delays import is_delayed, is_plausible
from lateline.functions.numbers import floor_div
from lateline.operators.ordering import consecutive_pairs, top_per_group
from lateline.operators.sketches import quantile_grids, with_merge_key
from lateline.plans.inputs import delayed_records, labelled_visits
from lateline.sources.tables import read_table
from lateline.sources.workspace import materialise

DISRUPTIONS = ("snow", "rain", "alert")
PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Limits a percentile's rank error to 0.05% of the route's visits.
_PERCENTILE_ACCURACY = 4_000
# A theta sketch with 2**14 entries is exact up to that many trips, with about 0.8% relative error above that.
_SKETCH_BITS = 14


def route_hour_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delay frequency and severity by route, weekday and hour."""
    delay = when(is_delayed(), col("label"))
    return (
        labelled_visits(spark, data_dir)
        .groupBy("route_id", "day_of_week", "hour_no")
        .agg(
            count("*").alias("n_visits"),
            count(delay).alias("n_delayed"),
            (count(delay) / count("*")).alias("delayed_share"),
            avg(delay).alias("mean_delay"),
            F.max(delay).alias("max_delay"),
        )
    )


def worst_stops_per_route(
    spark: SparkSession, data_dir: str, *, places: int = 5
) -> DataFrame:
    """Return each route's top ``places`` stops by total departure delay, with their share of the route's delay."""
    delayed = (
        labelled_visits(spark, data_dir)
        .filter(is_delayed())
        .dropna(subset=["route_id", "stop_id"])
    )
    stop_totals = materialise(
        delayed.groupBy("route_id", "stop_id").agg(
            count("*").alias("n_delayed"), F.sum("label").alias("total_delay")
        )
    )
    route_totals = stop_totals.groupBy("route_id").agg(
        F.sum("total_delay").alias("route_delay")
    )
    top_stops = top_per_group(
        stop_totals,
        ["route_id"],
        [desc("total_delay"), "stop_id"],
        places,
        rank="place",
    )
    return top_stops.join(route_totals, "route_id").selectExpr(
        "route_id",
        "place",
        "stop_id",
        "n_delayed",
        "total_delay",
        "total_delay / route_delay AS route_share",
    )


def weather_and_alert_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each route's delays during snow, rain and alerts with its undisrupted baseline for the same hours."""
    is_undisrupted = greatest(*DISRUPTIONS) <= 0
    factor_stats = [
        struct(
            lit(name).alias("factor"),
            count_if(col(name) > 0).alias("n"),
            F.sum(when(col(name) > 0, col("label"))).alias("delay"),
        )
        for name in DISRUPTIONS
    ]
    hourly_stats = (
        delayed_records(spark, data_dir)
        .groupBy("route_no", "hour_no")
        .agg(
            avg(when(is_undisrupted, col("label"))).alias("baseline"),
            array(*factor_stats).alias("factors"),
        )
    )
    has_baseline = col("baseline").isNotNull()
    n_matched = F.sum(when(has_baseline, col("n")).otherwise(0))
    return (
        hourly_stats.select("route_no", "baseline", inline("factors"))
        .filter(col("n") > 0)
        .groupBy("route_no", "factor")
        .agg(
            F.sum("n").alias("n_records"),
            n_matched.alias("n_matched"),
            try_divide(F.sum(when(has_baseline, col("delay"))), n_matched).alias(
                "mean_delay"
            ),
            try_divide(F.sum(col("baseline") * col("n")), n_matched).alias(
                "calm_delay"
            ),
        )
    )


def segment_delay_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the change in trip delay between each pair of consecutive stops."""
    event_keys = ["route_id", "trip_id", "stop_id", "last_update_time"]
    valid = (
        read_table(spark, data_dir, "observations")
        .dropna(subset=event_keys)
        .filter(is_plausible("departure_diff"))
    )
    stop_events = valid.groupBy(*event_keys).agg(F.max("departure_diff").alias("delay"))
    pairs = consecutive_pairs(
        stop_events,
        by=["route_id", "trip_id"],
        period=floor_div("last_update_time", 3600),
        item=struct("last_update_time", "stop_id", "delay"),
    )
    segments = pairs.filter("earlier.stop_id != later.stop_id").selectExpr(
        "route_id",
        "earlier.stop_id AS from_stop",
        "later.stop_id AS to_stop",
        "later.delay - earlier.delay AS growth",
    )
    return segments.groupBy("route_id", "from_stop", "to_stop").agg(
        count("*").alias("n_runs"),
        count_if(col("growth") > 0).alias("n_worse"),
        avg("growth").alias("mean_growth"),
        F.max("growth").alias("max_growth"),
    )


def delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate p50, p90 and p99 delays for each route."""
    delayed = labelled_visits(spark, data_dir).filter(is_delayed())
    route_grids = quantile_grids(
        delayed, "route_id", [col("label")], _PERCENTILE_ACCURACY
    )
    quantiles = [
        col("grids")[0][round(q * _PERCENTILE_ACCURACY)].alias(name)
        for name, q in PERCENTILES.items()
    ]
    return route_grids.select("route_id", col("n_rows").alias("n_delayed"), *quantiles)


def distinct_delayed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of all trips and delayed trips: per route and month, per route and overall.

    Theta sketches are built once per route and month, then merged for the coarser grains.
    """
    reports = (
        read_table(spark, data_dir, "observations")
        .dropna(subset=["route_id", "trip_id"])
        .fillna(0, "month_no")
    )
    # Hash the trip ID because theta sketches ignore empty strings.
    trip_hash = xxhash64("trip_id")
    grouped = with_merge_key(reports).groupBy("route_id", "month_no", "bundle")
    sketches = grouped.agg(
        count("*").alias("n_reports"),
        theta_sketch_agg(trip_hash, _SKETCH_BITS).alias("trips"),
        theta_sketch_agg(
            when(is_delayed("departure_diff"), trip_hash), _SKETCH_BITS
        ).alias("delayed_trips"),
    )
    merge_aggs = [
        coalesce(F.sum("n_reports"), lit(0)).alias("n_reports"),
        *[
            theta_union_agg(name, _SKETCH_BITS).alias(name)
            for name in ("trips", "delayed_trips")
        ],
    ]
    grain = when(col("month_no").isNull(), "route").otherwise("route_month")
    rollups = sketches.groupingSets(
        [["route_id", "month_no"], ["route_id"]], "route_id", "month_no"
    ).agg(*merge_aggs)
    overall = sketches.agg(*merge_aggs).withColumn("grain", lit("all"))
    all_grains = rollups.withColumn("grain", grain).unionByName(
        overall, allowMissingColumns=True
    )
    estimates = [
        theta_sketch_estimate(name).alias(f"n_{name}")
        for name in ("trips", "delayed_trips")
    ]
    return all_grains.select("grain", "route_id", "month_no", "n_reports", *estimates)
