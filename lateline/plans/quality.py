"""Data quality reports on the records dropped, records merged and bias introduced by the refine job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    spark_partition_id,
    struct,
    try_divide,
    when,
)

from lateline.functions.delays import MAX_DELAY, MIN_DELAY, is_delayed
from lateline.functions.ids import route_number, stop_number
from lateline.functions.numbers import floor_div
from lateline.operators.visits import (
    BATCH_VISIT_KEYS,
    VISIT_KEYS,
    has_finite_measures,
    has_valid_ids,
)
from lateline.plans.inputs import labelled_visits, reports
from lateline.schemas import OBSERVATIONS, WEATHER
from lateline.sources.tables import read_table
from lateline.sources.workspace import materialise

# Batch intervals in seconds. Each divides the next, so shorter batches roll up exactly into longer ones.
BATCH_INTERVALS = (1, 60, 3600, 86400)
# A task that aggregates visits holds one copy per interval, using about 1 kB per report.
REPORTS_PER_TASK = 250_000
ZERO_FILLED_FIELDS = (*WEATHER, "departure_diff", "arrival_diff")


def parse_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw route and stop ID to the numeric ID used by the models, and count the raw IDs that share it."""
    raw_ids = read_table(spark, data_dir, "observations").selectExpr(
        "stack(2, 'route', route_id, 'stop', stop_id) AS (kind, raw_id)"
    )
    numeric_id = when(col("kind") == "route", route_number("raw_id")).otherwise(
        stop_number("raw_id")
    )
    ids = materialise(
        raw_ids.dropna()
        .groupBy("kind", "raw_id")
        .agg(numeric_id.alias("id_no"), count("*").alias("n_reports"))
    )
    parsed = ids.filter(col("id_no").isNotNull())
    raw_id_counts = parsed.groupBy("kind", "id_no").agg(count("*").alias("n_sharing"))
    unparsed = ids.filter(col("id_no").isNull()).withColumn(
        "n_sharing", lit(0).cast("bigint")
    )
    return unparsed.unionByName(parsed.join(raw_id_counts, ["kind", "id_no"]))


def batch_gate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each batch's trainable records, and the refined records withheld when none are trainable."""
    observations = read_table(spark, data_dir, "observations").withColumn(
        "is_finite", has_finite_measures()
    )
    visits = (
        observations.fillna(0, [*VISIT_KEYS, "departure_diff"])
        .groupBy(*BATCH_VISIT_KEYS, "is_finite")
        .agg(count("*").alias("n_reports"), F.sum("departure_diff").alias("label"))
        .withColumn("is_refined", col("is_finite") & has_valid_ids())
    )
    batches = visits.groupBy("batch_id").agg(
        F.sum("n_reports").alias("n_reports"),
        count_if("is_refined").alias("n_refined"),
        count_if(col("is_refined") & is_delayed()).alias("n_trainable"),
    )
    return batches.selectExpr(
        "*",
        "n_trainable > 0 AS gate_open",
        "if(n_trainable > 0, 0, n_refined) AS n_withheld",
    )


def label_filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each route's visits by filter outcome: invalid ID, early, on time, trainable or implausible."""
    label = col("label")
    is_valid = col("is_valid")
    outcomes = {
        "n_bad_id": ~is_valid,
        "n_early": is_valid & (label < MIN_DELAY),
        "n_on_time": is_valid & (label == MIN_DELAY),
        "n_trainable": is_valid & is_delayed(),
        "n_implausible": is_valid & (label >= MAX_DELAY),
    }
    return (
        labelled_visits(spark, data_dir)
        .withColumn("is_valid", has_valid_ids())
        .groupBy("route_id")
        .agg(
            count("*").alias("n_visits"),
            *[count_if(cond).alias(name) for name, cond in outcomes.items()],
        )
    )


def repeat_label_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visits that have duplicate reports, with their labels before and after deduplication."""
    deduplicated = (
        reports(spark, data_dir)
        .groupBy(*OBSERVATIONS)
        .agg(count("*").alias("n_copies"))
    )
    visits = deduplicated.groupBy(*BATCH_VISIT_KEYS).agg(
        F.sum("n_copies").alias("n_reports"),
        count("*").alias("n_distinct"),
        F.sum(col("departure_diff") * col("n_copies")).alias("label"),
        F.sum("departure_diff").alias("label_once"),
    )
    return visits.filter("n_reports > n_distinct").withColumn(
        "flipped", is_delayed() != is_delayed("label_once")
    )


def batch_interval_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how the batch interval affects label count and magnitude, since visits never merge across batches.

    Each interval's visits are rolled up from the previous interval's, along with its metrics. There are
    nearly as many visits as reports, so the shuffle partition count scales with the report count to keep
    task size bounded as the archive grows.
    """
    max_interval = BATCH_INTERVALS[-1]
    n_reports = read_table(spark, data_dir, "observations").count()
    n_tasks = max(
        n_reports // REPORTS_PER_TASK + 1, spark.sparkContext.defaultParallelism
    )
    # Salt with the input partition ID and pre-aggregate, to avoid skew from visits with many reports.
    salted_keys = (*BATCH_VISIT_KEYS, "piece")
    salted = reports(spark, data_dir).select(
        *BATCH_VISIT_KEYS, "departure_diff", spark_partition_id().alias("piece")
    )
    partials = (
        salted.repartition(n_tasks, *salted_keys)
        .groupBy(*salted_keys)
        .agg(F.sum("departure_diff").alias("label"))
    )
    time_buckets = {
        f"slot_{interval}": floor_div("batch_id", interval)
        for interval in BATCH_INTERVALS
    }
    # Every interval reuses this partitioning. Each key has at most one row per salt value and second of the day.
    visits = partials.withColumns(time_buckets).repartition(
        n_tasks, *VISIT_KEYS, f"slot_{max_interval}"
    )

    metric_names: list[str] = []
    for index, interval in enumerate(BATCH_INTERVALS):
        grouped = visits.groupBy(*VISIT_KEYS, *list(time_buckets)[index:])
        visits = grouped.agg(
            *[F.sum(name).alias(name) for name in ("label", *metric_names)]
        )
        interval_metrics = {
            f"visits_{interval}": lit(1),
            f"delayed_{interval}": is_delayed().cast("int"),
            f"delay_{interval}": when(is_delayed(), col("label")).otherwise(0.0),
        }
        visits = visits.withColumns(interval_metrics)
        metric_names += interval_metrics

    sums = [F.sum(name).alias(name) for name in metric_names]
    splits = [
        count_if(col(f"visits_{interval}") > 1).alias(f"split_{interval}")
        for interval in BATCH_INTERVALS
    ]
    totals = (
        visits.repartition(n_tasks, *VISIT_KEYS)
        .groupBy(*VISIT_KEYS)
        .agg(*sums)
        .agg(*sums, *splits)
        .fillna(0)
    )
    interval_stats = [
        struct(
            lit(interval).alias("interval_s"),
            col(f"visits_{interval}").alias("n_visits"),
            col(f"split_{interval}").alias("n_split"),
            col(f"delayed_{interval}").alias("n_delayed"),
            try_divide(f"delay_{interval}", f"delayed_{interval}").alias("mean_delay"),
        )
        for interval in BATCH_INTERVALS
    ]
    return totals.select(inline(array(*interval_stats)))


def zero_fill_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how filling nulls with zero biases each field's monthly mean."""
    field_stats = [
        struct(
            lit(name).alias("field_name"),
            count("*").alias("n_reports"),
            (count("*") - count(name)).alias("n_missing"),
            (coalesce(F.sum(name), lit(0.0)) / count("*")).alias("mean_filled"),
            try_divide(F.sum(name), count(name)).alias("mean_present"),
        )
        for name in ZERO_FILLED_FIELDS
    ]
    finite = (
        read_table(spark, data_dir, "observations")
        .filter(has_finite_measures())
        .fillna(0, "month_no")
    )
    return (
        finite.groupBy("month_no")
        .agg(array(*field_stats).alias("fields"))
        .select("month_no", inline("fields"))
    )
