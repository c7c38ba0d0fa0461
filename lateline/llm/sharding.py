"""Range-partition a table into shards of nearly equal byte size, using sampled boundaries.

Keys are sampled with probability proportional to row size, and the sample's quantiles split the key space into many
small ranges. Each range is measured exactly, and oversized ones are resampled and split again. Adjacent ranges are
then grouped into shards. Tasks sort small ranges, never a whole shard.
"""

from collections.abc import Collection, Iterator, Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    from_json,
    get,
    greatest,
    lit,
    row_number,
    sort_array,
    struct,
    to_json,
    xxhash64,
)

from lateline.functions.bins import bin_index
from lateline.functions.numbers import array_literal
from lateline.llm.frames import nest_row, materialize, unnest_row
from lateline.sources.files import Location
from lateline.sources.workspace import collect_at_most

RANGES_PER_SHARD = 64
RANGE_BYTES = 2**29
# Caps the number of boundaries and the sample size, regardless of table size.
MAX_RANGES = 2**18
SAMPLES_PER_RANGE = 8


def assign_shards(
    df: DataFrame,
    n_shards: int,
    key_cols: Sequence[Column],
    size: Column,
    seed: int = 0,
) -> DataFrame:
    """Add a zero-based ``shard`` and a ``slot`` within it, numbered consecutively from 0 in ``key_cols`` order.

    A shard's total ``size`` is within a few percent, plus one row, of the mean. Rows with the same value in the first
    key column stay in one shard unless their total size exceeds about 1/64 of a shard, so hot keys are split.

    Null keys sort first, and a size that is null or below 1 counts as 1. Rows with identical keys get consecutive slots
    in one shard. With fewer rows than shards, the last shards stay empty. The result does not depend on partitioning.
    """
    if not 1 <= n_shards <= MAX_RANGES:
        raise ValueError(f"n_shards must be between 1 and {MAX_RANGES}")
    keyed = nest_row(
        df,
        key=struct(*[col.alias(f"part{index}") for index, col in enumerate(key_cols)]),
        size=greatest(size.cast("bigint"), lit(1)),
    )
    range_no, ranges = _compute_balanced_ranges(
        materialize(keyed.select("key", "size")), n_shards, seed
    )
    assignments = array_literal(
        _assign_ranges_to_shards(ranges, n_shards),
        "array<struct<shard:int,first_slot:bigint>>",
    )
    assignment = get(assignments, F.col("range_no"))
    rank = row_number().over(Window.partitionBy("range_no").orderBy("key"))
    sharded = keyed.withColumn("range_no", range_no).withColumn("rank", rank)
    sharded = sharded.withColumns(
        {
            "shard": assignment["shard"],
            "slot": assignment["first_slot"] + F.col("rank") - 1,
        }
    )
    return unnest_row(sharded, ["shard", "slot"])


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write the result of `assign_shards` as a new Parquet table partitioned by ``shard``."""
    with Location(sharded.sparkSession, folder).staged() as staging:
        sharded.sortWithinPartitions("shard", "slot").write.parquet(
            staging.path, partitionBy="shard"
        )


def _compute_balanced_ranges(
    keys: DataFrame, n_shards: int, seed: int
) -> tuple[Column, list[Row]]:
    """Return an expression for each key's range number, and the per-range statistics in key order."""
    range_no, boundaries = lit(0), set()
    ranges = _collect_range_stats(keys.withColumn("range_no", range_no), 1)
    total_bytes = sum(stats.n_bytes for stats in ranges)
    n_ranges = min(
        max(n_shards * RANGES_PER_SHARD, total_bytes // RANGE_BYTES), MAX_RANGES
    )
    target_bytes = total_bytes / n_ranges
    while oversized := [
        stats.range_no
        for stats in ranges
        if stats.n_bytes - stats.largest > 2 * target_bytes
    ]:
        keys_to_split = keys.withColumn("range_no", range_no).filter(
            F.col("range_no").isin(oversized)
        )
        sample = _weighted_sample(
            keys_to_split, target_bytes / SAMPLES_PER_RANGE, seed + len(boundaries)
        )
        new_boundaries = set(
            _quantile_keys(
                collect_at_most(sample, 2 * SAMPLES_PER_RANGE * n_ranges), target_bytes
            )
        )
        if new_boundaries <= boundaries:
            break
        boundaries |= new_boundaries
        range_no = _range_number(boundaries, dict(keys.dtypes)["key"])
        ranges = _collect_range_stats(
            keys.withColumn("range_no", range_no), len(boundaries) + 1
        )
    return range_no, ranges


def _range_number(boundaries: Collection[str], key_type: str) -> Column:
    boundary_array = sort_array(
        from_json(lit(f"[{','.join(sorted(boundaries))}]"), f"array<{key_type}>")
    )
    return bin_index(F.col("key"), boundary_array, len(boundaries), ties_above=True)


def _collect_range_stats(keys: DataFrame, n_ranges: int) -> list[Row]:
    aggregations = [
        F.sum("size").alias("n_bytes"),
        F.max("size").alias("largest"),
        count("*").alias("n_rows"),
    ]
    return sorted(
        collect_at_most(keys.groupBy("range_no").agg(*aggregations), n_ranges)
    )


def _weighted_sample(keys: DataFrame, step: float, seed: int) -> DataFrame:
    """Sample about one key per ``step`` bytes, in key order, each weighted by the bytes it represents."""
    uniform = xxhash64(lit(seed), "key") / 2.0**64 + 0.5
    sampled = keys.filter(uniform * step < F.col("size"))
    weighted = sampled.groupBy("range_no", "key").agg(
        F.sum(greatest("size", lit(round(step)))).alias("weight")
    )
    group_start = to_json(struct("key.part0")).alias("group_start")
    return weighted.orderBy("key").select(
        "range_no", "weight", group_start, to_json("key").alias("whole_key")
    )


def _quantile_keys(sample: Sequence[Row], target_bytes: float) -> Iterator[str]:
    """Yield a JSON-encoded boundary for every ``target_bytes`` of each sampled range.

    A group is the set of keys with the same first column. The first boundary in a group moves to the group's start,
    so a group is only split if it contains several boundaries.
    """
    for _, range_sample in groupby(sample, key=lambda row: row.range_no):
        running_bytes, last_group = 0, None
        for row in range_sample:
            running_bytes += row.weight
            if running_bytes > target_bytes:
                yield (
                    row.whole_key if row.group_start == last_group else row.group_start
                )
                running_bytes = row.weight
                last_group = row.group_start


def _assign_ranges_to_shards(ranges: Sequence[Row], n_shards: int) -> list[dict | None]:
    """Return the shard and first slot by range number. Each shard targets an equal share of the remaining bytes."""
    assignments: list[dict | None] = [None] * (ranges[-1].range_no + 1 if ranges else 0)
    remaining_bytes = sum(stats.n_bytes for stats in ranges)
    shard = shard_bytes = slot = 0
    for stats in ranges:
        if shard_bytes and shard_bytes + stats.n_bytes / 2 > remaining_bytes / (
            n_shards - shard
        ):
            shard = shard + 1
            remaining_bytes = remaining_bytes - shard_bytes
            shard_bytes = 0
            slot = 0
        assignments[stats.range_no] = {"shard": shard, "first_slot": slot}
        shard_bytes = shard_bytes + stats.n_bytes
        slot = slot + stats.n_rows
    return assignments
