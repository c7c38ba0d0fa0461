"""Mix sources to target weights using pivotal dependent rounding (Deville and Tille, 1998).

All documents in a source have the same fractional expected copy count. Rounding independently would let the total
drift from the source's target. Instead, probability mass is randomly transferred between two documents until one has
an integer count, preserving both expectations and the total size. The unresolved document is then paired with the next.
Small groups are rounded in parallel, and a tree reduction merges their unresolved rows until one per source remains.
"""

import math
import random
from collections.abc import Iterator, Sequence
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    try_divide,
    when,
    xxhash64,
)

from lateline.llm.frames import join_skewed, nest_row, materialize, unnest_row
from lateline.operators.ordering import RangedRows

FAN_IN = 512


def assign_cyclic_weights(documents: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling through ``pattern``, in code-point order with nulls last."""
    sources = materialize(documents.select("source").distinct())
    ranked = (
        RangedRows.of(sources, [asc_nulls_last("source")])
        .running_totals({"rank": lit(1)})
        .rows()
    )
    pattern_index = ((col("rank") - 1) % len(pattern)).cast("int")
    return ranked.select(
        "source", get(lit(list(map(float, pattern))), pattern_index).alias("weight")
    )


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    size: Column,
    budget_share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target``, ``taken`` and ``copies`` to ``documents`` (doc_id, source).

    Allocates ``budget_share`` of the total size according to ``weights`` (source, weight). Each ``target`` is capped
    at ``max_copies`` times its source's size, and the excess is redistributed to the other sources by weight.
    ``taken`` is ``copies`` times ``size``, and its sum per source is within half a document of the target.

    Null is treated as a regular source. Sources without a positive weight get no copies, and a null or negative size
    counts as 0. Documents of size 0 are rounded independently. The result is deterministic for the same rows and seed,
    regardless of partitioning.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    size = greatest(size.cast("bigint"), lit(0))
    rows = nest_row(
        documents,
        source=_source_key(),
        size=size,
        draw=xxhash64(lit(seed), "doc_id", size),
    )
    sources, max_rows = _with_targets(rows, weights, budget_share, max_copies)
    expected_copies = coalesce(try_divide("target", "source_size"), lit(0.0))
    leaf = pmod("draw", ceil(col("n_rows") / fan_in))
    pending = join_skewed(rows, sources, "source").withColumns(
        {"due": expected_copies, "node": leaf}
    )

    resolved = []
    n_nodes = math.ceil(max_rows / fan_in)
    while n_nodes:
        grouped = pending.repartition("source", "node").sortWithinPartitions(
            "source", "node", "draw"
        )
        rounded = materialize(
            grouped.mapInArrow(
                partial(_round_groups, salt=f"{seed}/{len(resolved)}"), grouped.schema
            )
        )
        resolved.append(rounded.filter("due = floor(due)"))
        pending = rounded.filter("due != floor(due)").withColumn(
            "node", expr(f"node div {fan_in}")
        )
        n_nodes = math.ceil(n_nodes / fan_in) if n_nodes > 1 else 0

    mixed = reduce(DataFrame.unionByName, resolved, pending).withColumn(
        "copies", F.round("due").cast("int")
    )
    mixed = mixed.withColumn("taken", col("copies") * col("size"))
    return unnest_row(mixed, ["size", "source_size", "target", "taken", "copies"])


def explode_copies(mixed: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, adding a zero-based ``copy_no``."""
    return mixed.filter(col("copies") > 0).withColumn(
        "copy_no", explode(sequence(lit(0), col("copies") - 1))
    )


def pivotal_step(
    prob_a: float, size_a: int, prob_b: float, size_b: int, uniform: float
) -> tuple[float, float]:
    """Update two probabilities strictly between 0 and 1 so that at least one becomes 0 or 1.

    Preserves their size-weighted sum and the expected value of each over a ``uniform`` draw from [0, 1).
    """
    mass = prob_a * size_a + prob_b * size_b
    a_increased = (
        (1.0, (mass - size_a) / size_b) if mass >= size_a else (mass / size_a, 0.0)
    )
    b_increased = (
        ((mass - size_b) / size_a, 1.0) if mass >= size_b else (0.0, mass / size_b)
    )
    return (
        a_increased
        if uniform * (a_increased[0] - b_increased[0]) < prob_a - b_increased[0]
        else b_increased
    )


def _source_key() -> Column:
    """Encode ``source`` as a non-null join key."""
    return coalesce(concat(lit("="), col("source").cast("string")), lit(""))


def _with_targets(
    df: DataFrame, weights: DataFrame, budget_share: float, max_copies: int
) -> tuple[DataFrame, int]:
    """Return each source's ``source_size``, ``n_rows`` and ``target``, and the maximum row count of any source."""
    sizes = df.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("n_rows")
    )
    max_weights = weights.groupBy(_source_key().alias("source")).agg(
        F.max("weight").alias("weight")
    )
    sources = materialize(
        sizes.join(max_weights, "source", "left").withColumn(
            "weight", greatest("weight", lit(0.0))
        )
    )
    weight = col("weight")
    cap = max_copies * col("source_size")
    exact_weight = weight.cast("decimal(38,18)")
    total, max_rows, uncapped_weight = sources.agg(
        F.sum("source_size"), F.max("n_rows"), F.sum(exact_weight)
    ).first()

    # Water-filling: raise the size per unit of weight until no more sources hit their cap.
    size_per_weight = 0.0
    remaining_budget = budget_share * (total or 0)
    n_capped = 0
    while uncapped_weight:
        size_per_weight = remaining_budget / float(uncapped_weight)
        is_capped = size_per_weight * weight > cap
        aggregates = [
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, exact_weight)),
        ]
        prev_n_capped, (n_capped, capped_size, uncapped_weight) = (
            n_capped,
            sources.agg(*aggregates).first(),
        )
        if n_capped <= prev_n_capped:
            break
        remaining_budget = budget_share * total - capped_size
    target = least(size_per_weight * weight, cap.cast("double")).alias("target")
    return sources.select("source", "source_size", "n_rows", target), max_rows or 0


def _round_groups(
    batches: Iterator[pa.RecordBatch], salt: str
) -> Iterator[pa.RecordBatch]:
    """Round ``due`` to an integer for all but at most one row per group. Only that row is carried across batches."""
    carryover, current_key, rng = [], None, None
    for batch in batches:
        rows = pa.concat_batches([*carryover, batch])
        copies = rows["due"].to_pylist()
        sizes = rows["size"].to_pylist()
        pending = None
        for index, group_key in enumerate(
            zip(rows["source"].to_pylist(), rows["node"].to_pylist())
        ):
            if group_key != current_key:
                current_key, rng, pending = (
                    group_key,
                    random.Random(f"{salt}/{group_key}"),
                    None,
                )
            if copies[index] % 1:
                pending = _round_pair(copies, sizes, pending, index, rng)
        rows = rows.set_column(
            rows.schema.get_field_index("due"),
            rows.field("due"),
            pa.array(copies, pa.float64()),
        )
        carryover = [] if pending is None else [rows.take([pending])]
        yield (
            rows
            if pending is None
            else rows.filter([index != pending for index in range(len(rows))])
        )
    yield from carryover


def _round_pair(
    copies: list[float],
    sizes: list[int],
    pending: int | None,
    index: int,
    rng: random.Random,
) -> int | None:
    """Apply a pivotal step to rows ``pending`` and ``index`` in place. Return the unresolved row's index, if any."""
    if not sizes[index]:
        copies[index] = copies[index] // 1 + (rng.random() < copies[index] % 1)
        return pending
    if pending is None:
        return index
    probs = pivotal_step(
        copies[pending] % 1,
        sizes[pending],
        copies[index] % 1,
        sizes[index],
        rng.random(),
    )
    for row, prob in zip((pending, index), probs):
        copies[row] = copies[row] // 1 + min(prob, 1.0)
    return next((row for row in (pending, index) if copies[row] % 1), None)
