"""Hash-based train/test splits that are deterministic across task retries and batch replays."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    conv,
    expr,
    lit,
    md5,
    pmod,
    substring,
    xxhash64,
)

from lateline.functions.features import LINEAR_FEATURES

SEED = 42
TRAIN_PERCENT = 70

# Every feature list starts with route, stop, month, weekday and hour.
_SPLIT_KEY_SLICE = slice(5)


def _integer_part(column: str) -> Column:
    """Return the integer part as a string, even for values that overflow a bigint."""
    overflow_fallback = f"format_string('%.0f', double({column}))"
    return expr(f"coalesce(string(try_cast({column} AS bigint)), {overflow_fallback})")


def is_train_by_visit(
    features: Sequence[str] = LINEAR_FEATURES, seed: int = SEED
) -> Column:
    """Flag about 70% of rows for training, based on a hash of batch, location and time.

    Duplicate examples within a batch land in the same split, which prevents train/test leakage in that batch.
    """
    key = concat_ws(
        "|", lit(seed), "batch_id", *map(_integer_part, features[_SPLIT_KEY_SLICE])
    )
    key_hash = conv(substring(md5(key), 1, 8), 16, 10).cast("bigint")
    return key_hash % 100 < TRAIN_PERCENT


def is_train_by_id(id_column: str, seed: int = SEED) -> Column:
    """Flag each id for training with probability 0.7, regardless of the other columns."""
    return pmod(xxhash64(lit(seed), id_column), lit(100)) < TRAIN_PERCENT
