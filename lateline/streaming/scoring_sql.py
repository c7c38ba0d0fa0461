"""DuckDB SQL equivalent of the final output of `lateline.streaming.scoring`."""

from lateline.plans.inputs_sql import (
    LINEAR_PREDICTION,
    LATEST_MODEL,
    VISIT_KEYS,
    VISITS,
)

SCORED_VISITS = f"""
SELECT batch_id, {VISIT_KEYS}, label, {LINEAR_PREDICTION} AS prediction
FROM {VISITS}, {LATEST_MODEL}
WHERE is_refined
"""
