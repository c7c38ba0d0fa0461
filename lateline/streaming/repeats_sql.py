"""DuckDB SQL equivalent of the final output of `lateline.streaming.repeats`."""

DISTINCT_REPORTS = "SELECT DISTINCT * EXCLUDE (batch_id) FROM observations"
