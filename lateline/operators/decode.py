"""Decode JSON messages into typed rows. Decoding never raises: invalid messages get a rejection stage and reason.

Most messages match the schema and are parsed once, directly into their types. The rest fall back to a second
parse with every value as a string, which accepts the feed's alternative formats and identifies the invalid field.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    from_json,
    get,
    greatest,
    lit,
    size,
    transform,
    when,
)

from lateline.functions.features import EXAMPLE_FEATURES
from lateline.functions.lenient_json import (
    parse_json_object,
    parse_number,
    quote_long_decimals,
    parse_partial_fields,
)
from lateline.functions.numbers import all_finite, is_finite
from lateline.operators.columns import with_columns_evaluated_once
from lateline.operators.visits import first_invalid_id, rejection_reason
from lateline.schemas import (
    QUARANTINE,
    REFINED,
    REPORT,
    REPORT_DOUBLE_COLUMNS,
    REPORT_NUMERIC_COLUMNS,
    json_name,
    to_struct_ddl,
)

_REPORT_INTEGERS = tuple(
    name for name in REPORT_NUMERIC_COLUMNS if name not in REPORT_DOUBLE_COLUMNS
)


class RejectedMessageError(ValueError):
    """Raised when a job in strict mode encounters an invalid message."""


def _parse_failure_reason() -> Column:
    is_blank = col("payload").isNull() | col("payload").rlike(r"\A\s*\z")
    return when(is_blank, "the payload is empty").otherwise(
        "the payload is not one JSON object"
    )


def _lenient_number(text: Column, dtype: str) -> Column:
    """Parse a number, returning 0 if it is missing and null if it is invalid."""
    return parse_number(coalesce(text, lit("0")), dtype)


def _with_rejection_columns(decoded: DataFrame, reason: Column) -> DataFrame:
    with_reason = with_columns_evaluated_once(decoded, {"reason": reason})
    return with_reason.withColumn("stage", when(col("reason").isNotNull(), "payload"))


def decode_reports(messages: DataFrame) -> DataFrame:
    """Add ``stage``, ``reason`` and the 18 report fields to vehicle messages. Missing numbers default to 0."""
    # Read the alert as an int, because Spark's JSON reader silently overflows a tinyint on values such as 200.
    schema = {
        json_name(name): dtype for name, dtype in {**REPORT, "alert": "int"}.items()
    }
    parsed = with_columns_evaluated_once(
        messages, {"typed": parse_json_object(col("payload"), to_struct_ddl(schema))}
    )
    alert_in_range = expr("typed.alert <=> try_cast(typed.alert AS tinyint)")
    double_columns = [f"typed.{json_name(name)}" for name in REPORT_DOUBLE_COLUMNS]
    parsed = parsed.withColumn(
        "regular",
        col("typed").isNotNull() & all_finite(double_columns) & alert_in_range,
    )

    needs_fallback = ~col("regular")
    string_fields = parse_json_object(
        quote_long_decimals(col("payload")),
        to_struct_ddl(dict.fromkeys(schema, "string")),
    )
    parsed = with_columns_evaluated_once(
        parsed, {"text": when(needs_fallback, string_fields)}
    )

    def parse_numeric_fields(names: Sequence[str], dtype: str) -> Column:
        raw_values = array(*[f"text.{json_name(name)}" for name in names])
        return when(
            needs_fallback,
            transform(raw_values, lambda text: _lenient_number(text, dtype)),
        )

    arrays = {
        "integers": parse_numeric_fields(_REPORT_INTEGERS, "bigint"),
        "measures": parse_numeric_fields(REPORT_DOUBLE_COLUMNS, "double"),
    }
    decoded = with_columns_evaluated_once(parsed, arrays).selectExpr(
        "*", *map(_report_field, REPORT)
    )
    error_exprs = [
        f"if({name} IS NULL, '{json_name(name)} is not a valid {REPORT[name]}', NULL)"
        for name in REPORT_NUMERIC_COLUMNS
    ]
    reason = when(col("text").isNull(), _parse_failure_reason()).otherwise(
        coalesce(*map(expr, error_exprs))
    )
    return _with_rejection_columns(decoded, when(needs_fallback, reason)).select(
        *messages.columns, "stage", "reason", *REPORT
    )


def _report_field(name: str) -> str:
    """Build the SQL expression that selects a field from either the typed parse or the fallback parse."""
    typed_expr = f"typed.{json_name(name)}"
    dtype = REPORT[name]
    if dtype == "string":
        return f"if(regular, {typed_expr}, text.{json_name(name)}) AS {name}"
    if dtype == "double":
        fallback_expr = f"measures[{REPORT_DOUBLE_COLUMNS.index(name)}]"
    else:
        fallback_expr = f"integers[{_REPORT_INTEGERS.index(name)}]"
    return f"try_cast(if(regular, coalesce({typed_expr}, 0), {fallback_expr}) AS {dtype}) AS {name}"


def validate_ids(decoded: DataFrame) -> DataFrame:
    """Reject decoded reports whose route or stop id can't be converted to a number, keeping earlier rejections."""
    validated = with_columns_evaluated_once(
        decoded, {"checked": coalesce("stage", first_invalid_id())}
    )
    with_stage = validated.withColumn("stage", col("checked")).drop("checked")
    return with_stage.withColumn("reason", coalesce("reason", rejection_reason()))


def decode_example_messages(messages: DataFrame) -> DataFrame:
    """Add ``stage``, ``reason``, ``label`` and ``f0`` through ``f8`` to training example messages.

    A missing label defaults to 0. The label and features of a rejected message are null.
    """
    typed_fields = parse_json_object(
        col("payload"), "struct<label: double, features: struct<values: array<double>>>"
    )
    parsed = with_columns_evaluated_once(messages, {"typed": typed_fields})
    matches_schema = col("typed").isNotNull()
    string_fields = parse_json_object(
        col("payload"), "struct<label: string, features: string>"
    )
    parsed = with_columns_evaluated_once(
        parsed, {"text": when(~matches_schema, string_fields)}
    )

    # Parse one level at a time so a duplicate key resolves to its last value, regardless of the earlier ones.
    # This would also accept a JSON-encoded string in place of a nested value, so validate the nesting separately.
    features = parse_json_object(col("text.features"), "struct<values: string>")
    nested = parse_partial_fields(
        col("payload"), "struct<features: struct<values: array<string>>>"
    )
    raw_values = when(
        nested["features"]["values"].isNotNull(),
        from_json(features["values"], "array<string>"),
    )
    fallback_values = transform(raw_values, lambda text: parse_number(text, "double"))
    fallback_label = _lenient_number(col("text.label"), "double")
    decoded = with_columns_evaluated_once(
        parsed,
        {
            "label": when(matches_schema, coalesce("typed.label", lit(0.0))).otherwise(
                fallback_label
            ),
            "values": when(matches_schema, col("typed.features.values")).otherwise(
                fallback_values
            ),
        },
    )

    values = [get("values", index) for index in range(len(EXAMPLE_FEATURES))]
    has_null_feature = greatest(*[value.isNull() for value in values])
    reason = (
        when(~matches_schema & col("text").isNull(), _parse_failure_reason())
        .when(
            col("label").isNull() | ~is_finite("label"),
            "the label is not a finite number",
        )
        .when(col("values").isNull(), "features.values is not an array")
        .when(size("values") != len(values), f"there are not {len(values)} features")
        .when(
            has_null_feature | ~all_finite(values), "a feature is not a finite number"
        )
    )
    is_valid = col("stage").isNull()
    output_columns = zip(["label", *EXAMPLE_FEATURES], [col("label"), *values])
    return _with_rejection_columns(decoded, reason).select(
        *messages.columns,
        "stage",
        "reason",
        *[when(is_valid, value).alias(name) for name, value in output_columns],
    )


def decode_refined_messages(messages: DataFrame) -> DataFrame:
    """Decode messages written by the refine job into ``batch_id`` and the refined record's fields."""
    record = from_json(
        "payload",
        to_struct_ddl({json_name(name): dtype for name, dtype in REFINED.items()}),
    )
    parsed = with_columns_evaluated_once(messages, {"record": record})
    return parsed.selectExpr(
        "batch_id", *[f"record.{json_name(name)} AS {name}" for name in REFINED]
    )


def extract_label() -> Column:
    """Extract the ``label`` from a refined or training example message written by this library."""
    return from_json("payload", "label double")["label"].alias("label")


def filter_accepted(decoded: DataFrame) -> DataFrame:
    return decoded.filter(col("stage").isNull()).drop("payload", "stage", "reason")


def filter_rejected(decoded: DataFrame) -> DataFrame:
    return decoded.filter(col("stage").isNotNull()).select(*QUARANTINE)


def drop_accepted_payloads(decoded: DataFrame) -> DataFrame:
    """Set accepted payloads to null to reduce cache and storage size. Rejected payloads are kept for repair."""
    return decoded.withColumn("payload", when(col("stage").isNotNull(), col("payload")))


def require_no_rejects(rejects: DataFrame) -> None:
    """Raise `RejectedMessageError` if ``rejects`` is not empty."""
    reject = rejects.select("message_id", "batch_id", "reason").first()
    if reject is not None:
        raise RejectedMessageError(
            f"message {reject.message_id} of batch {reject.batch_id}: {reject.reason}"
        )
