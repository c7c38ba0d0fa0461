"""Lenient parsing of the feed's JSON, allowing comments, single quotes, unquoted field names and quoted numbers."""

import secrets

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    rint,
    transform,
    when,
)

from lateline.functions.numbers import is_finite

_OPTIONS = {
    "allowComments": "true",
    "allowSingleQuotes": "true",
    "allowUnquotedFieldNames": "true",
    "allowNonNumericNumbers": "true",
    "columnNameOfCorruptRecord": "broken",
}

_DECIMAL_NUMBER = r"\A\s*[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\s*\z"

# The field name is random so that a payload cannot spoof the sentinel.
_SENTINEL = f"seal_{secrets.token_hex(8)}"

_STRING_OR_COMMENT = (
    r""""(?:[^"\\]++|\\.)*+"|'(?:[^'\\]++|\\.)*+'|/\*.*?\*/|//[^\n\r]*+"""
)
_LONG_DECIMAL = r"(?=[-0-9.]{16})-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?(?=\s*[,}/])"
_UP_TO_LONG_DECIMAL = rf"(?s)\G((?:{_STRING_OR_COMMENT}|(?!{_LONG_DECIMAL})(?:[\w.+-]++|[^'\"/]))*+)({_LONG_DECIMAL})"


def parse_json_object(text: Column, data_type: str) -> Column:
    """Parse ``text`` as the struct or string map ``data_type``; return null unless it is exactly one such object.

    On its own, ``from_json`` ignores content after the first object and returns partial results for a malformed
    one. Wrapping the text in an array whose second and last element must be a sentinel detects both cases.
    """
    wrapped = concat(
        lit(f'{{"{_SENTINEL}":['), text, lit(f'\n,{{"{_SENTINEL}":"end"}}]}}')
    )
    element_type = (
        f"{data_type[:-1]}, {_SENTINEL}: string>"
        if data_type.startswith("struct")
        else data_type
    )
    parsed = from_json(
        wrapped, f"{_SENTINEL} array<{element_type}>, broken string", _OPTIONS
    )

    def unwrap_object(wrapper: Column) -> Column:
        is_single_object = (
            wrapper["broken"].isNull()
            & get(wrapper[_SENTINEL], 1)[_SENTINEL].isNotNull()
        )
        return when(is_single_object, get(wrapper[_SENTINEL], 0))

    # Bind the parsed value to a lambda argument to avoid re-parsing on each field access.
    return get(transform(array(parsed), unwrap_object), 0)


def quote_long_decimals(text: Column) -> Column:
    """Quote numbers that exceed double precision, since Spark parses unquoted ones via a double."""
    return regexp_replace(text, _UP_TO_LONG_DECIMAL, '$1"$2"')


def parse_partial_fields(text: Column, data_type: str) -> Column:
    """Parse the fields of ``text`` that match the struct ``data_type``, leaving the others null."""
    return from_json(text, data_type, _OPTIONS)


def parse_number(text: Column, data_type: str) -> Column:
    """Parse ``text`` as a finite number of SQL type ``data_type``, or null. An integer may be written ``7.0``."""
    as_double = text.try_cast("double")
    is_number = text.rlike(_DECIMAL_NUMBER) & is_finite(as_double)
    if data_type == "double":
        return when(is_number, as_double)
    as_decimal = text.try_cast("decimal(38,19)")
    as_integer = as_decimal.try_cast(data_type)
    return when(
        is_number & (rint(as_double) == as_double) & (as_integer == as_decimal),
        as_integer,
    )
