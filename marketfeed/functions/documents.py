"""Strictly typed accessors for JSON documents with an unknown schema.

Documents are stored as VARIANT values. Unlike a typed `from_json`, VARIANT distinguishes a missing key
from an explicit null, and the string "1.5" from the number 1.5. A `path` is a case-sensitive,
dot-separated sequence of keys. Accessors return null on a type mismatch and never raise.
"""

import operator
import secrets
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    get,
    lit,
    schema_of_variant,
    try_validate_utf8,
    try_variant_get,
    when,
)

from marketfeed.functions.columns import ColumnOrName, as_column, once
from marketfeed.functions.numbers import parse_number

STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "true",
    "maxNumLen": str(2**31 - 1),
}
# Randomly generated so that input text cannot spoof it.
_END_SENTINEL = secrets.token_hex(8)


def parse_document(text: ColumnOrName) -> Column:
    """Parse text containing exactly one JSON document. Unquoted NaN and Infinity are allowed.

    Spark's parsers stop after the first complete value and ignore trailing content. To reject it, the
    text is parsed as the first element of an array and accepted only if the next element is the sentinel.
    """
    array_json = concat(lit("["), as_column(text), lit(f',"{_END_SENTINEL}"]'))
    elements = from_json(array_json, "array<variant>", STRICT_JSON)
    return get(elements, when(get(elements, 1).cast("string") == _END_SENTINEL, 0))


def decode_utf8(data: ColumnOrName) -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return try_validate_utf8(as_column(data).cast("string"))


def _at(value: Column, path: str, data_type: str = "variant") -> Column:
    return try_variant_get(value, f"$.{path}", data_type)


def _type_at(value: Column, path: str) -> Column:
    return schema_of_variant(_at(value, path))


def has_paths(value: Column, *paths: str) -> Column:
    """Check whether all paths exist. An explicit null counts as present."""
    return reduce(operator.and_, (_at(value, path).isNotNull() for path in paths))


def is_object(value: Column, path: str | None = None) -> Column:
    return try_variant_get(
        value, f"$.{path}" if path else "$", "struct<_: variant>"
    ).isNotNull()


def list_at(value: Column, path: str) -> Column:
    return _at(value, path, "array<variant>")


def text_at(value: Column, path: str) -> Column:
    """Extract any non-null value as a string, converting other types such as integers."""
    return _at(value, path, "string")


def string_at(value: Column, path: str) -> Column:
    """Extract a JSON string, returning null for any other type, including numbers."""
    return when(_type_at(value, path) == "STRING", text_at(value, path))


def identifier_at(value: Column, raw_json: ColumnOrName, key: str) -> Column:
    """Extract a top-level string or integer ID as a string. Other values, including floats, return null.

    Integers are read from `raw_json` because a parsed value is limited to 38 digits of precision.
    """
    token = from_json(as_column(raw_json), f"`{key}` string", STRICT_JSON)[key]
    digits = when(token == "-0", "0").when(token.rlike(r"^-?[0-9]+\z"), token)
    return when(has_paths(value, key), coalesce(string_at(value, key), digits))


def number_at(value: Column, path: str) -> Column:
    """Extract a JSON number as a double. Return null for strings and booleans, which a plain cast would coerce."""
    return when(
        ~_type_at(value, path).isin("STRING", "BOOLEAN"), _at(value, path, "double")
    )


def amount_at(value: Column, path: str, if_missing: float | None = None) -> Column:
    """Extract a number or numeric string as a double. `if_missing` applies to missing keys, not explicit nulls."""
    amount = once(text_at(value, path), parse_number)
    return (
        amount
        if if_missing is None
        else coalesce(amount, when(~has_paths(value, path), if_missing))
    )
