"""JSON Lines parsing rules that define blank and valid lines for all upload readers.

A line is valid if it contains exactly one strict JSON object, optionally surrounded by whitespace.
For duplicate keys, the last value is used.

Spark's parsers stop after the first value and return partial results for malformed input. To detect
this, each line is wrapped in an envelope and followed by a random marker that the input cannot
predict. The marker is the second element only if the line is a single, complete value. Expressions
are returned as SQL strings so they can be used in view definitions.
"""

import uuid
from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql.types import ArrayType, StructType

from orderlake.functions.sql_text import string_literal
from orderlake.schemas import (
    BOOLEAN,
    ORDER_FIELDS,
    ORDER_RECORD,
    STRING,
    VARIANT,
    struct_of,
)

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_MARKER_PREFIX = f"m{uuid.uuid4().hex[-12:]}"
_TEXT_FIELDS = [field.name for field in ORDER_RECORD if field.dataType == STRING]

# Spark reformats floats that it reads as strings, so copy the literal into a string field first.
_FLOAT_FIELD_PATTERN = (
    rf'"({"|".join(_TEXT_FIELDS)})"\s*+:\s*+(-?\d++[.eE][-+.eE\d]*+|-0)(?=\s*+[,}}])'
)
_FLOAT_FIELD_REPLACEMENT = f'$0,"{_MARKER_PREFIX}_$1":"$2"'

# Parse order_id and quantity as variants first to distinguish quoted from unquoted values.
_RAW_RECORD_SCHEMA = struct_of(
    ORDER_RECORD,
    order_id=VARIANT,
    quantity=VARIANT,
    uploaded_at=STRING,
    **{f"{_MARKER_PREFIX}_{name}": STRING for name in _TEXT_FIELDS},
)


def allow_repeated_keys(spark: SparkSession) -> None:
    """Make variants keep the last value of a duplicate key, as structs do, instead of failing."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def is_non_blank(line: str) -> str:
    """Return a predicate that is false for empty or whitespace-only lines."""
    return rf"{line} RLIKE '\\S'"


def json_struct(
    text: str, schema: StructType, options: Mapping[str, str] = STRICT_JSON
) -> str:
    """Parse JSON into a struct; null unless it is exactly one object conforming to ``schema``."""
    array_type = ArrayType(struct_of(schema, **{_MARKER_PREFIX: BOOLEAN}))
    envelope_schema = struct_of(
        **{_MARKER_PREFIX: array_type, f"{_MARKER_PREFIX}_fault": STRING}
    )
    json_options = {**options, "columnNameOfCorruptRecord": f"{_MARKER_PREFIX}_fault"}
    parsed = (
        f"""from_json(concat('{{"{_MARKER_PREFIX}":[', {text}, ',{{"{_MARKER_PREFIX}":true}}]}}'), """
        f"{string_literal(envelope_schema.simpleString())}, "
        f"map({', '.join(string_literal(part) for pair in json_options.items() for part in pair)}))"
    )
    is_valid = f"e.{_MARKER_PREFIX}_fault IS NULL AND get(e.{_MARKER_PREFIX}, 1).{_MARKER_PREFIX}"
    # Use a single-element array so the envelope is parsed once, however often it is referenced.
    return f"transform(array({parsed}), e -> if({is_valid}, e.{_MARKER_PREFIX}[0], NULL))[0]"


def order_record(line: str) -> str:
    """Parse a line into the struct expected by :func:`order_fields`; null if it is invalid."""
    preprocessed = f"regexp_replace({line}, {string_literal(_FLOAT_FIELD_PATTERN)}, {string_literal(_FLOAT_FIELD_REPLACEMENT)})"
    return json_struct(preprocessed, _RAW_RECORD_SCHEMA)


def order_fields(record: str) -> list[str]:
    """Return aliased select expressions for the eleven fields of an :func:`order_record`.

    ``quantity`` is null unless it is an unquoted integer. Numbers in string fields keep their
    original formatting.
    """
    casts = {name: f"try_cast({record}.{name} AS string)" for name in _TEXT_FIELDS}
    fields = {
        name: f"coalesce({record}.{_MARKER_PREFIX}_{name}, {expr})"
        for name, expr in casts.items()
    }
    quantity = f"{record}.quantity"
    is_integer = f"schema_of_variant({quantity}) = 'BIGINT'"
    fields["quantity"] = f"if({is_integer}, try_cast({quantity} AS bigint), NULL)"
    return [f"{fields[name]} AS {name}" for name in ORDER_FIELDS]


def parse_upload_time(record: str) -> str:
    """Parse the ``uploaded_at`` field of an :func:`order_record`; null if missing or invalid."""
    return f"try_cast({record}.uploaded_at AS timestamp_ntz) AS uploaded_at"


def json_object(line: str) -> str:
    """Parse a line into a variant with all of its fields; null if it is invalid."""
    parsed = f"""try_parse_json(concat('{{"{_MARKER_PREFIX}":[', {line}, ',"{_MARKER_PREFIX}"]}}'))"""
    is_valid = (
        f"try_variant_get(e, '$.{_MARKER_PREFIX}[1]', 'string') = '{_MARKER_PREFIX}'"
    )
    payload = f"transform(array({parsed}), e -> if({is_valid}, variant_get(e, '$.{_MARKER_PREFIX}[0]'), NULL))[0]"
    return rf"if({line} RLIKE '\\A\\s*\\{{', {payload}, NULL)"


def undeclared_fields(line: str) -> str:
    """Return a valid line's undeclared top-level fields as a map of exact names to variants."""
    declared = ", ".join(map(string_literal, ORDER_FIELDS))
    fields = f"cast({json_object(line)} AS map<string, variant>)"
    return f"map_filter({fields}, (name, value) -> name NOT IN ({declared}))"


def json_type(value: str) -> str:
    """Classify a variant as string, bigint, double, boolean, array or struct.

    Null or missing values return null. ``bigint`` is a 64-bit integer written without a decimal
    point or exponent, and ``double`` is any other number. Spark's type names are matched on their
    first three letters.
    """
    type_map = (
        "map('STR', 'string', 'BIG', 'bigint', 'DEC', 'double', 'DOU', 'double',"
        " 'BOO', 'boolean', 'ARR', 'array', 'OBJ', 'struct')"
    )
    return f"try_element_at({type_map}, substring(schema_of_variant({value}), 1, 3))"
