"""Strict JSON decoding and encoding of record values, for any schema and without a shuffle."""

import json
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    MapType,
    StringType,
    StructType,
    TimestampType,
)

from reeltally.functions.json_values import (
    INTEGER,
    NUMBER,
    parse_json_object,
    build_parse_result,
)
from reeltally.functions.sql import identifier, string_literal
from reeltally.functions.times import (
    WIRE_TIME_PATTERN,
    WIRE_TIME_REGEX,
    parse_date_text,
)

_PLAIN_CHARACTER = r'[^"\\\x00-\x1f]'
_PLAIN_STRING = f'"{_PLAIN_CHARACTER}*+"'
_PLAIN_SCALAR = f"(?:{_PLAIN_STRING}|{NUMBER}|null|true|false)"
_COMMA, _COLON = ", ?+", ": ?+"


def decode_values(
    records: DataFrame, schema: StructType | str, spelled: Sequence[str] = ()
) -> DataFrame:
    """Decode ``record_value`` and add the columns ``payload`` and ``problem``.

    * A well-formed value is a single strict JSON object whose ``schema`` fields all convert. It has
      a ``payload`` and no ``problem``. Unknown fields are ignored and missing fields are null.
    * An empty value (SQL null or the JSON literal null) has neither.
    * Any other value has a ``problem``: ``not_json_object``, or ``bad_`` followed by the first
      field that fails to convert, such as ``bad_movie_id``.

    Each field named in ``spelled`` also gets a ``<field>_text`` column containing its raw text.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    full_parse_expr = parse_json_object("_text", schema, spelled)
    columns = [identifier(name) for name in records.columns]
    decoded_df = _with_fast_path_result(records, schema, spelled).selectExpr(
        *columns, f"IF(_plain IS NULL, {full_parse_expr}, _plain) AS _reading"
    )
    # The generator blocks predicate pushdown, which could otherwise decode a value twice.
    return decoded_df.selectExpr(*columns, "inline(array(_reading))")


def encode_value(
    payload: str, schema: StructType, time_pattern: str | None = WIRE_TIME_PATTERN
) -> str:
    """Return a SQL expression that serializes a struct as UTF-8 JSON.

    Null fields are included and non-finite numbers are quoted. Timestamps are formatted in UTC with
    ``time_pattern``, or written as epoch milliseconds if it is None.
    """
    options = "'ignoreNullFields', 'false', 'timeZone', 'UTC'"
    if time_pattern is None:
        payload = _timestamps_to_millis(payload, schema)
    else:
        options += f", 'timestampFormat', {string_literal(time_pattern)}"
    return f"CAST(to_json({payload}, map({options})) AS BINARY)"


def _with_fast_path_result(
    records: DataFrame, schema: StructType, spelled: Sequence[str]
) -> DataFrame:
    """Add ``_plain``, the fast-path equivalent of the ``parse_json_object`` result.

    The column is null unless the value is a plain, well-formed object.
    """
    fields = list(enumerate(schema.fields))
    value_exprs = (
        f"{_convert_plain_value(f'_member{i}', field.dataType)} AS _value{i}"
        for i, field in fields
    )
    all_converted = " AND ".join(
        f"(_member{i} IS NULL OR _value{i} IS NOT NULL)" for i, _ in fields
    )
    payload = ", ".join(f"_value{i} AS {identifier(field.name)}" for i, field in fields)
    raw_text_columns = {name: f"_member{schema.names.index(name)}" for name in spelled}
    result = build_parse_result(
        f"struct({payload})", "CAST(NULL AS STRING)", raw_text_columns
    )
    return (
        _with_fast_path_fields(records, schema)
        .selectExpr("*", *value_exprs)
        .selectExpr("*", f"IF(_is_plain AND {all_converted}, {result}, NULL) AS _plain")
    )


def _with_fast_path_fields(records: DataFrame, schema: StructType) -> DataFrame:
    """Add ``_text``, ``_is_plain`` and, for plain objects, each field's text as ``_member<i>``.

    Nearly all producers write plain objects: compact JSON without escapes. A single regex validates
    such a value and extracts its fields several times faster than the full parser.
    """
    num_fields = len(schema)
    # Emit one capture group per line. The last group matches only for a plain object.
    replacement = r"\n".join(f"${group}" for group in range(1, num_fields + 2))
    groups_expr = f"split(regexp_replace(_text, {string_literal(_plain_object_regex(schema))}, '{replacement}'), '\\n')"
    field_exprs = (
        f"IF(_cut[{i}] IN ('', 'null'), NULL, _cut[{i}]) AS _member{i}"
        for i in range(num_fields)
    )
    return (
        records.selectExpr(
            "*", "make_valid_utf8(CAST(record_value AS STRING)) AS _text"
        )
        .selectExpr("*", f"{groups_expr} AS _cut")
        .selectExpr("*", f"_cut[{num_fields}] = '}}' AS _is_plain", *field_exprs)
    )


def _plain_object_regex(schema: StructType) -> str:
    """Build a regex matching any text and capturing a plain object's fields and closing brace."""

    def comma_separated(pattern: str) -> str:
        return rf"(?:(?:{pattern})(?:{_COMMA}(?![\]}}])|(?=[\]}}])))*+"

    names = [re.escape(json.dumps(name, ensure_ascii=False)) for name in schema.names]
    known_fields = (
        f"{name}{_COLON}{_plain_value_regex(f.dataType)}"
        for name, f in zip(names, schema)
    )
    pair = f"{_PLAIN_STRING}{_COLON}{_PLAIN_SCALAR}"
    shallow_value = rf"{_PLAIN_SCALAR}|\[{comma_separated(_PLAIN_SCALAR)}\]|\{{{comma_separated(pair)}\}}"
    unknown_field = f"(?!{'|'.join(names)}){_PLAIN_STRING}{_COLON}(?:{shallow_value})"
    return rf"\A(?:\{{{comma_separated('|'.join([*known_fields, unknown_field]))}(\}})\z|(?s:.*+))"


def _plain_value_regex(data_type: DataType) -> str:
    """Build a regex for a type's common JSON formats, capturing the value without its quotes."""
    match data_type:
        case StringType():
            # Once unquoted, "" and "null" would be mistaken for a missing field and a null field.
            unquoted = "null"
            quoted = f'(?!null"){_PLAIN_CHARACTER}++'
        case IntegralType():
            unquoted, quoted = f"{INTEGER}|null", INTEGER
        case DoubleType() | FloatType():
            unquoted, quoted = f"{NUMBER}|null", NUMBER
        case TimestampType():
            unquoted = r"[1-9]\d{0,13}+|null"
            quoted = WIRE_TIME_REGEX
        case _:
            return "(null)"
    return f'"?+((?<=")(?:{quoted})(?=")|(?<!")(?:{unquoted})(?!"))"?+'


def _convert_plain_value(text_expr: str, data_type: DataType) -> str:
    match data_type:
        case StringType() | IntegralType() | DoubleType() | FloatType():
            return f"try_cast({text_expr} AS {data_type.simpleString()})"
        case TimestampType():
            from_millis = f"timestamp_millis(try_cast({text_expr} AS BIGINT))"
            return f"IF(contains({text_expr}, '-'), {parse_date_text(text_expr)}, {from_millis})"
    return "NULL"


def _timestamps_to_millis(expr: str, data_type: DataType) -> str:
    match data_type:
        case TimestampType():
            return f"unix_millis({expr})"
        case ArrayType(elementType=item_type):
            return (
                f"transform({expr}, item -> {_timestamps_to_millis('item', item_type)})"
            )
        case MapType(valueType=item_type):
            return f"transform_values({expr}, (name, item) -> {_timestamps_to_millis('item', item_type)})"
        case StructType():
            fields = ", ".join(
                f"{_timestamps_to_millis(f'{expr}.{name}', field.dataType)} AS {name}"
                for field, name in zip(
                    data_type, map(identifier, data_type.fieldNames())
                )
            )
            return f"IF({expr} IS NULL, NULL, struct({fields}))"
    return expr
