"""Strict parsing of JSON objects against a Spark schema.

``from_json`` with a typed schema is both too lenient and too strict for records: it coerces objects
to strings, reformats numbers and ignores trailing text, yet rejects quoted numbers. It is therefore
only used to split objects into *tokens*, which this module converts to their target types. A token
is null for JSON null, the JSON text of an object or array, or a scalar's text prefixed with a
double quote. Any number may be quoted, so tokens don't distinguish numbers from strings.
"""

import re
from collections.abc import Sequence

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from reeltally.functions.sql import identifier, let, string_literal
from reeltally.functions.times import parse_wire_time

INTEGER = r"-?+(?:0|[1-9]\d*+)"
NUMBER = rf"{INTEGER}(?:\.\d++)?+(?:[eE][+-]?+\d++)?+"

_WHITESPACE = r"[ \t\r\n]*+"
_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
# Captures everything before the next scalar value, then its string body or unquoted literal.
_NEXT_SCALAR = (
    rf'\G((?:[^"\dtf-]++|"{_STRING_BODY}"(?={_WHITESPACE}:))*+)'
    rf'(?:"({_STRING_BODY})"|({NUMBER}|true|false)(?={_WHITESPACE}[,\]}}]))'
)
_STRICT_JSON_OPTIONS = """map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', 'broken')"""
_SENTINEL = '{"guard mark":"edge"}'


def build_parse_result(
    payload: str, error_code: str, raw_values: dict[str, str]
) -> str:
    """Build a struct of ``payload``, ``problem`` and one ``<field>_text`` per raw value."""
    text_fields = (
        f"{text} AS {identifier(name + '_text')}" for name, text in raw_values.items()
    )
    return f"struct({', '.join([f'{payload} AS payload', f'{error_code} AS problem', *text_fields])})"


def parse_json_object(
    text: str, schema: StructType, raw_fields: Sequence[str] = ()
) -> str:
    """Parse any text into a ``build_parse_result`` struct, keeping the raw text of ``raw_fields``.

    ``payload`` is null unless the text is a single JSON object whose fields all convert to their
    schema types. ``problem`` is null for such an object and for JSON null.
    """
    first_ok, last_ok = (
        f"get(parsed.items, {i}).`guard mark` = 'edge'" for i in (0, 2)
    )
    is_object = f"parsed.broken IS NULL AND array_size(parsed.items) = 3 AND {first_ok} AND {last_ok}"
    error_cases = " ".join(
        f"WHEN {_field_conversion_failed(f)} THEN {_field_error_code(f.name)}"
        for f in schema
    )
    raw_values = {
        name: _scalar_text(f"tokens.{identifier(name)}") for name in raw_fields
    }
    parse_result = let(
        parsed=_parse_with_sentinels(text, schema),
        tokens="get(parsed.items, 1)",
        members=_convert_fields(schema),
        problem=f"CASE WHEN ({is_object}) IS NOT TRUE THEN 'not_json_object' {error_cases} END",
        result=build_parse_result(
            "IF(problem IS NULL, members, NULL)", "problem", raw_values
        ),
    )
    return rf"IF({text} NOT RLIKE r'\A{_WHITESPACE}null{_WHITESPACE}\z', {parse_result}, NULL)"


def _parse_with_sentinels(text: str, schema: StructType) -> str:
    """Tokenize a JSON object by parsing it as an array element between two sentinels.

    The sentinels make trailing text fail the parse. A record cannot spoof a sentinel, because all
    of its scalars are prefixed with a double quote.
    """
    prefixed = rf"""regexp_replace({text}, r'{_NEXT_SCALAR}', r'$1"\\"$2$3"')"""
    document = f"""concat('{{"items":[{_SENTINEL},', {prefixed}, ',{_SENTINEL}]}}')"""
    schema_ddl = f"items ARRAY<STRUCT<{_token_fields(schema)}, `guard mark`: STRING>>, broken STRING"
    parsed = (
        f"from_json({document}, {string_literal(schema_ddl)}, {_STRICT_JSON_OPTIONS})"
    )
    return rf"IF({text} RLIKE r'\A{_WHITESPACE}\{{', {parsed}, NULL)"


def _field_error_code(field_name: str) -> str:
    return string_literal(
        "bad_" + re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", field_name).lower()
    )


def _token_fields(schema: StructType) -> str:
    return ", ".join(f"{identifier(name)}: STRING" for name in schema.fieldNames())


def _convert_token(token: str, data_type: DataType) -> str:
    """Convert a token to ``data_type``, returning null if any part of it fails to convert."""
    match data_type:
        case StructType():
            return _convert_struct(token, data_type)
        case ArrayType():
            return _convert_elements(
                _parse_container(token, "[", "ARRAY<STRING>"), data_type.elementType
            )
        case MapType(keyType=StringType()):
            return _convert_map(token, data_type.valueType)
    return f"""IF(startswith({token}, '"'), {_convert_scalar(_scalar_text(token), data_type)}, NULL)"""


def _conversion_failed(token: str, value: str, data_type: DataType) -> str:
    """Check whether a non-null token converted to null. Scalar types allow an empty string."""
    is_nested = isinstance(data_type, StructType | ArrayType | MapType)
    non_empty_check = "" if is_nested else f""" AND {token} != '"'"""
    return f"({value} IS NULL AND {token} IS NOT NULL{non_empty_check})"


def _scalar_text(token: str) -> str:
    """Strip the quote prefix from a scalar token."""
    return f"substr({token}, 2)"


def _convert_scalar(text: str, data_type: DataType) -> str:
    match data_type:
        case StringType():
            return text
        case IntegralType():
            return (
                f"try_cast({_truncate_to_integer(text)} AS {data_type.simpleString()})"
            )
        case DoubleType() | FloatType():
            is_float = rf"{text} RLIKE r'\A(?:{NUMBER}|NaN|-?Infinity)\z'"
            return (
                f"IF({is_float}, try_cast({text} AS {data_type.simpleString()}), NULL)"
            )
        case BooleanType():
            return f"CASE {text} WHEN 'true' THEN true WHEN 'false' THEN false END"
        case TimestampType():
            return parse_wire_time(text)
    raise TypeError(f"records cannot hold a member of type {data_type.simpleString()}")


def _truncate_to_integer(text: str) -> str:
    """Truncate a JSON number toward zero as a string, since doubles lose precision on large ids."""
    sign = f"IF(startswith({text}, '-'), '-0', '0')"
    digits = f"regexp_replace({text}, '[eE].*|[-.]', '')"
    exponent = f"coalesce(try_cast(regexp_extract({text}, '[eE](.*)') AS DOUBLE), 0)"
    decimal_position = f"length(regexp_extract({text}, '([0-9]+)')) + {exponent}"
    num_digits = (
        f"CAST(greatest(0, least({decimal_position}, length({text}) + 20)) AS INT)"
    )
    return rf"""CASE
        WHEN CAST(try_cast({text} AS BIGINT) AS STRING) = {text} THEN {text}
        WHEN {text} RLIKE r'\A{NUMBER}\z' THEN concat({sign}, rpad({digits}, {num_digits}, '0'))
        END"""


def _parse_container(token: str, open_bracket: str, schema_ddl: str) -> str:
    """Parse an object or array into child tokens, or return null if it is another JSON type."""
    return f"IF(startswith({token}, '{open_bracket}'), from_json({token}, {string_literal(schema_ddl)}), NULL)"


def _convert_elements(tokens: str, element_type: DataType) -> str:
    failures = f"filter(items, (item, i) -> {_conversion_failed('item', 'converted[i]', element_type)})"
    return let(
        items=tokens,
        converted=f"transform(items, item -> {_convert_token('item', element_type)})",
        result=f"IF(array_size({failures}) = 0, converted, NULL)",
    )


def _convert_struct(token: str, schema: StructType) -> str:
    return let(
        tokens=_parse_container(token, "{", f"STRUCT<{_token_fields(schema)}>"),
        members=_convert_fields(schema),
        result=f"IF(tokens IS NULL OR {' OR '.join(map(_field_conversion_failed, schema))}, NULL, members)",
    )


def _convert_fields(schema: StructType) -> str:
    """Convert each field of the ``tokens`` struct to its type in ``schema``."""
    field_exprs = (
        f"{_convert_token(f'tokens.{name}', field.dataType)} AS {name}"
        for field, name in zip(schema, map(identifier, schema.fieldNames()))
    )
    return f"struct({', '.join(field_exprs)})"


def _field_conversion_failed(field: StructField) -> str:
    name = identifier(field.name)
    return _conversion_failed(f"tokens.{name}", f"members.{name}", field.dataType)


def _convert_map(token: str, value_type: DataType) -> str:
    # Entries are reversed so that a duplicate key resolves to its last value in the input.
    last_value = "element_at(pairs, CAST(array_position(pairs.key, name) AS INT)).value"
    return let(
        pairs=f"reverse(map_entries({_parse_container(token, '{', 'MAP<STRING, STRING>')}))",
        names="array_distinct(pairs.key)",
        result=f"map_from_arrays(names, {_convert_elements(f'transform(names, name -> {last_value})', value_type)})",
    )
