"""Pure-Python reference decoder for single record values, used to verify the Spark decoder."""

import json
import re
from datetime import UTC, datetime, timedelta
from decimal import Decimal

from tests.samples import EPOCH

RATING_SCHEMA = {"movieId": int, "rating": float, "movie": str, "time": datetime}
VIEWING_SCHEMA = {
    "movieId": int,
    "client": {"app": str, "build": int},
    "tags": [str],
    "aspects": (str, float),
    "watchedAt": datetime,
}

_NUMBER_PATTERN = r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?"


def decode(value: bytes | None, schema: dict) -> tuple[dict | None, str | None]:
    """Decode a JSON record value against the schema and return (payload, error code)."""
    if value is None:
        return None, None
    try:
        text = value.decode("utf-8", "replace")
        document = json.loads(
            text, parse_int=str, parse_float=str, parse_constant=_reject_value
        )
    except ValueError:
        return None, "not_json_object"
    if not isinstance(document, dict):
        return None, None if document is None else "not_json_object"
    payload = {}
    for name, data_type in schema.items():
        try:
            payload[name] = _convert(document.get(name), data_type)
        except (ValueError, OverflowError):
            return None, "bad_" + re.sub("([A-Z])", r"_\1", name).lower()
    return payload, None


def _reject_value(value):
    raise ValueError(value)


def _convert(value, data_type):
    match data_type, value:
        case _, None:
            return None
        case dict(), dict():
            return {
                name: _convert(value.get(name), field_type)
                for name, field_type in data_type.items()
            }
        case tuple(), dict():
            return sorted(
                (key, _convert(item, data_type[1])) for key, item in value.items()
            )
        case list(), list():
            return [_convert(item, data_type[0]) for item in value]
        case type(), bool():
            return _parse_scalar(json.dumps(value), data_type)
        case type(), str():
            return _parse_scalar(value, data_type)
    return _reject_value(value)


def _parse_scalar(text: str, data_type: type):
    if data_type is str:
        return text
    if text == "":
        return None
    if data_type is float and re.fullmatch(f"{_NUMBER_PATTERN}|NaN|-?Infinity", text):
        return float(text)
    if (
        data_type is int
        and re.fullmatch(_NUMBER_PATTERN, text)
        and -(2**63) - 1 < Decimal(text) < 2**63
    ):
        return int(Decimal(text))
    if data_type is datetime and re.fullmatch("-?(0|[1-9][0-9]*)", text):
        return EPOCH + timedelta(milliseconds=int(text))
    if data_type is datetime and re.fullmatch(
        r"\d\d-\d\d-\d{4} \d\d:\d\d:\d\d", text, re.ASCII
    ):
        day, month, year, hour, minute, second = map(int, re.split("[- :]", text))
        return datetime(
            year, month, day, 0 if hour == 12 else hour, minute, second, tzinfo=UTC
        )
    return _reject_value(text)
