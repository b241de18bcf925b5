"""UTC date and time arithmetic, and timestamp parsing for rating records."""

from reeltally.functions.sql import string_literal

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# Producers use a 12-hour clock with no AM/PM marker, so PM times are parsed 12 hours early.
WIRE_TIME_PATTERN = "dd-MM-yyyy hh:mm:ss"
WIRE_TIME_REGEX = r"\d\d-\d\d-(?!0000)\d{4} (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"

_INTEGER_REGEX = r"\A-?(?:0|[1-9]\d*)\z"
# Supported range in epoch milliseconds: the start of year 1 to the end of year 9999.
_FIRST_MILLIS = -62_135_596_800_000
_LAST_MILLIS = 253_402_300_799_999


def floor_div(dividend: str, divisor: int) -> str:
    """Divide two integers, rounding toward negative infinity."""
    return f"((({dividend}) - pmod({dividend}, {divisor}L)) DIV {divisor}L)"


def window_index(timestamp: str, window_seconds: int) -> str:
    """Return the index of the epoch-aligned, half-open window containing the timestamp."""
    return floor_div(f"unix_micros({timestamp})", window_seconds * MICROS_PER_SECOND)


def window_start(timestamp: str, window_seconds: int) -> str:
    """Return the start of the epoch-aligned, half-open window containing the timestamp."""
    return f"timestamp_seconds({window_index(timestamp, window_seconds)} * {window_seconds})"


def utc_day(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return (
        f"date_from_unix_date(CAST({window_index(timestamp, SECONDS_PER_DAY)} AS INT))"
    )


def day_start(date: str) -> str:
    """Return the timestamp at the start of a UTC date."""
    return f"timestamp_seconds(unix_date({date}) * {SECONDS_PER_DAY}L)"


def add_seconds(timestamp: str, seconds: int | str) -> str:
    """Add elapsed seconds to a timestamp. Unlike an interval, this ignores daylight saving time."""
    return f"timestamp_micros(unix_micros({timestamp}) + ({seconds}) * {MICROS_PER_SECOND}L)"


def timestamp_literal(micros: int | None) -> str:
    """Build a timestamp literal from epoch microseconds, or a typed null for ``None``."""
    return (
        "CAST(NULL AS TIMESTAMP)" if micros is None else f"timestamp_micros({micros}L)"
    )


def millis_between(start: str, end: str) -> str:
    """Return ``end - start`` in milliseconds, rounded down."""
    return floor_div(f"unix_micros({end}) - unix_micros({start})", 1000)


def is_valid_event_time(timestamp: str) -> str:
    """Check that an event time is non-null and not before the Unix epoch."""
    return f"({timestamp} >= timestamp_seconds(0))"


def parse_wire_time(text: str) -> str:
    """Parse a wire-format datetime or integer epoch milliseconds, returning null otherwise."""
    is_datetime = rf"{text} RLIKE r'\A{WIRE_TIME_REGEX}\z'"
    return f"IF({is_datetime}, {parse_date_text(text)}, {_parse_millis(text)})"


def parse_time(text: str, pattern: str) -> str:
    """Parse a UTC datetime with a Spark pattern, then try integer epoch millis, else return null."""
    utc_timestamp = (
        f"try_to_timestamp(concat({text}, ' Z'), {string_literal(pattern + ' X')})"
    )
    return f"coalesce({utc_timestamp}, {_parse_millis(text)})"


def _parse_millis(text: str) -> str:
    millis = f"try_cast({text} AS BIGINT)"
    in_range = f"{millis} >= {_FIRST_MILLIS} AND {millis} <= {_LAST_MILLIS}"
    return f"IF({text} RLIKE r'{_INTEGER_REGEX}' AND {in_range}, timestamp_millis({millis}), NULL)"


def parse_date_text(text: str) -> str:
    """Parse a UTC datetime matching ``WIRE_TIME_REGEX``, returning null for an invalid date.

    Hour 12 is parsed as 00, as on a 12-hour clock. All other hours are unchanged.
    """
    date = f"concat(substr({text}, 7, 4), substr({text}, 3, 4), substr({text}, 1, 2))"
    hour, minute, second = (
        f"try_cast(substr({text}, {pos}, 2) AS INT)" for pos in (12, 15, 18)
    )
    second_of_day = (
        f"IF(contains({text}, ' 12:'), 0, {hour}) * 3600 + {minute} * 60 + {second}"
    )
    return f"timestamp_seconds(unix_date(try_cast({date} AS DATE)) * {SECONDS_PER_DAY}L + {second_of_day})"


def has_ambiguous_hour(text: str) -> str:
    """Check whether a datetime string has an hour from 01 to 12, which could be AM or PM."""
    return f"({text} RLIKE ' (0[1-9]|1[0-2]):')"
