"""Strict parsers for string fields. Values that do not fully match the format become null.

Spark's casts and JSON parser are lenient: they accept ``60001`` as a year and ``1e3`` as a number,
and ignore text after a JSON value. Each parser therefore validates the format before converting.
"""

from roadpulse.functions.sql import quote

ASCII_WHITE_SPACE = " \t\r\n\v\f"

_JSON_SPACE = r"[ \t\r\n]*+"
_JSON_STRING = (
    r'"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"' + _JSON_SPACE
)
# Possessive quantifiers keep matching iterative, so long payloads cannot overflow the stack.
_JSON_STRING_ARRAY = (
    rf"{_JSON_SPACE}\[{_JSON_SPACE}"
    rf"(?:{_JSON_STRING}(?:,{_JSON_SPACE}{_JSON_STRING})*+)?+\]{_JSON_SPACE}"
)


def matches_pattern(text: str, pattern: str) -> str:
    """Check whether the entire string matches the regex."""
    anchored_pattern = rf"\A(?:{pattern})\z"
    return f"regexp_like({text}, {quote(anchored_pattern)})"


def trim_whitespace(text: str) -> str:
    """Trim leading and trailing ASCII whitespace."""
    return f"btrim({text}, {quote(ASCII_WHITE_SPACE)})"


def parse_id(text: str) -> str:
    """Parse an ID of 1 to 18 digits as a BIGINT."""
    return _value_if_matches(text, "[0-9]{1,18}", f"try_cast({text} AS BIGINT)")


def parse_sensor(text: str) -> str:
    """Parse a sensor value of 1 to 9 digits, with an optional minus sign, as an INT."""
    return _value_if_matches(text, "-?[0-9]{1,9}", f"try_cast({text} AS INT)")


def parse_coordinate(text: str) -> str:
    """Parse a decimal number, with an optional minus sign and fractional part, as a DOUBLE."""
    return _value_if_matches(
        text, r"-?[0-9]+(\.[0-9]+)?", f"try_cast({text} AS DOUBLE)"
    )


def parse_satellite_time(text: str) -> str:
    """Parse a valid ``yyyyMMddHHmmss`` with up to 3 fractional digits. Uptimes become null."""
    iso_timestamp = (
        f"concat(substr({text}, 1, 4), '-', substr({text}, 5, 2), '-', substr({text}, 7, 2), ' ',"
        f" substr({text}, 9, 2), ':', substr({text}, 11, 2), ':', substr({text}, 13))"
    )
    return _value_if_matches(
        text,
        r"(?!0000)[0-9]{14}(\.[0-9]{1,3})?",
        f"try_cast({iso_timestamp} AS TIMESTAMP_NTZ)",
    )


def parse_time(text: str) -> str:
    """Parse a valid ``yyyy-MM-dd HH:mm:ss`` (space or T separator, up to 6 fractional digits)."""
    pattern = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?"
    return _value_if_matches(text, pattern, f"try_cast({text} AS TIMESTAMP_NTZ)")


def parse_string_array(text: str) -> str:
    """Parse a strictly valid JSON array that contains only strings."""
    return _value_if_matches(
        text, _JSON_STRING_ARRAY, f"from_json({text}, 'array<string>')"
    )


def _value_if_matches(text: str, pattern: str, value: str) -> str:
    return f"IF({matches_pattern(text, pattern)}, {value}, NULL)"
