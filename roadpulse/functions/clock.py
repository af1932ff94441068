"""SQL expressions for ``TIMESTAMP_NTZ`` arithmetic.

``timestampdiff``, ``date_trunc`` and ``unix_micros`` use the session time zone and can be off by
an hour around daylight saving transitions. These expressions are independent of the time zone.
"""

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def seconds_between(start: str, end: str) -> str:
    """Return ``end`` minus ``start`` in fractional seconds."""
    return f"double(CAST({end} - {start} AS DECIMAL(19, 6)))"


def to_micros(timestamp: str) -> str:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return f"bigint(CAST({timestamp} - {_EPOCH} AS DECIMAL(19, 6)) * 1000000)"


def from_micros(micros: str) -> str:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return f"({_EPOCH} + INTERVAL '0.000001' SECOND * {micros})"


def truncate_to_hour(timestamp: str) -> str:
    """Truncate a timestamp to the start of its hour."""
    return f"make_timestamp_ntz(year({timestamp}), month({timestamp}), day({timestamp}), hour({timestamp}), 0, 0)"


def week_start(timestamp: str) -> str:
    """Return the date of the Monday that starts the timestamp's week."""
    return f"date_sub(date({timestamp}), weekday({timestamp}))"
