"""Helpers for building SQL expression strings from Python values."""

from collections.abc import Iterable


def quote(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def double_literal(number: float) -> str:
    """Format ``number`` as a full-precision double literal."""
    return f"double('{float(number)!r}')"


def comma_separated(expressions: Iterable[str]) -> str:
    """Join the expressions into an argument list."""
    return ", ".join(expressions)


def struct(expressions: Iterable[str]) -> str:
    """Wrap the expressions in a struct, which compares field by field."""
    return f"struct({comma_separated(expressions)})"


def all_of(conditions: Iterable[str]) -> str:
    """Combine the conditions with AND."""
    return "(" + " AND ".join(conditions) + ")"


def any_of(conditions: Iterable[str]) -> str:
    """Combine the conditions with OR."""
    return "(" + " OR ".join(conditions) + ")"


def all_not_null(columns: Iterable[str]) -> str:
    """Check that all of the columns are non-null."""
    return all_of(f"{column} IS NOT NULL" for column in columns)
