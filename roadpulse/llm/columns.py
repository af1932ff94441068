"""Column expressions shared by the text operators."""

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def coalesce_empty(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def utf8_bytes(column: str) -> Column:
    """Cast a string column to binary, treating null as empty."""
    return coalesce_empty(column).cast("binary")


def split_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def count_words(column: str) -> Column:
    return F.size(split_words(coalesce_empty(column))).cast("long")


def digest(value: Column) -> Column:
    """Hash a string or binary value to a 16-byte join or grouping key (truncated SHA-256)."""
    return F.substring(F.unhex(F.sha2(value, 256)), 1, 16)


def integer_divide(dividend: Column, divisor: int) -> Column:
    """Perform integer division, which unlike ``/`` stays exact above 2**53."""
    return F.call_function("div", dividend, F.lit(divisor))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    The optimizer would otherwise inline a projected column into an array lambda and re-evaluate it
    for every element.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]


def pack_row(df: DataFrame, without: Collection[str] = ()) -> Column:
    """Pack the columns of ``df`` into a ``row`` struct to avoid name collisions in an operator.

    ``without`` lists the operator's output columns, which replace input columns of the same name.
    """
    passthrough_cols = (name for name in df.columns if name.lower() not in without)
    return F.struct(
        *("`" + name.replace("`", "``") + "`" for name in passthrough_cols)
    ).alias("row")
