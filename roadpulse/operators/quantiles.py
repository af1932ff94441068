"""Compute exact quantiles for groups of any size.

Spark's ``percentile`` collects all distinct values of a group in one buffer. This module uses two
passes instead: the first builds a histogram with logarithmic buckets to locate the target ranks,
and the second ranks only the values in the buckets that contain them.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from roadpulse.functions.sql import any_of, comma_separated
from roadpulse.operators.frames import with_sql_columns, summarize
from roadpulse.operators.joins import look_up
from roadpulse.operators.series import Series
from roadpulse.sources.workspace import materialize

# Buckets are about 1.6% wide. All finite doubles fit in 91,000, and typical data in a few hundred.
_BUCKET = "floor(signum(value) * log1p(abs(value)) * 64)"


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_column: str, levels: Sequence[float]
) -> DataFrame:
    """Return one row per key and ``level``, with the group's ``size`` and its ``quantile``.

    The quantile is interpolated linearly at position ``level * (size - 1)`` of the sorted values.
    Keys and values must not be null. ``df`` is scanned twice, so materialize an expensive input.
    """
    # Use decimals so that integer positions stay exact; doubles would introduce rounding errors.
    decimal_levels = [f"CAST('{level}' AS DECIMAL(10, 9))" for level in levels]
    values_df = with_sql_columns(
        df.selectExpr(*keys, f"double({value_column}) AS value"), bucket=_BUCKET
    )
    bucket_keys = [*keys, "bucket"]

    key_window = f"PARTITION BY {comma_separated(keys)}"
    histogram_df = with_sql_columns(
        summarize(values_df, bucket_keys, held="count(*)"),
        size=f"sum(held) OVER ({key_window})",
        below=f"sum(held) OVER ({key_window} ORDER BY bucket) - held",
    )
    target_buckets_df = histogram_df.filter(
        any_of(
            f"{level} * (size - 1) > below - 1 AND {level} * (size - 1) < below + held"
            for level in decimal_levels
        )
    )

    candidates_df = look_up(values_df, materialize(target_buckets_df), bucket_keys)
    value_counts_df = materialize(
        summarize(
            candidates_df, [*bucket_keys, "size", "below", "value"], copies="count(*)"
        )
    )
    ranked_df = Series.of(value_counts_df, bucket_keys, ["value"]).running(
        value_counts_df, through=("sum", "copies")
    )
    positions_df = with_sql_columns(
        ranked_df.selectExpr(
            "*", f"explode(array({comma_separated(decimal_levels)})) AS level"
        ),
        position="level * (size - 1)",
    )
    bounds_df = summarize(
        positions_df,
        [*keys, "level", "size", "position"],
        low="min(value) FILTER (WHERE below + through > floor(position))",
        high="min(value) FILTER (WHERE below + through > ceil(position))",
    )
    return bounds_df.selectExpr(
        *keys,
        "double(level) AS level",
        "size",
        "low + double(position - floor(position)) * (high - low) AS quantile",
    )
