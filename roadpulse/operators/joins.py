"""Skew-aware joins against lookup tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.operators.frames import repartition_for_tasks
from roadpulse.operators.series import Series

# Spark config key and default for the maximum number of lookup rows to broadcast.
MAX_BROADCAST_ROWS = "spark.roadpulse.maxBroadcastRows"
DEFAULT_MAX_BROADCAST_ROWS = 500_000


def look_up(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner- or left-join ``rows`` to a narrow ``lookup_df`` that has few rows per join key.

    The lookup table is counted first, so materialize it if it is expensive to compute. A small
    table is broadcast in full. Otherwise only its hot-key rows are broadcast, provided they fit
    within the limit, and the rest use a shuffle join.
    """
    keys = list(keys)
    broadcast_limit = rows.sparkSession.conf.get(
        MAX_BROADCAST_ROWS, str(DEFAULT_MAX_BROADCAST_ROWS)
    )
    if lookup_df.count() <= int(broadcast_limit):
        return rows.join(F.broadcast(lookup_df), keys, how)
    series = Series.of(rows, keys, order=[])
    is_hot = series.is_hot
    if not is_hot:
        return repartition_for_tasks(rows, keys, series.tasks).join(
            lookup_df, keys, how
        )
    if lookup_df.filter(is_hot).count() > int(broadcast_limit):
        return rows.join(lookup_df, keys, how)
    hot_joined_df = rows.filter(is_hot).join(
        F.broadcast(lookup_df.filter(is_hot)), keys, how
    )
    non_hot_df = repartition_for_tasks(rows.filter(f"NOT {is_hot}"), keys, series.tasks)
    return non_hot_df.join(lookup_df, keys, how).unionByName(hot_joined_df)
