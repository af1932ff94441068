"""Assign globally ordered ids and row numbers without a single-partition window."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.sql import comma_separated
from roadpulse.operators.frames import with_sql_columns
from roadpulse.sources.workspace import materialize

# ``monotonically_increasing_id`` stores the row index within a partition in its lowest 33 bits.
_ROW_IN_PARTITION = f"(monotonically_increasing_id() & {2**33 - 1})"


def with_increasing_ids(
    df: DataFrame, id_column: str, order: Sequence[str], after: int
) -> DataFrame:
    """Add unique ids above ``after``, increasing by the unique sort key ``order``. Gaps may occur."""
    return with_sql_columns(
        _range_partition_and_sort(df, order),
        **{id_column: f"monotonically_increasing_id() + {after + 1}"},
    )


def with_row_numbers(df: DataFrame, order: Sequence[str]) -> tuple[DataFrame, int]:
    """Add a consecutive, 1-based ``row_no`` by the unique sort key ``order``.

    Returns the DataFrame and its row count. The DataFrame is materialized and sorted both across
    and within partitions.
    """
    partitioned_df = materialize(
        with_sql_columns(
            _range_partition_and_sort(df, order),
            _part="spark_partition_id()",
            row_no=_ROW_IN_PARTITION,
        )
    )
    partition_sizes = dict(partitioned_df.groupBy("_part").count().collect())
    counts = (
        partition_sizes.get(partition_id, 0)
        for partition_id in range(max(partition_sizes, default=0))
    )
    offsets = comma_separated(f"{offset}L" for offset in accumulate(counts, initial=1))
    numbered_df = with_sql_columns(
        partitioned_df, row_no=f"row_no + array({offsets})[_part]"
    ).drop("_part")
    return numbered_df, sum(partition_sizes.values())


def _range_partition_and_sort(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition and sort, nulls last. Using the full sort key distributes hot keys evenly."""
    sort_columns = [F.asc_nulls_last(column) for column in order]
    return df.repartitionByRange(*sort_columns).sortWithinPartitions(*sort_columns)
