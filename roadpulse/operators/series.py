"""Ordered window operations that stay parallel under key skew.

A standard window sends all rows of a key to one task, and every unconfigured device reports under
the same id. ``Series.of`` samples the table to detect such hot keys and picks range boundaries in
their sort order. The boundaries split a hot key into slices, and windows run per slice. Each slice
receives the state it needs from preceding slices: their last rows for a lookback, or their partial
aggregates for a running aggregate.

Sampling affects only the boundaries, so results are exact. Other keys are not split, and without a
hot key the plan is a standard window. The task count scales with the table to bound task size.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from roadpulse.functions.sql import comma_separated, struct
from roadpulse.operators.frames import (
    with_sql_columns,
    repartition_for_tasks,
    get_last_n_per_key,
    get_shuffle_partitions,
    summarize,
    compute_task_count,
)
from roadpulse.sources.workspace import materialize

# Spark config key and default for the minimum slice size that justifies a separate task.
MIN_SLICE_ROWS = "spark.roadpulse.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 20_000

# Limits the data that this module collects or broadcasts, which is one row per slice.
MAX_SLICES = 20_000

_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 32
_SLICE = "_slice"
# Non-hot keys have the constant slice -1, so this filter lets Spark prune their scan from the plan.
_IS_SLICED = f"{_SLICE} >= 0"
_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


class _RunningAggregate(NamedTuple):
    """SQL templates to aggregate ordered rows, aggregate an unordered slice, and merge two results."""

    ordered: str
    unordered: str
    merged: str


_RUNNING_AGGREGATES = {
    "sum": _RunningAggregate(
        "sum({value})", "sum({value})", "coalesce({own} + {earlier}, {own}, {earlier})"
    ),
    "min": _RunningAggregate("min({value})", "min({value})", "least({own}, {earlier})"),
    "max": _RunningAggregate(
        "max({value})", "max({value})", "greatest({own}, {earlier})"
    ),
    "last": _RunningAggregate(
        "last({value}, true)",
        "max_by({value}, {position}) FILTER (WHERE ({value}) IS NOT NULL)",
        "coalesce({own}, {earlier})",
    ),
}


@dataclass(frozen=True)
class Series:
    """A skew-aware window over ``keys``, sorted by ascending ``order``, which must be unique per key."""

    keys: Sequence[str]
    order: Sequence[str]
    is_hot: str | None = None
    slice_no: Column | None = None
    tasks: int = 0

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> Series:
        """Build a ``Series`` by sampling ``rows`` for hot keys and slice boundaries.

        The result is valid for any DataFrame with these columns, so pass the cheapest one with a
        similar distribution, such as the source table.
        """
        row_count = rows.count()
        num_tasks = compute_task_count(rows.sparkSession, row_count)
        num_slices = _compute_slice_count(rows.sparkSession, row_count, num_tasks)
        if num_slices < 2:
            return cls(keys, order, tasks=num_tasks)
        key_hash = f"xxhash64({comma_separated(keys)})"
        sort_key = struct([f"{key_hash} AS _key", *order])
        samples_per_slice = min(_SAMPLES_PER_SLICE, row_count // num_slices)
        sample_df = rows.sample(
            num_slices * samples_per_slice / row_count, seed=0
        ).selectExpr(f"{sort_key} AS point")
        boundary_rows = (
            with_sql_columns(
                sample_df,
                place="row_number() OVER (PARTITION BY point._key ORDER BY point)",
            )
            .filter(f"place % {samples_per_slice} = 0")
            .select("point._key", F.to_json("point", _JSON_OPTIONS))
            .collect()
        )
        if not boundary_rows:
            return cls(keys, order, tasks=num_tasks)
        hot_keys, json_boundaries = zip(*boundary_rows)
        is_hot = f"{key_hash} IN ({comma_separated(f'{hot_key}L' for hot_key in sorted(set(hot_keys)))})"
        boundaries_type = ArrayType(sample_df.schema["point"].dataType)
        boundaries = F.from_json(
            F.lit(f"[{comma_separated(json_boundaries)}]"),
            boundaries_type,
            _JSON_OPTIONS,
        )
        slice_no = _count_at_most(
            F.sort_array(boundaries), len(json_boundaries), F.expr(sort_key)
        )
        return cls(
            keys,
            order,
            is_hot,
            F.when(F.expr(is_hot), slice_no).otherwise(0),
            num_tasks,
        )

    def look_back(
        self,
        rows: DataFrame,
        max_lag: int,
        build_columns: Callable[[str], Mapping[str, str]],
    ) -> DataFrame:
        """Add window columns that read at most ``max_lag`` rows before the current one.

        ``build_columns`` takes the window's ``PARTITION BY ... ORDER BY ...`` clause and returns
        SQL expressions keyed by column name.
        """
        return self._look_back(self._sliced(rows), max_lag, build_columns).drop(_SLICE)

    def previous(self, rows: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Add a ``previous`` struct with the preceding row's ``columns``; null for a key's first row."""
        return self._previous(self._sliced(rows), columns).drop(_SLICE)

    def running(self, rows: DataFrame, /, **aggregations: tuple[str, str]) -> DataFrame:
        """Add running aggregates up to the current row, given as ``name=(function, expression)``.

        Supported functions are ``sum``, ``min``, ``max`` and ``last``. All of them ignore nulls.
        """
        return self._running(self._sliced(rows), aggregations).drop(_SLICE)

    def with_highest(
        self, rows: DataFrame, rank_columns: Sequence[str], n: int
    ) -> DataFrame:
        """Sort rows for a stateful scan that tracks each key's top ``n`` rows by ``rank_columns``.

        Rows with the same key and ``slice_no`` are contiguous within one partition. Each slice
        starts with copies of the top rows from the preceding slices, flagged with ``is_lent``.
        """
        padded_df = with_sql_columns(self._sliced(rows), is_lent="false")
        if self.is_hot:
            key_window = f"PARTITION BY {comma_separated(self.keys)}"
            higher_ranked_window = (
                f"{key_window} ORDER BY {comma_separated(f'{column} DESC' for column in rank_columns)}"
                " ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
            )
            top_n_df = get_last_n_per_key(
                padded_df.filter(_IS_SLICED), self._groups, rank_columns, n
            )
            top_n_df = with_sql_columns(
                top_n_df, _until="0", _end=f"max({_SLICE}) OVER ({key_window})"
            )
            # After k iterations, ``_until`` is the slice in which a row is outranked for the kth time.
            for _ in range(n):
                outranked_slice = (
                    f"min(greatest({_SLICE}, _until)) OVER ({higher_ranked_window})"
                )
                top_n_df = with_sql_columns(
                    top_n_df, _until=f"coalesce({outranked_slice}, _end)"
                )
            padded_df = padded_df.union(
                with_sql_columns(
                    _replicate_to_later_slices(top_n_df), is_lent="true"
                ).select(padded_df.columns)
            )
        partitioned_df = repartition_for_tasks(
            padded_df.repartition(*self._groups), self._groups, self.tasks
        )
        sorted_df = partitioned_df.sortWithinPartitions(*self._groups, *self.order)
        return with_sql_columns(
            sorted_df, slice_no=_SLICE if self.is_hot else "-1"
        ).drop(_SLICE)

    def numbered(self, rows: DataFrame, output_column: str) -> DataFrame:
        """Add a 1-based row number within each key."""
        return self.running(rows, **{output_column: ("sum", "1")})

    def runs(
        self,
        rows: DataFrame,
        lag_columns: Sequence[str],
        start_condition: str,
        /,
        **opening: str,
    ) -> DataFrame:
        """Split each key's rows into consecutive runs, numbered from 1 by ``run_no``.

        A run starts at a key's first row and wherever ``start_condition`` is true. The condition
        can read the preceding row's ``lag_columns`` from ``previous``. Each ``opening`` column
        holds its expression's value at the first row of the run.
        """
        lagged_df = self._previous(self._sliced(rows), lag_columns)
        is_run_start = f"(previous IS NULL OR {start_condition})"
        aggregations = {
            name: ("last", f"IF({is_run_start}, {sql}, NULL)")
            for name, sql in opening.items()
        }
        aggregations["run_no"] = ("sum", f"IF({is_run_start}, 1, 0)")
        return self._running(lagged_df, aggregations).drop(_SLICE)

    def distinct(self, rows: DataFrame) -> DataFrame:
        """Deduplicate rows, sharing the next window's shuffle unless there is a hot key."""
        if self.is_hot:
            return repartition_for_tasks(
                rows, [*self.keys, *self.order], self.tasks
            ).distinct()
        return repartition_for_tasks(
            rows.repartition(*self.keys), self.keys, self.tasks
        ).distinct()

    @property
    def _groups(self) -> list[str]:
        return [*self.keys, _SLICE] if self.is_hot else list(self.keys)

    @property
    def _window(self) -> str:
        return f"PARTITION BY {comma_separated(self._groups)} ORDER BY {comma_separated(self.order)}"

    def _windowed(self, sliced_df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
        return with_sql_columns(
            repartition_for_tasks(sliced_df, self._groups, self.tasks), **columns
        )

    def _sliced(self, rows: DataFrame) -> DataFrame:
        """Add the slice number. Hot-key rows are materialized because several steps read them."""
        if not self.is_hot:
            return rows
        hot_df = materialize(rows.filter(self.is_hot).withColumn(_SLICE, self.slice_no))
        return with_sql_columns(
            rows.filter(f"NOT {self.is_hot}"), **{_SLICE: "-1"}
        ).unionByName(hot_df)

    def _previous(self, sliced_df: DataFrame, columns: Sequence[str]) -> DataFrame:
        return self._look_back(
            sliced_df,
            1,
            lambda window: {"previous": f"lag({struct(columns)}) OVER ({window})"},
        )

    def _look_back(
        self,
        sliced_df: DataFrame,
        max_lag: int,
        build_columns: Callable[[str], Mapping[str, str]],
    ) -> DataFrame:
        if not self.is_hot:
            return self._windowed(sliced_df, build_columns(self._window))
        # A slice may have fewer than ``max_lag`` rows, so a row can be copied to several later slices.
        key_window = f"PARTITION BY {comma_separated(self.keys)} ORDER BY {comma_separated(self.order)}"
        lookahead_frame = f"ROWS BETWEEN CURRENT ROW AND {max_lag} FOLLOWING"
        overlap_df = with_sql_columns(
            get_last_n_per_key(
                sliced_df.filter(_IS_SLICED), self._groups, self.order, max_lag
            ),
            _until=f"max({_SLICE}) OVER ({key_window} {lookahead_frame})",
        )
        padded_df = sliced_df.unionByName(
            _replicate_to_later_slices(overlap_df), allowMissingColumns=True
        )
        return (
            self._windowed(padded_df, build_columns(self._window))
            .filter("_until IS NULL")
            .drop("_until")
        )

    def _running(
        self, sliced_df: DataFrame, aggregations: Mapping[str, tuple[str, str]]
    ) -> DataFrame:
        running_window = f"{self._window} ROWS UNBOUNDED PRECEDING"
        prior_slices_window = (
            f"PARTITION BY {comma_separated(self.keys)} ORDER BY {_SLICE}"
            " ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        )
        local_exprs = {}
        slice_totals = {}
        prefix_exprs = []
        merge_exprs = {}
        for name, (function_name, value) in aggregations.items():
            aggregate = _RUNNING_AGGREGATES[function_name]
            prefix_column = f"_earlier_{name}"
            local_exprs[name] = (
                f"{aggregate.ordered.format(value=value)} OVER ({running_window})"
            )
            slice_totals[prefix_column] = aggregate.unordered.format(
                value=value, position=struct(self.order)
            )
            prefix_exprs.append(
                f"{aggregate.ordered.format(value=prefix_column)} OVER ({prior_slices_window}) AS {prefix_column}"
            )
            merge_exprs[name] = aggregate.merged.format(own=name, earlier=prefix_column)
        windowed_df = self._windowed(sliced_df, local_exprs)
        if not self.is_hot:
            return windowed_df
        join_key = struct(self._groups)
        prefix_df = summarize(
            sliced_df.filter(_IS_SLICED), self._groups, **slice_totals
        ).selectExpr(f"{join_key} AS _group", *prefix_exprs)
        joined_df = windowed_df.join(
            F.broadcast(prefix_df), F.expr(f"{join_key} = _group"), "left"
        )
        return with_sql_columns(joined_df, **merge_exprs).drop("_group", *slice_totals)


def _replicate_to_later_slices(rows: DataFrame) -> DataFrame:
    """Copy each row to every later slice, up to and including slice ``_until``."""
    target_slices = f"explode(sequence({_SLICE} + 1, _until))"
    return with_sql_columns(
        rows.filter(f"_until > {_SLICE}"), **{_SLICE: target_slices}
    )


def _compute_slice_count(spark: SparkSession, row_count: int, num_tasks: int) -> int:
    """Return the number of slices for ``row_count`` rows, assuming they all share one key."""
    min_rows = int(spark.conf.get(MIN_SLICE_ROWS, str(DEFAULT_MIN_SLICE_ROWS)))
    target_slice_count = _SLICES_PER_PARTITION * max(
        get_shuffle_partitions(spark), num_tasks
    )
    return min(target_slice_count, MAX_SLICES, row_count // min_rows)


def _count_at_most(sorted_array: Column, length: int, value: Column) -> Column:
    """Count the elements of a sorted array that are at most ``value``, using binary search."""
    steps = F.lit([1 << bit for bit in reversed(range(length.bit_length()))])
    return F.aggregate(
        steps,
        F.lit(0),
        lambda acc, step: F.when(
            F.get(sorted_array, acc + step - 1) <= value, acc + step
        ).otherwise(acc),
    )
