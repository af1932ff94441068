"""Streaming gap detection over each vehicle's time series of readings.

The state for each device and day is its list of gap-free time spans, so state size is bounded
regardless of the number of readings. Spans can be merged in any order, which lets each input
partition pre-aggregate its rows into spans before the shuffle. Each micro-batch upserts the spans
of the days that it changed.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from roadpulse.functions.clock import from_micros, to_micros
from roadpulse.operators.features import HAS_DEVICE_AND_TIME
from roadpulse.operators.frames import with_sql_columns
from roadpulse.sources.tables import BatchTable
from roadpulse.streaming.runner import (
    DEFAULT_TRIGGER,
    TriggerConfig,
    run_stateful_batches,
    stream_readings,
)

MIN_GAP_SECONDS = 120

_MICROS_PER_SECOND = 1_000_000
_MICROS_PER_DAY = 86_400 * _MICROS_PER_SECOND
_DEVICE_DAY_KEY = ("device_id", "day")
_SPANS_SCHEMA = "device_id string, day bigint, since bigint, until bigint"
_SPAN_STATE_SCHEMA = "since array<bigint>, until array<bigint>"
_COVERAGE_SCHEMA = f"device_id string, day bigint, {_SPAN_STATE_SCHEMA}"


def stream_gaps(
    spark: SparkSession,
    readings: str,
    gaps_path: str,
    checkpoint_dir: str,
    min_gap_seconds: int = MIN_GAP_SECONDS,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Track the gaps between each device's readings, closing them as late data arrives.

    See ``current_gaps``.
    """
    min_gap = min_gap_seconds * _MICROS_PER_SECOND
    readings_df = stream_readings(spark, readings, pace).where(HAS_DEVICE_AND_TIME)
    timestamps_df = readings_df.selectExpr(
        "device_id", f"{to_micros('date_time')} AS moment"
    )
    updates_df = (
        timestamps_df.mapInPandas(
            partial(_compute_partition_spans, min_gap), _SPANS_SCHEMA
        )
        .groupBy(*_DEVICE_DAY_KEY)
        .applyInPandasWithState(
            lambda key, frames, state: _merge_spans(min_gap, key, frames, state),
            _COVERAGE_SCHEMA,
            _SPAN_STATE_SCHEMA,
            "update",
            GroupStateTimeout.NoTimeout,
        )
    )
    upsert_batch = partial(
        _get_coverage_table(spark, gaps_path).upsert, key=_DEVICE_DAY_KEY
    )
    return run_stateful_batches(
        with_sql_columns(updates_df, min_gap=f"{min_gap}L"),
        upsert_batch,
        checkpoint_dir,
        pace,
    )


def current_gaps(spark: SparkSession, gaps_path: str) -> DataFrame:
    """Return the gaps detected by ``stream_gaps`` that late readings have not closed."""
    coverage_df = with_sql_columns(
        _get_coverage_table(spark, gaps_path).latest(_DEVICE_DAY_KEY),
        before="lag(element_at(until, -1)) OVER (PARTITION BY device_id ORDER BY day)",
    )
    gap_bounds_expr = (
        "inline(arrays_zip(array(before) || until, since)) AS (opens, closes)"
    )
    candidate_gaps_df = coverage_df.selectExpr("device_id", "min_gap", gap_bounds_expr)
    return candidate_gaps_df.where("closes - opens >= min_gap").selectExpr(
        "device_id",
        f"{from_micros('opens')} AS gap_start",
        f"{from_micros('closes')} AS gap_end",
        f"(closes - opens) div {60 * _MICROS_PER_SECOND} - 1 AS missed_readings",
    )


def _get_coverage_table(spark: SparkSession, gaps_path: str) -> BatchTable:
    return BatchTable(spark, gaps_path, f"{_COVERAGE_SCHEMA}, min_gap bigint")


def _compute_partition_spans(
    min_gap: int, frames: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    for pdf in frames:
        sorted_pdf = pdf.sort_values(["device_id", "moment"])
        device_ids = sorted_pdf["device_id"].to_numpy()
        timestamps = sorted_pdf["moment"].to_numpy()
        days = timestamps // _MICROS_PER_DAY
        is_boundary = (
            (device_ids[1:] != device_ids[:-1])
            | (np.diff(days) > 0)
            | (np.diff(timestamps) >= min_gap)
        )
        is_start = np.r_[True, is_boundary]
        is_end = np.r_[is_boundary, True]
        key_columns = {"device_id": device_ids[is_start], "day": days[is_start]}
        yield pd.DataFrame(
            {**key_columns, "since": timestamps[is_start], "until": timestamps[is_end]}
        )


def _merge_spans(
    min_gap: int,
    key: tuple[str, int],
    frames: Iterator[pd.DataFrame],
    state: GroupState,
) -> Iterator[pd.DataFrame]:
    previous_spans = tuple(map(list, state.getOption or ([], [])))
    starts, ends = (np.array(bounds, np.int64) for bounds in previous_spans)
    for spans_pdf in frames:
        # With starts and ends sorted separately, a gap lies between an end and the next start.
        starts = np.sort(np.concatenate([starts, spans_pdf["since"]]))
        ends = np.sort(np.concatenate([ends, spans_pdf["until"]]))
        is_gap = starts[1:] - ends[:-1] >= min_gap
        starts = starts[np.r_[True, is_gap]]
        ends = ends[np.r_[is_gap, True]]
    merged_spans = (starts.tolist(), ends.tolist())
    if merged_spans != previous_spans:
        state.update(merged_spans)
        yield pd.DataFrame(
            [(*key, *merged_spans)], columns=[*_DEVICE_DAY_KEY, "since", "until"]
        )
