"""Build scoring features from each device's tail, a short array of its most recent readings.

A tail is cheap to update incrementally, even when rows arrive out of order, and nearly always
contains the device's latest complete reading. When the tail is insufficient, the lookup falls
back to the full history.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from roadpulse.functions.sql import all_not_null, struct
from roadpulse.operators.features import (
    CALENDAR_FEATURES,
    HAS_DEVICE_AND_TIME,
    LAGS,
    ROLLING_MEAN,
    ROLLING_ROWS,
    TIME_ORDER,
)
from roadpulse.operators.frames import (
    with_sql_columns,
    get_last_n_per_key,
    summarize,
    replace_nan_with_null,
)
from roadpulse.operators.joins import look_up
from roadpulse.operators.series import Series
from roadpulse.schemas import POSITION, SENSORS
from roadpulse.sources.workspace import materialize

TAIL_ROWS = 16

# Time and id come first so that these structs sort in time-series order.
TAIL_COLUMNS = (*TIME_ORDER, *SENSORS, *POSITION)
READING_STRUCT = struct(TAIL_COLUMNS)


def latest_n_expr(readings_expr: str, n: int) -> str:
    """Return a SQL expression for the ``n`` most recent readings in an array, newest first."""
    return f"slice(sort_array({readings_expr}, false), 1, {n})"


def prepare_series_rows(readings_df: DataFrame) -> DataFrame:
    """Keep readings that have a device and timestamp, and replace NaN coordinates with nulls."""
    return replace_nan_with_null(readings_df.filter(HAS_DEVICE_AND_TIME))


def get_latest_features(
    readings_df: DataFrame, include_current: bool = True
) -> DataFrame:
    """Return features for each device's latest complete reading, which may not be its newest row."""
    prepared_df = prepare_series_rows(readings_df)
    latest_df = get_latest_readings(prepared_df, lambda: prepared_df)
    return features_from_history(latest_df, ["device_id"], include_current)


def get_latest_readings(
    recent_df: DataFrame, load_full_history: Callable[[], DataFrame]
) -> DataFrame:
    """Return the latest complete ``reading`` (or null) and its ``history`` per device in ``recent_df``.

    ``recent_df`` must contain at least each device's tail. ``load_full_history`` is used only for
    devices that cannot be resolved from their tail.
    """
    devices_df = materialize(
        find_latest_in_tail(collect_tails(recent_df, ["device_id"]))
    )
    resolved_df = devices_df.filter("decided").drop("decided")
    unresolved_df = devices_df.filter("NOT decided").select("device_id")
    if unresolved_df.isEmpty():
        return resolved_df
    fallback_df = find_latest_in_history(
        look_up(load_full_history(), unresolved_df, ["device_id"]), ["device_id"]
    )
    return resolved_df.unionByName(unresolved_df.join(fallback_df, "device_id", "left"))


def collect_tails(
    df: DataFrame, keys: Sequence[str], tail_size: int = TAIL_ROWS
) -> DataFrame:
    """Collect each key's most recent rows into a ``tail`` array, newest first."""
    recent_df = get_last_n_per_key(df, keys, TIME_ORDER, tail_size)
    return summarize(
        recent_df,
        keys,
        tail=latest_n_expr(f"collect_list({READING_STRUCT})", tail_size),
    )


def find_latest_in_tail(df: DataFrame, tail_size: int = TAIL_ROWS) -> DataFrame:
    """Replace ``tail`` with its latest complete ``reading`` (or null) and the preceding ``history``.

    ``decided`` is false if the tail is full and older rows could change the result.
    """
    is_complete = all_not_null(
        [
            *(f"r.{column}" for column in (*SENSORS, *POSITION)),
            *(f"get(tail, i + {lag}).{sensor}" for lag in LAGS for sensor in SENSORS),
        ]
    )
    indexed_df = with_sql_columns(
        df, _at=f"int(array_position(transform(tail, (r, i) -> {is_complete}), true))"
    )
    return with_sql_columns(
        indexed_df,
        reading="get(tail, _at - 1)",
        history=f"slice(tail, _at + 1, {ROLLING_ROWS})",
        decided=f"size(tail) < {tail_size} OR _at BETWEEN 1 AND {tail_size - ROLLING_ROWS}",
    ).drop("tail", "_at")


def find_latest_in_history(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Search all rows for each key's latest complete ``reading`` and its ``history``.

    Keys without a complete reading are omitted.
    """
    window_frame = f"ROWS BETWEEN {ROLLING_ROWS} PRECEDING AND 1 PRECEDING"
    windowed_df = Series.of(df, keys, TIME_ORDER).look_back(
        df,
        ROLLING_ROWS,
        lambda window: {
            "history": f"reverse(collect_list({READING_STRUCT}) OVER ({window} {window_frame}))"
        },
    )
    lag_exprs = (
        f"get(history, {lag - 1}).{sensor}" for lag in LAGS for sensor in SENSORS
    )
    complete_df = windowed_df.filter(all_not_null([*SENSORS, *POSITION, *lag_exprs]))
    latest_df = get_last_n_per_key(complete_df, keys, TIME_ORDER, 1)
    return latest_df.selectExpr(*keys, f"{READING_STRUCT} AS reading", "history")


def features_from_history(
    df: DataFrame, passthrough_columns: Sequence[str], include_current: bool
) -> DataFrame:
    """Compute scoring features for each complete ``reading`` from its newest-first ``history``."""
    columns = {column: f"reading.{column}" for column in TAIL_COLUMNS}
    offset = 0 if include_current else 1
    for sensor in SENSORS:
        history_values = (
            f"get(history, {index}).{sensor}" for index in range(ROLLING_ROWS)
        )
        values = [f"reading.{sensor}", *history_values]
        window_values = values[offset : offset + ROLLING_ROWS]
        sum_expr = " + ".join(f"coalesce({value}, 0L)" for value in window_values)
        count_expr = " + ".join(f"int({value} IS NOT NULL)" for value in window_values)
        columns |= {f"{sensor}_lag{lag}": values[lag] for lag in LAGS}
        columns[f"{sensor}_{ROLLING_MEAN}"] = f"try_divide({sum_expr}, {count_expr})"
    features_df = df.selectExpr(
        *passthrough_columns, *(f"{sql} AS {name}" for name, sql in columns.items())
    )
    required_columns = (name for name in columns if not name.endswith(ROLLING_MEAN))
    return with_sql_columns(
        features_df.filter(all_not_null(required_columns)), **CALENDAR_FEATURES
    )


def get_history_at_arrival(df: DataFrame, arrival_order: Sequence[str]) -> DataFrame:
    """Return each ``reading`` that was its device's newest on arrival, with its ``history`` as of then.

    A late-arriving row is never returned as a ``reading``, but can appear in the history of
    subsequent arrivals. Rows are shuffled and sorted once, into arrival order.
    """
    projected_df = df.select(
        *dict.fromkeys(["device_id", *arrival_order, *TAIL_COLUMNS])
    )
    sorted_df = Series.of(df, ["device_id"], arrival_order).with_highest(
        projected_df, TIME_ORDER, ROLLING_ROWS
    )
    output_schema_df = df.selectExpr(
        "device_id",
        f"{READING_STRUCT} AS reading",
        f"array({READING_STRUCT}) AS history",
    )
    return sorted_df.mapInArrow(_compute_arrival_history, output_schema_df.schema)


def _compute_arrival_history(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute ``get_history_at_arrival`` batch by batch from the output of ``Series.with_highest``."""
    carryover = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*carryover, batch])
        device_codes = rows["device_id"].dictionary_encode("encode").indices.to_numpy()
        is_slice_start = np.diff(
            [device_codes, rows["slice_no"].to_numpy()], prepend=-2
        ).any(axis=0)
        row_indices = np.arange(len(rows))
        slice_starts = np.maximum.accumulate(row_indices * is_slice_start)
        # A slice's ranks start at its first row index. Among duplicates, the earlier row ranks higher.
        sort_indices = np.lexsort(
            [
                -row_indices,
                *(np.asarray(rows[c]) for c in TIME_ORDER[::-1]),
                slice_starts,
            ]
        )
        ranks = np.empty_like(row_indices)
        ranks[sort_indices] = row_indices

        top_ranks = _running_top_ranks(ranks, ROLLING_ROWS)
        is_on_time = (ranks > top_ranks[:-1, 0]) & ~np.asarray(rows["is_lent"])
        is_on_time[: -len(batch)] = False
        on_time_indices = np.flatnonzero(is_on_time)
        in_same_slice = (
            top_ranks[on_time_indices] >= slice_starts[on_time_indices, None]
        )
        offsets = pa.array(np.append(0, in_same_slice.sum(axis=1).cumsum()), pa.int32())
        readings = rows.select(TAIL_COLUMNS).to_struct_array()
        history_values = readings.take(
            sort_indices[top_ranks[on_time_indices][in_same_slice]]
        )
        yield pa.record_batch(
            {
                "device_id": rows["device_id"].take(on_time_indices),
                "reading": readings.take(on_time_indices),
                "history": pa.ListArray.from_arrays(offsets, history_values),
            }
        )
        carryover = [
            rows.take(sort_indices[top_ranks[-1, top_ranks[-1] >= slice_starts[-1]]])
        ]


def _running_top_ranks(ranks: np.ndarray, n: int) -> np.ndarray:
    """Return the top ``n`` ranks seen before each index and after the last, padded with -1."""
    top_ranks = np.full((n, len(ranks) + 1), -1)
    for running_max in top_ranks:
        np.maximum.accumulate(ranks, out=running_max[1:])
        ranks = np.minimum(ranks, running_max[:-1])
    return top_ranks.T
