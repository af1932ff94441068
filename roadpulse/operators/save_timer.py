"""Build records by simulating the device's save timer, which resets on each save and so drifts.

Each firing depends on the previous one, which window functions cannot express. The log is first
aggregated into one bitmap per time span, marking the milliseconds that have an event. Uptime is
32-bit, so a boot has at most 131,072 bitmaps of 4 kB, however many devices share its id, and one
task streams through them. Bitmaps compress so well that Spark's size-based coalescing would assign
too many to each task, so the task count is derived from the row count.
"""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from roadpulse.operators.frames import (
    with_sql_columns,
    repartition_for_tasks,
    summarize,
    compute_task_count,
)
from roadpulse.operators.snapshots import (
    SAVE_INTERVAL_MS,
    encode_records,
    forward_fill_state_at,
)
from roadpulse.schemas import BOOT_KEY

_FIRINGS_SCHEMA = "device_id string, boot_id bigint, save_no bigint, uptime_ms bigint"
# The number of bits in a Spark bitmap.
_SPAN_MS = 32_768


def compute_timer_firings(
    log: DataFrame, interval_ms: int = SAVE_INTERVAL_MS
) -> DataFrame:
    """Return each event that occurs more than ``interval_ms`` after the previous firing."""
    num_tasks = compute_task_count(log.sparkSession, log.count())
    span_keys = [*BOOT_KEY, "start_ms"]
    uptime_keys = [*BOOT_KEY, "uptime_ms"]
    bitmaps_df = summarize(
        repartition_for_tasks(
            with_sql_columns(log, start_ms=f"uptime_ms - uptime_ms % {_SPAN_MS}"),
            span_keys,
            num_tasks,
        ),
        span_keys,
        moments=f"bitmap_construct_agg(uptime_ms % {_SPAN_MS})",
    )
    firings_df = (
        repartition_for_tasks(bitmaps_df.repartition(*BOOT_KEY), BOOT_KEY, num_tasks)
        .sortWithinPartitions(*span_keys)
        .mapInArrow(partial(_simulate_timers, interval_ms), _FIRINGS_SCHEMA)
    )
    return firings_df.join(
        summarize(
            repartition_for_tasks(log, uptime_keys, num_tasks),
            uptime_keys,
            seq="min(seq)",
        ),
        uptime_keys,
    )


def drifting_timer_records(
    log: DataFrame, interval_ms: int = SAVE_INTERVAL_MS
) -> DataFrame:
    """Return one row per timer firing with the saved ``record``, which is null if power was low."""
    snapshots_df = forward_fill_state_at(
        log, compute_timer_firings(log, interval_ms), interval_ms
    )
    return encode_records(snapshots_df, uptime="uptime_ms").selectExpr(
        *BOOT_KEY,
        "save_no",
        "seq",
        "uptime_ms",
        "IF(power_fail, NULL, record) AS record",
    )


def _simulate_timers(
    interval_ms: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    current_boot, last_save_ms, save_no = None, 0, 0
    for batch in batches:
        firings = []
        for row in batch.to_pylist():
            start_ms = row.pop("start_ms")
            bitmap = int.from_bytes(row.pop("moments"), "little")
            if row != current_boot:
                current_boot, last_save_ms, save_no = row, 0, 0
            while due_bits := bitmap >> (
                offset_ms := max(last_save_ms + interval_ms + 1 - start_ms, 0)
            ):
                last_save_ms = (
                    start_ms + offset_ms + (due_bits & -due_bits).bit_length() - 1
                )
                save_no = save_no + 1
                firings.append({**row, "save_no": save_no, "uptime_ms": last_save_ms})
        if firings:
            yield pa.RecordBatch.from_pylist(firings)
