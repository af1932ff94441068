"""Streaming jobs that score incoming readings and periodically retrain the model.

The state store holds each device's latest readings. Each micro-batch receives its new rows plus
the stored readings of the same devices, so its cost does not depend on the size of the history.
"""

import logging
from collections.abc import Iterator
from functools import lru_cache, partial, reduce
from typing import TypeVar

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from roadpulse import schemas
from roadpulse.functions.clock import from_micros, to_micros
from roadpulse.functions.sql import comma_separated, all_not_null, struct
from roadpulse.models.bundle import ModelBundle, load_bundle
from roadpulse.models.fitting import FULL_FOREST, ForestParams, EmptyTrainingSetError
from roadpulse.models.trees import coalesce_batches
from roadpulse.operators import recent
from roadpulse.operators.alerts import alert_rows
from roadpulse.operators.features import ROLLING_ROWS, TIME_ORDER
from roadpulse.operators.frames import with_sql_columns, summarize
from roadpulse.operators.joins import look_up
from roadpulse.plans.training import train_detector
from roadpulse.schemas import POSITION, SENSORS
from roadpulse.sources.folders import Folder
from roadpulse.sources.tables import BatchTable
from roadpulse.sources.workspace import materialize
from roadpulse.streaming.runner import (
    DEFAULT_TRIGGER,
    TriggerConfig,
    run_batches,
    run_stateful_batches,
    stream_readings,
)

logger = logging.getLogger(__name__)

LIVE_ALERTS_SCHEMA = f"{schemas.TIMESTAMPED_ALERTS_SCHEMA}, bundle_version int"
WEEKLY_TRIGGER = TriggerConfig("7 days")

# Each state key costs one Python call per batch, so devices are hashed into this many buckets.
# The bucket count must not change when resuming from an existing checkpoint.
_NUM_STATE_BUCKETS = 256

_Rows = TypeVar("_Rows", pa.RecordBatch, pd.DataFrame)
_MEASUREMENT_COLUMNS = [*SENSORS, *POSITION]
_HISTORY_COLUMNS = ["device_id", *recent.TAIL_COLUMNS]
_STATUS_SCHEMA = (
    "device_id string, telemetry_id bigint, date_time timestamp_ntz, is_anomalous boolean, "
    "anomaly_score double, status string"
)


class _LatestBundleLoader:
    """Loads and caches the latest model bundle, never mixing artifacts from different versions."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, path)
        self._load = lru_cache(maxsize=1)(partial(load_bundle, spark, path))

    def get(self) -> tuple[ModelBundle, int]:
        version = self._folder.version()
        return self._load(version), version


def stream_alerts(
    spark: SparkSession,
    readings: str,
    bundle: str,
    alerts: str,
    checkpoint_dir: str,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Score each reading on arrival, in id order, and write alerts for anomalies.

    Out-of-order readings are not scored, but are still added to the history. Every batch uses
    the latest model bundle, and each alert records that bundle's version.
    """
    bundle_loader = _LatestBundleLoader(spark, bundle)
    alerts_table = BatchTable(spark, alerts, LIVE_ALERTS_SCHEMA)

    def score_batch(rows: DataFrame, batch_id: int) -> None:
        model, version = bundle_loader.get()
        in_order_df = recent.get_history_at_arrival(rows, ["arrived", "id"])
        features_df = recent.features_from_history(
            in_order_df, ["device_id"], model.include_current
        )
        history_ids_df = rows.where("NOT arrived").select("id")
        new_alerts_df = alert_rows(model.score(features_df)).join(
            history_ids_df, "id", "left_anti"
        )
        alerts_table.add(
            with_sql_columns(new_alerts_df, bundle_version=str(version)), batch_id
        )

    stream_df = stream_readings(spark, readings, pace)
    return run_stateful_batches(
        _with_device_history(stream_df, ROLLING_ROWS), score_batch, checkpoint_dir, pace
    )


def stream_status(
    spark: SparkSession,
    readings: str,
    bundle: str,
    status: str,
    checkpoint_dir: str,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Maintain each vehicle's status from its latest complete reading. See ``read_current_status``.

    Readings may arrive in any order. Incomplete readings newer than a device's latest reading
    with no null measurements, such as those from a failed sensor, cannot change its status and
    skip rescoring. The persisted history is only read when any other update affects a device
    whose latest readings include no complete one.
    """
    bundle_loader = _LatestBundleLoader(spark, bundle)
    status_table = BatchTable(spark, status, _STATUS_SCHEMA)
    history_table = BatchTable(
        spark, f"{checkpoint_dir}/history", schemas.READINGS_SCHEMA
    )

    def upsert_status(rows: DataFrame, batch_id: int) -> None:
        model, _ = bundle_loader.get()
        history_table.add(rows.where("arrived"), batch_id)
        sort_key = struct(TIME_ORDER)
        bounds_df = summarize(
            rows,
            ["device_id"],
            oldest_arrival=f"min({sort_key}) FILTER (WHERE arrived)",
            newest_whole=f"max({sort_key}) FILTER (WHERE {all_not_null(_MEASUREMENT_COLUMNS)})",
        )
        affected_devices_df = materialize(
            bounds_df.where("oldest_arrival <= newest_whole").select("device_id")
        )
        latest_df = recent.get_latest_readings(
            look_up(rows, affected_devices_df, ["device_id"]), history_table.read
        )
        features_df = recent.features_from_history(
            latest_df, ["device_id"], model.include_current
        )
        scored_df = with_sql_columns(model.score(features_df), telemetry_id="id")
        # A device left without a complete reading gets nulls, which tombstone its status.
        status_table.upsert(
            affected_devices_df.join(scored_df, "device_id", "left"),
            batch_id,
            ["device_id"],
        )

    stream_df = stream_readings(spark, readings, pace)
    with_history_df = _with_device_history(stream_df, recent.TAIL_ROWS)
    return run_stateful_batches(with_history_df, upsert_status, checkpoint_dir, pace)


def read_current_status(spark: SparkSession, status: str) -> DataFrame:
    """Return each device's latest status written by ``stream_status``, excluding tombstones."""
    return (
        BatchTable(spark, status, _STATUS_SCHEMA)
        .latest(["device_id"])
        .where("status IS NOT NULL")
    )


def stream_retraining(
    spark: SparkSession,
    readings: str,
    bundle: str,
    checkpoint_dir: str,
    size: ForestParams = FULL_FOREST,
    pace: TriggerConfig = WEEKLY_TRIGGER,
) -> StreamingQuery:
    """Retrain on the full history at every trigger that has new readings.

    Scoring queries that use the same bundle directory pick up the new model in their next batch.
    """
    history_table = BatchTable(
        spark, f"{checkpoint_dir}/history", schemas.READINGS_SCHEMA
    )

    def retrain(rows: DataFrame, batch_id: int) -> None:
        history_table.add(rows, batch_id)
        try:
            train_detector(spark, history_table.path, bundle, size)
        except EmptyTrainingSetError as exc:
            logger.warning("The bundle in %s stays as it is. %s", bundle, exc)

    stream_df = stream_readings(spark, readings, pace)
    return run_batches(stream_df, retrain, checkpoint_dir, pace)


def _with_device_history(stream_df: DataFrame, count: int) -> DataFrame:
    """Union the new rows (``arrived`` is true) with their devices' previous ``count`` rows.

    Each device's latest row with no null measurements is also retained, however old it is.
    Timestamps are passed to pandas as integers and sensors as doubles to avoid lossy conversion.
    """
    incoming_df = recent.prepare_series_rows(stream_df)
    projected_df = incoming_df.select(_HISTORY_COLUMNS)
    state_input_df = with_sql_columns(
        projected_df.mapInArrow(
            partial(_prefilter_latest_rows, count), projected_df.schema
        ),
        date_time=to_micros("date_time"),
        **{sensor: f"double({sensor})" for sensor in SENSORS},
    )
    state_output_df = (
        with_sql_columns(
            state_input_df, pool=f"pmod(xxhash64(device_id), {_NUM_STATE_BUCKETS})"
        )
        .groupBy("pool")
        .applyInPandasWithState(
            lambda _, frames, state: _emit_and_update_history(count, frames, state),
            ", ".join(
                f"{name} array<{dtype}>" for name, dtype in state_input_df.dtypes
            ),
            "newest binary",
            "update",
            GroupStateTimeout.NoTimeout,
        )
        .selectExpr(f"inline(arrays_zip({comma_separated(_HISTORY_COLUMNS)}))")
    )
    history_df = with_sql_columns(
        state_output_df,
        arrived="false",
        date_time=from_micros("date_time"),
        **{sensor: f"int({sensor})" for sensor in SENSORS},
    )
    return with_sql_columns(incoming_df, arrived="true").unionByName(
        history_df, allowMissingColumns=True
    )


def _get_latest_rows(count: int, rows: _Rows) -> _Rows:
    """Return each device's latest ``count`` rows, plus its latest row with no null measurements."""
    device_ids, timestamps, ids, *measurements = (
        np.asarray(rows[name]) for name in _HISTORY_COLUMNS
    )
    device_codes = (
        pa.array(device_ids, pa.string()).dictionary_encode().indices.to_numpy()
    )
    sorted_indices = np.lexsort((ids, timestamps, device_codes))
    has_all_measurements = ~np.isnan(np.array(measurements, float)).any(axis=0)

    def take_last_per_device(indices: np.ndarray, n: int) -> np.ndarray:
        padded_codes = np.append(device_codes[indices], [-1] * n)
        return indices[padded_codes[:-n] != padded_codes[n:]]

    return rows.take(
        np.union1d(
            take_last_per_device(sorted_indices, count),
            take_last_per_device(
                sorted_indices[has_all_measurements[sorted_indices]], 1
            ),
        )
    )


def _prefilter_latest_rows(
    count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Drop rows that cannot be among their device's latest, to reduce shuffle volume."""
    return (_get_latest_rows(count, batch) for batch in coalesce_batches(batches))


def _emit_and_update_history(
    count: int, frames: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Emit a bucket's stored rows for the devices in ``frames``, then merge in the new rows."""
    incoming_pdfs = (pdf[_HISTORY_COLUMNS] for pdf in frames)
    rows = reduce(
        lambda acc, pdf: pd.concat([_get_latest_rows(count, acc), pdf]), incoming_pdfs
    )
    if state.exists:
        history_pdf = pa.ipc.deserialize_pandas(state.get[0], use_threads=False)
        yield pd.DataFrame(
            [
                history_pdf[history_pdf["device_id"].isin(rows["device_id"])].to_dict(
                    "list"
                )
            ]
        )
        rows = pd.concat([history_pdf, rows])
    serialized_state = pa.ipc.serialize_pandas(
        _get_latest_rows(count, rows), nthreads=1, preserve_index=False
    )
    state.update((serialized_state.to_pybytes(),))
