"""Test that streaming jobs match batch results despite out-of-order input and write failures."""

import os
import random
from contextlib import nullcontext
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from roadpulse import schemas
from roadpulse.models.bundle import load_bundle, save_bundle
from roadpulse.models.fitting import ForestParams
from roadpulse.operators.cleaning import union_clean_and_audit
from roadpulse.queries import streams, streams_sql
from roadpulse.queries.boxes_sql import QUEUED_RECORDS
from roadpulse.sources.fleet import table_path
from roadpulse.sources.folders import Folder
from roadpulse.sources.tables import BatchTable
from roadpulse.streaming import boxes, gaps, readings, scoring
from roadpulse.streaming.runner import AVAILABLE_NOW_TRIGGER, TriggerConfig
from tests.compare import assert_matches_sql, assert_same_rows
from tests.rows import (
    make_event,
    at_minute,
    reading,
    stopping_at,
    append_parquet,
    values,
)


@pytest.fixture
def deliver(spark, tmp_path, awkward_fleet):
    """Feed a table to a job in three chunks, restarting per chunk and injecting one write failure."""

    def run(table, job, *paths, order_by=None, failing_write=1):
        rows = pq.read_table(table_path(awkward_fleet, table))
        shuffled = rows.take(random.Random(1).sample(range(len(rows)), len(rows)))
        rows = rows.sort_by(order_by) if order_by else shuffled
        for chunk_index, row_indices in enumerate(
            np.array_split(np.arange(len(rows)), 3)
        ):
            input_dir = append_parquet(tmp_path / "inbox", rows.take(row_indices))
            failures = (
                [stopping_at(BatchTable, "add", failing_write)]
                if chunk_index == 1
                else []
            )
            for attempt in (*failures, nullcontext()):
                with attempt:
                    query = job(
                        spark,
                        input_dir,
                        *paths,
                        f"{tmp_path}/state",
                        pace=AVAILABLE_NOW_TRIGGER,
                    )
                    query.awaitTermination()

    return run


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.mark.parametrize(
    ("table", "job", "current", "sql", "failing_write"),
    [
        (
            "device_log",
            boxes.stream_snapshots,
            boxes.current_records,
            "STREAM_SNAPSHOTS",
            2,
        ),
        (
            "device_log",
            boxes.stream_power_loss,
            boxes.current_power_losses,
            "STREAM_POWER_LOSS",
            2,
        ),
        (
            "vehicle_telemetry",
            readings.stream_hourly,
            readings.current_hours,
            "STREAM_HOURLY_SENSORS",
            1,
        ),
        (
            "vehicle_telemetry",
            gaps.stream_gaps,
            gaps.current_gaps,
            "STREAM_REPORTING_GAPS",
            1,
        ),
    ],
)
def test_output_tables_match_sql(
    spark, awkward_fleet, deliver, output, table, job, current, sql, failing_write
):
    deliver(table, job, output, failing_write=failing_write)
    assert_matches_sql(current(spark, output), getattr(streams_sql, sql), awkward_fleet)


def test_ingestion_matches_sql(spark, awkward_fleet, deliver, output):
    valid_table = BatchTable(spark, f"{output}/valid", schemas.INGESTED_READINGS_SCHEMA)
    audit_table = BatchTable(spark, f"{output}/audit", schemas.INGESTED_AUDIT_SCHEMA)
    paths = (valid_table.path, audit_table.path, f"{output}/aside")
    deliver("uplink_messages", readings.stream_ingest, *paths, failing_write=3)
    combined_df = union_clean_and_audit(valid_table.read(), audit_table.read())
    actual_df = combined_df.select(
        *schemas.UPLOAD_KEY, *schemas.READING_VALUES, "invalid_reason"
    )
    row_count = assert_matches_sql(
        actual_df, streams_sql.STREAM_INGEST_MESSAGES, awkward_fleet
    )
    assert len(set(values(combined_df, "id"))) == row_count


def test_cleaning_matches_sql(spark, awkward_fleet, deliver, output):
    clean_table = BatchTable(spark, f"{output}/clean", schemas.READINGS_SCHEMA)
    audit_table = BatchTable(spark, f"{output}/audit", schemas.LINKED_AUDIT_SCHEMA)
    paths = (clean_table.path, audit_table.path)
    deliver(
        "vehicle_telemetry",
        readings.stream_clean,
        *paths,
        order_by="id",
        failing_write=2,
    )
    combined_df = union_clean_and_audit(clean_table.read(), audit_table.read())
    actual_df = combined_df.select("id", "device_id", "invalid_reason", "duplicate_of")
    assert_matches_sql(actual_df, streams_sql.STREAM_CLEAN_TELEMETRY, awkward_fleet)


def test_live_alerts_match_sql(spark, awkward_fleet, deliver, output):
    deliver(
        "vehicle_telemetry", scoring.stream_alerts, awkward_fleet, output, order_by="id"
    )
    alerts_df = BatchTable(spark, output, scoring.LIVE_ALERTS_SCHEMA).read()
    columns = [
        "telemetry_id",
        "device_id",
        "date_time",
        "anomaly_score",
        "alert_message",
    ]
    actual_df = alerts_df.select(columns)
    assert_matches_sql(actual_df, streams_sql.STREAM_LIVE_ALERTS, awkward_fleet)


def test_device_status_matches_sql(spark, awkward_fleet, deliver, output):
    deliver(
        "vehicle_telemetry",
        scoring.stream_status,
        awkward_fleet,
        output,
        failing_write=2,
    )
    actual_df = scoring.read_current_status(spark, output)
    assert_matches_sql(actual_df, streams_sql.STREAM_DEVICE_STATUS, awkward_fleet)


def test_late_rows_roll_back_then_retract_status(
    spark, tmp_path, awkward_fleet, output
):
    def ingest_and_get_status_ids(*rows):
        input_dir = append_parquet(tmp_path / "inbox", rows, schemas.READINGS_SCHEMA)
        paths = (input_dir, awkward_fleet, output, f"{tmp_path}/state")
        scoring.stream_status(spark, *paths, AVAILABLE_NOW_TRIGGER).awaitTermination()
        return values(scoring.read_current_status(spark, output), "telemetry_id")

    assert ingest_and_get_status_ids(*map(reading, (1, 2, 3, 4))) == [4]
    assert ingest_and_get_status_ids(
        reading(5, date_time=at_minute(3.5), rpm=None)
    ) == [3]
    assert (
        ingest_and_get_status_ids(reading(6, date_time=at_minute(2.5), rpm=None)) == []
    )


def test_payloads_preserve_record_order_and_size(slicing_spark, awkward_fleet):
    actual_df = streams.stream_payloads(slicing_spark, awkward_fleet)
    records_df = actual_df.select("line_id", "device_id", "record")
    assert_matches_sql(records_df, QUEUED_RECORDS, awkward_fleet)
    actual_pdf = actual_df.orderBy("line_id").toPandas()
    assert (
        actual_pdf.round_no.nunique() == 3
        and actual_pdf.round_no.is_monotonic_increasing
    )
    position = actual_pdf.groupby(["device_id", "round_no"]).cumcount()
    assert (actual_pdf.payload_no == position // 10).all() and (
        actual_pdf.record_no == position % 10
    ).all()


def test_failed_payload_delivery_is_retried(spark, awkward_fleet, deliver, output):
    deliver("queue_lines", boxes.stream_payloads, output, order_by="line_id")
    records_df = (
        BatchTable(spark, output, schemas.OUTBOX_SCHEMA)
        .read()
        .selectExpr("*", "inline(contents)")
    )
    actual_df = records_df.select("line_id", "device_id", "record")
    assert_matches_sql(actual_df, QUEUED_RECORDS, awkward_fleet)


def test_each_batch_is_scored_by_a_single_bundle_version(
    spark, tmp_path, small_fleet, monkeypatch
):
    monkeypatch.setattr(streams, "new_folder", lambda spark, purpose: str(tmp_path))
    alerts_df = streams.stream_model_swap(spark, small_fleet, ForestParams(3, 4))
    assert set(values(alerts_df, "batch_no", "bundle_version")) == {
        (0, 1),
        (1, 2),
        (2, 3),
    }
    assert Folder(spark, f"{tmp_path}/bundle").version() == 4
    assert load_bundle(spark, f"{tmp_path}/bundle").forest.votes == [3] * 4

    for batch_id, version in enumerate((1, 2, 3)):
        pinned_bundle_path = f"{tmp_path}/bundle/v00000{version}"
        output = f"{tmp_path}/only-{version}"
        paths = (f"{tmp_path}/inbox", pinned_bundle_path, f"{output}/alerts", output)
        scoring.stream_alerts(spark, *paths, AVAILABLE_NOW_TRIGGER).awaitTermination()
        batch_df = spark.read.parquet(f"{tmp_path}/inbox/part{batch_id}")
        batch_df = batch_df.selectExpr("id AS telemetry_id")
        expected_df = spark.read.parquet(f"{output}/alerts").join(
            batch_df, "telemetry_id"
        )
        columns = ("telemetry_id", "alert_message", "anomaly_score")
        actual_df = alerts_df.where(f"bundle_version = {version}")
        assert_same_rows(values(actual_df, *columns), values(expected_df, *columns))


def write_batch_files(directory, batches, schema):
    for batch_id, rows in enumerate(batches):
        append_parquet(directory, rows, schema)
        os.utime(directory / f"given-{batch_id}.parquet", (batch_id + 1, batch_id + 1))
    return str(directory), TriggerConfig("once", max_files=1)


def test_bundle_published_mid_batch_applies_from_next_batch(
    spark, tmp_path, small_fleet, output, monkeypatch
):
    initial_bundle = load_bundle(spark, small_fleet)
    bundle_path = str(tmp_path / "bundle")
    zero_threshold_bundle = replace(
        initial_bundle, thresholds=dict.fromkeys(schemas.SENSORS, 0.0)
    )
    save_bundle(initial_bundle, bundle_path)
    original_alert_rows = scoring.alert_rows
    monkeypatch.setattr(
        scoring,
        "alert_rows",
        lambda df: save_bundle(zero_threshold_bundle, bundle_path)
        or original_alert_rows(df),
    )
    batches = [[reading(1), reading(2), reading(3, rpm=8000)], [reading(4)]]
    input_dir, trigger = write_batch_files(
        tmp_path / "inbox", batches, schemas.READINGS_SCHEMA
    )
    scoring.stream_alerts(
        spark, input_dir, bundle_path, output, f"{tmp_path}/s", trigger
    ).awaitTermination()
    alerts_df = BatchTable(spark, output, scoring.LIVE_ALERTS_SCHEMA).read()
    before, after = values(alerts_df, "telemetry_id", "bundle_version", "anomaly_score")
    assert before[:2] == (3, 1) and before[2] < np.inf and after == (4, 2, np.inf)


@pytest.fixture
def narrow_spark(spark):
    """Return a session with one state partition, for streams with many small micro-batches."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    return session


def test_late_chunk_reads_only_batches_with_same_boot_id(
    narrow_spark, tmp_path, output, monkeypatch
):
    original_look_up = boxes.look_up
    partitions_read = []
    rows_read = []

    def look_up_spy(history_df, *args):
        files = history_df.inputFiles()
        partitions_read.append(sorted(Path(path).parent.name for path in files))
        rows_read.append(sum(pq.read_metadata(path).num_rows for path in files))
        return original_look_up(history_df, *args)

    monkeypatch.setattr(boxes, "look_up", look_up_spy)
    batches = [[make_event(1, 1000, 100, boot_id=boot_id)] for boot_id in range(49)]
    batches.append([make_event(2, 7000, 100, boot_id=0)])
    input_dir, trigger = write_batch_files(
        tmp_path / "inbox", batches, schemas.DEVICE_LOG_SCHEMA
    )
    paths = (input_dir, output, f"{tmp_path}/state")
    boxes.stream_power_loss(narrow_spark, *paths, pace=trigger).awaitTermination()
    assert partitions_read == [
        *([f"batch={n}"] for n in range(49)),
        ["batch=0", "batch=49"],
    ]
    assert rows_read == [1] * 49 + [2]
    assert values(boxes.current_power_losses(narrow_spark, output), "detected_ms") == [
        7000
    ]


def test_persistently_null_sensor_does_not_trigger_history_read(
    spark, tmp_path, small_fleet, output, monkeypatch
):
    batches = [
        [reading(n + 20 * k, rpm=None if k else 2000) for n in range(20)]
        for k in range(3)
    ]
    input_dir, trigger = write_batch_files(
        tmp_path / "inbox", batches, schemas.READINGS_SCHEMA
    )
    with monkeypatch.context() as patch:
        patch.setattr(BatchTable, "read", None)
        paths = (input_dir, small_fleet, output, f"{tmp_path}/state")
        scoring.stream_status(spark, *paths, trigger).awaitTermination()
    assert values(scoring.read_current_status(spark, output), "telemetry_id") == [19]


def test_devices_sharing_a_state_key_keep_separate_histories(spark, tmp_path):
    def make_readings(batch_id, devices):
        return [
            reading(
                2**60 + 10 * device + 3 * batch_id + n,
                device_id=f"van-{device}",
                rpm=None,
            )
            | {"date_time": at_minute(3 * batch_id + n)}
            for device in devices
            for n in range(3)
        ]

    def capture_history(batch_df, batch_id):
        histories.append(
            values(batch_df.where("NOT arrived"), "id", "device_id", "date_time", "rpm")
        )

    batches = [
        make_readings(0, range(600)),
        make_readings(1, [7, 700]),
        make_readings(2, range(600)),
    ]
    input_dir, trigger = write_batch_files(
        tmp_path / "inbox", batches, schemas.READINGS_SCHEMA
    )
    histories = []
    stream_df = scoring._with_device_history(
        scoring.stream_readings(spark, input_dir, trigger), 2
    )
    query = scoring.run_stateful_batches(
        stream_df, capture_history, f"{tmp_path}/state", trigger
    )
    query.awaitTermination()

    def get_latest_readings(rows):
        latest_rows = (row for index, row in enumerate(rows) if index % 3)
        return sorted(
            (row["id"], row["device_id"], row["date_time"], None) for row in latest_rows
        )

    unchanged = make_readings(0, set(range(600)) - {7})
    assert histories == [
        [],
        get_latest_readings(make_readings(0, [7])),
        get_latest_readings(unchanged + make_readings(1, [7])),
    ]
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] < 300
