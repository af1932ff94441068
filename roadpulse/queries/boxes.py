"""Queries over raw device logs and queues."""

from pyspark.sql import DataFrame, SparkSession

from roadpulse import schemas
from roadpulse.operators import decoding, power, save_timer, snapshots
from roadpulse.plans import collecting
from roadpulse.reports import boxes
from roadpulse.sources.fleet import read_table, table_path
from roadpulse.sources.tables import BatchTable, Table
from roadpulse.sources.workspace import new_folder

_LOG_TABLE = "device_log"


def decode_obd_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each distinct OBD frame into a sensor value."""
    return decoding.decode_obd(read_table(spark, data_dir, _LOG_TABLE)).distinct()


def parse_gnss_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct GNSS report into fix status, time and coordinates."""
    return decoding.parse_gnss(read_table(spark, data_dir, _LOG_TABLE)).distinct()


def supply_voltage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct supply sample in volts, with a power failure flag."""
    return decoding.decode_supply_voltage(
        read_table(spark, data_dir, _LOG_TABLE)
    ).distinct()


def held_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's forward-filled sensor, position and power state after every event."""
    return snapshots.forward_fill_state(read_table(spark, data_dir, _LOG_TABLE))


def minute_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forward-filled state and sensor staleness at every whole minute of uptime."""
    return snapshots.build_periodic_snapshots(read_table(spark, data_dir, _LOG_TABLE))


def queue_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the minute snapshots taken under normal power as the text records devices queue."""
    return snapshots.queue_records(read_table(spark, data_dir, _LOG_TABLE))


def drifting_timer_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records sampled by each device's save timer, accounting for timer drift."""
    return save_timer.drifting_timer_records(read_table(spark, data_dir, _LOG_TABLE))


def recover_record_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive wall-clock times for uptime-stamped records."""
    return snapshots.recover_record_times(read_table(spark, data_dir, _LOG_TABLE))


def power_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each low-voltage episode and whether it lasted long enough to shut the device down."""
    voltage_samples = decoding.decode_supply_voltage(
        read_table(spark, data_dir, _LOG_TABLE)
    )
    return power.detect_power_episodes(voltage_samples).drop("detected_ms", "voltage")


def gnss_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each period without a GNSS fix."""
    return boxes.gnss_outages(read_table(spark, data_dir, _LOG_TABLE))


def boot_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize device health for each power cycle."""
    return boxes.boot_health(read_table(spark, data_dir, _LOG_TABLE))


def can_frame_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize CAN bus traffic and how much of it is decoded."""
    return boxes.can_frame_census(read_table(spark, data_dir, _LOG_TABLE))


def minute_sensor_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sensor extremes that once-a-minute sampling misses."""
    return boxes.minute_sensor_extremes(read_table(spark, data_dir, _LOG_TABLE))


def collect_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the collection job on the raw logs and return the payloads it wrote."""
    output_dir = new_folder(spark, "collect")
    payloads_table = Table(spark, f"{output_dir}/payloads", schemas.PAYLOADS_SCHEMA)
    collecting.collect_payloads(
        spark,
        table_path(data_dir, _LOG_TABLE),
        f"{output_dir}/records",
        payloads_table.path,
    )
    return payloads_table.read()


def drain_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver the queued lines and return the payloads in the outbox."""
    outbox_table = BatchTable(spark, new_folder(spark, "outbox"), schemas.OUTBOX_SCHEMA)
    collecting.drain_queue(
        spark, table_path(data_dir, "queue_lines"), outbox_table.path
    )
    return outbox_table.read().selectExpr(
        "device_id",
        "batch_no",
        "record_count",
        "array_min(contents.line_id) AS first_line_id",
        "array_max(contents.line_id) AS last_line_id",
        "payload",
    )


def log_to_clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild readings from the raw logs and return both the accepted and rejected rows."""
    output_dir = new_folder(spark, "rebuild")
    clean_table = Table(spark, f"{output_dir}/clean", schemas.LOGGED_READINGS_SCHEMA)
    audit_table = Table(spark, f"{output_dir}/audit", schemas.LOGGED_AUDIT_SCHEMA)
    collecting.rebuild_readings(
        spark, table_path(data_dir, _LOG_TABLE), clean_table.path, audit_table.path
    )
    _, *fields = schemas.READING_FIELDS
    all_readings = clean_table.read().unionByName(
        audit_table.read(), allowMissingColumns=True
    )
    return all_readings.select(*schemas.BOOT_KEY, "tick_ms", *fields, "invalid_reason")
