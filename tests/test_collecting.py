"""Tests for converting raw events into records and payloads, using hand-computed cases."""

from datetime import datetime

import pytest

from roadpulse import schemas
from roadpulse.operators.decoding import decode_obd, decode_supply_voltage
from roadpulse.operators.payloads import unpack_messages, parse_uploaded_readings
from roadpulse.operators.power import detect_power_episodes
from roadpulse.operators.save_timer import drifting_timer_records
from roadpulse.operators.snapshots import (
    build_periodic_snapshots,
    queue_records,
    recover_record_times,
)
from roadpulse.plans import collecting
from roadpulse.sources.tables import BatchTable, Table
from tests.rows import make_event, make_df, stopping_at, append_parquet, values

CAN_FRAMES = [
    bytes.fromhex(text) for text in ("04410C1AFB", "03410D3C", "03410500", "03410480")
]
GNSS_FIX_LINE = "+CGNSINF: 1,1,20240101123000.000,-23.5,-46.6\r"
DRIVE_EVENTS = [
    *(make_event(n, 61_000 + n, payload) for n, payload in enumerate(CAN_FRAMES)),
    make_event(4, 120_000, GNSS_FIX_LINE),
    make_event(5, 130_000, "+CGNSINF: 1,0,,,"),
    make_event(6, 239_999, 324),
    make_event(7, 240_001, 325),
    make_event(8, 300_000, "OK"),
]
EXPECTED_RECORDS = {
    60_000: "60000,0,0,0,0,0,0",
    120_000: "20240101123000.000,1726,60,-40,50,-23.5,-46.6",
    180_000: "180000,1726,60,-40,50,-23.5,-46.6",
    300_000: "300000,1726,60,-40,50,-23.5,-46.6",
}


def make_device_log_df(spark, events):
    return make_df(spark, events, schemas.DEVICE_LOG_SCHEMA)


def test_decode_obd_decodes_supported_frames_and_ignores_others(spark):
    ignored = [
        make_event(10, 0, CAN_FRAMES[0], can_id=2025),
        make_event(11, 0, CAN_FRAMES[0][:4]),
        make_event(12, 0, bytes.fromhex("03411180")),
    ]
    assert values(
        decode_obd(make_device_log_df(spark, DRIVE_EVENTS + ignored)),
        "seq",
        "sensor",
        "value",
    ) == [
        (0, "rpm", 1726),
        (1, "speed", 60),
        (2, "coolant_temp", -40),
        (3, "engine_load", 50),
    ]


def test_records_forward_fill_state_and_skip_low_power_ticks(spark):
    assert (
        dict(
            values(
                queue_records(make_device_log_df(spark, DRIVE_EVENTS)),
                "tick_ms",
                "record",
            )
        )
        == EXPECTED_RECORDS
    )


def test_snapshots_reset_state_per_boot_and_extend_to_max_uptime(spark):
    other_boot_events = [
        make_event(1, 2**32 - 1, "OK", boot_id=2),
        make_event(1, 59_999, CAN_FRAMES[0], boot_id=3),
    ]
    snapshots_df = build_periodic_snapshots(
        make_device_log_df(spark, DRIVE_EVENTS + other_boot_events)
    ).filter("boot_id > 1")
    assert values(
        snapshots_df.groupBy("boot_id", "rpm").count(), "boot_id", "rpm", "count"
    ) == [(2, 0, 71_582)]


def test_record_time_uses_nearest_gnss_fix_and_prefers_earlier_on_ties(spark):
    later_fix = make_event(9, 480_000, GNSS_FIX_LINE.replace("123000", "133000"))
    recovered_df = recover_record_times(
        make_device_log_df(spark, [*DRIVE_EVENTS, later_fix])
    )
    time_by_tick = dict(values(recovered_df, "tick_ms", "date_time"))
    assert time_by_tick[60_000] == datetime(2024, 1, 1, 12, 29)
    assert time_by_tick[300_000] == datetime(2024, 1, 1, 12, 33)
    assert time_by_tick[360_000] == datetime(2024, 1, 1, 13, 28)


def test_save_timer_drifts_and_uses_state_as_of_triggering_event(spark):
    events = [
        make_event(1, 60_000, "OK"),
        make_event(2, 60_001, CAN_FRAMES[1]),
        make_event(3, 60_001, CAN_FRAMES[0]),
        make_event(4, 120_001, "OK"),
        make_event(5, 900_000, 0),
        make_event(6, 960_001, 999),
    ]
    assert values(
        drifting_timer_records(make_device_log_df(spark, events)),
        "save_no",
        "seq",
        "record",
    ) == [
        (1, 2, "60001,0,60,0,0,0,0"),
        (2, 5, None),
        (3, 6, "960001,1726,60,0,0,0,0"),
    ]


def test_power_episode_is_sustained_only_if_longer_than_five_seconds(spark):
    samples_by_boot = {
        1: [(1000, 324), (6000, 324)],
        2: [(1000, 324), (6001, 324)],
        3: [(1000, 324), (3000, 325), (7000, 324)],
    }
    events = [
        make_event(ms, ms, adc, boot_id=b)
        for b, samples in samples_by_boot.items()
        for ms, adc in samples
    ]
    episodes_df = detect_power_episodes(
        decode_supply_voltage(make_device_log_df(spark, events))
    )
    assert values(episodes_df, "boot_id", "start_ms", "recovered_ms", "sustained") == [
        (1, 1000, None, False),
        (2, 1000, None, True),
        (3, 1000, 3000, False),
        (3, 7000, None, False),
    ]


def test_collected_payloads_round_trip_to_original_readings(spark, tmp_path):
    source_path = append_parquet(
        tmp_path / "log", DRIVE_EVENTS * 2, schemas.DEVICE_LOG_SCHEMA
    )
    payloads_table = Table(spark, str(tmp_path / "payloads"), schemas.PAYLOADS_SCHEMA)
    args = (spark, source_path, str(tmp_path / "records"), payloads_table.path)
    with stopping_at(Table, "replace"):
        collecting.collect_payloads(*args, batch_size=3)
    collecting.collect_payloads(*args, batch_size=3, folder_per_device=True)

    def read_lines(pattern):
        return "".join(
            f.read_text() for f in sorted(tmp_path.glob(pattern))
        ).splitlines()

    assert read_lines("records/v000001/part-*") == [
        f"van\t{record}" for record in EXPECTED_RECORDS.values()
    ]
    assert read_lines("records/v000002/device_id=van/part-*") == list(
        EXPECTED_RECORDS.values()
    )
    assert values(payloads_table.read(), "batch_no", "record_count") == [(0, 3), (1, 1)]
    messages_df = payloads_table.read().selectExpr(
        "batch_no AS message_id", "device_id", "NULL AS received_at", "payload"
    )
    readings_df = parse_uploaded_readings(unpack_messages(messages_df))
    assert values(
        readings_df, "message_id", "record_no", "date_time", "rpm", "latitude"
    ) == [
        (0, 0, None, 0, 0.0),
        (0, 1, datetime(2024, 1, 1, 12, 30), 1726, -23.5),
        (0, 2, None, 1726, -23.5),
        (1, 0, None, 1726, -23.5),
    ]


def test_rebuild_readings_is_idempotent(spark, tmp_path):
    source_path = append_parquet(
        tmp_path / "log", DRIVE_EVENTS, schemas.DEVICE_LOG_SCHEMA
    )
    clean_table = Table(spark, str(tmp_path / "clean"), schemas.LOGGED_READINGS_SCHEMA)
    audit_table = Table(spark, str(tmp_path / "audit"), schemas.LOGGED_AUDIT_SCHEMA)
    for _ in range(2):
        collecting.rebuild_readings(
            spark, source_path, clean_table.path, audit_table.path
        )
    assert values(clean_table.read(), "tick_ms") == [120_000]
    assert values(audit_table.read(), "tick_ms") == [60_000, 180_000, 300_000]


def test_restart_after_failed_send_retries_only_pending_batch(spark, tmp_path):
    def enqueue(ids):
        lines = [
            {"line_id": n, "device_id": "van", "line": f" r{n}\r" if n else "\r"}
            for n in ids
        ]
        return append_parquet(tmp_path / "queue", lines, schemas.QUEUE_LINES_SCHEMA)

    def failing_send(payloads):
        raise ConnectionError("broker is down")

    outbox = BatchTable(spark, str(tmp_path / "outbox"), schemas.OUTBOX_SCHEMA)
    sent = []
    collecting.drain_queue(spark, enqueue(range(24)), outbox.path)
    assert values(outbox.read(), "batch_no", "record_count") == [
        (0, 10),
        (1, 10),
        (2, 3),
    ]

    source_path = enqueue([24, 25])
    with pytest.raises(ConnectionError):
        collecting.drain_queue(spark, source_path, outbox.path, send=failing_send)
    for _ in range(2):
        collecting.drain_queue(spark, source_path, outbox.path, send=sent.append)
    (resent_df,) = sent
    assert values(resent_df, "batch_no", "payload") == [(3, '["r24","r25"]')]
    assert outbox.read().count() == 4
