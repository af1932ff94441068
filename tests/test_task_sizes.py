"""Test that task count scales with log size while task size stays bounded and results are unchanged."""

import re

import pytest

from roadpulse import schemas
from roadpulse.operators import save_timer, snapshots
from roadpulse.operators.frames import MAX_TASK_ROWS
from roadpulse.operators.joins import MAX_BROADCAST_ROWS
from roadpulse.operators.series import MIN_SLICE_ROWS
from roadpulse.plans import collecting
from roadpulse.queries import boxes, boxes_sql
from roadpulse.sources.fleet import read_table, table_path
from roadpulse.sources.replay import TableReplayer
from tests import odd_fleet
from tests.compare import assert_matches_sql
from tests.rows import make_event, make_df

EVENTS, TASK_ROWS = 600, 20


@pytest.fixture(scope="module")
def fleet(spark, tmp_path_factory):
    def make_payload(n):
        gnss_report = (
            f"+CGNSINF: 1,{int(n % 7 > 0)},2025030300{n % 60:02d}00.000,-23.{n},-46.{n}"
        )
        return (
            bytes([4, 0x41, (12, 13, 5, 4)[n % 4], n % 256, 0]),
            gnss_report,
            310 + n % 70,
        )[n % 3]

    events = [
        make_event(n, n // 10 * 7000, make_payload(n), boot_id=n % 5)
        for n in range(EVENTS - 50)
    ]
    tables = odd_fleet.generate_model_tables() | {"device_log": events + events[:50]}
    return odd_fleet.write(tmp_path_factory.mktemp("log"), tables)


@pytest.fixture
def small_tasks(spark):
    session = spark.newSession()
    session.conf.set(MAX_TASK_ROWS, str(TASK_ROWS))
    session.conf.set(MAX_BROADCAST_ROWS, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def log(small_tasks, fleet):
    return read_table(small_tasks, fleet, "device_log")


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_partition_counts(df):
    return [
        int(n)
        for n in re.findall(
            r"Exchange hashpartitioning\(.*, (\d+)\), ", get_physical_plan(df)
        )
    ]


@pytest.mark.parametrize(("slice_rows", "shuffles"), [(20_000, 1), (30, 2)])
def test_forward_fill_partitions_scale_with_log_size(log, fleet, slice_rows, shuffles):
    log.sparkSession.conf.set(MIN_SLICE_ROWS, str(slice_rows))
    filled_df = snapshots.forward_fill_state(log)
    assert (
        sum(
            count >= EVENTS / TASK_ROWS
            for count in get_shuffle_partition_counts(filled_df)
        )
        == shuffles
    )
    assert assert_matches_sql(filled_df, boxes_sql.FORWARD_FILLED_STATE, fleet)


def get_scan_to_sort_plans(df):
    """Yield each plan fragment where a log scan feeds a sort with no aggregate or hash shuffle between."""
    lines = get_physical_plan(df).splitlines()
    for end in (n for n, line in enumerate(lines) if "FileScan" in line):
        start = max(
            n
            for n in range(end)
            if re.search("Sort |HashAggregate|Exchange h", lines[n])
        )
        if "Sort " in lines[start]:
            yield "\n".join(lines[start : end + 1])


def sorts_only_gnss_events(df):
    return all(
        re.search(r"Filter .*kind#\d+ = gnss", subplan)
        for subplan in get_scan_to_sort_plans(df)
    )


def test_digests_sort_only_gnss_events(log):
    assert sorts_only_gnss_events(snapshots.tick_digests(log))


def test_digests_order_events_by_full_64_bit_uptime_and_seq(spark):
    sort_key_pairs = [
        [(5, 2**32 - 1), (5, 2**32)],
        [(5, -1), (5, 0)],
        [(5, 2**62), (6, 1)],
        [(-1, 2), (0, 1)],
        [(2**31 - 1, 2), (2**31, 1)],
    ]
    events = [
        make_event(seq, uptime_ms, bytes([3, 0x41, 13, speed]), boot_id=boot_id)
        for boot_id, sort_keys in enumerate(sort_key_pairs)
        for speed, (uptime_ms, seq) in zip((90, 20), sort_keys)
    ]
    digests_df = snapshots.tick_digests(
        make_df(spark, events, schemas.DEVICE_LOG_SCHEMA)
    )
    actual = [tuple(row.speed) for row in digests_df.orderBy("boot_id").collect()]
    assert actual == [(*sort_keys[-1], 20) for sort_keys in sort_key_pairs]


@pytest.fixture
def stored_steps(monkeypatch):
    """Record whether each DataFrame materialized by a collection job sorts only GNSS events."""
    sort_checks = []
    original_materialize = collecting.materialize

    def materialize_spy(df):
        sort_checks.append(sorts_only_gnss_events(df))
        return original_materialize(df)

    monkeypatch.setattr(collecting, "materialize", materialize_spy)
    return sort_checks


def test_collect_payloads_does_not_sort_full_log(spark, fleet, tmp_path, stored_steps):
    log_path = table_path(fleet, "device_log")
    collecting.collect_payloads(
        spark, log_path, f"{tmp_path}/records", f"{tmp_path}/payloads"
    )
    assert stored_steps == [True]


def test_rebuild_readings_does_not_sort_full_log(spark, fleet, tmp_path, stored_steps):
    log_path = table_path(fleet, "device_log")
    collecting.rebuild_readings(
        spark, log_path, f"{tmp_path}/clean", f"{tmp_path}/audit"
    )
    assert stored_steps == [True, True]


def test_minute_snapshots_do_not_sort_full_log(log, fleet):
    actual_df = snapshots.build_periodic_snapshots(log)
    assert sorts_only_gnss_events(actual_df)
    assert assert_matches_sql(actual_df, boxes_sql.MINUTE_SNAPSHOTS, fleet)


def test_queue_records_do_not_sort_full_log(log, fleet):
    actual_df = snapshots.queue_records(log)
    assert sorts_only_gnss_events(actual_df)
    assert assert_matches_sql(actual_df, boxes_sql.QUEUE_RECORDS, fleet)


def test_save_timer_partitions_scale_with_log_size(log, fleet):
    firings_df = save_timer.compute_timer_firings(log)
    assert min(get_shuffle_partition_counts(firings_df)) >= EVENTS / TASK_ROWS
    records_df = save_timer.drifting_timer_records(log)
    assert max(get_shuffle_partition_counts(records_df)) >= EVENTS / TASK_ROWS
    assert assert_matches_sql(records_df, boxes_sql.DRIFTING_TIMER_RECORDS, fleet)


@pytest.mark.parametrize(
    ("seqs", "parts"), [(range(9), [0, 1, 2]), ([4, 4], [0]), ([], [])]
)
def test_replayer_splits_table_without_partitioned_write(
    spark, tmp_path, monkeypatch, seqs, parts
):
    events_df = make_df(
        spark, [make_event(seq, 0, 400) for seq in seqs], schemas.DEVICE_LOG_SCHEMA
    )
    monkeypatch.delattr(type(events_df.write), "partitionBy")
    replayer = TableReplayer(events_df, "seq", str(tmp_path))
    assert list(replayer.releases()) == parts
    replayed_df = spark.read.schema(events_df.schema).parquet(
        replayer.inbox, recursiveFileLookup=True
    )
    assert sorted(row.seq for row in replayed_df.collect()) == list(seqs)


def test_gnss_events_are_not_sorted_in_scan_stage(log, fleet):
    digests_df = snapshots.tick_digests(log)
    assert not list(get_scan_to_sort_plans(digests_df))
    assert max(get_shuffle_partition_counts(digests_df)) >= EVENTS / TASK_ROWS
    actual_df = boxes.log_to_clean_readings(log.sparkSession, fleet)
    assert assert_matches_sql(actual_df, boxes_sql.LOG_TO_CLEAN_READINGS, fleet)


def test_minute_snapshot_partitions_scale_with_log_size(log):
    assert (
        get_shuffle_partition_counts(snapshots.build_periodic_snapshots(log))[0]
        >= EVENTS / TASK_ROWS
    )


@pytest.mark.parametrize(
    "records", [snapshots.queue_records, save_timer.drifting_timer_records]
)
def test_records_are_built_without_sort_in_scan_stage(log, records):
    log.sparkSession.conf.unset(MAX_BROADCAST_ROWS)
    actual_df = records(log)
    assert not list(get_scan_to_sort_plans(actual_df))
    assert max(get_shuffle_partition_counts(actual_df)) >= EVENTS / TASK_ROWS
