"""Test atomic, idempotent table writes and the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from roadpulse import schemas
from roadpulse.sources.fleet import read_table
from roadpulse.sources.locations import read_readings
from roadpulse.sources.tables import (
    COMPACTION_INTERVAL_KEY,
    BatchTable,
    MixedLayoutError,
    Table,
)
from roadpulse.sources.workspace import materialize, new_folder, get_checkpoint_dir
from roadpulse.streaming.runner import (
    ZERO_INTERVAL_TRIGGER,
    read_stream,
    run_batches,
    stream_readings,
)
from tests.rows import make_arrow_table, reading, append_parquet, values

ID_SCHEMA = "id bigint"


def make_failing_df(spark):
    return spark.range(0, 8, 1, 4).selectExpr(
        "IF(id = 7, raise_error('disk full'), id) AS id"
    )


def test_append_new_skips_existing_keys(spark, tmp_path):
    table = Table(spark, str(tmp_path / "t"), ID_SCHEMA)
    table.append_new(spark.range(3), ["id"])
    table.append_new(spark.range(5), ["id"])
    assert values(table.read(), "id") == [0, 1, 2, 3, 4]


def test_append_ignores_uncommitted_files(spark, tmp_path):
    append_parquet(
        tmp_path / "t/_temporary/0/task_1_0001_m_000000", [{"id": 99}], ID_SCHEMA
    )
    append_parquet(tmp_path / "t/_staging/killed", [{"id": 98}], ID_SCHEMA)
    table = Table(spark, str(tmp_path / "t"), ID_SCHEMA)
    table.append(spark.range(2))
    assert values(table.read(), "id") == [0, 1]


@pytest.mark.parametrize("write", [Table.append, Table.replace])
def test_failed_write_leaves_table_unchanged(spark, tmp_path, write):
    table = Table(
        spark, append_parquet(tmp_path / "t", [{"id": 42}], ID_SCHEMA), ID_SCHEMA
    )
    with pytest.raises(Exception, match="disk full"):
        write(table, make_failing_df(spark))
    assert values(table.read(), "id") == [42]


def test_replace_can_read_own_table_and_retains_old_versions(spark, tmp_path):
    table = Table(
        spark, append_parquet(tmp_path / "t", [{"id": 1}], ID_SCHEMA), ID_SCHEMA
    )
    original_df = table.read()
    table.replace(table.read().selectExpr("id * 10 AS id"))
    table.replace(table.read().selectExpr("id + 1 AS id"))
    table.append(spark.range(1))
    assert values(table.read(), "id") == [0, 11]
    assert values(original_df, "id") == [1]


def test_append_rejects_missing_column(spark, tmp_path):
    with pytest.raises(AnalysisException):
        Table(spark, str(tmp_path / "t"), "id bigint, name string").append(
            spark.range(1)
        )


def test_batch_write_is_atomic_and_idempotent(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path / "t"), ID_SCHEMA)
    with pytest.raises(Exception, match="disk full"):
        table.add(make_failing_df(spark), 0)
    assert table.batches() == [] and table.read().isEmpty()
    table.add(spark.range(2), 0)
    table.add(spark.range(9), 0)
    assert values(table.read(), "id", "batch") == [(0, 0), (1, 0)]


def test_later_batches_override_earlier_ones_even_with_null(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path / "t"), "id bigint, name string")
    table.add(spark.range(2).selectExpr("id", "'old' AS name"), 2)
    table.add(spark.range(1).selectExpr("id", "string(NULL) AS name"), 10)
    assert values(table.latest(["id"]), "id", "name") == [(0, None), (1, "old")]


def test_read_readings_accepts_vehicle_id_as_key(spark, tmp_path):
    renamed = make_arrow_table([reading(1)], schemas.READINGS_SCHEMA).rename_columns(
        {"device_id": "vehicle_id"}
    )
    assert read_readings(
        spark, append_parquet(tmp_path / "t", renamed)
    ).first().asDict() == reading(1)


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = get_checkpoint_dir(spark)
    assert new_folder(spark, "job").startswith(checkpoint_dir)
    existing_checkpoints = set(
        Path(checkpoint_dir.removeprefix("file:")).glob("**/rdd-*")
    )
    materialize(spark.range(3))
    assert (
        set(Path(checkpoint_dir.removeprefix("file:")).glob("**/rdd-*"))
        > existing_checkpoints
    )


def test_cluster_requires_explicit_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_batch_and_stream_readers_require_device_id_or_vehicle_id(spark, tmp_path):
    renamed = make_arrow_table([reading(1)], schemas.READINGS_SCHEMA).rename_columns(
        {"device_id": "vehicle_id"}
    )
    path = append_parquet(tmp_path / "vehicle_telemetry.parquet", renamed)
    stream_df = stream_readings(spark, path, ZERO_INTERVAL_TRIGGER)
    collected_rows = read_table(spark, str(tmp_path), "vehicle_telemetry").collect()
    query = run_batches(
        stream_df,
        lambda df, _: collected_rows.extend(df.collect()),
        tmp_path,
        ZERO_INTERVAL_TRIGGER,
    )
    query.processAllAvailable()
    query.stop()
    assert [row.asDict() for row in collected_rows] == [reading(1)] * 2
    with pytest.raises(ValueError, match="device_id or vehicle_id"):
        read_readings(
            spark,
            append_parquet(tmp_path / "keyless", renamed.drop_columns("vehicle_id")),
        )


def test_rejects_mixing_versioned_and_batch_layouts(spark, tmp_path):
    batched_path, versioned_path = (
        str(tmp_path / name) for name in ("batched", "replaced")
    )
    BatchTable(spark, batched_path, ID_SCHEMA).add(spark.range(2), 0)
    Table(spark, versioned_path, ID_SCHEMA).replace(spark.range(2))
    for write in (Table.replace, Table.append):
        with pytest.raises(MixedLayoutError):
            write(Table(spark, batched_path, ID_SCHEMA), spark.range(1))
    with pytest.raises(MixedLayoutError):
        BatchTable(spark, versioned_path, ID_SCHEMA).add(spark.range(1), 0)
    with pytest.raises(MixedLayoutError):
        read_stream(spark, versioned_path, ID_SCHEMA, ZERO_INTERVAL_TRIGGER)
    assert all(
        Table(spark, path, ID_SCHEMA).read().count() == 2
        for path in (batched_path, versioned_path)
    )


def test_running_stream_fails_when_source_table_is_replaced(spark, tmp_path):
    table = Table(
        spark, append_parquet(tmp_path / "t", [{"id": 1}], ID_SCHEMA), ID_SCHEMA
    )
    collected_rows = []
    stream_df = read_stream(spark, table.path, ID_SCHEMA, ZERO_INTERVAL_TRIGGER)
    query = run_batches(
        stream_df,
        lambda df, _: collected_rows.extend(df.collect()),
        tmp_path,
        ZERO_INTERVAL_TRIGGER,
    )
    query.processAllAvailable()
    table.replace(table.read())
    with pytest.raises(Exception, match="replaced as a whole"):
        query.awaitTermination(120)
    assert collected_rows == [(1,)]


def test_compaction_preserves_result_and_bounds_files_read(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(COMPACTION_INTERVAL_KEY, "3")
    table = BatchTable(session, str(tmp_path / "t"), "id bigint, seen int")
    for batch_id in (0, 1, 2, 2, 3, 4, 5, 6):
        table.upsert(
            session.sql(f"SELECT {batch_id % 4}L AS id, {batch_id} AS seen"),
            batch_id,
            ["id"],
        )
    assert values(table.latest(["id"]), "id", "seen") == [
        (0, 4),
        (1, 5),
        (2, 6),
        (3, 3),
    ]
    dirs_read = {Path(path).parent.name for path in table.latest(["id"]).inputFiles()}
    assert dirs_read == {"through-5", "batch=6"}
