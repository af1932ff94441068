"""Per-device anomaly detectors for vehicles with enough history, since engine behaviour varies."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from roadpulse import schemas
from roadpulse.functions.sql import comma_separated
from roadpulse.models.detector import calibrate_and_evaluate
from roadpulse.models.fitting import (
    FULL_FOREST,
    ROWS_PER_TASK,
    ForestParams,
    fit_forests,
)
from roadpulse.models.forest import NODES_PER_SHARD, with_residuals
from roadpulse.models.trees import matrix, sum_leaves_per_reading
from roadpulse.operators.features import (
    FEATURES,
    TEST_SPLIT_DIVISOR,
    READING_KEY,
    build_device_series,
    build_training_features,
)
from roadpulse.operators.frames import with_sql_columns, unpivot_sensors, summarize
from roadpulse.operators.joins import look_up
from roadpulse.schemas import SENSORS
from roadpulse.sources.folders import Folder
from roadpulse.sources.workspace import materialize

MIN_HISTORY = 100

# Devices with little data are batched for prediction into pools of about this many rows plus tree nodes.
_POOL_SIZE = 100_000

_DEVICE_TREES_SCHEMA = f"device_id string, {schemas.TREES_SCHEMA}"
_DEVICE_THRESHOLDS_SCHEMA = f"device_id string, {schemas.THRESHOLDS_SCHEMA}"


@dataclass(frozen=True)
class DeviceModels:
    """A tree table and a threshold table, both with a ``device_id`` column."""

    trees: DataFrame
    thresholds: DataFrame

    def save(self, path: str) -> None:
        """Atomically publish both tables as the folder's latest version."""
        with Folder(self.trees.sparkSession, path).replacing() as staging_dir:
            self.trees.write.parquet(f"{staging_dir.path}/trees")
            self.thresholds.write.parquet(f"{staging_dir.path}/thresholds")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> DeviceModels:
        version_path = Folder(spark, path).current().path
        return cls(
            spark.read.schema(_DEVICE_TREES_SCHEMA).parquet(f"{version_path}/trees"),
            spark.read.schema(_DEVICE_THRESHOLDS_SCHEMA).parquet(
                f"{version_path}/thresholds"
            ),
        )

    def score(self, features: DataFrame) -> DataFrame:
        """Flag anomalies per feature row and sensor, skipping devices that have no model."""
        predictions = predict_by_device(self.trees, materialize(features), READING_KEY)
        residuals = unpivot_sensors(
            predictions,
            READING_KEY,
            reading="{s}",
            predicted="{s}_pred",
            residual="{s}_residual",
        )
        with_thresholds = look_up(
            materialize(residuals), self.thresholds, ["device_id", "sensor"]
        )
        return with_sql_columns(with_thresholds, flagged="residual > threshold")


def train_device_models(
    readings: DataFrame,
    size: ForestParams = FULL_FOREST,
    min_history: int = MIN_HISTORY,
    task_rows: int = ROWS_PER_TASK,
) -> tuple[DeviceModels, DataFrame]:
    """Fit a model on the first 80% of each device's rows and evaluate it on the rest.

    Returns the models and a report with one row per device and sensor.
    """
    features = materialize(build_training_features(readings))
    counts = summarize(features, ["device_id"], total="count(*)").filter(
        f"total >= {min_history}"
    )
    train_rows_expr = (
        f"total * {TEST_SPLIT_DIVISOR - 1} div {TEST_SPLIT_DIVISOR} AS train_rows"
    )
    train_sizes = materialize(counts.selectExpr("device_id", train_rows_expr))
    numbered = build_device_series(readings).numbered(
        look_up(features, train_sizes, ["device_id"]), "row_no"
    )
    split_df = materialize(with_sql_columns(numbered, is_test="row_no > train_rows"))

    max_row_count = train_sizes.selectExpr("coalesce(max(train_rows), 0)").first()[0]
    train = with_sql_columns(
        split_df.filter("NOT is_test"), model="device_id", row_count="train_rows"
    )
    fitted = fit_forests(train, max_row_count, size, task_rows)
    trees = materialize(fitted.withColumnRenamed("model", "device_id"))
    predictions = materialize(
        predict_by_device(trees, split_df, ["device_id", "is_test"], task_rows)
    )
    report = materialize(
        calibrate_and_evaluate(predictions, ["device_id"]).selectExpr(
            "device_id",
            "sensor",
            *size.columns,
            "train_rows",
            "test_rows",
            "baseline_mae",
            "mae",
            "threshold",
        )
    )
    return (
        DeviceModels(trees, report.select("device_id", "sensor", "threshold")),
        report,
    )


def predict_by_device(
    trees: DataFrame,
    features: DataFrame,
    keep_cols: Sequence[str],
    task_rows: int = ROWS_PER_TASK,
    shard_nodes: int = NODES_PER_SHARD,
) -> DataFrame:
    """Like ``Forest.predict``, but with each device's own trees. Devices without trees are dropped.

    A device's rows are split into blocks and its trees into shards, usually one of each. Every
    block is cogrouped with every shard, and the partial sums are aggregated by reading ``id``.
    Devices with little data are pooled, as the overhead of one UDF call each would exceed the cost
    of their predictions.
    """
    row_counts = summarize(features, ["device_id"], row_count="count(*)")
    node_counts = summarize(trees, ["device_id"], node_count="sum(size(nodes.low))")
    device_sizes = materialize(
        with_sql_columns(
            row_counts.join(node_counts, "device_id"),
            owner="monotonically_increasing_id()",
            load="row_count + node_count",
        )
    )
    num_pools = device_sizes.selectExpr(
        f"coalesce(sum(load), 0) div {_POOL_SIZE} + 1"
    ).first()[0]
    pool_expr = f"IF(load < {_POOL_SIZE}, pmod(xxhash64(device_id), {num_pools}), -1 - owner) AS pool"
    layout = device_sizes.selectExpr(
        "device_id",
        "owner",
        "load",
        f"row_count div {task_rows} + 1 AS blocks",
        f"node_count div {shard_nodes} + 1 AS shards",
    )
    columns = list(dict.fromkeys(["id", "device_id", *keep_cols, *SENSORS]))
    tiled_rows = look_up(features, layout, ["device_id"]).selectExpr(
        *dict.fromkeys([*columns, *FEATURES, "owner"]),
        pool_expr,
        "pmod(xxhash64(id), blocks) AS block",
        "explode(sequence(0, shards - 1)) AS shard",
    )
    tiled_trees = look_up(trees, layout, ["device_id"]).selectExpr(
        *("tree_id", "nodes", "owner", pool_expr),
        "pmod(tree_id, shards) AS shard",
        "explode(sequence(0, blocks - 1)) AS block",
    )
    tile_keys = ("pool", "block", "shard")
    sums_schema = comma_separated(
        f"{sensor}_sum double, {sensor}_votes bigint" for sensor in SENSORS
    )
    partial_sums = (
        tiled_rows.groupBy(*tile_keys)
        .cogroup(tiled_trees.groupBy(*tile_keys))
        .applyInArrow(
            lambda block, shard: _sum_tile_leaves(block, shard, columns),
            f"{tiled_rows.select(*columns).schema.toDDL()}, {sums_schema}",
        )
    )
    pred_exprs = {f"{s}_pred": f"sum({s}_sum) / sum({s}_votes)" for s in SENSORS}
    return with_residuals(
        summarize(partial_sums, columns, **pred_exprs).select(
            *keep_cols, *SENSORS, *pred_exprs
        )
    )


def _sum_tile_leaves(
    rows: pa.Table, trees: pa.Table, columns: Sequence[str]
) -> pa.Table:
    if not len(rows) or not len(trees):
        return pa.table({})
    trees = trees.sort_by([("owner", "ascending"), ("tree_id", "ascending")])
    tree_owners = trees["owner"].to_numpy()
    row_owners = rows["owner"].to_numpy()
    tree_ranges = [
        np.searchsorted(tree_owners, row_owners, side) for side in ("left", "right")
    ]
    leaf_totals = sum_leaves_per_reading(
        trees["nodes"], FEATURES, matrix(rows, FEATURES), tree_ranges
    )
    result = {name: rows[name] for name in columns}
    for sensor, sums, votes in zip(SENSORS, *leaf_totals):
        result |= {f"{sensor}_sum": sums, f"{sensor}_votes": votes}
    return pa.table(result)
