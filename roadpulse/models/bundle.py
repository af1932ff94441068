"""Versioned model bundles: all artifacts needed for scoring, saved and replaced atomically."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from roadpulse.models.forest import Forest
from roadpulse.operators.alerts import flag_anomalies
from roadpulse.operators.features import (
    BY_DEVICE,
    FEATURES,
    READING_KEY,
    build_scoring_features,
)
from roadpulse.operators.frames import create_small_df
from roadpulse.operators.recent import get_latest_features
from roadpulse.schemas import SENSORS, THRESHOLDS_SCHEMA
from roadpulse.sources.fleet import read_table, table_path
from roadpulse.sources.folders import Folder

_TREES = "model_trees"
_THRESHOLDS = "model_thresholds"
_MANIFEST = "bundle.json"


class IncompleteBundleError(ValueError):
    """Raised when a bundle's artifacts are missing or inconsistent with each other."""


@dataclass(frozen=True)
class ModelBundle:
    """A forest and its alert thresholds, ordered as their clauses appear in an alert.

    ``include_current`` records whether the rolling mean used in training included the current reading.
    """

    forest: Forest
    thresholds: Mapping[str, float]
    include_current: bool = True

    def features(
        self, readings: DataFrame, keys: Sequence[str] = BY_DEVICE
    ) -> DataFrame:
        """Build the features this forest expects for every complete reading."""
        return build_scoring_features(readings, self.include_current, keys=keys)

    def score(
        self, features: DataFrame, keep_cols: Sequence[str] = READING_KEY
    ) -> DataFrame:
        """Predict sensor values and flag anomalies. ``keep_cols`` must include ``device_id``."""
        return flag_anomalies(self.forest.predict(features, keep_cols), self.thresholds)

    def score_latest(self, readings: DataFrame) -> DataFrame:
        """Score the latest complete reading of each device."""
        return self.score(get_latest_features(readings, self.include_current))


def save_bundle(bundle: ModelBundle, path: str) -> None:
    """Publish the bundle as the folder's latest version. An interrupted save has no effect."""
    forest = bundle.forest
    spark = forest.trees.sparkSession
    thresholds = create_small_df(
        spark, list(bundle.thresholds.items()), THRESHOLDS_SCHEMA
    )
    manifest = {
        "features": list(forest.features),
        "sensors": list(bundle.thresholds),
        "include_current": bundle.include_current,
        "trees": len(forest.sizes),
    }
    with Folder(spark, path).replacing() as staging_dir:
        forest.trees.write.parquet(table_path(staging_dir.path, _TREES))
        thresholds.write.parquet(table_path(staging_dir.path, _THRESHOLDS))
        staging_dir.write_text(_MANIFEST, json.dumps(manifest, indent=2))


def load_bundle(
    spark: SparkSession, path: str, version: int | None = None
) -> ModelBundle:
    """Load the given version of a bundle, defaulting to the latest.

    An unversioned folder only needs ``model_trees.parquet`` and ``model_thresholds.parquet``.
    Without a manifest, the default features are assumed.
    """
    root = Folder(spark, path)
    version = root.version() if version is None else version
    folder = root.at_version(version)
    required = [
        f"{_TREES}.parquet",
        f"{_THRESHOLDS}.parquet",
        *([_MANIFEST] if version else []),
    ]
    if missing := [name for name in required if not (folder / name).exists()]:
        raise IncompleteBundleError(
            f"The bundle in {folder.path} lacks {', '.join(missing)}"
        )

    manifest = (
        json.loads(folder.read_text(_MANIFEST)) if (folder / _MANIFEST).exists() else {}
    )
    forest = Forest(
        read_table(spark, folder.path, _TREES), manifest.get("features", FEATURES)
    )
    thresholds = dict(read_table(spark, folder.path, _THRESHOLDS).collect())
    sensors = manifest.get("sensors", SENSORS)
    if missing_sensors := [
        sensor for sensor in sensors if thresholds.get(sensor) is None
    ]:
        raise IncompleteBundleError(
            f"The bundle in {folder.path} has no threshold for {missing_sensors}"
        )
    if not forest.sizes or len(forest.sizes) != manifest.get(
        "trees", len(forest.sizes)
    ):
        raise IncompleteBundleError(
            f"The bundle in {folder.path} lacks some of its trees"
        )
    return ModelBundle(
        forest,
        {s: thresholds[s] for s in sensors},
        manifest.get("include_current", True),
    )
