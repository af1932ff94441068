"""Batch inference with a table of regression trees."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import accumulate, chain, groupby

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from roadpulse.functions.sql import comma_separated, quote
from roadpulse.models.trees import (
    Tree,
    count_trees_per_sensor,
    traverse_tree,
    coalesce_batches,
    matrix,
    prune_tree,
    sum_leaves,
    trees_from_arrow,
)
from roadpulse.operators.features import FEATURES, READING_KEY
from roadpulse.operators.frames import with_sql_columns, unpivot_sensors
from roadpulse.schemas import SENSORS

# Limits each collect or broadcast to about 200 MB of tree arrays.
NODES_PER_SHARD = 3_000_000


@dataclass(frozen=True)
class Forest:
    """A forest backed by a tree table. Each sensor's prediction is the mean over its trees.

    The trees are broadcast, so readings are scored without a shuffle. A forest larger than
    ``shard_nodes`` is broadcast in shards, which each task applies sequentially to every batch.
    ``max_depth`` treats the nodes at that depth as leaves.
    """

    trees: DataFrame
    features: Sequence[str] = FEATURES
    max_depth: int | None = None
    shard_nodes: int = NODES_PER_SHARD

    def predict(self, df: DataFrame, keep: Sequence[str] = READING_KEY) -> DataFrame:
        """Return ``keep`` and the sensors, plus ``<sensor>_pred`` and ``<sensor>_residual``."""
        init_exprs = {f"{sensor}_pred": "0D" for sensor in SENSORS}
        summed_df = self._accumulate(
            df, [*keep, *SENSORS], init_exprs, _add_leaf_values
        )
        means = {
            name: f"{name} / {n_trees}" for name, n_trees in zip(init_exprs, self.votes)
        }
        return with_residuals(with_sql_columns(summed_df, **means))

    def contributions(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Decompose each prediction into a ``base_value`` and a ``contribution`` per ``feature``.

        Along the decision path, each change in expected value is attributed to the parent node's
        split feature. The result has one row per input row, ``sensor`` and feature.
        """
        base_idx = len(self.features)
        init_exprs = {
            f"{sensor}_credits": f"array_repeat(0D, {base_idx + 1})"
            for sensor in SENSORS
        }
        summed_df = self._accumulate(df, keep, init_exprs, _add_feature_contributions)
        means = {
            name: f"transform({name}, c -> c / {n})"
            for name, n in zip(init_exprs, self.votes)
        }
        feature_names = f"array({comma_separated(map(quote, self.features))})"
        return (
            unpivot_sensors(
                with_sql_columns(summed_df, **means), keep, credits="{s}_credits"
            )
            .selectExpr("*", f"posexplode({feature_names}) AS (place, feature)")
            .selectExpr(
                *keep,
                "sensor",
                "feature",
                f"credits[{base_idx}] AS base_value",
                "credits[place] AS contribution",
            )
        )

    @cached_property
    def sizes(self) -> dict[int, int]:
        """The node count of each tree, keyed and sorted by tree id."""
        return dict(sorted(self.trees.selectExpr("tree_id", "size(nodes)").collect()))

    @property
    def shards(self) -> list[Broadcast]:
        """The broadcast tree shards, which tasks read with ``iter_shards``."""
        return self._loaded[0]

    @property
    def votes(self) -> list[int]:
        """The number of trees that predict each sensor."""
        return self._loaded[1]

    @cached_property
    def _loaded(self) -> tuple[list[Broadcast], list[int]]:
        sc = self.trees.sparkSession.sparkContext
        end_offsets = dict(zip(self.sizes, accumulate(self.sizes.values())))
        shards = []
        tree_counts = np.zeros(len(SENSORS), int)
        for _, group in groupby(
            end_offsets, lambda tree_id: end_offsets[tree_id] // self.shard_nodes
        ):
            ids = list(group)
            table = self.trees.filter(
                f"tree_id BETWEEN {ids[0]} AND {ids[-1]}"
            ).toArrow()
            trees = trees_from_arrow(table["nodes"], self.features)
            if self.max_depth is not None:
                trees = [prune_tree(tree, self.max_depth) for tree in trees]
            tree_counts += count_trees_per_sensor(trees)
            trees_by_id = dict(zip(table["tree_id"].to_pylist(), trees))
            shards.append(
                sc.broadcast([tuple(trees_by_id[tree_id]) for tree_id in ids])
            )
        if not tree_counts.all():
            raise ValueError("The forest does not predict every sensor")
        return shards, tree_counts.tolist()

    def _accumulate(
        self, df: DataFrame, keep: Sequence[str], init_exprs: dict[str, str], add_fn
    ):
        """Initialize the ``init_exprs`` columns and add to them with ``add_fn`` in one pass."""
        input_cols = dict.fromkeys([*keep, *self.features])
        df = df.selectExpr(
            *input_cols, *(f"{expr} AS {name}" for name, expr in init_exprs.items())
        )
        schema = StructType(
            [f for f in df.schema if f.name in keep or f.name in init_exprs]
        )
        return df.mapInArrow(
            partial(add_fn, self.shards, self.features, schema.names), schema
        )


def with_residuals(predictions: DataFrame) -> DataFrame:
    """Add each sensor's absolute difference between reading and prediction."""
    return with_sql_columns(
        predictions, **{f"{s}_residual": f"abs({s} - {s}_pred)" for s in SENSORS}
    )


def iter_shards(shards: Sequence[Broadcast]) -> Iterator[list[Tree]]:
    """Yield the trees of each shard.

    A single shard stays cached in worker memory. Multiple shards are reloaded from the executor's
    disk on every call, so that only one is in memory at a time.
    """
    for shard in shards:
        trees = shard.value if len(shards) == 1 else shard.load_from_path(shard._path)
        yield [Tree(*fields) for fields in trees]


def _add_leaf_values(
    shards: Sequence[Broadcast],
    features: Sequence[str],
    output: list[str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    pred_cols = [f"{sensor}_pred" for sensor in SENSORS]
    for batch in coalesce_batches(batches):
        x = matrix(batch, features)
        totals = matrix(batch, pred_cols)
        for trees in iter_shards(shards):
            totals += sum_leaves(trees, x)
        sums = dict(zip(pred_cols, totals))
        yield pa.record_batch({name: sums.get(name, batch[name]) for name in output})


def _add_feature_contributions(
    shards: Sequence[Broadcast],
    features: Sequence[str],
    output: list[str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    contrib_cols = [f"{sensor}_credits" for sensor in SENSORS]
    for batch in batches:
        x = matrix(batch, features)
        row_idx = np.arange(len(batch))[:, None]
        contribs = np.stack(
            [batch[name].flatten().to_numpy() for name in contrib_cols], axis=1
        )
        contribs = contribs.reshape(len(batch), len(features) + 1, len(SENSORS))
        for tree in chain.from_iterable(iter_shards(shards)):
            contribs[:, -1, tree.targets] += tree.values[0]
            path = list(traverse_tree(tree, x))
            for node, child in zip(path, path[1:]):
                delta = tree.values[child] - tree.values[node]
                contribs[row_idx, tree.feature[node, None], tree.targets] += delta
        sums = {
            name: pa.array(list(contribs[:, :, i]))
            for i, name in enumerate(contrib_cols)
        }
        yield pa.record_batch({name: sums.get(name, batch[name]) for name in output})
