"""Distributed training of one random forest per sensor, for one or many models of any size.

Each model's features are binned once, and each tree's bootstrap sample is determined by the seed,
the tree id and the row id. A forest therefore depends only on its own rows, not on partitioning.

A model that fits in one task is trained locally in that task. A larger one is trained level-wise
from histograms without shuffling rows, and each subtree is finished locally once its rows fit in a
task (Panda et al., "PLANET: Massively Parallel Learning of Tree Ensembles with MapReduce", 2009).
All models are trained in the same Spark jobs.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby, pairwise
from operator import attrgetter, itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse import schemas
from roadpulse.models.forest import Forest
from roadpulse.models.growing import (
    NODE_DTYPE,
    HistogramShape,
    Samples,
    sum_by_cell,
    nodes_to_trees,
    bootstrap_weights,
    grow_subtrees,
    histogram,
    make_leaf_nodes,
    quantile_cuts,
    find_leaf_indices,
    split,
)
from roadpulse.models.trees import matrix, trees_to_arrow
from roadpulse.operators.features import FEATURES
from roadpulse.operators.frames import (
    with_sql_columns,
    get_shuffle_partitions,
    repartition_for_parallelism,
    summarize,
)
from roadpulse.schemas import SENSORS
from roadpulse.sources.workspace import materialize

# Approximate maximum number of training rows per task. Each row needs a few hundred bytes.
ROWS_PER_TASK = 250_000

# Bin edges are quantiles of about this many rows per model, sampled by row hash (``draw``).
_BINNING_ROWS = 20_000
# A small model's trees are split into groups so that rows times trees per task is about this value.
_SAMPLES_PER_TREE_GROUP = 100_000
_NODES_PER_BUNDLE = 1 << 18

_BLOCK_KEYS = ["model", "block"]
_BLOCK_SCHEMA = "model string, row_count bigint, block bigint, cuts binary, least_draw bigint, rows binary"
_MODEL_TREES_SCHEMA = f"model string, {schemas.TREES_SCHEMA}"
_NODE_PART_SCHEMA = (
    "model string, tree_id bigint, number bigint, is_counted boolean, part binary"
)
_BRANCH_SCHEMA = (
    "model string, tree_id bigint, is_open boolean, nodes binary, children binary"
)

_BINS_FIELD = ("bins", np.uint8, len(FEATURES))
_ROW_DTYPE = np.dtype(
    [("draw", np.int64), _BINS_FIELD, ("labels", np.int32, len(SENSORS))]
)
_SAMPLE_DTYPE = np.dtype([_BINS_FIELD, ("weight", np.uint8), ("label", np.int32)])


class _BlockSlice(NamedTuple):
    """Consecutive rows of one block, identified by ``key``: (model, row count, block number)."""

    key: tuple[str, int, int]
    x: np.ndarray
    labels: np.ndarray
    draw: np.ndarray
    sets_bins: np.ndarray
    is_home: np.ndarray


class EmptyTrainingSetError(ValueError):
    """Raised when the readings produce no training rows."""


@dataclass(frozen=True)
class ForestParams:
    """Forest hyperparameters: trees per sensor, maximum depth, sampling seed and bins per feature."""

    num_trees: int = 200
    max_depth: int = 15
    seed: int = 42
    max_bins: int = 64

    def __post_init__(self) -> None:
        if (
            self.num_trees < 1
            or not 0 < self.max_depth <= 30
            or not 2 <= self.max_bins <= 256
        ):
            raise ValueError(
                "A forest needs a tree, a depth from 1 to 30, and 2 to 256 bins"
            )

    @property
    def columns(self) -> list[str]:
        """SQL expressions for the ``num_trees`` and ``max_depth`` report columns."""
        return [f"{self.num_trees} AS num_trees", f"{self.max_depth} AS max_depth"]

    @property
    def tree_count(self) -> int:
        return self.num_trees * len(SENSORS)

    @property
    def grid(self) -> HistogramShape:
        return HistogramShape(len(FEATURES), self.max_bins)


FULL_FOREST = ForestParams()
# Sufficient for trial runs and for comparing features or retraining schedules.
SMALL_FOREST = ForestParams(num_trees=10, max_depth=5)


def fit_forest(
    train: DataFrame,
    row_count: int,
    size: ForestParams = FULL_FOREST,
    task_rows: int = ROWS_PER_TASK,
) -> Forest:
    """Fit one forest per sensor on ``train``, which has ``row_count`` feature rows."""
    if not row_count:
        raise EmptyTrainingSetError(
            "Nothing to train on: no device has enough complete readings flagged is_valid"
        )
    fleet_train = with_sql_columns(train, model="'fleet'", row_count=f"{row_count}L")
    return Forest(
        materialize(fit_forests(fleet_train, row_count, size, task_rows).drop("model"))
    )


def fit_forests(
    train: DataFrame, max_row_count: int, size: ForestParams, task_rows: int
) -> DataFrame:
    """Fit the trees of each ``model`` from feature rows that include their model's ``row_count``.

    Each tree is trained on a bootstrap sample of all its model's rows and considers every feature
    at every split. ``max_row_count`` is the largest ``row_count``. ``task_rows`` affects only the
    execution plan, not the resulting trees.
    """
    tasks = max_row_count // task_rows + 1
    blocks = materialize(_build_binned_blocks(train, size, task_rows, tasks))
    num_groups_expr = f"least(ceil(row_count * {size.tree_count} / {_SAMPLES_PER_TREE_GROUP}), {size.tree_count})"
    small_models = with_sql_columns(
        blocks.filter(f"row_count <= {task_rows}"), shares=num_groups_expr
    )
    replicated = repartition_for_parallelism(
        with_sql_columns(small_models, share="explode(sequence(0, shares - 1))"),
        ["model", "share"],
    )
    trees = replicated.mapInArrow(partial(_grow_tree_groups, size), _MODEL_TREES_SCHEMA)
    if max_row_count <= task_rows:
        return trees
    large_models = blocks.filter(f"row_count > {task_rows}")
    return trees.union(_grow_level_wise(large_models, size, task_rows, tasks))


def _build_binned_blocks(
    train: DataFrame, size: ForestParams, task_rows: int, tasks: int
) -> DataFrame:
    """Bin each model's rows and pack them into task-sized blocks.

    The binning sample is replicated to every block so that all blocks compute the same bin edges.
    It is sorted first and the remaining rows are binned batch by batch, so a task never holds all
    of a block's raw features in memory.
    """
    rows = with_sql_columns(
        train,
        draw=f"xxhash64({size.seed}L, id)",
        blocks=f"(row_count - 1) div {task_rows} + 1",
        home="pmod(xxhash64(id), blocks)",
        sets_bins=f"pmod(draw, row_count) < {_BINNING_ROWS}",
    ).selectExpr(
        *("model", "row_count", "draw", "home", "sets_bins", *SENSORS, *FEATURES),
        "explode(IF(sets_bins, sequence(0, blocks - 1), array(home))) AS block",
    )
    sorted_rows = _repartition_by_block(rows, tasks).sortWithinPartitions(
        *_BLOCK_KEYS, ~rows["sets_bins"]
    )
    return sorted_rows.mapInArrow(partial(_bin_blocks, size), _BLOCK_SCHEMA)


def _repartition_by_block(rows: DataFrame, tasks: int) -> DataFrame:
    """Assign each of a model's blocks to a different partition, avoiding hash collisions."""
    tasks = max(get_shuffle_partitions(rows.sparkSession), tasks)
    return rows.repartitionById(
        tasks, F.expr(f"int(pmod(hash(model) + block, {tasks}))")
    )


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[_BlockSlice]:
    for batch in filter(len, batches):
        rows = pa.table(batch)
        columns = ("model", "row_count", "block", "home", "draw", "sets_bins")
        model, row_count, block, home_block, row_hash, in_binning_sample = (
            rows[c].to_numpy() for c in columns
        )
        fields = (
            matrix(rows, FEATURES),
            matrix(rows, SENSORS),
            row_hash,
            in_binning_sample,
            home_block == block,
        )
        starts = (
            np.flatnonzero((model[1:] != model[:-1]) | (block[1:] != block[:-1])) + 1
        )
        for start, end in pairwise([0, *starts, len(rows)]):
            key = (model[start], int(row_count[start]), int(block[start]))
            yield _BlockSlice(key, *(field[..., start:end] for field in fields))


def _bin_blocks(
    size: ForestParams, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for (model, row_count, block), slices in groupby(
        _pieces(batches), attrgetter("key")
    ):
        buffered = []
        for block_slice in slices:
            buffered.append(block_slice)
            if not block_slice.sets_bins[-1]:
                break
        binning_sample = np.hstack(
            [block_slice.x[:, block_slice.sets_bins] for block_slice in buffered]
        )
        row_hashes = np.hstack(
            [block_slice.draw[block_slice.sets_bins] for block_slice in buffered]
        )
        cuts = np.array([quantile_cuts(x, size.max_bins) for x in binning_sample])
        yield pa.record_batch(
            {
                "model": [model],
                "row_count": [row_count],
                "block": [block],
                "cuts": [cuts.tobytes()],
                "least_draw": [row_hashes.min()],
                "rows": [
                    b"".join(
                        _bin_slice(block_slice, cuts)
                        for block_slice in chain(buffered, slices)
                    )
                ],
            }
        )


def _bin_slice(block_slice: _BlockSlice, cuts: np.ndarray) -> bytes:
    binned = np.empty(len(block_slice.draw), _ROW_DTYPE)
    binned["draw"], binned["labels"] = block_slice.draw, block_slice.labels.T
    binned["bins"] = np.transpose([*map(np.searchsorted, cuts, block_slice.x)])
    return binned[block_slice.is_home].tobytes()


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield each block as a dict, with its packed rows decoded into one array per field.

    A record with null ``rows`` reuses the preceding block, overridden by its own non-null columns.
    """
    block = {}
    for batch in batches:
        for i in range(len(batch)):
            (record,) = batch.drop_columns("rows").slice(i, 1).to_pylist()
            if (packed := batch["rows"][i]).is_valid:
                rows = np.frombuffer(packed.as_buffer(), _ROW_DTYPE)
                block = record | {
                    name: np.ascontiguousarray(rows[name].T)
                    for name in _ROW_DTYPE.names
                }
            yield block | {
                name: value for name, value in record.items() if value is not None
            }


def _block_bootstrap_weights(block: dict, tree_ids: np.ndarray) -> np.ndarray:
    """Return the bootstrap weight of each row for each tree.

    One row per model is included in every sample so that no sample is empty.
    """
    row_hashes = block["draw"]
    return np.maximum(
        bootstrap_weights(row_hashes, tree_ids), row_hashes == block["least_draw"]
    )


def _draw_bootstrap_samples(
    block: dict, tree_ids: np.ndarray, size: ForestParams
) -> Samples:
    """Return the block's rows that are in each tree's bootstrap sample."""
    row_hashes = block["draw"]
    weights = _block_bootstrap_weights(block, tree_ids[:, None])
    sampled_idx = np.flatnonzero(weights > 0)
    tree_idx = sampled_idx // max(len(row_hashes), 1)
    row_idx = sampled_idx - tree_idx * len(row_hashes)
    labels = block["labels"][tree_ids // size.num_trees].take(sampled_idx)
    return Samples(
        tree_idx, block["bins"].take(row_idx, axis=1), weights.take(sampled_idx), labels
    )


def _build_tree_rows(
    model: str, nodes: np.ndarray, cuts: bytes, size: ForestParams
) -> dict:
    tree_ids = np.sort(nodes["tree_id"][nodes["number"] == 1])
    bin_edges = np.frombuffer(cuts).reshape(len(FEATURES), -1)
    trees = nodes_to_trees(nodes, bin_edges, (tree_ids // size.num_trees).tolist())
    arrow_trees = trees_to_arrow(trees, FEATURES)
    return {"model": [model] * len(trees), "tree_id": tree_ids, "nodes": arrow_trees}


def _grow_tree_groups(
    size: ForestParams, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in _iter_blocks(batches):
        tree_ids = np.arange(block["share"], size.tree_count, block["shares"])
        samples = _draw_bootstrap_samples(block, tree_ids, size)
        nodes = grow_subtrees(
            make_leaf_nodes(tree_ids, 1), samples, size.grid, size.max_depth
        )
        yield pa.record_batch(
            _build_tree_rows(block["model"], nodes, block["cuts"], size)
        )


def _grow_level_wise(
    blocks: DataFrame, size: ForestParams, task_rows: int, tasks: int
) -> DataFrame:
    """Grow the trees of multi-block models, with one pass over the blocks per level.

    The ``crown`` column holds the top of each tree: the nodes split from histograms and their
    children. These nodes are replicated to each block in bundles of bounded size, sorted after the
    block's own record, and are never collected in one place.
    """
    block_ids = summarize(blocks, ["model"], blocks="collect_list(block)")
    scan_input = with_sql_columns(blocks, crown="array(X'')")
    branches = None
    for depth in range(size.max_depth):
        parts = scan_input.mapInArrow(
            partial(_scan_level, size, depth, task_rows), _NODE_PART_SCHEMA
        )
        expand_node = partial(_split_or_grow_node, size, size.max_depth - depth)
        node_keys = ["model", "tree_id", "number"]
        by_node = repartition_for_parallelism(parts, node_keys).groupBy(*node_keys)
        level = materialize(
            by_node.applyInArrow(
                lambda node_parts: expand_node(node_parts), _BRANCH_SCHEMA
            )
        )
        branches = level if branches is None else branches.union(level)
        if level.filter("is_open").isEmpty():
            break
        trees_per_bundle = max(_NODES_PER_BUNDLE >> depth + 2, 1)
        bundled = with_sql_columns(
            branches.filter("is_open"), bundle=f"tree_id div {trees_per_bundle}"
        )
        top_nodes = summarize(
            bundled, ["model", "bundle"], crown="collect_list(nodes || children)"
        )
        replicated = with_sql_columns(
            top_nodes.join(block_ids, "model"), block="explode(blocks)"
        ).drop("blocks")
        combined = _repartition_by_block(
            blocks.unionByName(replicated, allowMissingColumns=True), tasks
        )
        scan_input = combined.sortWithinPartitions(
            *_BLOCK_KEYS, F.asc_nulls_first("bundle")
        )

    def assemble_tree(tree_branches: pa.Table) -> pa.Table:
        nodes = _deduplicate_nodes(tree_branches["nodes"].to_pylist())
        model, cuts = (tree_branches[name][0].as_py() for name in ("model", "cuts"))
        return pa.table(_build_tree_rows(model, nodes, cuts, size))

    branch_nodes = branches.selectExpr("model", "tree_id", "nodes || children AS nodes")
    cuts = summarize(blocks, ["model"], cuts="first(cuts)")
    cuts_per_tree = with_sql_columns(
        cuts, tree_id=f"explode(sequence(0L, {size.tree_count - 1}L))"
    )
    tree_keys = ["model", "tree_id"]
    return (
        branch_nodes.join(cuts_per_tree, tree_keys)
        .groupBy(*tree_keys)
        .applyInArrow(assemble_tree, _MODEL_TREES_SCHEMA)
    )


def _deduplicate_nodes(packed: list[bytes]) -> np.ndarray:
    """Sort and deduplicate nodes by tree id and node number, preferring split nodes over leaves."""
    nodes = np.frombuffer(b"".join(packed), NODE_DTYPE)
    nodes = nodes[np.lexsort((-nodes["feature"], nodes["number"], nodes["tree_id"]))]
    return nodes[np.diff(nodes["tree_id"] << 32 | nodes["number"], prepend=-1) > 0]


def _scan_level(
    size: ForestParams, depth: int, task_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit a partial histogram per block and node at ``depth``, or the rows if the node is small."""
    for block in filter(itemgetter("crown"), _iter_blocks(batches)):
        top_nodes = (
            _deduplicate_nodes(block["crown"])
            if depth
            else make_leaf_nodes(np.arange(size.tree_count), 1)
        )
        tree_ids, tree_starts = np.unique(top_nodes["tree_id"], return_index=True)
        for tree_id, tree_nodes in zip(tree_ids, np.split(top_nodes, tree_starts[1:])):
            level_nodes = tree_nodes[tree_nodes["number"] >= 1 << depth]
            if not len(level_nodes):
                continue
            # Rows that are out-of-bag or reach a leaf above this level are kept with zero weight.
            node_idx = find_leaf_indices(tree_nodes, block["bins"], size.grid) - (
                len(tree_nodes) - len(level_nodes)
            )
            weights = _block_bootstrap_weights(block, tree_id) * (node_idx >= 0)
            labels = block["labels"][tree_id // size.num_trees]
            samples = Samples(node_idx.clip(0), block["bins"], weights, labels)
            is_counted = (level_nodes["weight"] > task_rows) | (depth == 0)
            parts = _build_node_parts(samples, is_counted, size.grid)
            emitted_idx = list(parts)
            if parts:
                yield pa.record_batch(
                    {
                        "model": [block["model"]] * len(parts),
                        **{
                            name: level_nodes[name][emitted_idx]
                            for name in ("tree_id", "number")
                        },
                        "is_counted": is_counted[emitted_idx],
                        "part": list(parts.values()),
                    }
                )


def _build_node_parts(
    samples: Samples, is_counted: np.ndarray, hist_shape: HistogramShape
) -> dict[int, bytes]:
    """Map each non-empty node's index to its packed histogram if ``is_counted``, else to its rows."""
    parts, in_bag = {}, samples.weight > 0
    emit_as_row = in_bag & ~is_counted.take(samples.place)
    if (in_bag & ~emit_as_row).any():
        hist = histogram(samples, hist_shape)
        cell_nodes, hist[0] = np.divmod(hist[0], hist_shape.features * hist_shape.bins)
        node_idx, starts = np.unique(cell_nodes, return_index=True)
        parts |= zip(node_idx.tolist(), np.hsplit(hist, starts[1:]))
    row_idx = np.flatnonzero(emit_as_row)
    rows = samples.take(row_idx[np.argsort(samples.place[row_idx])])
    node_idx, starts = np.unique(rows.place, return_index=True)
    parts |= zip(node_idx.tolist(), np.split(_pack_samples(rows), starts[1:]))
    return {idx: part.tobytes() for idx, part in parts.items()}


def _pack_samples(samples: Samples) -> np.ndarray:
    packed = np.empty(len(samples.place), _SAMPLE_DTYPE)
    packed["bins"], packed["weight"], packed["label"] = samples.bins.T, *samples[2:]
    return packed


def _split_or_grow_node(
    size: ForestParams, remaining_depth: int, parts: pa.Table
) -> pa.Table:
    """Split a node using its merged histograms, or grow its whole subtree from its rows."""
    nodes = make_leaf_nodes(parts["tree_id"][:1].to_numpy(), parts["number"][0].as_py())
    children = nodes[:0]
    packed = parts["part"].to_pylist()
    if parts["is_counted"][0].as_py():
        partial_hists = np.hstack(
            [np.frombuffer(part, np.int64).reshape(3, -1) for part in packed]
        )
        children = split(nodes, sum_by_cell(*partial_hists), size.grid)
    else:
        rows = np.frombuffer(b"".join(packed), _SAMPLE_DTYPE)
        fields = (rows["bins"].T.copy(), rows["weight"], rows["label"])
        nodes = grow_subtrees(
            nodes,
            Samples(np.zeros(len(rows), int), *fields),
            size.grid,
            remaining_depth,
        )
    return pa.table(
        {
            **{name: parts[name][:1] for name in ("model", "tree_id")},
            "is_open": [len(children) > 0],
            "nodes": [nodes.tobytes()],
            "children": [children.tobytes()],
        }
    )
