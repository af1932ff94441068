"""NumPy representation of a regression tree, for use inside Spark tasks.

Feature matrices here have one row per feature and one column per reading.
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from roadpulse.schemas import SENSORS

LEAF = -1

# Batches need about this many readings to amortize NumPy's per-call overhead.
_BATCH_ROWS = 60_000
_SWEEP_MIN_ROWS = 2_000
_SWEEP_MAX_NODES = 256

# Leaf values are summed in tiles that fit in the CPU cache.
_TILE_ROWS, _TILE_TREES = 4096, 32


class Tree(NamedTuple):
    """Parallel arrays with one entry per node, root first. A leaf's children point to itself.

    ``values`` has one column for each of ``targets``, which are indices into ``SENSORS``.
    """

    feature: np.ndarray
    cut: np.ndarray
    children: np.ndarray
    values: np.ndarray
    gain: np.ndarray
    targets: list[int]


def _node_arrays(
    nodes: pa.ChunkedArray, features: Sequence[str]
) -> tuple[np.ndarray, ...]:
    """Return all trees' node arrays concatenated, with child indices relative to each root."""
    flat = pc.list_flatten(nodes).combine_chunks()
    unknown = set(flat.field("feature").unique().drop_null().to_pylist()) - set(
        features
    )
    if unknown:
        raise ValueError(
            f"The forest splits on unknown features: {', '.join(sorted(unknown))}"
        )

    def get_field(name: str, default: float) -> np.ndarray:
        return flat.field(name).fill_null(default).to_numpy()

    feature = (
        pc.index_in(flat.field("feature"), pa.array(features))
        .fill_null(LEAF)
        .to_numpy()
    )
    cut = get_field("cut", np.inf)
    gain = get_field("gain", 0.0)
    children = np.column_stack([get_field("low", 0), get_field("high", 0)])
    values = np.column_stack([get_field(sensor, np.nan) for sensor in SENSORS])
    return feature, cut, children, values, gain


def trees_from_arrow(nodes: pa.ChunkedArray, features: Sequence[str]) -> list[Tree]:
    """Deserialize trees from the ``nodes`` column of a tree table."""
    feature, cut, children, values, gain = _node_arrays(nodes, features)
    trees, start = [], 0
    for size in pc.list_value_length(nodes).to_pylist():
        span = slice(start, start + size)
        node_idx = np.arange(size, dtype=np.int32)[:, None]
        child_idx = np.where(feature[span, None] == LEAF, node_idx, children[span])
        targets = np.flatnonzero(~np.isnan(values[start])).tolist()
        node_values = np.ascontiguousarray(values[span, targets])
        trees.append(
            Tree(feature[span], cut[span], child_idx, node_values, gain[span], targets)
        )
        start += size
    return trees


def trees_to_arrow(trees: Sequence[Tree], features: Sequence[str]) -> pa.ListArray:
    """Serialize trees to the ``nodes`` column of a tree table."""
    feature, cut, children, gain = (
        np.concatenate([getattr(tree, name) for tree in trees])
        for name in ("feature", "cut", "children", "gain")
    )
    offsets = np.cumsum([0, *(len(tree.feature) for tree in trees)])
    values = np.full((len(SENSORS), len(feature)), np.nan)
    for tree, start, end in zip(trees, offsets, offsets[1:]):
        values[tree.targets, start:end] = tree.values.T
    is_leaf = feature == LEAF
    fields = {
        "feature": pa.array(features).take(pa.array(feature, mask=is_leaf)),
        "cut": pa.array(cut, mask=is_leaf),
        "low": pa.array(children[:, 0].astype(np.int32), mask=is_leaf),
        "high": pa.array(children[:, 1].astype(np.int32), mask=is_leaf),
        **{
            sensor: pa.array(row, mask=np.isnan(row))
            for sensor, row in zip(SENSORS, values)
        },
        "gain": pa.array(gain, mask=is_leaf),
    }
    flat = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), flat)


def matrix(table: pa.Table | pa.RecordBatch, columns: Sequence[str]) -> np.ndarray:
    """Return a float64 matrix with one row for each of ``columns``."""
    return np.array([table[name].to_numpy() for name in columns], dtype=np.float64)


def coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge small batches into ones large enough for ``find_leaves`` to run efficiently."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _BATCH_ROWS:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def traverse_tree(
    tree: Tree, x: np.ndarray, roots: np.ndarray | int = 0
) -> Iterator[np.ndarray]:
    """Yield every reading's node index at each depth, from its root until all reach a leaf."""
    n_readings = x.shape[1]
    x_flat = x.ravel()
    reading_idx = np.arange(n_readings)
    node_idx = np.full(n_readings, roots, np.intp)
    while True:
        yield node_idx
        feature = tree.feature.take(node_idx)
        if feature.max(initial=LEAF) == LEAF:
            return
        goes_right = x_flat.take(feature * n_readings + reading_idx) > tree.cut.take(
            node_idx
        )
        node_idx = tree.children.take(2 * node_idx + goes_right).astype(np.intp)


def find_leaves(tree: Tree, x: np.ndarray) -> np.ndarray:
    """Return the index of the leaf that each reading reaches."""
    if x.shape[1] < _SWEEP_MIN_ROWS or not 1 < len(tree.feature) <= _SWEEP_MAX_NODES:
        *_, leaves = traverse_tree(tree, x)
        return leaves

    # In a small tree, evaluating every split for every reading with contiguous uint8 arithmetic is
    # about three times as fast as per-reading traversal, which needs random memory access.
    feature = tree.feature.tolist()
    cut = tree.cut.tolist()
    children = tree.children.tolist()

    def evaluate_subtree(node: int) -> np.ndarray | int:
        if feature[node] == LEAF:
            return node
        left, right = map(evaluate_subtree, children[node])
        delta = right - left
        leaf_idx = (x[feature[node]] > cut[node]).view(np.uint8)
        leaf_idx *= delta % 256 if isinstance(delta, int) else delta
        leaf_idx += left
        return leaf_idx

    return evaluate_subtree(0)


def sum_leaves(trees: Sequence[Tree], x: np.ndarray) -> np.ndarray:
    """Sum the predicted leaf values per sensor and reading, accumulating in tree order."""
    n_readings = x.shape[1]
    if n_readings >= _SWEEP_MIN_ROWS:
        trees, x = _rank_encode(trees, x)
    totals = np.zeros((n_readings, len(SENSORS)))
    for offset in range(0, len(trees), _TILE_TREES):
        tree_leaves = [
            (tree, find_leaves(tree, x))
            for tree in trees[offset : offset + _TILE_TREES]
        ]
        for start in range(0, n_readings, _TILE_ROWS):
            rows = slice(start, start + _TILE_ROWS)
            for tree, leaves in tree_leaves:
                sensors = (
                    slice(None) if len(tree.targets) == len(SENSORS) else tree.targets
                )
                totals[rows, sensors] += tree.values.take(leaves[rows], axis=0)
    return totals.T


def sum_leaves_per_reading(
    nodes: pa.ChunkedArray,
    features: Sequence[str],
    x: np.ndarray,
    tree_ranges: Sequence[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``sum_leaves`` and ``count_trees_per_sensor`` over each reading's own trees.

    ``tree_ranges`` holds each reading's start and exclusive end index into ``nodes``.
    """
    feature, cut, children, values, gain = _node_arrays(nodes, features)
    sizes = pc.list_value_length(nodes).to_numpy()
    roots = np.cumsum(sizes) - sizes
    child_idx = children + np.repeat(roots, sizes)[:, None]
    child_idx[feature == LEAF] = np.flatnonzero(feature == LEAF)[:, None]
    merged_tree = Tree(feature, cut, child_idx, values, gain, list(range(len(SENSORS))))
    has_target = ~np.isnan(values[roots])

    start, end = tree_ranges
    totals, tree_counts = (
        np.zeros((len(start), len(SENSORS)), dtype) for dtype in (float, np.int64)
    )
    for offset in range((end - start).max()):
        tree_idx = start + offset
        *_, leaves = traverse_tree(merged_tree, x, roots.take(tree_idx, mode="clip"))
        mask = (
            has_target.take(tree_idx, axis=0, mode="clip") & (tree_idx < end)[:, None]
        )
        totals += np.where(mask, values.take(leaves, axis=0), 0)
        tree_counts += mask
    return totals.T, tree_counts.T


def _rank_encode(
    trees: Sequence[Tree], x: np.ndarray
) -> tuple[Sequence[Tree], np.ndarray]:
    """Encode cuts and values as their ranks among each feature's cuts, if those fit in int16.

    This preserves every comparison while using a quarter of the memory.
    """
    end_offsets = np.cumsum([len(tree.feature) for tree in trees])
    if end_offsets[-1] // 2 > np.iinfo(np.int16).max:
        return trees, x
    feature = np.concatenate([tree.feature for tree in trees])
    cut = np.concatenate([tree.cut for tree in trees])
    ranks = np.empty(x.shape, np.int16)
    cut_ranks = np.zeros(len(cut), np.int16)
    for index, values in enumerate(x):
        mask = feature == index
        cuts, cut_ranks[mask] = np.unique(cut[mask], return_inverse=True)
        ranks[index] = np.searchsorted(cuts, values)
    return [
        tree._replace(cut=encoded)
        for tree, encoded in zip(trees, np.split(cut_ranks, end_offsets))
    ], ranks


def count_trees_per_sensor(trees: Iterable[Tree]) -> np.ndarray:
    """Count the trees that predict each sensor."""
    return np.bincount(
        [t for tree in trees for t in tree.targets], minlength=len(SENSORS)
    )


def prune_tree(tree: Tree, depth: int) -> Tree:
    """Truncate the tree at ``depth``, turning the nodes at that depth into leaves."""
    levels = [np.zeros(1, np.intp)]
    for _ in range(depth):
        parents = levels[-1]
        levels.append(tree.children[parents[tree.feature[parents] != LEAF]].ravel())
    node_idx = np.concatenate(levels)
    feature = tree.feature[node_idx]
    feature[len(node_idx) - len(levels[-1]) :] = LEAF
    is_split = feature != LEAF
    right = 2 * np.cumsum(is_split)
    children = np.where(
        is_split, [right - 1, right], np.arange(len(node_idx))
    ).T.astype(np.int32, "C")
    return Tree(
        feature,
        tree.cut[node_idx],
        children,
        tree.values[node_idx],
        tree.gain[node_idx],
        tree.targets,
    )
