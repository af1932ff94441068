"""Task-side routines for growing regression trees on binned rows.

Splits minimize squared error over every feature and every bin (Breiman et al., "Classification and
Regression Trees", 1984). Labels and weights are integers, so histograms merge exactly: a node gets
the same split regardless of how its rows are partitioned across tasks.
"""

from collections.abc import Sequence
from itertools import pairwise
from math import exp, factorial
from typing import NamedTuple

import numpy as np

from roadpulse.models.trees import LEAF, Tree, find_leaves

# Nodes use heap numbering: the root is 1, and the children of n are 2n and 2n + 1. Bins up to and
# including ``bin`` go to the left child. ``total`` is the weighted sum of the labels.
NODE_DTYPE = np.dtype(
    [
        (name, np.int64)
        for name in ("tree_id", "number", "feature", "bin", "weight", "total")
    ]
    + [("gain", np.float64)]
)

_MIN_GAIN = 1e-9
# Maximum number of nodes split from one histogram. Each needs up to 150 kB of memory.
_NODE_BATCH_SIZE = 160
_POISSON_CDF = np.cumsum([exp(-1) / factorial(count) for count in range(15)])
# The top 16 bits of a uniform draw determine its count, except for prefixes that span a CDF step.
_AMBIGUOUS_COUNT = 255
_EDGE_COUNTS = _POISSON_CDF.searchsorted(np.arange(2**16 + 1) / 2**16).astype(np.uint8)
_PREFIX_COUNTS = np.where(np.diff(_EDGE_COUNTS), _AMBIGUOUS_COUNT, _EDGE_COUNTS[:-1])


class HistogramShape(NamedTuple):
    """The dimensions of one node's histogram."""

    features: int
    bins: int


class Samples(NamedTuple):
    """Sampled rows. ``place`` holds each row's node index, and ``bins`` has one column per row."""

    place: np.ndarray
    bins: np.ndarray
    weight: np.ndarray
    label: np.ndarray

    def take(self, indices: np.ndarray) -> "Samples":
        return Samples(*(field.take(indices, axis=-1) for field in self))


def quantile_cuts(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Return cut points between distinct values for similar-sized bins, padded with infinity."""
    ordered = np.sort(values if np.isfinite(values).all() else np.nan_to_num(values))
    distinct = np.concatenate([ordered[:1], ordered[1:][ordered[1:] > ordered[:-1]]])
    cut_idx = np.arange(len(distinct) - 1)
    if len(distinct) > max_bins:
        quantiles = ordered[np.arange(1, max_bins) * len(ordered) // max_bins]
        cut_idx = np.bincount(distinct[:-2].searchsorted(quantiles)).nonzero()[0]
    cuts = np.full(max_bins - 1, np.inf)
    cuts[: len(cut_idx)] = distinct[cut_idx] / 2 + distinct[cut_idx + 1] / 2
    return cuts


def bootstrap_weights(row_seeds: np.ndarray, tree_id: np.ndarray | int) -> np.ndarray:
    """Return each row's Poisson bootstrap weight, determined only by its seed and the tree id."""
    hashes = row_seeds.view(np.uint64) + np.uint64(tree_id)
    shifted = np.empty_like(hashes)
    for multiplier in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        hashes ^= np.right_shift(hashes, 31, out=shifted)
        hashes *= np.uint64(multiplier)
    weights = _PREFIX_COUNTS.take(
        np.right_shift(hashes, 48, out=shifted).view(np.int64)
    )
    ambiguous = np.flatnonzero(weights == _AMBIGUOUS_COUNT)
    weights.put(ambiguous, _POISSON_CDF.searchsorted(hashes.take(ambiguous) / 2.0**64))
    return weights


def make_leaf_nodes(tree_ids: np.ndarray, node_numbers: np.ndarray | int) -> np.ndarray:
    nodes = np.zeros(len(tree_ids), NODE_DTYPE)
    nodes["tree_id"], nodes["number"], nodes["feature"] = tree_ids, node_numbers, LEAF
    return nodes


def histogram(samples: Samples, shape: HistogramShape) -> np.ndarray:
    """Return the non-empty (node, feature, bin) cells with their weights and label totals."""
    weights = samples.weight.astype(np.int64)
    totals = weights * samples.label
    weight_bits = int(weights.sum()).bit_length()
    if weight_bits + int(np.abs(totals).sum()).bit_length() > 62:
        offsets = samples.place * (shape.features * shape.bins)
        cells = samples.bins + np.arange(shape.features)[:, None] * shape.bins + offsets
        return sum_by_cell(cells, weights, totals)

    # Both sums fit in one integer, so pack the weight into the low bits and aggregate in one pass.
    totals <<= weight_bits
    totals += weights
    sums = _cell_sums(samples, totals, shape).ravel()
    cells = np.flatnonzero(sums != 0)
    sums = sums.take(cells)
    return np.vstack([cells, sums & (1 << weight_bits) - 1, sums >> weight_bits])


def _cell_sums(
    samples: Samples, values: np.ndarray, shape: HistogramShape
) -> np.ndarray:
    """Sum ``values`` by node, feature and bin.

    When nodes have many samples, features are processed in pairs: one pass builds their joint
    histogram, whose marginals are the per-feature sums.
    """
    n_nodes = samples.place.max() + 1
    sums = np.zeros((n_nodes, *shape), np.int64)
    cells = np.empty(len(values), np.intp)
    n_paired = (
        shape.features // 2 * 2 if len(values) >= 2 * n_nodes * shape.bins**2 else 0
    )
    if n_paired:
        offsets = samples.place * shape.bins**2
        for feature in range(0, n_paired, 2):
            joint_bins = (
                samples.bins[feature] * np.uint16(shape.bins)
                + samples.bins[feature + 1]
            )
            joint_hist = np.zeros((n_nodes, shape.bins, shape.bins), np.int64)
            np.add.at(
                joint_hist.ravel(), np.add(offsets, joint_bins, out=cells), values
            )
            sums[:, feature], sums[:, feature + 1] = joint_hist.sum(
                axis=2
            ), joint_hist.sum(axis=1)
    if n_paired < shape.features:
        offsets = samples.place * (shape.features * shape.bins)
        for feature in range(n_paired, shape.features):
            np.add(offsets, samples.bins[feature], out=cells)
            np.add.at(sums.ravel()[feature * shape.bins :], cells, values)
    return sums


def sum_by_cell(
    cells: np.ndarray, weights: np.ndarray, totals: np.ndarray
) -> np.ndarray:
    """Return three rows: the sorted distinct cells, their summed weights and summed totals."""
    cells, cell_ids = np.atleast_2d(cells), None
    if cells.max() > 16 * cells.size:
        cell_ids, cells = np.unique(cells, return_inverse=True)
    sums = np.zeros((2, cells.max() + 1), np.int64)
    for row in cells:
        np.add.at(sums[0], row, weights)
        np.add.at(sums[1], row, totals)
    nonempty = np.flatnonzero(sums[0] > 0)
    return np.vstack(
        [
            nonempty if cell_ids is None else cell_ids[nonempty],
            sums.take(nonempty, axis=1),
        ]
    )


def split(nodes: np.ndarray, hist: np.ndarray, shape: HistogramShape) -> np.ndarray:
    """Set each node's sums and best split in place from the histogram, and return the children."""
    cells = hist[0]
    feature_starts = np.searchsorted(
        cells, np.arange(len(nodes) * shape.features + 1) * shape.bins
    )
    node_starts = feature_starts[: -1 : shape.features]
    sizes = feature_starts[shape.features :: shape.features] - node_starts
    # Subtract each feature's sum from the next feature's first cell to reset the cumulative sums.
    left_sums = hist[1:].copy()
    feature_sums = np.add.reduceat(left_sums, feature_starts[:-1], axis=1)
    left_sums[:, feature_starts[1:-1]] -= feature_sums[:, :-1]
    left_sums.cumsum(axis=1, out=left_sums)
    nodes["weight"], nodes["total"] = feature_sums[:, :: shape.features]

    weight = nodes["weight"].astype(float).repeat(sizes)
    left_weight = left_sums[0].astype(float)
    right_weight = weight - left_weight
    gains = left_sums[1] / left_weight
    gains -= (nodes["total"].repeat(sizes) - left_sums[1]) / np.maximum(right_weight, 1)
    for factor in (gains, left_weight, right_weight):
        gains *= factor
    gains /= weight
    max_gains = np.maximum.reduceat(gains, node_starts)
    candidates = np.flatnonzero(gains == max_gains.repeat(sizes))
    is_split = max_gains > _MIN_GAIN
    best = candidates[np.searchsorted(candidates, node_starts[is_split])]
    nodes["feature"][is_split] = cells[best] // shape.bins % shape.features
    nodes["gain"][is_split] = max_gains[is_split]
    # Put the threshold at the midpoint of any empty bins between the two sides.
    nodes["bin"][is_split] = (cells[best] + cells[best + 1] - 1) // 2 % shape.bins

    child_numbers = 2 * nodes["number"][is_split, None] + [0, 1]
    children = make_leaf_nodes(
        np.repeat(nodes["tree_id"][is_split], 2), child_numbers.ravel()
    )
    for name, left_sum in zip(("weight", "total"), left_sums[:, best]):
        children[name][::2], children[name][1::2] = (
            left_sum,
            nodes[name][is_split] - left_sum,
        )
    return children


def route_to_children(nodes: np.ndarray, samples: Samples) -> Samples:
    """Assign the samples of split nodes to their child nodes, dropping samples in leaves."""
    is_split = nodes["feature"] != LEAF
    if not is_split.all():
        samples = samples.take(np.flatnonzero(is_split[samples.place]))
    node_idx = samples.place
    n_samples = len(samples.place)
    sample_bins = samples.bins.take(
        (nodes["feature"] * n_samples).take(node_idx) + np.arange(n_samples)
    )
    goes_right = sample_bins > nodes["bin"].astype(np.uint8).take(node_idx)
    return samples._replace(
        place=(2 * np.cumsum(is_split) - 2).take(node_idx) + goes_right
    )


def grow_subtrees(
    nodes: np.ndarray, samples: Samples, shape: HistogramShape, levels: int
) -> np.ndarray:
    """Return the nodes and up to ``levels`` levels of descendants. Every node must have a sample.

    Wide levels are halved and processed depth-first, so deeper trees need no larger histograms.
    """
    weight = samples.weight.astype(np.int64)
    _, nodes["weight"], nodes["total"] = sum_by_cell(
        samples.place, weight, weight * samples.label
    )
    all_nodes = [nodes]
    stack = [(nodes, samples, levels)] if levels else []
    while stack:
        nodes, samples, levels = stack.pop()
        if len(nodes) > _NODE_BATCH_SIZE:
            mid = len(nodes) // 2
            is_left = samples.place < mid
            left, right = (
                samples.take(np.flatnonzero(mask)) for mask in (is_left, ~is_left)
            )
            stack.append((nodes[mid:], right._replace(place=right.place - mid), levels))
            stack.append((nodes[:mid], left, levels))
            continue
        children = split(nodes, histogram(samples, shape), shape)
        all_nodes.append(children)
        if levels > 1 and len(children):
            stack.append((children, route_to_children(nodes, samples), levels - 1))
    return np.concatenate(all_nodes)


def nodes_to_trees(
    nodes: np.ndarray, cuts: np.ndarray, targets: Sequence[int]
) -> list[Tree]:
    """Convert nodes to trees ordered by tree id, mapping bins back to thresholds in ``cuts``."""
    nodes = nodes.take(np.argsort(nodes["tree_id"] << 32 | nodes["number"]))
    is_root = nodes["number"] == 1
    is_split = nodes["feature"] != LEAF
    roots = np.flatnonzero(is_root)
    root_idx = roots[np.cumsum(is_root) - 1]
    split_counts = np.cumsum(is_split)
    right = 2 * (split_counts - split_counts[root_idx] + is_split[root_idx])
    children = np.where(
        is_split, [right - 1, right], np.arange(len(nodes)) - root_idx
    ).T
    means = nodes["total"] / nodes["weight"]
    cut = cuts[nodes["feature"], nodes["bin"]]
    fields = (nodes["feature"], cut, children.copy(), means[:, None], nodes["gain"])
    return [
        Tree(*(field[start:end] for field in fields), [target])
        for (start, end), target in zip(
            pairwise([*roots.tolist(), len(nodes)]), targets
        )
    ]


def find_leaf_indices(
    nodes: np.ndarray, bins: np.ndarray, shape: HistogramShape
) -> np.ndarray:
    """Return the leaf index of each column of ``bins``, among one tree's nodes sorted by number."""
    if len(nodes) == 1:
        return np.zeros(bins.shape[1], np.intp)
    _, bin_indices = np.indices(shape)
    return find_leaves(nodes_to_tree(nodes, bin_indices, 0), bins).astype(np.intp)


def nodes_to_tree(nodes: np.ndarray, cuts: np.ndarray, target: int) -> Tree:
    """Convert the nodes of a single tree. See ``nodes_to_trees``."""
    return nodes_to_trees(nodes, cuts, [target])[0]
