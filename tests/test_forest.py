"""Tests for tree inference and training against row-by-row Python reference implementations."""

import random
from itertools import chain

import numpy as np
import pyarrow as pa
import pytest

from roadpulse import schemas
from roadpulse.models import fitting, growing, trees
from roadpulse.models.device_models import predict_by_device
from roadpulse.models.forest import Forest
from roadpulse.operators.features import FEATURES, build_scoring_features
from roadpulse.schemas import SENSORS
from roadpulse.sources.fleet import read_table
from tests.compare import assert_same_rows
from tests.odd_fleet import generate_random_tree
from tests.rows import make_arrow_table, make_df, measure_peak_memory_mb

TREES = [
    {"tree_id": n, "nodes": generate_random_tree(random.Random(n), n)}
    for n in (0, 1, 4, 6, 10)
]


def traverse_tree(nodes, row, depth=99):
    node = nodes[0]
    while depth and "feature" in node:
        node = nodes[
            node["low"] if row[node["feature"]] <= node["cut"] else node["high"]
        ]
        depth -= 1
    return node


def greedy_fit(x, y, weight, depth):
    """Return each sample's fitted value from a greedy tree that evaluates every possible split."""

    def squared_error(mask):
        return np.sum(
            weight[mask] * (y[mask] - np.average(y[mask], weights=weight[mask])) ** 2
        )

    fitted = np.full(len(y), np.average(y, weights=weight))
    splits = [feature <= cut for feature in x for cut in np.unique(feature)[:-1]]
    if depth and splits:
        left_mask = min(
            splits, key=lambda mask: squared_error(mask) + squared_error(~mask)
        )
        for mask in (left_mask, ~left_mask):
            fitted[mask] = greedy_fit(x[:, mask], y[mask], weight[mask], depth - 1)
    return fitted


def predict_values(tree, x):
    return tree.values[trees.find_leaves(tree, np.ascontiguousarray(x)), 0]


def bin_samples(x, y, weight, owner):
    """Return the binned samples (one bin per distinct value), cut points and histogram shape."""
    cuts = np.array([growing.quantile_cuts(values, 256) for values in x])
    bins = np.array([*map(np.searchsorted, cuts, x)], np.uint8)
    return (
        growing.Samples(owner, bins, weight, y),
        cuts,
        growing.HistogramShape(len(x), 256),
    )


def grow_trees(x, y, weight, owner, targets, depth):
    binned, cuts, shape = bin_samples(x, y, weight, owner)
    nodes = growing.grow_subtrees(
        growing.make_leaf_nodes(np.arange(len(targets)), 1), binned, shape, depth
    )
    return [
        growing.nodes_to_tree(nodes[nodes["tree_id"] == n], cuts, t)
        for n, t in enumerate(targets)
    ]


@pytest.fixture(scope="module")
def inputs(spark, awkward_fleet):
    return build_scoring_features(read_table(spark, awkward_fleet, "vehicle_telemetry"))


@pytest.fixture
def samples():
    rng = np.random.default_rng(0)
    x = np.vstack([rng.integers(0, 9, (2, 240)), rng.normal(size=240), np.ones(240)])
    x[2, :3] = [np.inf, -np.inf, np.inf]
    labels = 1000 * (x[0] * x[1] + rng.normal(size=240))
    return x, labels.astype(int), rng.integers(1, 4, 240)


@pytest.mark.parametrize("options", [{}, {"shard_nodes": 50}, {"max_depth": 2}])
def test_prediction_is_mean_of_leaf_values(spark, inputs, options):
    forest = Forest(make_df(spark, TREES, schemas.TREES_SCHEMA), **options)
    expected = []
    for row in inputs.collect():
        leaves = [
            traverse_tree(tree["nodes"], row, options.get("max_depth", 99))
            for tree in TREES
        ]
        expected.append(
            (row.id, *(sum(leaf[s] for leaf in leaves) / len(TREES) for s in SENSORS))
        )
    result_df = forest.predict(inputs).select(
        "id", *(f"{sensor}_pred" for sensor in SENSORS)
    )
    assert_same_rows(result_df.collect(), expected)
    assert (len(forest.shards) > 1) == ("shard_nodes" in options)
    plan = result_df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("MapInArrow") == 1 and "LogicalRDD" not in plan


def test_large_batches_match_row_by_row_traversal(inputs):
    rows = inputs.collect() * 12
    assert len(rows) > 4096
    x = np.array([[row[feature] for row in rows] for feature in FEATURES], float)
    loaded = trees.trees_from_arrow(
        make_arrow_table(TREES, schemas.TREES_SCHEMA)["nodes"], FEATURES
    )
    for stored, tree in zip(TREES, loaded):
        assert predict_values(tree, x).tolist() == [
            traverse_tree(stored["nodes"], r)["rpm"] for r in rows
        ]
    sums = [
        7 * sum(traverse_tree(tree["nodes"], row)["speed"] for tree in TREES)
        for row in rows
    ]
    assert trees.sum_leaves(loaded * 7, x)[1].tolist() == sums


def test_contributions_sum_to_prediction_across_shards(spark, inputs):
    forest = Forest(make_df(spark, TREES, schemas.TREES_SCHEMA), shard_nodes=50)
    contributions_df = forest.contributions(inputs, ["id"]).filter("sensor = 'speed'")
    totals = contributions_df.groupBy("id", "base_value").sum("contribution").collect()
    predicted = forest.predict(inputs).select("id", "speed_pred").collect()
    assert_same_rows(
        [(key, base + contribution) for key, base, contribution in totals], predicted
    )


def test_unknown_feature_error_includes_feature_name(spark, inputs):
    nodes = generate_random_tree(random.Random(0), 1)
    nodes[0]["feature"] = "oil_pressure"
    with pytest.raises(ValueError, match="unknown features: oil_pressure"):
        Forest(
            make_df(spark, [{"tree_id": 0, "nodes": nodes}], schemas.TREES_SCHEMA)
        ).predict(inputs)


@pytest.mark.parametrize("depth", [0, 1, 4, 20])
def test_batch_trained_trees_match_individual_greedy_fits(samples, depth):
    x, y, weight = samples
    tree_ids = np.r_[np.arange(239) % 2, 2]
    for tree_id, tree in enumerate(
        grow_trees(x, y, weight, tree_ids, [0, 1, 3], depth)
    ):
        mask = tree_ids == tree_id
        expected = greedy_fit(x[:, mask], y[mask], weight[mask], depth)
        assert predict_values(tree, x[:, mask]) == pytest.approx(expected)
        expected_gain = np.sum(weight[mask] * (expected - tree.values[0]) ** 2)
        assert tree.gain[tree.feature != trees.LEAF].sum() == pytest.approx(
            expected_gain
        )


def test_constant_label_is_not_split(samples):
    x, _, weight = samples
    (tree,) = grow_trees(x, np.full(240, 7), weight, np.zeros(240, int), [0], 5)
    assert tree.values.tolist() == [[7.0]]


def test_partial_histograms_sum_to_full_histogram(samples):
    binned, _, shape = bin_samples(*samples, owner=np.arange(240) % 3)
    partials = [
        growing.histogram(binned.take(idx), shape)
        for idx in np.split(np.arange(240), [5, 99])
    ]
    assert np.array_equal(
        growing.sum_by_cell(*np.hstack(partials)), growing.histogram(binned, shape)
    )


def test_tree_round_trips_through_arrow(samples):
    x, y, weight = samples
    trained = grow_trees(x, y, weight, np.zeros(240, int), [2], 5)
    serialized = pa.chunked_array([trees.trees_to_arrow(trained, FEATURES)])
    (reloaded,) = trees.trees_from_arrow(serialized, FEATURES)
    assert reloaded.targets == [2]
    assert predict_values(reloaded, x) == pytest.approx(greedy_fit(x, y, weight, 5))


def test_bootstrap_weights_are_poisson_and_uncorrelated_between_trees():
    draws = np.random.default_rng(0).integers(-(2**63), 2**63, 100_000)
    weights_a, weights_b = (
        growing.bootstrap_weights(draws, tree_id) for tree_id in (0, 1)
    )
    assert (weights_a.mean(), weights_a.var()) == pytest.approx((1, 1), abs=0.02)
    assert abs(np.corrcoef(weights_a, weights_b)[0, 1]) < 0.02


def generate_noise_samples(count):
    """Return single-node samples with labels independent of their bins, and the histogram shape."""
    rng = np.random.default_rng(0)
    bins = rng.integers(0, 64, (16, count), np.uint8)
    labels = rng.integers(-100, 100, count)
    samples = growing.Samples(
        np.zeros(count, int), bins, np.ones(count, np.uint8), labels
    )
    return samples, growing.HistogramShape(16, 64)


def test_deep_tree_training_has_bounded_peak_memory():
    binned, shape = generate_noise_samples(60_000)
    binned = binned._replace(label=binned.bins.sum(axis=0, dtype=int))
    root = growing.make_leaf_nodes(np.arange(1), 1)
    assert (
        measure_peak_memory_mb(lambda: growing.grow_subtrees(root, binned, shape, 15))
        < 40
    )


@pytest.mark.parametrize("depth", [0, 3, 30])
def test_pruned_tree_contains_only_reachable_nodes(samples, depth):
    x = samples[0]
    deep, shallow = (
        grow_trees(*samples, np.zeros(240, int), [0], n)[0] for n in (30, depth)
    )
    pruned = trees.prune_tree(deep, depth)
    assert len(pruned.feature) == len(shallow.feature)
    assert predict_values(pruned, x).tolist() == predict_values(shallow, x).tolist()


def test_predict_by_device_cogroups_by_pool_and_uses_per_device_trees(spark, inputs):
    rows = inputs.collect()
    devices = sorted({row.device_id for row in rows})
    device_trees = {
        device: TREES[n % 3 : 3 + n % 2] for n, device in enumerate(devices)
    }
    tree_rows = [
        tree | {"device_id": device}
        for device in devices
        for tree in device_trees[device]
    ]
    expected = [
        (row.id, sum(leaves) / len(leaves))
        for row in rows
        for leaves in [
            [
                traverse_tree(tree["nodes"], row)["rpm"]
                for tree in device_trees[row.device_id]
            ]
        ]
    ]
    models_df = make_df(spark, tree_rows, f"device_id string, {schemas.TREES_SCHEMA}")
    result_df = predict_by_device(models_df, inputs, ["id"]).select("id", "rpm_pred")
    assert (
        "FlatMapCoGroupsInArrow [pool"
        in result_df._jdf.queryExecution().executedPlan().toString()
    )
    assert_same_rows(result_df.collect(), expected)


def test_block_binning_does_not_buffer_all_raw_features():
    rng = np.random.default_rng(0)
    batch_size = 5000
    blocks = []

    def make_batch(index):
        constants = {"model": "a", "row_count": 50 * batch_size, "block": 0, "home": 0}
        return pa.record_batch(
            {
                name: [value] * batch_size
                for name, value in (constants | {"sets_bins": index < 2}).items()
            }
            | {name: rng.integers(0, 9000, batch_size) for name in ("draw", *SENSORS)}
            | {name: rng.random(batch_size) for name in FEATURES}
        )

    batches = chain([make_batch(0)], map(make_batch, range(1, 50)))
    peak_mb = measure_peak_memory_mb(
        lambda: blocks.extend(fitting._bin_blocks(fitting.FULL_FOREST, batches))
    )
    (block,) = fitting._iter_blocks(blocks)
    assert (
        block["bins"].shape == (len(FEATURES), 50 * batch_size)
        and block["bins"].max() == 63
    )
    assert peak_mb < 8 * block["bins"].size / 1e6


def test_batched_bootstrap_and_tree_assembly_match_per_tree_results(samples):
    draws = np.random.default_rng(0).integers(-(2**63), 2**63, 1000)
    batched_weights = growing.bootstrap_weights(draws, np.arange(3)[:, None])
    assert batched_weights.tolist() == [
        growing.bootstrap_weights(draws, n).tolist() for n in range(3)
    ]

    x, y, weight = samples
    tree_ids = np.r_[1, np.arange(239) % 2 * 2]
    binned, cuts, shape = bin_samples(x, y, weight, tree_ids)
    nodes = growing.grow_subtrees(
        growing.make_leaf_nodes(np.arange(3), 1), binned, shape, 3
    )
    for tree_id, tree in zip(
        range(3), growing.nodes_to_trees(nodes, cuts, [0, 1, 2]), strict=True
    ):
        mask = tree_ids == tree_id
        expected = greedy_fit(x[:, mask], y[mask], weight[mask], 3)
        assert predict_values(tree, x[:, mask]) == pytest.approx(expected)


@pytest.mark.parametrize("scale", [1, 2**24])
def test_histograms_are_exact_for_negative_and_large_labels(scale):
    binned, shape = generate_noise_samples(200_000)
    binned = binned._replace(label=binned.label * scale)
    cells = binned.bins + np.arange(shape.features)[:, None] * shape.bins
    expected = growing.sum_by_cell(cells, binned.weight.astype(int), binned.label)
    assert np.array_equal(growing.histogram(binned, shape), expected)


def test_large_nodes_in_a_level_share_one_histogram_call(monkeypatch):
    binned, shape = generate_noise_samples(900)
    binned = binned._replace(place=np.array([0, 1, 3] * 300))
    calls = []
    monkeypatch.setattr(
        fitting,
        "histogram",
        lambda *args: calls.append(args) or growing.histogram(*args),
    )
    parts = fitting._build_node_parts(
        binned, np.array([True, False, True, True]), shape
    )
    assert len(calls) == 1 and parts.keys() == {0, 1, 3}
    last_node_samples = binned.take(np.arange(2, 900, 3))._replace(
        place=np.zeros(300, int)
    )
    assert parts[3] == growing.histogram(last_node_samples, shape).tobytes()
    assert sorted(np.frombuffer(parts[1], fitting._SAMPLE_DTYPE)["label"]) == sorted(
        binned.label[1::3]
    )


def test_bootstrap_weights_match_inverse_poisson_cdf_of_full_hash():
    draws = np.random.default_rng(0).integers(-(2**63), 2**63 - 1, 500_000)
    hashes = draws.view(np.uint64) + np.uint64(3)
    for multiplier in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        hashes = (hashes ^ hashes >> np.uint64(31)) * np.uint64(multiplier)
    expected = sum(hashes / 2.0**64 > threshold for threshold in growing._POISSON_CDF)
    assert np.array_equal(growing.bootstrap_weights(draws, 3), expected)


@pytest.mark.parametrize(
    ("count", "bins", "label"),
    [(50_000, 64, 9000), (300_000, 256, 9000), (9, 256, 2**58)],
)
def test_histogram_excludes_zero_weight_rows(count, bins, label):
    rng = np.random.default_rng(0)
    shape = growing.HistogramShape(5, bins)
    binned = growing.Samples(
        rng.integers(0, 2, count),
        rng.integers(0, bins, (5, count), np.uint8),
        np.arange(count, dtype=np.int64) % 3,
        rng.integers(-label, label, count),
    )
    in_bag = binned.take(np.flatnonzero(binned.weight))
    cells = (in_bag.place * 5 + np.arange(5)[:, None]) * bins + in_bag.bins
    expected = growing.sum_by_cell(cells, in_bag.weight, in_bag.weight * in_bag.label)
    assert np.array_equal(growing.histogram(binned, shape), expected)
