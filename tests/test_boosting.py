import json
import math
import pickle
from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark import RDD
from pyspark.sql import functions as F

from kerbflow.models import binning, boosting
from kerbflow.models.binning import bin_edges
from kerbflow.models.boosting import fit_boosters
from kerbflow.models.search import sample_trials
from kerbflow.models.trees import Booster, Logistic, Poisson, feature_vector
from kerbflow.runtime import materialize, get_shared_dir
from kerbflow.settings import BoostSettings

FEATURES = ["step", "slope", "noise"]
SETTINGS = BoostSettings(
    max_depth=3, max_leaves=6, min_leaf_rows=40, row_fraction=0.8, feature_fraction=1.0
)


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(0)
    data = pd.DataFrame(
        dict(
            zip(
                FEATURES, (rng.integers(0, 6, 6000), rng.random(6000), rng.random(6000))
            )
        )
    )
    data["truth"] = np.where(data["step"] >= 4, 6.0, 0.5) * (0.5 + data["slope"])
    data["count"] = rng.poisson(data["truth"])
    return spark.createDataFrame(data.reset_index(names="id"))


def fit(df, settings=SETTINGS, loss=Poisson, label="count", stopping="id % 4 = 0"):
    label, stopping = F.expr(label), F.expr(stopping)
    return fit_boosters(
        df, FEATURES, loss, [settings], label=label, key=["id"], stopping=stopping
    )[0]


def get_tree_structures(booster):
    return [(tree.splits, tree.values.tolist()) for tree in booster.trees]


@pytest.fixture(scope="module")
def booster(rows):
    return fit(rows)


def test_poisson_booster_recovers_true_means(rows, booster):
    assert (
        rows.select(F.avg(F.abs(booster.prediction() / F.col("truth") - 1))).first()[0]
        < 0.1
    )


def test_logistic_booster_recovers_true_probabilities(rows):
    model = fit(rows, loss=Logistic, label="count > 0")
    assert (
        rows.select(
            F.avg(F.abs(model.prediction() - (1 - F.exp(-F.col("truth")))))
        ).first()[0]
        < 0.04
    )


def test_training_respects_hyperparameters_and_stops_early(booster):
    assert 0 < len(booster.trees) < SETTINGS.max_trees - SETTINGS.patience
    assert max(len(tree.values) for tree in booster.trees) == SETTINGS.max_leaves
    assert min(tree.rows.min() for tree in booster.trees) >= SETTINGS.min_leaf_rows
    assert all(
        tree.rows.sum() == pytest.approx(0.8 * 4500, rel=0.05) for tree in booster.trees
    )


def test_model_is_independent_of_partitioning(rows, booster, monkeypatch):
    monkeypatch.setattr("kerbflow.models.boosting._MAX_TASK_ROWS", 700)
    assert get_tree_structures(fit(rows.repartition(7))) == get_tree_structures(booster)


@pytest.mark.parametrize("row_fraction", [0.7, 1.0])
def test_joint_and_separate_histograms_produce_same_trees(
    rows, monkeypatch, row_fraction
):
    settings = replace(
        SETTINGS,
        max_trees=8,
        max_bins=8,
        feature_fraction=0.6,
        row_fraction=row_fraction,
    )
    joint_trees = get_tree_structures(fit(rows, settings))
    monkeypatch.setattr(boosting, "_MAX_JOINT_CELLS", 0)
    assert get_tree_structures(fit(rows, settings)) == joint_trees


def test_training_recovers_from_cache_eviction(spark, rows, booster, monkeypatch):
    original_pass = boosting._one_pass

    def evict_cache_and_run_pass(*args):
        for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            cached_rdd.unpersist(True)
        return original_pass(*args)

    monkeypatch.setattr(boosting, "_one_pass", evict_cache_and_run_pass)
    assert get_tree_structures(fit(rows)) == get_tree_structures(booster)


def test_early_stopping_waits_fifty_iterations_after_best_loss(rows, monkeypatch):
    losses, original_pass = [], boosting._one_pass

    def run_pass_and_record_loss(*args):
        results = original_pass(*args)
        losses.append(results[0][0])
        return results

    monkeypatch.setattr(boosting, "_one_pass", run_pass_and_record_loss)
    num_trees = len(fit(rows, replace(SETTINGS, learning_rate=0.5)).trees)
    loss_curve = losses[SETTINGS.max_depth - 1 :]
    assert (
        np.argmin(loss_curve) == num_trees
        and len(set(loss_curve)) == len(loss_curve) == num_trees + 51
    )


def test_collected_bytes_per_pass_do_not_grow_with_partition_count(rows, monkeypatch):
    def measure_collected_bytes(task_rows):
        results, original_collect = [], RDD.collect
        with monkeypatch.context() as patch:
            patch.setattr(boosting, "_MAX_TASK_ROWS", task_rows)
            patch.setattr(
                RDD,
                "collect",
                lambda rdd: results.append(original_collect(rdd)) or results[-1],
            )
            fit(rows, replace(SETTINGS, max_trees=4))
        return max(
            sum(len(pickle.dumps(entry)) for entry in result) for result in results
        )

    assert (
        measure_collected_bytes(task_rows=300)
        == measure_collected_bytes(task_rows=3000)
        < 3000
    )


def test_splits_on_rare_value_in_large_dataset(spark):
    is_rare = F.col("id") == 123_457
    df = spark.range(200_000).select(
        "id", F.when(is_rare, 2.5).otherwise(F.col("id") % 6).alias("step")
    )
    df = df.withColumns(
        {
            "slope": F.lit(0),
            "noise": F.lit(0),
            "count": F.when(is_rare, 5000).otherwise(1),
        }
    )
    model = fit(
        df,
        replace(SETTINGS, max_trees=3, min_leaf_rows=1, row_fraction=1.0),
        stopping="false",
    )
    assert (
        model.edges[0].tolist() == [0.5, 1.5, 2.25, 2.75, 3.5, 4.5]
        and model.trees[0].rows.min() == 1
    )


def test_zero_inflated_feature_keeps_tail_bins(spark):
    counts_df = spark.range(100_000).select(F.greatest(F.col("id") - 99_800, F.lit(0)))
    (edges,) = bin_edges(counts_df, 32)
    assert (
        edges[0] == 0.5
        and edges[-1] > 190
        and np.diff(edges).max() <= 10
        and len(edges) < 32
    )


def test_model_round_trips_through_json(rows, booster):
    loaded = Booster.from_document(json.loads(json.dumps(booster.as_document())))
    assert get_tree_structures(loaded) == get_tree_structures(booster)
    assert rows.filter(loaded.prediction() != booster.prediction()).isEmpty()


def test_degenerate_training_sets(rows):
    settings = replace(SETTINGS, max_trees=7)
    assert len(fit(rows, settings, stopping="false").trees) == 7
    assert fit(rows, settings, stopping="true").trees == []
    assert (
        rows.select(F.max(fit(rows, settings, label="0").prediction())).first()[0]
        < 1e-5
    )


def expected_value(tree, row_bins, known_features):
    """Return the tree's expected output for a row, conditioned only on `known_features`."""
    sizes = [tree.rows.copy()]
    for new_leaf, split in reversed(list(enumerate(tree.splits, start=1))):
        sizes.insert(0, sizes[0].copy())
        sizes[0][split.leaf] += sizes[0][new_leaf]
    leaf_probs = np.zeros(len(tree.values))
    leaf_probs[0] = 1
    for new_leaf, (leaf, feature, edge) in enumerate(tree.splits, start=1):
        p_right = (
            row_bins[feature] > edge
            if feature in known_features
            else sizes[new_leaf][new_leaf] / sizes[new_leaf - 1][leaf]
        )
        leaf_probs[new_leaf], leaf_probs[leaf] = leaf_probs[leaf] * p_right, leaf_probs[
            leaf
        ] * (1 - p_right)
    return leaf_probs @ tree.values


def test_trials_are_deterministic_distinct_and_in_range():
    space = {
        "max_depth": (4, 8),
        "learning_rate": (0.02, 0.12),
        "row_fraction": (0.6, 1.0),
    }
    trials = sample_trials(SETTINGS, space)
    assert trials == sample_trials(SETTINGS, space) and len(set(trials)) == 10
    assert {trial.max_depth for trial in trials} == {4, 5, 6, 7, 8}
    assert all(
        low <= getattr(trial, name) <= high
        for trial in trials
        for name, (low, high) in space.items()
    )


def test_l1_penalty_shrinks_leaf_values_to_zero(rows):
    stump = replace(SETTINGS, max_depth=1, max_trees=1)
    no_l1, low_l1, high_l1 = (
        fit(rows, replace(stump, l1=l1), stopping="false").trees[0].values
        for l1 in (0, 50, 1e9)
    )
    assert (np.abs(low_l1) < np.abs(no_l1)).all() and low_l1.all() and not high_l1.any()


def test_leftover_file_count_does_not_grow_with_tree_count(spark, rows):
    def count_new_files(num_trees):
        shared_dir = Path(get_shared_dir(spark).removeprefix("file:"))
        existing_files = set(shared_dir.rglob("part-*"))
        fit(rows, replace(SETTINGS, max_trees=num_trees), stopping="false")
        return len(set(shared_dir.rglob("part-*")) - existing_files)

    assert count_new_files(50) <= max(count_new_files(1), 1)


def test_recomputed_margins_produce_same_trees(rows, monkeypatch):
    settings = replace(SETTINGS, max_trees=26)
    expected = get_tree_structures(fit(rows, settings))
    monkeypatch.setattr(boosting, "_TREES_PER_LINEAGE", 16)
    assert get_tree_structures(fit(rows, settings)) == expected


@pytest.mark.parametrize("scale", [1, 10**6])
def test_histogram_is_exact_for_small_and_large_hessians(scale):
    rng = np.random.default_rng(0)
    bins = rng.integers(0, 4, (1, 5000), np.uint8)
    grad_hess = boosting._quantize(
        scale * (rng.normal(size=5000) + 1j * rng.random(5000))
    )
    block = boosting._Block(5000, 4, bins, None, None, np.zeros(5000, np.uint32), None)
    (hist,) = boosting._build_histograms(
        block, grad_hess, [boosting._GrowingTree((0,), 1)], [1], 1.0
    )
    assert np.array_equal(
        hist[:, 0, 0],
        [
            np.bincount(bins[0], weights)
            for weights in (grad_hess.real, grad_hess.imag, None)
        ],
    )


@pytest.mark.parametrize("row_fraction", [0.7, 1.0])
def test_feature_bundling_preserves_histogram_sums(row_fraction):
    rng, num_rows = np.random.default_rng(0), 70_000
    hour, flag, noise = (
        rng.integers(0, num_bins, num_rows, np.uint8) for num_bins in (24, 2, 256)
    )
    bins = np.stack([hour, noise, hour // 6, flag])
    columns = [
        rng.poisson(1 + flag).astype("f4"),
        np.ones(num_rows, "f4"),
        rng.integers(0, 2**32, num_rows, np.uint32),
    ]
    unbundled = boosting._Block(60_000, 256, bins, *columns, np.zeros(num_rows))
    (bundled,) = boosting._build_blocks(
        256, 0.0, iter([[np.arange(num_rows) >= 60_000, bins, *columns]])
    )
    assert len(bundled.bins) == 2

    growing_trees = [
        boosting._GrowingTree((0, 1, 3), 3, ((0, 2, 1), (1, 1, 99))),
        boosting._GrowingTree((1, 2), 5, ((0, 3, 0),)),
    ]
    settings = replace(SETTINGS, row_fraction=row_fraction)
    sums = (
        boosting._sum_block(block, [], growing_trees, Poisson, settings)
        for block in (bundled, unbundled)
    )
    assert all(np.array_equal(*pair) for pair in zip(*sums, strict=True))


def test_feature_vector_is_float_array_and_missing_values_use_last_bin(spark, booster):
    schema = "step int, slope double, noise double"
    df = spark.createDataFrame(
        [(None, None, 0.5), (99, math.nan, 0.5), (99, 99.0, 0.5), (0, 0.0, 0.5)], schema
    )
    assert df.select(feature_vector(FEATURES)).dtypes[0][1] == "array<float>"
    null_pred, nan_pred, high_pred, low_pred = df.select(booster.prediction()).collect()
    assert null_pred == nan_pred == high_pred != low_pred


def test_value_counts_are_aggregated_within_partition():
    batch = pa.record_batch({"values": [[n % 2, 7.0] for n in range(1000)]})
    counts = pa.Table.from_batches(binning._value_counts(2, iter([batch] * 3)))
    assert counts.to_pydict() == {
        "feature": [0, 0, 1],
        "value": [0, 1, 7],
        "rows": [1500, 1500, 3000],
    }


def test_bin_edges_ignore_null_and_non_finite_values(spark):
    values = [
        (value,) for value in (None, math.nan, math.inf, -math.inf, -0.0, 0.0, 1.0)
    ]
    assert bin_edges(spark.createDataFrame(values, "value double"), 8)[0].tolist() == [
        0.5
    ]


def test_binned_batches_are_compressed():
    rng, num_rows = np.random.default_rng(0), 4000
    constant_cols = {
        "_stopping": np.zeros(num_rows, bool),
        "_label": np.ones(num_rows),
        "_weight": np.ones(num_rows),
    }
    random_cols = {
        "_draw": rng.integers(2**62, size=num_rows),
        "_features": rng.random((num_rows, 12)).tolist(),
    }
    (compressed,) = boosting._bin_batches(
        [np.array([0.25, 0.5, 0.75])] * 12,
        iter([pa.record_batch(constant_cols | random_cols)]),
    )
    assert compressed.nbytes < 10 * num_rows


def test_training_caches_one_copy_of_rows_plus_margins(spark, monkeypatch):
    num_rows = 40_000
    feature_cols = [f"f{i}" for i in range(12)]
    df = materialize(
        spark.range(num_rows).select(
            "id", *(F.rand(seed).alias(name) for seed, name in enumerate(feature_cols))
        )
    )
    context = spark.sparkContext._jsc.sc()
    original_pass = boosting._one_pass
    bytes_per_row = []
    existing_rdd_ids = {info.id() for info in context.getRDDStorageInfo()}

    def run_pass_and_record_cache_size(*args):
        result = original_pass(*args)
        context.listenerBus().waitUntilEmpty(30_000)
        new_rdd_infos = [
            info
            for info in context.getRDDStorageInfo()
            if info.id() not in existing_rdd_ids
        ]
        bytes_per_row.append(
            sum(info.memSize() + info.diskSize() for info in new_rdd_infos) / num_rows
        )
        return result

    monkeypatch.setattr(boosting, "_one_pass", run_pass_and_record_cache_size)
    settings = replace(SETTINGS, max_trees=18, row_fraction=1.0)
    label = F.col("f0") > F.col("f1")
    fit_boosters(
        df,
        feature_cols,
        Logistic,
        [settings],
        label=label,
        key=["id"],
        stopping=F.lit(False),
    )
    assert (
        0 < bytes_per_row[0] < len(feature_cols) + 4
        and bytes_per_row[0] < max(bytes_per_row) < bytes_per_row[0] + 2 * 8 + 1
    )
