"""Histogram-based gradient boosting implemented as a series of Spark aggregations.

MLlib's boosted trees lack Poisson loss, early-stopping patience and a leaf limit, and their results
depend on partitioning. Here, each pass over the data aggregates gradients by leaf, feature and bin,
and trees are grown from those histograms alone (Friedman 2001).

Passes dominate the runtime and each adds only one level to a tree, so tree construction is pipelined.
Every pass starts one tree and deepens those in progress, which are staggered by one level. Once the
pipeline is full, each pass finalizes exactly one tree, whose leaf values use the gradients after all
earlier trees. A boosting round is therefore still one tree and one update.
"""

from __future__ import annotations

import itertools
import math
import operator
import pickle
import zlib
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.serializers import BatchedSerializer, CPickleSerializer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.models.binning import bin_edges
from kerbflow.models.bundles import (
    MAX_CODES,
    BundleLookup,
    order_rows_for_bundling,
    bundle,
)
from kerbflow.models.trees import (
    Booster,
    LeafFinder,
    Loss,
    Split,
    Tree,
    add_trees,
    as_matrix,
    feature_columns,
    feature_vector,
    leaf_finder,
    to_bins,
)
from kerbflow.runtime import (
    PreserializedFunction,
    run_concurrently,
    exempt_libraries_from_gc,
    compute_concurrency,
)
from kerbflow.settings import BoostSettings

_MIN_TASK_ROWS = 50_000
_MAX_TASK_ROWS = 2_000_000
_CHUNK_ROWS = 2_000
_CHUNKS_PER_SORT = 1_000
_BLOCK_ROWS = 250_000
_MIN_ROWS_PER_CODE = 256
_TREES_PER_MARGIN_UPDATE = 8
_TREES_PER_LINEAGE = 16 * _TREES_PER_MARGIN_UPDATE
_MAX_JOINT_CELLS = 72_000
_MAX_STEP = 2.0
# Multiples of a power of two sum exactly in any order, which makes training deterministic.
_QUANTIZATION_STEP = 2.0**-16
# Reduce key for the validation loss. Histograms are keyed by the index of their growing tree.
_LOSS_KEY = -1


class _Block(NamedTuple):
    """A block of rows from one partition, with training rows ordered before validation rows.

    If `bundled` is set, each row of `bins` holds the codes of a feature bundle. Otherwise it holds one feature's bins.
    Before the first tree, `margin` is a scalar shared by all rows.
    """

    fit_rows: int
    bin_count: int
    bins: np.ndarray
    label: np.ndarray
    weight: np.ndarray
    draw: np.ndarray
    margin: np.ndarray | float
    bundled: tuple[BundleLookup, ...] = ()

    def lookups(self) -> Sequence[BundleLookup]:
        identity_bins = np.arange(self.bin_count).astype(np.uint8)
        return self.bundled or [
            BundleLookup(feature, identity_bins) for feature in range(len(self.bins))
        ]

    def leaf_finder(self) -> LeafFinder:
        lookups = self.lookups()
        return leaf_finder(
            self.bins.shape[1], lambda feature: lookups[feature].decode(self.bins)
        )


class _GrowingTree(NamedTuple):
    """A tree under construction, with its sampled features and per-leaf totals.

    `salt` is an odd multiplier applied to the row hashes to select the tree's row subsample.
    """

    features: tuple[int, ...]
    salt: int
    splits: tuple[Split, ...] = ()
    totals: np.ndarray | None = None


def fit_boosters(
    rows: DataFrame,
    features: Sequence[str],
    loss: Loss,
    candidates: Sequence[BoostSettings],
    *,
    label: Column,
    key: Sequence[str],
    stopping: Column,
    weight: Column | None = None,
) -> list[Booster]:
    """Fit one model per candidate configuration on the materialized `rows` where `stopping` is false.

    Rows where `stopping` is true form the validation set for early stopping. Features are binned once,
    using the largest `max_bins` of any candidate, and the models are trained concurrently.
    """
    spark = rows.sparkSession
    # Row hashes are incompressible, so only compute them if a candidate uses row subsampling.
    uses_subsampling = any(settings.row_fraction < 1 for settings in candidates)
    examples_df = rows.select(
        label.cast("double").alias("_label"),
        (F.lit(1.0) if weight is None else weight).alias("_weight"),
        (F.xxhash64(*key) if uses_subsampling else F.lit(0)).alias("_draw"),
        stopping.alias("_stopping"),
        feature_vector(features).alias("_features"),
    )
    train_df = examples_df.filter(~F.col("_stopping"))
    count, mean = train_df.agg(
        F.count("*"), F.sum(F.col("_label") * F.col("_weight")) / F.sum("_weight")
    ).first()
    if count == 0 or not candidates:
        return [Booster(loss, features, [np.empty(0)] * len(features), 0.0, [])] * len(
            candidates
        )

    features_df = (
        rows.filter(~stopping).selectExpr(*feature_columns(features)).toDF(*features)
    )
    edges = bin_edges(features_df, max(settings.max_bins for settings in candidates))
    base_margin = loss.margin(round(mean, 9))
    cores = spark.sparkContext.defaultParallelism
    cores_per_model = math.ceil(cores / max(len(candidates) / 2, 1))
    num_partitions = max(
        min(cores_per_model, count // _MIN_TASK_ROWS), math.ceil(count / _MAX_TASK_ROWS)
    )
    if num_partitions > cores:
        # Round up to a multiple of the core count so the last task wave of each pass leaves no cores idle.
        num_partitions += -num_partitions % cores
    # Every pass reuses per-partition NumPy state, which only an RDD can cache.
    blocks = _cache_unbatched(
        examples_df.mapInArrow(partial(_bin_batches, edges), "piece binary")
        .repartition(num_partitions)
        .rdd.map(lambda row: pickle.loads(zlib.decompress(row.piece)))
        .mapPartitions(partial(_build_blocks, max(map(len, edges)) + 1, base_margin))
    )
    training_jobs = [
        partial(_boost, blocks, len(features), loss, settings)
        for settings in candidates
    ]
    try:
        ensembles = run_concurrently(
            spark, training_jobs, compute_concurrency(spark, count)
        )
    finally:
        blocks.unpersist()
        blocks.cleanShuffleDependencies()
    return [Booster(loss, features, edges, base_margin, trees) for trees in ensembles]


def _cache_unbatched(rdd: RDD) -> RDD:
    """Persist with a batch size of 1, so `zip` does not reserialize through Python to align batch sizes."""
    return rdd._reserialize(BatchedSerializer(CPickleSerializer(), 1)).persist(
        StorageLevel.MEMORY_AND_DISK
    )


def _bin_batches(
    edges: Sequence[np.ndarray], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Bin rows before repartitioning, so each feature value is shuffled as a single byte."""
    for batch in batches:
        columns = (
            np.array(batch["_stopping"]).astype(bool),
            to_bins(as_matrix(batch["_features"], len(edges)), edges),
            np.array(batch["_label"]).astype(np.float32),
            np.array(batch["_weight"]).astype(np.float32),
            np.array(batch["_draw"]).astype(np.uint32),
        )
        chunks = (
            [column[..., i : i + _CHUNK_ROWS] for column in columns]
            for i in range(0, len(batch), _CHUNK_ROWS)
        )
        # Shuffle files are retained until training ends, and Spark's codec compresses small numbers poorly.
        compressed = [zlib.compress(pickle.dumps(chunk), level=1) for chunk in chunks]
        yield pa.record_batch({"piece": pa.array(compressed, pa.binary())})


def _build_blocks(
    bin_count: int, base_margin: float, chunks: Iterator[list[np.ndarray]]
) -> Iterator[_Block]:
    while buffer := list(itertools.islice(chunks, _CHUNKS_PER_SORT)):
        is_validation, bins, *columns = (
            np.concatenate(column, axis=-1) for column in zip(*buffer)
        )
        buffer.clear()
        for indices in np.array_split(
            order_rows_for_bundling(bins), math.ceil(len(is_validation) / _BLOCK_ROWS)
        ):
            order = indices[np.argsort(is_validation[indices], kind="stable")]
            codes, lookups = bundle(
                bins.take(order, axis=1),
                min(MAX_CODES, len(order) // _MIN_ROWS_PER_CODE),
            )
            train_count = int((~is_validation[indices]).sum())
            sorted_columns = (column[order] for column in columns)
            yield _Block(
                train_count, bin_count, codes, *sorted_columns, base_margin, lookups
            )


def _boost(
    start: RDD, feature_count: int, loss: Loss, settings: BoostSettings
) -> list[Tree]:
    """Add trees until validation loss has not improved for `patience` rounds. Without validation rows, keep all trees.

    Lost margins can be recomputed from the trees, so no checkpoint is needed. Margins are periodically rebuilt from
    `start` to keep the lineage short. They are cached separately from the row data, which is immutable and therefore
    cached only once.
    """
    pending_trees = _init_trees(feature_count, settings)
    task_fns = PreserializedFunction(
        partial(_sum_partition, loss, settings)
    ), PreserializedFunction(partial(_apply_best_splits, settings))
    trees: list[Tree] = []
    growing: list[_GrowingTree] = []
    blocks = start
    applied_count = 0
    best_count = 0
    best_loss = np.inf
    cached_margins: list[RDD] = []
    try:
        for pass_number in itertools.count(1):
            if len(trees) - applied_count >= _TREES_PER_MARGIN_UPDATE:
                if len(trees) % _TREES_PER_LINEAGE == 0:
                    blocks, applied_count = start, 0
                cached_margins.append(
                    _cache_unbatched(
                        blocks.map(partial(_compute_margins, trees[applied_count:]))
                    )
                )
                blocks = start.zip(cached_margins[-1]).map(
                    lambda pair: pair[0]._replace(margin=pair[1])
                )
                applied_count = len(trees)
            growing += itertools.islice(pending_trees, 1)
            (val_loss, val_count), *growing = _one_pass(
                blocks, trees[applied_count:], growing, *task_fns
            )
            while len(cached_margins) > 1:
                cached_margins.pop(0).unpersist()

            if val_loss < best_loss or not val_count:
                best_count, best_loss = len(trees), val_loss
            if not growing or len(trees) - best_count >= settings.patience:
                break
            if pass_number >= settings.max_depth:
                trees.append(_finalize_tree(growing.pop(0), loss, settings))
    finally:
        for rdd in cached_margins:
            rdd.unpersist()
    return trees[:best_count]


def _one_pass(
    blocks: RDD,
    new_trees: Sequence[Tree],
    growing: Sequence[_GrowingTree],
    sum_partition: PreserializedFunction,
    apply_splits: PreserializedFunction,
) -> list:
    """Return the validation loss and row count, followed by each growing tree extended by one level.

    Histograms are reduced by tree and splits are selected on the executors. Only the selected splits are collected.
    """
    trees = _to_plain_tuples(new_trees)
    growing_tuples = _to_plain_tuples(growing)
    num_tasks = blocks.getNumPartitions()
    sums_rdd = blocks.mapPartitions(
        lambda partition: sum_partition(trees, growing_tuples, partition)
    )
    if num_tasks > 1:
        sums_rdd = sums_rdd.reduceByKey(
            operator.add, min(math.ceil(num_tasks / 8), len(growing) + 1)
        )
    results_rdd = sums_rdd.mapPartitions(
        lambda entries: apply_splits(growing_tuples, entries)
    )
    results = dict(results_rdd.collect())
    results_rdd.cleanShuffleDependencies()
    updated = (_GrowingTree(*results[index]) for index in range(len(growing)))
    return [
        results[_LOSS_KEY],
        *(
            tree._replace(splits=tuple(map(Split._make, tree.splits)))
            for tree in updated
        ),
    ]


def _to_plain_tuples(value: object) -> object:
    """Recursively convert named tuples and lists to plain tuples to avoid serializing their classes."""
    return (
        tuple(map(_to_plain_tuples, value))
        if isinstance(value, tuple | list)
        else value
    )


def _sum_partition(
    loss: Loss,
    settings: BoostSettings,
    trees: Sequence[tuple],
    growing_tuples: Sequence[tuple],
    blocks: Iterator[_Block],
) -> Iterator[tuple[int, np.ndarray]]:
    exempt_libraries_from_gc()
    new_trees = list(map(Tree._make, trees))
    growing = list(map(_GrowingTree._make, growing_tuples))
    totals: dict[int, np.ndarray] = {}
    for block in blocks:
        for key, sums in enumerate(
            _sum_block(block, new_trees, growing, loss, settings), start=_LOSS_KEY
        ):
            totals[key] = totals[key] + sums if key in totals else sums
    return iter(totals.items())


def _apply_best_splits(
    settings: BoostSettings,
    growing_tuples: Sequence[tuple],
    entries: Iterator[tuple[int, np.ndarray]],
) -> Iterator[tuple]:
    for key, sums in entries:
        yield key, (
            sums
            if key == _LOSS_KEY
            else _to_plain_tuples(
                _split_leaves(_GrowingTree(*growing_tuples[key]), sums, settings)
            )
        )


def _init_trees(feature_count: int, settings: BoostSettings) -> Iterator[_GrowingTree]:
    rng = np.random.default_rng(settings.seed)
    features_per_tree = max(1, round(settings.feature_fraction * feature_count))
    for _ in range(settings.max_trees):
        features = np.sort(rng.choice(feature_count, features_per_tree, replace=False))
        yield _GrowingTree(
            tuple(features.tolist()), salt=int(rng.integers(2**31)) * 2 + 1
        )


def _compute_margins(
    trees: Sequence[Tree], block: _Block, find_leaves: LeafFinder | None = None
) -> np.ndarray:
    return add_trees(
        np.broadcast_to(block.margin, len(block.label)),
        trees,
        find_leaves or block.leaf_finder(),
    )


def _sum_block(
    block: _Block,
    new_trees: Sequence[Tree],
    growing: Sequence[_GrowingTree],
    loss: Loss,
    settings: BoostSettings,
) -> Iterator[np.ndarray]:
    """Yield the validation loss and row count, then each tree's (gradient, hessian, count) by feature, leaf and bin."""
    find_leaves = block.leaf_finder()
    margin = _compute_margins(new_trees, block, find_leaves)
    train = slice(block.fit_rows)
    validation = slice(block.fit_rows, None)
    losses = _quantize(
        block.weight[validation]
        * loss.deviance(block.label[validation], margin[validation])
    )
    yield np.array([losses.sum(), len(losses)])

    mean = loss.mean(margin[train])
    # Pack the gradient and hessian into one complex number to halve the accumulation work.
    grad_hess = np.empty(block.fit_rows, complex)
    grad_hess.real = _quantize(block.weight[train] * (mean - block.label[train]))
    grad_hess.imag = _quantize(block.weight[train] * loss.curvature(mean))
    # Out-of-bag rows are assigned to an extra dummy leaf.
    leaf_counts = [
        len(tree.splits) + 1 + (settings.row_fraction < 1) for tree in growing
    ]
    code_count = max(len(lookup.bins) for lookup in block.lookups())
    for group in _group_by_product_limit(
        leaf_counts, min(_MAX_JOINT_CELLS, block.fit_rows // 2) // code_count
    ):
        yield from _build_histograms(
            block,
            grad_hess,
            growing[group],
            leaf_counts[group],
            settings.row_fraction,
            find_leaves,
        )


def _group_by_product_limit(sizes: Sequence[int], limit: int) -> list[slice]:
    """Split `sizes`, from the end, into slices with a product of at most `limit`. Larger sizes get their own slice."""
    boundaries = [len(sizes)]
    for start in reversed(range(len(sizes))):
        if start == 0 or math.prod(sizes[start - 1 : boundaries[0]]) > limit:
            boundaries.insert(0, start)
    return list(itertools.starmap(slice, itertools.pairwise(boundaries)))


def _build_histograms(
    block: _Block,
    grad_hess: np.ndarray,
    growing: Sequence[_GrowingTree],
    leaf_counts: Sequence[int],
    row_fraction: float,
    find_leaves: LeafFinder | None = None,
) -> Iterator[np.ndarray]:
    """Build one joint histogram per bundle over the trees' leaf combinations, then marginalize it for each tree."""
    lookups = block.lookups()
    train = slice(block.fit_rows)
    find_leaves = find_leaves or block.leaf_finder()
    code_count = max(len(lookup.bins) for lookup in lookups)
    index_type = np.min_scalar_type(math.prod(leaf_counts) * code_count).type
    cell_offsets = np.zeros(block.fit_rows, index_type)
    for tree, leaf_count in zip(growing[::-1], leaf_counts[::-1]):
        leaves = find_leaves(tree.splits)[train]
        if row_fraction < 1:
            out_of_bag = block.draw[train] * np.uint32(tree.salt) > int(
                row_fraction * 2**32
            )
            leaves = np.maximum(leaves, out_of_bag * index_type(leaf_count - 1))
        cell_offsets = cell_offsets * index_type(leaf_count) + leaves
    cell_offsets *= index_type(code_count)
    features = sorted({feature for tree in growing for feature in tree.features})
    bin_offsets = np.arange(sum(leaf_counts))[:, None] * block.bin_count

    def sum_by_bin(values: np.ndarray) -> np.ndarray:
        sums = np.zeros(
            (len(lookups), sum(leaf_counts) * block.bin_count), values.dtype
        )
        for bundle_id in {lookups[feature].bundle for feature in features}:
            joint = np.zeros(math.prod(leaf_counts) * code_count, values.dtype)
            np.add.at(
                joint,
                (cell_offsets + block.bins[bundle_id, train]).astype(np.intp),
                values,
            )
            by_code = np.concatenate(
                list(_marginalize_by_tree(joint, leaf_counts, code_count))
            )
            for feature in (
                feature for feature in features if lookups[feature].bundle == bundle_id
            ):
                bins = lookups[feature].bins
                np.add.at(
                    sums[feature],
                    (bin_offsets + bins).ravel(),
                    by_code[:, : len(bins)].ravel(),
                )
        return sums.reshape(len(lookups), -1, block.bin_count)

    # If a double has enough spare precision, pack the row count into the bits above the hessian sum.
    count_unit = 2.0 ** math.ceil(math.log2(grad_hess.imag.sum() + 1))
    can_pack_counts = (block.fit_rows + 1) * count_unit <= 2**53 * _QUANTIZATION_STEP
    sums = sum_by_bin(grad_hess + 1j * count_unit if can_pack_counts else grad_hess)
    counts = (
        np.floor(sums.imag / count_unit)
        if can_pack_counts
        else sum_by_bin(np.ones(block.fit_rows))
    )
    histograms = np.stack(
        [sums.real, sums.imag - can_pack_counts * count_unit * counts, counts]
    )
    for tree, leaf_offset in zip(growing, itertools.accumulate(leaf_counts, initial=0)):
        yield histograms[
            :, list(tree.features), leaf_offset : leaf_offset + len(tree.splits) + 1
        ]


def _marginalize_by_tree(
    joint: np.ndarray, leaf_counts: Sequence[int], code_count: int
) -> Iterator[np.ndarray]:
    """Reduce a joint histogram to per-tree sums by leaf and code. The last tree's leaf index varies slowest."""
    marginals = []
    for leaf_count in reversed(leaf_counts):
        joint = joint.reshape(leaf_count, -1, code_count)
        marginals.append(joint.sum(axis=1))
        joint = joint.sum(axis=0)
    return reversed(marginals)


def _quantize(values: np.ndarray) -> np.ndarray:
    return np.rint(values * (1 / _QUANTIZATION_STEP)) * _QUANTIZATION_STEP


def _soft_threshold(gradient: np.ndarray, l1: float) -> np.ndarray:
    """Apply L1 soft thresholding to a gradient sum."""
    return gradient - np.clip(gradient, -l1, l1)


def _leaf_gain(sums: np.ndarray, settings: BoostSettings) -> np.ndarray:
    """Return the loss reduction from one Newton step, given (gradient, hessian, count) sums."""
    return (
        _soft_threshold(sums[0], settings.l1) ** 2
        / (sums[1] + settings.l2 + _QUANTIZATION_STEP)
        / 2
    )


def _split_leaves(
    tree: _GrowingTree, histogram: np.ndarray, settings: BoostSettings
) -> _GrowingTree:
    """Split the leaves with the highest gain, without exceeding `max_leaves`."""
    left = histogram.cumsum(axis=3)
    parent = left[..., -1:]
    right = parent - left
    gain = (
        _leaf_gain(left, settings)
        + _leaf_gain(right, settings)
        - _leaf_gain(parent, settings)
    )
    gain[np.minimum(left[2], right[2]) < max(settings.min_leaf_rows, 1)] = 0.0
    best_gain = gain.max(axis=(0, 2))
    splits = list(tree.splits)
    totals = list(parent[:, 0, :, 0].T)
    for leaf in np.argsort(-best_gain, kind="stable")[
        : settings.max_leaves - len(totals)
    ]:
        if best_gain[leaf] > 0:
            feature_index, edge = divmod(int(gain[:, leaf].argmax()), gain.shape[2])
            splits.append(Split(int(leaf), tree.features[feature_index], edge))
            totals[leaf] = left[:, feature_index, leaf, edge]
            totals.append(right[:, feature_index, leaf, edge])
    # A tree at `max_leaves` only needs per-leaf totals, which a single feature's histogram provides.
    features = (
        tree.features[:1] if len(totals) == settings.max_leaves else tree.features
    )
    return _GrowingTree(features, tree.salt, tuple(splits), np.array(totals))


def _finalize_tree(tree: _GrowingTree, loss: Loss, settings: BoostSettings) -> Tree:
    """Compute clipped leaf values and recompute the split gains from the same gradients."""
    splits, totals = tree.splits, tree.totals
    gradient, hessian, counts = totals.T
    steps = loss.step(
        _soft_threshold(gradient, settings.l1),
        hessian + settings.l2 + _QUANTIZATION_STEP,
    )
    leaf_values = settings.learning_rate * np.clip(steps, -_MAX_STEP, _MAX_STEP)
    merged = totals.copy()
    gains = np.zeros(len(splits))
    for index, split in reversed(list(enumerate(splits))):
        children_gain = _leaf_gain(merged[split.leaf], settings) + _leaf_gain(
            merged[index + 1], settings
        )
        merged[split.leaf] += merged[index + 1]
        gains[index] = max(
            children_gain - _leaf_gain(merged[split.leaf], settings), 0.0
        )
    return Tree(splits, gains, leaf_values, counts.copy())
