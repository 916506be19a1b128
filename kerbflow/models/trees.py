"""Gradient-boosted tree models: loss functions, inference and serialisation."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import Column
from pyspark.sql import functions as F


class Poisson:
    """Poisson loss for count targets. The margin is the log of the expected count."""

    @staticmethod
    def margin(mean: float) -> float:
        return float(np.log(max(mean, 1e-6)))

    @staticmethod
    def mean(margin: np.ndarray) -> np.ndarray:
        return np.exp(np.minimum(margin, 50.0))

    @staticmethod
    def curvature(mean: np.ndarray) -> np.ndarray:
        return mean

    @staticmethod
    def step(gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
        """Return log(actual / expected). A Newton step overshoots high counts and converges slowly on low ones."""
        return np.log(np.maximum(1 - gradient / hessian, 1e-6))

    @classmethod
    def deviance(cls, label: np.ndarray, margin: np.ndarray) -> np.ndarray:
        return label * (np.log(np.maximum(label, 1.0)) - margin - 1) + cls.mean(margin)


class Logistic:
    """Logistic loss for binary labels. The margin is the log-odds."""

    @staticmethod
    def margin(mean: float) -> float:
        return float(np.log(max(mean, 1e-6) / max(1 - mean, 1e-6)))

    @staticmethod
    def mean(margin: np.ndarray) -> np.ndarray:
        return 0.5 + 0.5 * np.tanh(margin / 2)

    @staticmethod
    def curvature(mean: np.ndarray) -> np.ndarray:
        return mean * (1 - mean)

    @staticmethod
    def step(gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
        return -gradient / hessian

    @staticmethod
    def deviance(label: np.ndarray, margin: np.ndarray) -> np.ndarray:
        return np.logaddexp(0.0, margin) - label * margin


Loss = type[Poisson] | type[Logistic]

_LOSSES = {loss.__name__: loss for loss in (Poisson, Logistic)}


class Split(NamedTuple):
    """A leaf split. Rows in `leaf` whose binned `feature` exceeds `bin` move to a new leaf with the next index."""

    leaf: int
    feature: int
    bin: int


class Tree(NamedTuple):
    """A fitted tree: splits in creation order, their gains, and each leaf's value and training row count."""

    splits: Sequence[Split]
    gains: np.ndarray
    values: np.ndarray
    rows: np.ndarray


LeafFinder = Callable[[Sequence[Split]], np.ndarray]


def feature_columns(features: Sequence[str]) -> list[str]:
    """Return SQL casts of the features to float32, which masks summation-order rounding noise in means."""
    return [f"float(`{name}`)" for name in features]


def feature_vector(features: Sequence[str]) -> Column:
    """Pack `feature_columns` into one array, which transfers to Python several times faster than separate columns."""
    return F.expr(f"array({', '.join(feature_columns(features))})")


def as_matrix(vectors: pa.Array, num_columns: int) -> np.ndarray:
    """Convert equal-length Arrow vectors to the rows of a NumPy matrix, mapping null to NaN."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, num_columns)


def to_bins(values: ArrayLike, edges: Sequence[np.ndarray]) -> np.ndarray:
    """Return one row of bin indices per feature. A value equal to an edge falls in the lower bin."""
    return np.array(
        [
            np.searchsorted(bounds, column)
            for column, bounds in zip(np.asarray(values).T, edges)
        ],
        np.uint8,
    )


def leaf_finder(num_rows: int, get_bins: Callable[[int], np.ndarray]) -> LeafFinder:
    """Build a function that maps a tree's splits to each row's leaf index, using the binned features.

    Row sets are stored as bitmasks, and split conditions shared by several trees are evaluated once.
    """
    get_bins = cache(get_bins)
    get_split_mask = cache(
        lambda feature, threshold: np.packbits(
            get_bins(feature) > threshold, bitorder="little"
        )
    )

    def find_leaves(splits: Sequence[Split]) -> np.ndarray:
        leaf_masks = np.full((len(splits) + 1, (num_rows + 7) // 8), 255, np.uint8)
        for child_mask, (leaf, feature, threshold) in zip(leaf_masks[1:], splits):
            leaf_masks[leaf] ^= np.bitwise_and(
                leaf_masks[leaf], get_split_mask(feature, threshold), out=child_mask
            )
        row_leaves = np.zeros(num_rows, np.uint8)
        leaf_ids = np.arange(len(leaf_masks))
        for bit in reversed(range(len(splits).bit_length())):
            bit_plane = np.bitwise_or.reduce(leaf_masks[leaf_ids >> bit & 1 == 1])
            row_leaves += row_leaves
            row_leaves += np.unpackbits(bit_plane, count=num_rows, bitorder="little")
        return row_leaves

    return find_leaves


def add_trees(
    margin: np.ndarray, trees: Sequence[Tree], find_leaves: LeafFinder
) -> np.ndarray:
    """Return `margin` plus the sum of each row's leaf values across `trees`."""
    margin = margin.astype(float)
    for tree in trees:
        margin += tree.values.take(find_leaves(tree.splits))
    return margin


@dataclass(frozen=True)
class Booster:
    """A boosted-tree model. Its hyperparameters bound its size, so it can be shipped in task closures."""

    loss: Loss
    features: Sequence[str]
    edges: Sequence[np.ndarray]
    base_margin: float
    trees: Sequence[Tree]

    def prediction(self) -> Column:
        """Return the predicted count or probability. The input must contain the model's feature columns."""

        def predict(vectors: pa.Array) -> pa.Array:
            bins = to_bins(as_matrix(vectors, len(self.features)), self.edges)
            margin = np.full(len(vectors), self.base_margin)
            find_leaves = leaf_finder(len(vectors), bins.__getitem__)
            return pa.array(self.loss.mean(add_trees(margin, self.trees, find_leaves)))

        return F.arrow_udf(predict, "double")(feature_vector(self.features))

    def as_document(self) -> dict:
        """Serialise the model to a dict that round-trips losslessly through JSON."""
        return {
            "loss": self.loss.__name__,
            "features": list(self.features),
            "edges": [bounds.tolist() for bounds in self.edges],
            "base_margin": self.base_margin,
            "trees": [
                {name: np.array(data).tolist() for name, data in tree._asdict().items()}
                for tree in self.trees
            ],
        }

    @classmethod
    def from_document(cls, document: dict) -> Booster:
        """Deserialise a model from the output of `as_document`."""
        trees = [
            Tree(
                tuple(Split(*split) for split in tree["splits"]),
                *(np.array(tree[name]) for name in Tree._fields[1:]),
            )
            for tree in document["trees"]
        ]
        edges = [np.array(bounds, float) for bounds in document["edges"]]
        return cls(
            _LOSSES[document["loss"]],
            document["features"],
            edges,
            document["base_margin"],
            trees,
        )
