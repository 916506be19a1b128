"""Compute candidate split thresholds for each feature from exact value counts over the full training set."""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.functions.numeric import ratio_or_zero
from kerbflow.models.trees import as_matrix
from kerbflow.operators.ranking import with_prefix_sums

_BATCHES_PER_COUNT = 20


def bin_edges(features_df: DataFrame, max_bins: int) -> list[np.ndarray]:
    """Return the edges of at most `max_bins` bins per column. Each edge is the midpoint of two adjacent values.

    Low-cardinality features get one bin per value. Otherwise, a value is binned by the mean of its normalized row
    rank, distinct-value rank and position in the value range. Equal-frequency binning alone would put all the rare,
    large values of a zero-inflated count into one bin.
    """
    counts_df = (
        features_df.select(
            F.array(*features_df.columns).cast("array<double>").alias("values")
        )
        .mapInArrow(
            partial(_value_counts, len(features_df.columns)),
            "feature int, value double, rows long",
        )
        .filter(F.abs("value") < float("inf"))
        .groupBy("feature", "value")
        .agg(F.sum("rows").alias("rows"), F.lit(1).alias("one"))
    )
    ranked_df = with_prefix_sums(
        counts_df, ["feature", "value"], rows_before="rows", values_before="one"
    )
    measures = ("rows_before", "values_before", "value")
    extents_df = ranked_df.groupBy("feature").agg(
        *(
            F.array(F.min(name), F.max(name) - F.min(name)).alias(f"{name}_extent")
            for name in measures
        )
    )

    def subtract_min(name: str) -> Column:
        return F.col(name) - F.col(f"{name}_extent")[0]

    position = sum(
        ratio_or_zero(subtract_min(name), F.col(f"{name}_extent")[1])
        for name in measures
    ) / len(measures)
    is_low_cardinality = F.col("values_before_extent")[1] < max_bins
    bin_id = F.when(is_low_cardinality, subtract_min("values_before")).otherwise(
        F.floor(position * (max_bins - 1))
    )
    # The extents have only one row per feature, so they are safe to broadcast.
    bins_df = (
        ranked_df.join(F.broadcast(extents_df), "feature")
        .groupBy("feature", bin_id)
        .agg(F.min("value"), F.max("value"))
    )
    feature_ids, _, bin_min, bin_max = (
        np.array(sorted(bins_df.collect()), float).reshape(-1, 4).T
    )
    feature_masks = (feature_ids == index for index in range(len(features_df.columns)))
    return [(bin_max[mask][:-1] + bin_min[mask][1:]) / 2 for mask in feature_masks]


def _value_counts(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate each column's value counts within the task to avoid exploding every value into a row."""
    while chunk := list(itertools.islice(batches, _BATCHES_PER_COUNT)):
        for feature, column in enumerate(
            np.concatenate([as_matrix(batch["values"], length) for batch in chunk]).T
        ):
            values, counts = np.unique(column, return_counts=True)
            feature_ids = np.full(len(counts), feature, np.int32)
            yield pa.record_batch(
                {"feature": feature_ids, "value": values, "rows": counts}
            )
