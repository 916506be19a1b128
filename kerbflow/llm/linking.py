"""Cluster similar items from candidate groups without collecting a large group in any one task.

Items are identified by `node` IDs and are compared only if they share a `group`. Candidate pairs are generated
inside tasks in bounded batches, and a task never emits more edges than it has nodes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.operators.components import component_roots
from kerbflow.runtime import materialize_as_table

Edges = tuple[np.ndarray, np.ndarray]

EDGES_PER_TASK = 1_000_000
_EDGE_SCHEMA = "source long, target long"


def split_oversized_groups(
    members: DataFrame,
    subdivide: Callable[[DataFrame], DataFrame],
    fanout: int,
    slice_rows: int,
) -> DataFrame:
    """Regroup `members` into groups of at most about `2 * slice_rows` rows without losing any similar pair.

    Oversized groups are split repeatedly by `subdivide`, which assigns each row to about `fanout` subgroups.
    If a group's rows are not all `divisible`, or slicing would replicate them less, the group is split into
    slices instead and each pair of slices becomes a group. Groups with one row or no `indexed` row have no
    candidate pairs and are dropped.
    """
    slice_count = F.ceil(F.count("*") / slice_rows)
    results = []
    while True:
        members = materialize_as_table(members)
        group_stats = members.groupBy("group").agg(
            slice_count.alias("slices"),
            (F.bool_and("divisible") & (slice_count > fanout)).alias("crowded"),
            (F.bool_or("indexed") & (F.count("*") > 1)).alias("has_pairs"),
        )
        candidate_groups = materialize_as_table(
            group_stats.filter("has_pairs").drop("has_pairs")
        )
        results.append(
            expand_slice_pairs(
                members.join(
                    candidate_groups.filter("NOT crowded").drop("crowded"), "group"
                )
            )
        )
        oversized_groups = candidate_groups.filter("crowded").select("group")
        if oversized_groups.isEmpty():
            return reduce(DataFrame.unionByName, results)
        members = subdivide(members.join(oversized_groups, "group"))


def links_within_groups(
    members: DataFrame, find_edges: Callable[[pa.RecordBatch], Iterable[Edges]]
) -> DataFrame:
    """Run `find_edges` on batches of complete groups, sorted by `group`, and return each batch's spanning forest."""

    def find_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _align_batches_to_groups(batches):
            yield _spanning_forest(find_edges(batch))

    return (
        members.repartition("group")
        .sortWithinPartitions("group")
        .mapInArrow(find_partition_edges, _EDGE_SCHEMA)
    )


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its connected component.

    Each partition's edges are contracted locally first, which saves most iterations of the distributed algorithm.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield _spanning_forest(
            (batch["source"].to_numpy(), batch["target"].to_numpy())
            for batch in batches
        )

    materialized = materialize_as_table(edges)
    partitioned = materialized.repartition(
        max(1, math.ceil(materialized.count() / edges_per_task))
    )
    return component_roots(
        partitioned.mapInArrow(contract_partition, _EDGE_SCHEMA)
    ).toDF("node", "root")


def propagate_component_min(
    items: DataFrame, components: DataFrame, column: str
) -> DataFrame:
    """Replace `column` with its minimum over each item's component. `items` must have one row per `node`."""
    with_roots = items.join(components, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    with_roots = materialize_as_table(with_roots)
    component_stats = with_roots.groupBy("root").agg(
        F.min(column).alias("lowest"), F.count("*").alias("items")
    )
    component_mins = materialize_as_table(
        component_stats.filter(F.col("items") > 1).drop("items")
    )
    return (
        with_roots.join(component_mins, "root", "left")
        .withColumn(column, F.coalesce("lowest", column))
        .select(items.columns)
    )


def expand_slice_pairs(members: DataFrame) -> DataFrame:
    """Hash-partition each group into its number of `slices` and create one group per pair of slices."""
    node_slice = F.pmod(F.xxhash64("node"), "slices")
    paired_slice = F.pmod(node_slice + F.col("step"), "slices")
    replicated = members.withColumn(
        "step",
        F.explode(F.sequence(F.lit(1), F.greatest(F.col("slices") - 1, F.lit(1)))),
    )
    pair_key = F.xxhash64(
        "group", F.least(node_slice, paired_slice), F.greatest(node_slice, paired_slice)
    )
    return replicated.withColumn("group", pair_key).drop("slices", "step")


def _align_batches_to_groups(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by `group` so that no group spans multiple batches."""
    pending = None
    for batch in batches:
        if pending is not None:
            split_index = int(
                np.searchsorted(pending["group"].to_numpy(), batch["group"][0].as_py())
            )
            if split_index:
                yield pending.slice(0, split_index)
            batch = pa.concat_batches([pending.slice(split_index), batch])
        pending = batch
    if pending is not None:
        yield pending


def _spanning_forest(found: Iterable[Edges]) -> pa.RecordBatch:
    edge_buffer = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    new_edge_count = 0
    for edges in found:
        edge_buffer.append(edges)
        new_edge_count += len(edges[0])
        if new_edge_count > EDGES_PER_TASK:
            edge_buffer = [_contract_to_stars(edge_buffer)]
            new_edge_count = 0
    return pa.record_batch(list(_contract_to_stars(edge_buffer)), ["source", "target"])


def _contract_to_stars(edge_batches: list[Edges]) -> Edges:
    """Connect each non-root node directly to its component's smallest node, using hooking and pointer jumping."""
    sources, targets = zip(*edge_batches)
    nodes, endpoints = np.unique(
        np.concatenate([*sources, *targets]), return_inverse=True
    )
    left, right = np.split(endpoints, 2)
    parent = np.arange(len(nodes))
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        roots_differ = parent[left] != parent[right]
        left = parent[left[roots_differ]]
        right = parent[right[roots_differ]]
    is_non_root = parent != np.arange(len(nodes))
    return nodes[is_non_root], nodes[parent[is_non_root]]
