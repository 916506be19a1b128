"""Distributed connected components for graphs of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.runtime import prepare_lookup_table, materialize_as_table


def component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root node (`high`) to its component's minimum node (`low`), given `source`, `target` edges.

    Alternating large-star and small-star steps converge in logarithmically many iterations, even on
    long chains (Kiveris et al. 2014, "Connected Components in MapReduce and Beyond").
    """
    current_edges = materialize_as_table(
        edges.select(
            F.greatest("source", "target").alias("high"),
            F.least("source", "target").alias("low"),
        )
        .filter(F.col("high") != F.col("low"))
        .distinct()
    )
    while not _is_star_forest(current_edges):
        # Use a table: checkpoints would propagate self-join size estimates, squaring them on every iteration.
        current_edges = materialize_as_table(_small_star(_large_star(current_edges)))
    return current_edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    minima = edges.groupBy("high").agg(F.min("low")).toDF("low", "lowest")
    return edges.join(prepare_lookup_table(minima), "low", "left").select(
        "high", F.coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    minima = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = edges.join(prepare_lookup_table(minima), "high")
    return joined.select(
        new_high.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has exactly one edge."""
    return (
        edges.select(F.posexplode(F.array("low", "high")).alias("is_high", "node"))
        .groupBy("node")
        .agg(((F.max("is_high") == 1) & (F.count("*") > 1)).alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
