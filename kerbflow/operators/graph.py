"""Centrality and clusters of the spillover graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.operators.components import component_roots
from kerbflow.operators.pagerank import pagerank
from kerbflow.operators.spatial import project_junctions, spillover_edges
from kerbflow.runtime import prepare_lookup_table, materialize
from kerbflow.settings import DEFAULTS, SpatialSettings


def spillover_graph(
    junctions: DataFrame, settings: SpatialSettings = DEFAULTS.spatial
) -> tuple[DataFrame, DataFrame]:
    """Build the graph from junction centroids and stress, returning (junctions with centrality, edges).

    Edges point from higher to lower stress, so centrality accumulates at junctions that *receive* spillover.
    """
    junctions = project_junctions(junctions, settings)
    edges = materialize(spillover_edges(junctions, settings))
    return with_centrality(junctions, pagerank(junctions, edges)), edges


def with_centrality(junctions: DataFrame, ranks: DataFrame) -> DataFrame:
    """Left-join `spillover_centrality`, defaulting to 0 for junctions that are not in the graph."""
    joined = junctions.join(
        ranks.select("junction_name", "spillover_centrality"), "junction_name", "left"
    )
    return joined.fillna(0, subset="spillover_centrality")


def with_degrees(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add each junction's out-degree (`out_edges`) and in-degree (`in_edges`)."""
    degrees = (
        edges.select(
            F.posexplode(F.array("source", "target")).alias("end", "junction_name")
        )
        .groupBy("junction_name")
        .agg(
            F.count_if(F.col("end") == 0).alias("out_edges"),
            F.count_if(F.col("end") == 1).alias("in_edges"),
        )
    )
    return nodes.join(degrees, "junction_name", "left").fillna(
        0, subset=["out_edges", "in_edges"]
    )


def graph_summary(nodes: DataFrame) -> DataFrame:
    """Return one row with the node, edge and isolated node counts and the maximum centrality."""
    return nodes.agg(
        F.count("*").alias("nodes"),
        F.coalesce(F.sum("out_edges"), F.lit(0)).alias("edges"),
        F.count_if(F.col("out_edges") + F.col("in_edges") == 0).alias("isolated_nodes"),
        F.max("spillover_centrality").alias("max_centrality"),
    )


def spillover_clusters(
    junctions: DataFrame, settings: SpatialSettings = DEFAULTS.spatial
) -> DataFrame:
    """Compute the spillover graph's `clusters`. Stress only affects edge direction, so it is not required."""
    junctions = project_junctions(junctions.withColumn("stress", F.lit(0.0)), settings)
    return clusters(junctions, spillover_edges(junctions, settings))


def clusters(junctions: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each junction's connected component, labelled by its minimum name, with size and violation count."""
    roots = component_roots(edges).toDF("junction_name", "root")
    members = junctions.join(roots, "junction_name", "left").select(
        "junction_name",
        "violation_count",
        F.coalesce("root", "junction_name").alias("cluster_name"),
    )
    totals = members.groupBy("cluster_name").agg(
        F.count("*").alias("cluster_size"),
        F.sum("violation_count").alias("cluster_violations"),
    )
    return members.join(prepare_lookup_table(totals), "cluster_name").select(
        "junction_name", *totals.columns
    )
