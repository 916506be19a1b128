"""Weighted PageRank (Page et al. 1999)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from kerbflow.runtime import materialize, materialize_as_table, compute_num_partitions


def pagerank(
    nodes_df: DataFrame,
    edges_df: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-6,
    max_iterations: int = 100,
) -> DataFrame:
    """Compute the PageRank of each `junction_name` as `spillover_centrality`.

    The rank of dangling nodes (no outgoing edges) is redistributed uniformly. Iteration stops once
    the L1 change is below `tolerance` per node, or after `max_iterations`.

    Edges stay partitioned by source, so they are not reshuffled in each iteration. Contributions are
    aggregated map-side before the shuffle, so nodes with a high in-degree do not become hot keys.
    """
    node_weights_df = nodes_df.select(F.col("junction_name").alias("node")).unionByName(
        edges_df.select(F.col("source").alias("node"), "weight"),
        allowMissingColumns=True,
    )
    out_weight = F.nullif(F.sum("weight"), F.lit(0.0)).alias("out_weight")
    degrees_df = materialize_as_table(
        node_weights_df.groupBy("node").agg(
            out_weight, F.count("weight").alias("edges")
        )
    )
    num_nodes, num_sources, num_edges = degrees_df.agg(
        F.count("*"), F.count("out_weight"), F.sum("edges")
    ).first()
    ranks_df = degrees_df.select(
        "node", "out_weight", F.lit(1 / max(num_nodes, 1)).alias("rank")
    )
    dangling_mass = 1 - num_sources / max(num_nodes, 1)

    # Spark does not treat a single partition as hash-partitioned by node and would reshuffle it every iteration.
    num_partitions = max(
        2,
        compute_num_partitions(
            nodes_df.sparkSession,
            num_nodes + (num_edges or 0),
            min_rows=50_000,
            max_rows=5_000_000,
        ),
    )
    links_df = (
        edges_df.select(F.col("source").alias("node"), "target", "weight")
        .repartition(num_partitions, "node")
        .persist()
    )
    try:
        for _ in range(max_iterations if num_nodes else 0):
            base_rank = (1 - damping + damping * dangling_mass) / num_nodes
            updated_df = _update_ranks(
                ranks_df, links_df, num_partitions, damping, base_rank
            )
            metrics = Observation()
            l1_delta = F.sum(F.abs(F.col("rank") - F.col("previous"))).alias("change")
            dangling_sum = F.sum(
                F.when(F.col("out_weight").isNull(), F.col("rank")).otherwise(0.0)
            ).alias("stranded")
            ranks_df = materialize(
                updated_df.observe(metrics, l1_delta, dangling_sum).drop("previous")
            )
            dangling_mass = metrics.get["stranded"]
            if metrics.get["change"] < num_nodes * tolerance:
                break
    finally:
        links_df.unpersist()
    return ranks_df.select(
        F.col("node").alias("junction_name"),
        F.col("rank").alias("spillover_centrality"),
    )


def _update_ranks(
    ranks_df: DataFrame,
    links_df: DataFrame,
    num_partitions: int,
    damping: float,
    base_rank: float,
) -> DataFrame:
    """Run one PageRank iteration, returning each node's new `rank` and its `previous` rank."""
    contributions_df = links_df.join(
        ranks_df.repartition(num_partitions, "node").hint("shuffle_hash"), "node"
    ).select(
        F.col("target").alias("node"),
        (F.col("rank") * F.col("weight") / F.col("out_weight")).alias("received"),
    )
    previous_df = ranks_df.withColumnRenamed("rank", "previous").withColumn(
        "received", F.lit(0.0)
    )
    return (
        contributions_df.unionByName(previous_df, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            F.max("out_weight").alias("out_weight"),
            (base_rank + damping * F.sum("received")).alias("rank"),
            F.max("previous").alias("previous"),
        )
    )
