"""Rank junctions by enforcement priority."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.functions.numeric import SCORE_PLACES, sum_columns, round_even
from kerbflow.functions.times import MICROS_PER_HOUR
from kerbflow.operators.graph import spillover_graph
from kerbflow.operators.junctions import junction_profiles, with_stress
from kerbflow.operators.ranking import with_position
from kerbflow.operators.statistics import with_min_max_scaled
from kerbflow.operators.stress import hourly_counts, smoothed_stress
from kerbflow.runtime import materialize
from kerbflow.settings import DEFAULTS, PriorityWeights, Settings

QUALITY_BONUS = 0.05


def prioritize(scored_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Rank junctions directly from scored records, using smoothed stress."""
    # Aggregate the latest timestamp with the hourly counts so that only one of the two scans parses timestamps.
    hourly_df = hourly_counts(scored_df, F.max("created_at").alias("latest_at"))
    stress_df = smoothed_stress(hourly_df, F.max("latest_at").alias("latest_at"))
    junctions_df = with_stress(
        junction_profiles(scored_df).drop("latest_at"), stress_df, "latest_at"
    )
    nodes_df, _ = spillover_graph(junctions_df, settings.spatial)
    return rank_priorities(materialize(nodes_df), settings.priority)


def rank_priorities(
    junctions_df: DataFrame, weights: PriorityWeights = DEFAULTS.priority
) -> DataFrame:
    """Score and rank materialized junction profiles that include stress and centrality.

    Each signal is min-max scaled across junctions and kept as `scaled_<signal>`. Recency is relative to the latest
    violation, not the current time. Junctions with no timestamped records get a null score and rank last.
    """
    latest_micros = F.unix_micros("latest_at")
    oldest, newest = (
        micros or 0
        for micros in junctions_df.agg(
            F.min(latest_micros), F.max(latest_micros)
        ).first()
    )
    age_hours = (newest - latest_micros) / MICROS_PER_HOUR
    max_age_hours = (newest - oldest) / MICROS_PER_HOUR
    signals_df = junctions_df.withColumns(
        {
            "recency_score": 1 - age_hours / (max_age_hours + 1),
            "quality_bonus": QUALITY_BONUS * F.col("validated_pct"),
        }
    )
    signal_weights = asdict(weights)
    weighted_sum = sum_columns(
        weight * F.col(f"scaled_{signal}") for signal, weight in signal_weights.items()
    )
    scored_df = with_min_max_scaled(signals_df, list(signal_weights)).withColumn(
        "priority_score", round_even(weighted_sum, SCORE_PLACES)
    )
    return with_position(
        scored_df,
        [F.desc_nulls_last("priority_score"), "junction_name"],
        "priority_rank",
    )


def priority_components(
    ranked_df: DataFrame, weights: PriorityWeights = DEFAULTS.priority
) -> DataFrame:
    """Unpivot to one row per junction and signal, with the signal's value and its `contribution` to the score."""
    components = [
        F.struct(
            F.lit(signal).alias("signal"),
            F.col(signal).alias("value"),
            (weight * F.col(f"scaled_{signal}")).alias("contribution"),
        )
        for signal, weight in asdict(weights).items()
    ]
    return ranked_df.select(
        "junction_name", "priority_rank", F.inline(F.array(*components))
    )
