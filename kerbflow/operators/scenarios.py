"""What-if impact analysis of parking restrictions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.functions.numeric import exact_sum
from kerbflow.operators.cleaning import has_timestamp
from kerbflow.runtime import materialize

FIGURES = (
    "violations_affected",
    "baseline_total_cis",
    "simulated_total_cis",
    "cis_reduction",
    "congestion_delta_pct",
)


def standard_scenarios(
    ranked_df: DataFrame,
    num_junctions: int = 5,
    fractions: Sequence[float] = (0.25, 0.5, 0.75, 1.0),
) -> DataFrame:
    """Generate one scenario per top-priority junction and restriction level."""
    return ranked_df.filter(F.col("priority_rank") <= num_junctions).select(
        "priority_rank",
        "junction_name",
        F.explode(F.lit(list(fractions))).alias("restriction_pct"),
    )


def simulate_scenarios(scored_df: DataFrame, scenarios_df: DataFrame) -> DataFrame:
    """Add each scenario's reduction in total impact from removing `restriction_pct` of its junction's parking.

    Scenarios are evaluated independently on timestamped records and do not affect neighbouring junctions.
    Records are aggregated once regardless of the number of scenarios. A scenario with an invalid restriction
    or unknown junction gets an `error` and null metrics.
    """
    impact_df = materialize(
        scored_df.filter(has_timestamp())
        .groupBy("junction_name")
        .agg(F.count("*").alias("_records"), exact_sum("cis").alias("_impact"))
    )
    fraction = F.col("restriction_pct")
    baseline = F.col("_baseline")
    error = F.when(
        fraction.isNull() | ~fraction.between(0, 1), "Invalid restriction"
    ).when(
        F.col("_records").isNull(),
        F.concat_ws("", F.lit("Junction not found: "), "junction_name"),
    )
    reduction = fraction * F.col("_impact")
    metrics = (
        F.col("_records"),
        baseline,
        baseline - reduction,
        reduction,
        F.try_divide(100 * reduction, baseline),
    )
    return (
        scenarios_df.join(impact_df, "junction_name", "left")
        .withColumns(
            {"_baseline": impact_df.agg(exact_sum("_impact")).scalar(), "error": error}
        )
        .select(
            *scenarios_df.columns,
            *(
                F.when(F.col("error").isNull(), metric).alias(name)
                for name, metric in zip(FIGURES, metrics)
            ),
            "error",
        )
    )
