"""Global aggregates, feature scaling, quantiles and histograms."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.functions.numeric import SCORE_PLACES, to_fixed_point, min_max_scale
from kerbflow.operators.ranking import with_prefix_sums
from kerbflow.runtime import materialize


def global_aggregates(df: DataFrame, **aggregates: Column) -> Column:
    """Return aggregates over all of `df` as a struct column, using a scalar subquery instead of a join."""
    return df.agg(
        F.struct(*(expr.alias(name) for name, expr in aggregates.items()))
    ).scalar()


def with_min_max_scaled(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add `scaled_<column>`, min-max scaled to [0, 1] over the whole table. Nulls are preserved."""
    ranges = global_aggregates(
        df,
        **{
            name: F.struct(F.min(name).alias("low"), F.max(name).alias("high"))
            for name in columns
        },
    )
    scaled = {
        f"scaled_{name}": min_max_scale(
            F.col(name), F.col(f"_ranges.{name}.low"), F.col(f"_ranges.{name}.high")
        )
        for name in columns
    }
    return df.withColumn("_ranges", ranges).withColumns(scaled).drop("_ranges")


def with_z_scores(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add `z_<column>`, standardized to mean 0 and population standard deviation 1.

    Nulls are filled with 0 before scaling. Constant columns get a z-score of 0.
    """
    values = {
        name: F.coalesce(F.col(name).cast("double"), F.lit(0.0)) for name in columns
    }
    stats = df.agg(
        *(
            F.struct(F.avg(value), F.stddev_pop(value), F.min(value) < F.max(value))
            for value in values.values()
        )
    ).first()
    return df.withColumns(
        {
            f"z_{name}": (value - mean) / stddev if has_variance else F.lit(0.0)
            for (name, value), (mean, stddev, has_variance) in zip(
                values.items(), stats
            )
        }
    )


def weighted_quantile(
    df: DataFrame, value_col: str, weight_col: str, probability: float
) -> float | None:
    """Return the exact, linearly interpolated quantile of `value_col`, with `weight_col` as frequency weights.

    Uses a distributed sort because Spark's `percentile` buffers every distinct value in a single task.
    """
    counts = df.groupBy(value_col).agg(F.sum(weight_col).alias("_count"))
    total_weight = df.agg(F.sum(weight_col)).first()[0]
    if not total_weight:
        return None
    position = probability * (total_weight - 1)
    bounding_indices = (math.floor(position), math.ceil(position))
    low, high = (
        with_prefix_sums(counts, [value_col], _before="_count")
        .agg(
            *(
                F.max(F.when(F.col("_before") <= index, F.col(value_col)))
                for index in bounding_indices
            )
        )
        .first()
    )
    return low + (high - low) * (position - bounding_indices[0])


def histogram(
    df: DataFrame, score_col: str, num_bins: int, decimals: int = SCORE_PLACES
) -> DataFrame:
    """Count rounded scores in equal-width bins from the minimum to the maximum, including empty bins.

    Bins include their lower edge, and the last bin also includes the maximum. Binning uses fixed-point
    values so that floating-point error cannot put a value on a bin edge into the wrong bin.
    """
    counts = materialize(
        df.groupBy(to_fixed_point(F.col(score_col), decimals).alias("units")).agg(
            F.count("*").alias("records")
        )
    ).dropna()
    low, high = counts.agg(F.min("units"), F.max("units")).first()
    if low is None:
        return df.sparkSession.createDataFrame(
            [], "bin int, lower_edge double, upper_edge double, records bigint"
        )
    units = F.col("units")
    bin_index = F.when(units == high, num_bins - 1).otherwise(
        F.floor((units - low) * num_bins / max(high - low, 1))
    )
    all_bins = df.sparkSession.range(num_bins, numPartitions=1).withColumn(
        "records", F.lit(0)
    )

    def get_bin_edge(index: Column) -> Column:
        return (low * num_bins + index * (high - low)) / float(num_bins * 10**decimals)

    return (
        counts.select(bin_index.alias("id"), "records")
        .unionByName(all_bins)
        .groupBy("id")
        .agg(F.sum("records").alias("records"))
        .select(
            (F.col("id") + 1).cast("int").alias("bin"),
            get_bin_edge(F.col("id")).alias("lower_edge"),
            get_bin_edge(F.col("id") + 1).alias("upper_edge"),
            "records",
        )
    )
