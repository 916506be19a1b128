"""Random search over boosting hyperparameters, and summary statistics across cross-validation folds."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbflow.settings import BoostSettings

TRIALS = 10

SearchSpace = Mapping[str, tuple[int, int] | tuple[float, float]]


def sample_trials(
    base: BoostSettings, space: SearchSpace, num_trials: int = TRIALS
) -> list[BoostSettings]:
    """Generate trial settings by seeded Latin hypercube sampling, using a log scale for the learning rate."""
    rng = np.random.default_rng(base.seed)
    samples = {}
    for name, (low, high) in space.items():
        quantiles = (rng.permutation(num_trials) + rng.random(num_trials)) / num_trials
        if isinstance(low, int):
            samples[name] = (low + quantiles * (high - low + 1)).astype(int)
        elif name == "learning_rate":
            samples[name] = (low * (high / low) ** quantiles).round(4)
        else:
            samples[name] = (low + quantiles * (high - low)).round(3)
    return [
        replace(base, **{name: values[i].item() for name, values in samples.items()})
        for i in range(num_trials)
    ]


def with_best_trial(trials_df: DataFrame, order_by: Column) -> DataFrame:
    """Flag the trial ranked first by `order_by` as `is_best`, breaking ties by earliest trial. Assumes few trials."""
    return trials_df.withColumn(
        "is_best", F.row_number().over(Window.orderBy(order_by, "trial")) == 1
    )


def with_fold_stats(folds_df: DataFrame, **score_cols: str) -> DataFrame:
    """Add the mean and population standard deviation across folds for each `prefix=column`. Assumes few folds."""
    global_window = Window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    stat_cols = {}
    for prefix, column in score_cols.items():
        stat_cols[f"{prefix}_mean"] = F.avg(column).over(global_window)
        stat_cols[f"{prefix}_std"] = F.stddev_pop(column).over(global_window)
    return folds_df.withColumns(stat_cols)
