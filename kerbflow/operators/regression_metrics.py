"""Error metrics for hourly count forecasts. Inputs must include `split` and the actual count, `violations`."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.operators.forecast_features import TEST, TRAIN

# Inclusive upper bound of each bucket except the last, which is unbounded.
COUNT_BUCKETS = {"zero": 0, "1-2": 2, "3-5": 5, "6-10": 10}
LAST_BUCKET = "11+"


def mae(prediction: Column) -> Column:
    """Return an aggregate for the mean absolute error."""
    return F.avg(F.abs(prediction - F.col("violations")))


def rmse(prediction: Column) -> Column:
    """Return an aggregate for the root mean squared error."""
    return F.sqrt(_mean_squared_error(prediction))


def r2(prediction: Column) -> Column:
    """Return an aggregate for R-squared, which is null if all actual counts are equal."""
    return 1 - F.try_divide(_mean_squared_error(prediction), F.var_pop("violations"))


def gain_pct(baseline_error: Column, error: Column) -> Column:
    """Return the percentage error reduction relative to a baseline, or null if the baseline error is zero."""
    return F.try_divide(100 * (baseline_error - error), baseline_error)


def naive_forecasts() -> dict[str, Column]:
    """Return naive baseline forecast expressions to evaluate on the output of `held_out`."""
    return {
        "train_mean": F.col("train.mean"),
        "last_hour": F.col("lag1"),
        "rolling_24h": F.col("roll24"),
    }


def held_out(df: DataFrame) -> DataFrame:
    """Return the test rows with a `train` struct holding the training set's size and mean violation count."""
    train_stats = F.struct(
        F.count("*").alias("rows"), F.avg("violations").alias("mean")
    )
    train_summary = df.filter(F.col("split") == TRAIN).agg(train_stats).scalar()
    return df.filter(F.col("split") == TEST).withColumn("train", train_summary)


def predictor_errors(
    df: DataFrame, predictors: Mapping[str, Column], reference: str, gain_col: str
) -> DataFrame:
    """Return each predictor's errors, with the `reference` predictor's percentage MAE gain over it in `gain_col`."""
    metrics = [
        F.struct(
            F.lit(name).alias("predictor"),
            F.count("*").alias("test_rows"),
            mae(prediction).alias("mae"),
            rmse(prediction).alias("rmse"),
            r2(prediction).alias("r2"),
            (
                F.lit(0.0)
                if name == reference
                else gain_pct(mae(prediction), mae(predictors[reference]))
            ).alias(gain_col),
        )
        for name, prediction in predictors.items()
    ]
    return (
        df.agg(F.array(*metrics).alias("errors"))
        .select(F.inline("errors"))
        .filter(F.col("test_rows") > 0)
    )


def forecast_scorecard(df: DataFrame, prediction_col: str) -> DataFrame:
    """Return one row with the forecast's test metrics, each naive baseline's MAE and the gain over each baseline."""
    prediction = F.col(prediction_col)
    baselines = naive_forecasts()
    metrics_df = held_out(df).agg(
        F.count("*").alias("test_rows"),
        mae(prediction).alias("mae"),
        rmse(prediction).alias("rmse"),
        r2(prediction).alias("r2"),
        *(mae(baseline).alias(f"mae_{name}") for name, baseline in baselines.items()),
        *(
            gain_pct(mae(baseline), mae(prediction)).alias(f"gain_{name}")
            for name, baseline in baselines.items()
        ),
    )
    train_count = df.agg(F.count_if(F.col("split") == TRAIN)).scalar()
    return metrics_df.select(train_count.alias("train_rows"), "*")


def error_by_bucket(df: DataFrame, prediction_col: str) -> DataFrame:
    """Return the test row count and MAE, bucketed by actual count. Empty buckets are omitted."""
    bucket_cases = (
        F.when(F.col("violations") <= upper_bound, name)
        for name, upper_bound in COUNT_BUCKETS.items()
    )
    return (
        df.filter(F.col("split") == TEST)
        .groupBy(F.coalesce(*bucket_cases, F.lit(LAST_BUCKET)).alias("bucket"))
        .agg(F.count("*").alias("test_rows"), mae(F.col(prediction_col)).alias("mae"))
    )


def _mean_squared_error(prediction: Column) -> Column:
    return F.avg((prediction - F.col("violations")) ** 2)
