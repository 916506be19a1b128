"""Isotonic calibration of scores into probabilities."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.operators.classification_metrics import score_counts
from kerbflow.runtime import materialize


@dataclass(frozen=True)
class Calibration:
    """An isotonic (non-decreasing) fit from the `score` column to the rate of positive (validated) labels.

    Interpolates linearly between the (`boundaries`, `shares`) points and is constant outside their range.
    """

    score: str
    boundaries: list[float]
    shares: list[float]

    @classmethod
    def fit(cls, df: DataFrame, score_col: str) -> Calibration:
        """Fit on labeled rows, pre-aggregated so MLlib receives one weighted point per distinct score."""
        record_count = F.col("positives") + F.col("negatives")
        points_df = materialize(
            score_counts(df, score_col).select(
                "score", F.col("positives") / record_count, record_count
            )
        ).toDF("score", "share", "records")
        if points_df.isEmpty():
            return cls(score_col, [], [])
        model = IsotonicRegression(
            featuresCol="score", labelCol="share", weightCol="records"
        ).fit(points_df)
        return cls(
            score_col,
            model.boundaries.toArray().tolist(),
            model.predictions.toArray().tolist(),
        )

    def apply(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the calibrated score as `output_col`. It is null if the score is null or the training set was empty."""
        if not self.boundaries:
            return df.withColumn(output_col, F.lit(None).cast("double"))

        def interpolate(scores: pd.Series) -> pd.Series:
            return pd.Series(np.interp(scores, self.boundaries, self.shares)).where(
                scores.notna()
            )

        return df.withColumn(
            output_col, F.pandas_udf(interpolate, "double")(self.score)
        )
