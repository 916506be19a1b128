"""Exact classification metrics for predicted validation probabilities.

All metrics derive from `score_counts`, so the input is scanned once and scores are never binned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.functions.numeric import numeric_array_literal, ratio_or_zero
from kerbflow.operators.ranking import top, with_prefix_sums

THRESHOLDS_PCT = range(20, 90)
CONFUSION = ("tp", "fp", "fn", "tn")


def score_counts(
    df: DataFrame, score_col: str, label_col: str = "validated"
) -> DataFrame:
    """Count the `positives` and `negatives` for each distinct non-null score."""
    # Drop null scores after aggregating, because an earlier filter would evaluate the model twice.
    return (
        df.select(F.col(score_col).alias("score"), label_col)
        .groupBy("score")
        .agg(
            F.count_if(label_col).alias("positives"),
            F.count_if(~F.col(label_col)).alias("negatives"),
            F.count("score").alias("scored"),
        )
        .filter(F.col("scored") > 0)
        .drop("scored")
    )


def probability_metrics(counts: DataFrame) -> DataFrame:
    """Return one row with ROC AUC (ties count as 0.5), uninterpolated average precision and Brier score."""
    cumulative_counts = with_prefix_sums(
        counts,
        [F.desc("score")],
        higher_positives="positives",
        higher_negatives="negatives",
    )
    score = F.col("score")
    positives = F.col("positives")
    negatives = F.col("negatives")
    true_positives = F.col("higher_positives") + positives
    precision = true_positives / (
        true_positives + F.col("higher_negatives") + negatives
    )
    record_count = F.sum(positives + negatives)
    concordant_pairs = F.sum(negatives * (F.col("higher_positives") + positives / 2))
    return cumulative_counts.agg(
        F.coalesce(record_count, F.lit(0)).alias("records"),
        (F.sum(positives) / record_count).alias("prevalence"),
        F.try_divide(
            concordant_pairs, F.sum(positives).cast("double") * F.sum(negatives)
        ).alias("roc_auc"),
        F.try_divide(F.sum(positives * precision), F.sum(positives)).alias(
            "average_precision"
        ),
        (
            F.sum(positives * (1 - score) ** 2 + negatives * score**2) / record_count
        ).alias("brier"),
    )


def threshold_sweep(
    counts: DataFrame, thresholds_pct: range = THRESHOLDS_PCT
) -> DataFrame:
    """Compute the confusion matrix and metrics at each threshold; `is_best` marks the highest macro F1."""
    zero_count_row = counts.sparkSession.range(1).select(F.lit(0.0), F.lit(0), F.lit(0))
    predicted_positive = F.col("score") >= F.col("threshold_pct") / 100

    def sum_if(condition: Column, column: str) -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    confusion_matrices = (
        counts.union(zero_count_row)
        .withColumn(
            "threshold_pct", F.explode(numeric_array_literal(thresholds_pct, "int"))
        )
        .groupBy("threshold_pct")
        .agg(
            sum_if(predicted_positive, "positives").alias("tp"),
            sum_if(predicted_positive, "negatives").alias("fp"),
            sum_if(~predicted_positive, "positives").alias("fn"),
            sum_if(~predicted_positive, "negatives").alias("tn"),
        )
    )
    validated, rejected = _class_scores().values()
    metrics = confusion_matrices.withColumns(
        {
            "precision": validated["precision"],
            "recall": validated["recall"],
            "f1_validated": validated["f1"],
            "f1_not_validated": rejected["f1"],
            "macro_f1": (validated["f1"] + rejected["f1"]) / 2,
        }
    )
    ranked = top(metrics, [F.desc("macro_f1"), "threshold_pct"], len(thresholds_pct))
    return ranked.select(*metrics.columns, (F.col("position") == 1).alias("is_best"))


def metrics_at_threshold(counts: DataFrame, threshold_pct: int) -> DataFrame:
    """Return the `threshold_sweep` row for a single threshold."""
    return threshold_sweep(counts, range(threshold_pct, threshold_pct + 1)).drop(
        "is_best"
    )


def accuracy() -> Column:
    """Compute accuracy from the confusion matrix columns."""
    tp, fp, fn, tn = map(F.col, CONFUSION)
    return ratio_or_zero(tp + tn, tp + fp + fn + tn)


def class_report(confusion_matrix: DataFrame) -> DataFrame:
    """Expand a confusion matrix into per-class precision, recall and F1, plus macro and weighted averages."""
    class_metrics = _class_scores()
    positive, negative = class_metrics.values()
    total_support = positive["support"] + negative["support"]
    metric_names = ("precision", "recall", "f1")
    macro = {name: (positive[name] + negative[name]) / 2 for name in metric_names}
    weighted = {
        name: ratio_or_zero(
            positive[name] * positive["support"] + negative[name] * negative["support"],
            total_support,
        )
        for name in metric_names
    }
    report = {
        **class_metrics,
        "macro_avg": {"support": total_support, **macro},
        "weighted_avg": {"support": total_support, **weighted},
    }
    rows = [
        F.struct(
            F.lit(label).alias("label"),
            *(value.alias(name) for name, value in metrics.items()),
        )
        for label, metrics in report.items()
    ]
    return confusion_matrix.select(
        F.inline(F.array(*rows)), accuracy().alias("accuracy")
    )


def _class_scores() -> dict[str, dict[str, Column]]:
    tp, fp, fn, tn = map(F.col, CONFUSION)

    def compute_metrics(
        true_pos: Column, false_pos: Column, false_neg: Column
    ) -> dict[str, Column]:
        return {
            "support": true_pos + false_neg,
            "precision": ratio_or_zero(true_pos, true_pos + false_pos),
            "recall": ratio_or_zero(true_pos, true_pos + false_neg),
            "f1": ratio_or_zero(2 * true_pos, 2 * true_pos + false_pos + false_neg),
        }

    return {
        "validated": compute_metrics(tp, fp, fn),
        "not_validated": compute_metrics(tn, fn, fp),
    }
