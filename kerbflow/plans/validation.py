"""Ticket validation queries: labels, validation rates, and classifier training and evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.jobs import predictions, training
from kerbflow.jobs.evaluation import evaluate_classifier
from kerbflow.models.calibration import Calibration
from kerbflow.models.validation_classifier import ValidationClassifier
from kerbflow.operators import classification_metrics as metrics
from kerbflow.operators import validation_features as features
from kerbflow.plans import inputs
from kerbflow.runtime import materialize
from kerbflow.sources.tables import read_input


def label_maturity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the modelling data and the label shift between the unreviewed month and the other months."""
    return features.maturity_profile(inputs.load_cleaned(spark, data_dir))


def station_hour_validation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each ticket's validation probability from the smoothed historical rate for its station and hour."""
    return features.backtest_rates(inputs.load_cleaned(spark, data_dir))


def calibrate_validation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate station-hour rates for the holdout and unreviewed months, fitting on the holdout month."""
    rates = materialize(
        station_hour_validation_rates(spark, data_dir).filter(F.col("period") != "fit")
    )
    calibration = Calibration.fit(rates.filter(F.col("period") == "holdout"), "rate")
    return calibration.apply(rates, "calibrated").drop("validated")


def validation_probability_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ranking and calibration metrics for the station-hour rates on the holdout month."""
    return metrics.probability_metrics(_get_holdout_score_counts(spark, data_dir))


def validation_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare decision thresholds for the station-hour rates on the holdout month."""
    return metrics.threshold_sweep(_get_holdout_score_counts(spark, data_dir))


def validation_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return precision, recall and F1 per class at the best threshold from the sweep."""
    return metrics.class_report(
        validation_threshold_sweep(spark, data_dir).filter("is_best")
    )


def validation_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build classifier features for every dated ticket, with encodings fitted on the reviewed months."""
    tickets = materialize(_load_ticket_features(spark, data_dir))
    encoded = features.TicketEncoder.fit(tickets.filter("is_mature")).apply(tickets)
    return encoded.select("row_id", "is_mature", "validated", *features.FEATURES)


def stratified_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each reviewed ticket a deterministic split and fold, stratified by label."""
    mature_tickets = (
        _load_ticket_features(spark, data_dir)
        .filter("is_mature")
        .select("row_id", "is_mature", "validated")
    )
    return features.with_holdout(mature_tickets).select(
        "row_id", "validated", "split", "fold"
    )


def validation_split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, validation rate and class weight of the classifier's training and test sets."""
    return features.holdout_summary(stratified_holdout(spark, data_dir))


def predict_ticket_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the classifier and predict a calibrated validation probability for all tickets, including unreviewed ones."""
    classifier = _build_classifier(spark, data_dir)
    scored = classifier.fit().score(classifier.assigned)
    return scored.select(
        "row_id", "validated", "split", "raw_score", "validation_proba"
    )


def tune_validation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ten hyperparameter trials and return the ROC AUC of each on held-out tickets."""
    return _build_classifier(spark, data_dir).search()


def cross_validate_validation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-fold classifier metrics from stratified five-fold cross-validation."""
    return _build_classifier(spark, data_dir).cross_validate()


def evaluate_validation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the classifier's evaluation and return its holdout metrics, threshold and confusion matrix."""
    return evaluate_classifier(
        inputs.load_cleaned(spark, data_dir), inputs.new_output_folder(spark)
    )["scorecard"]


def predict_export_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a classifier, then use it to predict the validation probability of each dated export line."""
    output_folder = inputs.new_output_folder(spark)
    model_path = training.train_classifier(
        inputs.load_cleaned(spark, data_dir), output_folder
    )
    return predictions.predict_lines(
        model_path, read_input(spark, data_dir, "export_lines"), output_folder
    )


def rank_pending_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each station's pending tickets by descending validation probability, with their expected fines."""
    records = inputs.load_cleaned(spark, data_dir)
    reviews = read_input(spark, data_dir, "ticket_reviews")
    probabilities = predict_ticket_validation(spark, data_dir)
    return predictions.write_review_queue(
        records, probabilities, reviews, inputs.new_output_folder(spark)
    )


def _load_ticket_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.prepare_tickets(inputs.load_cleaned(spark, data_dir))


def _build_classifier(spark: SparkSession, data_dir: str) -> ValidationClassifier:
    return ValidationClassifier.of(inputs.load_cleaned(spark, data_dir))


def _get_holdout_score_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    holdout = station_hour_validation_rates(spark, data_dir).filter(
        F.col("period") == "holdout"
    )
    return metrics.score_counts(holdout, "rate")
