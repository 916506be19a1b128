"""Labels, splits and features for the ticket validation model.

Tickets from pending months have not been reviewed yet, so nearly all are labelled as rejected. They are
scored like any other ticket but excluded from training.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.functions.numeric import share
from kerbflow.functions.times import utc_date
from kerbflow.operators.cleaning import has_timestamp, has_junction
from kerbflow.operators.ranking import with_position
from kerbflow.operators.sampling import with_stratified_positions
from kerbflow.runtime import (
    prepare_lookup_table,
    broadcast_if_small,
    run_concurrently,
    materialize_as_table,
)
from kerbflow.settings import DEFAULTS, ValidationSettings

FOLDS = 5
MISSING_CATEGORY = "__NA__"

# Maps each encoded feature to its source column.
CATEGORIES = {
    "station_enc": "police_station",
    "vehicle_enc": "vehicle_type",
    "offence_enc": "offences",
    "center_enc": "center_code",
    "junction_enc": "junction_name",
}
NUMERIC_FEATURES = ("latitude", "longitude", "hour_ist", "weekday_num", "weekend")
FEATURES = (*CATEGORIES, *NUMERIC_FEATURES, "violation_richness", "station_hour_te")

_STATION_HOUR = ["police_station", "hour_ist"]


def is_mature(settings: ValidationSettings) -> Column:
    """Return whether a record is outside the months pending review, meaning its label is reliable."""
    return F.col("month").isNull() | ~F.col("month").isin(*settings.pending_months)


def prepare_tickets(
    records: DataFrame,
    settings: ValidationSettings = DEFAULTS.validation,
    extra_cols: Sequence[Column] = (),
) -> DataFrame:
    """Select the label, `is_mature` flag, raw features and `extra_cols` for records with a timestamp."""
    return (
        records.filter(has_timestamp())
        .withColumn("offences", F.array_join("offence_codes", ","))
        .select(
            "row_id",
            is_mature(settings).alias("is_mature"),
            "validated",
            *CATEGORIES.values(),
            *(F.coalesce(name, F.lit(0)).alias(name) for name in NUMERIC_FEATURES),
            F.size("violation_types").alias("violation_richness"),
            *extra_cols,
        )
    )


def maturity_profile(
    records: DataFrame, settings: ValidationSettings = DEFAULTS.validation
) -> DataFrame:
    """Return a one-row summary of timestamped records, comparing pending and mature validation rates."""
    mature = is_mature(settings)
    validated = F.col("validated")
    return records.filter(has_timestamp()).agg(
        F.count("*").alias("records"),
        F.count_if(has_junction()).alias("named_records"),
        utc_date(F.min("created_at")).alias("first_date"),
        utc_date(F.max("created_at")).alias("last_date"),
        F.count_if(~mature).alias("april_records"),
        share(~mature).alias("april_share"),
        share(F.when(~mature, validated)).alias("april_validated_rate"),
        share(F.when(mature, validated)).alias("mature_validated_rate"),
    )


def with_holdout(labelled: DataFrame) -> DataFrame:
    """Assign mature tickets to exactly stratified train/test splits and cross-validation folds.

    `split` is `test` for 20% of each class, `train` for the rest and `pending` for immature tickets.
    `set_aside` flags 20% of the training rows, and `fold_set_aside` 20% of each `fold`, for early stopping,
    calibration and tuning. Reading the fold columns triggers a shuffle; reading the splits does not.
    """
    mature = F.col("is_mature")
    position = F.col("place")
    split_index = F.col("part")
    test_size = F.round(F.col("class_size") / 5)
    train_size = F.col("class_size") - test_size
    boundaries = [test_size, test_size + F.round(train_size / 5)]
    return with_stratified_positions(
        labelled, F.when(mature, F.col("validated")), "row_id", cuts=boundaries
    ).select(
        *labelled.columns,
        F.when(~mature, "pending")
        .when(split_index == 0, "test")
        .otherwise("train")
        .alias("split"),
        (mature & (split_index == 1)).alias("set_aside"),
        F.when(mature, position % FOLDS + 1).cast("int").alias("fold"),
        (mature & (F.floor(position / FOLDS) % 5 == 4)).alias("fold_set_aside"),
    )


def holdout_summary(df: DataFrame) -> DataFrame:
    """Return each split's row count, positive count and rate, and balancing weight for the positive class."""
    positives = F.count_if("validated")
    return df.groupBy("split").agg(
        F.count("*").alias("records"),
        positives.alias("positives"),
        share(F.col("validated")).alias("positive_rate"),
        ((F.count("*") - positives) / F.greatest(positives, F.lit(1))).alias(
            "positive_weight"
        ),
    )


@dataclass(frozen=True)
class StationHourRates:
    """Target encoder for the validation rate per station and hour, smoothed towards the global rate, `prior`."""

    groups: DataFrame
    prior: float | None
    smoothing: float

    @classmethod
    def fit(
        cls, df: DataFrame, smoothing: float = DEFAULTS.validation.smoothing
    ) -> StationHourRates:
        """Aggregate label counts per station and hour. `smoothing` is the prior's pseudo-count."""
        groups = materialize_as_table(
            df.groupBy(*_STATION_HOUR).agg(
                F.count("*").alias("_seen"), F.count_if("validated").alias("_validated")
            )
        )
        prior = groups.agg(F.sum("_validated") / F.sum("_seen")).first()[0]
        return cls(broadcast_if_small(groups), prior, smoothing)

    def apply(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the smoothed rate as `output_col`. Null stations and unseen pairs fall back to the prior."""
        prior = F.lit(self.prior).cast("double")
        smoothed = (F.col("_validated") + self.smoothing * prior) / (
            F.col("_seen") + self.smoothing
        )
        joined = df.join(self.groups, _STATION_HOUR, "left")
        return joined.select(*df.columns, F.coalesce(smoothed, prior).alias(output_col))


@dataclass(frozen=True)
class TicketEncoder:
    """Fitted ordinal and target encodings that add the remaining `FEATURES` to `prepare_tickets` output."""

    texts: DataFrame
    first_places: dict[int, int]
    rates: StationHourRates

    @classmethod
    def fit(
        cls, df: DataFrame, settings: ValidationSettings = DEFAULTS.validation
    ) -> TicketEncoder:
        """Fit the encoder on materialized tickets. All categorical columns are indexed in a single sort."""
        distinct_values = df.select(
            F.posexplode(F.array(*_category_texts())).alias("_category", "_text")
        ).distinct()
        vocabulary, rates = run_concurrently(
            df.sparkSession,
            [
                lambda: with_position(
                    distinct_values, ["_category", "_text"], "_place"
                ),
                lambda: StationHourRates.fit(df, settings.smoothing),
            ],
        )
        category_offsets = dict(
            vocabulary.groupBy("_category").agg(F.min("_place")).collect()
        )
        return cls(prepare_lookup_table(vocabulary), category_offsets, rates)

    def apply(self, df: DataFrame) -> DataFrame:
        """Add the ordinal and target encodings. Ordinal codes follow lexicographic order; unseen values get 0."""
        for index, (output_col, value) in enumerate(zip(CATEGORIES, _category_texts())):
            lookup = self.texts.filter(F.col("_category") == index)
            code = F.coalesce(
                F.col("_place") - self.first_places.get(index, 0), F.lit(0)
            )
            df = df.join(lookup, value == F.col("_text"), "left").select(
                *df.columns, code.alias(output_col)
            )
        return self.rates.apply(df, "station_hour_te")


def backtest_rates(
    records: DataFrame, settings: ValidationSettings = DEFAULTS.validation
) -> DataFrame:
    """Return each timestamped record's station-hour `rate`, fitted without the `holdout` and `pending` periods."""
    period = (
        F.when(~is_mature(settings), "pending")
        .when(F.col("month").isin(*settings.backtest_months), "holdout")
        .otherwise("fit")
    )
    df = (
        records.filter(has_timestamp())
        .fillna(0, subset="hour_ist")
        .withColumn("period", period)
    )
    rates = StationHourRates.fit(
        df.filter(F.col("period") == "fit"), settings.smoothing
    )
    return rates.apply(df, "rate").select("row_id", "period", "validated", "rate")


def _category_texts() -> list[Column]:
    return [
        F.coalesce(column, F.lit(MISSING_CATEGORY)) for column in CATEGORIES.values()
    ]
