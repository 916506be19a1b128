"""Streaming queries that append rows to Parquet tables exactly once, including across restarts."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbflow.functions.text import parse_boolean_flag
from kerbflow.functions.times import hours_between
from kerbflow.jobs.outputs import OutputFolder
from kerbflow.models.isolation import AnomalyModel
from kerbflow.operators.cleaning import clean, has_timestamp
from kerbflow.operators.scoring import with_cis, with_impact_factors
from kerbflow.runtime import broadcast_if_small
from kerbflow.settings import DEFAULTS, Settings
from kerbflow.sources import files
from kerbflow.sources.schemas import RAW_VIOLATIONS_SCHEMA, TICKET_REVIEWS_SCHEMA
from kerbflow.sources.tables import write_table
from kerbflow.streaming.feeds import FileStreamSource

DISTINCT_TICKETS = "distinct_tickets"
REVIEW_DELAYS = "review_delays"
ALERTS = "anomaly_alerts"

# A re-sent ticket that differs in any of these columns is a correction, not a duplicate.
TICKET_VERSION_COLUMNS = (
    "ticket_id",
    "created_datetime",
    "junction_name",
    "vehicle_type",
    "violation_type",
    "data_sent_to_scita",
)
ALERT_COLUMNS = ("row_id", "junction_name", "vehicle_type", "cis", "anomaly_score")

_REVIEWED_RECORD_COLUMNS = ("row_id", "ticket_id", "police_station", "created_at")


def start_distinct_tickets(
    uploads: FileStreamSource, folder: OutputFolder
) -> list[StreamingQuery]:
    """Append each new ticket version to `distinct_tickets` and quarantine rows with a null `ticket_id`."""
    raw_df = uploads.read(folder.spark, RAW_VIOLATIONS_SCHEMA)
    versions_df = _deduplicate_stream(
        raw_df.filter(F.isnotnull("ticket_id")).select(*TICKET_VERSION_COLUMNS)
    )
    return [
        uploads.append(versions_df, folder, DISTINCT_TICKETS),
        uploads.append(
            raw_df.filter(F.col("ticket_id").isNull()),
            folder,
            "quarantine/unnumbered_uploads",
        ),
    ]


def start_review_delays(
    uploads: FileStreamSource, reviews: FileStreamSource, folder: OutputFolder
) -> list[StreamingQuery]:
    """Join records to their reviews, in either arrival order, and append the delays to `review_delays`.

    There is no watermark, so all rows are retained indefinitely. They are stored in Parquet tables, which are much
    faster to write than a state store. Each micro-batch then uses batch joins, which can split a skewed ticket key.
    """
    records_df = (
        clean(uploads.read(folder.spark, RAW_VIOLATIONS_SCHEMA))
        .filter(has_timestamp() & F.col("ticket_id").isNotNull())
        .select(*_REVIEWED_RECORD_COLUMNS)
    )
    valid_reviews_df = reviews.read(folder.spark, TICKET_REVIEWS_SCHEMA).dropna(
        subset=["ticket_id", "reviewed_at"]
    )
    state_path = folder.path(f"_state/{REVIEW_DELAYS}")

    def append_delays(batch_df: DataFrame, batch_id: int) -> None:
        # If a replayed batch is already fully staged, only its remaining part files are moved.
        staging_path = f"{state_path}/pairs/{batch_id}"
        if not files.exists(folder.spark, f"{staging_path}/_complete"):
            write_table(
                _upsert_and_get_new_delays(
                    folder.spark, batch_df, f"{state_path}/arrivals", batch_id
                ),
                staging_path,
            )
            files.write_marker(folder.spark, f"{staging_path}/_complete")
        files.move_parts(folder.spark, staging_path, folder.path(REVIEW_DELAYS))

    combined_df = records_df.unionByName(valid_reviews_df, allowMissingColumns=True)
    return [
        uploads.start(
            combined_df.writeStream.foreachBatch(append_delays), folder, REVIEW_DELAYS
        )
    ]


def start_anomaly_alerts(
    uploads: FileStreamSource, folder: OutputFolder, settings: Settings = DEFAULTS
) -> list[StreamingQuery]:
    """Score uploads with the folder's saved anomaly model and append flagged rows to `anomaly_alerts`.

    Scoring uses the model's saved scale and threshold, so alerts do not depend on batch boundaries. Each
    micro-batch writes its own table partition, which is overwritten on replay.
    """
    model = AnomalyModel.from_table(folder.read("anomaly_model"))

    def write_alerts(batch_df: DataFrame, batch_id: int) -> None:
        scored_df = with_cis(
            with_impact_factors(clean(batch_df), settings.impact), model.largest_impact
        )
        alerts_df = model.flag(scored_df).filter("is_anomaly").select(*ALERT_COLUMNS)
        write_table(alerts_df, folder.path(f"{ALERTS}/batch={batch_id}"))

    return [
        uploads.start(
            uploads.read(folder.spark, RAW_VIOLATIONS_SCHEMA).writeStream.foreachBatch(
                write_alerts
            ),
            folder,
            ALERTS,
        )
    ]


def _upsert_and_get_new_delays(
    spark: SparkSession, batch_df: DataFrame, path: str, batch_id: int
) -> DataFrame:
    """Write a batch's records and reviews to the table at `path` and return the delays for newly matched pairs."""
    write_table(batch_df, f"{path}/batch={batch_id}")
    current_df = spark.read.schema(batch_df.schema).parquet(f"{path}/batch={batch_id}")
    is_record = F.col("created_at").isNotNull()
    records_df = current_df.filter(is_record)
    reviews_df = current_df.filter(~is_record).select(*TICKET_REVIEWS_SCHEMA).distinct()
    if batch_id == 0:
        return _compute_review_delays(records_df, reviews_df)

    # The range filter lets Parquet skip row groups; the semi join limits later joins to this batch's tickets.
    in_range = F.col("ticket_id").between(
        *current_df.agg(F.min("ticket_id"), F.max("ticket_id")).first()
    )
    history_df = (
        spark.read.schema(batch_df.schema)
        .parquet(path)
        .filter((F.col("batch") < batch_id) & in_range)
    )
    history_df = history_df.join(
        broadcast_if_small(current_df).select("ticket_id"), "ticket_id", "left_semi"
    )
    old_reviews_df = (
        history_df.filter(~is_record).select(*TICKET_REVIEWS_SCHEMA).distinct()
    )
    new_reviews_df = reviews_df.subtract(old_reviews_df)
    return _compute_review_delays(
        records_df, old_reviews_df.union(new_reviews_df)
    ).union(_compute_review_delays(history_df.filter(is_record), new_reviews_df))


def _compute_review_delays(records_df: DataFrame, reviews_df: DataFrame) -> DataFrame:
    return (
        records_df.select(*_REVIEWED_RECORD_COLUMNS)
        .join(reviews_df, "ticket_id")
        .filter(F.col("reviewed_at") >= F.col("created_at"))
        .select(
            "row_id",
            "review_id",
            "ticket_id",
            "police_station",
            hours_between(F.col("created_at"), F.col("reviewed_at")).alias(
                "delay_hours"
            ),
            parse_boolean_flag(F.col("outcome")).alias("upheld"),
        )
    )


def _deduplicate_stream(df: DataFrame) -> DataFrame:
    """Drop duplicate rows within and across micro-batches.

    Streaming deduplication shuffles all duplicates of a row to one task. To limit skew, each Arrow batch is
    deduplicated locally first, which requires no state.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates()
