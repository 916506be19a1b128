"""Command-line interface with one subcommand per job, each operating on an output folder."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from kerbflow.jobs import (
    evaluation,
    intake,
    predictions,
    refresh,
    route_maps,
    training,
    views,
)
from kerbflow.jobs.outputs import OutputFolder
from kerbflow.plans.catalog import ready_made_queries
from kerbflow.runtime import create_session_builder
from kerbflow.settings import DEFAULTS, Settings, apply_overrides
from kerbflow.sources.schemas import (
    RAW_VIOLATIONS_SCHEMA,
    SAVED_FILTERS_SCHEMA,
    TICKET_REVIEWS_SCHEMA,
)
from kerbflow.sources.tables import read_table, write_table
from kerbflow.streaming import events, live_tables
from kerbflow.streaming.feeds import FileStreamSource, await_all

log = logging.getLogger("kerbflow")

Command = Callable[[argparse.Namespace, OutputFolder, Settings], None]

_EVALUATIONS = {
    "forecaster": evaluation.evaluate_forecaster,
    "classifier": evaluation.evaluate_classifier,
}
_STREAMS = (
    "hourly-counts",
    "stress",
    "cells",
    "distinct-tickets",
    "review-delays",
    "alerts",
)


def _refresh(
    args: argparse.Namespace, folder: OutputFolder, settings: Settings
) -> None:
    """Bring every table and report up to date with the raw violations."""
    refresh.refresh(
        args.input, folder, settings, args.stage or refresh.STAGE_NAMES, args.format
    )


def _audit(args: argparse.Namespace, folder: OutputFolder, settings: Settings) -> None:
    """Check raw violations against the data quality rules."""
    intake.audit(folder.spark.read.parquet(args.input), folder).orderBy("rule").show(
        truncate=False
    )


def _ingest(args: argparse.Namespace, folder: OutputFolder, settings: Settings) -> None:
    """Score a folder of CSV exports with headers, quarantining malformed lines."""
    intake.ingest_folder(args.input, folder, settings)


def _merge_exports(
    args: argparse.Namespace, folder: OutputFolder, settings: Settings
) -> None:
    """Upsert a folder of follow-up CSV exports into the ticket table."""
    if args.start_from:
        intake.start_tickets(
            read_table(folder.spark, args.start_from, RAW_VIOLATIONS_SCHEMA), folder
        )
    intake.merge_export_folder(args.input, folder, args.batch)


def _merge_reviews(
    args: argparse.Namespace, folder: OutputFolder, settings: Settings
) -> None:
    """Apply a table of review verdicts to the stored violations."""
    if args.start_from:
        intake.start_reviewed(
            read_table(folder.spark, args.start_from, RAW_VIOLATIONS_SCHEMA), folder
        )
    intake.merge_reviews(
        read_table(folder.spark, args.input, TICKET_REVIEWS_SCHEMA), folder, args.batch
    )


def _add_upload(
    args: argparse.Namespace, folder: OutputFolder, settings: Settings
) -> None:
    """Add one upload of violations to the daily totals."""
    intake.add_upload(
        read_table(folder.spark, args.input, RAW_VIOLATIONS_SCHEMA),
        folder,
        args.batch,
        settings,
    )


def _evaluate(
    args: argparse.Namespace, folder: OutputFolder, settings: Settings
) -> None:
    """Train a model on the scored table and report its evaluation metrics."""
    report = _EVALUATIONS[args.model](
        folder.read("scored"), folder, settings, args.search, args.cross_validate
    )
    for name, table in report.items():
        print(name)
        table.show(truncate=False)


def _overview(
    args: argparse.Namespace, folder: OutputFolder, settings: Settings
) -> None:
    """Show the overview KPIs of a refreshed folder."""
    views.compute_view("overview_kpis", folder).show(vertical=True)


def _train(args: argparse.Namespace, folder: OutputFolder, settings: Settings) -> None:
    """Train both tree models on the scored table and save them."""
    if args.search:
        training.train_tuned_models(folder.read("scored"), folder, settings).show(
            truncate=False
        )
    else:
        training.train_forecaster(folder.read("scored"), folder, settings)
        training.train_classifier(folder.read("scored"), folder, settings)


def _predict(
    args: argparse.Namespace, folder: OutputFolder, settings: Settings
) -> None:
    """Apply the saved validation classifier to a folder of CSV exports."""
    predictions.predict_exports(
        args.model or folder.path(training.CLASSIFIER), args.input, folder
    )


def _outlook(
    args: argparse.Namespace, folder: OutputFolder, settings: Settings
) -> None:
    """Forecast the hour after the scored table ends, with the saved forecaster."""
    predictions.issue_outlook(
        args.model or folder.path(training.FORECASTER), folder.read("scored"), folder
    ).show()


def _review_queue(
    args: argparse.Namespace, folder: OutputFolder, settings: Settings
) -> None:
    """Queue each station's unreviewed tickets by validation probability."""
    reviews = read_table(folder.spark, args.input, TICKET_REVIEWS_SCHEMA)
    predictions.write_review_queue(
        folder.read("scored"), folder.read("attribution"), reviews, folder, settings
    )


def _route_maps(
    args: argparse.Namespace, folder: OutputFolder, settings: Settings
) -> None:
    """Export every station's weekly patrol routes for map rendering."""
    route_maps.export_route_maps(
        folder.read("scored"), folder.read("priorities"), folder, settings
    )


def _publish(
    args: argparse.Namespace, folder: OutputFolder, settings: Settings
) -> None:
    """Materialize the dashboard views of a refreshed folder without training any models."""
    filters = (
        read_table(folder.spark, args.filters, SAVED_FILTERS_SCHEMA)
        if args.filters
        else None
    )
    views.publish_views(
        folder,
        filters,
        args.target or folder.path("views"),
        args.view or views.VIEWS,
        settings,
    )


def _query(args: argparse.Namespace, folder: OutputFolder, settings: Settings) -> None:
    """Run a ready-made query, with the default settings, and write its result as Parquet."""
    if settings != DEFAULTS:
        raise ValueError(
            "Ready-made queries use the default settings; call their jobs to change them"
        )
    result = ready_made_queries()[args.name](folder.spark, args.input)
    write_table(result, folder.path(f"queries/{args.name}")).show()


def _stream(args: argparse.Namespace, folder: OutputFolder, settings: Settings) -> None:
    """Run a streaming job on a folder of incoming uploads."""
    if args.job == "review-delays" and not args.reviews:
        raise ValueError("The review-delays stream needs --reviews")
    uploads = FileStreamSource(args.input, args.interval)
    stream_jobs = {
        "hourly-counts": lambda: live_tables.start_hourly_counts(
            uploads, folder, settings
        ),
        "stress": lambda: live_tables.start_junction_stress(uploads, folder),
        "cells": lambda: live_tables.start_hotspot_cells(uploads, folder),
        "distinct-tickets": lambda: events.start_distinct_tickets(uploads, folder),
        "review-delays": lambda: events.start_review_delays(
            uploads, FileStreamSource(args.reviews), folder
        ),
        "alerts": lambda: events.start_anomaly_alerts(uploads, folder, settings),
    }
    await_all(stream_jobs[args.job]())


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="kerbflow", description="Enforcement analytics for parking violations"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Command, input_help: str | None = None
    ) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        sub.set_defaults(run=handler)
        if input_help:
            sub.add_argument("--input", required=True, help=input_help)
        sub.add_argument("--output", required=True, help="the output folder")
        sub.add_argument(
            "--settings", type=Path, help="a JSON file of settings to override"
        )
        sub.add_argument(
            "--tuned",
            action="store_true",
            help="use the model settings that `train --search` found",
        )
        return sub

    sub = add_command("refresh", _refresh, "raw violations")
    sub.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    sub.add_argument(
        "--stage",
        action="append",
        choices=refresh.STAGE_NAMES,
        help="run only these stages",
    )

    add_command("audit", _audit, "raw violations in Parquet")
    add_command("ingest", _ingest, "a folder of CSV files")
    add_command("overview", _overview)

    for name, handler, input_help in (
        ("merge-exports", _merge_exports, "a folder of CSV files"),
        ("merge-reviews", _merge_reviews, "reviews in Parquet"),
        ("add-upload", _add_upload, "raw violations in Parquet"),
    ):
        sub = add_command(name, handler, input_help)
        sub.add_argument(
            "--batch",
            required=True,
            help="a name under which this input is applied only once",
        )
        if handler is not _add_upload:
            sub.add_argument(
                "--start-from", help="raw violations from which to create the table"
            )

    sub = add_command("evaluate", _evaluate)
    sub.add_argument("model", choices=_EVALUATIONS)
    sub.add_argument(
        "--search", action="store_true", help="add the search over settings"
    )
    sub.add_argument(
        "--cross-validate", action="store_true", help="add cross-validation"
    )

    add_command("train", _train).add_argument(
        "--search", action="store_true", help="search for the best settings first"
    )
    for sub in (
        add_command("predict", _predict, "a folder of CSV files"),
        add_command("outlook", _outlook),
    ):
        sub.add_argument(
            "--model", help="a saved model, if not the one in the output folder"
        )
    add_command("review-queue", _review_queue, "reviews in Parquet")
    add_command("route-maps", _route_maps)

    sub = add_command("publish", _publish)
    sub.add_argument("--filters", help="saved filters in Parquet")
    sub.add_argument(
        "--target", help="where the views go, if not to `views` in the output folder"
    )
    sub.add_argument(
        "--view",
        action="append",
        choices=views.VIEWS,
        metavar="name",
        help="any of: %(choices)s",
    )

    sub = add_command("query", _query, "the folder of input tables")
    sub.add_argument(
        "name", choices=ready_made_queries(), metavar="name", help="one of: %(choices)s"
    )

    sub = add_command("stream", _stream, "the folder in which Parquet uploads arrive")
    sub.add_argument("job", choices=_STREAMS)
    sub.add_argument("--reviews", help="the folder in which reviews arrive")
    sub.add_argument("--interval", help="keep running at this pace, such as '1 minute'")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        settings = (
            apply_overrides(DEFAULTS, json.loads(args.settings.read_text()))
            if args.settings
            else DEFAULTS
        )
        spark = (
            SparkSession.getActiveSession() or create_session_builder().getOrCreate()
        )
        folder = OutputFolder(spark, args.output)
        args.run(
            args,
            folder,
            training.tuned_settings(folder, settings) if args.tuned else settings,
        )
    except (ValueError, FileNotFoundError, AnalysisException) as error:
        log.error("%s", error)
        return 1
    return 0
