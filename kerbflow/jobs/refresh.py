"""Refresh every output from raw violations, resuming after an interrupted run.

Each completed stage writes a marker containing a hash of its settings, its input file listing and its
output file listing. A stage is skipped only if all three are unchanged.
"""

from __future__ import annotations

import hashlib
import logging
import time
from collections.abc import Callable, Collection
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.jobs import stages
from kerbflow.jobs.intake import quarantine_lines
from kerbflow.jobs.outputs import OUTPUTS, MissingOutputError, OutputFolder
from kerbflow.settings import DEFAULTS, Settings
from kerbflow.sources import files
from kerbflow.sources.exports import read_violations_csv
from kerbflow.sources.schemas import RAW_VIOLATIONS_SCHEMA, require_columns

log = logging.getLogger(__name__)


class Stage(NamedTuple):
    """A refresh stage, with its upstream dependencies and the settings sections it reads.

    `publishes` lists user-facing outputs; `keeps` lists intermediate outputs for downstream stages and jobs.
    """

    name: str
    run: Callable[..., object]
    needs: tuple[str, ...]
    sections: tuple[str, ...]
    publishes: tuple[str, ...]
    keeps: tuple[str, ...] = ()


def _run_score_stage(
    input_path: str, input_format: str, folder: OutputFolder, settings: Settings
) -> None:
    if input_format == "csv":
        raw, rejected_lines = read_violations_csv(folder.spark, input_path)
        quarantine_lines(rejected_lines, folder)
    else:
        raw = require_columns(
            folder.spark.read.parquet(input_path), RAW_VIOLATIONS_SCHEMA, input_path
        )
    stages.write_scored(raw, folder, settings)


def _run_stress_stage(folder: OutputFolder, settings: Settings) -> None:
    stages.write_stress(folder.read("scored"), folder)


def _run_graph_stage(folder: OutputFolder, settings: Settings) -> None:
    stages.write_graph(folder.read("scored"), folder.read("stress"), folder, settings)


def _run_priorities_stage(folder: OutputFolder, settings: Settings) -> None:
    stages.write_priorities(
        *map(folder.read, ("scored", "stress", "graph_nodes")), folder, settings
    )


def _run_attribution_stage(folder: OutputFolder, settings: Settings) -> None:
    stages.write_attribution(folder.read("scored"), folder, settings)


def _run_scenarios_stage(folder: OutputFolder, settings: Settings) -> None:
    stages.write_scenarios(folder.read("scored"), folder.read("priorities"), folder)


def _run_anomalies_stage(folder: OutputFolder, settings: Settings) -> None:
    stages.write_anomalies(folder.read("scored"), folder, settings)
    stages.write_hotspots(folder.read("scored"), folder)


def _run_roi_stage(folder: OutputFolder, settings: Settings) -> None:
    stages.write_roi(folder.read("scored"), folder.read("priorities"), folder, settings)
    stages.write_roster(folder.read("priorities"), folder)


STAGES = (
    Stage("score", _run_score_stage, (), ("impact",), ("scored",)),
    Stage("stress", _run_stress_stage, ("score",), (), ("stress",)),
    Stage(
        "graph",
        _run_graph_stage,
        ("score", "stress"),
        ("spatial",),
        ("graph",),
        ("graph_nodes", "graph_edges"),
    ),
    Stage(
        "priorities",
        _run_priorities_stage,
        ("score", "stress", "graph"),
        ("priority", "patrol"),
        ("priorities",),
    ),
    Stage(
        "attribution",
        _run_attribution_stage,
        ("score",),
        ("impact", "forecast", "validation"),
        ("attribution",),
    ),
    Stage(
        "scenarios", _run_scenarios_stage, ("score", "priorities"), (), ("scenarios",)
    ),
    Stage(
        "anomalies",
        _run_anomalies_stage,
        ("score",),
        ("anomaly",),
        ("anomalies", "hotspots"),
        ("anomaly_model",),
    ),
    Stage(
        "returns",
        _run_roi_stage,
        ("score", "priorities"),
        ("economics",),
        ("roi", "roster"),
    ),
)
STAGE_NAMES = tuple(stage.name for stage in STAGES)


def refresh(
    input_path: str,
    folder: OutputFolder,
    settings: Settings = DEFAULTS,
    only: Collection[str] = STAGE_NAMES,
    input_format: str = "parquet",
) -> dict[str, float]:
    """Run the stale stages in `only` in pipeline order and return each one's duration in seconds.

    The first stage failure aborts the run and propagates its exception.
    """
    if unknown := set(only) - set(STAGE_NAMES):
        raise ValueError(
            f"Unknown stages {sorted(unknown)}; choose from {', '.join(STAGE_NAMES)}"
        )
    durations = {}
    for stage in (stage for stage in STAGES if stage.name in only):
        if stage.needs:
            source_args = ()
            input_state = [
                _require_output_files(folder, upstream, stage)
                for upstream in stage.needs
            ]
        else:
            source_args = (input_path, input_format)
            input_state = _fingerprint_path(folder.spark, input_path)
        dependency_state = (
            input_state,
            [getattr(settings, section) for section in stage.sections],
        )
        marker_path = folder.path(f"_stamps/{stage.name}")
        if files.read_marker(folder.spark, marker_path) == _digest(
            dependency_state, _list_output_files(folder, stage)
        ):
            log.info("Stage %s is up to date", stage.name)
            continue
        start_time = time.monotonic()
        stage.run(*source_args, folder, settings)
        files.write_marker(
            folder.spark,
            marker_path,
            _digest(dependency_state, _list_output_files(folder, stage)),
        )
        durations[stage.name] = time.monotonic() - start_time
        log.info("Stage %s took %.1f s", stage.name, durations[stage.name])
    return durations


def summarize_outputs(folder: OutputFolder) -> DataFrame:
    """Return one row per published output with its stage index, file format and row count."""
    counts = (
        folder.read(name).agg(
            F.lit(name).alias("output_name"),
            F.lit(stage_index).alias("stage"),
            F.lit(OUTPUTS[name].file_format).alias("file_format"),
            F.count("*").alias("row_count"),
        )
        for stage_index, stage in enumerate(STAGES)
        for name in stage.publishes
    )
    return reduce(DataFrame.unionByName, counts)


def _list_output_files(folder: OutputFolder, stage: Stage) -> list[list[str]]:
    """List the file names in each of a stage's outputs. Spark generates new file names on every write."""
    return [
        files.list_names(folder.spark, folder.path(name))
        for name in (*stage.publishes, *stage.keeps)
    ]


def _require_output_files(
    folder: OutputFolder, upstream: str, stage: Stage
) -> list[list[str]]:
    output_files = _list_output_files(folder, STAGES[STAGE_NAMES.index(upstream)])
    if not all("_SUCCESS" in names for names in output_files):
        raise MissingOutputError(
            f"Stage '{stage.name}' needs stage '{upstream}' to finish in {folder.root} first"
        )
    return output_files


def _digest(*values: object) -> str:
    return hashlib.sha256(repr(values).encode()).hexdigest()


def _fingerprint_path(spark: SparkSession, path: str) -> str:
    """Hash the paths, sizes and modification times of the files under `path` without reading their contents."""
    listing = spark.read.load(path, format="binaryFile", recursiveFileLookup=True)
    count, digest = listing.agg(
        F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{count}:{digest}"
