"""Binary file I/O from within Spark tasks, on any file system that Arrow supports.

Each task attempt writes to unique file names, and a directory's `_manifest` table lists only the files from
attempts that Spark committed. Executor loss or speculative execution can therefore leave orphaned files, but
the manifest never has a missing, partial or duplicate file.
"""

from __future__ import annotations

import math
import uuid
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.sources.files import exists

_BYTES_PER_TASK = 128 << 20


def create_file(directory: str, extension: str) -> tuple[str, pa.NativeFile]:
    """Create a uniquely named file and return its path and output stream.

    Must be called inside a task, with a `directory` returned by `qualify_path`.
    """
    path = f"{directory}/part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}{extension}"
    file_system, fs_path = _resolve_filesystem(path)
    file_system.create_dir(fs_path.rpartition("/")[0])
    return path, file_system.open_output_stream(
        fs_path, compression=None, buffer_size=1 << 20
    )


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads. `path` uses the format returned by `list_files`."""
    file_system, fs_path = _resolve_filesystem(path)
    return file_system.open_input_file(fs_path)


def commit_files(manifest: DataFrame, directory: str) -> DataFrame:
    """Run the write tasks behind `manifest` (one row per `file`, with its `bytes`), then save and return it.

    Fails before writing anything if the directory already has a manifest.
    """
    manifest.write.parquet(_manifest_path(directory), compression="zstd")
    return manifest.sparkSession.read.schema(manifest.schema).parquet(
        _manifest_path(directory)
    )


def list_files(spark: SparkSession, directory: str) -> DataFrame:
    """List files (`file`, `bytes`) from the directory's manifest, or recursively if it has no manifest."""
    if exists(spark, _manifest_path(directory)):
        return spark.read.parquet(_manifest_path(directory)).select("file", "bytes")
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(directory)
    )
    return listing.select(F.col("path").alias("file"), F.col("length").alias("bytes"))


def repartition_by_bytes(splits: DataFrame) -> DataFrame:
    """Repartition input splits based on their total `bytes`, since Spark cannot see how much data they refer to."""
    num_splits, total_bytes = splits.agg(F.count("*"), F.sum("bytes")).first()
    target_partitions = max(
        splits.sparkSession.sparkContext.defaultParallelism,
        math.ceil((total_bytes or 0) / _BYTES_PER_TASK),
    )
    return splits.repartition(max(1, min(num_splits, target_partitions)))


def _manifest_path(directory: str) -> str:
    return f"{directory}/_manifest"


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark path to an Arrow file system and path. Spark paths are not URL-encoded and use `s3a://`."""
    return fs.FileSystem.from_uri(quote(path, safe="/:@").replace("s3a://", "s3://", 1))
