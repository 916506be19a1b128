"""Spark session configuration and runtime utilities shared across jobs."""

from __future__ import annotations

import gc
import math
import pickle
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Compressed size on disk; the in-memory size is several times larger.
BROADCAST_LIMIT_BYTES = 4 * 1024 * 1024

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_LARGE_TABLE_BYTES = 32 * 1024 * 1024
_ROWS_TO_SATURATE_CORE = 2_000_000
_GC_OBJECT_THRESHOLD = 10_000

_Result = TypeVar("_Result")


def create_session_builder(app_name: str = "kerbflow") -> SparkSession.Builder:
    """Return a session builder with the recommended configuration. Results do not depend on these options."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
        .config("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
    )


@contextmanager
def session_options(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Temporarily set session options, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in options}
    try:
        for key, value in options.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`, which every executor can reach."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None and sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="kerbflow-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared directory so that it is cheap to reuse and survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_table(df: DataFrame) -> DataFrame:
    """Like `materialize`, but write compressed Parquet so that the planner gets accurate size statistics.

    Upstream shuffle files are cleaned up immediately, so a long job retains them for only one step at a time.
    """
    return write_parquet(df, new_scratch_path(df.sparkSession, "table"))


def write_parquet(df: DataFrame, path: str, **options: object) -> DataFrame:
    """Write `df` as compressed Parquet, clean up its shuffle files, and return the written table."""
    spark = df.sparkSession
    with _shuffle_cleanup_enabled(spark):
        df.write.parquet(path, compression="zstd", **options)
    written_df = spark.read.schema(df.schema).parquet(path)
    if (
        threading.current_thread() is not threading.main_thread()
        and get_table_size_bytes(written_df) > _LARGE_TABLE_BYTES
    ):
        # When steps run concurrently, only a JVM garbage collection triggers shuffle file cleanup.
        spark._jvm.System.gc()
    return written_df


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files when a query finishes instead of at a later garbage collection.

    The option is session-wide, so it is only toggled on the main thread, never by concurrent steps.
    """
    should_enable = (
        threading.current_thread() is threading.main_thread()
        and spark.conf.get(_SHUFFLE_CLEANUP_KEY) == "false"
    )
    if should_enable:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        if should_enable:
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, "false")


def get_num_partitions(df: DataFrame) -> int:
    """Return the partition count of a file scan or a materialized DataFrame."""
    return df.rdd.getNumPartitions()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_table_size_bytes(df: DataFrame) -> int:
    """Return the on-disk size of a file-backed table from plan statistics, without running a Spark job."""
    return int(df._jdf.queryExecution().analyzed().stats().sizeInBytes())


def broadcast_if_small(
    df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Add a broadcast hint to a file-backed lookup table if its on-disk size is at most `limit_bytes`.

    Larger tables fall back to a shuffle join, where adaptive query execution (AQE) handles skewed keys.
    """
    return F.broadcast(df) if get_table_size_bytes(df) <= limit_bytes else df


def prepare_lookup_table(df: DataFrame) -> DataFrame:
    """Prepare the lookup side (one row per key) of a join whose other side may be skewed.

    Materializing matters even when the table is too large to broadcast: AQE cannot split a skewed
    partition if the other side of the join is an aggregate or window on the same join key.
    """
    return broadcast_if_small(materialize_as_table(df))


def spread(df: DataFrame, key: str) -> DataFrame:
    """Repartition `df` by `key` across all cores to increase parallelism ahead of expensive work.

    Return it unchanged if its partitions already occupy more than half of the cores.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, key)
        if 2 * get_num_partitions(df) <= num_cores
        else df
    )


def compute_num_partitions(
    spark: SparkSession, num_rows: int, min_rows: int, max_rows: int
) -> int:
    """Return a partition count: up to one per core with at least `min_rows` each, or more to stay within `max_rows`."""
    useful_parallelism = min(
        spark.sparkContext.defaultParallelism, num_rows // min_rows
    )
    return max(1, useful_parallelism, math.ceil(num_rows / max_rows))


def repartition_by_row_count(
    df: DataFrame, by: Sequence[str], min_rows: int, max_rows: int
) -> DataFrame:
    """Materialize a DataFrame that is small but expensive to process, and repartition it based on row count.

    Spark sizes tasks by bytes, so it would otherwise process all the rows in a single task.
    """
    materialized_df = materialize(df)
    return materialized_df.repartition(
        compute_num_partitions(
            df.sparkSession, materialized_df.count(), min_rows, max_rows
        ),
        *by,
    )


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], _Result]], max_workers: int = 10
) -> list[_Result]:
    """Run independent steps in a thread pool so that their Spark jobs overlap and keep the cluster busy."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def compute_concurrency(spark: SparkSession, num_rows: int) -> int:
    """Return how many concurrent steps over `num_rows` rows saturate all cores. More would only use extra storage."""
    return min(
        10,
        math.ceil(
            spark.sparkContext.defaultParallelism
            * _ROWS_TO_SATURATE_CORE
            / max(num_rows, 1)
        ),
    )


def exempt_libraries_from_gc() -> None:
    """Freeze long-lived objects. Workers run a full GC after each task, which would otherwise dominate short tasks."""
    if len(gc.get_objects(generation=2)) > _GC_OBJECT_THRESHOLD:
        gc.freeze()


class PreserializedFunction:
    """Wrapper that serializes a function once and unpickles as the original function on executors.

    Use it for functions shared by many short jobs, where serializing per job would take longer than the job itself.
    """

    def __init__(self, func: Callable) -> None:
        self._serialized = cloudpickle.dumps(func)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._serialized,)
