"""Parquet file stream sources and helpers for running streaming queries on them."""

from __future__ import annotations

import threading
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from kerbflow.jobs.outputs import OutputFolder
from kerbflow.runtime import session_options
from kerbflow.sources.schemas import Schema, to_ddl

# There is no watermark, so state is never evicted and must be kept off the heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class FileStreamSource:
    """A streaming source that reads Parquet files from a directory or glob.

    With a trigger `interval`, such as `"1 minute"`, queries keep polling for new files. Without one, they process
    the available files and stop, and the next run resumes from the checkpoint. `state_partitions` applies only
    when a query first starts, and defaults to the session's shuffle partitions.
    """

    path: str
    interval: str | None = None
    files_per_batch: int = 1000
    state_partitions: int | None = None

    def read(self, spark: SparkSession, schema: Schema) -> DataFrame:
        """Read the source as a streaming DataFrame with the given schema."""
        reader = spark.readStream.schema(to_ddl(schema)).option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        # By default, Spark skips files more than a week older than the newest file it has seen.
        return reader.option("maxFileAge", "36500d").parquet(self.path)

    def start(
        self, writer: DataStreamWriter, folder: OutputFolder, name: str
    ) -> StreamingQuery:
        """Start a query that is checkpointed under `name` in the output folder."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.trigger(**trigger).option(
            "checkpointLocation", folder.path(f"_progress/{name}")
        )
        options = {
            key: folder.spark.conf.get(key, value)
            for key, value in _STATE_STORE_DEFAULTS.items()
        }
        if self.state_partitions:
            options["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        # A query clones the session on startup, so the options only need to be set while it starts.
        with _QUERY_START_LOCK, session_options(folder.spark, options):
            return writer.start()

    def append(self, df: DataFrame, folder: OutputFolder, name: str) -> StreamingQuery:
        """Start appending a stream to the Parquet table `name` with exactly-once semantics."""
        return self.start(
            df.writeStream.format("parquet").option("path", folder.path(name)),
            folder,
            name,
        )


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()
