"""Keyed Parquet tables with idempotent batch upserts."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbflow.operators.screening import screen
from kerbflow.runtime import session_options, get_table_size_bytes
from kerbflow.sources import files
from kerbflow.sources.schemas import Schema, to_ddl
from kerbflow.sources.tables import create_small_dataframe

_BATCH_NAME_PATTERN = re.compile(r"[A-Za-z0-9_-]+")
_BUCKET_COLUMN = "table_part"
_MIN_BUCKETS = 16
_MAX_OPEN_FILES = 64
_BUFFERED_BYTES = 128 * 1024 * 1024
_MAX_SHUFFLED_BYTES = 32 * 1024 * 1024


def validate_batch_name(batch: str) -> str:
    """Validate that `batch` is safe to use in a directory name, and return it."""
    if not _BATCH_NAME_PATTERN.fullmatch(batch):
        raise ValueError(
            f"A batch name may hold only letters, digits, '_' and '-': {batch!r}"
        )
    return batch


@dataclass(frozen=True)
class _Snapshot:
    """Table metadata as of a batch, listing the data directories of each non-empty bucket, oldest first."""

    layout: Schema
    parts: int
    folders: dict[str, list[str]]


@dataclass(frozen=True)
class UpsertTable:
    """A single-writer, merge-on-read table with non-null `keys`.

    Rows are hashed into buckets by `part_by`, which defaults to the keys and must never change for a row. A
    batch writes only its changed rows to a new directory, then commits by writing a marker under `applied`.
    Readers see only committed batches, so an interrupted batch is invisible and can be retried. A bucket that
    spans more than `max_folders` directories is compacted into one, without rewriting other buckets.

    The bucket count, `parts`, is fixed by the first batch; the default depends on the cluster's core count.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    part_by: Sequence[str] = ()
    parts: int | None = None
    max_folders: int = 16

    def applied_batches(self) -> list[str]:
        """Return the names of the committed batches, oldest first."""
        return [batch_dir.split(".")[1] for batch_dir in self._applied()]

    def superseded_paths(self) -> list[str]:
        """Return the committed data paths superseded by compaction, which a retention policy may delete."""
        active_dirs = self._contents().folders
        committed_dirs = set(self._applied())
        return [
            self._data_path(batch_dir, bucket)
            for batch_dir in files.list_names(self.spark, f"{self.path}/data")
            if batch_dir.removesuffix(".whole") in committed_dirs
            for bucket in self._parts_in(batch_dir)
            if batch_dir not in active_dirs[bucket]
        ]

    def written_by(self, batch: str) -> DataFrame:
        """Return the rows inserted or updated by a committed batch."""
        batch_dir = self._applied()[self.applied_batches().index(batch)]
        return self._scan(
            self._contents(),
            [
                self._data_path(batch_dir, bucket)
                for bucket in self._parts_in(batch_dir)
            ],
        )

    def read(self) -> DataFrame:
        """Return the latest version of each row."""
        snapshot = self._contents()
        return self._newest(snapshot, list(snapshot.folders))

    def read_around(self, rows: DataFrame) -> DataFrame:
        """Like `read`, but prune to the buckets that the `part_by` values of `rows` hash to."""
        snapshot = self._contents()
        buckets = [
            f"{_BUCKET_COLUMN}={bucket}"
            for (bucket,) in rows.select(self._part(snapshot)).distinct().collect()
        ]
        return self._newest(
            snapshot, [bucket for bucket in buckets if bucket in snapshot.folders]
        )

    def read_matching(self, rows: DataFrame) -> DataFrame:
        """Like `read_around`, but prefilter large tables by the `part_by` values of `rows`, allowing a few false positives."""
        snapshot = self._contents()
        candidates_df = self.read_around(rows)
        is_small = (
            get_table_size_bytes(self._oldest(snapshot, list(snapshot.folders)))
            <= _MAX_SHUFFLED_BYTES
        )
        return (
            candidates_df
            if is_small
            else screen(candidates_df, rows, self.part_by or self.keys)[0]
        )

    def upsert(self, rows: DataFrame, batch: str, bulk: bool = False) -> None:
        """Insert or update `rows`, which must have unique keys. Replaying a committed batch is a no-op.

        `bulk` skips the shuffle and lets each task write to all buckets, unless that would open too many files.
        """
        committed_batches = self.applied_batches()
        if validate_batch_name(batch) in committed_batches:
            return
        num_buckets = self.parts or max(
            _MIN_BUCKETS, self.spark.sparkContext.defaultParallelism
        )
        snapshot = (
            self._contents()
            if committed_batches
            else _Snapshot(dict(rows.dtypes), num_buckets, {})
        )
        batch_dir = f"{len(committed_batches):010d}.{batch}.{uuid.uuid4().hex[:8]}"
        self._write(rows, snapshot, batch_dir, bulk)
        for bucket in self._parts_in(batch_dir):
            snapshot.folders.setdefault(bucket, []).append(batch_dir)
        if buckets_to_compact := [
            bucket
            for bucket, dirs in snapshot.folders.items()
            if len(dirs) > self.max_folders
        ]:
            self._write(
                self._newest(snapshot, buckets_to_compact),
                snapshot,
                f"{batch_dir}.whole",
            )
            snapshot.folders.update(
                {bucket: [f"{batch_dir}.whole"] for bucket in buckets_to_compact}
            )
        files.write_marker(
            self.spark,
            f"{self.path}/contents/{batch_dir}",
            json.dumps(asdict(snapshot)),
        )
        files.write_marker(self.spark, f"{self.path}/applied/{batch_dir}")

    def _applied(self) -> list[str]:
        return files.list_names(self.spark, f"{self.path}/applied")

    def _contents(self) -> _Snapshot:
        committed_dirs = self._applied()
        if not committed_dirs:
            raise FileNotFoundError(
                f"No batch has been applied to the table at {self.path}"
            )
        return _Snapshot(
            **json.loads(
                files.read_marker(
                    self.spark, f"{self.path}/contents/{committed_dirs[-1]}"
                )
            )
        )

    def _data_path(self, *names: str) -> str:
        return "/".join([self.path, "data", *names])

    def _parts_in(self, batch_dir: str) -> list[str]:
        return [
            name
            for name in files.list_names(self.spark, self._data_path(batch_dir))
            if name.startswith(_BUCKET_COLUMN)
        ]

    def _part(self, snapshot: _Snapshot) -> Column:
        hash_columns = (
            F.col(name).cast(snapshot.layout[name])
            for name in self.part_by or self.keys
        )
        return F.pmod(F.xxhash64(*hash_columns), F.lit(snapshot.parts)).alias(
            _BUCKET_COLUMN
        )

    def _write(
        self, rows: DataFrame, snapshot: _Snapshot, batch_dir: str, bulk: bool = False
    ) -> None:
        bucketed_df = rows.select(*snapshot.layout, self._part(snapshot))
        path = self._data_path(batch_dir)
        if bulk and snapshot.parts < _MAX_OPEN_FILES:
            # One open writer per bucket lets tasks skip the sort. Small row groups limit the writers' buffer memory.
            with session_options(
                self.spark,
                {"spark.sql.maxConcurrentOutputFileWriters": str(_MAX_OPEN_FILES)},
            ):
                writer = bucketed_df.write.option(
                    "parquet.block.size", _BUFFERED_BYTES // snapshot.parts
                )
                writer.partitionBy(_BUCKET_COLUMN).parquet(path)
        else:
            bucketed_df.hint("rebalance", _BUCKET_COLUMN).write.partitionBy(
                _BUCKET_COLUMN
            ).parquet(path)

    def _scan(self, snapshot: _Snapshot, paths: Sequence[str]) -> DataFrame:
        schema = to_ddl(snapshot.layout)
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_small_dataframe(self.spark, [], schema)
        )

    def _oldest(self, snapshot: _Snapshot, parts: Sequence[str]) -> DataFrame:
        return self._scan(
            snapshot,
            [self._data_path(snapshot.folders[bucket][0], bucket) for bucket in parts],
        )

    def _newest(self, snapshot: _Snapshot, parts: Sequence[str]) -> DataFrame:
        base_df = self._oldest(snapshot, parts)
        delta_paths = [
            self._data_path(batch_dir, bucket)
            for bucket in parts
            for batch_dir in snapshot.folders[bucket][1:]
        ]
        if not delta_paths:
            return base_df
        newest_first = Window.partitionBy(*self.keys).orderBy(F.desc("_folder"))
        changes_df = (
            self._scan(snapshot, delta_paths)
            .withColumn("_folder", F.substring_index("_metadata.file_path", "/", -3))
            .withColumn("_age", F.row_number().over(newest_first))
            .filter(F.col("_age") == 1)
            .select(*snapshot.layout)
        )
        resolved_df = changes_df
        if get_table_size_bytes(base_df) > _MAX_SHUFFLED_BYTES:
            base_df, unchanged_df = screen(
                base_df, self._scan(snapshot, delta_paths), self.keys
            )
            resolved_df = unchanged_df.union(changes_df)
        return (
            base_df.join(changes_df, list(self.keys), "left_anti")
            .select(*snapshot.layout)
            .union(resolved_df)
        )
