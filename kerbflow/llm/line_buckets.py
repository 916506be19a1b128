"""Find the few buckets of a line index that hold more than one line.

A line has about one bucket per word, so a row per entry would be several times larger than the text. Instead, tasks
number their lines within chunks and shuffle each entry to its bucket's shard as six bytes, packed into one row per
chunk and shard. Shards then shuffle the colliding entries back by chunk, where they are resolved to line metadata.

Buckets are hashes, so hash collisions can add a few false positives but never cause false negatives.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from kerbflow.llm.batches import (
    HASH_MULTIPLIER,
    boundaries,
    slice_by_size,
    expand_ranges,
    make_range_hasher,
    run_start_mask,
    iter_text_batches,
)
from kerbflow.llm.spans import trimmed_lines
from kerbflow.runtime import get_shuffle_partitions

# Entry bit layout, high to low: bucket, line index within the chunk, probe-only flag.
_BUCKET_SHIFT = 17
_BITS_IN_SHARD = 31
_PACKED_DTYPE = np.dtype([("low", "<u2"), ("high", "<u4")])
_LINE_DTYPE = np.dtype([("id", "<i8"), ("number", "<i4"), ("size", "<i4")])
_LINE_SCHEMA = "id long, number int, size int"

_CHUNK_LINES = 1 << 16
_CHUNK_ENTRIES = 1_000_000
_ENTRIES_PER_SHARD = 1_000_000
_SHARDS_PER_TASK = 8
_HOT_BUCKET_THRESHOLD = 8
_BYTES_PER_WORD = 6
_PIECE_BYTES = 1 << 21
_BATCH_CHARS = 1 << 17


class LineBatch(NamedTuple):
    """The code points of a batch of newline-terminated lines, with a function that hashes any range of them."""

    codes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    hash_of: Callable[[np.ndarray, np.ndarray], np.ndarray]

    @classmethod
    def of(cls, lines: Sequence[str]) -> LineBatch:
        """Concatenate `lines` into a batch for hashing."""
        lengths = np.fromiter(map(len, lines), np.int64, len(lines))
        codes = np.frombuffer(
            "\n".join([*lines, ""]).encode("utf-32-le"), "<u4"
        ).astype(np.int64)
        return cls(
            codes, boundaries(lengths + 1)[:-1], lengths, make_range_hasher(codes)
        )


class BucketEntries(NamedTuple):
    """Each entry's bucket hash, `line` index and `indexed` flag (false if probe-only), plus each line's size."""

    hashes: np.ndarray
    line: np.ndarray
    indexed: np.ndarray
    sizes: np.ndarray


class BucketIndexSpec(NamedTuple):
    """A function that assigns lines to buckets (`enter`), with estimates of how many entries it produces."""

    enter: Callable[[LineBatch], BucketEntries]
    entries_per_line: int = 0
    entries_per_word: int = 0


def find_candidate_lines(texts: DataFrame, index_spec: BucketIndexSpec) -> DataFrame:
    """Return the `id`, `number` and `size` of each line that has an entry in `find_colliding_entries`."""

    def resolve_lines(chunk: pa.Table) -> pa.Table:
        line_indices = np.flatnonzero(
            np.bincount(_from_binary_array(chunk["entries"], np.uint16))
        )
        return pa.table(_take_lines(chunk, line_indices))

    return _shuffle_entries(texts, index_spec, _line_indices).applyInArrow(
        resolve_lines, _LINE_SCHEMA
    )


def find_colliding_entries(texts: DataFrame, index_spec: BucketIndexSpec) -> DataFrame:
    """Return all entries of buckets with an indexed line and at least one other line, plus a few false positives.

    `texts` has two columns: a long ID and the text. Each output row has that `id`, the line's `number` within the
    text's `trimmed_lines`, the line's `size`, its bucket as `group`, and an `indexed` flag. A line appears at most
    once per bucket.
    """

    def resolve_entries(chunk: pa.Table) -> pa.Table:
        entries = _deduplicate_entries(_from_binary_array(chunk["entries"], np.uint64))
        bucket_columns = {
            "group": (entries >> _BUCKET_SHIFT).view(np.int64),
            "indexed": entries & 1 == 0,
        }
        return pa.table(_take_lines(chunk, _line_indices(entries)) | bucket_columns)

    return _shuffle_entries(texts, index_spec, np.asarray).applyInArrow(
        resolve_entries, f"{_LINE_SCHEMA}, group long, indexed boolean"
    )


def _shuffle_entries(
    texts: DataFrame,
    index_spec: BucketIndexSpec,
    project: Callable[[np.ndarray], np.ndarray],
) -> GroupedData:
    """Group line metadata (`lines`) and colliding `entries` by chunk, applying `project` to the entries."""
    texts = texts.toDF("id", "text")
    byte_count = F.octet_length("text").cast("long")
    line_count = byte_count - F.octet_length(F.replace("text", F.lit("\n"))) + 1
    entry_estimate = texts.agg(
        F.sum(
            line_count * index_spec.entries_per_line
            + byte_count / _BYTES_PER_WORD * index_spec.entries_per_word
        )
    )
    min_shards = _SHARDS_PER_TASK * get_shuffle_partitions(texts.sparkSession)
    shard_bits = max(
        min_shards - 1, int(entry_estimate.first()[0] or 0) // _ENTRIES_PER_SHARD
    ).bit_length()
    bucket_bits = min(shard_bits + _BITS_IN_SHARD, 64 - _BUCKET_SHIFT)
    shard_shift = _BUCKET_SHIFT + bucket_bits - shard_bits

    def emit_shard_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for line_metadata, entries in _combine_into_chunks(
            _iter_entry_batches(batches, index_spec, bucket_bits)
        ):
            chunk = int.from_bytes(hashlib.sha256(line_metadata).digest()[:8]) >> 1
            shard_entries, hot_entries = _split_hot_buckets(
                _deduplicate_entries(entries)
            )
            yield _partition_by_shard(chunk, shard_entries, shard_shift)
            # Each chunk has its own negative shard ID, whose rows pass through unchanged.
            passthrough = {
                "shard": [~chunk],
                "chunk": [chunk],
                "entries": [project(hot_entries).tobytes()],
                "lines": [line_metadata],
            }
            yield pa.record_batch(passthrough)

    def find_shard_collisions(shard_rows: pa.Table) -> pa.Table:
        shard = shard_rows["shard"][0].as_py()
        if shard < 0:
            return shard_rows.drop_columns("shard")
        payloads = shard_rows["entries"].to_pylist()
        packed = np.frombuffer(b"".join(payloads), _PACKED_DTYPE)
        collision_indices = _find_collision_indices(packed)
        entries = (
            packed["high"][collision_indices].astype(np.uint64) << 16
            | packed["low"][collision_indices]
            | np.uint64(shard << shard_shift)
        )
        row_indices = (
            np.searchsorted(
                boundaries(list(map(len, payloads))),
                collision_indices * _PACKED_DTYPE.itemsize,
                "right",
            )
            - 1
        )
        starts = np.flatnonzero(run_start_mask(row_indices))
        columns = {
            "chunk": shard_rows["chunk"].take(row_indices[starts]),
            "entries": _to_binary_array(project(entries), starts),
        }
        return pa.table(columns | {"lines": pa.nulls(len(starts), pa.binary())})

    # Sort so that a retried task produces the same chunks.
    sorted_texts = texts.sortWithinPartitions("id")
    shard_rows = sorted_texts.mapInArrow(
        emit_shard_rows, "shard long, chunk long, entries binary, lines binary"
    )
    return (
        shard_rows.groupBy("shard")
        .applyInArrow(find_shard_collisions, "chunk long, entries binary, lines binary")
        .groupBy("chunk")
    )


def _iter_entry_batches(
    batches: Iterator[pa.RecordBatch], index_spec: BucketIndexSpec, bucket_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield line metadata and encoded entries in batches small enough to fit in the CPU cache."""
    for batch in batches:
        for rows, texts in iter_text_batches(batch["text"], _PIECE_BYTES):
            lines_by_text = [trimmed_lines(text.decode()) for text in texts]
            lines = [line for text_lines in lines_by_text for line in text_lines]
            counts = np.fromiter(map(len, lines_by_text), np.int64)
            line_metadata = np.zeros(len(lines), _LINE_DTYPE)
            row_indices, line_metadata["number"] = expand_ranges(
                np.zeros_like(counts), counts
            )
            line_metadata["id"] = batch["id"][rows].to_numpy()[row_indices]
            weights = (
                np.fromiter(map(len, lines), np.int64) + _BATCH_CHARS // _CHUNK_LINES
            )
            for line_slice in slice_by_size(weights, _BATCH_CHARS):
                hashes, line_indices, indexed, line_metadata["size"][line_slice] = (
                    index_spec.enter(LineBatch.of(lines[line_slice]))
                )
                buckets = hashes.view(np.uint64) * HASH_MULTIPLIER >> 64 - bucket_bits
                yield line_metadata[line_slice], buckets << _BUCKET_SHIFT | (
                    line_indices << 1 | ~indexed
                ).view(np.uint64)


def _combine_into_chunks(
    batches: Iterator[tuple[np.ndarray, np.ndarray]],
) -> Iterator[tuple[bytes, np.ndarray]]:
    """Concatenate batches into chunks, offsetting line indices so they are relative to the chunk."""
    metadata_buffer = []
    entry_buffer = []
    line_count = 0
    entry_count = 0
    for line_metadata, entries in batches:
        if (
            line_count + len(line_metadata) > _CHUNK_LINES
            or entry_count >= _CHUNK_ENTRIES
        ):
            yield b"".join(metadata_buffer), np.concatenate(entry_buffer)
            metadata_buffer = []
            entry_buffer = []
            line_count = 0
            entry_count = 0
        metadata_buffer.append(line_metadata.tobytes())
        entry_buffer.append(entries + (line_count << 1))
        line_count = line_count + len(line_metadata)
        entry_count = entry_count + len(entries)
    if entry_buffer:
        yield b"".join(metadata_buffer), np.concatenate(entry_buffer)


def _deduplicate_entries(entries: np.ndarray) -> np.ndarray:
    """Sort entries and deduplicate by bucket and line, preferring indexed entries over probe-only ones."""
    entries = np.sort(entries)
    return entries[run_start_mask(entries >> 1)]


def _split_hot_buckets(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split sorted entries into those to shuffle to shards and those in hot buckets, which always count as colliding.

    To avoid shard skew, only one entry per hot bucket is shuffled, preferring an indexed one.
    """
    buckets = entries >> _BUCKET_SHIFT
    hot_buckets = np.unique(
        buckets[_HOT_BUCKET_THRESHOLD:][
            buckets[_HOT_BUCKET_THRESHOLD:] == buckets[:-_HOT_BUCKET_THRESHOLD]
        ]
    )
    starts, stops = (
        np.searchsorted(buckets, hot_buckets, side) for side in ("left", "right")
    )
    bucket_indices, hot_indices = expand_ranges(starts, stops - starts)
    indexed_first = hot_indices[np.lexsort((entries[hot_indices] & 1, bucket_indices))]
    return (
        np.delete(entries, indexed_first[~run_start_mask(bucket_indices)]),
        entries[hot_indices],
    )


def _partition_by_shard(
    chunk: int, entries: np.ndarray, shard_shift: int
) -> pa.RecordBatch:
    shards = (entries >> shard_shift).view(np.int64)
    starts = np.flatnonzero(run_start_mask(shards))
    packed = np.empty(len(entries), _PACKED_DTYPE)
    packed["low"], packed["high"] = entries, entries >> 16
    columns = {
        "shard": shards[starts],
        "chunk": np.full(len(starts), chunk),
        "entries": _to_binary_array(packed, starts),
    }
    return pa.record_batch(columns | {"lines": pa.nulls(len(starts), pa.binary())})


def _find_collision_indices(packed: np.ndarray) -> np.ndarray:
    """Return the sorted indices of a shard's entries whose bucket has an indexed entry and at least one other."""
    sort_keys = packed["high"] >> 1 << 1 | packed["low"] & 1
    sorted_entries = np.sort(
        sort_keys.astype(np.uint64) << 32 | np.arange(len(packed), dtype=np.uint64)
    )
    is_bucket_start = run_start_mask(sorted_entries >> 33)
    colliding = sorted_entries[~(is_bucket_start & np.roll(is_bucket_start, -1))]
    starts = np.flatnonzero(run_start_mask(colliding >> 33))
    has_indexed = np.repeat(
        colliding[starts] >> 32 & 1 == 0, np.diff(starts, append=len(colliding))
    )
    return np.sort(colliding[has_indexed].astype(np.uint32)).astype(np.int64)


def _line_indices(entries: np.ndarray) -> np.ndarray:
    return (entries >> 1).astype(np.uint16)


def _take_lines(chunk: pa.Table, line_indices: np.ndarray) -> dict[str, np.ndarray]:
    line_metadata = np.frombuffer(chunk["lines"].drop_null()[0].as_py(), _LINE_DTYPE)
    return {name: line_metadata[name][line_indices] for name in _LINE_DTYPE.names}


def _to_binary_array(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    offsets = (np.append(starts, len(values)) * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.view(np.uint8))]
    return pa.Array.from_buffers(pa.binary(), len(starts), buffers)


def _from_binary_array(binary_array: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(binary_array.to_pylist()), dtype)
