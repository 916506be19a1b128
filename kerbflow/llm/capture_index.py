"""Build a globally sorted index of web captures using an external k-way merge of locally sorted runs.

Each task sorts its captures in bounded runs and splits the runs at shared range boundaries. All slices in a
range are shuffled to one task and merged with a loser tree (Knuth, The Art of Computer Programming, 5.4.1).
Range boundaries are full sort keys, so even a single URL's history can be spread across many partitions.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbflow.llm.batches import to_list_array, boundaries
from kerbflow.operators.ranking import with_prefix_sums
from kerbflow.runtime import (
    prepare_lookup_table,
    materialize_as_table,
    get_shuffle_partitions,
)

MERGE_ROWS = 250_000

_SAMPLES_PER_MERGE = 16
_URL = re.compile(
    r"(?:([a-z][a-z0-9+.-]*)://)?(?:[^/?#@]*@)?([^/?#]*?)(:\d*)?(/[^?#]*)?(?:\?([^#]*))?(?:#.*)?",
    re.S,
)
_DEFAULT_PORTS = {"http": ":80", "https": ":443"}
_ADDED_COLUMNS = ("url_key", "position", "capture_number", "captures")


def build_capture_index(records: DataFrame, merge_rows: int = MERGE_ROWS) -> DataFrame:
    """Index the output of `warc.read_archives` by URL key and time, with up to about `merge_rows` rows per merge.

    Adds `url_key`, the 0-based global `position`, the 1-based `capture_number` within each URL and that URL's
    total `captures`. A null URL gets an empty key, and null timestamps sort first. Ties are broken by page id,
    record id, file and offset; exact duplicate rows get consecutive positions.
    """
    capture = F.struct(
        *(records[name] for name in records.drop(*_ADDED_COLUMNS).columns)
    )
    entries = materialize_as_table(
        records.select(_sort_fields().alias("fields"), capture.alias("capture"))
    )
    merged = materialize_as_table(
        _merge_runs(entries, _sample_range_boundaries(entries, merge_rows))
    )
    partition_sizes = merged.groupBy("part").agg(F.count("*").alias("rows"))
    offsets = prepare_lookup_table(
        with_prefix_sums(partition_sizes, ["part"], earlier="rows").drop("rows")
    )
    indexed = merged.join(offsets, "part").withColumn(
        "position", F.col("earlier") + F.col("place")
    )
    url_stats = indexed.groupBy("url_key").agg(
        F.min("position").alias("first"), F.count("*").alias("captures")
    )
    capture_number = F.col("position") - F.col("first") + 1
    return indexed.join(materialize_as_table(url_stats), "url_key").select(
        "capture.*",
        "url_key",
        "position",
        capture_number.alias("capture_number"),
        "captures",
    )


def url_key(url: str) -> str:
    """Canonicalize a URL into a SURT-style sort key, such as `org,example)/path?a=1&b=2`.

    Lowercases the URL, sorts the query parameters and strips the scheme, user info, leading `www`, default port,
    trailing slash and fragment, so common variants share a key. Accepts any string.
    """
    scheme, host, port, path, query = _URL.fullmatch(url.strip().lower()).groups("")
    if not (host or path or query):
        return ""
    labels = re.sub(r"^www\d*\.", "", host).strip(".").split(".")
    port = "" if port in (":", _DEFAULT_PORTS.get(scheme)) else port
    sorted_query = "?" + "&".join(sorted(query.split("&"))) if query else ""
    return f"{','.join(reversed(labels))}{port}){path.rstrip('/') or '/'}{sorted_query}"


def merge_sorted(runs: Sequence[Iterable]) -> Iterator:
    """Merge sorted runs with a loser tree, using one comparison per level per item. Ties keep run order."""
    iterators = [iter(run) for run in runs]
    num_runs = len(iterators)

    def next_entry(run: int) -> tuple:
        """Return the run's next entry, ordered by item, or a sentinel that sorts last if the run is exhausted."""
        return next(((False, item, run) for item in iterators[run]), (True, None, run))

    # Leaves start at index `num_runs`. Each internal node stores the loser and propagates the winner upward.
    winners = [None] * num_runs + [next_entry(run) for run in range(num_runs)]
    losers = [None] * num_runs
    for node in range(num_runs - 1, 0, -1):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])
    winner = winners[1] if num_runs else (True,)
    while not winner[0]:
        _, item, run = winner
        yield item
        winner = next_entry(run)
        node = (num_runs + run) // 2
        while node:
            if losers[node] < winner:
                winner, losers[node] = losers[node], winner
            node //= 2


def _sort_fields() -> Column:
    """Return a struct of the capture sort fields, with each null replaced by its type's minimum value."""
    min_long = F.lit(-(1 << 63))
    return F.struct(
        F.coalesce("url", F.lit("")).alias("url"),
        F.coalesce(F.unix_micros("captured_at"), min_long).alias("micros"),
        F.coalesce("page_id", min_long).alias("page_id"),
        F.coalesce("record_id", F.lit("")).alias("record_id"),
        F.coalesce("file", F.lit("")).alias("file"),
        F.coalesce("offset", min_long).alias("offset"),
    )


def _sample_range_boundaries(entries: DataFrame, merge_rows: int) -> list[tuple]:
    """Return boundary keys for roughly equal range partitions, estimated from a few sampled keys per partition."""
    num_rows = entries.count()
    num_partitions = max(
        get_shuffle_partitions(entries.sparkSession), math.ceil(num_rows / merge_rows)
    )
    sample_modulus = max(1, num_rows // (num_partitions * _SAMPLES_PER_MERGE))
    sample = (
        entries.filter(F.xxhash64("fields") % sample_modulus == 0)
        .select("fields.*")
        .collect()
    )
    keys = sorted((url_key(url), *rest) for url, *rest in sample)
    return (
        [keys[i * len(keys) // num_partitions] for i in range(1, num_partitions)]
        if keys
        else []
    )


def _merge_runs(entries: DataFrame, range_boundaries: list[tuple]) -> DataFrame:
    """Return each `capture` with its `url_key`, range partition (`part`) and sorted position within it (`place`)."""

    def sort_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            urls, *other_fields = batch["fields"].flatten()
            url_keys = pa.array(map(url_key, urls.to_pylist()), pa.string())
            fields = pa.StructArray.from_arrays(
                [url_keys, *other_fields], fields=list(batch["fields"].type)
            )
            keys = _as_tuples(fields)
            order = sorted(range(len(keys)), key=keys.__getitem__)
            run = pa.StructArray.from_arrays(
                [fields, batch["capture"]], ["fields", "capture"]
            ).take(order)
            partition_ids = (bisect_right(range_boundaries, keys[row]) for row in order)
            slice_sizes = {
                part: len(list(rows)) for part, rows in groupby(partition_ids)
            }
            yield pa.record_batch(
                {
                    "part": list(slice_sizes),
                    "slice": to_list_array(run, list(slice_sizes.values())),
                }
            )

    def merge_partition(slices: pa.Table) -> pa.Table:
        runs = slices["slice"].combine_chunks()
        fields, captures = runs.flatten().flatten()
        keys = _as_tuples(fields)
        offsets = boundaries(runs.value_lengths().to_numpy())
        indexed_runs = [
            zip(keys[start:stop], range(start, stop))
            for start, stop in zip(offsets, offsets[1:])
        ]
        order = [row for _, row in merge_sorted(indexed_runs)]
        part = pa.repeat(slices["part"][0], len(order))
        ranks = pa.array(range(len(order)))
        return pa.table(
            [part, ranks, fields.field("url").take(order), captures.take(order)],
            to_arrow_schema(schema),
        )

    slices = entries.mapInArrow(
        sort_runs, f"part long, slice array<struct<{entries.schema.toDDL()}>>"
    )
    schema = StructType.fromDDL("part long, place long, url_key string").add(
        entries.schema["capture"]
    )
    return slices.groupBy("part").applyInArrow(merge_partition, schema)


def _as_tuples(fields: pa.StructArray) -> list[tuple]:
    return list(zip(*(field.to_pylist() for field in fields.flatten())))
