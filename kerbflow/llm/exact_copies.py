"""Exact deduplication that avoids skew by keeping the largest duplicate groups out of the shuffle.

Misra-Gries summaries (Misra and Gries 1982; merged as in Agarwal et al. 2012) identify every candidate
heavy-hitter digest. Candidates are counted exactly, and the id to keep for each confirmed heavy hitter is
broadcast, so its duplicates are resolved map-side. Only the remaining digests are shuffled, and none of
their groups holds more than `1 / (num_counters + 1)` of the rows.

Texts are duplicates if they are identical after lowercasing A-Z; null is treated as empty. Each group keeps
the row with the largest `doc_id`. A row with a null id is kept only if the group has no non-null id.
"""

from __future__ import annotations

import hashlib
import heapq
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbflow.llm.batches import to_utf8_bytes
from kerbflow.llm.corpus import (
    select_first_per_group,
    unique_column_name,
    text_or_empty,
)
from kerbflow.runtime import materialize_as_table

MAX_HEAVY_HITTERS = 4096


def find_duplicate_groups(
    documents: DataFrame, num_counters: int = MAX_HEAVY_HITTERS
) -> DataFrame:
    """Return each row's `doc_id`, `keep_id` (the id kept for its group), `group_size`, `kept` and `text_sha256`.

    Identical rows each count toward `group_size`, and are all marked as kept if their id equals `keep_id`.
    """
    digests = _materialize_digests(documents)
    heavy_hitters = F.broadcast(find_heavy_hitters(digests, num_counters))
    digest_window = Window.partitionBy("digest")
    infrequent = digests.join(heavy_hitters, "digest", "anti").withColumns(
        {
            "keep_id": F.max("doc_id").over(digest_window),
            "group_size": F.count("*").over(digest_window),
        }
    )
    return infrequent.unionByName(digests.join(heavy_hitters, "digest")).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    documents: DataFrame, num_counters: int = MAX_HEAVY_HITTERS
) -> DataFrame:
    """Keep exactly one row per duplicate group. Heavy-hitter duplicates are dropped before any text is shuffled."""
    digest, hot_digest, keep_id = (
        unique_column_name(documents, name)
        for name in ("_digest", "_frequent", "_keep_id")
    )
    heavy_hitters = (
        find_heavy_hitters(_materialize_digests(documents), num_counters)
        .select("digest", "keep_id")
        .toDF(hot_digest, keep_id)
    )
    is_duplicate = (F.col(digest) == F.col(hot_digest)) & ~F.col("doc_id").eqNullSafe(
        F.col(keep_id)
    )
    prefiltered = documents.withColumn(digest, _digest()).join(
        F.broadcast(heavy_hitters), is_duplicate, "anti"
    )
    return select_first_per_group(
        prefiltered, digest, F.desc_nulls_last("doc_id")
    ).drop(digest)


def find_heavy_hitters(digests: DataFrame, num_counters: int) -> DataFrame:
    """Return `keep_id` and `group_size` for each duplicated digest in over `1 / (num_counters + 1)` of the rows.

    The result has at most `num_counters` rows, which bounds the broadcast size.
    """

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summary = misra_gries(
            (batch["digest"].to_pylist() for batch in batches), num_counters
        )
        yield pa.record_batch(
            {
                "digest": pa.array(list(summary), pa.binary()),
                "weight": pa.array(list(summary.values()), pa.int64()),
            }
        )

    summaries = digests.select("digest").mapInArrow(
        summarize_partition, "digest binary, weight long"
    )
    merged = summaries.groupBy("digest").agg(F.sum("weight").alias("weight"))
    candidates = (
        merged.orderBy(F.desc("weight"), "digest").limit(num_counters).select("digest")
    )
    exact_counts = (
        digests.join(F.broadcast(candidates), "digest")
        .groupBy("digest")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    )
    return materialize_as_table(
        exact_counts.filter(
            F.col("group_size") > max(1, digests.count() // (num_counters + 1))
        )
    )


def misra_gries(batches: Iterable[list], num_counters: int) -> Counter:
    """Estimate counts for up to `num_counters` values, undercounting by at most `total / (num_counters + 1)`."""
    summary: Counter = Counter()
    for values in batches:
        summary.update(values)
        if len(summary) > num_counters:
            threshold = heapq.nlargest(num_counters + 1, summary.values())[-1]
            summary = Counter(
                {
                    value: count - threshold
                    for value, count in summary.items()
                    if count > threshold
                }
            )
    return summary


def _materialize_digests(documents: DataFrame) -> DataFrame:
    return materialize_as_table(documents.select("doc_id", _digest().alias("digest")))


def _digest() -> Column:
    """Return the SHA-256 digest of the text after lowercasing A-Z.

    Uses a UDF because Spark's `lower` also lowercases non-ASCII letters and `translate` is many times slower.
    """

    @F.arrow_udf("binary")
    def lowercase_sha256(texts: pa.Array) -> pa.Array:
        return pa.array(
            [hashlib.sha256(text.lower()).digest() for text in to_utf8_bytes(texts)],
            pa.binary(),
        )

    return lowercase_sha256(text_or_empty())
