"""Exact passage deduplication across a corpus, by hashing its lines or paragraphs."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.llm.corpus import KEY_TYPE, document_key
from kerbflow.llm.spans import (
    UNIT_SEPARATORS,
    remove_duplicate_spans,
    merge_overlaps,
    normalize,
    corpus_sort_key,
    valid_utf8_text,
    split_units,
)
from kerbflow.llm.word_runs import run_digests
from kerbflow.runtime import materialize_as_table


def remove_repeated_passages(
    documents: DataFrame,
    unit: str = "line",
    rank: Column | None = None,
    min_chars: int = 1,
    run_words: int | None = None,
) -> DataFrame:
    """Keep the first occurrence of every `line` or `paragraph` and remove its duplicates.

    Units are compared after `normalize`. Occurrences are ordered by `rank` (any sortable expression over
    `documents`, nulls last), then `doc_id`, then offset, so duplicates within a document are removed too.
    Blank units, and those shorter than `min_chars` when normalised, are kept.

    A passage pasted into the middle of a line does not match as a unit. With `run_words`, every word n-gram of that
    length that is not already fully removed also counts as a unit, and is removed wherever it recurs without
    overlapping its first occurrence, even in the same document. Overlapping removed spans are merged.

    Every row is returned, with the columns described in `spans.remove_duplicate_spans`. Identical rows count as
    one document, not as duplicates of each other. Units are grouped by 128-bit digest, without their text.
    """
    if unit not in UNIT_SEPARATORS:
        raise ValueError(f"unit must be one of {', '.join(UNIT_SEPARATORS)}")
    if run_words is not None and run_words < 1:
        raise ValueError("run_words must be at least 1")
    rank = F.lit(0) if rank is None else rank
    texts = documents.select(
        document_key().alias("key"), rank.alias("rank"), valid_utf8_text().alias("text")
    )
    duplicates = _find_duplicate_units(_compute_unit_digests(texts, unit, min_chars))
    if run_words is not None:
        duplicates = materialize_as_table(duplicates)
        duplicate_ngrams = _find_duplicate_units(
            run_digests(texts, duplicates, run_words)
        )
        duplicates = materialize_as_table(
            merge_overlaps(duplicates.unionByName(duplicate_ngrams))
        )
    return remove_duplicate_spans(documents, duplicates)


def _find_duplicate_units(digests: DataFrame) -> DataFrame:
    """Return each duplicate unit's `key`, `start` and `end`, with its first occurrence's position as `original`."""
    units = materialize_as_table(digests)
    sort_key = corpus_sort_key(F.col("rank").isNull().alias("unranked"), F.col("rank"))
    first_occurrence = F.min(sort_key.withField("end", F.col("end"))).alias("original")
    groups = units.groupBy("digest").agg(
        first_occurrence, F.count("*").alias("occurrences")
    )
    # Materialize both sides of the join so that AQE can split partitions skewed by a very common passage.
    originals = materialize_as_table(
        groups.filter(F.col("occurrences") > 1).drop("occurrences")
    )
    is_disjoint = (F.col("key") != F.col("original.key")) | (
        F.col("start") >= F.col("original.end")
    )
    return (
        units.join(originals, "digest")
        .filter(is_disjoint)
        .select("key", "start", "end", "original")
    )


def _compute_unit_digests(texts: DataFrame, unit: str, min_chars: int) -> DataFrame:
    def hash_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = [
                (
                    row,
                    start,
                    end,
                    hashlib.blake2b(normalized.encode(), digest_size=16).digest(),
                )
                for row, text in enumerate(batch["text"])
                for start, end, content in split_units(text.as_py(), unit)
                if len(normalized := normalize(content)) >= min_chars
            ]
            if records:
                rows, starts, ends, digests = map(list, zip(*records))
                yield pa.record_batch(
                    {
                        "key": batch["key"].take(rows),
                        "rank": batch["rank"].take(rows),
                        "start": pa.array(starts, pa.int32()),
                        "end": pa.array(ends, pa.int32()),
                        "digest": pa.array(digests, pa.binary()),
                    }
                )

    rank_type = texts.schema["rank"].dataType.simpleString()
    return texts.mapInArrow(
        hash_units,
        f"key {KEY_TYPE}, rank {rank_type}, start int, end int, digest binary",
    )
