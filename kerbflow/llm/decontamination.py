"""Detect and remove training documents that overlap with a benchmark, using a positional inverted index."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.llm.corpus import exclude_keys
from kerbflow.llm.phrase_index import build_index, find_phrases, word_counts
from kerbflow.runtime import new_scratch_path


@dataclass(frozen=True)
class ContaminationRule:
    """A document is contaminated if exact matches of benchmark n-grams cover at least `percent` of its words.

    Proximity matches with up to `slack` inserted words are also reported, but do not count toward the threshold.
    """

    window_words: int = 13
    percent: float = 5
    slack: int = 2


def measure_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Index `documents` in shared scratch storage and return `measure_contamination_in_index` results by `doc_id`."""
    report = measure_contamination_in_index(
        _build_temp_index(documents), benchmark, rule
    )
    return report.select("key.doc_id", *report.drop("key").columns)


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Drop contaminated rows. Documents with no words are kept, and an empty benchmark removes nothing."""
    report = measure_contamination_in_index(
        _build_temp_index(documents), benchmark, rule
    )
    return exclude_keys(documents, report.filter("contaminated"))


def measure_contamination_in_index(
    index: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Measure each indexed row's overlap with the `benchmark` items (`item_id`, `text`).

    Returns `key`, `n_words`, `n_hit` (words covered by exact matches), `n_items` (items with an exact match),
    `items_sha256` (hash of their ids, sorted as strings and comma-joined), `contaminated`, `item_ids` and
    `n_near` (words covered by exact or proximity matches). Benchmark rows with the same id count as one item.
    Items with a null id contribute to word coverage but are excluded from `n_items` and `item_ids`.
    """
    matches = find_phrases(index, benchmark, rule.window_words, rule.slack)
    span = F.struct("start", "end")
    match_stats = matches.groupBy("key").agg(
        _count_covered_positions(F.collect_set(F.when(F.col("exact"), span))).alias(
            "n_hit"
        ),
        _count_covered_positions(F.collect_set(span)).alias("n_near"),
        F.sort_array(F.collect_set(F.when(F.col("exact"), F.col("item_id")))).alias(
            "item_ids"
        ),
    )
    document_stats = (
        word_counts(index)
        .join(match_stats, "key", "left")
        .fillna(0, ["n_hit", "n_near"])
    )
    item_ids = F.coalesce("item_ids", F.array())
    return document_stats.select(
        "key",
        "n_words",
        "n_hit",
        F.size(item_ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        (
            (F.col("n_hit") > 0)
            & (100 * F.col("n_hit") >= rule.percent * F.col("n_words"))
        ).alias("contaminated"),
        item_ids.alias("item_ids"),
        "n_near",
    )


def _build_temp_index(documents: DataFrame) -> DataFrame:
    return build_index(
        documents, new_scratch_path(documents.sparkSession, "phrase-index")
    )


def _count_covered_positions(spans: Column) -> Column:
    """Count the positions covered by at least one span."""

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc["reach"], span["end"])
        newly_covered = max_end - F.greatest(acc["reach"], span["start"])
        return F.struct(
            (acc["total"] + newly_covered).alias("total"), max_end.alias("reach")
        )

    zero = F.lit(0).cast("long")
    return F.aggregate(
        F.sort_array(spans),
        F.struct(zero.alias("total"), zero.alias("reach")),
        merge_span,
    )["total"]
