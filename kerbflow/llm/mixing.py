"""Mix sources to target weights by hash-threshold sampling, using only DataFrame functions.

Every document has a deterministic hash. A source is repeated for as many full epochs as fit its target, and the
remainder is sampled with a threshold on that hash. Thresholds come from histograms of word counts by source and
hash bucket: only the bucket in which a target is reached is refined, and documents are never sorted. Because the
hash does not depend on the budget, the mix for a smaller budget is a subset of the mix for a larger one.

Null is treated as a separate source. Sources with no positive weight or no words are not sampled.
Exact duplicate rows have the same hash, so they are included or excluded together.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbflow.llm.corpus import unique_column_name, text_or_empty
from kerbflow.operators.ranking import with_position
from kerbflow.runtime import prepare_lookup_table, materialize_as_table

_WORD = r"[^\x20\x09-\x0D]+"
_HASH_BITS = 60


@dataclass(frozen=True)
class MixPlan:
    """Sampling thresholds for one or more budgets, and the document sizes they were computed from."""

    sizes: DataFrame
    thresholds: DataFrame
    seed: int

    def allocation(self) -> DataFrame:
        """Return `size`, `source_size`, source `target`, `copies` and words `taken` per document and budget."""
        copies = _repeat_count(F.col("hash"), F.col("rule"))
        return self.sizes.join(self.thresholds, "origin").select(
            "doc_id",
            "size",
            "rule.source_size",
            "rule.target",
            (copies * F.col("size")).alias("taken"),
            copies.alias("copies"),
            "origin.source",
            "rule.budget",
        )

    def apply(self, documents: DataFrame) -> DataFrame:
        """Return one row per sampled copy of each document, with its `budget` and zero-based `epoch`."""
        key_col = unique_column_name(documents, "_origin")
        rule_col = unique_column_name(documents, "_rule")
        with_rules = documents.withColumn(key_col, _source_join_key()).join(
            self.thresholds.toDF(key_col, rule_col), key_col
        )
        copies = _repeat_count(_sampling_hash(self.seed), F.col(rule_col))
        repeated = with_rules.filter(copies > 0).withColumn(
            "epoch", F.explode(F.sequence(F.lit(0), copies - 1))
        )
        return repeated.withColumn("budget", F.col(rule_col)["budget"]).drop(
            key_col, rule_col
        )


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float] = (1.0,),
    max_epochs: float = 1.0,
    seed: int = 0,
    bucket_bits: int = 10,
) -> MixPlan:
    """Plan a mix of `documents` by `source`, given a table of `source` and `weight`.

    Each budget is a multiple of the corpus word count, with words delimited by ASCII whitespace. It is
    allocated by weight; each target is capped at `max_epochs` times its source's word count, and the excess is
    redistributed to the other sources. A source's sampled word count is within half a document of its target.
    Multiple weights for the same source are summed. Each histogram has `2 ** bucket_bits` buckets.
    """
    if not budgets or min(budgets) < 0 or max_epochs <= 0 or bucket_bits < 1:
        raise ValueError(
            "Give at least one budget, none negative, and a positive max_epochs and bucket_bits"
        )
    word_count = F.regexp_count(text_or_empty(), F.lit(_WORD)).cast("long")
    sizes = materialize_as_table(
        documents.select(
            "doc_id",
            _source_join_key().alias("origin"),
            word_count.alias("size"),
            _sampling_hash(seed).alias("hash"),
        )
    )
    targets = _compute_targets(
        _join_source_weights(sizes, weights), sorted(set(budgets)), max_epochs
    )
    rule = F.struct("budget", "source_size", "target", "epochs", "threshold").alias(
        "rule"
    )
    return MixPlan(
        sizes,
        prepare_lookup_table(
            _add_hash_thresholds(sizes, targets, bucket_bits).select("origin", rule)
        ),
        seed,
    )


def assign_cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign weights from `cycle` round-robin to the sources, sorted by code point with nulls last."""
    sources = with_position(
        documents.select("source").distinct(),
        [F.asc_nulls_last("source")],
        "place",
        start=0,
    )
    weights = F.array(*(F.lit(float(weight)) for weight in cycle))
    return sources.select(
        "source",
        F.get(weights, (F.col("place") % len(cycle)).cast("int")).alias("weight"),
    )


def _source_join_key() -> Column:
    """Return a null-safe join key for `source`; nulls compare equal inside a struct."""
    return F.struct(F.col("source").cast("string").alias("source"))


def _sampling_hash(seed: int) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", text_or_empty()), 64 - _HASH_BITS
    )


def _repeat_count(document_hash: Column, rule: Column) -> Column:
    return rule["epochs"] + (document_hash < rule["threshold"]).cast("int")


def _join_source_weights(sizes: DataFrame, weights: DataFrame) -> DataFrame:
    weight = F.col("weight").cast("double")
    valid_weights = weights.filter((weight > 0) & ~F.isnan(weight)).groupBy(
        _source_join_key().alias("origin")
    )
    source_sizes = sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    sources = source_sizes.join(
        valid_weights.agg(F.sum(weight).alias("weight")), "origin", "left"
    )
    return materialize_as_table(sources.fillna(0, "weight"))


def _compute_targets(
    sources: DataFrame, budgets: Sequence[float], max_epochs: float
) -> DataFrame:
    """Compute the `target` per source and budget, split into full `epochs` and remaining words (`wanted`)."""
    word_cap = F.col("source_size") * float(max_epochs)
    total_words = sources.agg(F.sum("source_size")).first()[0] or 0
    budget_rates = [
        F.struct(
            F.lit(float(budget)).alias("budget"),
            F.lit(
                _solve_words_per_weight(sources, word_cap, budget * total_words)
            ).alias("level"),
        )
        for budget in budgets
    ]
    target = F.when(
        F.col("weight") > 0, F.least(word_cap, F.col("level") * F.col("weight"))
    ).otherwise(0.0)
    epochs = F.coalesce(F.floor(F.try_divide(target, "source_size")), F.lit(0)).cast(
        "int"
    )
    return sources.select("*", F.inline(F.array(*budget_rates))).select(
        "origin",
        "budget",
        "source_size",
        target.alias("target"),
        epochs.alias("epochs"),
        (target - epochs * F.col("source_size")).alias("wanted"),
    )


def _solve_words_per_weight(
    sources: DataFrame, word_cap: Column, word_budget: float
) -> float:
    """Find the words per unit of weight at which the targets, each capped at `word_cap`, sum to `word_budget`."""
    rate = 0.0
    while True:
        is_capped = word_cap < F.col("weight") * rate
        capped_words, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, word_cap)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if not uncapped_weight:
            return float("inf")
        next_rate = (word_budget - (capped_words or 0)) / uncapped_weight
        if next_rate <= rate:
            return rate
        rate = next_rate


def _add_hash_thresholds(
    sizes: DataFrame, targets: DataFrame, bucket_bits: int
) -> DataFrame:
    """Add to each target the hash `threshold` below which its source's documents supply the remaining words."""
    remainders = prepare_lookup_table(
        targets.filter(F.col("wanted") > 0).select("origin", "budget", "wanted")
    )
    candidates = sizes.filter(F.col("size") > 0).join(remainders, "origin")
    thresholds, shift = [], _HASH_BITS
    while True:
        shift = max(shift - bucket_bits, 0)
        candidates = candidates.withColumn("bucket", F.shiftright("hash", shift))
        boundary_buckets = prepare_lookup_table(_find_boundary_buckets(candidates))
        is_resolved = F.col("lowest") == F.col("highest")
        include_boundary = (2 * F.col("wanted") >= F.col("words")).cast("long")
        threshold = (F.col("lowest") + include_boundary).alias("threshold")
        thresholds.append(
            boundary_buckets.filter(is_resolved).select("origin", "budget", threshold)
        )
        unresolved = boundary_buckets.filter(~is_resolved).select(
            "origin", "budget", "bucket", "wanted"
        )
        if unresolved.isEmpty():
            break
        candidates = materialize_as_table(
            candidates.drop("wanted").join(unresolved, ["origin", "budget", "bucket"])
        )
    return targets.join(
        reduce(DataFrame.union, thresholds), ["origin", "budget"], "left"
    ).fillna(0, "threshold")


def _find_boundary_buckets(candidates: DataFrame) -> DataFrame:
    """Find, per source and budget, the bucket where the running total reaches `wanted` and the words needed from it."""
    histogram = candidates.groupBy("origin", "budget", "wanted", "bucket").agg(
        F.sum("size").alias("words"),
        F.min("hash").alias("lowest"),
        F.max("hash").alias("highest"),
    )
    cumulative_words = F.sum("words").over(
        Window.partitionBy("origin", "budget").orderBy("bucket")
    )
    remaining = histogram.withColumn(
        "wanted", F.col("wanted") - (cumulative_words - F.col("words"))
    )
    return remaining.filter((F.col("wanted") > 0) & (F.col("wanted") <= F.col("words")))
