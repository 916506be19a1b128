"""A bag-of-subwords toxicity classifier (Joulin et al. 2017; Bojanowski et al. 2017).

Each text is represented as a bag of its words' character n-grams. Their embeddings are averaged and fed to a linear
softmax layer, and the embeddings and layer are trained jointly. A misspelling unseen in training still shares most
of its n-grams, and therefore their embeddings, with words in the training set.

Toxicity depends on only a few words, and in a small training set thousands of irrelevant n-grams would mask that
signal. Only n-grams whose frequency correlates with the label get an embedding; all others map to the zero vector.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.llm.batches import (
    ALPHANUMERIC_TRANSLATION,
    to_list_array,
    boundaries,
    expand_ranges,
    split_words,
    iter_text_batches,
)
from kerbflow.llm.learning import (
    TEXT_BATCH_BYTES,
    sample_by_hash,
    minimize,
    repeated_sums,
    score_column,
    quantize,
)
from kerbflow.llm.spans import valid_utf8_text
from kerbflow.runtime import materialize_as_table

_BUCKET_BITS = 21
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class ToxicitySettings:
    """Model and training hyperparameters.

    Training uses at most `max_rows` labeled documents, which are collected only as counts of the selected
    n-grams. An n-gram is selected if its chi-squared statistic (the number of texts times its squared
    correlation with the label) is at least `min_evidence`. Each bag is padded with `padding` neutral subwords
    so that one spurious n-gram cannot dominate a very short text. `ngram_sizes` include the word boundary
    markers; n-grams under five characters occur in too many harmless words.

    If the bags exceed `max_collected` entries in total, they stay on the executors and gradients are summed there.
    """

    max_rows: int = 20_000
    ngram_sizes: tuple[int, ...] = (5, 6)
    max_collected: int = 8_000_000
    min_evidence: float = 15.0
    padding: int = 200
    dimensions: int = 8
    steps: int = 300
    learning_rate: float = 0.5
    weight_decay: float = 3e-6
    seed: int = 0


class SubwordBags(NamedTuple):
    """A sparse text-by-subword matrix in COO format, holding the relative frequency of each selected subword."""

    texts: int
    text: np.ndarray
    subword: np.ndarray
    share: np.ndarray

    def average(self, vectors: np.ndarray) -> np.ndarray:
        """Return the mean of the subword `vectors` for each text."""
        weighted_columns = (
            self.share * column.take(self.subword) for column in vectors.T
        )
        return np.column_stack(
            [np.bincount(self.text, values, self.texts) for values in weighted_columns]
        )

    def spread(self, text_gradients: np.ndarray, num_subwords: int) -> np.ndarray:
        """Backpropagate per-text gradients to the subwords. This is the transpose of `average`."""
        weighted_columns = (
            quantize(self.share * column.take(self.text)) for column in text_gradients.T
        )
        return np.column_stack(
            [
                np.bincount(self.subword, values, num_subwords)
                for values in weighted_columns
            ]
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: sorted hash buckets (`subwords`), their embeddings (`vectors`) and a clean/toxic softmax."""

    settings: ToxicitySettings
    subwords: np.ndarray
    vectors: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        settings: ToxicitySettings = ToxicitySettings(),
    ) -> ToxicityModel:
        """Train on the `documents` labeled 0 or 1 in `labels` (`doc_id`, `toxic`).

        Other label values, null ids and labels with no matching document are ignored, and examples are deduplicated
        by text and label. If either class is missing, all texts get the same score: near 1 if all examples are
        toxic, otherwise near 0. The result is deterministic regardless of input partitioning.
        """
        examples = _sample_training_examples(documents, labels, settings.max_rows)
        subwords = _select_predictive_subwords(examples, settings)
        encoded = _encode_examples(examples, subwords, settings)
        count_exprs = F.count_if(F.col("toxic") == 0), F.count_if(F.col("toxic") == 1)
        *class_counts, num_entries = encoded.agg(
            *count_exprs, F.sum(F.size("subwords"))
        ).first()
        with repeated_sums(
            encoded, _decode_bags_and_labels, num_entries or 0, settings.max_collected
        ) as aggregate:
            return cls.from_errors(
                partial(aggregate, _cross_entropy_gradient),
                np.array(class_counts),
                subwords,
                settings,
            )

    @classmethod
    def from_errors(
        cls,
        gradient_fn: Callable[..., np.ndarray],
        class_counts: np.ndarray,
        subwords: np.ndarray,
        settings: ToxicitySettings,
    ) -> ToxicityModel:
        """Jointly fit the embeddings and softmax layer by minimizing cross-entropy.

        `class_counts` holds the number of clean and toxic examples.
        """

        def compute_gradients(
            embeddings: np.ndarray, weights: np.ndarray, bias: np.ndarray
        ) -> list[np.ndarray]:
            # Averaging and the linear layer commute, and two columns are cheaper to average than all dimensions.
            mean_gradients = gradient_fn(embeddings @ weights, bias) / max(
                class_counts.sum(), 1
            )
            subword_gradients = mean_gradients[:-1]
            return [
                subword_gradients @ weights.T + settings.weight_decay * embeddings,
                embeddings.T @ subword_gradients + settings.weight_decay * weights,
                mean_gradients[-1],
            ]

        initial_params = (
            np.zeros((len(subwords), settings.dimensions)),
            np.random.default_rng(settings.seed).normal(size=(settings.dimensions, 2)),
            np.log(class_counts + [1e-3, 1e-6]),
        )
        return cls(
            settings,
            subwords,
            *minimize(
                compute_gradients,
                initial_params,
                settings.steps,
                settings.learning_rate,
            ),
        )

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Return the probability that each UTF-8 text is toxic."""
        hidden = build_subword_bags(texts, self.subwords, self.settings).average(
            self.vectors
        )
        return _softmax((hidden[:, :, None] * self.weights).sum(axis=1) + self.bias)[
            :, 1
        ]

    def score(self) -> Column:
        """Return the toxicity probability of `text` as a column. Text that is null or has no words is neutral."""
        return score_column(self.probabilities)

    def drop_toxic(self, documents: DataFrame, threshold: float) -> DataFrame:
        """Keep the rows that score below `threshold`. Does not trigger a shuffle."""
        return documents.filter(self.score() < threshold)


def build_subword_bags(
    texts: list[bytes], subwords: np.ndarray | None, settings: ToxicitySettings
) -> SubwordBags:
    """Build each text's bag, indexed by position in `subwords`. If that is None, keep all subwords by hash bucket."""
    words = split_words(texts, ALPHANUMERIC_TRANSLATION)
    term_ids, subword_ids = _hash_ngrams(words.terms, settings.ngram_sizes)
    word_text_ids = words.owners()
    bag_sizes = np.bincount(
        word_text_ids,
        np.bincount(term_ids, minlength=len(words.terms))[words.codes],
        len(texts),
    )
    if subwords is not None:
        is_selected = np.isin(subword_ids, subwords, kind="table")
        term_ids = term_ids[is_selected]
        subword_ids = np.searchsorted(subwords, subword_ids[is_selected])
    ngram_counts = np.bincount(term_ids, minlength=len(words.terms))
    text_term_pairs, pair_counts = np.unique(
        (word_text_ids << 32 | words.codes)[ngram_counts[words.codes] > 0],
        return_counts=True,
    )
    pair_text_ids = text_term_pairs >> 32
    pair_term_ids = text_term_pairs & 0xFFFFFFFF
    pair_idx, ngram_idx = expand_ranges(
        boundaries(ngram_counts)[pair_term_ids], ngram_counts[pair_term_ids]
    )
    cells, cell_idx = np.unique(
        pair_text_ids[pair_idx] << 32 | subword_ids[ngram_idx], return_inverse=True
    )
    frequencies = (
        np.bincount(cell_idx, pair_counts[pair_idx], len(cells))
        / (bag_sizes + settings.padding)[cells >> 32]
    )
    return SubwordBags(len(texts), cells >> 32, cells & 0xFFFFFFFF, frequencies)


def _hash_ngrams(
    terms: pa.Array, ngram_sizes: tuple[int, ...]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the term index and hash bucket of every character n-gram in each `<term>`, ordered by term."""
    marked_terms = [f"<{term}>" for term in pc.utf8_lower(terms).to_pylist()]
    term_ids = np.repeat(
        np.arange(len(marked_terms), dtype=np.int32), list(map(len, marked_terms))
    )
    code_points = np.frombuffer("".join(marked_terms).encode("utf-32-le"), "<u4")
    hashes = np.zeros(len(code_points), np.uint64)
    buckets = np.full((len(code_points), len(ngram_sizes)), -1, np.int32)
    for size in range(1, max(ngram_sizes) + 1):
        next_chars = code_points[size - 1 :]
        hashes = (hashes[: len(next_chars)] + next_chars) * _MULTIPLIER
        if size in ngram_sizes:
            valid_starts = np.flatnonzero(
                term_ids[: len(next_chars)] == term_ids[size - 1 :]
            )
            buckets[valid_starts, ngram_sizes.index(size)] = hashes[
                valid_starts
            ] >> np.uint64(64 - _BUCKET_BITS)
    return np.repeat(term_ids, (buckets >= 0).sum(axis=1)), buckets[buckets >= 0]


def _sample_training_examples(
    documents: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    valid_labels = labels.select("doc_id", F.col("toxic").cast("int")).filter(
        F.col("toxic").isin(0, 1)
    )
    sampled_labels = sample_by_hash(
        valid_labels.join(documents.select("doc_id"), "doc_id", "semi"), max_rows
    )
    examples = documents.select("doc_id", valid_utf8_text().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return materialize_as_table(examples.select("text", "toxic").distinct())


def _select_predictive_subwords(
    examples: DataFrame, settings: ToxicitySettings
) -> np.ndarray:
    """Select the hash buckets whose square-root relative frequency correlates most strongly with the label."""

    def aggregate_bucket_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Accumulate integers so that the result does not depend on summation order.
        sums = np.zeros((3, 1 << _BUCKET_BITS), np.int64)
        for batch in batches:
            for rows, texts in iter_text_batches(batch["text"], TEXT_BATCH_BYTES // 4):
                bags = build_subword_bags(texts, None, settings)
                sqrt_freq = np.ceil(np.sqrt(bags.share) * 2**16).astype(np.int64)
                for total, values in zip(
                    sums,
                    (
                        sqrt_freq,
                        sqrt_freq**2,
                        sqrt_freq * batch["toxic"][rows].to_numpy()[bags.text],
                    ),
                ):
                    np.add.at(total, bags.subword, values)
        seen_buckets = np.flatnonzero(sums[0])
        yield pa.record_batch(
            [seen_buckets, *sums[:, seen_buckets]],
            ["bucket", "roots", "squares", "in_toxic"],
        )

    num_examples, toxic_rate = examples.agg(F.count("*"), F.avg("toxic")).first()
    if toxic_rate in (None, 0, 1):
        return np.empty(0, np.int32)
    sqrt_freq_sum = F.sum("roots").cast("double")
    covariance = F.sum("in_toxic") - sqrt_freq_sum * toxic_rate
    variance_product = (
        (F.sum("squares") - sqrt_freq_sum * sqrt_freq_sum / num_examples)
        * toxic_rate
        * (1 - toxic_rate)
    )
    partial_sums = examples.mapInArrow(
        aggregate_bucket_stats, "bucket long, roots long, squares long, in_toxic long"
    )
    scores = partial_sums.groupBy("bucket").agg(
        F.try_divide(covariance * covariance, variance_product).alias("evidence")
    )
    selected_buckets = scores.filter(F.col("evidence") >= settings.min_evidence).select(
        "bucket"
    )
    return np.sort(selected_buckets.toArrow()["bucket"].to_numpy()).astype(np.int32)


def _encode_examples(
    examples: DataFrame, subwords: np.ndarray, settings: ToxicitySettings
) -> DataFrame:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in iter_text_batches(batch["text"], TEXT_BATCH_BYTES):
                bags = build_subword_bags(texts, subwords, settings)
                lengths = np.bincount(bags.text, minlength=len(texts))
                features = to_list_array(
                    bags.subword.astype(np.int32), lengths
                ), to_list_array(np.float32(bags.share), lengths)
                yield pa.record_batch(
                    [batch["toxic"][rows], *features], ["toxic", "subwords", "shares"]
                )

    encoded = examples.mapInArrow(
        encode, "toxic int, subwords array<int>, shares array<float>"
    )
    # Examples can outnumber the sampled labels only when multiple texts share a `doc_id`.
    if examples.count() > settings.max_rows:
        encoded = sample_by_hash(encoded, settings.max_rows)
    return materialize_as_table(encoded)


def _decode_bags_and_labels(table: pa.Table) -> tuple[SubwordBags, np.ndarray]:
    text_ids = np.repeat(
        np.arange(len(table)), pc.list_value_length(table["subwords"]).to_numpy()
    )
    subword_ids, frequencies = (
        pc.list_flatten(table[name]).to_numpy() for name in ("subwords", "shares")
    )
    return (
        SubwordBags(len(table), text_ids, subword_ids.astype(np.intp), frequencies),
        table["toxic"].to_numpy(),
    )


def _cross_entropy_gradient(
    examples: tuple[SubwordBags, np.ndarray], logits: np.ndarray, bias: np.ndarray
) -> np.ndarray:
    """Return the gradient of the summed cross-entropy: a row for each subword's `logits`, then one for `bias`."""
    bags, labels = examples
    error = _softmax(bags.average(logits) + bias) - np.eye(2)[labels]
    return np.vstack([bags.spread(error, len(logits)), quantize(error).sum(axis=0)])


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
