"""A text quality classifier trained by positive-unlabelled (PU) learning, with trusted texts as the positives.

The unlabelled corpus is a mixture of positive (high-quality) and negative texts. Given the class prior, the
fraction of positives, the unlabelled loss minus the prior times the loss on positives is an unbiased estimate of
the negative risk. Overfitting drives that estimate below zero, so it is clamped at zero (Kiryo et al. 2017).

The prior is estimated first. Nearly all texts in the top score bins of a positive-versus-unlabelled classifier are
positive, so the prior is the ratio of the unlabelled and positive fractions in those bins (Garg et al. 2021).
"""

from __future__ import annotations

import string
from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.llm.batches import (
    to_list_array,
    split_words,
    run_start_mask,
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

_PROSE_MARKS = ".,;:'\"()-?"
# Character classes. The fraction of a text in each class is a signal.
CHARACTER_KINDS = {
    "upper_case": string.ascii_uppercase,
    "digits": string.digits,
    "blanks": " \t",
    "line_breaks": "\n",
    "prose_marks": _PROSE_MARKS,
    "symbols": "".join(char for char in string.punctuation if char not in _PROSE_MARKS),
}
SIGNALS = (
    *CHARACTER_KINDS,
    "letterless_words",
    "stuttered_words",
    "repeated_pairs",
    "repeated_lines",
    "brevity",
)

_BYTE_CLASS_TABLE = np.array(
    [[chr(byte) in chars for chars in CHARACTER_KINDS.values()] for byte in range(256)],
    np.int64,
)
_SCORE_BINS = 1000
# Products of quantized values sum without rounding error, so the sums do not depend on partitioning.
_FEATURE_QUANTIZATION_STEP = 2.0**-10
_SCORE_QUANTIZATION_STEP = 2.0**-20

# Maps model weights to the mean of a per-row term over all unlabelled rows.
CorpusMean = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class QualitySettings:
    """Training settings for the quality model.

    Weights are fitted on at most `max_rows` trusted documents and on all unlabelled ones, which stay on the
    executors if they exceed `max_rows`. The class prior is estimated from all documents unless `prior` is set.
    """

    max_rows: int = 50_000
    prior: float | None = None
    steps: int = 400
    learning_rate: float = 0.1
    weight_decay: float = 1e-3


@dataclass(frozen=True)
class QualityModel:
    """A linear model over each signal's deviation above and below `usual`, its median in the trusted texts."""

    usual: np.ndarray
    weights: np.ndarray
    prior: float

    @classmethod
    def fit(
        cls,
        trusted: DataFrame,
        unlabelled: DataFrame,
        settings: QualitySettings = QualitySettings(),
    ) -> QualityModel:
        """Fit the model on two materialized tables of `signals`, as returned by `materialize_signals`.

        Rows are not deduplicated. If either table is empty, every text with words scores the prior, which
        defaults to 1. The fitted model does not depend on how the rows are partitioned.
        """
        positives = _sample_signals(trusted, settings.max_rows)
        n_rows = unlabelled.count()
        prior = settings.prior
        if not (len(positives) and n_rows):
            return cls._constant(
                np.zeros((1, len(SIGNALS))), 1.0 if prior is None else prior
            )
        initial_model = cls._constant(positives, 0.5)

        def extract_features(table: pa.Table) -> np.ndarray:
            return quantize(
                initial_model._deviations(_as_matrix(table["signals"])),
                _FEATURE_QUANTIZATION_STEP,
            )

        with repeated_sums(
            unlabelled.select("signals"), extract_features, n_rows, settings.max_rows
        ) as sum_rows:
            if prior is None:
                ranker = cls.telling_apart(
                    positives,
                    lambda weights: sum_rows(_logistic_gradient_term, weights) / n_rows,
                    settings,
                )
                prior = estimate_prior(
                    ranker._histogram(trusted), ranker._histogram(unlabelled)
                )
            return cls.from_signals(
                positives,
                lambda weights: sum_rows(_score_sum_and_gradient, weights) / n_rows,
                prior,
                settings,
            )

    @classmethod
    def telling_apart(
        cls,
        positives: np.ndarray,
        unlabelled_grad: CorpusMean,
        settings: QualitySettings,
    ) -> QualityModel:
        """Fit a positive-versus-unlabelled logistic model, which ranks texts by quality but is not calibrated."""
        model = cls._constant(positives, 0.5)
        pos_features = model._deviations(positives)

        def compute_gradients(weights: np.ndarray) -> list[np.ndarray]:
            pos_grad = (
                (_sigmoid(pos_features @ weights) - 1)
                @ pos_features
                / len(pos_features)
            )
            return [
                pos_grad
                + unlabelled_grad(weights)
                + _weight_decay_gradient(weights, settings)
            ]

        (weights,) = minimize(
            compute_gradients, [model.weights], settings.steps, settings.learning_rate
        )
        return replace(model, weights=weights)

    @classmethod
    def from_signals(
        cls,
        positives: np.ndarray,
        unlabelled: CorpusMean,
        prior: float,
        settings: QualitySettings,
    ) -> QualityModel:
        """Fit the model by minimising the non-negative PU risk under the sigmoid loss."""
        model = cls._constant(positives, prior)
        pos_features = model._deviations(positives)

        def compute_gradients(weights: np.ndarray) -> list[np.ndarray]:
            return [
                non_negative_risk(weights, pos_features, unlabelled, prior)[1]
                + _weight_decay_gradient(weights, settings)
            ]

        (weights,) = minimize(
            compute_gradients, [model.weights], settings.steps, settings.learning_rate
        )
        return replace(model, weights=weights)

    def probabilities(self, signals: np.ndarray) -> np.ndarray:
        """Return a score from 0 to 1 for each row of signals."""
        has_words = signals[:, SIGNALS.index("brevity")] < 1
        return has_words * _sigmoid(
            (self._deviations(signals) * self.weights).sum(axis=1)
        )

    def score(self) -> Column:
        """Score the `text` column. A null, empty or blank text scores 0."""
        return score_column(
            lambda texts: self.probabilities(compute_text_signals(texts))
        )

    def score_signals(self) -> Column:
        """Compute the same score from the output of `materialize_signals`, without reading the text again."""

        @F.arrow_udf("double")
        def score(signals: pa.Array) -> pa.Array:
            return pa.array(self.probabilities(_as_matrix(signals)))

        return score("signals")

    @classmethod
    def _constant(cls, positives: np.ndarray, prior: float) -> QualityModel:
        log_odds = np.log(max(prior, 1e-6) / max(1 - prior, 1e-6))
        return cls(
            np.median(positives, axis=0),
            np.append(np.zeros(2 * len(SIGNALS)), log_odds),
            prior,
        )

    def _deviations(self, signals: np.ndarray) -> np.ndarray:
        deviation = 10.0 * (np.sqrt(signals) - np.sqrt(self.usual))
        return np.column_stack(
            [np.maximum(deviation, 0), np.maximum(-deviation, 0), np.ones(len(signals))]
        )

    def _histogram(self, df: DataFrame) -> np.ndarray:
        counts = dict(
            df.groupBy(F.floor(self.score_signals() * _SCORE_BINS)).count().collect()
        )
        return np.array(
            [counts.get(score_bin, 0) for score_bin in range(_SCORE_BINS + 1)]
        )


def materialize_signals(documents: DataFrame) -> DataFrame:
    """Materialize a table of each row's `doc_id` and the `signals` computed from its full text."""

    @F.arrow_udf("array<float>")
    def compute_signals(texts: pa.Array) -> pa.Array:
        values = np.concatenate(
            [
                [],
                *(
                    compute_text_signals(batch).ravel()
                    for _, batch in iter_text_batches(texts, TEXT_BATCH_BYTES)
                ),
            ]
        )
        return to_list_array(values.astype(np.float32), [len(SIGNALS)] * len(texts))

    return materialize_as_table(
        documents.select("doc_id", compute_signals(valid_utf8_text()).alias("signals"))
    )


def compute_text_signals(texts: list[bytes]) -> np.ndarray:
    """Compute the `SIGNALS` of UTF-8 texts. All are ratios from 0 to 1, and none depends on a language's vocabulary."""
    byte_counts = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts]
    )
    char_ratios = (
        byte_counts
        @ _BYTE_CLASS_TABLE
        / np.maximum(byte_counts.sum(axis=1, keepdims=True), 1)
    )
    words = split_words(texts)
    word_rows = words.owners()
    has_no_letters = ~pc.match_substring_regex(words.terms, r"\pL").to_numpy(
        zero_copy_only=False
    )
    bigram_ends = np.flatnonzero(~run_start_mask(word_rows))
    first = words.codes[bigram_ends - 1]
    second = words.codes[bigram_ends]
    n_bigram_codes = max(len(words.terms), 1) ** 2
    bigram_keys = np.sort(
        word_rows[bigram_ends] * n_bigram_codes + first * len(words.terms) + second
    )
    duplicate_bigram_rows = bigram_keys[~run_start_mask(bigram_keys)] // n_bigram_codes
    flagged_rows = (
        word_rows[has_no_letters[words.codes]],
        word_rows[bigram_ends[first == second]],
        duplicate_bigram_rows,
    )
    word_ratios = [
        np.bincount(rows, minlength=len(texts)) / np.maximum(words.counts, 1)
        for rows in flagged_rows
    ]
    repeated_lines = [
        1 - len(set(lines)) / len(lines)
        for lines in (text.split(b"\n") for text in texts)
    ]
    return np.column_stack(
        [char_ratios, *word_ratios, repeated_lines, 1 / (1 + words.counts)]
    ).astype(np.float32)


def non_negative_risk(
    weights: np.ndarray,
    pos_features: np.ndarray,
    unlabelled: np.ndarray | CorpusMean,
    prior: float,
) -> tuple[float, np.ndarray]:
    """Return the PU risk and its gradient, or a corrective gradient if the negative-class risk is below zero.

    `unlabelled` is either a feature matrix or a callable that returns the mean score followed by its gradient.
    """

    def mean_score_and_gradient(features: np.ndarray) -> np.ndarray:
        scores = _sigmoid(features @ weights)
        return np.append(
            scores.mean(), scores * (1 - scores) @ features / len(features)
        )

    pos_terms = mean_score_and_gradient(pos_features)
    neg_terms = (
        unlabelled(weights)
        if callable(unlabelled)
        else mean_score_and_gradient(unlabelled)
    ) - prior * pos_terms
    pos_score = pos_terms[0]
    pos_grad = pos_terms[1:]
    neg_risk = neg_terms[0]
    neg_grad = neg_terms[1:]
    return prior * (1 - pos_score) + max(neg_risk, 0), (
        neg_grad - prior * pos_grad if neg_risk >= 0 else -neg_grad
    )


def estimate_prior(trusted: np.ndarray, unlabelled: np.ndarray) -> float:
    """Estimate the prior as the tail ratio of two score histograms, at the threshold minimising its upper bound."""
    pos_tail, unlabelled_tail = (
        np.cumsum(counts[::-1]) / counts.sum() for counts in (trusted, unlabelled)
    )
    pos_tail, unlabelled_tail = pos_tail[pos_tail > 0], unlabelled_tail[pos_tail > 0]
    error_bound = sum(
        np.sqrt(np.log(40) / (2 * counts.sum())) for counts in (trusted, unlabelled)
    )
    best_bin = np.argmin((unlabelled_tail + error_bound) / pos_tail)
    return float(min(unlabelled_tail[best_bin] / pos_tail[best_bin], 1.0))


def _logistic_gradient_term(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return quantize(_sigmoid(features @ weights), _SCORE_QUANTIZATION_STEP) @ features


def _score_sum_and_gradient(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the sum of the row scores, followed by its gradient."""
    scores = quantize(_sigmoid(features @ weights), _SCORE_QUANTIZATION_STEP)
    return np.append(
        scores.sum(),
        quantize(scores * (1 - scores), _SCORE_QUANTIZATION_STEP) @ features,
    )


def _sample_signals(df: DataFrame, max_rows: int) -> np.ndarray:
    return _as_matrix(
        sample_by_hash(df.select("doc_id", "signals"), max_rows).toArrow()["signals"]
    )


def _as_matrix(signals: pa.Array) -> np.ndarray:
    return pc.list_flatten(signals).to_numpy().reshape(-1, len(SIGNALS))


def _weight_decay_gradient(
    weights: np.ndarray, settings: QualitySettings
) -> np.ndarray:
    return settings.weight_decay * np.append(weights[:-1], 0)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
