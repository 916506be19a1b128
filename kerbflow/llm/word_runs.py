"""Compute digests of candidate duplicate word n-grams ("runs"), regardless of line boundaries.

Hashing every n-gram would produce one digest per word in the corpus. Instead, each n-gram is first assigned an
anchor: the minimum hash of its half-length shingles (winnowing; Schleimer et al. 2003). Identical n-grams have the
same anchor and adjacent n-grams usually share one, so there are few anchors to count. Digests are computed only for
n-grams whose anchor occurs more than once, which introduces no false negatives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbflow.llm.spans import nfkc_casefold, normalize
from kerbflow.runtime import materialize_as_table

# Indexed by code point. There are no whitespace characters above U+3000.
_IS_WORD_CHAR = np.array(
    [not chr(code_point).isspace() for code_point in range(0x3002)]
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_ROWS_PER_BATCH = 1 << 16

_Columns = tuple[np.ndarray, ...]


class _TokenizedText(NamedTuple):
    """A text with its code points and the start and end offsets of its words."""

    text: str
    points: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, text: str) -> _TokenizedText:
        """Tokenize on whitespace, matching `str.split`."""
        padded = np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4")
        in_word = _IS_WORD_CHAR.take(padded, mode="clip")
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        return cls(text, padded[1:-1], boundaries[::2], boundaries[1::2])

    @classmethod
    def normalized(cls, text: str, word_count: int) -> _TokenizedText:
        """Normalize and tokenize. Words split by normalization are rejoined with NULs to preserve `word_count`."""
        tokens = cls.of(nfkc_casefold(text))
        if len(tokens.starts) == word_count:
            return tokens
        return cls.of(
            " ".join(normalize(word).replace(" ", "\0") for word in text.split())
        )

    def rough_hashes(self) -> np.ndarray:
        """Return a cheap hash of each word. Collisions only cause extra digests to be computed."""
        first, middle, last = self.points[
            [self.starts, (self.starts + self.ends) >> 1, self.ends - 1]
        ].astype(np.int64)
        return (
            first << 45 ^ middle << 27 ^ last << 9 ^ (self.ends - self.starts)
        ).view(np.uint64)


def run_digests(
    texts_df: DataFrame, removed_spans_df: DataFrame, run_words: int
) -> DataFrame:
    """Return the `key`, `rank`, `start`, `end` and `digest` of candidate duplicate n-grams of `run_words` words.

    The candidates include every n-gram with a non-overlapping duplicate. `texts_df` has `key`, `rank` and `text`.
    N-grams fully covered by `removed_spans_df` (`key`, `start`, `end`) are skipped, so duplicate documents add no
    anchors or digests.
    """
    with_spans_df = texts_df.drop("rank").join(
        _ranges_by_key(removed_spans_df), "key", "left"
    )
    anchors_df = materialize_as_table(
        _flat_map_texts(
            with_spans_df,
            partial(_find_anchor_ranges, run_words),
            "start int, end int, anchor bigint",
        )
    )
    # Text with a short repeat period has one anchor throughout, so a single long range can contain a duplicate.
    is_repeated = (F.count("*") > 1) | (
        F.max(F.col("end") - F.col("start")) > run_words
    )
    repeated_df = (
        anchors_df.groupBy("anchor")
        .agg(is_repeated.alias("recurs"))
        .filter("recurs")
        .drop("recurs")
    )
    repeated_df = materialize_as_table(repeated_df)
    candidates_df = materialize_as_table(
        _ranges_by_key(anchors_df.join(repeated_df, "anchor", "semi"))
    )
    return _flat_map_texts(
        texts_df.join(candidates_df, "key"),
        partial(_compute_digests, run_words),
        "start int, end int, digest binary",
    )


def _ranges_by_key(ranges_df: DataFrame) -> DataFrame:
    return ranges_df.groupBy("key").agg(
        F.flatten(F.collect_set(F.array("start", "end"))).alias("ranges")
    )


def _flat_map_texts(
    df: DataFrame, func: Callable[[str, np.ndarray], _Columns | None], schema_ddl: str
) -> DataFrame:
    """Flat-map `func` over `text` and `ranges`, replacing them with the `schema_ddl` columns in bounded batches."""
    base_schema = df.drop("text", "ranges").schema
    new_schema = StructType.fromDDL(schema_ddl)
    arrow_types = to_arrow_schema(new_schema).types

    def build_batch(
        batch: pa.RecordBatch, results: dict[int, _Columns]
    ) -> pa.RecordBatch:
        indices = np.repeat(
            list(results), [len(arrays[0]) for arrays in results.values()]
        )
        new_cols = [
            pa.array(np.concatenate(parts), dtype)
            for parts, dtype in zip(zip(*results.values()), arrow_types)
        ]
        return pa.record_batch(
            [*batch.select(base_schema.names).take(indices).columns, *new_cols],
            base_schema.names + new_schema.names,
        )

    def flat_map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results, buffered_rows = {}, 0
            for row_index, (text, ranges) in enumerate(
                zip(batch["text"], batch["ranges"])
            ):
                bounds = (
                    ranges.values.to_numpy()
                    if ranges.is_valid
                    else np.empty(0, np.int32)
                )
                if arrays := func(text.as_py(), bounds.reshape(-1, 2)):
                    results[row_index] = arrays
                    buffered_rows += len(arrays[0])
                if buffered_rows >= _ROWS_PER_BATCH:
                    yield build_batch(batch, results)
                    results, buffered_rows = {}, 0
            if buffered_rows:
                yield build_batch(batch, results)

    return df.mapInArrow(flat_map_batches, StructType([*base_schema, *new_schema]))


def _find_anchor_ranges(
    run_words: int, text: str, removed_spans: np.ndarray
) -> _Columns | None:
    """Return (start, end, anchor) for ranges of consecutive n-grams sharing an anchor, indexed by first word."""
    starts = _TokenizedText.of(text).starts
    if len(starts) < run_words:
        return None
    shingle_size = (run_words + 1) // 2
    multipliers = np.cumprod(np.full(shingle_size, _HASH_MULTIPLIER))
    shingle_hashes = np.correlate(
        _TokenizedText.normalized(text, len(starts)).rough_hashes(), multipliers
    )
    anchors = _sliding_minimum(shingle_hashes, run_words - shingle_size + 1).view(
        np.int64
    )
    is_removed = _sliding_minimum(
        _coverage_mask(np.searchsorted(starts, removed_spans), len(starts)), run_words
    )
    change_points = (
        np.flatnonzero(
            (anchors[1:] != anchors[:-1]) | (is_removed[1:] != is_removed[:-1])
        )
        + 1
    )
    bounds = np.concatenate([[0], change_points, [len(anchors)]])
    retained_indices = np.flatnonzero(~is_removed[bounds[:-1]])
    return (
        bounds[retained_indices],
        bounds[retained_indices + 1],
        anchors[bounds[retained_indices]],
    )


def _compute_digests(
    run_words: int, text: str, candidate_ranges: np.ndarray
) -> _Columns:
    """Return each candidate n-gram's span and 128-bit digest. Spans include trailing whitespace on the same line."""
    tokens = _TokenizedText.of(text)
    first = np.flatnonzero(_coverage_mask(candidate_ranges, len(tokens.starts)))
    last = first + run_words - 1
    line_ends = np.append(np.flatnonzero(tokens.points == ord("\n")), len(text))
    next_starts = np.append(tokens.starts[1:], len(text))
    ends = np.minimum(
        next_starts[last], line_ends[np.searchsorted(line_ends, tokens.ends[last])]
    )
    normalized = _TokenizedText.normalized(text, len(tokens.starts))
    encoded = " ".join(normalized.text.split()).encode()
    separators = np.concatenate(
        [
            [-1],
            np.flatnonzero(np.frombuffer(encoded, np.uint8) == ord(" ")),
            [len(encoded)],
        ]
    )
    byte_spans = map(
        slice, (separators[first] + 1).tolist(), separators[last + 1].tolist()
    )
    return (
        tokens.starts[first],
        ends,
        np.array(
            [xxhash.xxh3_128_digest(encoded[span]) for span in byte_spans], object
        ),
    )


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    """Compute the sliding-window minimum by repeatedly doubling the window up to `window_size`."""
    current_size = 1
    while step := min(current_size, window_size - current_size):
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values


def _coverage_mask(ranges: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length `size` marking the positions inside any of the half-open `ranges`."""
    covered = np.zeros(size, bool)
    for start, end in ranges.tolist():
        covered[start:end] = True
    return covered
