"""A positional inverted index for phrase and proximity search over a corpus.

The index is partitioned by document, as in search engines: each row is a shard that holds the postings for
a few megabytes of text. A very common word therefore has one short posting list per shard instead of a single
huge one, and neither building nor searching the index requires a shuffle.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.llm.batches import (
    ALPHANUMERIC_TRANSLATION,
    to_list_array,
    boundaries,
    slice_by_size,
    expand_ranges,
    split_words,
    run_start_mask,
    iter_text_batches,
    to_utf8_bytes,
)
from kerbflow.llm.corpus import KEY_TYPE, select_key_and_text, text_or_empty
from kerbflow.operators.ranking import with_prefix_sums
from kerbflow.runtime import materialize_as_table

SHARD_BYTES = 4 << 20
QUERY_BLOCK_BYTES = 4 << 20

# `postings` concatenates each term's word positions within the shard, delta-encoded as 32-bit integers.
_INDEX_SCHEMA = f"keys array<{KEY_TYPE}>, word_counts array<bigint>, terms array<string>, frequencies array<int>, postings binary"
_MATCH_SCHEMA = f"key {KEY_TYPE}, item_id string, start long, end long, exact boolean"
# Keep row groups small: each shard is a large row, and readers load a whole row group at a time.
_SMALL_ROW_GROUPS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}
_CANDIDATE_BATCH_SIZE = 1 << 20
_POSITION_BITS = 32
_NO_WORD = -1


def build_index(
    documents: DataFrame, path: str, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Index every word in `documents`, write the index to a new `path`, and return the stored index."""

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in iter_text_batches(batch["text"], shard_bytes):
                yield _build_index_shard(batch["key"][rows], texts)

    shards = select_key_and_text(documents).mapInArrow(build_shards, _INDEX_SCHEMA)
    shards.write.options(**_SMALL_ROW_GROUPS).parquet(path, compression="zstd")
    return read_index(documents.sparkSession, path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read an index written by `build_index`."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(path)


def word_counts(index: DataFrame) -> DataFrame:
    """Return the `key` and `n_words` of every indexed document."""
    return index.select(F.inline(F.arrays_zip("keys", "word_counts"))).toDF(
        "key", "n_words"
    )


def find_phrases(
    index: DataFrame,
    items: DataFrame,
    window_words: int,
    slop: int = 0,
    block_bytes: int = QUERY_BLOCK_BYTES,
) -> DataFrame:
    """Search for windows of `items` (`item_id`, `text`), returning `key`, string `item_id`, `start`, `end`, `exact`.

    A window is `window_words` consecutive words of an item, or the whole item if it is shorter. It matches at
    any occurrence of its first word if the rest follow in order with at most `slop` intervening words in total;
    the match is `exact` if there are none. Spans are zero-based word offsets in the document, with `end` exclusive,
    and cover one match or several overlapping ones. Items without words match nothing.

    Items are broadcast in blocks of `block_bytes` plus at most one item, and the index is scanned once per block.
    """
    if window_words < 1 or slop < 0:
        raise ValueError("window_words must be positive and slack must not be negative")
    distinct_items = items.select(
        F.col("item_id").cast("string"), text_or_empty().alias("text")
    ).distinct()
    with_sizes = distinct_items.withColumn(
        "bytes", F.octet_length(F.concat_ws(" ", "item_id", "text")).cast("long")
    )
    with_offsets = materialize_as_table(
        with_prefix_sums(with_sizes, ["item_id", "text"], before="bytes")
    )
    block_count = (
        math.floor((with_offsets.agg(F.max("before")).first()[0] or 0) / block_bytes)
        + 1
    )
    block_id = F.floor(F.col("before") / block_bytes)
    block_matches = [
        _search_block(index, with_offsets.filter(block_id == block), window_words, slop)
        for block in range(block_count)
    ]
    return reduce(DataFrame.union, block_matches)


def _build_index_shard(keys: pa.Array, texts: list[bytes]) -> pa.RecordBatch:
    words = split_words(texts, ALPHANUMERIC_TRANSLATION)
    sorted_entries = np.sort(
        words.codes << _POSITION_BITS | np.arange(len(words.codes))
    )
    frequencies = np.bincount(words.codes, minlength=len(words.terms)).astype(np.int32)
    arrays = {
        "keys": keys,
        "word_counts": words.counts,
        "terms": words.terms.cast(pa.string()),
    }
    columns = {
        name: to_list_array(values, [len(values)])
        for name, values in {**arrays, "frequencies": frequencies}.items()
    }
    postings = (
        np.diff(sorted_entries.astype(np.int32), prepend=0).astype("<i4").tobytes()
    )
    return pa.record_batch({**columns, "postings": pa.array([postings], pa.binary())})


def _search_block(
    index: DataFrame, items: DataFrame, window_words: int, slop: int
) -> DataFrame:
    """Search for one block of items, materializing the matches so that only one block is in memory at a time."""
    broadcast_items = index.sparkSession.sparkContext.broadcast(
        items.select("item_id", "text").toArrow()
    )

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = _QueryWindows.of(broadcast_items.value, window_words)
        for batch in batches:
            for row in range(batch.num_rows):
                shard = _IndexShard(batch.slice(row, 1))
                for matches in shard.search(windows, slop):
                    yield from _merge_item_spans(shard, windows, *matches)

    matches = materialize_as_table(index.mapInArrow(search_shards, _MATCH_SCHEMA))
    broadcast_items.destroy()
    return matches


@dataclass(frozen=True)
class _QueryWindows:
    """Distinct query windows, as rows of `codes` that index into `terms`, and the items containing each window."""

    terms: pa.Array
    codes: np.ndarray
    item_ids: pa.Array
    holders: np.ndarray
    holder_bounds: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, window_words: int) -> _QueryWindows:
        words = split_words(to_utf8_bytes(items["text"]), ALPHANUMERIC_TRANSLATION)
        lengths = np.minimum(words.counts, window_words)
        item, start = expand_ranges(
            boundaries(words.counts)[:-1],
            np.where(lengths, words.counts - lengths + 1, 0),
        )
        codes = np.full((len(item), window_words), _NO_WORD, np.int32)
        for offset in range(window_words):
            in_bounds = offset < lengths[item]
            codes[in_bounds, offset] = words.codes[start[in_bounds] + offset]
        codes, window = np.unique(codes, axis=0, return_inverse=True)
        window, item_indices = np.divmod(
            np.unique(window.ravel() * len(items) + item), max(len(items), 1)
        )
        bounds = boundaries(np.bincount(window, minlength=len(codes)))
        return cls(
            words.terms.cast(pa.string()),
            codes,
            items["item_id"].combine_chunks(),
            item_indices,
            bounds,
        )


class _IndexShard:
    """One row of the index, decoded for searching."""

    def __init__(self, row: pa.RecordBatch):
        self.keys = row["keys"].flatten()
        self.terms = row["terms"].flatten()
        self.document_bounds = boundaries(row["word_counts"].flatten().to_numpy())
        self.frequencies = row["frequencies"].flatten().to_numpy()
        self.list_bounds = boundaries(self.frequencies)
        self.positions = np.cumsum(
            np.frombuffer(row["postings"][0].as_py(), "<i4"), dtype=np.int64
        )
        entries = (
            np.repeat(np.arange(len(self.terms)), self.frequencies) << _POSITION_BITS
            | self.positions
        )
        self._entries = np.append(entries, np.iinfo(np.int64).max)

    def document_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.document_bounds, positions, "right") - 1

    def next_position(self, terms: np.ndarray, min_positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after `min_positions`, or a past-the-end sentinel if none exists."""
        base = terms.astype(np.int64) << _POSITION_BITS
        return np.minimum(
            self._entries[np.searchsorted(self._entries, base + min_positions)] - base,
            1 << _POSITION_BITS,
        )

    def search(
        self, windows: _QueryWindows, slop: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the window, start and end of every match, processing candidates in bounded batches."""
        shard_codes = (
            pc.index_in(windows.terms, self.terms).fill_null(_NO_WORD).to_numpy()
        )
        candidate_windows = np.flatnonzero(
            np.append(shard_codes != _NO_WORD, True)[windows.codes].all(axis=1)
        )
        terms = np.append(shard_codes, _NO_WORD)[windows.codes[candidate_windows]]
        frequencies = np.append(self.frequencies, np.iinfo(np.int32).max)[terms]
        rarest_first = np.argsort(frequencies, axis=1)
        for rows in slice_by_size(
            frequencies.min(axis=1) * (slop + 1), _CANDIDATE_BATCH_SIZE
        ):
            window, start = self._intersect(terms[rows], rarest_first[rows], slop)
            end = self._follow(terms[rows], window, start)
            within_slop = (
                end - start <= (terms[rows] != _NO_WORD).sum(axis=1)[window] + slop
            )
            is_match = within_slop & (
                self.document_at(start) == self.document_at(end - 1)
            )
            yield candidate_windows[rows][window[is_match]], start[is_match], end[
                is_match
            ]

    def _intersect(
        self, terms: np.ndarray, rarest_first: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find candidate starts by intersecting each window's offset-adjusted posting lists, shortest first."""
        anchors = terms[np.arange(len(terms)), rarest_first[:, 0]]
        window, posting = expand_ranges(
            self.list_bounds[anchors], self.frequencies[anchors]
        )
        starts = (self.positions[posting] - rarest_first[window, 0])[
            :, None
        ] - np.arange(slop + 1)
        candidates = np.unique(
            ((window[:, None] << _POSITION_BITS) + starts)[starts >= 0]
        )
        window, start = np.divmod(candidates, 1 << _POSITION_BITS)
        for offsets in rarest_first.T:
            offset = offsets[window]
            term = terms[window, offset]
            gap = self.next_position(term, start + offset) - start - offset
            is_candidate = (term == _NO_WORD) | (gap <= np.where(offset, slop, 0))
            window = window[is_candidate]
            start = start[is_candidate]
        return window, start

    def _follow(
        self, terms: np.ndarray, window: np.ndarray, start: np.ndarray
    ) -> np.ndarray:
        """Return each window's exclusive end position after greedily matching its words in order."""
        end = start
        for column in terms.T:
            end = np.where(
                column[window] == _NO_WORD,
                end,
                self.next_position(column[window], end) + 1,
            )
        return end


def _merge_item_spans(
    shard: _IndexShard,
    windows: _QueryWindows,
    window: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Map matches to the items containing their windows, and merge overlapping spans per item and `exact` flag."""
    is_exact = end - start == (windows.codes[window] != _NO_WORD).sum(axis=1)
    item_counts = windows.holder_bounds[window + 1] - windows.holder_bounds[window]
    for rows in slice_by_size(item_counts, _CANDIDATE_BATCH_SIZE):
        match, item_offset = expand_ranges(
            windows.holder_bounds[window[rows]], item_counts[rows]
        )
        match += rows.start
        item = windows.holders[item_offset]
        group_key = (2 * item + is_exact[match]) << _POSITION_BITS
        order = np.argsort(group_key + start[match])
        match = match[order]
        item = item[order]
        group_key = group_key[order]
        running_max_end = np.maximum.accumulate(group_key + end[match]) - group_key
        span_starts = np.flatnonzero(
            run_start_mask(group_key) | (start[match] >= np.roll(running_max_end, 1))
        )
        document = shard.document_at(start[match[span_starts]])
        yield pa.record_batch(
            {
                "key": shard.keys.take(document),
                "item_id": windows.item_ids.take(item[span_starts]),
                "start": start[match[span_starts]] - shard.document_bounds[document],
                "end": np.maximum.reduceat(running_max_end, span_starts)
                - shard.document_bounds[document],
                "exact": is_exact[match[span_starts]],
            }
        )
