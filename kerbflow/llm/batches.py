"""Array helpers for code that runs inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A byte translation that lower-cases A-Z and turns all ASCII but letters and digits into blanks.
ALPHANUMERIC_TRANSLATION = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_HASH_BASE = 0x9E3779B97F4A7C15
_POWER_CACHE_SIZE = 1 << 18


class TokenizedTexts(NamedTuple):
    """Several texts as one sequence of `codes` into their distinct `terms`, with the `counts` of words per text."""

    terms: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    def owners(self) -> np.ndarray:
        """For each word, the number of the text that it is from."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """The bytes of each text."""
    return texts.cast(pa.large_binary()).to_pylist()


def split_words(
    texts: Sequence[bytes], translation: bytes | None = None
) -> TokenizedTexts:
    """Split texts at ASCII white space, after translating their bytes."""
    trimmed = pa.array(
        [text.translate(translation).strip() or None for text in texts],
        pa.large_binary(),
    )
    lists = pc.ascii_split_whitespace(trimmed.view(pa.large_string()))
    encoded = lists.flatten().dictionary_encode()
    counts = pc.list_value_length(lists).fill_null(0)
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy().astype(np.int64),
        counts.to_numpy().astype(np.int64),
    )


def slice_by_size(sizes: Sequence[int] | np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a sequence into slices whose sizes add up to `limit` at most. A larger item stands alone."""
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(ends):
        stop = max(
            start + 1,
            int(np.searchsorted(ends, ends[start] - sizes[start] + limit, "right")),
        )
        yield slice(start, stop)
        start = stop


def iter_text_batches(
    texts: pa.Array, max_bytes: int
) -> Iterator[tuple[slice, list[bytes]]]:
    """Whole texts in groups of about `max_bytes`, each with the rows that it covers."""
    for rows in slice_by_size(pc.binary_length(texts).to_numpy(), max_bytes):
        yield rows, to_utf8_bytes(texts[rows])


def boundaries(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where each of several consecutive runs starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Every member of several integer ranges: the number of its range, and its value."""
    owners = np.repeat(np.arange(len(lengths)), lengths)
    return owners, np.arange(len(owners)) + (starts - boundaries(lengths)[:-1])[owners]


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """A mask of the values that differ from the one before."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def to_list_array(
    values: np.ndarray | pa.Array, lengths: Sequence[int] | np.ndarray
) -> pa.ListArray:
    """Consecutive runs of `values` as a list column."""
    return pa.ListArray.from_arrays(pa.array(boundaries(lengths), pa.int32()), values)


def memoize(function: Callable) -> Callable:
    """Like `functools.cache`, whose wrappers cannot be sent to executors that lack this package."""
    results = {}

    def recall(*arguments: int) -> object:
        if arguments not in results:
            results[arguments] = function(*arguments)
        return results[arguments]

    return recall


def make_range_hasher(
    codes: np.ndarray,
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Gives the polynomial hash of any ranges of 64-bit `codes`, from one pass of prefix sums."""
    powers, inverses = (
        _cached_powers(_POWER_CACHE_SIZE)
        if len(codes) < _POWER_CACHE_SIZE
        else _compute_powers(len(codes) + 1)
    )
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes.view(np.uint64) * powers[: len(codes)], out=sums[1:])

    def hash_of(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        hashes = (
            (sums.take(stops) - sums.take(starts))
            * inverses.take(starts)
            * HASH_MULTIPLIER
        )
        return (hashes ^ hashes >> 32).view(np.int64)

    return hash_of


def _compute_powers(count: int) -> tuple[np.ndarray, ...]:
    return tuple(
        np.full(count, base, np.uint64).cumprod()
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
    )


_cached_powers = memoize(_compute_powers)
