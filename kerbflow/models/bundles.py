"""Dictionary-encode binned features into bundles that share one byte per row and one histogram.

Many features have low cardinality or are correlated, such as an hour and its sine. The encoding is lossless: each
code represents one observed combination of bins, and a feature that fits no existing bundle gets its own byte.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

MAX_CODES = 256

_SAMPLE_ROWS = 20_000


class BundleLookup(NamedTuple):
    """A feature's bundle index and the mapping from that bundle's codes to the feature's bins."""

    bundle: int
    bins: np.ndarray

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """Return the feature's bin index for each row."""
        table = self.bins.tobytes().ljust(MAX_CODES)
        return np.frombuffer(bytearray(codes[self.bundle]).translate(table), np.uint8)


def bundle(
    bins: np.ndarray, max_codes: int = MAX_CODES
) -> tuple[np.ndarray, tuple[BundleLookup, ...]]:
    """Return one row of codes per bundle and a lookup for each feature.

    Each feature is greedily assigned to the bundle whose cardinality grows by the smallest factor.
    """
    codes: list[np.ndarray] = []
    sizes: list[int] = []
    lookups: dict[int, BundleLookup] = {}
    for feature in np.argsort(
        [-_count_distinct(values) for values in bins], kind="stable"
    ):
        pairs = [_pack_pair(bundle_codes, bins[feature]) for bundle_codes in codes]
        joint_sizes = list(map(_count_distinct, pairs))
        candidates = [
            index for index, size in enumerate(joint_sizes) if size <= max_codes
        ]
        target = min(
            candidates,
            key=lambda index: joint_sizes[index] / sizes[index],
            default=len(codes),
        )
        values = [*pairs, bins[feature]][target]
        is_present = np.bincount(values) > 0
        old_codes, feature_bins = np.divmod(np.flatnonzero(is_present), 1 << 8)
        codes[target : target + 1] = [
            (is_present.cumsum() - 1).astype(np.uint8).take(values)
        ]
        sizes[target : target + 1] = [len(feature_bins)]
        lookups |= {
            other: BundleLookup(target, old.bins[old_codes])
            for other, old in lookups.items()
            if old.bundle == target
        }
        lookups[feature] = BundleLookup(target, feature_bins.astype(np.uint8))
    return np.array(codes), tuple(lookups[feature] for feature in range(len(bins)))


def order_rows_for_bundling(bins: np.ndarray) -> np.ndarray:
    """Return a row order in which contiguous blocks need few bundles.

    The sort key is the feature that minimizes the conditional cardinality of the others.
    """
    sample = bins[:, :: bins.shape[1] // _SAMPLE_ROWS + 1].copy()
    costs = [
        np.log(
            [
                _count_distinct(pairs) / _count_distinct(key)
                for pairs in _pack_pair(key, sample)
            ]
        ).sum()
        for key in sample
    ]
    return np.argsort(bins[np.argmin(costs)], kind="stable")


def _pack_pair(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    return high.astype(np.uint16) << 8 | low


def _count_distinct(values: np.ndarray) -> int:
    return np.count_nonzero(np.bincount(values))
