"""Link near-duplicate lines by word-level edit distance, using a partition-based similarity join.

A line is allowed one edit per `words_per_edit` words and is split into one more segment than its edit limit, so at
least one segment is left unchanged. Segments use only a few widths and start at multiples of their width. A line
therefore probes the index with about one n-gram per word, regardless of its edit limit.

Near-duplicates and lines that quote the same passage share many buckets, so buckets with the same lines are merged.
Candidate pairs are generated only inside tasks, and are verified only if they are not yet connected and contain
nearly the same words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.llm import line_buckets, linking
from kerbflow.llm.batches import (
    HASH_MULTIPLIER,
    slice_by_size,
    expand_ranges,
    make_range_hasher,
    memoize,
    run_start_mask,
    iter_text_batches,
)
from kerbflow.llm.edit_distance import sequence_distance
from kerbflow.llm.line_buckets import BucketEntries, BucketIndexSpec, LineBatch
from kerbflow.runtime import materialize_as_table

# Thai, Lao, Myanmar, Khmer, kana and CJK ideographs, which are written without spaces between words.
_UNSPACED_SCRIPT_PATTERN = re.compile(r"([฀-໿က-႟ក-៿぀-ヿ㐀-鿿\U00020000-\U0003ffff])")
_BLANK, _ALONE = 1, 2
# No code point at or above this value is whitespace or a single-character word.
_MAX_CODE_POINT = 0x40000
_USUAL_WORDS = 1024
_SKETCH_BITS = 10
# Comparing sketches is much faster than comparing lines, so a task can process larger slices.
_SLICE_FACTOR = 8
_PAIR_BATCH_SIZE = 1 << 14
_PIECE_BYTES = 1 << 17


def tokenize_line(line: str) -> list[str]:
    """Split a line on whitespace, treating each character of an unspaced script as a separate word."""
    return (
        line if line.isascii() else " ".join(_UNSPACED_SCRIPT_PATTERN.split(line))
    ).split()


def segment_hashes(
    lines: Sequence[str], words_per_edit: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each probe n-gram's hash, its line index, and whether it is an indexed segment."""
    return enter_runs(LineBatch.of(lines), words_per_edit)[:3]


def enter_runs(lines: LineBatch, words_per_edit: int) -> BucketEntries:
    """Build a bucket entry for each probe n-gram of each line. Line sizes are measured in words."""
    word_hashes, word_counts = _hash_words(lines)
    probes = [
        (_usual_runs if count < _USUAL_WORDS else _probe_ranges)(count, words_per_edit)
        for count in word_counts.tolist()
    ]
    line_idx = np.repeat(np.arange(len(probes)), list(map(len, probes)))
    start, stop, indexed = np.concatenate([np.empty((0, 3), np.int32), *probes]).T
    offsets = (word_counts.cumsum() - word_counts).take(line_idx)
    return BucketEntries(
        make_range_hasher(word_hashes)(offsets + start, offsets + stop),
        line_idx,
        indexed > 0,
        word_counts,
    )


def add_word_edit_edges(
    nodes: DataFrame, edges: DataFrame, words_per_edit: int, slice_rows: int = 256
) -> DataFrame:
    """Return edges with the same connected components as `edges` plus all line pairs within the edit limit.

    `nodes` is a materialized table of `node` and `line`. A large candidate group is first linked within each
    slice, with one representative line replicated to every slice. Slices are compared with each other only if
    the group still spans multiple components.
    """
    find_edges = partial(_link_similar_lines, words_per_edit=words_per_edit)
    members = _build_candidate_groups(nodes, words_per_edit)
    groups = (
        members.groupBy("group")
        .agg(F.count("*").alias("lines"), F.min("node").alias("leader"))
        .filter("lines > 1")
    )
    groups = materialize_as_table(
        groups.withColumn(
            "slices", F.ceil(F.col("lines") / (_SLICE_FACTOR * slice_rows))
        )
    )
    large_groups = groups.filter("slices > 1")
    salted = members.join(groups, "group").select(
        "group", "node", F.pmod(F.xxhash64("node"), "slices").alias("slice")
    )
    representatives = large_groups.select(
        "group", "leader", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
    )
    sliced = salted.union(representatives).select(
        F.xxhash64("group", "slice").alias("group"), "node", F.col("node").alias("root")
    )
    edges = edges.unionByName(
        linking.links_within_groups(sliced.join(nodes, "node"), find_edges)
    )
    if large_groups.isEmpty():
        return edges

    components = linking.connected_components(edges)
    member_roots = members.join(large_groups.select("group", "slices"), "group").join(
        components, "node", "left"
    )
    member_roots = materialize_as_table(
        member_roots.withColumn("root", F.coalesce("root", "node"))
    )
    disconnected = (
        member_roots.groupBy("group")
        .agg((F.min("root") != F.max("root")).alias("mixed"))
        .filter("mixed")
    )
    slice_pairs = linking.expand_slice_pairs(
        member_roots.join(
            materialize_as_table(disconnected.drop("mixed")), "group"
        ).join(nodes, "node")
    )
    return linking.links_within_groups(slice_pairs, find_edges).unionByName(
        components.toDF("source", "target")
    )


def _build_candidate_groups(nodes: DataFrame, words_per_edit: int) -> DataFrame:
    """Return a materialized table of `group` and `node` in which any two lines within the edit limit share a group.

    Buckets with the same minimum and maximum node hash are merged. This can add candidate pairs but never drops any.
    """
    index_spec = BucketIndexSpec(
        partial(enter_runs, words_per_edit=words_per_edit), entries_per_word=1
    )
    collisions = line_buckets.find_colliding_entries(
        nodes.select("node", "line"), index_spec
    )
    members = materialize_as_table(
        collisions.selectExpr("`group`", "id AS node", "indexed", "size AS words")
    )
    node_hash = F.xxhash64("node")
    indexed_word_count = F.when(F.col("indexed"), F.col("words"))
    buckets = members.groupBy("group").agg(
        F.xxhash64(F.min(node_hash), F.max(node_hash)).alias("pool"),
        F.min(indexed_word_count).alias("shortest"),
        F.max(indexed_word_count + F.floor(indexed_word_count / words_per_edit)).alias(
            "longest"
        ),
    )
    candidates = members.join(materialize_as_table(buckets), "group").filter(
        "words BETWEEN shortest AND longest"
    )
    return materialize_as_table(
        candidates.select(F.col("pool").alias("group"), "node").distinct()
    )


def _probe_ranges(count: int, words_per_edit: int) -> np.ndarray:
    """Return a (start, stop, is_segment) row for each probe n-gram of a line with `count` words."""
    # The edit limit of this line, and the lowest edit limit of any shorter line that could match it.
    max_edits = count // words_per_edit
    min_edits = max(count // (words_per_edit + 1), 1)
    max_width, min_width = (
        edits * words_per_edit // (edits + 1) for edits in (max_edits, min_edits)
    )
    ranges = [np.empty((0, 3), np.int32)]
    for width in range(min_width, max_width + 1):
        starts = np.arange(count - width + 1, dtype=np.int32)
        # At least one unchanged segment is preceded by no more edits than segments, which bounds how far it can shift.
        starts = starts[
            starts <= np.minimum(starts // max(width - 1, 1), max_edits) * (width + 1)
        ]
        is_segment = (
            (width == max_width) & (starts % width == 0) & (starts <= max_edits * width)
        )
        ranges.append(np.column_stack([starts, starts + width, is_segment]))
    return np.concatenate(ranges)


def _character_kinds() -> np.ndarray:
    """Build a lookup table that classifies each code point as whitespace, a single-character word, or neither."""
    characters = (
        np.arange(_MAX_CODE_POINT + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    kinds = np.zeros(len(characters), np.uint8)
    for kind, pattern in (
        (_BLANK, r"\s"),
        (_ALONE, _UNSPACED_SCRIPT_PATTERN.pattern.strip("()")),
    ):
        for run in re.finditer(f"{pattern}+", characters):
            kinds[slice(*run.span())] = kind
    return kinds


_usual_runs = memoize(_probe_ranges)
_kept_kinds = memoize(_character_kinds)


def _hash_words(lines: LineBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return a hash for every word (split as in `tokenize_line`) and the word count of each line."""
    kinds = _kept_kinds().take(lines.codes, mode="clip")
    is_boundary = np.ones(len(kinds) + 1, bool)
    is_boundary[1:-1] = kinds[1:] | kinds[:-1] > 0
    is_word_char = kinds != _BLANK
    starts = np.flatnonzero(is_word_char & is_boundary[:-1])
    stops = np.flatnonzero(is_word_char & is_boundary[1:]) + 1
    # Add the length to distinguish words that differ only in trailing NULs, which do not affect a polynomial hash.
    hashes = lines.hash_of(starts, stops) + (stops - starts)
    return hashes, np.diff(np.searchsorted(starts, lines.starts), append=len(starts))


def _word_sketches(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each line's word count and a bitmap sketch in which each word toggles one bit.

    Each occurrence of a repeated word is hashed to a bit independently.
    """
    word_counts = np.zeros(len(lines), np.int64)
    sketches = np.zeros((len(lines), 1 << _SKETCH_BITS - 6), np.uint64)
    for rows, texts in iter_text_batches(lines, _PIECE_BYTES):
        hashes, word_counts[rows] = _hash_words(
            LineBatch.of([text.decode() for text in texts])
        )
        line_idx = np.repeat(np.arange(len(texts)), word_counts[rows])
        word_keys = np.sort(line_idx << 32 | hashes & 0xFFFFFFFF)
        positions = np.arange(len(hashes))
        occurrence_idx = positions - np.maximum.accumulate(
            positions * run_start_mask(word_keys)
        )
        mixed_hashes = (word_keys << 32 | occurrence_idx).view(
            np.uint64
        ) * HASH_MULTIPLIER
        bit_idx = (
            mixed_hashes ^ mixed_hashes >> 32
        ) * HASH_MULTIPLIER >> 64 - _SKETCH_BITS
        flat_idx = line_idx * sketches.shape[1] + (bit_idx >> 6).view(np.int64)
        np.bitwise_xor.at(
            sketches[rows].reshape(-1), flat_idx, np.uint64(1) << (bit_idx & 63)
        )
    return word_counts, sketches


def _candidate_matches(
    word_counts: np.ndarray,
    sketches: np.ndarray,
    edit_limits: np.ndarray,
    window_starts: np.ndarray,
    roots: np.ndarray,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield line indices in order, each with its candidate matches sorted by estimated distance.

    Candidates are earlier lines in other components that pass the sketch filter.
    """
    # XOR-folding a sketch can only hide differences, so it safely prunes most pairs at a quarter of the cost.
    folded = np.bitwise_xor.reduce(
        sketches.reshape(len(sketches), -1, 4), axis=1
    ).T.copy()
    candidate_counts = np.arange(len(word_counts)) - window_starts
    for rows in slice_by_size(candidate_counts, _PAIR_BATCH_SIZE):
        row, candidate = expand_ranges(window_starts[rows], candidate_counts[rows])
        row += rows.start
        # A substitution flips at most two bits. An insertion or deletion flips one and changes the length by one.
        length_diff = word_counts[row] - word_counts[candidate]
        thresholds = 2 * edit_limits[candidate]
        lower_bounds = sum(
            (
                np.bitwise_count(part.take(row) ^ part.take(candidate))
                for part in folded
            ),
            length_diff,
        )
        remaining = np.flatnonzero(
            (lower_bounds <= thresholds) & (roots[row] != roots[candidate])
        )
        row, candidate = row[remaining], candidate[remaining]
        distances = (
            np.bitwise_count(sketches.take(row, 0) ^ sketches.take(candidate, 0)).sum(
                1, np.int64
            )
            + length_diff[remaining]
        )
        selected = np.flatnonzero(distances <= thresholds[remaining])
        selected = selected[
            np.argsort(row[selected] << 32 | distances[selected], kind="stable")
        ]
        row, candidate = row[selected], candidate[selected]
        starts = np.flatnonzero(run_start_mask(row)).tolist()
        yield from zip(
            row[starts].tolist(),
            (candidate[start:stop] for start, stop in zip(starts, [*starts[1:], None])),
        )


def _link_similar_lines(
    batch: pa.RecordBatch, words_per_edit: int
) -> Iterator[linking.Edges]:
    """Link each line to the components of matching lines of equal or shorter length in its group.

    Candidates are verified in order of estimated distance.
    """
    word_counts, sketches = _word_sketches(batch["line"])
    group_ids = batch["group"].to_numpy()
    order = np.lexsort((word_counts, group_ids))
    word_counts = word_counts[order]
    sketches = sketches[order]
    lines = batch["line"].take(order)
    roots = batch["root"].to_numpy()[order]
    edit_limits = word_counts // words_per_edit
    group_offsets = np.cumsum(run_start_mask(group_ids)) << 32
    window_starts = np.searchsorted(
        group_offsets + word_counts + edit_limits, group_offsets + word_counts
    )
    edges = []
    for row, candidates in _candidate_matches(
        word_counts, sketches, edit_limits, window_starts, roots
    ):
        words = tokenize_line(lines[row].as_py())
        window_roots = roots[window_starts[row] : row + 1]
        while len(candidates):
            candidate = candidates[0]
            candidates = candidates[1:]
            if (
                roots[candidate] != roots[row]
                and sequence_distance(tokenize_line(lines[candidate].as_py()), words)
                <= edit_limits[candidate]
            ):
                edges.append((roots[row], roots[candidate]))
                window_roots[window_roots == roots[row]] = roots[candidate]
                candidates = candidates[roots[candidates] != roots[row]]
    yield tuple(np.array(edges, np.int64).reshape(-1, 2).T)
