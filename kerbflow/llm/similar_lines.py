"""Near-duplicate line removal using a partition-based edit-distance similarity join.

A line is split into `max_edits + 1` segments, so at least one is unchanged by any `max_edits` edits. Segments are
indexed by line length and segment number, and every line probes the indexes of its own and slightly smaller
lengths with the few substrings that could match a segment (Li et al. 2011, "Pass-Join"). Candidate pairs
that share an index bucket are verified by banded bit-parallel edit distance.

Two optimisations limit the cost. A first pass shuffles only substring hashes (`line_buckets`), so the text of
a line with no candidates never enters the join. An oversized bucket, such as one caused by a common template, is
split by applying the same join recursively to its lines with their shared part removed.

Replacing a word can exceed the character limit, so `word_edits` adds edges under a limit that grows with line length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.llm import line_buckets, linking, word_edits
from kerbflow.llm.batches import slice_by_size, expand_ranges, iter_text_batches
from kerbflow.llm.corpus import KEY_TYPE, document_key
from kerbflow.llm.edit_distance import MAX_EDITS, BandedVerifier
from kerbflow.llm.line_buckets import BucketEntries, BucketIndexSpec, LineBatch
from kerbflow.llm.spans import (
    remove_duplicate_spans,
    corpus_sort_key,
    valid_utf8_text,
    split_units,
)
from kerbflow.runtime import materialize_as_table

_PAIR_BATCH_SIZE = 1 << 15
_PIECE_BYTES = 1 << 21


def remove_similar_lines(
    documents: DataFrame,
    max_edits: int = 2,
    min_chars: int = 10,
    words_per_edit: int | None = None,
) -> DataFrame:
    """Keep the first line of each cluster found by `find_similar_lines` and remove the others.

    Every row is returned, with the columns described in `spans.remove_duplicate_spans`. A removed line's cluster
    is identified by the `keep_doc_id` and `keep_start` of its span.
    """
    return remove_duplicate_spans(
        documents,
        find_similar_lines(
            documents, max_edits, min_chars, words_per_edit=words_per_edit
        ),
    )


def find_similar_lines(
    documents: DataFrame,
    max_edits: int = 2,
    min_chars: int = 10,
    slice_rows: int = 256,
    words_per_edit: int | None = None,
) -> DataFrame:
    """Return each duplicate line (`key`, `start`, `end`), with the position of its cluster's first line as `original`.

    Lines are trimmed, and blank ones are ignored. Two lines are linked if they are equal, or if both have at
    least `min_chars` characters and their Levenshtein distance is at most `max_edits`; shorter lines can be within
    that distance without being similar. A cluster is a connected component, and its lines are ordered by
    `doc_id`, nulls last, then by offset. Identical rows count as one document.

    With `words_per_edit`, lines of at least `min_chars` are also linked if their word-level edit distance is at
    most one per `words_per_edit` words of the line with fewer words. That threshold is not capped.

    `slice_rows` limits the size of the buckets that tasks verify; it does not affect the result.
    """
    if not 0 <= max_edits <= MAX_EDITS:
        raise ValueError(f"max_edits must be from 0 to {MAX_EDITS}")
    if words_per_edit is not None and words_per_edit < 2:
        raise ValueError("words_per_edit must be at least 2")
    lines = _extract_candidate_lines(documents, max_edits, min_chars, words_per_edit)
    lines = materialize_as_table(
        lines.withColumn("digest", F.unhex(F.sha2("line", 256)))
    )
    distinct_lines = lines.groupBy("digest").agg(
        F.min(corpus_sort_key()).alias("original"), F.first("line").alias("line")
    )
    distinct_lines = materialize_as_table(
        distinct_lines.withColumn("node", F.monotonically_increasing_id())
    )
    strings = distinct_lines.filter(F.length("line") >= min_chars).select(
        "node", "line"
    )
    # Filter again: most of these lines matched only their exact duplicates, or only share some words with another line.
    candidates = line_buckets.find_candidate_lines(
        strings, _build_index_spec(max_edits, min_chars)
    ).select(F.col("id").alias("node"))
    edges = build_edit_distance_edges(
        materialize_as_table(strings.join(materialize_as_table(candidates), "node")),
        max_edits,
        slice_rows,
    )
    if words_per_edit is not None:
        edges = word_edits.add_word_edit_edges(
            strings, materialize_as_table(edges), words_per_edit, slice_rows
        )
    originals = linking.propagate_component_min(
        distinct_lines.drop("line"), linking.connected_components(edges), "original"
    )
    clustered = lines.drop("line").join(
        materialize_as_table(originals.drop("node")), "digest"
    )
    return clustered.filter(corpus_sort_key() != F.col("original")).drop("digest")


def build_edit_distance_edges(
    strings: DataFrame, max_edits: int, slice_rows: int = 256
) -> DataFrame:
    """Build edges with the same connected components as the graph of all pairs within `max_edits`.

    `strings` must be a materialized table of `node` and `line`.
    """

    def split_buckets(oversized: DataFrame) -> DataFrame:
        remainder = F.aggregate("cuts", F.col("line"), _remove_segment).alias("rest")
        members = oversized.join(strings, "node").select(
            "group", "node", "indexed", "surplus", "cuts", remainder
        )
        return _bucket_entries(
            _strip_common_affixes(materialize_as_table(members)), max_edits
        )

    initial_members = strings.select(
        F.lit(0).alias("group"),
        "node",
        F.explode(F.sequence(F.lit(0), F.lit(max_edits))).alias("surplus"),
        F.array().cast("array<struct<start:int,width:int>>").alias("cuts"),
        F.col("line").alias("rest"),
    )
    entries = _bucket_entries(
        initial_members.withColumn("indexed", F.col("surplus") == 0), max_edits
    )
    buckets = linking.split_oversized_groups(
        entries, split_buckets, max_edits + 1, slice_rows
    ).select("group", "node", "indexed")
    members = materialize_as_table(buckets).join(strings, "node")
    return linking.links_within_groups(
        members, partial(_find_similar_pairs, max_edits=max_edits)
    )


def enumerate_probes(max_edits: int, length_diff: int) -> list[tuple[int, int]]:
    """Return the `(segment, shift)` pairs to probe for a line that is `length_diff` characters shorter.

    The shifts are bounded because some unchanged segment has no more edits than segments on either side of it.
    """
    return [
        (segment, shift)
        for segment in range(max_edits + 1)
        for shift in range(-segment, segment + 1)
        if abs(shift - length_diff) <= max_edits - segment
    ]


def _extract_candidate_lines(
    documents: DataFrame, max_edits: int, min_chars: int, words_per_edit: int | None
) -> DataFrame:
    """Return the `key`, `start`, `end` and `line` of every line that shares an index bucket with another line."""

    def extract_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, texts in iter_text_batches(batch["text"], _PIECE_BYTES):
                records = [
                    (row, *line)
                    for row, (text, line_numbers) in enumerate(
                        zip(texts, map(set, batch["numbers"][chunk].to_pylist()))
                    )
                    for line_number, line in enumerate(
                        split_units(text.decode(), "line")
                    )
                    if line_number in line_numbers
                ]
                if records:
                    rows, starts, ends, contents = map(list, zip(*records))
                    span = {
                        "start": pa.array(starts, pa.int32()),
                        "end": pa.array(ends, pa.int32()),
                    }
                    yield pa.record_batch(
                        {
                            "key": batch["key"][chunk].take(rows),
                            **span,
                            "line": contents,
                        }
                    )

    # Hash collisions between ids are harmless: they only pass a few extra lines to the exact join.
    texts = documents.select(
        document_key().alias("key"), valid_utf8_text().alias("text")
    )
    texts = texts.withColumn("id", F.xxhash64("key"))
    candidates = line_buckets.find_candidate_lines(
        texts.select("id", "text"),
        _build_index_spec(max_edits, min_chars, words_per_edit),
    )
    candidates_by_doc = materialize_as_table(
        candidates.groupBy("id").agg(F.collect_list("number").alias("numbers"))
    )
    return texts.join(candidates_by_doc, "id").mapInArrow(
        extract_lines, f"key {KEY_TYPE}, start int, end int, line string"
    )


def _build_index_spec(
    max_edits: int, min_chars: int, words_per_edit: int | None = None
) -> BucketIndexSpec:
    """Define the character-level and optional word-level buckets that lines index or probe.

    A line shorter than `min_chars` has a single character-level bucket.
    """
    n_segments = max_edits + 1
    probes = [
        (length_diff, *probe)
        for length_diff in range(n_segments)
        for probe in enumerate_probes(max_edits, length_diff)
    ]
    length_diff, segment, shift = np.array(probes).T[..., None]

    def build_entries(lines: LineBatch) -> BucketEntries:
        lengths = lines.lengths
        is_short = lines.lengths < min_chars
        start, stop = (
            (lengths - length_diff) * boundary // n_segments + shift
            for boundary in (segment, segment + 1)
        )
        is_valid = (
            ~is_short & (lengths >= length_diff) & (start >= 0) & (stop <= lengths)
        )
        probe_idx, line_idx = np.nonzero(is_valid)
        hashes = lines.hash_of(
            (lines.starts + start)[is_valid], (lines.starts + stop)[is_valid]
        )
        hashes += ((lengths - length_diff) * n_segments + segment)[is_valid]
        short_hashes = lines.hash_of(
            lines.starts[is_short], (lines.starts + lengths)[is_short]
        )
        entries = [
            (hashes, line_idx, ((length_diff == 0) & (shift == 0))[probe_idx, 0]),
            (short_hashes, is_short.nonzero()[0], is_short[is_short]),
        ]
        if words_per_edit is not None:
            entries.append(word_edits.enter_runs(lines, words_per_edit)[:3])
        return BucketEntries(*map(np.concatenate, zip(*entries)), lengths)

    return BucketIndexSpec(build_entries, len(probes), int(words_per_edit is not None))


def _bucket_entries(members: DataFrame, max_edits: int) -> DataFrame:
    """Assign each member's remaining text (`rest`) to the buckets of strings that are `surplus` characters shorter."""
    n_segments = max_edits + 1
    probes = F.array(
        *(
            F.lit([list(probe) for probe in enumerate_probes(max_edits, length_diff)])
            for length_diff in range(n_segments)
        )
    )
    exploded = members.withColumn("length", F.length("rest")).withColumn(
        "probe", F.explode(F.get(probes, "surplus"))
    )
    segment = F.col("probe")[0]
    shift = F.col("probe")[1]
    indexed_length = (F.col("length") - F.col("surplus")).cast("long")
    start, stop = (
        F.floor(indexed_length * boundary / n_segments).cast("int") + shift
        for boundary in (segment, segment + 1)
    )
    return exploded.filter(
        (indexed_length >= 0) & (start >= 0) & (stop <= F.col("length"))
    ).select(
        F.xxhash64(
            "group", indexed_length, segment, F.substr("rest", start + 1, stop - start)
        ).alias("group"),
        "node",
        (F.col("indexed") & (shift == 0)).alias("indexed"),
        "surplus",
        F.array_append("cuts", _segment_struct(start, stop - start)).alias("cuts"),
        (indexed_length - (stop - start) >= n_segments).alias("divisible"),
    )


def _strip_common_affixes(members: DataFrame) -> DataFrame:
    """Strip the prefix and suffix common to all strings in a group, which preserves their edit distances."""
    reversed_text = F.reverse("rest")
    prefix_len = _common_prefix_length(F.min("rest"), F.max("rest"))
    suffix_len = F.least(
        _common_prefix_length(F.min(reversed_text), F.max(reversed_text)),
        F.min(F.length("rest")) - prefix_len,
    )
    affixes = materialize_as_table(
        members.groupBy("group").agg(prefix_len.alias("head"), suffix_len.alias("tail"))
    )
    affix_segments = F.array(
        _segment_struct(F.length("rest") - F.col("tail"), F.col("tail")),
        _segment_struct(F.lit(0), F.col("head")),
    )
    return members.join(affixes, "group").withColumns(
        {
            "rest": F.aggregate(affix_segments, F.col("rest"), _remove_segment),
            "cuts": F.concat("cuts", affix_segments),
        }
    )


def _common_prefix_length(first: Column, second: Column) -> Column:
    char_matches = F.zip_with(
        F.split(first, ""),
        F.split(second, ""),
        lambda left, right: left.eqNullSafe(right),
    )
    return F.least(
        F.array_position(F.array_append(char_matches, False), False) - 1,
        F.length(first),
    ).cast("int")


def _segment_struct(start: Column, width: Column) -> Column:
    return F.struct(start.alias("start"), width.alias("width"))


def _remove_segment(text: Column, segment: Column) -> Column:
    return F.overlay(text, F.lit(""), segment["start"] + 1, segment["width"])


def _find_similar_pairs(
    buckets: pa.RecordBatch, max_edits: int
) -> Iterator[linking.Edges]:
    """Verify each indexed line against the later indexed lines and all probing lines in its bucket."""
    bucket_ids = buckets["group"].to_numpy()
    nodes = buckets["node"].to_numpy()
    is_indexed = buckets["indexed"].to_numpy(zero_copy_only=False)
    verifier = BandedVerifier(buckets["line"].to_pylist(), max_edits)
    order = np.lexsort((~is_indexed, bucket_ids))
    anchors = np.flatnonzero(is_indexed[order])
    candidate_counts = (
        np.searchsorted(bucket_ids, bucket_ids[anchors], "right") - anchors - 1
    )
    for chunk in slice_by_size(candidate_counts, _PAIR_BATCH_SIZE):
        anchor_idx, candidate_idx = expand_ranges(
            anchors[chunk] + 1, candidate_counts[chunk]
        )
        shorter = order[anchors[chunk][anchor_idx]]
        longer = order[candidate_idx]
        is_match = verifier.within(shorter, longer)
        yield nodes[shorter[is_match]], nodes[longer[is_match]]
