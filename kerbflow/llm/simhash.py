"""Near-duplicate document detection with SimHash (Charikar 2002) and a pivot-based distance index.

Each distinct fingerprint is mapped to a vector of Hamming distances to 33 pivot fingerprints. By the triangle
inequality, the difference in any coordinate is a lower bound on the distance between two fingerprints, so pairs
whose largest coordinate difference exceeds the threshold are pruned, and only the rest are compared bit by bit.

Pivot filtering alone still has to check every pair. Here the pivots lie on a path from all zeros to all
ones, two bits at a time, so the distances also provide blocking keys: a flipped bit changes only one of the
32 steps (differences between adjacent coordinates). When the steps are split into `max_distance + 1` bands,
two fingerprints within the threshold must therefore agree on a whole band. Each row is hashed into one cell
(bucket) per band, and an oversized cell is split again on its remaining steps.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.llm import linking
from kerbflow.llm.batches import to_utf8_bytes
from kerbflow.llm.corpus import document_key, select_one_row_per_key, text_or_empty
from kerbflow.runtime import materialize_as_table

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
# Bit masks with the lowest 0, 2, 4, ... 64 bits set, as signed 64-bit integers.
PIVOTS = (*((1 << bits) - 1 for bits in range(0, 64, 2)), -1)

_STEPS = len(PIVOTS) - 1
_SHINGLE_BATCH_SIZE = 1 << 15


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, hex `fingerprint` and `component_id`, the smallest id in its connected component.

    Fingerprints are linked if they differ in at most `max_distance` bits. Texts without words have fingerprint zero
    and are linked like any other. `component_id` is null only if all ids in the component are null.
    """
    return _assign_canonical_documents(documents, shingle_words, max_distance).select(
        "key.doc_id",
        F.lower(F.lpad(F.hex("node"), 16, "0")).alias("fingerprint"),
        F.col("first.key.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per component of `find_near_duplicate_groups`: the one with the smallest `doc_id`."""
    grouped = _assign_canonical_documents(documents, shingle_words, max_distance)
    return select_one_row_per_key(
        documents, grouped.filter(F.col("key") == F.col("first.key"))
    )


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's signed 64-bit SimHash: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lower-cased. A text with too few words forms a single shingle.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(value, shingle_words) for value in to_utf8_bytes(texts)],
            pa.int64(),
        )

    return simhash(text)


def build_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE, slice_rows: int = 1024
) -> DataFrame:
    """Build edges with the same connected components as the graph of all pairs within `max_distance`.

    `node` must hold distinct fingerprints. `slice_rows` limits the size of the cells that tasks search;
    it does not affect the components.
    """
    if not 0 <= max_distance < _STEPS:
        raise ValueError(f"max_distance must be from 0 to {_STEPS - 1}")
    distances = F.array(
        *(
            F.bit_count(F.col("node").bitwiseXOR(F.lit(pivot).cast("long")))
            for pivot in PIVOTS
        )
    )
    pivot_index = fingerprints.select(
        F.lit(0).alias("group"),
        "node",
        distances.cast("array<tinyint>").alias("distances"),
        F.sequence(F.lit(0), F.lit(_STEPS - 1))
        .cast("array<tinyint>")
        .alias("open_steps"),
    )
    assign_cells = partial(_assign_to_cells, hands=max_distance + 1)
    cells = linking.split_oversized_groups(
        assign_cells(pivot_index), assign_cells, max_distance + 1, slice_rows
    ).select("group", "node", "distances")
    return linking.links_within_groups(
        cells, partial(_find_similar_pairs, max_distance=max_distance)
    )


def _assign_canonical_documents(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's `key`, its fingerprint as `node`, and its component's canonical document as `first`."""
    fingerprints = materialize_as_table(
        documents.select(
            document_key().alias("key"),
            fingerprint(text_or_empty(), shingle_words).alias("node"),
        )
    )
    sort_key = F.struct(F.col("key.doc_id").isNull().alias("unnamed"), "key")
    nodes = materialize_as_table(
        fingerprints.groupBy("node").agg(F.min(sort_key).alias("first"))
    )
    components = linking.connected_components(
        build_fingerprint_edges(nodes, max_distance)
    )
    return fingerprints.join(
        materialize_as_table(
            linking.propagate_component_min(nodes, components, "first")
        ),
        "node",
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED)),
        "<u8",
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def _assign_to_cells(rows: DataFrame, hands: int) -> DataFrame:
    """Split `open_steps` into `hands` bands and assign each row to one cell per band, keyed by its band values."""
    exploded = rows.withColumn(
        "hand", F.explode(F.sequence(F.lit(0), F.lit(hands - 1)))
    )
    band_steps = F.filter("open_steps", lambda _, index: index % hands == F.col("hand"))
    remaining_steps = F.filter(
        "open_steps", lambda _, index: index % hands != F.col("hand")
    )
    band_values = F.transform(
        band_steps, lambda step: F.get("distances", step + 1) - F.get("distances", step)
    )
    cells = exploded.select(
        F.xxhash64("group", "hand", band_values).alias("group"),
        "node",
        "distances",
        remaining_steps.alias("open_steps"),
    )
    return cells.withColumns(
        {"indexed": F.lit(True), "divisible": F.size("open_steps") >= hands}
    )


def _find_similar_pairs(
    cells: pa.RecordBatch, max_distance: int
) -> Iterator[linking.Edges]:
    """Scan each cell by distance to the first pivot, prune with the other pivots, and verify the remaining pairs."""
    distances = cells["distances"].flatten().to_numpy().reshape(-1, len(PIVOTS))
    order = np.lexsort((distances[:, 0], cells["group"].to_numpy()))
    distances = distances[order]
    cell_ids = cells["group"].to_numpy()[order]
    nodes = cells["node"].to_numpy()[order]
    left, offset = np.arange(len(nodes) - 1), 1
    while len(left):
        left = left[
            (cell_ids[left + offset] == cell_ids[left])
            & (distances[left + offset, 0] - distances[left, 0] <= max_distance)
        ]
        candidates = left[
            np.abs(distances[left + offset] - distances[left]).max(axis=1)
            <= max_distance
        ]
        first = nodes[candidates]
        second = nodes[candidates + offset]
        is_match = np.bitwise_count((first ^ second).view(np.uint64)) <= max_distance
        yield first[is_match], second[is_match]
        offset += 1
        left = left[left + offset < len(nodes)]
