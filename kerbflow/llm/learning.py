"""What the text classifiers share: bounded training samples, the optimiser, and scoring whole tables."""

from __future__ import annotations

import math
import operator
import pickle
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.llm.batches import iter_text_batches
from kerbflow.llm.spans import valid_utf8_text
from kerbflow.runtime import PreserializedFunction, exempt_libraries_from_gc

TEXT_BATCH_BYTES = 1 << 20

_QUANTIZATION_STEP = 2.0**-36
_TASK_FACTOR = 4
_MAX_COLLECTED_SUMS = 32

Parameters = Sequence[np.ndarray]


def sample_by_hash(rows: DataFrame, max_rows: int) -> DataFrame:
    """The `max_rows` rows with the lowest hashes: a uniform sample that does not depend on partitioning."""
    return rows.orderBy(F.xxhash64(*rows.columns)).limit(max_rows)


def quantize(values: np.ndarray, quantum: float = _QUANTIZATION_STEP) -> np.ndarray:
    """Round to multiples of a power of two, which add up alike in any order while the sum is under 2**53 of them."""
    return np.rint(values / quantum) * quantum


@contextmanager
def repeated_sums(
    table: DataFrame,
    prepare: Callable[[pa.Table], object],
    size: int,
    max_collected: int,
) -> Iterator[Callable[..., np.ndarray]]:
    """Gives `total(term, *arguments)`, the sum of `term(prepare(rows), *arguments)` over all rows of a stored table.

    A table whose `size` is within `max_collected` is summed on the driver, which spares a job for each call.
    A larger one stays on the executors, in tasks of a few times that size, since starting a task costs as much as
    summing that many rows.
    """
    if size <= max_collected:
        whole = prepare(table.toArrow())
        yield lambda term, *arguments: term(whole, *arguments)
        return

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"rows": [pickle.dumps(pa.table(batch))]})

    tasks = max(2, math.ceil(size / (_TASK_FACTOR * max_collected)))
    packed = table.repartition(tasks).mapInArrow(pack, "rows binary")
    blocks = packed.rdd.map(lambda row: prepare(pickle.loads(row.rows))).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    code_of = cache(lambda term: PreserializedFunction(partial(_sum_blocks, term)))

    def total(term: Callable[..., np.ndarray], *arguments: object) -> np.ndarray:
        sum_blocks = code_of(term)
        sums = blocks.mapPartitions(
            lambda partition: [sum_blocks(arguments, partition)]
        )
        return (
            sums.treeReduce(operator.add)
            if tasks > _MAX_COLLECTED_SUMS
            else sum(sums.collect())
        )

    try:
        yield total
    finally:
        blocks.unpersist()


def _sum_blocks(
    term: Callable[..., np.ndarray], arguments: Sequence, blocks: Iterator
) -> np.ndarray:
    exempt_libraries_from_gc()
    return sum(term(block, *arguments) for block in blocks)


def minimize(
    gradients: Callable[..., Parameters], start: Parameters, steps: int, rate: float
) -> list[np.ndarray]:
    """Adam (Kingma and Ba 2015), with a rate that falls evenly to zero."""
    values = [np.array(value, float) for value in start]
    moments = [np.zeros((2, *value.shape)) for value in values]
    for step in range(1, steps + 1):
        pace = (
            rate * (1 - (step - 1) / steps) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        )
        for value, moment, gradient in zip(
            values, moments, gradients(*values), strict=True
        ):
            moment[0] += 0.1 * (gradient - moment[0])
            moment[1] += 0.01 * (gradient**2 - moment[1])
            value -= pace * moment[0] / (np.sqrt(moment[1]) + 1e-12)
    return values


def score_column(score_texts: Callable[[list[bytes]], np.ndarray]) -> Column:
    """Applies a model to each row's whole text, a bounded amount of text at a time."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    [],
                    *(
                        score_texts(piece)
                        for _, piece in iter_text_batches(texts, TEXT_BATCH_BYTES)
                    ),
                ]
            )
        )

    return score(valid_utf8_text())
