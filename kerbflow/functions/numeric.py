"""Rounding, scaling and other numeric helpers shared across reports."""

from __future__ import annotations

import json
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

SCORE_PLACES = 4


def round_even(value: Column, places: int) -> Column:
    """Round half to even after floating-point scaling, as NumPy does; `bround` rounds the decimal representation."""
    scale = float(10**places)
    return F.rint(value * scale) / scale


def to_fixed_point(value: Column, places: int = SCORE_PLACES) -> Column:
    """Convert a value to a fixed-point integer scaled by `10**places`."""
    return F.rint(value * float(10**places)).cast("long")


def exact_sum(column: str, places: int = SCORE_PLACES) -> Column:
    """Sum pre-rounded values as fixed-point integers, so the result is independent of row order."""
    return F.sum(to_fixed_point(F.col(column), places)) / float(10**places)


def exact_mean(column: str, places: int = SCORE_PLACES) -> Column:
    """Average pre-rounded values. As with `exact_sum`, the result is independent of row order."""
    return F.try_divide(
        F.sum(to_fixed_point(F.col(column), places)),
        F.count(column) * float(10**places),
    )


def share(condition: Column) -> Column:
    """Return an aggregate for the fraction of rows where `condition` is true, ignoring nulls."""
    return F.avg(condition.cast("double"))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either operand is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def clip(value: Column, low: float, high: float) -> Column:
    """Clamp a value to [low, high]. Unlike `least` and `greatest`, this preserves nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def min_max_scale(value: Column, low: Column, high: Column) -> Column:
    """Scale a value from [low, high] to [0, 1]; a zero-width range gives 0."""
    return (value - low) / (high - low + 1e-9)


def sum_columns(terms: Iterable[Column]) -> Column:
    """Sum column expressions from left to right."""
    return reduce(operator.add, terms)


def numeric_array_literal(values: Iterable[float], element_type: str) -> Column:
    """Build an array literal that is sent to the JVM in one call, regardless of its length."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")
