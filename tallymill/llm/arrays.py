"""Helpers for array column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, lit, sequence, transform, when


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Inside a lambda, Spark would re-evaluate it at every reference."""
    return transform(array(value), lambda x: body(x))[0]


def array_range(start: Column | int, stop: Column, step: int = 1) -> Column:
    """Return Python's `range(start, stop, step)` as an array. Unlike Spark's `sequence`, it can be empty."""
    start = lit(start)
    return when(stop > start, sequence(start, stop - 1, lit(step))).otherwise(
        array().cast("array<int>")
    )
