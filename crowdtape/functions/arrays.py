"""Helpers for array expressions and for avoiding repeated evaluation of expensive expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(values: Column, func: Callable[[Column], Column] = lambda x: x) -> Column:
    """Sum `func` over the elements of an array, returning 0 for an empty array."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + func(x))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. In higher-order functions Spark would re-evaluate it per use."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def optimizer_barrier(value: Column) -> Column:
    """Wrap `value` in a generator so the optimizer can't inline it into downstream filters and projections."""
    return F.explode(F.array(value))
