"""Sums of doubles that don't depend on the order of the rows, whatever the size of the values.

A number is kept in parts that are added separately: decimals hold those below
1e12 (to 18 places) and those below 1e26 exactly, so one huge value neither ends a
job nor blurs the small ones. What is larger still counts as infinite.
"""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

FINE, COARSE = "decimal(38,18)", "decimal(38,4)"
FINE_BELOW, COARSE_BELOW = 1e12, 1e26


def parts(x: Column) -> Column:
    """A double in parts; null counts as zero."""
    size = F.abs(x)
    return F.struct(
        F.when(size < FINE_BELOW, x).otherwise(0.0).cast(FINE).alias("fine"),
        F.when((size >= FINE_BELOW) & (size < COARSE_BELOW), x).otherwise(0.0).cast(COARSE).alias("coarse"),
        F.when(size >= COARSE_BELOW, x * F.lit(float("inf"))).otherwise(0.0).alias("rest"),
    )


def _each(part) -> Column:
    types = {"fine": FINE, "coarse": COARSE, "rest": "double"}
    return F.struct(*[part(name).cast(kind).alias(name) for name, kind in types.items()])


def total(x: Column, window: WindowSpec | None = None) -> Column:
    """The sum of numbers in parts, as an aggregate or over a window."""
    return _each(lambda part: F.sum(x[part]) if window is None else F.sum(x[part]).over(window))


def plus(x: Column, y: Column) -> Column:
    """The sum of two numbers in parts; a missing one counts as zero."""
    return _each(lambda part: F.coalesce(x[part], F.lit(0)) + F.coalesce(y[part], F.lit(0)))


def minus(x: Column, y: Column) -> Column:
    return _each(lambda part: x[part] - y[part])


def _small(x: Column) -> Column:
    return (x["coarse"] == 0) & (x["rest"] == 0)


def value(x: Column) -> Column:
    """A number in parts as the nearest double."""
    large = (x["fine"].cast(COARSE) + x["coarse"]).cast("double") + x["rest"]
    return F.when(_small(x), x["fine"].cast("double")).otherwise(large)


def rounded(x: Column, digits: int = 2) -> Column:
    """A number in parts rounded half to even, as a double; ties are decided exactly."""
    return F.when(_small(x), F.bround(x["fine"], digits).cast("double")).otherwise(value(x))
