"""Column expressions shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once.

    Inside the lambdas of array functions an expression is evaluated anew for
    every element, which makes linear work quadratic; a bound value is not.
    """
    return F.transform(F.array(value), body)[0]


def running(values: Column, combine: Callable[[Column, Column], Column], block: int = 256) -> Column:
    """``combine`` of the first element, the first two and so on, for an array of ints; zero comes before the first.

    Appending to an array copies it.  Results are therefore gathered in blocks,
    which keeps the work nearly linear in the length of the array.
    """
    def extended(state: Column, value: Column) -> Column:
        return let(combine(state["last"], value), lambda last: F.struct(
            last.alias("last"), F.concat(state["all"], F.array(last)).alias("all")))

    def joined(state: Column, part: Column) -> Column:
        own = F.aggregate(part, F.struct(state["last"].alias("last"), F.array().cast("array<int>").alias("all")), extended)
        return let(own, lambda own: F.struct(own["last"].alias("last"), F.concat(state["all"], F.array(own["all"])).alias("all")))

    def in_blocks(values: Column) -> Column:
        parts = F.transform(F.sequence(F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(block)),
                            lambda first: F.slice(values, first, F.lit(block)))
        empty = F.struct(F.lit(0).alias("last"), F.array().cast("array<array<int>>").alias("all"))
        return F.aggregate(parts, empty, joined, lambda state: F.flatten(state["all"]))

    return let(values, in_blocks)
