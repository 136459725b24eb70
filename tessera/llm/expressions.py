"""Building blocks for column expressions over arrays."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: White space that parts words: the space and the control characters from tab to carriage return.
SPACES = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is worked out once per row.

    A plain column that an array function mentions may be worked out again for
    every element; the variable of an array function is not.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words_of(text: Column) -> Column:
    """The words of a text, in order."""
    return F.filter(F.split(text, SPACES), lambda w: w != "")


def running(values: Column, zero: Column, step: Callable[[Column, Column], Column]) -> Column:
    """The states before each of ``values`` and after the last, from ``zero`` on by ``step``.

    An array is copied whenever it grows, so the states are collected in
    blocks; the time then grows little faster than the number of values.
    """
    none = F.slice(F.array(zero), 1, 0)

    def add(so_far: Column, value: Column) -> Column:
        return F.struct(step(so_far["state"], value).alias("state"), F.array_append(so_far["out"], so_far["state"]).alias("out"))

    def add_block(so_far: Column, block: Column) -> Column:
        done = F.aggregate(block, F.struct(so_far["state"].alias("state"), none.alias("out")), add)
        return let(done, lambda d: F.struct(d["state"].alias("state"), F.array_append(so_far["out"], d["out"]).alias("out")))

    start = F.struct(zero.alias("state"), F.slice(F.array(none), 1, 0).alias("out"))
    end = lambda so_far: F.array_append(F.flatten(so_far["out"]), so_far["state"])
    return F.aggregate(in_blocks(values), start, add_block, end)


def in_blocks(values: Column, size: int = 128) -> Column:
    """An array cut into arrays of at most ``size`` values, the last of which may be empty."""
    numbers = lambda every: F.sequence(F.lit(0), F.floor(F.size(every) / size).cast("int"))
    return let(values, lambda every: F.transform(numbers(every), lambda i: F.slice(every, i * size + 1, F.lit(size))))
