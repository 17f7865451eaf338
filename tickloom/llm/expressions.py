"""Built-in expressions whose cost stays near linear in the length of a text."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat,
    floor,
    get,
    length,
    lit,
    log2,
    sequence,
    size,
    struct,
    substring,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once even if a lambda uses it for every element."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """The running ``combine`` of an array, by doubling: appending to one would be quadratic."""

    def widen(partial: Column, power: Column) -> Column:
        reach = F.pow(2, power).cast("int")

        def reach_back(value: Column, at: Column) -> Column:
            return when(at < reach, value).otherwise(
                combine(get(partial, at - reach), value)
            )

        return transform(partial, reach_back)

    def scan(bound: Column) -> Column:
        return aggregate(sequence(lit(0), floor(log2(size(bound) + 1))), bound, widen)

    return let(values, scan)


def splice(text: Column, cuts: Column) -> Column:
    """The bytes of ``text`` with each of the ``cuts`` replaced.

    A cut has a ``start`` and an ``end`` in bytes, and a string to ``insert``. Cuts are in order and
    do not overlap. Byte offsets are found at once, where a character offset takes a walk.
    """

    def join(bound: Column) -> Column:
        data, edits = bound["data"], bound["cuts"]

        def kept_before(at: Column, stop: Column) -> Column:
            start = coalesce(get(edits, at - 1)["end"], lit(0))
            return substring(data, start + 1, stop - start).cast("string")

        pieces = transform(
            edits, lambda cut, at: concat(kept_before(at, cut["start"]), cut["insert"])
        )
        return concat(array_join(pieces, ""), kept_before(size(edits), length(data)))

    return let(
        struct(text.cast("binary").alias("data"), cuts.alias("cuts")), join
    ).cast("binary")
