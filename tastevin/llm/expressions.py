"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sqrt,
    transform,
)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark would otherwise re-evaluate the expression for every element when a higher-order array
    function references it.
    """
    return transform(F.array(value), lambda bound: func(bound))[0]


def or_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def split_on_whitespace(text: Column | str) -> Column:
    """Split text on ASCII whitespace. Null yields an empty array."""
    return regexp_extract_all(or_empty(text), lit(r"\S+"), 0)


def exclusive_scan(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute an exclusive prefix scan of a non-empty integer array with ``combine``, from 0.

    An array of length n is aggregated in chunks of about sqrt(n) elements to avoid quadratic cost
    on long arrays.
    """

    def fold(array: Column, initial: Column) -> Column:
        return aggregate(array, initial, combine)

    def scan_in_chunks(items: Column, chunk_size: Column) -> Column:
        starts = sequence(lit(1), size(items), chunk_size)
        totals = transform(
            starts, lambda start: fold(F.slice(items, start, chunk_size), lit(0))
        )

        def fold_prefix(chunk_totals: Column, i: Column) -> Column:
            carry = fold(F.slice(chunk_totals, 1, (i / chunk_size).cast("int")), lit(0))
            return fold(F.slice(items, i - i % chunk_size + 1, i % chunk_size), carry)

        return bind(
            totals, lambda sums: transform(items, lambda _, i: fold_prefix(sums, i))
        )

    return bind(
        values, lambda items: scan_in_chunks(items, ceil(sqrt(size(items))).cast("int"))
    )
