"""Column expressions shared by the text operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)


def text() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def text_bytes() -> Column:
    """Return the `text` column as UTF-8 bytes, treating nulls as empty strings."""
    return text().cast("binary")


def row_key() -> Column:
    """Return a row key that only exact duplicates share, even if ids are null or non-unique."""
    return concat_ws(":", col("doc_id"), F.hex(xxhash64(text())))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once however often a lambda in `body` uses it."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan in O(log n) passes, doubling the stride on each pass.

    Appending to an array inside `aggregate` would copy it each time, which is O(n^2).
    """

    def apply_pass(acc: Column, level: Column) -> Column:
        stride = F.pow(lit(2), level).cast("int")
        return transform(
            acc,
            lambda x, i: when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    def scan(array: Column) -> Column:
        levels = sequence(lit(0), length(F.bin(size(array))) - 1)
        return aggregate(levels, array, apply_pass)

    return let(values, scan)
