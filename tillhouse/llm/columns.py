"""Column expressions for per-document text and arrays, all evaluated natively in the JVM."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    greatest,
    lit,
    log2,
    make_valid_utf8,
    sequence,
    size,
    struct,
    transform,
    translate,
    when,
)


def text_or_empty() -> Column:
    """Return ``text``, replacing null with an empty string and malformed UTF-8 with U+FFFD.

    Spark accepts arbitrary bytes as a string, but Arrow rejects malformed UTF-8 and Spark's own
    functions count its characters inconsistently.
    """
    return coalesce(make_valid_utf8("text"), lit(""))


def pack_row_struct(df: DataFrame) -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return struct(df["*"]).alias("row")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    Spark re-evaluates an expression inside a lambda for every element, even if it was defined as a
    separate column, which is quadratic on long arrays. A lambda argument is only looked up.
    """
    return transform(array(value), lambda x: func(x))[0]


def array_indices(values: Column) -> Column:
    """Return an array's zero-based indices. Unlike ``sequence``, this handles empty arrays."""
    return transform(values, lambda _, index: index)


def array_sum(values: Column) -> Column:
    """Return the sum of an integer array as a long."""
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive scan with an associative ``combine`` (e.g. sum) in log n passes."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = call_function("shiftleft", lit(1), level)
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(initial: Column) -> Column:
        last_level = log2(greatest(size(initial), lit(1))).cast("int")
        return aggregate(sequence(lit(0), last_level), initial, scan_step)

    return evaluate_once(values, scan)
