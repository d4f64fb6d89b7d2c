"""Array expressions that safely handle short arrays and empty ranges."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    concat,
    get,
    lit,
    reverse,
    sequence,
    transform,
    when,
)


def drop_first(values: Column | str, count: Column | int) -> Column:
    """Return the array without its first ``count`` elements."""
    return F.slice(values, count + 1, array_size(values))


def head_and_tail(values: Column | str, head: int, tail: int) -> Column:
    """Concatenate the first ``head`` and last ``tail`` elements. Overlapping elements appear twice."""
    return concat(F.slice(values, 1, head), reverse(F.slice(reverse(values), 1, tail)))


def pad_with_nulls(values: Column, length: Column) -> Column:
    """Pad a string array with nulls to ``length``. A null array is treated as empty."""
    return transform(sequence(lit(0), length - 1), lambda index: get(values, index))


def int_range(start: Column, end: Column) -> Column:
    """Return the integers from ``start`` to ``end`` (exclusive). Unlike ``sequence``, this never counts down."""
    return when(start < end, sequence(start, end - 1)).otherwise(array())


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), body)[0]
