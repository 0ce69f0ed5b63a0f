"""Built-in expressions on a series held as one array, in calendar order.

Neighbouring weeks sit next to each other in the array, so lags and moving windows need neither
a shuffle nor a sort. Positions count from 0, and a null input gives a null result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    concat,
    get,
    greatest,
    lit,
    size,
    sqrt,
    transform,
    try_divide,
    zip_with,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    An expression used inside a lambda is evaluated again for every element, and the optimiser
    may inline a named column there too. Binding it first keeps the work linear.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def first_n(values: Column, count: int | Column) -> Column:
    """The first ``count`` elements, or all if there are fewer."""
    return F.slice(values, 1, count)


def last_n(values: Column, count: int) -> Column:
    """The last ``count`` elements, or all if there are fewer."""
    return let(
        values, lambda v: F.slice(v, greatest(size(v) - count, lit(0)) + 1, count)
    )


def drop_first_n(values: Column, count: int) -> Column:
    """Everything after the first ``count`` elements."""
    return let(values, lambda v: F.slice(v, count + 1, size(v)))


def take(values: Column, wanted: Column) -> Column:
    """The elements at the wanted positions; null where a position is null or out of range."""
    return let(values, lambda v: transform(wanted, lambda position: get(v, position)))


def total(values: Column) -> Column:
    """The sum as a double."""
    return aggregate(values, lit(0.0), lambda so_far, value: so_far + value)


def mean(values: Column) -> Column:
    """The mean; null for an empty array."""
    return let(values, lambda v: try_divide(total(v), size(v)))


def sum_of_squares(values: Column) -> Column:
    """The sum of the squared elements."""
    return aggregate(values, lit(0.0), lambda so_far, value: so_far + value * value)


def elementwise_add(left: Column, right: Column) -> Column:
    """The element-wise sum of two arrays."""
    return zip_with(left, right, lambda a, b: a + b)


def elementwise_subtract(left: Column, right: Column) -> Column:
    """The element-wise difference of two arrays."""
    return zip_with(left, right, lambda a, b: a - b)


def subtract_scalar(values: Column, level: Column) -> Column:
    """Every element minus one number."""
    return let(level, lambda bound: transform(values, lambda value: value - bound))


def lagged(values: Column, lag: int) -> Column:
    """The value ``lag`` positions earlier; null for the first ``lag``."""
    return let(values, lambda v: _shift_right(v, lag))


def difference(values: Column, lag: int = 1) -> Column:
    """Each value minus the one ``lag`` positions earlier; null for the first ``lag``."""
    return let(values, lambda v: elementwise_subtract(v, _shift_right(v, lag)))


def rolling_sum(values: Column, width: int) -> Column:
    """The sum of the last ``width`` values, the current one included; null until all exist.

    A window is the sum of its two halves, so the work grows only with the logarithm of the width.
    """
    if width == 1:
        return values
    if width % 2:
        return let(
            values,
            lambda v: elementwise_add(
                _shift_right(v, width - 1), rolling_sum(v, width - 1)
            ),
        )
    return let(
        rolling_sum(values, width // 2),
        lambda v: elementwise_add(_shift_right(v, width // 2), v),
    )


def trailing_mean(values: Column, width: int) -> Column:
    """The mean of the last ``width`` values, the current one included; null until all exist."""
    return transform(rolling_sum(values, width), lambda window: window / width)


def mean_absolute(values: Column) -> Column:
    """The mean absolute value."""
    return mean(transform(values, lambda value: F.abs(value)))


def root_mean_square(values: Column) -> Column:
    """The root of the mean square."""
    return let(values, lambda v: sqrt(try_divide(sum_of_squares(v), size(v))))


def _shift_right(bound: Column, lag: int) -> Column:
    return first_n(concat(array_repeat(lit(None), lag), bound), size(bound))
