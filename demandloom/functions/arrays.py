"""Arithmetic on short array columns, such as the monthly values of one series."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, lit, size, transform, try_divide, zip_with


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating an expensive ``value`` once however often it is used."""
    return transform(F.array(value), func)[0]


def array_sum(values: Column) -> Column:
    """Return the sum of the elements as a double."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def dot(left: Column, right: Column) -> Column:
    """Return the dot product of two equal-length arrays."""
    return array_sum(zip_with(left, right, lambda a, b: a * b))


def array_mean(values: Column) -> Column:
    """Return the mean of the elements, or null for an empty array."""
    return try_divide(array_sum(values), size(values))


def array_variance(values: Column) -> Column:
    """Return the population variance of the elements, or null for an empty array."""

    def variance(array: Column) -> Column:
        def mean_squared_deviation(mean: Column) -> Column:
            sum_squares = aggregate(
                array, lit(0.0), lambda acc, x: acc + (x - mean) ** 2
            )
            return try_divide(sum_squares, size(array))

        return evaluate_once(array_mean(array), mean_squared_deviation)

    return evaluate_once(values, variance)


def array_diff(values: Column, lag: int) -> Column:
    """Return the differences at the given ``lag``. The result is ``lag`` elements shorter."""

    def subtract_lagged(array: Column) -> Column:
        tail = F.slice(array, lag + 1, size(array))
        return transform(tail, lambda value, index: value - array[index])

    return evaluate_once(values, subtract_lagged)
