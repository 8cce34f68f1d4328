"""Exact sum and mean aggregates.

Published metrics are rounded and then compared with limits. Floating-point sums depend on
summation order, so a value on a rounding boundary could change between runs. These aggregates sum
decimals instead and round half up once, at the end. A group containing a value that does not fit
the decimal type (NaN, infinity, 1e16 or more) falls back to doubles, so no values are dropped.
"""

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    try_divide,
    try_sum,
    when,
)

_DECIMAL_TYPE = "decimal(28,12)"


def to_decimal(value: Column | str) -> Column:
    """Cast a count or duration to decimal.

    For measurements, which may not fit the decimal type, use `transform_exact_sum`.
    """
    return _to_column(value).cast(_DECIMAL_TYPE)


def decimal_literal(value: float) -> Column:
    """Convert a factor or price to a decimal literal without float representation error."""
    return lit(Decimal(str(value)))


def transform_exact_sum(
    value: Column | str,
    transform: Callable[[Column], Column],
    price: Column | None = None,
) -> Column:
    """Apply `transform` to the sum of the non-null values and return a double.

    If `price` is given, each value is multiplied by it before summing.
    """
    value = _to_column(value)
    terms = value.try_cast(_DECIMAL_TYPE), value.cast("double")
    decimal_sum, double_sum = (
        try_sum(term if price is None else term * price) for term in terms
    )
    all_castable = count(terms[0]) == count(value)
    return coalesce(
        when(all_castable, transform(decimal_sum).cast("double")), transform(double_sum)
    )


def exact_sum(value: Column | str) -> Column:
    """Return the exact sum of non-null values as the nearest double, or null if there are none."""
    return transform_exact_sum(value, lambda total: total)


def exact_mean(value: Column | str) -> Column:
    """Return the exact mean of non-null values as the nearest double, or null if there are none."""
    mean = transform_exact_sum(
        value, lambda total: try_divide(total.try_cast("decimal(38,18)"), count(value))
    )
    return coalesce(mean, avg(value))


def rounded_ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """Return the ratio rounded half up as a double, or null if the denominator is zero."""
    return F.round(try_divide(numerator, denominator), places).cast("double")


def rounded_sum(value: Column | str, places: int) -> Column:
    """Return the exact sum, rounded half up."""
    return transform_exact_sum(value, lambda total: F.round(total, places))


def rounded_mean(value: Column | str, places: int) -> Column:
    """Return the exact mean, rounded half up."""
    return transform_exact_sum(
        value, lambda total: rounded_ratio(total, count(value), places)
    )


def percent(value: Column, total: Column) -> Column:
    """Return `value` as an unrounded percentage of `total`, or null if `total` is zero."""
    return try_divide(value, total) * 100


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value
