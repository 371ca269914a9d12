"""Rounding, clipping and per-capita rates. A null input always produces a null result."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    lit,
    rint,
    sort_array,
    try_divide,
    when,
)

# Target percentage of each location's population to be fully vaccinated.
COVERAGE_TARGET_PCT = 70


def round_half_even(value: Column, digits: int = 0) -> Column:
    """Scale the double, round ties to even and scale back, as NumPy does.

    Spark's ``round`` rounds ties away from zero and ``bround`` uses the value's decimal
    representation, so either would occasionally differ in the last digit.
    """
    scale = 10.0**digits
    return rint(value * scale) / scale


def clip_lower(value: Column, lower_bound: float) -> Column:
    """Clip a value to a lower bound. Unlike ``greatest``, this preserves nulls."""
    return when(value < lower_bound, float(lower_bound)).otherwise(value)


def clip_upper(value: Column, upper_bound: float) -> Column:
    """Clip a value to an upper bound. Unlike ``least``, this preserves nulls."""
    return when(value > upper_bound, float(upper_bound)).otherwise(value)


def null_if_negative(value: Column) -> Column:
    return when(value >= 0, value)


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio as an unrounded percentage, or null if the denominator is 0."""
    return try_divide(numerator, denominator) * 100


def per_capita(
    value: Column | str, scale: int, population: str = "population"
) -> Column:
    """Return the unrounded rate per ``scale`` people, or null unless the population is positive."""
    return try_divide(value, when(col(population) > 0, col(population))) * scale


def rate_per_100k(value: Column | str) -> Column:
    """Return the published rate per 100,000 people, rounded to 2 decimals."""
    return round_half_even(per_capita(value, 100_000), 2)


def coverage_pct(vaccinated: Column | str = "fully_vaccinated") -> Column:
    """Return the published coverage to 2 decimals, capped at 100 since counts include visitors."""
    return clip_upper(round_half_even(per_capita(vaccinated, 100), 2), 100)


def array_median(values: Column | str, size: int) -> Column:
    """Return the median of an array of known size."""
    middle_count = 2 - size % 2
    middle = F.slice(sort_array(values), (size + 1) // 2, middle_count)
    return aggregate(middle, lit(0.0), lambda acc, x: acc + x) / middle_count
