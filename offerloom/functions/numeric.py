"""Numeric column expressions."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    floor,
    greatest,
    least,
    lit,
    when,
    zip_with,
)

MIN_RATING = 1.0
MAX_RATING = 5.0
SCORE_DECIMALS = 9


def normalise_negative_zero(value: Column) -> Column:
    """Convert -0.0 to 0.0. The two compare equal, but differ when cast to a string."""
    return value + 0.0


def clip(value: Column, low: float, high: float) -> Column:
    """Clip ``value`` to ``low..high``, preserving nulls."""
    return when(value.isNotNull(), least(greatest(value, lit(low)), lit(high)))


def clip_rating(value: Column) -> Column:
    """Clip ``value`` to the rating scale."""
    return clip(value, MIN_RATING, MAX_RATING)


def rating_to_unit(rating):
    """Map the rating scale onto 0..1. Takes a column, an array or a number."""
    return (rating - MIN_RATING) / (MAX_RATING - MIN_RATING)


def unit_to_rating(unit_value):
    """Map 0..1 onto the rating scale. Takes a column, an array or a number."""
    return MIN_RATING + unit_value * (MAX_RATING - MIN_RATING)


def quantise_score(score: Column) -> Column:
    """Round ``score`` to integer units of 1e-9, so floating-point noise does not affect ordering."""
    return floor(score * 10.0**SCORE_DECIMALS + 0.5)


def decimal_literal(number: float) -> Column:
    """Return ``number`` as a decimal literal for exact arithmetic, e.g. 15 * 0.2 is exactly 3."""
    return lit(Decimal(str(number)))


def flag(condition: Column) -> Column:
    """Return 1 where ``condition`` is true, and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def fraction_where(condition: Column) -> Column:
    """Return an aggregate for the fraction of all rows where ``condition`` is true."""
    return avg(flag(condition))


def null_to_zero(value: Column | str) -> Column:
    """Replace nulls in ``value`` with 0."""
    return coalesce(value, lit(0))


def total(values: Column | str) -> Column:
    """Return the sum of a numeric array, or 0 if it is empty."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def dot(left: Column | str, right: Column | str) -> Column:
    """Return the dot product of two arrays of equal length."""
    return total(zip_with(left, right, lambda a, b: a * b))


def lookup(key: Column, mapping: Mapping, default=None) -> Column:
    """Look up ``key`` in a small constant ``mapping``, falling back to ``default``."""
    (first_key, first_value), *others = mapping.items()
    cases = when(key == first_key, first_value)
    for other_key, other_value in others:
        cases = cases.when(key == other_key, other_value)
    return cases.otherwise(default)
