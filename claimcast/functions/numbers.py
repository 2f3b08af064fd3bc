"""Numeric column helpers with consistent null and zero handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when


def as_double(value: Column | str) -> Column:
    """Cast ``value`` to double."""
    return (col(value) if isinstance(value, str) else value).cast("double")


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null when the denominator is null or zero."""
    return try_divide(as_double(numerator), as_double(denominator))


def zero_if_null(value: Column | str) -> Column:
    """Replace nulls in ``value`` with a zero of the same type."""
    return coalesce(value, lit(0))


def sum_or_zero(value: Column | str) -> Column:
    """Sum the non-null values, returning zero if there are none."""
    return zero_if_null(F.sum(value))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to the range ``[low, high]``, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)
