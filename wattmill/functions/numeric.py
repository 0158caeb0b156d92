"""Arithmetic expressions for labels and predictions."""

from pyspark.sql import Column
from pyspark.sql.functions import try_divide, when


def scale_where(condition: Column, value: Column, factor: float) -> Column:
    """Multiply ``value`` by ``factor`` where the condition is true, leaving it unchanged otherwise."""
    return when(condition, value * factor).otherwise(value)


def unscale_where(condition: Column, value: Column, factor: float) -> Column:
    """Divide ``value`` by ``factor`` where the condition is true; the inverse of :func:`scale_where`."""
    return when(condition, value / factor).otherwise(value)


def clip_at_zero(value: Column) -> Column:
    """Clip negative values to 0. Unlike ``greatest``, this preserves nulls."""
    return when(value < 0, 0.0).otherwise(value)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or null where ``denominator`` is 0."""
    return try_divide(numerator, denominator)
