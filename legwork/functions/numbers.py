"""Arithmetic on distances that may be null or invalid."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit


def is_positive_finite(column: str) -> Column:
    """Check whether a number is positive and neither infinite nor NaN. Return null for null input."""
    return (col(column) > 0) & (col(column) < float("inf"))


def differs_by(left: str, right: str, tolerance: float) -> Column:
    """Check whether two numbers differ by more than ``tolerance``. Null is equal only to null."""
    a, b = col(left), col(right)
    return ~a.eqNullSafe(b) & coalesce(F.abs(a - b) > tolerance, lit(True))


def null_safe_add(left: Column, right: Column) -> Column:
    """Add two values, ignoring nulls as the ``sum`` aggregate does."""
    return coalesce(left + right, left, right)
