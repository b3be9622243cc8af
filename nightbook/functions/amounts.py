"""Sums and ratios of amounts."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_FIXED_POINT_SCALE = float(2**32)


def total(amount: Column | str) -> Column:
    """Sum the amounts, treating nulls as 0."""
    return F.coalesce(F.sum(amount), F.lit(0))


def to_money(amount: Column) -> Column:
    """Round the amount to four decimal places, with ties rounded away from zero."""
    return amount.cast("decimal(38,4)")


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or null when ``denominator`` is 0.

    Operands are cast to double because dividing two high-precision decimals keeps only six decimal places.
    """
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def deterministic_sum(value: Column) -> Column:
    """Sum doubles near 1 in fixed point, so the result is independent of row order for any row count."""
    return (
        F.sum((value * _FIXED_POINT_SCALE).cast("bigint").cast("decimal(19,0)")).cast(
            "double"
        )
        / _FIXED_POINT_SCALE
    )


def deterministic_means(values: Sequence[Column]) -> Column:
    """Return an array with the mean of each column, computed with ``deterministic_sum``."""
    return F.array(*(deterministic_sum(value) / F.count("*") for value in values))
