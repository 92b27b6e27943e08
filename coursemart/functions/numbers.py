"""Numeric helpers that handle empty groups, division by zero, rounding ties and 64-bit overflow."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0, e.g. for the sum of an empty group."""
    return F.coalesce(value, F.lit(0))


def exact_sum(expr: str) -> Column:
    """Sum a bigint SQL expression into an exact decimal that can be re-aggregated and is independent of row order.

    The high and low 32 bits are summed separately, which is much faster than summing decimals.
    """
    high_sum = f"sum({expr} DIV {1 << 32})"
    low_sum = f"CAST(sum({expr} % {1 << 32}) AS DECIMAL(38))"
    return F.expr(
        f"if({high_sum} = 0, {low_sum}, CAST({high_sum} AS DECIMAL(20)) * {1 << 32} + {low_sum})"
    )


def try_cast_total(total: Column | str) -> Column:
    """Cast an exact sum to bigint, returning null on overflow."""
    return (F.col(total) if isinstance(total, str) else total).try_cast("bigint")


def round_half_up(value: Column | str, digits: int) -> Column:
    """Round ties away from zero, even when floating-point error leaves the value just short of the midpoint."""
    return F.round(F.round(value, digits + 8), digits)


def percentage(numerator: Column, denominator: Column) -> Column:
    """Return `numerator` as a percentage of `denominator`, or null if `denominator` is 0."""
    return F.try_divide(numerator * 100.0, denominator)


def clamp(value: Column | str, low: float, high: float) -> Column:
    """Clamp `value` to the range [`low`, `high`]. Null becomes `low`."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))
