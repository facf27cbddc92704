"""Exact rounding of ratios and money."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


MOST = 2**63 - 1


def ratio_half_up(numerator: Column, denominator: Column, places: int = 3) -> Column:
    """numerator / denominator rounded half-up to ``places`` decimals, as DOUBLE.

    Computed in integers so that binary floating point never moves a tie:
    ((2 * 10^p * n + d) div (2 * d)) / 10^p for non-negative n and positive d.
    """
    scale = 10**places
    n = numerator.cast("long")
    d = denominator.cast("long")
    return (int_div(F.lit(2 * scale) * n + d, F.lit(2) * d) / F.lit(scale)).cast("double")


def int_div(x: Column, m: Column) -> Column:
    """Floor division of longs, exact: (x - pmod(x, m)) / m."""
    return ((x - F.pmod(x, m)) / m).cast("long")


def total(value: Column | str) -> Column:
    """Sum of whole numbers as BIGINT; one beyond its range stays at the largest BIGINT."""
    return F.coalesce(F.try_sum(value), F.when(F.count(value) > 0, F.lit(MOST)))


def money(value: Column) -> Column:
    """A monetary amount as an exact DECIMAL(18,2)."""
    return value.cast("decimal(18,2)")
