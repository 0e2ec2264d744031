"""Numeric expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(c: Column, places: int = 2) -> Column:
    """Round the scaled double half-to-even: 1.015 -> 1.01 and 0.545 -> 0.55, as the
    binary value of ``c * 10**places`` dictates (``round``/``bround`` give neither pair)."""
    scale = 10.0 ** places
    return F.rint(c * scale) / scale


def total_price(unit_price: Column, area: Column) -> Column:
    """Unit price times area, rounded to two places."""
    return round_half_even(unit_price * area, 2)
