"""Numeric column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(col: Column | str, places: int = 2) -> Column:
    """Round as NumPy does: scale by 10**places, round half to even, scale back.

    ``round`` rounds half away from zero and ``bround`` works on the exact
    decimal value; neither matches the scaled rounding (0.125 -> 0.12,
    0.545 -> 0.55).
    """
    c = F.col(col) if isinstance(col, str) else col
    scale = float(10 ** places)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def clip_at_zero(col: Column | str) -> Column:
    """Raise negative values to 0, keeping NULL as NULL (``greatest`` would turn it into 0)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c < 0, F.lit(0.0)).otherwise(c.cast("double"))


def nan_to_null(col: Column | str) -> Column:
    """Treat a floating-point NaN as a missing value."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def is_finite(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    d = c.cast("double")
    return d.isNotNull() & ~F.isnan(d) & (F.abs(d) != F.lit(float("inf")))
