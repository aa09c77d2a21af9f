"""Numeric expressions: division, two kinds of rounding, NULL handling, casts.

Two rounding rules are in play and both stay inside whole-stage codegen:

* ``divide_round`` rounds a ratio half away from zero, as SQL ``ROUND`` does.
* ``round_half_even_exact`` rounds a double from its exact binary value with
  exact ties going to even, the rule of Python's ``round(x, 2)``.  Spark's
  ``round``/``bround`` first turn the double into its shortest decimal text, so
  2.675 would become 2.68; the chart payloads need 2.67.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Dekker's splitting constant 2**27 + 1: splits a double into two halves whose
# products with a small integer are exact.
_SPLITTER = 134217729.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def divide_round(numerator: Column | str, denominator: Column | str, places: int = 2) -> Column:
    """``numerator / denominator`` rounded half away from zero; NULL on a zero divisor."""
    quotient = F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))
    return F.round(quotient, places)


def round_half_even_exact(x: Column | str, places: int = 2) -> Column:
    """Round a double to ``places`` decimals from its exact binary value, ties to even.

    ``x * 10**places`` is formed exactly as ``hi + lo`` (Dekker's two-product),
    so the comparison with the half-way point sees the true value of ``x``.
    """
    x = _col(x).cast("double")
    scale = F.lit(float(10**places))
    split = F.lit(_SPLITTER) * x
    x_hi = split - (split - x)
    x_lo = x - x_hi
    hi = x * scale
    lo = (x_hi * scale - hi) + x_lo * scale
    floor_hi = F.floor(hi).cast("double")
    above_half = (hi - floor_hi - F.lit(0.5)) + lo
    floor_is_even = F.pmod(floor_hi, F.lit(2.0)) == F.lit(0.0)
    units = (
        F.when(above_half > 0, floor_hi + 1)
        .when(above_half < 0, floor_hi)
        .when(floor_is_even, floor_hi)
        .otherwise(floor_hi + 1)
    )
    return F.when(x.isNull() | F.isnan(x), x).otherwise(units / scale)


def null_to_zero(x: Column | str, zero: float | int = 0) -> Column:
    """Replace a NULL aggregate with zero of the column's kind."""
    return F.coalesce(_col(x), F.lit(zero))


def as_double(x: Column | str) -> Column:
    return _col(x).cast("double")


def as_long(x: Column | str) -> Column:
    return _col(x).cast("bigint")
