"""Numeric helpers: null-safe coercion, clipping and the two one-decimal roundings.

Reports round in two different ways and the difference is visible on ties:

* :func:`r1` rounds the exact binary value to one decimal, half to even, the way Python's
  ``round(x, 1)`` does (``round(0.35, 1) == 0.3`` because 0.35 is stored as 0.34999...).
  Java's ``DecimalFormat`` (behind ``format_number``) rounds the exact value the same way.
  It goes through text, so it is used on aggregated rows only.
* :func:`s1` multiplies by ten and rounds half to even, like NumPy / pandas ``round(1)``;
  it is pure arithmetic and is used on per-row scores.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def col_or_null(df: DataFrame, name: str, dtype: str = "double") -> Column:
    """``df[name]`` if present, else a typed null (a missing column disables its rule)."""
    return F.col(name) if name in df.columns else F.lit(None).cast(dtype)


def nan_to_null(c: Column) -> Column:
    """The double value of ``c`` with NaN turned into null."""
    return F.nanvl(c.cast("double"), F.lit(None).cast("double"))


def num(c: Column) -> Column:
    """``c`` as a double; 0 when null, NaN or not a number."""
    return F.coalesce(nan_to_null(c.try_cast("double")), F.lit(0.0))


def num_of(df: DataFrame, name: str) -> Column:
    """:func:`num` of a column that may be missing from ``df`` (missing reads as 0)."""
    return num(F.col(name)) if name in df.columns else F.lit(0.0)


def clip(c: Column, low: float, high: float) -> Column:
    """``min(max(c, low), high)``; apply :func:`num` first, since ``least`` skips nulls."""
    return F.least(F.greatest(c, F.lit(low)), F.lit(high))


def r1(c: Column) -> Column:
    """Round to one decimal like Python's ``round(x, 1)`` (exact value, ties to even)."""
    return F.regexp_replace(F.format_number(c, 1), ",", "").try_cast("double")


def s1(c: Column) -> Column:
    """Round to one decimal like pandas ``Series.round(1)``: ``rint(x * 10) / 10``."""
    return F.rint(c.cast("double") * F.lit(10.0)) / F.lit(10.0)


def pct(part: Column, total: Column) -> Column:
    """``r1(part / max(total, 1) * 100)``, evaluated in that order."""
    return r1(part / F.greatest(total, F.lit(1)) * F.lit(100.0))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator``, or 0 when the denominator is 0 or null."""
    return F.coalesce(F.try_divide(numerator.cast("double"), denominator.cast("double")), F.lit(0.0))
