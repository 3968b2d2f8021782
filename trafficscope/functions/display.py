"""Display text for exported reports: abbreviated numbers, currency, percents, trends."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..operators.filters import RANGE_LABELS


def _bad(c: Column) -> Column:
    return c.isNull() | F.isnan(c)


def number_text(c: Column, prefix: str = "") -> Column:
    """``1.2M`` from a million, ``1.0K`` from a thousand, else grouped whole digits.

    Negatives are never abbreviated. Null or NaN gives ``0`` (with the prefix).
    One decimal is rounded half away from zero on the decimal value.
    """
    x = c.cast("double")
    text = (F.when(x >= 1_000_000, F.concat(F.format_string("%.1f", x / F.lit(1_000_000.0)), F.lit("M")))
            .when(x >= 1_000, F.concat(F.format_string("%.1f", x / F.lit(1_000.0)), F.lit("K")))
            .otherwise(F.format_number(x, 0)))
    return F.concat(F.lit(prefix), F.when(_bad(x), F.lit("0")).otherwise(text))


def currency_text(c: Column) -> Column:
    """:func:`number_text` with a leading ``$``."""
    return number_text(c, "$")


def percent_text(c: Column) -> Column:
    """One decimal and ``%``; null or NaN gives ``0%``."""
    x = c.cast("double")
    return F.when(_bad(x), F.lit("0%")).otherwise(F.format_string("%.1f%%", x))


def trend_text(percent: Column, direction: Column) -> Column:
    """``↑ +1.2%``, ``↓ -1.2%`` or ``→ 0%``."""
    p = F.format_string("%.1f", F.abs(percent.cast("double")))
    return (F.when(direction == "up", F.concat(F.lit("↑ +"), p, F.lit("%")))
            .when(direction == "down", F.concat(F.lit("↓ -"), p, F.lit("%")))
            .otherwise(F.lit("→ 0%")))


def range_text(time_range: Column) -> Column:
    """``Last 7 Days`` and so on; anything else reads ``All Time``."""
    mapping = F.create_map(*[x for k, v in RANGE_LABELS.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(mapping[time_range], F.lit("All Time"))
