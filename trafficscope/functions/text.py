"""Text helpers for labels and grouping keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every white-space character as Python's str.isspace() defines it (tabs, newlines, the
# ASCII separators and the Unicode spaces); none lies above U+3000.
WHITESPACE = "".join(ch for ch in map(chr, range(0x3001)) if ch.isspace())


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space like ``str.strip()``; null stays null."""
    return F.btrim(c, F.lit(WHITESPACE))


def has_text(c: Column) -> Column:
    """True when ``c`` is not null and holds something other than white space."""
    return F.coalesce(strip_ws(c) != F.lit(""), F.lit(False))


def traffic_label(c: Column) -> Column:
    """The traffic label as reports compare it: trimmed, case kept."""
    return strip_ws(c)


def is_bot_label(c: Column) -> Column:
    """Threat-side bot match: trimmed and lower-cased label equals ``bot`` (null is not)."""
    return F.coalesce(F.lower(strip_ws(c)) == F.lit("bot"), F.lit(False))
