"""Row filters: market segment, trailing time range and open leads."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import nan_to_null

# Named trailing ranges, in fixed 24-hour days.
TIME_RANGES = {
    "24h": timedelta(hours=24),
    "7d": timedelta(days=7),
    "30d": timedelta(days=30),
    "90d": timedelta(days=90),
}

RANGE_LABELS = {
    "24h": "Last 24 Hours",
    "7d": "Last 7 Days",
    "30d": "Last 30 Days",
    "90d": "Last 90 Days",
}


def _utc(instant: datetime) -> datetime:
    return instant if instant.tzinfo else instant.replace(tzinfo=timezone.utc)


def ts_literal(instant: datetime):
    """A timestamp literal for an instant, independent of the session time zone."""
    micros = int(round(_utc(instant).timestamp() * 1_000_000))
    return F.timestamp_micros(F.lit(micros))


def filter_segment(log: DataFrame, country: str | None = None, campaign: str | None = None) -> DataFrame:
    """Keep rows whose country and campaign equal the given text exactly (AND).

    An empty or ``None`` argument, or a missing column, disables that filter. Null never
    matches. Case, white space and Unicode form all matter.
    """
    out = log
    if campaign and "campaign_source" in log.columns:
        out = out.where(F.col("campaign_source") == F.lit(campaign))
    if country and "country" in log.columns:
        out = out.where(F.col("country") == F.lit(country))
    return out


def time_window(time_range: str, as_of: datetime, periods_back: int = 0):
    """``[start, end)`` of the range ``periods_back`` spans before the one ending at ``as_of``.

    Returns ``None`` for ``all`` or an unknown name.
    """
    span = TIME_RANGES.get(time_range)
    if span is None:
        return None
    end = _utc(as_of) - span * periods_back
    return end - span, end


def filter_between(log: DataFrame, start: datetime, end: datetime, ts_col: str = "ts") -> DataFrame:
    """Rows with ``start <= ts < end``; the bounds are literals, so Parquet can skip row groups."""
    return log.where((F.col(ts_col) >= ts_literal(start)) & (F.col(ts_col) < ts_literal(end)))


def filter_time_range(log: DataFrame, time_range: str, as_of: datetime, ts_col: str = "ts") -> DataFrame:
    """Keep the trailing ``24h``, ``7d``, ``30d`` or ``90d`` before ``as_of`` by event time.

    ``all`` or an unknown name keeps every row.
    """
    window = time_window(time_range, as_of)
    if window is None:
        return log
    return filter_between(log, window[0], window[1], ts_col)


def open_leads(log: DataFrame, min_lead: float = 60.0, fallback_rows: int = 15) -> DataFrame:
    """Unconverted visits (``conversion_flag`` exactly ``no``) with ``lead_score > min_lead``.

    Null and NaN lead scores never qualify. If either column is missing the log cannot
    say which leads are open, so the first ``fallback_rows`` rows in arrival order are
    returned instead.
    """
    if "conversion_flag" not in log.columns or "lead_score" not in log.columns:
        return log.orderBy("row_seq").limit(fallback_rows)
    lead = nan_to_null(F.col("lead_score"))
    return log.where((F.col("conversion_flag") == F.lit("no")) & (lead > F.lit(float(min_lead))))
