"""Headline KPIs, their trends, status signals and alert rules.

A KPI block is ``total_requests``, ``bot_percentage``, ``conversion_rate``,
``avg_lead_score`` and ``high_value_count``. Labels are compared after trimming white
space with case kept; conversions are ``conversion_flag`` exactly ``yes``. Rates keep
every row (null labels included) in the denominator.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import reuse_per_context
from ..functions.calendar import hour_of_day, utc_day, weekday_index
from ..functions.numeric import col_or_null, nan_to_null, pct, r1
from ..functions.rules import kpi_signal
from ..functions.text import has_text, traffic_label
from .filters import filter_between, time_window

KPI_METRICS = ["total_requests", "bot_percentage", "conversion_rate", "avg_lead_score", "high_value_count"]
RATE_METRICS = ["bot_percentage", "conversion_rate", "avg_lead_score"]


def kpi_partials(log: DataFrame, where: Column | None = None, suffix: str = "") -> list[Column]:
    """Additive aggregates behind a KPI block (all merge map-side before any shuffle).

    With ``where``, only rows meeting it count, so several periods can be aggregated in
    one pass; ``suffix`` tells their columns apart.
    """
    present = tuple(c in log.columns for c in ("traffic_type", "conversion_flag", "lead_score"))
    if where is None:
        return _partials(present, suffix)
    return _partials_where(present, where, suffix)


@reuse_per_context
def _partials(present: tuple, suffix: str) -> list[Column]:
    return _partials_where(present, None, suffix)


def _partials_where(present: tuple, where: Column | None, suffix: str) -> list[Column]:
    has_label, has_flag, has_lead = present
    label = traffic_label(F.col("traffic_type") if has_label else F.lit(None).cast("string"))
    flag = F.col("conversion_flag") if has_flag else F.lit(None).cast("string")
    lead = nan_to_null(F.col("lead_score") if has_lead else F.lit(None).cast("double"))
    inside = F.lit(True) if where is None else F.coalesce(where, F.lit(False))
    return [
        F.count_if(inside).alias(f"_rows{suffix}"),
        F.count_if(inside & (label == F.lit("Bot"))).alias(f"_bots{suffix}"),
        F.count_if(inside & (flag == F.lit("yes"))).alias(f"_conversions{suffix}"),
        F.sum(F.when(inside, lead)).alias(f"_lead_sum{suffix}"),
        F.count(F.when(inside, lead)).alias(f"_lead_n{suffix}"),
        F.count_if(inside & (label == F.lit("High-Value"))).alias(f"_high_value{suffix}"),
    ]


def kpi_block(rows: Column, bots: Column, conversions: Column, lead_sum: Column, lead_n: Column,
              high_value: Column) -> list[Column]:
    """Final KPI columns from the partial aggregates."""
    return [
        rows.cast("long").alias("total_requests"),
        pct(bots, rows).alias("bot_percentage"),
        pct(conversions, rows).alias("conversion_rate"),
        r1(F.try_divide(lead_sum, lead_n.cast("double"))).alias("avg_lead_score"),
        high_value.cast("long").alias("high_value_count"),
    ]


@reuse_per_context
def block_of(suffix: str = "") -> list[Column]:
    """KPI columns from the partial aggregates named with ``suffix``."""
    return kpi_block(*[F.col(f"_{name}{suffix}") for name in
                       ("rows", "bots", "conversions", "lead_sum", "lead_n", "high_value")])


def finish_kpis(partials: DataFrame, by: list[str] | tuple = ()) -> DataFrame:
    """Turn a frame of partial aggregates into KPI columns, keeping ``by``."""
    return partials.select(*by, *block_of())


def summary_kpis(log: DataFrame, by: list[str] | tuple = ()) -> DataFrame:
    """KPI block over all rows, or per group of ``by`` (one row when ``by`` is empty)."""
    by = list(by)
    partials = log.groupBy(*by).agg(*kpi_partials(log)) if by else log.agg(*kpi_partials(log))
    return finish_kpis(partials, by)


def traffic_distribution(log: DataFrame) -> DataFrame:
    """Rows per trimmed label (case kept); null labels form one row."""
    label = traffic_label(col_or_null(log, "traffic_type", "string"))
    return log.groupBy(label.alias("traffic_type")).agg(F.count(F.lit(1)).alias("count"))


def previous_period_kpis(log: DataFrame, time_range: str, as_of: datetime) -> DataFrame:
    """KPIs over the span just before ``[as_of - span, as_of)``; no rows for ``all``."""
    window = time_window(time_range, as_of, periods_back=1)
    if window is None:
        return summary_kpis(log).where(F.lit(False))
    return summary_kpis(filter_between(log, *window))


def daily_kpis(log: DataFrame, tz: str = "UTC") -> DataFrame:
    """KPI block per calendar day of event time (late arrivals count on their event day)."""
    return summary_kpis(log.withColumn("day", utc_day(F.col("ts"), tz)), by=["day"])


def country_groups(log: DataFrame) -> DataFrame:
    """Rows whose country holds text; null and white-space-only countries are left out."""
    return log.where(has_text(F.col("country")))


def country_kpis(log: DataFrame) -> DataFrame:
    """KPI block per exact country text."""
    return summary_kpis(country_groups(log), by=["country"])


def _as_metric_rows(kpis: DataFrame, by: list[str], fill_lead: bool = False) -> DataFrame:
    cols = [F.col(m).cast("double").alias(m) for m in KPI_METRICS]
    wide = kpis.select(*by, *cols)
    if fill_lead:
        wide = wide.fillna(0.0, subset=["avg_lead_score"])
    return wide.unpivot(by, KPI_METRICS, "metric", "value")


def trend_columns(metric: Column, current: Column, previous: Column) -> list[Column]:
    """change, percent, direction and favourable for one KPI pair.

    A previous value of 0 or null gives 0, 0 and ``neutral``. ``favourable`` is true for
    a rise, except for bot share where a fall is favourable; it is null when neutral.
    """
    no_base = previous.isNull() | (previous == 0)
    change = F.when(no_base, F.lit(0.0)).otherwise(F.coalesce(current, F.lit(0.0)) - previous)
    percent = F.when(no_base, F.lit(0.0)).otherwise(change / previous * F.lit(100.0))
    direction = F.when(change > 0, "up").when(change < 0, "down").otherwise("neutral")
    favourable = (F.when(direction == "neutral", F.lit(None).cast("boolean"))
                  .when(metric == "bot_percentage", direction == "down")
                  .otherwise(direction == "up"))
    return [change.alias("change"), percent.alias("percent"), direction.alias("direction"),
            favourable.alias("favourable")]


def kpi_trends(current: DataFrame, previous: DataFrame, by: list[str] | tuple = (),
               fill_missing: bool = False) -> DataFrame:
    """Compare two KPI frames metric by metric.

    Without ``fill_missing`` every current row is kept (left join) and a missing previous
    value is neutral. With it, groups present in either frame appear and a missing side,
    or a null mean lead score, counts as 0.
    """
    by = list(by)
    cur = _as_metric_rows(current, by, fill_missing).withColumnRenamed("value", "current")
    prev = _as_metric_rows(previous, by, fill_missing).withColumnRenamed("value", "previous")
    joined = cur.join(prev, [*by, "metric"], "full" if fill_missing else "left")
    if fill_missing:
        joined = joined.fillna(0.0, subset=["current", "previous"])
    return joined.select(*by, "metric", "current", "previous",
                         *trend_columns(F.col("metric"), F.col("current"), F.col("previous")))


def period_comparison(log: DataFrame, time_range: str, as_of: datetime, by: list[str] | tuple = (),
                      fill_missing: bool = False) -> DataFrame:
    """KPIs of a trailing range and of the range before it, compared in one pass.

    Rows of both ranges are read once (the time bounds reach the scan) and aggregated
    with conditional counts per period, so there is no second aggregation and no join.
    ``all`` compares the whole log with an empty previous period. With ``fill_missing``
    a period without rows, or a null mean lead score, counts as 0.
    """
    by = list(by)
    current_range = time_window(time_range, as_of)
    if current_range is None:
        rows, split = log, None
    else:
        previous_range = time_window(time_range, as_of, periods_back=1)
        rows = filter_between(log, previous_range[0], current_range[1])
        split = int(round(current_range[0].timestamp() * 1_000_000))
    present = tuple(c in rows.columns for c in ("traffic_type", "conversion_flag", "lead_score"))
    parts = _period_partials(present, split)
    agg = rows.groupBy(*by).agg(*parts) if by else rows.agg(*parts)
    long = agg.select(*by, _period_pairs(fill_missing))
    return long.select(*by, "metric", "current", "previous", *_named_trend_columns())


@reuse_per_context
def _period_partials(present: tuple, split_micros: int | None) -> list[Column]:
    """Partials of the current period (from ``split_micros`` on) and of the one before."""
    is_current = F.lit(True) if split_micros is None else \
        F.col("ts") >= F.timestamp_micros(F.lit(split_micros))
    return _partials_where(present, is_current, "_cur") + _partials_where(present, ~is_current, "_prev")


@reuse_per_context
def _period_pairs(fill_missing: bool) -> Column:
    """One (metric, current, previous) row per KPI from ``_cur`` and ``_prev`` partials."""
    cur = dict(zip(KPI_METRICS, block_of("_cur")))
    prev = dict(zip(KPI_METRICS, block_of("_prev")))
    pairs = []
    for metric in KPI_METRICS:
        c, p = cur[metric].cast("double"), prev[metric].cast("double")
        if fill_missing:
            c, p = F.coalesce(c, F.lit(0.0)), F.coalesce(p, F.lit(0.0))
        pairs.append(F.struct(F.lit(metric).alias("metric"), c.alias("current"), p.alias("previous")))
    return F.inline(F.array(*pairs))


@reuse_per_context
def _named_trend_columns() -> list[Column]:
    return trend_columns(F.col("metric"), F.col("current"), F.col("previous"))


def dashboard_summary(log: DataFrame, time_range: str, as_of: datetime) -> DataFrame:
    """Main dashboard: the five KPIs for a trailing range against the range before it.

    One row per metric with current and previous values, change, percent, direction,
    favourable and a status signal (counts carry no signal).
    """
    trends = period_comparison(log, time_range, as_of)
    return trends.withColumn("signal", _current_signal())


@reuse_per_context
def _current_signal() -> Column:
    return kpi_signal(F.col("metric"), F.col("current"))


def country_kpi_trends(log: DataFrame, as_of: datetime, time_range: str = "7d") -> DataFrame:
    """Change of each KPI per country between the trailing span and the one before it.

    One row per country with rows in either span and metric; an empty span reads 0.
    """
    return period_comparison(country_groups(log), time_range, as_of, by=["country"],
                             fill_missing=True).drop("favourable")


def campaign_kpi_trends(log: DataFrame, as_of: datetime, time_range: str = "7d") -> DataFrame:
    """Change of each KPI per campaign source between the trailing span and the one before it.

    Campaigns are exact text (null left out). One row per campaign with rows in either
    span and metric; an empty span reads 0.
    """
    return period_comparison(log.where(F.col("campaign_source").isNotNull()), time_range, as_of,
                             by=["campaign_source"], fill_missing=True).drop("favourable")


def hourly_traffic_profile(log: DataFrame, tz: str = "UTC") -> DataFrame:
    """KPI block per weekday (1 = Monday ... 7 = Sunday) and hour of event time."""
    slots = log.withColumn("weekday", weekday_index(F.col("ts"), tz) + 1) \
        .withColumn("hour", hour_of_day(F.col("ts"), tz))
    return summary_kpis(slots, by=["weekday", "hour"])


# --- alerts and signals ------------------------------------------------------------------

def _rules(bot: Column, conversion: Column, lead: Column):
    return [
        ("bot_percentage",
         F.when(bot >= 60, "critical").when(bot >= 45, "warning"),
         F.when(bot >= 60, 60.0).otherwise(45.0), bot,
         "Bot traffic is %.1f%%, at or above the %.0f%% threshold"),
        ("conversion_rate", F.when(conversion < 5, "warning"), F.lit(5.0), conversion,
         "Conversion rate is %.1f%%, below the %.0f%% threshold"),
        ("avg_lead_score", F.when(lead < 40, "warning"), F.lit(40.0), lead,
         "Average lead score is %.1f, below the threshold of %.0f"),
    ]


@reuse_per_context
def alert_rules():
    """(metric, severity, threshold, value, message) per rule over a KPI row.

    ``severity`` is null when the rule does not fire. Bot share >= 60 is critical, else
    >= 45 a warning; conversion rate < 5 and mean lead score < 40 are warnings. A null
    mean lead score reads as 0.
    """
    return _rules(F.coalesce(F.col("bot_percentage"), F.lit(0.0)),
                  F.coalesce(F.col("conversion_rate"), F.lit(0.0)),
                  F.coalesce(F.col("avg_lead_score"), F.lit(0.0)))


@reuse_per_context
def alert_count_columns() -> list[Column]:
    """``critical_count`` and ``warning_count`` of a KPI row."""
    rules = alert_rules()
    critical = sum((F.when(sev == "critical", 1).otherwise(0) for _, sev, _, _, _ in rules), F.lit(0))
    warning = sum((F.when(sev == "warning", 1).otherwise(0) for _, sev, _, _, _ in rules), F.lit(0))
    return [critical.cast("long").alias("critical_count"), warning.cast("long").alias("warning_count")]


def kpi_alerts(kpis: DataFrame, by: list[str] | tuple = ()) -> DataFrame:
    """Zero to three alert rows per KPI row: bot share, conversion rate, mean lead score."""
    return kpis.select(*list(by), _fired_alerts())


@reuse_per_context
def _fired_alerts() -> Column:
    entries = []
    for metric, severity, threshold, value, text in alert_rules():
        entry = F.struct(F.lit(metric).alias("metric"), severity.alias("severity"),
                         value.cast("double").alias("value"), threshold.cast("double").alias("threshold"),
                         F.format_string(text, value, threshold).alias("message"))
        entries.append(F.when(severity.isNotNull(), entry))
    return F.inline(F.filter(F.array(*entries), lambda e: e.isNotNull()))


def alert_counts(kpis: DataFrame, by: list[str] | tuple = ()) -> DataFrame:
    """Critical alerts and warnings per KPI row (zeros kept)."""
    return kpis.select(*list(by), *alert_count_columns())


def kpi_signals(kpis: DataFrame, by: list[str] | tuple = ()) -> DataFrame:
    """One row per rate metric with its status signal (low-side bounds inclusive)."""
    by = list(by)
    wide = kpis.select(*by, *[F.coalesce(F.col(m).cast("double"), F.lit(0.0)).alias(m) for m in RATE_METRICS])
    long = wide.unpivot(by, RATE_METRICS, "metric", "value")
    return long.withColumn("signal", kpi_signal(F.col("metric"), F.col("value")))
