"""Regional (per-country) demand reports, market health and leaders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import reuse_per_context
from ..functions.numeric import col_or_null, pct, r1
from ..functions.text import has_text, traffic_label
from ..functions.rules import band_higher_better, band_lower_better, health_label, health_score
from .filters import filter_segment
from .kpis import country_groups, kpi_partials
from .ranking import rank_rows

REGIONAL_COLUMNS = ["country", "total_traffic", "bot_traffic", "bot_percentage", "conversions",
                    "conversion_rate", "avg_lead_score", "projected_revenue", "high_value_count"]


def regional_performance(log: DataFrame, country: str | None = None, campaign: str | None = None,
                         conversion_value: float = 1250.0, ranked: bool = False) -> DataFrame:
    """Traffic, bot share, conversions, mean lead and projected revenue per country.

    Groups on the exact country text; null and white-space-only countries are left out.
    With ``ranked``, adds ``rank`` by traffic descending, then country (code-point order),
    computed without gathering the report into one task. A log without a country column
    gives an empty report with the full schema.
    """
    segment = filter_segment(log, country=country, campaign=campaign)
    if "country" not in log.columns:
        segment = segment.withColumn("country", F.lit(None).cast("string"))
    grouped = country_groups(segment).groupBy("country").agg(*kpi_partials(segment))
    report = grouped.select("country", *regional_columns(float(conversion_value)))
    if not ranked:
        return report
    ranked_report = rank_rows(report, [F.desc("total_traffic"), F.asc("country")])
    return ranked_report.select("rank", *REGIONAL_COLUMNS)


@reuse_per_context
def regional_columns(conversion_value: float) -> list:
    """Report columns from KPI partials (shared with the streaming report)."""
    return [
        F.col("_rows").alias("total_traffic"),
        F.col("_bots").alias("bot_traffic"),
        pct(F.col("_bots"), F.col("_rows")).alias("bot_percentage"),
        F.col("_conversions").alias("conversions"),
        pct(F.col("_conversions"), F.col("_rows")).alias("conversion_rate"),
        r1(F.try_divide(F.col("_lead_sum"), F.col("_lead_n").cast("double"))).alias("avg_lead_score"),
        (F.col("_conversions") * F.lit(conversion_value)).alias("projected_revenue"),
        F.col("_high_value").alias("high_value_count"),
    ]


def regional_portfolio(log: DataFrame, country: str | None = None, campaign: str | None = None,
                       conversion_value: float = 1250.0) -> DataFrame:
    """Portfolio totals of the regional view, each measure over its own set of rows.

    After the campaign filter: ``total_traffic`` counts rows with a non-null country
    (blank ones too), ``total_conversions`` and ``avg_conversion_rate`` use every row.
    ``projected_revenue`` and ``market_count`` cover the regional report's rows, so only
    they obey the country filter. One pass, one row.
    """
    rows = filter_segment(log, campaign=campaign)
    country_col = col_or_null(rows, "country", "string")
    flag = col_or_null(rows, "conversion_flag", "string")
    in_report = has_text(country_col)
    if country:
        in_report = in_report & F.coalesce(country_col == F.lit(country), F.lit(False))
    converted = flag == F.lit("yes")
    agg = rows.agg(
        F.count(country_col).alias("total_traffic"),
        F.count_if(converted).alias("total_conversions"),
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(in_report & converted).alias("_report_conversions"),
        F.count_distinct(F.when(in_report, country_col)).alias("market_count"),
    )
    return agg.select(
        "total_traffic", "total_conversions",
        F.when(F.col("_rows") > 0, r1(F.col("total_conversions") / F.col("_rows") * F.lit(100.0)))
        .otherwise(F.lit(0.0)).alias("avg_conversion_rate"),
        (F.col("_report_conversions") * F.lit(float(conversion_value))).alias("projected_revenue"),
        F.col("market_count").cast("long").alias("market_count"),
    )


def market_health(regions: DataFrame, as_shipped: bool = False) -> DataFrame:
    """Health score and label, target bands and the bot/legitimate split per country.

    ``as_shipped=True`` reproduces the original dashboard, whose score never saw the bot
    rate, high-value count or traffic (they read as 0), capping the score at 50.
    """
    return regions.select(*_health_columns(as_shipped))


@reuse_per_context
def _health_columns(as_shipped: bool) -> list:
    zero = F.lit(0.0)
    bot = zero if as_shipped else F.col("bot_percentage")
    high_value = zero if as_shipped else F.col("high_value_count")
    traffic = zero if as_shipped else F.col("total_traffic")
    score = health_score(F.col("conversion_rate"), F.col("avg_lead_score"), high_value, traffic, bot)
    return [
        F.col("country"), F.col("total_traffic"), F.col("bot_traffic"),
        (F.col("total_traffic") - F.col("bot_traffic")).alias("legit_traffic"),
        F.col("conversion_rate"),
        score.alias("health_score"),
        health_label(score).alias("health_label"),
        band_higher_better(F.col("conversion_rate"), 5.0).alias("conversion_band"),
        band_higher_better(F.col("avg_lead_score"), 50.0).alias("lead_band"),
        band_lower_better(F.col("bot_percentage"), 30.0).alias("bot_band"),
    ]


def regional_bands(regions: DataFrame, conversion_target: float = 5.0, lead_target: float = 50.0,
                   bot_target: float = 30.0) -> DataFrame:
    """Green / amber / red per metric against its target."""
    return regions.select(
        "country",
        band_higher_better(F.col("conversion_rate"), conversion_target).alias("conversion_band"),
        band_higher_better(F.col("avg_lead_score"), lead_target).alias("lead_band"),
        band_lower_better(F.col("bot_percentage"), bot_target).alias("bot_band"),
    )


def bot_legit_split(regions: DataFrame) -> DataFrame:
    """Per country: bot rows, legitimate rows (total minus bot) and conversion rate."""
    return regions.select(
        "country", F.col("bot_traffic").alias("bot"),
        (F.col("total_traffic") - F.col("bot_traffic")).alias("legit"),
        F.col("conversion_rate").alias("rate"),
    )


def filter_options(log: DataFrame, campaign: str | None = None) -> DataFrame:
    """Sorted distinct non-null countries and campaigns as ``(dimension, value, rank)``.

    Values are exact text, so empty, padded, case and Unicode-form variants are separate.
    ``rank`` is the position within the dimension in code-point order.
    """
    rows = filter_segment(log, campaign=campaign)
    country = col_or_null(rows, "country", "string")
    source = col_or_null(rows, "campaign_source", "string")
    pairs = rows.select(F.inline(F.array(
        F.struct(F.lit("country").alias("dimension"), country.alias("value")),
        F.struct(F.lit("campaign").alias("dimension"), source.alias("value")),
    )))
    distinct = pairs.where(F.col("value").isNotNull()).distinct()
    return rank_rows(distinct, [F.asc("value")], partition_by=["dimension"]).select("dimension", "value", "rank")


def leaders(report: DataFrame, name_col: str, insights: list[tuple[str, str]],
            base_order: list) -> DataFrame:
    """One row per ``(insight, metric)``: the row with the highest metric.

    Ties go to the row first in ``base_order``. One aggregation with ``max_by`` over a
    ``(metric, -base position)`` key; no window over the whole report.
    """
    base = F.struct(*base_order)
    picks = []
    for insight, metric in insights:
        picks.append(F.min_by(F.struct(F.col(name_col).alias("name"), F.col(metric).cast("double").alias("value")),
                              F.struct((-F.col(metric).cast("double")).alias("m"), base.alias("b")))
                     .alias(insight))
    agg = report.agg(*picks, F.count(F.lit(1)).alias("_n"))
    rows = F.array(*[F.struct(F.lit(insight).alias("insight"), F.col(insight).alias("pick"))
                     for insight, _ in insights])
    return (agg.where(F.col("_n") > 0).select(F.inline(rows))
            .select("insight", F.col("pick.name").alias(name_col), F.col("pick.value").alias("value")))


def regional_insights(regions: DataFrame) -> DataFrame:
    """Leaders: top performer and best conversion (highest conversion rate), highest bot share."""
    return leaders(
        regions, "country",
        [("top_performer", "conversion_rate"), ("highest_bot_share", "bot_percentage"),
         ("best_conversion", "conversion_rate")],
        base_order=[(-F.col("total_traffic")).alias("t"), F.col("country").alias("c")],
    )


def device_mix(log: DataFrame) -> DataFrame:
    """Visits, bot share and conversion rate per country and device type; unnamed countries are left out."""
    return (log.where(has_text(F.col("country"))).groupBy("country", "device_type")
            .agg(F.count(F.lit(1)).alias("visits"), F.count_if(traffic_label(F.col("traffic_type")) == "Bot").alias("bots"),
                 F.count_if(F.col("conversion_flag") == "yes").alias("conversions"))
            .select("country", "device_type", "visits", pct(F.col("bots"), F.col("visits")).alias("bot_percentage"),
                    pct(F.col("conversions"), F.col("visits")).alias("conversion_rate")))
