"""Campaign performance, return on investment, portfolio totals and leaders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import reuse_per_context
from ..functions.numeric import pct
from ..functions.rules import roi_grade, tier
from .filters import filter_segment
from .kpis import kpi_partials
from .ranking import rank_rows, top_k
from .regions import leaders

CAMPAIGN_COLUMNS = ["campaign_source", "traffic", "high_value_count", "bot_count", "conversions",
                    "conversion_rate", "hv_percentage"]



def base_order() -> list:
    """Base order of campaign reports: largest first, then name in code-point order."""
    return [F.desc("traffic"), F.asc("campaign_source")]


def campaign_performance(log: DataFrame, country: str | None = None, ranked: bool = False) -> DataFrame:
    """Traffic, high-value and bot counts, conversions and rates per campaign source.

    Groups on exact campaign text; null is left out while white-space-only, case and
    trailing-space variants are their own campaigns. With ``ranked``, adds ``rank`` in
    base order. A log without a campaign column gives an empty report.
    """
    rows = filter_segment(log, country=country)
    if "campaign_source" not in rows.columns:
        rows = rows.withColumn("campaign_source", F.lit(None).cast("string"))
    grouped = (rows.where(F.col("campaign_source").isNotNull())
               .groupBy("campaign_source").agg(*kpi_partials(rows)))
    report = grouped.select("campaign_source", *campaign_columns())
    if not ranked:
        return report
    return rank_rows(report, base_order()).select("rank", *CAMPAIGN_COLUMNS)


@reuse_per_context
def campaign_columns() -> list:
    """Report columns from KPI partials (shared with the streaming report)."""
    return [
        F.col("_rows").alias("traffic"),
        F.col("_high_value").alias("high_value_count"),
        F.col("_bots").alias("bot_count"),
        F.col("_conversions").alias("conversions"),
        pct(F.col("_conversions"), F.col("_rows")).alias("conversion_rate"),
        pct(F.col("_high_value"), F.col("_rows")).alias("hv_percentage"),
    ]


def campaign_roi(campaigns: DataFrame, cost_per_click: float = 1.5, deal_value: float = 1500.0,
                 as_shipped: bool = False) -> DataFrame:
    """Cost, projected revenue, ROI, cost per acquisition, efficiency, grade and bands.

    ``efficiency`` divides the already rounded conversion rate by the rounded high-value
    share; any zero denominator gives 0. Outputs are unrounded. ``as_shipped=True``
    reproduces the original dashboard, where the high-value share never arrived (read as 0).
    """
    extra = tuple(c for c in ("high_value_count", "bot_count") if c in campaigns.columns)
    return campaigns.select(*_roi_columns(float(cost_per_click), float(deal_value), as_shipped, extra))


@reuse_per_context
def _roi_columns(cost_per_click: float, deal_value: float, as_shipped: bool, extra: tuple) -> list:
    hv = F.lit(0.0) if as_shipped else F.col("hv_percentage").cast("double")
    total_cost = F.col("traffic") * F.lit(float(cost_per_click))
    revenue = F.col("conversions") * F.lit(float(deal_value))
    roi = F.when(total_cost == 0, F.lit(0.0)).otherwise((revenue - total_cost) / total_cost * F.lit(100.0))
    cpa = F.when(F.col("conversions") == 0, F.lit(0.0)).otherwise(total_cost / F.col("conversions"))
    cr = F.col("conversion_rate").cast("double")
    efficiency = F.when((cr == 0) | (hv == 0), F.lit(0.0)).otherwise(cr / hv * F.lit(100.0))
    return [
        F.col("campaign_source"), F.col("traffic"), F.col("conversions"), F.col("conversion_rate"),
        hv.alias("hv_percentage"),
        total_cost.alias("total_cost"), revenue.alias("projected_revenue"),
        roi.alias("roi"), cpa.alias("cpa"), efficiency.alias("efficiency"),
        *[F.col(c) for c in extra],
        roi_grade(roi).alias("grade"),
        tier(F.col("conversion_rate"), 8, 5, 3).alias("conversion_band"),
        tier(roi, 300, 150, 50).alias("roi_band"),
        tier(efficiency, 75, 50, 25).alias("efficiency_band"),
    ]


def campaign_bands(roi: DataFrame) -> DataFrame:
    """Excellent / Good / Fair / Poor per metric (inclusive lower bounds)."""
    return roi.select("campaign_source", "conversion_band", "roi_band", "efficiency_band")


def efficiency_matrix(roi: DataFrame) -> DataFrame:
    """Points of the efficiency matrix: campaigns with traffic, rate against high-value share."""
    return roi.where(F.col("traffic") > 0).select(
        "campaign_source", "conversion_rate", "hv_percentage", "traffic", "roi", "grade")


def campaign_portfolio(roi: DataFrame) -> DataFrame:
    """One row of portfolio totals and ratios of those totals (0 on a zero denominator)."""
    agg = roi.agg(
        F.count(F.lit(1)).alias("campaign_count"),
        F.coalesce(F.sum("traffic"), F.lit(0)).cast("long").alias("total_traffic"),
        F.coalesce(F.sum("conversions"), F.lit(0)).cast("long").alias("total_conversions"),
        F.coalesce(F.sum("projected_revenue"), F.lit(0.0)).alias("total_revenue"),
        F.coalesce(F.sum("total_cost"), F.lit(0.0)).alias("total_cost"),
        F.coalesce(F.bool_or((F.col("traffic") > 0) | (F.col("conversions") > 0)), F.lit(False)).alias("has_data"),
    )
    return agg.select(
        "campaign_count", "total_traffic", "total_conversions", "total_revenue", "total_cost",
        F.when(F.col("total_cost") == 0, F.lit(0.0))
        .otherwise((F.col("total_revenue") - F.col("total_cost")) / F.col("total_cost") * F.lit(100.0))
        .alias("portfolio_roi"),
        F.when(F.col("total_traffic") == 0, F.lit(0.0))
        .otherwise(F.col("total_conversions") / F.col("total_traffic") * F.lit(100.0))
        .alias("portfolio_conversion_rate"),
        F.when(F.col("total_conversions") == 0, F.lit(0.0))
        .otherwise(F.col("total_cost") / F.col("total_conversions")).alias("portfolio_cpa"),
        "has_data",
    )


SORTABLE = ("roi", "conversion_rate", "traffic")


def top_campaigns(roi: DataFrame, sort_by: str = "roi", ascending: bool = False, k: int = 8) -> DataFrame:
    """The first ``k`` campaigns by ``sort_by``; ties keep base order."""
    if sort_by not in SORTABLE:
        raise ValueError(f"sort_by must be one of {SORTABLE}")
    key = F.asc(sort_by) if ascending else F.desc(sort_by)
    return top_k(roi, [key, *base_order()], k).select(
        "rank", "campaign_source", "traffic", "conversions", "conversion_rate", "roi", "grade")


def campaign_insights(roi: DataFrame) -> DataFrame:
    """Leaders: top performer (ROI), most efficient (conversion rate), highest traffic."""
    return leaders(
        roi, "campaign_source",
        [("top_performer", "roi"), ("most_efficient", "conversion_rate"), ("highest_traffic", "traffic")],
        base_order=[(-F.col("traffic")).alias("t"), F.col("campaign_source").alias("c")],
    )
