"""Delivery jobs: report snapshots, formatted reports and audience views."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ..operators import views
from ..operators.regions import regional_performance
from ..session import input_tag, shared_path
from ..sources.traffic import load_traffic_log
from . import REPORT_AS_OF
from .sql_helpers import HAS_COUNTRY, LABEL, pct
from .traffic import priority_opportunities_job


def export_report_snapshot_job(spark: SparkSession, data_dir: str,
                               generated_at: datetime = REPORT_AS_OF) -> DataFrame:
    """Save the unfiltered regional report as a snapshot and return what reads back."""
    report = regional_performance(load_traffic_log(spark, data_dir))
    path = shared_path(spark, "snapshots", f"regional_performance-{input_tag(data_dir)}")
    return views.export_report(report, path, generated_at, {"country": None, "campaign": None})


def format_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The regional report with display text for traffic, revenue and conversion rate."""
    report = regional_performance(load_traffic_log(spark, data_dir))
    formatted = views.format_report(report, {
        "traffic_text": ("total_traffic", "number"),
        "revenue_text": ("projected_revenue", "currency"),
        "rate_text": ("conversion_rate", "percent"),
    })
    return formatted.select("country", "total_traffic", "projected_revenue", "conversion_rate",
                            "traffic_text", "revenue_text", "rate_text")


def role_view_job(spark: SparkSession, data_dir: str, role: str = "security") -> DataFrame:
    """The priority opportunities as the given audience sees them."""
    return views.role_view(priority_opportunities_job(spark, data_dir), "priority_opportunities", role)


def publish_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nightly run: publish four reports of one log together and account for the visits behind each."""
    return views.publish_reports(load_traffic_log(spark, data_dir), shared_path(spark, "reports", input_tag(data_dir)))


# --- reference SQL (DuckDB) ---------------------------------------------------------------

PUBLISH_REPORTS_SQL = f"""
WITH n AS (SELECT count(*) AS total FROM traffic_log),
r AS (
  SELECT 'regional_performance' AS report, count(DISTINCT country) AS report_rows, count(*) AS visits FROM traffic_log WHERE {HAS_COUNTRY}
  UNION ALL SELECT 'campaign_performance', count(DISTINCT campaign_source), count(campaign_source) FROM traffic_log
  UNION ALL SELECT 'ip_threats', count(DISTINCT ip_address), count(ip_address) FROM traffic_log WHERE lower({LABEL}) = 'bot'
  UNION ALL SELECT 'lead_urgency', count(*), count(*) FROM traffic_log WHERE conversion_flag = 'no' AND lead_score > 60 AND NOT isnan(lead_score))
SELECT report, report_rows, visits, {pct("visits", "total")} AS coverage_percentage FROM r, n
"""
