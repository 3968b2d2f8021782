"""Report delivery: snapshots, display formatting and audience projections."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.display import currency_text, number_text, percent_text
from ..functions.numeric import nan_to_null, pct
from ..functions.text import has_text, is_bot_label
from ..sources.releases import publish
from ..sources.traffic import write_table
from .campaigns import campaign_performance
from .leads import urgency_report
from .regions import regional_performance
from .threats import bot_selection, ip_threats

FORMATTERS = {"number": number_text, "currency": currency_text, "percent": percent_text}


def export_report(report: DataFrame, path: str, generated_at: datetime, filters: dict | None = None,
                  fmt: str = "parquet", partition_by: list[str] | None = None) -> DataFrame:
    """Save ``report`` as a reusable snapshot and return what reads back.

    Every row carries ``generated_at`` (supplied by the caller, so reruns are repeatable)
    and ``filters``, a struct of the country and campaign filters that produced it.
    Writing the same snapshot again replaces it.
    """
    filters = filters or {}
    stamp = generated_at if generated_at.tzinfo else generated_at.replace(tzinfo=timezone.utc)
    micros = int(round(stamp.timestamp() * 1_000_000))
    snap = report.select(
        "*",
        F.timestamp_micros(F.lit(micros)).alias("generated_at"),
        F.struct(F.lit(filters.get("country") or None).cast("string").alias("country"),
                 F.lit(filters.get("campaign") or None).cast("string").alias("campaign")).alias("filters"),
    )
    write_table(snap, path, partition_by, fmt)
    spark: SparkSession = report.sparkSession
    reader = spark.read.format(fmt)
    if fmt == "json":
        reader = reader.schema(snap.schema)
    return reader.load(path).select(*snap.columns)


def format_report(report: DataFrame, formats: dict[str, tuple[str, str]]) -> DataFrame:
    """Add display text columns: ``{new column: (source column, number|currency|percent)}``."""
    return report.select("*", *[FORMATTERS[kind](F.col(src)).alias(name) for name, (src, kind) in formats.items()])


#: Column of each nightly report whose sum is the number of visits behind it; None if a row is a visit.
VISITS_OF = {"regional_performance": "total_traffic", "campaign_performance": "traffic", "ip_threats": "requests", "lead_urgency": None}


def visits_behind(log: DataFrame) -> dict[str, int]:
    """How many visits of the log each nightly report rests on, and their total under ``log``."""
    bots, how = bot_selection(log)
    known = F.col("ip_address").isNotNull()
    lead = nan_to_null(F.col("lead_score")) > 60.0
    counts = log.agg(F.count(F.lit(1)).alias("log"), F.count_if(has_text(F.col("country"))).alias("regional_performance"),
                     F.count("campaign_source").alias("campaign_performance"),
                     F.count_if(is_bot_label(F.col("traffic_type")) & known if how == "label" else F.lit(False)).alias("ip_threats"),
                     F.count_if((F.col("conversion_flag") == "no") & lead).alias("lead_urgency")).first().asDict()
    return counts if how == "label" else counts | {"ip_threats": bots.where(known).count()}


def publish_reports(log: DataFrame, folder: str) -> DataFrame:
    """Rebuild the regional, campaign, threat and lead reports and put them in place together.

    All four rest on the files that ``log`` had when it was opened. Readers use ``read_release`` on the folder
    and never see a partial or mixed set: if a report fails, or doesn't account for the visits that
    an independent count finds, the earlier set stays. Returns a row per report with its size, the visits
    behind it and their share of the log.
    """
    spark, expected, sizes = log.sparkSession, visits_behind(log), {}
    reports = {"regional_performance": regional_performance(log, ranked=True), "campaign_performance": campaign_performance(log, ranked=True),
               "ip_threats": ip_threats(log), "lead_urgency": urgency_report(log)}

    def account(read) -> None:
        for name, column in VISITS_OF.items():
            size, visits = read(name).agg(F.count(F.lit(1)), F.coalesce(F.sum(column), F.lit(0)) if column else F.count(F.lit(1))).first()
            if visits != expected[name]:
                raise ValueError(f"{name} rests on {visits} visits, but the log has {expected[name]}")
            sizes[name] = size

    publish(spark, folder, reports, check=account)
    rows = [(name, sizes[name], expected[name], expected["log"]) for name in VISITS_OF]
    return (spark.createDataFrame(rows, "report string, report_rows long, visits long, _log long")
            .select("report", "report_rows", "visits", pct(F.col("visits"), F.col("_log")).alias("coverage_percentage")))


# Which audience each report is meant for; the rest are shared.
REPORT_AUDIENCES = {
    "regional_performance": "sales",
    "market_health": "sales",
    "campaign_performance": "sales",
    "campaign_roi": "sales",
    "threat_intel": "security",
    "top_threats": "security",
}

# Columns the security audience does not see in shared reports.
SECURITY_HIDDEN = ("engagement_score", "conversion_rate")


def role_view(report: DataFrame, report_name: str, role: str) -> DataFrame:
    """Project a report for an audience (a presentation choice, not access control).

    Reports dedicated to an audience are returned whole. In shared reports the security
    audience loses the engagement column and any conversion-rate column; sales keeps all.
    """
    if REPORT_AUDIENCES.get(report_name) is not None or role != "security":
        return report
    hidden = [c for c in report.columns if c in SECURITY_HIDDEN or c.endswith("conversion_rate")]
    return report.drop(*hidden)
