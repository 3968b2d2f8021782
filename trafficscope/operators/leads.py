"""Sales leads: anomaly scoring, urgency and the priority list."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import reuse_per_context
from ..functions.numeric import nan_to_null
from ..functions.rules import urgency_action_time, urgency_label, urgency_score
from ..functions.scores import anomaly_score
from ..functions.text import has_text, traffic_label
from .filters import filter_segment, filter_time_range, open_leads
from .ranking import top_k, top_k_per_group

PRIORITY_ACTION = "High Lead Potential — Qualify or escalate to security"

PRIORITY_COLUMNS = ["log_id", "country", "campaign_source", "lead_score", "traffic_type",
                    "engagement_score", "anomaly_score"]


def with_anomaly_score(log: DataFrame, name: str = "anomaly_score") -> DataFrame:
    """Add the 0-100 anomaly score of each visit."""
    return log.withColumn(name, anomaly_score(log))


def lead_urgency(leads: DataFrame) -> DataFrame:
    """Add ``urgency_score``, ``urgency_label`` and ``action_time`` to scored leads."""
    if "anomaly_score" not in leads.columns:
        leads = with_anomaly_score(leads)
    present = tuple(c in leads.columns for c in ("lead_score", "engagement_score"))
    return leads.select("*", *_urgency_columns(present))


@reuse_per_context
def _urgency_columns(present: tuple) -> list:
    lead = nan_to_null(F.col("lead_score")) if present[0] else F.lit(None).cast("double")
    engagement = nan_to_null(F.col("engagement_score")) if present[1] else F.lit(None).cast("double")
    score = urgency_score(lead, engagement, F.col("anomaly_score"))
    return [score.alias("urgency_score"), urgency_label(score).alias("urgency_label"),
            urgency_action_time(score).alias("action_time")]


def urgency_report(log: DataFrame) -> DataFrame:
    """Urgency and contact deadline of every open lead of a log."""
    return lead_urgency(open_leads(log)).select("row_seq", "log_id", "lead_score", "engagement_score", "anomaly_score",
                                                "urgency_score", "urgency_label", "action_time")


def priority_opportunities(log: DataFrame, country: str | None = None, campaign: str | None = None,
                           k: int = 15, min_lead: float = 60.0) -> DataFrame:
    """The ``k`` open leads with the highest ``lead_score * anomaly_score / 100``.

    Ties go to the earlier arrival (smaller ``row_seq``). A spotless lead scores 0 and bots
    are not excluded: the list surfaces valuable leads that also look suspicious, for
    sales to qualify or security to review.
    """
    leads = with_anomaly_score(open_leads(filter_segment(log, country, campaign), min_lead))
    priority = nan_to_null(F.col("lead_score")) * F.col("anomaly_score") / F.lit(100.0)
    leads = leads.withColumn("_priority", priority)
    top = top_k(leads, [F.desc("_priority"), F.asc("row_seq")], k)
    present = [c for c in PRIORITY_COLUMNS if c in top.columns]
    cols = [traffic_label(F.col(c)).alias(c) if c == "traffic_type" else F.col(c) for c in present]
    return top.select("rank", *cols, F.lit(PRIORITY_ACTION).alias("action"))


def urgent_opportunities(opportunities: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most urgent of the priority list; ties keep priority order.

    Works on the (small) priority list only, so it never scans the log.
    """
    scored = lead_urgency(opportunities).withColumnRenamed("rank", "source_rank")
    top = top_k(scored, [F.desc("urgency_score"), F.asc("source_rank")], k)
    return top.select("rank", "source_rank", "log_id", "lead_score", "engagement_score", "anomaly_score",
                      "urgency_score", "urgency_label", "action_time")


def country_call_lists(log: DataFrame, time_range: str, as_of: datetime, k: int = 15, min_lead: float = 60.0) -> DataFrame:
    """For each country, the ``k`` open leads of the time range to call first, with urgency and deadline.

    A country's list is its :func:`priority_opportunities` over that time, in the same order. Countries
    are exact texts; blank ones have no list. All lists come from one pass over the log, and no
    task holds all leads of a country.
    """
    recent = filter_time_range(log, time_range, as_of).where(has_text(F.col("country")))
    leads = with_anomaly_score(open_leads(recent, min_lead)).select(
        "country", "row_seq", "log_id", "campaign_source", "lead_score", "engagement_score", "anomaly_score",
        (nan_to_null(F.col("lead_score")) * F.col("anomaly_score") / F.lit(100.0)).alias("_priority"))
    top = top_k_per_group(leads, ["country"], [F.desc("_priority"), F.asc("row_seq")], k)
    return lead_urgency(top).select("country", "rank", "row_seq", "log_id", "campaign_source", "lead_score", "anomaly_score",
                                    "urgency_label", "action_time")
