"""Business rules as Column expressions: thresholds, labels, grades and bands.

All thresholds are parameters whose defaults are the product's published rules.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _zero_if_null(c: Column) -> Column:
    return F.coalesce(c.cast("double"), F.lit(0.0))


# --- threats -------------------------------------------------------------------------

def threat_verdict(score: Column) -> Column:
    """>= 75 MALICIOUS, >= 50 SUSPICIOUS, otherwise SAFE."""
    return F.when(score >= 75, "MALICIOUS").when(score >= 50, "SUSPICIOUS").otherwise("SAFE")


def severity_label(score: Column) -> Column:
    """>= 75 Critical, >= 50 High, otherwise Medium."""
    return F.when(score >= 75, "Critical").when(score >= 50, "High").otherwise("Medium")


def threat_action(score: Column, block_at: float = 70.0) -> Column:
    """``block`` from 70 up, otherwise ``monitor`` (so 70-74.9 is SUSPICIOUS yet blocked)."""
    return F.when(score >= block_at, "block").otherwise("monitor")


def threat_confidence(score: Column) -> Column:
    """``min(95, floor(50 + score / 2)) / 100``, a fraction in 0..1."""
    return F.least(F.floor(F.lit(50.0) + score * F.lit(0.5)), F.lit(95)).cast("double") / F.lit(100.0)


def scan_verdict(score: Column) -> Column:
    """Address-scan scale with strict bounds: > 75 MALICIOUS, > 40 SUSPICIOUS, else CLEAN."""
    return F.when(score > 75, "MALICIOUS").when(score > 40, "SUSPICIOUS").otherwise("CLEAN")


def scan_action(score: Column) -> Column:
    """Action text paired with :func:`scan_verdict`."""
    return (F.when(score > 75, "BLOCK RECOMMENDED").when(score > 40, "MONITOR")
            .otherwise("ALLOW ACCESS"))


# --- leads -----------------------------------------------------------------------------

def urgency_score(lead: Column, engagement: Column, anomaly: Column) -> Column:
    """Lead part (>=80: 40, >=60: 25) + engagement part (>=4: 20, >=3: 10) + anomaly (>=70: 30)."""
    lead, engagement, anomaly = _zero_if_null(lead), _zero_if_null(engagement), _zero_if_null(anomaly)
    lead_part = F.when(lead >= 80, 40).when(lead >= 60, 25).otherwise(0)
    engagement_part = F.when(engagement >= 4, 20).when(engagement >= 3, 10).otherwise(0)
    anomaly_part = F.when(anomaly >= 70, 30).otherwise(0)
    return (lead_part + engagement_part + anomaly_part).cast("int")


def urgency_label(score: Column) -> Column:
    return (F.when(score >= 80, "CRITICAL").when(score >= 60, "HIGH")
            .when(score >= 40, "MEDIUM").otherwise("LOW"))


def urgency_action_time(score: Column) -> Column:
    return (F.when(score >= 80, "Contact within 2 hours").when(score >= 60, "Contact within 24 hours")
            .when(score >= 40, "Contact within 3 days").otherwise("Review within 7 days"))


# --- markets ---------------------------------------------------------------------------

def health_score(conversion_rate: Column, avg_lead: Column, high_value: Column,
                 traffic: Column, bot_rate: Column) -> Column:
    """Sum of five parts clipped to 0..100; null inputs read as 0."""
    cr, lead, hv, tr, bot = (_zero_if_null(c) for c in (conversion_rate, avg_lead, high_value, traffic, bot_rate))
    parts = (
        F.when(cr >= 15, 30).when(cr >= 10, 20).when(cr >= 5, 10).otherwise(0)
        + F.when(lead >= 70, 20).when(lead >= 50, 10).otherwise(0)
        + F.when(hv >= 1000, 20).when(hv >= 500, 10).otherwise(0)
        + F.when(tr >= 10000, 15).when(tr >= 5000, 10).otherwise(0)
        + F.when(bot >= 60, -20).when(bot >= 40, -10).otherwise(0)
    )
    return F.least(F.greatest(parts, F.lit(0)), F.lit(100)).cast("int")


def health_label(score: Column) -> Column:
    return (F.when(score >= 70, "Excellent").when(score >= 50, "Good")
            .when(score >= 30, "Fair").otherwise("Poor"))


def band_higher_better(value: Column, target: float) -> Column:
    """green at >= target, amber at >= 0.7 * target, else red (null reads as 0)."""
    v = _zero_if_null(value)
    return F.when(v >= target, "green").when(v >= 0.7 * target, "amber").otherwise("red")


def band_lower_better(value: Column, target: float) -> Column:
    """green at <= target, amber at <= 1.5 * target, else red (null reads as 0)."""
    v = _zero_if_null(value)
    return F.when(v <= target, "green").when(v <= 1.5 * target, "amber").otherwise("red")


# --- campaigns -------------------------------------------------------------------------

def tier(value: Column, excellent: float, good: float, fair: float) -> Column:
    """Excellent / Good / Fair / Poor with inclusive lower bounds."""
    v = _zero_if_null(value)
    return (F.when(v >= excellent, "Excellent").when(v >= good, "Good")
            .when(v >= fair, "Fair").otherwise("Poor"))


def roi_grade(roi: Column) -> Column:
    """A from 300, B from 150, C from 50, otherwise D."""
    v = _zero_if_null(roi)
    return F.when(v >= 300, "A").when(v >= 150, "B").when(v >= 50, "C").otherwise("D")


# --- KPI signals -----------------------------------------------------------------------

def kpi_signal(metric: Column, value: Column) -> Column:
    """Status per KPI; low-side bounds are inclusive. Counts get no signal (null)."""
    v = _zero_if_null(value)
    return (
        F.when(metric == "bot_percentage",
               F.when(v >= 60, "CRITICAL").when(v >= 45, "WARNING").otherwise("GOOD"))
        .when(metric == "conversion_rate",
              F.when(v <= 3, "LOW").when(v <= 5, "FAIR").otherwise("GOOD"))
        .when(metric == "avg_lead_score",
              F.when(v <= 30, "LOW").when(v <= 40, "FAIR").otherwise("GOOD"))
    )
