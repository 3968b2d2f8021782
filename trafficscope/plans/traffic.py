"""Jobs over the visit log: profile, samples, filters, KPIs, regions, campaigns, leads."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ..operators import attribution
from ..operators import campaigns as camp
from ..operators import forecasts, kpis, leads, regions, sampling
from ..operators.filters import filter_segment, filter_time_range, open_leads
from ..session import input_tag, shared_path
from ..sources.traffic import (dataset_profile, ingest_traffic_log, load_traffic_log, table_path)
from . import FORECAST_AS_OF, REPORT_AS_OF
from .sql_helpers import ANOMALY, HAS_COUNTRY, LABEL, LEAD, kpi_select, pct, r1


# --- ingest and profile ----------------------------------------------------------------

def clean_log_path(spark: SparkSession, data_dir: str) -> str:
    """Where the clean visit table of ``data_dir`` is kept."""
    return shared_path(spark, "tables", f"traffic_log_clean-{input_tag(data_dir)}")


def ingest_traffic_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw visit export under its declared schema, clean it, write the clean table.

    Returns the clean table as written. A rerun overwrites it.
    """
    return ingest_traffic_log(spark, table_path(data_dir, "traffic_log"), clean_log_path(spark, data_dir))


def dataset_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, column count and column names of the visit table as stored."""
    return dataset_profile(spark.read.parquet(table_path(data_dir, "traffic_log")))


# --- samples and filters -----------------------------------------------------------------

def sample_log_job(spark: SparkSession, data_dir: str, n: int = 500, seed: int = 42) -> DataFrame:
    """Repeatable uniform sample of ``min(n, rows)`` visits."""
    return sampling.sample_log(load_traffic_log(spark, data_dir), n, seed)


def stratified_sample_job(spark: SparkSession, data_dir: str, fraction: float = 0.1,
                          seed: int = 42) -> DataFrame:
    """Exactly ``ceil(fraction * N)`` visits of every traffic label."""
    return sampling.stratified_sample(load_traffic_log(spark, data_dir), "traffic_type", fraction, seed)


def stratified_sample_approx_job(spark: SparkSession, data_dir: str, fraction: float = 0.1,
                                 seed: int = 42) -> DataFrame:
    """Each visit kept independently with probability ``fraction`` (shuffle-free)."""
    return sampling.stratified_sample_approx(load_traffic_log(spark, data_dir), "traffic_type", fraction, seed)


def filter_segment_job(spark: SparkSession, data_dir: str, country: str = "Botswana",
                       campaign: str = "google_ads") -> DataFrame:
    """Visits of one market segment (exact country and campaign)."""
    return filter_segment(load_traffic_log(spark, data_dir), country, campaign)


def filter_time_range_job(spark: SparkSession, data_dir: str, time_range: str = "7d",
                          as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """Visits of the trailing range before ``as_of``."""
    return filter_time_range(load_traffic_log(spark, data_dir), time_range, as_of)


def open_leads_job(spark: SparkSession, data_dir: str, min_lead: float = 60.0) -> DataFrame:
    """Unconverted visits with a lead score above ``min_lead``."""
    return open_leads(load_traffic_log(spark, data_dir), min_lead)


# --- KPIs ------------------------------------------------------------------------------

def summary_kpis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline KPIs of the whole visit table."""
    return kpis.summary_kpis(load_traffic_log(spark, data_dir))


def traffic_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits per trimmed traffic label."""
    return kpis.traffic_distribution(load_traffic_log(spark, data_dir))


def previous_period_kpis_job(spark: SparkSession, data_dir: str, time_range: str = "7d",
                             as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """KPIs of the period just before the trailing range."""
    return kpis.previous_period_kpis(load_traffic_log(spark, data_dir), time_range, as_of)


def dashboard_summary_job(spark: SparkSession, data_dir: str, time_range: str = "7d",
                          as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """Main dashboard KPIs with previous period, change, direction and signal."""
    return kpis.dashboard_summary(load_traffic_log(spark, data_dir), time_range, as_of)


def daily_kpis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPIs per UTC day of event time."""
    return kpis.daily_kpis(load_traffic_log(spark, data_dir))


def kpi_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert rows per country."""
    return kpis.kpi_alerts(kpis.country_kpis(load_traffic_log(spark, data_dir)), by=["country"])


def kpi_signals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status signal per country and rate metric."""
    return kpis.kpi_signals(kpis.country_kpis(load_traffic_log(spark, data_dir)), by=["country"])


def alert_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Critical alerts and warnings per country."""
    return kpis.alert_counts(kpis.country_kpis(load_traffic_log(spark, data_dir)), by=["country"])


def country_kpi_trends_job(spark: SparkSession, data_dir: str, time_range: str = "7d",
                           as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """Week-over-week change of each KPI per country."""
    return kpis.country_kpi_trends(load_traffic_log(spark, data_dir), as_of, time_range)


def campaign_kpi_trends_job(spark: SparkSession, data_dir: str, time_range: str = "7d",
                            as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """Week-over-week change of each KPI per campaign source."""
    return kpis.campaign_kpi_trends(load_traffic_log(spark, data_dir), as_of, time_range)


def hourly_traffic_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPIs per UTC weekday and hour, to time campaigns and staffing."""
    return kpis.hourly_traffic_profile(load_traffic_log(spark, data_dir))


def device_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where mobile traffic converts: visits, bot share and conversion rate per country and device."""
    return regions.device_mix(load_traffic_log(spark, data_dir))


# --- regions ---------------------------------------------------------------------------

def regional_performance_job(spark: SparkSession, data_dir: str, country: str = "",
                             campaign: str = "") -> DataFrame:
    """Per-country demand report, largest markets first (``rank``)."""
    return regions.regional_performance(load_traffic_log(spark, data_dir), country, campaign, ranked=True)


def market_health_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Health score, label, bands and bot split per country."""
    return regions.market_health(regions.regional_performance(load_traffic_log(spark, data_dir)))


def regional_portfolio_job(spark: SparkSession, data_dir: str, country: str = "Namibia",
                           campaign: str = "") -> DataFrame:
    """Portfolio totals of the regional view."""
    return regions.regional_portfolio(load_traffic_log(spark, data_dir), country, campaign)


def filter_options_job(spark: SparkSession, data_dir: str, campaign: str = "") -> DataFrame:
    """Distinct countries and campaigns offered as filters."""
    return regions.filter_options(load_traffic_log(spark, data_dir), campaign)


def regional_insights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three regional leaders."""
    return regions.regional_insights(regions.regional_performance(load_traffic_log(spark, data_dir)))


# --- campaigns -------------------------------------------------------------------------

def campaign_performance_job(spark: SparkSession, data_dir: str, country: str = "") -> DataFrame:
    """Per-campaign report, largest first (``rank``)."""
    return camp.campaign_performance(load_traffic_log(spark, data_dir), country, ranked=True)


def _roi(spark: SparkSession, data_dir: str) -> DataFrame:
    return camp.campaign_roi(camp.campaign_performance(load_traffic_log(spark, data_dir)))


def campaign_roi_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost, revenue, ROI, CPA, efficiency, grade and bands per campaign."""
    return _roi(spark, data_dir).drop("high_value_count", "bot_count")


def efficiency_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Efficiency matrix points per campaign with traffic."""
    return camp.efficiency_matrix(_roi(spark, data_dir))


def campaign_portfolio_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Portfolio totals over all campaigns."""
    return camp.campaign_portfolio(_roi(spark, data_dir))


def top_campaigns_job(spark: SparkSession, data_dir: str, sort_by: str = "roi", k: int = 8) -> DataFrame:
    """The ``k`` campaigns with the highest ``sort_by``."""
    return camp.top_campaigns(_roi(spark, data_dir), sort_by, False, k)


def campaign_insights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three campaign leaders."""
    return camp.campaign_insights(_roi(spark, data_dir))


# --- leads -----------------------------------------------------------------------------

def anomaly_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomaly score of every visit."""
    log = load_traffic_log(spark, data_dir)
    return leads.with_anomaly_score(log).select("row_seq", "anomaly_score")


def lead_urgency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Urgency of every open lead."""
    return leads.urgency_report(load_traffic_log(spark, data_dir))


def priority_opportunities_job(spark: SparkSession, data_dir: str, country: str = "",
                               campaign: str = "", k: int = 15, time_range: str = "all",
                               as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """The ``k`` open leads of the trailing range with the highest anomaly-weighted lead score."""
    log = filter_time_range(load_traffic_log(spark, data_dir), time_range, as_of)
    return leads.priority_opportunities(log, country, campaign, k)


def urgent_opportunities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most urgent of the priority opportunities."""
    return leads.urgent_opportunities(priority_opportunities_job(spark, data_dir))


def campaign_attribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversions per campaign by the visitor's first and last touch."""
    return attribution.campaign_attribution(load_traffic_log(spark, data_dir))


def country_call_lists_job(spark: SparkSession, data_dir: str, time_range: str = "7d",
                           as_of: datetime = REPORT_AS_OF, k: int = 15) -> DataFrame:
    """The leads that each country's sales team should call first this week."""
    return leads.country_call_lists(load_traffic_log(spark, data_dir), time_range, as_of, k)


def demand_forecast_job(spark: SparkSession, data_dir: str, as_of: datetime = FORECAST_AS_OF) -> DataFrame:
    """Visits to expect per country and day of the coming week, to plan the regional sales teams."""
    return forecasts.demand_forecast(load_traffic_log(spark, data_dir), as_of)


def conversion_odds_job(spark: SparkSession, data_dir: str, as_of: datetime = FORECAST_AS_OF) -> DataFrame:
    """Chance to convert of each of the week's visits, so that the most promising leads are called first."""
    return forecasts.conversion_odds(load_traffic_log(spark, data_dir), as_of)


# --- reference SQL (DuckDB) ---------------------------------------------------------------

SUMMARY_KPIS_SQL = f"SELECT {kpi_select()} FROM traffic_log"

TRAFFIC_DISTRIBUTION_SQL = f"SELECT {LABEL} AS traffic_type, count(*) AS count FROM traffic_log GROUP BY 1"

_WEEK = "ts >= TIMESTAMPTZ '2026-03-24 00:00:00+00' AND ts < TIMESTAMPTZ '2026-03-31 00:00:00+00'"
_WEEK_BEFORE = "ts >= TIMESTAMPTZ '2026-03-17 00:00:00+00' AND ts < TIMESTAMPTZ '2026-03-24 00:00:00+00'"

PREVIOUS_PERIOD_KPIS_SQL = f"SELECT {kpi_select()} FROM traffic_log WHERE {_WEEK_BEFORE}"

DAILY_KPIS_SQL = (f"SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, {kpi_select()} "
                  f"FROM traffic_log GROUP BY 1")

FILTER_SEGMENT_SQL = ("SELECT * FROM traffic_log WHERE country = 'Botswana' "
                      "AND campaign_source = 'google_ads'")

FILTER_TIME_RANGE_SQL = f"SELECT * FROM traffic_log WHERE {_WEEK}"

OPEN_LEADS_SQL = "SELECT * FROM traffic_log WHERE conversion_flag = 'no' AND lead_score > 60 AND NOT isnan(lead_score)"

ANOMALY_SCORE_SQL = f"SELECT row_seq, {ANOMALY} AS anomaly_score FROM traffic_log"

_COUNTRY_KPIS = f"SELECT country, {kpi_select()} FROM traffic_log WHERE {HAS_COUNTRY} GROUP BY country"

REGIONAL_PERFORMANCE_SQL = f"""
WITH g AS (
  SELECT country, count(*) AS total_traffic,
         count(*) FILTER (WHERE {LABEL} = 'Bot') AS bot_traffic,
         count(*) FILTER (WHERE conversion_flag = 'yes') AS conversions,
         {r1(f'avg({LEAD})')} AS avg_lead_score,
         count(*) FILTER (WHERE {LABEL} = 'High-Value') AS high_value_count
  FROM traffic_log WHERE {HAS_COUNTRY} GROUP BY country)
SELECT CAST(row_number() OVER (ORDER BY total_traffic DESC, country) AS INTEGER) AS rank,
       country, total_traffic, bot_traffic, {pct('bot_traffic', 'total_traffic')} AS bot_percentage,
       conversions, {pct('conversions', 'total_traffic')} AS conversion_rate, avg_lead_score,
       CAST(conversions * 1250.0 AS DOUBLE) AS projected_revenue, high_value_count
FROM g
"""

KPI_SIGNALS_SQL = f"""
WITH k AS ({_COUNTRY_KPIS}),
u AS (
  SELECT country, 'bot_percentage' AS metric, coalesce(bot_percentage, 0.0) AS value FROM k
  UNION ALL SELECT country, 'conversion_rate', coalesce(conversion_rate, 0.0) FROM k
  UNION ALL SELECT country, 'avg_lead_score', coalesce(avg_lead_score, 0.0) FROM k)
SELECT country, metric, value,
  CASE WHEN metric = 'bot_percentage' THEN
         CASE WHEN value >= 60 THEN 'CRITICAL' WHEN value >= 45 THEN 'WARNING' ELSE 'GOOD' END
       WHEN metric = 'conversion_rate' THEN
         CASE WHEN value <= 3 THEN 'LOW' WHEN value <= 5 THEN 'FAIR' ELSE 'GOOD' END
       ELSE CASE WHEN value <= 30 THEN 'LOW' WHEN value <= 40 THEN 'FAIR' ELSE 'GOOD' END END AS signal
FROM u
"""

ALERT_COUNTS_SQL = f"""
WITH k AS ({_COUNTRY_KPIS})
SELECT country,
  CAST(CASE WHEN coalesce(bot_percentage, 0) >= 60 THEN 1 ELSE 0 END AS BIGINT) AS critical_count,
  CAST((CASE WHEN coalesce(bot_percentage, 0) >= 45 AND coalesce(bot_percentage, 0) < 60 THEN 1 ELSE 0 END)
     + (CASE WHEN coalesce(conversion_rate, 0) < 5 THEN 1 ELSE 0 END)
     + (CASE WHEN coalesce(avg_lead_score, 0) < 40 THEN 1 ELSE 0 END) AS BIGINT) AS warning_count
FROM k
"""

CAMPAIGN_PERFORMANCE_SQL = f"""
WITH g AS (
  SELECT campaign_source, count(*) AS traffic,
         count(*) FILTER (WHERE {LABEL} = 'High-Value') AS high_value_count,
         count(*) FILTER (WHERE {LABEL} = 'Bot') AS bot_count,
         count(*) FILTER (WHERE conversion_flag = 'yes') AS conversions
  FROM traffic_log WHERE campaign_source IS NOT NULL GROUP BY campaign_source)
SELECT CAST(row_number() OVER (ORDER BY traffic DESC, campaign_source) AS INTEGER) AS rank,
       campaign_source, traffic, high_value_count, bot_count, conversions,
       {pct('conversions', 'traffic')} AS conversion_rate,
       {pct('high_value_count', 'traffic')} AS hv_percentage
FROM g
"""

FILTER_OPTIONS_SQL = """
WITH v AS (
  SELECT DISTINCT 'country' AS dimension, country AS value FROM traffic_log WHERE country IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'campaign', campaign_source FROM traffic_log WHERE campaign_source IS NOT NULL)
SELECT dimension, value,
       CAST(row_number() OVER (PARTITION BY dimension ORDER BY value) AS INTEGER) AS rank
FROM v
"""

PRIORITY_OPPORTUNITIES_SQL = f"""
WITH o AS (
  SELECT *, {ANOMALY} AS anomaly_score FROM traffic_log
  WHERE conversion_flag = 'no' AND lead_score > 60 AND NOT isnan(lead_score)),
t AS (
  SELECT *, row_number() OVER (ORDER BY lead_score * anomaly_score / 100.0 DESC, row_seq) AS rn FROM o)
SELECT CAST(rn AS INTEGER) AS rank, log_id, country, campaign_source, lead_score,
       {LABEL} AS traffic_type, engagement_score, anomaly_score,
       'High Lead Potential — Qualify or escalate to security' AS action
FROM t WHERE rn <= 15
"""

REGIONAL_PORTFOLIO_SQL = f"""
SELECT count(country) AS total_traffic,
       count(*) FILTER (WHERE conversion_flag = 'yes') AS total_conversions,
       CASE WHEN count(*) > 0 THEN {r1("(count(*) FILTER (WHERE conversion_flag = 'yes')) / count(*) * 100.0")}
            ELSE 0.0 END AS avg_conversion_rate,
       CAST((count(*) FILTER (WHERE conversion_flag = 'yes' AND {HAS_COUNTRY} AND country = 'Namibia')) * 1250.0
            AS DOUBLE) AS projected_revenue,
       count(DISTINCT CASE WHEN {HAS_COUNTRY} AND country = 'Namibia' THEN country END) AS market_count
FROM traffic_log
"""

_NAN_FREE = "CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}"

INGEST_TRAFFIC_LOG_SQL = f"""
SELECT row_seq, log_id, ts, ip_address, country, campaign_source, {LABEL} AS traffic_type, conversion_flag,
       {_NAN_FREE.format(c='lead_score')}, pages_viewed, {_NAN_FREE.format(c='time_on_site')},
       {_NAN_FREE.format(c='engagement_score')}, {_NAN_FREE.format(c='bot_score')},
       CAST(requests_per_ip AS DOUBLE) AS requests_per_ip, requests_per_session, hour_of_day, is_weekend,
       is_business_hours, {_NAN_FREE.format(c='seconds_since_last_request')},
       {_NAN_FREE.format(c='avg_time_per_page')}, is_bounce, CAST(error_count AS DOUBLE) AS error_count,
       CAST(bot_indicator_user_agent AS DOUBLE) AS bot_indicator_user_agent,
       CAST(bot_indicator_high_freq AS DOUBLE) AS bot_indicator_high_freq,
       CAST(bot_indicator_fast_requests AS DOUBLE) AS bot_indicator_fast_requests,
       session_id, user_agent, device_type
FROM traffic_log
"""

DATASET_PROFILE_SQL = """
SELECT count(*) AS records_count, CAST(28 AS INTEGER) AS column_count,
       ['row_seq', 'log_id', 'ts', 'ip_address', 'country', 'campaign_source', 'traffic_type',
        'conversion_flag', 'lead_score', 'pages_viewed', 'time_on_site', 'engagement_score', 'bot_score',
        'requests_per_ip', 'requests_per_session', 'hour_of_day', 'is_weekend', 'is_business_hours',
        'seconds_since_last_request', 'avg_time_per_page', 'is_bounce', 'error_count',
        'bot_indicator_user_agent', 'bot_indicator_high_freq', 'bot_indicator_fast_requests',
        'session_id', 'user_agent', 'device_type'] AS columns
FROM traffic_log
"""

_METRIC_PAIRS = " UNION ALL ".join(
    f"SELECT {{key}}'{m}' AS metric, CAST(c.{m} AS DOUBLE) AS current, CAST(p.{m} AS DOUBLE) AS previous FROM {{src}}"
    for m in kpis.KPI_METRICS)

_TREND = """
  CASE WHEN previous IS NULL OR previous = 0 THEN 0.0 ELSE coalesce(current, 0.0) - previous END AS change,
  CASE WHEN previous IS NULL OR previous = 0 THEN 0.0
       ELSE (coalesce(current, 0.0) - previous) / previous * 100.0 END AS percent"""

_DIRECTION = "CASE WHEN change > 0 THEN 'up' WHEN change < 0 THEN 'down' ELSE 'neutral' END"

DASHBOARD_SUMMARY_SQL = f"""
WITH c AS (SELECT {kpi_select()} FROM traffic_log WHERE {_WEEK}),
p AS (SELECT {kpi_select()} FROM traffic_log WHERE {_WEEK_BEFORE}),
pairs AS ({_METRIC_PAIRS.format(key='', src='c, p')}),
t AS (SELECT metric, current, previous, {_TREND} FROM pairs),
d AS (SELECT *, {_DIRECTION} AS direction FROM t)
SELECT metric, current, previous, change, percent, direction,
  CASE WHEN direction = 'neutral' THEN NULL WHEN metric = 'bot_percentage' THEN direction = 'down'
       ELSE direction = 'up' END AS favourable,
  CASE WHEN metric = 'bot_percentage' THEN
         CASE WHEN coalesce(current, 0) >= 60 THEN 'CRITICAL' WHEN coalesce(current, 0) >= 45 THEN 'WARNING' ELSE 'GOOD' END
       WHEN metric = 'conversion_rate' THEN
         CASE WHEN coalesce(current, 0) <= 3 THEN 'LOW' WHEN coalesce(current, 0) <= 5 THEN 'FAIR' ELSE 'GOOD' END
       WHEN metric = 'avg_lead_score' THEN
         CASE WHEN coalesce(current, 0) <= 30 THEN 'LOW' WHEN coalesce(current, 0) <= 40 THEN 'FAIR' ELSE 'GOOD' END
  END AS signal
FROM d
"""

def _group_trends_sql(key: str, condition: str) -> str:
    """Week-over-week KPI trends per group: two per-week aggregates joined on the key."""
    pairs = " UNION ALL ".join(
        f"SELECT {key}, '{m}' AS metric, coalesce(CAST(c.{m} AS DOUBLE), 0.0) AS current, "
        f"coalesce(CAST(p.{m} AS DOUBLE), 0.0) AS previous FROM c FULL OUTER JOIN p USING ({key})"
        for m in kpis.KPI_METRICS)
    return f"""
WITH c AS (SELECT {key}, {kpi_select()} FROM traffic_log WHERE {condition} AND {_WEEK} GROUP BY {key}),
p AS (SELECT {key}, {kpi_select()} FROM traffic_log WHERE {condition} AND {_WEEK_BEFORE} GROUP BY {key}),
pairs AS ({pairs}),
t AS (SELECT {key}, metric, current, previous, {_TREND} FROM pairs)
SELECT {key}, metric, current, previous, change, percent, {_DIRECTION} AS direction FROM t
"""


COUNTRY_KPI_TRENDS_SQL = _group_trends_sql("country", HAS_COUNTRY)

CAMPAIGN_KPI_TRENDS_SQL = _group_trends_sql("campaign_source", "campaign_source IS NOT NULL")

HOURLY_TRAFFIC_PROFILE_SQL = (
    "SELECT CAST(isodow(ts AT TIME ZONE 'UTC') AS INTEGER) AS weekday, "
    "CAST(hour(ts AT TIME ZONE 'UTC') AS INTEGER) AS hour, " + kpi_select() +
    " FROM traffic_log GROUP BY 1, 2")

# Reports derived from the regional and campaign reports (reference SQL) -------------------

_REGIONS = REGIONAL_PERFORMANCE_SQL

MARKET_HEALTH_SQL = f"""
WITH r AS ({_REGIONS}),
s AS (
  SELECT *, CAST(least(greatest(
      (CASE WHEN conversion_rate >= 15 THEN 30 WHEN conversion_rate >= 10 THEN 20 WHEN conversion_rate >= 5 THEN 10 ELSE 0 END)
    + (CASE WHEN coalesce(avg_lead_score, 0) >= 70 THEN 20 WHEN coalesce(avg_lead_score, 0) >= 50 THEN 10 ELSE 0 END)
    + (CASE WHEN high_value_count >= 1000 THEN 20 WHEN high_value_count >= 500 THEN 10 ELSE 0 END)
    + (CASE WHEN total_traffic >= 10000 THEN 15 WHEN total_traffic >= 5000 THEN 10 ELSE 0 END)
    + (CASE WHEN bot_percentage >= 60 THEN -20 WHEN bot_percentage >= 40 THEN -10 ELSE 0 END), 0), 100) AS INTEGER)
    AS health_score
  FROM r)
SELECT country, total_traffic, bot_traffic, total_traffic - bot_traffic AS legit_traffic, conversion_rate,
  health_score,
  CASE WHEN health_score >= 70 THEN 'Excellent' WHEN health_score >= 50 THEN 'Good'
       WHEN health_score >= 30 THEN 'Fair' ELSE 'Poor' END AS health_label,
  CASE WHEN conversion_rate >= 5 THEN 'green' WHEN conversion_rate >= 3.5 THEN 'amber' ELSE 'red' END AS conversion_band,
  CASE WHEN coalesce(avg_lead_score, 0) >= 50 THEN 'green' WHEN coalesce(avg_lead_score, 0) >= 35 THEN 'amber'
       ELSE 'red' END AS lead_band,
  CASE WHEN bot_percentage <= 30 THEN 'green' WHEN bot_percentage <= 45 THEN 'amber' ELSE 'red' END AS bot_band
FROM s
"""

REGIONAL_INSIGHTS_SQL = f"""
WITH r AS ({_REGIONS}),
best_rate AS (SELECT country, conversion_rate AS value FROM r ORDER BY conversion_rate DESC, rank LIMIT 1),
best_bot AS (SELECT country, bot_percentage AS value FROM r ORDER BY bot_percentage DESC, rank LIMIT 1)
SELECT 'top_performer' AS insight, country, value FROM best_rate
UNION ALL SELECT 'highest_bot_share', country, value FROM best_bot
UNION ALL SELECT 'best_conversion', country, value FROM best_rate
"""

_ROI = f"""
WITH c AS ({CAMPAIGN_PERFORMANCE_SQL}),
m AS (
  SELECT *, traffic * 1.5 AS total_cost, conversions * 1500.0 AS projected_revenue FROM c),
roi AS (
  SELECT *,
    CASE WHEN total_cost = 0 THEN 0.0 ELSE (projected_revenue - total_cost) / total_cost * 100.0 END AS roi,
    CASE WHEN conversions = 0 THEN 0.0 ELSE total_cost / conversions END AS cpa,
    CASE WHEN conversion_rate = 0 OR hv_percentage = 0 THEN 0.0
         ELSE conversion_rate / hv_percentage * 100.0 END AS efficiency
  FROM m)
"""


def _tier(col: str, excellent: int, good: int, fair: int) -> str:
    return (f"CASE WHEN {col} >= {excellent} THEN 'Excellent' WHEN {col} >= {good} THEN 'Good' "
            f"WHEN {col} >= {fair} THEN 'Fair' ELSE 'Poor' END")


_GRADE = "CASE WHEN roi >= 300 THEN 'A' WHEN roi >= 150 THEN 'B' WHEN roi >= 50 THEN 'C' ELSE 'D' END"

CAMPAIGN_ROI_SQL = _ROI + f"""
SELECT campaign_source, traffic, conversions, conversion_rate, hv_percentage, total_cost, projected_revenue,
       roi, cpa, efficiency, {_GRADE} AS grade, {_tier('conversion_rate', 8, 5, 3)} AS conversion_band,
       {_tier('roi', 300, 150, 50)} AS roi_band, {_tier('efficiency', 75, 50, 25)} AS efficiency_band
FROM roi
"""

EFFICIENCY_MATRIX_SQL = _ROI + f"""
SELECT campaign_source, conversion_rate, hv_percentage, traffic, roi, {_GRADE} AS grade FROM roi WHERE traffic > 0
"""

CAMPAIGN_PORTFOLIO_SQL = _ROI + """
, t AS (
  SELECT count(*) AS campaign_count, CAST(coalesce(sum(traffic), 0) AS BIGINT) AS total_traffic,
         CAST(coalesce(sum(conversions), 0) AS BIGINT) AS total_conversions,
         coalesce(sum(projected_revenue), 0.0) AS total_revenue, coalesce(sum(total_cost), 0.0) AS total_cost,
         coalesce(bool_or(traffic > 0 OR conversions > 0), false) AS has_data
  FROM roi)
SELECT campaign_count, total_traffic, total_conversions, total_revenue, total_cost,
  CASE WHEN total_cost = 0 THEN 0.0 ELSE (total_revenue - total_cost) / total_cost * 100.0 END AS portfolio_roi,
  CASE WHEN total_traffic = 0 THEN 0.0 ELSE total_conversions / total_traffic * 100.0 END
    AS portfolio_conversion_rate,
  CASE WHEN total_conversions = 0 THEN 0.0 ELSE total_cost / total_conversions END AS portfolio_cpa, has_data
FROM t
"""

TOP_CAMPAIGNS_SQL = _ROI + f"""
, ordered AS (
  SELECT *, row_number() OVER (ORDER BY roi DESC, traffic DESC, campaign_source) AS position FROM roi)
SELECT CAST(position AS INTEGER) AS rank, campaign_source, traffic, conversions, conversion_rate, roi,
       {_GRADE} AS grade
FROM ordered WHERE position <= 8
"""

CAMPAIGN_INSIGHTS_SQL = _ROI + """
, a AS (SELECT campaign_source, roi AS value FROM roi ORDER BY roi DESC, rank LIMIT 1),
b AS (SELECT campaign_source, conversion_rate AS value FROM roi ORDER BY conversion_rate DESC, rank LIMIT 1),
c2 AS (SELECT campaign_source, CAST(traffic AS DOUBLE) AS value FROM roi ORDER BY traffic DESC, rank LIMIT 1)
SELECT 'top_performer' AS insight, campaign_source, value FROM a
UNION ALL SELECT 'most_efficient', campaign_source, value FROM b
UNION ALL SELECT 'highest_traffic', campaign_source, value FROM c2
"""

_URGENCY = """
  CAST((CASE WHEN lead_score >= 80 THEN 40 WHEN lead_score >= 60 THEN 25 ELSE 0 END)
     + (CASE WHEN coalesce(CASE WHEN isnan(engagement_score) THEN NULL ELSE engagement_score END, 0) >= 4 THEN 20
             WHEN coalesce(CASE WHEN isnan(engagement_score) THEN NULL ELSE engagement_score END, 0) >= 3 THEN 10
             ELSE 0 END)
     + (CASE WHEN anomaly_score >= 70 THEN 30 ELSE 0 END) AS INTEGER)"""


def _urgency_labels(col: str) -> str:
    return (f"CASE WHEN {col} >= 80 THEN 'CRITICAL' WHEN {col} >= 60 THEN 'HIGH' WHEN {col} >= 40 THEN 'MEDIUM' "
            f"ELSE 'LOW' END AS urgency_label, "
            f"CASE WHEN {col} >= 80 THEN 'Contact within 2 hours' WHEN {col} >= 60 THEN 'Contact within 24 hours' "
            f"WHEN {col} >= 40 THEN 'Contact within 3 days' ELSE 'Review within 7 days' END AS action_time")


LEAD_URGENCY_SQL = f"""
WITH o AS (
  SELECT *, {ANOMALY} AS anomaly_score FROM traffic_log
  WHERE conversion_flag = 'no' AND lead_score > 60 AND NOT isnan(lead_score)),
u AS (SELECT *, {_URGENCY} AS urgency_score FROM o)
SELECT row_seq, log_id, lead_score, engagement_score, anomaly_score, urgency_score, {_urgency_labels('urgency_score')}
FROM u
"""

URGENT_OPPORTUNITIES_SQL = f"""
WITH p AS ({PRIORITY_OPPORTUNITIES_SQL}),
u AS (SELECT *, {_URGENCY} AS urgency_score FROM p),
r AS (SELECT *, row_number() OVER (ORDER BY urgency_score DESC, rank) AS new_rank FROM u)
SELECT CAST(new_rank AS INTEGER) AS rank, rank AS source_rank, log_id, lead_score, engagement_score, anomaly_score,
       urgency_score, {_urgency_labels('urgency_score')}
FROM r WHERE new_rank <= 5
"""

ROLE_VIEW_SQL = f"SELECT * EXCLUDE (engagement_score) FROM ({PRIORITY_OPPORTUNITIES_SQL})"

CAMPAIGN_ATTRIBUTION_SQL = """
WITH v AS (
  SELECT campaign_source, conversion_flag,
         first_value(campaign_source IGNORE NULLS) OVER w AS first_touch, last_value(campaign_source IGNORE NULLS) OVER w AS last_touch
  FROM traffic_log WHERE ip_address IS NOT NULL
  WINDOW w AS (PARTITION BY ip_address ORDER BY ts, row_seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
c AS (SELECT * FROM v WHERE conversion_flag = 'yes'),
f AS (SELECT first_touch, count(*) AS n FROM c GROUP BY 1),
l AS (SELECT last_touch, count(*) AS n FROM c GROUP BY 1)
SELECT s.campaign_source, coalesce(f.n, 0) AS first_touch_conversions, coalesce(l.n, 0) AS last_touch_conversions
FROM (SELECT DISTINCT campaign_source FROM traffic_log WHERE campaign_source IS NOT NULL) s
LEFT JOIN f ON first_touch = campaign_source LEFT JOIN l ON last_touch = campaign_source
"""

COUNTRY_CALL_LISTS_SQL = f"""
WITH o AS (
  SELECT *, {ANOMALY} AS anomaly_score FROM traffic_log
  WHERE conversion_flag = 'no' AND lead_score > 60 AND NOT isnan(lead_score) AND {HAS_COUNTRY}
    AND ts >= TIMESTAMPTZ '2026-03-24 00:00:00+00' AND ts < TIMESTAMPTZ '2026-03-31 00:00:00+00'),
u AS (SELECT *, {_URGENCY} AS urgency_score,
             row_number() OVER (PARTITION BY country ORDER BY lead_score * anomaly_score / 100.0 DESC, row_seq) AS rn FROM o)
SELECT country, CAST(rn AS INTEGER) AS rank, row_seq, log_id, campaign_source, lead_score, anomaly_score, {_urgency_labels('urgency_score')}
FROM u WHERE rn <= 15
"""
