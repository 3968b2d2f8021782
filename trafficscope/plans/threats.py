"""Threat-intelligence jobs: bot selection, abuse scores, per-address threats, scans."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ..operators import threats
from ..session import input_version, shared_path
from ..sources.traffic import load_table, load_traffic_log, table_path, write_table
from .sql_helpers import ABUSE, LABEL, num


def select_bots_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bot visits by case- and space-insensitive label, with the fallbacks."""
    return threats.select_bots(load_traffic_log(spark, data_dir))


def bot_score_outliers_job(spark: SparkSession, data_dir: str, q: float = 0.8) -> DataFrame:
    """Visits at or above the exact interpolated ``q`` quantile of bot score."""
    out = threats.bot_score_outliers(load_traffic_log(spark, data_dir), q, exact=True)
    return out.select("row_seq", "bot_score", "threshold")


def bot_score_outliers_approx_job(spark: SparkSession, data_dir: str, q: float = 0.8) -> DataFrame:
    """Visits at or above an approximate ``q`` quantile of bot score (one pass, bounded memory)."""
    out = threats.bot_score_outliers(load_traffic_log(spark, data_dir), q, exact=False)
    return out.select("row_seq", "bot_score", "threshold")


def abuse_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Abuse score of every visit."""
    return threats.with_abuse_score(load_traffic_log(spark, data_dir)).select("row_seq", "abuse_score")


def ip_threats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Threat table of every bot address."""
    return threats.ip_threats(load_traffic_log(spark, data_dir))


def threat_list_path(spark: SparkSession, data_dir: str) -> str:
    """Where the stored threat list of ``data_dir`` is kept."""
    return shared_path(spark, "tables", f"threat_list-{input_version(spark, table_path(data_dir, 'traffic_log'))}")


def threat_intel_build_job(spark: SparkSession, data_dir: str, cap: int = 200) -> DataFrame:
    """Build and store the ``cap`` highest-scoring bot addresses; return the stored list.

    The list is written once and read by the summary, action, severity and top-threat
    reports, so they do not rescan the log. A rebuild replaces it.
    """
    path = threat_list_path(spark, data_dir)
    write_table(threats.threat_list(threats.ip_threats(load_traffic_log(spark, data_dir)), cap), path)
    return spark.read.parquet(path)


def stored_threats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored threat list, built first if it does not exist yet."""
    try:
        return spark.read.parquet(threat_list_path(spark, data_dir))
    except AnalysisException:
        return threat_intel_build_job(spark, data_dir)


def top_threats_job(spark: SparkSession, data_dir: str, limit: int = 60,
                    sort_by: str = "abuse_score") -> DataFrame:
    """The threat view: the first ``limit`` stored threats re-sorted by ``sort_by``."""
    return threats.top_threats(stored_threats(spark, data_dir), limit, 200, sort_by)


def threat_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bot requests, unique bot addresses, mean abuse score, block and monitor counts."""
    log = load_traffic_log(spark, data_dir)
    selected, mode = threats.bot_selection(log)
    return threats.summarise_threats(threats.bot_request_total(log, mode, selected),
                                  stored_threats(spark, data_dir))


def threat_actions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of stored threats per recommended action."""
    return threats.threat_actions(stored_threats(spark, data_dir))


def threat_severity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severity counts and score range of the stored threats."""
    return threats.threat_severity(stored_threats(spark, data_dir))


def ip_scan_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict and action for every submitted address, from the uncapped threat table."""
    targets = load_table(spark, data_dir, "scan_targets")
    ips = threats.ip_threats(load_traffic_log(spark, data_dir))
    return threats.scan_ips(targets.select("scan_id", "ip_address"), ips)


def block_list_impact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each recommended block would save in requests and cost in visits and conversions."""
    return threats.block_list_impact(load_traffic_log(spark, data_dir), load_table(spark, data_dir, "web_requests"))


# --- reference SQL (DuckDB) ---------------------------------------------------------------

_IND = ["bot_indicator_user_agent", "bot_indicator_high_freq", "bot_indicator_fast_requests"]

_IP_THREATS = f"""
WITH b AS (
  SELECT ip_address, row_seq, country, {', '.join(f'CAST({num(c)} AS INTEGER) AS {c}' for c in _IND)},
         {ABUSE} AS s
  FROM traffic_log WHERE lower({LABEL}) = 'bot' AND ip_address IS NOT NULL),
agg AS (SELECT ip_address, max(s) AS abuse_score, count(*) AS requests FROM b GROUP BY ip_address),
last AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ip_address ORDER BY row_seq DESC) AS rn FROM b)
  WHERE rn = 1),
t AS (
  SELECT agg.ip_address, agg.abuse_score, agg.requests,
         coalesce(last.country, '—') AS country, coalesce(last.country, '—') AS country_code,
         {', '.join(f'last.{c}' for c in _IND)},
         CASE WHEN abuse_score >= 75 THEN 'MALICIOUS' WHEN abuse_score >= 50 THEN 'SUSPICIOUS' ELSE 'SAFE' END AS verdict,
         CASE WHEN abuse_score >= 75 THEN 'Critical' WHEN abuse_score >= 50 THEN 'High' ELSE 'Medium' END AS severity,
         CASE WHEN abuse_score >= 70 THEN 'block' ELSE 'monitor' END AS recommended_action,
         least(floor(50 + abuse_score * 0.5), 95) / 100.0 AS confidence
  FROM agg JOIN last USING (ip_address))
"""

IP_THREATS_SQL = _IP_THREATS + "SELECT * FROM t"

THREAT_INTEL_BUILD_SQL = _IP_THREATS + """
SELECT CAST(rank AS INTEGER) AS rank, * EXCLUDE (rank) FROM (
  SELECT row_number() OVER (ORDER BY abuse_score DESC, ip_address) AS rank, * FROM t) WHERE rank <= 200
"""

TOP_THREATS_SQL = _IP_THREATS + """
SELECT CAST(row_number() OVER (ORDER BY abuse_score DESC, ip_address) AS INTEGER) AS rank, * FROM (
  SELECT * FROM t ORDER BY abuse_score DESC, ip_address LIMIT 60)
"""

THREAT_SUMMARY_SQL = _IP_THREATS + f"""
, top AS (SELECT * FROM t ORDER BY abuse_score DESC, ip_address LIMIT 200)
SELECT (SELECT count(*) FROM traffic_log WHERE lower({LABEL}) = 'bot') AS total_bot_requests,
       count(*) AS unique_bot_ips,
       coalesce(CAST(printf('%.1f', avg(abuse_score)) AS DOUBLE), 0.0) AS avg_abuse_score,
       count(*) FILTER (WHERE recommended_action = 'block') AS block_count,
       count(*) FILTER (WHERE recommended_action = 'monitor') AS monitor_count
FROM top
"""

THREAT_SEVERITY_SQL = _IP_THREATS + """
, top AS (SELECT * FROM t ORDER BY abuse_score DESC, ip_address LIMIT 200)
SELECT count(*) FILTER (WHERE abuse_score >= 75) AS critical_count,
       count(*) FILTER (WHERE abuse_score >= 50 AND abuse_score < 75) AS high_count,
       count(*) FILTER (WHERE abuse_score < 50) AS medium_count,
       min(abuse_score) AS min_score, max(abuse_score) AS max_score
FROM top
"""

ABUSE_SCORE_SQL = f"SELECT row_seq, {ABUSE} AS abuse_score FROM traffic_log"

SELECT_BOTS_SQL = f"SELECT * FROM traffic_log WHERE lower({LABEL}) = 'bot'"

BOT_SCORE_OUTLIERS_SQL = """
WITH q AS (SELECT quantile_cont(bot_score, 0.8) AS threshold FROM traffic_log
           WHERE bot_score IS NOT NULL AND NOT isnan(bot_score))
SELECT row_seq, bot_score, threshold FROM traffic_log, q
WHERE bot_score >= threshold AND NOT isnan(bot_score)
"""

IP_SCAN_LOOKUP_SQL = _IP_THREATS + """
SELECT s.scan_id, s.ip_address, t.ip_address IS NOT NULL AS known,
       coalesce(t.abuse_score, 0.0) AS abuse_score,
       CASE WHEN coalesce(t.abuse_score, 0) > 75 THEN 'MALICIOUS'
            WHEN coalesce(t.abuse_score, 0) > 40 THEN 'SUSPICIOUS' ELSE 'CLEAN' END AS verdict,
       CASE WHEN coalesce(t.abuse_score, 0) > 75 THEN 'BLOCK RECOMMENDED'
            WHEN coalesce(t.abuse_score, 0) > 40 THEN 'MONITOR' ELSE 'ALLOW ACCESS' END AS action
FROM scan_targets s LEFT JOIN t ON s.ip_address = t.ip_address
"""

THREAT_ACTIONS_SQL = _IP_THREATS + """
, top AS (SELECT * FROM t ORDER BY abuse_score DESC, ip_address LIMIT 200),
n AS (SELECT count(*) AS total FROM top)
SELECT a.action, count(top.ip_address) AS count,
       CAST(printf('%.1f', count(top.ip_address) / greatest(max(n.total), 1) * 100.0) AS DOUBLE) AS percentage
FROM (VALUES ('block'), ('monitor')) a(action) CROSS JOIN n
LEFT JOIN top ON top.recommended_action = a.action
GROUP BY a.action
"""

BLOCK_LIST_IMPACT_SQL = _IP_THREATS + f"""
, r AS (SELECT ip_address, count(*) AS n, sum(bytes_sent) AS size
        FROM (SELECT DISTINCT request_id, ip_address, bytes_sent FROM web_requests) GROUP BY ip_address),
v AS (SELECT ip_address, count(*) FILTER (WHERE coalesce(lower({LABEL}), '') <> 'bot') AS legit,
             count(*) FILTER (WHERE conversion_flag = 'yes') AS conversions FROM traffic_log GROUP BY ip_address)
SELECT t.ip_address, t.abuse_score, coalesce(r.n, 0) AS requests_saved, CAST(coalesce(r.size, 0) AS BIGINT) AS bytes_saved,
       v.legit AS legit_visits_lost, v.conversions AS conversions_lost
FROM t JOIN v USING (ip_address) LEFT JOIN r USING (ip_address) WHERE t.recommended_action = 'block'
"""
