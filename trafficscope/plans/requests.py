"""Jobs over raw request lines: ingest, velocity, sessions, calendar, indicators, features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import erasure, pages, sessions
from ..session import input_tag, shared_path
from ..sources.releases import publish, read_release
from ..sources.requests import distinct_requests, ingest_web_requests
from ..sources.traffic import load_table, load_traffic_log, table_path, write_table
from .sql_helpers import LABEL, pct


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "web_requests")


def ingest_web_requests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load request lines under the declared schema, drop repeated deliveries, write the table."""
    target = shared_path(spark, "tables", f"web_requests-{input_tag(data_dir)}")
    return ingest_web_requests(spark, table_path(data_dir, "web_requests"), target)


def request_velocity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per address and seconds since the address's previous request."""
    return sessions.request_velocity(_requests(spark, data_dir))


def sessionize_requests_job(spark: SparkSession, data_dir: str, gap_seconds: float = 1800.0) -> DataFrame:
    """Session number and position of every request (30-minute inactivity gap)."""
    return sessions.sessionize_requests(_requests(spark, data_dir), gap_seconds)


def calendar_features_job(spark: SparkSession, data_dir: str, tz: str = "UTC") -> DataFrame:
    """Hour, weekend and business-hours flags of every distinct request."""
    rows = sessions.calendar_features(distinct_requests(_requests(spark, data_dir), ["ts"]), tz)
    return rows.select("request_id", "hour_of_day", "is_weekend", "is_business_hours")


def bot_indicators_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Automated agent, high-volume address and fast repeat flags per request."""
    return sessions.bot_indicators(_requests(spark, data_dir))


def session_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive per-session model features from request lines and write the feature table.

    Returns the table as written; a rerun replaces it.
    """
    target = shared_path(spark, "tables", f"session_features-{input_tag(data_dir)}")
    write_table(sessions.session_features(_requests(spark, data_dir)), target)
    return spark.read.parquet(target)


def session_bot_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sessions and the share raising each bot indicator, from raw request lines."""
    return sessions.session_bot_share(sessions.session_features(_requests(spark, data_dir)))


def referrer_sources_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where requests come from: volume, audience and errors per referring host and day."""
    return sessions.referrer_sources(_requests(spark, data_dir))


def converting_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often visitors convert within a day of opening each page."""
    return pages.converting_pages(load_traffic_log(spark, data_dir), _requests(spark, data_dir))


def erase_visitors_job(spark: SparkSession, data_dir: str, asked: str = "scan_targets") -> DataFrame:
    """Write the three logs without the addresses that the table ``asked`` lists, and account for the rows removed.

    The cleaned tables are put in place together, so no reader sees one log cleaned and another not.
    """
    logs = {name: spark.read.parquet(table_path(data_dir, name)) for name in ("traffic_log", "web_requests", "request_signals")}
    target = shared_path(spark, "erased", input_tag(data_dir))
    publish(spark, target, erasure.erase_visitors(load_table(spark, data_dir, asked), *logs.values()))
    return erasure.account_for_erasure(logs, read_release(spark, target))


# --- reference SQL (DuckDB) ---------------------------------------------------------------

_ORDERED = """
WITH d AS (SELECT DISTINCT ON (request_id) * FROM web_requests),
a AS (SELECT * FROM d WHERE ip_address IS NOT NULL),
o AS (
  SELECT *, count(*) OVER (PARTITION BY ip_address) AS requests_per_ip,
         lag(ts) OVER (PARTITION BY ip_address ORDER BY ts, request_id) AS prev_ts
  FROM a),
g AS (
  SELECT *, (epoch_us(ts) - epoch_us(prev_ts)) / 1000000.0 AS gap,
         CASE WHEN prev_ts IS NULL OR epoch_us(ts) - epoch_us(prev_ts) > 1800000000 THEN 1 ELSE 0 END AS is_start
  FROM o),
s AS (
  SELECT *, sum(is_start) OVER (PARTITION BY ip_address ORDER BY ts, request_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
  FROM g),
r AS (
  SELECT *, row_number() OVER (PARTITION BY ip_address, session_no ORDER BY ts, request_id) AS request_no
  FROM s)
"""

REQUEST_VELOCITY_SQL = _ORDERED + """
SELECT request_id, ip_address, ts, requests_per_ip, gap AS seconds_since_last_request FROM r
"""

SESSIONIZE_REQUESTS_SQL = _ORDERED + """
SELECT request_id, ip_address, ts, CAST(session_no AS INTEGER) AS session_no,
       CAST(request_no AS INTEGER) AS request_no FROM r
"""

CALENDAR_FEATURES_SQL = """
WITH d AS (SELECT DISTINCT ON (request_id) request_id, ts AT TIME ZONE 'UTC' AS t FROM web_requests)
SELECT request_id, CAST(hour(t) AS INTEGER) AS hour_of_day,
       CAST(CASE WHEN isodow(t) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
       CAST(CASE WHEN isodow(t) <= 5 AND hour(t) BETWEEN 8 AND 16 THEN 1 ELSE 0 END AS INTEGER)
         AS is_business_hours
FROM d
"""

_MARKERS = " OR ".join(f"contains(lower(user_agent), '{m}')" for m in sessions.AUTOMATED_AGENT_MARKERS)

BOT_INDICATORS_SQL = _ORDERED + f"""
SELECT request_id,
       CAST(CASE WHEN user_agent IS NOT NULL AND ({_MARKERS}) THEN 1 ELSE 0 END AS INTEGER)
         AS bot_indicator_user_agent,
       CAST(CASE WHEN requests_per_ip > 100 THEN 1 ELSE 0 END AS INTEGER) AS bot_indicator_high_freq,
       CAST(CASE WHEN gap < 1.0 THEN 1 ELSE 0 END AS INTEGER) AS bot_indicator_fast_requests
FROM r
"""

SESSION_FEATURES_SQL = _ORDERED + f"""
, f AS (
  SELECT *,
    CASE WHEN user_agent IS NOT NULL AND ({_MARKERS}) THEN 1 ELSE 0 END AS ua,
    CASE WHEN requests_per_ip > 100 THEN 1 ELSE 0 END AS hf,
    CASE WHEN gap < 1.0 THEN 1 ELSE 0 END AS fr
  FROM r),
x AS (
  SELECT ip_address, CAST(session_no AS INTEGER) AS session_no, min(ts) AS session_start,
         count(DISTINCT path) AS pages_viewed,
         (epoch_us(max(ts)) - epoch_us(min(ts))) / 1000000.0 AS time_on_site,
         max(requests_per_ip) AS requests_per_ip, count(*) AS requests_per_session,
         coalesce(max(CASE WHEN request_no = 1 THEN gap END), 0.0) AS seconds_since_last_request,
         count(*) FILTER (WHERE status >= 400) AS error_count,
         CAST(max(ua) AS INTEGER) AS bot_indicator_user_agent,
         CAST(max(hf) AS INTEGER) AS bot_indicator_high_freq,
         CAST(max(fr) AS INTEGER) AS bot_indicator_fast_requests
  FROM f GROUP BY ip_address, session_no)
SELECT ip_address, session_no, session_start, pages_viewed, time_on_site, requests_per_ip,
       requests_per_session,
       CAST(hour(session_start AT TIME ZONE 'UTC') AS INTEGER) AS hour_of_day,
       CAST(CASE WHEN isodow(session_start AT TIME ZONE 'UTC') >= 6 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
       CAST(CASE WHEN isodow(session_start AT TIME ZONE 'UTC') <= 5
                  AND hour(session_start AT TIME ZONE 'UTC') BETWEEN 8 AND 16 THEN 1 ELSE 0 END AS INTEGER)
         AS is_business_hours,
       seconds_since_last_request, time_on_site / pages_viewed AS avg_time_per_page,
       CAST(CASE WHEN pages_viewed = 1 THEN 1 ELSE 0 END AS INTEGER) AS is_bounce,
       error_count, bot_indicator_user_agent, bot_indicator_high_freq, bot_indicator_fast_requests
FROM x
"""

INGEST_WEB_REQUESTS_SQL = "SELECT DISTINCT * FROM web_requests"

SESSION_BOT_SHARE_SQL = f"""
WITH s AS ({SESSION_FEATURES_SQL})
SELECT CAST(session_start AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS sessions,
       CAST(printf('%.1f', sum(bot_indicator_user_agent) / greatest(count(*), 1) * 100.0) AS DOUBLE) AS user_agent_pct,
       CAST(printf('%.1f', sum(bot_indicator_high_freq) / greatest(count(*), 1) * 100.0) AS DOUBLE) AS high_freq_pct,
       CAST(printf('%.1f', sum(bot_indicator_fast_requests) / greatest(count(*), 1) * 100.0) AS DOUBLE)
         AS fast_requests_pct
FROM s GROUP BY 1
"""

REFERRER_SOURCES_SQL = r"""
WITH d AS (SELECT DISTINCT request_id, ts, ip_address, status, referrer FROM web_requests),
h AS (SELECT *, lower(regexp_extract(coalesce(referrer, ''), '^.*?://([^/?#]*)', 1, 's')) AS authority FROM d)
SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day,
       nullif(regexp_replace(regexp_replace(authority, '^.*@', ''), ':[0-9]*$', ''), '') AS referring_host,
       count(*) AS requests, count(DISTINCT ip_address) AS distinct_addresses,
       CAST(printf('%.1f', count(*) FILTER (WHERE status >= 400) / count(*) * 100.0) AS DOUBLE) AS error_percentage
FROM h GROUP BY 1, 2
"""

CONVERTING_PAGES_SQL = f"""
WITH q AS (SELECT DISTINCT ip_address, split_part(path, '?', 1) AS page, ts FROM web_requests WHERE path IS NOT NULL),
v AS (SELECT row_number() OVER () AS visit, ip_address, ts, coalesce(conversion_flag = 'yes', false) AS converted
      FROM traffic_log WHERE coalesce(lower({LABEL}) <> 'bot', true)),
led AS (SELECT DISTINCT visit, page, converted FROM v JOIN q USING (ip_address)
        WHERE q.ts <= v.ts AND epoch_us(v.ts) - epoch_us(q.ts) <= 86400000000)
SELECT page, count(*) AS visits, count(*) FILTER (WHERE converted) AS conversions,
       {pct("count(*) FILTER (WHERE converted)", "count(*)")} AS conversion_rate
FROM led GROUP BY page
"""

_ADDRESS = r"lower(regexp_replace(ip_address, '^\s+|\s+$', '', 'g'))"

ERASE_VISITORS_SQL = f"""
WITH a AS (SELECT DISTINCT {_ADDRESS} AS address FROM scan_targets WHERE {_ADDRESS} <> ''),
t AS (SELECT 'traffic_log' AS table_name, coalesce({_ADDRESS} IN (FROM a), false) AS erased FROM traffic_log
      UNION ALL SELECT 'web_requests', coalesce({_ADDRESS} IN (FROM a), false) FROM web_requests
      UNION ALL SELECT 'request_signals', coalesce(request_id IN (
          SELECT request_id FROM web_requests WHERE request_id IS NOT NULL AND {_ADDRESS} IN (FROM a)), false) FROM request_signals)
SELECT table_name, count(*) AS rows_before, count(*) FILTER (WHERE erased) AS rows_erased, count(*) FILTER (WHERE NOT erased) AS rows_left
FROM t GROUP BY table_name
"""
