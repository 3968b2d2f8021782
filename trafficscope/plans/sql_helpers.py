"""SQL fragments shared by the reference queries that check the jobs.

The queries are written for DuckDB over the same Parquet tables, registered as views
under their table names. They restate each report's rules independently of Spark.
"""

# Label trimmed of surrounding white space (case kept).
LABEL = r"regexp_replace(traffic_type, '^\s+|\s+$', '', 'g')"


def r1(expr: str) -> str:
    """One-decimal rounding of the exact binary value, like Python's round(x, 1)."""
    return f"CAST(printf('%.1f', {expr}) AS DOUBLE)"


def pct(part: str, total: str) -> str:
    return r1(f"({part}) / greatest({total}, 1) * 100.0")


def s1(expr: str) -> str:
    """One-decimal rounding half to even of x * 10, like pandas' round(1)."""
    return f"(round_even(({expr}) * 10.0, 0) / 10.0)"


def num(col: str) -> str:
    return f"coalesce(CASE WHEN isnan(CAST({col} AS DOUBLE)) THEN NULL ELSE CAST({col} AS DOUBLE) END, 0.0)"


def clip(expr: str, low: float, high: float) -> str:
    return f"least(greatest({expr}, {low}), {high})"


def weighted_score(w_bot: float, w_rate: float, w_err: float, w_flags: float) -> str:
    flags = (f"({num('bot_indicator_user_agent')} + {num('bot_indicator_high_freq')} "
             f"+ {num('bot_indicator_fast_requests')})")
    raw = (f"{num('bot_score')} * {w_bot} + {clip(num('requests_per_ip'), 0.0, 25.0)} * {w_rate} "
           f"+ {num('error_count')} * {w_err} + {flags} * {w_flags}")
    return s1(clip(raw, 0.0, 100.0))


ANOMALY = weighted_score(22.0, 1.5, 8.0, 12.0)
ABUSE = weighted_score(40.0, 2.5, 12.0, 18.0)
LEAD = "CASE WHEN isnan(lead_score) THEN NULL ELSE lead_score END"
HAS_COUNTRY = r"country IS NOT NULL AND regexp_matches(country, '\S')"


def kpi_select(total_alias: str = "total_requests") -> str:
    return (f"count(*) AS {total_alias}, "
            f"{pct(f'count(*) FILTER (WHERE {LABEL} = ' + chr(39) + 'Bot' + chr(39) + ')', 'count(*)')} AS bot_percentage, "
            f"{pct('count(*) FILTER (WHERE conversion_flag = ' + chr(39) + 'yes' + chr(39) + ')', 'count(*)')} AS conversion_rate, "
            f"{r1(f'avg({LEAD})')} AS avg_lead_score, "
            f"count(*) FILTER (WHERE {LABEL} = 'High-Value') AS high_value_count")
