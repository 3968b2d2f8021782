"""Per-address request order: velocity, sessions, calendar fields and bot indicators.

These features need each address's requests in time order. A plain window partitioned by
address would put a crawler that sends a tenth of all traffic into a single task, so
every ordered computation here runs in two levels:

1. rows are windowed per ``(address, time bucket)``, which bounds each task by the
   traffic of one address in one bucket;
2. a per-bucket summary (row count, first and last time, session starts) is scanned per
   address over its buckets -- a small table -- to carry state across bucket edges
   (the previous request, rows and sessions before the bucket);
3. the summary is joined back on ``(address, bucket)``, where the rows already sit.

Results are identical to a single window over each address.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import calendar, reuse_per_context
from ..functions.numeric import nan_to_null, pct
from ..session import shuffle_width
from ..sources.requests import distinct_requests

# User-agent substrings that mark automated clients, matched without regard to case.
AUTOMATED_AGENT_MARKERS = ["bot", "crawl", "spider", "scrapy", "curl", "python-requests",
                           "go-http-client", "headless"]

# One address's requests are ordered within such stretches of time, and only summaries across them.
DEFAULT_BUCKET_SECONDS = 300


def _micros(c: Column) -> Column:
    return F.unix_micros(c)


def ordered_requests(requests: DataFrame, gap_seconds: float = 1800.0,
                     bucket_seconds: int = DEFAULT_BUCKET_SECONDS, columns: list[str] | None = None) -> DataFrame:
    """Distinct addressed requests with their position in the address's history.

    Keeps ``columns`` of the input (all by default) besides id, time and address. Adds
    ``requests_per_ip``, ``prev_ts`` (null for the first request), ``gap_seconds``,
    ``session_no`` (a new session starts when the gap exceeds ``gap_seconds``) and
    ``request_no`` (position in the session). Order is ``(ts, request_id)``.

    A task holds whole buckets, so ``bucket_seconds`` bounds it by what one address can send in
    that time. Requests without a time share a bucket before all others.
    """
    gap_us = int(round(gap_seconds * 1_000_000))
    addressed = requests.where(F.col("ip_address").isNotNull())
    if columns is not None:
        keep = ["request_id", "ts", "ip_address"]
        addressed = addressed.select(*keep, *[c for c in columns if c not in keep])
    # Repeated deliveries are identical rows: ``distinct`` merges them inside each task
    # before anything is shuffled, so even a request delivered millions of times costs
    # one row per task.
    bucket = F.coalesce(F.floor(_micros(F.col("ts")) / F.lit(bucket_seconds * 1_000_000)), F.lit(-1))
    rows = addressed.distinct().withColumn("_bucket", bucket)
    unordered = rows
    # One shuffle on (address, bucket) serves the windows.
    # Its width is fixed to the session's shuffle partitions: the per-row window work is
    # CPU-heavy for its size, so adaptive coalescing into a few large tasks would idle cores.
    rows = rows.repartition(shuffle_width(requests.sparkSession), "ip_address", "_bucket")
    kept = [c for c in rows.columns if c != "_bucket"]
    in_bucket = Window.partitionBy("ip_address", "_bucket").orderBy("ts", "request_id")
    running = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lag_ts = F.lag("ts").over(in_bucket)
    rows = (rows
            .withColumn("_pos", F.row_number().over(in_bucket))
            .withColumn("_lag_ts", lag_ts)
            .withColumn("_istart", F.coalesce((_micros(F.col("ts")) - _micros(F.col("_lag_ts"))) > gap_us,
                                              F.lit(False))))
    rows = (rows
            .withColumn("_istarts_run", F.sum(F.col("_istart").cast("long")).over(running))
            .withColumn("_ilast_run", F.max(F.when(F.col("_istart"), F.col("_pos"))).over(running)))

    extent = [F.count(F.lit(1)).alias("_n"), F.min("ts").alias("_first_ts"), F.max("ts").alias("_last_ts")]
    if bucket_seconds * 1_000_000 <= gap_us:
        # No gap inside a bucket is long enough to start a session, so the summary needs no order: it is
        # counted where the rows are, and only its own rows are shuffled.
        buckets = unordered.groupBy("ip_address", "_bucket").agg(
            *extent, F.lit(0).cast("long").alias("_istarts"), F.lit(None).cast("int").alias("_ilast"))
    else:
        buckets = rows.groupBy("ip_address", "_bucket").agg(
            *extent, F.sum(F.col("_istart").cast("long")).alias("_istarts"),
            F.max(F.when(F.col("_istart"), F.col("_pos"))).alias("_ilast"))
    by_bucket = Window.partitionBy("ip_address").orderBy("_bucket")
    before = by_bucket.rowsBetween(Window.unboundedPreceding, -1)
    buckets = (buckets
               .withColumn("_prev_last_ts", F.lag("_last_ts").over(by_bucket))
               .withColumn("_first_start", F.col("_prev_last_ts").isNull()
                           | ((_micros(F.col("_first_ts")) - _micros(F.col("_prev_last_ts"))) > gap_us))
               .withColumn("_starts", F.col("_istarts") + F.col("_first_start").cast("long"))
               .withColumn("_rows_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
               .withColumn("_starts_before", F.coalesce(F.sum("_starts").over(before), F.lit(0)))
               .withColumn("_bucket_last_start", F.col("_rows_before") + F.coalesce(
                   F.col("_ilast"), F.when(F.col("_first_start"), F.lit(1))))
               .withColumn("_carry_start", F.last("_bucket_last_start", ignorenulls=True).over(before))
               .withColumn("requests_per_ip", F.sum("_n").over(Window.partitionBy("ip_address"))))
    carried = buckets.select("ip_address", "_bucket", "_prev_last_ts", "_first_start", "_rows_before",
                             "_starts_before", "_carry_start", "requests_per_ip")

    # A merge join keeps the rows where they are (already partitioned and sorted by
    # address and bucket); only the summary moves, and the row side is never broadcast.
    joined = rows.join(carried.hint("merge"), ["ip_address", "_bucket"], "inner")
    prev_ts = F.coalesce(F.col("_lag_ts"), F.col("_prev_last_ts"))
    global_pos = F.col("_rows_before") + F.col("_pos")
    start_pos = (F.when(F.col("_ilast_run").isNotNull(), F.col("_rows_before") + F.col("_ilast_run"))
                 .when(F.col("_first_start"), F.col("_rows_before") + F.lit(1))
                 .otherwise(F.col("_carry_start")))
    out = joined.select(
        *kept,
        "requests_per_ip",
        prev_ts.alias("prev_ts"),
        ((_micros(F.col("ts")) - _micros(prev_ts)) / F.lit(1_000_000.0)).alias("gap_seconds"),
        (F.col("_starts_before") + F.col("_first_start").cast("long") + F.col("_istarts_run"))
        .cast("int").alias("session_no"),
        (global_pos - start_pos + 1).cast("int").alias("request_no"),
    )
    return out


def request_velocity(requests: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Per request: the address's distinct request count and seconds since its previous request."""
    rows = ordered_requests(requests, bucket_seconds=bucket_seconds, columns=[])
    return rows.select("request_id", "ip_address", "ts", "requests_per_ip",
                       F.col("gap_seconds").alias("seconds_since_last_request"))


def sessionize_requests(requests: DataFrame, gap_seconds: float = 1800.0,
                        bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Session number within the address and position within the session for each request.

    A gap of more than ``gap_seconds`` starts a new session; exactly the limit continues it.
    """
    rows = ordered_requests(requests, gap_seconds, bucket_seconds, columns=[])
    return rows.select("request_id", "ip_address", "ts", "session_no", "request_no")


def calendar_features(requests: DataFrame, tz: str = "UTC") -> DataFrame:
    """Hour of day, weekend flag and business-hours flag (Mon-Fri, 08:00-16:59) of each request."""
    ts = F.col("ts")
    return requests.select(
        "*",
        calendar.hour_of_day(ts, tz).alias("hour_of_day"),
        calendar.is_weekend(ts, tz).alias("is_weekend"),
        calendar.is_business_hours(ts, tz).alias("is_business_hours"),
    )


def with_agent_flag(requests: DataFrame, markers: list[str] | None = None) -> DataFrame:
    """Add ``_agent_flag`` (1 when the user agent looks automated) before any shuffle.

    The flag is all later steps need from the agent string, which can run to thousands
    of characters, so only one small number travels through de-duplication and sorting.
    """
    return requests.withColumn("_agent_flag", _agent_flag(tuple(markers or AUTOMATED_AGENT_MARKERS)))


@reuse_per_context
def _agent_flag(markers: tuple) -> Column:
    """1 when the lower-cased agent contains any marker (substring tests, no regex)."""
    agent = F.lower(F.col("user_agent"))
    hit = agent.contains(markers[0])
    for marker in markers[1:]:
        hit = hit | agent.contains(marker)
    return F.coalesce(hit, F.lit(False)).cast("int")


def indicator_columns(max_requests: int = 100, min_gap: float = 1.0) -> list[Column]:
    """The three 0/1 indicators over rows of :func:`ordered_requests` carrying ``_agent_flag``."""
    high = F.coalesce(F.col("requests_per_ip") > max_requests, F.lit(False))
    fast = F.coalesce(F.col("gap_seconds") < min_gap, F.lit(False))
    return [F.col("_agent_flag").alias("bot_indicator_user_agent"),
            high.cast("int").alias("bot_indicator_high_freq"),
            fast.cast("int").alias("bot_indicator_fast_requests")]


def bot_indicators(requests: DataFrame, max_requests: int = 100, min_gap: float = 1.0,
                   markers: list[str] | None = None,
                   bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Automated agent, high-volume address and fast repeat request flags per request."""
    rows = ordered_requests(with_agent_flag(requests, markers), bucket_seconds=bucket_seconds,
                            columns=["_agent_flag"])
    return rows.select("request_id", *indicator_columns(max_requests, min_gap))


SIGNALS = ["engagement_score", "bot_score"]
_READINGS = [f"_{c}_{part}" for c in SIGNALS for part in ("sum", "n")]


def with_readings(requests: DataFrame, signals: DataFrame) -> DataFrame:
    """Add sum and number of each request's readings; those of unknown requests are left out.

    Readings are summed up before the join, so it never multiplies a request line.
    """
    values = {c: nan_to_null(F.col(c)) for c in SIGNALS}
    sums = signals.where(F.col("request_id").isNotNull()).groupBy("request_id").agg(
        *[part for c, v in values.items() for part in (F.sum(v).alias(f"_{c}_sum"), F.count(v).alias(f"_{c}_n"))])
    return requests.join(sums, "request_id", "left")


def session_features(requests: DataFrame, gap_seconds: float = 1800.0, max_requests: int = 100,
                     min_gap: float = 1.0, tz: str = "UTC", markers: list[str] | None = None,
                     bucket_seconds: int = DEFAULT_BUCKET_SECONDS, signals: DataFrame | None = None) -> DataFrame:
    """The fourteen derivable model features per ``(address, session)``, or all sixteen with ``signals``.

    ``signals`` are readings of single requests (``request_id``, ``engagement_score``, ``bot_score``). A
    session's two scores are the means over its readings that are numbers, 0 without any. A request
    delivered twice has its readings once.

    One aggregation over sessionized requests; it merges partially in every task, so a
    month-long crawler session is reduced before it is shuffled.
    """
    requests, measured = with_agent_flag(requests, markers), []
    if signals is not None:
        requests, measured = with_readings(requests, signals), _READINGS
    rows = ordered_requests(requests, gap_seconds, bucket_seconds,
                            columns=["path", "status", "_agent_flag", *measured]).select(
        "ip_address", "session_no", "request_no", "ts", "path", "status", "requests_per_ip", "gap_seconds",
        *measured, *indicator_columns(max_requests, min_gap))
    sessions = rows.groupBy("ip_address", "session_no").agg(
        F.min("ts").alias("session_start"),
        F.max("ts").alias("_end"),
        F.count(F.lit(1)).alias("requests_per_session"),
        F.count_distinct("path").alias("pages_viewed"),
        F.count_if(F.col("status") >= 400).alias("error_count"),
        F.max("requests_per_ip").alias("requests_per_ip"),
        F.max(F.when(F.col("request_no") == 1, F.col("gap_seconds"))).alias("_gap_before"),
        F.max("bot_indicator_user_agent").alias("bot_indicator_user_agent"),
        F.max("bot_indicator_high_freq").alias("bot_indicator_high_freq"),
        F.max("bot_indicator_fast_requests").alias("bot_indicator_fast_requests"),
        *[F.sum(c).alias(c) for c in measured],
    )
    scores = [F.coalesce(F.try_divide(f"_{c}_sum", f"_{c}_n"), F.lit(0.0)).alias(c) for c in SIGNALS] if measured else []
    start = F.col("session_start")
    time_on_site = (_micros(F.col("_end")) - _micros(start)) / F.lit(1_000_000.0)
    return sessions.select(
        "ip_address", "session_no", "session_start",
        F.col("pages_viewed").cast("long").alias("pages_viewed"),
        time_on_site.alias("time_on_site"),
        "requests_per_ip", "requests_per_session",
        calendar.hour_of_day(start, tz).alias("hour_of_day"),
        calendar.is_weekend(start, tz).alias("is_weekend"),
        calendar.is_business_hours(start, tz).alias("is_business_hours"),
        F.coalesce(F.col("_gap_before"), F.lit(0.0)).alias("seconds_since_last_request"),
        (time_on_site / F.col("pages_viewed")).alias("avg_time_per_page"),
        (F.col("pages_viewed") == 1).cast("int").alias("is_bounce"),
        F.col("error_count").cast("long").alias("error_count"),
        "bot_indicator_user_agent", "bot_indicator_high_freq", "bot_indicator_fast_requests", *scores,
    )


def session_bot_share(features: DataFrame, tz: str = "UTC") -> DataFrame:
    """Per calendar day of session start: sessions and the percent raising each bot indicator.

    Reads the output of :func:`session_features`; a day-level view of crawler pressure.
    """
    day = calendar.utc_day(F.col("session_start"), tz)
    agg = features.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("sessions"),
        *[F.sum(F.col(c)).alias(f"_{c}") for c in
          ("bot_indicator_user_agent", "bot_indicator_high_freq", "bot_indicator_fast_requests")])
    return agg.select(
        "day", "sessions",
        pct(F.col("_bot_indicator_user_agent"), F.col("sessions")).alias("user_agent_pct"),
        pct(F.col("_bot_indicator_high_freq"), F.col("sessions")).alias("high_freq_pct"),
        pct(F.col("_bot_indicator_fast_requests"), F.col("sessions")).alias("fast_requests_pct"),
    )


def referrer_sources(requests: DataFrame) -> DataFrame:
    """Requests, distinct addresses and error share per UTC day and referring host.

    Requests without a referring host form one group per day.
    """
    authority = F.regexp_extract(F.coalesce("referrer", F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    host = F.regexp_replace(F.regexp_replace(F.lower(authority), r"^.*@", ""), r":[0-9]*$", "")
    rows = distinct_requests(requests, ["ts", "ip_address", "status", "referrer"])
    return (rows.groupBy(calendar.utc_day(F.col("ts")).alias("day"), F.nullif(host, F.lit("")).alias("referring_host"))
            .agg(F.count(F.lit(1)).alias("requests"), F.countDistinct("ip_address").alias("distinct_addresses"),
                 F.count_if(F.col("status") >= 400).alias("errors"))
            .select("day", "referring_host", "requests", "distinct_addresses", pct(F.col("errors"), F.col("requests")).alias("error_percentage")))
