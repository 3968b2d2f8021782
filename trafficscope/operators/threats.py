"""Threat intelligence: bot selection, abuse scores, per-address threats and scans."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import reuse_per_context
from ..functions.numeric import col_or_null, nan_to_null, num_of, r1
from ..functions.rules import (scan_action, scan_verdict, threat_action, threat_confidence,
                               severity_label, threat_verdict)
from ..functions.scores import abuse_score
from ..functions.text import is_bot_label
from ..sources.requests import distinct_requests
from ..sources.schema import BOT_INDICATORS, CLEAN_TRAFFIC_LOG_SCHEMA, SCORE_INPUTS
from ..sources.traffic import resolve_columns
from .membership import keep_likely_partners
from .quantiles import approx_quantile, exact_quantile
from .ranking import rank_rows, top_k
from .sampling import sample_log

NO_COUNTRY = "—"

THREAT_COLUMNS = ["ip_address", "abuse_score", "requests", "country", "country_code",
                  *BOT_INDICATORS, "verdict", "severity", "recommended_action", "confidence"]


def with_abuse_score(log: DataFrame, name: str = "abuse_score") -> DataFrame:
    """Add the 0-100 abuse score of each visit."""
    return log.withColumn(name, abuse_score(log))


def bot_score_outliers(log: DataFrame, q: float = 0.8, exact: bool = True,
                       accuracy: int = 10_000) -> DataFrame:
    """Rows whose ``bot_score`` is at or above its ``q`` quantile, with ``threshold``.

    ``exact`` interpolates linearly between order statistics found by a distributed
    selection; otherwise a Greenwald-Khanna sketch gives a value whose rank is within
    ``n / accuracy`` of the target. Null and NaN scores are ignored and never kept.
    """
    score = nan_to_null(F.col("bot_score"))
    if exact:
        threshold = exact_quantile(log, "bot_score", q)
        if threshold is None:
            return log.where(F.lit(False)).withColumn("threshold", F.lit(None).cast("double"))
        return log.where(score >= F.lit(threshold)).withColumn("threshold", F.lit(float(threshold)))
    cut = log.agg(approx_quantile(F.col("bot_score"), q, accuracy)).first()[0]
    if cut is None:
        return log.where(F.lit(False)).withColumn("threshold", F.lit(None).cast("double"))
    return log.where(score >= F.lit(float(cut))).withColumn("threshold", F.lit(float(cut)))


def bot_selection(log: DataFrame, q: float = 0.8, n: int = 500, seed: int = 42) -> tuple[DataFrame, str]:
    """Bot rows for threat analysis and how they were chosen.

    ``label``: the trimmed, lower-cased label is ``bot``. Only when no row matches:
    ``outliers`` (``bot_score`` at or above its 0.8 quantile) if there is a score column,
    else ``sample`` (a repeatable 500-row sample). One ``isEmpty`` picks the branch.
    """
    if "traffic_type" in log.columns:
        bots = log.where(is_bot_label(F.col("traffic_type")))
        if not bots.isEmpty():
            return bots, "label"
    if "bot_score" in log.columns:
        return bot_score_outliers(log, q).drop("threshold"), "outliers"
    return sample_log(log, n, seed), "sample"


def select_bots(log: DataFrame, q: float = 0.8, n: int = 500, seed: int = 42) -> DataFrame:
    """Bot visits, matched without regard to case or surrounding white space, with fallbacks."""
    return bot_selection(log, q, n, seed)[0]


def classify_threats(ips: DataFrame, score_col: str = "abuse_score") -> DataFrame:
    """Add verdict, severity, recommended action and confidence from the abuse score."""
    return ips.select("*", *_classification(score_col))


@reuse_per_context
def _classification(score_col: str) -> list:
    s = F.col(score_col)
    return [threat_verdict(s).alias("verdict"), severity_label(s).alias("severity"),
            threat_action(s).alias("recommended_action"), threat_confidence(s).alias("confidence")]


def ip_threats_from_bots(bots: DataFrame, keys: list | None = None) -> DataFrame:
    """Per non-null address: highest abuse score, bot-row count and last-seen details.

    Country and indicators come from the address's bot row with the largest ``row_seq``
    (``max_by``), not from its highest-scoring row. The aggregation is partial per task,
    so an address holding a third of the rows is reduced before the shuffle.
    """
    keys = list(keys or [])
    scored = bots.select(
        *keys, "ip_address", "row_seq",
        abuse_score(bots).alias("_score"),
        F.struct(col_or_null(bots, "country", "string").alias("country"),
                 *[num_of(bots, c).cast("int").alias(c) for c in BOT_INDICATORS]).alias("_last"),
    ).where(F.col("ip_address").isNotNull())
    grouped = scored.groupBy(*keys, "ip_address").agg(
        F.max("_score").alias("abuse_score"),
        F.count(F.lit(1)).alias("requests"),
        F.max_by("_last", "row_seq").alias("_last"),
    )
    country = F.coalesce(F.col("_last.country"), F.lit(NO_COUNTRY))
    out = grouped.select(*keys, "ip_address", "abuse_score", "requests",
                         country.alias("country"), country.alias("country_code"),
                         *[F.col(f"_last.{c}").alias(c) for c in BOT_INDICATORS])
    return classify_threats(out)


def ip_threats(log: DataFrame) -> DataFrame:
    """Threat table of every bot address (see :func:`ip_threats_from_bots`)."""
    return ip_threats_from_bots(select_bots(log))


def threat_list(ips: DataFrame, cap: int | None = 200) -> DataFrame:
    """The ``cap`` highest-scoring addresses (ties by address), ranked; ``None`` keeps all."""
    order = [F.desc("abuse_score"), F.asc("ip_address")]
    if cap is None:
        return rank_rows(ips, order).select("rank", *THREAT_COLUMNS)
    return top_k(ips, order, cap).select("rank", *THREAT_COLUMNS)


THREAT_SORTS = ("abuse_score", "confidence", "ip_address")


def top_threats(threats: DataFrame, limit: int = 60, cap: int = 200, sort_by: str = "abuse_score",
                ascending: bool = False) -> DataFrame:
    """The first ``min(limit, cap)`` stored threats, re-sorted by ``sort_by`` (ties by address)."""
    if limit < 0:
        raise ValueError("limit must not be negative")
    if sort_by not in THREAT_SORTS:
        raise ValueError(f"sort_by must be one of {THREAT_SORTS}")
    head = top_k(threats.drop("rank") if "rank" in threats.columns else threats,
                 [F.desc("abuse_score"), F.asc("ip_address")], min(limit, cap)).drop("rank")
    key = F.asc(sort_by) if ascending else F.desc(sort_by)
    return top_k(head, [key, F.asc("ip_address")], min(limit, cap)).select("rank", *THREAT_COLUMNS)


def threat_summary(log: DataFrame, cap: int | None = 200) -> DataFrame:
    """Threat headline of a visit log: bot requests and a summary of its top ``cap`` addresses."""
    selected, mode = bot_selection(log)
    listing = threat_list(ip_threats_from_bots(selected), cap)
    return summarise_threats(bot_request_total(log, mode, selected), listing)


def summarise_threats(total_bot_requests: DataFrame, threats: DataFrame) -> DataFrame:
    """Headline: bot requests, unique addresses, mean score, block and monitor counts.

    ``total_bot_requests`` is a one-row frame with that column (its single number is read
    once); the rest is aggregated over ``threats`` (a stored, capped list).
    """
    total = total_bot_requests.first()[0]
    return threats.agg(
        F.lit(total).cast("long").alias("total_bot_requests"),
        F.count(F.lit(1)).alias("unique_bot_ips"),
        F.coalesce(r1(F.avg("abuse_score")), F.lit(0.0)).alias("avg_abuse_score"),
        F.count_if(F.col("recommended_action") == "block").alias("block_count"),
        F.count_if(F.col("recommended_action") == "monitor").alias("monitor_count"),
    )


def bot_request_total(log: DataFrame, mode: str, selected: DataFrame) -> DataFrame:
    """One row: labelled bot rows of the whole log (all rows, any address).

    After the outlier fallback no row is labelled, so it is 0; after the sample fallback
    (no label column) it is the sample size.
    """
    if mode == "sample":
        return selected.agg(F.count(F.lit(1)).alias("total_bot_requests"))
    if mode == "outliers":
        return log.sparkSession.range(1).select(F.lit(0).cast("long").alias("total_bot_requests"))
    return log.agg(F.count_if(is_bot_label(F.col("traffic_type"))).alias("total_bot_requests"))


def threat_actions(threats: DataFrame) -> DataFrame:
    """Count and share per recommended action; ``block`` and ``monitor`` always appear."""
    agg = threats.agg(F.count(F.lit(1)).alias("_n"),
                      F.count_if(F.col("recommended_action") == "block").alias("block"),
                      F.count_if(F.col("recommended_action") == "monitor").alias("monitor"))
    rows = F.array(*[F.struct(F.lit(a).alias("action"), F.col(a).alias("count"),
                              r1(F.col(a) / F.greatest(F.col("_n"), F.lit(1)) * F.lit(100.0)).alias("percentage"))
                     for a in ("block", "monitor")])
    return agg.select(F.inline(rows))


def threat_severity(threats: DataFrame) -> DataFrame:
    """Critical (>= 75), High (50-75) and Medium (< 50) counts with the score range."""
    s = F.col("abuse_score")
    return threats.agg(
        F.count_if(s >= 75).alias("critical_count"),
        F.count_if((s >= 50) & (s < 75)).alias("high_count"),
        F.count_if(s < 50).alias("medium_count"),
        F.min(s).alias("min_score"),
        F.max(s).alias("max_score"),
    )


def top_threat_rows(log: DataFrame, k: int = 100) -> DataFrame:
    """For logs without addresses: the ``k`` highest-scoring bot visits, each classified.

    Visits are identified by ``log_id``; ``requests`` is the visit's request rate (1 when
    missing) and a missing country reads ``—``.
    """
    bots = select_bots(log)
    scored = bots.select(
        "row_seq", col_or_null(bots, "log_id", "string").alias("log_id"),
        abuse_score(bots).alias("abuse_score"),
        F.coalesce(col_or_null(bots, "requests_per_ip", "long").cast("long"), F.lit(1)).alias("requests"),
        F.coalesce(col_or_null(bots, "country", "string"), F.lit(NO_COUNTRY)).alias("country"),
    )
    top = top_k(scored, [F.desc("abuse_score"), F.asc("row_seq")], k)
    return classify_threats(top).select("rank", "log_id", "abuse_score", "requests", "country",
                                        "verdict", "severity", "recommended_action", "confidence")


def scan_ips(addresses: DataFrame, ips: DataFrame) -> DataFrame:
    """Look submitted addresses up in the threat table (exact text; null never matches).

    ``known`` tells whether the address was seen; an unknown one scores 0. Verdict and
    action use the scan scale with strict bounds (> 75, > 40).
    """
    scores = ips.select("ip_address", F.col("abuse_score").alias("_score"), F.lit(True).alias("_known"))
    joined = addresses.join(scores, "ip_address", "left")
    score = F.coalesce(F.col("_score"), F.lit(0.0))
    return joined.select(
        *[c for c in addresses.columns],
        F.coalesce(F.col("_known"), F.lit(False)).alias("known"),
        score.alias("abuse_score"),
        scan_verdict(score).alias("verdict"),
        scan_action(score).alias("action"),
    )


def block_list_impact(log: DataFrame, requests: DataFrame) -> DataFrame:
    """What blocking each recommended address would save, and whom it would shut out.

    ``requests_saved`` and ``bytes_saved`` come from the request lines, a line delivered twice counting
    once. ``legit_visits_lost`` are the address's visits not labelled as bots (unlabelled ones included) and
    ``conversions_lost`` its converted visits, bots or not. Addresses are exact texts.

    The request lines are by far the largest input, so those of other addresses are dropped before the
    lines are shuffled.
    """
    blocked = ip_threats(log).where(F.col("recommended_action") == "block").select("ip_address", "abuse_score")
    lines = distinct_requests(keep_likely_partners(requests.select("request_id", "ip_address", "bytes_sent"), blocked, "ip_address"),
                              ["ip_address", "bytes_sent"])
    saved = lines.groupBy("ip_address").agg(F.count(F.lit(1)).alias("requests_saved"),
                                            F.coalesce(F.sum("bytes_sent"), F.lit(0)).alias("bytes_saved"))
    is_bot = is_bot_label(F.col("traffic_type")) if "traffic_type" in log.columns else F.lit(False)
    converted = F.coalesce(F.col("conversion_flag") == "yes", F.lit(False)) if "conversion_flag" in log.columns else F.lit(False)
    lost = (log.where(F.col("ip_address").isNotNull()).groupBy("ip_address")
            .agg(F.count_if(~is_bot).alias("legit_visits_lost"), F.count_if(converted).alias("conversions_lost")))
    filled = [F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c) for c in ("requests_saved", "bytes_saved", "legit_visits_lost", "conversions_lost")]
    return blocked.join(lost, "ip_address", "left").join(saved, "ip_address", "left").select("ip_address", "abuse_score", *filled)


def cross_site_threats(exports: list[DataFrame]) -> DataFrame:
    """Addresses with bot visits on any of several sites, and on how many of them.

    Each site's export may name its columns in its own way (see ``resolve_columns``). Score, visits and
    last-seen country are those of :func:`ip_threats` over all sites together.
    """
    columns = ["row_seq", "ip_address", "country", *SCORE_INPUTS]
    bots = []
    for site, export in enumerate(exports):
        log = resolve_columns(export)
        known = [F.col(c) if c in log.columns else F.lit(None).cast(CLEAN_TRAFFIC_LOG_SCHEMA[c].dataType).alias(c) for c in columns]
        bots.append(log.where(is_bot_label(F.col("traffic_type"))).select(*known, F.lit(site).alias("_site")))
    together = reduce(DataFrame.unionByName, bots).where(F.col("ip_address").isNotNull())
    sites = together.groupBy("ip_address").agg(F.count_distinct("_site").cast("int").alias("sites"))
    return ip_threats_from_bots(together).join(sites, "ip_address").select(
        "ip_address", "sites", "requests", "abuse_score", "country", "recommended_action")
