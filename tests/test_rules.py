"""Threshold boundaries of the business rules and the bot-selection fallbacks."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import functions as F

from trafficscope.functions import rules
from trafficscope.functions.display import currency_text, number_text, percent_text, range_text, trend_text
from trafficscope.functions.numeric import r1, s1
from trafficscope.operators import campaigns, kpis, threats
from trafficscope.operators.regions import market_health


def values(spark, col, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(col).collect()]


def test_threat_scales(spark):
    df = spark.createDataFrame([(49.9,), (50.0,), (70.0,), (75.0,)], "s double")
    got = [tuple(r) for r in df.select(rules.threat_verdict(F.col("s")), rules.threat_action(F.col("s"))).collect()]
    assert got == [("SAFE", "monitor"), ("SUSPICIOUS", "monitor"), ("SUSPICIOUS", "block"), ("MALICIOUS", "block")]
    df = spark.createDataFrame([(40.0,), (40.1,), (75.0,), (75.1,)], "s double")
    assert [r[0] for r in df.select(rules.scan_verdict(F.col("s"))).collect()] == \
        ["CLEAN", "SUSPICIOUS", "SUSPICIOUS", "MALICIOUS"]


def test_urgency(spark):
    df = spark.createDataFrame([(80.0, 3.0, 70.0), (80.0, 4.0, 0.0), (80.0, 0.0, 0.0), (60.0, 3.0, 0.0)],
                               "l double, e double, a double")
    score = rules.urgency_score(F.col("l"), F.col("e"), F.col("a"))
    got = [tuple(r) for r in df.select(score, rules.urgency_label(score)).collect()]
    assert got == [(80, "CRITICAL"), (60, "HIGH"), (40, "MEDIUM"), (35, "LOW")]


def test_roi_grades(spark):
    perf = spark.createDataFrame(
        [("a", 2000, c, 1.0, 1.0) for c in (8, 5, 3, 2)],
        "campaign_source string, traffic bigint, conversions bigint, conversion_rate double, hv_percentage double")
    roi = campaigns.campaign_roi(perf).orderBy(F.desc("conversions")).collect()
    assert [(r["roi"], r["grade"]) for r in roi] == [(300.0, "A"), (150.0, "B"), (50.0, "C"), (0.0, "D")]


def test_market_health_bonuses(spark):
    regions = spark.createDataFrame(
        [(c, 10000, 0, 15.0, 70.0, 1000, bot) for c, bot in (("x", 0.0), ("y", 40.0), ("z", 60.0))],
        "country string, total_traffic bigint, bot_traffic bigint, conversion_rate double, "
        "avg_lead_score double, high_value_count bigint, bot_percentage double")
    got = {r["country"]: (r["health_score"], r["health_label"]) for r in market_health(regions).collect()}
    assert got == {"x": (85, "Excellent"), "y": (75, "Excellent"), "z": (65, "Good")}
    shipped = {r["country"]: (r["health_score"], r["health_label"])
               for r in market_health(regions, as_shipped=True).collect()}
    assert set(shipped.values()) == {(50, "Good")}


def test_alert_and_signal_bounds(spark):
    k = spark.createDataFrame([("c", 45.0, 5.0, 40.0)],
                              "country string, bot_percentage double, conversion_rate double, avg_lead_score double")
    alerts = kpis.kpi_alerts(k, by=["country"]).collect()
    assert [(a["metric"], a["severity"], a["threshold"]) for a in alerts] == [("bot_percentage", "warning", 45.0)]
    assert "45.0" in alerts[0]["message"] and "45" in alerts[0]["message"]
    signals = {r["metric"]: r["signal"] for r in kpis.kpi_signals(k, by=["country"]).collect()}
    assert signals == {"bot_percentage": "WARNING", "conversion_rate": "FAIR", "avg_lead_score": "FAIR"}
    counts = kpis.alert_counts(k, by=["country"]).first()
    assert (counts["critical_count"], counts["warning_count"]) == (0, 1)


def test_trends(spark):
    cur = spark.createDataFrame([(110, 5.0, 5.0, 50.0, 3)], ",".join(
        f"{m} {'bigint' if m in ('total_requests', 'high_value_count') else 'double'}" for m in kpis.KPI_METRICS))
    prev = spark.createDataFrame([(100, 0.0, 5.0, 40.0, 3)], cur.schema)
    got = {r["metric"]: r for r in kpis.kpi_trends(cur, prev).collect()}
    t = got["total_requests"]
    assert (t["change"], t["percent"], t["direction"], t["favourable"]) == (10.0, 10.0, "up", True)
    b = got["bot_percentage"]
    assert (b["change"], b["percent"], b["direction"], b["favourable"]) == (0.0, 0.0, "neutral", None)
    lead = got["avg_lead_score"]
    assert (lead["change"], lead["percent"], lead["direction"]) == (10.0, 25.0, "up")


def test_rounding_matches_python_and_pandas(spark):
    xs = [0.05, 0.15, 0.25, 0.35, 2.675, 1234567.45, 33.35, -0.05, 72.45, 1.0 / 3.0]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = df.select(r1(F.col("x")), s1(F.col("x"))).collect()
    import numpy as np
    assert [r[0] for r in got] == [round(x, 1) for x in xs]
    assert [r[1] for r in got] == [float(np.round(x * 10) / 10) for x in xs]


def test_display_text(spark):
    df = spark.createDataFrame([(1_234_567.0,), (1000.0,), (950.0,), (-2500.0,), (None,), (float("nan"),)], "x double")
    got = df.select(number_text(F.col("x")), currency_text(F.col("x")), percent_text(F.col("x"))).collect()
    assert [tuple(r) for r in got] == [
        ("1.2M", "$1.2M", "1234567.0%"), ("1.0K", "$1.0K", "1000.0%"), ("950", "$950", "950.0%"),
        ("-2,500", "$-2,500", "-2500.0%"), ("0", "$0", "0%"), ("0", "$0", "0%")]
    t = spark.createDataFrame([(1.25, "up"), (-3.0, "down"), (0.0, "neutral")], "p double, d string")
    assert [r[0] for r in t.select(trend_text(F.col("p"), F.col("d"))).collect()] == ["↑ +1.3%", "↓ -3.0%", "→ 0%"]
    rng = spark.createDataFrame([("7d",), ("all",), ("x",)], "r string")
    assert [r[0] for r in rng.select(range_text(F.col("r"))).collect()] == ["Last 7 Days", "All Time", "All Time"]


def test_bot_fallback_to_score_quantile(spark):
    log = spark.createDataFrame([(i, "Normal", s, "10.0.0.1") for i, s in enumerate([0.0, 0.25, 0.5, 0.75, 1.0])],
                                "row_seq long, traffic_type string, bot_score double, ip_address string")
    selected, mode = threats.bot_selection(log)
    assert mode == "outliers"
    assert [r["bot_score"] for r in selected.collect()] == [1.0]
    total = threats.bot_request_total(log, mode, selected).first()[0]
    assert total == 0


def test_bot_fallback_to_sample(spark):
    log = spark.range(600).withColumnRenamed("id", "row_seq")
    selected, mode = threats.bot_selection(log)
    assert mode == "sample" and selected.count() == 500
    assert threats.bot_request_total(log, mode, selected).first()[0] == 500


def test_threat_cap(spark):
    ips = spark.createDataFrame([(f"10.0.{i // 256}.{i % 256}", float(i % 100), 1) for i in range(201)],
                                "ip_address string, abuse_score double, requests bigint")
    ips = threats.classify_threats(ips.withColumn("country", F.lit("—")).withColumn("country_code", F.lit("—"))
                                   .withColumn("bot_indicator_user_agent", F.lit(0))
                                   .withColumn("bot_indicator_high_freq", F.lit(0))
                                   .withColumn("bot_indicator_fast_requests", F.lit(0)))
    listing = threats.threat_list(ips, cap=200)
    assert listing.count() == 200
    assert threats.threat_list(ips, cap=None).count() == 201
    top = threats.top_threats(listing, limit=10, sort_by="ip_address", ascending=True).collect()
    assert [r["rank"] for r in top] == list(range(1, 11))
    assert [r["ip_address"] for r in top] == sorted(r["ip_address"] for r in top)


def test_time_range_bounds(spark):
    from trafficscope.operators.filters import filter_time_range
    as_of = datetime(2026, 3, 31, tzinfo=timezone.utc)
    rows = [(1, datetime(2026, 3, 24, tzinfo=timezone.utc)), (2, datetime(2026, 3, 30, 23, 59, tzinfo=timezone.utc)),
            (3, as_of), (4, datetime(2026, 3, 23, 23, 59, 59, tzinfo=timezone.utc))]
    log = spark.createDataFrame(rows, "row_seq long, ts timestamp")
    assert sorted(r[0] for r in filter_time_range(log, "7d", as_of).select("row_seq").collect()) == [1, 2]
    assert filter_time_range(log, "all", as_of).count() == 4
    assert filter_time_range(log, "bogus", as_of).count() == 4
    assert kpis.previous_period_kpis(log, "all", as_of).count() == 0


def test_r1_matches_python_on_many_ties(spark):
    import random
    rnd = random.Random(5)
    xs = [rnd.randint(0, 200000) / 2000.0 for _ in range(4000)]          # many exact .x5 ties
    xs += [k / 3.0 for k in range(0, 3000)] + [a / b * 100 for a in range(0, 60) for b in range(1, 40)]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = [r[0] for r in df.select(r1(F.col("x"))).collect()]
    assert got == [round(x, 1) for x in xs]
