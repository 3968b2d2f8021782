"""Pages that lead to sales, erasure, server text logs, request floods and forecasts, on rows made up for these tests."""

from __future__ import annotations

import random
import tempfile
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from trafficscope.operators.erasure import account_for_erasure, erase_visitors
from trafficscope.operators.forecasts import conversion_odds, demand_forecast
from trafficscope.operators.pages import converting_pages
from trafficscope.sources.schema import WEB_REQUESTS_SCHEMA
from trafficscope.sources.requests import distinct_requests
from trafficscope.sources.server_logs import parse_lines, read_lines
from trafficscope.streaming import floods

START = datetime(2026, 3, 10, tzinfo=timezone.utc)
AS_OF = datetime(2026, 3, 24, tzinfo=timezone.utc)
VISITS = "ip_address string, ts timestamp, traffic_type string, conversion_flag string"


def after(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def test_converting_pages_match_brute_force(spark):
    """One busy address, times on the edge of the day and of the 24 hours, and rows without address, time or path."""
    pick = random.Random(3)
    times = [0, 1, 86_399, 86_400, 86_401, 172_800, *[pick.randrange(0, 300_000, 600) for _ in range(60)]]
    address = lambda: pick.choice(["a", "a", "a", "b", "c", None])
    requests = [(address(), pick.choice(["/x", "/x?q=1", "/y", "/z?", "", None]), after(pick.choice(times))) for _ in range(120)] + [("a", "/x", None)]
    visits = [(address(), after(pick.choice(times)), pick.choice(["Normal", None, " BOT\t"]), pick.choice(["yes", "no", "Yes", None])) for _ in range(200)] + [("a", None, None, "yes")]
    expected: dict[str, list[int]] = {}
    for ip, ts, label, flag in visits:
        if ip is None or ts is None or (label or "").strip().lower() == "bot":
            continue
        for page in {p.split("?")[0] for i, p, t in requests if i == ip and p is not None and t and timedelta(0) <= ts - t <= timedelta(days=1)}:
            counts = expected.setdefault(page, [0, 0])
            counts[0] += 1
            counts[1] += flag == "yes"
    found = converting_pages(spark.createDataFrame(visits, VISITS), spark.createDataFrame(requests * 2, "ip_address string, path string, ts timestamp")).collect()
    assert {r.page: [r.visits, r.conversions] for r in found} == expected and len(found) == len(expected) == 4
    assert all(r.conversion_rate == round(r.conversions / r.visits * 100, 1) for r in found)


def test_erasure_removes_all_of_an_address_and_nothing_else(spark):
    asked = spark.createDataFrame([("A::1 ",), ("a::1",), ("\t",), (None,), ("9.9.9.9",)], "ip_address string")
    visits = spark.createDataFrame([(1, " a::1"), (2, "A::1\n"), (3, None), (4, ""), (5, "10.0.0.1"), (5, "10.0.0.1")], "note int, ip_address string")
    requests = spark.createDataFrame([("r1", "a::1"), ("r1", "a::1"), ("r2", "10.0.0.1"), (None, "a::1"), ("r3", None)], "request_id string, ip_address string")
    signals = spark.createDataFrame([(1, "r1"), (2, "R1"), (3, None), (4, "r2"), (5, "r1")], "signal_id int, request_id string")
    logs = {"traffic_log": visits, "web_requests": requests, "request_signals": signals}
    cleaned = erase_visitors(asked, *logs.values())
    assert sorted(r.note for r in cleaned["traffic_log"].collect()) == [3, 4, 5, 5]
    assert {r.request_id for r in cleaned["web_requests"].collect()} == {"r2", "r3"}
    assert {r.signal_id for r in cleaned["request_signals"].collect()} == {2, 3, 4}
    assert all(cleaned[name].schema == table.schema for name, table in logs.items())
    account = {r.table_name: tuple(r)[1:] for r in account_for_erasure(logs, cleaned).collect()}
    assert account == {"traffic_log": (6, 2, 4), "web_requests": (5, 3, 2), "request_signals": (5, 2, 3)}
    again = account_for_erasure(cleaned, erase_visitors(asked, *cleaned.values())).collect()
    assert [r.rows_erased for r in again] == [0, 0, 0]


def test_erasing_shuffles_only_rows_that_may_be_erased(spark, small_dir):
    """The log itself is joined by broadcast first; what it can't rule out is compared with the addresses."""
    log, asked = spark.read.parquet(f"{small_dir}/traffic_log.parquet"), spark.read.parquet(f"{small_dir}/scan_targets.parquet")
    plan = erase_visitors(asked, log, log.select(F.col("log_id").alias("request_id"), "ip_address"), log.select(F.col("log_id").alias("request_id")))["traffic_log"]
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert text.count("BroadcastHashJoin") >= 2 and "Cartesian" not in text and "NestedLoop" not in text


def write_logs(spark, folder: str, files: list[str]) -> None:
    for text in files:
        spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("append").text(folder)


def test_server_log_lines_are_split_once(spark):
    """A filter on the parsed columns doesn't parse the line again, and lines aren't shuffled to be parsed."""
    logs = tempfile.mkdtemp(prefix="logs-") + "/in"
    write_logs(spark, logs, ["#Fields: date time x-request-id sc-status\n2026-03-01 10:00:01 r1 200"])
    whole = parse_lines(read_lines(spark, logs)).where(~F.col("broken")).drop("broken", "file", "line")
    plan = whole._jdf.queryExecution().executedPlan().toString()
    assert plan.count("split(line") == 1
    assert "SortMergeJoin" not in plan
    assert [(r.request_id, r.status) for r in whole.collect()] == [("r1", 200)]


def test_requests_are_shuffled_before_they_are_merged(spark):
    """Tasks that read request lines don't gather them in memory first."""
    line = lambda k: (f"r{k}", after(k), after(k), None, "GET", "/", 200, 1, None, None)
    once = distinct_requests(spark.createDataFrame([line(k % 5) for k in range(20)], WEB_REQUESTS_SCHEMA))
    plan = once._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert "Aggregate" in plan.split("Exchange")[0] and "Aggregate" not in plan.split("Exchange")[1]
    assert sorted(map(tuple, once.select("request_id", "status").collect())) == [(f"r{k}", 200) for k in range(5)]


def test_floods_are_raised_once_the_limit_is_passed(spark):
    """Copies in later batches count once, late lines count, and the job is stopped after every batch."""
    run, schema = tempfile.mkdtemp(prefix="floods-"), WEB_REQUESTS_SCHEMA
    line = lambda k, ip="a", s=0, status=200: (f"{ip}{k}", after(s + k % 60), after(k), ip, "GET", "/", status, 1, None, None)
    batches = [[line(k) for k in range(20)] * 2 + [line(k, "b") for k in range(25)] + [line(k, None) for k in range(40)],
               [line(k) for k in range(15, 25)] + [line(k, "c", 86_400) for k in range(30)],
               [line(25, status=500), line(3), line(26, status=None)]]
    seen = []
    for rows in batches:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{run}/in")
        floods.start_request_floods(floods.request_stream(spark, f"{run}/in"), f"{run}/out", f"{run}/cp", available_now=True).awaitTermination()
        seen.append({(r.ip_address, r.requests, r.errors) for r in floods.read_request_floods(spark, f"{run}/out").collect()})
    assert seen == [set(), {("c", 30, 0)}, {("c", 30, 0), ("a", 27, 1)}]
    once = floods.request_floods(spark.createDataFrame(sum(batches, []), schema)).collect()
    assert {(r.ip_address, r.requests, r.errors) for r in once} == seen[-1]


@pytest.fixture(scope="module")
def log(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.1/traffic_log.parquet")


def test_demand_forecast_is_close_to_the_week_that_followed(spark, log):
    found = demand_forecast(log, AS_OF).collect()
    days = [AS_OF.date() + timedelta(days=k) for k in range(7)]
    countries = {r.country for r in found}
    assert len(found) == 7 * len(countries) and {r.day for r in found} == set(days) and all(r.expected_visits >= 0 for r in found)
    real = log.where((F.col("ts") >= F.lit(AS_OF)) & F.col("country").isin(*countries)).groupBy("country", F.to_date("ts").alias("day")).count().collect()
    visits = sum(r["count"] for r in real)
    error = lambda key: sum(abs(sum(r.expected_visits for r in found if r[key] == k) - sum(r["count"] for r in real if r[key] == k)) for k in {r[key] for r in found})
    assert error("day") <= 0.05 * visits and error("country") <= 0.1 * visits
    earlier = demand_forecast(log.where(F.col("ts") < F.lit(AS_OF)).repartition(5), AS_OF).collect()
    assert sorted(earlier) == sorted(found)


def test_demand_forecast_of_short_and_old_logs(spark):
    day = lambda k: AS_OF - timedelta(days=k)
    rows = [("A", day(1)), ("A", day(1)), ("A", day(7)), ("B", day(7)), ("C", day(60)), (" ", day(1)), (None, day(1)), ("D", AS_OF)]
    found = {(r.country, (r.day - AS_OF.date()).days): r.expected_visits for r in demand_forecast(spark.createDataFrame(rows, "country string, ts timestamp"), AS_OF).collect()}
    assert {k: v for k, v in found.items() if v} == {("A", 0): 1.5, ("B", 0): 0.5, ("A", 6): 1.5, ("B", 6): 0.5} and len(found) == 21
    assert demand_forecast(spark.createDataFrame([], "country string, ts timestamp"), AS_OF).collect() == []


def test_conversion_odds_tell_buyers_from_others(spark, log):
    found = conversion_odds(log, AS_OF)
    week = log.where(F.col("ts") >= F.lit(AS_OF))
    assert found.count() == week.count()
    known = found.join(week.where(F.col("conversion_flag").isin("yes", "no")).select("row_seq", "conversion_flag"), "row_seq").collect()
    counts: dict[float, list[int]] = {}
    for r in known:
        counts.setdefault(r.conversion_probability, [0, 0])[r.conversion_flag == "yes"] += 1
    buyers, others, won = sum(c[1] for c in counts.values()), 0, 0.0
    for chance in sorted(counts):
        no, yes = counts[chance]
        won += yes * (others + no / 2)
        others += no
    assert won / (buyers * others) >= 0.8
    assert abs(sum(r.conversion_probability for r in known) / len(known) - buyers / len(known)) < 0.01
    hidden = log.withColumn("conversion_flag", F.when(F.col("ts") < F.lit(AS_OF), F.col("conversion_flag"))).repartition(7)
    chances = lambda rows: sorted((r.row_seq, r.conversion_probability) for r in rows.collect())
    assert chances(conversion_odds(hidden, AS_OF)) == chances(found)


def test_conversion_odds_without_earlier_visits(spark):
    rows = [(1, "x", AS_OF, "Normal", "no", 61.0), (2, "y", AS_OF, None, "no", float("nan")), (3, None, AS_OF, "odd", None, 90.0), (4, "z", AS_OF - timedelta(days=1), "Bot", None, 1.0)]
    found = conversion_odds(spark.createDataFrame(rows, "row_seq long, log_id string, ts timestamp, traffic_type string, conversion_flag string, lead_score double"), AS_OF).collect()
    assert sorted(map(tuple, found), key=repr) == [(1, "x", True, 0.5), (2, "y", False, 0.5), (3, None, False, 0.5)]
