"""Two-level ordered scans equal a brute-force, one-address-at-a-time computation."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

import pytest

from trafficscope.operators import sessions

T0 = datetime(2026, 3, 1, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def requests(spark):
    # Made-up request lines: a busy crawler, bursty scrapers, slow visitors, repeated
    # deliveries, equal timestamps, a null address and a padded one.
    rnd = random.Random(7)
    rows = []
    n = 0

    def add(ip, ts, path="/", status=200, agent="Mozilla/5.0"):
        nonlocal n
        n += 1
        rows.append((f"r-{n:06d}", ts, ts, ip, "GET", path, status, 100, agent, None))

    for i in range(400):
        add("203.0.113.77", T0 + timedelta(seconds=rnd.randint(0, 6 * 3600)), f"/p{i % 37}", 200, "ExampleBot/1.0")
    for burst in range(5):
        start = T0 + timedelta(hours=burst * 2, minutes=rnd.randint(0, 50))
        for j in range(30):
            add("198.51.100.23", start + timedelta(milliseconds=300 * j), f"/item/{j}", 404 if j % 7 == 0 else 200,
                "python-requests/2.31")
    for v in range(30):
        ip = f"10.0.0.{v}"
        t = T0 + timedelta(minutes=rnd.randint(0, 600))
        for _ in range(rnd.randint(1, 8)):
            add(ip, t, f"/a{rnd.randint(0, 4)}", rnd.choice([200, 200, 500, None]), None)
            t += timedelta(minutes=rnd.choice([1, 5, 29, 30, 31, 45, 120]))
    add("10.0.0.1", T0 + timedelta(minutes=30), "/same-time")
    add("10.0.0.1", T0 + timedelta(minutes=30), "/same-time-2")
    add(None, T0, "/no-address")
    add(" 10.0.0.2", T0, "/padded")
    rows += rows[:25]  # delivered twice
    return spark.createDataFrame(rows, "request_id string, ts timestamp, received_at timestamp, ip_address string, "
                                       "method string, path string, status int, bytes_sent bigint, "
                                       "user_agent string, referrer string")


def brute_force(rows, gap=1800.0):
    distinct = {r["request_id"]: r for r in rows if r["ip_address"] is not None}
    by_ip = {}
    for r in distinct.values():
        by_ip.setdefault(r["ip_address"], []).append(r)
    out = {}
    for ip, items in by_ip.items():
        items.sort(key=lambda r: (r["ts"], r["request_id"]))
        session, pos, prev = 0, 0, None
        for r in items:
            delta = None if prev is None else (r["ts"] - prev).total_seconds()
            if delta is None or delta > gap:
                session, pos = session + 1, 0
            pos += 1
            out[r["request_id"]] = (len(items), delta, session, pos)
            prev = r["ts"]
    return out


@pytest.mark.parametrize("bucket_seconds", [1, 10, 60, 300, 900, 86400 * 60])
def test_ordered_requests_match_brute_force(spark, requests, bucket_seconds):
    expected = brute_force(requests.collect())
    got = sessions.ordered_requests(requests, 1800.0, bucket_seconds).collect()
    assert len(got) == len(expected)
    for r in got:
        n, delta, session, pos = expected[r["request_id"]]
        assert r["requests_per_ip"] == n
        assert (r["gap_seconds"] is None and delta is None) or abs(r["gap_seconds"] - delta) < 1e-6
        assert (r["session_no"], r["request_no"]) == (session, pos), r["request_id"]


def test_session_features_consistent(spark, requests):
    feats = sessions.session_features(requests, bucket_seconds=60).collect()
    expected = brute_force(requests.collect())
    assert sum(r["requests_per_session"] for r in feats) == len(expected)
    for r in feats:
        assert r["pages_viewed"] >= 1
        assert r["is_bounce"] == (1 if r["pages_viewed"] == 1 else 0)
        assert abs(r["avg_time_per_page"] - r["time_on_site"] / r["pages_viewed"]) < 1e-9
        if r["session_no"] == 1:
            assert r["seconds_since_last_request"] == 0.0
        else:
            assert r["seconds_since_last_request"] > 1800.0
    crawler = [r for r in feats if r["ip_address"] == "203.0.113.77"]
    assert all(r["bot_indicator_user_agent"] == 1 and r["bot_indicator_high_freq"] == 1 for r in crawler)
    scraper = [r for r in feats if r["ip_address"] == "198.51.100.23"]
    assert all(r["bot_indicator_fast_requests"] == 1 for r in scraper)
    assert sum(r["error_count"] for r in scraper) == 5 * 5


def test_calendar_features(spark):
    rows = [("a", datetime(2026, 3, 2, 8, 0, tzinfo=timezone.utc)),    # Monday 08:00
            ("b", datetime(2026, 3, 6, 16, 59, tzinfo=timezone.utc)),  # Friday 16:59
            ("c", datetime(2026, 3, 6, 17, 0, tzinfo=timezone.utc)),   # Friday 17:00
            ("d", datetime(2026, 3, 7, 12, 0, tzinfo=timezone.utc)),   # Saturday
            ("e", datetime(2026, 3, 1, 23, 30, tzinfo=timezone.utc))]  # Sunday
    df = spark.createDataFrame(rows, "request_id string, ts timestamp")
    got = {r["request_id"]: (r["hour_of_day"], r["is_weekend"], r["is_business_hours"])
           for r in sessions.calendar_features(df).collect()}
    assert got == {"a": (8, 0, 1), "b": (16, 0, 1), "c": (17, 0, 0), "d": (12, 1, 0), "e": (23, 1, 0)}
    local = {r["request_id"]: r["hour_of_day"] for r in sessions.calendar_features(df, "Asia/Tokyo").collect()}
    assert local["a"] == 17


def test_agent_flag_is_case_insensitive(spark):
    df = spark.createDataFrame([("Googlebot",), ("HeadlessChrome",), ("curl/8",), ("Mozilla",), (None,), ("",)],
                               "user_agent string")
    got = [r[0] for r in sessions.with_agent_flag(df).select("_agent_flag").collect()]
    assert got == [1, 1, 1, 0, 0, 0]
