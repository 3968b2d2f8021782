"""Attribution, call lists and block lists against plain versions, with one address or country that holds most rows."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from trafficscope.operators.attribution import campaign_attribution
from trafficscope.operators.leads import country_call_lists, priority_opportunities
from trafficscope.operators.membership import keep_likely_partners
from trafficscope.operators.ranking import top_k_per_group
from trafficscope.operators.threats import block_list_impact, cross_site_threats, ip_threats

START = datetime(2026, 3, 1, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def visits(spark):
    """Made-up visits: a crawler with half of all rows, rare campaigns and conversions, equal times."""
    pick = random.Random(11)
    rows = [(k, START + timedelta(seconds=pick.randint(0, 400) * 97), pick.choice([None, "a", "b", "c"] + ["crawler"] * 5),
             pick.choice([None] * 6 + ["ads", "mail", " ", "Ads"]), pick.choice(["yes", "no", "no", "Yes", None])) for k in range(1_200)]
    rows.append((1_200, START, None, "unseen", "yes"))
    return spark.createDataFrame(rows, "row_seq long, ts timestamp, ip_address string, campaign_source string, conversion_flag string")


@pytest.mark.parametrize("slice_seconds", [60, 3_600, 86_400])
def test_attribution_matches_a_plain_walk(visits, slice_seconds):
    first, last, touches, seen = Counter(), Counter(), {}, set()
    for r in sorted(visits.collect(), key=lambda r: (r.ts, r.row_seq)):
        if r.campaign_source is not None:
            seen.add(r.campaign_source)
        if r.ip_address is None:
            continue
        own = touches.setdefault(r.ip_address, [])
        own += [r.campaign_source] if r.campaign_source is not None else []
        if r.conversion_flag == "yes" and own:
            first[own[0]] += 1
            last[own[-1]] += 1
    found = campaign_attribution(visits, slice_seconds).collect()
    assert sorted(map(tuple, found)) == sorted((c, first[c], last[c]) for c in seen)
    assert sum(r.first_touch_conversions for r in found) == sum(r.last_touch_conversions for r in found) > 0


def test_best_rows_of_a_group_that_holds_most(spark):
    rows = spark.range(20_000, numPartitions=7).select(F.when(F.col("id") % 10 > 0, "most").otherwise(F.concat(F.lit("g"), F.col("id") % 70)).alias("g"), "id")
    found = sorted(map(tuple, top_k_per_group(rows, ["g"], [F.desc("id")], 3).collect()))
    groups = {}
    for r in sorted(rows.collect(), key=lambda r: -r.id):
        groups.setdefault(r.g, []).append(r.id)
    assert found == sorted((g, i, k + 1) for g, ids in groups.items() for k, i in enumerate(ids[:3]))


def test_call_lists_are_the_priority_lists_of_each_country(spark, sf_dir):
    log = spark.read.parquet(f"{sf_dir}/traffic_log.parquet")
    as_of = datetime(2026, 3, 31, tzinfo=timezone.utc)
    lists = country_call_lists(log, "7d", as_of, k=5)
    assert "Partial" in lists._jdf.queryExecution().toString()  # groups are cut down before the shuffle
    week = log.where((F.col("ts") >= F.lit(as_of - timedelta(days=7))) & (F.col("ts") < F.lit(as_of)))
    found = lists.collect()
    for country in sorted({r.country for r in found})[:3]:
        own = [r.log_id for r in sorted(found, key=lambda r: r["rank"]) if r.country == country]
        assert own == [r.log_id for r in priority_opportunities(week, country, k=5).orderBy("rank").collect()]


def test_no_partner_is_dropped(spark):
    rows = spark.range(50_000).select(F.concat(F.lit("ip"), "id").alias("ip")).union(spark.createDataFrame([(None,)], "ip string"))
    keys = rows.where("crc32(ip) % 97 = 0 or ip is null")
    kept = keep_likely_partners(rows, keys, "ip")
    assert keys.where("ip is not null").exceptAll(kept).isEmpty() and kept.count() < 2 * keys.count()


def test_block_list_impact(spark, sf_dir):
    log, requests = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("traffic_log", "web_requests"))
    impact = block_list_impact(log, requests)
    plan = impact._jdf.queryExecution().executedPlan().toString().split("\n")
    lines = next(k for k, step in enumerate(plan) if "FileScan" in step and "bytes_sent" in step)
    above = [step for step in reversed(plan[:lines]) if "Exchange" in step or "LeftSemi" in step]
    assert "LeftSemi" in above[0]  # other addresses' lines are dropped before the shuffle
    bots = {r.ip_address: r.requests for r in ip_threats(log).collect()}
    visits = {r.ip_address: r["count"] for r in log.groupBy("ip_address").count().collect()}
    rows = impact.collect()
    assert rows and all(r.legit_visits_lost + bots[r.ip_address] == visits[r.ip_address] for r in rows)


def test_threats_of_several_sites_add_up(spark, small_dir):
    log = spark.read.parquet(f"{small_dir}/traffic_log.parquet")
    halves = [log.where("row_seq % 2 = 0"), log.where("row_seq % 2 = 1").withColumnsRenamed({"ip_address": "source_ip", "traffic_type": "class", "country": "location"})]
    columns = ["ip_address", "requests", "abuse_score", "country", "recommended_action"]
    together = cross_site_threats(halves)
    assert sorted(map(tuple, together.select(columns).collect())) == sorted(map(tuple, ip_threats(log).select(columns).collect()))
    assert {r.sites for r in together.collect()} == {1, 2}
