"""A small hand-worked visit log read from CSV: dirty labels, nulls and unparseable scores."""

from __future__ import annotations

import os
import tempfile

import pytest

from trafficscope.operators import campaigns, kpis, leads, regions, threats
from trafficscope.sources.traffic import clean_traffic_log, read_traffic_log

# Made-up visits for the test: row 2's label has a space on each side, row 4's bot score
# is not a number, empty cells are nulls.
DIRTY_CSV = """row_seq,log_id,ip_address,country,campaign_source,traffic_type,conversion_flag,lead_score,engagement_score,bot_score,requests_per_ip,error_count,bot_indicator_user_agent,bot_indicator_high_freq,bot_indicator_fast_requests
1,r1,192.0.2.1,Botswana,Search,Bot,no,10,0.25,1.0,500,2,1,1,1
2,r2,192.0.2.1,Namibia,Search," Bot ",no,20,0.5,0.5,2,0,0,0,0
3,r3,192.0.2.2,Botswana,Email,bot,no,65,1.0,0.5,20,0,0,0,0
4,r4,192.0.2.3,,Email,Bot,no,5,0,oops,4,1,1,0,0
5,r5,192.0.2.4,Botswana,Search,High-Value,yes,95,4.5,0,2,0,0,0,0
6,r6,192.0.2.5,Namibia,Email,High-Value,no,85,4.0,0.5,25,3,0,0,0
7,r7,192.0.2.6,Namibia,Search,Normal,no,60,3.0,0,5,1,0,0,0
8,r8,192.0.2.7,,,Normal,yes,,1.5,0,1,0,0,0,0
"""


@pytest.fixture(scope="module")
def log(spark):
    folder = tempfile.mkdtemp(prefix="dirty-log-")
    path = os.path.join(folder, "visits.csv")
    with open(path, "w") as fh:
        fh.write(DIRTY_CSV)
    return read_traffic_log(spark, path, fmt="csv").cache()


def by_key(df, key):
    return {r[key]: r for r in df.collect()}


def test_csv_loads_under_declared_schema(log):
    assert log.count() == 8
    assert dict(log.dtypes)["requests_per_ip"] == "bigint"
    assert dict(log.dtypes)["ts"] == "timestamp"
    # the unparseable bot score becomes null instead of failing the load
    assert log.where("row_seq = 4").first()["bot_score"] is None


def test_scores(log):
    anomaly = [r["anomaly_score"] for r in leads.with_anomaly_score(log).orderBy("row_seq").collect()]
    abuse = [r["abuse_score"] for r in threats.with_abuse_score(log).orderBy("row_seq").collect()]
    assert anomaly == [100.0, 14.0, 41.0, 26.0, 3.0, 72.5, 15.5, 1.5]
    assert abuse == [100.0, 25.0, 70.0, 40.0, 5.0, 100.0, 24.5, 2.5]


def test_summary_and_distribution(log):
    row = kpis.summary_kpis(log).first()
    assert tuple(row) == (8, 37.5, 25.0, 48.6, 2)
    dist = {r["traffic_type"]: r["count"] for r in kpis.traffic_distribution(log).collect()}
    assert dist == {"Bot": 3, "High-Value": 2, "Normal": 2, "bot": 1}


def test_regions(log):
    rep = by_key(regions.regional_performance(log), "country")
    assert set(rep) == {"Botswana", "Namibia"}
    assert tuple(rep["Botswana"])[1:] == (3, 1, 33.3, 1, 33.3, 56.7, 1250.0, 1)
    assert tuple(rep["Namibia"])[1:] == (3, 1, 33.3, 0, 0.0, 55.0, 0.0, 1)
    health = by_key(regions.market_health(regions.regional_performance(log)), "country")
    assert (health["Botswana"]["health_score"], health["Botswana"]["health_label"]) == (40, "Fair")
    assert (health["Namibia"]["health_score"], health["Namibia"]["health_label"]) == (10, "Poor")


def test_regional_portfolio(log):
    assert tuple(regions.regional_portfolio(log).first()) == (6, 2, 25.0, 1250.0, 2)
    assert tuple(regions.regional_portfolio(log, country="Namibia").first()) == (6, 2, 25.0, 0.0, 1)


def test_campaigns(log):
    perf = by_key(campaigns.campaign_performance(log), "campaign_source")
    assert tuple(perf["Search"])[1:] == (4, 1, 2, 1, 25.0, 25.0)
    assert tuple(perf["Email"])[1:] == (3, 1, 1, 0, 0.0, 33.3)
    roi = by_key(campaigns.campaign_roi(campaigns.campaign_performance(log)), "campaign_source")
    s = roi["Search"]
    assert (s["total_cost"], s["projected_revenue"], s["roi"], s["cpa"], s["efficiency"], s["grade"]) == \
        (6.0, 1500.0, 24900.0, 6.0, 100.0, "A")
    e = roi["Email"]
    assert (e["total_cost"], e["projected_revenue"], e["roi"], e["cpa"], e["efficiency"], e["grade"]) == \
        (4.5, 0.0, -100.0, 0.0, 0.0, "D")


def test_priority_and_urgency(log):
    top = leads.priority_opportunities(log)
    assert [r["log_id"] for r in top.orderBy("rank").collect()] == ["r6", "r3"]
    urgent = leads.urgent_opportunities(top).orderBy("rank").collect()
    assert [(r["log_id"], r["urgency_score"], r["urgency_label"]) for r in urgent] == \
        [("r6", 90, "CRITICAL"), ("r3", 25, "LOW")]


def test_ip_threats(log):
    ips = by_key(threats.ip_threats(log), "ip_address")
    a = ips["192.0.2.1"]
    assert (a["abuse_score"], a["requests"], a["country"], a["bot_indicator_user_agent"],
            a["verdict"], a["recommended_action"], a["confidence"]) == \
        (100.0, 2, "Namibia", 0, "MALICIOUS", "block", 0.95)
    b = ips["192.0.2.2"]
    assert (b["abuse_score"], b["requests"], b["country"], b["verdict"], b["recommended_action"],
            b["confidence"]) == (70.0, 1, "Botswana", "SUSPICIOUS", "block", 0.85)
    c = ips["192.0.2.3"]
    assert (c["abuse_score"], c["country"], c["verdict"], c["recommended_action"], c["confidence"]) == \
        (40.0, "—", "SAFE", "monitor", 0.7)


def test_threat_summary_and_actions(log):
    listing = threats.threat_list(threats.ip_threats(log))
    summary = threats.threat_summary(log).first()
    assert tuple(summary) == (4, 3, 70.0, 2, 1)
    severity = threats.threat_severity(listing).first()
    assert tuple(severity) == (1, 1, 1, 40.0, 100.0)
    actions = {r["action"]: (r["count"], r["percentage"]) for r in threats.threat_actions(listing).collect()}
    assert actions == {"block": (2, 66.7), "monitor": (1, 33.3)}


def test_clean_log_keeps_every_row(log):
    clean = clean_traffic_log(log)
    assert clean.count() == 8
    assert clean.where("row_seq = 2").first()["traffic_type"] == "Bot"
    assert dict(clean.dtypes)["bot_score"] == "double"
    assert dict(clean.dtypes)["error_count"] == "double"


def test_missing_grouping_column_gives_empty_report(log):
    assert regions.regional_performance(log.drop("country")).count() == 0
    assert campaigns.campaign_performance(log.drop("campaign_source")).count() == 0
    assert "country" in regions.regional_performance(log.drop("country")).columns


def test_segment_filters(log):
    from trafficscope.operators.filters import filter_segment
    assert filter_segment(log, "Botswana", "Search").count() == 2
    assert filter_segment(log, "", "").count() == 8
    assert filter_segment(log, "botswana").count() == 0
    assert filter_segment(log.drop("country"), "Botswana").count() == 8
