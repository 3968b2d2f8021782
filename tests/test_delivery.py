"""Snapshots read back exactly and are replaced on rewrite; audience views drop columns."""

from __future__ import annotations

import tempfile
from datetime import datetime, timezone

from trafficscope.operators import regions, views
from trafficscope.plans import delivery, traffic

from .conftest import duck, same_rows


def test_snapshot_round_trip_and_rewrite(spark, sf_dir):
    report = regions.regional_performance(spark.read.parquet(f"{sf_dir}/traffic_log.parquet"))
    path = tempfile.mkdtemp(prefix="snapshot-") + "/regional"
    stamp = datetime(2026, 3, 31, tzinfo=timezone.utc)
    row = views.export_report(report, path, stamp, {"country": None, "campaign": "google_ads"}).first()
    again = views.export_report(report, path, stamp, {"country": None, "campaign": "google_ads"})
    assert again.count() == report.count()
    assert same_rows(again.select(*report.columns).collect(), report.collect())
    assert row["filters"]["campaign"] == "google_ads" and row["filters"]["country"] is None
    assert row["generated_at"].replace(tzinfo=timezone.utc) == stamp or row["generated_at"] == stamp.replace(tzinfo=None)


def test_snapshot_as_json(spark, sf_dir):
    report = regions.regional_performance(spark.read.parquet(f"{sf_dir}/traffic_log.parquet"))
    path = tempfile.mkdtemp(prefix="snapshot-") + "/regional_json"
    back = views.export_report(report, path, datetime(2026, 3, 31, tzinfo=timezone.utc), fmt="json")
    assert same_rows(back.select(*report.columns).collect(), report.collect())


def test_role_view_matches_sql(spark, sf_dir):
    df = delivery.role_view_job(spark, sf_dir)
    res = duck(sf_dir).execute(traffic.ROLE_VIEW_SQL)
    assert df.columns == [d[0] for d in res.description]
    assert "engagement_score" not in df.columns
    assert same_rows(df.collect(), res.fetchall())


def test_roles(spark):
    df = spark.createDataFrame([(1, 2.0, 3.0)], "rank int, engagement_score double, conversion_rate double")
    assert views.role_view(df, "priority_opportunities", "sales").columns == df.columns
    assert views.role_view(df, "priority_opportunities", "security").columns == ["rank"]
    assert views.role_view(df, "regional_performance", "security").columns == df.columns


def test_format_report_columns(spark, sf_dir):
    out = delivery.format_report_job(spark, sf_dir).collect()
    for r in out:
        assert r["rate_text"].endswith("%") and r["revenue_text"].startswith("$")
        if r["total_traffic"] < 1000:
            assert r["traffic_text"] == f"{r['total_traffic']:,}"
