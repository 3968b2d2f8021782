"""Reading under declared schemas: column aliases, type coercion, rewrite without duplicates."""

from __future__ import annotations

import tempfile
from datetime import datetime, timezone

import pytest

from trafficscope.sources.requests import ingest_web_requests, read_web_requests
from trafficscope.sources.schema import CLEAN_TRAFFIC_LOG_SCHEMA, TRAFFIC_LOG_SCHEMA
from trafficscope.sources.traffic import ingest_traffic_log, load_traffic_log, read_traffic_log, resolve_columns

T0 = datetime(2026, 3, 2, tzinfo=timezone.utc)


def test_aliases_first_present_wins(spark):
    # made-up visits whose export names the address and label columns differently
    df = spark.createDataFrame(
        [(1, "10.0.0.1", "10.9.9.9", " Bot ", "Kenya")],
        "row_seq long, client_ip string, source_ip string, TrafficType string, Country string")
    out = resolve_columns(df)
    assert out.columns == ["row_seq", "ip_address", "source_ip", "traffic_type", "country"]
    assert out.first()["ip_address"] == "10.0.0.1"


def test_parquet_with_aliases_reads_under_declared_schema(spark):
    folder = tempfile.mkdtemp(prefix="alias-log-")
    spark.createDataFrame(
        [(1, "LOG-1", T0, "10.0.0.1", "Bot\t", 7, float("nan"))],
        "row_seq long, log_id string, ts timestamp, IP string, label string, requests_per_ip int, lead_score double",
    ).write.parquet(f"{folder}/visits")
    log = read_traffic_log(spark, f"{folder}/visits")
    assert log.schema == TRAFFIC_LOG_SCHEMA
    row = log.first()
    assert (row["ip_address"], row["traffic_type"], row["requests_per_ip"]) == ("10.0.0.1", "Bot\t", 7)
    clean = ingest_traffic_log(spark, f"{folder}/visits", f"{folder}/clean")
    again = ingest_traffic_log(spark, f"{folder}/visits", f"{folder}/clean")
    assert clean.schema == CLEAN_TRAFFIC_LOG_SCHEMA or [f.name for f in clean.schema] == CLEAN_TRAFFIC_LOG_SCHEMA.names
    row = again.first()
    assert again.count() == 1
    assert row["traffic_type"] == "Bot" and row["lead_score"] is None and row["requests_per_ip"] == 7.0


def test_request_ingest_drops_repeated_deliveries(spark):
    folder = tempfile.mkdtemp(prefix="requests-")
    # made-up request lines; the second line is a repeated delivery of the first
    rows = [("r-1", T0, T0, "10.0.0.1", "GET", "/", 200, 10, "ua", None),
            ("r-1", T0, T0, "10.0.0.1", "GET", "/", 200, 10, "ua", None),
            ("r-2", T0, T0, None, "get", "/x" * 600, None, None, "", "-")]
    spark.createDataFrame(rows, "request_id string, ts timestamp, received_at timestamp, client_ip string, "
                                "method string, path string, status int, bytes_sent long, user_agent string, "
                                "referrer string").write.parquet(f"{folder}/raw")
    assert read_web_requests(spark, f"{folder}/raw").count() == 3
    out = ingest_web_requests(spark, f"{folder}/raw", f"{folder}/table")
    out = ingest_web_requests(spark, f"{folder}/raw", f"{folder}/table")
    got = {r["request_id"]: r for r in out.collect()}
    assert set(got) == {"r-1", "r-2"}
    assert got["r-2"]["ip_address"] is None and got["r-2"]["method"] == "get" and len(got["r-2"]["path"]) == 1200


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_names_that_differ_only_in_case(spark, tmp_path, fmt):
    """Made-up exports with two country columns; the exact name wins, wherever it stands."""
    exact = spark.newSession()
    exact.conf.set("spark.sql.caseSensitive", "true")
    path = f"{tmp_path}/visits"
    made = exact.createDataFrame([(1, "wrong", "Kenya", "Bot")], "row_seq long, Country string, country string, Label string")
    made.write.format(fmt).option("header", True).save(path)
    for _ in range(2):
        log = read_traffic_log(spark, path, fmt)
        row = log.join(spark.range(1, 2), log.row_seq == 1).first()
        assert (row.row_seq, row.country, row.traffic_type) == (1, "Kenya", None)
    assert spark.conf.get("spark.sql.caseSensitive") == "false"


def test_columns_of_a_replaced_table_are_looked_up_again(spark, tmp_path):
    for names in ("row_seq long, IP string", "row_seq long, client_ip string, location string"):
        values = (1, "10.0.0.1", "Chad")[:names.count(",") + 1]
        spark.createDataFrame([values], names).write.mode("overwrite").parquet(f"{tmp_path}/traffic_log.parquet")
        assert tuple(load_traffic_log(spark, str(tmp_path)).first()) == values
