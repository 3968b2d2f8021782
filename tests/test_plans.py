"""Physical plans: filters reach the scan, columns are pruned, no Python in the hot path,
and no window gathers an unbounded input into one task."""

from __future__ import annotations

import contextlib
import io

import pytest

from trafficscope.plans import requests, threats, traffic

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


JOBS = [traffic.summary_kpis_job, traffic.regional_performance_job, traffic.campaign_performance_job,
        traffic.priority_opportunities_job, traffic.dashboard_summary_job, traffic.filter_options_job,
        threats.ip_threats_job, threats.ip_scan_lookup_job, requests.request_velocity_job,
        requests.sessionize_requests_job, traffic.stratified_sample_job]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_evaluation(spark, sf_dir, job):
    text = plan_text(job(spark, sf_dir))
    assert not any(node in text for node in PYTHON_NODES)


def test_time_filter_reaches_scan(spark, sf_dir):
    text = plan_text(traffic.filter_time_range_job(spark, sf_dir))
    assert "PushedFilters: [IsNotNull(ts), GreaterThanOrEqual(ts," in text


def test_report_scan_reads_only_needed_columns(spark, sf_dir):
    text = plan_text(traffic.market_health_job(spark, sf_dir))
    read_schema = [line for line in text.splitlines() if "ReadSchema" in line]
    assert read_schema and all("user_agent" not in line and "session_id" not in line for line in read_schema)


@pytest.mark.parametrize("job", [requests.sessionize_requests_job, requests.request_velocity_job,
                                 traffic.stratified_sample_job, threats.ip_threats_job],
                         ids=["sessionize", "velocity", "stratified", "ip_threats"])
def test_no_single_partition_exchange(spark, sf_dir, job):
    text = plan_text(job(spark, sf_dir))
    assert "SinglePartition" not in text
