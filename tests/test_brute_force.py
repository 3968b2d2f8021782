"""Jobs without reference SQL checked against plain-Python versions over whole tables."""

from __future__ import annotations

import json
import math
import os

import pytest
from pyspark.sql import functions as F

from trafficscope.operators import kpis
from trafficscope.operators.quantiles import exact_quantile
from trafficscope.operators.threats import bot_score_outliers
from trafficscope.plans import model as model_jobs
from trafficscope.sources.schema import MODEL_FEATURES


def python_validation(body):
    """Reference verdict for one request body, written with the json module."""
    if body is None:
        return "invalid_body", [], None
    try:
        doc = json.loads(body)
    except ValueError:
        return "invalid_body", [], None
    if doc is None:
        return "invalid_body", [], None
    if not isinstance(doc, dict):
        return "missing", list(MODEL_FEATURES), None
    missing = [f for f in MODEL_FEATURES if doc.get(f) is None]
    if missing:
        return "missing", missing, None
    values, not_numeric = {}, []
    for f in MODEL_FEATURES:
        v = doc[f]
        if isinstance(v, bool) or not isinstance(v, (int, float, str)):
            not_numeric.append(f)
            continue
        try:
            values[f] = float(v)
        except (ValueError, OverflowError):
            not_numeric.append(f)
    if not_numeric:
        return "not_numeric", not_numeric, None
    not_finite = [f for f in MODEL_FEATURES if not math.isfinite(values[f])]
    if not_finite:
        return "not_finite", not_finite, None
    return None, [], [values[f] for f in MODEL_FEATURES]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_validation_matches_python(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    bodies = {r["request_id"]: r["body"] for r in
              spark.read.parquet(f"{data_dir}/predict_requests.parquet").collect()}
    got = {r["request_id"]: r for r in model_jobs.validate_features_job(spark, data_dir).collect()}
    assert set(got) == set(bodies)
    for rid, body in bodies.items():
        code, bad, features = python_validation(body)
        row = got[rid]
        assert (row["error_code"], list(row["bad_features"])) == (code, bad), (rid, body)
        assert row["features"] == features


def test_kpi_alerts_match_python(spark, sf_dir):
    log = spark.read.parquet(f"{sf_dir}/traffic_log.parquet")
    country = kpis.country_kpis(log)
    expected = set()
    for r in country.collect():
        bot, conv, lead = (r["bot_percentage"] or 0.0, r["conversion_rate"] or 0.0, r["avg_lead_score"] or 0.0)
        if bot >= 60:
            expected.add((r["country"], "bot_percentage", "critical", bot, 60.0))
        elif bot >= 45:
            expected.add((r["country"], "bot_percentage", "warning", bot, 45.0))
        if conv < 5:
            expected.add((r["country"], "conversion_rate", "warning", conv, 5.0))
        if lead < 40:
            expected.add((r["country"], "avg_lead_score", "warning", lead, 40.0))
    alerts = kpis.kpi_alerts(country, by=["country"]).collect()
    assert {(a["country"], a["metric"], a["severity"], a["value"], a["threshold"]) for a in alerts} == expected
    assert all(f"{a['value']:.1f}" in a["message"] for a in alerts)
    counts = {r["country"]: (r["critical_count"], r["warning_count"])
              for r in kpis.alert_counts(country, by=["country"]).collect()}
    for c, (crit, warn) in counts.items():
        mine = [e for e in expected if e[0] == c]
        assert crit == sum(1 for e in mine if e[2] == "critical")
        assert warn == sum(1 for e in mine if e[2] == "warning")


def test_approximate_outliers_within_rank_bound(spark, sf_dir):
    log = spark.read.parquet(f"{sf_dir}/traffic_log.parquet")
    scores = sorted(r[0] for r in log.select("bot_score").collect() if r[0] is not None and not math.isnan(r[0]))
    n = len(scores)
    kept = bot_score_outliers(log, 0.8, exact=False).collect()
    threshold = kept[0]["threshold"]
    assert all(r["threshold"] == threshold for r in kept)
    assert threshold in scores
    # some rank of the threshold value lies within 0.01 n of 0.8 (n - 1)
    first = scores.index(threshold)
    last = n - 1 - scores[::-1].index(threshold)
    target = 0.8 * (n - 1)
    assert first - 0.01 * n <= target <= last + 0.01 * n
    assert len(kept) == sum(1 for v in scores if v >= threshold)
    exact = exact_quantile(log, "bot_score", 0.8)
    lo, hi = scores[math.floor(target)], scores[math.ceil(target)]
    assert exact == pytest.approx(lo + (target - math.floor(target)) * (hi - lo))


def test_scale_features_match_numpy(spark, sf_dir):
    import numpy as np

    log = spark.read.parquet(f"{sf_dir}/traffic_log.parquet")
    rows = log.select("row_seq", *MODEL_FEATURES).collect()
    matrix = np.array([[0.0 if r[f] is None or (isinstance(r[f], float) and math.isnan(r[f])) else float(r[f])
                        for f in MODEL_FEATURES] for r in rows])
    mean, std = matrix.mean(axis=0), matrix.std(axis=0, ddof=1)
    expected = {r["row_seq"]: np.where(std > 0, (matrix[i] - mean) / np.where(std > 0, std, 1), 0.0)
                for i, r in enumerate(rows)}
    got = model_jobs.scale_features_job(spark, sf_dir).collect()
    assert len(got) == len(rows)
    for r in got:
        assert np.allclose(r["scaled"], expected[r["row_seq"]], rtol=1e-9, atol=1e-9)


def test_repartitioning_does_not_change_reports(spark, sf_dir):
    log = spark.read.parquet(f"{sf_dir}/traffic_log.parquet")
    a = sorted(tuple(r) for r in kpis.country_kpis(log).collect())
    b = sorted(tuple(r) for r in kpis.country_kpis(log.repartition(11, F.col("row_seq"))).collect())
    assert a == b
