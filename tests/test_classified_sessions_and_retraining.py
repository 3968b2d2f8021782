"""Sessions scored with readings of their requests, and retraining that keeps the better model."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from trafficscope.operators import model, retraining
from trafficscope.operators.sessions import session_features, sessionize_requests
from trafficscope.plans.model import classify_sessions_job
from trafficscope.sources.schema import TRAFFIC_CLASSES
from trafficscope.sources.traffic import load_traffic_log

AS_OF = datetime(2026, 3, 24, tzinfo=timezone.utc)
SMALL = {"num_trees": 5, "max_depth": 4}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_session_is_classified_with_its_readings(spark, data_root, folder):
    place = f"{data_root}/{folder}"
    requests = spark.read.parquet(f"{place}/web_requests.parquet")
    session_of = {r.request_id: (r.ip_address, r.session_no) for r in sessionize_requests(requests).collect()}
    readings = defaultdict(lambda: ([], []))
    for r in spark.read.parquet(f"{place}/request_signals.parquet").collect():
        for values, value in zip(readings[session_of.get(r.request_id)], (r.engagement_score, r.bot_score)):
            if value is not None and value == value:
                values.append(value)
    rows = classify_sessions_job(spark, place).collect()
    assert len(rows) == len(set(session_of.values())) == len({(r.ip_address, r.session_no) for r in rows})
    for r in rows:
        means = [sum(v) / len(v) if v else 0.0 for v in readings[(r.ip_address, r.session_no)]]
        assert [r.engagement_score, r.bot_score] == pytest.approx(means)
        assert set(r.probabilities) == set(TRAFFIC_CLASSES) and r.probabilities[r.prediction] == r.confidence == max(r.probabilities.values())


def test_readings_change_no_other_feature(spark, small_dir):
    requests, signals = (spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("web_requests", "request_signals"))
    plain = session_features(requests)
    assert plain.exceptAll(session_features(requests, signals=signals).select(plain.columns)).isEmpty()


def test_retraining_is_repeatable(spark, small_dir, tmp_path):
    log = load_traffic_log(spark, small_dir)
    folder = f"{tmp_path}/models"
    assert retraining.model_in_service(spark, folder) is None
    runs = [sorted(map(tuple, retraining.refresh_classifier(log, folder, AS_OF, **SMALL).collect())) for _ in range(3)]
    assert runs[0] == runs[1] == runs[2] and sum(r[4] for r in runs[0]) == 1
    labelled = model.labelled_rows(log)
    rows = {r[0]: r[1:3] for r in runs[0]}
    count = lambda where: labelled.where(where).count()
    later = count(F.col("ts") >= F.lit(AS_OF))
    assert rows == {"candidate": (count(F.col("ts") < F.lit(AS_OF)), later), "current": (count(F.col("ts") < F.lit(AS_OF - timedelta(days=7))), later)}


def test_a_worse_candidate_or_a_failed_run_leaves_the_current_model(spark, small_dir, tmp_path, monkeypatch):
    log, folder = load_traffic_log(spark, small_dir), f"{tmp_path}/models"
    week_before = F.lit(AS_OF - timedelta(days=7))
    # made-up labels: in the last week before the comparison most visits are marked as normal
    spoilt = log.withColumn("traffic_type", F.when((F.col("ts") >= week_before) & (F.col("ts") < F.lit(AS_OF)), "Normal").otherwise(F.col("traffic_type")))
    spoilt = spoilt.unionByName(spoilt.where((F.col("ts") >= week_before) & (F.col("ts") < F.lit(AS_OF))).withColumn("row_seq", F.col("row_seq") + 10**9))
    found = {r.model: r for r in retraining.refresh_classifier(spoilt, folder, AS_OF, **SMALL).collect()}
    assert found["candidate"].accuracy < found["current"].accuracy and found["current"].in_service and not found["candidate"].in_service
    before = retraining.model_in_service(spark, folder).stages[-1].toDebugString
    monkeypatch.setattr(retraining, "accuracy", lambda: F.raise_error(F.lit("lost")))
    with pytest.raises(Exception, match="lost"):
        retraining.refresh_classifier(log, folder, AS_OF, **SMALL)
    assert retraining.model_in_service(spark, folder).stages[-1].toDebugString == before


def test_the_same_log_gives_the_same_forest_in_any_number_of_partitions(spark, small_dir):
    log = load_traffic_log(spark, small_dir)
    forests = [model.train_classifier(log.repartition(n), **SMALL)[0].stages[-1].toDebugString.split("\n", 1)[1] for n in (8, 200)]
    assert forests[0] == forests[1]
