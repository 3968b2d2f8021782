"""Device and referrer reports, storage checks and repeatable training."""

from __future__ import annotations

from types import SimpleNamespace

import duckdb
import pytest
from pyspark.sql import functions as F

from trafficscope import session
from trafficscope.operators import model, regions, sessions
from trafficscope.sources.traffic import load_traffic_log


def test_device_mix_adds_up_to_the_regional_report(spark, small_dir):
    log = load_traffic_log(spark, small_dir)
    mix = {r.country: r.n for r in regions.device_mix(log).groupBy("country").agg(F.sum("visits").alias("n")).collect()}
    assert mix == {r.country: r.total_traffic for r in regions.regional_performance(log).collect()}


def test_referrer_sources(spark, small_dir):
    found = sessions.referrer_sources(spark.read.parquet(f"{small_dir}/web_requests.parquet"))
    total = duckdb.sql(f"SELECT count(DISTINCT request_id) FROM '{small_dir}/web_requests.parquet'").fetchall()[0][0]
    assert found.agg(F.sum("requests")).first()[0] == total
    rows = [("r1", "https://User:pw@News.Test:8080/a?b", 200), ("r2", "http://news.test#x", 500), ("r3", "-", None)]
    made = (spark.createDataFrame(rows, "request_id string, referrer string, status int")
            .withColumns({"ts": F.timestamp_seconds(F.lit(86_400)), "ip_address": F.lit("10.0.0.1")}))
    assert {tuple(r)[1:] for r in sessions.referrer_sources(made).collect()} == {("news.test", 2, 1, 50.0), (None, 1, 1, 0.0)}


def test_a_cluster_needs_a_shared_folder():
    cluster = SimpleNamespace(conf=SimpleNamespace(get=lambda name, default: default),
                              sparkContext=SimpleNamespace(getCheckpointDir=lambda: None, master="spark://host:7077"))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.shared_root(cluster)


def test_replaced_input_has_another_version(spark, tmp_path):
    path = f"{tmp_path}/t.parquet"
    spark.range(3).write.parquet(path)
    before = session.input_version(spark, path)
    assert before == session.input_version(spark, path)
    spark.range(30).write.mode("overwrite").parquet(path)
    assert session.input_version(spark, path) != before


def test_training_is_repeatable_and_needs_no_row_of_every_class(spark, small_dir):
    log = load_traffic_log(spark, small_dir).where("trim(traffic_type) <> 'High-Value'")
    scored = []
    for partitions in (2, 7):
        fitted, rows = model.train_classifier(log.repartition(partitions), num_trees=3, max_depth=3)
        scored.append({r.row_seq: (r.prediction, r.confidence) for r in model.predict_traffic(rows, fitted).collect()})
    assert scored[0] == scored[1] and scored[0]


@pytest.mark.parametrize("body", ['{"a": 1} tail', '{"a": 1} {"a": 2}', "{'a': 1}", '{"a": 1'])
def test_malformed_bodies_are_rejected(spark, body):
    """The bodies are deliberately broken for this test."""
    requests = spark.createDataFrame([(1, body)], "request_id long, body string")
    assert model.validate_features(requests).first().error_code == "invalid_body"


def test_white_space_around_an_object_is_fine(spark):
    from trafficscope.sources.schema import MODEL_FEATURES
    body = "\n\t{" + ", ".join(f'"{name}": 1' for name in MODEL_FEATURES) + "}\n"
    assert model.validate_features(spark.createDataFrame([(1, body)], "request_id long, body string")).first().error_code is None
