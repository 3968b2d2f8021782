"""Request validation, scaling, training, prediction and the save/load round trip."""

from __future__ import annotations

import json
import tempfile

import pytest
from pyspark.sql import functions as F

from trafficscope.operators import model as m
from trafficscope.sources.schema import MODEL_FEATURES, TRAFFIC_CLASSES

# A made-up visit: a short evening session of a returning reader.
DEFAULT = dict(zip(MODEL_FEATURES, (4, 95.5, 1.75, 0.12, 3, 2, 21, 1, 0, 12.5, 23.9, 0, 1, 0, 0, 0)))


def body(**changes):
    doc = dict(DEFAULT)
    for k, v in changes.items():
        if v is ...:
            doc.pop(k)
        else:
            doc[k] = v
    return json.dumps(doc)


@pytest.fixture(scope="module")
def checked(spark):
    cases = [
        (1, body()),
        (2, body(pages_viewed=...)),
        (3, body(bot_score="abc")),
        (4, body(bot_score="inf")),
        (5, body(bot_score="3")),
        (6, body(hour_of_day=None)),
        (7, body(error_count="")),
        (8, body(time_on_site="NaN", engagement_score="x")),
        (9, body(extra_field="ignored")),
        (10, "[]"),
        (11, None),
        (12, body()[:40]),
        (13, body().replace('"time_on_site": 95.5', '"time_on_site": 1e999')),
        (14, body(bot_score=" 0.5 ")),
    ]
    df = spark.createDataFrame(cases, "request_id long, body string")
    return {r["request_id"]: r for r in m.validate_features(df).collect()}


def test_validation_codes(checked):
    expect = {
        1: (None, []), 2: ("missing", ["pages_viewed"]), 3: ("not_numeric", ["bot_score"]),
        4: ("not_finite", ["bot_score"]), 5: (None, []), 6: ("missing", ["hour_of_day"]),
        7: ("not_numeric", ["error_count"]), 8: ("not_numeric", ["engagement_score"]), 9: (None, []),
        10: ("missing", MODEL_FEATURES), 11: ("invalid_body", []), 12: ("invalid_body", []),
        13: ("not_finite", ["time_on_site"]), 14: (None, []),
    }
    for rid, (code, bad) in expect.items():
        assert (checked[rid]["error_code"], list(checked[rid]["bad_features"])) == (code, bad), rid


def test_valid_features_in_order(checked):
    assert checked[1]["features"] == [float(DEFAULT[f]) for f in MODEL_FEATURES]
    assert checked[5]["features"][MODEL_FEATURES.index("bot_score")] == 3.0
    assert checked[2]["features"] is None


def test_scaling_uses_sample_stddev(spark):
    rows = [(i, float(i), 7.0) for i in range(1, 6)]
    log = spark.createDataFrame(rows, "row_seq long, pages_viewed double, time_on_site double")
    scaled = {r["row_seq"]: r["scaled"] for r in m.scale_features(log).collect()}
    import statistics
    sd = statistics.stdev([1.0, 2.0, 3.0, 4.0, 5.0])
    assert scaled[1][0] == pytest.approx((1 - 3) / sd)
    assert scaled[1][1] == 0.0  # constant feature
    assert len(scaled[1]) == 16


@pytest.fixture(scope="module")
def trained(spark, sf_dir):
    log = spark.read.parquet(f"{sf_dir}/traffic_log.parquet")
    model, rows = m.train_classifier(log, num_trees=20, max_depth=8)
    return model, rows


def test_held_out_accuracy_and_split(trained):
    model, rows = trained
    acc = {r["split"]: (r["rows"], r["accuracy"]) for r in m.accuracy_by_split(m.predict_traffic(rows, model)).collect()}
    test_rows, test_acc = acc["test"]
    assert 0.18 <= test_rows / (test_rows + acc["train"][0]) <= 0.22
    assert test_acc >= 0.9


def test_copies_share_a_split(trained):
    _, rows = trained
    assert rows.groupBy("log_id").agg(F.count_distinct("split").alias("n")).where("n > 1").count() == 0


def test_probabilities(trained):
    model, rows = trained
    for r in m.predict_traffic(rows.limit(300), model).collect():
        probs = r["probabilities"]
        assert set(probs) == set(TRAFFIC_CLASSES)
        assert abs(sum(probs.values()) - 1.0) <= 0.0005 * 3
        assert r["confidence"] == max(probs.values())
        assert probs[r["prediction"]] == r["confidence"]


def test_save_load_round_trip(spark, trained):
    model, rows = trained
    path = tempfile.mkdtemp(prefix="forest-") + "/model"
    m.save_model(model, path)
    again = m.load_model(path)
    sample = rows.limit(500)
    a = {r["row_seq"]: (r["prediction"], r["probabilities"]) for r in m.predict_traffic(sample, model).collect()}
    b = {r["row_seq"]: (r["prediction"], r["probabilities"]) for r in m.predict_traffic(sample, again).collect()}
    assert a == b


def test_confusion_matrix_laws(spark, trained):
    model, rows = trained
    classes = F.array(*[F.lit(c) for c in TRAFFIC_CLASSES])
    preds = m.predict_traffic(rows.where("split = 'test'"), model) \
        .withColumn("actual", F.element_at(classes, F.col("label").cast("int") + 1))
    cm = m.confusion_matrix(preds).collect()
    assert len(cm) == 9
    total = preds.count()
    assert sum(r["n"] for r in cm) == total
    right = sum(r["n"] for r in cm if r["actual"] == r["predicted"])
    assert all(r["accuracy"] == pytest.approx(right / total) for r in cm)


def test_feature_importance_laws(trained):
    model, _ = trained
    top = m.feature_importance(model).orderBy("rank").collect()
    assert [r["rank"] for r in top] == [1, 2, 3, 4, 5, 6]
    assert top[0]["relative_pct"] == pytest.approx(100.0)
    pct = [r["importance_pct"] for r in top]
    assert pct == sorted(pct, reverse=True) and sum(pct) <= 100.0 + 1e-9
    assert all(r["feature"] in MODEL_FEATURES for r in top)
