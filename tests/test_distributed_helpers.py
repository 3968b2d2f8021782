"""Global ranks, exact quantiles and samples agree with brute force on the driver."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from trafficscope.operators import sampling
from trafficscope.operators.quantiles import exact_quantile
from trafficscope.operators.ranking import rank_rows, top_k


def test_rank_rows_matches_sorted_order(spark):
    rnd = random.Random(3)
    rows = [(f"k{i:04d}", rnd.randint(0, 20)) for i in range(2000)]
    df = spark.createDataFrame(rows, "name string, traffic long").repartition(7)
    ranked = rank_rows(df, [F.desc("traffic"), F.asc("name")]).collect()
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert sorted((r["rank"], r["name"]) for r in ranked) == [(i + 1, r[0]) for i, r in enumerate(expected)]


def test_rank_rows_within_groups(spark):
    rows = [(d, f"v{i:03d}") for d in ("a", "b", "c") for i in range(300) if (i + len(d)) % 3]
    df = spark.createDataFrame(rows, "dimension string, value string").repartition(5)
    got = rank_rows(df, [F.asc("value")], partition_by=["dimension"]).collect()
    for d in ("a", "b", "c"):
        mine = sorted((r["rank"], r["value"]) for r in got if r["dimension"] == d)
        values = sorted(v for dd, v in rows if dd == d)
        assert mine == [(i + 1, v) for i, v in enumerate(values)]


def test_top_k_ties_and_short_input(spark):
    df = spark.createDataFrame([(i, float(i % 3)) for i in range(10)], "row_seq long, p double")
    got = top_k(df, [F.desc("p"), F.asc("row_seq")], 4).orderBy("rank").collect()
    assert [r["row_seq"] for r in got] == [2, 5, 8, 1]
    assert top_k(df, [F.desc("p")], 50).count() == 10


@pytest.mark.parametrize("q", [0.0, 0.3, 0.8, 1.0])
def test_exact_quantile_in_any_number_of_ranges(spark, q):
    rnd = random.Random(11)
    values = [rnd.random() for _ in range(3000)] + [0.5] * 500 + [None, float("nan")]
    df = spark.createDataFrame([(v,) for v in values], "bot_score double").repartition(6)
    clean = np.array([v for v in values if v is not None and not math.isnan(v)])
    expected = float(np.quantile(clean, q, method="linear"))
    for ranges in (None, 1, 40, 5_000):
        assert exact_quantile(df, "bot_score", q, ranges) == pytest.approx(expected, abs=1e-12)


def test_exact_quantile_empty(spark):
    df = spark.createDataFrame([(None,)], "bot_score double")
    assert exact_quantile(df, "bot_score", 0.8) is None


def test_sample_is_repeatable_across_partitionings(spark, sf_dir):
    log = spark.read.parquet(f"{sf_dir}/traffic_log.parquet")
    a = {r[0] for r in sampling.sample_log(log, 500, 42).select("row_seq").collect()}
    b = {r[0] for r in sampling.sample_log(log.repartition(13), 500, 42).select("row_seq").collect()}
    c = {r[0] for r in sampling.sample_log(log, 500, 7).select("row_seq").collect()}
    assert a == b and len(a) == 500 and a != c
    assert sampling.sample_log(log.limit(20), 500).count() == 20


def test_stratified_sample_counts(spark, sf_dir):
    log = spark.read.parquet(f"{sf_dir}/traffic_log.parquet")
    label = sampling.stratum_of(log, "traffic_type")
    sizes = {r[0]: r[1] for r in log.groupBy(label).count().collect()}
    sample = sampling.stratified_sample(log, fraction=0.1, seed=42)
    got = {r[0]: r[1] for r in sample.groupBy(sampling.stratum_of(sample, "traffic_type")).count().collect()}
    assert got == {k: math.ceil(0.1 * n) for k, n in sizes.items()}
    again = sampling.stratified_sample(log.repartition(5), fraction=0.1, seed=42)
    assert {r[0] for r in sample.select("row_seq").collect()} == {r[0] for r in again.select("row_seq").collect()}
    assert sample.select("row_seq").distinct().count() == sample.count()


def test_stratified_sample_leaves_the_log_in_place(spark, sf_dir):
    plan = sampling.stratified_sample(spark.read.parquet(f"{sf_dir}/traffic_log.parquet"))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_small_strata(spark):
    rows = [(k, label) for k, label in enumerate(["a"] * 31 + ["b"] * 3 + [None] * 2 + [" b "])]
    sample = sampling.stratified_sample(spark.createDataFrame(rows, "row_seq long, traffic_type string"), fraction=0.5)
    assert {r.t: r["count"] for r in sample.groupBy(F.trim("traffic_type").alias("t")).count().collect()} == {"a": 16, "b": 2, None: 1}


def test_stratified_sample_approx_bounds(spark, sf_dir):
    log = spark.read.parquet(f"{sf_dir}/traffic_log.parquet")
    label = sampling.stratum_of(log, "traffic_type")
    sizes = {r[0]: r[1] for r in log.groupBy(label).count().collect()}
    sample = sampling.stratified_sample_approx(log, fraction=0.1, seed=42)
    got = {r[0]: r[1] for r in sample.groupBy(sampling.stratum_of(sample, "traffic_type")).count().collect()}
    for k, n in sizes.items():
        kept = got.get(k, 0)
        assert abs(kept - 0.1 * n) <= 4 * math.sqrt(n * 0.1 * 0.9) + 1
        assert kept > 0 or 0.1 * n < 1
