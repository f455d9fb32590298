"""Metrics against reference SQL and hand-made laws; sampling and split properties."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from clickspark.operators import sampling as S
from clickspark.plans import evaluation as EV
from tests.conftest import assert_matches_sql

CASES = [
    (EV.log_loss, EV.LOG_LOSS_SQL),
    (EV.roc_curve, EV.ROC_CURVE_SQL),
    (EV.auc, EV.AUC_SQL),
    (EV.regression_metrics, EV.REGRESSION_METRICS_SQL),
    (EV.confusion_matrix, EV.CONFUSION_MATRIX_SQL),
    (EV.check_stratification, EV.CHECK_STRATIFICATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_metric_matches_sql(spark, request, folder, job, sql):
    source = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, source), source, sql)


def _frame(spark, labels, scores):
    return spark.createDataFrame(list(zip(range(len(labels)), labels, scores)),
                                 "imp_id long, is_click int, score double")


def test_binned_auc_close_to_exact(spark, sf01):
    exact = EV.auc(spark, sf01).first()
    approx = EV.auc_binned(spark, sf01).first()
    assert (approx.positives, approx.negatives) == (exact.positives, exact.negatives)
    assert abs(approx.auc - exact.auc) <= 0.015 * exact.auc


def test_split_exact_per_class(spark):
    rows = [(i, 1 if i < 7 else 0) for i in range(100)]
    df = spark.createDataFrame(rows, "imp_id long, is_click int")
    out = S.stratified_split(df, "is_click", "imp_id", "0.8", seed=1).collect()
    train = [r for r in out if r.split == "train"]
    assert len(out) == 100 and len({r.imp_id for r in out}) == 100
    assert sum(1 for r in train if r.is_click == 0) == 75
    assert sum(1 for r in train if r.is_click == 1) == 6


def test_split_independent_of_partitioning(spark, sf01):
    rows = EV._labelled(EV.Catalog(spark, sf01))
    a = S.stratified_split(rows, "is_click", "imp_id", "0.7", seed=5)
    b = S.stratified_split(rows.repartition(17), "is_click", "imp_id", "0.7", seed=5)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    counts = {(r.is_click, r.split): r["count"] for r in a.groupBy("is_click", "split").count().collect()}
    for c in (0, 1):
        n = counts.get((c, "train"), 0) + counts.get((c, "holdout"), 0)
        assert counts.get((c, "train"), 0) == math.ceil(n * 7 / 10)


def test_sample_exact_when_size_below_rows(spark, sf01):
    out = EV.stratified_sample(spark, sf01, size=5000, seed=9)
    full = {r.is_click: r["count"] for r in EV._labelled(EV.Catalog(spark, sf01)).groupBy("is_click").count().collect()}
    n = sum(full.values())
    got = {r.is_click: r["count"] for r in out.groupBy("is_click").count().collect()}
    for c, nc in full.items():
        assert got[c] == -(-5000 * nc // n)
    assert out.select("imp_id").distinct().count() == out.count()


def test_approx_sample_within_bounds(spark, sf01):
    out = EV.approx_stratified_sample(spark, sf01, size=8000, seed=4)
    full = {r.is_click: r["count"] for r in EV._labelled(EV.Catalog(spark, sf01)).groupBy("is_click").count().collect()}
    n = sum(full.values())
    f = min(1.0, 8000 / n)
    got = {r.is_click: r["count"] for r in out.groupBy("is_click").count().collect()}
    for c, nc in full.items():
        assert abs(got.get(c, 0) - f * nc) <= 4 * math.sqrt(f * (1 - f) * nc) + 1


def test_bootstrap_weights_are_poisson(spark):
    df = spark.range(20000).withColumnRenamed("id", "row_id")
    w = S.bootstrap_weights(df, "row_id", reps=3, seed=11)
    second = df.select("row_id", S.bootstrap_weight("row_id", F.lit(2), 11).alias("weight"))
    assert second.exceptAll(w.where("rep = 2").select("row_id", "weight")).isEmpty()
    stats = w.groupBy("rep").agg(F.avg("weight").alias("m"),
                                 F.avg((F.col("weight") == 0).cast("double")).alias("z")).collect()
    assert len(stats) == 3
    for r in stats:
        assert abs(r.m - 1) <= 4 / math.sqrt(20000)
        assert abs(r.z - 0.3679) <= 4 * math.sqrt(0.233 / 20000)
