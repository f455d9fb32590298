"""Feature tables against reference SQL; model jobs against brute-force fits and
the properties their outputs promise."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickspark import session
from clickspark.operators import models as MD
from clickspark.operators.trees import cut_back, tree_nodes
from clickspark.plans import modeling as MP
from clickspark.sources.tables import Catalog
from tests.conftest import assert_matches_sql

CASES = [
    (MP.features_activity, MP.FEATURES_ACTIVITY_SQL),
    (MP.features_categorical, MP.FEATURES_CATEGORICAL_SQL),
    (MP.features_before_search, MP.FEATURES_BEFORE_SEARCH_SQL),
    (MP.encode_factor, MP.ENCODE_FACTOR_SQL),
    (MP.design_matrix, MP.DESIGN_MATRIX_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_features_match_sql(spark, request, folder, job, sql):
    source = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, source), source, sql)


def _irls(x: np.ndarray, y: np.ndarray, iters: int = 50):
    beta = np.zeros(x.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-x @ beta))
        w = p * (1 - p)
        h = x.T @ (x * w[:, None])
        step = np.linalg.solve(h, x.T @ (y - p))
        beta = beta + step
        if np.max(np.abs(step)) < 1e-12:
            break
    p = 1 / (1 + np.exp(-x @ beta))
    cov = np.linalg.inv(x.T @ (x * (p * (1 - p))[:, None]))
    return beta, np.sqrt(np.diag(cov)), p


def test_logistic_basic_matches_numpy_irls(spark, sf01):
    terms = {r.term: r for r in MP.logistic_basic(spark, sf01).collect()}
    rows = MP.basic_rows(Catalog(spark, sf01)).toPandas()
    x = np.column_stack([np.ones(len(rows)), rows.hist_ctr.to_numpy(float),
                         rows.position.to_numpy(float)])
    beta, se, p = _irls(x, rows.is_click.to_numpy(float))
    for i, name in enumerate(["intercept", "hist_ctr", "position"]):
        assert terms[name].estimate == pytest.approx(beta[i], rel=1e-5)
        assert terms[name].std_error == pytest.approx(se[i], rel=1e-4)
        assert terms[name].z_value == pytest.approx(beta[i] / se[i], rel=1e-4)
    stats = {r.statistic: r.value for r in MP.logistic_summary(spark, sf01).collect()}
    y = rows.is_click.to_numpy(float)
    dev = -2 * np.sum(y * np.log(p) + (1 - y) * np.log(1 - p))
    assert stats["residual_deviance"] == pytest.approx(dev, rel=1e-6)
    assert stats["aic"] == pytest.approx(dev + 6, rel=1e-6)
    assert stats["df_residual"] == len(rows) - 3


def test_closed_form_one_factor_logit(spark):
    # made-up rows: one binary factor, so the fit is the two cell click rates
    rows = [(i, 1 if i % 10 < 3 else 0, 0) for i in range(100)] + \
           [(100 + i, 1 if i % 10 < 6 else 0, 1) for i in range(100)]
    df = spark.createDataFrame(rows, "row_id long, is_click int, g int").withColumn(
        "g", F.col("g").cast("double"))
    model, names = MD.fit_logistic(df, ["g"])
    glm = model.stages[-1]
    assert glm.coefficients[0] == pytest.approx(math.log(0.6 / 0.4) - math.log(0.3 / 0.7), rel=1e-6)
    se = glm.summary.coefficientStandardErrors[0]
    assert se == pytest.approx(math.sqrt(1 / 30 + 1 / 70 + 1 / 60 + 1 / 40), rel=1e-6)


def test_experiments_meet_checks(spark, sf01):
    for job in (MP.experiment_basic, MP.experiment_extended):
        rows = job(spark, sf01).collect()
        assert len(rows) == 10
        for r in rows:
            assert r.value is not None and math.isfinite(r.value)
        for model in ("logistic", "forest"):
            auc_row = [r for r in rows if r.model == model and r.metric == "auc"][0]
            assert auc_row.value >= 0.70


def test_tree_entropy_leaves_match_click_share(spark, sf01):
    out = MP.tree_entropy(spark, sf01)
    rows = MP.tree_rows(Catalog(spark, sf01)).select("row_id", "is_click")
    joined = out.join(rows, "row_id")
    assert out.count() == rows.count() == joined.count()
    assert joined.where((F.col("predicted_class") == 1) != (F.col("probability") > 0.5)).count() == 0
    per_leaf = joined.groupBy("probability").agg(F.avg("is_click").alias("share")).collect()
    for r in per_leaf:
        assert r.share == pytest.approx(r.probability, abs=1e-9)
    tally = MP.prediction_tally(spark, sf01).collect()
    assert sum(r.rows for r in tally) == rows.count()


def test_scoring_covers_every_score_row(spark, sf01):
    import tempfile
    rows, _ = MP.FE.features_categorical(Catalog(spark, sf01))
    score_ids = rows.where("side = 'score'").select(F.col("row_id").alias("id"))
    model_dir = tempfile.mkdtemp(prefix="forest-") + "/model"
    forest = MP.score_with_forest(spark, sf01, model_dir=model_dir)
    again = MP.score_batch(spark, sf01, model_dir=model_dir)
    assert forest.count() == score_ids.count() == forest.join(score_ids, "id").count()
    assert forest.where((F.col("is_click") < 0) | (F.col("is_click") > 1)).count() == 0
    diff = forest.join(again.withColumnRenamed("is_click", "b"), "id").where(
        F.abs(F.col("is_click") - F.col("b")) > 1e-12)
    assert diff.count() == 0
    train = rows.where("side = 'train' AND is_click IS NOT NULL").agg(F.avg("is_click")).first()[0]
    mean = forest.agg(F.avg("is_click")).first()[0]
    assert train / 2 <= mean <= train * 2


def test_model_save_reload_scores_identically(spark, sf01):
    out = MP.model_save_reload(spark, sf01)
    assert out.count() == out.select("row_id").distinct().count()
    assert out.where(F.col("score_original") != F.col("score_reloaded")).count() == 0


def test_cut_back_tree_equals_refit_with_larger_gain(spark, sf01):
    """A tree grown at a small least gain and cut back at a larger one predicts
    exactly like the tree grown at the larger one, on every training row."""
    rows = MP.tree_rows(Catalog(spark, sf01)).withColumn(
        "__w", F.when(F.col("is_click") == 1, F.lit(5.0)).otherwise(F.lit(1.0))).persist()
    features = list(MP.FE.ACTIVITY_FEATURES)
    grown = MD.entropy_tree(rows, features, weight="__w", min_info_gain=1e-4, max_depth=5)
    small = tree_nodes(grown)
    assert small.children
    leaves = grown.transform(rows).select("row_id", F.col("leaf").cast("int").alias("small_leaf"))
    sizes = set()
    for gain in (1e-3, 1e-2, 5e-2):
        refit = MD.entropy_tree(rows, features, weight="__w", min_info_gain=gain, max_depth=5)
        cut = spark.createDataFrame(list(cut_back(small, gain).items()), "small_leaf int, cut double")
        scored = refit.transform(rows).join(leaves, "row_id").join(cut, "small_leaf")
        assert scored.where(F.col("cut") != F.col("prediction")).count() == 0
        assert scored.count() == rows.count()
        sizes.add(refit.stages[-1].numNodes)
    assert len(sizes) > 1
    rows.unpersist()


def test_cost_tuning_grid(spark, sf01):
    grid = MP.tree_cost_tuned(spark, sf01).collect()
    assert len(grid) == len(MP.COST_GRID) * len(MP.COMPLEXITY_GRID)
    assert sum(r.selected for r in grid) == 1
    assert all(0.0 <= r.accuracy <= 1.0 for r in grid)
    best = max(grid, key=lambda r: (r.accuracy, r.complexity, -r.cost))
    assert best.selected


def test_bootstrap_resample_is_complete_and_reproducible(spark, odd):
    weights = MP.bootstrap_resample(spark, odd, reps=5)
    n = MP.tree_rows(Catalog(spark, odd)).count()
    assert weights.count() == 5 * n
    assert weights.select("rep", "row_id").distinct().count() == 5 * n
    assert weights.where(F.col("weight") < 0).count() == 0
    again = MP.bootstrap_resample(spark, odd, reps=5)
    assert weights.exceptAll(again).count() == 0 and again.exceptAll(weights).count() == 0


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_incomplete_rows_leave_before_the_joins(spark, request, folder, capsys):
    cat = Catalog(spark, request.getfixturevalue(folder))
    rows = MP.FE.complete_training_rows(cat)
    rows.explain()
    plan = capsys.readouterr().out.splitlines()
    scan = next(i for i, line in enumerate(plan) if "FileScan parquet [imp_id" in line)
    assert all(f"isnotnull({c}#" in plan[scan - 1] for c in ("is_click", "hist_ctr", "position"))
    found = sorted(rows.collect())
    assert found and found == sorted(MP.tree_rows(cat).select(rows.columns).collect())


def test_rows_of_a_frequent_ad_are_dealt_out(spark, sf01, monkeypatch):
    monkeypatch.setattr(session, "TASK_BYTES", "16KB")
    monkeypatch.setattr(session, "SKEWED_BYTES", "16KB")
    small = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "8KB", "spark.sql.autoBroadcastJoinThreshold": "-1",
             "spark.sql.shuffle.partitions": "40"}
    before = {key: spark.conf.get(key) for key in small}
    for key, value in small.items():
        spark.conf.set(key, value)
    try:
        sizes = [r["count"] for r in MP._stable_tree_rows(Catalog(spark, sf01)).groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert sum(sizes) == MP.tree_rows(Catalog(spark, sf01)).count()
    assert max(sizes) < 0.09 * sum(sizes)  # the most frequent ad has a tenth of the impressions


def test_logistic_importance_is_absolute_z(spark, sf01):
    terms = {r.term: r for r in MP.logistic_basic(spark, sf01).collect()}
    imp = {r.term: r for r in MP.logistic_importance(spark, sf01).collect()}
    assert set(imp) == {"hist_ctr", "position"}
    for term, r in imp.items():
        assert r.importance == pytest.approx(abs(terms[term].z_value), rel=1e-9)
    top = max(imp.values(), key=lambda r: r.importance)
    assert top.rank == 1 and sorted(r.rank for r in imp.values())[0] == 1


def test_score_with_tree_file_round_trips(spark, sf001):
    import tempfile
    target = tempfile.mkdtemp(prefix="tree-scores-")
    out = MP.score_with_tree(spark, sf001, target_dir=target)
    score_side = MP.FE.features_activity(Catalog(spark, sf001)).where(F.col("side") == "score")
    ids = [r.id for r in out.collect()]
    assert len(ids) == len(set(ids)) and set(ids) == {r.row_id for r in score_side.collect()}
    assert out.where((F.col("is_click") < 0) | (F.col("is_click") > 1)).count() == 0
    written = spark.read.option("header", "true").csv(f"{target}/prediction")
    assert written.columns == ["ID", "IsClick"]
    back = written.select(F.col("ID").cast("long").alias("id"),
                          F.col("IsClick").cast("double").alias("is_click"))
    assert back.exceptAll(out).count() == 0 and out.exceptAll(back).count() == 0


def test_calibration_covers_the_holdout(spark, sf01):
    found = MP.score_calibration(spark, sf01, experiment="basic").collect()
    totals = {}
    for r in found:
        assert r.bin * 0.01 <= r.mean_score <= (r.bin + 1) * 0.01
        rows, clicks, score = totals.get(r.model, (0, 0, 0))
        totals[r.model] = rows + r.rows, clicks + r.clicks, score + r.rows * r.mean_score
    assert totals["forest"][:2] == totals["logistic"][:2]
    assert all(abs(score - clicks) <= 0.2 * clicks for _, clicks, score in totals.values())


def test_forward_experiment(spark, sf01):
    rows = MP.experiment_forward(spark, sf01).collect()
    values = {(r.model, r.metric): r.value for r in rows}
    assert len(values) == len(rows) == 10 and all(math.isfinite(v) for v in values.values())
    data = MP.features_before_search(spark, sf01).where("side = 'train' AND is_click IS NOT NULL").select(
        "is_click", F.to_date("search_date").alias("day"))
    last = data.agg(F.max("day")).first()[0]
    train = data.where(F.datediff(F.lit(last), "day") > 2)
    assert {(r.n_train, r.n_holdout) for r in rows} == {(train.count(), data.count() - train.count())}
    rate = train.agg(F.avg("is_click")).first()[0]
    actual = data.where(F.datediff(F.lit(last), "day") <= 2).agg(F.avg("is_click")).first()[0]
    constant = -(actual * math.log(rate) + (1 - actual) * math.log(1 - rate))
    for model in ("logistic", "forest"):
        assert values[model, "auc"] > 0.7 and values[model, "log_loss"] < constant


def test_bagged_trees_ignore_the_order_of_rows(spark):
    rows = [(i, int(i * 7919 % 101 < 5 + i % 50), float(i * 37 % 97), i % 8) for i in range(3000)]
    curves = []
    for order in (rows, rows[::-1]):
        frame = spark.createDataFrame(order, "id long, is_click int, hist_ctr double, position int")
        seen, trees = MD.fit_bagged_trees(frame, "id", ["hist_ctr", "position"], trees=6, max_depth=4)
        curves.append(MD.out_of_bag_error(seen, trees, "id").collect())
        if order is rows:
            drawn = seen.select("id", "is_click", *[MD._sees("id", i, 7).alias(f"s{i}") for i in range(6)])
            for i, tree in enumerate(trees):
                drawn = drawn.join(tree.setFeaturesCol("__features").setPredictionCol(f"p{i}").transform(seen).select("id", f"p{i}"), "id")
            drawn = drawn.collect()
        seen.unpersist()
    assert curves[0] == curves[1]
    variance = np.var([r.is_click for r in drawn])
    for curve in curves[0]:
        errors = []
        for r in drawn:
            known = [r[f"p{i}"] for i in range(curve.num_trees) if not r[f"s{i}"]]
            errors += [(r.is_click - sum(known) / len(known)) ** 2] if known else []
        assert (curve.train_rows, curve.oob_rows) == (3000, len(errors))
        assert curve.mse == pytest.approx(np.mean(errors)) and curve.pct_variance == pytest.approx(100 * np.mean(errors) / variance)


def test_tree_pruning_laws(spark, sf01):
    rows = sorted(MP.tree_pruning(spark, sf01).collect(), key=lambda r: r.splits)
    assert (rows[0].splits, rows[0].relative_cost) == (0, 1.0) and rows[-1].complexity == 0.001
    for small, large in zip(rows, rows[1:]):
        assert small.relative_cost > large.relative_cost and small.complexity > large.complexity
        assert small.complexity == pytest.approx((small.relative_cost - large.relative_cost) / (large.splits - small.splits))
    chosen = [r for r in rows if r.selected]
    assert len(chosen) == 1 and chosen[0].cv_cost == min(r.cv_cost for r in rows) < 1


def test_regression_reads_its_rows_once(spark):
    from clickspark.operators.models import fit_logistic
    read = spark.sparkContext.accumulator(0)

    def counted(value: float) -> float:
        read.add(1)
        return value

    rows = spark.range(1000).selectExpr("id", "double(id % 17) AS price", "int(id * 7919 % 101 < 20 + id % 17) AS is_click")
    fit_logistic(rows.withColumn("price", F.udf(counted, "double")("price")), ["price"])
    assert 1000 <= read.value < 3000
