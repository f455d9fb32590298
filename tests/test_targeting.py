"""Audience rows against reference SQL, SQL over them, and user segments against plain scores."""

from collections import defaultdict

import numpy as np
import pytest

from clickspark.operators.segments import with_segments
from clickspark.plans import activity, targeting
from clickspark.sources.tables import Catalog
from tests.conftest import assert_matches_sql

MEASURES = ["num_contextual", "num_clicks", "num_views", "num_phone_requests"]


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_audience_matches_sql(spark, request, folder):
    source = request.getfixturevalue(folder)
    assert_matches_sql(targeting.target_audience(spark, source), source, targeting.TARGET_AUDIENCE_SQL)


def test_audience_answers_sql(spark, odd):
    rows = targeting.target_audience(spark, odd).collect()
    answer = targeting.target_audience(spark, odd, "SELECT parent_category_id, sum(views) AS n FROM audience GROUP BY 1")
    totals = defaultdict(int)
    for r in rows:
        totals[r.parent_category_id] += r.views
    assert {r.parent_category_id: r.n for r in answer.collect()} == totals
    assert not spark.catalog.tableExists("audience")


def test_sql_reads_tables_and_frames(spark, odd):
    few = spark.createDataFrame([(1,), (3,)], "object_type int")
    joined = Catalog(spark, odd).sql("SELECT count(*) AS n FROM impressions JOIN few USING (object_type)", few=few)
    assert joined.first().n == spark.read.parquet(f"{odd}/impressions.parquet").where("object_type IN (1, 3)").count()


def points_of(rows):
    x = np.log1p(np.array([[r[m] for m in MEASURES] for r in rows], float))
    low, high = x.min(axis=0), x.max(axis=0)
    return (x - low) / np.where(high > low, high - low, 1)


def score(x, labels):
    groups = [x[labels == k] for k in np.unique(labels)]
    within = sum(((g - g.mean(axis=0)) ** 2).sum() for g in groups)
    total = ((x - x.mean(axis=0)) ** 2).sum()
    return (total - within) / (len(groups) - 1) / (within / (len(x) - len(groups)))


def lloyd(x, k, rng):
    centres = x[rng.choice(len(x), k, replace=False)]
    for _ in range(60):
        labels = ((x[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
        centres = np.array([x[labels == i].mean(axis=0) if (labels == i).any() else centres[i] for i in range(k)])
    return labels


def test_user_segments(spark, sf01):
    rows = targeting.user_segments(spark, sf01).collect()
    profile = {r.user_id: tuple(r[m] for m in MEASURES) for r in activity.user_click_profile(spark, sf01).collect()}
    assert {r.user_id: tuple(r[m] for m in MEASURES) for r in rows} == profile and len(rows) == len(profile)
    clusters, means = defaultdict(set), defaultdict(list)
    for r in rows:
        assert r.cluster_label == (f"Cluster {r.cluster}" if r.cluster else "Not Clustered")
        assert (r.cluster == 0) == (not any(r[m] for m in MEASURES))
        clusters[tuple(r[m] for m in MEASURES)].add(r.cluster)
        means[r.cluster].append(r.num_clicks)
    assert all(len(c) == 1 for c in clusters.values())
    order = [np.mean(means[k]) for k in sorted(means) if k]
    assert order == sorted(order) and set(means) - {0} == set(range(1, len(order) + 1))
    active = [r for r in rows if r.cluster]
    x, rng = points_of(active), np.random.default_rng(1)
    best = max(score(x, lloyd(x, k, rng)) for k in range(2, 11) for _ in range(3))
    assert score(x, np.array([r.cluster for r in active])) >= 0.95 * best


def test_few_points_are_one_segment(spark):
    rows = spark.createDataFrame([(1, 0, 0), (2, 1, 5), (3, 1, 5), (4, 2, 0)], "id int, a long, b long")
    assert {r.id: r.cluster for r in with_segments(rows, ["a", "b"], "a").collect()} == {1: 0, 2: 1, 3: 1, 4: 1}
    assert with_segments(rows.where("id < 0"), ["a", "b"], "a").count() == 0


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_attribute_clicks_match_sql(spark, request, folder):
    source = request.getfixturevalue(folder)
    assert_matches_sql(targeting.attribute_clicks(spark, source), source, targeting.ATTRIBUTE_CLICKS_SQL)


def test_click_effects_solve_their_equations(spark, sf01):
    rows = targeting.click_effects(spark, sf01).collect()
    effect = {(r.factor, r.id): r.effect for r in rows}
    shown = spark.read.parquet(f"{sf01}/impressions.parquet").where(
        "object_type = 3 AND is_click IS NOT NULL AND position IS NOT NULL").dropDuplicates(["imp_id"]).toPandas()
    q, f = (np.array([effect[kind, i] for i in shown[c]]) for kind, c in (("ad", "ad_id"), ("position", "position")))
    assert len(rows) == shown.ad_id.nunique() + shown.position.nunique()
    clicks, appeal = shown.is_click.groupby(shown.position).sum(), shown.assign(q=q).groupby("position").q.sum()
    assert all(effect["position", p] == pytest.approx(clicks[p] / appeal[p]) for p in clicks.index)
    clicks, rate = shown.is_click.groupby(shown.ad_id).sum(), shown.assign(f=f).groupby("ad_id").f.sum()
    assert all(effect["ad", a] == pytest.approx((clicks[a] + 1) / (1 + rate[a])) for a in clicks.index)
    assert (f * q).sum() == pytest.approx(shown.is_click.sum()) and np.mean([r.effect for r in rows if r.factor == "ad"]) == pytest.approx(1)
