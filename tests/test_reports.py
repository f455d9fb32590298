"""Report jobs against their reference SQL, on the regular and the dirty tables."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from clickspark.plans import reports
from clickspark.sources.tables import Catalog
from tests.conftest import assert_matches_sql, duck

CASES = [
    (reports.expected_clicks, reports.EXPECTED_CLICKS_SQL),
    (reports.ctr_by_category_position, reports.CTR_BY_CATEGORY_POSITION_SQL),
    (reports.click_ratio, reports.CLICK_RATIO_SQL),
    (reports.label_frequency, reports.LABEL_FREQUENCY_SQL),
    (reports.clicks_by_position, reports.CLICKS_BY_POSITION_SQL),
    (reports.dimension_members, reports.DIMENSION_MEMBERS_SQL),
    (reports.clicks_by_user_agent, reports.CLICKS_BY_USER_AGENT_SQL),
    (reports.dashboard_reports, reports.DASHBOARD_REPORTS_SQL),
    (reports.clicks_by_hour, reports.CLICKS_BY_HOUR_SQL),
    (reports.hourly_reference_lines, reports.HOURLY_REFERENCE_LINES_SQL),
    (reports.stacked_hourly_totals, reports.STACKED_HOURLY_TOTALS_SQL),
    (reports.histctr_bins, reports.HISTCTR_BINS_SQL),
    (reports.region_time_hourly, reports.REGION_TIME_HOURLY_SQL),
    (reports.clicks_by_region_hour_rate, reports.CLICKS_BY_REGION_HOUR_RATE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_report_matches_sql(spark, request, folder, job, sql):
    source = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, source), source, sql)


def test_flagship_selection_keeps_global_mean(spark, sf01):
    full = reports.expected_clicks(spark, sf01).collect()
    first = sorted(full, key=lambda r: (r.category_id, r.position if r.position is not None else -1))[0]
    one = reports.expected_clicks(spark, sf01, category=first.category_id,
                                  position=first.position).collect()
    if first.position is None:
        assert one == []
    else:
        assert len(one) == 1 and one[0].clicks == first.clicks
        assert one[0].mean_clicks == pytest.approx(full[0].mean_clicks)


def test_cluster_hourly_clicks_is_optimal(spark, sf01):
    from itertools import combinations
    out = reports.cluster_hourly_clicks(spark, sf01, k=3).collect()
    vals = sorted(r.clicks for r in out)
    best = None
    for a, b in combinations(range(1, len(vals)), 2):
        parts = [vals[:a], vals[a:b], vals[b:]]
        cost = sum(sum((v - sum(p) / len(p)) ** 2 for v in p) for p in parts)
        best = cost if best is None or cost < best else best
    groups = {}
    for r in out:
        groups.setdefault(r.cluster, []).append(r.clicks)
    cost = sum(sum((v - sum(g) / len(g)) ** 2 for v in g) for g in groups.values())
    assert cost == pytest.approx(best, rel=1e-9, abs=1e-9)
    means = [sum(groups[c]) / len(groups[c]) for c in sorted(groups)]
    assert means == sorted(means) and sorted(groups) == [1, 2, 3]


def test_member_filter_null_semantics(spark):
    from clickspark.functions.members import filter_members
    df = spark.createDataFrame([(1,), (2,), (None,)], "c int")
    assert df.count() == 3 and filter_members(df, {"c": None}).count() == 3
    assert filter_members(df, {"c": [1]}).count() == 1
    assert filter_members(df, {"c": [1, None]}).count() == 2


def test_dashboard_marks_keep_the_reports_rows(spark, sf01):
    marks = reports.dashboard_marks(spark, sf01).collect()
    plain = reports.dashboard_reports(spark, sf01).collect()
    assert sorted(map(str, (tuple(r)[:5] for r in marks))) == sorted(map(str, map(tuple, plain)))
    clusters = {r.hour: f"Cluster {r.cluster}" for r in reports.cluster_hourly_clicks(spark, sf01).collect()}
    for sheet in ("position", "hour", "hour_category"):
        own = [(r, r.position if sheet == "position" else r.hour) for r in marks if r.sheet == sheet]
        members = sorted({m for _, m in own}, key=lambda m: (m is not None, m or 0))
        for r, member in own:
            assert r.axis_label == ("Null" if member is None else str(member))
            assert r.axis_order == 1 + members.index(member)
            assert r.cluster_label == (clusters.get(r.hour, "Not Clustered") if sheet == "hour" else None)


def test_forecast_backtest(spark, odd):
    """The test week holds every hour of each series, beats the mean, and never changes the forecast."""
    source = os.path.join(os.path.dirname(odd), "sf0.1")
    rows = reports.forecast_backtest(spark, source).collect()
    series = {r.parent_category_id for r in rows}
    assert len(rows) == len({(r.parent_category_id, r.hour_start) for r in rows}) == 168 * len(series)
    assert all(math.isfinite(r.forecast) and r.forecast >= 0 for r in rows)
    first = min(r.hour_start for r in rows)
    con = duck(source)
    clicks = con.execute("""
        SELECT k.parent_category_id, date_trunc('hour', s.search_date), count(DISTINCT imp_id) FROM impressions i
        JOIN searches s ON i.search_id = s.search_id JOIN categories k ON s.category_id = k.category_id
        WHERE object_type = 3 AND is_click = 1 AND parent_category_id IS NOT NULL GROUP BY ALL""").fetchall()
    actual = {(p, t): n for p, t, n in clicks}
    assert all(r.clicks == actual.get((r.parent_category_id, r.hour_start), 0) for r in rows)
    begin = min(t for _, t, _ in clicks).replace(hour=0)
    hours = (first - begin).total_seconds() / 3600
    mean = {p: sum(n for q, t, n in clicks if q == p and t < first) / hours for p in series}
    assert sum((r.clicks - r.forecast) ** 2 for r in rows) < 0.8 * sum((r.clicks - mean[r.parent_category_id]) ** 2 for r in rows)


def test_cluster_labels_and_manual_order(spark, sf01):
    from clickspark.functions.labels import (CLUSTER_LABELS, FORECAST_KIND_ORDER, label_values,
                                             sort_dimension)
    clusters = reports.cluster_hourly_clicks(spark, sf01)
    labelled = clusters.withColumn("label", label_values("cluster", CLUSTER_LABELS)).collect()
    assert labelled and all(r.label == f"Cluster {r.cluster}" for r in labelled)
    codes = spark.createDataFrame([(-1,), (0,), (7,), (None,)], "c int")
    got = {r.c: r.label for r in codes.withColumn("label", label_values("c", CLUSTER_LABELS)).collect()}
    assert got == {-1: "Cluster Outliers", 0: "Not Clustered", 7: "7", None: None}
    kinds = spark.createDataFrame([("estimate",), (None,), ("actual",), ("other",)], "kind string")
    ordered = [r.kind for r in sort_dimension(kinds, "kind", FORECAST_KIND_ORDER).collect()]
    assert ordered == ["actual", "estimate", "other", None]
    assert [r.kind for r in sort_dimension(kinds, "kind").collect()] == \
        ["actual", "estimate", "other", None]


def test_fetch_is_whole_result_or_ordered_prefix(spark, odd):
    from clickspark.sources.tables import Catalog
    cat = Catalog(spark, odd)
    query = "SELECT DISTINCT imp_id, position FROM impressions"
    whole = cat.fetch(query)
    assert whole.count() == cat.impressions.select("imp_id").distinct().count()
    first = cat.fetch(query, 6, ["imp_id"]).orderBy("row_id").collect()
    smallest = sorted(r.imp_id for r in whole.collect())[:6]
    assert [r.imp_id for r in first] == smallest
    assert [r.row_id for r in first] == list(range(1, len(smallest) + 1))


@pytest.mark.parametrize("filters", [
    {"browser": [1, 2, None], "device": [1, None], "ad_category": [1040, 1054]},
    {"parent_category": [1, 2, 3], "os": [1, 2], "device": [2]},
    {"ad_category": [None], "device": []},
])
def test_dashboard_filters_match_listed_pairs(spark, odd, sf01, filters):
    """Each sheet equals counting the listed click-visit pairs under its filters."""
    from clickspark.functions.members import filter_members
    from clickspark.operators import reports as R
    from clickspark.operators.joins import user_agent_pairs
    for source in (odd, sf01):
        cat = Catalog(spark, source)
        out = R.dashboard_reports(cat, **filters)
        pairs = filter_members(user_agent_pairs(cat).withColumn("hour", F.hour("view_time")), {
            "user_agent_family_id": filters.get("browser"), "user_agent_os_id": filters.get("os"),
            "parent_category_id": filters.get("parent_category")})
        expected = {
            "position": filter_members(pairs, {"ad_category_id": filters.get("ad_category")})
            .groupBy("position").agg(F.sum("is_click").alias("clicks")),
            "hour_category": filter_members(pairs, {"user_device_id": filters.get("device")})
            .groupBy("hour", "parent_category_id").agg(F.sum("is_click").alias("clicks")),
            "hour": pairs.groupBy("hour").agg(F.sum("is_click").alias("clicks")),
        }
        keys = {"position": ["position"], "hour_category": ["hour", "parent_category_id"],
                "hour": ["hour"]}
        for sheet, want in expected.items():
            got = out.where(F.col("sheet") == sheet).select(*keys[sheet], "clicks")
            rows = sorted(map(tuple, got.collect()), key=str)
            assert rows == sorted(map(tuple, want.collect()), key=str), sheet
            if source == sf01 and (sheet == "hour" or filters.get("device") != []):
                assert rows, sheet
