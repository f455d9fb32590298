"""Counts as of a moment and later events, against a plain search. All events are made up for the test."""

import datetime as dt
import random

import pytest
from clickspark.operators.sessions import sessions
from clickspark.plans import activity, modeling, reports
from tests.conftest import assert_matches_sql

START = dt.datetime(2026, 3, 2)


def events(rng, n, users=6, days=9):
    """One user has a third of the events, some lack the user or the time, and times repeat."""
    rows = []
    for i in range(n):
        user = rng.choice([0, None, *range(users)]) if rng.random() > 0.33 else 0
        time = None if rng.random() < 0.05 else START + dt.timedelta(hours=rng.randrange(days * 24) // 3 * 3)
        rows.append((i, user, rng.randrange(3), time))
    return rows


def test_later_events_leave_features_unchanged(spark, tmp_path, odd):
    """Adding an event at or after a search must not change that search's row."""
    before = {(r.side, r.row_id): r for r in modeling.features_before_search(spark, odd).collect()}
    cut = sorted(r.search_date for r in before.values())[len(before) // 2]
    for name in ("impressions", "scoring_impressions", "searches", "users", "ads", "phone_requests", "visits"):
        table = spark.read.parquet(f"{odd}/{name}.parquet")
        if name == "visits":
            users = spark.read.parquet(f"{odd}/searches.parquet").select("user_id").distinct()
            later = users.selectExpr("9000000000 + row_number() OVER (ORDER BY user_id) AS visit_id", "user_id", "1L AS ad_id", f"'{cut}' AS view_date")
            table = table.unionByName(later)
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    after = {(r.side, r.row_id): r for r in modeling.features_before_search(spark, str(tmp_path)).collect()}
    assert before.keys() == after.keys()
    assert all(after[k] == r for k, r in before.items() if r.search_date <= cut)
    assert any(after[k] != r for k, r in before.items() if r.search_date > cut)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_click_outcomes_match_sql(spark, request, folder):
    source = request.getfixturevalue(folder)
    assert_matches_sql(reports.click_outcomes(spark, source), source, reports.CLICK_OUTCOMES_SQL)


def test_sessions_equal_a_plain_walk(spark):
    """Sessions run over midnight, and a pause of exactly the limit does not end one."""
    rng = random.Random(4)
    seen = [(user, START + dt.timedelta(minutes=rng.randrange(4 * 1440) // 15 * 15), 1) for user in (1, 1, 1, 2, 3, None) for _ in range(90)]
    seen += [(7, START + dt.timedelta(minutes=30 * i), 1) for i in range(200)] + [(2, None, 1)]
    expected = []
    for user in (1, 2, 3, 7):
        times = sorted(t for u, t, _ in seen if u == user and t)
        groups = [[times[0]]]
        for t in times[1:]:
            if t - groups[-1][-1] > dt.timedelta(minutes=30):
                groups.append([])
            groups[-1].append(t)
        expected += [(user, g[0], g[-1], len(g)) for g in groups]
    found = sessions(spark.createDataFrame(seen, "u int, t timestamp_ntz, n int"), "u", "t", ["n"])
    assert sorted(tuple(r) for r in found.collect()) == sorted(expected)


@pytest.mark.parametrize("job,sql", [(activity.user_sessions, activity.USER_SESSIONS_SQL), (activity.search_terms, activity.SEARCH_TERMS_SQL)])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_sessions_and_terms_match_sql(spark, request, folder, job, sql):
    source = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, source), source, sql)
