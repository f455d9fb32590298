"""Load checks, daily upserts, forecasts and streaming jobs.

Streams are fed from a folder that receives the tables in several files, the
later files holding the repeated rows, and are stopped and restarted between
arrivals; the final tables must equal the batch answers.
"""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from clickspark.plans import quality, reports, upsert
from clickspark.schemas import SCHEMAS
from clickspark.streaming import jobs as ST
from tests.conftest import assert_matches_sql, rows_of


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_clean_and_quarantine_partition_ids(spark, request, folder):
    source = request.getfixturevalue(folder)
    root = tempfile.mkdtemp(prefix="checked-")
    version = quality.load_impressions(spark, source, root)
    clean = quality.clean_table(spark, version)
    quarantine = quality.quarantine_table(spark, version)
    assert_matches_sql(clean, source, quality.CLEAN_IMPRESSIONS_SQL)
    assert_matches_sql(quarantine, source, quality.QUARANTINE_IMPRESSIONS_SQL)
    ids = clean.select("imp_id").unionByName(quarantine.select("imp_id"))
    stored = spark.read.parquet(f"{source}/impressions.parquet").select("imp_id").distinct()
    assert ids.count() == ids.distinct().count() == stored.count()
    again = quality.load_impressions(spark, source, root)
    from clickspark.sources.store import read_latest
    latest = read_latest(spark, root)
    assert rows_of(latest.where("outcome = 'clean'").select(*quality.COLUMNS)) == rows_of(clean)
    assert again != version


def test_upsert_matches_all_at_once_with_replays(spark, odd):
    root = tempfile.mkdtemp(prefix="upsert-")
    upsert.upsert_user_activity(spark, odd, root)
    out = upsert.upsert_user_activity(spark, odd, root, days=("2026-03-10", "undated"))
    assert_matches_sql(out, odd, upsert.UPSERT_USER_ACTIVITY_SQL)


def test_late_events_of_a_merged_day_count_and_unfinished_merges_do_not(spark):
    table = upsert.ActivityTable(spark, tempfile.mkdtemp(prefix="late-"))
    views = lambda *rows: spark.createDataFrame(
        list(rows), "visit_id long, user_id long, view_time timestamp_ntz, batch string")
    requests = spark.createDataFrame([], "request_id long, user_id long, request_date timestamp_ntz, batch string")
    state = lambda: {r.user_id: r.num_views for r in table.users().collect()}
    assert state() == {}
    first, other, late = (1, 10, None, "2026-01-01"), (2, 10, None, "2026-01-02"), (3, 11, None, "2026-01-01")
    table.merge(views(first, other), requests)
    assert state() == {10: 2}
    table.merge(views(first, late), requests)
    assert state() == {10: 2, 11: 1}
    table.merge(views(first), requests)
    newest = max(os.listdir(table.root))
    os.remove(os.path.join(table.root, newest, "_SUCCESS"))  # as if the merge had been cut short
    assert state() == {10: 2, 11: 1}


def test_forecast_flags_actuals_and_estimates(spark, sf01):
    out = reports.forecast_clicks(spark, sf01, horizon=5)
    kinds = {r.kind for r in out.select("kind").distinct().collect()}
    assert kinds == {"actual", "estimate"}
    per_series = out.groupBy("parent_category_id", "kind").count().collect()
    assert all(r["count"] == 5 for r in per_series if r.kind == "estimate")
    last_actual = out.where("kind = 'actual'").groupBy("parent_category_id").agg(F.max("day").alias("d"))
    first_est = out.where("kind = 'estimate'").groupBy("parent_category_id").agg(F.min("day").alias("e"))
    joined = last_actual.join(first_est, "parent_category_id").where(F.datediff("e", "d") != 1)
    assert joined.count() == 0
    assert out.where("clicks < 0").count() == 0


def _stage_in_parts(spark, source: str, names, parts: int = 3) -> tuple[str, dict]:
    """Write each table as several files, the copies of repeated rows last."""
    staging = tempfile.mkdtemp(prefix="arrivals-")
    chunks = {}
    for name in names:
        df = spark.read.schema(SCHEMAS[name]).parquet(f"{source}/{name}.parquet")
        chunk_dir = os.path.join(staging, "chunks", name)
        df.withColumn("__part", F.abs(F.xxhash64(*df.columns)) % parts).write.partitionBy("__part").parquet(chunk_dir)
        chunks[name] = sorted(os.path.join(chunk_dir, d) for d in os.listdir(chunk_dir) if d.startswith("__part="))
    return staging, chunks


def _arrive(spark, staging: str, name: str, chunk: str):
    target = os.path.join(staging, "live", f"{name}.parquet")
    os.makedirs(target, exist_ok=True)
    for f in os.listdir(chunk):
        if f.endswith(".parquet"):
            shutil.copy(os.path.join(chunk, f), os.path.join(target, f"{os.path.basename(chunk)}-{f}"))


@pytest.mark.parametrize("job,names,sql", [
    (ST.stream_hourly_clicks, ["impressions"], ST.STREAM_HOURLY_CLICKS_SQL),
    (ST.stream_user_activity, ["visits", "phone_requests"], ST.STREAM_USER_ACTIVITY_SQL),
    (ST.stream_activity_log, ["visits", "phone_requests"], ST.STREAM_ACTIVITY_LOG_SQL),
    (ST.stream_category_position_cells, ["impressions"], reports.EXPECTED_CLICKS_SQL),
])
def test_stream_restarts_give_batch_answer(spark, odd, job, names, sql):
    staging, chunks = _stage_in_parts(spark, odd, names)
    root = tempfile.mkdtemp(prefix="stream-")
    live = os.path.join(staging, "live")
    for i in range(len(chunks[names[0]])):
        for name in names:
            _arrive(spark, staging, name, chunks[name][i])
        out = job(spark, odd, root=root, stream_dir=live)
    assert_matches_sql(out, odd, sql)
    again = job(spark, odd, root=root, stream_dir=live)
    assert rows_of(again) == rows_of(out)


def test_activity_log_is_the_same_around_folds(spark, odd, monkeypatch):
    monkeypatch.setattr(ST, "FOLDED_BATCHES", 2)
    names = ["visits", "phone_requests"]
    staging, chunks = _stage_in_parts(spark, odd, names, parts=5)
    for name in names:
        for chunk in chunks[name]:
            _arrive(spark, staging, name, chunk)
    root = tempfile.mkdtemp(prefix="activity-log-")
    out = ST.stream_activity_log(spark, odd, root=root, stream_dir=os.path.join(staging, "live"), files_per_batch=1)
    log = ST.activity_log(spark, root)
    versions = os.listdir(log.versions)
    assert len(versions) > 1  # folded on the way and at the end
    assert_matches_sql(out, odd, ST.STREAM_ACTIVITY_LOG_SQL)
    rows = rows_of(out)
    reader = log.read()
    late = spark.createDataFrame([("visit", 10**15, 1, None, None)], ST.ACTIVITY_SCHEMA)
    log.append(late, 1000)
    log.append(late.unionByName(out.limit(5)), 1001)  # written again, with copies of older events
    with_late = rows_of(log.read())
    assert len(with_late) == len(rows) + 1
    log.fold()
    assert rows_of(log.read()) == with_late and rows_of(reader) == rows
    newest = max(os.listdir(log.versions))
    os.remove(os.path.join(log.versions, newest, "_SUCCESS"))  # as if the fold had been cut short
    assert rows_of(log.read()) == with_late
    log.fold()
    assert rows_of(log.read()) == with_late


def test_stream_restarts_with_rocksdb_state(spark, odd):
    """The deduplication state kept in RocksDB, as sessions from build_session
    keep it, gives the same answer across restarts."""
    from clickspark.session import ROCKSDB_STATE_STORE
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key, None)
    spark.conf.set(key, ROCKSDB_STATE_STORE)
    try:
        names = ["visits", "phone_requests"]
        staging, chunks = _stage_in_parts(spark, odd, names)
        root = tempfile.mkdtemp(prefix="stream-rocksdb-")
        live = os.path.join(staging, "live")
        for i in range(len(chunks[names[0]])):
            for name in names:
                _arrive(spark, staging, name, chunks[name][i])
            out = ST.stream_user_activity(spark, odd, root=root, stream_dir=live)
        assert_matches_sql(out, odd, ST.STREAM_USER_ACTIVITY_SQL)
        assert any("changelog" in f or f.endswith(".zip")
                   for _, _, files in os.walk(os.path.join(root, "checkpoint", "state"))
                   for f in files)
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def test_stream_scoring_matches_batch(spark, sf01):
    from clickspark.plans import modeling as MP
    model_dir = tempfile.mkdtemp(prefix="model-") + "/forest"
    batch = MP.score_with_forest(spark, sf01, model_dir=model_dir)
    staging, chunks = _stage_in_parts(spark, sf01, ["scoring_impressions"], parts=2)
    root = tempfile.mkdtemp(prefix="stream-score-")
    live = os.path.join(staging, "live")
    for chunk in chunks["scoring_impressions"]:
        _arrive(spark, staging, "scoring_impressions", chunk)
        out = ST.stream_score_impressions(spark, sf01, model_dir=model_dir, root=root, stream_dir=live)
    assert out.count() == out.select("id").distinct().count() == batch.count()
    diff = out.join(batch.withColumnRenamed("is_click", "b"), "id").where(
        F.abs(F.col("is_click") - F.col("b")) > 1e-12)
    assert diff.count() == 0


def test_latest_version_is_the_last_published(spark):
    from clickspark.sources.store import publish_version, read_latest
    root = tempfile.mkdtemp(prefix="versions-")
    for value in (1, 2, 3):
        publish_version(spark.createDataFrame([(value,)], "v int"), root)
    assert [r.v for r in read_latest(spark, root).collect()] == [3]
