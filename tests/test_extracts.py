"""Extract, join and activity jobs against their reference SQL; CSV round trips."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from clickspark.plans import activity, extracts
from clickspark.schemas import SCHEMAS
from clickspark.sources.csv import read_csv_inferred, read_csv_typed
from tests.conftest import assert_matches_sql, rows_of

CASES = [
    (extracts.extract_category_position, extracts.EXTRACT_CATEGORY_POSITION_SQL),
    (extracts.extract_region_time, extracts.EXTRACT_REGION_TIME_SQL),
    (extracts.extract_histctr_position, extracts.EXTRACT_HISTCTR_POSITION_SQL),
    (extracts.extract_prefix, extracts.EXTRACT_PREFIX_SQL),
    (extracts.row_index, extracts.ROW_INDEX_SQL),
    (extracts.extract_user_agent, extracts.EXTRACT_USER_AGENT_SQL),
    (extracts.join_full_by_row_job, extracts.JOIN_FULL_BY_ROW_SQL),
    (extracts.merge_extracts_by_ad, extracts.MERGE_EXTRACTS_BY_AD_SQL),
    (extracts.clicks_wide, extracts.CLICKS_WIDE_SQL),
    (extracts.join_training, extracts.JOIN_TRAINING_SQL),
    (extracts.join_scoring, extracts.JOIN_SCORING_SQL),
    (extracts.list_tables, extracts.LIST_TABLES_SQL),
    (extracts.export_tables, extracts.EXPORT_TABLES_SQL),
    (extracts.parse_view_dates, extracts.PARSE_VIEW_DATES_SQL),
    (activity.phone_requests_per_user, activity.PHONE_REQUESTS_PER_USER_SQL),
    (activity.views_per_user, activity.VIEWS_PER_USER_SQL),
    (activity.user_activity, activity.USER_ACTIVITY_SQL),
    (activity.user_click_profile, activity.USER_CLICK_PROFILE_SQL),
    (activity.ad_click_profile, activity.AD_CLICK_PROFILE_SQL),
    (activity.user_history, activity.USER_HISTORY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_job_matches_sql(spark, request, folder, job, sql):
    source = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, source), source, sql)


def test_row_numbers_are_dense_across_many_partitions(spark, sf01):
    from clickspark.operators.relational import dense_row_index
    df = spark.read.parquet(f"{sf01}/impressions.parquet").select("imp_id").distinct()
    out = dense_row_index(df, ["imp_id"], partitions=13)
    got = [r.imp_id for r in out.orderBy("row_id").collect()]
    assert got == sorted(got)
    ids = [r.row_id for r in out.collect()]
    assert sorted(ids) == list(range(1, len(ids) + 1))


def test_exported_tables_round_trip(spark, odd):
    target = tempfile.mkdtemp(prefix="export-")
    manifest = {r.table_name: r.row_count for r in
                extracts.export_tables(spark, odd, target).collect()}
    for name in ("ads", "impressions", "phone_requests"):
        back = read_csv_typed(spark, os.path.join(target, name), SCHEMAS[name])
        stored = spark.read.schema(SCHEMAS[name]).parquet(f"{odd}/{name}.parquet")
        assert manifest[name] == stored.count() == back.count()
        assert rows_of(back) == rows_of(stored)


def test_text_survives_csv_round_trip(spark):
    # made-up titles with quotes, blanks, tabs, commas and Unicode
    rows = [(1, ' padded "quoted" ', 1.5), (2, "tab\there, comma", float("nan")),
            (3, "", None), (4, None, 0.1 + 0.2), (5, "Ёлка\nnew line", -0.0),
            (6, "NA", 0.0), (7, "\\NA", 0.0), (8, "\\\\NA", 0.0), (9, "NA\n", 0.0), (10, "NAN", 0.0)]
    df = spark.createDataFrame(rows, "id bigint, title string, price double")
    from clickspark.sources.csv import write_csv
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "t")
    assert write_csv(df, path) == 10
    back = read_csv_typed(spark, path, df.schema)
    assert rows_of(back) == rows_of(df)


def test_category_position_csv_reads_back(spark, sf01):
    target = tempfile.mkdtemp(prefix="extract-")
    out = extracts.extract_category_position(spark, sf01, target)
    inferred = read_csv_inferred(spark, os.path.join(target, "category_position"))
    assert inferred.columns == ["row_id", "ad_id", "category_id", "is_click", "position",
                                "parent_category_id"]
    assert rows_of(inferred) == rows_of(out.drop("imp_id"))
    assert glob.glob(os.path.join(target, "category_position", "*.csv"))


def test_prefix_by_cutoff_equals_sorting_everything(spark, odd):
    """The narrowed path gives exactly the first n
    rows of a full sort, with tied and NULL leading keys (NULL first)."""
    from clickspark.operators.relational import take_prefix
    rows = [(None if i % 17 == 0 else (i * 7) % 23, i) for i in range(1, 400)]
    df = spark.createDataFrame(rows, "a int, b long").repartition(7)
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    nulls = sum(1 for r in rows if r[0] is None)
    for n in (1, nulls - 1, nulls, nulls + 1, 150, len(rows), len(rows) + 5):
        got = take_prefix(df, n, ["a", "b"]).orderBy("row_id").collect()
        assert [(r.a, r.b) for r in got] == ordered[:n], n
        assert [r.row_id for r in got] == list(range(1, min(n, len(rows)) + 1))
    imps = spark.read.parquet(f"{odd}/impressions.parquet").dropDuplicates(["imp_id"])
    small = take_prefix(imps, 500, ["imp_id"]).orderBy("row_id").collect()
    narrowed = take_prefix(imps, 500, ["imp_id"]).orderBy("row_id").collect()
    assert small == narrowed and len(small) == 500


def test_table_profile_counts_match_duckdb(spark, odd):
    from clickspark.schemas import TABLE_NAMES
    from tests.conftest import duck
    got = {(r.table_name, r.column_name): r
           for r in extracts.table_profile(spark, odd).collect()}
    con = duck(odd)
    for name in TABLE_NAMES:
        columns = [row[0] for row in con.execute(f"DESCRIBE {name}").fetchall()]
        (rows,) = con.execute(f"SELECT count(*) FROM {name}").fetchone()
        for ordinal, column in enumerate(columns, start=1):
            (nulls,) = con.execute(f"SELECT count(*) - count({column}) FROM {name}").fetchone()
            r = got.pop((name, column))
            assert (r.ordinal, r.row_count, r.null_count) == (ordinal, rows, nulls), (name, column)
            assert (r.sample_value is None) == (nulls == rows), (name, column)
    assert not got
