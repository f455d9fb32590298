"""Sources that lack a table or have more columns than declared, clean logs, and exact sample sizes."""

import datetime

from pyspark.sql import functions as F

from clickspark.operators.forecast import daily_forecast
from clickspark.operators.sampling import sample_target, stratified_sample
from clickspark.plans import modeling
from clickspark.plans.quality import clean_table, quarantine_table
from clickspark.sources.store import publish_version
from clickspark.sources.tables import list_tables, table_profile


def test_sample_target_is_exact_for_large_counts(spark):
    target = sample_target(1_000_000)(F.col("nc"), F.col("n"))
    rows = spark.createDataFrame([(400_000, 4_000_000, 100_000), (400_001, 4_000_000, 100_001), (3, 7_000_001, 1),
                                  (7, 900, 7)], "nc long, n long, k long")
    assert rows.where(target.cast("long") != F.col("k")).count() == 0


def test_samples_keep_the_column_order(spark):
    rows = spark.range(50).select(F.col("id").alias("imp_id"), (F.col("id") % 2).cast("int").alias("is_click"))
    assert stratified_sample(rows, "is_click", "imp_id", 10, 1).columns == ["imp_id", "is_click"]


def test_missing_table_and_extra_column(spark, tmp_path):
    users = spark.createDataFrame([(1, 2, 3, 4, "x")], "user_id long, user_agent_family_id int, user_agent_os_id int, user_device_id int, note string")
    users.write.parquet(str(tmp_path / "users.parquet"))
    assert [tuple(r) for r in list_tables(spark, str(tmp_path)).collect()] == [("users", 1, 5)]
    assert table_profile(spark, str(tmp_path)).where("column_name = 'note'").first().ordinal == 5


def test_log_without_rejected_rows(spark, tmp_path):
    row = (1, 2, 3, 1, 3, 0.1, 0, 1, None, "clean")
    table = spark.createDataFrame([row], "imp_id long, search_id long, ad_id long, position int, object_type int, "
                                         "hist_ctr double, is_click int, copies long, reason string, outcome string")
    version = publish_version(table, str(tmp_path / "checked"), ["outcome"])
    assert clean_table(spark, version).count() == 1
    assert quarantine_table(spark, version).count() == 0


def test_forecast_starts_after_the_last_day_of_all_series(spark):
    day = datetime.date(2026, 3, 1)
    rows = [("a", day + datetime.timedelta(i), 5.0) for i in range(6)] + [("b", day + datetime.timedelta(i), 5.0) for i in range(4)]
    found = daily_forecast(spark.createDataFrame(rows, "s string, d date, v double"), "s", "d", "v", horizon=2)
    first = found.where("kind = 'estimate'").groupBy("s").agg(F.min("d").alias("d")).collect()
    assert {r.s: r.d for r in first} == {"a": day + datetime.timedelta(6), "b": day + datetime.timedelta(6)}


def test_tree_scores_differ(spark, sf01):
    scored = modeling.score_with_tree(spark, sf01)
    assert scored.where("is_click > 0").select("is_click").distinct().count() > 1
