"""Extract jobs: joined row sets written as CSV for the reports, and the joins
the models start from.

Written files go to a fresh folder under the shared checkpoint folder (see
``clickspark.session``), or to ``target_dir`` when one is given.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickspark.functions.dates import padded_parts, parse_view_time
from clickspark.operators import joins as J
from clickspark.operators.relational import (dense_row_index, distinct_events, join_full_by_row,
                                             merge_suffixed, take_prefix)
from clickspark.session import join_path, run_folder
from clickspark.sources import export as E
from clickspark.sources import tables as TB
from clickspark.sources.csv import write_csv, write_indexed_csv
from clickspark.sources.tables import Catalog

CATEGORY_POSITION_COLUMNS = ("ad_id", "category_id", "is_click", "position", "parent_category_id")
REGION_TIME_COLUMNS = ("imp_id", "visit_id", "region_id", "is_user_logged_on", "is_click",
                       "parent_category_id", "search_id", "view_date", "years", "month",
                       "day_of_month", "hour")
USER_AGENT_COLUMNS = ("imp_id", "visit_id", "user_id", "parent_category_id", "is_click",
                      "user_agent_family_id", "user_device_id", "user_agent_os_id", "view_time",
                      "years", "month", "day_of_month", "hour", "position", "ad_category_id",
                      "ad_parent_category_id")


def _target(spark: SparkSession, job: str, target_dir: str | None) -> str:
    return target_dir or run_folder(spark, job)


def extract_category_position(spark: SparkSession, source_dir: str,
                              target_dir: str | None = None) -> DataFrame:
    """Every clicked contextual impression with its ad category and parent,
    numbered in imp_id order and written as CSV (row number first)."""
    rows = J.category_position_rows(Catalog(spark, source_dir))
    path = join_path(_target(spark, "extract_category_position", target_dir), "category_position")
    numbered = write_indexed_csv(rows, path, ["imp_id"], CATEGORY_POSITION_COLUMNS)
    return numbered.select("row_id", "imp_id", *CATEGORY_POSITION_COLUMNS)


EXTRACT_CATEGORY_POSITION_SQL = """
WITH rows AS (
  SELECT DISTINCT i.imp_id, i.ad_id, a.category_id, i.is_click, i.position, c.parent_category_id
  FROM impressions i JOIN ads a ON i.ad_id = a.ad_id
  JOIN categories c ON a.category_id = c.category_id
  WHERE i.object_type = 3 AND i.is_click = 1)
SELECT row_number() OVER (ORDER BY imp_id) AS row_id, imp_id, ad_id, category_id, is_click,
       position, parent_category_id FROM rows"""


def extract_region_time(spark: SparkSession, source_dir: str,
                        target_dir: str | None = None) -> DataFrame:
    """Each clicked impression paired with every visit of its user: region,
    logon flag, parent category, view time and zero-padded date parts."""
    pairs = J.region_time_pairs(Catalog(spark, source_dir))
    path = join_path(_target(spark, "extract_region_time", target_dir), "region_time")
    numbered = write_indexed_csv(pairs, path, ["imp_id", "visit_id"], REGION_TIME_COLUMNS)
    return numbered.select(*REGION_TIME_COLUMNS)


_VIEW_TIME_SQL = """CASE WHEN regexp_matches(substr(v.view_date, 1, 19),
      '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    THEN try_cast(substr(v.view_date, 1, 19) AS TIMESTAMP) END"""

EXTRACT_REGION_TIME_SQL = f"""
WITH imps AS (SELECT DISTINCT imp_id, search_id, is_click FROM impressions WHERE is_click = 1),
visits1 AS (SELECT DISTINCT visit_id, user_id, view_date FROM visits WHERE user_id IS NOT NULL),
pairs AS (
  SELECT i.imp_id, v.visit_id, l.region_id, s.is_user_logged_on, i.is_click,
         c.parent_category_id, i.search_id, v.view_date, {_VIEW_TIME_SQL} AS t
  FROM imps i JOIN searches s ON i.search_id = s.search_id
  JOIN locations l ON s.location_id = l.location_id
  JOIN categories c ON s.category_id = c.category_id
  JOIN visits1 v ON v.user_id = s.user_id)
SELECT imp_id, visit_id, region_id, is_user_logged_on, is_click, parent_category_id, search_id,
       view_date, strftime(t, '%Y') AS years, strftime(t, '%m') AS month,
       strftime(t, '%d') AS day_of_month, strftime(t, '%H') AS hour
FROM pairs"""


def _histctr_rows(cat: Catalog) -> DataFrame:
    return distinct_events(cat.impressions, "imp_id").select("imp_id", "hist_ctr", "is_click",
                                                             "position")


def extract_histctr_position(spark: SparkSession, source_dir: str,
                             target_dir: str | None = None) -> DataFrame:
    """Historical click rate, click and position of every distinct impression in
    imp_id order, written whole and as a prefix of the first ceil(n / 100) rows."""
    target = _target(spark, "extract_histctr_position", target_dir)
    rows = _histctr_rows(Catalog(spark, source_dir))
    numbered = write_indexed_csv(rows, join_path(target, "histctr_position"), ["imp_id"],
                                 ("hist_ctr", "is_click", "position"))
    total = numbered.agg(F.max("row_id")).first()[0] or 0
    prefix = numbered.where(F.col("row_id") <= math.ceil(total / 100))
    write_csv(prefix.select("row_id", "hist_ctr", "is_click", "position"),
              join_path(target, "histctr_position_prefix"))
    return numbered.select("row_id", "imp_id", "hist_ctr", "is_click", "position")


EXTRACT_HISTCTR_POSITION_SQL = """
WITH rows AS (SELECT DISTINCT imp_id, hist_ctr, is_click, position FROM impressions)
SELECT row_number() OVER (ORDER BY imp_id) AS row_id, imp_id, hist_ctr, is_click, position
FROM rows"""


def extract_prefix(spark: SparkSession, source_dir: str, n: int = 1000) -> DataFrame:
    """The first ``n`` distinct impressions in imp_id order with their row numbers."""
    rows = _histctr_rows(Catalog(spark, source_dir))
    return take_prefix(rows, n, ["imp_id"]).select("row_id", "imp_id", "hist_ctr", "is_click",
                                                  "position")


EXTRACT_PREFIX_SQL = """
WITH rows AS (SELECT DISTINCT imp_id, hist_ctr, is_click, position FROM impressions)
SELECT row_number() OVER (ORDER BY imp_id) AS row_id, imp_id, hist_ctr, is_click, position
FROM rows ORDER BY imp_id LIMIT 1000"""


def row_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dense 1-based row numbers of all distinct impressions in imp_id order."""
    rows = distinct_events(Catalog(spark, source_dir).impressions.select("imp_id"), "imp_id")
    return dense_row_index(rows, ["imp_id"]).select("imp_id", "row_id")


ROW_INDEX_SQL = """
SELECT imp_id, row_number() OVER (ORDER BY imp_id) AS row_id
FROM (SELECT DISTINCT imp_id FROM impressions)"""


def extract_user_agent(spark: SparkSession, source_dir: str,
                       target_dir: str | None = None) -> DataFrame:
    """Clicked impressions paired with their user's visits: agent codes, view
    time, integer date parts, position and the ad's category and parent."""
    pairs = J.user_agent_pairs(Catalog(spark, source_dir))
    path = join_path(_target(spark, "extract_user_agent", target_dir), "user_agent")
    numbered = write_indexed_csv(pairs, path, ["imp_id", "visit_id"], USER_AGENT_COLUMNS)
    return numbered.select(*USER_AGENT_COLUMNS)


EXTRACT_USER_AGENT_SQL = f"""
WITH imps AS (SELECT DISTINCT imp_id, search_id, ad_id, position, is_click FROM impressions
              WHERE is_click = 1),
visits1 AS (SELECT DISTINCT visit_id, user_id, view_date FROM visits WHERE user_id IS NOT NULL),
pairs AS (
  SELECT i.imp_id, v.visit_id, s.user_id, c.parent_category_id, i.is_click,
         u.user_agent_family_id, u.user_device_id, u.user_agent_os_id,
         {_VIEW_TIME_SQL} AS view_time, i.position, a.category_id AS ad_category_id,
         ac.parent_category_id AS ad_parent_category_id
  FROM imps i JOIN searches s ON i.search_id = s.search_id
  JOIN categories c ON s.category_id = c.category_id
  JOIN users u ON s.user_id = u.user_id
  JOIN visits1 v ON v.user_id = s.user_id
  LEFT JOIN ads a ON i.ad_id = a.ad_id
  LEFT JOIN categories ac ON a.category_id = ac.category_id)
SELECT imp_id, visit_id, user_id, parent_category_id, is_click, user_agent_family_id,
       user_device_id, user_agent_os_id, view_time::TIMESTAMP AS view_time,
       year(view_time)::INT AS years, month(view_time)::INT AS month,
       day(view_time)::INT AS day_of_month, hour(view_time)::INT AS hour, position,
       ad_category_id, ad_parent_category_id
FROM pairs"""


def join_full_by_row_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The dashboard's data source: the category-position and user-agent row sets
    joined on their row numbers (imp_id order, then (imp_id, visit_id) order)."""
    cat = Catalog(spark, source_dir)
    left = J.category_position_rows(cat).select("imp_id", "category_id", "position",
                                                "parent_category_id")
    right = J.user_agent_pairs(cat).select("imp_id", "visit_id", "user_id", "hour")
    return join_full_by_row(left, right, ["imp_id"], ["imp_id", "visit_id"]).select(
        "row_id", "x_imp_id", "x_category_id", "x_position", "x_parent_category_id",
        "y_imp_id", "y_visit_id", "y_user_id", "y_hour")


JOIN_FULL_BY_ROW_SQL = f"""
WITH l AS (
  SELECT row_number() OVER (ORDER BY imp_id) AS row_id, * FROM (
    SELECT DISTINCT i.imp_id, a.category_id, i.position, c.parent_category_id
    FROM impressions i JOIN ads a ON i.ad_id = a.ad_id
    JOIN categories c ON a.category_id = c.category_id
    WHERE i.object_type = 3 AND i.is_click = 1)),
imps AS (SELECT DISTINCT imp_id, search_id FROM impressions WHERE is_click = 1),
visits1 AS (SELECT DISTINCT visit_id, user_id, view_date FROM visits WHERE user_id IS NOT NULL),
r AS (
  SELECT row_number() OVER (ORDER BY i.imp_id, v.visit_id) AS row_id, i.imp_id, v.visit_id,
         s.user_id, hour({_VIEW_TIME_SQL})::INT AS hour
  FROM imps i JOIN searches s ON i.search_id = s.search_id
  JOIN categories c ON s.category_id = c.category_id
  JOIN users u ON s.user_id = u.user_id
  JOIN visits1 v ON v.user_id = s.user_id)
SELECT coalesce(l.row_id, r.row_id) AS row_id, l.imp_id AS x_imp_id, l.category_id AS x_category_id,
       l.position AS x_position, l.parent_category_id AS x_parent_category_id,
       r.imp_id AS y_imp_id, r.visit_id AS y_visit_id, r.user_id AS y_user_id, r.hour AS y_hour
FROM l FULL OUTER JOIN r ON l.row_id = r.row_id"""


def ad_click_summary(cat: Catalog) -> DataFrame:
    """One row per ad with clicked contextual impressions: its category, parent,
    clicks and the number of distinct positions it was clicked at."""
    counts = J.category_position_counts(cat)
    return counts.groupBy("ad_id", "category_id", "parent_category_id").agg(
        F.sum("clicks").cast("long").alias("clicks"), F.count("position").alias("positions"))


def merge_extracts_by_ad(spark: SparkSession, source_dir: str) -> DataFrame:
    """The category-position extract merged with the per-ad click summary on ad id.

    The second extract has one row per ad, so the merge never multiplies the
    clicks of a popular ad; the shared category columns are suffixed _x / _y.
    """
    cat = Catalog(spark, source_dir)
    left = J.category_position_rows(cat)
    return merge_suffixed(left, ad_click_summary(cat), "ad_id")


MERGE_EXTRACTS_BY_AD_SQL = """
WITH rows AS (
  SELECT DISTINCT i.imp_id, i.ad_id, a.category_id, i.is_click, i.position, c.parent_category_id
  FROM impressions i JOIN ads a ON i.ad_id = a.ad_id
  JOIN categories c ON a.category_id = c.category_id
  WHERE i.object_type = 3 AND i.is_click = 1),
per_ad AS (SELECT ad_id, category_id, parent_category_id, count(*)::BIGINT AS clicks,
                  count(DISTINCT position)::BIGINT AS positions FROM rows GROUP BY ALL)
SELECT r.ad_id, r.imp_id, r.category_id AS category_id_x, r.is_click, r.position,
       r.parent_category_id AS parent_category_id_x, p.category_id AS category_id_y,
       p.parent_category_id AS parent_category_id_y, p.clicks, p.positions
FROM rows r JOIN per_ad p ON r.ad_id = p.ad_id"""


def clicks_wide(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clicked impressions with every column of their search, user and ad."""
    return J.clicks_wide(Catalog(spark, source_dir))


CLICKS_WIDE_SQL = """
WITH imps AS (SELECT DISTINCT * FROM impressions WHERE is_click = 1)
SELECT i.imp_id, i.search_id, i.ad_id, i.position, i.object_type, i.hist_ctr, i.is_click,
       s.search_date, s.user_id, s.is_user_logged_on, s.location_id AS search_location_id,
       s.category_id AS search_category_id, s.search_query, u.user_agent_family_id,
       u.user_agent_os_id, u.user_device_id, a.category_id AS ad_category_id,
       a.location_id AS ad_location_id, a.price, a.is_context, a.title, a.params
FROM imps i JOIN searches s ON i.search_id = s.search_id JOIN users u ON s.user_id = u.user_id
JOIN ads a ON i.ad_id = a.ad_id"""


def join_training(spark: SparkSession, source_dir: str) -> DataFrame:
    """Training join: impressions with search, an existing user and a contextual ad."""
    return J.training_join(Catalog(spark, source_dir))


JOIN_TRAINING_SQL = """
WITH imps AS (SELECT DISTINCT * FROM impressions)
SELECT i.imp_id, i.search_id, i.ad_id, i.position, i.object_type, i.hist_ctr, i.is_click,
       s.search_date, s.user_id, s.category_id AS search_category_id, a.price, a.location_id,
       a.category_id
FROM imps i JOIN searches s ON i.search_id = s.search_id
JOIN ads a ON i.ad_id = a.ad_id AND a.is_context = 1
WHERE s.user_id IN (SELECT user_id FROM users)"""


def join_scoring(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scoring join: unlabelled impressions with search and a contextual ad."""
    return J.scoring_join(Catalog(spark, source_dir)).drop("search_date", "ad_id")


JOIN_SCORING_SQL = """
SELECT t.test_id, t.position, t.hist_ctr, a.price, a.location_id, a.category_id, s.user_id,
       s.category_id AS search_category_id
FROM scoring_impressions t JOIN searches s ON t.search_id = s.search_id
JOIN ads a ON t.ad_id = a.ad_id AND a.is_context = 1"""


def list_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """The tables of the source with their stored row and column counts."""
    return TB.list_tables(spark, source_dir)


LIST_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*)::BIGINT AS row_count, {ncols} AS column_count "
    f"FROM {name}"
    for name, ncols in [("impressions", 7), ("scoring_impressions", 6), ("searches", 7),
                        ("ads", 7), ("users", 4), ("categories", 2), ("locations", 2),
                        ("visits", 4), ("phone_requests", 4)])


def table_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every column of every table: position, type, row count, NULLs, a sample value."""
    return TB.table_profile(spark, source_dir)


def export_tables(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Dump the seven exported tables whole to CSV folders; return the manifest."""
    return E.export_tables(spark, source_dir, _target(spark, "export_tables", target_dir))


EXPORT_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*)::BIGINT AS row_count FROM {name}"
    for name in E.EXPORTED)


def parse_view_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parsed view times of distinct page views, with string and integer parts."""
    visits = distinct_events(Catalog(spark, source_dir).visits, "visit_id")
    parsed = visits.withColumn("view_time", parse_view_time("view_date"))
    return parsed.select("visit_id", "view_date", "view_time", *padded_parts("view_time"),
                         F.hour("view_time").alias("hour_of_day"))


PARSE_VIEW_DATES_SQL = f"""
WITH v AS (SELECT DISTINCT visit_id, view_date FROM visits),
p AS (SELECT visit_id, view_date, {_VIEW_TIME_SQL} AS t FROM v)
SELECT visit_id, view_date, t AS view_time, strftime(t, '%Y') AS years, strftime(t, '%m') AS month,
       strftime(t, '%d') AS day_of_month, strftime(t, '%H') AS hour, hour(t)::INT AS hour_of_day
FROM p"""
