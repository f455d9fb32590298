"""Report jobs: the flagship expected-clicks table and the click reports.

Each ``*_SQL`` constant states, in DuckDB SQL over views named after the
tables, what the job beside it returns; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickspark.functions.labels import CLUSTER_LABELS, label_values, member_label
from clickspark.operators import reports as R
from clickspark.operators.forecast import daily_forecast, seasonal_forecast
from clickspark.operators.joins import clicked_contextual, distinct_visits, labelled_contextual, user_agent_clicks
from clickspark.operators.clustering import cluster_marks
from clickspark.session import ensure_checkpoint_dir
from clickspark.sources.tables import Catalog

_CLICKED_CELL_ROWS = """
WITH rows AS (
  SELECT DISTINCT i.imp_id, i.ad_id, a.category_id, i.is_click, i.position, c.parent_category_id
  FROM impressions i JOIN ads a ON i.ad_id = a.ad_id
  JOIN categories c ON a.category_id = c.category_id
  WHERE i.object_type = 3 AND i.is_click = 1)"""


def expected_clicks(spark: SparkSession, source_dir: str, category: int | None = None,
                    position: int | None = None) -> DataFrame:
    """Flagship: clicks per (ad category, position) cell beside the mean over all
    cells; with a category and a position only that cell is returned."""
    return R.expected_clicks(Catalog(spark, source_dir), category, position)


EXPECTED_CLICKS_SQL = _CLICKED_CELL_ROWS + """,
cells AS (SELECT category_id, position, count(*)::BIGINT AS clicks FROM rows GROUP BY ALL)
SELECT category_id, position, clicks, avg(clicks) OVER () AS mean_clicks FROM cells"""


def ctr_by_category_position(spark: SparkSession, source_dir: str) -> DataFrame:
    """Click rate per ad category and position (the rate behind the flagship counts)."""
    return R.ctr_by_category_position(Catalog(spark, source_dir))


CTR_BY_CATEGORY_POSITION_SQL = """
WITH rows AS (
  SELECT DISTINCT i.imp_id, a.category_id, i.position, i.is_click
  FROM impressions i JOIN ads a ON i.ad_id = a.ad_id
  JOIN categories c ON a.category_id = c.category_id
  WHERE i.object_type = 3 AND i.is_click IS NOT NULL)
SELECT category_id, position, count(*)::BIGINT AS impressions,
       count(*) FILTER (WHERE is_click = 1)::BIGINT AS clicks,
       (count(*) FILTER (WHERE is_click = 1))::DOUBLE / count(*) AS ctr
FROM rows GROUP BY ALL"""


def click_ratio(spark: SparkSession, source_dir: str) -> DataFrame:
    """Overall click ratio of labelled contextual impressions."""
    return R.click_ratio(labelled_contextual(Catalog(spark, source_dir).impressions))


CLICK_RATIO_SQL = """
WITH rows AS (SELECT DISTINCT imp_id, is_click FROM impressions
              WHERE object_type = 3 AND is_click IS NOT NULL)
SELECT count(*)::BIGINT AS rows, count(*) FILTER (WHERE is_click = 1)::BIGINT AS clicks,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE is_click = 1))::DOUBLE / count(*) END
         AS click_ratio
FROM rows"""


def label_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each click label occurs among contextual impressions."""
    return R.label_frequency(Catalog(spark, source_dir))


LABEL_FREQUENCY_SQL = """
WITH rows AS (SELECT DISTINCT imp_id, is_click FROM impressions
              WHERE object_type = 3 AND is_click IS NOT NULL)
SELECT is_click, count(*)::BIGINT AS rows FROM rows GROUP BY is_click"""


def clicks_by_position(spark: SparkSession, source_dir: str, category_ids=None,
                       parent_category_ids=None) -> DataFrame:
    """Position workbook: clicks per position under optional category filters."""
    return R.clicks_by_position(Catalog(spark, source_dir), category_ids, parent_category_ids)


CLICKS_BY_POSITION_SQL = _CLICKED_CELL_ROWS + """
SELECT position, count(*)::BIGINT AS clicks FROM rows GROUP BY position"""


def dimension_members(spark: SparkSession, source_dir: str, selections=None) -> DataFrame:
    """Members the report filters offer (category, position, parent category)."""
    return R.dimension_members(Catalog(spark, source_dir), selections)


DIMENSION_MEMBERS_SQL = _CLICKED_CELL_ROWS + """
SELECT DISTINCT 'category_id' AS dimension, category_id::BIGINT AS member FROM rows
UNION ALL SELECT DISTINCT 'position', position::BIGINT FROM rows
UNION ALL SELECT DISTINCT 'parent_category_id', parent_category_id::BIGINT FROM rows"""


def clicks_by_user_agent(spark: SparkSession, source_dir: str) -> DataFrame:
    """Impressions, clicks and click rate per browser, OS and device."""
    return R.clicks_by_user_agent(Catalog(spark, source_dir))


CLICKS_BY_USER_AGENT_SQL = """
WITH rows AS (SELECT DISTINCT imp_id, search_id, is_click FROM impressions
              WHERE object_type = 3 AND is_click IS NOT NULL)
SELECT u.user_agent_family_id, u.user_agent_os_id, u.user_device_id,
       count(*)::BIGINT AS impressions, count(*) FILTER (WHERE r.is_click = 1)::BIGINT AS clicks,
       (count(*) FILTER (WHERE r.is_click = 1))::DOUBLE / count(*) AS ctr
FROM rows r JOIN searches s ON r.search_id = s.search_id JOIN users u ON s.user_id = u.user_id
GROUP BY ALL"""

# Clicked impressions of the user-agent extract, and visits per (user, hour).
_USER_AGENT_CLICKS = """
WITH imps AS (SELECT DISTINCT imp_id, search_id, ad_id, position, is_click FROM impressions
              WHERE is_click = 1),
visits1 AS (SELECT DISTINCT visit_id, user_id, view_date FROM visits WHERE user_id IS NOT NULL),
vh AS (SELECT user_id,
              hour(CASE WHEN regexp_matches(substr(view_date, 1, 19),
                          '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                        THEN try_cast(substr(view_date, 1, 19) AS TIMESTAMP) END) AS hour,
              count(*) AS visits
       FROM visits1 GROUP BY ALL),
clicks AS (
  SELECT i.imp_id, s.user_id, c.parent_category_id, i.is_click, u.user_agent_family_id,
         u.user_device_id, u.user_agent_os_id, i.position, a.category_id AS ad_category_id
  FROM imps i JOIN searches s ON i.search_id = s.search_id
  JOIN categories c ON s.category_id = c.category_id
  JOIN users u ON s.user_id = u.user_id
  LEFT JOIN ads a ON i.ad_id = a.ad_id)"""


def dashboard_reports(spark: SparkSession, source_dir: str, browser=None, os=None, device=None,
                      parent_category=None, ad_category=None) -> DataFrame:
    """The user-variables dashboard: three sheets under shared member filters."""
    return R.dashboard_reports(Catalog(spark, source_dir), browser, os, device,
                               parent_category, ad_category)


DASHBOARD_REPORTS_SQL = _USER_AGENT_CLICKS + """
SELECT 'position' AS sheet, c.position, NULL::INT AS hour, NULL::INT AS parent_category_id,
       sum(vh.visits * c.is_click)::BIGINT AS clicks
FROM clicks c JOIN vh ON c.user_id = vh.user_id GROUP BY c.position
UNION ALL
SELECT 'hour_category', NULL::INT, vh.hour::INT, c.parent_category_id,
       sum(vh.visits * c.is_click)::BIGINT
FROM clicks c JOIN vh ON c.user_id = vh.user_id GROUP BY vh.hour, c.parent_category_id
UNION ALL
SELECT 'hour', NULL::INT, vh.hour::INT, NULL::INT, sum(vh.visits * c.is_click)::BIGINT
FROM clicks c JOIN vh ON c.user_id = vh.user_id GROUP BY vh.hour"""


def clicks_by_hour(spark: SparkSession, source_dir: str, browser=None, os=None,
                   parent_category=None) -> DataFrame:
    """Clicks per hour of view time over click-visit pairs."""
    return R.clicks_by_hour(Catalog(spark, source_dir), browser, os, parent_category)


CLICKS_BY_HOUR_SQL = _USER_AGENT_CLICKS + """
SELECT vh.hour::INT AS hour, sum(vh.visits * c.is_click)::BIGINT AS clicks
FROM clicks c JOIN vh ON c.user_id = vh.user_id GROUP BY vh.hour"""


def hourly_reference_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average, minimum, maximum and 60%/80% bands of the hourly click sums."""
    return R.hourly_reference_lines(Catalog(spark, source_dir))


HOURLY_REFERENCE_LINES_SQL = _USER_AGENT_CLICKS + """,
marks AS (SELECT vh.hour::INT AS hour, sum(vh.visits * c.is_click)::BIGINT AS clicks
          FROM clicks c JOIN vh ON c.user_id = vh.user_id WHERE vh.hour IS NOT NULL
          GROUP BY vh.hour)
SELECT hour, clicks, avg(clicks) OVER () AS avg_clicks, min(clicks) OVER () AS min_clicks,
       max(clicks) OVER () AS max_clicks, 0.6 * avg(clicks) OVER () AS band_60,
       0.8 * avg(clicks) OVER () AS band_80
FROM marks"""


def stacked_hourly_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lower and upper edges of each parent category in the stacked hourly area."""
    return R.stacked_hourly_totals(Catalog(spark, source_dir))


STACKED_HOURLY_TOTALS_SQL = _USER_AGENT_CLICKS + """,
marks AS (SELECT vh.hour::INT AS hour, c.parent_category_id,
                 sum(vh.visits * c.is_click)::BIGINT AS clicks
          FROM clicks c JOIN vh ON c.user_id = vh.user_id WHERE vh.hour IS NOT NULL
          GROUP BY ALL)
SELECT hour, parent_category_id, clicks,
       coalesce(sum(clicks) OVER (PARTITION BY hour ORDER BY parent_category_id ASC NULLS LAST
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::BIGINT AS lower,
       (coalesce(sum(clicks) OVER (PARTITION BY hour ORDER BY parent_category_id ASC NULLS LAST
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) + clicks)::BIGINT AS upper
FROM marks"""


def cluster_hourly_clicks(spark: SparkSession, source_dir: str, k: int = 3) -> DataFrame:
    """k clusters of the hourly click sums (exact one-dimensional k-means)."""
    marks = R.clicks_by_hour(Catalog(spark, source_dir)).where(F.col("hour").isNotNull())
    return cluster_marks(marks, "hour", "clicks", k)


def dashboard_marks(spark: SparkSession, source_dir: str) -> DataFrame:
    """The dashboard's marks with the label and place of each on its axis, and the
    cluster of each hour on the hourly sheet."""
    ensure_checkpoint_dir(spark)
    marks = R.dashboard_reports(Catalog(spark, source_dir)).checkpoint()
    hours = marks.where((F.col("sheet") == "hour") & F.col("hour").isNotNull())
    clusters = cluster_marks(hours, "hour", "clicks").select(F.lit("hour").alias("sheet"), "hour", "cluster")
    member = F.when(F.col("sheet") == "position", F.col("position")).otherwise(F.col("hour"))
    place = F.dense_rank().over(Window.partitionBy("sheet").orderBy(member.asc_nulls_first()))
    cluster = F.when(F.col("sheet") == "hour", label_values(F.coalesce("cluster", F.lit(0)), CLUSTER_LABELS))
    return marks.join(clusters, ["sheet", "hour"], "left").select(
        *marks.columns, member_label(member).alias("axis_label"), place.alias("axis_order"), cluster.alias("cluster_label"))


def histctr_bins(spark: SparkSession, source_dir: str, width: str = "0.01",
                 origin: str = "0") -> DataFrame:
    """Calibration table of historical click rate in fixed-width bins."""
    return R.histctr_bins(Catalog(spark, source_dir), width, origin)


HISTCTR_BINS_SQL = """
WITH rows AS (SELECT DISTINCT imp_id, hist_ctr, is_click FROM impressions
              WHERE object_type = 3 AND hist_ctr IS NOT NULL),
b AS (SELECT floor(round(hist_ctr, 6)::DECIMAL(20,6) / 0.01::DECIMAL(20,10))::INT AS bin, is_click
      FROM rows)
SELECT bin, (bin * 0.01::DECIMAL(20,10))::DOUBLE AS bin_start, count(*)::BIGINT AS impressions,
       count(is_click)::BIGINT AS labelled, count(*) FILTER (WHERE is_click = 1)::BIGINT AS clicks,
       CASE WHEN count(is_click) > 0
            THEN (count(*) FILTER (WHERE is_click = 1))::DOUBLE / count(is_click) END AS click_rate
FROM b GROUP BY bin"""


def region_time_hourly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Click-visit pairs and distinct clicks per region and view hour."""
    return R.region_time_hourly(Catalog(spark, source_dir))


REGION_TIME_HOURLY_SQL = """
WITH imps AS (SELECT DISTINCT imp_id, search_id FROM impressions WHERE is_click = 1),
clicks AS (SELECT i.imp_id, s.user_id, l.region_id
           FROM imps i JOIN searches s ON i.search_id = s.search_id
           JOIN locations l ON s.location_id = l.location_id
           JOIN categories c ON s.category_id = c.category_id
           WHERE s.user_id IS NOT NULL),
visits1 AS (SELECT DISTINCT visit_id, user_id, view_date FROM visits WHERE user_id IS NOT NULL),
pairs AS (SELECT c.imp_id, c.region_id,
                 hour(CASE WHEN regexp_matches(substr(v.view_date, 1, 19),
                             '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                           THEN try_cast(substr(v.view_date, 1, 19) AS TIMESTAMP) END)::INT AS hour
          FROM clicks c JOIN visits1 v ON c.user_id = v.user_id)
SELECT region_id, hour, count(*)::BIGINT AS pairs, count(DISTINCT imp_id)::BIGINT AS clicks
FROM pairs GROUP BY ALL"""


def clicks_by_region_hour_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Labelled contextual impressions, clicks and click rate per region of the
    search location and hour of the search time."""
    return R.clicks_by_region_hour_rate(Catalog(spark, source_dir))


CLICKS_BY_REGION_HOUR_RATE_SQL = """
WITH i AS (SELECT DISTINCT imp_id, search_id, is_click FROM impressions
           WHERE object_type = 3 AND is_click IS NOT NULL)
SELECT l.region_id, hour(s.search_date)::INT AS hour, count(*)::BIGINT AS impressions,
       count(*) FILTER (WHERE i.is_click = 1)::BIGINT AS clicks,
       (count(*) FILTER (WHERE i.is_click = 1))::DOUBLE / count(*) AS ctr
FROM i JOIN searches s ON i.search_id = s.search_id
JOIN locations l ON s.location_id = l.location_id
GROUP BY ALL"""


def forecast_clicks(spark: SparkSession, source_dir: str, horizon: int = 7) -> DataFrame:
    """Daily clicks of click-visit pairs per search parent category, with a
    seven-day seasonal forecast flagged 'estimate' after the actual days."""
    cat = Catalog(spark, source_dir)
    visits = (distinct_visits(cat).where(F.col("user_id").isNotNull()
                                         & F.col("view_time").isNotNull())
              .groupBy("user_id", F.to_date("view_time").alias("day"))
              .agg(F.count(F.lit(1)).alias("visits")))
    # Clicks per (user, parent category) first, so a very active user adds a
    # few rows to the join instead of one per click.
    clicks = (user_agent_clicks(cat).groupBy("user_id", "parent_category_id")
              .agg(F.sum("is_click").alias("n")))
    pairs = clicks.join(visits, "user_id").withColumn("clicks", F.col("visits") * F.col("n"))
    out = daily_forecast(pairs, "parent_category_id", "day", "clicks", horizon)
    return out.select("parent_category_id", "day", F.col("value").alias("clicks"), "kind")


TEST_DAYS = 7
#: Hours of a day and of a week.
HOURLY_SEASONS = (24, 168)


def forecast_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast and actual clicks per search parent category and hour of the last
    week, which the forecast has not seen."""
    cat = Catalog(spark, source_dir)
    parents = cat.categories.where(F.col("parent_category_id").isNotNull())
    ensure_checkpoint_dir(spark)
    clicks = (clicked_contextual(cat.impressions).select("search_id")
              .join(cat.searches.select("search_id", "search_date", "category_id"), "search_id").join(parents, "category_id")
              .groupBy("parent_category_id", F.date_trunc("hour", "search_date").cast("timestamp_ntz").alias("hour_start"))
              .agg(F.count(F.lit(1)).alias("clicks"))).checkpoint()
    first, last = clicks.agg(F.min(F.to_date("hour_start")), F.max(F.to_date("hour_start"))).first()
    known = 24 * max(0, (last - first).days + 1 - TEST_DAYS) if first else 0
    start = F.lit(first).cast("timestamp_ntz")
    counts = clicks.withColumn("hour", F.timestamp_diff("HOUR", start, F.col("hour_start")))
    ahead = seasonal_forecast(counts.where(F.col("hour") < known), "parent_category_id", "hour", "clicks", known,
                              24 * TEST_DAYS, HOURLY_SEASONS)
    return ahead.join(counts.drop("hour_start"), ["parent_category_id", "hour"], "left").select(
        "parent_category_id", F.timestamp_add("HOUR", F.col("hour"), start).alias("hour_start"),
        F.coalesce("clicks", F.lit(0).cast("long")).alias("clicks"), "forecast")


def click_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clicks per ad category, and how many led to a later page view or phone request."""
    return R.click_outcomes(Catalog(spark, source_dir))


CLICK_OUTCOMES_SQL = """
WITH c AS (SELECT DISTINCT i.imp_id, s.user_id, i.ad_id, s.search_date, a.category_id
           FROM impressions i JOIN searches s ON i.search_id = s.search_id JOIN ads a ON i.ad_id = a.ad_id
           WHERE i.object_type = 3 AND i.is_click = 1 AND s.user_id IS NOT NULL),
v AS (SELECT user_id, ad_id, CASE WHEN regexp_matches(substr(view_date, 1, 19),
                                      '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                                  THEN try_cast(substr(view_date, 1, 19) AS TIMESTAMP) END AS t FROM visits),
f AS (SELECT category_id,
             EXISTS (SELECT 1 FROM v WHERE v.user_id = c.user_id AND v.ad_id = c.ad_id AND v.t >= c.search_date) AS viewed,
             EXISTS (SELECT 1 FROM phone_requests p WHERE p.user_id = c.user_id AND p.ad_id = c.ad_id
                     AND p.request_date >= c.search_date) AS requested FROM c)
SELECT category_id, count(*)::BIGINT AS clicks, count(*) FILTER (WHERE viewed)::BIGINT AS viewed_clicks,
       count(*) FILTER (WHERE requested)::BIGINT AS requested_clicks,
       (count(*) FILTER (WHERE requested))::DOUBLE / count(*) AS request_rate
FROM f GROUP BY category_id"""
