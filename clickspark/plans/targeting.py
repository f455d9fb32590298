"""Targeting jobs: whom to show which ads, from what users clicked, viewed and asked for."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickspark.functions.labels import CLUSTER_LABELS
from clickspark.operators import activity as A
from clickspark.operators import effects as E
from clickspark.operators.segments import with_segments
from clickspark.sources.tables import Catalog, sql_over


def user_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every user's activity and segment; the number of segments is chosen from the data."""
    users = with_segments(A.activity_measures(Catalog(spark, source_dir)), A.MEASURES, "num_clicks")
    label = F.when(F.col("cluster") == 0, CLUSTER_LABELS[0]).otherwise(F.concat(F.lit("Cluster "), F.col("cluster")))
    return users.select("user_id", *A.MEASURES, "cluster", label.alias("cluster_label"))


def target_audience(spark: SparkSession, source_dir: str, sql: str | None = None) -> DataFrame:
    """Clicks, page views and phone requests of each user per parent category of the ads.

    With ``sql``, a query that reads these rows as the table ``audience``, its
    answer is returned instead.
    """
    rows = A.audience(Catalog(spark, source_dir))
    return rows if sql is None else sql_over(spark, sql, audience=rows)


TARGET_AUDIENCE_SQL = """
WITH e AS (
  SELECT s.user_id, i.ad_id, 1 AS c, 0 AS v, 0 AS p
  FROM (SELECT DISTINCT imp_id, search_id, ad_id FROM impressions WHERE is_click = 1) i
  JOIN searches s ON i.search_id = s.search_id
  UNION ALL SELECT user_id, ad_id, 0, 1, 0 FROM (SELECT DISTINCT visit_id, user_id, ad_id FROM visits)
  UNION ALL SELECT user_id, ad_id, 0, 0, 1 FROM (SELECT DISTINCT request_id, user_id, ad_id FROM phone_requests))
SELECT k.parent_category_id, e.user_id, sum(c)::BIGINT AS clicks, sum(v)::BIGINT AS views,
       sum(p)::BIGINT AS phone_requests
FROM e JOIN ads a ON e.ad_id = a.ad_id JOIN categories k ON a.category_id = k.category_id
WHERE e.user_id IS NOT NULL AND k.parent_category_id IS NOT NULL GROUP BY ALL"""


def click_effects(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each slot and each ad does for clicks, freed from the other's share."""
    return E.click_effects(Catalog(spark, source_dir))


def attribute_clicks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clicks per attribute value of the ads, beside those that category and slot bring anyway."""
    return E.attribute_clicks(Catalog(spark, source_dir))


ATTRIBUTE_CLICKS_SQL = r"""
WITH r AS (SELECT i.imp_id, i.ad_id, i.is_click, i.position, a.category_id
           FROM (SELECT DISTINCT imp_id, ad_id, is_click, position FROM impressions
                 WHERE object_type = 3 AND is_click IS NOT NULL) i JOIN ads a ON i.ad_id = a.ad_id),
x AS (SELECT *, avg(is_click) OVER (PARTITION BY category_id, position) AS rate FROM r),
m AS (SELECT ad_id, unnest(regexp_extract_all(params, '[\p{L}\p{Nd}_]+:''[^'']*''')) AS pair FROM ads),
p AS (SELECT DISTINCT ad_id, pair[:instr(pair, ':''') - 1] AS attribute, pair[instr(pair, ':''') + 2:-2] AS value FROM m)
SELECT attribute, value, count(DISTINCT x.ad_id)::BIGINT AS ads, count(*)::BIGINT AS impressions,
       sum(is_click)::BIGINT AS clicks, sum(rate) AS expected_clicks
FROM x JOIN p ON x.ad_id = p.ad_id GROUP BY ALL"""
