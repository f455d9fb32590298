"""Load checks of the impression log: the clean table and its quarantine.

The raw log is read with its declared schema; repeated rows (identical
copies) are collapsed while counting the copies, in the same aggregate.
Each distinct impression is then classified once, and one write (partitioned
by outcome) produces both tables side by side, so the two always hold each
distinct imp_id exactly once between them. Every run publishes a new version
of the pair; the latest version is the table, so a rerun replaces it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickspark.session import join_path, run_folder, shuffles_for
from clickspark.sources.store import publish_version
from clickspark.sources.tables import Catalog

CHECKS = ("orphan_search", "orphan_ad", "bad_type", "bad_position", "bad_label", "bad_ctr")
COLUMNS = ("imp_id", "search_id", "ad_id", "position", "object_type", "hist_ctr", "is_click")


def classify_impressions(cat: Catalog) -> DataFrame:
    """One row per distinct imp_id with its stored copies and first failed check."""
    imps = cat.impressions.groupBy("imp_id").agg(
        F.count(F.lit(1)).alias("copies"),
        *[F.first(c).alias(c) for c in COLUMNS if c != "imp_id"])
    searches = cat.searches.select("search_id", F.lit(True).alias("__has_search"))
    ads = cat.ads.select("ad_id", F.lit(True).alias("__has_ad"))
    rows = imps.join(searches, "search_id", "left").join(ads, "ad_id", "left")
    contextual = F.col("object_type") == 3
    reason = (F.when(F.col("__has_search").isNull(), "orphan_search")
              .when(F.col("__has_ad").isNull(), "orphan_ad")
              .when(~F.coalesce(F.col("object_type").isin(1, 2, 3), F.lit(False)), "bad_type")
              .when(~F.coalesce(F.col("position").between(1, 8), F.lit(False)), "bad_position")
              .when(contextual & ~F.coalesce(F.col("is_click").isin(0, 1), F.lit(False)), "bad_label")
              .when(contextual & ~F.coalesce(F.col("hist_ctr").between(0.0, 1.0), F.lit(False)),
                    "bad_ctr"))
    return rows.select(*COLUMNS, "copies", reason.alias("reason"),
                       F.when(reason.isNull(), "clean").otherwise("quarantine").alias("outcome"))


def load_impressions(spark: SparkSession, source_dir: str, table_root: str | None = None) -> str:
    """Run the load checks and publish the clean and quarantine tables; return the
    folder of the new version (``outcome=clean`` and ``outcome=quarantine``)."""
    root = table_root or join_path(run_folder(spark, "clean_impressions"), "impressions_checked")
    cat = Catalog(spark, source_dir)
    with shuffles_for(spark, cat.impressions.count() + cat.searches.count()):
        return publish_version(classify_impressions(cat), root, ["outcome"])


def clean_table(spark: SparkSession, version_dir: str) -> DataFrame:
    return spark.read.parquet(version_dir).where("outcome = 'clean'").select(*COLUMNS)


def quarantine_table(spark: SparkSession, version_dir: str) -> DataFrame:
    return (spark.read.parquet(version_dir).where("outcome = 'quarantine'")
            .select("imp_id", "search_id", "ad_id", "reason", "copies"))


def clean_impressions(spark: SparkSession, source_dir: str, table_root: str | None = None) -> DataFrame:
    """Distinct impressions that pass every load check, as written."""
    return clean_table(spark, load_impressions(spark, source_dir, table_root))


def quarantine_impressions(spark: SparkSession, source_dir: str,
                           table_root: str | None = None) -> DataFrame:
    """Rejected impressions once per imp_id with the first failed check and copies."""
    return quarantine_table(spark, load_impressions(spark, source_dir, table_root))


_CLASSIFIED_SQL = """
WITH d AS (SELECT imp_id, count(*)::BIGINT AS copies, any_value(search_id) AS search_id,
                  any_value(ad_id) AS ad_id, any_value(position) AS position,
                  any_value(object_type) AS object_type, any_value(hist_ctr) AS hist_ctr,
                  any_value(is_click) AS is_click
           FROM impressions GROUP BY imp_id),
c AS (SELECT d.*, CASE
        WHEN d.search_id NOT IN (SELECT search_id FROM searches) THEN 'orphan_search'
        WHEN d.ad_id NOT IN (SELECT ad_id FROM ads) THEN 'orphan_ad'
        WHEN coalesce(d.object_type IN (1, 2, 3), false) = false THEN 'bad_type'
        WHEN coalesce(d.position BETWEEN 1 AND 8, false) = false THEN 'bad_position'
        WHEN d.object_type = 3 AND coalesce(d.is_click IN (0, 1), false) = false THEN 'bad_label'
        WHEN d.object_type = 3 AND coalesce(d.hist_ctr BETWEEN 0 AND 1, false) = false THEN 'bad_ctr'
      END AS reason FROM d)"""

CLEAN_IMPRESSIONS_SQL = _CLASSIFIED_SQL + """
SELECT imp_id, search_id, ad_id, position, object_type, hist_ctr, is_click FROM c
WHERE reason IS NULL"""

QUARANTINE_IMPRESSIONS_SQL = _CLASSIFIED_SQL + """
SELECT imp_id, search_id, ad_id, reason, copies FROM c WHERE reason IS NOT NULL"""
