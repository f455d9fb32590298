"""Merge page views and phone requests, day by day, into a per-user activity table.

Each log is cut into batches by calendar day of its event time (NULL or
unparsable times form one last batch). The table keeps the counts per user of
each day in a partition of its own. Merging a day counts it anew from the log
and takes the place of its earlier partition, so replays change nothing, late
events of a day merged before are counted, and no merge rewrites other days.
Copies of an event share all columns, hence its day, so distinct counts per
day add up to distinct counts overall.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickspark.functions.dates import parse_view_time
from clickspark.operators.relational import distinct_events
from clickspark.session import ensure_checkpoint_dir, join_path, run_folder
from clickspark.sources.store import finished_versions, publish_version
from clickspark.sources.tables import Catalog

NULL_BATCH = "undated"

DAILY_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("num_views", T.LongType()),
    T.StructField("num_phone_requests", T.LongType()),
    T.StructField("last_view", T.TimestampNTZType()),
    T.StructField("last_request", T.TimestampNTZType()),
    T.StructField("version", T.StringType()), T.StructField("batch", T.StringType())])


def dated_events(cat: Catalog) -> tuple[DataFrame, DataFrame]:
    """Distinct views and requests with their batch key (ISO day, or 'undated')."""
    views = distinct_events(cat.visits, "visit_id").select(
        "visit_id", "user_id", parse_view_time("view_date").alias("view_time"))
    views = views.withColumn("batch", F.coalesce(F.to_date("view_time").cast("string"),
                                                 F.lit(NULL_BATCH)))
    requests = distinct_events(cat.phone_requests, "request_id").select(
        "request_id", "user_id", "request_date")
    requests = requests.withColumn("batch", F.coalesce(F.to_date("request_date").cast("string"),
                                                       F.lit(NULL_BATCH)))
    return views, requests


def daily_activity(views: DataFrame, requests: DataFrame) -> DataFrame:
    """Counts and latest times per batch and user (events without a user are left out)."""
    events = views.select("batch", "user_id", F.lit(1).alias("view"), "view_time").unionByName(
        requests.select("batch", "user_id", F.lit(1).alias("request"), "request_date"),
        allowMissingColumns=True)
    return events.where(F.col("user_id").isNotNull()).groupBy("batch", "user_id").agg(
        F.count("view").alias("num_views"), F.count("request").alias("num_phone_requests"),
        F.max("view_time").alias("last_view"), F.max("request_date").alias("last_request"))


class ActivityTable:
    """The per-user activity table at ``root``: counts per day, summed when read.

    Each merge publishes one new version with a partition per merged day; the
    latest finished version that holds a day counts for it.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = join_path(root, "user_activity")

    def merge(self, views: DataFrame, requests: DataFrame) -> None:
        """Merge all days of the given events; of each day, all events must be given."""
        publish_version(daily_activity(views, requests).hint("rebalance", "batch"), self.root, ["batch"])

    def users(self) -> DataFrame:
        """One row per user over all merged days."""
        versions = finished_versions(self.spark, self.root)
        if not versions:
            days = self.spark.createDataFrame([], DAILY_SCHEMA)
        else:
            days = self.spark.read.schema(DAILY_SCHEMA).option("basePath", self.root).parquet(*versions)
        if len(versions) > 1:
            days = days.join(days.groupBy("batch").agg(F.max("version").alias("version")), ["batch", "version"])
        return days.groupBy("user_id").agg(
            F.sum("num_views").alias("num_views"), F.sum("num_phone_requests").alias("num_phone_requests"),
            F.max("last_view").alias("last_view"), F.max("last_request").alias("last_request"))


#: Days that are merged together when a whole log is loaded.
MERGED_DAYS = 7


def upsert_user_activity(spark: SparkSession, source_dir: str, table_root: str | None = None,
                         days: Sequence[str] | None = None) -> DataFrame:
    """Merge days of both logs into the table under ``table_root`` and return the per-user table.

    ``days`` (ISO dates or 'undated') are merged at once. Without them the whole
    logs are loaded week by week, in the order of their days. The last week is
    then merged once more, as every later run does with the days that late
    events can still reach; the table stays the same.
    """
    views, requests = dated_events(Catalog(spark, source_dir))
    table = ActivityTable(spark, table_root or run_folder(spark, "upsert_user_activity"))
    if days is not None:
        merges = [list(days)]
    else:
        ensure_checkpoint_dir(spark)
        views, requests = views.checkpoint(), requests.checkpoint()
        found = views.select("batch").union(requests.select("batch")).distinct()
        ordered = sorted(row["batch"] for row in found.collect())  # one row a day; 'undated' comes last
        merges = [ordered[i:i + MERGED_DAYS] for i in range(0, len(ordered), MERGED_DAYS)]
        merges += merges[-1:]
    for merged in merges:
        table.merge(*(log.where(F.col("batch").isin(merged)) for log in (views, requests)))
    return table.users()


UPSERT_USER_ACTIVITY_SQL = """
WITH v AS (SELECT DISTINCT visit_id, user_id, view_date FROM visits WHERE user_id IS NOT NULL),
vt AS (SELECT user_id, count(*) AS n,
              max(CASE WHEN regexp_matches(substr(view_date, 1, 19),
                        '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                       THEN try_cast(substr(view_date, 1, 19) AS TIMESTAMP) END) AS last_view
       FROM v GROUP BY user_id),
p AS (SELECT DISTINCT request_id, user_id, request_date FROM phone_requests WHERE user_id IS NOT NULL),
pt AS (SELECT user_id, count(*) AS n, max(request_date) AS last_request FROM p GROUP BY user_id)
SELECT coalesce(vt.user_id, pt.user_id) AS user_id, coalesce(vt.n, 0)::BIGINT AS num_views,
       coalesce(pt.n, 0)::BIGINT AS num_phone_requests, vt.last_view, pt.last_request
FROM vt FULL OUTER JOIN pt ON vt.user_id = pt.user_id"""
