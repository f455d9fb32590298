"""Streaming jobs over the impression, scoring and activity logs.

Each job reads its log as a file stream (new files are new data), keeps its
state in the streaming checkpoint under ``root`` and writes every
micro-batch, tagged with its batch id, to a batch log (see
``clickspark.sources.store``). Replays after a failure rewrite identical rows
and readers keep the latest row per key, so the output is exactly-once; a
restart with the same ``root`` resumes from the checkpoint. Repeated events
are removed by event id in the streaming state, so arrival order and batch
boundaries never change the result, and nothing is dropped for lateness.
That deduplication state grows with the ids seen; ``build_session`` keeps it
in RocksDB (executor disk, changelog checkpoints in the shared folder).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickspark.functions.dates import parse_view_time
from clickspark.operators import features as FE
from clickspark.operators.models import saved_levels, score_forest
from clickspark.operators.reports import with_mean_cell
from clickspark.plans.modeling import train_scoring_forest
from clickspark.schemas import SCHEMAS
from clickspark.session import join_path, run_folder
from clickspark.sources.store import EventLog, append_batch, read_current
from clickspark.sources.tables import read_table


def stream_path(folder: str, name: str) -> str:
    """Glob of a table's data, so a table stored as one file or as a folder of
    files can both be watched."""
    return join_path(folder, "{" + f"{name}.parquet" + "}")


def read_stream(spark: SparkSession, folder: str, name: str,
                files_per_batch: int = 1000) -> DataFrame:
    """A table's files as a stream with its declared schema; a backlog is taken
    ``files_per_batch`` files per micro-batch."""
    return (spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", files_per_batch)
            .parquet(stream_path(folder, name)))


def run_to_table(stream: DataFrame, root: str, mode: str = "update") -> None:
    """Process everything available, writing each micro-batch to the batch log."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch, join_path(root, "table"), batch_id)

    query = (stream.writeStream.outputMode(mode).foreachBatch(sink)
             .option("checkpointLocation", join_path(root, "checkpoint"))
             .trigger(availableNow=True).start())
    query.awaitTermination()


def _root(spark: SparkSession, job: str, root: str | None) -> str:
    return root or run_folder(spark, job)


def stream_hourly_clicks(spark: SparkSession, source_dir: str, root: str | None = None,
                         stream_dir: str | None = None) -> DataFrame:
    """Contextual impressions and clicks per clock hour of search time."""
    root = _root(spark, "stream_hourly_clicks", root)
    imps = read_stream(spark, stream_dir or source_dir, "impressions")
    imps = imps.where(F.col("object_type") == 3).dropDuplicates(["imp_id"])
    searches = read_table(spark, source_dir, "searches").select("search_id", "search_date")
    rows = imps.join(searches, "search_id")
    hour = F.make_timestamp_ntz(F.year("search_date"), F.month("search_date"),
                                F.dayofmonth("search_date"), F.hour("search_date"),
                                F.lit(0), F.lit(0))
    agg = rows.groupBy(hour.alias("window_start")).agg(
        F.count(F.lit(1)).alias("impressions"),
        F.count_if(F.col("is_click") == 1).alias("clicks"))
    run_to_table(agg, root)
    return read_current(spark, join_path(root, "table"), ["window_start"])


STREAM_HOURLY_CLICKS_SQL = """
WITH i AS (SELECT DISTINCT imp_id, search_id, is_click FROM impressions WHERE object_type = 3)
SELECT date_trunc('hour', s.search_date) AS window_start, count(*)::BIGINT AS impressions,
       count(*) FILTER (WHERE i.is_click = 1)::BIGINT AS clicks
FROM i JOIN searches s ON i.search_id = s.search_id GROUP BY 1"""


def stream_user_activity(spark: SparkSession, source_dir: str, root: str | None = None,
                         stream_dir: str | None = None) -> DataFrame:
    """Per-user page-view and phone-request counts from both logs as streams."""
    root = _root(spark, "stream_user_activity", root)
    folder = stream_dir or source_dir
    views = read_stream(spark, folder, "visits").select(
        "user_id", F.col("visit_id").alias("event_id"), F.lit("view").alias("kind"))
    requests = read_stream(spark, folder, "phone_requests").select(
        "user_id", F.col("request_id").alias("event_id"), F.lit("request").alias("kind"))
    events = views.unionByName(requests).dropDuplicates(["kind", "event_id"])
    agg = (events.where(F.col("user_id").isNotNull()).groupBy("user_id")
           .agg(F.count_if(F.col("kind") == "view").alias("num_views"),
                F.count_if(F.col("kind") == "request").alias("num_phone_requests")))
    run_to_table(agg, root)
    return read_current(spark, join_path(root, "table"), ["user_id"])


STREAM_USER_ACTIVITY_SQL = """
WITH v AS (SELECT user_id, count(DISTINCT visit_id) AS n FROM visits WHERE user_id IS NOT NULL
           GROUP BY user_id),
p AS (SELECT user_id, count(DISTINCT request_id) AS n FROM phone_requests
      WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT coalesce(v.user_id, p.user_id) AS user_id, coalesce(v.n, 0)::BIGINT AS num_views,
       coalesce(p.n, 0)::BIGINT AS num_phone_requests
FROM v FULL OUTER JOIN p ON v.user_id = p.user_id"""


ACTIVITY_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("event_id", T.LongType()), T.StructField("user_id", T.LongType()),
    T.StructField("ad_id", T.LongType()), T.StructField("event_time", T.TimestampNTZType())])
#: Batches after which the activity log is folded while the stream goes on.
FOLDED_BATCHES = 20


def activity_log(spark: SparkSession, root: str) -> EventLog:
    """The log that ``stream_activity_log`` keeps under ``root``; it can be read at any time."""
    return EventLog(spark, join_path(root, "log"), ACTIVITY_SCHEMA, ["kind", "event_id"])


def stream_activity_log(spark: SparkSession, source_dir: str, root: str | None = None,
                        stream_dir: str | None = None, files_per_batch: int = 1000) -> DataFrame:
    """One clean log of all page views and phone requests, from both logs as streams.

    Copies are removed when the log is read, so the stream keeps no state and
    drops nothing for lateness. Old batches are folded into one version every
    ``FOLDED_BATCHES`` batches and at the end of a run.
    """
    root = _root(spark, "stream_activity_log", root)
    folder, log = stream_dir or source_dir, activity_log(spark, root)
    views = read_stream(spark, folder, "visits", files_per_batch).select(
        F.lit("visit").alias("kind"), F.col("visit_id").alias("event_id"), "user_id", "ad_id",
        parse_view_time("view_date").alias("event_time"))
    requests = read_stream(spark, folder, "phone_requests", files_per_batch).select(
        F.lit("phone_request").alias("kind"), F.col("request_id").alias("event_id"), "user_id", "ad_id",
        F.col("request_date").alias("event_time"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % FOLDED_BATCHES == 0:
            log.fold(batch_id - 1)  # all batches before this one are complete
        log.append(batch, batch_id)

    query = (views.unionByName(requests).writeStream.foreachBatch(sink)
             .option("checkpointLocation", join_path(root, "checkpoint")).trigger(availableNow=True).start())
    query.awaitTermination()
    log.fold()
    return log.read()


STREAM_ACTIVITY_LOG_SQL = """
SELECT DISTINCT 'visit' AS kind, visit_id AS event_id, user_id, ad_id,
       CASE WHEN regexp_matches(substr(view_date, 1, 19), '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN try_cast(substr(view_date, 1, 19) AS TIMESTAMP) END AS event_time FROM visits
UNION ALL SELECT DISTINCT 'phone_request', request_id, user_id, ad_id, request_date FROM phone_requests"""


def stream_category_position_cells(spark: SparkSession, source_dir: str, root: str | None = None,
                                   stream_dir: str | None = None) -> DataFrame:
    """The flagship cells kept current from the impression stream, with the mean."""
    root = _root(spark, "stream_category_position_cells", root)
    imps = read_stream(spark, stream_dir or source_dir, "impressions")
    imps = (imps.where((F.col("object_type") == 3) & (F.col("is_click") == 1))
            .dropDuplicates(["imp_id"]))
    ads = read_table(spark, source_dir, "ads").select("ad_id", "category_id")
    cats = read_table(spark, source_dir, "categories").select("category_id")
    cells = (imps.join(ads, "ad_id").join(cats, "category_id")
             .groupBy("category_id", "position").agg(F.count(F.lit(1)).alias("clicks")))
    run_to_table(cells, root)
    current = read_current(spark, join_path(root, "table"), ["category_id", "position"])
    return with_mean_cell(current).select("category_id", "position", "clicks", "mean_clicks")


def scoring_features(stream: DataFrame, spark: SparkSession, source_dir: str) -> DataFrame:
    """Filled features of unlabelled impressions: their search and a contextual ad."""
    searches = read_table(spark, source_dir, "searches").select(
        "search_id", F.col("category_id").alias("search_category_id"))
    ads = (read_table(spark, source_dir, "ads").where(F.col("is_context") == 1)
           .select("ad_id", "price", "category_id"))
    rows = stream.join(searches, "search_id").join(ads, "ad_id").select(
        F.col("test_id").alias("row_id"), "position", "price", "hist_ctr", "category_id",
        "search_category_id")
    return FE.fill_categorical(rows)


def stream_score_impressions(spark: SparkSession, source_dir: str, model_dir: str | None = None,
                             root: str | None = None, stream_dir: str | None = None,
                             train: Callable[[SparkSession, str, str], object] | None = None) -> DataFrame:
    """Score unlabelled contextual impressions as they arrive with a saved model,
    writing each test id once. Without a model, the scoring forest is trained
    and saved first (``train``, by default the batch training job)."""
    root = _root(spark, "stream_score_impressions", root)
    if model_dir is None:
        model_dir = join_path(root, "model")
        (train or train_scoring_forest)(spark, source_dir, model_dir)
    model = PipelineModel.load(model_dir)
    levels = saved_levels(model)
    stream = read_stream(spark, stream_dir or source_dir, "scoring_impressions")
    features = scoring_features(stream, spark, source_dir)
    scored = score_forest(model, features, levels).select(
        F.col("row_id").alias("id"),
        F.coalesce(F.least(F.greatest(F.col("score"), F.lit(0.0)), F.lit(1.0)), F.lit(0.0))
        .alias("is_click"))
    run_to_table(scored, root, mode="append")
    return read_current(spark, join_path(root, "table"), ["id"])
