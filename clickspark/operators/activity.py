"""Per-user activity: counts of page views and phone requests, and click profiles.

Counts are of distinct event ids (repeated log rows are copies). Every
aggregate here is a partial-then-final group-by, so one very active user
(or the group of events without a user) is combined map-side and never
lands in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickspark.functions.dates import format_time, parse_view_time
from clickspark.operators.joins import clicked_contextual, distinct_visits, labelled_contextual
from clickspark.operators.relational import distinct_events, select_by_keys
from clickspark.operators.sessions import sessions
from clickspark.session import ensure_checkpoint_dir, shuffles_for
from clickspark.sources.tables import Catalog


def events_per_user(log: DataFrame, key: str, name: str) -> DataFrame:
    """Distinct events per user_id value, NULL included; the NULL group counts
    only non-NULL user ids, so it is 0."""
    return (distinct_events(log.select(key, "user_id"), key)
            .groupBy("user_id").agg(F.count("user_id").alias(name)))


def phone_requests_per_user(cat: Catalog) -> DataFrame:
    return events_per_user(cat.phone_requests, "request_id", "num_phone_requests")


def views_per_user(cat: Catalog) -> DataFrame:
    return events_per_user(cat.visits, "visit_id", "num_views")


def _known_user_counts(cat: Catalog) -> tuple[DataFrame, DataFrame]:
    phones = phone_requests_per_user(cat).where(F.col("user_id").isNotNull())
    views = views_per_user(cat).where(F.col("user_id").isNotNull())
    return phones, views


def user_activity(cat: Catalog) -> DataFrame:
    """Every user with phone-request and page-view counts; NULL (not 0) when none."""
    phones, views = _known_user_counts(cat)
    return (cat.users.select("user_id").join(phones, "user_id", "left")
            .join(views, "user_id", "left"))


def with_activity_counts(rows: DataFrame, cat: Catalog) -> DataFrame:
    """Left-join the user's phone-request and page-view counts onto feature rows.

    Counts are aggregated per user before the join (one row per user), so the
    join never multiplies rows; users without activity get NULL. Adaptive
    execution splits the rows of a very active user over several tasks.
    """
    phones, views = _known_user_counts(cat)
    return rows.join(phones.join(views, "user_id", "full"), "user_id", "left")


def user_click_profile(cat: Catalog) -> DataFrame:
    """Per-user targeting profile: searches, contextual impressions, clicks,
    click rate, activity and the parent of the most clicked search category."""
    searches = cat.searches.select("search_id", "user_id", "category_id")
    per_user_searches = (searches.where(F.col("user_id").isNotNull()).groupBy("user_id")
                         .agg(F.count(F.lit(1)).alias("num_searches")))
    imps = distinct_events(cat.impressions.where(F.col("object_type") == 3)
                           .select("imp_id", "search_id", "is_click"), "imp_id")
    rows = imps.join(searches.where(F.col("user_id").isNotNull()), "search_id")
    per_user_imps = rows.groupBy("user_id").agg(
        F.count("is_click").alias("num_contextual"),
        F.count_if(F.col("is_click") == 1).alias("num_clicks"))
    cats = cat.categories.where(F.col("parent_category_id").isNotNull())
    per_category = (rows.where(F.col("is_click") == 1)
                    .groupBy("user_id", "category_id").agg(F.count(F.lit(1)).alias("clicks"))
                    .join(cats, "category_id"))
    top = per_category.groupBy("user_id").agg(
        F.max(F.struct(F.col("clicks"), (-F.col("category_id")).alias("neg_id"),
                       F.col("parent_category_id"))).alias("best"))
    top = top.select("user_id", F.col("best.parent_category_id").alias("top_parent_category_id"))
    phones, views = _known_user_counts(cat)
    out = (cat.users.select("user_id").join(per_user_searches, "user_id", "left")
           .join(per_user_imps, "user_id", "left").join(views, "user_id", "left")
           .join(phones, "user_id", "left").join(top, "user_id", "left"))
    zero = F.lit(0).cast("long")
    return out.select(
        "user_id",
        F.coalesce("num_searches", zero).alias("num_searches"),
        F.coalesce("num_contextual", zero).alias("num_contextual"),
        F.coalesce("num_clicks", zero).alias("num_clicks"),
        F.try_divide(F.col("num_clicks"), F.col("num_contextual")).alias("ctr"),
        F.coalesce("num_views", zero).alias("num_views"),
        F.coalesce("num_phone_requests", zero).alias("num_phone_requests"),
        "top_parent_category_id")


def most_active_user(cat: Catalog) -> DataFrame:
    """The user with the most stored log rows (views plus phone requests),
    ties to the smallest id: a one-row frame used as a key set."""
    logs = (cat.visits.select("user_id").unionByName(cat.phone_requests.select("user_id"))
            .where(F.col("user_id").isNotNull()))
    counts = logs.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.col("n").desc(), F.col("user_id").asc()).limit(1).select("user_id")


def user_history(cat: Catalog, user: DataFrame | int) -> DataFrame:
    """One user's stored page views and phone requests in time order (NULL last),
    then source, then event id; repeated rows kept as stored."""
    def own(log: DataFrame) -> DataFrame:
        # A given id is a plain filter, which reaches the scan.
        return select_by_keys(log, user, "user_id") if isinstance(user, DataFrame) else log.where(F.col("user_id") == int(user))

    visits = own(cat.visits).select(
        F.lit("visit").alias("source"), F.col("visit_id").alias("event_id"), "ad_id",
        parse_view_time("view_date").alias("event_time"), F.col("view_date").alias("raw_time"))
    phones = own(cat.phone_requests).select(
        F.lit("phone_request").alias("source"), F.col("request_id").alias("event_id"), "ad_id",
        F.col("request_date").alias("event_time"), format_time("request_date").alias("raw_time"))
    return visits.unionByName(phones).orderBy(F.col("event_time").asc_nulls_last(),
                                              "source", "event_id")


def ad_click_profile(cat: Catalog) -> DataFrame:
    """Per-ad profile, the ad-side counterpart of the user profile: impressions
    of any object type, labelled contextual impressions, clicks, click rate,
    page views and phone requests of every ad in the ads table.

    Each log is reduced to distinct events, then counted per ad with a
    partial-then-final aggregate, so an ad holding a large share of the
    impressions is combined map-side; the per-ad counts (one row per ad) are
    then left-joined onto the ads.
    """
    imps = distinct_events(cat.impressions.select("imp_id", "ad_id", "object_type", "is_click"),
                           "imp_id")
    labelled = (F.col("object_type") == 3) & F.col("is_click").isNotNull()
    per_ad = imps.groupBy("ad_id").agg(
        F.count(F.lit(1)).alias("num_impressions"),
        F.count_if(labelled).alias("num_contextual"),
        F.count_if(labelled & (F.col("is_click") == 1)).alias("num_clicks"))
    views = (distinct_events(cat.visits.select("visit_id", "ad_id"), "visit_id")
             .groupBy("ad_id").agg(F.count(F.lit(1)).alias("num_views")))
    phones = (distinct_events(cat.phone_requests.select("request_id", "ad_id"), "request_id")
              .groupBy("ad_id").agg(F.count(F.lit(1)).alias("num_phone_requests")))
    out = (cat.ads.select("ad_id", "category_id", "is_context")
           .join(per_ad, "ad_id", "left").join(views, "ad_id", "left")
           .join(phones, "ad_id", "left"))
    zero = F.lit(0).cast("long")
    return out.select(
        "ad_id", "category_id", "is_context",
        F.coalesce("num_impressions", zero).alias("num_impressions"),
        F.coalesce("num_contextual", zero).alias("num_contextual"),
        F.coalesce("num_clicks", zero).alias("num_clicks"),
        F.try_divide(F.col("num_clicks"), F.col("num_contextual")).alias("ctr"),
        F.coalesce("num_views", zero).alias("num_views"),
        F.coalesce("num_phone_requests", zero).alias("num_phone_requests"))


def audience(cat: Catalog) -> DataFrame:
    """Clicks, page views and phone requests of each user per parent category of the ads.

    Events without a user, or whose search, ad, category or parent category is
    unknown, are left out. Each log is counted per user and ad first, so a
    popular ad or a very active user adds few rows to the joins.
    """
    clicks = (distinct_events(cat.impressions.where(F.col("is_click") == 1), "imp_id").select("search_id", "ad_id")
              .join(cat.searches.select("search_id", "user_id"), "search_id"))
    logs = {"clicks": clicks, "views": distinct_events(cat.visits, "visit_id"),
            "phone_requests": distinct_events(cat.phone_requests, "request_id")}
    zero = F.lit(0).cast("long")
    events = reduce(DataFrame.unionByName, [
        log.where(F.col("user_id").isNotNull()).groupBy("user_id", "ad_id").agg(F.count(F.lit(1)).alias("n"))
        .select("user_id", "ad_id", *[(F.col("n") if c == kind else zero).alias(c) for c in logs])
        for kind, log in logs.items()])
    parents = cat.ads.select("ad_id", "category_id").join(
        cat.categories.where(F.col("parent_category_id").isNotNull()), "category_id")
    return (events.join(parents.select("ad_id", "parent_category_id"), "ad_id")
            .groupBy("parent_category_id", "user_id").agg(*[F.sum(c).alias(c) for c in logs]))


MEASURES = ("num_contextual", "num_clicks", "num_views", "num_phone_requests")


def activity_measures(cat: Catalog) -> DataFrame:
    """Every user with the numbers of labelled contextual impressions, clicks,
    page views and phone requests, 0 where there are none.

    All logs are added up in one aggregate, so each is shuffled once at most.
    """
    shown = labelled_contextual(cat.impressions).select("search_id", "is_click").join(
        cat.searches.select("search_id", "user_id"), "search_id")
    one, zero = F.lit(1).cast("long"), F.lit(0).cast("long")
    logs = [(cat.users, {}), (distinct_events(cat.visits, "visit_id"), {"num_views": one}),
            (distinct_events(cat.phone_requests, "request_id"), {"num_phone_requests": one}),
            (shown, {"num_contextual": one, "num_clicks": F.col("is_click").cast("long")})]
    events = reduce(DataFrame.unionByName, [
        log.select("user_id", F.lit(log is cat.users).alias("known"), *[counts.get(m, zero).alias(m) for m in MEASURES])
        for log, counts in logs])
    return (events.where(F.col("user_id").isNotNull()).groupBy("user_id")
            .agg(F.max("known").alias("known"), *[F.sum(m).alias(m) for m in MEASURES]).where("known").drop("known"))


def user_sessions(cat: Catalog, pause_minutes: int = 30) -> DataFrame:
    """Each user's searches, page views and phone requests in sessions, with the clicks of the searches."""
    clicks = clicked_contextual(cat.impressions).groupBy("search_id").agg(F.count(F.lit(1)).alias("clicks"))
    searches = cat.searches.select("search_id", "user_id", F.col("search_date").alias("time")).join(clicks, "search_id", "left")
    views = distinct_visits(cat).select("user_id", F.col("view_time").alias("time"))
    requests = distinct_events(cat.phone_requests, "request_id").select("user_id", F.col("request_date").alias("time"))
    counts = ("searches", "views", "phone_requests", "clicks")
    one, zero = F.lit(1).cast("long"), F.lit(0).cast("long")
    events = reduce(DataFrame.unionByName, [
        log.select("user_id", "time", *[own.get(c, zero).alias(c) for c in counts]) for log, own in (
            (searches, {"searches": one, "clicks": F.coalesce("clicks", zero)}), (views, {"views": one}),
            (requests, {"phone_requests": one}))])
    ensure_checkpoint_dir(cat.spark)
    with shuffles_for(cat.spark, sum(log.count() for log in (cat.searches, cat.visits, cat.phone_requests))):
        return sessions(events, "user_id", "time", counts, pause_minutes).checkpoint()


def search_terms(cat: Catalog) -> DataFrame:
    """How often each text was searched, by how many users, and the clicks on the ads shown with it.

    Case and white space don't tell terms apart. Impressions are counted per
    search first, and users as distinct pairs, so a popular term is combined
    before the shuffle.
    """
    text = F.btrim(F.regexp_replace(F.lower("search_query"), r"\s+", " "))
    searches = cat.searches.select("search_id", "user_id", text.alias("term")).where(F.col("term") != "")
    shown = labelled_contextual(cat.impressions).groupBy("search_id").agg(
        F.count(F.lit(1)).alias("impressions"), F.count_if(F.col("is_click") == 1).alias("clicks"))
    per_user = searches.join(shown, "search_id", "left").groupBy("term", "user_id").agg(
        F.count(F.lit(1)).alias("searches"), F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"))
    zero = F.lit(0).cast("long")
    return per_user.groupBy("term").agg(
        F.sum("searches").alias("searches"), F.count("user_id").alias("users"),
        F.coalesce(F.sum("impressions"), zero).alias("impressions"), F.coalesce(F.sum("clicks"), zero).alias("clicks"),
        F.try_divide(F.sum("clicks"), F.sum("impressions")).alias("ctr"))
