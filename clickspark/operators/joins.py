"""The joined row sets every click job starts from.

All joins are equi-joins. Filters on the fact table are written before the
joins so that they reach the parquet scan, and repeated impressions are
removed after filtering (copies are identical, so filtering first is exact
and shuffles far fewer rows). Join strategies are left to the planner: the
small dimensions (categories, locations) fall under the broadcast size
threshold, and adaptive execution splits the partitions of hot ads and
users in sort-merge joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickspark.functions.dates import integer_parts, padded_parts, parse_view_time
from clickspark.operators.relational import distinct_events
from clickspark.sources.tables import Catalog

CONTEXTUAL = 3


def contextual(impressions: DataFrame) -> DataFrame:
    """Contextual impressions (object type 3)."""
    return impressions.where(F.col("object_type") == CONTEXTUAL)


def clicked_contextual(impressions: DataFrame) -> DataFrame:
    """Distinct clicked contextual impressions."""
    rows = impressions.where((F.col("object_type") == CONTEXTUAL) & (F.col("is_click") == 1))
    return distinct_events(rows, "imp_id")


def labelled_contextual(impressions: DataFrame) -> DataFrame:
    """Distinct contextual impressions that carry a click label."""
    rows = impressions.where((F.col("object_type") == CONTEXTUAL) & F.col("is_click").isNotNull())
    return distinct_events(rows, "imp_id")


def category_position_rows(cat: Catalog) -> DataFrame:
    """Clicked contextual impressions with their ad's category and its parent.

    Rows whose ad is unknown or whose ad category is not in the category
    table drop (inner joins).
    """
    imps = clicked_contextual(cat.impressions).select("imp_id", "ad_id", "position", "is_click")
    ads = cat.ads.select("ad_id", "category_id")
    cats = cat.categories.select("category_id", "parent_category_id")
    return (imps.join(ads, "ad_id").join(cats, "category_id")
            .select("imp_id", "ad_id", "category_id", "is_click", "position", "parent_category_id"))


def category_position_counts(cat: Catalog) -> DataFrame:
    """The rows of ``category_position_rows`` counted per (ad, position): ad,
    ad category, position, parent category and ``clicks``.

    The clicks are counted before the ad and category joins (a partial
    aggregate, combined map-side), so an ad holding a large share of the
    clicks adds at most one row per position to the joins.
    """
    imps = (clicked_contextual(cat.impressions).groupBy("ad_id", "position")
            .agg(F.count(F.lit(1)).alias("clicks")))
    ads = cat.ads.select("ad_id", "category_id")
    cats = cat.categories.select("category_id", "parent_category_id")
    return (imps.join(ads, "ad_id").join(cats, "category_id")
            .select("ad_id", "category_id", "position", "parent_category_id", "clicks"))


def distinct_visits(cat: Catalog) -> DataFrame:
    """Page views once per visit id, with the parsed view time."""
    return (distinct_events(cat.visits, "visit_id")
            .withColumn("view_time", parse_view_time("view_date")))


def clicked_search_rows(cat: Catalog) -> DataFrame:
    """Distinct clicked impressions (any object type) with their search."""
    imps = distinct_events(cat.impressions.where(F.col("is_click") == 1), "imp_id")
    searches = cat.searches.select("search_id", "user_id", "is_user_logged_on",
                                   F.col("location_id").alias("search_location_id"),
                                   F.col("category_id").alias("search_category_id"))
    return imps.join(searches, "search_id")


def region_clicks(cat: Catalog) -> DataFrame:
    """Clicked impressions whose search location and category are known: region,
    logon flag, parent category of the search and the searching user."""
    rows = clicked_search_rows(cat)
    locs = cat.locations.select(F.col("location_id").alias("search_location_id"), "region_id")
    cats = cat.categories.select(F.col("category_id").alias("search_category_id"),
                                 "parent_category_id")
    return (rows.join(locs, "search_location_id").join(cats, "search_category_id")
            .select("imp_id", "search_id", "user_id", "region_id", "is_user_logged_on",
                    "is_click", "parent_category_id"))


def region_time_pairs(cat: Catalog) -> DataFrame:
    """Every (clicked impression, visit of the searching user) pair with date parts.

    The fan-out is the result itself: each click repeats once per visit of
    its user. NULL users never match.
    """
    clicks = region_clicks(cat).where(F.col("user_id").isNotNull())
    visits = distinct_visits(cat).where(F.col("user_id").isNotNull())
    pairs = clicks.join(visits.select("visit_id", "user_id", "view_date", "view_time"), "user_id")
    return pairs.select("imp_id", "visit_id", "region_id", "is_user_logged_on", "is_click",
                        "parent_category_id", "search_id", "view_date",
                        *padded_parts("view_time"))


def user_agent_clicks(cat: Catalog) -> DataFrame:
    """Clicked impressions with search parent category, the user's agent codes,
    and the ad's category and parent (NULL when the ad or category is unknown)."""
    rows = clicked_search_rows(cat).where(F.col("user_id").isNotNull())
    cats = cat.categories.select(F.col("category_id").alias("search_category_id"),
                                 "parent_category_id")
    users = cat.users.select("user_id", "user_agent_family_id", "user_device_id",
                             "user_agent_os_id")
    ads = cat.ads.select("ad_id", F.col("category_id").alias("ad_category_id"))
    ad_cats = cat.categories.select(F.col("category_id").alias("ad_category_id"),
                                    F.col("parent_category_id").alias("ad_parent_category_id"))
    return (rows.join(cats, "search_category_id").join(users, "user_id")
            .join(ads, "ad_id", "left").join(ad_cats, "ad_category_id", "left")
            .select("imp_id", "user_id", "parent_category_id", "is_click",
                    "user_agent_family_id", "user_device_id", "user_agent_os_id",
                    "position", "ad_category_id", "ad_parent_category_id"))


def user_agent_pairs(cat: Catalog) -> DataFrame:
    """Every (clicked impression, visit of its user) pair of the user-agent extract."""
    clicks = user_agent_clicks(cat)
    visits = distinct_visits(cat).where(F.col("user_id").isNotNull())
    pairs = clicks.join(visits.select("visit_id", "user_id", "view_time"), "user_id")
    return pairs.select("imp_id", "visit_id", "user_id", "parent_category_id", "is_click",
                        "user_agent_family_id", "user_device_id", "user_agent_os_id",
                        "view_time", *integer_parts("view_time"),
                        "position", "ad_category_id", "ad_parent_category_id")


def training_join(cat: Catalog, impressions: DataFrame | None = None, searches: DataFrame | None = None) -> DataFrame:
    """Distinct impressions with their search, an existing user and a contextual ad.

    The users table only tests existence (a semi-join adds no column and,
    with unique user ids, never repeats a row). ``impressions`` and
    ``searches`` may be given as a part of their tables; columns added to the
    searches are then in the result too.
    """
    imps = distinct_events(cat.impressions if impressions is None else impressions, "imp_id")
    searches = cat.searches if searches is None else searches
    added = [c for c in searches.columns if c not in cat.searches.columns]
    searches = searches.select("search_id", "search_date", "user_id",
                               F.col("category_id").alias("search_category_id"), *added)
    ads = (cat.ads.where(F.col("is_context") == 1)
           .select("ad_id", "price", "location_id", "category_id"))
    users = cat.users.select("user_id")
    return (imps.join(searches, "search_id").join(users, "user_id", "left_semi")
            .join(ads, "ad_id")
            .select("imp_id", "search_id", "ad_id", "position", "object_type", "hist_ctr",
                    "is_click", "search_date", "user_id", "search_category_id", "price",
                    "location_id", "category_id", *added))


def scoring_join(cat: Catalog) -> DataFrame:
    """Unlabelled impressions with their search and a contextual ad (no users check)."""
    searches = cat.searches.select("search_id", "search_date", "user_id",
                                   F.col("category_id").alias("search_category_id"))
    ads = (cat.ads.where(F.col("is_context") == 1)
           .select("ad_id", "price", "location_id", "category_id"))
    return (cat.scoring_impressions.join(searches, "search_id").join(ads, "ad_id")
            .select("test_id", "position", "hist_ctr", "price", "location_id", "category_id",
                    "user_id", "search_category_id", "search_date", "ad_id"))


def clicks_wide(cat: Catalog) -> DataFrame:
    """Clicked impressions with every column of their search, user and ad."""
    imps = distinct_events(cat.impressions.where(F.col("is_click") == 1), "imp_id")
    searches = cat.searches.select("search_id", "search_date", "user_id", "is_user_logged_on",
                                   F.col("location_id").alias("search_location_id"),
                                   F.col("category_id").alias("search_category_id"),
                                   "search_query")
    users = cat.users
    ads = cat.ads.select("ad_id", F.col("category_id").alias("ad_category_id"),
                         F.col("location_id").alias("ad_location_id"), "price", "is_context",
                         "title", "params")
    return (imps.join(searches, "search_id").join(users, "user_id").join(ads, "ad_id")
            .select("imp_id", "search_id", "ad_id", "position", "object_type", "hist_ctr",
                    "is_click", "search_date", "user_id", "is_user_logged_on",
                    "search_location_id", "search_category_id", "search_query",
                    "user_agent_family_id", "user_agent_os_id", "user_device_id",
                    "ad_category_id", "ad_location_id", "price", "is_context", "title", "params"))
