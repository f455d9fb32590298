"""User activity jobs: counts per user, profiles and one user's history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickspark.operators import activity as A
from clickspark.sources.tables import Catalog


def phone_requests_per_user(spark: SparkSession, source_dir: str) -> DataFrame:
    """Phone requests per user, with a group for requests without a user."""
    return A.phone_requests_per_user(Catalog(spark, source_dir))


PHONE_REQUESTS_PER_USER_SQL = """
SELECT user_id, count(user_id)::BIGINT AS num_phone_requests
FROM (SELECT DISTINCT request_id, user_id FROM phone_requests) GROUP BY user_id"""


def views_per_user(spark: SparkSession, source_dir: str) -> DataFrame:
    """Page views per user, with a group for views without a user."""
    return A.views_per_user(Catalog(spark, source_dir))


VIEWS_PER_USER_SQL = """
SELECT user_id, count(user_id)::BIGINT AS num_views
FROM (SELECT DISTINCT visit_id, user_id FROM visits) GROUP BY user_id"""


def user_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every user with phone-request and page-view counts, NULL when inactive."""
    return A.user_activity(Catalog(spark, source_dir))


USER_ACTIVITY_SQL = """
WITH p AS (SELECT user_id, count(DISTINCT request_id)::BIGINT AS n FROM phone_requests
           WHERE user_id IS NOT NULL GROUP BY user_id),
v AS (SELECT user_id, count(DISTINCT visit_id)::BIGINT AS n FROM visits
      WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT u.user_id, p.n AS num_phone_requests, v.n AS num_views
FROM users u LEFT JOIN p ON u.user_id = p.user_id LEFT JOIN v ON u.user_id = v.user_id"""


def user_click_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-user targeting profile with the most clicked parent category."""
    return A.user_click_profile(Catalog(spark, source_dir))


USER_CLICK_PROFILE_SQL = """
WITH s AS (SELECT search_id, user_id, category_id FROM searches WHERE user_id IS NOT NULL),
ns AS (SELECT user_id, count(*) AS n FROM s GROUP BY user_id),
imps AS (SELECT DISTINCT imp_id, search_id, is_click FROM impressions WHERE object_type = 3),
r AS (SELECT s.user_id, s.category_id, i.is_click FROM imps i JOIN s ON i.search_id = s.search_id),
ni AS (SELECT user_id, count(is_click) AS nc, count(*) FILTER (WHERE is_click = 1) AS nk
       FROM r GROUP BY user_id),
pc AS (SELECT r.user_id, r.category_id, c.parent_category_id, count(*) AS clicks
       FROM r JOIN categories c ON r.category_id = c.category_id
       WHERE r.is_click = 1 AND c.parent_category_id IS NOT NULL GROUP BY ALL),
top AS (SELECT user_id, parent_category_id FROM (
          SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY clicks DESC, category_id) AS rk
          FROM pc) WHERE rk = 1),
v AS (SELECT user_id, count(DISTINCT visit_id) AS n FROM visits GROUP BY user_id),
p AS (SELECT user_id, count(DISTINCT request_id) AS n FROM phone_requests GROUP BY user_id)
SELECT u.user_id, coalesce(ns.n, 0)::BIGINT AS num_searches, coalesce(ni.nc, 0)::BIGINT AS num_contextual,
       coalesce(ni.nk, 0)::BIGINT AS num_clicks,
       CASE WHEN ni.nc > 0 THEN ni.nk::DOUBLE / ni.nc END AS ctr,
       coalesce(v.n, 0)::BIGINT AS num_views, coalesce(p.n, 0)::BIGINT AS num_phone_requests,
       top.parent_category_id AS top_parent_category_id
FROM users u LEFT JOIN ns ON u.user_id = ns.user_id LEFT JOIN ni ON u.user_id = ni.user_id
LEFT JOIN v ON u.user_id = v.user_id LEFT JOIN p ON u.user_id = p.user_id
LEFT JOIN top ON u.user_id = top.user_id"""


def user_history(spark: SparkSession, source_dir: str, user_id: int | None = None) -> DataFrame:
    """One user's raw page views and phone requests in time order. Without a
    user id, the most active user (most stored log rows) is inspected."""
    cat = Catalog(spark, source_dir)
    return A.user_history(cat, A.most_active_user(cat) if user_id is None else user_id)


USER_HISTORY_SQL = """
WITH logs AS (SELECT user_id FROM visits UNION ALL SELECT user_id FROM phone_requests),
top AS (SELECT user_id FROM logs WHERE user_id IS NOT NULL GROUP BY user_id
        ORDER BY count(*) DESC, user_id LIMIT 1)
SELECT 'visit' AS source, visit_id AS event_id, ad_id,
       CASE WHEN regexp_matches(substr(view_date, 1, 19),
                 '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN try_cast(substr(view_date, 1, 19) AS TIMESTAMP) END AS event_time,
       view_date AS raw_time
FROM visits WHERE user_id IN (SELECT user_id FROM top)
UNION ALL
SELECT 'phone_request', request_id, ad_id, request_date,
       strftime(request_date, '%Y-%m-%d %H:%M:%S')
FROM phone_requests WHERE user_id IN (SELECT user_id FROM top)"""


def ad_click_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-ad impressions, labelled contextual impressions, clicks, click rate,
    page views and phone requests for every ad: the ad-side targeting profile."""
    return A.ad_click_profile(Catalog(spark, source_dir))


AD_CLICK_PROFILE_SQL = """
WITH i AS (SELECT ad_id,
                  count(*) AS n,
                  count(*) FILTER (WHERE object_type = 3 AND is_click IS NOT NULL) AS nc,
                  count(*) FILTER (WHERE object_type = 3 AND is_click = 1) AS nk
           FROM (SELECT DISTINCT imp_id, ad_id, object_type, is_click FROM impressions)
           GROUP BY ad_id),
v AS (SELECT ad_id, count(DISTINCT visit_id) AS n FROM visits GROUP BY ad_id),
p AS (SELECT ad_id, count(DISTINCT request_id) AS n FROM phone_requests GROUP BY ad_id)
SELECT a.ad_id, a.category_id, a.is_context,
       coalesce(i.n, 0)::BIGINT AS num_impressions, coalesce(i.nc, 0)::BIGINT AS num_contextual,
       coalesce(i.nk, 0)::BIGINT AS num_clicks,
       CASE WHEN i.nc > 0 THEN i.nk::DOUBLE / i.nc END AS ctr,
       coalesce(v.n, 0)::BIGINT AS num_views, coalesce(p.n, 0)::BIGINT AS num_phone_requests
FROM ads a LEFT JOIN i ON a.ad_id = i.ad_id LEFT JOIN v ON a.ad_id = v.ad_id
LEFT JOIN p ON a.ad_id = p.ad_id"""


def user_sessions(spark: SparkSession, source_dir: str, pause_minutes: int = 30) -> DataFrame:
    """Each user's events in sessions that end with a pause of more than ``pause_minutes``."""
    return A.user_sessions(Catalog(spark, source_dir), pause_minutes)


USER_SESSIONS_SQL = """
WITH c AS (SELECT search_id, count(DISTINCT imp_id) AS n FROM impressions WHERE object_type = 3 AND is_click = 1 GROUP BY 1),
e AS (
  SELECT s.user_id, s.search_date AS t, 1 AS s, 0 AS v, 0 AS p, coalesce(c.n, 0) AS c FROM searches s LEFT JOIN c ON s.search_id = c.search_id
  UNION ALL
  SELECT user_id, CASE WHEN regexp_matches(substr(view_date, 1, 19), '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                       THEN try_cast(substr(view_date, 1, 19) AS TIMESTAMP) END, 0, 1, 0, 0
  FROM (SELECT DISTINCT visit_id, user_id, view_date FROM visits)
  UNION ALL SELECT user_id, request_date, 0, 0, 1, 0 FROM (SELECT DISTINCT request_id, user_id, request_date FROM phone_requests)),
o AS (SELECT *, t - lag(t) OVER (PARTITION BY user_id ORDER BY t) > INTERVAL 30 MINUTES AS pause FROM e
      WHERE user_id IS NOT NULL AND t IS NOT NULL),
n AS (SELECT *, sum(CASE WHEN pause THEN 1 ELSE 0 END) OVER (PARTITION BY user_id ORDER BY t) AS k FROM o)
SELECT user_id, min(t) AS session_start, max(t) AS session_end, sum(s)::BIGINT AS searches, sum(v)::BIGINT AS views,
       sum(p)::BIGINT AS phone_requests, sum(c)::BIGINT AS clicks FROM n GROUP BY user_id, k"""


def search_terms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Searches, users, impressions and clicks of each searched text."""
    return A.search_terms(Catalog(spark, source_dir))


SEARCH_TERMS_SQL = """
WITH s AS (SELECT search_id, user_id, trim(regexp_replace(lower(search_query), '\\s+', ' ', 'g')) AS term FROM searches),
i AS (SELECT DISTINCT imp_id, search_id, is_click FROM impressions WHERE object_type = 3 AND is_click IS NOT NULL)
SELECT term, count(DISTINCT s.search_id)::BIGINT AS searches, count(DISTINCT user_id)::BIGINT AS users,
       count(imp_id)::BIGINT AS impressions, count(*) FILTER (WHERE is_click = 1)::BIGINT AS clicks,
       CASE WHEN count(imp_id) > 0 THEN (count(*) FILTER (WHERE is_click = 1))::DOUBLE / count(imp_id) END AS ctr
FROM s LEFT JOIN i ON s.search_id = i.search_id WHERE term <> '' GROUP BY term"""
