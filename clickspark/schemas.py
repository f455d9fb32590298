"""Declared schemas of the nine input tables.

Reading with a declared schema (instead of trusting the file footer) pins
the column types the jobs rely on and lets Spark prune columns at the scan.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, I, D, S, TS = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


IMPRESSIONS = _schema(("imp_id", L), ("search_id", L), ("ad_id", L), ("position", I),
                      ("object_type", I), ("hist_ctr", D), ("is_click", I))
SCORING_IMPRESSIONS = _schema(("test_id", L), ("search_id", L), ("ad_id", L), ("position", I),
                              ("object_type", I), ("hist_ctr", D))
SEARCHES = _schema(("search_id", L), ("search_date", TS), ("user_id", L), ("is_user_logged_on", I),
                   ("location_id", I), ("category_id", I), ("search_query", S))
ADS = _schema(("ad_id", L), ("category_id", I), ("location_id", I), ("price", D),
              ("is_context", I), ("title", S), ("params", S))
USERS = _schema(("user_id", L), ("user_agent_family_id", I), ("user_agent_os_id", I),
                ("user_device_id", I))
CATEGORIES = _schema(("category_id", I), ("parent_category_id", I))
LOCATIONS = _schema(("location_id", I), ("region_id", I))
VISITS = _schema(("visit_id", L), ("user_id", L), ("ad_id", L), ("view_date", S))
PHONE_REQUESTS = _schema(("request_id", L), ("user_id", L), ("ad_id", L), ("request_date", TS))

SCHEMAS: dict[str, T.StructType] = {
    "impressions": IMPRESSIONS,
    "scoring_impressions": SCORING_IMPRESSIONS,
    "searches": SEARCHES,
    "ads": ADS,
    "users": USERS,
    "categories": CATEGORIES,
    "locations": LOCATIONS,
    "visits": VISITS,
    "phone_requests": PHONE_REQUESTS,
}

# Event key of each table whose repeated rows are exact copies of one another.
EVENT_KEYS = {"impressions": "imp_id", "visits": "visit_id", "phone_requests": "request_id"}

TABLE_NAMES = tuple(SCHEMAS)
