"""Click reports: cells, rates, member lists, dashboard sheets and their lines.

Report-sized tables (cells of category and position, 24 hours) may use
windows without partitioning; everything before them is a partial-then-final
aggregate over the fact rows. Sheets over click-visit pairs never list the
pairs: visits are counted per user (and hour) first and the counts are
multiplied in, which gives identical sums.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickspark.functions.dates import parse_view_time
from clickspark.functions.members import filter_members, filter_params, member_predicate
from clickspark.operators.history import followed_by
from clickspark.operators.joins import (category_position_counts, clicked_contextual, distinct_visits,
                                        labelled_contextual, region_clicks, user_agent_clicks)
from clickspark.sources.tables import Catalog


def _all_rows():
    """A window over every row of a report-sized table."""
    return Window.partitionBy()


def category_position_cells(rows: DataFrame) -> DataFrame:
    """Clicks per (ad category, position); a NULL position is a cell of its own.
    ``rows`` are clicks, one per row, or click counts in a ``clicks`` column."""
    clicks = F.sum("clicks") if "clicks" in rows.columns else F.count(F.lit(1))
    return rows.groupBy("category_id", "position").agg(clicks.cast("long").alias("clicks"))


def with_mean_cell(cells: DataFrame) -> DataFrame:
    """Attach the unweighted mean of clicks over all cells (cells are report-sized)."""
    return cells.withColumn("mean_clicks", F.avg("clicks").over(_all_rows()))


def expected_clicks(cat: Catalog, category: int | None = None,
                    position: int | None = None) -> DataFrame:
    """Clicks of each (category, position) cell beside the mean of all cells.

    The mean is taken before the selection, so a chosen cell is compared with
    the mean over every cell.
    """
    cells = with_mean_cell(category_position_cells(category_position_counts(cat)))
    return (filter_params(cells, category_id=category, position=position)
            .select("category_id", "position", "clicks", "mean_clicks"))


def ctr_by_category_position(cat: Catalog) -> DataFrame:
    """Impressions, clicks and click rate of labelled contextual impressions per cell."""
    per_ad = (labelled_contextual(cat.impressions).groupBy("ad_id", "position")
              .agg(F.count(F.lit(1)).alias("impressions"),
                   F.count_if(F.col("is_click") == 1).alias("clicks")))
    rows = (per_ad.join(cat.ads.select("ad_id", "category_id"), "ad_id")
            .join(cat.categories.select("category_id"), "category_id"))
    return (rows.groupBy("category_id", "position")
            .agg(F.sum("impressions").cast("long").alias("impressions"),
                 F.sum("clicks").cast("long").alias("clicks"))
            .withColumn("ctr", F.col("clicks") / F.col("impressions")))


def click_ratio(rows: DataFrame) -> DataFrame:
    """Rows, clicks and clicks over rows (the actual row count, NULL when empty)."""
    return (rows.agg(F.count(F.lit(1)).alias("rows"),
                     F.count_if(F.col("is_click") == 1).alias("clicks"))
            .withColumn("click_ratio", F.try_divide(F.col("clicks"), F.col("rows"))))


def label_frequency(cat: Catalog) -> DataFrame:
    """Count of each non-NULL click label among distinct contextual impressions."""
    return (labelled_contextual(cat.impressions).groupBy("is_click")
            .agg(F.count(F.lit(1)).alias("rows")))


def frequency_table(df: DataFrame, column: str) -> DataFrame:
    """Count of each value of ``column``, leaving out missing values."""
    return df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("rows"))


def clicks_by_position(cat: Catalog, category_ids: Iterable | None = None,
                       parent_category_ids: Iterable | None = None) -> DataFrame:
    """Clicks per position of clicked contextual impressions under member filters."""
    rows = filter_members(category_position_counts(cat),
                          {"category_id": category_ids, "parent_category_id": parent_category_ids})
    return rows.groupBy("position").agg(F.sum("clicks").cast("long").alias("clicks"))


DIMENSIONS = ("category_id", "position", "parent_category_id")


def dimension_members(cat: Catalog, selections: Mapping[str, Iterable | None] | None = None) -> DataFrame:
    """Members each report filter offers, narrowed by the selections on the other filters."""
    rows = category_position_counts(cat).select(*DIMENSIONS)
    selections = selections or {}
    parts = []
    for dim in DIMENSIONS:
        others = {d: selections.get(d) for d in DIMENSIONS if d != dim}
        parts.append(filter_members(rows, others).select(
            F.lit(dim).alias("dimension"), F.col(dim).cast("long").alias("member")).distinct())
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def clicks_by_user_agent(cat: Catalog) -> DataFrame:
    """Impressions, clicks and click rate per browser, OS and device of the searching user.

    Impressions and clicks are counted per user before the users join, so a
    user behind a large share of the searches adds one row to it.
    """
    imps = labelled_contextual(cat.impressions).select("search_id", "is_click")
    per_user = (imps.join(cat.searches.select("search_id", "user_id"), "search_id")
                .groupBy("user_id")
                .agg(F.count(F.lit(1)).alias("impressions"),
                     F.count_if(F.col("is_click") == 1).alias("clicks")))
    rows = per_user.join(cat.users, "user_id")
    return (rows.groupBy("user_agent_family_id", "user_agent_os_id", "user_device_id")
            .agg(F.sum("impressions").cast("long").alias("impressions"),
                 F.sum("clicks").cast("long").alias("clicks"))
            .withColumn("ctr", F.col("clicks") / F.col("impressions")))


def visits_per_user_hour(cat: Catalog) -> DataFrame:
    """Distinct page views per (user, hour of view time); NULL hour for bad times."""
    return (distinct_visits(cat).where(F.col("user_id").isNotNull())
            .groupBy("user_id", F.hour("view_time").alias("hour"))
            .agg(F.count(F.lit(1)).alias("visits")))


DASHBOARD_FILTERS = {
    "browser": "user_agent_family_id",
    "os": "user_agent_os_id",
    "device": "user_device_id",
    "parent_category": "parent_category_id",
    "ad_category": "ad_category_id",
}


def dashboard_reports(cat: Catalog, browser=None, os=None, device=None, parent_category=None,
                      ad_category=None) -> DataFrame:
    """The three sheets of the user-variables dashboard over click-visit pairs.

    Shared filters (browser, OS, search parent category) apply to every
    sheet; device only to 'hour_category' and ad category only to 'position'.
    Each pair counts its click, so a sheet's clicks are sums of visit counts.

    Clicks are counted per user and sheet key first, then meet the visits per
    (user, hour) once, in one aggregate at the grain of every sheet key and
    sheet filter (bounded by the dimensions, not by the rows). Each sheet sums that table conditionally instead of
    filtering it, so the three sheets share its one shuffle; a sheet key
    appears when at least one of its rows passes the sheet's filter.
    """
    clicks = filter_members(user_agent_clicks(cat), {
        "user_agent_family_id": browser, "user_agent_os_id": os,
        "parent_category_id": parent_category})
    keys = ["position", "ad_category_id", "user_device_id", "parent_category_id"]
    per_user = clicks.groupBy("user_id", *keys).agg(F.sum("is_click").alias("n"))
    grain = per_user.join(visits_per_user_hour(cat), "user_id").groupBy(*keys, "hour").agg(
        F.sum(F.col("visits") * F.col("n")).alias("clicks"))

    def sheet(name: str, keys: list[str], keep) -> DataFrame:
        keep = F.lit(True) if keep is None else keep
        out = (grain.groupBy(*keys)
               .agg(F.sum(F.when(keep, F.col("clicks"))).alias("clicks"),
                    F.count_if(keep).alias("__kept"))
               .where(F.col("__kept") > 0))
        return out.select(F.lit(name).alias("sheet"),
                          *[F.col(k) if k in keys else F.lit(None).cast("int").alias(k)
                            for k in ("position", "hour", "parent_category_id")],
                          F.col("clicks").cast("long").alias("clicks"))

    return (sheet("position", ["position"], member_predicate("ad_category_id", ad_category))
            .unionByName(sheet("hour_category", ["hour", "parent_category_id"],
                               member_predicate("user_device_id", device)))
            .unionByName(sheet("hour", ["hour"], None)))


def clicks_by_hour(cat: Catalog, browser=None, os=None, parent_category=None) -> DataFrame:
    """Clicks per hour of view time over click-visit pairs (a count, not a rate)."""
    sheet = dashboard_reports(cat, browser=browser, os=os, parent_category=parent_category)
    return sheet.where(F.col("sheet") == "hour").select("hour", "clicks")


def reference_lines(marks: DataFrame, measure: str = "clicks",
                    bands: tuple[int, ...] = (60, 80)) -> DataFrame:
    """Average, minimum and maximum of a measure over all marks (one pane), and
    bands at fractions of the average (not percentiles)."""
    out = (marks.withColumn(f"avg_{measure}", F.avg(measure).over(_all_rows()))
           .withColumn(f"min_{measure}", F.min(measure).over(_all_rows()))
           .withColumn(f"max_{measure}", F.max(measure).over(_all_rows())))
    for pct in bands:
        out = out.withColumn(f"band_{pct}", F.col(f"avg_{measure}") * F.lit(pct / 100.0))
    return out


def hourly_reference_lines(cat: Catalog) -> DataFrame:
    marks = clicks_by_hour(cat).where(F.col("hour").isNotNull())
    return reference_lines(marks).select("hour", "clicks", "avg_clicks", "min_clicks",
                                         "max_clicks", "band_60", "band_80")


def stacked_totals(marks: DataFrame, x: str, series: str, measure: str) -> DataFrame:
    """Lower and upper edge of each series in a stacked area, series ascending, NULL last."""
    w = (Window.partitionBy(x).orderBy(F.col(series).asc_nulls_last())
         .rowsBetween(Window.unboundedPreceding, -1))
    return (marks.withColumn("lower", F.coalesce(F.sum(measure).over(w), F.lit(0)).cast("long"))
            .withColumn("upper", F.col("lower") + F.col(measure)))


def stacked_hourly_totals(cat: Catalog) -> DataFrame:
    marks = (dashboard_reports(cat).where((F.col("sheet") == "hour_category")
                                          & F.col("hour").isNotNull())
             .select("hour", "parent_category_id", "clicks"))
    return stacked_totals(marks, "hour", "parent_category_id", "clicks")


def histctr_bins(cat: Catalog, width: str = "0.01", origin: str = "0") -> DataFrame:
    """Calibration table: fixed-width bins of historical click rate.

    Bins are computed in decimals on the rate rounded to 6 places, so 0.29
    falls in bin 29 and 1 in bin 100, free of binary rounding.
    """
    w = F.lit(width).cast("decimal(20,10)")
    o = F.lit(origin).cast("decimal(20,10)")
    rows = (cat.impressions.where((F.col("object_type") == 3) & F.col("hist_ctr").isNotNull())
            .dropDuplicates(["imp_id"]))
    rate = F.round(F.col("hist_ctr"), 6).cast("decimal(20,6)")
    binned = rows.withColumn("bin", F.floor((rate - o) / w).cast("int"))
    return (binned.groupBy("bin")
            .agg(F.count(F.lit(1)).alias("impressions"),
                 F.count("is_click").alias("labelled"),
                 F.count_if(F.col("is_click") == 1).alias("clicks"))
            .select("bin", (o + F.col("bin").cast("decimal(20,0)") * w).cast("double").alias("bin_start"),
                    "impressions", "labelled", "clicks",
                    F.try_divide(F.col("clicks"), F.col("labelled")).alias("click_rate")))


def bin_measure(df: DataFrame, column: str, size: float = 1.0, peg: float = 0.0) -> DataFrame:
    """Fixed-width bins of any numeric column with their row counts."""
    b = (F.floor((F.col(column) - F.lit(peg)) / F.lit(size)) * F.lit(size) + F.lit(peg))
    return df.groupBy(b.alias(f"{column}_bin")).agg(F.count(F.lit(1)).alias("rows"))


def region_time_hourly(cat: Catalog) -> DataFrame:
    """Click-visit pairs and distinct clicks per (region, view hour), without listing pairs.

    Clicks are counted per (user, region) before they meet the visits per
    (user, hour), so a user with a large share of the clicks adds a few rows
    to the join, not one per click.
    """
    clicks = (region_clicks(cat).where(F.col("user_id").isNotNull())
              .groupBy("user_id", "region_id").agg(F.count(F.lit(1)).alias("n")))
    per_hour = visits_per_user_hour(cat)
    return (clicks.join(per_hour, "user_id")
            .groupBy("region_id", "hour")
            .agg(F.sum(F.col("n") * F.col("visits")).alias("pairs"),
                 F.sum("n").alias("clicks")))


def clicks_by_region_hour_rate(cat: Catalog) -> DataFrame:
    """Labelled contextual impressions, clicks and click rate per region of the
    search location and hour of the search time.

    The rate is over impressions, not over visits, so it complements the
    click-visit pair counts of ``region_time_hourly``. Impressions whose search
    or search location is unknown drop (inner joins); the location table is
    small and joins by broadcast under the planner's size check.
    """
    imps = labelled_contextual(cat.impressions).select("search_id", "is_click")
    searches = cat.searches.select("search_id", "location_id",
                                   F.hour("search_date").alias("hour"))
    rows = imps.join(searches, "search_id").join(
        cat.locations.select("location_id", "region_id"), "location_id")
    return (rows.groupBy("region_id", "hour")
            .agg(F.count(F.lit(1)).alias("impressions"),
                 F.count_if(F.col("is_click") == 1).alias("clicks"))
            .withColumn("ctr", F.col("clicks") / F.col("impressions")))


def click_outcomes(cat: Catalog) -> DataFrame:
    """Per ad category: clicks, and how many of them the user followed by a view
    of the ad or by a request for the seller's phone, at or after the search.

    Only the latest view and request of each user and ad are kept, so a click
    finds out by one join on equal keys whether anything came later. Clicks are
    counted per ad before they meet the ads.
    """
    searches = cat.searches.where(F.col("user_id").isNotNull()).select("search_id", "search_date", "user_id")
    clicks = clicked_contextual(cat.impressions).select("search_id", "ad_id").join(searches, "search_id")
    views = cat.visits.select("user_id", "ad_id", parse_view_time("view_date").alias("view_time"))
    clicks = followed_by(clicks, views, ["user_id", "ad_id"], "search_date", "view_time", "viewed")
    clicks = followed_by(clicks, cat.phone_requests, ["user_id", "ad_id"], "search_date", "request_date", "requested")
    per_ad = clicks.groupBy("ad_id").agg(
        F.count(F.lit(1)).alias("clicks"), F.count_if("viewed").alias("viewed_clicks"),
        F.count_if("requested").alias("requested_clicks"))
    counts = ("clicks", "viewed_clicks", "requested_clicks")
    return (per_ad.join(cat.ads.select("ad_id", "category_id"), "ad_id").groupBy("category_id")
            .agg(*[F.sum(c).alias(c) for c in counts])
            .withColumn("request_rate", F.col("requested_clicks") / F.col("clicks")))
