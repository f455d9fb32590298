"""Feature rows for the click models, on the training and the scoring side.

Both sides come from one function each, so training and scoring can never
drift apart: one feature list, missing values filled the same way, factor
levels learned once from the training rows and applied to both sides.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickspark.functions.numeric import fill_missing, is_missing, nan_to_null
from clickspark.operators.activity import with_activity_counts
from clickspark.operators.history import counts_before
from clickspark.operators.joins import distinct_visits, labelled_contextual, scoring_join, training_join
from clickspark.operators.relational import distinct_events
from clickspark.session import ensure_checkpoint_dir, shuffles_for
from clickspark.sources.tables import Catalog

ACTIVITY_FEATURES = ("position", "price", "hist_ctr", "location_id", "search_category_id",
                     "num_phone_requests", "num_views")
FACTORS = ("position", "category_id", "search_category_id")
LEVEL_COLUMNS = {"position": "position_level", "category_id": "category_level",
                 "search_category_id": "search_category_level"}
#: The user's history up to a search.
PRIOR_COUNTS = ("prior_views", "prior_ad_views", "prior_phone_requests", "prior_impressions", "prior_clicks")
FILL = -1


def _sides(cat: Catalog) -> tuple[DataFrame, DataFrame]:
    train = training_join(cat).select(
        F.lit("train").alias("side"), F.col("imp_id").alias("row_id"), "is_click", "user_id",
        "ad_id", "search_date", "position", "price", "hist_ctr", "location_id", "category_id", "search_category_id")
    score = scoring_join(cat).select(
        F.lit("score").alias("side"), F.col("test_id").alias("row_id"),
        F.lit(None).cast("int").alias("is_click"), "user_id", "ad_id", "search_date", "position", "price", "hist_ctr",
        "location_id", "category_id", "search_category_id")
    return train, score


def features_activity(cat: Catalog) -> DataFrame:
    """Seven activity features per training and scoring row; NULL stays NULL.

    The user's counts cover the whole log span, including later times.
    """
    train, score = _sides(cat)
    rows = with_activity_counts(train.unionByName(score), cat)
    return rows.select("side", "row_id", "is_click", "position",
                       nan_to_null("price").alias("price"), "hist_ctr", "location_id",
                       "search_category_id", "num_phone_requests", "num_views")


def complete_training_rows(cat: Catalog) -> DataFrame:
    """The training rows of ``features_activity`` that have a label and all seven features.

    Rows that lack something are dropped from each table before the joins, and
    the user's counts are joined to the searches, which are fewer than the
    impressions.
    """
    def complete(rows: DataFrame, *columns: str) -> DataFrame:
        return rows.where(reduce(Column.__and__, [~is_missing(c) for c in columns]))

    impressions = complete(cat.impressions, "is_click", "position", "hist_ctr")
    searches = complete(with_activity_counts(cat.searches, cat), "category_id", "num_phone_requests", "num_views")
    return complete(training_join(cat, impressions, searches), "price", "location_id").select(
        F.col("imp_id").alias("row_id"), "is_click", *ACTIVITY_FEATURES)


def features_before_search(cat: Catalog) -> DataFrame:
    """Training and scoring rows with the user's history before the row's search, written to the shared folder."""
    ensure_checkpoint_dir(cat.spark)
    logs = (cat.impressions, cat.scoring_impressions, cat.searches, cat.visits, cat.phone_requests)
    with shuffles_for(cat.spark, sum(log.count() for log in logs)):
        return _before_search(cat).checkpoint()


def _before_search(cat: Catalog) -> DataFrame:
    """Training and scoring rows with the user's history before the row's search.

    Events at or after the search never count, so the features are what a
    running system would have known. Counts are NULL without a user.
    """
    train, score = _sides(cat)
    rows = train.unionByName(score).select(
        "side", "row_id", "user_id", "ad_id", "search_date", "is_click", "position",
        nan_to_null("price").alias("price"), "hist_ctr").checkpoint()
    visits = distinct_visits(cat).select("user_id", "ad_id", F.col("view_time").alias("search_date"))
    phones = distinct_events(cat.phone_requests, "request_id").select(
        "user_id", F.col("request_date").alias("search_date"))
    shown = (labelled_contextual(cat.impressions).select("search_id", "is_click")
             .join(cat.searches.select("search_id", "search_date", "user_id"), "search_id"))
    one, zero = F.lit(1).cast("long"), F.lit(0).cast("long")

    def counted(log: DataFrame, **counts) -> DataFrame:
        names = [c for c in PRIOR_COUNTS if c != "prior_ad_views"]
        return log.select("user_id", "search_date", *[counts.get(c, zero).alias(c) for c in names])

    events = (counted(visits, prior_views=one).unionByName(counted(phones, prior_phone_requests=one))
              .unionByName(counted(shown, prior_impressions=one, prior_clicks=F.col("is_click").cast("long"))))
    user_counts = counts_before(rows, events, ["user_id"], "search_date",
                                [c for c in PRIOR_COUNTS if c != "prior_ad_views"])
    ad_counts = counts_before(rows, visits.withColumn("prior_ad_views", one), ["user_id", "ad_id"],
                              "search_date", ["prior_ad_views"])
    return (rows.join(user_counts, ["user_id", "search_date"], "left")
            .join(ad_counts, ["user_id", "ad_id", "search_date"], "left")
            .select("side", "row_id", "search_date", "is_click", "position", "price", "hist_ctr", *PRIOR_COUNTS))


def fill_categorical(rows: DataFrame) -> DataFrame:
    """-1 for NULL or NaN in the five categorical-model features; other columns kept."""
    filled = {
        "position": fill_missing("position", FILL).cast("int"),
        "price": fill_missing("price", float(FILL)),
        "hist_ctr": fill_missing("hist_ctr", float(FILL)),
        "category_id": fill_missing("category_id", FILL).cast("int"),
        "search_category_id": fill_missing("search_category_id", FILL).cast("int"),
    }
    return rows.select(*[filled[c].alias(c) if c in filled else F.col(c) for c in rows.columns])


def _filled(rows: DataFrame) -> DataFrame:
    return fill_categorical(rows.select(
        "side", "row_id", "is_click", "position", "price", "hist_ctr", "category_id",
        "search_category_id"))


def filled_sides(cat: Catalog) -> DataFrame:
    """Both sides with -1 for NULL or NaN in the five categorical-model features."""
    train, score = _sides(cat)
    return _filled(train.unionByName(score))


def filled_training_rows(cat: Catalog) -> DataFrame:
    return _filled(_sides(cat)[0])


def filled_scoring_rows(cat: Catalog) -> DataFrame:
    """The scoring side alone: a saved model needs no training rows to score it."""
    return _filled(_sides(cat)[1])


def factor_levels(train: DataFrame, factors=FACTORS) -> DataFrame:
    """(column_name, level, level_index, rows): each factor's distinct training
    values ranked in ascending numeric order (-1 first, 2 before 10).

    The table has one row per distinct value, so it is small, and the ranking
    window is partitioned by factor.
    """
    long = reduce(DataFrame.unionByName, [
        train.select(F.lit(f).alias("column_name"), F.col(f).cast("int").alias("level"))
        for f in factors])
    counts = long.groupBy("column_name", "level").agg(F.count(F.lit(1)).alias("rows"))
    rank = F.row_number().over(Window.partitionBy("column_name").orderBy("level")) - 1
    return counts.select("column_name", "level", rank.cast("int").alias("level_index"), "rows")


def collect_levels(levels: DataFrame) -> dict[str, list[int]]:
    """Ordered training levels of each factor, read from the (small) level table.

    The table has one row per distinct factor value, bounded by the category
    and position dimensions, never by the number of impressions.
    """
    out: dict[str, list[int]] = {}
    for row in levels.orderBy("column_name", "level_index").collect():
        out.setdefault(row["column_name"], []).append(row["level"])
    return out


def level_index(column: str, ordered_levels: list[int]):
    """Level index of a filled value; a value unseen in training gets the level count."""
    pairs = []
    for idx, value in enumerate(ordered_levels):
        pairs += [F.lit(int(value)), F.lit(idx)]
    if not pairs:
        return F.lit(0)
    lookup = F.create_map(*pairs)
    return F.coalesce(F.try_element_at(lookup, F.col(column)), F.lit(len(ordered_levels)))


def apply_levels(rows: DataFrame, ordered: dict[str, list[int]], factors=FACTORS) -> DataFrame:
    """Add each factor's level index column (a map lookup inside the projection)."""
    return rows.select("*", *[level_index(f, ordered.get(f, [])).cast("int")
                              .alias(LEVEL_COLUMNS.get(f, f"{f}_level")) for f in factors])


def features_categorical(cat: Catalog) -> tuple[DataFrame, DataFrame]:
    """Filled feature rows of both sides with their level indexes, and the level table.

    The joined rows are written once to the shared folder: learning the levels
    reads them and so does the caller. A later call joins the tables anew.
    """
    ensure_checkpoint_dir(cat.spark)
    rows = filled_sides(cat).checkpoint()
    levels = factor_levels(rows.where(F.col("side") == "train"))
    out = apply_levels(rows, collect_levels(levels))
    return out.select("side", "row_id", "is_click", "position", "price", "hist_ctr",
                      "category_id", "search_category_id", "position_level", "category_level",
                      "search_category_level"), levels


def design_matrix(train: DataFrame, numeric=("hist_ctr", "price"),
                  factors=("position", "search_category_id")) -> DataFrame:
    """Long-form design matrix: (row_id, term, value) for non-zero values.

    Numeric terms carry their value; each factor gives a term 'name=L' for every
    level L above its lowest (the baseline), valued 1 on rows of that level.
    No intercept term.
    """
    entries = [F.struct(F.lit(c).alias("term"), F.col(c).cast("double").alias("value"))
               for c in numeric]
    for f in factors:
        level_col = LEVEL_COLUMNS.get(f, f"{f}_level")
        entries.append(F.struct(F.concat(F.lit(f + "="), F.col(f).cast("string")).alias("term"),
                                F.when(F.col(level_col) > 0, 1.0).otherwise(0.0).alias("value")))
    return (train.select("row_id", F.explode(F.array(*entries)).alias("e"))
            .select("row_id", "e.term", "e.value").where(F.col("value") != 0))
