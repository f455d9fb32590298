"""Model jobs: feature tables, logistic models, forests, trees, experiments and scoring.

Seeds are fixed, so every sample, split and model is reproducible. Frames
that several fits read are checkpointed to the shared folder (their lineage
holds joins and shuffles) and cached for the iterations of the fits.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickspark.operators import features as FE
from clickspark.operators import metrics as M
from clickspark.operators import models as MD
from clickspark.operators import sampling as S
from clickspark.operators.growing import Forest, Plan
from clickspark.operators.reports import click_ratio
from clickspark.operators.trees import pruning_table
from clickspark.plans.evaluation import log_stratification
from clickspark.session import ensure_checkpoint_dir, join_path, run_folder, shuffles_for
from clickspark.sources.csv import write_predictions_csv
from clickspark.sources.tables import Catalog

log = logging.getLogger(__name__)

SAMPLE_SEED = 101
SPLIT_SEED = 202
BOOTSTRAP_SEED = 303
BASIC_SAMPLE_SIZE = 1_000_000
FOREST_SAMPLE_SIZE = 500_000
BASIC_FEATURES = ["hist_ctr", "position"]
EXTENDED_NUMERIC = ["price", "hist_ctr"]
COST_GRID = (1.0, 5.0, 10.0)
COMPLEXITY_GRID = (0.001, 0.01, 0.1)
BOOTSTRAP_REPS = 25


def _stable(df: DataFrame) -> DataFrame:
    """Write the rows to the shared folder and go on from there."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


# ---------------------------------------------------------------- features

def features_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seven-feature training and scoring rows with the user's activity counts."""
    return FE.features_activity(Catalog(spark, source_dir))


FEATURES_ACTIVITY_SQL = """
WITH imps AS (SELECT DISTINCT * FROM impressions),
ads1 AS (SELECT * FROM ads WHERE is_context = 1),
p AS (SELECT user_id, count(DISTINCT request_id)::BIGINT AS n FROM phone_requests
      WHERE user_id IS NOT NULL GROUP BY user_id),
v AS (SELECT user_id, count(DISTINCT visit_id)::BIGINT AS n FROM visits
      WHERE user_id IS NOT NULL GROUP BY user_id),
rows AS (
  SELECT 'train' AS side, i.imp_id AS row_id, i.is_click, i.position, a.price, i.hist_ctr,
         a.location_id, s.category_id AS search_category_id, s.user_id
  FROM imps i JOIN searches s ON i.search_id = s.search_id JOIN ads1 a ON i.ad_id = a.ad_id
  WHERE s.user_id IN (SELECT user_id FROM users)
  UNION ALL
  SELECT 'score', t.test_id, NULL::INT, t.position, a.price, t.hist_ctr, a.location_id,
         s.category_id, s.user_id
  FROM scoring_impressions t JOIN searches s ON t.search_id = s.search_id
  JOIN ads1 a ON t.ad_id = a.ad_id)
SELECT side, row_id, is_click, position, CASE WHEN isnan(price) THEN NULL ELSE price END AS price,
       hist_ctr, location_id, search_category_id, p.n AS num_phone_requests, v.n AS num_views
FROM rows r LEFT JOIN p ON r.user_id = p.user_id LEFT JOIN v ON r.user_id = v.user_id"""


def features_categorical(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five filled features of both sides with level indexes learned from training rows."""
    rows, _ = FE.features_categorical(Catalog(spark, source_dir))
    return rows


_FILLED_SQL = """
WITH imps AS (SELECT DISTINCT * FROM impressions),
ads1 AS (SELECT * FROM ads WHERE is_context = 1),
raw AS (
  SELECT 'train' AS side, i.imp_id AS row_id, i.is_click, i.position, a.price, i.hist_ctr,
         a.category_id, s.category_id AS search_category_id
  FROM imps i JOIN searches s ON i.search_id = s.search_id JOIN ads1 a ON i.ad_id = a.ad_id
  WHERE s.user_id IN (SELECT user_id FROM users)
  UNION ALL
  SELECT 'score', t.test_id, NULL::INT, t.position, a.price, t.hist_ctr, a.category_id,
         s.category_id
  FROM scoring_impressions t JOIN searches s ON t.search_id = s.search_id
  JOIN ads1 a ON t.ad_id = a.ad_id),
f AS (SELECT side, row_id, is_click, coalesce(position, -1) AS position,
             CASE WHEN price IS NULL OR isnan(price) THEN -1.0 ELSE price END AS price,
             CASE WHEN hist_ctr IS NULL OR isnan(hist_ctr) THEN -1.0 ELSE hist_ctr END AS hist_ctr,
             coalesce(category_id, -1) AS category_id,
             coalesce(search_category_id, -1) AS search_category_id FROM raw),
lv AS (SELECT 'position' AS column_name, position AS level FROM f WHERE side = 'train'
       UNION ALL SELECT 'category_id', category_id FROM f WHERE side = 'train'
       UNION ALL SELECT 'search_category_id', search_category_id FROM f WHERE side = 'train'),
levels AS (SELECT column_name, level, (row_number() OVER (PARTITION BY column_name ORDER BY level) - 1)::INT
                  AS level_index, count AS rows
           FROM (SELECT column_name, level, count(*)::BIGINT AS count FROM lv GROUP BY ALL)),
sizes AS (SELECT column_name, count(*)::INT AS n FROM levels GROUP BY column_name)"""

FEATURES_CATEGORICAL_SQL = _FILLED_SQL + """
SELECT f.side, f.row_id, f.is_click, f.position, f.price, f.hist_ctr, f.category_id,
       f.search_category_id,
       coalesce(lp.level_index, (SELECT n FROM sizes WHERE column_name = 'position')) AS position_level,
       coalesce(lc.level_index, (SELECT n FROM sizes WHERE column_name = 'category_id')) AS category_level,
       coalesce(ls.level_index, (SELECT n FROM sizes WHERE column_name = 'search_category_id'))
         AS search_category_level
FROM f LEFT JOIN levels lp ON lp.column_name = 'position' AND lp.level = f.position
LEFT JOIN levels lc ON lc.column_name = 'category_id' AND lc.level = f.category_id
LEFT JOIN levels ls ON ls.column_name = 'search_category_id' AND ls.level = f.search_category_id"""


def encode_factor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Factor levels of position, ad category and search category from training rows."""
    rows = FE.filled_sides(Catalog(spark, source_dir))
    return FE.factor_levels(rows.where(F.col("side") == "train"))


ENCODE_FACTOR_SQL = _FILLED_SQL + """
SELECT column_name, level, level_index, rows FROM levels"""


def design_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Long-form design matrix of the extended logistic formula over training rows."""
    rows, _ = FE.features_categorical(Catalog(spark, source_dir))
    return FE.design_matrix(rows.where(F.col("side") == "train"))


DESIGN_MATRIX_SQL = _FILLED_SQL + """,
tr AS (SELECT f.row_id, f.position, f.price, f.hist_ctr, f.search_category_id,
              lp.level_index AS pl, ls.level_index AS sl
       FROM f JOIN levels lp ON lp.column_name = 'position' AND lp.level = f.position
       JOIN levels ls ON ls.column_name = 'search_category_id' AND ls.level = f.search_category_id
       WHERE f.side = 'train')
SELECT row_id, 'hist_ctr' AS term, hist_ctr::DOUBLE AS value FROM tr WHERE hist_ctr <> 0
UNION ALL SELECT row_id, 'price', price FROM tr WHERE price <> 0
UNION ALL SELECT row_id, 'position=' || position, 1.0 FROM tr WHERE pl > 0
UNION ALL SELECT row_id, 'search_category_id=' || search_category_id, 1.0 FROM tr WHERE sl > 0"""


def features_before_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """Training and scoring rows with the user's history up to the moment of the search."""
    return FE.features_before_search(Catalog(spark, source_dir))


FEATURES_BEFORE_SEARCH_SQL = """
WITH imps AS (SELECT DISTINCT * FROM impressions),
ads1 AS (SELECT * FROM ads WHERE is_context = 1),
rows AS (
  SELECT 'train' AS side, i.imp_id AS row_id, s.search_date, i.is_click, i.position, a.price,
         i.hist_ctr, s.user_id, i.ad_id
  FROM imps i JOIN searches s ON i.search_id = s.search_id JOIN ads1 a ON i.ad_id = a.ad_id
  WHERE s.user_id IN (SELECT user_id FROM users)
  UNION ALL
  SELECT 'score', t.test_id, s.search_date, NULL::INT, t.position, a.price, t.hist_ctr, s.user_id, t.ad_id
  FROM scoring_impressions t JOIN searches s ON t.search_id = s.search_id
  JOIN ads1 a ON t.ad_id = a.ad_id),
views AS (SELECT DISTINCT visit_id, user_id, ad_id,
            CASE WHEN regexp_matches(substr(view_date, 1, 19), '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
                 THEN try_cast(substr(view_date, 1, 19) AS TIMESTAMP) END AS t FROM visits),
phones AS (SELECT DISTINCT request_id, user_id, request_date AS t FROM phone_requests),
shown AS (SELECT s.user_id, s.search_date AS t, i.is_click FROM imps i JOIN searches s ON i.search_id = s.search_id
          WHERE i.object_type = 3 AND i.is_click IS NOT NULL),
asked AS (SELECT DISTINCT user_id, search_date FROM rows WHERE user_id IS NOT NULL),
v AS (SELECT a.user_id, a.search_date, count(*)::BIGINT AS n FROM asked a
      JOIN views e ON e.user_id = a.user_id AND e.t < a.search_date GROUP BY ALL),
p AS (SELECT a.user_id, a.search_date, count(*)::BIGINT AS n FROM asked a
      JOIN phones e ON e.user_id = a.user_id AND e.t < a.search_date GROUP BY ALL),
i AS (SELECT a.user_id, a.search_date, count(*)::BIGINT AS n, sum(e.is_click)::BIGINT AS clicks FROM asked a
      JOIN shown e ON e.user_id = a.user_id AND e.t < a.search_date GROUP BY ALL),
va AS (SELECT r.side, r.row_id, count(*)::BIGINT AS n FROM rows r
       JOIN views e ON e.user_id = r.user_id AND e.ad_id = r.ad_id AND e.t < r.search_date GROUP BY ALL)
SELECT r.side, r.row_id, r.search_date, r.is_click, r.position,
       CASE WHEN isnan(r.price) THEN NULL ELSE r.price END AS price, r.hist_ctr,
       CASE WHEN r.user_id IS NOT NULL THEN coalesce(v.n, 0) END AS prior_views,
       CASE WHEN r.user_id IS NOT NULL THEN coalesce(va.n, 0) END AS prior_ad_views,
       CASE WHEN r.user_id IS NOT NULL THEN coalesce(p.n, 0) END AS prior_phone_requests,
       CASE WHEN r.user_id IS NOT NULL THEN coalesce(i.n, 0) END AS prior_impressions,
       CASE WHEN r.user_id IS NOT NULL THEN coalesce(i.clicks, 0) END AS prior_clicks
FROM rows r LEFT JOIN v ON v.user_id = r.user_id AND v.search_date = r.search_date
LEFT JOIN p ON p.user_id = r.user_id AND p.search_date = r.search_date
LEFT JOIN i ON i.user_id = r.user_id AND i.search_date = r.search_date
LEFT JOIN va ON va.side = r.side AND va.row_id = r.row_id"""


# ---------------------------------------------------------------- basic models

def basic_rows(cat: Catalog) -> DataFrame:
    """Distinct contextual impressions with click, historical rate and position."""
    rows = cat.impressions.where((F.col("object_type") == 3) & F.col("is_click").isNotNull()
                                 & F.col("hist_ctr").isNotNull() & F.col("position").isNotNull())
    return rows.dropDuplicates(["imp_id"]).select("imp_id", "is_click", "hist_ctr", "position")


def basic_split(cat: Catalog) -> DataFrame:
    """The basic experiment's sample (exact per class, 1,000,000 target) split
    80/20 per class; column ``split``. Checkpointed and cached."""
    rows = basic_rows(cat)
    sample = S.stratified_sample(rows, "is_click", "imp_id", BASIC_SAMPLE_SIZE, SAMPLE_SEED)
    return _stable(S.stratified_split(sample, "is_click", "imp_id", "0.8", SPLIT_SEED))


def _train_holdout(split: DataFrame) -> tuple[DataFrame, DataFrame]:
    return (split.where(F.col("split") == "train").drop("split"),
            split.where(F.col("split") == "holdout").drop("split"))


def _fit_basic_logistic(spark: SparkSession, source_dir: str):
    rows = _stable(basic_rows(Catalog(spark, source_dir)))
    model, names = MD.fit_logistic(rows, BASIC_FEATURES)
    return model, names, rows


def logistic_basic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unpenalised logit of click on historical rate and numeric position, with tests."""
    model, names, _ = _fit_basic_logistic(spark, source_dir)
    return MD.logistic_terms(spark, model, names)


def logistic_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deviances, degrees of freedom and AIC of the basic logistic model."""
    model, _, rows = _fit_basic_logistic(spark, source_dir)
    return MD.logistic_fit_statistics(spark, model, rows.count())


def logistic_importance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Absolute z statistic of each non-intercept term of the basic logistic model."""
    terms = logistic_basic(spark, source_dir).where(F.col("term") != "intercept")
    imp = terms.select("term", F.abs("z_value").alias("importance"))
    return imp.withColumn("rank", F.rank().over(Window.orderBy(F.col("importance").desc()))
                          .cast("int"))


def _fit_basic_forest(spark: SparkSession, source_dir: str):
    split = basic_split(Catalog(spark, source_dir))
    train, holdout = _train_holdout(split)
    model = MD.fit_forest(train, "imp_id", BASIC_FEATURES)
    return model, train, holdout


def forest_basic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean of 50 regression trees per holdout impression of the basic experiment."""
    model, _, holdout = _fit_basic_forest(spark, source_dir)
    return MD.score_forest(model, holdout).select("imp_id", "score")


def forest_importance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Impurity-decrease importance of the basic forest's two features."""
    model, _, _ = _fit_basic_forest(spark, source_dir)
    return MD.forest_importance(spark, model, BASIC_FEATURES)


def forest_error_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Holdout error of the basic forest as trees are added, every second tree."""
    model, _, holdout = _fit_basic_forest(spark, source_dir)
    return MD.error_curve(model, holdout)


def forest_out_of_bag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Out-of-bag error of both experiments' forests as trees are added, every second tree."""
    cat = Catalog(spark, source_dir)
    basic, _ = _train_holdout(basic_split(cat))
    extended, _, ordered, _ = _extended(cat)
    curves = []
    for name, train, key, numeric, levels in (("basic", basic, "imp_id", BASIC_FEATURES, {}),
                                              ("extended", extended, "row_id", EXTENDED_NUMERIC, _forest_levels(ordered))):
        rows, trees = MD.fit_bagged_trees(train, key, numeric, levels)
        curves.append(_stable(MD.out_of_bag_error(rows, trees, key).select(F.lit(name).alias("model"), "*")))
    return curves[0].unionByName(curves[1])


def model_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Depth and node count of each tree of the basic forest."""
    model, _, _ = _fit_basic_forest(spark, source_dir)
    return MD.tree_shapes(spark, model)


def holdout_metrics(scored: DataFrame, model_name: str, n_train: int, n_holdout: int) -> DataFrame:
    """(model, metric, value, n_train, n_holdout) for log loss, AUC, RMSE, MAE and R²."""
    ll = M.log_loss(scored).select(F.lit("log_loss").alias("metric"), F.col("log_loss").alias("value"))
    au = M.auc(scored).select(F.lit("auc").alias("metric"), F.col("auc").alias("value"))
    reg = M.regression_metrics(scored)
    parts = [ll, au] + [reg.select(F.lit(m).alias("metric"), F.col(m).alias("value"))
                        for m in ("rmse", "mae", "r2")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(F.lit(model_name).alias("model"), "metric", "value",
                      F.lit(n_train).cast("long").alias("n_train"),
                      F.lit(n_holdout).cast("long").alias("n_holdout"))


def _holdout_scores(models: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Label and score of the holdout rows by model, scored once for all that reads them."""
    return {name: _stable(scored.select("is_click", "score")) for name, scored in models.items()}


def _experiment_metrics(train: DataFrame, scores: dict[str, DataFrame]) -> DataFrame:
    n_train = train.count()
    return reduce(DataFrame.unionByName, [
        holdout_metrics(scored, name, n_train, scored.count()) for name, scored in scores.items()])


def _score_basic(split: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    train, holdout = _train_holdout(split)
    logit, _ = MD.fit_logistic(train, BASIC_FEATURES)
    forest = MD.fit_forest(train, "imp_id", BASIC_FEATURES)
    return train, _holdout_scores({"logistic": MD.score_logistic(logit, holdout),
                                   "forest": MD.score_forest(forest, holdout)})


def experiment_basic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sample, 80/20 split, two-feature logit and 50-tree forest, holdout metrics."""
    cat = Catalog(spark, source_dir)
    split = basic_split(cat)
    # The split holds every sample row, so the check reads the stored split
    # instead of selecting the sample a second time.
    check = (click_ratio(basic_rows(cat)).select(F.lit("full").alias("set"), "*")
             .unionByName(click_ratio(split).select(F.lit("sample").alias("set"), "*")))
    log_stratification(check)
    return _experiment_metrics(*_score_basic(split))


# ---------------------------------------------------------------- extended models

def _extended(cat: Catalog):
    rows, levels = FE.features_categorical(cat)
    ordered = FE.collect_levels(levels)
    train_side = rows.where((F.col("side") == "train") & F.col("is_click").isNotNull())
    split = _stable(S.stratified_split(train_side, "is_click", "row_id", "0.7", SPLIT_SEED))
    train, holdout = _train_holdout(split)
    return train, holdout, ordered, levels


EXTENDED_FACTORS = ("position", "category_id", "search_category_id")


LOGIT_FACTORS = {"position": "__position_logit", "search_category_id": "__search_category_logit"}
LOGIT_FEATURES = ["__position_logit", "hist_ctr", "__search_category_logit", "price"]


def _logit_design(train: DataFrame) -> dict[str, tuple[str, list]]:
    """Factor levels of the logit, taken from the rows it is fitted on, so every
    dummy column has rows (a level absent there scores as the baseline)."""
    present = FE.collect_levels(FE.factor_levels(train, factors=tuple(LOGIT_FACTORS)))
    return {col: (term, present.get(term, [])) for term, col in LOGIT_FACTORS.items()}


def _with_logit_levels(df: DataFrame, design: dict[str, tuple[str, list]]) -> DataFrame:
    return df.select("*", *[FE.level_index(term, levels).alias(col)
                            for col, (term, levels) in design.items()])


def _fit_extended_logit(train: DataFrame):
    design = _logit_design(train)
    model, names = MD.fit_logistic(_with_logit_levels(train, design), LOGIT_FEATURES,
                                   factors=design)
    return model, names, design


def _score_extended_logit(model, df: DataFrame, design) -> DataFrame:
    return MD.score_logistic(model, _with_logit_levels(df, design), design)


def _forest_levels(ordered: dict[str, list[int]]) -> dict[str, list[int]]:
    return {c: ordered.get(c, []) for c in EXTENDED_FACTORS}


def _score_extended(cat: Catalog) -> tuple[DataFrame, dict[str, DataFrame]]:
    train, holdout, ordered, _ = _extended(cat)
    forest = MD.grow_forest(train, "row_id", EXTENDED_NUMERIC, _forest_levels(ordered))
    logit, _, design = _fit_extended_logit(train)
    return train, _holdout_scores({"forest": holdout.withColumn("score", forest.score()),
                                   "logistic": _score_extended_logit(logit, holdout, design)})


def experiment_extended(spark: SparkSession, source_dir: str) -> DataFrame:
    """70/30 split of contextual-ad training rows; five-feature forest and
    four-feature logit with factors; holdout metrics."""
    return _experiment_metrics(*_score_extended(Catalog(spark, source_dir)))


#: Labelled days held out of the forward experiment: as many as the unlabelled log covers.
FORWARD_DAYS = 3
FORWARD_FEATURES = ("position", "price", "hist_ctr", *FE.PRIOR_COUNTS)


def split_by_day(rows: DataFrame, time: str, days: int) -> DataFrame:
    """Add ``split``: the last ``days`` calendar days are the holdout, all earlier ones train."""
    last = rows.agg(F.to_date(F.max(time))).first()[0]
    return rows.withColumn("split", F.when(F.to_date(time) > F.date_sub(F.lit(last), days), "holdout").otherwise("train"))


def experiment_forward(spark: SparkSession, source_dir: str) -> DataFrame:
    """Logit and forest fitted on earlier days and tested on the last three labelled
    ones, as in real scoring, with the user's history up to each search.

    Prices and counts enter as logarithms, because a few are very large.
    Missing features take the mean of the training rows.
    """
    rows = FE.features_before_search(Catalog(spark, source_dir)).where(
        (F.col("side") == "train") & F.col("is_click").isNotNull())
    scales = {c: F.log1p(F.greatest(F.col(c), F.lit(0))) for c in ("price", *FE.PRIOR_COUNTS)}
    rows = _stable(rows.select("row_id", "is_click", "search_date", *[
        scales.get(c, F.col(c)).cast("double").alias(c) for c in FORWARD_FEATURES]))
    train, holdout = _train_holdout(split_by_day(rows, "search_date", FORWARD_DAYS))
    means = train.agg(*[F.coalesce(F.avg(c), F.lit(0.0)).alias(c) for c in FORWARD_FEATURES]).first().asDict()
    train, holdout = _stable(train.na.fill(means)), _stable(holdout.na.fill(means))
    logit, _ = MD.fit_logistic(train, FORWARD_FEATURES)
    forest = MD.grow_forest(train, "row_id", FORWARD_FEATURES)
    return _experiment_metrics(train, _holdout_scores({
        "logistic": MD.score_logistic(logit, holdout), "forest": holdout.withColumn("score", forest.score())}))


def score_calibration(spark: SparkSession, source_dir: str, experiment: str = "extended",
                      width: float = 0.01) -> DataFrame:
    """Mean score beside the observed click rate per score bin of an experiment's
    holdout ('extended' or 'basic'), for each of its models."""
    if experiment not in ("extended", "basic"):
        raise ValueError("experiment must be 'extended' or 'basic'")
    cat = Catalog(spark, source_dir)
    _, scores = _score_extended(cat) if experiment == "extended" else _score_basic(basic_split(cat))
    return reduce(DataFrame.unionByName, [
        M.calibration(scored, width).select(F.lit(name).alias("model"), "*") for name, scored in scores.items()])


def forest_extended(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extended forest's mean tree prediction per holdout row."""
    train, holdout, ordered, _ = _extended(Catalog(spark, source_dir))
    forest = MD.grow_forest(train, "row_id", EXTENDED_NUMERIC, _forest_levels(ordered))
    return holdout.select("row_id", forest.score().alias("score"))


def logistic_extended(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-term tests of the logit on factor position, historical rate, factor
    search category and price, fitted on the extended experiment's train rows."""
    train, _, _, _ = _extended(Catalog(spark, source_dir))
    model, names, _ = _fit_extended_logit(train)
    return MD.logistic_terms(spark, model, names)


def model_save_reload(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Save the extended forest with its level table and the logistic fit statistics,
    reload all three in a separate session, and score the holdout both ways."""
    target = target_dir or run_folder(spark, "model_save_reload")
    train, holdout, ordered, levels = _extended(Catalog(spark, source_dir))
    forest = MD.grow_forest(train, "row_id", EXTENDED_NUMERIC, _forest_levels(ordered))
    logit, _, _ = _fit_extended_logit(train)
    stats = MD.logistic_fit_statistics(spark, logit, train.count())
    forest.save(spark, join_path(target, "forest"))
    levels.write.parquet(join_path(target, "levels"))
    stats.write.parquet(join_path(target, "logistic_statistics"))

    other = spark.newSession()
    reloaded = Forest.load(other, join_path(target, "forest"))
    saved_levels = FE.collect_levels(other.read.parquet(join_path(target, "levels")))
    saved_stats = {r.statistic: r.value for r in
                   other.read.parquet(join_path(target, "logistic_statistics")).collect()}
    if saved_levels != ordered or saved_stats != {r.statistic: r.value for r in stats.collect()}:
        raise RuntimeError("saved level table or fit statistics differ after reloading")
    return holdout.select("row_id", forest.score().alias("score_original"), reloaded.score().alias("score_reloaded"))


# ---------------------------------------------------------------- trees

def tree_rows(cat: Catalog) -> DataFrame:
    """Training rows of the trees: labelled, with all seven activity features."""
    rows = FE.features_activity(cat).where((F.col("side") == "train") & F.col("is_click").isNotNull())
    return rows.na.drop(subset=list(FE.ACTIVITY_FEATURES))


def _stable_tree_rows(cat: Catalog) -> DataFrame:
    """The rows of ``tree_rows`` in the shared folder, in parts of about one size however frequent an ad is.

    They come in another order, which trees grown from counts don't depend on.
    """
    with shuffles_for(cat.spark, sum(log.count() for log in (cat.impressions, cat.searches, cat.visits, cat.phone_requests))):
        return _stable(FE.complete_training_rows(cat))


def tree_entropy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Entropy tree on the seven activity features: class and click share per training row."""
    rows = _stable(tree_rows(Catalog(spark, source_dir)))
    model = MD.entropy_tree(rows, FE.ACTIVITY_FEATURES)
    scored = MD.click_probability(model.transform(rows))
    return scored.select("row_id", F.col("prediction").cast("int").alias("predicted_class"),
                         "probability")


def prediction_tally(spark: SparkSession, source_dir: str) -> DataFrame:
    """Training rows of the entropy tree per predicted class."""
    return (tree_entropy(spark, source_dir).groupBy("predicted_class")
            .agg(F.count(F.lit(1)).alias("rows")))


def bootstrap_resample(spark: SparkSession, source_dir: str, reps: int = BOOTSTRAP_REPS,
                       seed: int = BOOTSTRAP_SEED) -> DataFrame:
    """Poisson(1) bootstrap weights of the tree-training rows per repetition."""
    return S.bootstrap_weights(tree_rows(Catalog(spark, source_dir)), "row_id", reps, seed)


def _tune(rows: DataFrame, reps: int = BOOTSTRAP_REPS) -> DataFrame:
    draws = F.array(*[S.bootstrap_draw("row_id", F.lit(rep), BOOTSTRAP_SEED) for rep in range(1, reps + 1)])
    return MD.tune_cost_tree(rows, "row_id", FE.ACTIVITY_FEATURES, draws, reps, S.poisson_one_thresholds(), COST_GRID, COMPLEXITY_GRID)


MISS_COST = 10.0
LEAST_COMPLEXITY = 0.001
PRUNING_FOLDS = 10


def tree_pruning(spark: SparkSession, source_dir: str, miss_cost: float = MISS_COST) -> DataFrame:
    """Subtrees of a grown click tree, pruned by what a split saves relative to the
    whole tree, and their cross-validated cost; the cheapest one is selected.

    A missed click costs ``miss_cost`` false alarms and weighs as much in the fit.
    """
    fold = F.pmod(F.xxhash64(F.lit(SPLIT_SEED), "row_id"), F.lit(PRUNING_FOLDS))
    parts = F.array(F.lit(1), *[(fold != k).cast("int") for k in range(PRUNING_FOLDS)])
    _, (grown, *trees), (_, *unseen) = MD.grow_click_trees(
        _stable_tree_rows(Catalog(spark, source_dir)), "row_id", FE.ACTIVITY_FEATURES, parts,
        [Plan(i, float(miss_cost)) for i in range(PRUNING_FOLDS + 1)])
    return pruning_table(spark, grown, list(zip(trees, unseen)), miss_cost, LEAST_COMPLEXITY)


def tree_cost_tuned(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cost-sensitive tree tuned over miss cost and complexity by bootstrap accuracy."""
    return _tune(_stable_tree_rows(Catalog(spark, source_dir)))


def score_with_tree(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Fit the tuned cost-sensitive tree on complete training rows, score every
    unlabelled contextual impression (0 when a feature is missing) and write
    the ID,IsClick prediction file."""
    cat = Catalog(spark, source_dir)
    rows = _stable_tree_rows(cat)
    grid = _tune(rows)
    base_rate = rows.agg(F.avg("is_click")).first()[0] or 0.0
    # A missed click costs more than a false alarm. Clicks are rare, so a tree
    # without a split is often the most accurate, but it ranks nothing: the
    # best point whose tree splits is taken.
    points = grid.where("cost > 1").orderBy(F.desc("accuracy"), F.desc("complexity"), "cost").collect()

    def least_gain(best) -> float:
        pos = base_rate * best.cost
        return best.complexity * MD.entropy_of(pos / (pos + (1 - base_rate))) if base_rate > 0 else 0.0

    features, trees, _ = MD.grow_click_trees(rows, "row_id", FE.ACTIVITY_FEATURES, F.array(F.lit(1)),
                                             [Plan(0, best.cost, least_gain(best)) for best in points])
    trees = [tree.joined(best.cost) for tree, best in zip(trees, points)]
    tree = next((tree for tree in trees if tree.depth), trees[-1])
    score_side = FE.features_activity(cat).where(F.col("side") == "score")
    complete = score_side.na.drop(subset=list(FE.ACTIVITY_FEATURES))
    scored = complete.select("row_id", Forest(features, [tree]).score().alias("p"))
    out = (score_side.select("row_id").join(scored, "row_id", "left")
           .select(F.col("row_id").alias("id"),
                   F.coalesce(F.col("p"), F.lit(0.0)).alias("is_click")))
    out = _stable(out)
    target = target_dir or run_folder(spark, "score_with_tree")
    write_predictions_csv(out, join_path(target, "prediction"))
    return out


def _forest_training(cat: Catalog):
    """The scoring forest's training sample, and the factor levels of all training rows."""
    rows = _stable(FE.filled_training_rows(cat))
    levels = FE.collect_levels(FE.factor_levels(rows))
    sample = _stable(S.stratified_sample(rows.where(F.col("is_click").isNotNull()), "is_click", "row_id",
                                         FOREST_SAMPLE_SIZE, SAMPLE_SEED))
    return sample, _forest_levels(levels)


FOREST_FEATURES_NUMERIC = ["price", "hist_ctr"]


def train_scoring_forest(spark: SparkSession, source_dir: str, model_dir: str) -> PipelineModel:
    """Fit the 50-tree forest on the 500,000-row stratified sample and save it
    (with its factor levels inside the pipeline) to ``model_dir``."""
    sample, levels = _forest_training(Catalog(spark, source_dir))
    model = MD.fit_forest(sample, "row_id", FOREST_FEATURES_NUMERIC, levels)
    model.save(model_dir)
    return model


def score_rows_with(model: PipelineModel, score_side: DataFrame) -> DataFrame:
    """(id, is_click) for every score-side row: the model's probability in [0, 1],
    0 for a row it cannot score."""
    scored = MD.score_forest(model, score_side, MD.saved_levels(model))
    return scored.select(F.col("row_id").alias("id"),
                         F.coalesce(F.least(F.greatest(F.col("score"), F.lit(0.0)), F.lit(1.0)),
                                    F.lit(0.0)).alias("is_click"))


def score_with_forest(spark: SparkSession, source_dir: str, model_dir: str | None = None) -> DataFrame:
    """Train and save the scoring forest, then score every unlabelled contextual impression."""
    model_dir = model_dir or join_path(run_folder(spark, "score_with_forest"), "model")
    model = train_scoring_forest(spark, source_dir, model_dir)
    return score_rows_with(model, FE.filled_scoring_rows(Catalog(spark, source_dir)))


def score_batch(spark: SparkSession, source_dir: str, model_dir: str | None = None) -> DataFrame:
    """Score the unlabelled contextual impressions with a saved click model, loaded
    unchanged. Without a saved model, the scoring forest is trained and saved first."""
    if model_dir is None:
        model_dir = join_path(run_folder(spark, "score_batch"), "model")
        train_scoring_forest(spark, source_dir, model_dir)
    model = PipelineModel.load(model_dir)
    return score_rows_with(model, FE.filled_scoring_rows(Catalog(spark, source_dir)))
