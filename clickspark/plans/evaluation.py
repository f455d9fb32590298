"""Evaluation jobs: metrics of a score against the click label, and the samples
and splits the experiments draw.

By default the score is the historical click rate of labelled contextual
impressions, which gives every metric an exact reference.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickspark.operators import metrics as M
from clickspark.operators import sampling as S
from clickspark.operators.features import filled_sides
from clickspark.operators.joins import labelled_contextual
from clickspark.operators.reports import click_ratio
from clickspark.session import ensure_checkpoint_dir
from clickspark.sources.tables import Catalog

log = logging.getLogger(__name__)

DEFAULT_SEED = 20160901


def scored_rows(cat: Catalog) -> DataFrame:
    """Distinct contextual impressions with a label and a historical rate, the
    rate taken as the score."""
    rows = cat.impressions.where((F.col("object_type") == 3) & F.col("is_click").isNotNull()
                                 & F.col("hist_ctr").isNotNull())
    return rows.dropDuplicates(["imp_id"]).select("imp_id", "is_click",
                                                  F.col("hist_ctr").alias("score"))


_SCORED_SQL = """
WITH r AS (SELECT DISTINCT imp_id, is_click, hist_ctr AS score FROM impressions
           WHERE object_type = 3 AND is_click IS NOT NULL AND hist_ctr IS NOT NULL)"""


def log_loss(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean log loss of the historical click rate against the click label."""
    return M.log_loss(scored_rows(Catalog(spark, source_dir)))


LOG_LOSS_SQL = _SCORED_SQL + """
SELECT count(*)::BIGINT AS rows,
       avg(-(is_click * ln(greatest(least(score, 1 - 1e-15), 1e-15))
             + (1 - is_click) * ln(1 - greatest(least(score, 1 - 1e-15), 1e-15)))) AS log_loss
FROM r"""


def roc_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """ROC curve of the historical click rate: rates at each distinct score."""
    return M.roc_curve(scored_rows(Catalog(spark, source_dir)))


ROC_CURVE_SQL = _SCORED_SQL + """,
c AS (SELECT score, count(*) FILTER (WHERE is_click = 1) AS pos,
             count(*) FILTER (WHERE is_click = 0) AS neg FROM r GROUP BY score),
t AS (SELECT sum(pos) AS p, sum(neg) AS n FROM c)
SELECT NULL::DOUBLE AS threshold, CASE WHEN n > 0 THEN 0.0 END AS fpr,
       CASE WHEN p > 0 THEN 0.0 END AS tpr FROM t
UNION ALL
SELECT score, (sum(neg) OVER (ORDER BY score DESC))::DOUBLE / nullif(t.n, 0),
       (sum(pos) OVER (ORDER BY score DESC))::DOUBLE / nullif(t.p, 0)
FROM c, t"""


def auc(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact AUC of the historical click rate, ties counted half."""
    return M.auc(scored_rows(Catalog(spark, source_dir)))


AUC_SQL = _SCORED_SQL + """,
c AS (SELECT score, count(*) FILTER (WHERE is_click = 1) AS pos,
             count(*) FILTER (WHERE is_click = 0) AS neg FROM r GROUP BY score),
b AS (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING
                                               AND 1 PRECEDING), 0) AS neg_below FROM c)
SELECT coalesce(sum(pos), 0)::BIGINT AS positives, coalesce(sum(neg), 0)::BIGINT AS negatives,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(pos * (neg_below + neg / 2.0)) / (sum(pos)::DOUBLE * sum(neg)) END AS auc
FROM b"""


def auc_binned(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate AUC over quantile bins of the score, for very large inputs."""
    return M.auc_binned(scored_rows(Catalog(spark, source_dir)))


def regression_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """RMSE, MAE and squared correlation of the historical click rate and the label."""
    return M.regression_metrics(scored_rows(Catalog(spark, source_dir)))


REGRESSION_METRICS_SQL = _SCORED_SQL + """
SELECT count(*)::BIGINT AS rows, sqrt(avg((is_click - score) ^ 2)) AS rmse,
       avg(abs(is_click - score)) AS mae,
       CASE WHEN count(*) >= 2 AND var_pop(score) > 0 AND var_pop(is_click) > 0
            THEN least(1.0, covar_pop(score, is_click) ^ 2 / (var_pop(score) * var_pop(is_click)))
       END AS r2
FROM r"""


def confusion_matrix(spark: SparkSession, source_dir: str, threshold: float = 0.5) -> DataFrame:
    """Actual against predicted clicks at a threshold of the historical click rate."""
    return M.confusion_matrix(scored_rows(Catalog(spark, source_dir)), threshold=threshold)


CONFUSION_MATRIX_SQL = _SCORED_SQL + """,
g AS (SELECT a.actual, p.predicted FROM (VALUES (0), (1)) a(actual), (VALUES (0), (1)) p(predicted)),
c AS (SELECT is_click AS actual, CASE WHEN score >= 0.5 THEN 1 ELSE 0 END AS predicted,
             count(*) AS n FROM r GROUP BY ALL),
f AS (SELECT g.actual, g.predicted, coalesce(c.n, 0) AS count FROM g LEFT JOIN c
      ON g.actual = c.actual AND g.predicted = c.predicted)
SELECT actual::INT AS actual, predicted::INT AS predicted, count::BIGINT AS count,
       (sum(CASE WHEN actual <> predicted THEN count ELSE 0 END) OVER (PARTITION BY actual))::DOUBLE
         / nullif(sum(count) OVER (PARTITION BY actual), 0) AS class_error
FROM f"""


def _labelled(cat: Catalog) -> DataFrame:
    return labelled_contextual(cat.impressions).select("imp_id", "is_click")


def stratified_sample(spark: SparkSession, source_dir: str, size: int = 1_000_000,
                      seed: int = DEFAULT_SEED) -> DataFrame:
    """Reproducible sample of labelled contextual impressions, exact per click class."""
    return S.stratified_sample(_labelled(Catalog(spark, source_dir)), "is_click", "imp_id",
                               size, seed)


def stratified_split(spark: SparkSession, source_dir: str, p: str = "0.8",
                     seed: int = DEFAULT_SEED) -> DataFrame:
    """Train/holdout split of labelled contextual impressions, exact per class."""
    return S.stratified_split(_labelled(Catalog(spark, source_dir)), "is_click", "imp_id",
                              p, seed)


def check_stratification(spark: SparkSession, source_dir: str, size: int = 1_000_000,
                         seed: int = DEFAULT_SEED) -> DataFrame:
    """Click ratio of the full labelled contextual set beside that of its sample."""
    full = _labelled(Catalog(spark, source_dir))
    sample = S.stratified_sample(full, "is_click", "imp_id", size, seed)
    return (click_ratio(full).select(F.lit("full").alias("set"), "*")
            .unionByName(click_ratio(sample).select(F.lit("sample").alias("set"), "*")))


def check_stratification_sql(size: int = 1_000_000) -> str:
    """Reference SQL: both rows follow from the class sizes and the target size."""
    return f"""
WITH r AS (SELECT DISTINCT imp_id, is_click FROM impressions
           WHERE object_type = 3 AND is_click IS NOT NULL),
c AS (SELECT is_click, count(*)::HUGEINT AS nc FROM r GROUP BY is_click),
t AS (SELECT sum(nc) AS n FROM c),
s AS (SELECT is_click, CASE WHEN {size} >= n THEN nc ELSE ({size} * nc + n - 1) // n END AS k
      FROM c, t)
SELECT 'full' AS set, (SELECT count(*) FROM r)::BIGINT AS rows,
       (SELECT count(*) FILTER (WHERE is_click = 1) FROM r)::BIGINT AS clicks,
       (SELECT count(*) FILTER (WHERE is_click = 1) FROM r)::DOUBLE / nullif((SELECT count(*) FROM r), 0)
         AS click_ratio
UNION ALL
SELECT 'sample', sum(k)::BIGINT, coalesce(sum(k) FILTER (WHERE is_click = 1), 0)::BIGINT,
       coalesce(sum(k) FILTER (WHERE is_click = 1), 0)::DOUBLE / nullif(sum(k), 0) FROM s"""


CHECK_STRATIFICATION_SQL = check_stratification_sql()


def approx_stratified_sample(spark: SparkSession, source_dir: str, size: int = 1_000_000,
                             seed: int = DEFAULT_SEED) -> DataFrame:
    """Fast Bernoulli sample of labelled contextual impressions at size / n."""
    return S.approx_stratified_sample(_labelled(Catalog(spark, source_dir)), "imp_id", size, seed)


def log_stratification(check: DataFrame) -> None:
    """Log the click ratio of the full set and of the sample."""
    for row in check.collect():
        log.info("click ratio %s: %s (%s of %s rows)", row["set"], row["click_ratio"],
                 row["clicks"], row["rows"])


def scoring_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far each model feature of the unlabelled rows has moved from the training rows."""
    ensure_checkpoint_dir(spark)
    rows = filled_sides(Catalog(spark, source_dir)).checkpoint()  # read once for each feature
    return reduce(DataFrame.unionByName, [
        M.share_distance(rows, feature, "side", ("train", "score"), feature in ("price", "hist_ctr")).select(
            F.lit(feature).alias("feature"), F.col("first_rows").alias("train_rows"),
            F.col("second_rows").alias("score_rows"), "distance", "unseen_rows")
        for feature in ("position", "price", "hist_ctr", "category_id", "search_category_id")])
