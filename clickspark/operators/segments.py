"""Segments of a table of any size by k-means, with the number of segments chosen from the data.

Rows with equal measures are one point with a weight, so the fits read the
different points only. The chosen model then labels every row by itself, without
a join, and equal rows always share a segment.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickspark.session import ensure_checkpoint_dir

#: Fits of one number of segments, each from other starting centres; the best one counts.
RESTARTS = 3
#: Different points that one task holds.
TASK_POINTS = 20_000


def _scaled(rows: DataFrame, values: Sequence[Column]) -> list[Column]:
    """The values scaled to [0, 1] by their range over ``rows``; 0 where all are equal."""
    ends = rows.agg(*[f(c) for c in values for f in (F.min, F.max)]).first()
    return [(c - low) / (high - low) if low is not None and high > low else F.lit(0.0)
            for c, low, high in zip(values, ends[::2], ends[1::2])]


def separation(total: float, within: float, n: int, k: int) -> float:
    """Calinski-Harabasz score: variance between k segments of n rows over the variance within them."""
    return float("inf") if within <= 0 else (total - within) / (k - 1) / (within / (n - k))


def _best_model(points: DataFrame, features: Sequence[str], sizes: Sequence[int]) -> KMeansModel:
    """The k-means model with the highest Calinski-Harabasz score over all ``sizes``.

    ``points`` has the columns ``features``, their vector and the weight ``rows``.
    The fits don't depend on each other and run side by side.
    """
    w = F.col("rows")
    n, *sums = points.agg(F.sum(w), *[F.sum(w * F.col(f) ** p) for f in features for p in (1, 2)]).first()
    total = sum(square - plain * plain / n for plain, square in zip(sums[::2], sums[1::2]))

    def fit(task: tuple[int, int]) -> tuple[float, int, int, KMeansModel]:
        k, seed = task
        model = KMeans(k=k, seed=seed, weightCol="rows", featuresCol="__features", predictionCol="__segment",
                       maxIter=30, tol=1e-4).fit(points)
        return separation(total, model.summary.trainingCost, n, k), -k, -seed, model

    with ThreadPoolExecutor(8) as pool:
        return max(pool.map(fit, [(k, seed) for k in sizes for seed in range(RESTARTS)]), key=lambda found: found[:3])[3]


def with_segments(rows: DataFrame, measures: Sequence[str], number_by: str, sizes: Sequence[int] = range(2, 11),
                  counts: bool = True) -> DataFrame:
    """Add ``cluster``: the row's segment by its ``measures`` (not null).

    The number of segments is the one of ``sizes`` that separates them best;
    only sizes below the number of different points are tried, and without any
    all rows are in segment 1. Segments are numbered from 1 by their ascending
    mean of ``number_by``. With ``counts`` the measures are compared by their
    logarithms, and rows where all of them are 0 get cluster 0.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    active = F.greatest(F.lit(0), *measures) > 0 if counts else F.lit(True)
    features = [f"__{m}" for m in measures]
    counted = rows.where(active).groupBy(*measures).agg(F.count(F.lit(1)).alias("rows")).checkpoint()
    plain = [F.col(m).cast("double") for m in measures]
    scales = dict(zip(features, _scaled(counted, [F.log1p(c) for c in plain] if counts else plain)))
    assembler = VectorAssembler(inputCols=features, outputCol="__features")
    # In a fixed order, so that every run starts from the same centres.
    different = counted.count()
    points = assembler.transform(counted.repartitionByRange(1 + different // TASK_POINTS, *measures)
                                 .sortWithinPartitions(*measures).withColumns(scales)).persist()
    sizes = [k for k in sizes if k < different]
    if not sizes:
        points.unpersist()
        return rows.withColumn("cluster", F.when(active, 1).otherwise(0))
    model = _best_model(points, features, sizes)
    means = model.transform(points).groupBy("__segment").agg(
        (F.sum(F.col(number_by) * F.col("rows")) / F.sum("rows")).alias("mean")).orderBy("mean", "__segment").collect()
    points.unpersist()
    numbers = F.create_map(*[F.lit(x) for number, row in enumerate(means, 1) for x in (row["__segment"], number)])
    placed = model.transform(assembler.transform(rows.withColumns(scales)))
    return placed.withColumn("cluster", F.when(active, numbers[F.col("__segment")]).otherwise(0)).drop(*features, "__features", "__segment")
