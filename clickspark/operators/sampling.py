"""Seeded, exact stratified samples and splits, approximate samples, bootstrap weights.

Exact selection never ranks a whole class in one task (the 0/1 click label
would put nearly every row in one). Rows are ordered by a seeded 63-bit hash
of their key; the top 16 bits cut each class into 65,536 buckets, whose
counts (a table bounded by 65,536 rows per class) locate the one bucket
holding each class's cut-off. Only that bucket is ranked. The hash depends
on the seed and the key alone, so the result is the same whatever the
partitioning or row order.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickspark.functions.numeric import unit_hash

BUCKET_BITS = 16


def _hashed(df: DataFrame, key: str, seed: int) -> DataFrame:
    u = F.shiftrightunsigned(F.xxhash64(F.lit(int(seed)), F.col(key)), 1)
    return df.withColumn("__u", u).withColumn("__b", F.shiftright(F.col("__u"), 63 - BUCKET_BITS))


def exact_select(df: DataFrame, label: str, key: str, seed: int, target, flag: str) -> DataFrame:
    """Add boolean ``flag``: exactly ``target(n_c, n)`` rows of each class are True.

    ``target`` maps the class size and the total size (long columns) to the
    number of rows to choose from the class.
    """
    hashed = _hashed(df, key, seed)
    counts = hashed.groupBy(label, "__b").agg(F.count(F.lit(1)).alias("__n"))
    by_class = Window.partitionBy(label)
    before = Window.partitionBy(label).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    status = (counts
              .withColumn("__nc", F.sum("__n").over(by_class))
              .withColumn("__nall", F.sum("__n").over(Window.partitionBy()))
              .withColumn("__k", target(F.col("__nc"), F.col("__nall")).cast("long"))
              .withColumn("__before", F.coalesce(F.sum("__n").over(before), F.lit(0)))
              .withColumn("__need", F.col("__k") - F.col("__before"))
              .select(label, "__b", "__n", "__need"))
    joined = hashed.join(F.broadcast(status), [label, "__b"])
    whole = joined.where((F.col("__need") <= 0) | (F.col("__need") >= F.col("__n")))
    whole = whole.withColumn(flag, F.col("__need") > 0)
    cut = joined.where((F.col("__need") > 0) & (F.col("__need") < F.col("__n")))
    rank = F.row_number().over(Window.partitionBy(label, "__b").orderBy("__u", key))
    cut = cut.withColumn(flag, rank <= F.col("__need"))
    return whole.unionByName(cut).drop("__u", "__b", "__n", "__need")


def sample_target(size: int):
    """ceil(f * n_c) with f = min(1, size / n), in exact integer arithmetic."""
    def target(nc: Column, n: Column) -> Column:
        return F.when(F.lit(int(size)) >= n, nc).otherwise(
            F.call_function("div", F.lit(int(size)).cast("decimal(19,0)") * nc.cast("decimal(18,0)") + n - 1,
                            n.cast("decimal(38,0)")))
    return target


def split_target(p: str | float):
    """ceil(p * n_c) computed in decimals, so ceil(0.07 * 100) is 7."""
    p_dec = F.lit(str(p)).cast("decimal(20,12)")

    def target(nc: Column, n: Column) -> Column:
        return F.ceil(p_dec * nc.cast("decimal(20,0)"))
    return target


def stratified_sample(df: DataFrame, label: str, key: str, size: int, seed: int) -> DataFrame:
    """Exactly ceil(min(1, size / n) * n_c) rows of each class c."""
    flagged = exact_select(df, label, key, seed, sample_target(size), "__chosen")
    return flagged.where("__chosen").select(*df.columns)


def stratified_split(df: DataFrame, label: str, key: str, p: str | float, seed: int,
                     name: str = "split") -> DataFrame:
    """Every row once, ``'train'`` for exactly ceil(p * n_c) rows of each class."""
    flagged = exact_select(df, label, key, seed, split_target(p), "__train")
    return flagged.select(*df.columns, F.when(F.col("__train"), "train").otherwise("holdout").alias(name))


def approx_stratified_sample(df: DataFrame, key: str, size: int, seed: int) -> DataFrame:
    """Bernoulli sample at f = min(1, size / n) from a seeded hash of the key.

    Each class is hit in proportion, within binomial error; no ranking and no
    shuffle beyond counting the rows once.
    """
    n = df.count()
    f = 1.0 if n == 0 else min(1.0, size / n)
    return df.where(unit_hash(seed, key) < F.lit(f))


def poisson_one_thresholds(kmax: int = 20) -> list[float]:
    # cumulative probabilities of a Poisson variate with mean 1: P(X <= k)
    out, term, total = [], math.exp(-1.0), 0.0
    for k in range(kmax + 1):
        total += term
        out.append(total)
        term /= (k + 1)
    return out


def bootstrap_draw(key: str, rep: Column, seed: int) -> Column:
    """The uniform number behind a row's weight in resample ``rep``: the weight is how many ``poisson_one_thresholds`` it reaches."""
    return unit_hash(seed, rep, F.col(key))


def bootstrap_weight(key: str, rep: Column, seed: int) -> Column:
    """A row's weight ~ Poisson(1) in resample ``rep`` (an int column).

    The weight is the inverse distribution function of a seeded uniform hash
    of (seed, rep, key), so it is independent across rows and reps and
    reproducible; weight 0 marks the rows left out of that resample.
    """
    u = bootstrap_draw(key, rep, seed)
    thresholds = poisson_one_thresholds()
    weight = F.lit(len(thresholds))
    for k, cdf in reversed(list(enumerate(thresholds))):
        weight = F.when(u < F.lit(cdf), F.lit(k)).otherwise(weight)
    return weight.cast("int")


def bootstrap_weights(df: DataFrame, key: str, reps: int, seed: int) -> DataFrame:
    """(rep, key, weight) for every row and repetition."""
    return (df.select(key).withColumn("rep", F.explode(F.sequence(F.lit(1), F.lit(int(reps)))))
            .select("rep", key, bootstrap_weight(key, F.col("rep"), seed).alias("weight")))
