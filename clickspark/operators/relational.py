"""Relational building blocks: de-duplication, global row numbers, prefixes, key sets.

Global numbering never funnels rows through one task: rows are range
partitioned on the order key, numbered inside each partition, and shifted by
the row counts of the partitions before them (a table with one row per
partition, so its size is bounded by the partition count).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickspark.session import ensure_checkpoint_dir

# monotonically_increasing_id() keeps the record number of a row within its
# partition in the lower 33 bits (documented layout of the function).
_RECORD_BITS = 33


def distinct_events(df: DataFrame, key: str) -> DataFrame:
    """One row per event key. Repeated rows of the logs are exact copies, so
    keeping any copy is exact; the aggregate combines copies map-side."""
    return df.dropDuplicates([key])


def _partition_count(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def dense_row_index(df: DataFrame, order: Sequence[str], name: str = "row_id",
                    partitions: int | None = None) -> DataFrame:
    """Add a dense 1-based row number in ascending ``order`` (a unique key).

    The range partitioner samples the whole composite key, so even one hot
    leading value is split across partitions. The numbered partitions are
    checkpointed to the shared folder so that a recomputation after a lost
    executor cannot renumber them.
    """
    ensure_checkpoint_dir(df.sparkSession)
    parts = partitions or _partition_count(df)
    ranged = (df.repartitionByRange(parts, *[F.col(c).asc_nulls_first() for c in order])
              .sortWithinPartitions(*[F.col(c).asc_nulls_first() for c in order])
              .withColumn("__part", F.spark_partition_id())
              .withColumn("__local", F.monotonically_increasing_id()
                          - F.shiftleft(F.col("__part").cast("long"), _RECORD_BITS)))
    ranged = ranged.checkpoint(eager=True)
    sizes = ranged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.select(
        "__part",
        (F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("__offset"))
    numbered = ranged.join(F.broadcast(offsets), "__part")
    return (numbered.withColumn(name, F.coalesce(F.col("__offset"), F.lit(0)) + F.col("__local") + 1)
            .drop("__part", "__local", "__offset"))


QUANTILE_ACCURACY = 1_000_000


def leading_rows(df: DataFrame, n: int, lead: str) -> DataFrame:
    """A superset of the first ``n`` rows in ascending ``lead`` (NULL first):
    the NULL rows and the rows at or below a cutoff that at least ``n`` rows
    reach.

    The cutoff is an approximate quantile, whose rank error is at most the
    row count / ``QUANTILE_ACCURACY``; asking for a little more than the
    needed fraction (and doubling it while too few rows pass) keeps the
    superset exact and only that error above ``n`` rows. Leading columns
    that have no quantile (text, for one) keep every row.
    """
    if not isinstance(df.schema[lead].dataType, (T.NumericType, T.DateType, T.TimestampType,
                                                 T.TimestampNTZType)):
        return df
    counts = df.agg(F.count(F.lit(1)).alias("rows"), F.count(lead).alias("known")).first()
    nulls = counts["rows"] - counts["known"]
    need = n - nulls
    if need <= 0:
        return df.where(F.col(lead).isNull())
    if need >= counts["known"]:
        return df
    fraction = need / counts["known"] + 2.0 / QUANTILE_ACCURACY
    while fraction < 1.0:
        cutoff = df.agg(F.percentile_approx(lead, fraction, QUANTILE_ACCURACY)).first()[0]
        kept = df.where(F.col(lead).isNull() | (F.col(lead) <= F.lit(cutoff)))
        if kept.count() >= n:
            return kept
        fraction *= 2
    return df


def take_prefix(df: DataFrame, n: int, order: Sequence[str], name: str = "row_id") -> DataFrame:
    """The first ``n`` rows in ``order`` (a unique key, NULL first) with their
    row numbers 1..n.

    A top-k would send ``n`` rows per partition through one task. Instead, the
    rows are narrowed to a superset of the prefix by a cutoff on the leading
    key (``leading_rows``), and only those are numbered, range-partitioned
    across tasks.
    """
    if n < 0:
        raise ValueError("n must be at least 0")
    narrowed = leading_rows(df, n, order[0])
    return dense_row_index(narrowed, order, name).where(F.col(name) <= n)


def select_by_keys(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows whose key is in ``keys`` (a semi-join; rows are never repeated)."""
    return df.join(keys.select(key), key, "left_semi")


def complement_by_keys(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows whose key is not in ``keys``; unlike subtract, it keeps repeated rows."""
    return df.join(keys.select(key), key, "left_anti")


def merge_suffixed(x: DataFrame, y: DataFrame, by_x: str, by_y: str | None = None,
                   suffixes: tuple[str, str] = ("_x", "_y")) -> DataFrame:
    """Inner join on a key; other columns present on both sides get suffixes."""
    by_y = by_y or by_x
    clash = (set(x.columns) - {by_x}) & (set(y.columns) - {by_y})
    xs = x.select(*[F.col(c).alias(c + suffixes[0]) if c in clash else F.col(c) for c in x.columns])
    ys = y.select(*[F.col(c).alias(c + suffixes[1]) if c in clash else F.col(c) for c in y.columns])
    if by_x == by_y:
        return xs.join(ys, by_x, "inner")
    return xs.join(ys, xs[by_x] == ys[by_y], "inner")


def join_full_by_row(left: DataFrame, right: DataFrame, left_order: Sequence[str],
                     right_order: Sequence[str], left_prefix: str = "x_",
                     right_prefix: str = "y_") -> DataFrame:
    """Full outer join of two frames on their row numbers in the given orders."""
    ln = dense_row_index(left, left_order)
    rn = dense_row_index(right, right_order)
    ln = ln.select("row_id", *[F.col(c).alias(left_prefix + c) for c in left.columns])
    rn = rn.select("row_id", *[F.col(c).alias(right_prefix + c) for c in right.columns])
    return ln.join(rn, "row_id", "full")
