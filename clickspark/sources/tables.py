"""Typed access to the stored tables of an ad-click source folder.

A source is a folder holding one parquet dataset per table
(``<folder>/<table>.parquet``). Tables are bound lazily: nothing is read
until a job runs, and Catalyst pushes each job's filters and column list
into the parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickspark.operators.relational import take_prefix
from clickspark.schemas import SCHEMAS, TABLE_NAMES
from clickspark.session import join_path


def table_path(source_dir: str, name: str) -> str:
    return join_path(source_dir, f"{name}.parquet")


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Bind one stored table with its declared schema (lazy)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(source_dir, name))


def read_jdbc_table(spark: SparkSession, url: str, name: str, partition_column: str | None = None,
                    lower: int | None = None, upper: int | None = None,
                    partitions: int | None = None, properties: dict | None = None) -> DataFrame:
    """Bind a table of a JDBC database, read in parallel ranges of a numeric key."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", name)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower).option("upperBound", upper)
                  .option("numPartitions", partitions or 8))
    return reader.load()


def sql_over(spark: SparkSession, query: str, **frames: DataFrame) -> DataFrame:
    """The answer of ``query``, which reads the given frames by their names.

    The names are bound while the query is analysed and free again afterwards.
    A temporary view that has one of them already is an error, not overwritten.
    """
    bound = []
    try:
        for name, frame in frames.items():
            frame.createTempView(name)
            bound.append(name)
        return spark.sql(query)
    finally:
        for name in bound:
            spark.catalog.dropTempView(name)


class Catalog:
    """The tables of one source folder, bound by name and registered as views."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir
        self._frames: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.source_dir, name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.table(name)
        raise AttributeError(name)

    def register_views(self, names=TABLE_NAMES) -> "Catalog":
        for name in names:
            self.table(name).createOrReplaceTempView(name)
        return self

    def sql(self, query: str, **frames: DataFrame) -> DataFrame:
        """Run SQL over the registered tables and, by name, over any given frames."""
        self.register_views()
        return sql_over(self.spark, query, **frames)

    def fetch(self, query: str, n: int = -1, order: Sequence[str] = ()) -> DataFrame:
        """The result of ``query``, all rows for ``n = -1``, else its first ``n``
        rows in ``order`` (a unique key, so the prefix is deterministic) with a
        1-based ``row_id``."""
        out = self.sql(query)
        if n == -1:
            return out
        if not order:
            raise ValueError("a prefix of n rows needs an order")
        return take_prefix(out, n, list(order))


def stored_tables(spark: SparkSession, source_dir: str, names=TABLE_NAMES) -> list[tuple[str, DataFrame]]:
    """The tables that are there, with all their stored columns."""
    found = []
    for name in names:
        try:
            found.append((name, spark.read.parquet(table_path(source_dir, name))))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
    return found


def list_tables(spark: SparkSession, source_dir: str, names=TABLE_NAMES) -> DataFrame:
    """One row per table: name, stored row count (copies included), column count."""
    parts = []
    for name, frame in stored_tables(spark, source_dir, names):
        parts.append(frame.agg(F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit(name).alias("table_name"), "row_count",
                             F.lit(len(frame.columns)).cast("int").alias("column_count")))
    return reduce(DataFrame.unionByName, parts)


def table_profile(spark: SparkSession, source_dir: str, names=TABLE_NAMES) -> DataFrame:
    """One row per (table, column): position, type, row count, NULL count, a sample value.

    Each table is scanned once: a single aggregate computes the row count and,
    for every column, its NULL count and one non-NULL value; the wide row is
    then unpivoted to one row per column. NaN is a value, not a NULL.
    """
    parts = []
    for name, frame in stored_tables(spark, source_dir, names):
        aggs = [F.count(F.lit(1)).alias("__rows")]
        for idx, field in enumerate(frame.schema.fields):
            aggs.append(F.count_if(F.col(field.name).isNull()).alias(f"n{idx}"))
            aggs.append(F.any_value(F.col(field.name).cast("string"), True).alias(f"s{idx}"))
        wide = frame.agg(*aggs)
        entries = [F.struct(F.lit(field.name).alias("column_name"),
                            F.lit(idx + 1).alias("ordinal"),
                            F.lit(field.dataType.simpleString()).alias("data_type"),
                            F.col(f"n{idx}").alias("null_count"),
                            F.col(f"s{idx}").alias("sample_value"))
                   for idx, field in enumerate(frame.schema.fields)]
        parts.append(wide.select(F.col("__rows").alias("row_count"),
                                 F.explode(F.array(*entries)).alias("c"))
                     .select(F.lit(name).alias("table_name"), "c.column_name",
                             F.col("c.ordinal").cast("int").alias("ordinal"), "c.data_type",
                             "row_count", "c.null_count", "c.sample_value"))
    return reduce(DataFrame.unionByName, parts)
