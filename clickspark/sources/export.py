"""Whole-table CSV export with a manifest of the rows written."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from clickspark.session import join_path
from clickspark.sources.csv import write_csv
from clickspark.sources.tables import read_table

EXPORTED = ("impressions", "scoring_impressions", "ads", "users", "categories", "locations",
            "phone_requests")


def export_tables(spark: SparkSession, source_dir: str, target_dir: str,
                  names: Sequence[str] = EXPORTED) -> DataFrame:
    """Write each table whole (copies included) to ``target_dir/<table>/`` as CSV.

    Returns the manifest: table name and the number of data rows written.
    """
    manifest = []
    for name in names:
        rows = write_csv(read_table(spark, source_dir, name), join_path(target_dir, name))
        manifest.append((name, rows))
    schema = T.StructType([T.StructField("table_name", T.StringType()),
                           T.StructField("row_count", T.LongType())])
    return spark.createDataFrame(manifest, schema)
