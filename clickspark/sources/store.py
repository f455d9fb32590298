"""Write-once tables: versions that replace one another, and batch-keyed logs.

Nothing here deletes files. A *versioned table* is a folder of
``version=<id>`` sub-folders, ids sortable by time; publishing writes a new
version and readers see the latest one, so a rerun replaces the table's
content instead of appending to it. A *batch log* is appended to once per
micro-batch with the batch id as a column; a replayed batch rewrites
identical rows, so readers that keep, per key, the row of the highest batch
id (duplicates of one batch being equal) see every batch exactly once.
Files of a failed attempt stay in the writer's ``_temporary`` folder, which
readers ignore. An *event log* is a batch log whose old batches are folded into
a version from time to time, so that reading it stays cheap.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickspark.session import join_path


class EventLog:
    """A log of events under ``root``, appended to in batches and folded into versions.

    Copies of an event share its ``keys`` and all other columns, and a reader
    gets each event once, whichever batches it came in. A fold writes all
    batches up to one as a new version. Readers take the latest finished version
    and the batches after it; the files they may be reading are never touched,
    so the rows are the same before, during and after a fold.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, keys: Sequence[str]):
        self.spark, self.schema, self.keys = spark, schema, list(keys)
        self.batches, self.versions = join_path(root, "batches"), join_path(root, "versions")

    def append(self, events: DataFrame, batch_id: int) -> None:
        """Write one batch; writing it again after a failure adds copies only."""
        (events.select(*self.schema.names, F.lit(int(batch_id)).cast("long").alias("batch_id"))
         .write.mode("append").partitionBy("batch_id").parquet(self.batches))

    def _folded(self) -> tuple[str | None, int]:
        """Folder of the latest finished version and the last batch in it."""
        versions = finished_versions(self.spark, self.versions)
        return (versions[-1], int(versions[-1].split("version=")[1].split("-")[0])) if versions else (None, -1)

    def _stored_batches(self) -> DataFrame:
        schema = T.StructType([*self.schema.fields, T.StructField("batch_id", T.LongType())])
        try:
            return self.spark.read.schema(schema).parquet(self.batches)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)  # nothing has been appended yet

    def _read(self, last: int | None = None) -> DataFrame:
        version, folded = self._folded()
        rows = self._stored_batches().where(F.col("batch_id") > folded)
        if last is not None:
            rows = rows.where(F.col("batch_id") <= last)
        rows = rows.drop("batch_id")
        if version:
            rows = rows.unionByName(self.spark.read.schema(self.schema).parquet(version))
        values = [c for c in self.schema.names if c not in self.keys]
        events = rows.groupBy(*self.keys).agg(F.any_value(F.struct(*values)).alias("__event"))
        return events.select(*[F.col(c) if c in self.keys else F.col(f"__event.{c}").alias(c) for c in self.schema.names])

    def read(self) -> DataFrame:
        """Every event once."""
        return self._read()

    def fold(self, last: int | None = None) -> None:
        """Make one version of all batches up to ``last`` (by default the latest); they must be complete."""
        if last is None:
            last = self._stored_batches().agg(F.max("batch_id")).first()[0]
        if last is not None and last > self._folded()[1]:
            name = f"version={last:019d}-{new_version_id()}"
            self._read(last).write.mode("errorifexists").parquet(join_path(self.versions, name))


def new_version_id() -> str:
    return f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}{time.time_ns() % 10**9:09d}-{uuid.uuid4().hex[:8]}"


def publish_version(df: DataFrame, root: str, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as a new version of the table at ``root``; return its folder."""
    path = join_path(root, f"version={new_version_id()}")
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def finished_versions(spark: SparkSession, root: str) -> list[str]:
    """Folders of the finished versions of the table at ``root``, oldest first.

    A write leaves its ``_SUCCESS`` marker last, so a version that a crash cut
    short is passed over. Only the markers are listed, not the data files.
    """
    marker = spark._jvm.org.apache.hadoop.fs.Path(join_path(root, "version=*/_SUCCESS"))
    found = marker.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marker)
    return sorted(status.getPath().getParent().toString() for status in found or [])


def latest_version_dir(spark: SparkSession, root: str) -> str:
    """Folder of the latest finished version of the table at ``root``."""
    versions = finished_versions(spark, root)
    if not versions:
        raise FileNotFoundError(f"no published version under {root}")
    return versions[-1]


def read_latest(spark: SparkSession, root: str) -> DataFrame:
    """The latest version of the table at ``root``."""
    return spark.read.parquet(latest_version_dir(spark, root))


def append_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Append one micro-batch's rows, tagged with its batch id."""
    df.withColumn("batch_id", F.lit(int(batch_id)).cast("long")).write.mode("append").parquet(root)


def read_current(spark: SparkSession, root: str, keys: Sequence[str], schema=None) -> DataFrame:
    """Per key, the row written by the highest batch id (replays are identical)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    log = reader.parquet(root)
    # An aggregate, not a window: it combines map-side, so a key written by
    # many batches sends one row per task through the shuffle.
    columns = [c for c in log.columns if c != "batch_id"]
    values = [c for c in columns if c not in keys]
    latest = log.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col("batch_id")).alias("__row"))
    return latest.select(*[F.col(c) if c in keys else F.col(f"__row.{c}").alias(c)
                           for c in columns])
