"""CSV extracts: writers with a leading row number, and typed or inferred readers.

The options keep text exact on a round trip: quotes are doubled rather than
backslash-escaped, surrounding blanks are kept, missing values are written
as ``NA``, NaN stays ``NaN`` and doubles are written in their shortest exact
form. A text that reads ``NA`` itself would come back as missing, so it gets a
backslash in front, as does one that has such backslashes already; the readers
here take it off again. Executors write their partitions in parallel; no row passes through
the Spark driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickspark.operators.relational import dense_row_index

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

CSV_OPTIONS = {
    "header": "true",
    "nullValue": "NA",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIME_FORMAT,
    "timestampFormat": TIME_FORMAT,
    "nanValue": "NaN",
    "emptyValue": '""',
}

READ_OPTIONS = {**CSV_OPTIONS, "multiLine": "true", "mode": "PERMISSIVE"}
READ_OPTIONS.pop("emptyValue")


def _change_texts(df: DataFrame, pattern: str, replacement: str) -> DataFrame:
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns({c: F.regexp_replace(df[c], pattern, replacement) for c in texts}) if texts else df


def write_csv(df: DataFrame, path: str) -> int:
    """Write a frame as a CSV folder (header, ``NA`` for missing); return rows written.

    The row count is observed while the files are written, so the data is
    read only once.
    """
    obs = Observation("csv_rows")
    _change_texts(df, r"\A(\\*NA)\z", r"\\$1").observe(obs, F.count(F.lit(1)).alias("rows")).write.options(**CSV_OPTIONS).csv(path)
    return int(obs.get["rows"])


def write_indexed_csv(df: DataFrame, path: str, order: Sequence[str],
                      columns: Sequence[str]) -> DataFrame:
    """Number rows 1..n in ``order`` and write ``row_id`` then ``columns``.

    Returns the numbered frame (checkpointed, so it equals the written file).
    """
    numbered = dense_row_index(df, order)
    write_csv(numbered.select("row_id", *columns), path)
    return numbered


def write_predictions_csv(df: DataFrame, path: str, id_col: str = "id",
                          score_col: str = "is_click") -> int:
    """Write the ``ID,IsClick`` prediction file: header, no quotes, no row numbers."""
    out = df.select(F.col(id_col).alias("ID"), F.col(score_col).alias("IsClick"))
    obs = Observation("prediction_rows")
    (out.observe(obs, F.count(F.lit(1)).alias("rows")).write
     .option("header", "true").option("quoteAll", "false").csv(path))
    return int(obs.get["rows"])


def _read_texts(df: DataFrame) -> DataFrame:
    return _change_texts(df, r"\A\\(\\*NA)\z", "$1")


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV folder with its header, inferring column types; ``NA`` is missing."""
    return _read_texts(spark.read.option("header", "true").option("inferSchema", "true")
                       .option("nullValue", "NA").option("escape", '"').csv(path))


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV folder with a declared schema; a value that does not fit its
    type reads as NULL instead of failing the job."""
    return _read_texts(spark.read.schema(schema).options(**READ_OPTIONS).csv(path))
