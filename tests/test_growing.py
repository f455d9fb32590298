"""Trees grown together, against MLlib's trees and the number of passes over the rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from clickspark.operators import models as MD


@pytest.fixture(scope="module")
def clicks(spark):
    rows = [(i, int(i * 7919 % 101 < 5 + 3 * (i % 8) + (i // 8 % 13) * 2), float(i // 8 % 13), i % 8) for i in range(4000)]
    return spark.createDataFrame(rows, "id long, is_click int, price double, position int").persist()


def test_tuning_reads_the_rows_once_per_level(spark, clicks):
    spark.sparkContext.setJobGroup("tuning", "trees that grow together")
    draws = F.transform(F.sequence(F.lit(1), F.lit(10)), lambda rep: F.pmod(F.xxhash64("id", rep), F.lit(3)))
    MD.tune_cost_tree(clicks, "id", ["price", "position"], draws, 10, (1, 2), (1.0, 5.0), (0.001, 0.01)).collect()
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("tuning")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(jobs) <= 5 * MD.TREE_DEPTH


def test_task_size_does_not_grow_with_the_tables(spark):
    from clickspark.session import TASK_ROWS, shuffles_for
    before = spark.conf.get("spark.sql.shuffle.partitions")
    with shuffles_for(spark, 100 * TASK_ROWS + 1):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "101"
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def test_a_task_reads_a_small_part_of_a_large_file(spark, tmp_path):
    from clickspark.session import shuffles_for
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    path = str(tmp_path / "log")
    spark.range(5_000_000, numPartitions=1).selectExpr("xxhash64(id) AS imp_id").write.option("parquet.block.size", 1 << 20).parquet(path)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    with shuffles_for(spark, 1):
        rows = spark.read.parquet(path).groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    spark.conf.unset("spark.sql.files.minPartitionNum")
    assert rows < 1_500_000
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == before


def test_large_shuffles_split_the_partitions_of_frequent_keys(spark):
    from clickspark.session import shuffles_for
    key = "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"
    before = spark.conf.get(key)
    with shuffles_for(spark, 1):
        assert spark.conf.get(key) == "16MB"
    assert spark.conf.get(key) == before
