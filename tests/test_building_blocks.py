"""General row and column helpers, each against a plain computation."""

import pytest

from clickspark.functions.labels import sort_dimension
from clickspark.functions.numeric import to_numeric
from clickspark.operators.relational import complement_by_keys, select_by_keys
from clickspark.operators.reports import bin_measure
from clickspark.sources.tables import Catalog


def test_rows_by_keys(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (None, "c")], "id int, v string")
    keys = spark.createDataFrame([(1, 0), (1, 1), (5, 0)], "id int, other int")
    assert [r.v for r in select_by_keys(rows, keys, "id").collect()] == ["a", "a"]
    assert sorted(r.v for r in complement_by_keys(rows, keys, "id").collect()) == ["b", "c"]


def test_text_to_numbers(spark):
    rows = spark.createDataFrame([("1.5",), ("-2e3",), ("x",), ("",), (None,)], "t string")
    assert [r.n for r in rows.select(to_numeric("t").alias("n")).collect()] == [1.5, -2000.0, None, None, None]


def test_fixed_width_bins(spark):
    rows = spark.createDataFrame([(v,) for v in (-0.5, 0.0, 0.9, 1.0, 2.4, None)], "x double")
    assert {r.x_bin: r.rows for r in bin_measure(rows, "x").collect()} == {-1.0: 1, 0.0: 2, 1.0: 1, 2.0: 1, None: 1}
    assert {r.x_bin: r.rows for r in bin_measure(rows, "x", 2.0, 0.5).collect()} == {-1.5: 2, 0.5: 3, None: 1}


def test_member_order_of_an_axis(spark):
    rows = spark.createDataFrame([(v,) for v in (10, None, 2, 7)], "m int")
    assert [r.m for r in sort_dimension(rows, "m").collect()] == [2, 7, 10, None]
    assert [r.m for r in sort_dimension(rows, "m", [7, 10]).collect()] == [7, 10, 2, None]


def test_fetched_rows_are_the_first_in_order(spark, odd):
    cat = Catalog(spark, odd)
    query = "SELECT user_id, user_device_id FROM users WHERE user_device_id = 1"
    everything = sorted(r.user_id for r in cat.fetch(query).collect())
    first = cat.fetch(query, 5, ["user_id"]).orderBy("row_id").collect()
    assert [(r.row_id, r.user_id) for r in first] == list(enumerate(everything[:5], 1))
    with pytest.raises(ValueError):
        cat.fetch(query, 5)
