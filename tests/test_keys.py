"""Dense keys: 1..n without gaps, unique, and independent of how the input is split."""

from __future__ import annotations

from pyspark.sql import functions as F

from starcube.operators.dimensions import first_row_dimension
from starcube.operators.keys import dense_ids, first_row_per_key
from starcube.layout import DIM_COUNTRY
from starcube.sources.tables import indicator_rows


def test_dense_ids_are_ranks(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 % 5000).alias("k"))
    ids = dense_ids(df, "rid", ["k"]).collect()
    assert sorted(r["rid"] for r in ids) == list(range(1, 5001))
    assert all(r["rid"] == r["k"] + 1 for r in ids)


def test_dense_ids_do_not_depend_on_input_split(spark, small):
    rows = indicator_rows(spark, small).select("source_row", "country")
    a = dense_ids(rows.repartition(3), "n", ["source_row"]).select("source_row", "n")
    b = dense_ids(rows.repartition(11, "country"), "n", ["source_row"], num_partitions=5).select("source_row", "n")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_nulls_are_numbered_last(spark):
    df = spark.createDataFrame([(None,), ("b",), ("a",)], "k string")
    got = {r["k"]: r["i"] for r in dense_ids(df, "i", ["k"]).collect()}
    assert got == {"a": 1, "b": 2, None: 3}


def test_first_row_per_key_takes_lowest_order_value(spark):
    df = spark.createDataFrame(
        [("x", 5, "late"), ("x", 1, "early"), ("y", 3, "only"), (None, 0, "null key")],
        "k string, o int, v string")
    got = {r["k"]: r["v"] for r in first_row_per_key(df, ["k"], "o", ["v"]).collect()}
    assert got == {"x": "early", "y": "only", None: "null key"}


def test_country_dimension_of_partial_keys_has_one_row_per_name(spark, small):
    dim = first_row_dimension(indicator_rows(spark, small), DIM_COUNTRY)
    assert dim.count() == dim.select("country_name").distinct().count()
    assert dim.filter(F.col("country_name").isNull()).count() == 0


def test_primary_key_check_finds_duplicates_with_the_right_sums(spark):
    from starcube.operators.quality import check_primary_key

    # These have the same count, ends, sum and sum of squares as 1..10.
    keys = spark.createDataFrame([(k,) for k in (1, 1, 4, 5, 5, 6, 6, 8, 9, 10)], "k long")
    assert {r["k"] for r in check_primary_key(keys, "k").collect()} == {1, 5, 6}
    assert check_primary_key(spark.range(1, 11).toDF("k"), "k").count() == 0
