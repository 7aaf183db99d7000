"""Profiles, estimates, sampling and models against brute-force computations."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from starcube.layout import DIM_COUNTRY, DIM_DEMOGRAPHICS, DIM_HEALTH_FACTORS, DIM_HEALTHCARE
from starcube.operators import profiling
from starcube.sources.tables import indicator_rows


def test_stratified_sample_is_exact_per_country(spark, small):
    src = indicator_rows(spark, small)
    sample = profiling.stratified_sample(src, "country", 100)
    assert sample.count() == sample.select("source_row").distinct().count()
    sizes = {r["country"]: r["count"] for r in sample.groupBy("country").count().collect()}
    totals = {r["country"]: r["count"] for r in src.filter(F.col("country").isNotNull())
              .groupBy("country").count().collect()}
    assert sizes == {c: min(n, 100) for c, n in totals.items()}
    joined = sample.join(src.select("source_row", F.col("country").alias("c")), "source_row")
    assert joined.filter(F.col("c") != F.col("country")).count() == 0


def test_stratified_sample_redoes_short_strata(spark):
    # Tiny per-stratum targets make the first threshold pass miss some strata often.
    df = spark.range(0, 20000).select(F.col("id").alias("source_row"), (F.col("id") % 7).cast("string").alias("g"))
    sample = profiling.stratified_sample(df, "g", 3, seed=5)
    assert sorted(r["count"] for r in sample.groupBy("g").count().collect()) == [3] * 7


def test_approximate_counts_are_close(spark, small):
    src = indicator_rows(spark, small)
    exact = {r["region"]: r["n"] for r in src.groupBy("region").agg(
        F.count_distinct("country").alias("n")).collect()}
    for r in profiling.approx_distinct_countries(src).collect():
        assert abs(r["approx_countries"] - exact[r["region"]]) <= 0.05 * max(exact[r["region"]], 1)
    dims = {d.name: src.select(*[d.source_of(a) for a in d.attributes]).distinct().count()
            for d in (DIM_COUNTRY, DIM_DEMOGRAPHICS, DIM_HEALTH_FACTORS, DIM_HEALTHCARE)}
    for r in profiling.approx_dimension_sizes(src).collect():
        assert abs(r["approx_rows"] - dims[r["dimension"]]) <= 0.05 * dims[r["dimension"]]


def test_survival_quantiles_are_close(spark, small):
    src = indicator_rows(spark, small).filter(F.col("survival_rate").isNotNull())
    values = {}
    for r in src.select("region", F.col("survival_rate").cast("double").alias("v")).collect():
        values.setdefault(r["region"], []).append(r["v"])
    for r in profiling.approx_survival_quantiles(src).collect():
        v = sorted(values[r["region"]])
        n = len(v)
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            exact = v[max(0, int(np.ceil(q * n)) - 1)]
            assert abs(got - exact) <= 0.03 * abs(exact)
        assert r["n"] == n


def test_text_length_and_null_profiles(spark, small):
    src = indicator_rows(spark, small)
    nulls = {r["column_name"]: r["null_count"] for r in profiling.column_null_counts(src).collect()}
    assert nulls["country"] == src.filter(F.col("country").isNull()).count()
    long_names = profiling.text_length_violations(src).filter(F.col("column_name") == "country").count()
    assert long_names == src.filter(F.length("country") > 100).count()
