"""Summaries and facts on the nine edge rows, against hand-computed results."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from starcube.operators.facts import fact_rows_full_keys, fact_rows_partial_keys
from starcube.plans import summaries as S
from tests.edge_rows import edge_rows

D = Decimal


def test_full_key_rollup_matches_hand_computed_table(spark):
    got = {tuple(r) for r in S.mv_mortality_rollup(edge_rows(spark), grouping_id="grouping_id").collect()}
    expected = {
        ("AFRICA", "Low", 0, 1, 300, 150, D("50.00")),
        ("ASIA", "Medium", 0, 4, 3600, 1000, D("27.50")),
        ("EUROPE", "High", 0, 2, 1400, 140, D("10.01")),
        ("Europe", "High", 0, 2, 840, 168, D("20.00")),
        (None, "Low", 0, 1, 100, 60, None),
        ("AFRICA", None, 1, 1, 300, 150, D("50.00")),
        ("ASIA", None, 1, 4, 3600, 1000, D("27.50")),
        ("EUROPE", None, 1, 2, 1400, 140, D("10.01")),
        ("Europe", None, 1, 2, 840, 168, D("20.00")),
        (None, None, 1, 1, 100, 60, None),
        (None, None, 3, 10, 6240, 1518, D("24.45")),
    }
    assert got == expected


def test_fact_sizes_of_both_variants(spark):
    src = edge_rows(spark)
    assert fact_rows_full_keys(src).count() == 10
    assert fact_rows_partial_keys(src).count() == 14


def test_conflicting_country_multiplies_full_key_rows(spark):
    facts = fact_rows_full_keys(edge_rows(spark))
    gamma = facts.filter(F.col("country_name") == "Gamma").groupBy("source_row").count().collect()
    assert sorted(r["count"] for r in gamma) == [2, 2]


def test_summary_row_counts(spark):
    src = edge_rows(spark)
    sizes = {
        "mv_risk_factors_cube": S.mv_risk_factors_cube(src).count(),
        "mv_healthcare_analysis": S.mv_healthcare_analysis(src).count(),
        "mv_age_survival_analysis": S.mv_age_survival_analysis(src).count(),
        "mv_mortality_analysis": S.mv_mortality_analysis(src).count(),
        "mv_risk_factor_analysis": S.mv_risk_factor_analysis(src).count(),
        "mv_bc_overview": S.mv_bc_overview(src).count(),
    }
    assert sizes == {
        "mv_risk_factors_cube": 80,
        "mv_healthcare_analysis": 31,
        "mv_age_survival_analysis": 29,
        "mv_mortality_analysis": 11,
        "mv_risk_factor_analysis": 7,
        "mv_bc_overview": 14,
    }


def test_empty_input_keeps_only_grand_totals(spark):
    empty = edge_rows(spark).limit(0)
    assert [tuple(r) for r in S.mv_mortality_rollup(empty).collect()] == [(None, None, 0, None, None, None)]
    assert S.mv_risk_factors_cube(empty).count() == 1
    assert S.mv_mortality_analysis(empty).count() == 1
    assert [tuple(r) for r in S.mv_risk_factor_analysis(empty).collect()] == [(None, None, None, None)]
    assert S.mv_bc_overview(empty).count() == 1
    assert S.mv_healthcare_analysis(empty).count() == 0
    assert S.mv_age_survival_analysis(empty).count() == 0


def test_mean_ties_round_away_from_zero(spark):
    # 5,000 values of 1.01 and 5,001 of 1.00: the exact mean 1.0049995... rounds to 1.00.
    rows = [(1.01,)] * 5000 + [(1.00,)] * 5001
    df = spark.createDataFrame(rows, "x double").select(F.col("x").cast("decimal(5,2)").alias("x"))
    from starcube.functions.averages import rounded_mean

    got = df.agg(rounded_mean(F.sum("x"), F.count("x")).alias("m")).collect()[0]["m"]
    assert got == D("1.00")
