"""Physical plans stay distributed: no cartesian products, no row-at-a-time Python, no sort-based
aggregation of the source, and Python only on the distinct reported names."""

from __future__ import annotations

import pytest

from starcube.plans import queries

READ_ONLY_JOBS = [
    "mv_mortality_rollup", "mv_risk_factors_cube", "mv_healthcare_analysis", "mv_age_survival_analysis",
    "mv_mortality_analysis", "mv_risk_factor_analysis", "mv_bc_overview", "rollup_variant_diff",
    "grouping_set_totals", "fact_full_keys", "fact_partial_keys", "partial_key_fanout",
    "reconcile_fact_to_source", "distinct_countries_by_region_hdi", "duplicate_records", "country_conflicts",
    "domain_violations", "field_count_errors", "file_quality_scorecard", "redelivered_files",
    "late_file_report", "conform_country_names", "unknown_countries", "registry_attribute_mismatches",
    "country_name_variants", "text_length_violations", "column_null_counts", "band_labels",
]
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "SortAggregate"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_plan_has_no_forbidden_operator(spark, tiny, name):
    plan = _plan(getattr(queries, name)(spark, tiny))
    assert not [op for op in FORBIDDEN if op in plan]


def test_name_normalisation_runs_on_distinct_names_only(spark, tiny):
    from starcube.operators.registry import spelling_map
    from starcube.sources.tables import country_registry, indicator_rows

    df = spelling_map(indicator_rows(spark, tiny), country_registry(spark, tiny))
    # The vectorised UDF sits above an aggregate of the distinct spellings.
    text = _plan(df)
    udf_at = text.index("ArrowEvalPython")
    assert "HashAggregate" in text[udf_at:]


def test_filters_and_columns_reach_the_scan(spark, tiny):
    text = _plan(queries.mv_mortality_rollup(spark, tiny))
    assert "PushedFilters: [IsNotNull(country)" in text or "IsNotNull(country)" in text
    assert "source_file" not in text
