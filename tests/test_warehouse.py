"""Warehouse loads: checks before publication, all-or-nothing replacement, rejected inputs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from starcube.layout import DIM_COUNTRY, STAR_DIMENSIONS
from starcube.operators.facts import fact_rows_full_keys, keyed_fact_rows
from starcube.operators.quality import CheckFailed
from starcube.plans import regional, warehouse
from starcube.sources.tables import regional_extract
from starcube.sources.warehouse import LoadRejected, WarehouseStore
from tests.edge_rows import edge_rows


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_full_key_load_publishes_a_consistent_star(spark, scratch):
    src = edge_rows(spark)
    store = WarehouseStore(spark, os.path.join(scratch, "wh"))
    run = warehouse.load_full_keys(src, store)
    assert store.current_run().run_id == run.run_id
    fact = store.table(warehouse.FACT_TABLE)
    assert sorted(r["fact_id"] for r in fact.collect()) == list(range(1, 11))
    for d in STAR_DIMENSIONS:
        ids = sorted(r[d.key] for r in store.table(d.name).collect())
        assert ids == list(range(1, len(ids) + 1))
    assert fact.filter(F.col("year") != 2023).count() == 0
    _same(warehouse.fact_rows(fact, store.table(DIM_COUNTRY.name)), fact_rows_full_keys(src))
    assert store.table("mv_mortality_rollup").count() == 11


def test_failed_check_keeps_the_previous_tables(spark, scratch, monkeypatch):
    src = edge_rows(spark)
    store = WarehouseStore(spark, os.path.join(scratch, "wh"))
    first = warehouse.load_full_keys(src, store)

    def broken(fact, dims):
        # A fact row pointing at no country stands in for a broken load.
        return {"fk": fact.limit(1)}

    monkeypatch.setattr(warehouse, "star_checks", broken)
    with pytest.raises(CheckFailed):
        warehouse.load_full_keys(src, store)
    assert store.current_run().run_id == first.run_id


def test_rerun_replaces_every_table(spark, scratch):
    src = edge_rows(spark)
    store = WarehouseStore(spark, os.path.join(scratch, "wh"))
    warehouse.load_full_keys(src, store)
    second = warehouse.load_full_keys(src.filter(F.col("country") != "Alpha"), store)
    assert store.current_run().run_id == second.run_id
    assert store.table(warehouse.FACT_TABLE).count() == 9


def test_partial_key_load_rejects_null_country(spark, scratch):
    src = edge_rows(spark).withColumn("country", F.when(F.col("source_row") == 3, None).otherwise(F.col("country")))
    store = WarehouseStore(spark, os.path.join(scratch, "wh"))
    with pytest.raises(LoadRejected):
        warehouse.load_partial_keys(src, store)
    assert store.current_run() is None


def test_partial_key_load_fans_out(spark, scratch):
    store = WarehouseStore(spark, os.path.join(scratch, "wh"))
    warehouse.load_partial_keys(edge_rows(spark), store)
    assert store.table(warehouse.FACT_TABLE).count() == 14
    assert store.table(DIM_COUNTRY.name).count() == 7


def test_partial_key_load_takes_its_statistics_from_the_fact(spark, scratch, monkeypatch):
    """Matching every source row a second time would move as much data as building the fact."""
    from starcube.plans import summaries as S

    def matched_again(*_):
        raise AssertionError("the source rows were matched again")

    expected = S.mv_mortality_analysis(edge_rows(spark)).collect()
    monkeypatch.setattr(S, "with_partial_matches", matched_again)
    store = WarehouseStore(spark, os.path.join(scratch, "wh"))
    warehouse.load_partial_keys_with_quarantine(edge_rows(spark), store)
    assert sorted(map(str, store.table("mv_mortality_analysis").collect())) == sorted(map(str, expected))


def test_country_copies_are_made_after_the_other_lookups(spark, scratch):
    """A country with several tuples multiplies its rows; no later join may have to move the copies."""
    store = WarehouseStore(spark, os.path.join(scratch, "wh"))
    run = warehouse.load_full_keys(edge_rows(spark), store)
    rows = keyed_fact_rows(edge_rows(spark), {d.name: run.read(d.name) for d in STAR_DIMENSIONS})
    joins = [line for line in rows._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join Inner" in line]
    assert len(joins) == 4 and "country" in joins[0]


def test_regional_star_requires_every_column(spark, small, scratch):
    extract = regional_extract(spark, small)
    store = WarehouseStore(spark, os.path.join(scratch, "regional"))
    with pytest.raises(LoadRejected):
        regional.load_regional_star(extract, store)
    complete = extract.join(regional.required_nulls(extract), "ROW_ID", "left_anti")
    run = regional.load_regional_star(complete, store)
    rows = regional.regional_star_rows(run)
    assert rows.count() == complete.count()
    assert rows.filter(~F.col("REGION").isin("0", "1", "2", "3", "4", "5", "6")).count() == 0


def test_region_export_writes_one_indexed_file(spark, small, scratch):
    path = os.path.join(scratch, "export")
    back = regional.export_regions(regional_extract(spark, small), path)
    files = [f for f in os.listdir(path) if f.endswith(".csv")]
    assert len(files) == 1
    with open(os.path.join(path, files[0])) as fh:
        assert fh.readline().rstrip("\n") == ",REGION,URBANIZATION_RATE,GDP_PER_CAPITA"
    idx = [r["row_index"] for r in back.collect()]
    assert idx == list(range(len(idx)))


def test_stored_summaries_equal_direct_summaries(spark, small, scratch):
    from starcube.plans import summaries as S
    from starcube.sources.tables import indicator_rows

    src = indicator_rows(spark, small)
    store = WarehouseStore(spark, os.path.join(scratch, "wh"))
    warehouse.load_full_keys(src, store)
    _same(store.table("mv_mortality_rollup"), S.mv_mortality_rollup(src))
    _same(store.table("mv_risk_factors_cube"), S.mv_risk_factors_cube(src))
    _same(store.table("mv_healthcare_analysis"), S.mv_healthcare_analysis(src))
    _same(store.table("mv_age_survival_analysis"), S.mv_age_survival_analysis(src))


def test_stored_partial_key_summaries_equal_direct_ones(spark, scratch):
    from starcube.plans import summaries as S

    src = edge_rows(spark)
    store = WarehouseStore(spark, os.path.join(scratch, "wh"))
    warehouse.load_partial_keys(src, store)
    _same(store.table("mv_mortality_analysis"), S.mv_mortality_analysis(src))
    _same(store.table("mv_risk_factor_analysis"), S.mv_risk_factor_analysis(src))
    _same(store.table("mv_bc_overview"), S.mv_bc_overview(src))
