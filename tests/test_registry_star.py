"""Jobs that count records for registry countries, and removal of replaced tables.

The registry and the reported names below are made up for the tests.
"""

from __future__ import annotations

import os
import unicodedata
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from starcube.layout import FULL_KEY_COLUMNS
from starcube.operators.registry import country_spelling_suggestions, weighted_country_rates
from starcube.plans import conformed, queries, warehouse
from starcube.sources.tables import country_registry, indicator_rows
from starcube.sources.warehouse import WarehouseStore
from tests.edge_rows import edge_rows

REGISTRY = [("AA", "Alpha", "EUROPE", "High", ["Alfa", None]), ("BB", "Beta", "ASIA", "Low", []),
            ("CC", "Betta", "ASIA", "Low", None), ("DD", "Delta", "AFRICA", "Low", ["Del"])]


def _registry(spark):
    return spark.createDataFrame(
        REGISTRY, "country_code string, country_name string, region string, hdi_category string, aliases array<string>")


def _norm(name):
    return unicodedata.normalize("NFC", name).strip().casefold()


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_spelling_suggestions_list_all_nearest_countries(spark):
    source = spark.createDataFrame([(n,) for n in ["Bexta", "Bexta", " ALFA ", "", "Δelta", None]], "country string")
    got = {(r["country"], r["country_code"], r["distance"], r["rows"])
           for r in country_spelling_suggestions(source, _registry(spark)).collect()}
    assert got == {("Bexta", "BB", 1, 2), ("Bexta", "CC", 1, 2), ("", "DD", 3, 1), ("Δelta", "DD", 1, 1)}


def _names(registry):
    return {_norm(n): r["country_code"] for r in registry for n in [r["country_name"], *(r["aliases"] or [])] if n}


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_suggestions_and_rates_equal_plain_loops(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    if not os.path.isdir(folder):
        pytest.skip(f"no {folder_name} folder")
    registry = country_registry(spark, folder).collect()
    names = _names(registry)
    rows = indicator_rows(spark, folder).collect()
    expected = set()
    for name, n in Counter(r["country"] for r in rows if r["country"] is not None).items():
        if _norm(name) not in names:
            near = defaultdict(lambda: 10**9)
            for other, code in names.items():
                near[code] = min(near[code], _distance(_norm(name), other))
            least = min(near.values())
            expected |= {(name, code, least, n) for code, d in near.items() if d == least}
    got = queries.country_spelling_suggestions(spark, folder).collect()
    assert {(r["country"], r["country_code"], r["distance"], r["rows"]) for r in got} == expected
    assert len(got) == len(expected)

    rates = {r["country_code"]: r for r in queries.weighted_country_rates(spark, folder).collect()}
    assert len(rates) == len(registry)
    for entry in registry:
        own = [r for r in rows if r["country"] is not None and names.get(_norm(r["country"])) == entry["country_code"]]
        both = [r for r in own if r["breast_cancer_cases"] is not None and r["women_population"] is not None]
        women = sum(r["women_population"] for r in both)
        incidence = 100_000 * sum(r["breast_cancer_cases"] for r in both) / women if women else None
        reported = [float(r["mortality_rate"]) for r in own if r["mortality_rate"] is not None]
        row = rates[entry["country_code"]]
        assert row["records"] == len(own)
        assert row["incidence"] == (pytest.approx(incidence) if women else None)
        assert row["reported_mortality"] == (pytest.approx(sum(reported) / len(reported)) if reported else None)


def test_rates_without_records_or_women_are_null(spark):
    source = edge_rows(spark).filter("country = 'Alpha'").withColumn("women_population", F.lit(0).cast("long"))
    rates = {r["country_code"]: r for r in weighted_country_rates(source, _registry(spark)).collect()}
    assert rates["AA"]["records"] == source.count() and rates["AA"]["incidence"] is None
    assert rates["BB"]["records"] == 0 and rates["BB"]["reported_mortality"] is None


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_conformed_star_holds_each_good_row_once(spark, data_root, scratch, folder_name):
    folder = os.path.join(data_root, folder_name)
    if not os.path.isdir(folder):
        pytest.skip(f"no {folder_name} folder")
    store = WarehouseStore(spark, os.path.join(scratch, "wh"))
    source, registry = indicator_rows(spark, folder), country_registry(spark, folder)
    run = conformed.load_conformed_star(source, registry, store)
    names = _names(registry.collect())
    rows = source.collect()
    good = Counter((r["source_row"], names[_norm(r["country"])]) for r in rows
                   if r["country"] is not None and _norm(r["country"]) in names
                   and all(r[c] is not None for c in FULL_KEY_COLUMNS))
    got = conformed.conformed_fact_rows(run).collect()
    assert Counter((r["source_row"], r["country_code"]) for r in got) == good and good
    assert store.table("quarantine").count() == len(rows) - len(got)
    assert store.table("quarantine").filter("reason IS NULL").count() == 0
    total = store.table("mv_mortality_rollup").agg(F.max("countries")).first()[0]
    assert total == len(got)


def test_replaced_tables_are_removed_and_current_ones_stay(spark, scratch):
    source = edge_rows(spark)
    root = os.path.join(scratch, "wh")
    store = WarehouseStore(spark, root)
    other = warehouse.load_full_keys(source, WarehouseStore(spark, root))  # another program's tables
    warehouse.load_full_keys(source, store)
    last = warehouse.load_full_keys(source, store)
    assert len(os.listdir(os.path.join(root, "runs"))) == 3
    store.remove_replaced(working=warehouse.WORKING_TABLES)
    for _ in range(2):
        assert sorted(os.listdir(os.path.join(root, "runs"))) == sorted([other.run_id, last.run_id])
        assert store.current_run().run_id == last.run_id
        held = [name for name, path in store.stored_tables() if last.run_id in path]
        assert len(held) == 9 and not set(held) & set(warehouse.WORKING_TABLES)
        assert store.table(warehouse.FACT_TABLE).count() == 10
        store.remove_replaced(working=warehouse.WORKING_TABLES)


def test_csv_load_sets_bad_records_aside_and_keeps_odd_text(spark, scratch):
    odd = ' a "b",\r\nc\\ '
    source = (edge_rows(spark).withColumn("country", F.when(F.col("country") == "Alpha", F.lit(odd)).otherwise(F.col("country")))
              .withColumn("region", F.when(F.col("source_row") == 2, F.lit("x" * 51)).otherwise(F.col("region"))))
    store = WarehouseStore(spark, os.path.join(scratch, "wh"))
    run = warehouse.export_and_load_csv(source, os.path.join(scratch, "csv"), store)
    assert [r["_reason"] for r in run.read("quarantine").collect()] == ["region: too long"]
    assert run.read("dim_country").filter(F.col("country_name") == odd).count() > 0
