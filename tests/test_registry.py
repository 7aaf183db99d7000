"""Conforming names to the registry: case, outer blanks and Unicode form do not matter."""

from __future__ import annotations

import unicodedata

from pyspark.sql import functions as F

from starcube.functions.names import normalize_text
from starcube.operators import registry
from starcube.sources.tables import country_registry, indicator_rows


def test_normalization_laws():
    name = "São Tomé"
    variants = [name, name.upper(), f"  {name}\t", unicodedata.normalize("NFD", name)]
    assert {normalize_text(v) for v in variants} == {normalize_text(name)}
    assert normalize_text("Straße") == normalize_text("STRASSE")


def test_conform_matches_brute_force(spark, small):
    src = indicator_rows(spark, small)
    reg = country_registry(spark, small)
    lookup = {}
    for r in reg.collect():
        for n in [r["country_name"], *(r["aliases"] or [])]:
            lookup[normalize_text(n)] = (r["country_code"], r["country_name"])
    got = {(r["country"], r["country_code"], r["canonical_name"])
           for r in registry.conform_country_names(src, reg).select("country", "country_code", "canonical_name")
           .distinct().collect()}
    spellings = [r["country"] for r in src.select("country").distinct().collect()]
    expected = {(s, *(lookup.get(normalize_text(s), (None, None)) if s is not None else (None, None)))
                for s in spellings}
    assert got == expected


def test_made_up_variants_conform_to_one_code(spark, small):
    reg = country_registry(spark, small)
    first = reg.orderBy("country_code").first()
    name = first["country_name"]
    # Spellings of a registry name made up for this test.
    rows = [(1, name), (2, name.upper()), (3, f" {name} "), (4, unicodedata.normalize("NFD", name)), (5, None),
            (6, "Nowhere Land")]
    src = spark.createDataFrame(rows, "source_row long, country string")
    got = {r["source_row"]: r["country_code"] for r in registry.conform_country_names(src, reg).collect()}
    assert got == {1: first["country_code"], 2: first["country_code"], 3: first["country_code"],
                   4: first["country_code"], 5: None, 6: None}
    unknown = {r["country"] for r in registry.unknown_countries(src, reg).collect()}
    assert unknown == {"Nowhere Land"}
    variants = {r["country"] for r in registry.country_name_variants(src).collect()}
    assert variants == {name, name.upper(), f" {name} ", unicodedata.normalize("NFD", name)}


def test_mismatches_compare_against_registry_entry(spark, small):
    src = indicator_rows(spark, small)
    reg = country_registry(spark, small)
    got = registry.registry_attribute_mismatches(src, reg)
    total = got.agg(F.sum("rows")).collect()[0][0] or 0
    conformed = registry.conform_country_names(src, reg).filter(F.col("country_code").isNotNull())
    joined = (conformed.join(src.select("source_row", "region", "hdi_category"), "source_row")
              .join(reg.select("country_code", F.col("region").alias("rr"), F.col("hdi_category").alias("rh")),
                    "country_code"))
    expected = joined.filter(~F.col("region").eqNullSafe(F.col("rr")) | ~F.col("hdi_category").eqNullSafe(
        F.col("rh"))).count()
    assert total == expected
