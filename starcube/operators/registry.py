"""Conforming reported country names to the country registry.

Names are compared after Unicode NFC normalisation, removal of outer white
space and full case folding.  The normalisation runs on the distinct
reported spellings only (a small table), and the registry (fixed size, a few
hundred names and aliases) is broadcast; the rows themselves are joined to
the resulting spelling map, broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcube.functions.averages import unrounded_mean
from starcube.functions.names import normalized_name
from starcube.operators.sizing import written_side


def registry_names(registry: DataFrame) -> DataFrame:
    """One row per registry name or alias: ``__norm`` (normalised), ``country_code``, ``canonical_name``."""
    names = registry.select(
        "country_code",
        F.col("country_name").alias("canonical_name"),
        F.explode(F.array_union(F.array(F.col("country_name")),
                                F.coalesce(F.col("aliases"), F.array()))).alias("__name"),
    )
    return names.select(normalized_name("__name").alias("__norm"), "country_code", "canonical_name").distinct()


def spelling_map(source: DataFrame, registry: DataFrame) -> DataFrame:
    """Per distinct non-NULL reported ``country``: its normalised form and registry match (NULL if none)."""
    spellings = source.select("country").filter(F.col("country").isNotNull()).distinct()
    normed = spellings.select("country", normalized_name("country").alias("__norm"))
    return normed.join(F.broadcast(registry_names(registry)), "__norm", "left")


def conform_country_names(source: DataFrame, registry: DataFrame, row_id: str = "source_row") -> DataFrame:
    """Every row with its reported ``country``, registry ``country_code`` and ``canonical_name``."""
    mapping = written_side(spelling_map(source, registry).select("country", "country_code", "canonical_name"))
    return source.select(row_id, "country").join(mapping, "country", "left").select(
        row_id, "country", "country_code", "canonical_name")


def unknown_countries(source: DataFrame, registry: DataFrame) -> DataFrame:
    """Distinct reported names (exact text) matching no registry name or alias, with their row counts."""
    counts = (source.filter(F.col("country").isNotNull())
              .groupBy("country").agg(F.count(F.lit(1)).alias("rows")))
    mapping = spelling_map(source, registry)
    unknown = mapping.filter(F.col("country_code").isNull()).select("country")
    return counts.join(unknown, "country", "left_semi")


def country_name_variants(source: DataFrame) -> DataFrame:
    """Reported spellings sharing a normalised name with at least one other spelling."""
    counts = (source.filter(F.col("country").isNotNull())
              .groupBy("country").agg(F.count(F.lit(1)).alias("rows")))
    normed = counts.withColumn("normalized_name", normalized_name("country"))
    shared = (normed.groupBy("normalized_name").agg(F.count(F.lit(1)).alias("__spellings"))
              .filter(F.col("__spellings") > 1))
    return normed.join(shared, "normalized_name", "left_semi").select("normalized_name", "country", "rows")


def registry_attribute_mismatches(source: DataFrame, registry: DataFrame) -> DataFrame:
    """Rows whose region or HDI category differs from their registry entry, counted per staged value."""
    pre = (source.filter(F.col("country").isNotNull())
           .groupBy("country", "region", "hdi_category").agg(F.count(F.lit(1)).alias("__n")))
    mapping = spelling_map(source, registry).filter(F.col("country_code").isNotNull()).select(
        "country", "country_code")
    entries = F.broadcast(registry.select(
        "country_code", F.col("region").alias("__reg_region"), F.col("hdi_category").alias("__reg_hdi")))
    matched = pre.join(mapping, "country").join(entries, "country_code")
    differs = ~F.col("region").eqNullSafe(F.col("__reg_region")) | ~F.col("hdi_category").eqNullSafe(
        F.col("__reg_hdi")) | F.col("region").isNull() | F.col("hdi_category").isNull()
    return (matched.filter(differs).groupBy("country_code", "region", "hdi_category")
            .agg(F.sum("__n").cast("long").alias("rows")))


def country_spelling_suggestions(source: DataFrame, registry: DataFrame) -> DataFrame:
    """The registry countries closest to each reported name that matches none, by edit distance.

    Names are compared in normalised form; a country's distance is that of its
    nearest name or alias, and ties give a row each.  The registry's names
    (fixed size) reach the distinct unknown names as one array.
    """
    names = registry_names(registry).agg(
        F.collect_list(F.struct("__norm", "country_code", "canonical_name"))).scalar()
    unknown = written_side(unknown_countries(source, registry).withColumn("__norm", normalized_name("country")))
    measured = unknown.withColumn("__names", names).withColumn("__near", F.transform("__names", lambda n: F.struct(
        n["country_code"].alias("country_code"), n["canonical_name"].alias("canonical_name"),
        F.levenshtein(F.col("__norm"), n["__norm"]).alias("distance"))))
    least = measured.withColumn("__least", F.array_min(F.transform("__near", lambda n: n["distance"])))
    closest = F.array_distinct(F.filter("__near", lambda n: n["distance"] == F.col("__least")))
    return least.select("country", "rows", F.inline(closest)).select(
        "country", "country_code", "canonical_name", "distance", "rows")


# Rates from summed counts: (name, factor, dividend, divisor).
WEIGHTED_RATES = [
    ("incidence", 100_000, "breast_cancer_cases", "women_population"),
    ("death_rate", 100_000, "breast_cancer_deaths", "women_population"),
    ("fatality", 100, "breast_cancer_deaths", "breast_cancer_cases"),
]
# Means of rates as reported: (name, source column).
REPORTED_RATES = [
    ("reported_incidence", "cases_per_100k"),
    ("reported_death_rate", "deaths_per_100k"),
    ("reported_mortality", "mortality_rate"),
]


def weighted_country_rates(source: DataFrame, registry: DataFrame) -> DataFrame:
    """Per registry country: rates from summed counts beside the unweighted means of reported rates.

    A rate uses the rows that have both of its counts; it is NULL without such
    rows or with a divisor of 0.  Countries without records are listed too.
    """
    sums = [F.count(F.lit(1)).alias("records")]
    for name, _, top, bottom in WEIGHTED_RATES:
        both = F.col(top).isNotNull() & F.col(bottom).isNotNull()
        sums += [F.sum(F.when(both, F.col(c)).cast("decimal(20,0)")).alias(f"{name}_{part}")
                 for part, c in (("top", top), ("bottom", bottom))]
    for name, c in REPORTED_RATES:
        sums += [F.sum(c).alias(f"{name}_sum"), F.count(c).alias(f"{name}_n")]
    per_name = written_side(source.filter(F.col("country").isNotNull()).groupBy("country").agg(*sums))
    known = spelling_map(per_name, registry).filter("country_code IS NOT NULL").select("country", "country_code")
    per_country = per_name.join(known, "country").groupBy("country_code").agg(
        *[F.sum(c).alias(c) for c in per_name.columns if c != "country"])
    rates = [F.when(F.col(f"{name}_bottom") != 0,
                    F.lit(float(factor)) * F.col(f"{name}_top").cast("double") / F.col(f"{name}_bottom").cast("double"))
             .alias(name) for name, factor, _, _ in WEIGHTED_RATES]
    means = [unrounded_mean(F.col(f"{name}_sum"), F.col(f"{name}_n")).alias(name) for name, _ in REPORTED_RATES]
    return registry.select("country_code", "country_name").join(per_country, "country_code", "left").select(
        "country_code", "country_name", F.coalesce("records", F.lit(0)).cast("long").alias("records"), *rates, *means)
