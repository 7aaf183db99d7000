"""The seven warehouse summaries and their companions.

Summaries over the **full-key** fact (V1-V4) round their means to two places;
summaries over the **partial-key** fact (V5-V7) keep them unrounded.  Every
summary starts from a pre-aggregation of the source by reported country (and
the band keys it needs), which collapses the rows before any shuffle-heavy
step: the country lookup then joins a few hundred partial aggregates instead
of every row, and the grouping-set expansion works on those aggregates.
Counts and sums are combined exactly; means are divided last.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcube.functions import bands
from starcube.functions.averages import rounded_mean, unrounded_mean
from starcube.layout import DIM_COUNTRY
from starcube.operators.dimensions import first_rows
from starcube.operators.facts import country_tuples, full_key_eligible, lookup_country, with_partial_matches
from starcube.operators.olap import cube_agg, grouping_sets_agg, rollup_agg, rows

# Measures summed per group of the pre-aggregation: (name, source column).
_MEANS = {
    "mortality": "mortality_rate",
    "incidence": "cases_per_100k",
    "survival": "survival_rate",
}


def _partials(weight: Column | None) -> list[Column]:
    w = weight if weight is not None else F.lit(1)
    out = [
        F.sum(w).cast("long").alias("n"),
        F.sum(w * F.col("breast_cancer_cases")).cast("long").alias("cases"),
        F.sum(w * F.col("breast_cancer_deaths")).cast("long").alias("deaths"),
        F.sum(F.when(F.col("breast_cancer_cases").isNotNull(), w)).cast("long").alias("cases_n"),
        F.sum(F.when(F.col("breast_cancer_deaths").isNotNull(), w)).cast("long").alias("deaths_n"),
    ]
    for name, col in _MEANS.items():
        out.append(F.sum(w * F.col(col)).alias(f"{name}_sum"))
        out.append(F.sum(F.when(F.col(col).isNotNull(), w)).cast("long").alias(f"{name}_n"))
    return out


def full_key_partials(source: DataFrame, keys: dict[str, Column]) -> DataFrame:
    """Per country tuple and band keys: fact-row count, case/death sums, and mean numerators/denominators.

    The full-key fact holds one row per eligible source row and country tuple
    with an equal name; aggregating the source per reported name first and
    attaching the tuples afterwards gives the same sums.
    """
    eligible = full_key_eligible(source).select("country", *[k.alias(n) for n, k in keys.items()],
                                                "breast_cancer_cases", "breast_cancer_deaths",
                                                *_MEANS.values())
    pre = eligible.groupBy("country", *keys).agg(*_partials(None))
    return with_country_tuples(pre, country_tuples(source))


def with_country_tuples(stats: DataFrame, tuples: DataFrame) -> DataFrame:
    """Fact statistics per ``country`` spread over its tuples' regions and HDI categories.

    Tuples that agree in both count as a weight, so no country brings more
    rows than it has reported regions and categories.
    """
    weights = tuples.groupBy("country_name", "region", "hdi_category").agg(F.count(F.lit(1)).alias("__tuples"))
    sums = {f"{m}_sum" for m in _MEANS}
    return stats.join(weights, stats["country"] == weights["country_name"]).select(
        *[c for c in stats.columns if c not in PARTIAL_SUMS], "country_name", "region", "hdi_category",
        *[(F.col(c) * F.col("__tuples")).cast("decimal(25,2)" if c in sums else "long").alias(c)
          for c in PARTIAL_SUMS])


def partial_key_partials(source: DataFrame, keys: dict[str, Column], with_country: bool = True,
                         row_id: str = "source_row") -> DataFrame:
    """Like :func:`full_key_partials` for the partial-key fact, each row weighted by its m x n matches."""
    matched = with_partial_matches(source)
    pre = matched.groupBy("country", *[k.alias(n) for n, k in keys.items()]).agg(
        *_partials(F.col("fact_rows")))
    if not with_country:
        return pre
    return lookup_country(pre, first_rows(source, DIM_COUNTRY, row_id))


@dataclass(frozen=True)
class Partials:
    """Fact statistics already aggregated per reported country and band keys, with the country rows to attach.

    Without ``countries`` the statistics already have a region and an HDI category.

    A warehouse load computes these once (one pass over the source, stored as
    a table) and derives all of its summaries from them.
    """

    stats: DataFrame
    countries: DataFrame | None = None


def full_key_bands() -> dict[str, Column]:
    """Every band key used by the full-key summaries."""
    return {
        "education_level": F.col("education_level"),
        "obesity_category": bands.obesity_band(),
        "smoking_category": bands.smoking_band(),
        "screening_category": bands.screening_band(),
        "expenditure_category": bands.expenditure_band(),
        "diagnosis_age_category": bands.diagnosis_age_band(),
    }


# Source columns that decide the flags of the partial-key summaries.
FLAG_RATES = ("obesity_rate", "smoking_rate")


def partial_key_bands() -> dict[str, Column]:
    """Every band key used by the partial-key summaries."""
    return {"obesidad": bands.obesity_flag(), "tabaquismo": bands.smoking_flag()}


def full_key_stats(source: DataFrame, weight: Column | None = None) -> DataFrame:
    """Full-key fact statistics per reported country and every band key (before the country lookup).

    A ``weight`` of -1 gives what the rows take away from stored statistics.
    """
    keys = full_key_bands()
    eligible = full_key_eligible(source).select("country", *[k.alias(n) for n, k in keys.items()],
                                                "breast_cancer_cases", "breast_cancer_deaths",
                                                *_MEANS.values())
    return eligible.groupBy("country", *keys).agg(*_partials(weight))


def partial_key_stats(fact: DataFrame, countries: DataFrame) -> DataFrame:
    """Partial-key fact statistics per reported country and flag keys.

    ``fact`` holds the fact rows with the source columns ``FLAG_RATES``;
    ``countries`` is their country dimension.
    """
    keys = partial_key_bands()
    # Whole-number weights give the sums the types of those over matched source rows.
    pre = fact.groupBy(DIM_COUNTRY.key, *[k.alias(n) for n, k in keys.items()]).agg(
        *_partials(F.lit(1).cast("long")))
    names = countries.select(DIM_COUNTRY.key, F.col("country_name").alias("country"))
    return pre.join(names, DIM_COUNTRY.key).drop(DIM_COUNTRY.key)


# Columns of the fact statistics that are sums (everything else is a group key).
PARTIAL_SUMS = ["n", "cases", "deaths", "cases_n", "deaths_n", *[f"{m}_{k}" for m in _MEANS for k in ("sum", "n")]]


def merged_stats(stats: DataFrame) -> DataFrame:
    """Fact statistics added up per group, also those of withdrawn rows; groups left without rows disappear.

    A sum without a value left is NULL, as if it had never had one.
    """
    added = stats.groupBy(*[c for c in stats.columns if c not in PARTIAL_SUMS]).agg(*_resum()).filter("n > 0")
    counts = {"cases": "cases_n", "deaths": "deaths_n", **{f"{m}_sum": f"{m}_n" for m in _MEANS}}
    return added.select(*[F.when(F.col(counts[c]) > 0, F.col(c)).alias(c) if c in counts else F.col(c)
                          for c in stats.columns])


def _resum() -> list[Column]:
    out = [F.sum(c).cast("long").alias(c) for c in ("n", "cases", "deaths", "cases_n", "deaths_n")]
    for name in _MEANS:
        out.append(F.sum(f"{name}_sum").alias(f"{name}_sum"))
        out.append(F.sum(f"{name}_n").cast("long").alias(f"{name}_n"))
    return out


def _from_partials(partials: Partials, keys: dict[str, Column], with_country: bool = True) -> DataFrame:
    pre = partials.stats.groupBy("country", *keys).agg(*_resum())
    return lookup_country(pre, partials.countries) if with_country else pre


def _full_key_input(source: DataFrame | None, keys: dict[str, Column], partials: Partials | None) -> DataFrame:
    if partials is None:
        return full_key_partials(source, keys)
    if partials.countries is None:
        return partials.stats
    return with_country_tuples(_from_partials(partials, keys, with_country=False), partials.countries)


def _partial_key_input(source: DataFrame | None, keys: dict[str, Column], partials: Partials | None,
                       with_country: bool = True, row_id: str = "source_row") -> DataFrame:
    if partials is not None:
        return _from_partials(partials, keys, with_country)
    return partial_key_partials(source, keys, with_country, row_id)


# Stored names of the statistics, in table order.
STATISTICS = {"n": "facts", "cases": "total_cases", "deaths": "total_deaths",
              "mortality_sum": "mortality_sum", "mortality_n": "mortality_count",
              "survival_sum": "survival_sum", "survival_n": "survival_count",
              "incidence_sum": "incidence_sum", "incidence_n": "incidence_count"}


def summary_partials(source: DataFrame) -> DataFrame:
    """Full-key fact statistics per country, region, HDI category, education level and band.

    The four full-key summaries follow from this table alone.
    """
    stats = with_country_tuples(full_key_stats(source), country_tuples(source))
    return stats.select("country_name", "region", "hdi_category", *full_key_bands(),
                        *[(F.coalesce(c, F.lit(0).cast("long")) if c.endswith("_n") else F.col(c)).alias(name)
                          for c, name in STATISTICS.items()])


def stored_partials(table: DataFrame) -> Partials:
    """The input of the full-key summaries from a stored :func:`summary_partials` table."""
    return Partials(table.withColumnsRenamed({name: c for c, name in STATISTICS.items()}))


def stored_fact_partials(fact: DataFrame, countries: DataFrame, key: str) -> Partials:
    """Statistics of a stored fact per row of a country dimension that has a region and an HDI category."""
    return Partials(fact.groupBy(key).agg(*_partials(None)).join(countries, key))


def _total(name: str, out: str) -> Column:
    return F.sum(name).alias(out)


def _rounded(name: str, out: str) -> Column:
    return rounded_mean(F.sum(f"{name}_sum"), F.sum(f"{name}_n")).alias(out)


def _unrounded(name: str, out: str) -> Column:
    return unrounded_mean(F.sum(f"{name}_sum"), F.sum(f"{name}_n")).alias(out)


def mv_mortality_rollup(source: DataFrame | None, grouping_id: str | None = None,
                        partials: Partials | None = None) -> DataFrame:
    """Full-key fact by region and HDI category with subtotals and a grand total.

    Columns: region, hdi_category, [grouping_id], countries (fact rows),
    total_cases, total_deaths, avg_mortality_rate (rounded mean).
    """
    base = _full_key_input(source, {}, partials)
    return rollup_agg(base, ["region", "hdi_category"], [
        rows("n").alias("countries"),
        _total("cases", "total_cases"),
        _total("deaths", "total_deaths"),
        _rounded("mortality", "avg_mortality_rate"),
    ], grouping_id=grouping_id)


def mv_risk_factors_cube(source: DataFrame | None, grouping_id: str | None = None,
                         partials: Partials | None = None) -> DataFrame:
    """Full-key fact cubed over region, education level, obesity band and smoking band."""
    keys = full_key_bands()
    base = _full_key_input(source, {k: keys[k] for k in ("education_level", "obesity_category",
                                                          "smoking_category")}, partials)
    return cube_agg(base, ["region", "education_level", "obesity_category", "smoking_category"], [
        rows("n").alias("countries"),
        _rounded("incidence", "avg_incidence"),
        _rounded("mortality", "avg_mortality"),
    ], grouping_id=grouping_id)


HEALTHCARE_SETS = [
    ["region"],
    ["hdi_category"],
    ["screening_category"],
    ["expenditure_category"],
    ["region", "hdi_category"],
    ["region", "screening_category"],
    ["hdi_category", "expenditure_category"],
]


def mv_healthcare_analysis(source: DataFrame | None, partials: Partials | None = None) -> DataFrame:
    """Full-key fact over region, HDI, screening band and expenditure band: seven sets, no grand total."""
    keys = full_key_bands()
    base = _full_key_input(source, {k: keys[k] for k in ("screening_category", "expenditure_category")},
                           partials)
    keys = ["region", "hdi_category", "screening_category", "expenditure_category"]
    return grouping_sets_agg(base, keys, HEALTHCARE_SETS, [
        rows("n").alias("countries"),
        _rounded("survival", "avg_survival_rate"),
        _rounded("incidence", "avg_incidence"),
    ])


AGE_SETS = [
    ["region"],
    ["hdi_category"],
    ["diagnosis_age_category"],
    ["region", "hdi_category"],
    ["region", "diagnosis_age_category"],
    ["hdi_category", "diagnosis_age_category"],
]


def mv_age_survival_analysis(source: DataFrame | None, partials: Partials | None = None) -> DataFrame:
    """Full-key fact over region, HDI and diagnosis-age band: singles and pairs only."""
    base = _full_key_input(source, {"diagnosis_age_category": full_key_bands()["diagnosis_age_category"]},
                           partials)
    keys = ["region", "hdi_category", "diagnosis_age_category"]
    return grouping_sets_agg(base, keys, AGE_SETS, [
        rows("n").alias("countries"),
        _rounded("survival", "avg_survival_rate"),
        _rounded("incidence", "avg_incidence"),
        _rounded("mortality", "avg_mortality"),
    ])


def mv_mortality_analysis(source: DataFrame | None, row_id: str = "source_row",
                          partials: Partials | None = None) -> DataFrame:
    """Partial-key fact by region and HDI with subtotals and a grand total; unrounded mean."""
    base = _partial_key_input(source, {}, partials, row_id=row_id)
    return rollup_agg(base, ["region", "hdi_category"], [
        rows("n").alias("total_paises"),
        _total("cases", "casos_totales"),
        _total("deaths", "muertes_totales"),
        _unrounded("mortality", "tasa_mortalidad_promedio"),
    ])


def mv_risk_factor_analysis(source: DataFrame | None, partials: Partials | None = None) -> DataFrame:
    """Partial-key fact cubed over the two-level obesity and smoking flags; no row count."""
    base = _partial_key_input(source, partial_key_bands(), partials, with_country=False)
    return cube_agg(base, ["obesidad", "tabaquismo"], [
        _unrounded("incidence", "incidencia"),
        _unrounded("mortality", "mortalidad"),
    ])


OVERVIEW_SETS = [["region"], ["hdi_category"], ["region", "hdi_category"], []]


def mv_bc_overview(source: DataFrame | None, row_id: str = "source_row",
                   partials: Partials | None = None) -> DataFrame:
    """Partial-key fact by region, by HDI, by both and overall; unrounded mean mortality."""
    base = _partial_key_input(source, {}, partials, row_id=row_id)
    return grouping_sets_agg(base, ["region", "hdi_category"], OVERVIEW_SETS, [
        rows("n").alias("countries"),
        _unrounded("mortality", "avg_mortality"),
    ])


def mortality_rollup_partial_keys(source: DataFrame, grouping_id: str | None = "grouping_id",
                                  row_id: str = "source_row") -> DataFrame:
    """The mortality rollup over the partial-key fact, with the mean rounded like the full-key one."""
    base = partial_key_partials(source, {}, row_id=row_id)
    return rollup_agg(base, ["region", "hdi_category"], [
        rows("n").alias("countries"),
        _total("cases", "total_cases"),
        _total("deaths", "total_deaths"),
        _rounded("mortality", "avg_mortality_rate"),
    ], grouping_id=grouping_id)


def rollup_variant_diff(source: DataFrame) -> DataFrame:
    """Full-key and partial-key mortality rollups side by side, one row per group on either side."""
    keys = ["region", "hdi_category", "grouping_id"]
    a = mv_mortality_rollup(source, grouping_id="grouping_id").select(
        *keys, F.col("countries").alias("a_countries"), F.col("total_cases").alias("a_total_cases"),
        F.col("avg_mortality_rate").alias("a_avg_mortality_rate"))
    b = mortality_rollup_partial_keys(source).select(
        *[F.col(k).alias(f"__b_{k}") for k in keys],
        F.col("countries").alias("b_countries"), F.col("total_cases").alias("b_total_cases"),
        F.col("avg_mortality_rate").alias("b_avg_mortality_rate"))
    cond = None
    for k in keys:
        c = a[k].eqNullSafe(b[f"__b_{k}"])
        cond = c if cond is None else cond & c
    both = a.join(b, cond, "full_outer")
    return both.select(
        *[F.when(F.col("a_countries").isNotNull(), F.col(k)).otherwise(F.col(f"__b_{k}")).alias(k)
          for k in keys],
        "a_countries", "b_countries", "a_total_cases", "b_total_cases",
        "a_avg_mortality_rate", "b_avg_mortality_rate",
    )


def grouping_set_totals(source: DataFrame) -> DataFrame:
    """Per grouping set of the risk-factor cube: number of groups and the sum of their fact counts."""
    cube = mv_risk_factors_cube(source, grouping_id="grouping_id")
    return cube.groupBy("grouping_id").agg(
        F.count(F.lit(1)).alias("groups"),
        F.sum("countries").cast("long").alias("countries_total"),
    )
