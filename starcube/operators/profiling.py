"""Data profiles of the staged rows: NULL counts, duplicates, conflicts, rankings, estimates.

Each profile is one or two aggregations with map-side combining, so a
country holding a large share of the rows is collapsed before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcube.functions.bands import REGION_CODES, region_code
from starcube.layout import (
    DIM_COUNTRY,
    DIM_DEMOGRAPHICS,
    DIM_HEALTH_FACTORS,
    DIM_HEALTHCARE,
    SOURCE_NAMES,
    TEXT_LIMITS,
)
from starcube.operators.olap import rollup_agg, rows
from starcube.operators.sizing import written_side


def unpivot_counts(agg_row: DataFrame, names: Sequence[str], value: str, extra: Sequence[str] = ()) -> DataFrame:
    """Turn a one-row aggregate with one column per name into one row per name."""
    entries = F.array(*[
        F.struct(F.lit(n).alias("column_name"), F.col(n).alias(value)) for n in names
    ])
    return agg_row.select(F.inline(entries), *extra)


def column_null_counts(source: DataFrame, columns: Sequence[str] = SOURCE_NAMES) -> DataFrame:
    """One row per column: ``column_name``, ``null_count``, ``row_count``; one pass over the data."""
    agg = source.agg(
        *[F.count_if(F.col(c).isNull()).alias(c) for c in columns],
        F.count(F.lit(1)).alias("__rows"),
    )
    return unpivot_counts(agg, columns, "null_count", [F.col("__rows").alias("row_count")])


def text_length_violations(source: DataFrame, limits: dict[str, int] = TEXT_LIMITS,
                           row_id: str = "source_row") -> DataFrame:
    """One row per (row, text column) whose value is longer than the column's limit in characters."""
    checks = F.array(*[
        F.when(F.length(c) > F.lit(n), F.struct(F.lit(c).alias("column_name"),
                                                 F.length(c).cast("int").alias("length")))
        for c, n in limits.items()
    ])
    return source.select(row_id, F.inline(F.filter(checks, lambda x: x.isNotNull())))


def duplicate_records(source: DataFrame, columns: Sequence[str] = SOURCE_NAMES,
                      row_id: str = "source_row") -> DataFrame:
    """Groups of two or more rows equal in every source column (NULLs equal, text exact)."""
    groups = source.groupBy(*columns).agg(
        F.min(row_id).alias("first_source_row"), F.count(F.lit(1)).alias("copies"))
    return groups.filter(F.col("copies") > 1).select("first_source_row", "copies", "country")


def region_codes(source: DataFrame, row_id: str = "source_row") -> DataFrame:
    """Every row's region label with its integer region code."""
    return source.select(row_id, "region", region_code("region").alias("region_code"))


def unmapped_regions(source: DataFrame) -> DataFrame:
    """Row counts per region label the recode sends to code 0 (NULL included)."""
    mapped = F.col("region").isin(list(REGION_CODES))
    return (source.filter(~F.coalesce(mapped, F.lit(False)))
            .groupBy("region").agg(F.count(F.lit(1)).alias("rows")))


def country_conflicts(source: DataFrame) -> DataFrame:
    """Countries (exact text) reported with two or more attribute tuples."""
    attrs = [DIM_COUNTRY.source_of(a) for a in DIM_COUNTRY.attributes]
    per_tuple = (source.filter(F.col("country").isNotNull())
                 .groupBy(*attrs).agg(F.count(F.lit(1)).alias("__n")))
    per_country = per_tuple.groupBy("country").agg(
        F.count(F.lit(1)).alias("tuples"), F.sum("__n").cast("long").alias("rows"))
    return per_country.filter(F.col("tuples") > 1)


def _top(ranked: DataFrame, value: str, limit: int) -> DataFrame:
    order = [F.col(value).desc(), F.col("country").asc()]
    top = ranked.orderBy(*order).limit(limit)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_countries_by_rows(source: DataFrame, limit: int = 10) -> DataFrame:
    """The countries (exact text) with the most rows, ties by name; ``share`` of all rows."""
    per_country = source.groupBy("country").agg(F.count(F.lit(1)).alias("rows"))
    top = _top(per_country.filter(F.col("country").isNotNull()), "rows", limit)
    return top.select("rank", "country", "rows", (F.col("rows") / F.lit(source.count())).alias("share"))


def top_countries_by_cases(source: DataFrame, limit: int = 10) -> DataFrame:
    """The countries (exact text) with the largest case totals, ties by name."""
    per_country = (source.filter(F.col("country").isNotNull())
                   .groupBy("country").agg(F.sum("breast_cancer_cases").cast("long").alias("total_cases"))
                   .filter(F.col("total_cases").isNotNull()))
    return _top(per_country, "total_cases", limit).select("rank", "country", "total_cases")


def distinct_countries_by_region_hdi(source: DataFrame) -> DataFrame:
    """Distinct non-NULL countries and rows per (region, hdi_category), per region and overall.

    Rows are first reduced to one per (region, hdi_category, country) with a
    row count, so the distinct count in the rollup works on that small table.
    """
    pre = source.groupBy("region", "hdi_category", "country").agg(F.count(F.lit(1)).alias("n"))
    return rollup_agg(pre, ["region", "hdi_category"], [
        F.count_distinct("country").alias("countries"),
        rows("n").alias("rows"),
    ])


def approx_distinct_countries(source: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per region: HyperLogLog++ estimate of distinct countries (relative s.d. ``rsd``) and exact rows."""
    return source.groupBy("region").agg(
        F.approx_count_distinct("country", rsd).cast("double").alias("approx_countries"),
        F.count(F.lit(1)).alias("rows"),
    )


def approx_survival_quantiles(source: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per region: approximate median and 90th percentile of survival rate, and the exact count."""
    rated = source.filter(F.col("survival_rate").isNotNull())
    q = F.percentile_approx(F.col("survival_rate").cast("double"), [0.5, 0.9], accuracy)
    return rated.groupBy("region").agg(q.alias("__q"), F.count(F.lit(1)).alias("n")).select(
        "region", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"), "n")


def approx_dimension_sizes(source: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated row counts of the four dimensions from one pass over the source.

    Each tuple is counted as a struct, so NULL attributes count as values.
    """
    dims = [DIM_COUNTRY, DIM_DEMOGRAPHICS, DIM_HEALTH_FACTORS, DIM_HEALTHCARE]
    agg = source.agg(*[
        F.approx_count_distinct(F.struct(*[F.col(d.source_of(a)) for a in d.attributes]), rsd)
        .cast("double").alias(d.name)
        for d in dims
    ])
    entries = F.array(*[
        F.struct(F.lit(d.name).alias("dimension"), F.col(d.name).alias("approx_rows")) for d in dims
    ])
    return agg.select(F.inline(entries))


def dimension_sizes(source: DataFrame) -> DataFrame:
    """Exact row counts of the four dimensions (distinct tuples, NULLs equal), one aggregation each."""
    dims = [DIM_COUNTRY, DIM_DEMOGRAPHICS, DIM_HEALTH_FACTORS, DIM_HEALTHCARE]
    sizes = None
    for d in dims:
        tuples = source.select(*[F.col(d.source_of(a)) for a in d.attributes]).distinct()
        one = tuples.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(d.name).alias("dimension"), "rows")
        sizes = one if sizes is None else sizes.unionByName(one)
    return sizes


def _unit_hash(col: Column, seed: int) -> Column:
    """A uniform pseudo-random number in [0, 1) derived from ``col`` and ``seed``."""
    bits = F.xxhash64(col, F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1))
    return bits.cast("double") / F.lit(float(1 << 53))


def stratified_sample(source: DataFrame, stratum: str, per_stratum: int = 100, row_id: str = "source_row",
                      seed: int = 17) -> DataFrame:
    """Exactly ``min(r, per_stratum)`` rows of every stratum with ``r`` rows, uniformly without replacement.

    Each row gets a pseudo-random key hashed from its id; a stratum's sample
    is its ``per_stratum`` smallest keys.  To avoid ranking every row of a
    large stratum in one task, rows are first thinned to those whose key is
    below a per-stratum threshold that keeps a few more candidates than
    needed; the rank then runs over those candidates only.  Strata whose
    candidates fall short (a rare event) are redone with a larger threshold,
    so the result is always exact.  Rows with a NULL stratum are not sampled.
    """
    keyed = source.filter(F.col(stratum).isNotNull()).select(
        row_id, stratum, _unit_hash(F.col(row_id), seed).alias("__u"))
    # One row per stratum; stored (and broadcast after a size check) so that
    # each round reuses it without a scan.
    counts = written_side(keyed.groupBy(stratum).agg(F.count(F.lit(1)).alias("__r")))
    k = float(per_stratum)
    margin = 1.0
    picked = None
    pending = counts
    while True:
        slack = margin * (k + 6.0 * k ** 0.5 + 20.0)
        limits = pending.select(stratum, "__r", F.least(F.lit(1.0), F.lit(slack) / F.col("__r")).alias("__p"))
        # Candidates are a few hundred rows per stratum: store them once, so the
        # ranking and the shortfall check below do not scan the source again.
        cands = (keyed.join(limits, stratum)
                 .filter((F.col("__u") < F.col("__p")) | (F.col("__p") >= 1.0))
                 .checkpoint(eager=True))
        by_stratum = Window.partitionBy(stratum)
        ranked = cands.select(
            row_id, stratum, "__r",
            F.row_number().over(by_stratum.orderBy("__u", row_id)).alias("__rank"),
            F.count(F.lit(1)).over(by_stratum).alias("__c"))
        have = cands.groupBy(stratum).agg(F.count(F.lit(1)).alias("__c"))
        short = (limits.join(have, stratum, "left")
                 .filter(F.coalesce(F.col("__c"), F.lit(0)) < F.least(F.col("__r"), F.lit(per_stratum)))
                 .select(stratum))
        good = ranked.filter((F.col("__rank") <= per_stratum)
                             & (F.col("__c") >= F.least(F.col("__r"), F.lit(per_stratum))))
        picked = good if picked is None else picked.unionByName(good)
        if short.limit(1).count() == 0:
            break
        pending = written_side(counts.join(short, stratum, "left_semi"))
        margin *= 4.0
    return picked.select(row_id, stratum)
