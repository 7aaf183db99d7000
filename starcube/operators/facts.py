"""Fact assembly: dimension lookups by equality, full-key and partial-key variants.

Every lookup is an inner equi-join with ``=``: a NULL key finds nothing and
drops the row, and a key matching several dimension rows multiplies it.

Two facts are modelled:

* **full keys** - country matched on its name alone (a country reported with
  several attribute tuples yields one fact row per tuple), the other three
  dimensions on all their columns;
* **partial keys** - one country row per name, health factors matched on
  (obesity_rate, smoking_rate) and healthcare on (healthcare_expenditure,
  screening_rate), so a row yields m x n fact rows.

For returned fact rows and for summaries the lookups are reduced to what they
decide: a full-key lookup into a dimension built from the same source always
finds exactly the row's own tuple when none of its columns is NULL, so it
becomes a NULL filter; a partial-key lookup only multiplies the row, so it
becomes a join with per-key match counts.  Only the country lookup, which
can change the attributes a row carries, stays a join.  The keyed fact table
written by the warehouse jobs uses real joins, because it stores the ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcube.layout import (
    DIM_COUNTRY,
    DIM_HEALTH_FACTORS,
    DIM_HEALTHCARE,
    FACT_ROW_COLUMNS,
    FACT_YEAR,
    FULL_KEY_COLUMNS,
    MEASURES,
    PARTIAL_KEY_COLUMNS,
    STAR_DIMENSIONS,
    Dimension,
)
from starcube.operators.dimensions import dimension_tuples, first_rows
from starcube.operators.keys import dense_ids
from starcube.operators.sizing import written_side


def all_not_null(columns: list[str]):
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def any_null(columns: list[str]):
    return ~all_not_null(columns)


def full_key_eligible(source: DataFrame) -> DataFrame:
    """Source rows that survive the full-key lookups of demographics, health factors and healthcare."""
    return source.filter(all_not_null(FULL_KEY_COLUMNS))


def partial_key_eligible(source: DataFrame) -> DataFrame:
    """Source rows that can match in the partial-key fact."""
    return source.filter(all_not_null(PARTIAL_KEY_COLUMNS))


def country_tuples(source: DataFrame) -> DataFrame:
    """Distinct country attribute tuples of the whole source (the full-key country dimension, unkeyed)."""
    return dimension_tuples(source, DIM_COUNTRY)


def lookup_country(rows: DataFrame, countries: DataFrame) -> DataFrame:
    """Attach every country tuple whose name equals the row's ``country`` (inner, ``=``).

    The tuple's attributes replace the row's own region, HDI category,
    urbanization and GDP.  When ``rows`` are row-sized, pass the country side
    through :func:`starcube.operators.sizing.written_side`, so that
    Spark knows its size and can broadcast it.
    """
    own = {"region", "hdi_category", "urbanization_rate", "gdp_per_capita"}
    left = rows.drop(*[c for c in rows.columns if c in own])
    return left.join(countries, left["country"] == countries["country_name"], "inner")


def fact_rows_full_keys(source: DataFrame, row_id: str = "source_row") -> DataFrame:
    """Returned rows of the full-key fact: ``row_id``, the matched country tuple, year and measures."""
    eligible = full_key_eligible(source).select(row_id, "country", *MEASURES)
    joined = lookup_country(eligible, written_side(country_tuples(source)))
    return joined.select(row_id, *[_fact_col(c) for c in FACT_ROW_COLUMNS])


def _fact_col(c: str):
    if c == "year":
        return F.lit(FACT_YEAR).cast("int").alias("year")
    return F.col(c)


def partial_match_counts(source: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per partial key, how many distinct dimension tuples share it.

    Returns (health-factor matches keyed by obesity and smoking rate,
    healthcare matches keyed by expenditure and screening rate).
    """
    factors = dimension_tuples(source, DIM_HEALTH_FACTORS).groupBy(
        *DIM_HEALTH_FACTORS.partial_lookup).agg(F.count(F.lit(1)).alias("factor_matches"))
    care = dimension_tuples(source, DIM_HEALTHCARE).groupBy(
        *DIM_HEALTHCARE.partial_lookup).agg(F.count(F.lit(1)).alias("healthcare_matches"))
    return factors, care


def with_partial_matches(source: DataFrame, rows: DataFrame | None = None) -> DataFrame:
    """Partial-key-eligible rows with ``factor_matches``, ``healthcare_matches`` and ``fact_rows`` = their product.

    Match counts are computed over the whole ``source``; ``rows`` (default:
    the source itself) are the rows to annotate.
    """
    factors, care = (written_side(t) for t in partial_match_counts(source))
    base = partial_key_eligible(rows if rows is not None else source)
    return (
        base.join(factors, list(DIM_HEALTH_FACTORS.partial_lookup), "inner")
        .join(care, list(DIM_HEALTHCARE.partial_lookup), "inner")
        .withColumn("fact_rows", F.col("factor_matches") * F.col("healthcare_matches"))
    )


def fact_rows_partial_keys(source: DataFrame, row_id: str = "source_row") -> DataFrame:
    """Returned rows of the partial-key fact, one per combination of matches.

    The m x n copies of a source row are identical in every returned column,
    so they are produced by exploding the two counts one after the other
    rather than by joining the source with the dimensions.
    """
    countries = written_side(first_rows(source, DIM_COUNTRY, row_id))
    rows = with_partial_matches(source).select(
        row_id, "country", "factor_matches", "healthcare_matches", *MEASURES)
    joined = lookup_country(rows, countries)
    exploded = joined
    for matches in ("factor_matches", "healthcare_matches"):
        exploded = exploded.withColumn("__copy", F.explode(F.sequence(F.lit(1).cast("long"), matches)))
    return exploded.select(row_id, *[_fact_col(c) for c in FACT_ROW_COLUMNS])


def lookup_key(rows: DataFrame, dim_table: DataFrame, dim: Dimension, partial: bool = False) -> DataFrame:
    """Add ``dim.key`` to ``rows`` by equality on the dimension's lookup columns.

    ``rows`` carry source column names; the dimension is cut to its key and
    lookup columns (not deduplicated) before the join.
    """
    attrs = list(dim.partial_lookup if partial else dim.lookup)
    right = dim_table.select(dim.key, *[F.col(a).alias(dim.source_of(a)) for a in attrs])
    return rows.join(right, [dim.source_of(a) for a in attrs], "inner")


def keyed_fact_rows(source: DataFrame, dims: dict[str, DataFrame], partial: bool = False,
                    row_id: str = "source_row",
                    dimensions: tuple[Dimension, ...] = STAR_DIMENSIONS,
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """Fact rows with ``row_id``, the foreign keys, year, the measures and the source columns ``keep``, not yet numbered.

    The first dimension, the country, is looked up last: one name can match
    several of its rows, and no other join then has to move these copies.
    """
    needed = {*MEASURES, row_id, *keep}
    for d in dimensions:
        needed |= {d.source_of(a) for a in d.lookup}
    rows = source.select(*[c for c in source.columns if c in needed])
    for d in [*dimensions[1:], dimensions[0]]:
        rows = lookup_key(rows, dims[d.name], d, partial=partial and d is not DIM_COUNTRY)
    keys = [d.key for d in dimensions]
    return rows.select(row_id, *keys, F.lit(FACT_YEAR).cast("int").alias("year"), *MEASURES, *keep)


def keyed_fact(source: DataFrame, dims: dict[str, DataFrame], partial: bool = False,
               row_id: str = "source_row", start: int = 1, keep: tuple[str, ...] = ()) -> DataFrame:
    """The fact table with four foreign keys, year, the measures, ``row_id`` lineage and the source columns ``keep``.

    ``dims`` maps dimension names to written dimension tables.  ``fact_id``
    numbers the rows from ``start`` by ``row_id`` and then the foreign keys.
    """
    return number_fact(keyed_fact_rows(source, dims, partial, row_id, keep=keep), row_id, start)


def number_fact(rows: DataFrame, row_id: str = "source_row", start: int = 1) -> DataFrame:
    """Add ``fact_id`` from ``start`` in the order of ``row_id`` and the four foreign keys."""
    keys = [d.key for d in STAR_DIMENSIONS]
    return dense_ids(rows, "fact_id", [row_id, *keys], start=start)


def conform_columns(df: DataFrame, renames: dict[str, str], defaults: dict[str, object]) -> DataFrame:
    """Rename columns to the target's names and add omitted target columns with a default value."""
    out = df.withColumnsRenamed(renames) if renames else df
    for name, value in defaults.items():
        if name not in out.columns:
            out = out.withColumn(name, F.lit(value))
    return out


def star_join(fact: DataFrame, dims: list[tuple[DataFrame, str]]) -> DataFrame:
    """Join the fact to each (dimension table, key) on the surrogate key (inner, ``=``).

    The last dimension is joined first.  In the star's order that leaves the
    long texts of the country, a small table, out of the joins that move the
    fact.
    """
    out = fact
    for table, key in reversed(dims):
        out = out.join(table, key, "inner")
    return out
