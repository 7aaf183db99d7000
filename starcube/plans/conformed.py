"""The star whose country dimension is the country registry.

Each record counts for the registry country that its reported name means, so
a country has one dimension row however its name, region or HDI category was
reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcube.layout import FULL_KEY_COLUMNS, MEASURES, STAR_DIMENSIONS, Dimension
from starcube.operators.dimensions import distinct_dimension
from starcube.operators.facts import keyed_fact_rows, number_fact
from starcube.operators.registry import spelling_map
from starcube.operators.sizing import working_files, written_side
from starcube.plans import summaries as S
from starcube.plans.warehouse import FACT_TABLE, check_and_summarize, star_checks
from starcube.sources.warehouse import WarehouseRun, WarehouseStore

REGISTRY_COUNTRY = Dimension(
    name="dim_country",
    key="country_id",
    columns={c: c for c in ("country_code", "country_name", "region", "hdi_category")},
    lookup=("country_code",),
)
DIMENSIONS = (REGISTRY_COUNTRY, *STAR_DIMENSIONS[1:])


def load_conformed_star(source: DataFrame, registry: DataFrame, store: WarehouseStore,
                        row_id: str = "source_row") -> WarehouseRun:
    """Load every record of a known country with complete dimension columns as one fact row.

    The others go to table ``quarantine`` with the reasons.  The mortality
    rollup is computed from the stored fact.
    """
    run = store.begin()
    with working_files(store.spark):
        known = written_side(spelling_map(source, registry).filter("country_code IS NOT NULL")
                             .select("country", "country_code"))
        problems = [F.when(F.col("country_code").isNull(), F.lit("unknown country"))]
        problems += [F.when(F.col(c).isNull(), F.lit(f"{c}: missing")) for c in FULL_KEY_COLUMNS if c != "country"]
        judged = source.join(known, "country", "left").withColumn(
            "reason", F.nullif(F.concat_ws("; ", *problems), F.lit("")))
        good = judged.filter("reason IS NULL")
        tables = run.write_all({
            "quarantine": lambda: judged.filter("reason IS NOT NULL"),
            **{d.name: (lambda d=d: distinct_dimension(registry if d is REGISTRY_COUNTRY else good, d))
               for d in DIMENSIONS},
        })
        fact = run.write(FACT_TABLE, number_fact(
            keyed_fact_rows(good, tables, row_id=row_id, dimensions=DIMENSIONS), row_id))
        partials = S.stored_fact_partials(fact, tables[REGISTRY_COUNTRY.name], REGISTRY_COUNTRY.key)
        check_and_summarize(run, star_checks(fact, tables), {
            "mv_mortality_rollup": lambda: S.mv_mortality_rollup(None, partials=partials)})
    run.publish()
    return run


def conformed_fact_rows(run: WarehouseRun, row_id: str = "source_row") -> DataFrame:
    """The stored fact with the registry country's attributes in place of the keys."""
    joined = run.read(FACT_TABLE).join(run.read(REGISTRY_COUNTRY.name), REGISTRY_COUNTRY.key)
    return joined.select(row_id, *REGISTRY_COUNTRY.attributes, "year", *MEASURES)
