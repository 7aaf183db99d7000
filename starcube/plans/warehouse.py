"""The warehouse loads: the full-key star, the partial-key star, and the full-key star from raw extracts.

Each load builds the four dimensions and the keyed fact, writes them into a
new run of a :class:`~starcube.sources.warehouse.WarehouseStore`, checks
primary keys, required columns and foreign keys on the written tables,
writes its summaries, and publishes the run only when every check passed.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcube.functions import bands
from starcube.functions.averages import rounded_mean
from starcube.layout import (
    DIM_COUNTRY,
    DIM_DEMOGRAPHICS,
    DIM_HEALTH_FACTORS,
    DIM_HEALTHCARE,
    FACT_ROW_COLUMNS,
    MEASURES,
    SOURCE_NAMES,
    STAR_DIMENSIONS,
    TEXT_LIMITS,
    Dimension,
    source_schema,
)
from starcube.operators.dimensions import distinct_dimension, first_row_dimension, tuple_support
from starcube.operators.facts import keyed_fact, star_join
from starcube.operators.quality import (
    check_foreign_key,
    check_not_null,
    check_primary_key,
    count_violations,
    CheckFailed,
)
from starcube.operators.sizing import working_files
from starcube.plans import summaries as S
from starcube.sources.csv import read_typed_csv, write_typed_csv
from starcube.sources.extract_lines import DELIVERY, delivery_verdicts, staged_records
from starcube.sources.warehouse import LoadRejected, WarehouseRun, WarehouseStore

FACT_TABLE = "fact_breast_cancer"
# One-row table with the largest source row id loaded so far.
ROW_ID_HIGH = "row_id_high"
# The deliveries whose records the star holds.
APPLIED = "applied_deliveries"
# Tables that only a later incremental load needs.
WORKING_TABLES = ("fact_partials", ROW_ID_HIGH)

FULL_KEY_SUMMARIES = {
    "mv_mortality_rollup": S.mv_mortality_rollup,
    "mv_risk_factors_cube": S.mv_risk_factors_cube,
    "mv_healthcare_analysis": S.mv_healthcare_analysis,
    "mv_age_survival_analysis": S.mv_age_survival_analysis,
}


def star_checks(fact: DataFrame, dims: dict[str, DataFrame]) -> dict[str, DataFrame]:
    keys = [d.key for d in STAR_DIMENSIONS]
    checks = {f"{FACT_TABLE}.pk": check_primary_key(fact, "fact_id"),
              f"{FACT_TABLE}.not_null": check_not_null(fact.select("fact_id", *keys, "year"),
                                                       ["fact_id", *keys, "year"])}
    for d in STAR_DIMENSIONS:
        checks[f"{d.name}.pk"] = check_primary_key(dims[d.name], d.key)
        checks[f"{FACT_TABLE}.fk_{d.key}"] = check_foreign_key(fact, dims[d.name], d.key)
    return checks


def _write_star(run: WarehouseRun, source: DataFrame, partial: bool, row_id: str,
                extra: dict[str, Callable[[], DataFrame]] | None = None,
                keep: tuple[str, ...] = ()) -> tuple[DataFrame, dict, DataFrame]:
    """Write the four dimensions (and ``extra`` tables) concurrently, then the keyed fact.

    Returns the stored fact, the stored dimensions, and the fact rows with the
    source columns ``keep``, which can be read as long as the working files exist.
    """
    builders: dict[str, Callable[[], DataFrame]] = {}
    for d in STAR_DIMENSIONS:
        if partial and d is DIM_COUNTRY:
            builders[d.name] = lambda: first_row_dimension(source, DIM_COUNTRY, row_id)
        else:
            builders[d.name] = lambda d=d: distinct_dimension(source, d)
    written = run.write_all({**builders, **(extra or {})})
    dims = {d.name: written[d.name] for d in STAR_DIMENSIONS}
    rows = keyed_fact(source, dims, partial=partial, row_id=row_id, keep=keep)
    return run.write(FACT_TABLE, rows.drop(*keep)), dims, rows


def check_and_summarize(run: WarehouseRun, checks: dict[str, DataFrame],
                         summaries: dict[str, Callable[[], DataFrame]]) -> None:
    """Count check violations and write the summaries concurrently; raise if any check failed."""
    with ThreadPoolExecutor(max_workers=1) as pool:
        counted = pool.submit(count_violations, checks)
        run.write_all(summaries)
        failures = {k: v for k, v in counted.result().items() if v}
    if failures:
        raise CheckFailed(failures)


def fact_rows(fact: DataFrame, dim_country: DataFrame, row_id: str = "source_row") -> DataFrame:
    """The stored fact as returned rows: ``row_id``, country tuple attributes, year, measures."""
    joined = fact.join(dim_country, DIM_COUNTRY.key)
    return joined.select(row_id, *FACT_ROW_COLUMNS)


def star_rows(run: WarehouseRun, row_id: str = "source_row") -> DataFrame:
    """The stored fact with all attributes of its four dimension rows in place of the keys."""
    joined = star_join(run.read(FACT_TABLE), [(run.read(d.name), d.key) for d in STAR_DIMENSIONS])
    return joined.select(row_id, *[a for d in STAR_DIMENSIONS for a in d.attributes], "year", *MEASURES)


def outcomes_by_four_dimensions(run: WarehouseRun) -> DataFrame:
    """Facts, cases, deaths, mean survival and mortality by an attribute of each stored dimension."""
    groups = [(DIM_COUNTRY, F.col("region")), (DIM_DEMOGRAPHICS, F.col("education_level")),
              (DIM_HEALTH_FACTORS, bands.obesity_band().alias("obesity_category")),
              (DIM_HEALTHCARE, bands.screening_band().alias("screening_category"))]
    star = star_join(run.read(FACT_TABLE), [(run.read(d.name).select(d.key, c), d.key) for d, c in groups])
    return star.groupBy("region", "education_level", "obesity_category", "screening_category").agg(
        F.count(F.lit(1)).alias("facts"),
        F.sum("breast_cancer_cases").alias("total_cases"),
        F.sum("breast_cancer_deaths").alias("total_deaths"),
        rounded_mean(F.sum("survival_rate"), F.count("survival_rate")).alias("avg_survival_rate"),
        rounded_mean(F.sum("mortality_rate"), F.count("mortality_rate")).alias("avg_mortality_rate"))


def support_table(dim: Dimension) -> str:
    """Name of the table that tells how many source rows hold each tuple of ``dim``."""
    return f"{dim.name}_support"


def load_full_keys(source: DataFrame, store: WarehouseStore, row_id: str = "source_row",
                   run: WarehouseRun | None = None, correctable: bool = False) -> WarehouseRun:
    """Full-key load: distinct-tuple dimensions, full-key fact, four summaries; published if checks pass.

    A ``correctable`` star also stores how many source rows hold each
    dimension tuple, so that rows can be taken out of it later.
    """
    run = run or store.begin()
    with working_files(store.spark):
        fact, dims, _ = _write_star(run, source, partial=False, row_id=row_id, extra={
            ROW_ID_HIGH: lambda: source.agg(F.max(row_id).cast("long").alias("high")),
            # One pass over the source feeds all four summaries.
            "fact_partials": lambda: S.full_key_stats(source),
        })
        if correctable:
            run.write_all({support_table(d): lambda d=d: tuple_support(source, dims[d.name], d) for d in STAR_DIMENSIONS})
        partials = S.Partials(run.read("fact_partials"), dims[DIM_COUNTRY.name].drop(DIM_COUNTRY.key))
        check_and_summarize(run, star_checks(fact, dims), {
            name: (lambda build=build: build(None, partials=partials)) for name, build in FULL_KEY_SUMMARIES.items()
        })
    run.publish()
    return run


def load_partial_keys(source: DataFrame, store: WarehouseStore, row_id: str = "source_row") -> WarehouseRun:
    """Partial-key load: one country row per name, partial-key fact, three summaries.

    A NULL country anywhere rejects the whole load before anything is written.
    """
    if source.filter(F.col("country").isNull()).limit(1).count() > 0:
        raise LoadRejected("a source row has a NULL country; the partial-key load requires one")
    return _publish_partial_keys(source, store.begin(), row_id)


def load_partial_keys_with_quarantine(source: DataFrame, store: WarehouseStore,
                                      row_id: str = "source_row") -> WarehouseRun:
    """Partial-key load of the rows that have a country; the others go to table ``quarantine``."""
    run = store.begin()
    run.write("quarantine", source.filter(F.col("country").isNull()))
    return _publish_partial_keys(source.filter(F.col("country").isNotNull()), run, row_id)


def _publish_partial_keys(source: DataFrame, run: WarehouseRun, row_id: str) -> WarehouseRun:
    with working_files(run.store.spark):
        fact, dims, rows = _write_star(run, source, partial=True, row_id=row_id, keep=S.FLAG_RATES)
        stats = run.write("fact_partials", S.partial_key_stats(rows, dims[DIM_COUNTRY.name]))
        partials = S.Partials(stats, dims[DIM_COUNTRY.name].drop(DIM_COUNTRY.key))
        check_and_summarize(run, star_checks(fact, dims), {
            "mv_mortality_analysis": lambda: S.mv_mortality_analysis(None, partials=partials),
            "mv_risk_factor_analysis": lambda: S.mv_risk_factor_analysis(None, partials=partials),
            "mv_bc_overview": lambda: S.mv_bc_overview(None, partials=partials),
        })
    run.publish()
    return run


def load_summary_partials(source: DataFrame, store: WarehouseStore) -> WarehouseRun:
    """Store the full-key fact statistics and, derived from them alone, the four full-key summaries."""
    run = store.begin()
    partials = S.stored_partials(run.write("summary_partials", S.summary_partials(source)))
    run.write_all({name: (lambda build=build: build(None, partials=partials))
                   for name, build in FULL_KEY_SUMMARIES.items()})
    run.publish()
    return run


def load_csv_files(path: str, store: WarehouseStore) -> WarehouseRun:
    """Full-key load of CSV files in the source layout, fields bound by position.

    Bad records go to table ``quarantine`` with their fields and the reason.
    Loaded records are numbered by ``record_id`` in no particular order.
    """
    run = store.begin()
    read = run.write("records", read_typed_csv(store.spark, path, source_schema(), TEXT_LIMITS, multi_line=True)
                     .withColumn("record_id", F.monotonically_increasing_id()))
    run.write("quarantine", read.filter("_bad").select("record_id", "_reason", "_fields"))
    return load_full_keys(read.filter(~F.col("_bad")).select("record_id", *SOURCE_NAMES), store, "record_id", run)


def export_and_load_csv(source: DataFrame, path: str, store: WarehouseStore) -> WarehouseRun:
    """Write the source columns as CSV files to the new folder ``path`` and load the warehouse from them."""
    write_typed_csv(source.select(*SOURCE_NAMES), path)
    return load_csv_files(path, store)


def stage_into(run: WarehouseRun, lines: DataFrame, lineage: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Write ``deliveries`` (one verdict per delivery), ``quarantine`` and ``staged_rows``; return the staged rows.

    The verdicts are written first, so the records are parsed once for the
    verdicts and once for the staged rows, and the quarantine is read from
    the small verdict table.
    """
    verdicts = run.write("deliveries", delivery_verdicts(lines))
    run.write("quarantine", verdicts.filter(~F.col("clean")).select(
        *DELIVERY, "first_bad_line", "bad_records", "records"))
    clean = verdicts.filter("clean").select(*DELIVERY)
    return run.write("staged_rows", staged_records(lines, extra=lineage, clean=clean))


def stage_extracts(lines: DataFrame, store: WarehouseStore) -> WarehouseRun:
    """Stage clean deliveries into ``staged_rows`` and record rejected ones in ``quarantine``."""
    run = store.begin()
    stage_into(run, lines)
    run.publish()
    return run


def load_first_deliveries(lines: DataFrame, store: WarehouseStore) -> WarehouseRun:
    """Correctable full-key load of each file's earliest clean delivery.

    All clean deliveries are staged; ``applied_deliveries`` lists those that
    the star holds.
    """
    run = store.begin()
    staged = stage_into(run, lines)
    first = run.write(APPLIED, run.read("deliveries").filter("clean").groupBy("file_name").agg(
        F.min("received_at").alias("received_at")))
    return load_full_keys(staged.join(first, DELIVERY, "left_semi"), store, "line_id", run, correctable=True)


def refresh_from_extracts(lines: DataFrame, store: WarehouseStore) -> WarehouseRun:
    """End-to-end full-key refresh from raw extract lines, staged and loaded in one published run."""
    run = store.begin()
    staged = stage_into(run, lines)
    return load_full_keys(staged, store, row_id="line_id", run=run)
