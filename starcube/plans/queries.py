"""Every named job of the library as a function of ``(spark, data_folder)``.

Each function reads the input tables it needs from ``data_folder`` (files
named ``<table>.parquet``), runs one job and returns its result as a
DataFrame.  Jobs that write tables (warehouse loads, exports, streams) put
them under the session's shared folder (see :func:`starcube.session.job_dir`)
and return what they wrote, read back.
"""

from __future__ import annotations

import hashlib
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starcube.functions import bands
from starcube.layout import (
    DIM_COUNTRY,
    DIM_DEMOGRAPHICS,
    DIM_HEALTH_FACTORS,
    DIM_HEALTHCARE,
    FACT_ROW_COLUMNS,
    FULL_KEY_COLUMNS,
    SOURCE_NAMES,
    STAR_DIMENSIONS,
    source_schema,
)
from starcube.operators import clustering, explanations, profiling, registry, suppression
from starcube.operators.dimensions import dimension_tuples, distinct_dimension, first_row_dimension
from starcube.operators.facts import (
    any_null,
    country_tuples,
    fact_rows_full_keys,
    fact_rows_partial_keys,
    full_key_eligible,
    with_partial_matches,
)
from starcube.operators.keys import dense_ids
from starcube.operators.sizing import written_side
from starcube.operators.uniqueness import minimal_keys
from starcube.plans import conformed, history, incremental, regional, rolling, summaries, warehouse
from starcube.plans import stored_rollups as rollup_store
from starcube.session import job_dir
from starcube.sources import extract_lines
from starcube.sources.tables import country_registry, indicator_lines, indicator_rows, regional_extract
from starcube.sources.warehouse import LoadRejected, WarehouseStore
from starcube.streaming import rollups, staging
from starcube.streaming.common import file_stream, has_batches, table_stream

# Bumped whenever the output of a streaming job changes, so that stored
# progress of an older version is not mistaken for this one's.
STATE_VERSION = "v6"
# Into how many files the clustered fact is cut.
FACT_FILES = 256


def _key(folder: str) -> str:
    return hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12]


def _fact_schema(row_id: str = "source_row") -> T.StructType:
    types = {f.name: f.dataType for f in source_schema().fields}
    types.update({"country_name": T.StringType(), "year": T.IntegerType()})
    return T.StructType([T.StructField(row_id, T.LongType())] +
                        [T.StructField(c, types[c]) for c in FACT_ROW_COLUMNS])


# ---------------------------------------------------------------- profiles

def column_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """NULLs per source column, and the row count."""
    return profiling.column_null_counts(indicator_rows(spark, folder))


def text_length_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Text values longer than the warehouse's declared lengths."""
    return profiling.text_length_violations(indicator_rows(spark, folder))


def duplicate_records(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of rows equal in all 25 source columns."""
    return profiling.duplicate_records(indicator_rows(spark, folder))


def region_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every row's region label and numeric region code."""
    return profiling.region_codes(indicator_rows(spark, folder))


def unmapped_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of region labels the numeric recode sends to 0."""
    return profiling.unmapped_regions(indicator_rows(spark, folder))


def band_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The seven bands of every row."""
    return indicator_rows(spark, folder).select(
        "source_row",
        bands.obesity_band().alias("obesity_band"),
        bands.smoking_band().alias("smoking_band"),
        bands.screening_band().alias("screening_band"),
        bands.expenditure_band().alias("expenditure_band"),
        bands.diagnosis_age_band().alias("diagnosis_age_band"),
        bands.obesity_flag().alias("obesity_flag"),
        bands.smoking_flag().alias("smoking_flag"),
    )


def country_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Countries reported with several attribute tuples."""
    return profiling.country_conflicts(indicator_rows(spark, folder)).select("country", "tuples", "rows")


def top_countries_by_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most frequent reported country names and their share of rows."""
    return profiling.top_countries_by_rows(indicator_rows(spark, folder))


def top_countries_by_cases(spark: SparkSession, folder: str) -> DataFrame:
    """The ten reported country names with the most cases."""
    return profiling.top_countries_by_cases(indicator_rows(spark, folder))


def distinct_countries_by_region_hdi(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct countries and rows by region and HDI with subtotals."""
    return profiling.distinct_countries_by_region_hdi(indicator_rows(spark, folder))


def approx_distinct_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct country names per region."""
    return profiling.approx_distinct_countries(indicator_rows(spark, folder))


def approx_survival_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of survival rate per region."""
    return profiling.approx_survival_quantiles(indicator_rows(spark, folder))


def approx_dimension_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated sizes of the four full-key dimensions."""
    return profiling.approx_dimension_sizes(indicator_rows(spark, folder))


def dimension_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Exact sizes of the four full-key dimensions, the figure the estimate approximates."""
    return profiling.dimension_sizes(indicator_rows(spark, folder))


def country_stratified_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Up to 100 random rows per reported country."""
    return profiling.stratified_sample(indicator_rows(spark, folder), "country", 100)


def dense_row_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Rows numbered 1..n in source order."""
    rows = indicator_rows(spark, folder).select("source_row")
    return dense_ids(rows, "row_number", ["source_row"]).select("source_row", "row_number")


# ---------------------------------------------------------------- registry

def country_spelling_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Closest registry countries for every reported name that matches none."""
    return registry.country_spelling_suggestions(indicator_rows(spark, folder), country_registry(spark, folder))


def weighted_country_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Rates per registry country from summed counts, beside the means of reported rates."""
    return registry.weighted_country_rates(indicator_rows(spark, folder), country_registry(spark, folder))


def conform_country_names(spark: SparkSession, folder: str) -> DataFrame:
    """Registry code and canonical name of every row's reported country."""
    return registry.conform_country_names(indicator_rows(spark, folder), country_registry(spark, folder))


def unknown_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Reported names matching no registry name or alias."""
    return registry.unknown_countries(indicator_rows(spark, folder), country_registry(spark, folder))


def country_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Spellings that differ only in case, outer blanks or Unicode form."""
    return registry.country_name_variants(indicator_rows(spark, folder))


def registry_attribute_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose region or HDI disagrees with their registry entry."""
    return registry.registry_attribute_mismatches(indicator_rows(spark, folder), country_registry(spark, folder))


# ---------------------------------------------------------------- star

def dim_country(spark: SparkSession, folder: str) -> DataFrame:
    """Full-key country dimension."""
    return distinct_dimension(indicator_rows(spark, folder), DIM_COUNTRY)


def dim_demographics(spark: SparkSession, folder: str) -> DataFrame:
    """Demographics dimension."""
    return distinct_dimension(indicator_rows(spark, folder), DIM_DEMOGRAPHICS)


def dim_health_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Health-factor dimension."""
    return distinct_dimension(indicator_rows(spark, folder), DIM_HEALTH_FACTORS)


def dim_healthcare(spark: SparkSession, folder: str) -> DataFrame:
    """Healthcare dimension."""
    return distinct_dimension(indicator_rows(spark, folder), DIM_HEALTHCARE)


def minimal_dimension_keys(spark: SparkSession, folder: str) -> DataFrame:
    """All smallest column sets that identify a row of each full-key dimension."""
    rows = indicator_rows(spark, folder)
    found = [(d.name, ",".join(key)) for d in STAR_DIMENSIONS
             for key in minimal_keys(written_side(dimension_tuples(rows, d)), list(d.attributes))]
    return spark.createDataFrame(found, "dimension string, key_columns string")


def dim_country_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Partial-key country dimension: one row per name from its first row."""
    return first_row_dimension(indicator_rows(spark, folder), DIM_COUNTRY, "source_row")


def fact_full_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Full-key fact rows, not written."""
    return fact_rows_full_keys(indicator_rows(spark, folder))


def fact_partial_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Partial-key fact rows with their fan-out, not written."""
    return fact_rows_partial_keys(indicator_rows(spark, folder))


def partial_key_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Source rows the partial-key lookups multiply, with match counts."""
    matched = with_partial_matches(indicator_rows(spark, folder))
    return matched.filter(F.col("fact_rows") > 1).select(
        "source_row", "factor_matches", "healthcare_matches", "fact_rows")


def reconcile_fact_to_source(spark: SparkSession, folder: str) -> DataFrame:
    """Per country: source rows, rows dropped by full keys, and fact rows of both loads."""
    src = indicator_rows(spark, folder)
    base = src.groupBy("country").agg(
        F.count(F.lit(1)).alias("source_rows"),
        F.count_if(any_null(FULL_KEY_COLUMNS)).alias("dropped_rows"))
    eligible = full_key_eligible(src).groupBy("country").agg(F.count(F.lit(1)).alias("__eligible"))
    tuples = country_tuples(src).groupBy(F.col("country_name").alias("country")).agg(
        F.count(F.lit(1)).alias("__tuples"))
    b = with_partial_matches(src).groupBy("country").agg(F.sum("fact_rows").alias("__b"))
    joined = base.join(eligible, "country", "left").join(tuples, "country", "left").join(b, "country", "left")
    return joined.select(
        "country", "source_rows", "dropped_rows",
        F.coalesce(F.col("__eligible") * F.col("__tuples"), F.lit(0)).cast("long").alias("a_fact_rows"),
        F.coalesce(F.col("__b"), F.lit(0)).cast("long").alias("b_fact_rows"),
    )


# ---------------------------------------------------------------- summaries

def mv_mortality_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Full-key mortality rollup."""
    return summaries.mv_mortality_rollup(indicator_rows(spark, folder))


def mv_risk_factors_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Full-key risk-factor cube."""
    return summaries.mv_risk_factors_cube(indicator_rows(spark, folder))


def mv_healthcare_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Full-key healthcare grouping sets."""
    return summaries.mv_healthcare_analysis(indicator_rows(spark, folder))


def mv_age_survival_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Full-key diagnosis-age grouping sets."""
    return summaries.mv_age_survival_analysis(indicator_rows(spark, folder))


def mv_mortality_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Partial-key mortality rollup."""
    return summaries.mv_mortality_analysis(indicator_rows(spark, folder))


def mv_risk_factor_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Partial-key obesity and smoking flag cube."""
    return summaries.mv_risk_factor_analysis(indicator_rows(spark, folder))


def mv_bc_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Partial-key overview grouping sets."""
    return summaries.mv_bc_overview(indicator_rows(spark, folder))


def mortality_rollup_with_grouping_id(spark: SparkSession, folder: str) -> DataFrame:
    """Full-key mortality rollup with a grouping id."""
    return summaries.mv_mortality_rollup(indicator_rows(spark, folder), grouping_id="grouping_id")


def rollup_variant_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Full-key and partial-key rollups compared group by group."""
    return summaries.rollup_variant_diff(indicator_rows(spark, folder))


def grouping_set_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per grouping set of the risk cube: groups and the sum of fact counts."""
    return summaries.grouping_set_totals(indicator_rows(spark, folder))


# ---------------------------------------------------------------- warehouse loads

def warehouse_full_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Load, check and publish the full-key star and its four summaries; return its fact rows."""
    store = WarehouseStore(spark, job_dir(spark, "warehouse_full_keys", _key(folder)))
    run = warehouse.load_full_keys(indicator_rows(spark, folder), store)
    return warehouse.fact_rows(run.read(warehouse.FACT_TABLE), run.read(DIM_COUNTRY.name))


def warehouse_partial_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Load the partial-key star; a NULL country rejects the load and nothing is returned."""
    store = WarehouseStore(spark, job_dir(spark, "warehouse_partial_keys", _key(folder)))
    try:
        run = warehouse.load_partial_keys(indicator_rows(spark, folder), store)
    except LoadRejected:
        return spark.createDataFrame([], _fact_schema())
    return warehouse.fact_rows(run.read(warehouse.FACT_TABLE), run.read(DIM_COUNTRY.name))


def incremental_star_update(spark: SparkSession, folder: str) -> DataFrame:
    """Add the clean extract deliveries to the full-key star loaded from the staged rows.

    The star is loaded from ``indicator_rows`` once; every call then adds the
    deliveries of ``indicator_lines`` not added before.  Returns the fact rows
    of the published star (new records carry row ids after the loaded ones).
    """
    store = WarehouseStore(spark, job_dir(spark, "incremental_star_update", STATE_VERSION, _key(folder)))
    if store.current_run() is None:
        warehouse.load_full_keys(indicator_rows(spark, folder), store)
    run = incremental.add_deliveries(store, indicator_lines(spark, folder))
    return warehouse.fact_rows(run.read(warehouse.FACT_TABLE), run.read(DIM_COUNTRY.name))


def replace_redelivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load the star from each file's first clean delivery, then correct it by the later ones.

    Returns the fact rows of the corrected star; its other tables, such as the
    list of replaced deliveries, stay in the store.
    """
    store = WarehouseStore(spark, job_dir(spark, "replace_redelivered_files", _key(folder)))
    warehouse.load_first_deliveries(indicator_lines(spark, folder), store)
    run = incremental.replace_redelivered(store)
    return warehouse.fact_rows(run.read(warehouse.FACT_TABLE), run.read(DIM_COUNTRY.name), "line_id")


def country_history_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Load the star that keeps country attributes over time from the clean deliveries; return its fact rows."""
    store = WarehouseStore(spark, job_dir(spark, "country_history_warehouse", _key(folder)))
    staged = warehouse.stage_into(store.begin(), indicator_lines(spark, folder), ("line_id", "extracted_at"))
    return history.dated_fact_rows(history.load_country_history(staged, store))


def publishable_case_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Case totals by registry country and education level, with small numbers hidden; stored and read back."""
    store = WarehouseStore(spark, job_dir(spark, "publishable_case_counts", _key(folder)))
    run = store.begin()
    table = run.write("publishable_case_counts", suppression.publishable_case_counts(
        indicator_rows(spark, folder), country_registry(spark, folder)))
    run.publish()
    return table


def rolling_year_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Twelve-month figures per month and region, answered from stored monthly results."""
    store = WarehouseStore(spark, job_dir(spark, "rolling_year_outcomes", _key(folder), uuid.uuid4().hex))
    staged = extract_lines.staged_records(indicator_lines(spark, folder), extra=("extracted_at",))
    return rolling.rolling_year(rolling.add_outcomes(store, staged).read(rolling.MONTHLY))


def explain_mortality_change(spark: SparkSession, folder: str) -> DataFrame:
    """The groups that explain why mean mortality in new deliveries differs from the loaded rows."""
    return explanations.explain_mortality_change(
        indicator_rows(spark, folder), extract_lines.staged_records(indicator_lines(spark, folder)))


def stored_rollups(spark: SparkSession, folder: str) -> DataFrame:
    """Store the eight most useful rollups of the fact statistics; list all rollups with their cost."""
    store = WarehouseStore(spark, job_dir(spark, "stored_rollups", _key(folder)))
    run = rollup_store.store_rollups(summaries.summary_partials(indicator_rows(spark, folder)), store)
    return run.read(rollup_store.CATALOG)


def fact_clustered_by_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Store the star's fact clustered by its four dimension keys; return how many files a filter on each reads."""
    store = WarehouseStore(spark, job_dir(spark, "fact_clustered_by_dimensions", _key(folder)))
    loaded = warehouse.load_full_keys(indicator_rows(spark, folder), store)
    keys = [d.key for d in STAR_DIMENSIONS]
    run = store.begin()
    for d in STAR_DIMENSIONS:
        run.keep(d.name, loaded)
    fact = run.write(warehouse.FACT_TABLE, clustering.clustered(loaded.read(warehouse.FACT_TABLE), keys, FACT_FILES))
    run.publish()
    read = [(key, *clustering.files_read(fact, key)) for key in keys]
    return spark.createDataFrame(read, "dimension_key string, files long, files_read double")


def warehouse_partial_keys_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Load the partial-key star from the rows that have a country; return its facts with all attributes."""
    store = WarehouseStore(spark, job_dir(spark, "warehouse_partial_keys_quarantine", _key(folder)))
    return warehouse.star_rows(warehouse.load_partial_keys_with_quarantine(indicator_rows(spark, folder), store))


def conformed_country_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Load the star whose country dimension is the registry; return its fact rows."""
    store = WarehouseStore(spark, job_dir(spark, "conformed_country_warehouse", _key(folder)))
    return conformed.conformed_fact_rows(conformed.load_conformed_star(
        indicator_rows(spark, folder), country_registry(spark, folder), store))


def csv_files_to_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Write the staged rows as CSV files, load the full-key star from them and return its fact rows."""
    base = job_dir(spark, "csv_files_to_warehouse", _key(folder))
    run = warehouse.export_and_load_csv(indicator_rows(spark, folder), f"{base}/csv/{uuid.uuid4().hex}",
                                        WarehouseStore(spark, base))
    return warehouse.fact_rows(run.read(warehouse.FACT_TABLE), run.read(DIM_COUNTRY.name),
                               row_id="record_id").drop("record_id")


def outcomes_by_four_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the full-key star and compare outcomes across attributes of its four dimensions."""
    store = WarehouseStore(spark, job_dir(spark, "outcomes_by_four_dimensions", _key(folder)))
    return warehouse.outcomes_by_four_dimensions(warehouse.load_full_keys(indicator_rows(spark, folder), store))


def summary_partials(spark: SparkSession, folder: str) -> DataFrame:
    """Store the full-key fact statistics and the summaries derived from them; return the statistics."""
    store = WarehouseStore(spark, job_dir(spark, "summary_partials", _key(folder)))
    return warehouse.load_summary_partials(indicator_rows(spark, folder), store).read("summary_partials")


def remove_replaced_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Load the full-key warehouse twice, remove what was replaced, and count the rows of what is left."""
    store = WarehouseStore(spark, job_dir(spark, "remove_replaced_tables", _key(folder), uuid.uuid4().hex))
    for _ in range(2):
        warehouse.load_full_keys(indicator_rows(spark, folder), store)
    store.remove_replaced(working=warehouse.WORKING_TABLES)
    counts = [spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
              for name, path in store.stored_tables()]
    return reduce(DataFrame.unionByName, counts)


# ---------------------------------------------------------------- extract lines

def stage_extract_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stage clean deliveries, quarantine the others; return the staged rows."""
    store = WarehouseStore(spark, job_dir(spark, "stage_extract_files", _key(folder)))
    run = warehouse.stage_extracts(indicator_lines(spark, folder), store)
    return run.read("staged_rows").select("file_name", "received_at", "line_no", *SOURCE_NAMES)


def quarantine_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected deliveries with their first bad line, bad record count and record count."""
    return extract_lines.quarantined_deliveries(indicator_lines(spark, folder))


def domain_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Fields of 25-field records that do not fit their column type."""
    return extract_lines.domain_violations(indicator_lines(spark, folder))


def field_count_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Record lines without exactly 25 fields."""
    return extract_lines.field_count_errors(indicator_lines(spark, folder))


def header_mismatch_report(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries whose header differs from the source layout."""
    return extract_lines.header_mismatch_report(indicator_lines(spark, folder))


def file_quality_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery: records, bad records, clean, late, redelivery."""
    return extract_lines.file_quality_scorecard(indicator_lines(spark, folder))


def redelivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files delivered more than once and whether the deliveries are identical."""
    return extract_lines.redelivered_files(indicator_lines(spark, folder))


def inferred_delivery_types(spark: SparkSession, folder: str) -> DataFrame:
    """Column names and inferred types of every delivery."""
    return extract_lines.inferred_types(indicator_lines(spark, folder))


def late_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries received more than 30 days after extraction."""
    return extract_lines.late_file_report(indicator_lines(spark, folder))


def extract_files_to_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the full-key warehouse from raw extract files; return its fact rows by line id."""
    store = WarehouseStore(spark, job_dir(spark, "extract_files_to_warehouse", _key(folder)))
    run = warehouse.refresh_from_extracts(indicator_lines(spark, folder), store)
    return warehouse.fact_rows(run.read(warehouse.FACT_TABLE), run.read(DIM_COUNTRY.name), row_id="line_id")


# ---------------------------------------------------------------- regional model

def region_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the indexed region CSV export and return it read back."""
    path = job_dir(spark, "region_export", _key(folder), "region.csv")
    return regional.export_regions(regional_extract(spark, folder), path)


def regional_person_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Regional person dimension."""
    return regional.regional_dimension(regional_extract(spark, folder), regional.PERSON)


def regional_region_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Regional region dimension (recoded region text, urbanization, GDP)."""
    return regional.regional_dimension(regional_extract(spark, folder), regional.REGION)


def regional_population_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Regional population dimension."""
    return regional.regional_dimension(regional_extract(spark, folder), regional.POPULATION)


def regional_required_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values among the regional star's required columns."""
    return regional.required_nulls(regional_extract(spark, folder))


def regional_star(spark: SparkSession, folder: str) -> DataFrame:
    """Load the regional star; a missing required value rejects it and nothing is returned."""
    store = WarehouseStore(spark, job_dir(spark, "regional_star", _key(folder)))
    try:
        run = regional.load_regional_star(regional_extract(spark, folder), store)
    except LoadRejected:
        schema = T.StructType([T.StructField("ROW_ID", T.LongType())] + [
            T.StructField(c, {"EDUCATION_LEVEL": T.StringType(), "REGION": T.StringType(),
                              "BREAST_CANCER_CASES": T.IntegerType(),
                              "BREAST_CANCER_DEATHS": T.IntegerType()}.get(c, T.DoubleType()))
            for c in regional.REQUIRED])
        return spark.createDataFrame([], schema)
    return regional.regional_star_rows(run)


def regional_star_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Load the regional star from the complete rows and set the others aside; return its rows."""
    store = WarehouseStore(spark, job_dir(spark, "regional_star_quarantine", _key(folder)))
    return regional.regional_star_rows(
        regional.load_regional_star_with_quarantine(regional_extract(spark, folder), store))


# ---------------------------------------------------------------- streams

def _stream_dirs(spark: SparkSession, name: str, folder: str) -> tuple[str, str]:
    base = job_dir(spark, "streams", name, STATE_VERSION, _key(folder))
    return f"{base}/out", f"{base}/checkpoint"


def _lines_stream(spark: SparkSession, folder: str) -> DataFrame:
    return table_stream(spark, folder, "indicator_lines", staging.LINES_SCHEMA)


def stream_stage_extract_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stage extract lines as a stream; return every staged row so far."""
    out, checkpoint = _stream_dirs(spark, "stream_stage_extract_files", folder)
    staging.stage_stream(_lines_stream(spark, folder), out, checkpoint)
    return staging.staged_rows(spark, out).select("file_name", "received_at", "line_no", *SOURCE_NAMES)


def stream_dedup_redelivered(spark: SparkSession, folder: str) -> DataFrame:
    """Stage each file name's first delivery only, as a stream."""
    out, checkpoint = _stream_dirs(spark, "stream_dedup_redelivered", folder)
    staging.stage_first_deliveries_stream(_lines_stream(spark, folder), out, checkpoint)
    return staging.staged_rows(spark, out).select("file_name", "received_at", "line_no", *SOURCE_NAMES)


def stream_mortality_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the full-key mortality rollup current over streamed rows; return the latest result."""
    out, checkpoint = _stream_dirs(spark, "stream_mortality_rollup", folder)
    rows_schema = source_schema([T.StructField("source_row", T.LongType()),
                                 T.StructField("source_file", T.StringType())])
    stream = table_stream(spark, folder, "indicator_rows", rows_schema)
    rollups.live_mortality_rollup(stream, out, checkpoint)
    if not has_batches(spark, out):
        # Nothing has streamed in yet: the rollup of no rows is its grand total.
        return rollups.rollup_from_partials(rollups.tuple_partials(spark.createDataFrame([], rows_schema)))
    return rollups.latest(spark, out, rollups.ROLLUP_SCHEMA)


def daily_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries, records and late records per UTC arrival day, as a stream."""
    out, checkpoint = _stream_dirs(spark, "daily_arrivals", folder)
    rollups.daily_arrivals(_lines_stream(spark, folder), out, checkpoint)
    return rollups.latest(spark, out, rollups.DAILY_SCHEMA)


def monthly_cases_by_region_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Cases per extraction month and region from streamed staging, late records dropped."""
    staged_out, staged_checkpoint = _stream_dirs(spark, "monthly_cases_staging", folder)
    staging.stage_stream(_lines_stream(spark, folder), staged_out, staged_checkpoint)
    out, checkpoint = _stream_dirs(spark, "monthly_cases_by_region_stream", folder)
    if not has_batches(spark, f"{staged_out}/staged"):
        return spark.createDataFrame([], rollups.MONTHLY_SCHEMA)
    staged = file_stream(spark, f"{staged_out}/staged", staging.CHANGES_SCHEMA)
    rollups.monthly_cases(staged, out, checkpoint)
    return rollups.latest(spark, out, rollups.MONTHLY_SCHEMA)
