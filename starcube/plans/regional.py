"""The regional model: the recoded region export and the regional star.

The regional extract has upper-case column names with inferred types.  Its
star has three dimensions (person, region, population), each a set of
distinct tuples with dense ids, and a factless fact with one row per
extract row.  Every column of the star is required.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcube.functions.bands import region_code, region_code_text
from starcube.operators.keys import dense_ids
from starcube.operators.sizing import working_files
from starcube.operators.quality import check_foreign_key, check_not_null, check_primary_key, require
from starcube.sources.csv import write_indexed_csv
from starcube.sources.warehouse import LoadRejected, WarehouseRun, WarehouseStore

PERSON = ["ACCESS_TO_CARE", "EDUCATION_LEVEL"]
REGION = ["REGION", "URBANIZATION_RATE", "GDP_PER_CAPITA"]
POPULATION = ["HEALTHCARE_EXPENDITURE", "SURVIVAL_RATE", "BREAST_CANCER_CASES", "BREAST_CANCER_DEATHS"]
REQUIRED = PERSON + REGION + POPULATION
MAX_EDUCATION_LEVEL = 255

# (table, foreign key in the fact, attributes)
DIMENSIONS = [
    ("Dim_Person", "PERSON_ID", PERSON),
    ("Dim_Region", "REGION_ID", REGION),
    ("Dim_Population", "POPULATION_ID", POPULATION),
]
FACT_TABLE = "Fact_cancerPerRegion"


def project_person(extract: DataFrame) -> DataFrame:
    """The person columns of every row, duplicates included."""
    return extract.select(*PERSON)


def project_region(extract: DataFrame) -> DataFrame:
    """The region columns of every row with REGION replaced by its integer code."""
    return extract.select(*REGION).withColumn("REGION", region_code("REGION"))


def project_population(extract: DataFrame) -> DataFrame:
    """The population columns of every row, duplicates included."""
    return extract.select(*POPULATION)


def conformed(extract: DataFrame) -> DataFrame:
    """The nine star columns with their target types; REGION becomes its code as text."""
    return extract.select(
        "ROW_ID",
        F.col("ACCESS_TO_CARE").cast("double"),
        F.col("EDUCATION_LEVEL").cast("string"),
        region_code_text("REGION").alias("REGION"),
        F.col("URBANIZATION_RATE").cast("double"),
        F.col("GDP_PER_CAPITA").cast("double"),
        F.col("HEALTHCARE_EXPENDITURE").cast("double"),
        F.col("SURVIVAL_RATE").cast("double"),
        F.col("BREAST_CANCER_CASES").cast("int"),
        F.col("BREAST_CANCER_DEATHS").cast("int"),
    )


def regional_dimension(extract: DataFrame, attributes: list[str]) -> DataFrame:
    """Distinct tuples of ``attributes`` (NULLs equal, NaN equals NaN) with ids 1..n."""
    return dense_ids(conformed(extract).select(*attributes).distinct(), "id", attributes)


def required_nulls(extract: DataFrame) -> DataFrame:
    """(ROW_ID, column_name) for every NULL, or NaN in a DOUBLE column, among the required columns."""
    return check_not_null(extract.select("ROW_ID", *REQUIRED), REQUIRED, nan_is_null=True).select(
        "ROW_ID", "column_name")


def region_export_frame(extract: DataFrame) -> DataFrame:
    """Rows of the export before indexing: ROW_ID (order), REGION code, urbanization, GDP."""
    return extract.select(
        "ROW_ID",
        region_code("REGION").alias("REGION"),
        F.col("URBANIZATION_RATE").cast("double"),
        F.col("GDP_PER_CAPITA").cast("double"),
    )


def export_regions(extract: DataFrame, path: str) -> DataFrame:
    """Write the region export as one CSV file under ``path`` and return it read back.

    Columns read back: row_index, REGION, URBANIZATION_RATE, GDP_PER_CAPITA.
    """
    write_indexed_csv(region_export_frame(extract), path, ["ROW_ID"])
    spark = extract.sparkSession
    return spark.read.csv(
        path, header=True,
        schema="row_index bigint, REGION int, URBANIZATION_RATE double, GDP_PER_CAPITA double")


def load_regional_star(extract: DataFrame, store: WarehouseStore) -> WarehouseRun:
    """Load the regional star; any NULL or NaN in a required column rejects the load unwritten."""
    if required_nulls(extract).limit(1).count() > 0:
        raise LoadRejected("a required column of the regional star holds NULL or NaN")
    return _publish_star(extract, store.begin())


def load_regional_star_with_quarantine(extract: DataFrame, store: WarehouseStore) -> WarehouseRun:
    """Load the complete rows of the extract; the others go to table ``quarantine`` with the reasons.

    A row is incomplete if a required column holds NULL or NaN, its education
    level is longer than 255 characters, or its cases or deaths exceed INT.
    """
    doubles = {f.name for f in extract.schema.fields if f.dataType.typeName() in ("double", "float")}
    problems = [F.when(F.col(c).isNull() | (F.isnan(c) if c in doubles else F.lit(False)), F.lit(f"{c}: missing"))
                for c in REQUIRED]
    problems.append(F.when(F.length("EDUCATION_LEVEL") > MAX_EDUCATION_LEVEL, F.lit("EDUCATION_LEVEL: too long")))
    problems += [F.when(~F.col(c).between(-2**31, 2**31 - 1), F.lit(f"{c}: out of range")) for c in POPULATION[2:]]
    judged = extract.withColumn("reason", F.nullif(F.concat_ws("; ", *problems), F.lit("")))
    run = store.begin()
    run.write("quarantine", judged.filter("reason IS NOT NULL"))
    return _publish_star(judged.filter("reason IS NULL"), run)


def _publish_star(extract: DataFrame, run: WarehouseRun) -> WarehouseRun:
    with working_files(run.store.spark):
        _write_checked_star(conformed(extract), run)
    run.publish()
    return run


def _write_checked_star(rows: DataFrame, run: WarehouseRun) -> None:
    fact = rows.select("ROW_ID", *REQUIRED)
    dims = {}
    for table, fk, attrs in DIMENSIONS:
        dims[table] = run.write(table, dense_ids(rows.select(*attrs).distinct(), "id", attrs))
        fact = fact.join(dims[table].select(F.col("id").alias(fk), *attrs), attrs, "inner")
    keyed = dense_ids(fact.select("ROW_ID", *[fk for _, fk, _ in DIMENSIONS]), "id", ["ROW_ID"])
    stored = run.write(FACT_TABLE, keyed.select("id", *[fk for _, fk, _ in DIMENSIONS], "ROW_ID"))
    checks = {f"{FACT_TABLE}.pk": check_primary_key(stored, "id"),
              f"{FACT_TABLE}.rows": stored.join(rows.select("ROW_ID"), "ROW_ID", "full_outer")
              .filter(F.col("id").isNull())}
    for table, fk, attrs in DIMENSIONS:
        checks[f"{table}.pk"] = check_primary_key(dims[table], "id")
        checks[f"{table}.not_null"] = check_not_null(dims[table], attrs)
        checks[f"{FACT_TABLE}.fk_{fk}"] = check_foreign_key(stored, dims[table], fk, "id")
        checks[f"{FACT_TABLE}.not_null_{fk}"] = stored.filter(F.col(fk).isNull())
    require(checks)


def regional_star_rows(run: WarehouseRun) -> DataFrame:
    """The stored fact with dimension attributes in place of the ids."""
    out = run.read(FACT_TABLE)
    for table, fk, attrs in DIMENSIONS:
        out = out.join(run.read(table).select(F.col("id").alias(fk), *attrs), fk)
    return out.select("ROW_ID", *REQUIRED)
