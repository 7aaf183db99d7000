"""The star whose country dimension keeps each country's attributes over time.

A country's attributes at an extraction time are those of its first row of
that time.  Successive times with equal attributes form one version, and a
record meets the version that was valid when it was extracted, so it has at
most one fact, whatever the country reports before or after.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starcube.layout import DIM_COUNTRY, FULL_KEY_COLUMNS, MEASURES, STAR_DIMENSIONS, Dimension
from starcube.operators.dimensions import distinct_dimension
from starcube.operators.facts import all_not_null, keyed_fact_rows, number_fact
from starcube.operators.keys import dense_ids, first_row_per_key
from starcube.operators.sizing import working_files, written_side
from starcube.plans.warehouse import FACT_TABLE, check_and_summarize, star_checks
from starcube.sources.warehouse import WarehouseRun, WarehouseStore

COUNTRY_VERSION = Dimension(
    name=DIM_COUNTRY.name,
    key=DIM_COUNTRY.key,
    columns={**DIM_COUNTRY.columns, "valid_from": "valid_from", "valid_to": "valid_to"},
    lookup=("country_name", "valid_from"),
)
DIMENSIONS = (COUNTRY_VERSION, *STAR_DIMENSIONS[1:])
ATTRIBUTES = ["region", "hdi_category", "urbanization_rate", "gdp_per_capita"]


def attribute_times(source: DataFrame, row_id: str = "line_id", time: str = "extracted_at") -> DataFrame:
    """Per country and time with rows: the attributes then, and ``valid_from`` of the version they belong to.

    The first row per time is found by a combined aggregate, so the sort per
    country sees one row per time, however many rows the country has.
    """
    rows = source.filter(F.col("country").isNotNull()).select("country", time, row_id, *ATTRIBUTES)
    times = first_row_per_key(rows, ["country", time], row_id, ATTRIBUTES)
    by_time = Window.partitionBy("country").orderBy(time)
    own, before = F.struct(*ATTRIBUTES), F.lag(F.struct(*ATTRIBUTES)).over(by_time)
    starts = times.withColumn("_start", F.when(before.isNull() | ~own.eqNullSafe(before), F.col(time)))
    return starts.withColumn("valid_from", F.last("_start", ignorenulls=True).over(by_time)).drop("_start")


def country_versions(times: DataFrame, time: str = "extracted_at") -> DataFrame:
    """One row per version with ``valid_from`` and ``valid_to``, the start of the next one (NULL for the last)."""
    starts = times.filter(F.col(time) == F.col("valid_from"))
    following = F.lead("valid_from").over(Window.partitionBy("country").orderBy("valid_from"))
    return starts.select(F.col("country").alias("country_name"), *ATTRIBUTES, "valid_from", following.alias("valid_to"))


def load_country_history(source: DataFrame, store: WarehouseStore, row_id: str = "line_id",
                         time: str = "extracted_at") -> WarehouseRun:
    """Load the star with one country row per version and one fact per complete record.

    Every row counts for the versions, also one whose other columns are
    incomplete.  The order in which rows arrive changes nothing.
    """
    run = store.begin()
    with working_files(store.spark):
        times = written_side(attribute_times(source, row_id, time))
        tables = run.write_all({
            COUNTRY_VERSION.name: lambda: dense_ids(country_versions(times, time), COUNTRY_VERSION.key,
                                                    ["country_name", "valid_from"]),
            **{d.name: (lambda d=d: distinct_dimension(source, d)) for d in STAR_DIMENSIONS[1:]}})
        # Every record's own time has an entry, so the version valid then is found by equality.
        dated = source.filter(all_not_null(FULL_KEY_COLUMNS)).join(
            times.select("country", time, "valid_from"), ["country", time])
        fact = run.write(FACT_TABLE, number_fact(
            keyed_fact_rows(dated, tables, row_id=row_id, dimensions=DIMENSIONS), row_id))
        check_and_summarize(run, star_checks(fact, tables), {})
    run.publish()
    return run


def dated_fact_rows(run: WarehouseRun, row_id: str = "line_id") -> DataFrame:
    """The stored fact with the attributes and validity of its country version."""
    joined = run.read(FACT_TABLE).join(run.read(COUNTRY_VERSION.name), COUNTRY_VERSION.key)
    return joined.select(row_id, *COUNTRY_VERSION.attributes, "year", *MEASURES)
