"""Streaming aggregations: the live mortality rollup, daily arrivals and monthly cases.

Each job keeps a small keyed state in Structured Streaming's state store
(one row per country tuple, per day, or per month and region) and, after
every micro-batch, publishes the complete current result as a snapshot
folder named by the batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starcube.functions.averages import rounded_mean
from starcube.functions.calendar import utc_month_start
from starcube.layout import DIM_COUNTRY, FULL_KEY_COLUMNS
from starcube.operators.facts import all_not_null
from starcube.operators.olap import rollup_agg, rows
from starcube.sources.extract_lines import LATE_AFTER_SECONDS, is_record
from starcube.streaming.common import read_latest_batch, run_to_completion, write_batch

ROLLUP_SCHEMA = T.StructType([
    T.StructField("region", T.StringType()),
    T.StructField("hdi_category", T.StringType()),
    T.StructField("countries", T.LongType()),
    T.StructField("total_cases", T.LongType()),
    T.StructField("total_deaths", T.LongType()),
    T.StructField("avg_mortality_rate", T.DecimalType(10, 2)),
])

DAILY_SCHEMA = T.StructType([
    T.StructField("day_start", T.TimestampType()),
    T.StructField("deliveries", T.LongType()),
    T.StructField("records", T.LongType()),
    T.StructField("late_records", T.LongType()),
])

MONTHLY_SCHEMA = T.StructType([
    T.StructField("month_start", T.TimestampType()),
    T.StructField("region", T.StringType()),
    T.StructField("records", T.LongType()),
    T.StructField("total_cases", T.LongType()),
])


def tuple_partials(rows_stream: DataFrame) -> DataFrame:
    """Streaming state per country tuple: full-key fact statistics of the rows carrying that tuple."""
    attrs = [DIM_COUNTRY.source_of(a) for a in DIM_COUNTRY.attributes]
    eligible = all_not_null(FULL_KEY_COLUMNS)
    return rows_stream.groupBy(*attrs).agg(
        F.count_if(eligible).alias("n"),
        F.sum(F.when(eligible, F.col("breast_cancer_cases"))).alias("cases"),
        F.sum(F.when(eligible, F.col("breast_cancer_deaths"))).alias("deaths"),
        F.sum(F.when(eligible, F.col("mortality_rate"))).alias("mortality_sum"),
        F.count(F.when(eligible, F.col("mortality_rate"))).alias("mortality_n"),
    )


def rollup_from_partials(partials: DataFrame) -> DataFrame:
    """The full-key mortality rollup from per-tuple statistics.

    A source row becomes one fact row per tuple of its country, so every
    tuple of a country carries the statistics of all the country's rows; a
    newly seen tuple therefore also re-adds the country's earlier rows.
    """
    named = partials.filter(F.col("country").isNotNull())
    per_country = named.groupBy("country").agg(
        F.sum("n").alias("n"), F.sum("cases").alias("cases"), F.sum("deaths").alias("deaths"),
        F.sum("mortality_sum").alias("mortality_sum"), F.sum("mortality_n").alias("mortality_n"))
    tuples = named.select("country", "region", "hdi_category")
    fact = per_country.filter("n > 0").join(tuples, "country")
    return rollup_agg(fact, ["region", "hdi_category"], [
        rows("n").alias("countries"),
        F.sum("cases").cast("long").alias("total_cases"),
        F.sum("deaths").cast("long").alias("total_deaths"),
        rounded_mean(F.sum("mortality_sum"), F.sum("mortality_n")).alias("avg_mortality_rate"),
    ])


def live_mortality_rollup(rows_stream: DataFrame, out: str, checkpoint: str) -> None:
    """Keep the full-key mortality rollup current while staged rows stream in."""

    def publish(state: DataFrame, batch_id: int) -> None:
        # The state holds one row per country tuple; it is read twice below, so
        # keep it instead of re-running the stateful step.
        state.persist()
        try:
            write_batch(rollup_from_partials(state), out, batch_id)
        finally:
            state.unpersist()

    run_to_completion(tuple_partials(rows_stream), checkpoint, publish, output_mode="complete")


def late(received: str = "received_at", extracted: str = "extracted_at"):
    micros = F.unix_micros(F.col(received)) - F.unix_micros(F.col(extracted))
    return micros > F.lit(LATE_AFTER_SECONDS * 1_000_000)


def daily_arrivals(lines_stream: DataFrame, out: str, checkpoint: str) -> None:
    """Deliveries, records and late records per UTC day of arrival.

    A delivery has exactly one line 1 (its header), so counting header lines
    counts deliveries without a distinct aggregate.  No watermark drops
    out-of-order lines: the state is one row per day.
    """
    record = is_record(lines_stream)
    agg = lines_stream.groupBy(F.window("received_at", "1 day").alias("w")).agg(
        F.count_if(F.col("line_no") == 1).alias("deliveries"),
        F.count_if(record).alias("records"),
        F.count_if(record & late()).alias("late_records"),
    ).select(F.col("w.start").alias("day_start"), "deliveries", "records", "late_records")

    def publish(state: DataFrame, batch_id: int) -> None:
        write_batch(state, out, batch_id)

    run_to_completion(agg, checkpoint, publish, output_mode="complete")


def monthly_cases(changes_stream: DataFrame, out: str, checkpoint: str) -> None:
    """Staged records and case totals per calendar month of extraction and region, late records excluded.

    ``changes_stream`` follows the staging job's log of changes, so records
    that it withdraws are taken out of their month again.
    """
    kept = changes_stream.filter(~late())
    cases = F.col("breast_cancer_cases")
    agg = kept.groupBy(utc_month_start(F.col("extracted_at")).alias("month_start"), "region").agg(
        F.sum("sign").cast("long").alias("records"),
        F.sum(F.when(cases.isNotNull(), F.col("sign"))).alias("reported"),
        F.sum(cases * F.col("sign")).cast("long").alias("total_cases"),
    )

    def publish(state: DataFrame, batch_id: int) -> None:
        write_batch(state.where("records > 0").select(
            "month_start", "region", "records", F.when(F.col("reported") > 0, F.col("total_cases")).alias("total_cases")),
            out, batch_id)

    run_to_completion(agg, checkpoint, publish, output_mode="complete")


def latest(spark: SparkSession, out: str, schema: T.StructType) -> DataFrame:
    return read_latest_batch(spark, out, schema)
