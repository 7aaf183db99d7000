"""Twelve-month figures per region from small stored monthly results.

A month's result holds an exact row count and two mergeable sketches: one of
the reporting countries and one of the survival rates.  Any twelve months are
answered by merging results, and a late delivery only adds to its month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcube.sources.warehouse import WarehouseRun, WarehouseStore

MONTHLY = "monthly_outcomes"
# Standard error of the country count about 0.8 %; rank error of the median below 0.5 %.
COUNTRY_BITS = 14
SURVIVAL_SIZE = 800


def month_number(time) -> "F.Column":
    """Months since year 0 of a timestamp's UTC calendar month."""
    day = F.date_from_unix_date(F.floor(F.unix_micros(time) / F.lit(86_400_000_000)).cast("int"))
    return F.year(day) * 12 + F.month(day) - 1


def month_start(number) -> "F.Column":
    """The first instant, UTC, of a month counted by :func:`month_number`."""
    first = F.make_date(F.floor(number / 12).cast("int"), (number % 12 + 1).cast("int"), F.lit(1))
    return F.timestamp_seconds(F.unix_date(first).cast("long") * 86_400)


def monthly_outcomes(staged: DataFrame, time: str = "extracted_at") -> DataFrame:
    """Per month and region: ``records`` and the sketches ``countries`` and ``survival``."""
    return staged.groupBy(month_number(F.col(time)).alias("month"), "region").agg(
        F.count(F.lit(1)).alias("records"),
        F.hll_sketch_agg("country", COUNTRY_BITS).alias("countries"),
        F.kll_sketch_agg_double(F.col("survival_rate").cast("double"), SURVIVAL_SIZE).alias("survival"))


def _merged(results: DataFrame, *more) -> DataFrame:
    return results.groupBy("month", "region").agg(
        F.sum("records").alias("records"), F.hll_union_agg("countries").alias("countries"),
        F.kll_merge_agg_double("survival", SURVIVAL_SIZE).alias("survival"), *more)


def add_outcomes(store: WarehouseStore, staged: DataFrame, time: str = "extracted_at",
                 run: WarehouseRun | None = None) -> WarehouseRun:
    """Add staged rows to the stored monthly results, or start them; only the results are read again."""
    base, run = store.current_run(), run or store.begin()
    results = monthly_outcomes(staged, time)
    if base is not None and MONTHLY in base.tables:
        results = _merged(base.read(MONTHLY).unionByName(results))
    run.write(MONTHLY, results)
    run.publish()
    return run


def rolling_year(monthly: DataFrame) -> DataFrame:
    """Per month and region with rows: figures of that month and the eleven before it."""
    spread = monthly.withColumn("later", F.explode(F.sequence(F.lit(0), F.lit(11))))
    own = F.bool_or(F.col("later") == 0).alias("has_rows")
    year = _merged(spread.withColumn("month", F.col("month") + F.col("later")), own).filter("has_rows")
    rates = F.kll_sketch_get_n_double("survival")
    return year.select(
        month_start(F.col("month")).alias("month_start"), "region", "records",
        F.hll_sketch_estimate("countries").alias("countries"),
        F.when(rates > 0, F.kll_sketch_get_quantile_double("survival", F.lit(0.5))).alias("median_survival"))
