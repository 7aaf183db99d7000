"""Streaming jobs: results equal the batch jobs, across restarts and split arrivals."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starcube.layout import SOURCE_NAMES, source_schema
from starcube.sources import extract_lines as X
from starcube.sources.tables import indicator_lines
from starcube.streaming import rollups, staging
from starcube.streaming.common import file_stream
from tests.oracle import assert_matches, sql_for

ROWS_SCHEMA = source_schema([T.StructField("source_row", T.LongType()), T.StructField("source_file", T.StringType())])


def _land(df, folder, part, where):
    df.filter(where).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part{part}"))


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture()
def landing(scratch):
    return os.path.join(scratch, "landing")


def test_staging_stream_survives_restarts(spark, small, scratch, landing):
    lines = indicator_lines(spark, small)
    files = [r["file_name"] for r in lines.select("file_name").distinct().orderBy("file_name").collect()]
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    half = len(files) // 2
    _land(lines, landing, 0, F.col("file_name").isin(files[:half]))
    schema_dir = landing + "/*"
    staging.stage_stream(file_stream(spark, schema_dir, staging.LINES_SCHEMA), out, ckpt)
    # A restart with nothing new changes nothing; a restart after new files adds only them.
    staging.stage_stream(file_stream(spark, schema_dir, staging.LINES_SCHEMA), out, ckpt)
    _land(lines, landing, 1, ~F.col("file_name").isin(files[:half]))
    staging.stage_stream(file_stream(spark, schema_dir, staging.LINES_SCHEMA), out, ckpt)
    got = staging.staged_rows(spark, out).select("file_name", "received_at", "line_no", *SOURCE_NAMES)
    _same(got, X.staged_records(lines))


def test_dedup_stream_counts_first_delivery_only(spark, small, scratch, landing):
    lines = indicator_lines(spark, small)
    first = lines.groupBy("file_name").agg(F.min("received_at").alias("received_at"))
    _land(lines, landing, 0, F.lit(True))
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    staging.stage_first_deliveries_stream(file_stream(spark, landing + "/*", staging.LINES_SCHEMA), out, ckpt)
    got = staging.staged_rows(spark, out).select("file_name", "received_at", "line_no", *SOURCE_NAMES)
    expected = X.staged_records(lines.join(first, ["file_name", "received_at"], "left_semi"))
    _same(got, expected)


def _in_pieces(lines, landing, parts=5):
    """Every delivery's lines spread over several arrivals, all bad records in the last."""
    bad = X.parsed_records(lines).where("bad").select("line_id", F.lit(parts - 1).alias("last"))
    part = F.coalesce("last", F.pmod(F.xxhash64("file_name", F.floor(F.col("line_no") / 9)), F.lit(parts)))
    placed = lines.join(bad, "line_id", "left").withColumn("part", part.cast("int"))
    for i in range(parts):
        placed.where(F.col("part") == i).select(*lines.columns).coalesce(1).write.parquet(f"{landing}/part{i}")
        # The file source takes the oldest files first.
        for name in os.listdir(f"{landing}/part{i}"):
            os.utime(f"{landing}/part{i}/{name}", (1_700_000_000 + 60 * i,) * 2)


def test_deliveries_in_pieces_give_the_same_rows(spark, small, scratch, landing):
    """Bad records withdraw what earlier pieces of their delivery staged, also from the months."""
    lines = indicator_lines(spark, small)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    _in_pieces(lines, landing)
    staging.stage_stream(file_stream(spark, landing + "/*", staging.LINES_SCHEMA, max_files_per_trigger=1), out, ckpt)
    changes = spark.read.parquet(out + "/staged")
    assert changes.where("sign = -1").count() > 0
    expected = X.staged_records(lines)
    _same(staging.staged_rows(spark, out).select(*expected.columns), expected)
    rejected = X.quarantined_deliveries(lines).select("file_name", "received_at", "first_bad_line", "bad_records")
    _same(staging.quarantine_rows(spark, out), rejected)
    months, months_ckpt = os.path.join(scratch, "months"), os.path.join(scratch, "months_ckpt")
    rollups.monthly_cases(file_stream(spark, out + "/staged", staging.CHANGES_SCHEMA, max_files_per_trigger=2),
                          months, months_ckpt)
    kept = X.staged_records(lines, extra=("extracted_at",)).filter(~rollups.late())
    _same(rollups.latest(spark, months, rollups.MONTHLY_SCHEMA),
          kept.groupBy(F.date_trunc("month", "extracted_at").alias("month_start"), "region").agg(
              F.count("*").alias("records"), F.sum("breast_cancer_cases").cast("long").alias("total_cases")))


def test_first_deliveries_in_pieces(spark, small, scratch, landing):
    """Only the earliest delivery counts, also where a later one is seen first."""
    lines = indicator_lines(spark, small)
    again = lines.groupBy("file_name").agg(F.min("received_at").alias("received_at"), F.count_distinct("received_at").alias("n"))
    twice = lines.join(again.where("n > 1").select("file_name"), "file_name", "left_semi")
    assert not twice.isEmpty()
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    _in_pieces(lines, landing)
    staging.stage_first_deliveries_stream(
        file_stream(spark, landing + "/*", staging.LINES_SCHEMA, max_files_per_trigger=1), out, ckpt)
    expected = X.staged_records(lines.join(again.drop("n"), ["file_name", "received_at"], "left_semi"))
    _same(staging.staged_rows(spark, out).select(*expected.columns), expected)


def test_daily_arrivals_equal_reference_sql(spark, small, scratch, landing):
    lines = indicator_lines(spark, small)
    _land(lines, landing, 0, F.col("line_id") % 2 == 0)
    _land(lines, landing, 1, F.col("line_id") % 2 == 1)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    rollups.daily_arrivals(file_stream(spark, landing + "/*", staging.LINES_SCHEMA, max_files_per_trigger=1),
                           out, ckpt)
    assert_matches(rollups.latest(spark, out, rollups.DAILY_SCHEMA), sql_for("daily_arrivals"), small)


def test_monthly_cases_from_staged_stream(spark, small, scratch, landing):
    lines = indicator_lines(spark, small)
    _land(lines, landing, 0, F.lit(True))
    staged_out, staged_ckpt = os.path.join(scratch, "staged"), os.path.join(scratch, "staged_ckpt")
    staging.stage_stream(file_stream(spark, landing + "/*", staging.LINES_SCHEMA), staged_out, staged_ckpt)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    rollups.monthly_cases(file_stream(spark, staged_out + "/staged", staging.CHANGES_SCHEMA), out, ckpt)
    got = rollups.latest(spark, out, rollups.MONTHLY_SCHEMA)
    staged = X.staged_records(lines, extra=("extracted_at",)).filter(~rollups.late())
    expected = staged.groupBy(F.date_trunc("month", "extracted_at").alias("month_start"), "region").agg(
        F.count(F.lit(1)).alias("records"), F.sum("breast_cancer_cases").cast("long").alias("total_cases"))
    _same(got, expected)
