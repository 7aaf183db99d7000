"""Staging extract lines continuously.

A delivery is clean only if none of its records is bad, but its lines may
arrive over several micro-batches.  So every batch stages the records of
deliveries that are clean as far as they are known, and a log of verdicts, one
row per batch and delivery, remembers what was seen of each.  When a later batch
brings a bad record, the records staged before are withdrawn: they are written
again with ``sign`` -1.  The staged table is thus a log of changes.  Its sum
is right after every batch, and later steps can follow it as a stream.

All tables are keyed by batch id, and a batch reads only what earlier batches
wrote, so a replayed batch writes the same rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starcube.layout import source_schema
from starcube.sources.extract_lines import DELIVERY, parsed_records
from starcube.streaming.common import BATCH, batch_folder, read_batches, run_to_completion, write_batch

LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("extracted_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

# Staged rows as returned: delivery, line, lineage, then the 25 columns.
STAGED_SCHEMA = source_schema([
    T.StructField("file_name", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line_id", T.LongType()),
    T.StructField("extracted_at", T.TimestampType()),
])

# The log of changes: a staged row counts 1, its withdrawal -1.
CHANGES_SCHEMA = T.StructType([*STAGED_SCHEMA.fields, T.StructField("sign", T.IntegerType())])

# What one batch saw of a delivery.
VERDICT_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("records", T.LongType()),
    T.StructField("bad_records", T.LongType()),
    T.StructField("first_bad_line", T.IntegerType()),
])


def _verdicts(spark: SparkSession, out: str, before: int | None = None) -> DataFrame:
    """What is known of every delivery, from all batches or those before ``before``."""
    return read_batches(spark, f"{out}/deliveries", VERDICT_SCHEMA, before).groupBy(*DELIVERY).agg(
        F.sum("records").alias("records"), F.sum("bad_records").alias("bad_records"),
        F.min("first_bad_line").alias("first_bad_line"))


def _first_received(verdicts: DataFrame) -> DataFrame:
    return verdicts.groupBy("file_name").agg(F.min("received_at").alias("first_received"))


def _counted(verdicts: DataFrame, first_only: bool) -> DataFrame:
    """The deliveries whose records are staged, as far as ``verdicts`` know."""
    if first_only:
        verdicts = verdicts.join(_first_received(verdicts), "file_name").where("received_at = first_received")
    return verdicts.where("bad_records = 0").select(*DELIVERY)


def _stage(lines: DataFrame, out: str, batch_id: int, first_only: bool) -> None:
    """Write the batch's verdicts, then its changes to the staged rows.

    With ``first_only``, a delivery counts only while no earlier one of its file is known.
    """
    spark = lines.sparkSession
    known = _verdicts(spark, out, before=batch_id)
    if first_only:
        # What comes after the first known delivery of a file never counts.
        lines = lines.join(_first_received(known), "file_name", "left").where(
            "first_received is null or received_at <= first_received").drop("first_received")
    records = parsed_records(lines)
    seen = records.groupBy(*DELIVERY).agg(
        F.count("*").alias("records"), F.count_if("bad").alias("bad_records"),
        F.min(F.when(F.col("bad"), F.col("line_no"))).cast("int").alias("first_bad_line"))
    # A delivery of which only the header has come is known too.
    verdicts = lines.select(*DELIVERY).distinct().join(seen, DELIVERY, "left").fillna(0, ["records", "bad_records"])
    write_batch(verdicts, f"{out}/deliveries", batch_id)

    files = spark.read.schema(VERDICT_SCHEMA).parquet(batch_folder(f"{out}/deliveries", batch_id)).select("file_name").distinct()
    counted = _counted(_verdicts(spark, out, before=batch_id + 1).join(files, "file_name", "left_semi"), first_only)
    counted_before = _counted(known.join(files, "file_name", "left_semi"), first_only)
    changes = (records.join(counted, DELIVERY, "left_semi").select(*STAGED_SCHEMA.names).withColumn("sign", F.lit(1)))
    lost = counted_before.join(counted, DELIVERY, "left_anti")
    if not lost.isEmpty():
        changes = changes.unionByName(_staged_before(spark, out, batch_id, lost).withColumn("sign", F.lit(-1)))
    write_batch(changes, f"{out}/staged", batch_id)


def _staged_before(spark: SparkSession, out: str, before: int, deliveries: DataFrame) -> DataFrame:
    """The staged rows of ``deliveries``, read only from the batches that saw them."""
    log = spark.read.schema(T.StructType([*VERDICT_SCHEMA.fields, T.StructField(BATCH, T.LongType())])).parquet(
        f"{out}/deliveries").where(F.col(BATCH) < before)
    batches = log.join(deliveries, DELIVERY, "left_semi").select(BATCH).distinct()
    staged = spark.read.schema(T.StructType([*CHANGES_SCHEMA.fields, T.StructField(BATCH, T.LongType())])).parquet(
        f"{out}/staged").where(F.col(BATCH) < before)
    # The small sides let Spark skip the folders of all other batches.
    return (staged.where("sign = 1").join(F.broadcast(batches), BATCH, "left_semi").join(deliveries, DELIVERY, "left_semi")
            .select(*STAGED_SCHEMA.names))


def stage_stream(lines: DataFrame, out: str, checkpoint: str, first_only: bool = False) -> None:
    """Stage a stream of extract lines into the change log ``<out>/staged``; verdicts go to ``<out>/deliveries``."""
    run_to_completion(lines, checkpoint, lambda batch, batch_id: _stage(batch, out, batch_id, first_only))


def stage_first_deliveries_stream(lines: DataFrame, out: str, checkpoint: str) -> None:
    """Stage only the earliest delivery of each file name; later deliveries are ignored."""
    stage_stream(lines, out, checkpoint, first_only=True)


def staged_rows(spark: SparkSession, out: str) -> DataFrame:
    """Every row that is staged now."""
    changes = read_batches(spark, f"{out}/staged", CHANGES_SCHEMA)
    withdrawn = changes.where("sign = -1").select("line_id").distinct()
    return changes.where("sign = 1").join(withdrawn, "line_id", "left_anti").select(*STAGED_SCHEMA.names)


def quarantine_rows(spark: SparkSession, out: str) -> DataFrame:
    """Rejected deliveries seen so far, with their first bad line."""
    return _verdicts(spark, out).where("bad_records > 0").select(*DELIVERY, "first_bad_line", "bad_records")
