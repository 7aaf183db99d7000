"""Shared plumbing: file sources, idempotent batch sinks and reading results back."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

BATCH = "batch_id"


def file_stream(spark: SparkSession, folder: str, schema: T.StructType, file_pattern: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files arriving in ``folder`` (optionally only those matching ``file_pattern``)."""
    reader = spark.readStream.schema(schema)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def table_stream(spark: SparkSession, folder: str, name: str, schema: T.StructType) -> DataFrame:
    """Table ``name`` of ``folder`` as a stream, whether it is one file or a folder of part files."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    files = spark.read.schema(schema).parquet(path).inputFiles()
    if any(f.endswith(f"/{name}.parquet") for f in files):
        return file_stream(spark, folder, schema, f"{name}.parquet")
    return file_stream(spark, path, schema)


def _nothing_there(error: AnalysisException) -> bool:
    """Whether reading failed only because no batch has written yet."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def has_batches(spark: SparkSession, root: str) -> bool:
    """True when some micro-batch has written under ``root``."""
    try:
        spark.read.parquet(root).schema
        return True
    except AnalysisException as error:
        if _nothing_there(error):
            return False
        raise


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root}/{BATCH}={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows under ``root``; a replayed batch replaces its own folder only."""
    df.write.mode("overwrite").parquet(batch_folder(root, batch_id))


def run_to_completion(stream: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None],
                      output_mode: str = "append", name: str | None = None) -> StreamingQuery:
    """Process everything available now through ``handler`` (a foreachBatch function), then stop."""
    writer = (stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
              .foreachBatch(handler).trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    return query


def read_batches(spark: SparkSession, root: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """Rows written by :func:`write_batch` under ``root``, optionally only by batches before ``before``.

    Empty, with ``schema``, when nothing was written yet.
    """
    try:
        df = spark.read.schema(T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())])).parquet(root)
        df.schema  # resolves the folder listing
    except AnalysisException as error:
        if _nothing_there(error):
            return spark.createDataFrame([], schema)
        raise
    if before is not None:
        df = df.filter(F.col(BATCH) < F.lit(before))
    return df.select(*[f.name for f in schema.fields])


def read_latest_batch(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The rows of the highest batch id written under ``root`` (a complete snapshot per batch)."""
    try:
        df = spark.read.schema(T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())])).parquet(root)
        latest = df.agg(F.max(BATCH)).collect()[0][0]
    except AnalysisException as error:
        if _nothing_there(error):
            return spark.createDataFrame([], schema)
        raise
    if latest is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(batch_folder(root, latest))
