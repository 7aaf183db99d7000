"""Reading the input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def indicator_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Typed staging rows: ``source_row``, ``source_file`` and the 25 source columns."""
    return read_table(spark, folder, "indicator_rows")


def indicator_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines of delivered extract files."""
    return read_table(spark, folder, "indicator_lines")


def regional_extract(spark: SparkSession, folder: str) -> DataFrame:
    """The upper-case regional extract read by name with inferred types."""
    return read_table(spark, folder, "regional_extract")


def country_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Reference list of reporting countries with their aliases (fixed size)."""
    return read_table(spark, folder, "country_registry")
