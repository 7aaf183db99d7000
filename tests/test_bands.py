"""Bands and recodes: strict thresholds, first match, NULL takes the last label."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from starcube.functions import bands


def _labels(spark, values, sql_type, band):
    df = spark.createDataFrame([(None if v is None else Decimal(str(v)),) for v in values],
                               "v decimal(10,2)").select(F.col("v").cast(sql_type).alias("v"))
    return [r[0] for r in df.select(band("v")).collect()]


def test_obesity_band_thresholds(spark):
    assert _labels(spark, [25, 25.01, 15, 15.01, None], "decimal(5,2)", bands.obesity_band) == [
        "Media", "Alta", "Baja", "Media", "Baja"]


def test_smoking_screening_expenditure_bands(spark):
    assert _labels(spark, [30, 30.01, 20, 20.01], "decimal(5,2)", bands.smoking_band) == [
        "Media", "Alta", "Baja", "Media"]
    assert _labels(spark, [60, 60.01, 30, 30.01, None], "decimal(5,2)", bands.screening_band) == [
        "Media", "Alta", "Baja", "Media", "Baja"]
    assert _labels(spark, [5000, 5000.01, 2000, 2000.01], "decimal(10,2)", bands.expenditure_band) == [
        "Medio", "Alto", "Bajo", "Medio"]


def test_diagnosis_age_band_and_flags(spark):
    assert _labels(spark, [49, 50, 59, 60, None], "int", bands.diagnosis_age_band) == [
        "Temprana", "Media", "Media", "Tardía", "Tardía"]
    assert _labels(spark, [25, 25.01, None], "decimal(5,2)", bands.obesity_flag) == ["Normal", "Alta", "Normal"]
    assert _labels(spark, [30, 30.01], "decimal(5,2)", bands.smoking_flag) == ["Normal", "Alta"]


def test_region_code_is_exact(spark):
    values = ["NORTH AMERICA", "EUROPE", "ASIA", "SOUTH AMERICA", "AFRICA", "OCEANIA",
              "Europe", "ASIA ", "MIDDLE EAST", None]
    df = spark.createDataFrame([(v,) for v in values], "r string")
    assert [r[0] for r in df.select(bands.region_code("r")).collect()] == [1, 2, 3, 4, 5, 6, 0, 0, 0, 0]
