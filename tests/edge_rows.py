"""Nine hand-written source rows covering thresholds, ties, NULLs and fan-out.

All values are made up for the tests and carry no medical meaning.
"""

from __future__ import annotations

from decimal import Decimal

from starcube.layout import SOURCE_COLUMNS, source_schema
from pyspark.sql import types as T

HEADER = ("country,region,hdi_category,population,screening_rate,median_age,urbanization_rate,"
          "healthcare_expenditure,gdp_per_capita,obesity_rate,smoking_rate,alcohol_consumption,"
          "physical_activity_rate,family_history_rate,breastfeeding_rate,average_diagnosis_age,survival_rate,"
          "access_to_care,education_level,women_population,breast_cancer_cases,breast_cancer_deaths,"
          "cases_per_100k,deaths_per_100k,mortality_rate")

LINES = [
    "Alpha,EUROPE,High,1000000,60,40,70,5000,40000,25,30,8,50,10,60,50,85,90,Tertiary,500000,500,50,100,10,10.00",
    "Beta,EUROPE,High,2000000,60.01,40,75,5000.01,45000,25.01,30.01,9,55,11,65,60,88,92,Tertiary,1000000,900,90,90,9,10.01",
    "Gamma,ASIA,Medium,4000000,30,30,40,2000,8000,15,20,3,60,5,80,49,60,50,Secondary,2000000,800,200,40,10,25",
    "Gamma,ASIA,Medium,4000000,30.01,31,41,2000.01,8000,15.01,20.01,3,60,5,80,59,62,52,Secondary,2000000,1000,300,50,15,30",
    "Delta,AFRICA,Low,3000000,30,20,30,2000,1500,15,20,4,60,5,80,45,40,35,Primary,1500000,300,150,20,10,50",
    "Epsilon,OCEANIA,High,600000,70,38,85,6000,50000,28,12,10,58,12,70,62,90,95,,300000,270,27,90,9,10",
    "Zeta,,Low,800000,10,22,25,100,900,8,9,1,70,4,90,,35,20,Primary,400000,100,60,25,15,",
    "Eta,Europe,High,1200000,45,42,65,3000,30000,20,25,7,45,9,55,55,80,85,Tertiary,600000,420,84,70,14,20",
    "Eta,Europe,High,1200000,45,42,65,3000,30000,20,25,7,45,9,55,55,80,85,Tertiary,600000,420,84,70,14,20",
]


def _value(text: str, sql_type: str):
    if text == "":
        return None
    if sql_type == "string":
        return text
    if sql_type in ("int", "bigint"):
        return int(text)
    scale = int(sql_type.split(",")[1].rstrip(")"))
    return Decimal(text).quantize(Decimal(1).scaleb(-scale))


def edge_rows(spark):
    """The nine rows as an ``indicator_rows``-shaped DataFrame, ``source_row`` 0..8."""
    schema = source_schema([T.StructField("source_row", T.LongType()), T.StructField("source_file", T.StringType())])
    rows = []
    for i, line in enumerate(LINES):
        fields = line.split(",")
        rows.append((i, "edge.csv", *[_value(f, t) for f, (_, t) in zip(fields, SOURCE_COLUMNS)]))
    return spark.createDataFrame(rows, schema)
