"""CSV reading by position with strict types, the indexed export, and small helpers.

The CSV content below is made up for the tests.
"""

from __future__ import annotations

import os
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T

from starcube.functions.csvfields import csv_tokens, field_values, record_values
from starcube.layout import TEXT_LIMITS, source_schema
from starcube.operators.facts import conform_columns, star_join
from starcube.operators.quality import check_domain
from starcube.plans import regional
from starcube.sources.csv import read_inferred_csv, read_typed_csv, write_indexed_csv, write_typed_csv
from tests.edge_rows import HEADER, LINES


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as fh:
        fh.write(text)


def test_typed_reader_binds_by_position_and_flags_bad_records(spark, scratch):
    good = LINES[0]
    fields = good.split(",")
    rows = [
        good,
        ",".join(fields[:4] + ["1.005"] + fields[5:]),
        ",".join(fields[:5] + [" 12 "] + fields[6:]),
        ",".join(fields[:18] + ['""'] + fields[19:]),
        ",".join(fields[:5] + ["12.0"] + fields[6:]),
        ",".join(fields[:4] + ['"1,5"'] + fields[5:]),
        ",".join(fields[:24] + ["999.995"]),
        ",".join(fields[:24]),
        good + ",extra",
        ",".join(["x" * 101] + fields[1:]),
    ]
    header = HEADER.upper().replace("COUNTRY", "PAIS")  # names differ; binding is by position
    _write(scratch, "extract.csv", header + "\n" + "\n".join(rows) + "\n")
    df = read_typed_csv(spark, scratch, source_schema(), TEXT_LIMITS).collect()
    assert [r["_bad"] for r in df] == [False, False, False, False, True, True, True, True, True, True]
    assert df[1]["screening_rate"] == Decimal("1.01")
    assert df[2]["median_age"] == 12
    assert df[3]["education_level"] == ""
    assert df[0]["education_level"] == "Tertiary"


def test_inferred_reader_and_indexed_export(spark, scratch):
    _write(os.path.join(scratch, "in"), "r.csv", "REGION,URBANIZATION_RATE\nEUROPE,1.5\nAtlantis,\nASIA,2\n")
    df = read_inferred_csv(spark, os.path.join(scratch, "in"))
    assert dict(df.dtypes) == {"REGION": "string", "URBANIZATION_RATE": "double"}
    out = os.path.join(scratch, "out")
    rows = spark.createDataFrame([(30, "Atlantis", float("nan")), (10, "EUROPE", 1.5), (20, "ASIA", None)],
                                 "ROW_ID long, REGION string, URBANIZATION_RATE double")
    coded = rows.select("ROW_ID", regional.region_code("REGION").alias("REGION"), "URBANIZATION_RATE")
    write_indexed_csv(coded, out, ["ROW_ID"])
    parts = [f for f in os.listdir(out) if f.endswith(".csv")]
    assert len(parts) == 1
    with open(os.path.join(out, parts[0])) as fh:
        assert fh.read().splitlines() == [",REGION,URBANIZATION_RATE", "0,2,1.5", "1,3,", "2,0,"]


def test_domain_check_lists_bad_fields(spark):
    df = spark.createDataFrame([(1, "12", "1.5", "ok"), (2, "12.0", "NaN", "x" * 21), (3, None, "", "")],
                               "id int, median_age string, obesity_rate string, education_level string")
    got = {(r["id"], r["column_name"], r["raw_value"]) for r in check_domain(
        df, {"median_age": "int", "obesity_rate": "decimal(5,2)", "education_level": "string"}, ["id"]).collect()}
    assert got == {(2, "median_age", "12.0"), (2, "obesity_rate", "NaN"), (2, "education_level", "x" * 21)}


def test_conform_columns_and_star_join(spark):
    df = spark.createDataFrame([("A", 1)], "country string, k int")
    conformed = conform_columns(df, {"country": "country_name"}, {"year": 2023})
    assert conformed.columns == ["country_name", "k", "year"]
    dim = spark.createDataFrame([(1, "x")], "k int, label string")
    assert star_join(conformed, [(dim, "k")]).collect()[0]["label"] == "x"


def test_regional_projections_keep_duplicates(spark):
    df = spark.createDataFrame([("EUROPE", 1.0, 2.0, 3.0, "P"), ("EUROPE", 1.0, 2.0, 3.0, "P")],
                               T.StructType([T.StructField(n, t) for n, t in [
                                   ("REGION", T.StringType()), ("URBANIZATION_RATE", T.DoubleType()),
                                   ("GDP_PER_CAPITA", T.DoubleType()), ("ACCESS_TO_CARE", T.DoubleType()),
                                   ("EDUCATION_LEVEL", T.StringType())]]))
    assert [tuple(r) for r in regional.project_region(df).collect()] == [(2, 1.0, 2.0)] * 2
    assert regional.project_person(df).count() == 2


def test_command_line_lists_and_runs_jobs(tiny, capsys):
    from starcube.__main__ import job_names, main

    assert "mv_mortality_rollup" in job_names() and "warehouse_full_keys" in job_names()
    main(["--list"])
    assert "mv_bc_overview" in capsys.readouterr().out


def test_each_csv_value_is_converted_once(spark, scratch):
    path = os.path.join(scratch, "typed")
    schema = T.StructType([T.StructField("a", T.IntegerType()), T.StructField("b", T.StringType())])
    write_typed_csv(spark.createDataFrame([(1, "x"), (None, ""), (3, None)], schema), path)
    read = read_typed_csv(spark, path, schema, multi_line=True)
    plan = read._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("[+-]?[0-9]+") == 1
    assert {(r["a"], r["b"], r["_bad"]) for r in read.collect()} == {(1, "x", False), (None, "", False), (3, None, False)}


def test_lines_without_quotes_have_the_fields_of_the_full_pattern(spark):
    lines = spark.createDataFrame([(line,) for line in ["a,,b", "", "a,", ",", 'a,"",b', '"x,y",,1', " a , b"]], "line string")
    fields = lines.select(record_values(F.col("line")).alias("quick"), field_values(csv_tokens(F.col("line"))).alias("full"))
    assert all(r["quick"] == r["full"] for r in fields.collect())
