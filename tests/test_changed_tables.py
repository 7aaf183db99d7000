"""Jobs on tables that change or are stored differently within one session."""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starcube.functions.csvfields import csv_tokens
from starcube.plans import queries as q


def test_a_replaced_table_gives_its_new_rows(spark, small, scratch):
    path = os.path.join(scratch, "indicator_rows.parquet")
    shutil.copyfile(os.path.join(small, "indicator_rows.parquet"), path)
    before = q.fact_partial_keys(spark, scratch).count(), q.fact_full_keys(spark, scratch).count()
    table = pq.read_table(path)
    at = table.schema.get_field_index("country")
    renamed = [None if c is None else f"new {c}" for c in table["country"].to_pylist()]
    pq.write_table(table.set_column(at, table.schema.field(at), [renamed]), path)  # not through Spark
    spark.catalog.refreshByPath(path)
    assert (q.fact_partial_keys(spark, scratch).count(), q.fact_full_keys(spark, scratch).count()) == before
    assert before[0] > 0


@pytest.mark.parametrize("job,table", [
    ("stream_stage_extract_files", "indicator_lines"), ("stream_dedup_redelivered", "indicator_lines"),
    ("daily_arrivals", "indicator_lines"), ("monthly_cases_by_region_stream", "indicator_lines"),
    ("stream_mortality_rollup", "indicator_rows")])
def test_streams_read_a_folder_of_part_files(spark, tiny, scratch, job, table):
    spark.read.parquet(f"{tiny}/{table}.parquet").coalesce(1).write.parquet(f"{scratch}/{table}.parquet")
    from_file, from_folder = (getattr(q, job)(spark, f).count() for f in (tiny, scratch))
    assert from_file == from_folder > 0


def test_long_and_stray_quotes_in_records(spark):
    long = '"' + "x" * 20_000 + '"'
    # Made-up records: a very long quoted field, a stray quote, an escaped quote, an open quote.
    lines = [f"a,{long},b", 'a,b",c', 'a,"b ""c"", d",', 'a,"b,c', ""]
    rows = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, line string")
    got = {r["i"]: r["t"] for r in rows.select("i", csv_tokens(F.col("line")).alias("t")).collect()}
    assert got == {0: ["a", long, "b"], 1: ["a", 'b"', "c"], 2: ["a", '"b ""c"", d"', ""], 3: ["a", '"b', "c"], 4: [""]}
