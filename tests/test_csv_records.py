"""Parallel reading of CSV files with line breaks in quoted text, against one task per file.

The records below are made up for the tests.
"""

from __future__ import annotations

import csv
import io
import os
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starcube.sources.csv import read_typed_csv, write_typed_csv
from starcube.sources.csv_records import csv_records

NAMES = ["a", "b", "c"]
SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in NAMES])


@pytest.fixture()
def small_blocks(spark):
    """Splits files into blocks of 512 bytes."""
    settings = {"spark.sql.files.maxPartitionBytes": "512", "spark.sql.files.openCostInBytes": "1"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def _fields(rng):
    kinds = ["plain", "", 'say ""x""', "two\nlines", "\n\n", ",", "é" * 30, "line\n" * rng.choice([1, 300]), " x ", "\r\n"]
    return [rng.choice(kinds[:7] if rng.random() < 0.8 else kinds) for _ in NAMES]


def test_many_blocks_like_one_task(spark, scratch, small_blocks):
    rng = random.Random(4)
    expected = []
    for n in range(4):
        rows = [_fields(rng) for _ in range(400)]
        text = io.StringIO(newline="")
        out = csv.writer(text, quoting=csv.QUOTE_ALL, lineterminator=["\n", "\r\n"][n % 2])
        out.writerow(["first\nname", "b", "c"])
        out.writerows(rows)
        with open(os.path.join(scratch, f"{n}.csv"), "w", newline="") as fh:
            fh.write(text.getvalue().rstrip("\r\n") if n == 2 else text.getvalue() + "\n\n")
        expected += map(tuple, rows)
    open(os.path.join(scratch, "empty.csv"), "w").close()
    assert csv_records(spark, scratch).select(F.spark_partition_id()).distinct().count() > 20
    got = read_typed_csv(spark, scratch, SCHEMA, multi_line=True)
    assert not got.where("_bad").count()
    assert sorted(tuple(r) for r in got.select(*NAMES).collect()) == sorted(expected)
    one_task = spark.read.csv(scratch, header=True, schema=SCHEMA, escape='"', multiLine=True, nullValue="\u0000")
    assert one_task.count() == len(expected)


def test_written_files_come_back_unchanged(spark, scratch, small_blocks):
    rng = random.Random(5)
    rows = [tuple(None if f == "plain" else f for f in _fields(rng)) for _ in range(500)]
    path = os.path.join(scratch, "out")
    write_typed_csv(spark.createDataFrame(rows, SCHEMA).coalesce(2), path)
    got = read_typed_csv(spark, path, SCHEMA, multi_line=True)
    assert sorted(map(repr, map(tuple, got.select(*NAMES).collect()))) == sorted(map(repr, rows))


def test_an_open_quote_takes_the_rest_of_its_file_only(spark, scratch, small_blocks):
    with open(os.path.join(scratch, "open.csv"), "w") as fh:
        fh.write("a,b,c\n1,2,3\n4,\"5,6\n" + "7,8,9\n" * 300)
    with open(os.path.join(scratch, "whole.csv"), "w") as fh:
        fh.write("a,b,c\n" + "7,8,9\n" * 300)
    records = csv_records(spark, scratch)
    assert records.count() == 302
    assert records.where(F.length("record") > 5).count() == 1
