"""Taking rows out of a published star equals loading it without them."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from starcube.layout import DIM_COUNTRY, SOURCE_NAMES, STAR_DIMENSIONS
from starcube.plans import incremental, warehouse
from starcube.sources.tables import indicator_lines, indicator_rows
from starcube.sources.warehouse import WarehouseStore


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _same_star(run, ref, row_id="source_row"):
    _same(warehouse.fact_rows(run.read(warehouse.FACT_TABLE), run.read(DIM_COUNTRY.name), row_id),
          warehouse.fact_rows(ref.read(warehouse.FACT_TABLE), ref.read(DIM_COUNTRY.name), row_id))
    for name in warehouse.FULL_KEY_SUMMARIES:
        _same(run.read(name), ref.read(name))
    for d in STAR_DIMENSIONS:
        _same(run.read(d.name).drop(d.key), ref.read(d.name).drop(d.key))


def test_rows_added_and_withdrawn_leave_no_trace(spark, small, scratch):
    src = indicator_rows(spark, small).select("source_row", *SOURCE_NAMES).filter("source_row <= 3000")
    # Made-up rows: a new attribute tuple of a country that has others, and its only figures of one kind.
    extra = src.filter("source_row <= 40").withColumn("source_row", F.col("source_row") + 10_000).withColumn(
        "gdp_per_capita", F.lit("1.00").cast("decimal(10,2)")).withColumn("education_level", F.lit("made up"))
    store = WarehouseStore(spark, os.path.join(scratch, "corrected"))
    before = warehouse.load_full_keys(src, store, correctable=True)
    added = incremental.add_rows(store, extra)
    assert added.read(warehouse.FACT_TABLE).count() > before.read(warehouse.FACT_TABLE).count() + 40
    nothing = extra.filter("false")
    after = incremental.replace_rows(store, extra, nothing)
    _same_star(after, before)
    _same(after.read(warehouse.FACT_TABLE), before.read(warehouse.FACT_TABLE))
    # The files of the first load are still in use, not written again.
    assert before.segments[warehouse.FACT_TABLE][0] in after.segments[warehouse.FACT_TABLE]


def test_only_files_with_withdrawn_rows_are_written_anew(spark, scratch):
    run = WarehouseStore(spark, scratch).begin()
    run.write("numbers", spark.range(0, 100, 1, 5))
    left = run.remove_rows("numbers", [(spark.range(3, 7), "id"), (spark.range(98, 99), "id")])
    assert sorted(r["id"] for r in left.collect()) == [i for i in range(100) if i not in (3, 4, 5, 6, 98)]
    assert len(run.segments["numbers"]) == 4  # three old files and one new folder
    again = run.remove_rows("numbers", [(spark.range(30, 31), "id")])
    assert again.count() == 94 and again.filter("id = 30").count() == 0


def test_redelivered_files_replace_earlier_deliveries(spark, small, scratch):
    lines = indicator_lines(spark, small)
    # Made-up redeliveries: every fifth file comes once more, without its last lines; one comes a third time, broken.
    late = F.col("received_at") + F.expr("interval 400 days")
    again = lines.filter("crc32(file_name) % 5 = 0 and line_no < 20").withColumn("received_at", late).withColumn(
        "line_id", F.col("line_id") + 1_000_000)
    broken = again.withColumn("received_at", late).withColumn("line_id", F.col("line_id") + 1_000_000).withColumn(
        "line", F.when(F.col("line_no") == 1, F.col("line")).otherwise("no record"))
    lines = lines.unionByName(again).unionByName(broken)
    store = WarehouseStore(spark, os.path.join(scratch, "star"))
    first = warehouse.load_first_deliveries(lines, store)
    run = incremental.replace_redelivered(store)
    latest = first.read("deliveries").filter("clean").groupBy("file_name").agg(F.max("received_at").alias("received_at"))
    wanted = first.read("staged_rows").join(latest, ["file_name", "received_at"], "left_semi")
    ref = warehouse.load_full_keys(wanted, WarehouseStore(spark, os.path.join(scratch, "whole")), "line_id")
    _same_star(run, ref, "line_id")
    counted = first.read("deliveries").filter("clean").groupBy("file_name").count().agg(F.sum(F.col("count") - 1)).first()[0]
    assert run.read("replaced_deliveries").count() == counted > 0
    old, new = first.read(DIM_COUNTRY.name), run.read(DIM_COUNTRY.name)
    assert new.intersect(old).count() == new.drop(DIM_COUNTRY.key).intersect(old.drop(DIM_COUNTRY.key)).count()
