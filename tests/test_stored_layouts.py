"""Stored rollups and the clustered fact, against plain search and plain order."""

from __future__ import annotations

import os
import random
from itertools import combinations

from pyspark.sql import functions as F

from starcube.operators.clustering import clustered, files_read
from starcube.plans import stored_rollups, summaries
from starcube.sources.tables import indicator_rows
from starcube.sources.warehouse import WarehouseStore


def test_choice_equals_trying_every_rollup():
    rng = random.Random(4)
    names = ["a", "b", "c", "d"]
    sizes = {(): 1}
    for n in range(1, 5):
        for s in combinations(names, n):
            largest = max(sizes[tuple(x for x in s if x != out)] for out in s)
            sizes[s] = largest * rng.choice([1, 2, 5])

    def costs(stored):
        return {s: min(sizes[big] for big in stored if set(s) <= set(big)) for s in sizes}

    stored = [tuple(names)]
    while len(stored) < 5:
        stored.append(min((s for s in sizes if s not in stored),
                          key=lambda s: (sum(costs([*stored, s]).values()), sizes[s], ",".join(s))))
    assert stored_rollups.choose_rollups(sizes, 5) == (stored, costs(stored))


def test_rollups_are_answered_from_stored_ones(spark, tiny, scratch):
    table = summaries.summary_partials(indicator_rows(spark, tiny).filter("source_row % 4 = 0"))
    run = stored_rollups.store_rollups(table, WarehouseStore(spark, os.path.join(scratch, "rollups")))
    listed = {r["name"]: r for r in run.read(stored_rollups.CATALOG).collect()}
    assert len(listed) == 512 and sorted(r["stored"] for r in listed.values() if r["stored"]) == list(range(1, 9))
    assert listed[""]["size"] == 1 and listed["region"]["size"] == table.select("region").distinct().count()
    for columns in ([], ["region"], ["hdi_category", "obesity_category"], ["country_name", "screening_category"]):
        assert listed[",".join(columns)]["size"] == max(1, table.select(*columns).distinct().count() if columns else 1)
        wanted = table.groupBy(*columns).agg(F.sum("facts").alias("facts"), F.sum("survival_sum").cast("decimal(25,2)").alias("s"))
        got = stored_rollups.rollup(run, columns).select(*columns, "facts", F.col("survival_sum").cast("decimal(25,2)").alias("s"))
        assert got.exceptAll(wanted).count() == 0 and got.count() == wanted.count()


def test_a_filter_on_any_key_reads_few_files(spark, scratch):
    keys = ["a", "b", "c"]
    rows = spark.range(40_000).select("id", *[(F.rand(i) * 1000).cast("int").alias(k) for i, k in enumerate(keys)])
    plain, curved = os.path.join(scratch, "plain"), os.path.join(scratch, "curved")
    rows.repartitionByRange(64, "a").write.parquet(plain)
    stored = spark.read.parquet(plain)
    clustered(stored, keys, 64).write.parquet(curved)
    table = spark.read.parquet(curved)
    assert table.exceptAll(stored).count() == 0 and table.count() == 40_000
    for key in keys:
        files, read = files_read(table, key)
        assert read < 0.45 * files, (key, read, files)
    assert files_read(stored, "b")[1] > 60
    assert clustered(stored.limit(0), keys, 4).count() == 0
