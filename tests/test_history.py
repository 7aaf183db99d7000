"""Country attributes over time, minimal keys and inferred types against plain loops."""

from __future__ import annotations

import os
import re
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from starcube.functions.csvfields import csv_tokens, field_values
from starcube.layout import FULL_KEY_COLUMNS
from starcube.operators.uniqueness import minimal_keys
from starcube.plans import history, queries, warehouse
from starcube.sources.extract_lines import MISSING_TEXTS, inferred_types
from starcube.sources.tables import indicator_lines
from starcube.sources.warehouse import WarehouseStore


def test_records_meet_the_attributes_of_their_time(spark, small, scratch):
    store = WarehouseStore(spark, os.path.join(scratch, "history"))
    staged = warehouse.stage_into(store.begin(), indicator_lines(spark, small), ("line_id", "extracted_at"))
    # Made up for the test: some rows report another GDP or none, so countries change back and forth.
    changed = F.when(F.crc32(F.col("file_name")) % 4 == 0, F.lit(None)).when(F.crc32(F.col("file_name")) % 4 == 1, 7)
    staged = staged.withColumn("gdp_per_capita", F.coalesce(changed, "gdp_per_capita").cast("decimal(10,2)"))
    run = history.load_country_history(staged, store)
    got = {r["line_id"]: r for r in history.dated_fact_rows(run).collect()}
    rows = sorted(staged.collect(), key=lambda r: r["line_id"])
    times: dict = defaultdict(dict)
    for r in rows:
        times[r["country"]].setdefault(r["extracted_at"], tuple(r[c] for c in history.ATTRIBUTES))
    wanted = {}
    for r in rows:
        if any(r[c] is None for c in FULL_KEY_COLUMNS):
            continue
        known = sorted(times[r["country"]].items())
        at = next(i for i, (t, _) in enumerate(known) if t == r["extracted_at"])
        first = last = at
        while first and known[first - 1][1] == known[at][1]:
            first -= 1
        while last + 1 < len(known) and known[last + 1][1] == known[at][1]:
            last += 1
        until = known[last + 1][0] if last + 1 < len(known) else None
        wanted[r["line_id"]] = (r["country"], *known[at][1], known[first][0], until, r["breast_cancer_cases"])
    assert len(wanted) == run.read(warehouse.FACT_TABLE).count() > 0
    assert {k: (*[r[c] for c in history.COUNTRY_VERSION.attributes], r["breast_cancer_cases"])
            for k, r in got.items()} == wanted
    assert run.read(history.COUNTRY_VERSION.name).groupBy("country_name").count().agg(F.max("count")).first()[0] > 2


ROWS = [(1, "a", None, 5), (1, "b", None, 6), (2, "a", 1, 5), (2, "b", 1, 7), (3, None, 1, 5)]


@pytest.mark.parametrize("rows", [ROWS, ROWS[:2], ROWS[:1], [], [(1, "a", 1, 1), (1, "a", 1, 2), (2, "a", 2, 1)],
                                  [(i, str(j), i * j, i + j) for i in range(4) for j in range(4)]])
def test_minimal_keys_equal_every_subset_tried(spark, rows):
    names = ["w", "x", "y", "z"]
    table = spark.createDataFrame(rows, "w int, x string, y int, z int")
    keys = [s for n in range(5) for s in combinations(range(4), n)
            if len(rows) < 2 or len({tuple(r[i] for i in s) for r in rows}) == len(rows) and s]
    wanted = {tuple(names[i] for i in s) for s in keys if not any(set(k) < set(s) for k in keys)}
    found = minimal_keys(table, names)
    assert set(found) == wanted and len(found) == len(wanted)


def test_minimal_keys_of_the_dimensions(spark, tiny):
    found = {(r["dimension"], r["key_columns"]) for r in queries.minimal_dimension_keys(spark, tiny).collect()}
    assert ("dim_demographics", "median_age,education_level") in found


def test_inferred_types_equal_a_plain_loop(spark, small):
    # Made-up deliveries: odd numbers, a header alone, short and long records.
    odd = [("odd", 1, 'a,"b,c",d,,e'), ("odd", 2, "1, 2 ,1e3,9223372036854775807,"), ("odd", 3, ""),
           ("odd", 4, '"-7",x,.5,9223372036854775808,NaN,9'), ("odd", 5, "+3"), ("header", 1, "a,b")]
    lines = indicator_lines(spark, small).select("file_name", "received_at", "line_no", "line")
    lines = lines.unionByName(spark.createDataFrame(odd, "file_name string, line_no int, line string").withColumn(
        "received_at", F.timestamp_seconds(F.lit(0))))
    fields = lines.select("*", field_values(csv_tokens(F.col("line"))).alias("values")).collect()
    names, records = {}, defaultdict(list)
    for r in fields:
        if r["line_no"] == 1:
            names[r["file_name"], r["received_at"]] = r["values"]
        elif r["line"] != "":
            records[r["file_name"], r["received_at"]].append(r["values"])
    wanted = set()
    for key, header in names.items():
        for i, name in enumerate(header):
            values = [v[i] if i < len(v) else None for v in records[key]]
            there = [v for v in values if v not in (None, "", *MISSING_TEXTS)]
            whole = all(re.fullmatch(r"\s*[+-]?\d+\s*", v) and abs(int(v)) < 2**63 for v in there)
            number = all(re.fullmatch(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", v) for v in there)
            kind = "BIGINT" if whole and len(there) == len(values) else "DOUBLE" if number else "STRING"
            wanted.add((*key, i + 1, name or "", kind if values else "STRING", len(values) - len(there)))
    got = [tuple(r) for r in inferred_types(lines).collect()]
    assert set(got) == wanted and len(got) == len(wanted)
