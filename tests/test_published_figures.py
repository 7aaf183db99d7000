"""Hidden numbers, rolling figures and explained changes against plain loops."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from starcube.functions import bands
from starcube.operators.explanations import GROUP_COLUMNS, explain_mortality_change
from starcube.operators.suppression import SMALL, hidden_numbers, publishable_case_counts
from starcube.plans import rolling
from starcube.sources.extract_lines import staged_records
from starcube.sources.tables import country_registry, indicator_lines, indicator_rows
from starcube.sources.warehouse import WarehouseStore


def with_totals(cells):
    numbers = dict(cells)
    for (row, column), n in cells.items():
        for place in ((row, None), (None, column), (None, None)):
            numbers[place] = numbers.get(place, 0) + n
    return numbers


def open_numbers(cells, hidden):
    """Hidden numbers that another table, off by at most one per cell, would change."""
    numbers, places, found = with_totals(cells), list(cells), set()
    for steps in product((-1, 0, 1), repeat=len(places)):
        other = {p: cells[p] + s for p, s in zip(places, steps)}
        if min(other.values()) < 0:
            continue
        changed = {p for p, n in with_totals(other).items() if n != numbers[p]}
        if changed <= hidden:
            found |= changed
    return found


@pytest.mark.parametrize("seed", range(12))
def test_no_hidden_number_can_be_worked_out_and_none_is_hidden_needlessly(seed):
    rng = random.Random(seed)
    cells = {(f"r{i}", f"c{j}"): rng.choice([0, 0, 3, 9, 10, 40, 500]) for i in range(3) for j in range(3) if rng.random() < 0.85}
    numbers = with_totals(cells)
    hidden = hidden_numbers(numbers)
    assert {p for p, n in numbers.items() if n in SMALL} <= hidden
    assert open_numbers(cells, hidden) == hidden
    for place in hidden:
        if numbers[place] not in SMALL:
            assert open_numbers(cells, hidden - {place}) != hidden - {place}


def test_published_counts_add_up(spark, small):
    rows = publishable_case_counts(indicator_rows(spark, small).filter("source_row % 9 = 0"), country_registry(spark, small))
    found = rows.collect()
    assert len({(r["level"], r["country_code"], r["education_level"]) for r in found}) == len(found)
    assert not any(r["cases"] in SMALL for r in found)
    assert sum(r["level"] == "all" for r in found) == 1
    assert publishable_case_counts(indicator_rows(spark, small).limit(0), country_registry(spark, small)).count() == 0


def test_rolling_year_from_monthly_results(spark, small, scratch):
    staged = staged_records(indicator_lines(spark, small), extra=("line_id", "extracted_at"))
    store = WarehouseStore(spark, os.path.join(scratch, "months"))
    for part in range(3):  # deliveries that come in any order
        run = rolling.add_outcomes(store, staged.filter(F.crc32("file_name") % 3 == part))
    got = {(r["month"], r["region"]): r for r in rolling.rolling_year(run.read(rolling.MONTHLY)).select(
        F.date_format("month_start", "yyyy-MM-dd HH:mm").alias("month"), "region", "records", "countries",
        "median_survival").collect()}
    months = defaultdict(list)
    for r in staged.select("region", "country", "survival_rate", F.year("extracted_at").alias("y"), F.month("extracted_at").alias("m")).collect():
        months[r["y"] * 12 + r["m"] - 1, r["region"]].append(r)
    assert len(got) == len(months)
    for month, region in months:
        rows = [r for k in range(12) for r in months.get((month - k, region), [])]
        r = got[f"{month // 12}-{month % 12 + 1:02}-01 00:00", region]
        countries = len({x["country"] for x in rows} - {None})
        rates = [float(x["survival_rate"]) for x in rows if x["survival_rate"] is not None]
        assert r["records"] == len(rows) and abs(r["countries"] - countries) <= 0.05 * countries
        if not rates:
            assert r["median_survival"] is None
        else:
            assert sum(x <= r["median_survival"] for x in rates) >= 0.48 * len(rates)
            assert sum(x >= r["median_survival"] for x in rates) >= 0.48 * len(rates)


def test_explained_change_equals_a_plain_search(spark, small):
    rows = indicator_rows(spark, small)
    old, new = rows.filter("source_row % 50 = 0"), rows.filter("source_row % 50 = 1")
    # Made up for the test: one group of the new rows has a much higher mortality.
    new = new.withColumn("mortality_rate", F.when(F.col("region") == "ASIA", F.lit(90)).otherwise(F.col("mortality_rate")).cast("decimal(5,2)"))
    keys = ["region", "education_level", bands.obesity_band().alias("obesity_band"), bands.smoking_band().alias("smoking_band")]
    sides = [[(tuple(r[:4]), Fraction(r["mortality_rate"])) for r in d.select(*keys, "mortality_rate").collect()
              if r["mortality_rate"] is not None] for d in (old, new)]
    mean = sum(m for _, m in sides[0]) / len(sides[0])
    weight, members = defaultdict(Fraction), defaultdict(set)
    for sign, side in zip((-1, 1), sides):
        for i, (values, m) in enumerate(side):
            for n in range(1, 5):
                for fixed in combinations(range(4), n):
                    group = fixed, tuple(values[k] for k in fixed)
                    weight[group] += sign * (m - mean) / len(side)
                    members[group].add((sign, i))
    chosen, taken = [], set()
    for group in sorted(weight, key=lambda g: (-abs(weight[g]), len(g[0]), g[0], [(v is not None, v or "") for v in g[1]])):
        if len(chosen) < 10 and taken.isdisjoint(members[group]):
            chosen.append(group)
            taken |= members[group]
    got = explain_mortality_change(old, new).orderBy("rank").collect()
    assert [r["fixed_columns"] for r in got[1:]] == [",".join(GROUP_COLUMNS[k] for k in g[0]) for g in chosen]
    assert [r["contribution"] for r in got[1:]] == pytest.approx([float(weight[g]) for g in chosen])
    assert got[1]["region"] == "ASIA" and got[1]["fixed_columns"] == "region"
    difference = sum(m for _, m in sides[1]) / len(sides[1]) - mean
    assert sum(r["contribution"] for r in got) == pytest.approx(float(difference))
    assert explain_mortality_change(old, new.limit(0)).count() == 0
