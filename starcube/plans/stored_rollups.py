"""A few stored rollups from which every other rollup of the fact statistics is answered.

A rollup groups the stored statistics by some of their key columns.  Any
stored one that has all of a rollup's columns can answer it, because counts
and sums add up exactly.  Which ones to store is chosen greedily: each time
the one that most lowers the rows read for all rollups together.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcube.plans.summaries import STATISTICS
from starcube.sources.warehouse import WarehouseRun, WarehouseStore

KEYS = ["country_name", "region", "hdi_category", "education_level", "obesity_category", "smoking_category",
        "screening_category", "expenditure_category", "diagnosis_age_category"]
CATALOG = "rollups"


def rollup_sizes(table: DataFrame, keys: list[str]) -> dict[tuple[str, ...], int]:
    """Rows of the rollup by each subset of ``keys``; NULL equals NULL."""
    groups = table.select(*keys).distinct().cube(*keys).agg(F.grouping_id().alias("left_out"))
    counted = {r["left_out"]: r["count"] for r in groups.groupBy("left_out").count().collect()}
    sizes = {}
    for n in range(len(keys) + 1):
        for subset in combinations(keys, n):
            left_out = sum(1 << (len(keys) - 1 - i) for i, k in enumerate(keys) if k not in subset)
            sizes[subset] = counted.get(left_out, 0) if subset else 1
    return sizes


def choose_rollups(sizes: dict[tuple[str, ...], int], most: int = 8) -> tuple[list[tuple[str, ...]], dict[tuple[str, ...], int]]:
    """The rollups to store, in order of choice, and the rows read for each rollup when they are.

    The rollup by all columns comes first.  Ties go to the smaller one, then
    to the lower name.
    """
    names = sorted(sizes, key=lambda s: (sizes[s], ",".join(s)))
    rows = np.array([sizes[s] for s in names], np.int64)
    answers = np.array([[set(small) <= set(large) for small in names] for large in names])
    first = max(range(len(names)), key=lambda i: len(names[i]))
    chosen, cost = [first], np.full(len(names), rows[first])
    while len(chosen) < min(most, len(names)):
        saved = np.where(answers, np.maximum(cost[None, :] - rows[:, None], 0), 0).sum(axis=1)
        saved[chosen] = -1
        best = int(np.argmax(saved))  # the first of equals, in the order of names
        chosen.append(best)
        cost = np.where(answers[best], np.minimum(cost, rows[best]), cost)
    return [names[i] for i in chosen], dict(zip(names, cost.tolist()))


def _add_up(table: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    return table.groupBy(*columns).agg(*[F.sum(c).cast(table.schema[c].dataType).alias(c) for c in STATISTICS.values()])


def store_rollups(statistics: DataFrame, store: WarehouseStore, most: int = 8) -> WarehouseRun:
    """Choose, write and publish rollups of a :func:`starcube.plans.summaries.summary_partials` table.

    Table ``rollups`` lists every rollup with its ``size``, its place in the
    order of choice (``stored``) and its ``cost``.
    """
    run = store.begin()
    base = run.write("rollup_1", statistics)
    sizes = rollup_sizes(base, KEYS)
    chosen, cost = choose_rollups(sizes, most)
    run.write_all({f"rollup_{i}": (lambda s=s: _add_up(base, s)) for i, s in enumerate(chosen[1:], 2)})
    place = {s: i for i, s in enumerate(chosen, 1)}
    run.write(CATALOG, store.spark.createDataFrame(
        [(",".join(s), n, place.get(s), cost[s]) for s, n in sizes.items()], "name string, size long, stored int, cost long"))
    run.publish()
    return run


def rollup(run: WarehouseRun, columns: list[str]) -> DataFrame:
    """Statistics by ``columns`` from the smallest stored rollup that has them all."""
    stored = run.read(CATALOG).filter("stored IS NOT NULL").orderBy("size", "stored").collect()
    fitting = next(r["stored"] for r in stored if set(columns) <= set(r["name"].split(",")))
    return _add_up(run.read(f"rollup_{fitting}"), tuple(columns))
