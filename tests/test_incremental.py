"""Adding deliveries to a published star equals loading everything at once."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from starcube.layout import DIM_COUNTRY, SOURCE_NAMES, STAR_DIMENSIONS
from starcube.plans import incremental, warehouse
from starcube.sources.tables import indicator_lines, indicator_rows
from starcube.sources.warehouse import WarehouseStore


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_adding_rows_equals_a_full_load(spark, small, scratch):
    src = indicator_rows(spark, small).select("source_row", *SOURCE_NAMES)
    first, second = src.filter("source_row <= 11000"), src.filter("source_row > 11000")
    inc = WarehouseStore(spark, os.path.join(scratch, "inc"))
    warehouse.load_full_keys(first, inc)
    run = incremental.add_rows(inc, second)
    full = WarehouseStore(spark, os.path.join(scratch, "full"))
    ref = warehouse.load_full_keys(src, full)
    _same(warehouse.fact_rows(run.read(warehouse.FACT_TABLE), run.read(DIM_COUNTRY.name)),
          warehouse.fact_rows(ref.read(warehouse.FACT_TABLE), ref.read(DIM_COUNTRY.name)))
    for name in warehouse.FULL_KEY_SUMMARIES:
        _same(run.read(name), ref.read(name))
    for d in STAR_DIMENSIONS:
        _same(run.read(d.name).drop(d.key), ref.read(d.name).drop(d.key))
        ids = sorted(r[0] for r in run.read(d.name).select(d.key).collect())
        assert ids == list(range(1, len(ids) + 1))
    ids = sorted(r[0] for r in run.read(warehouse.FACT_TABLE).select("fact_id").collect())
    assert ids == list(range(1, len(ids) + 1))


def test_lines_are_parsed_once_for_verdicts_and_once_for_rows(spark, tiny, scratch, monkeypatch):
    """Everything after staging reads the staged rows, not the lines again."""
    store = WarehouseStore(spark, os.path.join(scratch, "inc"))
    warehouse.load_full_keys(indicator_rows(spark, tiny), store)
    plans = []

    def remember(store, rows, applied, **_):
        plans.extend(df._jdf.queryExecution().optimizedPlan().toString() for df in (rows, applied))

    monkeypatch.setattr(incremental, "add_rows", remember)
    incremental.add_deliveries(store, indicator_lines(spark, tiny))
    assert len(plans) == 2 and not any("regexp_extract_all" in plan for plan in plans)


def test_deliveries_are_added_once(spark, small, scratch):
    store = WarehouseStore(spark, os.path.join(scratch, "inc"))
    warehouse.load_full_keys(indicator_rows(spark, small), store)
    lines = indicator_lines(spark, small)
    once = incremental.add_deliveries(store, lines)
    twice = incremental.add_deliveries(store, lines)
    assert once.read(warehouse.FACT_TABLE).count() == twice.read(warehouse.FACT_TABLE).count()
    assert twice.read(warehouse.FACT_TABLE).count() > indicator_rows(spark, small).count()
    high = twice.read(warehouse.ROW_ID_HIGH).collect()[0]["high"]
    assert high > indicator_rows(spark, small).agg(F.max("source_row")).collect()[0][0]
