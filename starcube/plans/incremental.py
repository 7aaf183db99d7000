"""Changing a published full-key star without rebuilding it: new rows in, withdrawn rows out.

Only what changes is computed and written:

* each dimension gains its new distinct tuples (compared NULL-safely with
  the stored ones), numbered after the current largest id, as a new segment;
* the fact gains one segment: the new rows looked up in the updated
  dimensions, plus, for a country that gained a new attribute tuple, its
  earlier rows again under that tuple (the full-key fact has one row per
  source row and tuple of its country); these earlier rows are read from the
  stored fact through one existing tuple of the country;
* a withdrawn row lowers the count of source rows that hold its dimension
  tuples; a tuple that no row holds any more disappears, and with a country
  tuple the fact rows that it gave to other records; only files that hold
  such rows are written anew;
* the stored per-country fact statistics are merged with those of the new
  rows and less those of the withdrawn ones, and the four summaries are
  derived again from that small table.

Untouched segments are carried over by reference.  Deliveries already added
are remembered and skipped, so applying the same deliveries twice changes
nothing.  A change is published like a full load: only after its checks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starcube.layout import DIM_COUNTRY, STAR_DIMENSIONS, SOURCE_NAMES
from starcube.operators.dimensions import dimension_tuples, tuple_support
from starcube.operators.facts import keyed_fact_rows, number_fact
from starcube.operators.keys import dense_ids
from starcube.operators.quality import (
    check_foreign_key,
    check_not_null,
    check_primary_key,
    require,
)
from starcube.operators.sizing import working_files, written_side
from starcube.plans import summaries as S
from starcube.plans.warehouse import APPLIED, FACT_TABLE, FULL_KEY_SUMMARIES, ROW_ID_HIGH, support_table
from starcube.sources.extract_lines import DELIVERY, delivery_verdicts, staged_records
from starcube.sources.warehouse import WarehouseRun, WarehouseStore


def _null_safe_anti(left: DataFrame, right: DataFrame, cols: list[str]) -> DataFrame:
    r = right.select(*[F.col(c).alias(f"__r_{c}") for c in cols])
    cond = reduce(lambda a, b: a & b, [left[c].eqNullSafe(r[f"__r_{c}"]) for c in cols])
    return left.join(r, cond, "left_anti")


def _max(df: DataFrame, col: str) -> int:
    return df.agg(F.max(col)).collect()[0][0] or 0


def _last(run: WarehouseRun, name: str) -> DataFrame:
    return run.store.spark.read.parquet(run.segments[name][-1])


def _append(run: WarehouseRun, base: WarehouseRun, new_rows: DataFrame, row_id: str) -> dict[str, DataFrame]:
    """Add rows to the dimensions and the fact of ``base``; returns the checks of what was added."""
    old_dims = {d.name: base.read(d.name) for d in STAR_DIMENSIONS}
    dims, fresh = {}, {}
    for d in STAR_DIMENSIONS:
        tuples = _null_safe_anti(dimension_tuples(new_rows, d), old_dims[d.name], list(d.attributes))
        numbered = dense_ids(tuples, d.key, list(d.attributes), start=_max(old_dims[d.name], d.key) + 1)
        dims[d.name] = run.append(d.name, numbered, base=base)
        fresh[d.name] = _last(run, d.name)
        if support_table(d) in base.segments:
            run.append(support_table(d), tuple_support(new_rows, dims[d.name], d), base=base)

    # New rows under every tuple of their country; earlier rows under their country's new tuples.
    new_facts = keyed_fact_rows(new_rows, dims, row_id=row_id)
    old_country = old_dims[DIM_COUNTRY.name]
    anchors = old_country.groupBy("country_name").agg(F.min(DIM_COUNTRY.key).alias("__anchor"))
    regained = fresh[DIM_COUNTRY.name].join(anchors, "country_name").select(
        F.col("__anchor"), F.col(DIM_COUNTRY.key).alias("__new_id"))
    old_fact = base.read(FACT_TABLE)
    earlier = (old_fact.join(regained, old_fact[DIM_COUNTRY.key] == regained["__anchor"])
               .withColumn(DIM_COUNTRY.key, F.col("__new_id"))
               .select(*new_facts.columns))
    high = _max(old_fact, "fact_id")
    added = number_fact(new_facts.unionByName(earlier), row_id, start=high + 1)
    run.append(FACT_TABLE, added.select(*old_fact.columns), base=base)
    segment = _last(run, FACT_TABLE)

    # Earlier ids are unique, so new ones are if they are among themselves and come after those.
    checks = {f"{FACT_TABLE}.pk": check_primary_key(segment, "fact_id"),
              f"{FACT_TABLE}.new_ids": segment.filter(F.col("fact_id") <= high),
              f"{FACT_TABLE}.not_null": check_not_null(segment, [d.key for d in STAR_DIMENSIONS])}
    for d in STAR_DIMENSIONS:
        checks[f"{d.name}.pk"] = check_primary_key(dims[d.name], d.key)
        checks[f"{FACT_TABLE}.fk_{d.key}"] = check_foreign_key(segment, dims[d.name], d.key)
    return checks


def _withdraw(run: WarehouseRun, rows: DataFrame, row_id: str) -> dict[str, DataFrame]:
    """Take rows and the tuples that only they held out of the tables of ``run``; returns the checks."""
    gone = {}
    for d in STAR_DIMENSIONS:
        if support_table(d) not in run.segments:
            raise ValueError("the star does not count the rows of its dimension tuples: load it as correctable")
        support = run.append(support_table(d), tuple_support(rows, run.read(d.name), d, sign=-1))
        touched = _last(run, support_table(d)).select(d.key)
        gone[d.name] = written_side(support.join(touched, d.key, "left_semi").groupBy(d.key).agg(
            F.sum("rows").alias("rows")).filter("rows = 0").select(d.key))
        run.remove_rows(d.name, [(gone[d.name], d.key)])
    fact = run.remove_rows(FACT_TABLE, [(written_side(rows.select(row_id)), row_id),
                                        (gone[DIM_COUNTRY.name], DIM_COUNTRY.key)])
    return {f"{FACT_TABLE}.withdrawn_{d.key}": fact.join(gone[d.name], d.key, "left_semi") for d in STAR_DIMENSIONS}


def _publish(run: WarehouseRun, base: WarehouseRun, stats: list[DataFrame], new_rows: DataFrame, row_id: str,
             checks: dict[str, DataFrame]) -> WarehouseRun:
    """Check the changed tables, bring statistics and summaries up to date, and publish."""
    require(checks)
    merged = run.write("fact_partials", S.merged_stats(reduce(DataFrame.unionByName, stats, base.read("fact_partials"))))
    partials = S.Partials(merged, run.read(DIM_COUNTRY.name).drop(DIM_COUNTRY.key))
    for name, build in FULL_KEY_SUMMARIES.items():
        run.write(name, build(None, partials=partials))
    high = base.read(ROW_ID_HIGH).unionByName(new_rows.agg(F.max(row_id).cast("long").alias("high")))
    run.write(ROW_ID_HIGH, high.agg(F.max("high").alias("high")))
    run.publish()
    return run


def add_rows(store: WarehouseStore, new_rows: DataFrame, row_id: str = "source_row",
             base: WarehouseRun | None = None, applied: DataFrame | None = None) -> WarehouseRun:
    """Add ``new_rows`` (source rows with ids not yet in the star) to the published star."""
    base = base or store.current_run()
    if base is None:
        raise ValueError(f"nothing is published under {store.root} to add rows to")
    run = store.begin()
    with working_files(store.spark):
        checks = _append(run, base, new_rows, row_id)
        if applied is not None:
            run.append(APPLIED, applied, base=base)
        elif APPLIED in base.segments:
            run.keep(APPLIED, base)
        return _publish(run, base, [S.full_key_stats(new_rows)], new_rows, row_id, checks)


def replace_rows(store: WarehouseStore, old_rows: DataFrame, new_rows: DataFrame, row_id: str = "source_row",
                 tables: dict[str, DataFrame] | None = None) -> WarehouseRun:
    """Put ``new_rows`` into the published star and take ``old_rows``, which it holds, out of it.

    The result equals a load of the remaining rows, but tuples that stay keep
    their ids.  Either side may be empty.  ``tables`` are stored in the same
    publication.
    """
    base = store.current_run()
    if base is None:
        raise ValueError(f"nothing is published under {store.root} to correct")
    run = store.begin()
    with working_files(store.spark):
        # New rows first: a tuple that only changes hands is never without a row.
        checks = _append(run, base, new_rows, row_id)
        checks.update(_withdraw(run, old_rows, row_id))
        for name, table in (tables or {}).items():
            run.write(name, table)
        stats = [S.full_key_stats(new_rows), S.full_key_stats(old_rows, weight=F.lit(-1))]
        return _publish(run, base, stats, new_rows, row_id, checks)


def replace_redelivered(store: WarehouseStore) -> WarehouseRun:
    """Replace each loaded delivery by the latest clean delivery of its file.

    Works on a star from :func:`starcube.plans.warehouse.load_first_deliveries`.
    Table ``replaced_deliveries`` lists every delivery that a later one
    replaced, with the arrival time of its successor.
    """
    base = store.current_run()
    if base is None:
        raise ValueError(f"nothing is published under {store.root} to correct")
    loaded, staged = base.read(APPLIED), base.read("staged_rows")
    clean = base.read("deliveries").filter("clean").select(*DELIVERY)
    later = clean.join(loaded.withColumnRenamed("received_at", "__loaded_at"), "file_name").filter(
        "received_at >= __loaded_at")
    successor = F.lead("received_at").over(Window.partitionBy("file_name").orderBy("received_at"))
    replaced = later.select(*DELIVERY, successor.alias("replaced_at")).filter("replaced_at is not null")
    latest = later.groupBy("file_name").agg(F.max("received_at").alias("received_at"))
    with working_files(store.spark):
        old = written_side(loaded.join(latest, DELIVERY, "left_anti"))
        new = written_side(latest.join(loaded, DELIVERY, "left_anti"))
        return replace_rows(store, staged.join(old, DELIVERY, "left_semi"), staged.join(new, DELIVERY, "left_semi"),
                            "line_id", {"replaced_deliveries": replaced, APPLIED: latest})


def add_deliveries(store: WarehouseStore, lines: DataFrame, row_id: str = "source_row") -> WarehouseRun:
    """Stage the clean deliveries of ``lines`` not added before and add their records to the star.

    New records get row ids after the star's largest, in line order.
    """
    base = store.current_run()
    if base is None:
        raise ValueError(f"nothing is published under {store.root} to add deliveries to")
    verdicts = delivery_verdicts(lines).filter("clean").select(*DELIVERY)
    if APPLIED in base.segments:
        verdicts = verdicts.join(base.read(APPLIED), DELIVERY, "left_anti")
    with working_files(store.spark):
        # Both are read several times; written once, their lines are parsed once for each.
        todo = written_side(verdicts)
        staged = written_side(staged_records(lines, extra=("line_id",), clean=todo).select("line_id", *SOURCE_NAMES))
        start = _max(base.read(ROW_ID_HIGH), "high") + 1
        numbered = dense_ids(staged, "__k", ["line_id"], start=start)
        rows = numbered.select(F.col("__k").alias(row_id), *SOURCE_NAMES)
        return add_rows(store, rows, row_id=row_id, base=base, applied=todo)
