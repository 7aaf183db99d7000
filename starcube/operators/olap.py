"""Grouping-set aggregation (ROLLUP, CUBE, GROUPING SETS) with SQL's empty-input rule.

SQL returns one row for the empty grouping set ``()`` even when the input is
empty; Spark's ``rollup``/``cube``/``groupingSets`` return none.  Instead of
a second pass for the grand total, one all-NULL marker row is appended to
the input: it lands in the grand total (so that group always exists) and
groups that consist of the marker alone are filtered out afterwards.
Measures must therefore ignore NULL inputs (``sum``, ``count(col)``,
``min``...) and count rows with :func:`rows` rather than ``count(*)``.

Inputs are usually pre-aggregated partial sums, and averages are divided
last (see :mod:`starcube.functions.averages`), so expanding the input once
per grouping set stays cheap and no average is averaged.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REAL = "__real"


def rows(weight: str | None = None) -> Column:
    """Number of input rows in the group (or the sum of a row-weight column), 0 when none."""
    if weight is None:
        return F.coalesce(F.sum(REAL), F.lit(0)).cast("long")
    return F.coalesce(F.sum(weight), F.lit(0)).cast("long")


def rollup_sets(keys: Sequence[str]) -> list[list[str]]:
    return [list(keys[:i]) for i in range(len(keys), -1, -1)]


def cube_sets(keys: Sequence[str]) -> list[list[str]]:
    out = []
    for size in range(len(keys), -1, -1):
        out.extend(list(c) for c in combinations(keys, size))
    return out


def grouping_sets_agg(df: DataFrame, keys: Sequence[str], sets: Sequence[Sequence[str]],
                      measures: Sequence[Column], grouping_id: str | None = None) -> DataFrame:
    """Aggregate ``df`` over the grouping ``sets`` of ``keys``.

    A key outside the current set is NULL.  When ``()`` is among the sets its
    row exists even for empty input.  ``grouping_id`` names an optional output
    column with SQL's ``GROUPING_ID`` (bit set = key not grouped, first key
    most significant).  Output columns: keys, the grouping id, measures.
    """
    keys = list(keys)
    has_total = any(len(s) == 0 for s in sets)
    data = df.withColumn(REAL, F.lit(1))
    if has_total:
        marker = df.sparkSession.range(1).select(
            *[F.lit(None).cast(f.dataType).alias(f.name) for f in df.schema.fields],
            F.lit(0).alias(REAL),
        )
        data = data.unionByName(marker)
    gid = "__gid"
    agg = data.groupingSets([list(s) for s in sets], *keys).agg(
        *measures, F.grouping_id().alias(gid), F.sum(REAL).alias("__real_rows")
    )
    full = (1 << len(keys)) - 1
    if has_total:
        agg = agg.filter((F.col("__real_rows") > 0) | (F.col(gid) == full))
    measure_cols = [c for c in agg.columns if c not in set(keys) | {gid, "__real_rows"}]
    out = [*keys]
    if grouping_id:
        out.append(F.col(gid).cast("int").alias(grouping_id))
    return agg.select(*out, *measure_cols)


def rollup_agg(df: DataFrame, keys: Sequence[str], measures: Sequence[Column],
               grouping_id: str | None = None) -> DataFrame:
    """Subtotals for every prefix of ``keys`` and the grand total."""
    return grouping_sets_agg(df, keys, rollup_sets(keys), measures, grouping_id)


def cube_agg(df: DataFrame, keys: Sequence[str], measures: Sequence[Column],
             grouping_id: str | None = None) -> DataFrame:
    """Subtotals for every subset of ``keys``, the grand total included."""
    return grouping_sets_agg(df, keys, cube_sets(keys), measures, grouping_id)
