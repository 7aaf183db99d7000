"""Smallest column sets that identify the rows of a table."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def minimal_keys(table: DataFrame, columns: list[str]) -> list[tuple[str, ...]]:
    """Every minimal set of ``columns`` on which no two rows of ``table`` agree, shortest first.

    ``table`` must have distinct rows; NULL equals NULL.  Fewer than two rows
    need no column.  A column without which the others are no key is in every
    key, so the search starts from those columns and adds others level by
    level, leaving out whatever contains a key already found.  Each level is
    one job; the number of sets grows fast with the columns, so this is meant
    for dimensions, not for wide tables.
    """
    total = table.count()
    if total < 2:
        return [()]

    def keys(sets: list[tuple[str, ...]]) -> list[tuple[str, ...]]:
        if not sets:
            return []
        found = table.agg(*[F.count_distinct(F.struct(*s)) if s else F.lit(1) for s in sets]).first()
        return [s for s, n in zip(sets, found) if n == total]

    without = [tuple(x for x in columns if x != c) for c in columns]
    enough = set(keys(without))
    dispensable = [c for c, others in zip(columns, without) if others in enough]
    core = [c for c in columns if c not in dispensable]
    minimal: list[tuple[str, ...]] = []
    for size in range(len(dispensable) + 1):
        level = [tuple(c for c in columns if c in {*core, *more})
                 for more in combinations(dispensable, size)]
        minimal += keys([s for s in level if not any(set(m) <= set(s) for m in minimal)])
    return minimal
