"""Totals with small numbers hidden, so that no hidden one follows from the others.

The numbers of a two-way table and its totals are the flows of a network: a
cell leads from its row to its column, a row total into the row, a column
total out of the column.  A hidden number stays open exactly if some cycle of
hidden numbers through it can be raised and lowered in turn by one without
making any of them negative.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcube.operators.registry import spelling_map
from starcube.operators.sizing import written_side

SMALL = range(1, 10)

# A number's row and column; None stands for the total.
Place = tuple[str | None, str | None]


def _ends(place: Place) -> tuple[tuple, tuple]:
    """The nodes that a number flows from and to."""
    row, column = ("row", place[0]), ("column", place[1])
    return (row, column) if (place[0] is None) == (place[1] is None) else (column, row)


def _reached(arcs: dict, roots: list) -> list[list]:
    """The nodes found from each root and not before, in the order in which their search ends."""
    seen, groups = set(), []
    for root in roots:
        if root in seen:
            continue
        seen.add(root)
        stack, group = [(root, iter(arcs[root]))], []
        while stack:
            node, rest = stack[-1]
            following = next((n for n in rest if n not in seen), None)
            if following is None:
                group.append(node)
                stack.pop()
            else:
                seen.add(following)
                stack.append((following, iter(arcs[following])))
        groups.append(group)
    return groups


def _bridges(edges: dict) -> set:
    """Places whose number lies on no cycle; ``edges`` lists (other node, place) by node."""
    depth, low, found = {}, {}, set()
    for root in edges:
        if root in depth:
            continue
        depth[root] = low[root] = 0
        stack = [(root, None, iter(edges[root]))]
        while stack:
            node, by, rest = stack[-1]
            for other, place in rest:
                if place == by:
                    continue
                if other not in depth:
                    depth[other] = low[other] = depth[node] + 1
                    stack.append((other, place, iter(edges[other])))
                    break
                low[node] = min(low[node], depth[other])
            else:
                stack.pop()
                if stack:
                    low[stack[-1][0]] = min(low[stack[-1][0]], low[node])
                    if low[node] == depth[node]:
                        found.add(by)
    return found


def determined(hidden: dict[Place, int]) -> set[Place]:
    """Of the ``hidden`` numbers, those that all others of the table determine."""
    forward, backward = defaultdict(list), defaultdict(list)
    for place, number in hidden.items():
        a, b = _ends(place)
        for start, end in [(a, b), (b, a)] if number else [(a, b)]:  # a zero can only be raised
            forward[start].append(end)
            backward[end].append(start)
    nodes = {n for place in hidden for n in _ends(place)}
    finished = [n for group in _reached(forward, list(nodes)) for n in group]
    part = {n: i for i, group in enumerate(_reached(backward, finished[::-1])) for n in group}
    edges, fixed = defaultdict(list), set()
    for place in hidden:
        a, b = _ends(place)
        if part[a] == part[b]:
            edges[a].append((b, place))
            edges[b].append((a, place))
        else:
            fixed.add(place)
    return fixed | _bridges(edges)


def hidden_numbers(numbers: dict[Place, int]) -> set[Place]:
    """The numbers to hide: the small ones, and as few others as keep those open.

    Larger numbers are published first.  A number that the published ones
    determine is published, too, because hiding it would hide nothing.
    """
    hidden = dict(numbers)

    def publish(block: list[Place]) -> None:
        left = {p: n for p, n in hidden.items() if p not in set(block)}
        known = determined(left)
        if not any(left[p] in SMALL for p in known):
            for place in [*block, *known]:
                hidden.pop(place, None)
        elif len(block) > 1:
            half = len(block) // 2
            publish([p for p in block[:half] if p in hidden])
            publish([p for p in block[half:] if p in hidden])

    publish(sorted((p for p, n in numbers.items() if n not in SMALL), key=lambda p: (-numbers[p], str(p))))
    return set(hidden)


def publishable_case_counts(source: DataFrame, registry: DataFrame) -> DataFrame:
    """Case totals by registry country and education level with all their totals, small ones hidden.

    ``level`` is 'cell', 'country', 'education' or 'all'; ``cases`` is NULL
    where hidden.  Records of unknown countries are left out.  Spark adds up
    the numbers; which of them to hide is decided on the finished table, whose
    size depends on the registry and the reported levels, not on the records.
    """
    cases = F.col("breast_cancer_cases")
    per_name = written_side(source.groupBy("country", "education_level").agg(
        F.coalesce(F.sum(F.when(cases > 0, cases)), F.lit(0)).cast("long").alias("cases")))
    known = spelling_map(per_name, registry).filter("country_code IS NOT NULL").select("country", "country_code")
    level = F.element_at(F.array(*map(F.lit, ["cell", "country", "education", "all"])), F.grouping_id().cast("int") + 1)
    table = written_side(per_name.join(known, "country").cube("country_code", "education_level").agg(
        level.alias("level"), F.sum("cases").alias("cases")).select("level", "country_code", "education_level", "cases"))

    def place(row) -> Place:
        # A missing education level is a value of its own, a total has none.
        education = None if row["level"] in ("country", "all") else repr(row["education_level"])
        return row["country_code"], education

    rows = table.collect()
    hidden = hidden_numbers({place(r): r["cases"] for r in rows})
    return source.sparkSession.createDataFrame(
        [(r["level"], r["country_code"], r["education_level"], None if place(r) in hidden else r["cases"]) for r in rows],
        table.schema)
