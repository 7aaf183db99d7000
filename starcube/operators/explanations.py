"""Which groups of records explain that a mean differs between two sets of rows."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcube.functions import bands

GROUP_COLUMNS = ["region", "education_level", "obesity_band", "smoking_band"]


def mortality_cells(rows: DataFrame, side: str) -> DataFrame:
    """Rows and summed mortality (in hundredths) per value of all group columns; the other side's are 0."""
    keys = [F.col("region"), F.col("education_level"), bands.obesity_band().alias("obesity_band"),
            bands.smoking_band().alias("smoking_band")]
    counted = rows.filter("mortality_rate IS NOT NULL").groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.col("mortality_rate") * 100).cast("decimal(38,0)").alias("total"))
    zero = F.lit(0)
    return counted.select(*GROUP_COLUMNS, *[
        (F.col(c) if side == s else zero).cast(t).alias(f"{s}_{c}")
        for s in ("old", "new") for c, t in (("rows", "long"), ("total", "decimal(38,0)"))])


def explain_mortality_change(old: DataFrame, new: DataFrame, most: int = 10) -> DataFrame:
    """The ``most`` groups that contribute most to the mean mortality of ``new`` less that of ``old``.

    A group fixes the values of one to four columns, and none shares a row
    with one ranked before it.  Rank 0 is all other rows, so the contributions
    add up to the difference.  Spark reduces both sides to one row per
    combination of labels; the groups are then compared in whole numbers, so
    equal contributions are recognised as such.
    """
    sums = [F.sum(f"{s}_{c}").alias(f"{s}_{c}") for s in ("old", "new") for c in ("rows", "total")]
    cells = [(tuple(r[:4]), r["old_rows"], int(r["old_total"]), r["new_rows"], int(r["new_total"]))
             for r in mortality_cells(old, "old").unionByName(mortality_cells(new, "new")).groupBy(*GROUP_COLUMNS)
             .agg(*sums).collect()]
    old_rows, old_total, new_rows = (sum(c[i] for c in cells) for i in (1, 2, 3))
    scale = new_rows * old_rows**2 * 100

    def contribution(members: list[int]) -> int:
        """Times ``scale``: summed differences from the old mean, per row of each side."""
        a, b, c, d = (sum(cells[m][i] for m in members) for i in (1, 2, 3, 4))
        return (d * old_rows - c * old_total) * old_rows - (b * old_rows - a * old_total) * new_rows

    groups: dict[tuple, list[int]] = defaultdict(list)
    for n in range(1, len(GROUP_COLUMNS) + 1):
        for fixed in combinations(range(len(GROUP_COLUMNS)), n):
            for i, (values, *_) in enumerate(cells):
                groups[fixed, tuple(values[k] for k in fixed)].append(i)

    def order(group: tuple) -> tuple:
        fixed, values = group
        return -abs(weight[group]), len(fixed), fixed, [(v is not None, v or "") for v in values]

    weight = {g: contribution(members) for g, members in groups.items()} if scale else {}
    chosen, taken = [], set()
    for group in sorted(weight, key=order):
        if len(chosen) == most:
            break
        if taken.isdisjoint(groups[group]):
            chosen.append((group, groups[group]))
            taken.update(groups[group])
    if scale:
        chosen.insert(0, (((), ()), [i for i in range(len(cells)) if i not in taken]))

    out = []
    for rank, ((fixed, values), members) in enumerate(chosen):
        labels = dict(zip(fixed, values))
        out.append((rank, ",".join(GROUP_COLUMNS[k] for k in fixed), *[labels.get(k) for k in range(4)],
                    sum(cells[m][1] for m in members), sum(cells[m][3] for m in members), contribution(members) / scale))
    columns = ", ".join(f"{c} string" for c in ["fixed_columns", *GROUP_COLUMNS])
    return old.sparkSession.createDataFrame(out, f"rank int, {columns}, old_rows long, new_rows long, contribution double")
