"""A write order for tables that are filtered by any one of several keys.

Rows are ordered along a Z-curve over all keys: the leading bits of every
key's position come before the next bits of any.  A file then covers a small
range of each key, and its stored minimum and maximum let a reader skip it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 6


def curve_position(df: DataFrame, keys: list[str], bits: int = BITS) -> Column:
    """Where a row lies on the curve; each key counts by its quantile, so frequent values do not crowd it."""
    parts = 2**bits
    bounds = df.approxQuantile(keys, [i / parts for i in range(1, parts)], 0.1 / parts)
    position = F.lit(0).cast("long")
    for i, (key, limits) in enumerate(zip(keys, bounds)):
        above = reduce(lambda a, b: a + b, [(F.col(key) > F.lit(x)).cast("long") for x in limits], F.lit(0).cast("long"))
        level = F.coalesce(above, F.lit(0).cast("long"))
        for bit in range(bits):
            position += F.shiftleft(F.shiftright(level, bit).bitwiseAND(F.lit(1)), bit * len(keys) + i)
    return position


def clustered(df: DataFrame, keys: list[str], files: int | None = None) -> DataFrame:
    """``df`` in the order of the curve, cut into about ``files`` ranges (by default as many as a shuffle makes).

    Cuts lie where the leading bits change, so no file spans two distant
    parts of a key.  A power of two per key uses the files best.
    """
    files = files or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rest = max(0, BITS * len(keys) - (files.bit_length() - 1))
    placed = df.withColumn("__at", curve_position(df, keys)).withColumn("__cell", F.shiftright("__at", rest))
    return placed.repartitionByRange(files, "__cell").sortWithinPartitions("__at", *keys).drop("__at", "__cell")


def files_read(table: DataFrame, key: str, values: int = 100) -> tuple[int, float]:
    """Files of a stored table, and how many of them a filter on one value of ``key`` cannot skip, on average.

    The values are evenly spread over the rows, so frequent ones count more.
    """
    spread = table.approxQuantile(key, [(i + 0.5) / values for i in range(values)], 0.1 / values)
    ranges = table.groupBy(F.col("_metadata.file_path")).agg(F.min(key).alias("low"), F.max(key).alias("high"))
    hit = reduce(lambda a, b: a + b, [F.expr(f"int({x} BETWEEN low AND high)") for x in spread], F.lit(0))
    files, total = ranges.agg(F.count(F.lit(1)), F.sum(hit)).first()
    return files, (total or 0) / max(1, len(spread))
