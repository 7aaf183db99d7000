"""Dense, repeatable surrogate keys and first-row-per-key selection.

``dense_ids`` numbers rows by their rank in a total order without a global
single-partition window: rows are range-partitioned and sorted on the order
columns, each partition is numbered locally, and partition offsets come from
a table with one row per partition.  Range bounds are sampled, so the rows are
written to the shared folder with their partition and their place in it: the
ids and the partition counts then come from the same stored rows, and a lost
executor cannot re-split them differently.  Because
the ids are ranks in the order, they do not depend on how the input was
split or read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcube.operators.sizing import written_side

_PID = "__pid"
_POS = "__pos"
_OFF = "__off"


def _order(columns: Sequence[str | Column]) -> list[Column]:
    return [(F.col(c) if isinstance(c, str) else c).asc_nulls_last() for c in columns]


def dense_ids(df: DataFrame, id_col: str, order_by: Sequence[str | Column], start: int = 1,
              num_partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` = ``start`` + rank of the row in ``order_by`` (ascending, NULLs last).

    ``order_by`` must identify rows uniquely (a dimension's attribute tuple,
    a unique row id), so the numbering is a pure function of the data.  The
    id column comes first in the result.  ``num_partitions`` fixes the number
    of ranges; by default it follows ``spark.sql.shuffle.partitions`` and
    adaptive execution.
    """
    order = _order(order_by)
    # Without an explicit count adaptive execution may merge neighbouring
    # ranges, which keeps the global order.
    ranged = df.repartitionByRange(num_partitions, *order) if num_partitions else df.repartitionByRange(*order)
    ranged = written_side(
        ranged.sortWithinPartitions(*order)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_POS, F.monotonically_increasing_id())
    )
    # One row per partition: rows before it in the global order.
    counts = ranged.groupBy(_PID).agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        _PID,
        F.coalesce(
            F.sum("__n").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias(_OFF),
    )
    local_index = F.col(_POS) - F.shiftleft(F.col(_PID).cast("long"), 33)
    numbered = ranged.join(F.broadcast(offsets), _PID).withColumn(
        id_col, (F.col(_OFF) + local_index + F.lit(start)).cast("long")
    )
    return numbered.select(id_col, *[c for c in df.columns])


def first_row_per_key(df: DataFrame, keys: Sequence[str], order_col: str,
                      columns: Sequence[str]) -> DataFrame:
    """One row per ``keys`` value: ``columns`` taken together from the row with the lowest ``order_col``.

    ``order_col`` must be unique.  The lowest value per key is an ordinary
    hash aggregate, combined map-side, so a key holding a large share of the
    rows does not land whole in one task; the chosen rows are then picked by
    a join with that one-row-per-key table (NULL keys match each other).
    """
    firsts = df.groupBy(*keys).agg(F.min(order_col).alias("__first"))
    right = written_side(firsts.select(*[F.col(k).alias(f"__k_{k}") for k in keys], "__first"))
    cond = df[order_col] == right["__first"]
    for k in keys:
        cond = cond & df[k].eqNullSafe(right[f"__k_{k}"])
    return df.join(right, cond, "inner").select(*keys, *columns)
