"""Dimensions: distinct attribute tuples with dense surrogate keys."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcube.layout import DIM_COUNTRY, Dimension
from starcube.operators.keys import dense_ids, first_row_per_key


def dimension_tuples(source: DataFrame, dim: Dimension) -> DataFrame:
    """Distinct attribute tuples of ``dim`` in ``source`` (NULLs equal, text exact), without keys."""
    return source.select(*[F.col(src).alias(attr) for attr, src in dim.columns.items()]).distinct()


def distinct_dimension(source: DataFrame, dim: Dimension) -> DataFrame:
    """The dimension table: key ``dim.key`` numbered 1..n over the distinct tuples."""
    return dense_ids(dimension_tuples(source, dim), dim.key, list(dim.attributes))


def first_rows(source: DataFrame, dim: Dimension = DIM_COUNTRY, order_col: str = "source_row") -> DataFrame:
    """One row per distinct lookup value (NULL excluded), attributes from its first source row, unkeyed."""
    name_attr = dim.lookup[0]
    name_src = dim.source_of(name_attr)
    others = [a for a in dim.attributes if a != name_attr]
    rows = source.filter(F.col(name_src).isNotNull()).select(
        F.col(name_src).alias(name_attr),
        F.col(order_col),
        *[F.col(dim.source_of(a)).alias(a) for a in others],
    )
    return first_row_per_key(rows, [name_attr], order_col, others)


def first_row_dimension(source: DataFrame, dim: Dimension = DIM_COUNTRY,
                        order_col: str = "source_row") -> DataFrame:
    """One row per distinct lookup value (NULL excluded), attributes from its first source row.

    This is the country dimension of the partial-key model: exactly one row per
    country name, copied from the country's row with the lowest ``order_col``.
    """
    return dense_ids(first_rows(source, dim, order_col), dim.key, [dim.lookup[0]])


def tuple_support(rows: DataFrame, table: DataFrame, dim: Dimension, sign: int = 1) -> DataFrame:
    """Per tuple of the stored dimension ``table``: its key and how many of ``rows`` hold it, times ``sign``."""
    counts = rows.groupBy(*[F.col(src).alias(f"__{attr}") for attr, src in dim.columns.items()]).agg(
        (F.count(F.lit(1)) * sign).alias("rows"))
    same = [table[a].eqNullSafe(counts[f"__{a}"]) for a in dim.attributes]
    return table.join(counts, reduce(lambda a, b: a & b, same)).select(dim.key, "rows")
