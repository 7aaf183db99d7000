"""Data-quality checks that stand in for database constraints.

Parquet tables do not enforce primary keys, NOT NULL or foreign keys, so the
warehouse jobs run these checks on the tables they are about to publish and
refuse to publish when any check finds a violation.  Each check returns a
DataFrame of violations; :func:`count_violations` evaluates several checks
in one job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class CheckFailed(RuntimeError):
    """Raised when a table is not published because a check found violations."""

    def __init__(self, failures: dict[str, int]):
        self.failures = failures
        super().__init__("checks failed: " + ", ".join(f"{k}={v}" for k, v in sorted(failures.items())))


def check_not_null(df: DataFrame, columns: Sequence[str], nan_is_null: bool = False) -> DataFrame:
    """One row per (row, column) holding NULL (or NaN when ``nan_is_null``) in a required column.

    Returns the row's columns plus ``column_name``.
    """
    doubles = {f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")}
    missing = F.array(*[
        F.when(F.col(c).isNull() | (F.isnan(F.col(c)) if nan_is_null and c in doubles else F.lit(False)),
               F.lit(c))
        for c in columns
    ])
    return df.select("*", F.explode(F.filter(missing, lambda x: x.isNotNull())).alias("column_name"))


def check_domain(df: DataFrame, types: dict[str, str], keep: Sequence[str] = ()) -> DataFrame:
    """One row per non-empty text field that cannot be stored in its declared type.

    ``types`` maps text columns to layout type names (``int``, ``bigint``,
    ``decimal(p,s)``, ``string``); text columns are checked against the
    declared lengths.  Returns ``keep`` columns, ``column_name`` and
    ``raw_value``.
    """
    from starcube.functions.csvfields import field_is_bad

    hits = F.array(*[
        F.when(field_is_bad(c, F.col(c), t) & (F.col(c) != ""),
               F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")))
        for c, t in types.items()
    ])
    return df.select(*keep, F.inline(F.filter(hits, lambda h: h.isNotNull())))


def check_primary_key(df: DataFrame, key: str) -> DataFrame:
    """Key values that are NULL or appear more than once, with their counts."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("count"))
    return counts.filter(F.col(key).isNull() | (F.col("count") > 1))


def check_foreign_key(fact: DataFrame, dim: DataFrame, key: str, dim_key: str | None = None) -> DataFrame:
    """Fact rows whose non-NULL ``key`` has no row in ``dim``."""
    right = dim.select(F.col(dim_key or key).alias(key)).distinct()
    return fact.filter(F.col(key).isNotNull()).join(right, key, "left_anti")


def count_violations(checks: dict[str, DataFrame]) -> dict[str, int]:
    """Evaluate every check in one job, returning the number of violations of each."""
    if not checks:
        return {}
    counts = None
    for name, df in checks.items():
        one = df.agg(F.count(F.lit(1)).alias("violations")).select(F.lit(name).alias("check"), "violations")
        counts = one if counts is None else counts.unionByName(one)
    return {r["check"]: r["violations"] for r in counts.collect()}


def require(checks: dict[str, DataFrame]) -> None:
    """Raise :class:`CheckFailed` when any check finds a violation."""
    failures = {k: v for k, v in count_violations(checks).items() if v}
    if failures:
        raise CheckFailed(failures)
