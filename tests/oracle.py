"""Comparing a Spark result with an independent DuckDB statement of it."""

from __future__ import annotations

import math
import os
from collections import Counter
from datetime import datetime, timezone
from decimal import Decimal
from pathlib import Path

import duckdb

import starcube.plans

SQL_DIR = Path(starcube.plans.__file__).parent


def sql_for(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every ``<table>.parquet`` of ``folder`` as a view named ``<table>``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con


def norm(v):
    """A hashable, comparable form: exact decimals, floats to 9 significant digits, UTC instants."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return ("d", v.normalize() if v == v else "nan")
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", float(f"{v:.9g}"))
    if isinstance(v, int):
        return ("d", Decimal(v))
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    return v


def rows_of(records) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in records)


def assert_matches(df, sql: str, folder: str, ignore: tuple[str, ...] = ()) -> None:
    """Assert the Spark DataFrame equals the DuckDB result as a multiset of rows, column by column."""
    con = duck(folder)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    expected = res.fetchall()
    assert df.columns == names, f"columns differ: {df.columns} vs {names}"
    keep = [i for i, n in enumerate(names) if n not in ignore]
    got = rows_of([[r[i] for i in keep] for r in df.collect()])
    exp = rows_of([[r[i] for i in keep] for r in expected])
    missing = exp - got
    extra = got - exp
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}")
