"""Derived join sides of known size.

A table derived by aggregation (country tuples, per-country first rows,
match counts, spelling maps, delivery verdicts) is usually small, but the
planner only knows its estimated size, which for an aggregate over a large
input is the input's size.  Written once and read back, it has its real size,
and Spark chooses between a broadcast and a sort-merge join itself.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from starcube.session import COMPRESSION, job_dir, remove_folder

_working_folder: ContextVar[str | None] = ContextVar("working_folder", default=None)


@contextmanager
def working_files(spark: SparkSession) -> Iterator[None]:
    """Keep the sides written inside in a new folder and remove it at the end.

    For loads, which store every result before they return.
    """
    folder = job_dir(spark, "working", uuid.uuid4().hex)
    token = _working_folder.set(folder)
    try:
        yield
    finally:
        _working_folder.reset(token)
        remove_folder(spark, folder)


def written_side(df: DataFrame) -> DataFrame:
    """``df`` written to a new folder under the shared folder and read back from there."""
    parent = _working_folder.get() or job_dir(df.sparkSession, "join-sides")
    path = f"{parent}/{uuid.uuid4().hex}"
    df.write.parquet(path, compression=COMPRESSION)
    return df.sparkSession.read.schema(df.schema).parquet(path)
