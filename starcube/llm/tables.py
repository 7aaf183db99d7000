"""Tables written between the steps of one operator."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from starcube.session import job_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under the shared folder and read back.

    This cuts the lineage, fixes the rows for every later use, survives lost
    executors, and tells the planner the table's real size.  Each call writes
    a folder of its own.
    """
    path = job_dir(df.sparkSession, "llm", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
