"""Each job with a reference SQL statement equals it on the test tables.

The SQL files next to the jobs state the same results independently in
DuckDB; the comparison is a multiset of rows, column by column.  Streaming
jobs are compared in ``test_streaming.py`` with fresh state folders.
"""

from __future__ import annotations

import os

import pytest

from starcube.plans import queries
from tests.oracle import SQL_DIR, assert_matches

STREAMS = {"stream_mortality_rollup", "daily_arrivals"}
NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in STREAMS)


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_job_equals_reference_sql(spark, data_root, name, folder_name):
    folder = os.path.join(data_root, folder_name)
    if not os.path.isdir(folder):
        pytest.skip(f"no {folder_name} folder")
    assert_matches(getattr(queries, name)(spark, folder), (SQL_DIR / f"{name}.sql").read_text(), folder)
