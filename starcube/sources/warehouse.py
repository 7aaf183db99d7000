"""A versioned table store with all-or-nothing publication.

Each load writes its tables into a fresh run folder and, only after its
checks pass, adds a one-row *publication* record naming the run.  Readers
see the tables of the latest published run.  A load that fails a check or
stops half-way leaves no publication record, so the previously published
tables stay current and nothing is partially replaced or doubled; a rerun
publishes a new run that replaces every table at once.

Writing each table and reading it back also cuts the lineage: later steps
(keys, facts, checks, summaries) start from stored files, not from a
recomputation of the whole plan, which keeps recovery after an executor loss
cheap.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcube.session import COMPRESSION, remove_folder

_PUBLISHED = "_published"
_RUNS = "runs"


class LoadRejected(RuntimeError):
    """Raised when an input fails a precondition of a load; nothing has been written."""


class WarehouseRun:
    """The tables of one load, written under ``<root>/runs/<run_id>/<table>``.

    A table is a list of segments: folders, or single files of a folder of
    which others were replaced.  A full load writes one segment per table; an
    incremental load keeps the segments of the run it extends and adds new
    ones, so unchanged data is neither recomputed nor copied.
    """

    def __init__(self, store: WarehouseStore, run_id: str):
        self.store = store
        self.run_id = run_id
        self.path = f"{store.root}/{_RUNS}/{run_id}"
        self.segments: dict[str, list[str]] = {}
        self.records: list[str] = []
        self._parts = 0

    @property
    def tables(self) -> list[str]:
        return list(self.segments)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as table ``name`` of this run (replacing it) and return the stored table."""
        path = f"{self.path}/{name}"
        df.write.mode("overwrite").parquet(path, compression=COMPRESSION)
        self.segments[name] = [path]
        return self.read(name)

    def write_all(self, builders: dict[str, Callable[[], DataFrame]], parallel: int = 4) -> dict[str, DataFrame]:
        """Build and write independent tables concurrently; returns the stored tables by name.

        Each table is its own Spark job; submitting them from several threads
        lets the scheduler run their tasks side by side instead of one small
        job after another.
        """
        def build(name: str) -> DataFrame:
            return self.write(name, builders[name]())

        with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(builders)))) as pool:
            futures = {name: pool.submit(copy_context().run, build, name) for name in builders}
            return {name: f.result() for name, f in futures.items()}

    def append(self, name: str, df: DataFrame, base: WarehouseRun | None = None) -> DataFrame:
        """Add ``df`` as a new segment of ``name`` after the segments ``base`` (or this run) already has."""
        earlier = list((base or self).segments.get(name, []))
        self.segments[name] = [*earlier, self._write_part(name, df)]
        return self.read(name)

    def _write_part(self, name: str, df: DataFrame) -> str:
        self._parts += 1
        path = f"{self.path}/{name}__{self._parts}"
        df.write.parquet(path, compression=COMPRESSION)
        return path

    def remove_rows(self, name: str, gone: list[tuple[DataFrame, str]]) -> DataFrame:
        """Take the rows out of table ``name`` whose value of a column is in one of the given key tables.

        Only files that hold such rows are written anew; all others stay as
        they are, also those of earlier runs.
        """
        def matches(rows: DataFrame, how: str) -> list[DataFrame]:
            return [rows.join(keys.select(column), column, how) for keys, column in gone]

        placed = self.read(name).select(*{column for _, column in gone}, F.col("_metadata.file_name").alias("_file"))
        found = reduce(DataFrame.unionByName, [m.select("_file") for m in matches(placed, "left_semi")])
        touched = {r["_file"] for r in found.distinct().collect()}
        if not touched:
            return self.read(name)
        kept, rewritten = [], []
        for segment in self.segments[name]:
            names = [f.rsplit("/", 1)[1] for f in self.store.spark.read.parquet(segment).inputFiles()]
            files = {n: segment if segment.endswith(f"/{n}") else f"{segment}/{n}" for n in names}
            hit = [f for n, f in files.items() if n in touched]
            rewritten += hit
            kept += [f for n, f in files.items() if n not in touched] if hit else [segment]
        rest = self.store.spark.read.parquet(*rewritten)
        for keys, column in gone:
            rest = rest.join(keys.select(column), column, "left_anti")
        self.segments[name] = [*kept, self._write_part(name, rest.select(*self.read(name).columns))]
        return self.read(name)

    def keep(self, name: str, base: WarehouseRun) -> DataFrame:
        """Carry table ``name`` of ``base`` over unchanged."""
        self.segments[name] = list(base.segments[name])
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        return self.store.spark.read.parquet(*self.segments[name])

    def materialize(self, name: str, df: DataFrame) -> DataFrame:
        """Store a query result as table ``name`` and register the stored table as a temporary view."""
        stored = self.write(name, df)
        stored.createOrReplaceTempView(name)
        return stored

    def publish(self) -> None:
        """Make this run's tables the current ones."""
        record = self.store.spark.createDataFrame(
            [(self.run_id, datetime.now(timezone.utc).isoformat(), json.dumps(self.segments))],
            "run_id string, published_at string, tables string",
        )
        path = f"{self.store.root}/{_PUBLISHED}/{self.run_id}-{len(self.records)}"
        record.coalesce(1).write.mode("overwrite").json(path)
        self.records.append(path)


class WarehouseStore:
    """The published tables of one warehouse under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._begun: list[WarehouseRun] = []

    def begin(self) -> WarehouseRun:
        stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        run = WarehouseRun(self, f"{stamp}-{uuid.uuid4().hex[:8]}")
        self._begun.append(run)
        return run

    def current_run(self) -> WarehouseRun | None:
        """The latest published run, or None when nothing was published yet."""
        try:
            records = self.spark.read.schema(
                "run_id string, published_at string, tables string").json(f"{self.root}/{_PUBLISHED}/*")
        except Exception:
            return None
        latest = records.orderBy(F.col("published_at").desc(), F.col("run_id").desc()).limit(1).collect()
        if not latest:
            return None
        run = WarehouseRun(self, latest[0]["run_id"])
        run.segments = json.loads(latest[0]["tables"] or "{}")
        return run

    def table(self, name: str) -> DataFrame:
        """A table of the latest published run."""
        run = self.current_run()
        if run is None or name not in run.tables:
            raise KeyError(f"no published table {name!r} under {self.root}")
        return run.read(name)

    def remove_replaced(self, working: Sequence[str] = ()) -> None:
        """Delete what the current run has replaced, and its own tables named in ``working``.

        Only runs begun through this store object are touched, and of those no
        table that the current run still uses.  Publication records go before
        the tables they name, and a record without the working tables is
        published before those are deleted, so the current tables stay readable
        if the removal stops midway.  Call it while no load is running.
        """
        current = self.current_run()
        if current is None:
            return
        own = [run for run in self._begun if run.run_id == current.run_id]
        for run in own:
            dropped = [path for name in working for path in run.segments.pop(name, []) if path.startswith(run.path)]
            if dropped:
                earlier = run.records
                run.records = list(earlier)
                run.publish()
                for path in [*earlier, *dropped]:
                    remove_folder(self.spark, path)
                run.records = run.records[-1:]
                current = run
        used = {path for paths in current.segments.values() for path in paths}
        used |= {path.rsplit("/", 1)[0] for path in used}  # folders of which single files are used
        for run in [r for r in self._begun if r.run_id < current.run_id]:
            for path in run.records:
                remove_folder(self.spark, path)
            if any(path.startswith(run.path) for path in used):
                for path in {p for paths in run.segments.values() for p in paths if p.startswith(run.path)} - used:
                    remove_folder(self.spark, path)
            else:
                remove_folder(self.spark, run.path)
                self._begun.remove(run)

    def stored_tables(self) -> list[tuple[str, str]]:
        """(table name, folder) of every table folder found under the store, current or not."""
        sc = self.spark.sparkContext
        pattern = sc._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{_RUNS}/*/*")
        found = pattern.getFileSystem(sc._jsc.hadoopConfiguration()).globStatus(pattern)
        return [(status.getPath().getName(), status.getPath().toString()) for status in found or []]
