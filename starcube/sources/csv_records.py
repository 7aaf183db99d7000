"""CSV records as text, read in parallel although quoted text may hold line breaks.

A file's lines are read by many tasks, each with its own block of the file.
Whether a line break ends a record depends on the quotes before it, back to the
file's start.  So the quotes of every block are counted first; the running sum
over a file's blocks tells which blocks begin inside quoted text.  Every task
then joins the lines of its block to records, and the few records that go over
the end of a block are put together from their pieces.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starcube.operators.sizing import written_side

_BLOCK = ["file", "block"]
_PIECE = "file string, block long, is_first boolean, continues boolean, is_open boolean, record string"


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lines of each block joined to records.

    ``continues``: the piece's beginning lies in an earlier block; ``is_open``:
    its end lies in a later one; ``is_first``: it begins the file.
    """
    place, held, inside, begun, continues = None, [], False, False, False

    def piece(records: pa.Array, is_open: bool) -> pa.RecordBatch:
        nonlocal begun, continues
        n = len(records)
        first, goes_on = np.zeros(n, bool), np.zeros(n, bool)
        first[0], goes_on[0] = place[1] == 0 and not begun, continues
        begun, continues = True, False
        return pa.RecordBatch.from_arrays(
            [pa.array([place[0]] * n), pa.array([place[1]] * n), pa.array(first), pa.array(goes_on),
             pa.array([is_open] * n), records], names=["file", "block", "is_first", "continues", "is_open", "record"])

    def joined(lines: pa.Array, ends: np.ndarray) -> pa.Array:
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(np.r_[0, ends].astype(np.int32)), lines), "\n")

    def rest() -> Iterator[pa.RecordBatch]:
        if held:
            lines = pa.concat_arrays(held)
            yield piece(joined(lines, np.array([len(lines)])), True)

    for b in batches:
        blocks = np.flatnonzero(np.diff(b["block"].to_numpy()) != 0) + 1
        files = np.flatnonzero(pc.not_equal(b["file"][1:], b["file"][:-1]).to_numpy(zero_copy_only=False)) + 1
        cuts = [0, *np.union1d(blocks, files).tolist(), len(b)]
        for start, end in zip(cuts[:-1], cuts[1:]):
            if start == end:
                continue
            now = b["file"][start].as_py(), b["block"][start].as_py()
            if now != place:
                yield from rest()
                place, held, begun = now, [], False
                inside = continues = b["inside"][start].as_py()
            lines = b["line"][start:end]
            open_after = (inside + np.cumsum(pc.count_substring(lines, '"').to_numpy())) % 2
            inside = bool(open_after[-1])
            ends = np.flatnonzero(open_after == 0) + 1
            if not len(ends):
                held.append(lines)
                continue
            before = sum(map(len, held))
            whole = pa.concat_arrays([*held, lines[:ends[-1]]])
            held = [lines[ends[-1]:]] if ends[-1] < len(lines) else []
            yield piece(joined(whole, ends + before), False)
    if place:
        yield from rest()


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of the CSV files under ``path``: column ``record``, headers and blank lines left out.

    Every file begins with a header record.  Records end at a line feed, with or
    without a carriage return, outside quotes.  Fields that hold quotes must be
    quoted themselves.  A quote that is never closed takes the rest of its file
    into one record.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.col("value").alias("line"))
    quotes = F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit("")))
    in_file = Window.partitionBy("file").orderBy("block")
    before = F.sum("quotes").over(in_file.rowsBetween(Window.unboundedPreceding, -1))
    counted = (lines.groupBy(*_BLOCK).agg(F.sum(quotes).alias("quotes"))
               .withColumn("before", F.coalesce(before, F.lit(0)))
               .select(*_BLOCK, (F.col("before") % 2 == 1).alias("inside"),
                       ((F.col("before") + F.col("quotes")) % 2 == 1).alias("runs_on")))
    # One row per block whose first or last record it shares with another block.
    shared = written_side(counted.where("inside or runs_on").select(*_BLOCK, "inside"))
    marked = lines.join(F.broadcast(shared), _BLOCK, "left").withColumn("inside", F.coalesce("inside", F.lit(False)))
    columns = [*_BLOCK, "line", "inside"]
    pieces = marked.select(*columns).mapInArrow(_pieces, _PIECE)
    split = F.col("continues") | F.col("is_open")
    records = pieces.where(~split).select("is_first", "record")
    if not shared.isEmpty():
        cut = lines.join(F.broadcast(shared), _BLOCK).select(*columns).mapInArrow(_pieces, _PIECE).where(split)
        # A record's pieces follow the one that does not continue another.
        order = Window.partitionBy("file").orderBy("block", F.desc("continues"))
        whole = cut.withColumn("number", F.sum(F.when(F.col("continues"), 0).otherwise(1)).over(order))
        parts = F.array_sort(F.collect_list(F.struct("block", "record")))
        records = records.unionByName(whole.groupBy("file", "number").agg(
            F.bool_or("is_first").alias("is_first"), F.array_join(parts["record"], "\n").alias("record"))
            .select("is_first", "record"))
    record = F.col("record")
    record = F.when(record.endswith("\r"), record.substr(F.lit(1), F.length(record) - 1)).otherwise(record)
    return records.where("not is_first").select(record.alias("record")).where("record != ''")
