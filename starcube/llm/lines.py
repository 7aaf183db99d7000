"""Removing line runs that an earlier document, or an earlier place, already has.

The lines of all documents are one long sequence of line ids.  Prefix doubling
ranks its suffixes: after round k, suffixes that start with the same 2**k
lines share a rank, and those that share nothing are dropped.  The suffixes
that have a prefix of n lines in common form an interval of the suffix order;
two overlapping ranks name it, also if n is no power of two.

A line belongs to a repeated run of enough words exactly if it lies in a
repeated span that has just enough: one that would have too few without its
first or without its last line.  A text has at most two such spans per line,
however long the runs are.  In each interval all spans but the first are later
copies, and where copies touch or overlap they form the maximal runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starcube.llm.tables import stored

# Shorter runs, such as a lone "Yes.", are often the same by chance.
MIN_WORDS = 5
PLACE = ["doc_id", "text_id"]


def shortest_spans(words: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """For each line, how many lines from it on, and how many up to it, first hold ``min_words`` (0: too few)."""
    upto = np.cumsum(words)
    before, at = upto - words, np.arange(len(words))
    end = np.searchsorted(upto, before + min_words)
    start = np.searchsorted(before, upto - min_words, side="right") - 1
    return np.where(end < len(words), end - at + 1, 0), np.where(start >= 0, at - start + 1, 0)


def _numbered_lines(docs: DataFrame, min_words: int) -> DataFrame:
    """Every line with a 128-bit id of its trimmed content and the lengths of its shortest spans."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            of, line, rank, ahead, behind = [], [], [], [], []
            for k, text in enumerate(b["text"]):
                own = text.as_py().encode().split(b"\n")
                spans = shortest_spans(np.fromiter((len(x.split()) for x in own), np.int64, len(own)), min_words)
                of.append(np.full(len(own), k))
                line.append(np.arange(len(own), dtype=np.int32))
                rank += [blake2b(x.strip(), digest_size=16).digest() for x in own]
                ahead.append(spans[0].astype(np.int32))
                behind.append(spans[1].astype(np.int32))
            if of:
                at = pa.array(np.concatenate(of))
                yield pa.RecordBatch.from_arrays(
                    [*(b[c].take(at) for c in PLACE), pa.array(np.concatenate(line)), pa.array(rank, pa.binary()),
                     pa.array(np.concatenate(ahead)), pa.array(np.concatenate(behind))],
                    names=[*PLACE, "line", "rank", "ahead", "behind"])

    texts = docs.where("text is not null").select("doc_id", F.xxhash64("text").alias("text_id"), "text")
    key_type = docs.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(split, f"doc_id {key_type}, text_id long, line int, rank binary, ahead int, behind int")


def _later_copies(spans: DataFrame) -> DataFrame:
    """Of spans with equal ``key``, all but the one at the smallest place."""
    place = F.struct(*PLACE, "line")
    intervals = spans.groupBy("key").agg(F.count("*").alias("n"), F.min(place).alias("first")).where("n > 1")
    return spans.join(intervals, "key").where(place > F.col("first")).select(*PLACE, "line", "length")


def repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id``, ``text_id``, ``line`` and ``end``: maximal runs of lines that belong to later copies.

    A later copy is a run of lines with at least ``min_words`` words that also
    starts at a smaller (``doc_id``, text, line).  Lines are compared without
    white space at their ends.  Blank lines have no words and go only inside
    a longer run.
    """
    lines = stored(_numbered_lines(docs, min_words), "lines")
    # A span of one line is named by the line; longer ones need ranks of several lines.
    found = [_later_copies(lines.where("ahead = 1").select(*PLACE, "line", F.lit(1).alias("length"), F.col("rank").alias("key")))]
    spans = stored(lines.where("ahead > 1").select(*PLACE, "line", F.col("ahead").alias("length")).union(
        lines.where("behind > 1").select(*PLACE, F.col("line") - F.col("behind") + 1, "behind")).distinct(), "line-spans")
    longest = spans.agg(F.max("length")).first()[0] or 0
    ranks, size = lines.select(*PLACE, "line", "rank"), 1
    while size <= longest:
        wanted = spans.where(F.col("length") >= size)
        repeated = ranks.groupBy("rank").agg(F.count("*").alias("n")).where("n > 1").select("rank")
        ranks = stored(ranks.join(wanted.select(*PLACE).distinct(), PLACE, "left_semi").join(repeated, "rank", "left_semi"),
                       "line-ranks")
        last = ranks.select(*PLACE, F.col("line").alias("_last"), F.col("rank").alias("_rank"))
        named = (wanted.where(F.col("length") < 2 * size).join(ranks, [*PLACE, "line"])
                 .withColumn("_last", F.col("line") + F.col("length") - size).join(last, [*PLACE, "_last"]))
        key = F.concat(F.unhex(F.lpad(F.hex("length"), 8, "0")), "rank", "_rank")
        found.append(_later_copies(named.select(*PLACE, "line", "length", key.alias("key"))))
        following = last.withColumn("line", F.col("_last") - size)
        ranks = ranks.join(following, [*PLACE, "line"]).select(
            *PLACE, "line", F.unhex(F.md5(F.concat("rank", "_rank"))).alias("rank"))
        size *= 2
    copies = reduce(DataFrame.unionByName, found).withColumn("end", F.col("line") + F.col("length"))
    in_text = Window.partitionBy(*PLACE).orderBy("line", "end")
    reached = F.max("end").over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(reached.isNull() | (F.col("line") > reached), F.col("line"))
    return (copies.withColumn("_run", starts)
            .withColumn("_run", F.last("_run", ignorenulls=True).over(in_text))
            .groupBy(*PLACE, F.col("_run").alias("line")).agg(F.max("end").alias("end")))


def without_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with the later copies of repeated line runs deleted from ``text``; columns as in ``docs``.

    The first copy stays, by ``doc_id``.  A document of which no line is left
    is dropped: an earlier one holds all of it.  All other rows stay, also
    null and empty texts.  Rows with the same ``doc_id`` and text are one
    document and stay together.  A column ``n_chars`` is set to the new
    length.
    """
    runs = repeated_runs(docs, min_words).select(*PLACE, F.sequence("line", F.col("end") - 1).alias("run"))
    removed = stored(runs.groupBy(*PLACE).agg(F.flatten(F.collect_list("run")).alias("_removed")), "removed-lines")
    removed = removed.withColumnsRenamed({"doc_id": "_id", "text_id": "_text_id"})
    rows = docs.select(F.struct("*").alias("_row"))
    joined = rows.join(removed, F.col("_row.doc_id").eqNullSafe(F.col("_id"))
                       & (F.xxhash64("_row.text") == F.col("_text_id")), "left")
    lines = F.split("_row.text", "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "_removed")
    text = F.when(F.col("_removed").isNull(), F.col("_row.text")).otherwise(
        F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n"))
    changed = joined.where(F.col("_removed").isNull() | (F.size("_removed") < F.size(lines))).withColumn("_new", text)
    columns = [F.col("_new").alias(c) if c == "text" else
               F.when(F.col("_removed").isNull(), F.col("_row.n_chars")).otherwise(F.length("_new")).alias(c)
               if c == "n_chars" else F.col("_row")[c].alias(c) for c in docs.columns]
    return changed.select(*columns)
