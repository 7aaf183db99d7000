"""Packing documents into training sequences of a fixed number of tokens.

Only the histogram of piece lengths matters for the number of sequences, and
it has at most as many rows as a sequence has tokens.  A non-negative
least-squares fit finds how often each pattern of up to three documents that
fills a sequence should be used; the rounded patterns are realised with the
lengths at hand, and what remains is packed best fit, longest first.  The
result is a small table of slots per length.  Every piece then finds its slot
from its running number among the pieces of its length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starcube.llm.tables import stored
from starcube.llm.tokens import Vocabulary, encoder, read_vocabulary

SEQUENCE_TOKENS = 2_048
# Lengths are fitted in this many bins; the slots use the exact lengths.
BINS = 128


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """x >= 0 that minimises |a x - b|, by the active-set method."""
    x, used = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(3 * a.shape[0]):
        gain = np.where(used, -np.inf, a.T @ (b - a @ x))
        best = int(np.argmax(gain))
        if gain[best] <= 1e-7 * max(1.0, float(np.abs(b).max())):
            break
        used[best] = True
        while True:
            cols = np.flatnonzero(used)
            fit = np.linalg.lstsq(a[:, cols], b, rcond=None)[0]
            if (fit > 1e-9).all():
                break
            now, low = x[cols], fit <= 1e-9
            step = np.min(now[low] / np.maximum(now[low] - fit[low], 1e-12))
            x[cols] = now + step * (fit - now)
            used[cols[(x[cols] <= 1e-9)]] = False
            x[~used] = 0
            if not used.any():
                return x
        x[:] = 0
        x[cols] = fit
    return x


def full_patterns(bins: int) -> list[tuple[int, ...]]:
    """All ways to fill ``bins`` units with one, two or three documents, longest first."""
    pairs = [(i, bins - i) for i in range(bins - 1, (bins - 1) // 2, -1) if i >= bins - i]
    triples = [(i, j, bins - i - j) for i in range(bins - 2, 0, -1)
               for j in range(min(i, bins - i - 1), 0, -1) if j >= bins - i - j]
    return [(bins,), *pairs, *triples]


class Slots:
    """Uses up a histogram of lengths, pattern by pattern, and records the slots."""

    def __init__(self, counts: np.ndarray, capacity: int):
        self.left, self.capacity = counts.astype(np.int64).copy(), capacity
        self.taken = np.zeros_like(self.left)
        self.sequences = 0
        self.rows: list[tuple[int, int, int, int, int]] = []

    def longest(self, low: int, high: int, used: dict[int, int]) -> int:
        """The largest length in low..high of which a copy is left besides ``used``; 0 if none."""
        for n in np.flatnonzero(self.left[low:high + 1])[::-1] + low:
            if self.left[n] > used.get(int(n), 0):
                return int(n)
        return 0

    def fill(self, used: dict[int, int], repeats: int | None = None) -> int:
        """Best-fit the rest of a sequence that holds ``used``, and apply it as often as it goes."""
        gap = self.capacity - sum(n * k for n, k in used.items())
        while gap > 0 and (n := self.longest(1, gap, used)):
            k = min(gap // n, int(self.left[n]) - used.get(n, 0))
            used[n] = used.get(n, 0) + k
            gap -= n * k
        times = min(int(self.left[n]) // k for n, k in used.items())
        times = times if repeats is None else min(times, repeats)
        offset = 0
        for n, k in used.items():
            self.rows.append((n, int(self.taken[n]), k, self.sequences, offset))
            self.taken[n] += k * times
            self.left[n] -= k * times
            offset += n * k
        self.sequences += times
        return times


def plan_slots(lengths: dict[int, int], capacity: int) -> tuple[np.ndarray, int]:
    """Slots for pieces of the given lengths, and the number of sequences.

    A slot row is (length, first number, copies per sequence, first sequence,
    offset).  Pieces of that length with numbers from ``first number`` on fill
    the sequences from ``first sequence`` on, so many copies in each.
    """
    counts = np.zeros(capacity + 1, np.int64)
    for n, k in lengths.items():
        counts[n] += k
    slots = Slots(counts, capacity)
    bins = min(BINS, capacity)
    width = -(-capacity // bins)
    of_bin = -(-np.arange(capacity + 1) // width)
    bins = int(of_bin[-1])
    histogram = np.bincount(of_bin, counts, minlength=bins + 1)[1:]
    patterns = full_patterns(bins)
    matrix = np.zeros((bins, len(patterns)))
    for j, p in enumerate(patterns):
        for i in p:
            matrix[i - 1, j] += 1
    repeats = nonnegative_least_squares(matrix, histogram).astype(np.int64)
    for j in np.argsort(-repeats, kind="stable"):
        left = int(repeats[j])
        while left > 0:
            used: dict[int, int] = {}
            for i in patterns[j][:-1]:  # the last document is the best fit for the gap
                n = slots.longest((i - 1) * width + 1, min(i * width, capacity), used)
                if n and n + sum(x * k for x, k in used.items()) <= capacity:
                    used[n] = used.get(n, 0) + 1
            if not used and (len(patterns[j]) > 1 or not slots.left[(bins - 1) * width + 1:].any()):
                break
            if not used:
                used[slots.longest((bins - 1) * width + 1, capacity, used)] = 1
            left -= slots.fill(used, left)
    while slots.left.any():
        slots.fill({slots.longest(1, capacity, {}): 1})
    rows = np.array(slots.rows, np.int64).reshape(-1, 5)
    return rows[np.lexsort((rows[:, 1], rows[:, 0]))], slots.sequences


def token_pieces(docs: DataFrame, capacity: int = SEQUENCE_TOKENS, end_id: int = 0,
                 vocabulary: Vocabulary | None = None) -> DataFrame:
    """The pieces of at most ``capacity`` tokens that each text is cut into.

    A document is its text's ids and ``end_id``.  Longer ones are cut so that
    only the first piece is shorter than a sequence.  Besides the piece's
    place and checksum, ``part`` and ``number`` count the pieces of equal
    length within a partition.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary or read_vocabulary())
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = encoder(shared.value).ids, TaskContext.get().partitionId()
        seen = [0] * (capacity + 1)
        for b in batches:
            rows = []
            for k, text in enumerate(b["text"]):
                ids = memoryview(encode(text.as_py()).tobytes() + end)
                total, start, piece = len(ids) // 4, 0, 0
                while start < total:
                    length = (total - start - 1) % capacity + 1
                    crc = zlib.crc32(ids[4 * start:4 * (start + length)])
                    rows.append((k, piece, start, length, crc, seen[length]))
                    seen[length] += 1
                    start, piece = start + length, piece + 1
            of, *cols = zip(*rows) if rows else [()] * 6
            types = (pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [b["doc_id"].take(pa.array(of, pa.int64())), *(pa.array(c, t) for c, t in zip(cols, types)),
                 pa.array([part] * len(of), pa.int32())],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "number", "part"])

    key_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        cut, f"doc_id {key_type}, piece int, start long, length long, ids_crc32 long, number long, part int")


def pack_documents(docs: DataFrame, capacity: int = SEQUENCE_TOKENS, end_id: int = 0,
                   vocabulary: Vocabulary | None = None) -> DataFrame:
    """Pack every row's whole text into few sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (its
    document's ids before it), ``length``, ``ids_crc32`` (of its ids as
    little-endian unsigned 32-bit integers), ``sequence_id`` and ``offset``
    (its place there; sequences have no gaps).  A null or empty text is the
    end id alone.  Rows that repeat a ``doc_id`` are packed one by one.  An
    empty table gives no rows.
    """
    pieces = stored(token_pieces(docs, capacity, end_id, vocabulary), "pieces")
    by_part = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    by_part = stored(by_part, "piece-counts")
    lengths = {r["length"]: r["n"] for r in by_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    shared = docs.sparkSession.sparkContext.broadcast(plan_slots(lengths, capacity)[0])
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = by_part.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = shared.value
        keys = slots[:, 0] * 2**48 + slots[:, 1]
        for b in batches:
            length, number = b["length"].to_numpy(), b["number"].to_numpy()
            row = slots[np.searchsorted(keys, length * 2**48 + number, side="right") - 1]
            nth = number - row[:, 1]
            yield pa.RecordBatch.from_arrays(
                [*(b[c] for c in names), pa.array(row[:, 3] + nth // row[:, 2]),
                 pa.array(row[:, 4] + nth % row[:, 2] * length)], names=[*names, "sequence_id", "offset"])

    names = ["doc_id", "piece", "start", "length", "ids_crc32"]
    key_type = docs.schema["doc_id"].dataType.simpleString()
    return (pieces.join(first, ["length", "part"])
            .select(*names, (F.col("first") + F.col("number")).alias("number"))
            .mapInArrow(place, f"doc_id {key_type}, piece int, start long, length long, ids_crc32 long, "
                               "sequence_id long, offset long"))
