"""Removing passages that an earlier document already has.

A passage is 50 consecutive words.  Recurring ones are confirmed in two
steps.  Every text gives the smallest hash of ten words in each passage (its
anchor), so only passages whose anchor recurs need a closer look; of those,
all passages with their first document are gathered.

Consecutive passages that begin in the same first document form a phrase.
The phrases are compiled into Aho-Corasick automata, sharded by first
document, and every text that shares a passage streams through the shards
that hold its phrases.  Each hit is extended word by word, so what is removed
is equal text, not only an equal hash.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starcube.llm.neardup import word_hashes
from starcube.llm.tables import stored

PASSAGE_WORDS = 50
ANCHOR_WORDS = 10
# Any passage of a phrase holds one of the phrase's tiles whole.
TILE_WORDS = PASSAGE_WORDS // 2
SHARD_TEXTS = 200

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))


def run_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A 64-bit hash of each ``n`` consecutive word hashes, by differences of a running polynomial."""
    if len(words) < n:
        return np.zeros(0, np.uint64)
    powers = np.cumprod(np.concatenate(([np.uint64(1)], np.full(len(words), _BASE))), dtype=np.uint64)
    sums = np.concatenate(([np.uint64(0)], np.cumsum(words * powers[:-1], dtype=np.uint64)))
    back = np.cumprod(np.concatenate(([np.uint64(1)], np.full(len(words) - n, _INVERSE))), dtype=np.uint64)
    found = (sums[n:] - sums[:-n]) * back
    found = (found ^ (found >> np.uint64(32))) * _BASE
    return found ^ (found >> np.uint64(29))


def anchors(words: np.ndarray) -> np.ndarray:
    """For each passage of 50 words, the position of the smallest hash of ten words in it."""
    hashes = run_hashes(words, ANCHOR_WORDS)
    width = PASSAGE_WORDS - ANCHOR_WORDS + 1
    if len(hashes) < width:
        return np.zeros(0, np.int64)
    # Sliding minimum by doubling, then two overlapping spans.
    at, span = np.arange(len(hashes)), 1
    while 2 * span <= width:
        left, right = at[:-span], at[span:]
        at = np.where(hashes[right] < hashes[left], right, left)
        span *= 2
    rest = width - span
    if rest:
        left, right = at[:-rest], at[rest:]
        at = np.where(hashes[right] < hashes[left], right, left)
    return at


def _find_phrases(shard: pd.DataFrame) -> pd.DataFrame:
    """Stream a shard's texts through the automaton of its phrases; returns covered words by text."""
    import ahocorasick

    tiles: dict[str, list[tuple[int, int, int]]] = defaultdict(list)
    phrases: list[list[str]] = []
    for row in shard[shard["is_source"]].itertuples():
        words = row.text.encode().split()
        for start, end in zip(row.starts, row.ends):
            phrase = [w.decode() for w in words[start:end]]
            for at in range(0, len(phrase) - TILE_WORDS + 1, TILE_WORDS):
                tiles[f" {' '.join(phrase[at:at + TILE_WORDS])} "].append((row.doc_id, len(phrases), at))
            phrases.append(phrase)
    automaton = ahocorasick.Automaton()
    for tile, places in tiles.items():
        automaton.add_word(tile, (len(tile), places))
    automaton.make_automaton()
    out = []
    for row in shard[~shard["is_source"]].itertuples():
        words = [w.decode() for w in row.text.encode().split()]
        ends = np.cumsum([len(w) + 1 for w in words])  # of each word in the joined text
        reached: dict[tuple[int, int], int] = {}
        found = []
        for last, (size, places) in automaton.iter(f" {' '.join(words)} "):
            first = int(np.searchsorted(ends, last - size + 1, side="right"))
            for source, phrase_id, at in places:
                line = (phrase_id, first - at)
                if source >= row.doc_id or reached.get(line, -1) > first:
                    continue
                phrase, low, high = phrases[phrase_id], 0, TILE_WORDS
                while first - low > 0 and at - low > 0 and words[first - low - 1] == phrase[at - low - 1]:
                    low += 1
                while first + high < len(words) and at + high < len(phrase) and words[first + high] == phrase[at + high]:
                    high += 1
                reached[line] = first + high
                if low + high >= PASSAGE_WORDS:
                    found.append((first - low, first + high))
        if found:
            out.append((row.text_no, [a for a, _ in found], [b for _, b in found]))
    return pd.DataFrame(out, columns=["text_no", "starts", "ends"])


def repeated_passages(texts: DataFrame) -> DataFrame:
    """``text_no``, ``starts`` and ``ends``: word ranges of passages that a smaller ``doc_id`` has.

    ``texts`` has ``doc_id``, ``text`` and a distinct ``text_no``.  A text may
    get several rows, and their ranges may overlap.
    """
    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            ids, hashes = [], []
            for k, text in enumerate(b["text"]):
                words = word_hashes(text.as_py())
                own = np.unique(run_hashes(words, ANCHOR_WORDS)[np.unique(anchors(words))])
                ids.append(np.full(len(own), k))
                hashes.append(own)
            at = pa.array(np.concatenate(ids or [np.zeros(0)]).astype(np.int64))
            yield pa.RecordBatch.from_arrays(
                [b["text_no"].take(at), pa.array(np.concatenate(hashes or [np.zeros(0, np.uint64)]).view(np.int64))],
                names=["text_no", "anchor"])

    anchored = stored(texts.mapInArrow(seeds, "text_no long, anchor long"), "anchors")
    recurring = anchored.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    wanted = stored(anchored.join(recurring, "anchor").groupBy("text_no").agg(
        F.collect_list("anchor").alias("anchors")), "anchored-texts")
    candidates = stored(texts.join(wanted, "text_no"), "candidate-texts")

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for k, (text, own) in enumerate(zip(b["text"], b["anchors"])):
                words = word_hashes(text.as_py())
                at = run_hashes(words, ANCHOR_WORDS)[anchors(words)].view(np.int64)
                start = np.flatnonzero(np.isin(at, np.array(own.as_py(), np.int64)))
                hashes = run_hashes(words, PASSAGE_WORDS)[start].view(np.int64)
                row = pa.array(np.full(len(start), k))
                yield pa.RecordBatch.from_arrays(
                    [b["doc_id"].take(row), b["text_no"].take(row), pa.array(start.astype(np.int32)), pa.array(hashes)],
                    names=["doc_id", "text_no", "start", "passage"])

    found = stored(candidates.mapInArrow(passages, "doc_id long, text_no long, start int, passage long"), "passages")
    firsts = found.groupBy("passage").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")).where(
        "first_id < last_id").select("passage", "first_id")
    placed = stored(found.join(firsts, "passage").drop("passage"), "recurring-passages")

    # Consecutive starts with the same first document make one phrase.
    own_places = placed.where("doc_id = first_id").select("doc_id", "text_no", "start").distinct()
    nth = F.row_number().over(Window.partitionBy("text_no").orderBy("start"))
    runs = own_places.withColumn("run", F.col("start") - nth).groupBy("doc_id", "text_no", "run").agg(
        F.min("start").alias("start"), (F.max("start") + PASSAGE_WORDS).alias("end"))
    phrases = runs.groupBy("doc_id", "text_no").agg(
        F.collect_list(F.struct("start", "end")).alias("at")).select(
        "doc_id", "text_no", F.col("at.start").alias("starts"), F.col("at.end").alias("ends"))
    shares = placed.where("doc_id > first_id").select("text_no", "first_id").distinct()
    # A first document that very many texts share a passage with is in several shards.
    sizes = stored(shares.groupBy("first_id").agg(F.count("*").alias("n")).withColumn(
        "parts", F.ceil(F.col("n") / SHARD_TEXTS).cast("int")), "phrase-sizes")
    shards = max(1, (sizes.agg(F.sum("n")).first()[0] or 0) // SHARD_TEXTS)

    def shard(part):
        return F.pmod(F.xxhash64("first_id", part), F.lit(shards))

    readers = shares.join(sizes, "first_id").select(
        "text_no", shard(F.pmod(F.xxhash64("text_no"), F.col("parts")).cast("int")).alias("shard")).distinct()
    sources = (sizes.select("first_id", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
               .select(F.col("first_id").alias("doc_id"), shard(F.col("part")).alias("shard")).distinct())
    none = F.array().cast("array<int>")
    routed = (readers.withColumn("is_source", F.lit(False)).withColumn("starts", none).withColumn("ends", none)
              .unionByName(sources.join(phrases, "doc_id").drop("doc_id").withColumn("is_source", F.lit(True))))
    return (routed.join(candidates.select("doc_id", "text_no", "text"), "text_no").groupBy("shard")
            .applyInPandas(_find_phrases, "text_no long, starts array<int>, ends array<int>"))


def kept_words(text: str | None, starts: list[int], ends: list[int], is_copy: bool) -> tuple[int, list[bytes]]:
    """The number of words, and the words outside the given ranges; a copy of 50 words or more keeps none."""
    words = (text or "").encode().split()
    if is_copy and len(words) >= PASSAGE_WORDS:
        return len(words), []
    if not starts:
        return len(words), words
    depth = np.zeros(len(words) + 1, np.int64)
    np.add.at(depth, starts, 1)
    np.add.at(depth, ends, -1)
    return len(words), [words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0)]


def without_repeated_passages(docs: DataFrame, with_text: bool = True) -> DataFrame:
    """Every document without the words of passages that a smaller ``doc_id`` also has.

    Words are separated by the ASCII space characters.  Each passage of 50
    consecutive words that also starts in a document with a smaller ``doc_id``
    is removed; passages are judged on the input, not on what is left of it.
    Returns ``doc_id``, ``n_words``, ``n_removed``, ``kept_sha256`` (of the
    kept words joined by single spaces) and, ``with_text``, those as ``text``.
    A null text has no words.  Rows that repeat a ``doc_id`` each get a row,
    also with different texts; they do not count as earlier documents for each
    other.  A row without ``doc_id`` keeps all its words and removes none.
    """
    text_id = F.unhex(F.substring(F.sha2("text", 256), 1, 32)).alias("text_id")  # 128 bits stand for a text
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", text_id)
    known = stored(rows.where("text is not null and doc_id is not null").select("doc_id", "text_id"), "digests")
    # Only the first of equal texts takes part; the others are removed whole.  A short number stands for its text.
    first = stored(known.groupBy("text_id").agg(F.min("doc_id").alias("doc_id"))
                   .withColumn("text_no", F.monotonically_increasing_id()), "distinct-texts")
    copies = stored(known.join(first.select("text_id", F.col("doc_id").alias("first_id")), "text_id")
                    .where("doc_id > first_id").select("doc_id", "text_id", F.lit(True).alias("is_copy")).distinct(), "copies")
    texts = rows.where("text is not null").join(first, ["doc_id", "text_id"]).dropDuplicates(["doc_id", "text_id"])
    ranges = stored(repeated_passages(texts.drop("text_id")).groupBy("text_no").agg(
        F.flatten(F.collect_list("starts")).alias("starts"), F.flatten(F.collect_list("ends")).alias("ends"))
        .join(first, "text_no").drop("text_no"), "removed-passages")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            n, removed, digest, texts = [], [], [], []
            for text, starts, ends, is_copy in zip(b["text"], b["starts"], b["ends"], b["is_copy"]):
                total, kept = kept_words(text.as_py(), starts.as_py() or [], ends.as_py() or [], bool(is_copy.as_py()))
                joined = b" ".join(kept)
                n.append(total)
                removed.append(total - len(kept))
                digest.append(hashlib.sha256(joined).hexdigest())
                texts.append(joined.decode() if with_text else None)
            yield pa.RecordBatch.from_arrays(
                [b["doc_id"], pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(digest, pa.string()),
                 pa.array(texts, pa.string())], names=["doc_id", "n_words", "n_removed", "kept_sha256", "text"])

    marked = rows.join(ranges, ["doc_id", "text_id"], "left").join(copies, ["doc_id", "text_id"], "left")
    done = marked.mapInArrow(
        remove, "doc_id long, n_words long, n_removed long, kept_sha256 string, text string")
    return done if with_text else done.drop("text")
