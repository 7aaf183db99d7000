"""Ranked lexical search for a set of queries by Block-Max MaxScore.

The documents are indexed in shards.  A shard holds, for every word that a
query has, the list of its documents in compressed blocks; each block says
beside its data which documents it spans and how much one of them can score at
most.  Lists of words that no query has are never read, so they are not built.

A query adds up its lists from the most to the least valuable.  Lists that
together cannot lift a document into the best ``k`` any more are not essential:
they bring no new documents and are only asked about those that the
essential lists found.  Before a block of such a list is decompressed, its
maximum must show that the document can still get there.  The shards' best
documents are merged at the end.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starcube.llm.tables import stored
from starcube.llm.words import BLOCK_BYTES, folded_words, query_blocks

SHARD_DOCUMENTS = 2**14
SHARD_WORDS = 2**22
BLOCK_POSTINGS = 128
# Documents scored together; the best scores so far apply to the next ones.
RANGE_DOCUMENTS = 2**12
_WIDTHS = (np.uint8, np.uint16, np.uint32)

_LIST = "struct<word:int,documents:int,most:int,shortest:int,blocks:int>"
_BLOCK = "struct<first:int,last:int,most:int,shortest:int,postings:int,widths:int,start:int>"
_SHARD = f"doc_ids array<long>, sizes array<int>, lists array<{_LIST}>, blocks array<{_BLOCK}>, data binary"


class Collection(NamedTuple):
    """Documents with words, and words in all of them."""

    documents: int
    words: int

    def impact(self, times: np.ndarray, size: np.ndarray) -> np.ndarray:
        """What a word that a document of ``size`` words holds ``times`` times is worth, before its weight."""
        length = 75 + 25 * size.astype(np.int64) * self.documents // max(self.words, 1)
        return 10**9 * times.astype(np.int64) // (1000 * times.astype(np.int64) + 12 * length)

    def weight(self, documents: int) -> int:
        """The weight of a word that so many documents hold."""
        return math.floor(1000 * math.log((2 * self.documents + 2) / (2 * documents + 1)))


def _structs(columns: dict[str, np.ndarray]) -> pa.Array:
    """One list of structs."""
    fields = [pa.array(v.astype(np.int32)) for v in columns.values()]
    return pa.ListArray.from_arrays([0, len(fields[0])], pa.StructArray.from_arrays(fields, names=list(columns)))


def build_shard(doc_ids: list[int], sizes: list[int], words: list[np.ndarray]) -> pa.RecordBatch:
    """The index of some documents as one row; ``words`` holds each one's query words by number."""
    n = np.array(sizes, np.int64)
    doc = np.repeat(np.arange(len(words)), list(map(len, words)))
    pairs, times = np.unique(np.concatenate([np.zeros(0, np.int64), *words]) << 32 | doc, return_counts=True)
    word, doc = pairs >> 32, pairs & (2**32 - 1)
    distinct, starts = np.unique(word, return_index=True)
    lengths = np.diff(np.r_[starts, len(word)])
    begins = np.flatnonzero((np.arange(len(word)) - np.repeat(starts, lengths)) % BLOCK_POSTINGS == 0)
    ends = np.r_[begins[1:], len(word)][:len(begins)]
    data, widths, at, size = [], [], [], 0
    for a, b in zip(begins, ends):
        gaps, counts = np.diff(doc[a:b]), times[a:b]
        code = [next(i for i, w in enumerate(_WIDTHS) if v.max(initial=0) <= np.iinfo(w).max) for v in (gaps, counts)]
        data += [v.astype(_WIDTHS[c]).tobytes() for v, c in zip((gaps, counts), code)]
        widths.append(code[0] * 3 + code[1])
        at.append(size)
        size += len(data[-2]) + len(data[-1])

    def reduced(how, values, cuts):
        return how.reduceat(values, cuts) if len(cuts) else values[:0]

    lists = {"word": distinct, "documents": lengths, "most": reduced(np.maximum, times, starts),
             "shortest": reduced(np.minimum, n[doc], starts), "blocks": -(-lengths // BLOCK_POSTINGS)}
    blocks = {"first": doc[begins], "last": doc[ends - 1], "most": reduced(np.maximum, times, begins),
              "shortest": reduced(np.minimum, n[doc], begins), "postings": ends - begins, "widths": np.array(widths, int),
              "start": np.array(at, int)}
    return pa.RecordBatch.from_arrays(
        [pa.array([doc_ids], pa.list_(pa.int64())), pa.array([sizes], pa.list_(pa.int32())), _structs(lists),
         _structs(blocks), pa.array([b"".join(data)], pa.binary())], names=["doc_ids", "sizes", "lists", "blocks", "data"])


class Shard:
    """A shard's index, its blocks decompressed only when they are needed."""

    def __init__(self, row: dict[str, pa.Scalar], collection: Collection):
        self.doc_ids = row["doc_ids"].values.to_numpy()
        self.sizes = row["sizes"].values.to_numpy()
        self.collection = collection
        self.data = row["data"].as_py()
        lists, blocks = row["lists"].values, row["blocks"].values
        self.blocks = {f.name: blocks.field(f.name).to_numpy() for f in blocks.type}
        self.block_impact = collection.impact(self.blocks["most"], self.blocks["shortest"])
        ends = np.cumsum(lists.field("blocks").to_numpy())
        self.lists = dict(zip(lists.field("word").to_numpy().tolist(),
                              zip((ends - lists.field("blocks").to_numpy()).tolist(), ends.tolist())))
        self.opened: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def open(self, block: int) -> tuple[np.ndarray, np.ndarray]:
        """A block's documents and what its word is worth in each."""
        if block not in self.opened:
            gap, count = (_WIDTHS[c] for c in divmod(int(self.blocks["widths"][block]), 3))
            n, start = int(self.blocks["postings"][block]), int(self.blocks["start"][block])
            gaps = np.frombuffer(self.data, gap, n - 1, start)
            times = np.frombuffer(self.data, count, n, start + gaps.nbytes)
            docs = int(self.blocks["first"][block]) + np.concatenate(([0], np.cumsum(gaps, dtype=np.int64)))
            self.opened[block] = docs, self.collection.impact(times, self.sizes[docs])
        return self.opened[block]

    def between(self, word: int, start: int, end: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The word's documents from ``start`` to before ``end``, block by block."""
        first, last = self.lists[word]
        first += int(np.searchsorted(self.blocks["last"][first:last], start))
        while first < last and self.blocks["first"][first] < end:
            docs, impact = self.open(first)
            a, b = np.searchsorted(docs, (start, end))
            yield docs[a:b], impact[a:b]
            first += 1

    def block_of(self, word: int, docs: np.ndarray) -> np.ndarray:
        """The only block of the word's list that may hold each document, -1 where there is none."""
        first, last = self.lists[word]
        block = first + np.searchsorted(self.blocks["last"][first:last], docs)
        inside = (block < last) & (self.blocks["first"][np.minimum(block, last - 1)] <= docs)
        return np.where(inside, block, -1)

    def best(self, weights: dict[int, int], bounds: dict[int, int], k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids and scores of the ``k`` best documents, equal scores by id.

        ``weights`` holds each query word's weight times its occurrences in
        the query, ``bounds`` what the word can be worth in any document.
        """
        words = sorted((w for w in weights if w in self.lists), key=lambda w: weights[w] * bounds[w])
        reach = np.cumsum([0] + [weights[w] * bounds[w] for w in words])  # of the first i lists together
        top_ids, top, least = np.zeros(0, np.int64), np.zeros(0, np.int64), 1
        for start in range(0, len(self.doc_ids), RANGE_DOCUMENTS):
            end = min(start + RANGE_DOCUMENTS, len(self.doc_ids))
            essential = int(np.searchsorted(reach, least)) - 1  # the lists before it are not
            scores = np.zeros(end - start, np.int64)
            for word in words[essential:]:
                for docs, impact in self.between(word, start, end):
                    scores[docs - start] += weights[word] * impact
            found = np.flatnonzero(scores)
            scores, found = scores[found], found + start
            for i in reversed(range(essential)):
                near = scores + reach[i + 1] >= least
                scores, found = scores[near], found[near]
                if not len(found):
                    break
                word = words[i]
                block = self.block_of(word, found)
                most = np.where(block >= 0, weights[word] * self.block_impact[block], 0)
                near = scores + most + reach[i] >= least
                scores, found, block = scores[near], found[near], block[near]
                for b in np.unique(block[block >= 0]):
                    docs, impact = self.open(int(b))
                    own = np.flatnonzero(block == b)
                    at = np.minimum(np.searchsorted(docs, found[own]), len(docs) - 1)
                    scores[own] += np.where(docs[at] == found[own], weights[word] * impact[at], 0)
            ids, values = np.concatenate([top_ids, self.doc_ids[found]]), np.concatenate([top, scores])
            order = np.lexsort((ids, -values))[:k]
            order = order[values[order] > 0]
            top_ids, top = ids[order], values[order]
            if len(top) == k:
                least = int(top[-1])
        return top_ids, top


def _index(docs: DataFrame, numbers) -> DataFrame:
    """The shards of ``docs`` for the words in the broadcast ``numbers``."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = numbers.value.get
        ids, sizes, words, held = [], [], [], 0
        for b in batches:
            for doc_id, text in zip(b["doc_id"].to_pylist(), b["text"]):
                own = folded_words(text.as_py())
                if not own:
                    continue
                found = np.fromiter(map(number, own, repeat(-1)), np.int64, len(own))
                ids.append(doc_id)
                sizes.append(len(own))
                words.append(found[found >= 0])
                held += len(own)
                if len(ids) == SHARD_DOCUMENTS or held >= SHARD_WORDS:
                    yield build_shard(ids, sizes, words)
                    ids, sizes, words, held = [], [], [], 0
        if ids:
            yield build_shard(ids, sizes, words)

    return docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(build, _SHARD)


def _best_of_block(docs: DataFrame, block: list[tuple], k: int) -> DataFrame:
    """The ``k`` best documents of every query in ``block``."""
    spark = docs.sparkSession
    queries = [Counter(folded_words(text)) for _, text in block]
    numbers = {word: i for i, word in enumerate(set().union(*queries))}
    index = stored(_index(docs, spark.sparkContext.broadcast(numbers)), "search-index")
    n, words = index.select(F.size("sizes").alias("n"), F.expr("aggregate(sizes, 0L, (a, b) -> a + b)").alias("words")).agg(
        F.sum("n"), F.sum("words")).first()
    collection = Collection(n or 0, words or 0)
    # One row per query word, so no more than the block of queries holds.
    found = index.select(F.inline("lists")).groupBy("word").agg(
        F.sum("documents"), F.max("most"), F.min("shortest")).toPandas().to_numpy(np.int64)
    weights = {int(word): collection.weight(int(documents)) for word, documents, _, _ in found}
    bounds = dict(zip(found[:, 0].tolist(), collection.impact(found[:, 2], found[:, 3]).tolist()))
    weighted = [{numbers[w]: times * weights[numbers[w]] for w, times in query.items() if numbers[w] in weights}
                for query in queries]
    shared = spark.sparkContext.broadcast((weighted, bounds, collection))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, bounds, collection = shared.value
        for b in batches:
            for i in range(len(b)):
                shard = Shard({name: b[name][i] for name in b.schema.names}, collection)
                for number, query in enumerate(queries):
                    ids, scores = shard.best(query, bounds, k)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), number)), pa.array(ids), pa.array(scores)],
                                                     names=["query", "doc_id", "score"])

    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return (index.mapInArrow(search, "query long, doc_id long, score long")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 20, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The ``k`` best documents for every query: ``item_id``, ``rank`` (from 1), ``doc_id``, ``score``.

    ``queries`` has ``item_id`` and ``text``.  A document scores, for each word
    of the query with repeats, the word's rarity times a share that grows with
    its occurrences and falls with the document's length.  Only scores above 0
    count; equal ones stand by ``doc_id``.  Null and empty texts have no
    words: they are not in the collection, and as queries they find nothing.
    Rows that repeat a ``doc_id`` or an ``item_id`` are ranked one by one; rows
    without ``doc_id`` are left out.  A query set larger than ``block_bytes`` is
    answered block by block.
    """
    spark, key = docs.sparkSession, queries.schema["item_id"].dataType.simpleString()
    results = [spark.createDataFrame([], f"item_id {key}, rank int, doc_id long, score long")]
    for block in query_blocks(queries.select("item_id", "text"), block_bytes):
        names = spark.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(block)], f"query long, item_id {key}")
        best = stored(_best_of_block(docs, block, k), "ranked")
        results.append(best.join(names, "query").select("item_id", "rank", "doc_id", "score"))
    return reduce(DataFrame.unionByName, results)
