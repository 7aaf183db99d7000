"""Training texts that hold passages of a benchmark.

The texts are cut into shards, and each shard gets a suffix array over its
words.  Every suffix of every benchmark item is looked up in it by binary
search, one word deeper at a time, until nothing matches any more.  That gives
the longest verbatim matches with their places.  All occurrences of a passage
lie side by side in the suffix array, so a passage that millions of texts
share costs one search per shard.

Only words that an item holds can match.  Runs of such words that are too short
for any passage are left out of the suffix array, which keeps it small.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcube.llm.tables import stored
from starcube.llm.words import BLOCK_BYTES, folded_words, query_blocks

WINDOW_WORDS = 10
SHARD_BYTES = 2**23


def _flat(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places in the ranges, and for each place the number of its range."""
    sizes = ends - starts
    of = np.repeat(np.arange(len(starts)), sizes)
    return np.arange(len(of)) + (starts - np.cumsum(sizes) + sizes)[of], of


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    edges = np.flatnonzero(np.diff(np.r_[False, flags, False].astype(np.int8)))
    return edges[::2], edges[1::2]


class ItemSuffixes:
    """The suffixes of benchmark items that begin with a whole window.

    A window is ``window`` consecutive words; an item with fewer words is one
    window.  Words are numbered from 1, and a 0 follows every item.
    """

    def __init__(self, items: list[tuple], window: int):
        self.item_ids = [item_id for item_id, _ in items]
        self.numbers: dict[bytes, int] = {}
        words, starts, needed, owners, end = [], [], [], [], 0
        for item, (_, text) in enumerate(items):
            own = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in folded_words(text)]
            if own:
                need = min(window, len(own))
                first = np.arange(len(own) - need + 1)
                starts.append(end + first)
                needed.append(np.full(len(first), need))
                owners.append(np.full(len(first), item))
            words += [*own, 0]
            end = len(words)
        self.words = np.array(words, np.int64)
        self.starts, self.needed, self.owners = (
            np.concatenate([np.zeros(0, np.int64), *parts]).astype(np.int64) for parts in (starts, needed, owners))
        self.shortest = int(self.needed.min(initial=window))
        self.longest = max(map(len, map(folded_words, (text for _, text in items))), default=0)


def suffix_array(words: np.ndarray, depth: int) -> np.ndarray:
    """The starts of all suffixes of ``words``, sorted by their first ``depth`` words (prefix doubling)."""
    rank, length = np.unique(words, return_inverse=True)[1].astype(np.int64), 1
    while length < depth and len(rank) and rank.max() + 1 < len(rank):
        following = np.zeros_like(rank)
        following[:-length] = rank[length:] + 1
        rank = np.unique(rank * (len(rank) + 1) + following, return_inverse=True)[1].astype(np.int64)
        length *= 2
    return np.argsort(rank, kind="stable")


def _first_not_below(words: np.ndarray, order: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray,
                     wanted: np.ndarray) -> np.ndarray:
    """Binary search in ranges of the suffix array, by the word ``depth`` places after a suffix's start."""
    low, high = low.copy(), high.copy()
    while True:
        open_ = np.flatnonzero(low < high)
        if not len(open_):
            return low
        middle = (low[open_] + high[open_]) // 2
        below = words[order[middle] + depth] < wanted[open_]
        low[open_[below]] = middle[below] + 1
        high[open_[~below]] = middle[~below]


def find_items(words: np.ndarray, items: ItemSuffixes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Look up every item suffix in the suffix array of ``words`` (numbered as the items' words, 0 for others).

    Returns, by place in ``words``, the length of the longest match that starts
    there (0: less than a window) and the item suffix that gives it; and the
    pairs (place, set of items) of all places where a window starts, with the
    sets as arrays of item numbers.
    """
    length, owner = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
    places, in_sets, sets, number_of = [], [], [], {}
    starts, ends = _runs(words != 0)
    fit = ends - starts >= items.shortest
    kept, _ = _flat(starts[fit], ends[fit] + 1)  # each run with the 0 behind it
    own = words[kept]
    order = suffix_array(own, items.longest)
    live = np.arange(len(items.starts))
    low, high = np.zeros(len(live), np.int64), np.full(len(live), len(order))
    depth = 0
    while len(live):
        wanted = items.words[items.starts[live] + depth]
        low, high = (_first_not_below(own, order, depth, low, high, wanted),
                     _first_not_below(own, order, depth, low, high, wanted + 1))
        found = (low < high) & (wanted > 0)
        live, low, high = live[found], low[found], high[found]
        depth += 1
        whole = np.flatnonzero(items.needed[live] <= depth)
        if not len(whole):
            continue
        # Equal item passages share one range of suffixes.
        _, first, of = np.unique(low[whole], return_index=True, return_inverse=True)
        at, in_range = _flat(low[whole][first], high[whole][first])
        at = kept[order[at]]
        length[at], owner[at] = depth, live[whole][first][in_range]
        new = items.needed[live[whole]] == depth
        if new.any():
            ranges = of[new]
            by_range = np.argsort(ranges, kind="stable")
            named, cuts = np.unique(ranges[by_range], return_index=True)
            set_of = np.full(len(first), -1)
            for r, members in zip(named, np.split(items.owners[live[whole][new]][by_range], cuts[1:])):
                members = np.unique(members)
                set_of[r] = number_of.setdefault(members.tobytes(), len(sets))
                if set_of[r] == len(sets):
                    sets.append(members)
            begins = set_of[in_range] >= 0
            places.append(at[begins])
            in_sets.append(set_of[in_range][begins])
    none = np.zeros(0, np.int64)
    return length, owner, np.stack([np.concatenate([none, *places]), np.concatenate([none, *in_sets])]), sets


def _search(shard: pa.RecordBatch, items: ItemSuffixes) -> pa.RecordBatch:
    """The shard with the matches of ``items`` added to those it already has."""
    number = items.numbers.get
    texts = [folded_words(t.as_py()) for t in shard["text"]]
    n_words = np.fromiter(map(len, texts), np.int64, len(texts))
    ends = np.cumsum(n_words + 1)  # a 0 follows every text
    first = ends - n_words - 1
    words = np.zeros(int(ends[-1]) if len(ends) else 0, np.int64)
    for text, start, n in zip(texts, first, n_words):
        words[start:start + n] = np.fromiter(map(number, text, repeat(0)), np.int64, n)
    length, owner, (places, in_sets), sets = find_items(words, items)

    # Words covered by a match, now or before.
    depth = np.zeros(len(words) + 1, np.int64)
    begin = np.flatnonzero(length)
    np.add.at(depth, begin, 1)
    np.add.at(depth, begin + length[begin], -1)
    earlier = np.repeat(first, shard["hits"].value_lengths().to_numpy(zero_copy_only=False))
    np.add.at(depth, earlier + shard["hits"].flatten().field("start").to_numpy(), 1)
    np.add.at(depth, earlier + shard["hits"].flatten().field("end").to_numpy(), -1)
    hit_starts, hit_ends = _runs(np.cumsum(depth[:-1]) > 0)
    hit_docs = np.searchsorted(ends, hit_starts, side="right")
    hits = pa.ListArray.from_arrays(
        pa.array(np.searchsorted(hit_docs, np.arange(len(texts) + 1)).astype(np.int32)),
        pa.StructArray.from_arrays([pa.array((hit_starts - first[hit_docs]).astype(np.int32)),
                                    pa.array((hit_ends - first[hit_docs]).astype(np.int32))], names=["start", "end"]))

    # The items of each text, by way of the distinct sets it holds.
    found_items = shard["items"].to_pylist()
    pairs = np.unique(np.stack([np.searchsorted(ends, places, side="right"), in_sets]), axis=1)
    of_doc, cuts = np.unique(pairs[0], return_index=True)
    for doc, own in zip(of_doc, np.split(pairs[1], cuts[1:])):
        found_items[doc] = found_items[doc] + [items.item_ids[i] for i in np.unique(np.concatenate([sets[s] for s in own]))]

    # The longest match of each text, the first of equally long ones.
    longest = shard["longest"].to_pylist()
    docs = np.searchsorted(ends, begin, side="right")
    ordered = np.lexsort((begin, -length[begin], docs))
    best = ordered[np.unique(docs[ordered], return_index=True)[1]]
    for doc, at in zip(docs[best], begin[best]):
        if longest[doc] is None or longest[doc]["words"] < length[at]:
            longest[doc] = {"item_id": items.item_ids[items.owners[owner[at]]], "start": int(at - first[doc]),
                            "words": int(length[at])}
    return pa.RecordBatch.from_arrays(
        [shard["row"], shard["text"], pa.array(n_words), hits, pa.array(found_items, shard.schema.field("items").type),
         pa.array(longest, shard.schema.field("longest").type)],
        names=["row", "text", "n_words", "hits", "items", "longest"])


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
                      block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Where each text repeats ``window`` consecutive words of a benchmark item, or a shorter item whole.

    ``benchmark`` has ``item_id`` and ``text``.  Returns, for every row of
    ``docs``, the row itself as struct ``row``, ``n_words``, ``hits`` (ranges of
    words, ``end`` excluded, that lie in a repeated window), ``items`` (the
    ``item_id`` of every item with such a window) and ``longest`` (the longest
    verbatim match: ``item_id``, ``start``, ``words``; null without one).

    Null and empty texts have no words and match nothing, as documents and as
    items.  Rows that repeat an id are judged one by one.  A benchmark larger
    than ``block_bytes`` is searched block by block.
    """
    spark = docs.sparkSession
    key = benchmark.schema["item_id"].dataType.simpleString()
    empty = {"hits": "array<struct<start:int,end:int>>", "items": f"array<{key}>"}
    none = {"n_words": "bigint", "longest": f"struct<item_id:{key},start:int,words:int>"}
    rows = docs.select(F.struct("*").alias("row"), "text", F.lit(0).cast("long").alias("n_words"),
                       *[F.array().cast(t).alias(c) for c, t in empty.items()],
                       F.lit(None).cast(none["longest"]).alias("longest"))
    schema = (f"row {rows.schema['row'].dataType.simpleString()}, text string, n_words bigint, "
              f"hits {empty['hits']}, items {empty['items']}, longest {none['longest']}")

    def search(shared):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for b in batches:
                sizes = np.cumsum(pc.fill_null(pc.binary_length(b["text"]), 0).to_numpy(zero_copy_only=False))
                cuts = np.flatnonzero(np.diff(sizes // SHARD_BYTES)) + 1
                for start, end in zip([0, *cuts], [*cuts, len(b)]):
                    yield _search(b.slice(start, end - start), shared.value)
        return run

    searched = False
    # An empty benchmark still gives every text its number of words.
    for block in _or_one_empty(query_blocks(benchmark.select("item_id", "text"), block_bytes)):
        if searched:
            rows = stored(rows, "benchmark-matches")
        shared = spark.sparkContext.broadcast(ItemSuffixes(block, window))
        rows = rows.mapInArrow(search(shared), schema)
        searched = True
    return rows.drop("text")


def _or_one_empty(blocks: Iterator[list[tuple]]) -> Iterator[list[tuple]]:
    first = next(blocks, [])
    yield first
    yield from blocks


def without_benchmark_texts(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """The rows of ``docs`` that repeat no window of a benchmark item."""
    return benchmark_matches(docs, benchmark, window).where(F.size("hits") == 0).select("row.*")
