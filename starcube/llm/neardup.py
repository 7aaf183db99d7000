"""Near-duplicate texts by consistent weighted sampling of TF-IDF shingles.

A text is a weighted set of five-word shingles.  A shingle weighs its count
times the mean inverse document frequency of its words, so phrases made of
common words count little.  Improved consistent weighted sampling draws
samples that two texts share with a probability equal to their weighted
Jaccard similarity.  Bands of samples are bucket keys.  Every text is first compared
with the most central text it shares a bucket with, which connects most copies
at once.  Where a bucket still holds texts that nothing connects, its members
are compared block by block: equal samples tell which pairs can be alike, and
the likeliest are compared first, so that a pair connected meanwhile needs no
comparison.  No bucket is expanded into pairs.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcube.llm.components import connected_components
from starcube.llm.tables import stored

SHINGLE_WORDS = 5
THRESHOLD = 0.8
# At similarity 0.8, two texts share one of the bands with probability 0.9998.
BANDS = 16
SAMPLES_PER_BAND = 4
# Pairs with fewer equal samples than this are not compared.  At similarity
# 0.8, 51 of the 64 are equal on average, and fewer than 38 once in 30,000 pairs.
LIKELY_SAMPLES = 38
BLOCK_TEXTS = 256
# Document frequencies are kept per slot of a table of this size.
WORD_SLOTS = 2**18
_RANDOMS = 2**16
_SHINGLES_AT_ONCE = 2**10  # the samples' arrays stay in the processor's cache

_rng = np.random.default_rng(20)
_RATE = _rng.gamma(2, 1, _RANDOMS).astype(np.float32)
_LOG_C = np.log(_rng.gamma(2, 1, _RANDOMS)).astype(np.float32)
_SHIFT = _rng.random(_RANDOMS).astype(np.float32)
_PER_RATE = 1 / _RATE
_OFFSET = _LOG_C - _RATE + _RATE * _SHIFT
_ODD = _rng.integers(1, 2**62, BANDS * SAMPLES_PER_BAND, np.uint64) * np.uint64(2) + np.uint64(1)
_MIX = np.uint64(0x9E3779B97F4A7C15)  # 2**64 over the golden ratio, spreads hashes over all bits


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash of every word; words are separated by the ASCII space characters."""
    hashes = np.fromiter(map(zlib.crc32, (text or "").encode().split()), np.uint64)
    hashes = (hashes + np.uint64(1)) * _MIX
    return hashes ^ (hashes >> np.uint64(31))


def word_frequencies(texts: DataFrame) -> tuple[int, np.ndarray]:
    """The number of rows, and the inverse document frequency by word slot, over all of them."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(WORD_SLOTS + 1, np.int64)
        for b in batches:
            for text in b["text"]:
                total[np.unique(word_hashes(text.as_py()) % np.uint64(WORD_SLOTS)).astype(np.int64)] += 1
            total[WORD_SLOTS] += len(b)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["slot", "n"])

    found = (texts.select("text").mapInArrow(count, "slot long, n long")
             .groupBy("slot").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros(WORD_SLOTS + 1)
    counts[found["slot"].to_numpy(np.int64)] = found["n"]
    rows = int(counts[-1])
    return rows, (np.log((rows + 1) / (counts[:-1] + 1)) + 0.1).astype(np.float32)


def weighted_shingles(text: str | None, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes in ascending order, and their weights.  A shorter text is one shingle."""
    words = word_hashes(text)
    if not len(words):
        return words, np.zeros(0, np.float32)
    n = min(SHINGLE_WORDS, len(words))
    idf = rarity[(words % np.uint64(WORD_SLOTS)).astype(np.int64)]
    count = len(words) - n + 1
    hashes, weights = np.zeros(count, np.uint64), np.zeros(count, np.float32)
    for i in range(n):
        hashes = (hashes ^ words[i:i + count]) * _MIX
        weights += idf[i:i + count] / n
    hashes ^= hashes >> np.uint64(29)
    distinct, first, times = np.unique(hashes, return_index=True, return_counts=True)
    return distinct, weights[first] * times


def consistent_samples(hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """One 32-bit sample of the shingles per random function."""
    best = np.full(len(_ODD), np.inf, np.float32)
    sample = np.zeros(len(_ODD), np.uint64)
    rows = np.arange(len(_ODD))
    for start in range(0, len(hashes), _SHINGLES_AT_ONCE):
        h = hashes[start:start + _SHINGLES_AT_ONCE]
        log_weight = np.log(weights[start:start + _SHINGLES_AT_ONCE])
        random = ((h * _ODD[:, None]) >> np.uint64(48)).view(np.int64)
        steps = _PER_RATE.take(random)
        steps *= log_weight
        steps += _SHIFT.take(random)
        np.floor(steps, out=steps)
        value = _OFFSET.take(random) - _RATE.take(random) * steps
        at = value.argmin(axis=1)
        low = value[rows, at]
        found = (h[at] ^ steps[rows, at].astype(np.int64).astype(np.uint64)) * _MIX
        sample, best = np.where(low < best, found, sample), np.minimum(low, best)
    return (sample >> np.uint64(32)).astype(np.uint32)


def band_keys(samples: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of samples."""
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in samples.astype(np.uint64).reshape(BANDS, SAMPLES_PER_BAND).T:
        keys = (keys ^ column) * _MIX
        keys ^= keys >> np.uint64(32)
    return keys.view(np.int64)


def likely_pairs(samples: np.ndarray, roots: np.ndarray, sides: np.ndarray, band: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the pairs to compare in one pair of blocks (one side: within it), likeliest first.

    Left out are pairs of one root, those with too few equal samples, and
    those that meet in a bucket of an earlier band.
    """
    first = sides == sides.min()
    within = bool(first.all())
    a, b = np.flatnonzero(first), np.flatnonzero(first if within else ~first)
    equal = np.zeros((len(a), len(b)), np.uint8)
    wanted = roots[a][:, None] != roots[b]
    if within:
        wanted = np.triu(wanted, 1)
    for t in range(BANDS):
        met = np.ones_like(wanted)
        for k in range(t * SAMPLES_PER_BAND, (t + 1) * SAMPLES_PER_BAND):
            same = samples[a, k][:, None] == samples[b, k]
            equal += same
            met &= same
        if t < band:
            wanted &= ~met
    i, j = np.nonzero(wanted & (equal >= LIKELY_SAMPLES))
    order = np.argsort(-equal[i, j].astype(int), kind="stable")
    return a[i[order]], b[j[order]]


def weighted_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    common = float(np.minimum(a[1][i], b[1][j]).sum())
    total = float(a[1].sum()) + float(b[1].sum()) - common
    return common / total if total else 1.0


def _verified(pairs: DataFrame, texts: DataFrame, rarity, threshold: float) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose texts are at least ``threshold`` alike."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows arrive by b, so its shingles serve all of its pairs.
        shingles = lru_cache(4)(lambda text: weighted_shingles(text, rarity.value))
        for b in batches:
            near = [weighted_jaccard(weighted_shingles(x.as_py(), rarity.value), shingles(y.as_py())) >= threshold
                    for x, y in zip(b["a_text"], b["b_text"])]
            yield pa.RecordBatch.from_arrays([b["a"], b["b"]], names=["a", "b"]).filter(pa.array(near, pa.bool_()))

    return (pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("a_text")), "a")
            .join(texts.select(F.col("id").alias("b"), F.col("text").alias("b_text")), "b")
            .mapInArrow(compare, "a long, b long"))


def _central_pairs(members: DataFrame) -> DataFrame:
    """Every text (``a``) with the most central one (``b``) of those it shares a bucket with.

    The more texts a text meets in all of its buckets, the more central it is.
    """
    met = members.groupBy("id").agg(F.sum("n").alias("met"))
    centers = (members.join(met, "id").groupBy("band", "key")
               .agg(F.max(F.struct("met", (-F.col("id")).alias("minus_id"))).alias("center")))
    return (members.join(centers, ["band", "key"]).groupBy("id").agg(F.max("center").alias("center"))
            .select(F.col("id").alias("a"), (-F.col("center.minus_id")).alias("b")).where("a != b"))


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The members of each pair of blocks that have somebody there to be compared with."""
    for batch in batches:
        members = batch["members"]
        flat, ends = members.flatten(), np.cumsum(members.value_lengths().to_numpy())
        ids, roots, sides = (flat.field(name).to_numpy() for name in ("id", "root", "side"))
        samples = flat.field("samples")
        rows, of = [], []
        for group, (start, end) in enumerate(zip([0, *ends[:-1]], ends)):
            drawn = np.frombuffer(b"".join(samples[start:end].to_pylist()), np.uint32).reshape(end - start, -1)
            pairs = likely_pairs(drawn, roots[start:end], sides[start:end], batch["band"][group].as_py())
            found = start + np.unique(np.concatenate(pairs))
            rows.append(found)
            of.append(np.full(len(found), group))
        rows, of = np.concatenate(rows), pa.array(np.concatenate(of))
        yield pa.RecordBatch.from_arrays(
            [*(batch[name].take(of) for name in ("band", "key", "low", "high")), pa.array(ids[rows]),
             pa.array(roots[rows]), pa.array(sides[rows]), samples.take(pa.array(rows))],
            names=["band", "key", "low", "high", "id", "root", "side", "samples"])


def _block_links(rarity, threshold: float):
    def links(block: pa.Table) -> pa.Table:
        """Links that connect the roots of one pair of blocks."""
        ids, roots, sides = (block[name].to_numpy() for name in ("id", "root", "side"))
        samples = np.frombuffer(b"".join(block["samples"].to_pylist()), np.uint32).reshape(len(ids), -1)
        shingles = lru_cache(BLOCK_TEXTS)(lambda i: weighted_shingles(block["text"][i].as_py(), rarity.value))
        roots, found = roots.copy(), []
        for i, j in zip(*likely_pairs(samples, roots, sides, block["band"][0].as_py())):
            if roots[i] != roots[j] and weighted_jaccard(shingles(i), shingles(j)) >= threshold:
                found.append((ids[i], ids[j]))
                roots[roots == roots[i]] = roots[j]
        a, b = zip(*found) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
    return links


def _remaining_links(members: DataFrame, roots: DataFrame, signed: DataFrame, texts: DataFrame,
                     rarity, threshold: float) -> DataFrame:
    """Links between texts of different roots that share a bucket, enough to connect all that are alike."""
    bucket = ["band", "key"]
    rooted = members.join(roots.select("id", F.col("component").alias("root")), "id", "left").withColumn(
        "root", F.coalesce("root", "id"))
    open_buckets = (rooted.groupBy(*bucket).agg(F.min("root").alias("least"), F.max("root").alias("most"))
                    .where("least < most").select(*bucket))
    blocks = F.ceil(F.col("n") / BLOCK_TEXTS).cast("int")
    sides = (rooted.join(open_buckets, bucket).join(signed.select("id", "samples"), "id")
             .withColumn("side", F.pmod(F.xxhash64("id", "band"), blocks).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1))))
    pair = [*bucket, "low", "high"]
    grouped = (sides.withColumn("low", F.least("side", "other")).withColumn("high", F.greatest("side", "other"))
               .groupBy(*pair).agg(F.collect_list(F.struct("id", "root", "side", "samples")).alias("members")))
    schema = "band int, key long, low int, high int, id long, root long, side int, samples binary"
    likely = stored(grouped.mapInArrow(_candidates, schema), "near-candidates")
    return likely.join(texts, "id").groupBy(*pair).applyInArrow(_block_links(rarity, threshold), "a long, b long")


def near_duplicates(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The class of near-duplicate texts of every document.

    Returns ``doc_id``, ``class_id`` (the smallest ``doc_id`` that a chain of
    texts at least ``threshold`` alike connects it to) and ``kept`` (whether
    that is its own).  Equal texts are one text.  Null texts and texts without
    words are in no class but their own.  Rows that repeat a ``doc_id`` are one
    document and get one row; a null ``doc_id`` gets none.
    """
    spark = docs.sparkSession
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    _, inverse = word_frequencies(texts)
    rarity = spark.sparkContext.broadcast(inverse)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            samples, keys = [], []
            for text in b["text"]:
                hashes, weights = weighted_shingles(text.as_py(), rarity.value)
                drawn = consistent_samples(hashes, weights) if len(hashes) else None
                samples.append(None if drawn is None else drawn.tobytes())
                keys.append(None if drawn is None else band_keys(drawn))
            yield pa.RecordBatch.from_arrays(
                [b["doc_id"], b["text_id"], pa.array(samples, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                names=["doc_id", "text_id", "samples", "keys"])

    signed = stored(texts.select("doc_id", F.sha2("text", 256).alias("text_id"), "text")
                    .mapInArrow(sign, "doc_id long, text_id string, samples binary, keys array<long>"), "samples")
    # Equal texts are represented by their smallest document.
    wordy = signed.where("keys is not null")
    first = wordy.groupBy("text_id").agg(F.min("doc_id").alias("id"))
    classes = stored(wordy.select("doc_id", "text_id").join(first, "text_id").select("doc_id", "id"), "text-classes")
    distinct = stored(wordy.join(first, "text_id").where("doc_id = id").dropDuplicates(["id"])
                      .select("id", "samples", "keys"), "distinct-samples")
    placed = distinct.select("id", F.posexplode("keys").alias("band", "key"))
    shared = placed.groupBy("band", "key").agg(F.count("*").alias("n")).where("n > 1")
    members = stored(placed.join(shared, ["band", "key"]), "buckets")
    compared = stored(texts.join(members.select("id").distinct(), F.col("doc_id") == F.col("id"), "left_semi")
                      .select(F.col("doc_id").alias("id"), "text").dropDuplicates(["id"]), "compared-texts")
    links = stored(_verified(_central_pairs(members), compared, rarity, threshold), "near-links")
    roots = stored(connected_components(links), "near-roots")
    links = links.unionByName(stored(_remaining_links(members, roots, distinct, compared, rarity, threshold), "near-links"))
    # A document whose rows hold several texts connects their classes.
    links = links.unionByName(classes.where("doc_id != id").select(F.col("id").alias("a"), F.col("doc_id").alias("b")))
    rows = signed.select("doc_id").distinct().join(connected_components(links), F.col("doc_id") == F.col("id"), "left")
    class_id = F.coalesce("component", "doc_id")
    return rows.select("doc_id", class_id.alias("class_id"), (class_id == F.col("doc_id")).alias("kept"))


def without_near_duplicates(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` without the documents that a smaller ``doc_id`` of their class represents."""
    dropped = near_duplicates(docs, threshold).where("not kept").select(F.col("doc_id").alias("_dropped"))
    return docs.join(stored(dropped, "dropped"), F.col("doc_id") == F.col("_dropped"), "left_anti")
