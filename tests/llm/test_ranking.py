"""Ranked search against scoring every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from starcube.llm import ranking
from starcube.llm.ranking import Collection, Shard, build_shard, rank_documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words_of(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]


def plain(docs, queries, k=20):
    """(item, rank, doc_id, score) of every query, all documents scored."""
    texts = [(i, Counter(words_of(t))) for i, t in docs if words_of(t)]
    n, total = len(texts), sum(sum(c.values()) for _, c in texts)
    holding = Counter(w for _, c in texts for w in c)
    found = []
    for item, query in queries:
        scores = []
        for doc_id, own in texts:
            m = 75 + 25 * sum(own.values()) * n // total
            scores.append((-sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[w] + 1)))
                                * (10**9 * own[w] // (1000 * own[w] + 12 * m)) for w in words_of(query)), doc_id))
        found += [(item, r, doc_id, -score) for r, (score, doc_id) in enumerate(sorted(scores)[:k], 1) if score]
    return found


@pytest.fixture(scope="module")
def made_up():
    """Texts of common and rare words, with copies, so that scores tie."""
    rng = random.Random(8)
    stock = [f"w{i}" for i in range(300)]
    weights = [1 / (i + 1) for i in range(300)]
    texts = [" ".join(rng.choices(stock, weights, k=rng.choice([1, 8, 40, 300]))) for _ in range(700)]
    texts += texts[:60] * 3 + [None, "", "...", "Ünï W1 w1"]
    docs = list(enumerate(texts))
    rng.shuffle(docs)
    queries = [(i, " ".join(rng.choices(stock, weights, k=rng.choice([1, 3, 12, 40])))) for i in range(40)]
    return docs, queries + [(50, None), (51, " , "), (52, "unknown"), (53, "ünï?"), (54, "Ünï w2")]


@pytest.mark.parametrize("block_bytes", [2**20, 900])
def test_like_scoring_everything(spark, make_docs, made_up, block_bytes):
    docs, queries = made_up
    table = make_docs(docs).withColumn("score", F.lit(1)).withColumn("rank", F.lit("x")).repartition(3)
    asked = spark.createDataFrame(queries, "item_id long, text string").withColumn("doc_id", F.lit(0))
    got = rank_documents(table, asked, block_bytes=block_bytes).collect()
    assert sorted(map(tuple, got)) == plain(docs, queries)


def test_blocks_that_cannot_help_stay_compressed(monkeypatch):
    """Once good documents are known, few blocks of a frequent word's list are opened."""
    monkeypatch.setattr(ranking, "RANGE_DOCUMENTS", 256)
    n = 20_000
    rare = set(range(0, n, 900))
    words = [np.array([0] + [1] * 3 * (i in rare), np.int64) for i in range(n)]
    columns = build_shard(list(range(n)), [50] * n, words)
    collection = Collection(n, 50 * n)
    shard = Shard({name: columns[name][0] for name in columns.schema.names}, collection)
    weights = {0: collection.weight(n) + 1, 1: collection.weight(len(rare))}
    bounds = {w: int(collection.impact(np.array([t]), np.array([50]))[0]) for w, t in ((0, 1), (1, 3))}
    ids, scores = shard.best(weights, bounds, 3)
    assert ids.tolist() == [0, 900, 1800] and len(set(scores.tolist())) == 1
    assert len(shard.opened) < len(shard.block_impact) / 4


def test_empty_tables_and_repeated_rows(spark, make_docs):
    queries = spark.createDataFrame([(1, "one two")], "item_id long, text string")
    assert rank_documents(make_docs([]), queries).count() == 0
    docs = make_docs([(1, "one"), (1, "one"), (None, "one two"), (2, None)])
    assert rank_documents(docs, queries.limit(0)).count() == 0
    assert [r["rank"] for r in rank_documents(docs, queries).orderBy("rank").collect()] == [1, 2]
