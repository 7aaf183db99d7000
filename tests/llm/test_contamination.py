"""Benchmark matches against a plain search over all windows."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from starcube.llm.contamination import benchmark_matches, suffix_array, without_benchmark_texts

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(text, items, window=10):
    """(words, hit places, items) of one text, window by window."""
    words, hit, found = words_of(text), set(), set()
    for item_id, item in items:
        own = words_of(item)
        n = min(window, len(own))
        for passage in {tuple(own[i:i + n]) for i in range(len(own) - n + 1)} if own else ():
            for at in range(len(words) - n + 1):
                if tuple(words[at:at + n]) == passage:
                    hit.update(range(at, at + n))
                    found.add(item_id)
    return len(words), hit, found


@pytest.fixture(scope="module")
def made_up():
    """Texts and items of few distinct words, so that matches of all lengths occur."""
    rng = random.Random(3)
    def text(n, stock="ab"):
        return "".join(rng.choice([" ", ", ", "\n"]) + rng.choice([w, w.upper()]) for w in rng.choices(stock, k=n))
    items = [(i, text(rng.choice([1, 3, 9, 10, 14, 30]), "abcd")) for i in range(1, 25)]
    items += [(30, None), (31, ""), (32, " .,! "), (33, "Ünï code 42 wörter"), (34, "x " * 40), (35, items[4][1])]
    texts = [text(rng.choice([0, 5, 12, 60, 200]), "abcde") for _ in range(60)]
    texts += [None, "", "ünï-code 42: WöRTER", "ÜNï code 42 wörter", "x " * 5000, *(t or "" for _, t in items)]
    return texts, items


@pytest.mark.parametrize("block_bytes", [2**20, 150])
def test_like_a_plain_search(spark, make_docs, made_up, block_bytes):
    texts, items = made_up
    docs = make_docs(texts).withColumn("hits", F.lit(1)).withColumn("item_id", F.lit("x")).repartition(3)
    benchmark = spark.createDataFrame(items, "item_id long, text string").withColumn("row", F.lit(0))
    found = benchmark_matches(docs, benchmark, block_bytes=block_bytes).collect()
    assert len(found) == len(texts)
    for r in found:
        text = texts[r["row"]["doc_id"]]
        assert r["row"]["text"] == text
        n_words, hit, of_items = plain(text, items)
        got = [i for h in r["hits"] for i in range(h["start"], h["end"])]
        assert (r["n_words"], sorted(got), sorted(r["items"])) == (n_words, sorted(hit), sorted(of_items))
        if hit:
            longest = r["longest"]
            passage = words_of(text)[longest["start"]:longest["start"] + longest["words"]]
            item = words_of(dict(items)[longest["item_id"]])
            assert any(item[i:i + len(passage)] == passage for i in range(len(item)))
            assert longest["words"] == _longest(words_of(text), items)
        else:
            assert r["longest"] is None


def _longest(words, items, window=10):
    best = 0
    for _, item in items:
        own = words_of(item)
        row = [0] * (len(own) + 1)
        for w in words:
            row = [0] + [row[j] + 1 if w == own[j] else 0 for j in range(len(own))]
            best = max([best, *(n for n in row if n >= min(window, len(own)))])
    return best


def test_suffixes_are_sorted():
    words = np.random.default_rng(1).integers(0, 3, 300)
    order = suffix_array(words, 300)
    suffixes = [words[i:].tolist() for i in order]
    assert suffixes == sorted(suffixes)


def test_removal_and_empty_tables(spark, make_docs):
    items = spark.createDataFrame([("q", "one two three four five six seven eight nine ten eleven")], "item_id string, text string")
    docs = make_docs([(1, "so: One, two three four five six seven eight nine ten."), (2, "one two three four five six seven eight nine"),
                      (2, None), (None, "other text")])
    kept = without_benchmark_texts(docs, items)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0) for r in kept.collect()) == [0, 2, 2]
    assert without_benchmark_texts(docs, items.limit(0)).count() == 4
    assert benchmark_matches(docs.limit(0), items).count() == 0
