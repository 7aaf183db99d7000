"""Near-duplicate classes of texts and vectors against comparing all pairs."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from starcube.llm.neardup import (BANDS, LIKELY_SAMPLES, band_keys, likely_pairs, near_duplicates, weighted_jaccard,
                                  weighted_shingles, without_near_duplicates, word_frequencies)
from starcube.llm.vectors import near_duplicate_vectors


def classes(ids, linked) -> dict:
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in linked:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def family_texts():
    rng = random.Random(11)
    words = [f"w{i}" for i in range(3000)]
    rows = []
    for _ in range(25):
        base = rng.choices(words, k=rng.choice([20, 150, 400]))
        for _ in range(rng.choice([1, 2, 6])):
            copy = list(base)
            for _ in range(rng.choice([0, 1, len(base) // 60, len(base) // 8])):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append(" ".join(copy))
    base = rng.choices(words, k=200)  # a large group of near copies
    for i in range(150):
        rows.append(" ".join([*base[:i], f"x{i}", *base[i:]]))
    rows += [None, "", " ", "a b", "a  b\n", "a b", rows[0], rows[0]]
    return rows


def test_text_classes_like_all_pairs(make_docs):
    rows = family_texts()
    docs = make_docs(rows).repartition(4)
    _, rarity = word_frequencies(docs)
    sets = [weighted_shingles(t, rarity) for t in rows]
    near = {(i, j): weighted_jaccard(sets[i], sets[j]) for i in range(len(rows)) for j in range(i)
            if len(sets[i][0]) and len(sets[j][0])}
    expected = classes(range(len(rows)), [p for p, s in near.items() if s >= 0.8])
    got = {r["doc_id"]: r for r in near_duplicates(docs).collect()}
    assert {i: r["class_id"] for i, r in got.items()} == expected
    assert all(r["kept"] == (i == r["class_id"]) for i, r in got.items())
    kept = without_near_duplicates(docs.withColumn("id", F.lit("x")).withColumn("keys", F.lit(1)))
    assert {r["doc_id"] for r in kept.collect()} == set(expected.values())


def test_blocks_meet_every_likely_pair_once():
    rng = np.random.default_rng(5)
    samples = np.repeat(rng.integers(0, 2**32, (6, 64), np.uint32), 10, axis=0)
    changed = rng.random(samples.shape) < rng.choice([0.05, 0.2, 0.3], (60, 1))
    samples[changed] = rng.integers(0, 2**32, int(changed.sum()), np.uint32)
    keys, roots = np.stack([band_keys(s) for s in samples]), np.arange(60)
    roots[1] = roots[0]  # connected before
    sides = rng.integers(0, 3, 60)
    met = []
    for band in range(BANDS):
        for key in np.unique(keys[:, band]):
            for low in range(3):
                for high in range(low, 3):
                    block = np.flatnonzero((keys[:, band] == key) & np.isin(sides, [low, high]))
                    if low != high and len(set(sides[block])) < 2 or not len(block):
                        continue
                    i, j = likely_pairs(samples[block], roots[block], sides[block], band)
                    met += [tuple(sorted(p)) for p in zip(block[i].tolist(), block[j].tolist())]
    expected = {(i, j) for j in range(60) for i in range(j) if roots[i] != roots[j]
                and (keys[i] == keys[j]).any() and (samples[i] == samples[j]).sum() >= LIKELY_SAMPLES}
    assert len(expected) > 20 and len(met) == len(set(met)) and set(met) == expected


def test_no_documents(make_docs):
    assert near_duplicates(make_docs([])).count() == 0
    assert near_duplicates(make_docs([None, ""])).where("kept").count() == 2


def test_vector_links_like_all_pairs(spark):
    rng = np.random.default_rng(3)
    rows = []
    for center in rng.standard_normal((40, 32)):
        for _ in range(int(rng.integers(1, 9))):
            rows.append((center + rng.standard_normal(32) * rng.choice([0.0, 0.02, 0.1, 0.5])).astype(np.float32).tolist())
    rows += [rows[0]] * 30
    rows += [None, [], [0.0] * 32, [math.nan] * 32, [math.inf] + [1.0] * 31, [None] + [1.0] * 31, [1.0] * 8]
    labels = [None if i % 23 == 0 else i % 2 for i in range(len(rows))]
    data = [(i, v, y) for i, (v, y) in enumerate(zip(rows, labels))]

    def usable(v, y):
        return y is not None and bool(v) and None not in v and np.isfinite(v).all() and any(v)

    linked = []
    for i, v, y in data:
        for j, w, z in data[:i]:
            if y == z and usable(v, y) and usable(w, z) and len(v) == len(w):
                a, b = np.array(v, float), np.array(w, float)
                if a @ b / math.sqrt(a @ a) / math.sqrt(b @ b) >= 0.98:
                    linked.append((j, i))
    expected = classes(range(len(rows)), linked)
    df = spark.createDataFrame(data, "vec_id long, embedding array<float>, label int").repartition(3)
    got = {r["vec_id"]: r for r in near_duplicate_vectors(df).collect()}
    assert len(got) == len(rows)
    found = sum(r["n_links"] for r in got.values())
    assert 0.95 * 2 * len(linked) <= found <= 2 * len(linked)
    agree = sum(got[i]["component_id"] == c for i, c in expected.items())
    assert agree >= 0.97 * len(rows)
    assert near_duplicate_vectors(df.limit(0)).count() == 0
