"""Repeated passages against a plain search over all windows of 50 words."""

from __future__ import annotations

import hashlib
import random
import re

from starcube.llm.passages import without_repeated_passages


def plain(rows):
    first: dict = {}
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows}
    for i in sorted(words):
        for k in range(len(words[i]) - 49):
            first.setdefault(tuple(words[i][k:k + 50]), i)
    out = {}
    for i, w in words.items():
        gone = set()
        for k in range(len(w) - 49):
            if first[tuple(w[k:k + 50])] < i:
                gone.update(range(k, k + 50))
        kept = [x for k, x in enumerate(w) if k not in gone]
        out[i] = (len(w), len(gone), hashlib.sha256(" ".join(kept).encode()).hexdigest())
    return out


def corpus():
    rng = random.Random(8)
    words = [f"w{i}é" for i in range(500)]
    passages = [rng.choices(words, k=n) for n in (49, 50, 51, 60, 75, 120, 300)]
    rows = []
    for i in range(260):
        text = rng.choices(words, k=rng.choice([0, 5, 60, 200]))
        for _ in range(rng.choice([0, 1, 2, 3])):
            p = rng.choice(passages)
            a = rng.choice([0, 0, rng.randrange(len(p))])
            cut = rng.randrange(len(text) + 1)
            text = text[:cut] + p[a:a + rng.choice([50, 55, 400])] + text[cut:]
        rows.append((i * 7 % 263, rng.choice([" ", "\n", " \t"]).join(text)))
    common = rng.choices(words, k=70)  # a passage that very many documents share
    rows += [(1000 + i, " ".join([f"a{i}", *common, f"b{i}"])) for i in range(450)]
    rows += [(2000, None), (2001, ""), (2002, rows[5][1]), (2003, rows[5][1]), (2004, "x " * 400), (2005, "x " * 300),
             (2006, " ".join(common[:49])), (2007, "no break " + " ".join(common))]
    return rows


def test_like_a_plain_search(make_docs):
    rows = corpus()
    got = without_repeated_passages(make_docs(rows).repartition(4)).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_sha256"]) for r in got} == plain(rows)
    assert len(got) == len(rows)


def test_small_tables(make_docs):
    assert without_repeated_passages(make_docs([])).count() == 0
    rows = without_repeated_passages(make_docs([(1, "a " * 60), (1, "a " * 60), (None, "b"), (2, "a " * 60)]), with_text=False)
    assert sorted(r["n_removed"] for r in rows.collect()) == [0, 0, 0, 60]


def test_different_texts_of_one_document_id(make_docs):
    shared = " ".join(f"s{i}" for i in range(60))
    other = " ".join(f"o{i}" for i in range(70))
    rows = [(1, shared), (2, f"own {other} {shared} end"), (2, "a short text"), (3, f"x {other}"), (3, other), (3, shared),
            (None, shared)]
    got = [(r["doc_id"], r["n_words"], r["n_removed"]) for r in without_repeated_passages(make_docs(rows)).collect()]
    assert sorted(got, key=str) == sorted(
        [(1, 60, 0), (2, 132, 60), (2, 3, 0), (3, 71, 70), (3, 70, 70), (3, 60, 60), (None, 60, 0)], key=str)
