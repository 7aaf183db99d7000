"""Targets against a plain computation; drawn totals against their targets."""

from __future__ import annotations

import random
import re

from starcube.llm.mixing import mix_sources, mixed_documents


def plain_targets(sizes: dict, weights=(5, 2, 1)) -> dict:
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    target, free = {}, set(names)
    while True:
        rest = sum(sizes.values()) - sum(target.values())
        level = rest / (sum(weight[s] for s in free) or 1)
        over = {s for s in free if level * weight[s] >= 3 * sizes[s]}
        if not over:
            return target | {s: level * weight[s] for s in free}
        target |= {s: 3.0 * sizes[s] for s in over}
        free -= over


def corpus(n=900):
    rng = random.Random(3)
    return [(i, " ".join(["w"] * rng.randint(0, 300)), rng.choice([*"aabbbbbbbcdé", None])) for i in range(n)]


def test_targets_and_totals(make_docs):
    rows = corpus()
    sizes: dict = {}
    for _, text, source in rows:
        sizes[source] = sizes.get(source, 0) + len(re.findall(r"\S+", text))
    expected = plain_targets(sizes)
    got = mix_sources(make_docs(rows)).collect()
    assert sorted(r["doc_id"] for r in got) == list(range(len(rows)))
    taken: dict = {}
    for r in got:
        assert r["source_size"] == sizes[r["source"]]
        assert abs(r["target"] - expected[r["source"]]) < 1e-6 * (1 + r["target"])
        assert r["taken"] == r["copies"] * r["size"] <= 3 * r["size"]
        taken[r["source"]] = taken.get(r["source"], 0) + r["taken"]
    for s, t in expected.items():
        assert abs(taken[s] - t) <= 5
    again = {r["doc_id"]: r["taken"] for r in mix_sources(make_docs(rows).repartition(5)).collect()}
    assert again == {r["doc_id"]: r["taken"] for r in got}


def test_many_small_blocks_keep_the_totals(spark):
    from starcube.llm.mixing import draw_copies
    rng = random.Random(5)
    sizes = [rng.choice([3, 10, 50, 400]) for _ in range(3000)]
    units = spark.createDataFrame([(i, "s", n, sum(sizes), 3000, 0.37 * sum(sizes)) for i, n in enumerate(sizes)],
                                  "doc_id long, source string, size long, source_size long, source_docs long, target double")
    rows = draw_copies(units, block_docs=16).collect()
    assert len(rows) == 3000
    assert abs(sum(r["size"] * r["copies"] for r in rows) - 0.37 * sum(sizes)) <= max(sizes) / 2
    assert abs(sum(r["copies"] for r in rows) - 0.37 * 3000) <= 60


def test_odd_rows(make_docs):
    assert mix_sources(make_docs([])).count() == 0
    rows = make_docs([(None, "a b", None), (None, "a b", None), (1, None, "x"), (2, "", "x"), (3, "c " * 50, "y")])
    got = {(r["doc_id"], r["source"]): r for r in mix_sources(rows).collect()}
    assert got[(None, None)]["size"] == 4 and got[(1, "x")]["taken"] == 0
    mixed = mixed_documents(rows)
    assert mixed.columns == rows.columns
    assert {r["source"] for r in mixed.collect()} <= {None, "x", "y"}
