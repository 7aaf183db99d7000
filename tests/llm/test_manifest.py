"""The manifest against a tree built in one piece."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from starcube.llm.manifest import audit, row_digest


def digest(text):
    return sha256(text.encode()).hexdigest()


def plain_tree(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest("".join(levels[-1][i:i + 2])) for i in range(0, len(levels[-1]), 2)])
    return levels


def plain_siblings(levels, at):
    found = []
    for nodes in levels[:-1]:
        first = at - at % 2
        found += [nodes[i] for i in range(first, min(first + 2, len(nodes))) if i != at]
        at //= 2
    return found


@pytest.mark.parametrize("block_levels", [1, 2, 10])
def test_like_one_tree(spark, block_levels):
    """Small blocks give several layers; every size gives the roots and proofs of a plain tree."""
    groups = {None: 5, "": 1, "a": 16, "b": 17, "z": 9, "é": 2}
    rows = [(i * 3, lang, digest(f"{lang}{i}"), digest(f"{lang}{i}" + "!" * (i % 3 == 0)))
            for lang, n in groups.items() for i in range(n)]
    leaves = spark.createDataFrame(rows, "doc_id long, lang string, leaf string, received string").repartition(3)
    found = {r["leaf"]: r for r in audit(leaves, block_levels=block_levels).collect()}
    assert len(found) == len(rows)
    trees = {lang: plain_tree([r[2] for r in rows if r[1] == lang]) for lang in groups}
    top = plain_tree([t[-1][0] for t in trees.values()])
    for n, (lang, levels) in enumerate(trees.items()):
        for at, (doc_id, _, leaf, received) in enumerate(r for r in rows if r[1] == lang):
            got = found[leaf]
            assert (got["doc_id"], got["subroot"], got["root"]) == (doc_id, levels[-1][0], top[-1][0])
            assert got["proof"] == plain_siblings(levels, at) + plain_siblings(top, n)
            changed = [r[3] if r[2] == leaf else r[2] for r in rows if r[1] == lang]
            tops = [plain_tree(changed)[-1][0] if k == n else t[-1][0] for k, t in enumerate(trees.values())]
            assert got["folded_root"] == plain_tree(tops)[-1][0]
            assert (got["folded_root"] == got["root"]) == (leaf == received)


def test_one_row_no_rows_and_repeated_rows(spark):
    schema = "doc_id long, lang string, leaf string, received string"
    assert audit(spark.createDataFrame([], schema)).count() == 0
    one = audit(spark.createDataFrame([(None, None, "l", "l")], schema)).first()
    assert (one["subroot"], one["root"], one["proof"], one["folded_root"]) == ("l", "l", [], "l")
    twice = audit(spark.createDataFrame([(1, "a", "l", "m")] * 2, schema)).collect()
    assert {r["root"] for r in twice} == {digest("ll")} and {r["folded_root"] for r in twice} <= {digest("ml"), digest("lm")}


def test_row_digests_tell_nulls_and_lengths_apart(spark):
    rows = [(1, "é", None), (None, "é", ""), (11, "", None), (1, "1", "x")]
    got = spark.createDataFrame(rows, "a long, b string, c string").select(row_digest(F.col("a"), F.col("b"), F.col("c")))
    assert [r[0] for r in got.collect()] == [digest(t) for t in ("1:12:é-", "-2:é0:", "2:110:-", "1:11:11:x")]
