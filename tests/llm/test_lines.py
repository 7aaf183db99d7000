"""Repeated line runs against a plain search over all runs."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from starcube.llm.lines import without_repeated_lines


def plain(rows, min_words=5):
    """Kept text by doc_id; rows have distinct ids."""
    lines = {i: t.split("\n") for i, t in rows if t is not None}
    gone: dict = {i: set() for i in lines}
    length, longest = 1, max(map(len, lines.values()), default=0)
    while length <= longest:
        seen: set = set()
        for i in sorted(lines):
            for k in range(len(lines[i]) - length + 1):
                run = tuple(x.strip(" \t\n\r\x0b\x0c") for x in lines[i][k:k + length])
                if run in seen and sum(len(x.split()) for x in run) >= min_words:
                    gone[i].update(range(k, k + length))
                seen.add(run)
        length += 1
    kept = {i: t for i, t in rows if t is None}
    for i, own in lines.items():
        if len(gone[i]) < len(own):
            kept[i] = "\n".join(x for k, x in enumerate(own) if k not in gone[i])
    return kept


def test_like_a_plain_search(make_docs):
    rng = random.Random(6)
    stock = [" ".join(rng.choices("abcdefgh", k=rng.choice([0, 1, 2, 4, 9]))) for _ in range(40)]
    rows = [(i, "\n".join(rng.choices(stock, k=rng.choice([1, 3, 12])))) for i in range(60)]
    passage = "\n".join(f"line {i}" for i in range(30))
    rows += [(100, passage), (101, "own words of this text\n" + passage + " "), (102, passage), (103, None), (104, ""),
             (105, ""), (106, "same words in every line\n" * 50), (107, "\n\n\n")]
    docs = make_docs(rows).withColumn("line", F.lit("x")).withColumn("rank", F.lit(1)).repartition(4)
    got = without_repeated_lines(docs)
    assert got.columns == docs.columns
    found = {r["doc_id"]: r for r in got.collect()}
    assert {i: r["text"] for i, r in found.items()} == plain(rows)
    assert all(r["n_chars"] == len(r["text"]) for r in found.values() if r["text"] is not None)


def test_short_lines_at_the_ends_of_long_copies_go_too(make_docs):
    run = "one\n\na line of several words\ntwo\n\nthree"
    other = "a line of several words\ntwo\nmore"
    kept = {r["doc_id"]: r["text"] for r in without_repeated_lines(make_docs(
        [(1, other), (2, run), (3, "own\n" + run + "\nend"), (4, "three words here\n" + "\n" * 40 + "and two"),
         (5, "x\nthree words here\n" + "\n" * 40 + "and two\ny")])).collect()}
    assert kept[3] == "own\nend" and kept[5] == "x\ny"
    assert kept[2] == "one\n\n\nthree"


def test_a_long_copied_text_is_removed_whole(make_docs):
    text = "\n".join(f"{i} line" if i % 3 else "" for i in range(60_000))
    kept = without_repeated_lines(make_docs([(1, text), (2, text), (3, "first\n" + text)])).collect()
    assert {r["doc_id"]: len(r["text"]) for r in kept} == {1: len(text), 3: len("first")}


def test_repeated_rows_and_no_rows(make_docs):
    assert without_repeated_lines(make_docs([])).count() == 0
    text = "one line of five words"
    assert without_repeated_lines(make_docs([(1, text), (1, text), (2, text), (None, "other")])).count() == 3
