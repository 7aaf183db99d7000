"""Fingerprints against exact shingle sets."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from starcube.llm.fingerprints import (
    containment, distinct_shingles, fingerprint_edits, merged, resemblance, sketch)


def shingle_set(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return {tuple(w[i:i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set())


def alike(a, b):
    a, b = shingle_set(a), shingle_set(b)
    return len(a & b) / len(a | b) if a | b else 1.0


def texts(n=150):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(400)]
    made = [" ".join(rng.choices(words, k=rng.choice([3, 30, 900]))) for _ in range(n)]
    return [*made, None, "", " \n", made[0], "é🙂" * 40, made[1]]


def test_edits_follow_the_next_document(make_docs, spark):
    made = texts()
    ids = random.Random(1).sample(range(10_000), len(made))
    rows = sorted(zip(ids, made), reverse=True)
    got = {r["doc_id"]: r for r in fingerprint_edits(make_docs(rows).repartition(4)).collect()}
    assert len(got) == len(rows)
    for i, (doc_id, text) in enumerate(rows):
        text, following = text or "", rows[(i + 1) % len(rows)][1] or ""
        third = len(text) // 3
        edited = text[:len(text) - third] + following[:third]
        r = got[doc_id]
        assert (r["n_chars"], r["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert abs(r["near_edited"] - alike(text, edited)) < 0.13
        assert abs(r["near_next"] - alike(text, following)) < 0.13
    by_text = {}
    for doc_id, text in rows:
        assert by_text.setdefault(text or "", got[doc_id]["fingerprint"]) == got[doc_id]["fingerprint"]


def test_sketches_merge_and_estimate(spark):
    rng = random.Random(9)
    words = [f"w{i}" for i in range(900)]
    a, b = " ".join(rng.choices(words, k=3000)), " ".join(rng.choices(words, k=1500))
    row = spark.createDataFrame([(a, b, f"{a} {b}")], "a string, b string, c string").select(
        *(sketch(F.col(c)).alias(c) for c in "abc")).select(
        distinct_shingles(F.col("a")).alias("n"), containment(F.col("a"), F.col("c")).alias("part"),
        resemblance(merged(F.col("a"), F.col("b")), F.col("c")).alias("same")).first()
    assert abs(row["n"] / 2996 - 1) < 0.2 and row["part"] > 0.85 and row["same"] > 0.98


def test_one_row_repeated_ids_and_no_rows(make_docs):
    assert fingerprint_edits(make_docs([])).count() == 0
    one = fingerprint_edits(make_docs(["a b c"])).first()
    assert one["near_next"] == 1.0
    assert fingerprint_edits(make_docs([(1, "a"), (1, "a"), (1, "b"), (0, "c")])).count() == 4
