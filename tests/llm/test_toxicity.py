"""Toxicity on invented prose with made-up labels: held-out accuracy and restored disguises."""

from __future__ import annotations

import random
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from starcube.llm.toxicity import INDEX, LOOKALIKES, Classifier, Restorer, character_model, score_toxicity

# Mild insults that the test plants in invented prose.
INSULTS = ["idiot", "stupid", "loser", "worthless", "moron"]


def prose(rng, n=60):
    parts = ["the", "ing", "ander", "es", "re", "tion", "on", "st", "ha", "ly", "is", "of"]
    return [rng.choice(parts) + rng.choice(parts) + rng.choice(["", rng.choice(parts)]) for _ in range(n)]


def corpus(n=600):
    rng, rows = random.Random(7), []
    for i in range(n):
        words, toxic = prose(rng), int(rng.random() < 0.3)
        if toxic:
            for insult in rng.sample(INSULTS, 3):
                words.insert(rng.randrange(len(words)), insult)
        rows.append((i, " ".join(words), toxic))
    return rows


DISGUISED = {"1d10t": "idiot", "st*pid": "stupid", "l0ser": "loser", "m0r0n": "moron", "looooser": "loser", "$tupid": "stupid"}


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, y) for i, _, y in corpus()], "doc_id long, toxic int")


def test_disguises_are_restored(make_docs):
    restorer = Restorer(character_model(make_docs([(i, t) for i, t, _ in corpus()])))
    assert {w: restorer.word(w) for w in DISGUISED} == DISGUISED
    assert restorer.text("You s t u p i d one, m.o.r.o.n") == "you stupid one, moron"
    assert restorer.text("Plain text, 12 words.") == "plain text, 12 words."


# Insults disguised for the test.
DISGUISED_IN_TEXT = {
    "idio+": "idiot", '"1diot",': "idiot", "(5tupid)": "stupid", "$$tupid": "stupid", "stuupid": "stupid", "m0ron!": "moron",
    "st-upid": "stupid", "id.iot": "idiot", "you/st-upid": "stupid", "1_d_i_o_t": "idiot", "s t u p 1 d": "stupid"}


def test_disguises_are_found_in_text(make_docs):
    restorer = Restorer(character_model(make_docs([(i, t) for i, t, _ in corpus()])))
    missed = {w: restorer.readings(f"ander {w} restis") for w, plain in DISGUISED_IN_TEXT.items()
              if plain not in restorer.readings(f"ander {w} restis").split()}
    assert not missed
    assert "assess 455" in restorer.readings("Assess 455")  # the plain reading stays


def test_letters_of_other_scripts_stay(make_docs):
    restorer = Restorer(character_model(make_docs([(i, t) for i, t, _ in corpus()])))
    assert restorer.text("Дуууурак") == "дурак"
    assert restorer.text("共有a3人在场") == "共有ae人在场"


def every_reading(word, model):
    """The best score among all readings of a word, each scored on its own, and the score of each."""
    found = [("", 0.0)]
    opening, closing = len(word) - len(word.lstrip(word[:1])), len(word.rstrip("!*"))
    for i, char in enumerate(word):
        if char in LOOKALIKES:
            options = [(c, -1.0) for c in LOOKALIKES[char]] + [("", -12.0 if i < closing else -0.1)]
            options += [("", -1.0)] if 0 < i < opening else []
        else:
            options = [(char, 0.0)] + ([("", -1.0)] if i and word[i - 1] == char else [])
        found = [(text + c, cost + more) for text, cost in found for c, more in options]

    def score(text):
        numbers = [0, 0, *(int(INDEX[ord(c)]) for c in text), 0]
        return sum(float(model[numbers[k], numbers[k + 1], numbers[k + 2]]) for k in range(len(numbers) - 2))

    scores: dict = {}
    for text, cost in found:
        scores[text] = max(scores.get(text, -np.inf), cost + score(text))
    return max(scores.values()), scores


def test_like_trying_every_reading(make_docs):
    model = character_model(make_docs([(i, t) for i, t, _ in corpus(100)]))
    restorer, rng = Restorer(model), random.Random(3)
    for word in [*DISGUISED, *("".join(rng.choices("stupido011!*$", k=rng.randrange(2, 8))) for _ in range(200))]:
        best, scores = every_reading(word, model)
        assert scores[restorer.word(word)] == pytest.approx(best, abs=1e-3), word


def test_very_long_words_take_time_in_proportion(make_docs):
    restorer = Restorer(character_model(make_docs([(i, t) for i, t, _ in corpus(100)])))
    word = "1d10tst*pid" * 20_000
    start = time.monotonic()
    read = restorer.word(word)
    assert time.monotonic() - start < 30
    assert read[:4000] == restorer.word(word[:5500])[:4000]


def test_files_do_not_change_scores(make_docs, labels):
    docs = make_docs([(i, t) for i, t, _ in corpus()])
    one, other = ({r["doc_id"]: r["toxicity"] for r in score_toxicity(d, labels).collect()}
                  for d in (docs.coalesce(1), docs.orderBy(F.rand(3)).repartition(5)))
    assert one == other


def test_held_out_accuracy(make_docs, labels):
    rows = corpus()
    hidden = [(1000 + i, f"ander hation {w} restis", None) for i, w in enumerate(DISGUISED)]
    scores = {r["doc_id"]: r["toxicity"] for r in score_toxicity(
        make_docs([(i, t) for i, t, _ in rows] + [(i, t) for i, t, _ in hidden]), labels).collect()}
    unseen = [(i, y) for i, _, y in rows if zlib.crc32(str(i).encode()) % 4 == 2]
    assert np.mean([(scores[i] >= 0.3) == bool(y) for i, y in unseen]) > 0.98
    assert all(scores[i] >= 0.3 for i, _, _ in hidden)


def test_insults_of_three_letters_count():
    # Invented prose; "git" is the only insult in it.
    rng = random.Random(5)
    texts = [" ".join(prose(rng) + ["git"] * (i % 3 == 0)) for i in range(300)]
    classifier = Classifier(texts, [int(i % 3 == 0) for i in range(300)])
    assert classifier.score("ander hation git restis") >= 0.3 > classifier.score("ander hation restis")


def test_odd_rows(make_docs, labels):
    docs = make_docs([(1, None), (1, ""), (None, "a" * 5000), (2, "1" * 5000 + "a1a")]).withColumn("toxic", F.lit("x"))
    rows = score_toxicity(docs, labels, docs.columns).collect()
    assert len(rows) == 4 and all(0 <= r["toxicity"] <= 1 for r in rows)
    assert score_toxicity(docs.limit(0), labels).count() == 0
    assert score_toxicity(docs, labels.limit(0)).count() == 4
