"""Toxicity scores of restored text.

Insults are often disguised: ``1d10t``, ``s.t.u.p.i.d``, ``looooser``.  The
disguise is treated as a noisy channel.  Every way to read a suspicious span
is a path through a lattice of characters (a symbol may stand for a letter,
a separator or a repeated letter may be dropped), and the Viterbi path under
a character language model of the whole corpus is the restored word.

Many ordinary words could be a disguise (``all``, ``well-known``, ``3rd``), so a
text is scored by its plain and its restored words together: by the beginnings
of words that labelled toxic documents hold and clean ones do not.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Letters that a symbol commonly stands for.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "*": "aeiou",
}
SUBSTITUTED, DROPPED_SYMBOL, DROPPED_REPEAT, DROPPED_PUNCTUATION = -1.0, -12.0, -1.0, -0.1

# The language model knows the small letters up to U+017F; all else ends a word.
SYMBOLS = 128
_letters = [c for c in map(chr, range(0x180)) if c.isalpha() and c == c.lower()]
INDEX = np.zeros(0x180, np.int64)
INDEX[[ord(c) for c in _letters]] = np.arange(1, len(_letters) + 1)
_NUMBER = {c: int(INDEX[ord(c)]) for c in _letters}

_WORD = re.compile(r"[^\W\d_]+")
_REPEATED = re.compile(r"(.)\1+")
# What a word may be written with: letters, digits and symbols that stand for letters.
_PART = re.compile(r"(?:[^\W_]|[@$!|+€*])+")
# A doubled letter, a digit or symbol beside a letter, a separator inside, or @ before what can only be letters.
_DISGUISED = re.compile(r"([^\W\d_])\1|[^\W\d_][\d@$!|+€*]|[\d@$!|+€*][^\W\d_]|[^\W\d_][\W_]+[^\W_]|[^\W_][\W_]+[^\W\d_]|@[\d$]")
_SPACED = re.compile(r"(?<![^\W_])(?:[^\W_]|[@$!|+€])(?:[ ._*-](?:[^\W_]|[@$!|+€*])){2,}(?![^\W_])")

MAX_LABELLED = 12_000
SHORTEST, LONGEST = 4, 7
# After so many characters of a word, what all its paths have in common is settled.
SETTLED = 256


def trigram_counts(text: str) -> np.ndarray:
    """The trigram numbers of the lower-cased text's letters, words apart."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    symbols = np.concatenate(([0, 0], INDEX[np.where(codes < 0x180, codes, 0)], [0]))
    numbers = (symbols[:-2] * SYMBOLS + symbols[1:-1]) * SYMBOLS + symbols[2:]
    return numbers[(symbols[1:-1] > 0) | (symbols[2:] > 0)]


def character_model(docs: DataFrame) -> np.ndarray:
    """Log probability of each letter after the two before it, over all texts.

    The table has a fixed size, whatever the corpus holds.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SYMBOLS**3, np.int64)
        for b in batches:
            for start in range(0, len(b), 256):
                text = "\n".join(t for t in b["text"][start:start + 256].to_pylist() if t)
                total += np.bincount(trigram_counts(text), minlength=SYMBOLS**3)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["trigram", "n"])

    found = (docs.select("text").mapInArrow(count, "trigram long, n long")
             .groupBy("trigram").agg(F.sum("n").alias("n")).toPandas())
    counts = np.full(SYMBOLS**3, 0.05)
    counts[found["trigram"].to_numpy(np.int64)] += found["n"].to_numpy(np.float64)
    counts = counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS)
    return np.log(counts / counts.sum(axis=2, keepdims=True)).astype(np.float32)


class Restorer:
    """Restores disguised words under a character language model."""

    def __init__(self, model: np.ndarray):
        self.model = memoryview(np.ascontiguousarray(model).ravel())  # quicker to look up one by one
        self.word = lru_cache(maxsize=100_000)(self._decode)
        self.span = lru_cache(maxsize=100_000)(lambda span: self._joined(span) if _DISGUISED.search(span) else span)

    def _decode(self, span: str) -> str:
        """The likeliest reading of one disguised word."""
        model = self.model
        paths = {0: (0.0, "")}  # by the trigram number of the last two letters
        settled = []
        opening, closing = len(span) - len(span.lstrip(span[:1])), len(span.rstrip("!*"))
        for i, char in enumerate(span):
            if char in LOOKALIKES:
                readings = [(c, _NUMBER[c], SUBSTITUTED) for c in LOOKALIKES[char]]
                # After the word, ! and * are most often punctuation.
                readings.append(("", 0, DROPPED_SYMBOL if i < closing else DROPPED_PUNCTUATION))
                if 0 < i < opening:  # words hardly begin with a doubled letter
                    readings.append(("", 0, DROPPED_REPEAT))
            else:
                # A letter that the model does not know is its own reading, too.
                readings = [(char, _NUMBER.get(char, 0), 0.0)]
                if i and span[i - 1] == char:
                    readings.append(("", 0, DROPPED_REPEAT))
            following: dict[int, tuple[float, str]] = {}
            for last, (score, text) in paths.items():
                for letter, index, cost in readings:
                    state, total = last, score + cost
                    if letter:
                        state = (last + index) % SYMBOLS**2 * SYMBOLS
                        total += model[last + index]
                    if state not in following or total > following[state][0]:
                        following[state] = (total, text + letter)
            paths = following
            if i % SETTLED == SETTLED - 1:
                shared = commonprefix([text for _, text in paths.values()])
                settled.append(shared)
                paths = {last: (score, text[len(shared):]) for last, (score, text) in paths.items()}
        settled.append(max((score + model[last], text) for last, (score, text) in paths.items())[1])
        return "".join(settled)

    def _joined(self, span: str) -> str:
        """The readings of a span without spaces: of its parts, and of neighbouring parts as one word."""
        parts, found = _PART.findall(span), []
        for i in range(len(parts)):
            word = ""
            for part in parts[i:i + 2 * LONGEST]:
                word += part
                found.append(self.word(word) if _DISGUISED.search(word) else word)
                if len(word) >= 2 * LONGEST:  # later parts do not change how the word begins
                    break
        return " ".join(found)

    def text(self, text: str) -> str:
        """The lower-cased text with its disguised words restored."""
        text = _SPACED.sub(self._spaced, text.lower())
        spans = text.split()
        restored = list(map(self.span, spans))
        return text if restored == spans else " ".join(restored)

    def _spaced(self, found: re.Match) -> str:
        """Every second character is a separator.  Numbers in a row are left as they are."""
        word = found[0][::2]
        return self.word(word) if sum(map(str.isalpha, word)) > 1 else found[0]

    def readings(self, text: str) -> str:
        """The lower-cased text, and the words that only its restored form has."""
        plain = text.lower()
        restored = set(map(self.span, set(_SPACED.sub(self._spaced, plain).split())))
        return f"{plain}\n{' '.join(restored.difference(plain.split()))}"


def beginnings(word: str) -> list[str]:
    """What a word is known by: its first letters, and itself (marked by a closing space)."""
    return [word[:n] for n in range(SHORTEST, min(len(word), LONGEST) + 1)] + [f"{word} "]


def learn_cues(texts: list[str], labels: list[int]) -> dict[str, float]:
    """Beginnings of words that mark toxic texts, with their weights.

    A cue occurs in at least three toxic texts, and far more of the toxic
    texts' distinct words begin with it than chance allows, given how many
    candidates there are.
    """
    in_texts, toxic, clean = Counter(), Counter(), Counter()
    for text, label in dict(zip(texts, labels)).items():  # equal texts count once
        words = set(_WORD.findall(text))
        (toxic if label else clean).update(words)
        if label:
            in_texts.update({b for w in words for b in beginnings(w)})
    candidates = {b for b, n in in_texts.items() if n >= 3}
    heads = {b[:SHORTEST] for b in candidates}
    in_toxic, in_clean = Counter(), Counter()
    for side, found in ((toxic, in_toxic), (clean, in_clean)):
        for word, n in side.items():
            if f"{word} "[:SHORTEST] in heads:
                found.update({b: n for b in beginnings(word) if b in candidates})
    toxic_words, clean_words = toxic.total() + 1, clean.total() + 1
    share = toxic_words / (toxic_words + clean_words)
    least = 2 * math.log(len(in_texts) + 1) + 2
    cues = {}
    for cue in candidates:
        n, m = in_toxic[cue], in_clean[cue]
        surprise = 2 * (n * math.log(n / ((n + m) * share)) + (m and m * math.log(m / ((n + m) * (1 - share)))))
        weight = math.log((n + 0.5) / toxic_words) - math.log((m + 0.5) / clean_words)
        if weight > 1 and surprise >= least:
            cues[cue] = weight
    return cues


def evidence(text: str, cues: dict[str, float], heads: frozenset[str]) -> list[float]:
    """What speaks for toxicity in the readings of a text: 1, the sum of its distinct words' best cues,
    the strongest of them, their share of the words, and the text's length on a log scale.

    Words that differ only in repeated letters may be readings of one word and count once.
    """
    words = set(_WORD.findall(text))
    found: dict[str, float] = {}
    for word in words:
        if f"{word} "[:SHORTEST] in heads:
            single = _REPEATED.sub(r"\1", word)
            found[single] = max(found.get(single, 0.0), *(cues.get(b, 0.0) for b in beginnings(word)))
    total = min(sum(found.values()), 30.0)
    return [1.0, total, max(found.values(), default=0.0), 10 * total / (len(words) + 10), math.log1p(len(words)) * bool(total)]


class Classifier:
    """A logistic model of the evidence in a text."""

    def __init__(self, texts: list[str], labels: list[int]):
        # The weights are fitted to texts that the cues were not learned from.
        half = learn_cues(texts[::2], labels[::2])
        heads = frozenset(c[:SHORTEST] for c in half)
        x = np.array([evidence(t, half, heads) for t in texts[1::2]]).reshape(-1, 5)
        self.weights = self._fit(x, np.array(labels[1::2], float))
        self.cues = learn_cues(texts, labels)
        self.heads = frozenset(c[:SHORTEST] for c in self.cues)

    @staticmethod
    def _fit(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Newton steps, drawn towards the plain sum of the cues where there are few labels."""
        start = np.array([-3.0, 1.0, 0.0, 0.0, 0.0])

        def loss(w: np.ndarray) -> float:
            return float(np.logaddexp(0, x @ w).sum() - y @ (x @ w) + ((w - start) ** 2).sum() / 2)

        weights = start.copy()
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
            slope = x.T @ (y - p) - (weights - start)
            step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(5), slope)
            while loss(weights + step) > loss(weights) and np.abs(step).max() > 1e-9:
                step /= 2
            weights += step
            if np.abs(step).max() < 1e-6:
                break
        return weights

    def score(self, text: str) -> float:
        """Probability that a text with these readings is toxic."""
        total = float(np.dot(self.weights, evidence(text, self.cues, self.heads)))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, total))))


def held_out(doc_id) -> "F.Column":
    """Whether a document's label may not be learned from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def score_toxicity(docs: DataFrame, labels: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Add ``toxicity`` (0 to 1) to ``columns`` of every row of ``docs``, by default ``doc_id``.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1).  The classifier learns
    from at most ``MAX_LABELLED`` labelled documents that are not held out;
    the language model counts all texts.  A null or empty text gets the score
    of a text without cues, and so does every text if no label is 1.
    """
    columns = columns or ["doc_id"]
    model = docs.sparkSession.sparkContext.broadcast(character_model(docs))
    known = (labels.where(F.col("toxic").isin(0, 1) & ~held_out("doc_id")).select(F.col("doc_id").alias("_id"), "toxic")
             .orderBy(F.xxhash64("_id")).limit(MAX_LABELLED))

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = Restorer(model.value)
        for b in batches:
            words = [" ".join(sorted(set(_WORD.findall(restorer.readings(t or ""))))) for t in b["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([b["order"], pa.array(words, pa.string()), b["toxic"]],
                                             names=["order", "text", "toxic"])

    # Of at most MAX_LABELLED rows the distinct words are gathered, in an order that files do not change.
    sample = (docs.select("doc_id", "text").join(F.broadcast(known), F.col("doc_id") == F.col("_id"))
              .select(F.xxhash64("_id").alias("order"), "text", F.col("toxic").cast("int").alias("toxic"))
              .mapInArrow(restore, "order long, text string, toxic int").toPandas().sort_values(["order", "text"]))
    learned = docs.sparkSession.sparkContext.broadcast(Classifier(sample["text"].tolist(), sample["toxic"].tolist()))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = Restorer(model.value)
        for b in batches:
            scores = [learned.value.score(restorer.readings(t or "")) for t in b["_text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([b["_row"], pa.array(scores, pa.float64())], names=["_row", "_score"])

    rows = docs.select(F.struct(*columns).alias("_row"), F.col("text").alias("_text"))
    scored = rows.mapInArrow(score, f"_row {rows.schema['_row'].dataType.simpleString()}, _score double")
    return scored.select("_row.*", F.col("_score").alias("toxicity"))
