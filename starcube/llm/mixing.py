"""Mixing sources to target weights by balanced sampling (the cube method).

Every document of a source has the same inclusion probability, the source's
target over its size.  Whole copies are certain; the fractional rest is
decided by the cube method: probabilities move at random along directions
that keep both the expected number of tokens and of documents, until each has
reached 0 or 1.  Documents run in blocks; each block leaves at most two
undecided, which meet again in new blocks, until a source has one block.
There the last two and a few documents of all sizes that were kept open are
decided together, by the choice that best meets the token total (the landing).
"""

from __future__ import annotations

import math
import random

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcube.llm.tables import stored

WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3
BLOCK_DOCS = 2_048
LANDING_DOCS = 10
# Words are runs of anything but the ASCII space characters.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target`` to one row per ``source`` with its ``source_size``.

    Sources in code point order, null last, take the weights in turn.  The
    targets share the total of all sizes by weight.  None exceeds
    ``max_repeats`` times its source's size; what is cut off goes to the
    others by weight.  Both windows run over the sources, not the documents.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    weighted = (sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn.cast("int")))
                .withColumn("full", F.col("source_size") * max_repeats))
    # Sources reach their limit in the order of limit over weight.  The level
    # is the target per weight if exactly the sources before this one did.
    by_limit = Window.orderBy(F.col("full") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = (by_limit.rowsBetween(Window.unboundedPreceding, -1),
                     by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("full").over(before), F.lit(0)))
             / F.sum("weight").over(after))
    leveled = weighted.withColumn("level", level).withColumn("limited", F.col("full") <= F.col("level") * F.col("weight"))
    common = F.min(F.when(~F.col("limited"), F.struct(F.col("full") / F.col("weight"), "level"))).over(everything)["level"]
    target = F.when(F.col("limited"), F.col("full").cast("double")).otherwise(common * F.col("weight"))
    return leveled.withColumn("target", target).drop("weight", "full", "level", "limited")


def flight(sizes: list[int], chances: list[float], chance: random.Random) -> list[float]:
    """Move ``chances`` along the null space of (documents, tokens) until two or fewer are open."""
    chances, open_ = list(chances), []
    waiting = iter([i for i, p in enumerate(chances) if 0 < p < 1])
    left = sum(0 < p < 1 for p in chances)
    while left > 2:
        while len(open_) < 3:
            open_.append(next(waiting))
        a, b, c = (sizes[i] for i in open_)
        move = (b - c, c - a, a - b) if (a, b) != (b, c) else (1, -1, 0)
        up = min((1 - chances[i]) / m if m > 0 else -chances[i] / m for i, m in zip(open_, move) if m)
        down = min(chances[i] / m if m > 0 else (chances[i] - 1) / m for i, m in zip(open_, move) if m)
        step = up if chance.random() * (up + down) < down else -down
        for i, m in zip(open_, move):
            p = chances[i] + step * m
            chances[i] = 0.0 if p < 1e-9 else 1.0 if p > 1 - 1e-9 else p
        left -= sum(chances[i] in (0.0, 1.0) for i in open_)
        open_ = [i for i in open_ if 0 < chances[i] < 1]
    return chances


def landing(sizes: list[int], chances: list[float], open_: list[int]) -> list[float]:
    """Decide the ``open_`` chances so that tokens, then documents, stay nearest to their expectation."""
    choices = (np.arange(2 ** len(open_))[:, None] >> np.arange(len(open_))) & 1
    size, chance = np.array([sizes[i] for i in open_], float), np.array([chances[i] for i in open_])
    tokens, docs = np.abs(choices @ size - size @ chance), np.abs(choices.sum(1) - chance.sum())
    chances = list(chances)
    for i, x in zip(open_, choices[np.lexsort((docs, np.round(tokens)))[0]]):
        chances[i] = float(x)
    return chances


def _decide(seed: int):
    def decide(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        # Long documents first: they are decided while there are others to make up for them.
        block = block.sort_values(["size", "order"], ascending=[False, True], ignore_index=True)
        sizes, chances = block["size"].tolist(), block["chance"].tolist()
        kept_open: set[int] = set()
        if int(block["blocks"].iat[0]) == 1:
            undecided = [i for i, p in enumerate(chances) if 0 < p < 1]
            spread = np.linspace(0, len(undecided) - 1, LANDING_DOCS + 2)[1:-1]
            kept_open = {undecided[int(k)] for k in spread} if undecided else set()
        flown = flight(sizes, [round(p) if i in kept_open else p for i, p in enumerate(chances)],
                       random.Random(f"{seed}:{block['order'].iat[0]}"))
        if int(block["blocks"].iat[0]) == 1:
            flown = [p if i in kept_open else q for i, (p, q) in enumerate(zip(chances, flown))]
            flown = landing(sizes, flown, [i for i, p in enumerate(flown) if 0 < p < 1])
        block["chance"] = [float(p) for p in flown]
        return block
    return decide


def draw_copies(units: DataFrame, seed: int = 0, block_docs: int = BLOCK_DOCS) -> DataFrame:
    """Add ``copies``, how often each row is taken, to rows of ``source``, ``size``, ``source_size``,
    ``source_docs`` and ``target``.  The same rows and seed give the same copies."""
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    whole = F.floor(F.round(rate, 12))
    names = units.columns
    state = (units.withColumn("whole", whole.cast("int"))
             .withColumn("chance", F.greatest(F.lit(0.0), F.round(rate - whole, 12)))
             .withColumn("order", F.xxhash64(*[F.col(c) for c in names], F.lit(seed)))
             .withColumn("blocks", F.ceil(F.col("source_docs") / block_docs).cast("int")))
    most = (units.agg(F.max("source_docs")).first()[0] or 0)
    blocks, decided = math.ceil(most / block_docs), []
    schema = state.schema
    while True:
        block = F.pmod(F.xxhash64("order", "blocks"), F.col("blocks"))
        state = stored(state.groupBy("source", block.alias("block")).applyInPandas(_decide(seed), schema), "mix")
        if blocks <= 1:
            decided.append(state)
            break
        is_open = (F.col("chance") > 0) & (F.col("chance") < 1)
        decided.append(state.where(~is_open))
        state = state.where(is_open).withColumn("blocks", F.ceil(F.col("blocks") * 2 / block_docs).cast("int"))
        blocks = math.ceil(blocks * 2 / block_docs)
    out = decided[0]
    for more in decided[1:]:
        out = out.unionByName(more)
    return out.select(*names, (F.col("whole") + F.col("chance").cast("int")).alias("copies"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS,
                seed: int = 0) -> DataFrame:
    """How often to take each document so that the sources reach their target shares.

    Returns ``doc_id``, ``source``, ``size`` (words of the text; null: 0),
    ``source_size``, ``target`` (its source's), ``copies`` and ``taken`` (words
    taken, repeats counted).  Rows that share ``doc_id`` and ``source`` are
    one document, with the sum of their sizes.  Documents without words get
    copies like any other; a source without words gets none.  An empty table
    gives no rows.
    """
    sizes = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    units = stored(sizes.groupBy("doc_id", "source").agg(F.sum("size").alias("size")), "mix-sizes")
    by_source = units.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_docs"))
    targets = stored(source_targets(by_source, weights, max_repeats).withColumnRenamed("source", "name"), "mix-targets")
    drawn = draw_copies(units.join(targets, F.col("source").eqNullSafe(F.col("name"))).drop("name"), seed)
    return drawn.withColumn("taken", F.col("copies") * F.col("size")).drop("source_docs")


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS,
                    seed: int = 0) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it; columns as in ``docs``."""
    copies = mix_sources(docs, weights, max_repeats, seed).select(
        F.col("doc_id").alias("_id"), F.col("source").alias("_source"), "copies").where("copies > 0")
    rows = docs.select(F.struct("*").alias("_row"))
    matched = rows.join(copies, F.col("_row.doc_id").eqNullSafe(F.col("_id"))
                        & F.col("_row.source").eqNullSafe(F.col("_source")))
    return matched.select("_row", F.explode(F.sequence(F.lit(1), "copies"))).select("_row.*")
