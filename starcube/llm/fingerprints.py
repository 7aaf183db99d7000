"""Bottom-k sketches of word shingles, as document fingerprints.

A sketch holds the k smallest hashes of a text's distinct shingles.  The
sketch of several parts together is the k smallest of their sketches' hashes,
so sketches can be merged.  Two sketches estimate how alike their texts are,
how much of one the other contains, and how many distinct shingles each has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Words are separated by the ASCII space characters.
SPACE = r"[\x20\x09-\x0D]+"
SHINGLE_WORDS = 5
SKETCH_SIZE = 256
HASHES = 2.0**64


def sketch(text: Column, k: int = SKETCH_SIZE, words: int = SHINGLE_WORDS) -> Column:
    """The bottom-k sketch of ``text``: ascending 64-bit hashes.

    A text of fewer words than a shingle is one shingle; one without words
    (null included) has an empty sketch.
    """
    found = F.filter(F.split(F.coalesce(text, F.lit("")), SPACE), lambda w: w != "")

    def shingles(h: Column) -> Column:
        several = F.transform(F.sequence(F.lit(0), F.size(h) - words),
                              lambda i: F.xxhash64(*[F.get(h, i + j) for j in range(words)]))
        one = F.filter(F.array(F.xxhash64(h)), lambda _: F.size(h) > 0)
        return F.when(F.size(h) >= words, several).otherwise(one)

    # As a lambda's variable, the array of word hashes is made only once.
    hashed = F.array(F.transform(found, lambda w: F.xxhash64(w)))
    return F.slice(F.array_sort(F.array_distinct(F.get(F.transform(hashed, shingles), F.lit(0)))), 1, k)


def merged(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """The sketch of two parts' shingles together."""
    return F.slice(F.array_sort(F.array_union(a, b)), 1, k)


def resemblance(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated share of common shingles among all shingles of both texts; 1 for two empty texts."""
    both = merged(a, b, k)
    common = F.size(F.array_intersect(both, F.array_intersect(a, b)))
    return F.when(F.size(both) == 0, F.lit(1.0)).otherwise(common / F.size(both))


def distinct_shingles(a: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``k``."""
    share = (F.element_at(a, -1).cast("double") + HASHES / 2) / HASHES
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / share)


def containment(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated share of the shingles of ``a`` that ``b`` holds; 1 if ``a`` is empty."""
    common = resemblance(a, b, k) * distinct_shingles(merged(a, b, k), k)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), common / distinct_shingles(a, k)))


def as_text(a: Column) -> Column:
    """A sketch as a string: 16 hexadecimal digits per hash."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), 16, "0")), "")


def _longs(values: list[int]) -> Column:
    return F.expr(f"cast(array({', '.join(map(str, values))}) as array<long>)")


def with_next(docs: DataFrame, blocks: int, k: int = SKETCH_SIZE) -> DataFrame:
    """Add each text's ``sketch``, and ``next_text`` and ``next_sketch`` of the next row by descending ``doc_id``.

    After the last row comes the first.  ``docs`` has ``doc_id`` and ``text``.
    The ids are cut into ``blocks`` ranges of about equal size.  Each range
    also gets a copy of the row that follows its last one, so that every row
    finds its successor in its range.
    Equal ids follow each other in order of their text; null ids come last.
    """
    order = [F.col("doc_id").desc_nulls_last(), F.col("text")]
    steps = [i / blocks for i in range(1, blocks)] or [0.5]
    bounds = docs.agg(F.percentile_approx("doc_id", steps, 20 * blocks)).first()[0] or []
    bounds = sorted(set(bounds))
    # Two levels keep the search for a row's range short when there are many.
    width = max(1, int(len(bounds) ** 0.5))
    groups = [bounds[i:i + width] for i in range(0, len(bounds), width)] or [[]]
    heads = _longs([g[0] for g in groups if g])
    lists = F.array(*map(_longs, groups))
    group = F.greatest(F.lit(1), F.size(F.filter(heads, lambda x: x <= F.col("doc_id"))))
    inside = F.size(F.filter(F.element_at(lists, group), lambda x: x <= F.col("doc_id")))
    ranged = docs.withColumn("block", (group - 1) * width + inside)
    # One row per range: its first id, and the range that comes before it.
    firsts = ranged.groupBy("block").agg(F.max("doc_id").alias("first_id")).orderBy(F.desc("block")).collect()
    before = {r["block"]: firsts[i - 1]["block"] for i, r in enumerate(firsts)}
    edges = docs.sparkSession.createDataFrame(
        [(r["block"], r["first_id"], before[r["block"]]) for r in firsts], "edge_block int, first_id long, before int")
    is_edge = (F.col("block") == F.col("edge_block")) & F.col("doc_id").eqNullSafe(F.col("first_id"))
    copies = F.when(F.col("before").isNotNull(), F.array(
        F.struct(F.col("block"), F.lit(False).alias("is_copy")),
        F.struct(F.col("before").alias("block"), F.lit(True).alias("is_copy"))))
    placed = (ranged.join(F.broadcast(edges), is_edge, "left")
              .select("doc_id", "text", F.explode(F.coalesce(copies, F.array(
                  F.struct(F.col("block"), F.lit(False).alias("is_copy"))))).alias("at"))
              .select("doc_id", "text", "at.*"))
    # A copy follows all rows of the range, also where it is the first row of all.
    following = Window.partitionBy("block").orderBy("is_copy", *order)
    return (placed.repartition("block").withColumn("sketch", sketch(F.col("text"), k))
            .withColumn("next_text", F.lead("text").over(following))
            .withColumn("next_sketch", F.lead("sketch").over(following)).where(~F.col("is_copy")))


def edited_text(text: Column, next_text: Column) -> Column:
    """``text`` with its last third replaced by the start of ``next_text``."""
    n = F.length(text)
    third = F.floor(n / 3).cast("int")
    return F.concat(F.left(text, n - third), F.left(next_text, third))


def fingerprint_edits(docs: DataFrame, k: int = SKETCH_SIZE) -> DataFrame:
    """Fingerprints of every text and of an edited version of it, and how alike they are.

    The edited text has the last third of its characters replaced by the start
    of the next document's text, by descending ``doc_id``; the first follows
    the last.  Returns ``doc_id``, ``n_chars``, ``edited_sha256``,
    ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and ``near_next``
    (resemblance to the edited and to the next text).  A null text counts as
    an empty one.  Every row is fingerprinted, also one that repeats an id.
    """
    spark = docs.sparkSession
    blocks = 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    edited = (with_next(rows, blocks, k).withColumn("edited", edited_text(F.col("text"), F.col("next_text")))
              .withColumn("edited_sketch", sketch(F.col("edited"), k)))
    return edited.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("sketch")).alias("fingerprint"), as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
        resemblance(F.col("sketch"), F.col("edited_sketch"), k).alias("near_edited"),
        resemblance(F.col("sketch"), F.col("next_sketch"), k).alias("near_next"))
