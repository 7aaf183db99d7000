"""Near-duplicate vectors by p-stable hashing for Euclidean distance.

Normalised vectors are projected on random normal directions, and the
quantised projections are the key of a bucket; several independent tables of
keys make it all but certain that two close vectors share a bucket.  Within a
bucket every cosine is computed exactly, block against block, and a task
returns counts and one link per vector, never the pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcube.llm.components import connected_components
from starcube.llm.tables import stored

THRESHOLD = 0.98
# Vectors at cosine 0.98 are 0.2 apart and agree in one quantised projection
# with probability 0.92, hence in at least one of the tables with 0.999.
WIDTH = 2.0
PROJECTIONS = 16
TABLES = 24
BLOCK_VECTORS = 512


def bucket_keys(vectors: np.ndarray, seed: int = 0) -> np.ndarray:
    """One 64-bit bucket key per row and table."""
    rng = np.random.default_rng([seed, vectors.shape[1]])
    directions = rng.standard_normal((vectors.shape[1], TABLES * PROJECTIONS))
    shifts = rng.uniform(0, WIDTH, TABLES * PROJECTIONS)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    steps = np.floor((unit @ directions + shifts) / WIDTH).astype(np.int64).reshape(len(vectors), TABLES, PROJECTIONS)
    factors = rng.integers(1, 2**62, PROJECTIONS) * 2 + 1
    return (steps * factors).sum(axis=2)


def _with_keys(batches):
    for batch in batches:
        keys = np.zeros((len(batch), TABLES), np.int64)
        sizes = batch["embedding"].map(len).to_numpy()
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            keys[rows] = bucket_keys(np.stack(batch["embedding"].to_numpy()[rows]).astype(np.float64))
        batch["keys"] = list(keys)
        yield batch


def _links(threshold: float):
    def links(block: pd.DataFrame) -> pd.DataFrame:
        """Links between the two sides of a pair of blocks (one side: within it)."""
        first = (block["side"] == block["side"].min()).to_numpy()
        within = bool(first.all())
        a, b = np.flatnonzero(first), np.flatnonzero(first if within else ~first)
        vectors = np.stack(block["embedding"].to_numpy()).astype(np.float64)
        norms = np.linalg.norm(vectors, axis=1)
        linked = (vectors[a] @ vectors[b].T) / (norms[a][:, None] * norms[b]) >= threshold
        if within:
            np.fill_diagonal(linked, False)
        i, j = np.nonzero(linked)
        i, j = a[i], b[j]
        ids, copies = block["vec_id"].to_numpy(), block["copies"].to_numpy()
        # Each pair counts in the first table in which it shares a bucket.
        keys, table = np.stack(block["keys"].to_numpy()), int(block["table"].iat[0])
        fresh = ~(keys[i, :table] == keys[j, :table]).any(axis=1)
        n = np.bincount(i[fresh], copies[j[fresh]], len(block))
        if not within:
            n += np.bincount(j[fresh], copies[i[fresh]], len(block))
        nearest = ids.copy()
        while True:  # the smallest id within reach, by the links of this pair of blocks
            low = nearest.copy()
            np.minimum.at(low, i, nearest[j])
            np.minimum.at(low, j, nearest[i])
            if (low == nearest).all():
                break
            nearest = low
        return pd.DataFrame({"vec_id": ids, "links": n.astype(np.int64), "near": nearest})[(n > 0) | (nearest != ids)]
    return links


def near_duplicate_vectors(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Groups of vectors of one label that a chain of close pairs connects.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``.  Vectors link if
    their labels are equal and their cosine, in double precision, is at least
    ``threshold``.  Returns per row ``vec_id``, ``n_links`` (other vectors
    linked directly), ``component_id`` (the smallest id within reach) and
    ``kept`` (whether that is its own).  A null label, a null, empty or zero
    vector and one with null or non-finite parts link with nothing.  Equal
    vectors are compared once and counted with their number; rows that repeat
    an id count as vectors of their own but share its component.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", "label")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    distinct = rows.where(usable).groupBy("label", "embedding").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    label_type = vectors.schema["label"].dataType.simpleString()
    vector_type = vectors.schema["embedding"].dataType.simpleString()
    schema = f"label {label_type}, embedding {vector_type}, vec_id long, copies long"
    hashed = stored(distinct.mapInPandas(_with_keys, f"{schema}, keys array<long>"), "vector-keys")
    # Buckets with one vector have nothing to compare.
    placed = hashed.select("vec_id", "label", F.posexplode("keys").alias("table", "key"))
    bucket = ["label", "table", "key"]
    shared = placed.groupBy(*bucket).agg(F.count("*").alias("n")).where("n > 1").withColumn(
        "blocks", F.ceil(F.col("n") / BLOCK_VECTORS).cast("int"))
    side = F.pmod(F.xxhash64("vec_id", "table"), F.col("blocks")).cast("int")
    sides = placed.join(shared, bucket).withColumn("side", side).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pairs = (sides.select("vec_id", *bucket, "side", F.least("side", "other").alias("low"),
                          F.greatest("side", "other").alias("high"))
             .join(hashed.select("vec_id", "embedding", "copies", "keys"), "vec_id"))
    found = stored(pairs.groupBy(*bucket, "low", "high").applyInPandas(
        _links(threshold), "vec_id long, links long, near long"), "vector-links")
    counts = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    components = connected_components(found.select(F.col("vec_id").alias("a"), F.col("near").alias("b")))
    classes = (hashed.select("vec_id", "label", "embedding", "copies").join(counts, "vec_id", "left")
               .join(components.withColumnRenamed("id", "vec_id"), "vec_id", "left")
               .select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "vec_id").alias("component_id")))
    member = rows.where(usable).join(classes, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = rows.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return member.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
