"""A Merkle tree over a dataset, and the versions of it that changed rows would give.

The leaves of each group stand in a fixed order.  They are cut into aligned
blocks of 1,024, so every block is a whole subtree that one small task can
build; the blocks' tops are the leaves of the next, much smaller, layer.

The tree is persistent.  Putting another leaf in place of one copies only that
leaf's ancestors, and every other node is shared with the original: inside
a block from the block's own tree, above it from the ancestors' siblings that
the upper layers hand down to the block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcube.llm.tables import stored
from starcube.operators.keys import dense_ids

BLOCK_LEVELS = 10

# A node of a layer: its tree, its place, the tree's number of nodes in this layer, its digest.
_NODE = "tree long, at long, size long, digest string"
# What lies above a node: its own and its ancestors' siblings by side, one pair
# per level with an empty string where there is none, and the two roots.
_PATH = "tree long, at long, left array<string>, right array<string>, subroot string, root string"


def row_digest(*values: Column) -> Column:
    """SHA-256 of values with their lengths in bytes, so that no two rows are written alike; null is ``-``."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def parent(left: str, right: str) -> str:
    """The node above two neighbours, or above a last one alone."""
    return sha256((left + right).encode()).hexdigest()


class BlockTree:
    """The nodes above one block's leaves, level by level."""

    def __init__(self, block: pa.Table, block_levels: int):
        self.leaves = block.sort_by("at")
        self.levels = [self.leaves["digest"].to_pylist()]
        size = self.leaves["size"][0].as_py()
        for level in range(block_levels):
            if size <= 2**level:  # one node is left of the whole tree
                break
            below = self.levels[-1]
            self.levels.append([parent(below[i], below[i + 1] if i + 1 < len(below) else "")
                                for i in range(0, len(below), 2)])

    def paths(self, above: pa.Table) -> list[tuple[list[str], list[str]]]:
        """The siblings of every leaf and of its ancestors up to the root; ``above`` continues the block's top."""
        upper, found = above.to_pylist()[0], []
        for at in range(len(self.leaves)):
            left, right = [], []
            for nodes in self.levels[:-1]:
                left.append(nodes[at - 1] if at % 2 else "")
                right.append(nodes[at + 1] if at % 2 == 0 and at + 1 < len(nodes) else "")
                at //= 2
            found.append((left + upper["left"], right + upper["right"]))
        return found


def version(leaf: str, left: list[str], right: list[str]) -> list[str]:
    """The nodes that replacing one leaf copies, from the leaf to the root; all others are shared."""
    copied = [leaf]
    for a, b in zip(left, right):
        copied.append(parent(a + copied[-1], b))
    return copied


def _lists(values: Iterable[list[str]]) -> pa.Array:
    return pa.array(values, pa.list_(pa.string()))


def _same(column: pa.ChunkedArray, n: int) -> pa.Array:
    """The only value of ``column``, ``n`` times."""
    return pa.array([column[0].as_py()] * n, pa.string())


def _with_above(nodes: DataFrame, above: DataFrame, block_levels: int):
    """Each aligned block of ``nodes`` with the one row of ``above`` that continues it."""
    return nodes.groupBy("tree", F.shiftright("at", block_levels).alias("block")).cogroup(above.groupBy("tree", "at"))


def _above(nodes: DataFrame, block_levels: int, finish: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What lies above every aligned block of ``nodes``; ``finish`` gives it for the tops of whole trees."""
    def top(block: pa.Table) -> pa.Table:
        tree = BlockTree(block, block_levels)
        return pa.table({"tree": tree.leaves["tree"][:1], "at": [tree.leaves["at"][0].as_py() >> block_levels],
                         "size": [-(-tree.leaves["size"][0].as_py() >> block_levels)], "digest": tree.levels[-1]})

    def hand_down(block: pa.Table, above: pa.Table) -> pa.Table:
        tree = BlockTree(block, block_levels)
        left, right = zip(*tree.paths(above))
        return pa.table({"tree": tree.leaves["tree"], "at": tree.leaves["at"], "left": _lists(left), "right": _lists(right),
                         "subroot": _same(above["subroot"], len(left)), "root": _same(above["root"], len(left))})

    blocks = nodes.select("tree", "at", "size", "digest").groupBy("tree", F.shiftright("at", block_levels))
    tops = stored(blocks.applyInArrow(top, _NODE), "manifest-layer")
    if tops.where("size > 1").isEmpty():
        return finish(tops)
    upper = _above(tops, block_levels, finish)
    return stored(_with_above(tops, upper, block_levels).applyInArrow(hand_down, _PATH), "manifest-paths")


def _above_groups(subroots: DataFrame, block_levels: int) -> DataFrame:
    """What lies above the groups' own roots: the tree over all of them."""
    def last(root: DataFrame) -> DataFrame:
        none = F.array().cast("array<string>")
        return root.select("tree", "at", none.alias("left"), none.alias("right"),
                           F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"))

    def place(block: pa.Table, above: pa.Table) -> pa.Table:
        tree = BlockTree(block, block_levels)
        left, right = zip(*tree.paths(above))
        return pa.table({"tree": tree.leaves["at"], "at": [0] * len(left), "left": _lists(left), "right": _lists(right),
                         "subroot": tree.leaves["digest"], "root": _same(above["root"], len(left))})

    nodes = subroots.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("at"),
                            F.lit(subroots.count()).cast("long").alias("size"), "digest")
    return stored(_with_above(nodes, _above(nodes, block_levels, last), block_levels).applyInArrow(place, _PATH),
                  "manifest-roots")


def audit(leaves: DataFrame, group: str = "lang", key: str = "doc_id", block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """The Merkle tree over ``leaves``, and for each row the root that its received form gives.

    ``leaves`` has ``key``, ``group``, ``leaf`` (digest when the manifest was
    made) and ``received`` (digest now).  Leaves stand by ``key`` within their
    group.  Two neighbours have one parent, a last one alone too, until one
    node is left, the group's ``subroot``.  The subroots, by group, give the
    ``root`` in the same way.  Returns ``key``, ``leaf``, ``subroot``, ``root``,
    ``proof`` (the siblings on the way to the root) and ``folded_root``, the
    root of the version in which only this row is replaced by its received form.

    A null group comes first and is a group of its own, null keys come last,
    and rows that repeat a key stand by their digests.
    """
    placed = dense_ids(leaves.select(F.col(key).alias("key"), F.col(group).alias("group"), "leaf", "received"),
                       "place", [F.col("group").isNotNull(), F.col("group"), F.col("key"), F.col("leaf"), F.col("received")])
    groups = stored(placed.groupBy("group").agg(F.min("place").alias("first"), F.count("*").alias("size")), "manifest-groups")
    trees = stored(dense_ids(groups, "tree", ["first"], start=0), "manifest-trees").withColumnRenamed("group", "_group")
    nodes = stored(placed.join(trees, F.col("group").eqNullSafe(F.col("_group"))).select(
        "tree", (F.col("place") - F.col("first")).alias("at"), "size", F.col("leaf").alias("digest"), "received", "key"),
        "manifest-leaves")

    def versions(block: pa.Table, above: pa.Table) -> pa.Table:
        tree = BlockTree(block, block_levels)
        paths = tree.paths(above)
        roots = [version(leaf, *path)[-1] for leaf, path in zip(tree.leaves["received"].to_pylist(), paths)]
        proofs = [[a or b for a, b in zip(*path) if a or b] for path in paths]
        return pa.table({key: tree.leaves["key"], "leaf": tree.leaves["digest"], "subroot": _same(above["subroot"], len(roots)),
                         "root": _same(above["root"], len(roots)), "proof": _lists(proofs),
                         "folded_root": roots})

    above = _above(nodes, block_levels, lambda subroots: _above_groups(subroots, block_levels))
    key_type = leaves.schema[key].dataType.simpleString()
    return _with_above(nodes, above, block_levels).applyInArrow(
        versions, f"{key} {key_type}, leaf string, subroot string, root string, proof array<string>, folded_root string")
