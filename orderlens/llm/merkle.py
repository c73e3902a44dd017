"""A Merkle manifest of a dataset: a digest over all rows, and for each row the proof that it belongs.

The rows of each group form a tree, and the groups' roots form one more tree above them.
Trees are built a block of nodes at a time. Every node of a block holds the siblings on its
way to the block's top. Joining nodes with the nodes above them doubles the distance that
they reach each time, until all hold their whole way to the root.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Levels of a tree in one block, which has at most two to this power nodes.
BLOCK_LEVELS = 10
#: A proof is a row of steps: on which side the sibling lies, and its 32 bytes.
ALONE, BEFORE, AFTER = b"\x00" + bytes(32), b"\x01", b"\x02"
STEP_BYTES = 33
#: Name of the tree above all groups; those of the groups begin with ``=``, or are ``-`` for null.
TOP_TREE = ""


def row_digest(*columns: str) -> Column:
    """SHA-256 of a row: each column's length in bytes and value, or ``-`` for null."""
    texts = [F.col(c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def climb(digests: list[str], levels: int) -> tuple[str, list[bytes]]:
    """The top of some neighbouring nodes after so many levels, and the steps of each to it."""
    ways = [bytearray() for _ in digests]
    for level in range(levels):
        steps = [(AFTER if k % 2 else BEFORE) + bytes.fromhex(digest) for k, digest in enumerate(digests)]
        for i, way in enumerate(ways):
            sibling = i >> level ^ 1
            way += steps[sibling] if sibling < len(steps) else ALONE
        digests = [sha256("".join(digests[k:k + 2]).encode()).hexdigest() for k in range(0, len(digests), 2)]
    return digests[0], [bytes(way) for way in ways]


def in_order(leaves: DataFrame, *order: str) -> DataFrame:
    """``leaves`` with each one's place ``at`` in its tree, from 0, and the tree's number of ``levels``.

    Rows are sorted in ranges. Only the number of rows of each tree in each range is
    needed to count on from one range to the next, so a large tree is no single task's work.
    """
    ranges = leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    placed = ranges.withColumn("place", F.monotonically_increasing_id()).withColumn("range", F.shiftright("place", 33)).checkpoint()
    counts = placed.groupBy("tree", "range").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("rows"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("rows").over(tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = counts.select("tree", "range", (before - F.col("first")).alias("shift"), (F.sum("rows").over(tree) - 1).alias("last"))
    levels = F.when(F.col("last") > 0, F.length(F.bin("last"))).otherwise(0)
    return placed.join(starts, ["tree", "range"]).withColumn("at", F.col("place") + F.col("shift")).withColumn("levels", levels).drop("place", "range", "shift", "last")


def _node(tree: Column | str, level: int, at: Column | int) -> Column:
    return F.struct(F.lit(tree).alias("tree"), F.lit(level).alias("level"), F.lit(at).cast("long").alias("at"))


def build(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All blocks of the trees: their lowest nodes, and those above, each with its way to the block's top.

    ``leaves`` has tree, at, levels and digest. ``above`` names the node that the top is in
    the next block; at a tree's root it is null, and ``top`` is the root.
    """
    payload = [f"`{f.name}` {f.dataType.simpleString()}" for f in leaves.schema if f.name not in ("at", "levels")]

    def run(block: pa.Table) -> pa.Table:
        block = block.sort_by("at")
        top, ways = climb(block["digest"].to_pylist(), min(BLOCK_LEVELS, block["levels"][0].as_py()))
        return block.append_column("way", pa.array(ways, pa.binary())).append_column("top", pa.array([top] * len(ways)))

    def blocks(nodes: DataFrame, columns: list[str], level: int) -> DataFrame:
        keyed = nodes.withColumn("block", F.shiftright("at", BLOCK_LEVELS))
        done = keyed.groupBy("tree", "block").applyInArrow(run, ", ".join([*columns, "at long", "levels int", "block long", "way binary", "top string"]))
        above = F.when(F.col("levels") > BLOCK_LEVELS, _node(F.col("tree"), level + 1, F.col("block")))
        return done.withColumn("node", _node(F.col("tree"), level, F.col("at"))).withColumn("above", above).checkpoint()

    lowest = blocks(leaves, payload, 0)
    height, level, found, upper = lowest.agg(F.max("levels")).first()[0] or 0, 0, lowest, None
    while height > BLOCK_LEVELS:
        tops = found.where((F.pmod("at", F.lit(1 << BLOCK_LEVELS)) == 0) & F.col("above").isNotNull())
        nodes = tops.select("tree", F.col("top").alias("digest"), F.col("block").alias("at"), (F.col("levels") - BLOCK_LEVELS).alias("levels"))
        height, level = height - BLOCK_LEVELS, level + 1
        found = blocks(nodes, ["tree string", "digest string"], level)
        upper = found if upper is None else upper.unionByName(found)
    columns = ["node", "way", "above", "top"]
    return lowest, (upper if upper is not None else lowest.limit(0)).select(*columns)


def manifest(docs: DataFrame, columns: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text"), id_column: str = "doc_id", group_column: str = "lang") -> DataFrame:
    """One row (id, copy, leaf, subroot, root, proof) for each row of ``docs``.

    ``leaf`` is the digest of the row's ``columns``. A group's leaves, in the order of their
    ids, are joined two by two into the digest of both until one is left, its ``subroot``; an
    odd one at the end is digested alone. The subroots, in the order of the groups (null
    first, then by bytes), give the ``root`` likewise. ``proof`` holds the steps from leaf to
    root. Rows that share an id are told apart by ``copy``, from 1 in the order of their
    digests. An empty table gives an empty manifest. Other columns are not read.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_column).cast("string")), F.lit("-"))
    leaves = docs.select(F.col(id_column).alias("id"), tree.alias("tree"), row_digest(*columns).alias("digest")).checkpoint()
    copy = F.row_number().over(Window.partitionBy("id").orderBy("digest", "tree"))
    lowest, upper = build(in_order(leaves.withColumn("copy", copy), "id", "digest"))

    roots = lowest.where("at = 0 and above is null").select("tree", "top").union(upper.where("node.at = 0 and above is null").select("node.tree", "top"))
    groups = roots.select(F.lit(TOP_TREE).alias("tree"), F.col("tree").alias("group"), F.col("top").alias("digest"))
    over_groups, over_all = build(in_order(groups, "group"))
    # A group's root is the lowest node of the tree above, where it goes by the group's name.
    root_of = lambda tree: F.when(tree != TOP_TREE, _node(tree, -1, 0))
    nodes = over_groups.select(_node(F.col("group"), -1, 0).alias("node"), "way", "above", "top", F.col("digest").alias("subroot"))
    for more in (upper, over_all):
        nodes = nodes.union(more.select("node", "way", F.coalesce("above", root_of(F.col("node.tree"))), "top", F.lit(None).cast("string")))
    nodes = nodes.checkpoint()
    while not nodes.where("above is not null").isEmpty():
        nodes = _further(nodes).checkpoint()
    reached = _further(lowest.withColumn("above", F.coalesce("above", root_of(F.col("tree")))).withColumn("subroot", F.lit(None).cast("string")), nodes)
    return reached.select(F.col("id").alias(id_column), "copy", F.col("digest").alias("leaf"), "subroot", F.col("top").alias("root"), F.col("way").alias("proof"))


def _further(nodes: DataFrame, others: DataFrame | None = None) -> DataFrame:
    """Each node's way prolonged by the way of the node that it has reached."""
    next_way = (nodes if others is None else others).select(F.col("node").alias("above"), F.col("way").alias("next_way"), F.col("above").alias("next_above"), F.col("top").alias("next_top"), F.col("subroot").alias("next_subroot"))
    return (nodes.join(next_way, "above", "left")
            .withColumn("way", F.concat("way", F.coalesce("next_way", F.lit(b""))))
            .withColumn("top", F.coalesce("next_top", "top")).withColumn("subroot", F.coalesce("subroot", "next_subroot"))
            .withColumn("above", F.col("next_above")).drop("next_way", "next_above", "next_top", "next_subroot"))


def _steps(proof: Column, step: Column | None = None) -> Column:
    """Number of each step of a proof, from 0."""
    count = (F.octet_length(proof) / STEP_BYTES).cast("int")
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))


def _sibling(proof: Column, step: Column, side: bytes | None = None) -> Column:
    """The sibling's digest as hex text; empty if there is none, or none on the given side."""
    place = F.substring(proof, step * STEP_BYTES + 1, F.lit(1))
    digest = F.lower(F.hex(F.substring(proof, step * STEP_BYTES + 2, F.lit(STEP_BYTES - 1))))
    return F.when(place != F.lit(ALONE[:1]) if side is None else place == F.lit(side), digest).otherwise("")


def siblings(proof: Column) -> Column:
    """The digests of all siblings in a proof, from leaf to root, as one hex text."""
    return F.array_join(F.transform(_steps(proof), lambda k: _sibling(proof, k)), "")


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest gives with the siblings of a proof."""
    return F.aggregate(_steps(proof), leaf, lambda digest, k: F.sha2(F.concat(_sibling(proof, k, BEFORE), digest, _sibling(proof, k, AFTER)), 256))


def verify(docs: DataFrame, known: DataFrame, columns: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text"), id_column: str = "doc_id", group_column: str = "lang") -> DataFrame:
    """The manifest ``known`` with the root that each row of ``docs`` gives now, and whether it is the same.

    A row that has changed in any of the columns gives another root, and one that is gone
    gives null; both have ``verified`` false. Rows that aren't in the manifest are left out.
    """
    copy = F.row_number().over(Window.partitionBy("now_id").orderBy("now", "now_group"))
    now = docs.select(F.col(id_column).alias("now_id"), row_digest(*columns).alias("now"), F.col(group_column).cast("string").alias("now_group")).withColumn("now_copy", copy)
    both = known.join(now, F.col(id_column).eqNullSafe(F.col("now_id")) & (F.col("copy") == F.col("now_copy")), "left")
    root = folded(F.col("now"), F.col("proof"))
    return both.withColumn("folded_root", root).withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))).drop("now_id", "now", "now_group", "now_copy")
