"""A Merkle manifest of a document table: one digest for the whole, and a short proof for each row.

The rows of each source form a tree of digests with ``FAN_OUT`` children a node; the
tops of these trees form another one. A tree is stored in blocks, aligned subtrees of
``HEIGHT`` levels whose tops are the leaves of the next tier of blocks, so a task never
holds more than one block. Within a block the nodes lie in van Emde Boas order: the upper
half of the levels first, then each subtree below it, every part laid out the same way. The
nodes on the way from a leaf to the top are then close together whatever the size of a
memory page, and a node's place follows from its level and number alone.
"""

from __future__ import annotations

from functools import reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotcube.operators.ranking import rank_all
from hotcube.session import stored

#: Children of a node, and levels of nodes above the leaves of a block.
FAN_OUT, HEIGHT = 16, 3
BLOCK = FAN_OUT**HEIGHT
#: Characters of a digest as text.
_HEX = 64

STEPS = "array<struct<before: string, after: string>>"


# --- the layout of a block ----------------------------------------------------

def _nodes(leaves, level: int):
    """Nodes at a level above so many leaves; the last one may have fewer children."""
    return -(-leaves // FAN_OUT**level)


def _size(leaves, height: int):
    return sum(_nodes(leaves, level) for level in range(height + 1))


def address(leaves, height: int, level: int, index):
    """Where node ``index`` of ``level`` (0: leaves) lies in a tree of this height."""
    if height == 0:
        return np.zeros_like(index)
    low = (height + 1) // 2
    if level >= low:
        return address(_nodes(leaves, low), height - low, level - low, index)
    full = FAN_OUT ** (low - 1)
    width = FAN_OUT ** (low - 1 - level)
    tree = index // width
    before = _size(_nodes(leaves, low), height - low) + tree * _size(full, low - 1)
    return before + address(np.minimum(leaves - tree * full, full), low - 1, level, index - tree * width)


def height_of(leaves: int) -> int:
    """Levels above the leaves of a tree: a lone leaf is its own top."""
    height = 0
    while leaves > 1:
        leaves, height = -(-leaves // FAN_OUT), height + 1
    return height


def lay_out(leaves: np.ndarray, height: int) -> np.ndarray:
    """All nodes of a tree over ``leaves`` (digests of 32 bytes), in van Emde Boas order."""
    nodes, level = np.empty((_size(len(leaves), height), 32), np.uint8), leaves
    for k in range(height + 1):
        nodes[address(len(leaves), height, k, np.arange(len(level)))] = level
        text = level.tobytes().hex().encode()
        runs = range(0, len(text), FAN_OUT * _HEX)
        level = np.frombuffer(b"".join(sha256(text[i : i + FAN_OUT * _HEX]).digest() for i in runs), np.uint8).reshape(-1, 32)
    return nodes


def siblings(nodes: np.ndarray, leaves: int, height: int, first: int, last: int) -> tuple[list[str], list[str]]:
    """Digests before and after each of the leaves from ``first`` to ``last`` in its run, level by level."""
    before, after = [], []
    leaf = np.arange(first, last)
    low, high = np.zeros((height, len(leaf)), int), np.zeros((height, len(leaf)), int)
    texts = []
    for level in range(height):
        node = leaf // FAN_OUT**level
        start = node[0] // FAN_OUT * FAN_OUT
        end = min(node[-1] // FAN_OUT * FAN_OUT + FAN_OUT, _nodes(leaves, level))
        texts.append(nodes[address(leaves, height, level, np.arange(start, end))].tobytes().hex())
        low[level], high[level] = node // FAN_OUT * FAN_OUT - start, node - start
    for i in range(len(leaf)):
        for text, a, b in zip(texts, low[:, i].tolist(), high[:, i].tolist()):
            before.append(text[a * _HEX : b * _HEX])
            after.append(text[(b + 1) * _HEX : (a + FAN_OUT) * _HEX])
    return before, after


# --- digests as columns -------------------------------------------------------

def leaf_digest(*fields: Column) -> Column:
    """Digest of a row: each field as ``-`` for NULL, else its length in UTF-8 bytes, ``:`` and its text."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def proof_digest(steps: Column) -> Column:
    """Digest of all siblings of a proof, from the leaf's to the root's, left to right."""
    return F.sha2(F.array_join(F.transform(steps, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def folded(leaf: Column, steps: Column) -> Column:
    """The root that a leaf's digest and its siblings lead to."""
    return F.aggregate(steps, leaf, lambda h, s: F.sha2(F.concat(s["before"], h, s["after"]), 256))


# --- building and reading the trees --------------------------------------------

def _tier(nodes: DataFrame) -> DataFrame:
    """Blocks over ``nodes(tree, place, size, digest, row)``, where ``size`` counts the tree's nodes here.

    Returns ``tree, block, size, top, nodes, rows``; ``rows`` keeps what belongs to each leaf.
    """
    member = F.struct("place", "digest", "row")
    blocks = (
        nodes.groupBy("tree", "size", F.expr(f"place div {BLOCK}").alias("block"))
        .agg(F.sort_array(F.collect_list(member)).alias("members"))
        .select("tree", "block", "size", F.col("members.digest").alias("digests"), F.col("members.row").alias("rows"))
    )

    def build(batches):
        for batch in batches:
            tops, trees = [], []
            for size, digests in zip(batch.column("size").to_pylist(), batch.column("digests")):
                leaves = np.frombuffer(bytes.fromhex("".join(digests.as_py())), np.uint8).reshape(-1, 32)
                height = min(HEIGHT, height_of(size))
                nodes = lay_out(leaves, height)
                trees.append(nodes.tobytes())
                tops.append(nodes[address(len(leaves), height, height, np.zeros(1, int))].tobytes().hex())
            kept = [batch.column(c) for c in ("tree", "block", "size")]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(tops), pa.array(trees, pa.large_binary()), batch.column("rows")],
                names=["tree", "block", "size", "top", "nodes", "rows"],
            )

    row = nodes.schema["row"].dataType.simpleString()
    return stored(blocks.mapInArrow(build, f"tree long, block long, size long, top string, nodes binary, rows array<{row}>"))


def build_trees(nodes: DataFrame) -> list[DataFrame]:
    """The tiers of blocks over ``nodes(tree, place, size, digest, row)``, lowest first.

    A tree ends at the tier where it has no more than one block.
    """
    tiers = [_tier(nodes)]
    while not (open_blocks := tiers[-1].where(F.col("size") > BLOCK)).isEmpty():
        above = F.ceil(F.col("size") / BLOCK).cast("long").alias("size")
        none = F.lit(None).cast("boolean").alias("row")
        tiers.append(_tier(open_blocks.select("tree", F.col("block").alias("place"), above, F.col("top").alias("digest"), none)))
    return tiers


def tree_tops(tiers: list[DataFrame]) -> DataFrame:
    """``(tree, top)`` of every tree."""
    return reduce(DataFrame.unionByName, (t.where(F.col("size") <= BLOCK).select("tree", "top") for t in tiers))


def _paths(tier: DataFrame, above: DataFrame) -> DataFrame:
    """``(tree, place, row, info, steps)`` for each leaf of a tier: its siblings up to the root.

    ``above(tree, block, info, steps)`` holds what follows the top of each block.
    """

    def look_up(batches):
        for batch in batches:
            for i in range(len(batch)):
                block = batch.slice(i, 1)
                rows = block.column("rows").flatten()
                height = min(HEIGHT, height_of(block.column("size")[0].as_py()))
                nodes = np.frombuffer(block.column("nodes")[0].as_buffer(), np.uint8).reshape(-1, 32)
                for first in range(0, len(rows), FAN_OUT**2):
                    part = rows.slice(first, FAN_OUT**2)
                    before, after = siblings(nodes, len(rows), height, first, first + len(part))
                    steps = pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())], ["before", "after"])
                    places = block.column("block")[0].as_py() * BLOCK + np.arange(first, first + len(part))
                    again = pa.array(np.zeros(len(part), int))
                    yield pa.RecordBatch.from_arrays(
                        [
                            block.column("tree").take(again),
                            pa.array(places),
                            part,
                            block.column("info").take(again),
                            pa.ListArray.from_arrays(pa.array(np.arange(len(part) + 1) * height, pa.int32()), steps),
                            block.column("above").take(again),
                        ],
                        names=["tree", "place", "row", "info", "own", "above"],
                    )

    row, info = (t.simpleString() for t in (tier.schema["rows"].dataType.elementType, above.schema["info"].dataType))
    found = (
        tier.join(above.withColumnRenamed("steps", "above"), ["tree", "block"])
        .select("tree", "block", "size", "nodes", "rows", "info", "above")
        .mapInArrow(look_up, f"tree long, place long, row {row}, info {info}, own {STEPS}, above {STEPS}")
    )
    return found.select("tree", "place", "row", "info", F.concat("own", "above").alias("steps"))


def read_paths(tiers: list[DataFrame], tops: DataFrame) -> DataFrame:
    """``(tree, place, row, info, steps)`` for each leaf of the lowest tier.

    ``tops(tree, info, steps)`` holds what follows each tree's top.
    """
    above = None
    for tier in reversed(tiers):
        ended = tier.where(F.col("size") <= BLOCK).select("tree", "block").join(tops, "tree")
        if above is not None:
            ended = ended.unionByName(above.select("tree", F.col("place").alias("block"), "info", "steps"))
        above = _paths(tier, ended)
    return above


# --- the manifest of a table ----------------------------------------------------

def _placed(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each row's tree and place in it, and the number of each source's tree."""
    ranked = rank_all(leaves, "source", False, ("doc_id", "leaf"), rank="_rank")
    ranked = ranked.withColumn("_run", F.expr(f"_rank div {BLOCK}"))
    # A row per source and run of ranks, so that a source with most of the rows is joined in parts.
    runs = stored(ranked.groupBy("source", "_run").agg(F.min("_rank").alias("first"), F.count(F.lit(1)).alias("n")))
    sources = runs.groupBy("source").agg(F.min("first").alias("first"), F.sum("n").alias("size"))
    sources = stored(rank_all(sources, "source", False, ("first",), rank="tree").withColumnRenamed("source", "_source"))
    same = F.col("source").eqNullSafe(F.col("_source"))
    runs = runs.select("source", "_run").join(sources, same).drop("source").withColumnRenamed("_run", "_of")
    placed = ranked.join(runs, (F.col("_run") == F.col("_of")) & same)
    row = F.struct("doc_id", "leaf", "received")
    nodes = placed.select("tree", (F.col("_rank") - F.col("first")).alias("place"), "size", F.col("leaf").alias("digest"), row.alias("row"))
    return nodes, sources


def document_proofs(leaves: DataFrame) -> DataFrame:
    """One row per row of ``leaves(doc_id, source, leaf, received)``, with the proof that ties it to the whole.

    ``leaf`` is the digest the manifest is built from, ``received`` that of the copy to
    be checked. Returns ``doc_id, leaf, received, subroot, root, steps``: the digest of
    the source's tree, that of all, and the siblings on the way to it. Compare ``root`` with
    ``folded(received, steps)``.

    Leaves go by source, ``doc_id`` and digest, NULLs first; a NULL source is one of its own. Repeated rows are
    leaves each. Other columns are ignored; no rows give none.
    """
    nodes, sources = _placed(stored(leaves.select("doc_id", "source", "leaf", "received")))
    trees = build_trees(nodes)
    subroots = stored(tree_tops(trees))
    number = sources.agg(F.count(F.lit(1)).alias("size"))
    upper = build_trees(
        # One row with the number of sources.
        subroots.crossJoin(F.broadcast(number)).select(
            F.lit(0).cast("long").alias("tree"),
            (F.col("tree") - 1).alias("place"),
            "size",
            F.col("top").alias("digest"),
            F.struct("tree", F.col("top").alias("subroot")).alias("row"),
        )
    )
    root = tree_tops(upper).select("tree", F.col("top").alias("info"), F.array().cast(STEPS).alias("steps"))
    tops = read_paths(upper, root).select(
        "row.tree", F.struct("row.subroot", F.col("info").alias("root")).alias("info"), "steps"
    )
    return read_paths(trees, tops).select("row.*", "info.*", "steps")


def checked_documents(leaves: DataFrame) -> DataFrame:
    """``document_proofs`` with each proof's digest, the root its received copy leads to, and whether that is the root."""
    found = document_proofs(leaves).withColumn("folded_root", folded(F.col("received"), F.col("steps")))
    return found.select(
        *("doc_id", "leaf", "subroot", "root"),
        proof_digest(F.col("steps")).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
