"""A Merkle manifest of a dataset: digests from which any row can be checked alone.

Every row is a leaf. The leaves of each group (such as a language) form a binary tree by row id, and
the groups' roots form one more tree. A proof lists what stood beside a leaf's ancestors, so its holder
can compute the root from the row again.

Trees are built by time-forward processing. Nodes are labelled by the last leaf below them, then by
level, so children come before parents. Each node sends its digest through a priority queue ordered
by label, which delivers it when its parent's turn comes. A sweep in reverse order then sends what
stood beside each node down to the leaves. Subtrees of 2^14 leaves are swept each by itself; their
tops are the leaves of the next sweep, so no task ever holds more than one of them.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taskgrid.llm.ordering import broadcast_if_small, number_rows
from taskgrid.storage import materialize

#: Levels of the subtrees that are swept as a whole.
BLOCK_LEVELS = 14
PROOF = "array<struct<before:binary,after:binary>>"


def digest_row(values: Sequence[Column | str]) -> Column:
    """SHA-256 (hex) of a row's values: each as ``-`` if null, else its length in bytes, ``:``, itself."""
    parts = []
    for value in values:
        text = (F.col(value) if isinstance(value, str) else value).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def _join(digests: Sequence[bytes]) -> bytes:
    return hashlib.sha256("".join(d.hex() for d in digests).encode()).digest()


def sweep_tree(leaves: Sequence[bytes], levels: int) -> tuple[bytes, list[list[tuple[bytes, bytes]]]]:
    """The digest ``levels`` above the leaves, and for each leaf what stood before and after its ancestors."""

    def label(level: int, place: int) -> tuple[int, int, int]:
        return min((place + 1) << level, len(leaves)) - 1, level, place

    families, queue, top = {}, [], leaves[0]
    for last, leaf in enumerate(leaves if levels else ()):
        heapq.heappush(queue, (label(1, last >> 1), last, leaf))
        while queue and queue[0][0][0] <= last:
            node = queue[0][0]
            children = []
            while queue and queue[0][0] == node:
                children.append(heapq.heappop(queue)[2])
            _, level, place = node
            families[node] = children
            top = _join(children)
            if level < levels:
                heapq.heappush(queue, (label(level + 1, place >> 1), place, top))

    proofs: list = [[]] * len(leaves)
    # Negative labels: the largest comes first.
    _, level, place = label(levels, 0)
    waiting = [(1 - len(leaves), -level, place, [])]
    while waiting:
        last, level, place, proof = heapq.heappop(waiting)
        if not level:
            proofs[place] = proof
            continue
        children = families[-last, -level, place]
        for i in range(len(children)):
            beside = (b"".join(children[:i]), b"".join(children[i + 1 :]))
            last, below, at = label(-level - 1, 2 * place + i)
            heapq.heappush(waiting, (-last, -below, at, [beside, *proof]))
    return top, proofs


def _sweep_block(rows: pa.Table) -> pa.Table:
    """Append the top digest and the proofs below it to the rows of one subtree."""
    rows = rows.sort_by("place")
    size = rows["size"][0].as_py()
    top, proofs = sweep_tree(rows["digest"].to_pylist(), min(BLOCK_LEVELS, (size - 1).bit_length()))
    ends = [0]
    for proof in proofs:
        ends.append(ends[-1] + len(proof))
    steps = pa.StructArray.from_arrays(
        [pa.array([step[side] for proof in proofs for step in proof], pa.binary()) for side in (0, 1)], ["before", "after"]
    )
    rows = rows.append_column("root", pa.array([top] * len(rows), pa.binary()))
    return rows.append_column("proof", pa.ListArray.from_arrays(pa.array(ends, pa.int32()), steps))


def hash_trees(leaves: DataFrame) -> DataFrame:
    """Add ``root`` and ``proof`` to the leaves of many trees: tree, place (from 0), size, digest, ...

    ``size`` is the number of leaves of the tree. A lone leaf is its own root.
    """
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in leaves.schema)
    in_blocks = leaves.withColumn("block", F.shiftright("place", BLOCK_LEVELS))
    swept = materialize(
        in_blocks.groupBy("tree", "block").applyInArrow(_sweep_block, f"{schema}, block bigint, root binary, proof {PROOF}"),
        "tree_blocks",
    )
    block_leaves = 1 << BLOCK_LEVELS
    if swept.filter(F.col("size") > block_leaves).isEmpty():
        return swept.drop("block")
    tops = swept.filter(F.col("place") % block_leaves == 0).select(
        "tree", F.col("block").alias("place"), F.ceil(F.col("size") / block_leaves).alias("size"), F.col("root").alias("digest")
    )
    above = hash_trees(tops).select("tree", F.col("place").alias("block"), F.col("root").alias("top"), F.col("proof").alias("rest"))
    return swept.join(above, ["tree", "block"]).select(
        *leaves.columns, F.col("top").alias("root"), F.concat("proof", "rest").alias("proof")
    )


def build_manifest(rows: DataFrame, group: str, order: str, leaf: str) -> DataFrame:
    """Add ``subroot``, ``root`` (hex) and ``proof`` to rows whose digest (hex) is in column ``leaf``.

    The rows of each ``group`` (null is one, and comes first) form a tree in the order of ``order``,
    nulls first; equal ones follow their digests. Repeated rows are leaves of their own. No rows give no
    manifest. Other columns stay, whatever their names.
    """
    kept = F.struct(*(F.col(f"`{c}`") for c in rows.columns)).alias("kept")
    named = rows.select(F.col(group).alias("part"), F.col(order).alias("row"), F.col(leaf).alias("leaf"), kept)
    numbered = number_rows(named, ["part", "row", "leaf"], "number")
    trees = numbered.groupBy("part").agg(F.min("number").alias("tree"), F.count("*").alias("size"))
    same = trees.withColumnRenamed("part", "tree_part")
    leaves = numbered.join(broadcast_if_small(same), F.col("part").eqNullSafe(F.col("tree_part"))).select(
        "tree", (F.col("number") - F.col("tree")).alias("place"), "size", F.unhex("leaf").alias("digest"), "kept"
    )
    hashed = hash_trees(leaves).withColumnRenamed("root", "subroot")
    # Trees are named by the number of their first row, which keeps the order of the groups.
    tops = number_rows(hashed.filter("place = 0").select(F.col("tree").alias("part"), F.col("subroot").alias("digest")), ["part"], "place")
    whole = hash_trees(tops.withColumns({"tree": F.lit(0).cast("bigint"), "size": F.lit(tops.count()).cast("bigint")}))
    upper = whole.select(F.col("part").alias("tree"), "root", F.col("proof").alias("rest"))
    hexed = {c: F.lower(F.hex(c)) for c in ("subroot", "root")}
    return (
        hashed.join(broadcast_if_small(upper), "tree")
        .select("kept", *(value.alias(c) for c, value in hexed.items()), F.concat("proof", "rest").alias("proof"))
        .select("kept.*", "subroot", "root", "proof")
    )


def _hex(value: Column) -> Column:
    return F.lower(F.hex(value))


def digest_proof(proof: Column | str) -> Column:
    """SHA-256 (hex) of all digests in a proof, from the leaf upwards."""
    siblings = F.transform(proof, lambda step: F.concat(_hex(step["before"]), _hex(step["after"])))
    return F.sha2(F.array_join(siblings, ""), 256)


def fold_proof(leaf: Column | str, proof: Column | str) -> Column:
    """The root (hex) that a leaf's digest (hex) and its proof lead to."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(
        proof, start, lambda digest, step: F.sha2(F.concat(_hex(step["before"]), digest, _hex(step["after"])), 256)
    )
