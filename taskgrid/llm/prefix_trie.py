"""The trie of all conversation prefixes, with what sharing them saves.

Every distinct sequence of first turns is a node; conversations that start with it are its members.
Values of whole subtrees come from an Euler tour: each node gives an entering and a leaving arc, the
arcs form one list, and once each arc's place in the list is known, a subtree's total is the difference
of two prefix sums. No step walks down the trie, so very long conversations cost no extra rounds.

The list is ranked by splicing: a random half of the items each take over the item behind them, if
it is in the other half. When few items are left one task ranks them, and the spliced ones follow in
reverse. The list shrinks by a quarter a round, so all rounds together cost about four passes over it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taskgrid.llm.ordering import number_rows
from taskgrid.storage import materialize

#: Most list items that one task ranks.
LOCAL_ITEMS = 200_000
#: Places of the tour that are summed in one task.
BLOCK_PLACES = 65_536
#: Numbers of conversations that are written into one text before hashing.
ID_RANGE = 65_536
#: A parent with more than this share of all nodes as children is sent to all executors; there can't
#: be more than its inverse.
HOT_SHARE = 1 / 5_000

_BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)
_KEY = ("depth", "key1", "key2")


def digest_turns(turns: DataFrame) -> DataFrame:
    """Replace role and text of turns (conv_id, turn, role, text) by two hashes and the text's length.

    Null counts as empty. All later steps work on these short rows, so texts are never shuffled.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    hashes = (F.xxhash64(F.lit(i), role, text).alias(f"hash{i}") for i in (1, 2))
    return turns.select("conv_id", "turn", *hashes, F.length(text).cast("bigint").alias("size"))


def _powers(base: int, exponents: np.ndarray) -> np.ndarray:
    """``base`` to each exponent, modulo 2^64."""
    result, square, left = np.ones(len(exponents), np.uint64), base, exponents.copy()
    while left.any():
        result[left & 1 == 1] *= np.uint64(square)
        square, left = square * square % 2**64, left >> 1
    return result


def _hash_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add depth, key1 and key2 to sorted turns, as if each conversation began in this partition.

    A key is a polynomial of the turns' hashes. Appending a turn multiplies it by a base and adds the
    turn's hash, so keys of later parts can be completed once the earlier parts are known.
    """
    conversation, depth, keys = None, 0, [0, 0]
    for batch in batches:
        if not len(batch):
            continue
        ids = batch["conv_id"].to_numpy()
        at = np.arange(len(ids))
        first = np.maximum.accumulate(np.where(np.r_[True, ids[1:] != ids[:-1]], at, 0))
        local = at - first + 1
        continued = (first == 0) & (ids[0] == conversation)
        columns = []
        for i, base in enumerate(_BASES):
            values = batch[f"hash{i + 1}"].to_numpy().view(np.uint64)
            sums = np.cumsum(values * _powers(pow(base, -1, 2**64), at))
            before = np.where(first > 0, sums[first - 1], np.uint64(0))
            key = (sums - before) * _powers(base, at)
            key[continued] += np.uint64(keys[i]) * _powers(base, local[continued])
            columns.append(key)
        local[continued] += depth
        conversation, depth, keys = ids[-1], int(local[-1]), [int(c[-1]) for c in columns]
        for name, column in zip(_KEY, [local, *(c.view(np.int64) for c in columns)], strict=True):
            batch = batch.append_column(name, pa.array(column))
        yield batch


def _complete_prefixes(carried: dict[int, tuple[int, int, int, int]]):
    """Complete the keys of conversations that began in an earlier partition, and add their parents' keys."""

    def complete(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part, ids = batch["part"].to_numpy(), batch["conv_id"].to_numpy()
            columns = {name: batch[name].to_numpy().copy() for name in _KEY}
            for p in set(part.tolist()) & carried.keys():
                conversation, depth, *keys = carried[p]
                rows = (part == p) & (ids == conversation)
                for name, key, base in zip(_KEY[1:], keys, _BASES, strict=True):
                    columns[name].view(np.uint64)[rows] += np.uint64(key) * _powers(base, columns["depth"][rows])
                columns["depth"][rows] += depth
            for i, base in enumerate(_BASES, 1):
                own = columns[f"key{i}"].view(np.uint64) - batch[f"hash{i}"].to_numpy().view(np.uint64)
                columns[f"parent{i}"] = (own * np.uint64(pow(base, -1, 2**64))).view(np.int64)
            kept = {name: batch[name] for name in ("conv_id", "hash1", "hash2", "size")}
            yield pa.RecordBatch.from_pydict({**kept, **columns})

    return complete


def find_prefixes(turns: DataFrame) -> DataFrame:
    """Add the prefix that ends at each turn of ``digest_turns``: its depth, its key and its parent's key.

    Turns follow ``turn`` (null first), then their hashes. Conversations may span several tasks.
    """
    order = ["conv_id", "turn", "hash1", "hash2"]
    in_ranges = turns.filter("conv_id is not null").repartitionByRange(*order).sortWithinPartitions(*order)
    columns = "conv_id bigint, hash1 bigint, hash2 bigint, size bigint"
    hashed = in_ranges.select("conv_id", "hash1", "hash2", "size").mapInArrow(
        _hash_prefixes, f"{columns}, depth bigint, key1 bigint, key2 bigint"
    )
    stored = materialize(hashed.withColumn("part", F.spark_partition_id()), "prefixes")
    # One row per partition: the conversation it ends with, and how far that has come there.
    last = F.max(F.struct("conv_id", *_KEY))
    parts = stored.groupBy("part").agg(F.min("conv_id").alias("first"), last.alias("last")).orderBy("part").collect()
    carried, state = {}, (None, 0, 0, 0)
    for row in parts:
        conversation, depth, *keys = row.last
        keys = [key % 2**64 for key in keys]
        if row.first == state[0]:
            carried[row.part] = state
            if conversation == row.first:
                keys = [(k + old * pow(base, depth, 2**64)) % 2**64 for k, old, base in zip(keys, state[2:], _BASES, strict=True)]
                depth += state[1]
        state = (conversation, depth, *keys)
    return stored.mapInArrow(
        _complete_prefixes(carried), f"{columns}, depth bigint, key1 bigint, key2 bigint, parent1 bigint, parent2 bigint"
    )


def _rank_here(tables: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    items = pd.concat(list(tables) or [pd.DataFrame(columns=["item", "next", "gap"])])
    following = {item: (after, gap) for item, after, gap in zip(items["item"], items["next"], items["gap"], strict=True)}
    at = next(iter(following.keys() - set(items["next"].dropna())), None)
    order, places, place = [], [], 0
    while at in following:
        order.append(at)
        places.append(place)
        at, gap = following[at]
        place += gap
    yield pd.DataFrame({"item": order, "place": places}, dtype="int64")


def rank_list(links: DataFrame, local_items: int = LOCAL_ITEMS) -> DataFrame:
    """The place (from 0) of each item of a linked list (item, next): item, place. The last has next -1."""
    links = materialize(links.select("item", "next", F.lit(1).cast("bigint").alias("gap")), "list")
    rounds = []
    while links.count() > local_items:
        takes = F.xxhash64("item", F.lit(len(rounds))).bitwiseAND(1) == 1
        behind = links.filter(~takes).select(F.col("item").alias("taken"), F.col("next").alias("after"), F.col("gap").alias("more"))
        pairs = materialize(links.filter(takes).join(behind, F.col("next") == F.col("taken"), "full"), "list_pairs")
        rounds.append(pairs)
        links = pairs.select(
            F.coalesce("item", "taken").alias("item"),
            F.coalesce("after", "next").alias("next"),
            (F.coalesce("gap", F.lit(0)) + F.coalesce("more", F.lit(0))).alias("gap"),
        )
    ranks = materialize(links.repartition(1).mapInPandas(_rank_here, "item bigint, place bigint"), "list_ranks")
    for pairs in reversed(rounds):
        kept = pairs.select(F.coalesce("item", "taken").alias("kept"), F.when(F.col("item").isNotNull(), F.col("taken")).alias("taken"), "gap")
        both = F.array(
            F.struct("item", "place"), F.struct(F.col("taken").alias("item"), (F.col("place") + F.col("gap")).alias("place"))
        )
        ranks = materialize(
            kept.join(ranks, F.col("kept") == F.col("item")).select(F.inline(both)).filter("item is not null"), "list_ranks"
        )
    return ranks


def _digest_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's texts of ids, which arrive in order; only the running digest is held."""
    node, running = None, None

    def result() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({**{n: pa.array([v], pa.int64()) for n, v in zip(_KEY, node, strict=True)}, "ends_sha256": [running.hexdigest()]})

    for batch in batches:
        done: list[pa.RecordBatch] = []
        for *key, ids in zip(*(batch[name].to_pylist() for name in (*_KEY, "ids")), strict=True):
            if key == node:
                running.update(b",")
            else:
                if node:
                    done.append(result())
                node, running = key, hashlib.sha256()
            running.update(ids.encode())
        if done:
            yield pa.Table.from_batches(done).combine_chunks().to_batches()[0]
    if node:
        yield result()


def digest_ends(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids of the conversations that end at each node: ascending, joined by commas.

    Ids are written out in short ranges first, so the task that hashes a node many conversations end
    at reads few rows.
    """
    texts = ends.groupBy(*_KEY, F.floor(F.col("conv_id") / ID_RANGE).alias("range")).agg(
        F.array_join(F.sort_array(F.collect_set("conv_id")).cast("array<string>"), ",").alias("ids")
    )
    in_order = texts.repartition(*_KEY).sortWithinPartitions(*_KEY, "range").select(*_KEY, "ids")
    return in_order.mapInArrow(_digest_ids, "depth bigint, key1 bigint, key2 bigint, ends_sha256 string")


def _sums_so_far(arcs: DataFrame, values: list[str]) -> DataFrame:
    """Replace each value by its sum over all places up to the row's own."""
    block = F.shiftright("place", BLOCK_PLACES.bit_length() - 1)
    arcs = arcs.withColumn("block", block)
    totals = arcs.groupBy("block").agg(*(F.sum(v).alias(f"{v}_before") for v in values))
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select("block", *(F.coalesce(F.sum(f"{v}_before").over(earlier), F.lit(0)).alias(f"{v}_before") for v in values))
    here = Window.partitionBy("block").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = arcs.withColumns({v: F.sum(v).over(here) for v in values}).join(before, "block")
    return summed.withColumns({v: F.col(v) + F.col(f"{v}_before") for v in values})


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The prefix trie of conversations whose turns went through ``digest_turns``: one row per node.

    A node has conv_id (its smallest member), depth, parent_conv_id (the parent's conv_id), n_convs
    (members), n_children, n_leaves (nodes without children in its subtree, itself included),
    saved_tokens (characters of text that its subtree stores once instead of once per member) and
    ends_sha256 (digest of the ids of members that end here). The root has depth 0 and no text.

    ``conversations`` (conv_id) adds those without turns; they end at the root. Rows without conv_id
    are ignored, repeated turns count as turns. Without conversations there are no nodes.
    """
    prefixes = materialize(find_prefixes(turns), "turn_prefixes")
    # Conversations end at their longest prefix; those without turns at the root, whose key is zero.
    ends = prefixes.select("conv_id", *_KEY)
    if conversations is not None:
        no_turns = (F.lit(0).cast("bigint").alias(name) for name in _KEY)
        ends = ends.union(conversations.filter("conv_id is not null").select("conv_id", *no_turns))
    ends = materialize(ends.groupBy("conv_id").agg(F.max(F.struct(*_KEY)).alias("end")).select("conv_id", "end.*"), "ends")

    counts = [F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.min("size").alias("size")]
    root = ends.withColumn("size", F.lit(0)).agg(*counts).filter("n_convs > 0")
    root = root.selectExpr("null", "null", "0", "0", "0", "conv_id", "n_convs", "size")
    below = prefixes.groupBy("parent1", "parent2", *_KEY).agg(*counts)
    # Children of a node get numbers in a row, which order them by conv_id.
    nodes = number_rows(root.union(below).toDF("parent1", "parent2", *_KEY, "conv_id", "n_convs", "size"), ["parent1", "parent2", "depth", "conv_id"], "node")

    families = (
        nodes.filter("depth > 0")
        .groupBy((F.col("depth") - 1).alias("depth"), F.col("parent1").alias("key1"), F.col("parent2").alias("key2"))
        .agg(F.min("node").alias("first_child"), F.max("node").alias("last_child"), F.count("*").alias("n_children"))
    )
    nodes = materialize(nodes.join(families, [*_KEY], "left").fillna(0, ["n_children"]), "trie_nodes")
    parents = nodes.filter("n_children > 0").select(
        (F.col("depth") + 1).alias("depth"),
        F.col("key1").alias("parent1"),
        F.col("key2").alias("parent2"),
        F.struct("node", "conv_id", "last_child").alias("parent"),
        (F.col("n_children") > nodes.count() * HOT_SHARE).alias("hot"),
    )
    link = ["depth", "parent1", "parent2"]
    hot = nodes.join(F.broadcast(parents.filter("hot").drop("hot")), link, "left")
    others = hot.filter("parent is null").drop("parent").join(parents.filter("not hot").drop("hot"), link, "left")
    nodes = materialize(hot.filter("parent is not null").unionByName(others), "trie_links")

    enter, leave = F.col("node") * 2, F.col("node") * 2 + 1
    is_last = F.col("node") == F.col("parent.last_child")
    after = F.when(is_last, F.col("parent.node") * 2 + 1).when(F.col("parent").isNotNull(), enter + 2).otherwise(-1)
    arcs = nodes.select(
        F.inline(
            F.array(
                F.struct(enter.alias("item"), F.coalesce(F.col("first_child") * 2, leave).alias("next")),
                F.struct(leave.alias("item"), after.alias("next")),
            )
        )
    )
    entered = F.col("item") % 2 == 0
    own = nodes.select("node", (F.col("n_children") == 0).cast("bigint").alias("leaf"), ((F.col("n_convs") - 1) * F.col("size")).alias("saved"))
    placed = rank_list(arcs).withColumn("node", F.shiftright("item", 1)).join(own, "node")
    values = {v: F.when(entered, F.col(v)).otherwise(0) for v in ("leaf", "saved")}
    sums = _sums_so_far(placed.withColumns({**values, "own_leaf": F.col("leaf"), "own_saved": F.col("saved")}), ["leaf", "saved"])
    # Sums never fall along the tour, so the larger one belongs to the leaving arc.
    subtrees = sums.groupBy("node").agg(
        (F.max("leaf") - F.min("leaf") + F.max("own_leaf")).alias("n_leaves"),
        (F.max("saved") - F.min("saved") + F.max("own_saved")).alias("saved_tokens"),
    )
    return (
        nodes.join(subtrees, "node")
        .join(digest_ends(ends), [*_KEY], "left")
        .select(
            "conv_id", "depth", F.col("parent.conv_id").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens",
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
