"""Near-duplicate texts by SimHash fingerprints, found with covering bit masks.

Two texts are linked if their 64-bit fingerprints differ in at most ``radius`` bits. Each bit gets a
non-zero vector of ``radius + 1`` binary digits, and each non-zero vector v gives a table whose mask
keeps the bits whose vector has an odd product with v. Any ``radius`` bits have vectors to which some
v is orthogonal, so its mask hides all of them: every pair within the radius agrees in some table.

Fingerprints that are alone in all tables have no partner. The others are linked without comparing
pairs: two fingerprints are within two bits exactly if they meet after changing at most one bit in
each, and at most 65 fingerprints can meet in one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taskgrid.operators.components import connected_components
from taskgrid.llm.text_arrays import text_chunks
from taskgrid.storage import materialize

BITS = 64
#: Most differing bits of linked fingerprints.
RADIUS = 2
SHINGLE_WORDS = 3
SEED = 42


def shingles(text: bytes, size: int) -> list[bytes]:
    """Every run of ``size`` words, or all words if there are fewer; none for no words."""
    words = text.split()
    if len(words) <= size:
        return [b" ".join(words)] if words else []
    return list(map(b" ".join, zip(*(words[i:] for i in range(size)), strict=False)))


def majority_bits(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Fingerprint of each group of consecutive hashes: the bits set in over half of them."""
    out = np.zeros(len(sizes), np.uint64)
    filled = np.flatnonzero(sizes)
    if not len(filled):
        return out
    starts = (np.cumsum(sizes) - sizes)[filled]
    pair, low = np.uint64(1 << 32 | 1), np.uint64(0xFFFFFFFF)
    for bit in range(32):
        # Two counters of 32 bits in one sum: of this bit and of the one 32 places higher.
        sums = np.add.reduceat(hashes >> np.uint64(bit) & pair, starts)
        for at, n in ((bit, sums & low), (bit + 32, sums >> np.uint64(32))):
            out[filled] |= (2 * n > sizes[filled].astype(np.uint64)).astype(np.uint64) << np.uint64(at)
    return out


def fingerprint_texts(size: int):
    """A function for mapInArrow that appends the fingerprint of ``text`` to the other columns."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = batch.drop_columns(["text"])
            for first, texts in text_chunks(batch.column("text")):
                sizes, hashes = [], []
                for text in texts:
                    parts = shingles(text, size)
                    sizes.append(len(parts))
                    hashes.append(np.fromiter((xxhash.xxh64_intdigest(p, SEED) for p in parts), np.uint64, len(parts)))
                bits = majority_bits(np.concatenate(hashes), np.array(sizes))
                rows = kept.slice(first, len(texts))
                yield rows.append_column("fingerprint", pa.array(bits.view(np.int64)))

    return add


def covering_masks(radius: int) -> list[int]:
    """Masks of which at least one hides any ``radius`` of the 64 bits."""
    vectors = [1 + bit % (2 ** (radius + 1) - 1) for bit in range(BITS)]
    return [
        sum(1 << bit for bit, own in enumerate(vectors) if (own & v).bit_count() % 2)
        for v in range(1, 2 ** (radius + 1))
    ]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _masked(fingerprint: Column, masks: list[int]) -> Column:
    return F.inline(
        F.array(
            *(
                F.struct(F.lit(i).alias("table"), fingerprint.bitwiseAND(F.lit(_signed(m)).cast("bigint")).alias("key"))
                for i, m in enumerate(masks)
            )
        )
    )


def link_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Link distinct fingerprints (fingerprint, node) within RADIUS bits: edges (a, b) of nodes.

    The edges connect everything that is linked directly or through others; they don't list each
    pair within the radius.
    """
    tables = fingerprints.select("fingerprint", "node", _masked(F.col("fingerprint"), covering_masks(RADIUS)))
    shared = tables.groupBy("table", "key").agg(F.count("*").alias("n")).filter("n > 1").drop("n")
    near = tables.join(shared, ["table", "key"]).select("fingerprint", "node").distinct()
    changes = F.array(F.lit(0).cast("bigint"), *(F.lit(_signed(1 << bit)).cast("bigint") for bit in range(BITS)))
    places = near.select("node", "fingerprint", F.explode(changes).alias("change")).select(
        "node", F.col("fingerprint").bitwiseXOR(F.col("change")).alias("place")
    )
    return (
        places.groupBy("place")
        .agg(F.min("node").alias("b"), F.collect_list("node").alias("nodes"))
        .filter(F.size("nodes") > 1)
        .select(F.explode("nodes").alias("a"), "b")
        .filter("a > b")
        .distinct()
    )


def group_near_duplicates(docs: DataFrame) -> DataFrame:
    """Fingerprint every text of ``docs`` (doc_id, text, ...) and group those that are linked.

    Returns each input row without its text, plus ``fingerprint`` (bigint) and ``component_id``, the
    smallest doc_id that links lead to. Texts without words, null ones too, have fingerprint zero
    and are linked like any other. Repeated rows are kept and share a group; a row without doc_id
    gets its group like any other.
    """
    prints = materialize(
        docs.mapInArrow(
            fingerprint_texts(SHINGLE_WORDS),
            ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != "text")
            + ", fingerprint bigint",
        ),
        "fingerprints",
    )
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    edges = link_fingerprints(first.filter("node is not null"))
    joined = first.join(connected_components(edges), "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return prints.join(joined, "fingerprint")


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of every document: doc_id, fingerprint in hex, component_id."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return group_near_duplicates(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_first_of_group(docs: DataFrame) -> DataFrame:
    """The documents without near-duplicates: of each group the one with the smallest doc_id stays.

    Each row is judged by itself, so unlike texts stay even if they share a doc_id. Rows whose doc_id is
    null stay too. Of equal rows one stays.
    """
    named = docs.filter("doc_id is not null").withColumn("group_row", F.xxhash64("doc_id", "text"))
    groups = group_near_duplicates(named.select(F.col("group_row").alias("doc_id"), F.col("doc_id").alias("own_id"), "text"))
    first = F.min(F.struct("own_id", "doc_id"))
    kept = groups.groupBy("component_id").agg(first.alias("first")).select(F.col("first.doc_id").alias("group_row"))
    unlike = named.join(kept, "group_row", "left_semi").dropDuplicates(["group_row"]).drop("group_row")
    return unlike.unionByName(docs.filter("doc_id is null"))
