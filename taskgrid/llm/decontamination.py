"""Finds benchmark items in documents.

A document window as long as an item can only be similar to it if they share a shingle, so windows
are laid wherever a shingle of an item stands in a text, in line with its place in the item. Each
window gets a SimHash fingerprint, whose blocks are looked up in an index of the items' blocks: of two
fingerprints within ``RADIUS`` bits, some block differs in no more than its even share of them. Items
within the radius count as found if the weighted similarity of their shingles, each weighing as often
as it occurs, is ``MIN_SIMILARITY`` or more.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskgrid.llm.simhash import majority_bits
from taskgrid.llm.text_arrays import KeyIndex, join_texts, mix, owners, text_chunks, word_bounds, word_hashes
from taskgrid.storage import materialize

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
#: Wide enough for nearly all windows that are just similar enough.
RADIUS = 19
#: Fingerprints are cut into blocks of one byte.
BLOCKS = 8
#: Items sent to the executors at once; more items take further passes over the documents.
ITEMS_PER_PASS = 5_000


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` word hashes."""
    out = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for i in range(size):
        out = mix(out + words[i : i + len(out)])
    return out


class BlockIndex:
    """Finds the fingerprints within ``radius`` bits of a given one."""

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self.fingerprints, self.radius = fingerprints, radius
        values = np.arange(256, dtype=np.uint8)
        near = np.bitwise_count(values[:, None] ^ values) <= radius // BLOCKS
        blocks = fingerprints.view(np.uint8).reshape(-1, BLOCKS)
        # For each block and each value of it, one bit per fingerprint: whether its own block is near.
        self.near = np.stack([np.packbits(near[:, blocks[:, b]], axis=1) for b in range(BLOCKS)])

    def find(self, fingerprint: np.uint64) -> np.ndarray:
        """Positions of the fingerprints within the radius, in ascending order."""
        own = np.array([fingerprint], np.uint64).view(np.uint8)
        met = np.bitwise_or.reduce(self.near[np.arange(BLOCKS), own])
        found = np.flatnonzero(np.unpackbits(met, count=len(self.fingerprints)))
        return found[np.bitwise_count(self.fingerprints[found] ^ fingerprint) <= self.radius]


class ItemIndex:
    """Benchmark items by shingle, and their fingerprints."""

    def __init__(self, ids: list[int], texts: list[str]):
        """Items without words are left out."""
        data, ends = join_texts([t.encode().lower() for t in texts])
        starts, stops = word_bounds(data)
        hashes, owner = word_hashes(data, starts, stops), owners(starts, ends)
        words = [hashes[owner == i] for i in range(len(texts))]
        self.ids = np.array([i for i, w in zip(ids, words, strict=True) if len(w)], np.int64)
        words = [w for w in words if len(w)]
        self.lengths = np.array([len(w) for w in words], np.int64)
        # A shorter item is one shingle of all its words.
        self.sizes = np.minimum(self.lengths, SHINGLE_WORDS)
        own = [shingle_hashes(w, size) for w, size in zip(words, self.sizes, strict=True)]
        self.counts = [Counter(s.tolist()) for s in own]
        self.by_size = {}
        for size in np.unique(self.sizes):
            items = np.flatnonzero(self.sizes == size)
            keys = np.concatenate([own[i] for i in items])
            places = np.concatenate([np.arange(len(own[i])) for i in items])
            items = np.repeat(items, [len(own[i]) for i in items])
            order = np.argsort(keys, kind="stable")
            keys, first = np.unique(keys[order], return_index=True)
            self.by_size[int(size)] = KeyIndex(keys), np.append(first, len(order)), items[order], places[order]
        self.blocks = BlockIndex(majority_bits(np.concatenate(own), np.array([len(s) for s in own])), RADIUS)

    def windows(self, words: np.ndarray, owner: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Start and length of each window that shares a shingle of ``size`` words with an item."""
        index, first, items, places = self.by_size[size]
        shingles = shingle_hashes(words, size)
        found = index.find(shingles)
        hits = np.flatnonzero((found >= 0) & (owner[: len(found)] == owner[size - 1 :]))
        if not len(hits):
            return hits, hits
        n = first[found[hits] + 1] - first[found[hits]]
        entry = np.repeat(first[found[hits]] - np.cumsum(n) + n, n) + np.arange(n.sum())
        at, lengths = np.repeat(hits, n), self.lengths[items[entry]]
        left = np.searchsorted(owner, owner[at])
        right = np.searchsorted(owner, owner[at], side="right")
        starts = np.clip(at - places[entry], left, np.maximum(left, right - lengths))
        return tuple(np.unique(np.stack([starts, np.minimum(lengths, right - starts)]), axis=1))

    def search(self, words: np.ndarray, owner: np.ndarray) -> dict[tuple[int, int], tuple[float, int, int]]:
        """The best window of each (text, item) found: its similarity, start and length in words."""
        best: dict[tuple[int, int], tuple[float, int, int]] = {}
        for size in self.by_size:
            shingles = shingle_hashes(words, size)
            for start, length in zip(*self.windows(words, owner, size), strict=True):
                own = shingles[start : start + length - size + 1]
                items = self.blocks.find(majority_bits(own, np.array([len(own)]))[0])
                items = items[self.sizes[items] == size]
                counts = Counter(own.tolist()) if len(items) else None
                for item in items:
                    both = (counts & self.counts[item]).total()
                    similarity = both / (counts.total() + self.counts[item].total() - both)
                    key = int(owner[start]), int(item)
                    if similarity >= MIN_SIMILARITY and similarity > best.get(key, (0,))[0]:
                        best[key] = similarity, int(start), int(length)
        return best


def _finder(shared):
    """Search whole texts for the items of a sent index."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            ids = batch.column("doc_id")
            for first, texts in text_chunks(batch.column("text")):
                data, ends = join_texts(texts)
                starts, stops = word_bounds(data)
                owner = owners(starts, ends)
                found = index.search(word_hashes(data, starts, stops), owner)
                if not found:
                    continue
                rows = [
                    (ids[first + text].as_py(), int(index.ids[item]), start - int(np.searchsorted(owner, text)), n, s)
                    for (text, item), (s, start, n) in found.items()
                ]
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), _TYPES, strict=True)]
                yield pa.record_batch(columns, names=_NAMES)

    return find


_NAMES = ["doc_id", "item_id", "first_word", "n_words", "similarity"]
_TYPES = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.float64()]


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The items of ``benchmark`` (item_id, text) in ``docs`` (doc_id, text).

    One row per input row and item found: doc_id, item_id, the place of the most similar window in
    words, and its similarity. Null or wordless texts and items match nothing. Repeated documents
    are reported each, as are repeated items. All items are looked for, in passes of ITEMS_PER_PASS.
    """
    spark = docs.sparkSession
    schema = "doc_id bigint, item_id bigint, first_word bigint, n_words bigint, similarity double"
    found = spark.createDataFrame([], schema)
    items: list = []

    def search(items: list) -> DataFrame:
        shared = spark.sparkContext.broadcast(ItemIndex([i.item_id for i in items], [i.text for i in items]))
        return found.union(docs.select("doc_id", "text").mapInArrow(_finder(shared), schema))

    worded = benchmark.select("item_id", "text").filter(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    for item in worded.toLocalIterator():
        items.append(item)
        if len(items) == ITEMS_PER_PASS:
            found, items = search(items), []
    return search(items) if items else found


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every benchmark item found in any document."""
    return find_benchmark_items(
        spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    )


def keep_uncontaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark item was found.

    Each row is judged by itself, also where a doc_id is missing or repeated. What was found is written
    first, so Spark knows how little it is and needn't shuffle the texts.
    """
    row = F.xxhash64("doc_id", "text")
    found = find_benchmark_items(docs.select(row.alias("doc_id"), "text"), benchmark)
    found = materialize(found.select(F.col("doc_id").alias("found_row")).distinct(), "contaminated")
    return docs.join(found, row == found["found_row"], "left_anti")
