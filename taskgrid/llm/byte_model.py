"""Scores texts with a byte model trained on the corpus by partial matching.

The model predicts each byte of a text, and its end, from the five bytes before it. It is a trie of
byte contexts with counts. Where the longest known context has not seen the next byte, it escapes to
the next shorter one and leaves out the bytes that the longer one knew (symbol exclusion). The
escape mass of a context is its number of distinct followers.

The trie has every byte sequence of the training texts. Up to ``SENT_SEQUENCES`` of them, the most
frequent ones, are sent to all executors; what these can't tell is looked up in the whole trie with a
join. So scores don't depend on what is sent. Beside the model's score, each text gets the score of
its words by smoothed word frequency; words rarer than ``WORD_SHARE`` are looked up with a join too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taskgrid.llm.text_arrays import (
    KeyIndex,
    count_keys,
    join_texts,
    owners,
    text_chunks,
    word_bounds,
    word_hashes,
)
from taskgrid.storage import materialize

#: Bytes of context.
ORDER = 5
#: Most byte sequences, of all lengths together, that are sent to all executors.
SENT_SEQUENCES = 2**20
WORD_SHARE = 2.0**-21
#: Keys that a task counts before it hands them on.
HELD_KEYS = 4_000_000
#: Kind of the rows that count words; the others are byte sequences of that length.
WORD = 0
#: Stands for the end of a text among the words.
END_KEY = 0

#: Contexts of sequences up to this length are few, and many sequences share them.
_SHORT = 3
_LEVEL = np.uint64(56)
_BYTE = np.uint64(8)


def _sequences(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each byte of the texts and each text's end: it and the ORDER bytes before, packed."""
    wide = data.astype(np.uint64)
    packed = wide[ORDER:].copy()
    for back in range(1, ORDER + 1):
        packed |= wide[ORDER - back : len(wide) - back] << np.uint64(8 * back)
    predicted = np.ones(len(packed), bool)
    for extra in range(1, ORDER):
        predicted[ends + extra - ORDER] = False
    return packed[predicted]


def _shorter(packed: np.ndarray, length: int) -> np.ndarray:
    return packed & np.uint64((1 << (8 * length)) - 1)


def count_training_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count words and byte sequences of the texts in a partition: rows of (kind, key, n)."""
    held: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {WORD: [], ORDER + 1: []}

    def merged(kind: int) -> tuple[np.ndarray, np.ndarray]:
        keys, counts = zip(*held[kind], strict=True)
        return count_keys(np.concatenate(keys), np.concatenate(counts))

    def rows(kind: int, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        kinds = np.full(len(keys), kind, np.int8)
        return pa.record_batch([kinds, keys.view(np.int64), counts], names=["kind", "key", "n"])

    def flush() -> Iterator[pa.RecordBatch]:
        if held[WORD]:
            yield rows(WORD, *merged(WORD))
            keys, counts = merged(ORDER + 1)
            yield rows(ORDER + 1, keys, counts)
            for length in range(ORDER, 0, -1):
                keys, counts = count_keys(_shorter(keys, length), counts)
                yield rows(length, keys, counts)
        for parts in held.values():
            parts.clear()

    for batch in batches:
        for _, texts in text_chunks(batch.column("text")):
            data, ends = join_texts(texts, ORDER)
            words, n = count_keys(word_hashes(data, *word_bounds(data)))
            held[WORD] += [(words, n), (np.array([END_KEY], np.uint64), np.array([len(texts)]))]
            held[ORDER + 1].append(count_keys(_sequences(data, ends)))
            if len(held[WORD]) > 64:
                for kind in held:
                    held[kind] = [merged(kind)]
                if sum(len(parts[0][0]) for parts in held.values()) > HELD_KEYS:
                    yield from flush()
    yield from flush()


class ByteModel:
    """The trie as flat arrays; level L holds sequences of L bytes, the last one predicted."""

    def __init__(self, length, context, symbol, n, total, distinct):
        """One entry per kept sequence; ``total`` and ``distinct`` describe its context."""
        length, context = length.astype(np.uint64), context.astype(np.uint64)
        symbol, n = symbol.astype(np.uint64), n.astype(np.float64)
        self.sequences = KeyIndex(length << _LEVEL | context << _BYTE | symbol)
        context_keys, first, of = np.unique(
            (length - np.uint64(1)) << _LEVEL | context, return_index=True, return_inverse=True
        )
        self.contexts = KeyIndex(context_keys)
        kept = np.bincount(of, n, len(context_keys))
        mass = total[first] + distinct[first].astype(np.float64)
        with np.errstate(divide="ignore"):
            self.seen = np.log10(n)
            self.plain = np.append(self.seen - np.log10(mass)[of], 0)
            self.escape = np.log10(mass - kept)
        # What is left of the next shorter context when the followers of this one are left out.
        below = np.flatnonzero(length > 1)
        size = length[below] - np.uint64(1)
        tail = (np.uint64(1) << _BYTE * size) - np.uint64(1)
        shorter = (context << _BYTE | symbol)[below] & tail
        suffix = self.sequences.find(size << _LEVEL | shorter)
        excluded = np.bincount(of[below], n[suffix], len(context_keys))
        left = np.ones(len(context_keys))
        left[of[below]] = mass[of[suffix]] - excluded[of[below]]
        self.mass, self.left = np.log10(mass), np.log10(left)
        self.unseen = -np.log10(max(1, 256 - int((length == 1).sum())))

    def log10_of_seen(self, packed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """As ``log10``, but 0 for sequences that the trie lacks in full length; also their positions."""
        at = self.sequences.find(packed | np.uint64(ORDER + 1) << _LEVEL)
        return self.plain[at], np.flatnonzero(at < 0)

    def log10(self, packed: np.ndarray) -> np.ndarray:
        """Log10 probability of the last byte of each packed sequence, given those before."""
        out, rest = self.log10_of_seen(packed)
        sequence, above = packed[rest], np.full(len(rest), -1)
        for length in range(ORDER, -1, -1):
            at = self.contexts.find(sequence >> _BYTE | np.uint64(length) << _LEVEL)
            fell = np.flatnonzero(at >= 0)
            known, after = at[fell], above[fell]
            out[rest[fell]] += self.escape[known] - np.where(after >= 0, self.left[after], self.mass[known])
            above[fell] = known
            if not length:
                break
            sequence = _shorter(sequence, length)
            at = self.sequences.find(sequence | np.uint64(length) << _LEVEL)
            hit = at >= 0
            known, after = at[hit], above[hit]
            out[rest[hit]] += np.where(after >= 0, self.seen[known] - self.left[after], self.plain[known])
            rest, above, sequence = rest[~hit], above[~hit], sequence[~hit]
        out[rest] += self.unseen
        return out


def least_sent(counts: DataFrame) -> int:
    """How often a sequence must occur to be sent: a power of two, 1 if the whole trie is sent."""
    bits = F.length(F.bin("n")).alias("bits")
    sizes = counts.filter(F.col("kind") > WORD).groupBy(bits).agg(F.count("*").alias("sequences")).collect()
    room = SENT_SEQUENCES
    for size in sorted(sizes, reverse=True):
        room -= size.sequences
        if room < 0:
            return 2**size.bits
    return 1


def trie_entries(counts: DataFrame, least: int = 1) -> DataFrame:
    """Sequences that occur ``least`` times, with the total and number of all followers of their context."""
    follower = F.struct((F.col("key") % 256).alias("symbol"), "n")
    return (
        counts.filter(F.col("kind") > WORD)
        .groupBy("kind", F.shiftrightunsigned("key", 8).alias("context"))
        .agg(
            F.sum("n").alias("total"),
            F.count("*").alias("distinct"),
            F.collect_list(F.when(F.col("n") >= least, follower)).alias("kept"),
        )
        .select("kind", "context", "total", "distinct", F.inline("kept"))
    )


def train(counts: DataFrame, least: int = 1) -> ByteModel:
    """Build the trie from summed counts (kind, key, n) of sequences that occur ``least`` times."""
    table = trie_entries(counts, least).toArrow()
    names = ["kind", "context", "symbol", "n", "total", "distinct"]
    return ByteModel(*(table.column(name).to_numpy() for name in names))


def look_up(counts: DataFrame, sequences: DataFrame) -> DataFrame:
    """What ``ByteModel.log10`` gives with the whole trie, by joins: (key, log) for each distinct key.

    A sequence that was not seen has the probability of the next shorter one times a factor of its
    context: the share of the context's escape mass, over what its followers leave of the shorter one.
    """

    def tail(key: Column, length: Column) -> Column:
        return key % F.call_function("shiftleft", F.lit(1).cast("bigint"), (8 * length).cast("int"))

    entries = trie_entries(counts).withColumn("mass", F.col("total") + F.col("distinct"))
    key = F.col("context") * 256 + F.col("symbol")
    shorter = entries.select(
        (F.col("kind") + 1).alias("kind"), key.alias("tail"), F.col("n").alias("shorter_n"), F.col("mass").alias("shorter_mass")
    )
    escape = F.log10("distinct") - F.log10("mass")
    left = F.col("shorter_mass") - F.col("excluded")
    unseen = F.greatest(F.lit(1), 256 - F.col("distinct"))
    contexts = (
        entries.withColumn("tail", tail(key, F.col("kind") - 1))
        .join(shorter, ["kind", "tail"], "left")
        .groupBy("kind", "context")
        .agg(
            F.first("mass").alias("mass"),
            F.first("distinct").alias("distinct"),
            F.first("shorter_mass").alias("shorter_mass"),
            F.sum("shorter_n").alias("excluded"),
            F.map_from_entries(F.collect_list(F.struct("symbol", "n"))).alias("followers"),
        )
        .select(
            "kind",
            "context",
            "mass",
            "followers",
            (escape + F.when(F.col("kind") == 1, -F.log10(unseen)).otherwise(F.log10("shorter_mass") - F.log10(left))).alias("factor"),
        )
    )
    suffixes = sequences.select("key", F.explode(F.sequence(F.lit(1), F.lit(ORDER + 1))).alias("kind")).select(
        "key", "kind", F.shiftrightunsigned(tail(F.col("key"), F.col("kind")), 8).alias("context")
    )
    short = F.col("kind") <= _SHORT
    near = suffixes.filter(short).join(F.broadcast(contexts.filter(short)), ["kind", "context"])
    far = suffixes.filter(~short).join(contexts.filter(~short), ["kind", "context"])
    n = F.element_at("followers", F.col("key") % 256)
    return (
        near.union(far)
        .select("key", "kind", "factor", (F.log10(n) - F.log10("mass")).alias("seen"))
        .groupBy("key")
        .agg(
            F.max_by("seen", F.when(F.col("seen").isNotNull(), F.col("kind"))).alias("seen"),
            F.sum(F.when(F.col("seen").isNull(), F.col("factor"))).alias("factors"),
        )
        .select("key", (F.coalesce("seen", F.lit(0.0)) + F.coalesce("factors", F.lit(0.0))).alias("log"))
    )


def _by_text(keys: np.ndarray, owner: np.ndarray, texts: int) -> tuple[pa.ListArray, pa.ListArray]:
    """The distinct keys of each text and how often each occurs there."""
    order = np.lexsort((keys, owner))
    keys, of = keys[order], owner[order]
    new = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]) | (of[1:] != of[:-1])][: len(keys)])
    offsets = pa.array(np.searchsorted(of[new], np.arange(texts + 1)).astype(np.int32))
    times = np.diff(np.append(new, len(keys)))
    return (
        pa.ListArray.from_arrays(offsets, pa.array(keys[new].view(np.int64))),
        pa.ListArray.from_arrays(offsets, pa.array(times)),
    )


def _scorer(shared):
    """Score whole texts; words and sequences that the sent tables lack are returned with their counts."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, whole, words, word_counts, size, distinct = shared.value
        index = KeyIndex(words)
        floor = 0.5 * (distinct + 1) + size

        for batch in batches:
            for first, texts in text_chunks(batch.column("text")):
                data, ends = join_texts(texts, ORDER)
                lengths = np.array([len(t) + 1 for t in texts])
                packed = _sequences(data, ends)
                if whole:
                    logs, open_ = model.log10(packed), np.zeros(0, np.int64)
                else:
                    logs, open_ = model.log10_of_seen(packed)
                logs = np.add.reduceat(logs, np.cumsum(lengths) - lengths)
                sequences, sequence_times = _by_text(packed[open_], owners(open_, np.cumsum(lengths)), len(texts))

                starts, stops = word_bounds(data)
                hashes, owner = word_hashes(data, starts, stops), owners(starts, ends)
                hashes = np.append(hashes, np.full(len(texts), END_KEY, np.uint64))
                owner = np.append(owner, np.arange(len(texts)))
                at = index.find(hashes)
                known = at >= 0
                base = np.bincount(owner[known], np.log10((word_counts[at[known]] + 0.5) / floor), len(texts))
                rare, times = _by_text(hashes[~known], owner[~known], len(texts))
                yield pa.record_batch(
                    {
                        **{c: batch.column(c).slice(first, len(texts)) for c in ("doc_id", "held_out")},
                        "n_tokens": np.bincount(owner, minlength=len(texts)),
                        "n_frequent": np.bincount(owner[known], minlength=len(texts)),
                        "frequent_score": base,
                        "score": logs,
                        "rare": rare,
                        "times": times,
                        "sequences": sequences,
                        "sequence_times": sequence_times,
                    }
                )

    return score


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score every text of ``docs`` (doc_id, text) with a model of those not ``held_out``.

    One row per input row: doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score.
    Null and empty texts have one token, the end. Equal rows are scored each. Without training
    texts every byte is equally likely and no token is known.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    counts = materialize(
        docs.filter(~F.col("held_out"))
        .select("text")
        .mapInArrow(count_training_keys, "kind tinyint, key bigint, n bigint")
        .groupBy("kind", "key")
        .agg(F.sum("n").alias("n")),
        "model_counts",
    )
    words = counts.filter(F.col("kind") == WORD).select("key", "n")
    size, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = words.filter(F.col("n") >= max(1.0, WORD_SHARE * size)).toArrow()
    least = least_sent(counts)
    shared = spark.sparkContext.broadcast(
        (
            train(counts, least),
            least == 1,
            frequent.column("key").to_numpy().view(np.uint64),
            frequent.column("n").to_numpy(),
            size,
            distinct,
        )
    )
    scored = materialize(
        docs.mapInArrow(
            _scorer(shared),
            "doc_id bigint, held_out boolean, n_tokens bigint, n_frequent bigint, frequent_score double, "
            "score double, rare array<bigint>, times array<bigint>, sequences array<bigint>, sequence_times array<bigint>",
        ).withColumn("row", F.monotonically_increasing_id()),
        "scored_texts",
    )
    floor = size + 0.5 * (distinct + 1)
    seen = F.coalesce("n", F.lit(0))
    rare = (
        scored.select("row", F.inline(F.arrays_zip(F.col("rare").alias("key"), F.col("times").alias("times"))))
        .join(words, "key", "left")
        .groupBy("row")
        .agg(
            F.sum(F.when(seen > 0, F.col("times")).otherwise(0)).alias("n_rare"),
            F.sum(F.col("times") * F.log10((seen + 0.5) / F.lit(floor))).alias("rare_score"),
        )
    )
    score = F.col("score")
    if least > 1:
        entries = scored.select("row", F.inline(F.arrays_zip(F.col("sequences").alias("key"), F.col("sequence_times").alias("times"))))
        logs = look_up(counts, entries.select("key").distinct())
        looked_up = entries.join(logs, "key").groupBy("row").agg(F.sum(F.col("times") * F.col("log")).alias("looked_up"))
        scored = scored.join(looked_up, "row", "left")
        score += F.coalesce("looked_up", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(size).cast("bigint").alias("train_tokens"),
        (F.col("frequent_score") + F.coalesce("rare_score", F.lit(0.0))).alias("base_score"),
        score.alias("score"),
    )


def score_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents; a fifth of them, chosen by id, is held out of training."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return score_texts(docs, F.crc32(F.col("doc_id").cast("string")) % 5 == 1)
