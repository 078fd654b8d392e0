"""Packs tokenised documents into as few sequences of fixed length as it can.

Documents longer than a sequence are cut; the rest stay whole. How pieces are combined is decided on
the histogram of their lengths, which has at most as many entries as a sequence has tokens, however
many documents there are. A linear program over combinations ("configurations") of lengths covers
the histogram: multiplicative weights price the lengths, a knapsack over the capacity finds the best
combination at these prices, and it is taken a whole number of times. Spark then deals the pieces of
each length to the places the plan has for that length.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from taskgrid.storage import materialize

SEQUENCE_TOKENS = 2048
SEPARATOR = 0
#: How sharply a length's price follows how far it lags behind.
STEP = 0.02
#: Configurations taken at the same prices.
CONFIGURATIONS = 8
#: Pieces of one length that are numbered together, on average.
GROUP_ROWS = 2_000
#: Words whose ids a task remembers.
HELD_WORDS = 2_000_000


class _Numbered(dict):
    """Numbers words in the order they are first asked for, and lists the new ones."""

    def __init__(self):
        self.new: list[bytes] = []

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        self.new.append(word)
        return number


class WordIds:
    """Token ids of texts, looked up word by word.

    White space only separates words for the tokenizer, so the ids of a text are those of its words
    in turn, and each distinct word needs to be tokenised only once.
    """

    def __init__(self, tokenizer_json: str):
        """``tokenizer_json``: the content of a tokenizer file of the kind that drops white space."""
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.forget()

    def forget(self) -> None:
        """Start with no known words."""
        self.known = _Numbered()
        self.ids, self.bounds = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def of_texts(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and how many each text has, the separator after each included."""
        # The tokenizer lower-cases too, but after it has looked for its special tokens ("<|...|>").
        words = [(text if b"<|" in text else text.lower()).split() for text in texts]
        if len(self.known) > HELD_WORDS:
            self.forget()
        counts = np.fromiter(map(len, words), np.int64, len(words))
        at = np.fromiter(map(self.known.__getitem__, chain.from_iterable(words)), np.int64, counts.sum())
        if self.known.new:
            new = [w.decode("utf-8", "replace") for w in self.known.new]
            self.known.new.clear()
            parts = [p.ids for p in self.tokenizer.encode_batch_fast(new, add_special_tokens=False)]
            sizes = np.fromiter(map(len, parts), np.int64, len(parts))
            self.bounds = np.append(self.bounds, self.bounds[-1] + np.cumsum(sizes))
            self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(parts), np.uint32, sizes.sum()))
        sizes = self.bounds[at + 1] - self.bounds[at]
        before = np.append(0, np.cumsum(sizes))
        ids = self.ids[np.repeat(self.bounds[at] - before[:-1], sizes) + np.arange(before[-1])]
        ends = before[np.cumsum(counts)]
        return np.insert(ids, ends, SEPARATOR), np.diff(ends, prepend=0) + 1


@lru_cache(maxsize=1)
def _word_ids(tokenizer_json: str) -> WordIds:
    """One table of words for all tasks that a Python worker runs."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordIds(tokenizer_json)


def _cutter(tokenizer_json):
    """Tokenise whole texts and cut them into pieces that fit a sequence."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_ids(tokenizer_json.value)
        for batch in batches:
            texts = batch.column("text").cast(pa.large_binary())
            for first in range(0, len(texts), 256):
                ids, sizes = words.of_texts([t or b"" for t in texts.slice(first, 256).to_pylist()])
                pieces = -(-sizes // SEQUENCE_TOKENS)
                owner = np.repeat(np.arange(len(sizes)), pieces)
                piece = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * SEQUENCE_TOKENS
                length = np.minimum(SEQUENCE_TOKENS, sizes[owner] - start)
                raw, at = memoryview(ids.astype("<u4").tobytes()), (np.cumsum(length) - length) * 4
                sums = [zlib.crc32(raw[a : a + 4 * n]) for a, n in zip(at.tolist(), length.tolist(), strict=True)]
                yield pa.record_batch(
                    {
                        "doc_id": batch.column("doc_id").slice(first, len(sizes)).take(pa.array(owner)),
                        "piece": piece.astype(np.int32),
                        "start": start,
                        "length": length,
                        "ids_crc32": np.array(sums, np.int64),
                    }
                )

    return cut


def _best_configurations(values: np.ndarray) -> Iterator[np.ndarray]:
    """The most valuable combinations of lengths, repeats allowed, that fit the capacity.

    ``values[n]`` is the value of a piece of length n, not positive where there is none. The first
    combination is the best; the others are the best with another first piece.
    """
    capacity = len(values) - 1
    best, choice = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for size in range(1, capacity + 1):
        gains = best[size - 1 :: -1] + values[1 : size + 1]
        top = int(gains.argmax())
        if gains[top] > best[size - 1]:
            best[size], choice[size] = gains[top], top + 1
        else:
            best[size] = best[size - 1]
    for first in np.argsort(-gains)[:CONFIGURATIONS].tolist():
        chosen = np.zeros(capacity + 1, np.int64)
        free = capacity
        piece = first + 1 if values[first + 1] > 0 else 0
        while free:
            chosen[piece] += piece > 0
            free -= max(1, piece)
            piece = int(choice[free])
        yield chosen


def plan_sequences(histogram: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """Combine pieces of the given lengths: (number of sequences, pieces of each length in one).

    Every round prices a length by its tokens times a weight, finds the best configurations at these
    prices and makes as many whole sequences of each as the pieces left allow. Weights grow for
    lengths that lag behind the others, so that long pieces get the short ones they need in time.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, n in histogram.items():
        left[length] = n
    wanted, tokens = np.maximum(left, 1), np.arange(capacity + 1)
    # Long pieces are harder to place, so they begin with more weight.
    weights = 1 + tokens / capacity
    plan = []
    while left.any():
        for number, configuration in enumerate(_best_configurations(np.where(left > 0, tokens * weights, -1.0))):
            chosen = np.minimum(configuration, left)
            free = capacity - int(chosen @ tokens)
            if number and free:
                continue
            # Best fit: room that a length in short supply left free goes to the longest piece that fits.
            while len(fits := np.flatnonzero(left[: free + 1] > chosen[: free + 1])):
                chosen[fits[-1]] += 1
                free -= int(fits[-1])
            used = np.flatnonzero(chosen)
            times = int((left[used] // chosen[used]).min())
            left -= times * chosen
            plan.append((times, dict(zip(used.tolist(), chosen[used].tolist(), strict=True))))
        behind = left / wanted - (left @ tokens) / (wanted @ tokens)
        weights *= np.exp(STEP * behind)
        weights /= weights.max()
    return plan


def _places(spark: SparkSession, plan: list[tuple[int, dict[int, int]]]) -> DataFrame:
    """For each length its places in order: ranks from ``low`` on go to sequences from ``sequence`` on."""
    ranks: dict[int, int] = {}
    rows, sequence = [], 0
    for times, pieces in plan:
        offset = 0
        for length, each in pieces.items():
            low = ranks.get(length, 0)
            ranks[length] = low + times * each
            rows.append((length, low, ranks[length], sequence, each, offset))
            offset += length * each
        sequence += times
    schema = "length bigint, low bigint, high bigint, sequence bigint, each bigint, offset bigint"
    table = spark.createDataFrame(rows, schema)
    return table.groupBy("length").agg(F.collect_list(F.struct("low", "high", "sequence", "each", "offset")).alias("places"))


def pack_texts(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Tokenise ``docs`` (doc_id, text), cut what is too long, and pack all pieces into sequences.

    One row per piece: doc_id, piece (from 0), start and length in its document's ids, ids_crc32 (of
    the ids as little-endian 32-bit numbers), sequence_id and offset. A separator follows each
    document's ids, so null and empty texts give one piece of length 1. Repeated rows are packed each.
    """
    spark = docs.sparkSession
    pieces = materialize(
        docs.select("doc_id", "text").mapInArrow(
            _cutter(spark.sparkContext.broadcast(tokenizer_json)),
            "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint",
        ),
        "pieces",
    )
    histogram = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = _places(spark, plan_sequences(histogram, SEQUENCE_TOKENS))
    # Number the pieces of each length: within groups of bounded size, then the groups.
    groups = F.ceil(F.aggregate("places", F.lit(0).cast("bigint"), lambda n, p: F.greatest(n, p["high"])) / GROUP_ROWS)
    grouped = pieces.join(F.broadcast(places), "length").withColumn(
        "group", F.pmod(F.xxhash64("doc_id", "piece"), groups)
    )
    sizes = grouped.groupBy("length", "group").count()
    before = Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select("length", "group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy("length", "group").orderBy("doc_id", "piece", "ids_crc32")
    rank = F.col("first") + F.col("number") - 1
    place = F.get(F.filter("places", lambda p: (p["low"] <= rank) & (rank < p["high"])), F.lit(0))
    return (
        grouped.withColumn("number", F.row_number().over(within))
        .join(firsts, ["length", "group"])
        .select("doc_id", "piece", "start", "length", "ids_crc32", place.alias("place"), (rank - place["low"]).alias("at"))
        .select(
            "doc_id",
            "piece",
            "start",
            "length",
            "ids_crc32",
            (F.col("place.sequence") + F.floor(F.col("at") / F.col("place.each"))).alias("sequence_id"),
            (F.col("place.offset") + F.col("at") % F.col("place.each") * F.col("length")).alias("offset"),
        )
    )


def default_tokenizer() -> str:
    """The tokenizer file that white-space-free ids come from, in the folder TOKENIZER_DIR."""
    return Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")


def pack_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents."""
    return pack_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"), default_tokenizer())
