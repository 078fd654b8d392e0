"""Scores the quality of texts with a generalised additive model that learns from labelled ones.

Each measure of a text is cut into bins, and each bin adds a value to the score. The values are learnt
by boosting: measures take turns, each with a shallow tree on what the others leave unexplained, and the
trees of one measure add up to its table. Then the pairs of measures that explain most of the rest get
tables of their own. A text is scored by looking up its bins and adding the values, and the tables show
what each measure contributes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskgrid.llm.text_arrays import END, join_texts, mix, owners, text_chunks, word_bounds, word_hashes
from taskgrid.storage import materialize

#: What is measured of each text. Shares of bytes come first, then words and lines.
MEASURES = (
    "upper", "lower", "digit", "beyond_ascii", "stop", "shout", "symbol", "bracket", "other_mark", "space",
    "log_words", "word_length", "long_words", "words_with_marks", "distinct_words", "words_as_before", "words_as_two_before",
    "log_lines", "words_per_line", "distinct_lines",
)
_CLASSES = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789", None, ".,;:", "!?", "#*$%&|<>~^_=+\\@", "()[]{}/", None, " \t\n\r\v\f")
#: Most labelled texts that the model learns from: those with the smallest hash.
TRAINING_TEXTS = 50_000
BINS = 32
PAIR_BINS = 8
PAIRS = 10
ROUNDS = 150
RATE = 0.1
#: Added to the weight of each leaf, so that small ones add little.
PRIOR_WEIGHT = 2.0
#: Documents with at least this score are predicted to be good.
GOOD_SCORE = 0.3


def _byte_classes() -> np.ndarray:
    classes = np.full(256, 8, np.uint8)
    classes[128:] = 3
    for i, characters in enumerate(_CLASSES):
        classes[list((characters or "").encode())] = i
    return classes


def _distinct(keys: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """How many different keys each owner has."""
    mixed = mix(keys + mix(owner.astype(np.uint64) + np.uint64(1)))
    return np.bincount(owner[np.unique(mixed, return_index=True)[1]], minlength=n)


def measure_texts(texts: list[bytes]) -> np.ndarray:
    """The measures of each text, one row per text. Shares of nothing are zero."""
    n = len(texts)
    data, text_ends = join_texts(texts)
    classes = _byte_classes()[data]
    inside = data != END[0]
    owner = np.repeat(np.arange(n), [len(t) for t in texts])
    shares = np.bincount(owner * 10 + classes[inside], minlength=10 * n).reshape(n, 10)

    starts, ends = word_bounds(data)
    words = word_hashes(data, starts, ends)
    of = owners(starts, text_ends)
    n_words = np.bincount(of, minlength=n)
    marks = np.cumsum((classes >= 5) & (classes < 9) & inside)

    def count(flags: np.ndarray) -> np.ndarray:
        return np.bincount(of[flags], minlength=n)

    def repeats(distance: int) -> np.ndarray:
        flags = np.zeros(len(words), bool)
        flags[distance:] = (words[distance:] == words[:-distance]) & (of[distance:] == of[:-distance])
        return count(flags)

    breaks = np.flatnonzero((data == 10) | ~inside)
    line_starts, line_ends = breaks[:-1] + 1, breaks[1:]
    filled = line_ends > line_starts
    line_starts, line_ends = line_starts[filled], line_ends[filled]
    line_of = owners(line_starts, text_ends)
    n_lines = np.bincount(line_of, minlength=n)

    some_words, some_lines = np.maximum(n_words, 1), np.maximum(n_lines, 1)
    length = ends - starts
    return np.column_stack(
        [
            shares / np.maximum(shares.sum(1, keepdims=True), 1),
            np.log1p(n_words),
            np.bincount(of, length, n) / some_words,
            count(length > 12) / some_words,
            count(marks[ends - 1] > marks[starts - 1]) / some_words,
            _distinct(words, of, n) / some_words,
            repeats(1) / some_words,
            repeats(2) / some_words,
            np.log1p(n_lines),
            n_words / some_lines,
            _distinct(word_hashes(data, line_starts, line_ends), line_of, n) / some_lines,
        ]
    )


def _measure_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept = batch.drop_columns(["text"])
        for first, texts in text_chunks(batch["text"], lower=False):
            measures = measure_texts(texts)
            arrays = pa.FixedSizeListArray.from_arrays(pa.array(measures.ravel()), len(MEASURES)).cast(pa.list_(pa.float64()))
            yield kept.slice(first, len(texts)).append_column("measures", arrays)


def add_measures(docs: DataFrame) -> DataFrame:
    """Replace the column ``text`` by ``measures``, an array in the order of MEASURES; null counts as empty."""
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != "text")
    return docs.mapInArrow(_measure_batches, f"{kept}, measures array<double>")


@dataclass
class AdditiveModel:
    """Tables of values per bin of one measure or of a pair; their sum is the log-odds of label 1."""

    start: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: list[tuple[int, int]]
    pair_tables: list[np.ndarray]

    def score(self, measures: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of measures."""
        bins = find_bins(measures, self.edges)
        total = np.full(len(measures), self.start)
        for i, table in enumerate(self.tables):
            total += table[bins[:, i]]
        for (a, b), table in zip(self.pairs, self.pair_tables, strict=True):
            total += table[_coarse(bins[:, a]), _coarse(bins[:, b])]
        return 1 / (1 + np.exp(-total))


def find_bins(measures: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    """The bin of each value; a value on an edge belongs to the bin above."""
    return np.column_stack([np.searchsorted(e, measures[:, i], side="right") for i, e in enumerate(edges)])


def _coarse(bins: np.ndarray) -> np.ndarray:
    return bins * PAIR_BINS // BINS


def _gain(slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return slope**2 / (weight + PRIOR_WEIGHT)


def _best_cut(slope: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where to cut the last axis in two, and the gain of the two parts."""
    below, below_weight = np.cumsum(slope, -1), np.cumsum(weight, -1)
    above, above_weight = below[..., -1:] - below, below_weight[..., -1:] - below_weight
    gains = _gain(below, below_weight) + _gain(above, above_weight)
    cut = np.argmax(gains, -1)
    return cut + 1, np.take_along_axis(gains, cut[..., None], -1)[..., 0]


def _grow(slope: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """A shallow tree over the bins of one measure, as one value per bin."""
    cut = int(_best_cut(slope, weight)[0])
    if not depth or cut == len(slope):
        return np.full(len(slope), slope.sum() / (weight.sum() + PRIOR_WEIGHT))
    return np.concatenate([_grow(slope[part], weight[part], depth - 1) for part in (slice(cut), slice(cut, None))])


def _grow_pair(slope: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """A tree that cuts one measure, then each part by the other: one value per pair of bins, and its gain."""
    best, gain = None, -1.0
    for turned in (False, True):
        s, w = (slope.T, weight.T) if turned else (slope, weight)
        # The gain of each first cut: the best second cuts of what lies below and above it.
        parts = [(np.cumsum(s, 0), np.cumsum(w, 0))]
        parts.append((s.sum(0) - parts[0][0], w.sum(0) - parts[0][1]))
        cuts, gains = zip(*(_best_cut(*part) for part in parts), strict=True)
        first = int(np.argmax(gains[0] + gains[1]))
        if gains[0][first] + gains[1][first] > gain:
            gain = float(gains[0][first] + gains[1][first])
            best = np.empty_like(s)
            for rows, (ps, pw), cut in zip((slice(first + 1), slice(first + 1, None)), parts, cuts, strict=True):
                for columns in (slice(cut[first]), slice(cut[first], None)):
                    best[rows, columns] = ps[first, columns].sum() / (pw[first, columns].sum() + PRIOR_WEIGHT)
            best = best.T if turned else best
    return best, gain


def fit_model(measures: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Learn the tables from measures and 0/1 labels. Labels that are all alike give a constant score."""
    share = (labels.sum() + 1) / (len(labels) + 2)
    start = float(np.log(share / (1 - share)))
    n = len(MEASURES)
    steps = np.linspace(0, 1, BINS + 1)[1:-1]
    edges = [np.quantile(measures[:, i], steps) if len(labels) else np.zeros(BINS - 1) for i in range(n)]
    model = AdditiveModel(start, edges, [np.zeros(BINS) for _ in range(n)], [], [])
    if len(np.unique(labels)) < 2:
        return model
    bins = find_bins(measures, edges)
    coarse = _coarse(bins)
    total = np.full(len(labels), start)

    def histograms(places: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return np.bincount(places, labels - chance, size), np.bincount(places, chance * (1 - chance), size)

    for _ in range(ROUNDS):
        for i, table in enumerate(model.tables):
            step = RATE * _grow(*histograms(bins[:, i], BINS))
            table += step
            total += step[bins[:, i]]

    def grow_pair(pair: tuple[int, int]) -> tuple[np.ndarray, float]:
        places = coarse[:, pair[0]] * PAIR_BINS + coarse[:, pair[1]]
        return _grow_pair(*(h.reshape(PAIR_BINS, PAIR_BINS) for h in histograms(places, PAIR_BINS**2)))

    model.pairs = sorted(combinations(range(n), 2), key=lambda pair: -grow_pair(pair)[1])[:PAIRS]
    model.pair_tables = [np.zeros((PAIR_BINS, PAIR_BINS)) for _ in model.pairs]
    for _ in range(ROUNDS // 3):
        for (a, b), table in zip(model.pairs, model.pair_tables, strict=True):
            step = RATE * grow_pair((a, b))[0]
            table += step
            total += step[coarse[:, a], coarse[:, b]]
    return model


def train(labelled: DataFrame) -> AdditiveModel:
    """Fit a model to rows of (measures, label), at most TRAINING_TEXTS of them; those without label are ignored."""
    rows = labelled.filter("label is not null").select("measures", F.col("label").cast("double").alias("label"))
    sample = rows.orderBy(F.xxhash64("measures"), "label").limit(TRAINING_TEXTS).toPandas()
    measures = np.array(sample["measures"].tolist(), float).reshape(-1, len(MEASURES))
    return fit_model(measures, sample["label"].to_numpy(float))


def score_measures(measured: DataFrame, model: AdditiveModel) -> DataFrame:
    """Replace the column ``measures`` by ``score``, the probability of label 1."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            measures = batch["measures"].flatten().to_numpy().reshape(-1, len(MEASURES))
            yield batch.drop_columns(["measures"]).append_column("score", pa.array(model.score(measures)))

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in measured.schema if f.name != "measures")
    return measured.mapInArrow(score, f"{kept}, score double")


def score_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality of every document, learnt from four fifths of the labelled ones."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    measured = materialize(add_measures(docs), "text_measures")
    model = train(measured.join(labels.filter(~held_out), "doc_id"))
    scored = score_measures(measured, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))
