"""The additive quality model: its measures against plain counts, and accuracy on texts it has not seen."""

import re

import numpy as np
from pyspark.sql import functions as F

from taskgrid.llm import quality_model

WORDS = "stone river quiet morning letter garden winter over the old bridge seven lamps burn again".split()


def sentence(rng, n):
    return " ".join(rng.choice(WORDS, n)).capitalize() + "."


def test_measures_equal_plain_counts():
    texts = ["", "One two two!\nOne two two!\n\nÉté 123 a b a b", " \n ", "x" * 20_000, "the " * 5000]
    for text, row in zip(texts, quality_model.measure_texts([t.encode() for t in texts]), strict=True):
        got = dict(zip(quality_model.MEASURES, row, strict=True))
        words, lines = re.findall(r"[^\x20\x09-\x0D]+", text), [line for line in text.split("\n") if line]
        assert np.isclose(got["upper"], len(re.findall("[A-Z]", text)) / max(len(text.encode()), 1))
        assert np.isclose(got["log_words"], np.log1p(len(words)))
        assert np.isclose(got["word_length"], len("".join(words).encode()) / max(len(words), 1))
        assert np.isclose(got["distinct_words"], len(set(words)) / max(len(words), 1))
        assert np.isclose(got["words_as_before"], sum(a == b for a, b in zip(words, words[1:], strict=False)) / max(len(words), 1))
        assert np.isclose(got["log_lines"], np.log1p(len(lines)))
        assert np.isclose(got["distinct_lines"], len(set(lines)) / max(len(lines), 1))


def test_pairs_learn_what_single_measures_cannot():
    rng = np.random.default_rng(3)
    measures = rng.random((4000, len(quality_model.MEASURES)))
    labels = ((measures[:, 2] > 0.5) != (measures[:, 5] > 0.5)).astype(float)
    model = quality_model.fit_model(measures[:3000], labels[:3000])
    assert model.pairs[0] == (2, 5)
    assert ((model.score(measures[3000:]) > 0.5) == labels[3000:]).mean() > 0.95


def test_held_out_texts_are_told_apart(spark):
    rng = np.random.default_rng(4)
    good = ["\n".join(sentence(rng, 12) for _ in range(rng.integers(2, 9))) for _ in range(300)]
    bad = [re.sub("[aeiou]", "#", t) if i % 2 else " ".join([t.split()[0]] * 50) for i, t in enumerate(good)]
    rows = [(i, t, i < 300, "s") for i, t in enumerate(good + bad)] + [(900, None, True, "s"), (901, "", None, "s"), (901, "", None, "s")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, label boolean, score_text string")
    measured = quality_model.add_measures(docs)
    model = quality_model.train(measured.filter("doc_id % 5 != 0"))
    scored = quality_model.score_measures(measured, model).filter("doc_id % 5 = 0 or doc_id > 600")
    assert scored.filter((F.col("score") > 0.5) != F.col("label")).filter("doc_id < 600").count() == 0
    assert scored.filter("score between 0 and 1").count() == 123
    assert quality_model.train(measured.filter("false")).score(np.zeros((1, len(quality_model.MEASURES)))) == 0.5
    assert quality_model.score_measures(measured.filter("false"), model).count() == 0
