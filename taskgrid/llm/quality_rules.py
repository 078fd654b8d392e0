"""Quality rules for documents, backed by how their whole host behaves.

Each document is measured against four rules. Failures are counted per host (the ``source`` column),
and the share of each host is shrunk towards that of all hosts with a beta prior fitted to the hosts.
A host with a shrunk share over ``HOST_LIMIT`` for any rule is rejected with all its documents, so
single bad pages don't condemn a small host, while a large host is judged by its own record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskgrid.storage import materialize

MIN_WORDS = 50
#: Most words in repeated three-word windows, in percent.
MAX_REPEATED_PERCENT = 50
#: Most symbols for each word.
MAX_SYMBOLS = 0.1
#: Largest share of lines that repeat an earlier one.
MAX_REPEATED_LINES = 0.3
HOST_LIMIT = 0.5
#: Bounds of the prior's weight, in documents.
PRIOR_WEIGHT = (1.0, 1000.0)

RULES = {
    "short": "n_words < {MIN_WORDS}",
    "repetitive": "100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words",
    "symbols": "n_symbols > {MAX_SYMBOLS} * n_words",
    "repeated_lines": "n_dup_lines > {MAX_REPEATED_LINES} * n_lines",
}
SPACES = " \t\n\x0b\f\r"


def measure_texts(docs: DataFrame) -> DataFrame:
    """Measure each whole text of ``docs`` (doc_id, source, text): one row per input row.

    Adds n_words, word_chars, n_symbols, n_lines and n_dup_lines (lines with a word), and
    n_repeat_words: the words that lie in a three-word window found more than once in the text.
    """
    text = F.coalesce("text", F.lit(""))
    trimmed = F.btrim(text, F.lit(SPACES))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.select(
        "doc_id",
        "source",
        words.alias("words"),
        lines.alias("lines"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).alias("n_symbols"),
    )
    windows = F.transform(
        F.slice("words", 1, F.greatest(F.size("words") - 2, F.lit(0))),
        lambda word, i: F.struct(
            F.xxhash64(word, F.get("words", i + 1), F.get("words", i + 2)).alias("key"), i.alias("at")
        ),
    )
    measured = split.select(
        "doc_id",
        "source",
        F.size("words").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        F.col("n_symbols").cast("bigint"),
        F.size("lines").cast("bigint").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.sort_array(windows).alias("windows"),
    )
    repeated = F.filter(
        "windows",
        lambda w, i: (w["key"] == F.get("windows", i - 1)["key"]) | (w["key"] == F.get("windows", i + 1)["key"]),
    )
    placed = measured.withColumn("at", F.sort_array(F.transform(repeated, lambda w: w["at"]))).drop("windows")
    # A window covers three words, or fewer if the next repeated window begins before its end.
    covered = F.aggregate(
        F.transform("at", lambda at, i: F.least(F.coalesce(F.get("at", i + 1) - at, F.lit(3)), F.lit(3))),
        F.lit(0).cast("bigint"),
        lambda total, n: total + n,
    )
    return placed.withColumn("n_repeat_words", covered).drop("at")


def host_verdicts(measured: DataFrame) -> DataFrame:
    """Per host (source): whether it is rejected, from rule columns that are true on failure."""
    hosts = materialize(
        measured.filter("source is not null")
        .groupBy("source")
        .agg(F.count("*").alias("n"), *(F.avg(F.col(rule).cast("int")).alias(rule) for rule in RULES)),
        "host_rates",
    )
    # The spread between hosts beyond what chance gives hosts of their size.
    facts = hosts.agg(
        *(
            F.struct(
                F.avg(r).alias("mean"), F.var_pop(r).alias("spread"), F.avg(1 / F.col("n")).alias("chance")
            ).alias(r)
            for r in RULES
        )
    ).first()
    rejected = F.lit(False)
    for rule in RULES:
        mean, spread, chance = facts[rule]
        if mean:
            among = max(spread - mean * (1 - mean) * chance, 1e-9)
            weight = min(max(mean * (1 - mean) / among - 1, PRIOR_WEIGHT[0]), PRIOR_WEIGHT[1])
            rejected |= (F.col(rule) * F.col("n") + mean * weight) / (F.col("n") + weight) > HOST_LIMIT
    return hosts.select("source", rejected.alias("host_rejected"))


def judge_quality(docs: DataFrame) -> DataFrame:
    """Judge each document of ``docs`` (doc_id, source, text): one row per input row.

    ``base_failed``: too short or too repetitive. ``kept``: passes these, and its host isn't rejected;
    the other rules count towards the host alone. Null texts count as empty and fail. Documents without a source are judged by
    their own text alone. Repeated rows are judged alike, and each counts for its host.
    """
    limits = {k: v for k, v in globals().items() if k.isupper() and isinstance(v, int | float)}
    measured = measure_texts(docs)
    measured = measured.select("*", *(F.expr(rule.format(**limits)).alias(name) for name, rule in RULES.items()))
    measured = materialize(measured, "measured_texts")
    base_failed = F.col("short") | F.col("repetitive")
    return measured.join(host_verdicts(measured), "source", "left").select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & ~F.coalesce("host_rejected", F.lit(False))).alias("kept"),
        "source",
        "host_rejected",
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    return judge_quality(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "source", "text"))


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass. Each row is judged by itself, also where a doc_id is missing or repeated."""
    row = F.xxhash64("doc_id", "source", "text")
    judged = judge_quality(docs.select(row.alias("doc_id"), "source", "text"))
    good = judged.filter("kept").select(F.col("doc_id").alias("good_row"))
    return docs.join(good, row == good["good_row"], "left_semi")
