"""Finds secrets in texts, scanning each distinct text once for each version of a rule.

The ledger is a Parquet dataset that remembers which texts, addressed by their SHA-256, were scanned
for which rules, and what was found. A run scans only texts and rules that it lacks, adds what it
finds, and joins the findings back to every row that holds the text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskgrid.llm.spans import Pattern, add_matches, count_kind, join_spans, place_matches
from taskgrid.storage import work_path

_ASSIGN = (
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
#: Rules in the order of their findings. A kind ends in its rule's version: raise it on every change.
BASE_RULES = (
    Pattern("assign.1", _ASSIGN),
    Pattern("access.1", r"AKIA[A-Z0-9]{16,}", ("AKIA",)),
    Pattern("hex.1", r"[0-9a-f]{24,}"),
)
MORE_RULES = (
    Pattern("private_key.1", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----", ("PRIVATE KEY-----",)),
    Pattern("web_token.1", r"eyJ[A-Za-z0-9_-]{8,}+\.eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{16,}", (".eyJ",)),
    Pattern("prefixed.1", r"\b(?:gh[pousr]_|xox[abp]-|sk_live_)[A-Za-z0-9-]{20,}", ("gh", "xox", "sk_live_")),
)
RULES = BASE_RULES + MORE_RULES
#: Shortest assigned value.
MIN_VALUE = 6
LEDGER = "blob_id string, rules array<string>, found array<struct<kind:string,start:bigint,end:bigint>>"


def scan_new_texts(docs: DataFrame, ledger_path: str, rules: Sequence[Pattern] = RULES) -> DataFrame:
    """Scan texts of ``docs`` (blob_id, text) for rules that the ledger hasn't seen on them.

    Returns the ledger's entries for all rules, this run's included. The folder is made if missing.
    """
    spark = docs.sparkSession
    spark.createDataFrame([], LEDGER).write.mode("ignore").parquet(ledger_path)
    seen = spark.read.schema(LEDGER).parquet(ledger_path)
    current = F.array(*(F.lit(p.kind) for p in rules))
    texts = docs.select("blob_id", "text")
    if seen.isEmpty():
        texts = texts.withColumn("pending", current)
    else:
        done = seen.groupBy("blob_id").agg(F.flatten(F.collect_set("rules")).alias("done"))
        pending = F.array_except(current, F.coalesce("done", F.array().cast("array<string>")))
        texts = texts.join(done, "blob_id", "left").withColumn("pending", pending).drop("done")
    texts = texts.filter(F.size("pending") > 0).dropDuplicates(["blob_id"])
    scanned = add_matches(texts, rules, F.col("pending"))
    value = F.regexp_extract("value", _ASSIGN, 1)
    entry = F.struct("kind", F.col("start").cast("bigint").alias("start"), F.col("end").cast("bigint").alias("end"))
    # Every scanned text gets an entry, so texts without matches are placed with an empty one.
    nothing = F.struct(
        F.lit("").alias("kind"), F.lit(0).alias("number"), F.lit("").alias("value"), F.lit(0).alias("gap"),
        F.lit("").alias("before"), F.lit("").alias("after"),
    )
    rows = scanned.withColumn("matches", F.concat("matches", F.array(nothing)))
    valid = (F.col("kind") != "") & (~F.startswith("kind", F.lit("assign.")) | (F.length(value) >= MIN_VALUE))
    placed = place_matches(rows.select(F.struct("blob_id", "pending").alias("blob"), "matches"), "blob")
    (
        placed.groupBy("blob")
        .agg(F.collect_list(F.when(valid, entry)).alias("found"))
        .select("blob.blob_id", F.col("blob.pending").alias("rules"), "found")
        .write.mode("append")
        .parquet(ledger_path)
    )
    return spark.read.schema(LEDGER).parquet(ledger_path)


def find_secrets(docs: DataFrame, ledger_path: str, rules: Sequence[Pattern] = RULES) -> DataFrame:
    """The secrets in each row of ``docs`` (doc_id, text): doc_id, blob_id and ``found``.

    ``found`` is an array of (kind, start, end) by start, then in the order of ``rules``; kinds have
    no version there. Null and empty texts hold none. Rows with equal texts share one scan.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("blob_id", F.sha2("text", 256))
    order = F.array(*(F.lit(p.kind) for p in rules))
    entries = scan_new_texts(docs, ledger_path, rules).select("blob_id", F.inline("found"))
    found = (
        entries.withColumn("rank", F.array_position(order, F.col("kind")))
        .filter("rank > 0")
        .groupBy("blob_id")
        .agg(F.sort_array(F.collect_set(F.struct("start", "rank", "kind", "end"))).alias("spans"))
        .select(
            "blob_id",
            F.transform(
                "spans",
                lambda s: F.struct(F.split_part(s["kind"], F.lit("."), F.lit(1)).alias("kind"), s["start"].alias("start"), s["end"].alias("end")
                ),
            ).alias("found"),
        )
    )
    none = F.array().cast("array<struct<kind:string,start:bigint,end:bigint>>")
    return docs.drop("text").join(found, "blob_id", "left").select("doc_id", "blob_id", F.coalesce("found", none).alias("found"))


def scan_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The secrets in every document, with a new ledger below the checkpoint folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    kinds = [p.kind.partition(".")[0] for p in BASE_RULES]
    base = F.filter("found", lambda s: s["kind"].isin(kinds))
    return find_secrets(docs, work_path(spark, "secret_ledger")).select(
        "doc_id",
        *(count_kind("found", kind) for kind in kinds),
        F.sha2(join_spans(base), 256).alias("base_sha256"),
        join_spans(F.col("found")).alias("spans"),
        "blob_id",
    )
