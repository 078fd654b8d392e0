"""Removes boilerplate lines: lines that stand on many different sites.

A line's spread is the number of distinct sites (the ``source`` column) it occurs on. Each line hash
gets a HyperLogLog sketch of its sites; sketches of partitions merge by aggregation, so a line that
stands in a third of all documents never gathers them in one place. Where a sketch comes near the
limit, the line's sites are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskgrid.storage import materialize

#: A line on at least so many sites is boilerplate.
MIN_SITES = 10
#: Size of a sketch as a power of two, and the relative error that its estimates stay within.
SKETCH_LOG2, SKETCH_ERROR = 10, 0.15


def widespread_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Keys of ``lines`` (key, source, place) on at least ``min_sites`` sites, with the least place."""
    spread = materialize(
        lines.groupBy("key")
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("source", SKETCH_LOG2)).alias("sites"),
            F.count("*").alias("n"),
            F.min("place").alias("first"),
        )
        .filter((F.col("n") >= min_sites) & (F.col("sites") >= min_sites * (1 - SKETCH_ERROR))),
        "line_spread",
    )
    sure = F.col("sites") > min_sites * (1 + SKETCH_ERROR)
    counted = (
        lines.join(spread.filter(~sure).select("key"), "key", "left_semi")
        .filter("source is not null")
        .select("key", "source")
        .distinct()
        .groupBy("key")
        .count()
        .filter(F.col("count") >= min_sites)
        .select("key")
    )
    near = spread.filter(~sure).join(counted, "key", "left_semi")
    return spread.filter(sure).union(near).select("key", "first")


def remove_boilerplate(docs: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Remove boilerplate lines from the texts of ``docs`` (doc_id, source, text, ...).

    Returns all rows and columns, with ``text`` cleaned, plus ``n_removed`` lines, which replaces a column
    of that name. Lines are compared
    without outer white space; those without a word stay. Each boilerplate line stays once, in the
    document with the smallest doc_id, so text that was copied whole isn't lost. A document may end
    up empty. Null texts stay null. Rows without a source don't add to a line's spread; rows without
    doc_id keep their text. Each row is cleaned by itself, also where unlike texts share a doc_id; repeated
    rows are cleaned alike.
    """
    row = F.xxhash64("doc_id", "source", "text")
    body = F.btrim("line", F.lit(" \t\n\x0b\f\r"))
    lines = materialize(
        docs.filter("doc_id is not null")
        .select("doc_id", "source", row.alias("row"), F.posexplode(F.split("text", "\n")).alias("at", "line"))
        .filter(body != "")
        .select("source", F.xxhash64(body).alias("key"), F.struct("doc_id", "row", "at").alias("place")),
        "lines",
    )
    spread = widespread_lines(lines, min_sites)
    removed = (
        lines.join(spread, "key")
        .filter(F.col("place") != F.col("first"))
        .groupBy(F.col("place.row").alias("of_row"))
        .agg(F.collect_set("place.at").alias("removed"))
    )
    removed_at = F.coalesce(removed["removed"], F.array().cast("array<int>"))
    parts = F.split(docs["text"], "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), removed_at)
    cleaned = F.when(F.size(removed_at) == 0, docs["text"]).otherwise(
        F.array_join(F.transform(kept, lambda i: F.get(parts, i)), "\n")
    )
    return docs.join(removed, row == removed["of_row"], "left").select(
        *(cleaned.alias("text") if c == "text" else docs[c] for c in docs.columns if c != "n_removed"),
        F.size(removed_at).alias("n_removed"),
    )


def clean_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents with boilerplate lines removed: doc_id, source, text, n_removed."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "source", "text")
    return remove_boilerplate(docs)
