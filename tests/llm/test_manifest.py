"""The manifest against trees built level by level."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from taskgrid.llm import manifest

SCHEMA = "doc_id bigint, lang string, text string, place int, root string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_manifest(rows):
    """(leaf, subroot, root, digests beside its ancestors) of each row of (doc_id, lang, text)."""

    def leaf(row):
        return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))

    beside = {row: [] for row in rows}

    def build(nodes):
        while len(nodes) > 1:
            above = []
            for i in range(0, len(nodes), 2):
                run = nodes[i : i + 2]
                for k, (_, members) in enumerate(run):
                    others = "".join(d for j, (d, _) in enumerate(run) if j != k)
                    for row in members:
                        beside[row].append(others)
                above.append((digest("".join(d for d, _ in run)), [row for _, members in run for row in members]))
            nodes = above
        return nodes[0]

    parts = defaultdict(list)
    for row in rows:
        parts[row[1]].append(row)
    tops = [build([(leaf(r), [r]) for r in sorted(parts[p])]) for p in sorted(parts, key=lambda p: (p is not None, (p or "").encode()))]
    subroots = {row: top for top, members in tops for row in members}
    root = build(tops)[0]
    return {row[0]: (leaf(row), subroots[row], root, digest("".join(beside[row]))) for row in rows}


@pytest.mark.parametrize("levels", [2, 14])
def test_manifest_equals_plain_trees(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", levels)
    langs = ["en"] * 6 + ["fr", None, "é"]
    rows = [(i * 3 - 20, langs[i % 9], None if i % 7 == 0 else "größe " * (i % 5)) for i in range(83)] + [(1000, "zz", "alone")]
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], SCHEMA)
    leaves = docs.withColumn("leaf", manifest.digest_row(["doc_id", "lang", "text"])).withColumnRenamed("root", "digest")
    proven = manifest.build_manifest(leaves, "lang", "doc_id", "leaf")
    assert proven.columns == [*leaves.columns, "subroot", "root", "proof"]
    altered = F.when(F.col("doc_id") % 2 == 0, F.sha2("leaf", 256)).otherwise(F.col("leaf"))
    result = proven.select(
        "doc_id", "leaf", "subroot", "root", manifest.digest_proof("proof"),
        manifest.fold_proof("leaf", "proof") == F.col("root"), manifest.fold_proof(altered, "proof") == F.col("root"),
    ).collect()
    assert {r[0]: tuple(r[1:5]) for r in result} == plain_manifest(rows)
    assert all(r[5] for r in result)
    assert all(r[6] == (r.doc_id % 2 == 1) for r in result)


def test_repeated_lone_and_missing_rows(spark):
    docs = spark.createDataFrame([(1, "en", "a"), (1, "en", "a"), (None, "en", None)], "doc_id bigint, lang string, text string")
    leaves = docs.withColumn("leaf", manifest.digest_row(docs.columns))
    repeated = manifest.build_manifest(leaves, "lang", "doc_id", "leaf")
    assert repeated.filter(manifest.fold_proof("leaf", "proof") == F.col("root")).count() == 3
    lone = manifest.build_manifest(leaves.filter("doc_id is null"), "lang", "doc_id", "leaf").first()
    assert lone.leaf == lone.subroot == lone.root and lone.proof == []
    assert manifest.build_manifest(leaves.filter("false"), "lang", "doc_id", "leaf").count() == 0
