"""Gold holds every silver task once, groups in order of first appearance, tasks in source order."""

import os

from pyspark.sql import functions as F

from taskgrid.operators.reports import nest_groups
from taskgrid.plans.silver import annotate, silver_from_annotated
from taskgrid.sources.bronze_store import replay_bronze


def test_gold_holds_every_task(spark, data_dir):
    store = spark.read.parquet(os.path.join(data_dir, "odd", "bronze_store.parquet"))
    silver = silver_from_annotated(annotate(replay_bronze(store)))
    gold = nest_groups(silver)
    flat = gold.select("doc_id", "group_ord", F.posexplode("data").alias("i", "t"))
    rows = flat.select("doc_id", "group_ord", "i", "t.row_ord").collect()
    assert sorted((r["doc_id"], r["row_ord"]) for r in rows) == sorted(
        (r["doc_id"], r["row_ord"]) for r in silver.select("doc_id", "row_ord").collect()
    )
    by_doc = {}
    for r in rows:
        by_doc.setdefault(r["doc_id"], []).append((r["group_ord"], r["i"], r["row_ord"]))
    for items in by_doc.values():
        items.sort()
        firsts = {}
        for g, i, ro in items:
            firsts.setdefault(g, ro)
        assert [firsts[g] for g in sorted(firsts)] == sorted(firsts.values())
        for g in firsts:
            ords = [ro for gg, _, ro in items if gg == g]
            assert ords == sorted(ords)


def test_groups_without_title_or_code_and_in_parts(spark):
    rows = [("a", 1, None, "1"), ("a", 2, "T", None), ("a", 3, None, "1"), ("a", 4, "T", None), ("a", 5, None, "1"), ("b", 1, None, None)]
    silver = spark.createDataFrame(rows, "doc_id string, row_ord bigint, group_title string, group_code string")
    gold = nest_groups(silver, part_tasks=2).select("doc_id", "group_ord", "part", "group_title", "group_code", "data.row_ord")
    assert sorted(map(tuple, gold.collect()), key=lambda g: g[:3]) == [
        ("a", 1, 0, None, "1", [1, 3]), ("a", 1, 1, None, "1", [5]), ("a", 2, 0, "T", None, [2, 4]), ("b", 1, 0, None, None, [1]),
    ]
