"""Jobs over one small stored plan, made up for the test, with results worked out by hand."""

import glob
import json
from datetime import datetime

import pytest

from taskgrid import jobs
from taskgrid.plans import corpus as pc
from taskgrid.sinks import writers
from taskgrid.storage import checkpoint_dir

DOC = "data/bronze/plan.json"
ROWS = [
    {"ma_goc": "A", "ten_nhiem_vu": "Group", "don_vi_chu_tri": "X", "san_pham": "P", "thoi_han": "05/03/2026"},
    {"ma_goc": "A.1", "ten_nhiem_vu": "One", "don_vi_phoi_hop": "Y", "san_pham": "Q"},
    {"ma_goc": "A.1.1", "ten_nhiem_vu": "Two\nlines", "don_vi_chu_tri": "Z", "san_pham": "R"},
    {"ma_goc": "A.2", "ten_nhiem_vu": "Three", "thoi_han": "01/04/2026"},
    {"ma_goc": "B", "ten_nhiem_vu": "Heading"},
    {"ma_goc": "B.1", "ten_nhiem_vu": "Four", "don_vi_chu_tri": "X", "san_pham": "S"},
]
KEYS = sorted({k for row in ROWS for k in row})


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    body = json.dumps([{k: row.get(k) for k in KEYS} for row in ROWS])
    rows = [(DOC, datetime(2026, 1, 2), body), (DOC, datetime(2026, 1, 1), "[]")]
    spark.createDataFrame(rows, "file_path string, written_at timestamp, body string").write.parquet(f"{path}/bronze_store.parquet")
    return path


def rows_of(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_tasks(spark, folder):
    got = rows_of(
        jobs.bronze_to_silver(spark, folder),
        "row_ord", "task_code", "parent_code", "title", "lead_unit", "support_unit", "deadline", "group_title", "has_children",
    )
    assert got == [
        (1, "A", None, "Group", "X", None, "05/03/2026", "Group", True),
        (2, "A.1", "A", "One", "X", "Y", "05/03/2026", "Group", True),
        (3, "A.1.1", "A.1", "Two lines", "Z", "Y", "05/03/2026", "Group", False),
        (4, "A.2", "A", "Three", "X", None, "01/04/2026", "Group", False),
        (6, "B.1", None, "Four", "X", None, None, "Heading", False),
    ]


def test_reports(spark, folder):
    assert rows_of(jobs.subtree_sizes(spark, folder), "row_ord", "descendants") == [(1, 3), (2, 1), (3, 0), (4, 0), (6, 0)]
    assert rows_of(jobs.task_breadcrumbs(spark, folder), "row_ord", "trail") == [
        (1, ["Group"]),
        (2, ["Group", "One"]),
        (3, ["Group", "One", "Two lines"]),
        (4, ["Group", "Three"]),
        (6, ["Four"]),
    ]
    assert jobs.task_code_collisions(spark, folder).isEmpty()
    present = {r["field"] for r in jobs.column_presence(spark, folder).filter("present").collect()}
    assert present == {"source_code", "title", "lead_unit", "support_unit", "deliverable", "deadline"}


def test_counts_and_order(spark, folder):
    assert rows_of(jobs.lead_unit_task_counts(spark, folder), "lead_unit", "tasks", "documents") == [("X", 4, 1), ("Z", 1, 1)]
    assert rows_of(jobs.unit_collaboration_pairs(spark, folder), "lead_unit", "support_unit", "tasks") == [
        ("X", "Y", 1),
        ("Z", "Y", 1),
    ]
    assert dict(jobs.deadline_month_counts(spark, folder).collect()) == {"2026-03": 3, "2026-04": 1, None: 1}
    assert rows_of(jobs.task_ancestry_closure(spark, folder), "row_ord", "ancestor_row_ord", "distance") == [
        (2, 1, 1),
        (3, 1, 2),
        (3, 2, 1),
        (4, 1, 1),
    ]
    assert rows_of(jobs.order_groups(spark, folder), "row_ord", "group_ord", "pos") == [
        (1, 1, 1),
        (2, 1, 2),
        (3, 1, 3),
        (4, 1, 4),
        (6, 2, 1),
    ]


def test_lost_and_dangling_rows_are_reported(spark, folder):
    layers = pc.layers_from_bronze(jobs.replay_bronze(spark, folder))
    assert pc.silver_invariants_check(layers).isEmpty()
    layers.silver = layers.silver.filter("row_ord <> 2")
    assert rows_of(pc.silver_invariants_check(layers), "row_ord", "kind") == [(2, "lost_row"), (3, "dangling_parent")]


def test_differing_tasks(spark):
    def tasks(*rows):
        empty = dict.fromkeys(writers.SILVER_SCHEMA.names)
        return spark.createDataFrame([{**empty, "doc_id": "a", **row} for row in rows], writers.SILVER_SCHEMA)

    first = tasks({"row_ord": 1, "note": ""}, {"row_ord": 2, "title": "x"}, {"row_ord": 3}, {"row_ord": 4, "title": "x", "source_file": "a"})
    again = tasks({"row_ord": 1}, {"row_ord": 2, "note": "x"}, {"row_ord": 4, "title": "x"}, {"row_ord": 5})
    found = pc.differing_tasks(first, again)
    assert rows_of(found, "row_ord", "side") == [(1, "different"), (2, "different"), (3, "first_only"), (5, "replay_only")]


def test_replay_check_stores_annotated_rows_once(spark, data_dir):
    stored = glob.glob(f"{checkpoint_dir(spark)}/taskgrid/annotated-*")
    assert jobs.replay_equivalence(spark, f"{data_dir}/sf0.001").isEmpty()
    assert len(glob.glob(f"{checkpoint_dir(spark)}/taskgrid/annotated-*")) == len(stored) + 1


def test_check_leaves_unread_texts_behind(spark, folder):
    stored = glob.glob(f"{checkpoint_dir(spark)}/taskgrid/annotated-*")
    assert jobs.silver_invariants_check(spark, folder).isEmpty()
    (new,) = set(glob.glob(f"{checkpoint_dir(spark)}/taskgrid/annotated-*")) - set(stored)
    rows = spark.read.parquet(new)
    assert rows.count() == len(ROWS) and rows.filter("title is not null").isEmpty()


def test_laws_hold_on_stored_plans(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    bronze = {(r["doc_id"], r["row_ord"]): r for r in jobs.replay_bronze(spark, folder).collect()}
    tasks = jobs.bronze_to_silver(spark, folder).collect()
    codes = {(t["doc_id"], t["task_code"]) for t in tasks}
    for t in tasks:
        assert t["parent_code"] is None or (t["doc_id"], t["parent_code"]) in codes
        for field in ("lead_unit", "support_unit"):
            own = bronze[t["doc_id"], t["row_ord"]][field]
            assert not own or "".join(own.split()) == "".join(t[field].split())
    # A document's tasks don't depend on the other documents.
    one = tasks[0]["doc_id"]
    alone = pc.layers_from_bronze(jobs.replay_bronze(spark, folder).filter(f"doc_id = '{one}'")).silver
    assert sorted(alone.collect()) == sorted(t for t in tasks if t["doc_id"] == one)
