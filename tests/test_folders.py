"""Folders of files, further readers, stored bodies of any size and layers in source order. All contents are made up."""

import json
import os
import time

import pytest
from pyspark.sql import functions as F
from taskgrid.plans import bronze as pb
from taskgrid.plans import corpus as pc
from taskgrid.sinks import writers
from taskgrid.sources.bronze_store import replay_bronze, validate_bronze_store
from taskgrid.sources.folder import add_contents, list_folder
from taskgrid.sources.readers import DEFAULT_READERS, decode_files
from tests.xlsx_builder import build_xlsx

HEADER = ["TT", "Tên nhiệm vụ", "Đơn vị chủ trì", "Đơn vị phối hợp"]
TASKS = [["1", "Việc A", "Sở X", "Sở Y"], ["2", "Việc B", "Sở Z", ""]]
NO_TABLES = "path string, page int, tbl int, bbox array<double>, grid array<array<string>>"


def sheet(*rows):
    return {(r, c): ("s", text) for r, row in enumerate(rows) for c, text in enumerate(row) if text}


def save(root, files):
    for name, content in files.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as out:
            out.write(content)


def test_listing_of_a_folder(spark, tmp_path):
    names = ["_a.xlsx", ".b.json", "x y%20.pdf", "deep/_er/z", "deep/empty.txt"]
    save(tmp_path, {name: name.encode() if "empty" not in name else b"" for name in names})
    files = list_folder(spark, str(tmp_path))
    found = {r.path: (r.size_bytes, bytes(r.content)) for r in add_contents(files).collect()}
    assert found == {f"/{n}": (0, b"") if "empty" in n else (len(n), n.encode()) for n in names}
    before = {r.path: r.upload_id for r in files.collect()}
    time.sleep(0.01)
    save(tmp_path, {"deep/_er/z": b"changed"})
    after = {r.path: r.upload_id for r in list_folder(spark, str(tmp_path)).collect()}
    assert {p for p in before if before[p] != after[p]} == {"/deep/_er/z"}
    os.mkdir(tmp_path / "none")
    assert list_folder(spark, str(tmp_path / "none")).isEmpty()


def test_run_on_a_folder_with_a_reader_of_its_own(spark, tmp_path):
    def read_bars(content):
        """Lines of cells between bars; the format exists only here."""
        for row, line in enumerate(content.decode().splitlines()):
            for col, text in enumerate(line.split("|")):
                yield dict(rec="cell", sheet_index=0, row_idx=row, col_idx=col, kind="string", text=text)
        yield dict(rec="sheet", sheet_index=0, max_row=9, max_col=9)

    bars = "\n".join("|".join(row) for row in [HEADER, *TASKS]).encode()
    files = {"_a.xlsx": build_xlsx([("S", sheet(HEADER, *TASKS))]), "b/c.bars": bars, "broken.bars": b"\xff", "d.doc": b"?", "e.xlsm": b""}
    save(tmp_path / "in", files)
    tables = spark.createDataFrame([], NO_TABLES)
    out = str(tmp_path / "out")
    layers = pc.run_folder(spark, str(tmp_path / "in"), tables, readers={**DEFAULT_READERS, "bars": read_bars}, output_dir=out)
    got = sorted((r.doc_id, r.task_code, r.title, r.lead_unit, r.support_unit, r.source_file) for r in layers.silver.collect())
    rows = [("1", "Việc A", "Sở X", "Sở Y"), ("2", "Việc B", "Sở Z", None)]
    assert got == [(f"/{n}", *row, os.path.basename(n)) for n in ("_a.xlsx", "b/c.bars") for row in rows]
    written = writers.read_in_order(spark, f"{out}/silver_json", writers.SILVER_SCHEMA).orderBy("pos").collect()
    assert [(r.doc_id, r.row_ord) for r in written] == [(doc_id, int(code)) for doc_id, code, *_ in got]
    bad = {r.path: r.kind for r in spark.read.parquet(f"{out}/quarantine").collect()}
    assert bad == {"/broken.bars": "unreadable_file", "/d.doc": "unsupported_format", "/e.xlsm": "empty_file"}


def test_what_was_read_of_a_broken_sheet_does_not_count(spark):
    def read(content):
        for index in range(2):
            yield dict(rec="cell", sheet_index=index, row_idx=0, col_idx=0, kind="string", text="x")
            yield dict(rec="error", sheet_index=1, detail="cut") if index else dict(rec="sheet", sheet_index=0)
        if content == b"cut":
            raise ValueError("cut")

    files = spark.createDataFrame([(1, "x", b"whole"), (2, "x", b"cut")], "upload_id bigint, format string, content binary")
    got = sorted((r.upload_id, r.rec, r.sheet_index) for r in decode_files(files, {"x": read}).collect() if r.sheet_index is not None)
    assert got == [(1, "cell", 0), (1, "error", 1), (1, "sheet", 0), (2, "error", 1)]


def test_very_large_stored_body(spark, tmp_path):
    n = 180_000
    row = json.dumps({"tt": "1", "ten_nhiem_vu": "v" * 880, "san_pham": None})
    body = f"[{','.join([row] * n)}]".encode()
    assert len(body) > 150_000_000
    save(tmp_path, {"big.json": body})
    files = add_contents(list_folder(spark, str(tmp_path)))
    store = files.select(F.col("path").alias("file_path"), F.col("modified_at").alias("written_at"), F.col("content").cast("string").alias("body"))
    assert replay_bronze(store).agg(F.count("title"), F.max("row_ord")).first() == (n, n)
    assert validate_bronze_store(store).isEmpty()


def test_replayed_folder_is_written_in_source_order(spark, tmp_path):
    names = [f"plans/{c}.json" for c in ("b", "_a", "é", "Z", "10", "9")]
    rows = [{"tt": str(i), "ten_nhiem_vu": f"task\n{i}"} for i in range(1, 30)]
    save(tmp_path / "in", {**{n: json.dumps(rows).encode() for n in names}, "cut.json": b'[{"tt": "1"'})
    got = pc.replay_folder(spark, str(tmp_path / "in"), str(tmp_path / "out")).orderBy("pos").collect()
    assert [(r.pos, r.doc_id, r.row_ord) for r in got] == [
        (i + 1, name, row) for i, (name, row) in enumerate((n, r) for n in sorted(names) for r in range(1, 30))
    ]
    files = sorted(f for f in os.listdir(tmp_path / "out/gold_json") if f.startswith("part"))
    lines = [json.loads(line) for f in files for line in open(tmp_path / "out/gold_json" / f, encoding="utf-8")]
    places = [(g["doc_id"], g["group_ord"]) for g in lines]
    assert places == sorted(places) and {d for d, _ in places} == set(names)
    assert [r.file_path for r in spark.read.parquet(str(tmp_path / "out/unreadable")).collect()] == ["cut.json"]


LISTING = "upload_id bigint, path string, modified_at timestamp, size_bytes bigint, content binary"


def listing_of(spark, *files):
    """Listing rows (path, content), each later than the one before."""
    rows = [(i, path, i * 100, len(content), content) for i, (path, content) in enumerate(files)]
    return spark.createDataFrame(rows, LISTING.replace("timestamp", "bigint")).withColumn("modified_at", F.timestamp_seconds("modified_at"))


@pytest.fixture(scope="module")
def workbooks(spark):
    others = [("Cover", sheet(["text"])), ("Plan", sheet(HEADER, *TASKS)), ("plan", sheet(HEADER, ["", "Việc C", "Sở X", ""]))]
    return listing_of(spark, ("/two.xlsx", build_xlsx(others)), ("/one.XLSX", build_xlsx([("Plan", sheet(HEADER, TASKS[0]))])), ("/bad.xlsx", b"PK?"))


def test_tasks_of_all_sheets(spark, workbooks, tmp_path):
    got = pc.run_all_sheets(workbooks, str(tmp_path / "all")).collect()
    assert sorted((r.doc_id, r.sheet_index, r.sheet_name, r.row_ord, r.title, r.source_file) for r in got) == [
        ("/one.XLSX", 0, "Plan", 1, "Việc A", "one.XLSX"),
        ("/two.xlsx", 1, "Plan", 1, "Việc A", "two.xlsx"),
        ("/two.xlsx", 1, "Plan", 2, "Việc B", "two.xlsx"),
        ("/two.xlsx", 2, "plan", 1, "Việc C", "two.xlsx"),
    ]
    chosen = pc.run_all_sheets(workbooks, str(tmp_path / "plan"), sheet_name="plan")
    assert [(r.doc_id, r.title) for r in chosen.collect()] == [("/two.xlsx", "Việc C")]
    issues = {(r.doc_id, r.kind) for r in spark.read.parquet(str(tmp_path / "plan/file_issues")).collect()}
    assert issues == {("/one.XLSX", "missing_sheet"), ("/bad.xlsx", "unreadable_file")}


def test_workbooks_without_rows_are_issues(spark, workbooks, tmp_path):
    rows = pb.workbook_to_bronze(workbooks, str(tmp_path / "issues"))
    assert [r.doc_id for r in rows.collect()] == ["/one.XLSX"]
    issues = {(r.doc_id, r.sheet_name, r.kind) for r in spark.read.parquet(str(tmp_path / "issues")).collect()}
    assert issues == {("/two.xlsx", "Cover", "no_task_table"), ("/bad.xlsx", None, "unreadable_file")}


def test_order_of_written_rows_survives_many_files(spark, tmp_path):
    rows = spark.range(5000).select((F.col("id") % 7).cast("string").alias("doc_id"), F.col("id").alias("row_ord"))
    path = str(tmp_path / "rows")
    writers.write_json(writers.in_order(rows, ["doc_id", "row_ord"]), path)
    got = writers.read_in_order(spark, path, rows.schema).orderBy("pos").collect()
    assert [(r.doc_id, r.row_ord) for r in got] == sorted((str(i % 7), i) for i in range(5000))
    assert [r.pos for r in got] == list(range(1, 5001))
