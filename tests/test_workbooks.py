"""Workbook packages -> cells -> bronze, on workbooks built in the test (made-up contents)."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from taskgrid.operators import layout
from taskgrid.operators.headers import HeaderRules, read_headers
from taskgrid.plans import bronze as pb
from taskgrid.plans import corpus as pc
from taskgrid.sources import workbook as wb
from tests.xlsx_builder import build_xlsx

LISTING_SCHEMA = "upload_id bigint, path string, modified_at timestamp, size_bytes bigint, content binary"


def _task_sheet():
    return {
        (0, 0): ("s", "KẾ HOẠCH"),
        (2, 0): ("s", "TT"),
        (2, 1): ("s", "Tên nhiệm vụ"),
        (2, 2): ("s", "Đơn vị chủ trì"),
        (2, 3): ("s", "Đơn vị\nphối hợp"),
        (2, 4): ("s", "Thời hạn"),
        (2, 5): ("s", "Tuần 1"),
        (3, 0): ("n", "1"),
        (3, 1): ("s", "Việc A"),
        (3, 2): ("s", "Đơn vị X"),
        (3, 3): ("s", "Đơn vị Y"),
        (3, 4): ("date", "46000"),
        (4, 0): ("n", "2.0"),
        (4, 1): ("inline", "  Việc B  "),
        (4, 3): ("b", True),
        (4, 4): ("n", "1e-4"),
        (5, 0): ("n", "3"),
        (5, 1): ("str", "Việc C"),
        (6, 5): ("s", "ghi chú lạc"),
    }


@pytest.fixture(scope="module")
def listing(spark):
    good = build_xlsx([("Kế hoạch", _task_sheet()), ("Phụ lục", {(0, 0): ("s", "x")})], merges={0: ["A1:D1", "C4:C5"]})
    cover = build_xlsx([("Bìa", {(0, 0): ("s", "Trang bìa")}), ("Kế hoạch", _task_sheet())])
    old = datetime(2025, 1, 1)
    rows = [
        (1, "/data/raw/a/ke-hoach-1.xlsx", old, len(good), good),
        (2, "/data/raw/a/bia-2.XLSM", old, len(cover), cover),
        (3, "/data/raw/a/hong-3.xlsx", old, 10, good[:10]),  # truncated package, made up for the test
        (4, "/data/raw/a/rong-4.pdf", old, 0, b""),
        (5, "/data/raw/a/khac-5.docx", old, 3, b"abc"),
    ]
    return spark.createDataFrame(rows, LISTING_SCHEMA)


def test_decoder_kinds_and_merges():
    data = build_xlsx([("S", _task_sheet())], merges={0: ["C4:C5"]})
    recs = list(wb.read_workbook(data))
    cells = {(r["row_idx"], r["col_idx"]): r for r in recs if r["rec"] == "cell"}
    assert cells[(3, 4)]["kind"] == "date" and cells[(3, 4)]["time"] == datetime(2025, 12, 9)
    assert cells[(4, 3)]["kind"] == "boolean" and cells[(4, 3)]["text"] == "True"
    assert cells[(4, 4)]["kind"] == "number" and cells[(4, 4)]["number"] == 1e-4
    assert cells[(5, 1)]["text"] == "Việc C"
    merges = [r for r in recs if r["rec"] == "merge"]
    assert (merges[0]["row_idx"], merges[0]["max_row"], merges[0]["col_idx"], merges[0]["max_col"]) == (3, 4, 2, 2)


def test_date_epochs():
    assert wb.serial_to_datetime(1, False) == datetime(1900, 1, 1)
    assert wb.serial_to_datetime(61, False) == datetime(1900, 3, 1)
    assert wb.serial_to_datetime(0, True) == datetime(1904, 1, 1)
    assert wb.serial_to_datetime(45000.5, False) == datetime(2023, 3, 15, 12, 0)


def test_workbook_to_bronze(spark, listing):
    rows = sorted(pb.workbook_to_bronze(listing).collect(), key=lambda r: (r["doc_id"], r["row_ord"]))
    got = [(r["doc_id"], r["row_ord"], r["seq_no"], r["title"], r["lead_unit"], r["support_unit"], r["deadline"]) for r in rows]
    doc = "/data/raw/a/ke-hoach-1.xlsx"
    assert got == [
        (doc, 1, "1", "Việc A", "Đơn vị X", "Đơn vị Y", "09/12/2025"),
        (doc, 2, "2.0", "Việc B", "Đơn vị X", "True", "0.0001"),
        (doc, 3, "3", "Việc C", None, None, None),
    ]
    assert list(rows[0]["present_fields"]) == ["seq_no", "title", "lead_unit", "support_unit", "deadline"]


def test_wide_merges_cost_no_more_than_their_rows(spark):
    # The last range covers 16,384 columns and 30,000 rows; only mapped columns of it are filled.
    sheet = {**_task_sheet(), (9, 0): ("s", "chung")}
    ranges = ["A1:XFD1", "C4:C5", "D5:E6", "E6:F7", "A10:XFD30009"]
    data = build_xlsx([("S", sheet)], merges={0: ranges})
    listing = spark.createDataFrame([(1, "/a.xlsx", datetime(2025, 1, 1), len(data), data)], LISTING_SCHEMA)
    stages = pb.workbook_stages(listing)
    rows = [tuple(r) for r in stages.bronze.filter("row_ord <= 5").orderBy("row_ord").select(
        "seq_no", "title", "lead_unit", "support_unit", "deadline").collect()]
    assert rows == [
        ("1", "Việc A", "Đơn vị X", "Đơn vị Y", "09/12/2025"),
        ("2.0", "Việc B", "Đơn vị X", "True", "True"),
        ("3", "Việc C", None, "True", "True"),
        ("chung",) * 5,
        ("chung",) * 5,
    ]
    assert stages.bronze.count() == 3 + 30_000


def test_quarantine(spark, listing):
    tables = spark.createDataFrame([], "upload_id bigint, page int, tbl int, bbox array<double>, grid array<array<string>>")
    got = {r["upload_id"]: r["kind"] for r in pc.quarantine_bad_files(listing, tables).collect()}
    assert got == {2: "no_task_table", 3: "unreadable_file", 4: "empty_file", 5: "unsupported_format"}


def test_headers_and_texts_are_read_once(spark, listing):
    stages = pb.workbook_stages(listing)
    # Turning numbers into text runs in Python, so it must not be repeated in the steps after it.
    assert "ArrowEvalPython" not in stages.rows._jdf.queryExecution().executedPlan().toString()
    cell = "struct<row_idx:int,col_idx:int,text:string>"
    top = spark.createDataFrame([], f"upload_id bigint, sheet_index int, row_idx int, col_idx int, text_out string, cells array<{cell}>")
    rules = HeaderRules({"title": ["made-up header"]}, ["title"])

    def uses(df):
        return df._jdf.queryExecution().optimizedPlan().toString().count("made-up header")

    assert 0 < uses(layout.find_header_row(top.drop("cells"), rules)) <= uses(read_headers(top, F.col("cells"), rules))
