"""Jobs over a small corpus made up for the test, with results worked out by hand."""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from taskgrid import jobs
from taskgrid.plans import corpus as pc
from tests.test_folders import sheet
from tests.xlsx_builder import build_xlsx

HEADER = ["TT", "Mã nhiệm vụ", "Tên nhiệm vụ", "Đơn vị chủ trì", "Đơn vị phối hợp", "Thời hạn"]
PAGES = {
    1: [["Mục", "Số", "Năm", "Ghi"], ["a", "1", "2", "3"]],
    2: [
        [*HEADER, "Cột lạ"],
        ["1", "A", "Chuẩn bị", "Sở X", "", "05/03/2026", "?"],
        ["2", "A.1", "Viết báo cáo tổng kết năm", "", "Sở Y", "", ""],
    ],
    3: [
        ["", "", "(bản đầy đủ)", "", "", "", ""],
        ["3", "A.1", "Viết lại", "Sở Z", "", "1/4/2026", ""],
        ["4", "A.3.1", "Họp", "", "", "", ""],
    ],
}
OLD = [["1", "P.1", "Việc một", "Sở X", "", "05/03/2026"], ["2", "P.2", "Việc hai", "Sở X", "", ""]]
NEW = [["1", "P.1", "Việc một", "Sở Y", "", "5/3/2026"], ["3", "P.3", "viết báo cáo TỔNG KẾT năm bản đầy đủ", "- sở x", "", "2/4/2026"]]
PDF, BOOK = "/d/k.pdf", "/d/t.xlsx"
STORED = [
    {"chi_tiet": "I", "ten_nhiem_vu": "Nhóm", "don_vi_chu_tri": None, "san_pham": None},
    {"chi_tiet": "1", "ten_nhiem_vu": "Một", "don_vi_chu_tri": "X", "san_pham": "Tờ trình"},
    {"chi_tiet": "a)", "ten_nhiem_vu": "Hai", "don_vi_chu_tri": None, "san_pham": None},
]
DOTTED = [{"ma_goc": code, "ten_nhiem_vu": code, "don_vi_chu_tri": "X", "san_pham": made} for code, made in [("A", "x"), ("A.1", "x"), ("A.2", ""), ("A.3.1", None)]]
HALF = [{"ma_goc": code, "ten_nhiem_vu": code, "san_pham": made} for code, made in [("B", None), ("B.1", "x"), ("B.2", "")]]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    books = [build_xlsx([("S", sheet(HEADER, *rows)), ("Phụ lục", sheet(HEADER, *OLD))], merges={0: ["H9:I9"]}) for rows in (OLD, NEW)]
    files = [(1, PDF, b"%PDF"), (2, BOOK, books[0]), (3, BOOK, books[1]), (4, "/d/none.pdf", b"%PDF")]
    rows = [(i, p, datetime(2026, 1, i), len(c), bytearray(c)) for i, p, c in files]
    tables = {
        "source_files": (rows, "upload_id bigint, path string, modified_at timestamp, size_bytes bigint, content binary"),
        "pdf_tables": (
            [(1, page, 0, [0.0], grid) for page, grid in PAGES.items()],
            "upload_id bigint, page int, tbl int, bbox array<double>, grid array<array<string>>",
        ),
        "bronze_store": (
            [(f"data/bronze/{n}.json", datetime(2026, 1, 1), json.dumps(b)) for n, b in (("roman", STORED), ("dotted", DOTTED), ("half", HALF))],
            "file_path string, written_at timestamp, body string",
        ),
        "numbering_profiles": (
            [
                ("roman", 4, "chi_tiet", "relative", "/", ".", None, ["^([IVX]+)$", r"^(\d+)$", r"^([a-z])\)$"], True, "san_pham", ["chi_tiet"]),
                ("odd", 5, "tt", "regex", ".", ".", None, [], True, None, []),
            ],
            "profile_name string, rank int, code_field string, parser string, join_with string, separator string, self_segment string, "
            "level_patterns array<string>, keep_parent_as_task boolean, deliverable_field string, drop_fields array<string>",
        ),
        "run_requests": (
            [(i, datetime(2026, 2, i), f"/data/raw/luu-tru/{n}.pdf", True, p, None) for i, n, p in [(1, "roman", "dotted_code"), (2, "roman", "roman"), (3, "dotted", "odd")]],
            "request_id bigint, requested_at timestamp, source_path string, from_bronze boolean, profile_name string, sheet_name string",
        ),
    }
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).write.parquet(f"{path}/{name}.parquet")
    return path


def rows_of(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_tasks_and_their_files(spark, folder):
    got = rows_of(jobs.tag_provenance(spark, folder), "doc_id", "row_ord", "source_file")
    assert got == [(PDF, i, "k.pdf") for i in range(1, 5)] + [(BOOK, i, "t.xlsx") for i in (1, 2)]
    assert rows_of(jobs.task_page_range(spark, folder), "*") == [(1, 2, 3), (4, None, None)]
    assert rows_of(jobs.layer_counts(spark, folder), "*") == [(PDF, 4, 4), ("/d/none.pdf", 0, 0), (BOOK, 2, 2)]
    assert jobs.replay_equivalence(spark, folder).isEmpty()
    assert rows_of(jobs.unmapped_header_texts(spark, folder), "*") == [("cột lạ", 1, 1)]


def test_values_are_cited(spark, folder):
    got = {(r.doc_id, r.row_ord, r.field): (r.value, r.stated_row_ord, [tuple(p) for p in r.places]) for r in jobs.cite_values(spark, folder).collect()}
    first, second = (1, [(2, 0, 1)]), (2, [(2, 0, 2), (3, 0, 0)])
    assert {k[1:]: v for k, v in got.items() if k[0] == PDF and k[1] in (1, 2)} == {
        (1, "title"): ("Chuẩn bị", *first),
        (1, "lead_unit"): ("Sở X", *first),
        (1, "deadline"): ("05/03/2026", *first),
        (1, "group_title"): ("Chuẩn bị", *first),
        (2, "title"): ("Viết báo cáo tổng kết năm (bản đầy đủ)", *second),
        (2, "lead_unit"): ("Sở X", *first),
        (2, "support_unit"): ("Sở Y", *second),
        (2, "deadline"): ("05/03/2026", *first),
        (2, "group_title"): ("Chuẩn bị", *first),
    }
    assert got[PDF, 4, "lead_unit"] == ("Sở X", *first)
    assert got[BOOK, 2, "title"][1:] == (2, [(0, 0, 2)])


def test_errors_name_their_rows(spark, folder):
    got = rows_of(jobs.report_plan_errors(spark, folder), "kind", "row_ord", "code", "detail", "title", F.size("places"), "source_file")
    assert got == [
        ("duplicate_code", 2, "A.1", "A.1a", "Viết báo cáo tổng kết năm\n(bản đầy đủ)", 2, "k.pdf"),
        ("duplicate_code", 3, "A.1", "A.1b", "Viết lại", 1, "k.pdf"),
        ("missing_parent", 1, "P.1", "P", "Việc một", 1, "t.xlsx"),
        ("missing_parent", 2, "P.3", "P", "viết báo cáo TỔNG KẾT năm bản đầy đủ", 1, "t.xlsx"),
        ("missing_parent", 4, "A.3.1", "A.3", "Họp", 1, "k.pdf"),
    ]


def test_shared_work(spark, folder):
    assert rows_of(jobs.shared_work(spark, folder), "*") == [(PDF, 2, PDF, 2, False, True), (BOOK, 2, PDF, 2, False, True)]


def test_versions_of_a_plan(spark, folder):
    assert rows_of(jobs.plan_revision_diff(spark, folder), "*") == [(BOOK, "P.1", "changed"), (BOOK, "P.2", "removed"), (BOOK, "P.3", "added")]
    history = rows_of(jobs.task_history(spark, folder).filter(F.col("path") == BOOK), "task_code", "from_upload_id", F.day("valid_from"), F.day("valid_to"), "lead_unit")
    assert history == [("P.1", 2, 2, 3, "Sở X"), ("P.1", 3, 3, None, "Sở Y"), ("P.2", 2, 2, 3, "Sở X"), ("P.3", 3, 3, None, "- sở x")]


def test_sheets_and_published_names(spark, folder):
    survey = jobs.survey_workbook_sheets(spark, folder)
    merged = F.transform("merged", lambda r: F.concat_ws(",", r["min_row"], r["max_row"], r["min_col"], r["max_col"]))
    assert rows_of(survey, "sheet_index", "sheet_name", "status", "header_row", "bronze_rows", merged) == [
        (0, "S", "read", 0, 2, ["8,8,7,8"]),
        (1, "Phụ lục", "missed", 0, 2, []),
    ]
    published = rows_of(jobs.publish_stored_names(spark, folder), "ma_nhiem_vu", "ten_nhiem_vu", "don_vi_chu_tri", "nguon_tai_lieu")
    assert ("P.1", "Việc một", "Sở Y", "t.xlsx") in published and len(published) == 6


def test_strict_runs_stop_at_bad_files(spark, folder):
    listing, tables = (spark.read.parquet(f"{folder}/{n}.parquet") for n in ("source_files", "pdf_tables"))
    assert pc.run_corpus(listing, tables, strict=True).silver.count() == 6
    for path, error in (("/d/x.doc", "unsupported"), ("/d/x.xlsx", "unreadable")):
        bad = spark.createDataFrame([(9, path, datetime(2026, 1, 1), 1, bytearray(b"?"))], listing.schema)
        with pytest.raises(RuntimeError, match=error):
            pc.run_corpus(listing.union(bad), tables, strict=True)


def test_schemes(spark, folder):
    docs = {n: f"data/bronze/{n}.json" for n in ("roman", "dotted", "half")}
    scores = {(r.doc_id, r.profile): r.score for r in jobs.score_profiles(spark, folder).collect()}
    assert {k: v for k, v in scores.items() if v} == {
        (docs["roman"], "roman"): 2, (docs["roman"], "number_letter"): 1, (docs["dotted"], "dotted_code"): 3, (docs["half"], "dotted_code"): 2,
    }
    assert len(scores) == 12
    paths = jobs.profile_paths(spark, folder).filter(F.col("doc_id") == docs["roman"]).filter("profile = 'roman'")
    assert rows_of(paths, "row_ord", "path") == [(1, ["I"]), (2, ["I", "1"]), (3, ["I", "1", "a"])]
    forced = rows_of(jobs.build_tasks_forced_profile(spark, folder), "doc_id", "task_code", "lead_unit")
    # The latest request for a document counts; its group heading is no task.
    assert forced == [(docs["roman"], "I/1", "X"), (docs["roman"], "I/1/a", "X")]
    mix = rows_of(jobs.corpus_profile_mix(spark, folder), "*")
    assert [(r[0], r[1]) for r in mix] == [("dotted_code", 2), ("number_letter", 1)]
    configured = jobs.run_corpus_configured(spark, folder)
    assert rows_of(configured, "profile") == [("dotted_code",)] * 6


def test_stored_plans(spark, folder):
    dotted, half = "data/bronze/dotted.json", "data/bronze/half.json"
    coverage = rows_of(jobs.deliverable_coverage(spark, folder), "doc_id", "filled", "leaves", "is_sparse")
    # One half is enough.
    assert coverage == [(dotted, 1, 3, True), (half, 1, 2, False)]
    above = jobs.parent_paths(spark, folder).filter(F.col("doc_id") == dotted)
    assert {tuple(p) for r in above.collect() for p in r if isinstance(p, list)} == {("A",), ("A", "3")}
    summary = {r.doc_id: r for r in jobs.document_quality_summary(spark, folder).collect()}
    assert tuple(summary[dotted])[1:] == ("dotted_code", 4, 4, 0, 0, 1, 1)
    silver = jobs.drop_code_columns(spark, folder)
    assert not {"seq_no", "detail_code", "source_code"} & set(silver.columns)
    assert sorted(jobs.replay_from_bronze(spark, folder).collect(), key=str) == sorted(silver.collect(), key=str)
    assert rows_of(jobs.approx_unit_reach(spark, folder), "*") == [("X", 2)]
    sample = jobs.review_sample(spark, folder)
    assert sample.count() == silver.count() and sample.exceptAll(silver).isEmpty()
