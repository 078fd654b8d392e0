"""Small hand-built cases for text, path, header and layout operators."""

from pyspark.sql import functions as F

from taskgrid.config import BUILTIN_PROFILES, FIELDS, NUMBER_LETTER, Profile
from taskgrid.functions.paths import absolute_path
from taskgrid.functions.text import normalize_header, unwrap_text
from taskgrid.operators import layout, outline
from taskgrid.plans import silver
from taskgrid.plans.silver import annotate, quality_issues, silver_from_annotated

BRONZE = "doc_id string, row_ord bigint, present_fields array<string>, " + ", ".join(f"{f} string" for f in FIELDS)


def bronze_rows(spark, rows, present):
    full = []
    for doc, ord_, vals in rows:
        full.append((doc, ord_, present, *[vals.get(f) for f in FIELDS]))
    return spark.createDataFrame(full, BRONZE)


def test_unwrap_text(spark):
    cases = [
        ("- a\nb\n- c", "- a b\n- c"),
        ("a\n\n b \n", "a b"),
        ("\n- a", "\n- a"),
        ("x\n-5", "x\n-5"),
        ("a\r\nb", "a b"),
        ("a\n– b\n+ c", "a – b + c"),
        ("", ""),
        (None, None),
    ]
    df = spark.createDataFrame([(i, c) for i, (c, _) in enumerate(cases)], "i int, t string")
    got = {r["i"]: r["u"] for r in df.select("i", unwrap_text("t").alias("u")).collect()}
    assert [got[i] for i in range(len(cases))] == [w for _, w in cases]


def test_normalize_headers(spark):
    df = spark.createDataFrame([(" Đơn vị\nchủ trì ",), (None,), ("STT",)], "t string")
    assert [r[0] for r in df.select(normalize_header("t")).collect()] == ["đơn vị chủ trì", "", "stt"]


def test_absolute_paths(spark):
    df = spark.createDataFrame([("1.",), ("1.0.0",), ("0",), (" 13.10 ",), ("",), (None,)], "c string")
    got = [r[0] for r in df.select(absolute_path("c", ".", "0")).collect()]
    assert got == [["1", ""], ["1", "0"], ["0"], ["13", "10"], None, None]


def test_relative_paths_stack(spark):
    prof = Profile("three", 9, "detail_code", "relative", "", level_patterns=(r"^(\d+)$", r"^([a-z])\)$", r"^([ivx]+)\.$"))
    codes = ["a)", "1", "i.", "a)", "junk", "i.", "2", "i.", "b)"]
    rows = [("d", i + 1, {"detail_code": c}) for i, c in enumerate(codes)]
    df = outline.add_profile_path(bronze_rows(spark, rows, ["detail_code"]), prof, "path")
    got = [r["path"] for r in df.orderBy("row_ord").collect()]
    assert got == [None, ["1"], None, ["1", "a"], None, ["1", "a", "i"], ["2"], None, ["2", "b"]]


def test_relative_paths_unicode_digits_and_blocks(spark):
    spark.conf.set("taskgrid.scan.blockRows", "2")
    try:
        codes = ["١", "a)", "đ)", "A)", "1.", "2", "b)"]
        rows = [("d", i + 1, {"detail_code": c}) for i, c in enumerate(codes)]
        df = outline.add_profile_path(bronze_rows(spark, rows, ["detail_code"]), NUMBER_LETTER, "path")
        got = [r["path"] for r in df.orderBy("row_ord").collect()]
        assert got == [["١"], ["١", "a"], ["١", "đ"], None, None, ["2"], ["2", "b"]]
    finally:
        spark.conf.unset("taskgrid.scan.blockRows")


def test_dedupe_28_copies_and_collisions(spark):
    rows = [("d", i + 1, {"source_code": "7", "lead_unit": "X"}) for i in range(28)]
    rows += [("e", 1, {"source_code": "5", "lead_unit": "X"}), ("e", 2, {"source_code": "5", "lead_unit": "X"}),
             ("e", 3, {"source_code": "5a", "lead_unit": "X"}), ("e", 4, {"source_code": "5.1", "lead_unit": "X"})]
    b = bronze_rows(spark, rows, ["source_code", "lead_unit"])
    a = annotate(b, [p for p in BUILTIN_PROFILES if p.name == "dotted_code"])
    codes = {(r["doc_id"], r["row_ord"]): r["task_code"] for r in a.collect()}
    assert [codes[("d", i)] for i in range(1, 29)] == [f"7{chr(96 + i)}" for i in range(1, 27)] + ["727", "728"]
    assert [codes[("e", i)] for i in range(1, 5)] == ["5a", "5b", "5a", "5.1"]
    silver = {r["row_ord"]: r for r in silver_from_annotated(a).filter("doc_id = 'e'").collect()}
    assert silver[4]["parent_code"] is None and silver[4]["group_title"] is None
    kinds = sorted(r["kind"] for r in quality_issues(a).filter("doc_id = 'e'").collect())
    assert kinds == ["duplicate_code", "duplicate_code", "missing_parent"]


def test_inheritance_and_labels(spark):
    present = ["source_code", "title", "lead_unit", "support_unit", "deliverable", "deadline"]
    rows = [
        ("d", 1, {"source_code": "A", "title": "Nhóm\nA", "lead_unit": "X", "deliverable": "P", "deadline": "D"}),
        ("d", 2, {"source_code": "A.1", "title": "t1", "lead_unit": "Y", "deliverable": "Q"}),
        ("d", 3, {"source_code": "A.1.1", "title": "t2", "deliverable": "R"}),
        ("d", 4, {"source_code": "B", "title": "nhóm B", "deliverable": ""}),
        ("d", 5, {"source_code": "B.1", "title": "t3", "support_unit": "Z", "deliverable": "S"}),
        ("d", 6, {"title": "không mã", "lead_unit": "W"}),
    ]
    a = annotate(bronze_rows(spark, rows, present), BUILTIN_PROFILES)
    s = {r["row_ord"]: r for r in silver_from_annotated(a).collect()}
    assert sorted(s) == [1, 2, 3, 5, 6]
    assert (s[3]["lead_unit"], s[3]["deadline"], s[3]["parent_code"]) == ("Y", "D", "A.1")
    assert s[1]["group_title"] == "Nhóm A" and s[3]["group_title"] == "Nhóm A"
    assert s[5]["parent_code"] is None and s[5]["group_title"] == "nhóm B" and s[5]["lead_unit"] is None
    assert s[6]["task_code"] is None and s[6]["has_children"] is False


def test_flat_document_numbering(spark):
    rows = [("d", i + 1, {"seq_no": v, "lead_unit": "X"}) for i, v in enumerate(["7", "8", "9"])]
    a = annotate(bronze_rows(spark, rows, ["seq_no", "lead_unit"]), BUILTIN_PROFILES)
    got = sorted((r["row_ord"], r["profile"], r["task_code"]) for r in a.collect())
    assert got == [(1, "number_letter", "1"), (2, "number_letter", "2"), (3, "number_letter", "3")]


PIECES = "upload_id bigint, page int, tbl int, bbox array<double>, grid array<array<string>>"
HEAD = ["TT", "Tên nhiệm vụ", "Đơn vị chủ trì", "Đơn vị phối hợp", "Ghi chú"]


def test_chain_continuations(spark):
    def grid(n, header=False):
        return [HEAD[:n] if header else [f"c{i}" for i in range(n)], ["1"] * n]

    spec = [(0, 0, 5, False), (1, 0, 5, True), (2, 0, 6, False), (2, 1, 5, False), (3, 0, 5, False),
            (4, 0, 4, True), (5, 0, 5, False), (6, 0, 5, False), (7, 0, 5, True), (7, 1, 5, False), (9, 0, 5, False)]
    rows = [(1, p, t, [0.0], grid(n, h)) for p, t, n, h in spec]
    rows[5] = (1, 4, 0, [0.0], [["TT", "Tên nhiệm vụ", "Đơn vị chủ trì", "Đơn vị phối hợp"], ["1"] * 4])
    df = spark.createDataFrame(rows, PIECES)
    classified = layout.classify_tables(layout.filter_table_shape(df))
    got = sorted((r["page"], r["tbl"]) for r in layout.chain_continuations(classified).collect())
    assert got == [(1, 0), (2, 1), (3, 0), (4, 0), (7, 0), (7, 1)]


def test_merge_fragments(spark):
    g = [HEAD, [None, "p", "u", "v", None], ["1", "a", "u1", None, None], ["", "b", None, "v2", None], [None, "c", None, None, None]]
    df = spark.createDataFrame([(1, 0, 0, [0.0], g)], PIECES)
    classified = layout.classify_tables(layout.filter_table_shape(df))
    acc = layout.chain_continuations(classified)
    recs = layout.concat_pieces(layout.drop_blank_rows(layout.map_records(layout.skip_header_rows(acc, df))))
    got = sorted((r["row_ord"], r["seq_no"], r["title"], r["support_unit"]) for r in layout.merge_fragments(recs).collect())
    assert got == [(1, None, "p", "v"), (2, "1", "a\nb\nc", "v2")]


def test_header_rules(spark):
    rows = [
        # Two header rows: the second one names what the first one leaves open.
        (1, ["TT", "Nội dung", "Thời hạn", None], [None, None, "Phối hợp", "Chủ trì"]),
        # An exact match beats a partial one, wherever it stands.
        (2, ["Các đơn vị chủ trì khác", "Ghi chú", "Đơn vị chủ trì", "Công việc chính"], []),
        # A short synonym has to be the whole text.
        (3, ["TT văn bản", "Sản phẩm dự kiến", "  thời\nhạn ", "Đơn vị phối hợp"], []),
        # Of equally good matches the one in the upper row wins, also if it stands further right.
        (4, ["", "Ghi chú", "Chủ trì", ""], ["Đơn vị thực hiện", "", "", ""]),
    ]
    df = spark.createDataFrame([(u, 0, 0, [0.0], [a, b] if b else [a]) for u, a, b in rows], PIECES)
    read = {r["upload_id"]: r for r in layout.read_piece_headers(df).collect()}
    assert {i: r["mapping"] for i, r in read.items()} == {
        1: {0: "seq_no", 1: "title", 2: "deadline", 3: "lead_unit"},
        2: {1: "note", 2: "lead_unit", 3: "title"},
        3: {1: "deliverable", 2: "deadline", 3: "support_unit"},
        4: {1: "note", 2: "lead_unit"},
    }
    assert {i: r["header_rows"] for i, r in read.items()} == {1: 2, 2: 1, 3: 1, 4: 2}


def test_merged_ranges_are_filled_beyond_the_stored_cells(spark):
    cells = spark.createDataFrame(
        [(1, 0, 0, 0, "string", "a", None, None), (1, 0, 1, 1, "string", "own", None, None), (1, 0, 4, 0, "string", "b", None, None)],
        "upload_id bigint, sheet_index int, row_idx int, col_idx int, kind string, text string, number double, time timestamp_ntz",
    )
    merges = spark.createDataFrame(
        [(1, 0, 0, 1, 0, 2), (1, 0, 4, 6, 0, 0), (1, 0, 1, 2, 2, 2), (1, 0, 8, 9, 0, 0)],
        "upload_id bigint, sheet_index int, min_row int, max_row int, min_col int, max_col int",
    )
    got = {(r["row_idx"], r["col_idx"]): r["text"] for r in layout.fill_merged_cells(cells, merges).collect()}
    # The range from (1, 2) has an empty corner, and gives way where the first range covers it.
    assert got == {**{(r, c): "a" for r in (0, 1) for c in (0, 1, 2)}, (4, 0): "b", (5, 0): "b", (6, 0): "b"}


def test_ancestry_ends_for_chains_and_loops(spark):
    from taskgrid.operators import reports

    rows = [("d", i, str(i), str(i - 1) if i else None) for i in range(6)] + [("e", 1, "x", "y"), ("e", 2, "y", "x")]
    silver = spark.createDataFrame(rows, "doc_id string, row_ord bigint, task_code string, parent_code string")
    got = {tuple(r) for r in reports.task_ancestry_closure(silver).collect()}
    chain = {("d", i, j, i - j) for i in range(6) for j in range(i)}
    assert got == chain | {("e", 1, 2, 1), ("e", 2, 1, 1), ("e", 1, 1, 2), ("e", 2, 2, 2)}


def test_paths_are_found_without_the_other_fields(spark, monkeypatch):
    rows = [("a", i, {"source_code": code, "title": code, "lead_unit": unit}) for i, (code, unit) in enumerate([("1", "x"), ("1.1", ""), ("1.1.1", None)])]
    written = {}

    def write(df, name):
        written[name] = df.columns
        return df.localCheckpoint()

    monkeypatch.setattr(silver, "materialize", write)
    found = annotate(bronze_rows(spark, rows, ["source_code", "title", "lead_unit"])).orderBy("row_ord").collect()
    assert "title" not in written["paths"]
    assert [(r.path, r.lead_unit, r.group_title_raw, r.raw_lead_unit) for r in found] == [
        (["1"], "x", "1", "x"), (["1", "1"], "x", "1", ""), (["1", "1", "1"], "x", "1", None)
    ]


def test_annotated_rows_are_written_without_what_follows_from_other_columns(spark):
    rows = [(1, "1", "Group"), (2, "1.1", "Task"), (3, "1.1", "Copy")]
    rows = [("a", n, {"source_code": code, "title": title, "lead_unit": "A"}) for n, code, title in rows]
    b = bronze_rows(spark, rows, ["source_code", "title", "lead_unit"])
    found = annotate(b)
    written = spark.read.parquet(*found.inputFiles()).columns
    assert not {"present_fields", "raw_title", "task_code", "profile"} & set(written)
    assert [(r.task_code, r.orig_path, r.raw_title) for r in found.orderBy("row_ord").collect()] == [
        ("1", ["1"], "Group"), ("1.1a", ["1", "1"], "Task"), ("1.1b", ["1", "1"], "Copy"),
    ]
    few = annotate(b, columns=["row_ord", "path"])
    assert spark.read.parquet(*few.inputFiles()).columns == ["row_ord", "path"]
    assert [r.path for r in few.orderBy("row_ord").collect()] == [["1"], ["1", "1a"], ["1", "1b"]]
