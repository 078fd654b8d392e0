"""Reports over tasks of many plans, on small tasks made up for the tests."""

from taskgrid.operators import reports

WORDS = "rà soát báo cáo kế hoạch đề án ngân sách số mới".split()


def test_units_of_shared_cells(spark):
    rows = [("d", 1, "- Sở A;  sở  a\n-Phòng B", "SỞ A, ,", *["x"] * 5), ("d", 2, None, "", *["x"] * 5)]
    schema = "doc_id string, row_ord int, lead_unit string, support_unit string, task_code string, title string, " \
        "deliverable string, deadline string, source_file string"
    found = reports.unit_task_lists(spark.createDataFrame(rows, schema)).select("unit", "role", "row_ord").collect()
    assert sorted(map(tuple, found)) == [("phòng b", "lead", 1), ("sở a", "lead", 1), ("sở a", "support", 1)]
