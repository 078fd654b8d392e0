"""Silver CSV and JSON sinks: what is written reads back unchanged."""

import os
import tempfile

from taskgrid.config import SILVER_COLUMNS
from taskgrid.sinks import writers


def _silver(spark):
    rows = [
        ("/d/a b.pdf", 1, 'Tiêu đề "trích"', "Đơn vị, X", "dòng 1\ndòng 2", "", None, "  cách  ", None,
         "Nhóm", "1", "1", None, 1, True, "a b.pdf"),
        ("/d/a b.pdf", 2, "x", None, None, None, None, None, None, None, None, None, None, None, False, "a b.pdf"),
    ]
    return spark.createDataFrame(rows, writers.SILVER_SCHEMA)


def test_csv_round_trip(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "silver")
    df = _silver(spark)
    writers.write_silver_csv(df, path)
    back = writers.read_silver_csv(spark, path)
    assert back.columns == list(SILVER_COLUMNS)
    got = sorted(tuple(r) for r in back.collect())
    assert got[0][2:5] == ('Tiêu đề "trích"', "Đơn vị, X", "dòng 1\ndòng 2")
    assert got[0][5] is None and got[0][7] == "  cách  "
    raw = "".join(open(os.path.join(path, f), encoding="utf-8").read() for f in sorted(os.listdir(path)) if f.endswith(".csv"))
    assert raw.startswith("\ufeffdoc_id,")


def test_json_round_trip(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="json-"), "silver")
    df = _silver(spark)
    writers.write_silver_json(df, path)
    back = writers.read_silver_json(spark, path)
    assert sorted(back.collect()) == sorted(df.collect())
    text = "".join(open(os.path.join(path, f), encoding="utf-8").read() for f in os.listdir(path) if f.endswith(".json"))
    assert "Tiêu đề" in text and '"parent_code":null' in text
