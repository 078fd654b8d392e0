"""Stored bronze bodies: replay and validation on hand-written bodies (made up for the test)."""

from datetime import datetime

from taskgrid.sources.bronze_store import replay_bronze, validate_bronze_store

SCHEMA = "file_path string, written_at timestamp, body string"
T1, T2 = datetime(2025, 1, 1), datetime(2025, 2, 1)


def test_replay_and_validate(spark):
    rows = [
        ("data/bronze/a.json", T1, '[{"tt": "1", "ten_nhiem_vu": "old"}]'),
        ("data/bronze/a.json", T2, '[{"tt": "1", "ma_goc": null, "ten_nhiem_vu": "x"}, {"tt": 2.0, "moi": "?"}]'),
        ("data/bronze/a.json", T2, '[{"tt": "1", "ma_goc": null, "ten_nhiem_vu": "x"}, {"tt": 2.0, "moi": "?"}]'),
        ("data/bronze/b.json", T1, '[{"tt": "1"'),
        ("data/bronze/c.json", T1, '{"tt": "1"}'),
        ("data/bronze/d.json", T1, "[]"),
    ]
    store = spark.createDataFrame(rows, SCHEMA)
    got = sorted(replay_bronze(store).collect(), key=lambda r: (r["doc_id"], r["row_ord"]))
    assert [(r["doc_id"], r["row_ord"], r["seq_no"], r["source_code"], r["title"]) for r in got] == [
        ("data/bronze/a.json", 1, "1", None, "x"),
        ("data/bronze/a.json", 2, "2.0", None, None),
    ]
    assert list(got[0]["present_fields"]) == ["seq_no", "source_code", "title"]
    kinds = {(r["file_path"], r["written_at"]): (r["kind"], r["n_rows"]) for r in validate_bronze_store(store).collect()}
    assert kinds == {
        ("data/bronze/a.json", T2): ("non_string_value", 2),
        ("data/bronze/b.json", T1): ("invalid_json", None),
        ("data/bronze/c.json", T1): ("not_array", None),
    }


def test_only_whole_arrays_of_objects_are_replayed(spark):
    bodies = {
        "number": '[{"tt": 1.10, "chi_tiet": "x: 5, \\"7"}, {"tt": 1e5}]',
        "null element": '[{"tt": "1"}, null]',
        "text after": '[{"tt": "1"}] x',
        "two arrays": '[{"tt": "1"}], [{"tt": "2"}]',
        "empty": "",
    }
    store = spark.createDataFrame([(k, T1, v) for k, v in bodies.items()], SCHEMA)
    got = {(r["doc_id"], r["row_ord"]): (r["seq_no"], r["detail_code"]) for r in replay_bronze(store).collect()}
    assert got == {("number", 1): ("1.10", 'x: 5, "7'), ("number", 2): ("1e5", None)}
    kinds = {r["file_path"]: r["kind"] for r in validate_bronze_store(store).collect()}
    assert kinds == {
        "number": "non_string_value",
        "null element": "not_array",
        "text after": "invalid_json",
        "two arrays": "invalid_json",
        "empty": "invalid_json",
    }
