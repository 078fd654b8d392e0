"""Listing jobs and the shape filter compared with their DuckDB statements."""

import os

import duckdb
import pytest

from taskgrid.jobs import filter_table_shape, latest_file_versions, scan_corpus
from taskgrid.oracles import ORACLE_SQL

JOBS = {"scan_corpus": scan_corpus, "latest_file_versions": latest_file_versions, "filter_table_shape": filter_table_shape}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_dir, name, folder):
    d = os.path.join(data_dir, folder)
    con = duckdb.connect()
    for t in ("source_files", "pdf_tables"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(d, t + '.parquet')}')")
    rel = con.execute(ORACLE_SQL[name])
    cols = [c[0] for c in rel.description]
    want = sorted(tuple(str(v) for k, v in zip(cols, r) if k != "modified_at") for r in rel.fetchall())
    df = JOBS[name](spark, d)
    got = sorted(tuple(str(r[c]) for c in cols if c != "modified_at") for r in df.collect())
    assert got == want
