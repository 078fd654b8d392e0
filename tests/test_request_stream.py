"""The request stream serves each path's latest request and rejects unknown schemes."""

import os
import tempfile

from taskgrid.config import BUILTIN_PROFILES, load_profiles
from taskgrid.streaming import feeds


def test_requests_use_latest_and_reject_unknown(spark, data_dir):
    d = os.path.join(data_dir, "sf0.001")
    req_path = os.path.join(d, "run_requests.parquet")
    profiles_df = spark.read.parquet(os.path.join(d, "numbering_profiles.parquet"))
    root = tempfile.mkdtemp(prefix="req-")
    inputs = (
        spark, req_path,
        spark.read.parquet(os.path.join(d, "source_files.parquet")),
        spark.read.parquet(os.path.join(d, "pdf_tables.parquet")),
        spark.read.parquet(os.path.join(d, "bronze_store.parquet")),
        load_profiles(profiles_df), os.path.join(root, "state"), os.path.join(root, "ckpt"),
    )
    out = feeds.stream_run_requests(*inputs)
    latest = {}
    for r in spark.read.parquet(req_path).collect():
        key = (r["requested_at"], r["request_id"])
        if r["source_path"] not in latest or key > latest[r["source_path"]][0]:
            latest[r["source_path"]] = (key, r)
    known = {p.name for p in BUILTIN_PROFILES} | {r["profile_name"] for r in profiles_df.collect()}
    served = {(r["doc_id"], r["request_id"]) for r in out.select("doc_id", "request_id").collect()}
    assert served
    for doc, rid in served:
        assert latest[doc][1]["request_id"] == rid
        assert latest[doc][1]["profile_name"] in known | {None}
    rejected = spark.read.parquet(os.path.join(root, "state", "rejected_requests", "*")).collect()
    unknown = {p for p, (_, r) in latest.items() if r["profile_name"] is not None and r["profile_name"] not in known}
    missing = {r["source_path"] for r in rejected if r["reason"] == "missing_document"}
    assert unknown - missing == {r["source_path"] for r in rejected if r["reason"] == "unknown_scheme"}
    assert not {r["source_path"] for r in rejected} & {doc for doc, _ in served}
    # A restart on the same state serves the same tasks.
    assert sorted(feeds.stream_run_requests(*inputs).collect()) == sorted(out.collect())
