"""Incremental ingest over a growing listing, also when a run stops midway."""

import os
import tempfile
import threading

import pytest
from pyspark.sql import functions as F
from taskgrid.plans import corpus as pc


def test_incremental_equals_full_run(spark, data_dir):
    d = os.path.join(data_dir, "sf0.001")
    listing = spark.read.parquet(os.path.join(d, "source_files.parquet"))
    tables = spark.read.parquet(os.path.join(d, "pdf_tables.parquet"))
    state = os.path.join(tempfile.mkdtemp(prefix="ingest-"), "state")
    ordered = sorted(r["modified_at"] for r in listing.select("modified_at").collect())
    cut = ordered[len(ordered) // 2]
    pc.incremental_ingest(listing.filter(F.col("modified_at") <= F.lit(cut)), tables, state)
    pc.incremental_ingest(listing, tables, state)
    again = pc.incremental_ingest(listing, tables, state)
    full = pc.run_corpus(listing, tables).silver
    assert sorted(again.collect()) == sorted(full.collect())


def test_batches_are_processed_side_by_side(spark, data_dir, monkeypatch, tmp_path):
    d = os.path.join(data_dir, "sf0.001")
    listing = spark.read.parquet(os.path.join(d, "source_files.parquet"))
    tables = spark.read.parquet(os.path.join(d, "pdf_tables.parquet"))
    documents = listing.select("path").distinct().count()
    both = threading.Barrier(2, timeout=60)

    def ingest(store, batch, files, pieces):
        both.wait()
        store.add(batch, {"silver": batch.select("doc_id")})

    monkeypatch.setattr(pc, "_ingest", ingest)
    got = pc.incremental_ingest(listing, tables, str(tmp_path / "state"), batch_documents=-(-documents // 2))
    assert got.count() == documents
