"""The listing stream ends with the same bronze as the batch readers, and a restart changes nothing."""

import os
import tempfile

from taskgrid.plans import bronze as pb
from taskgrid.streaming import feeds


def test_file_arrivals_match_batch(spark, data_dir):
    d = os.path.join(data_dir, "sf0.001")
    listing_path = os.path.join(d, "source_files.parquet")
    tables = spark.read.parquet(os.path.join(d, "pdf_tables.parquet"))
    root = tempfile.mkdtemp(prefix="stream-")
    state, ckpt = os.path.join(root, "state"), os.path.join(root, "ckpt")
    got = feeds.stream_file_arrivals(spark, listing_path, tables, state, ckpt)
    want = pb.corpus_bronze(spark.read.parquet(listing_path), tables)
    assert sorted(got.collect()) == sorted(want.collect())
    again = feeds.stream_file_arrivals(spark, listing_path, tables, state, ckpt)
    assert sorted(again.collect()) == sorted(want.collect())


def test_late_and_repeated_versions(spark, data_dir):
    d = os.path.join(data_dir, "sf0.001")
    listing = spark.read.parquet(os.path.join(d, "source_files.parquet"))
    tables = spark.read.parquet(os.path.join(d, "pdf_tables.parquet"))
    root = tempfile.mkdtemp(prefix="stream-")
    feed, state, ckpt = (os.path.join(root, n) for n in ("feed", "state", "ckpt"))
    middle = listing.selectExpr("percentile_approx(upload_id, 0.5)").first()[0]
    # The newer half arrives first, then the older one, then the newer one again.
    for part in (listing.filter(listing.upload_id > middle), listing.filter(listing.upload_id <= middle), listing.filter(listing.upload_id > middle)):
        part.coalesce(1).write.mode("append").parquet(feed)
        got = feeds.stream_file_arrivals(spark, feed, tables, state, ckpt)
    assert sorted(got.collect()) == sorted(pb.corpus_bronze(listing, tables).collect())
