"""Streams: keep bronze current as listed files arrive, and serve processing requests.

Both read their feed with ``readStream`` and fold each micro-batch into a state folder through
Spark's writers. A micro-batch that is repeated after a failure changes nothing: documents are
replaced whole, and requests count once by their id. So restarts from the stream's checkpoint give
the same final tables, whatever the arrival order.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taskgrid.config import BUILTIN_PROFILES, SILVER_COLUMNS, all_profiles
from taskgrid.layer_store import LayerStore
from taskgrid.operators import outline
from taskgrid.plans import bronze as pb
from taskgrid.plans.silver import annotate_once, silver_from_annotated
from taskgrid.sinks import writers
from taskgrid.sources import listing as lst
from taskgrid.sources import workbook as wb
from taskgrid.sources.bronze_store import replay_bronze
from taskgrid.storage import materialize


def consume(spark: SparkSession, path: str, checkpoint: str, apply, files_per_trigger: int | None = None) -> None:
    """Feed the Parquet files at ``path`` to ``apply`` in micro-batches until all are read."""
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    # A stream takes a single file only by a pattern; this one matches the path alone.
    path = path.rstrip("/")
    stream = reader.parquet(f"{path[:-1]}[{path[-1]}]")
    query = (
        stream.writeStream.foreachBatch(lambda batch, _: apply(batch))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# ---------------------------------------------------------------- file arrivals


def apply_listing_batch(batch: DataFrame, pdf_tables: DataFrame, store: LayerStore) -> None:
    """Replace the bronze rows of each document of which the micro-batch has a newer version."""
    versions = lst.scan_corpus(batch).filter("is_latest").select("upload_id", F.col("path").alias("doc_id"), "modified_at")
    known = store.commits().select("doc_id", F.struct("modified_at", "upload_id").alias("known"))
    newer = versions.join(known, "doc_id", "left").filter(
        F.col("known").isNull() | (F.struct("modified_at", "upload_id") > F.col("known"))
    )
    newer = materialize(newer.drop("known"), "arrived")
    store.add(newer, {"bronze": pb.corpus_bronze(batch.join(newer.select("upload_id"), "upload_id", "left_semi"), pdf_tables)})


def stream_file_arrivals(
    spark: SparkSession, listing_path: str, pdf_tables: DataFrame, state_dir: str, checkpoint: str,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Consume the listing as a stream until caught up; return the current bronze layer."""
    store = LayerStore(spark, state_dir)
    consume(spark, listing_path, checkpoint, lambda batch: apply_listing_batch(batch, pdf_tables, store), files_per_trigger)
    if store.commits().isEmpty():
        return spark.createDataFrame([], writers.BRONZE_SCHEMA)
    return store.read("bronze").select(*writers.BRONZE_SCHEMA.names)


# ---------------------------------------------------------------- run requests


def effective_requests(
    spark: SparkSession, requests_path: str, state_dir: str, checkpoint: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Consume the request feed until caught up; per source path, its latest request."""
    seen = f"{state_dir}/requests"
    schema = spark.read.parquet(requests_path).schema
    spark.createDataFrame([], schema).write.mode("ignore").parquet(seen)
    consume(spark, requests_path, checkpoint, lambda batch: batch.write.mode("append").parquet(seen), files_per_trigger)
    requests = spark.read.schema(schema).parquet(seen).dropDuplicates(["request_id"])
    latest = F.max_by(F.struct(*requests.columns), F.struct("requested_at", "request_id"))
    return materialize(requests.groupBy("source_path").agg(latest.alias("r")).select("r.*"), "effective_requests")


def _stored_path() -> Column:
    """The stored bronze body that a replay of ``source_path`` reads."""
    stem = F.regexp_replace(lst.file_name(F.col("source_path")), r"\.[^.]*$", "")
    return F.concat(F.lit("data/bronze/"), stem, F.lit(".json"))


def reject_requests(
    effective: DataFrame, listing: DataFrame, store: DataFrame, user_profiles, sheets: DataFrame | None = None
) -> DataFrame:
    """Requests that cannot be served: request_id, requested_at, source_path and the first reason.

    missing_document, missing_sheet (of a readable workbook), unknown_scheme, unsupported_parser.
    ``sheets``: the sheets (upload_id, sheet_name) of the workbooks asked for, if already decoded.
    """
    profiles = all_profiles(user_profiles)
    supported, _ = outline.split_supported(profiles)
    versions = lst.latest_file_versions(listing).select(F.col("path").alias("source_path"), "upload_id")
    stored = store.select(F.col("file_path").alias("stored_path"), F.lit(True).alias("is_stored")).distinct()
    rows = (
        effective.withColumn("stored_path", _stored_path())
        .join(versions, "source_path", "left")
        .join(stored, "stored_path", "left")
    )
    if sheets is None:
        named = rows.filter("not from_bronze and sheet_name is not null and upload_id is not null")
        named = named.filter(lst.file_format(F.col("source_path")).isin("xlsx", "xlsm"))
        sheets = wb.sheets_of(pb.decoded_workbooks(listing, named.select("upload_id")))
    names = sheets.groupBy("upload_id").agg(F.collect_set("sheet_name").alias("sheet_names"))
    name = F.col("profile_name")
    reason = (
        F.when(F.when(F.col("from_bronze"), F.col("is_stored").isNull()).otherwise(F.col("upload_id").isNull()), "missing_document")
        .when(~F.col("from_bronze") & ~F.array_contains("sheet_names", F.col("sheet_name")), "missing_sheet")
        .when(~name.isin([p.name for p in profiles]), "unknown_scheme")
        .when(~name.isin([p.name for p in supported]), "unsupported_parser")
    )
    return (
        rows.join(names, "upload_id", "left")
        .select("request_id", "requested_at", "source_path", reason.alias("reason"))
        .filter("reason is not null")
    )


def serve_requests(
    effective: DataFrame, listing: DataFrame, pdf_tables: DataFrame, store: DataFrame, user_profiles, out_dir: str
) -> DataFrame:
    """Tasks of every effective request; the others are written with a reason below ``out_dir``."""
    rejected = materialize(reject_requests(effective, listing, store, user_profiles), "rejected_requests")
    rejected.write.parquet(f"{out_dir}/rejected_requests/{uuid.uuid4().hex}")
    accepted = effective.join(rejected.select("request_id"), "request_id", "left_anti")
    latest = lst.latest_supported(listing).select("upload_id", F.col("path").alias("source_path"), "format")
    docs = accepted.filter("not from_bronze").join(latest, "source_path").withColumnRenamed("source_path", "path")
    pdf_bronze = pb.pdf_stages(listing, pdf_tables, docs=docs.filter("format = 'pdf'").select("upload_id", "path")).bronze
    wb_bronze = pb.workbook_stages(
        listing, docs=docs.filter("format <> 'pdf'").select("upload_id", "path", "sheet_name")
    ).bronze
    replays = accepted.filter("from_bronze").select(_stored_path().alias("file_path"), "source_path")
    stored = replay_bronze(store.join(replays, "file_path", "left_semi")).withColumnRenamed("doc_id", "file_path")
    replayed = stored.join(replays, "file_path").withColumnRenamed("source_path", "doc_id").drop("file_path")
    bronze = pdf_bronze.unionByName(wb_bronze).unionByName(replayed)
    supported, _ = outline.split_supported(all_profiles(user_profiles))
    forced = accepted.select(F.col("source_path").alias("doc_id"), F.col("profile_name").alias("profile"))
    bronze = materialize(bronze, "requested_bronze")
    silver = silver_from_annotated(annotate_once(bronze, supported, candidates=list(BUILTIN_PROFILES), forced=forced))
    out = silver.join(accepted.select(F.col("source_path").alias("doc_id"), "request_id"), "doc_id")
    return out.withColumn("source_file", lst.file_name(F.col("doc_id"))).select(*SILVER_COLUMNS, "request_id")


def stream_run_requests(
    spark: SparkSession, requests_path: str, listing: DataFrame, pdf_tables: DataFrame, store: DataFrame,
    user_profiles, state_dir: str, checkpoint: str,
) -> DataFrame:
    """Consume the request feed until caught up, then serve each path's effective request."""
    effective = effective_requests(spark, requests_path, state_dir, checkpoint)
    return serve_requests(effective, listing, pdf_tables, store, user_profiles, state_dir)
