"""Corpus jobs: every supported file to all layers, replay from stored bronze, forced schemes,
incremental ingest, revision diffs and quarantine of unusable files."""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from taskgrid.config import BUILTIN_PROFILES, Profile, SILVER_COLUMNS, all_profiles, load_profiles
from taskgrid.layer_store import LayerStore
from taskgrid.operators import outline, reports
from taskgrid.operators.headers import DEFAULT_RULES, HeaderRules
from taskgrid.plans import bronze as pb
from taskgrid.plans.silver import annotate, bronze_to_silver, quality_issues, silver_from_annotated
from taskgrid.sinks import writers
from taskgrid.sources import listing as lst
from taskgrid.sources.bronze_store import parse_bodies, replay_bronze, validate_bronze_store
from taskgrid.sources.folder import add_contents, list_folder
from taskgrid.sources.readers import DEFAULT_READERS, Reader
from taskgrid.storage import materialize, scratch_tables


class UnreadableFileError(RuntimeError):
    """Strict mode: a listed file is unsupported or cannot be read."""


@dataclass
class Layers:
    bronze: DataFrame
    annotated: DataFrame
    silver: DataFrame
    issues: DataFrame


def layers_from_bronze(bronze: DataFrame, profiles=BUILTIN_PROFILES, forced: DataFrame | None = None) -> Layers:
    rows = annotate(bronze, profiles, forced=forced)
    silver = silver_from_annotated(rows)
    return Layers(bronze, rows, silver, quality_issues(rows))


@dataclass
class FileVersions:
    """Versions of files after reading: what they give, and why some give nothing."""

    versions: DataFrame
    pdf: pb.PdfStages
    sheets: pb.WorkbookStages

    def bronze(self, more: Sequence[str] = ()) -> DataFrame:
        """Bronze rows of the latest version of each document; ``more`` may ask for ``places``."""
        columns = [*writers.BRONZE_SCHEMA.names, *more]
        rows = [stage.rows.filter("is_latest").select(columns) for stage in (self.pdf, self.sheets)]
        return rows[0].unionByName(rows[1])

    def quarantine(self) -> DataFrame:
        """Every version (latest or not) that cannot yield tasks: upload_id, path and the first reason.

        empty_file, unsupported_format, unreadable_file (without a readable first sheet), no_task_table (no
        accepted PDF piece, or no header row in the first sheet).
        """
        accepted = self.pdf.accepted.select("upload_id").distinct()
        with_header = self.sheets.header.select("upload_id").distinct()
        readable = self.sheets.chosen.select("upload_id").distinct()
        found = self.versions.join(accepted.unionByName(with_header).withColumn("has_table", F.lit(True)), "upload_id", "left")
        found = found.join(readable.withColumn("is_readable", F.lit(True)), "upload_id", "left")
        kind = (
            F.when(F.col("size_bytes") == 0, "empty_file")
            .when(F.col("format").isNull(), "unsupported_format")
            .when((F.col("format") != "pdf") & F.col("is_readable").isNull(), "unreadable_file")
            .when(F.col("has_table").isNull(), "no_task_table")
        )
        return found.select("upload_id", "path", kind.alias("kind")).filter("kind is not null")


def read_versions(
    listing: DataFrame,
    pdf_tables: DataFrame,
    latest_only: bool = False,
    rules: HeaderRules = DEFAULT_RULES,
    readers: Mapping[str, Reader] = DEFAULT_READERS,
) -> FileVersions:
    """Read all listed versions, or the latest of each document, once for tasks and quarantine alike."""
    versions = materialize(lst.scan_corpus(listing, formats=("pdf", *readers)), "versions")
    docs = versions.filter("format is not null").select("upload_id", "path", "format", "is_latest")
    docs = docs.filter("is_latest") if latest_only else docs
    pdf = pb.pdf_stages(listing, pdf_tables, docs=docs.filter("format = 'pdf'").drop("format"), rules=rules)
    sheets = pb.workbook_stages(listing, docs=docs.filter("format <> 'pdf'").drop("format"), rules=rules, readers=readers)
    return FileVersions(versions, pdf, sheets)


def quarantine_bad_files(listing: DataFrame, pdf_tables: DataFrame) -> DataFrame:
    """Every listed file version that cannot yield tasks (see FileVersions.quarantine)."""
    return read_versions(listing, pdf_tables).quarantine()


def run_corpus(
    listing: DataFrame,
    pdf_tables: DataFrame,
    output_dir: str | None = None,
    strict: bool = False,
    schemes: Sequence[Profile] = (),
    rules: HeaderRules = DEFAULT_RULES,
    readers: Mapping[str, Reader] = DEFAULT_READERS,
) -> Layers:
    """All latest supported documents -> bronze, silver, gold and issues.

    With ``output_dir`` the layers are written there (bronze Parquet, silver CSV and JSON, gold
    JSON, issues and quarantine Parquet). Unsupported or unreadable files are reported in the
    quarantine dataset and never stop the run, unless ``strict`` is set.

    ``schemes`` are candidates for every document after the built-in numbering schemes. Those that
    cannot be run are left out and listed in the dataset ``rejected_schemes``. ``readers`` may add
    readers for further file extensions.
    """
    supported, unsupported = outline.split_supported([*BUILTIN_PROFILES, *schemes])
    if strict:
        lst.scan_corpus(listing, strict=True, formats=("pdf", *readers))
    files = read_versions(listing, pdf_tables, latest_only=not (strict or output_dir), rules=rules, readers=readers)
    layers = layers_from_bronze(materialize(files.bronze(), "corpus_bronze"), supported)
    if strict or output_dir:
        quarantine = files.quarantine()
        if strict:
            bad = quarantine.filter(F.col("kind").isin("unsupported_format", "unreadable_file", "empty_file"))
            latest = files.versions.filter("is_latest and format is not null")
            bad = materialize(bad.join(latest.select("upload_id"), "upload_id", "left_semi"), "unreadable_files")
            if n := bad.count():
                raise UnreadableFileError(f"{n} unreadable files, listed in {bad.inputFiles()[0].rpartition('/')[0]}")
        if output_dir:
            write_layers(layers, output_dir)
            quarantine.write.parquet(os.path.join(output_dir, "quarantine"))
            rejected = [(p.name, reason) for p, reason in unsupported]
            listing.sparkSession.createDataFrame(rejected, "profile string, reason string").write.parquet(
                os.path.join(output_dir, "rejected_schemes")
            )
    return layers


def run_folder(spark: SparkSession, folder: str, pdf_tables: DataFrame, **options) -> Layers:
    """As ``run_corpus``, for all files below a folder; a document's id is its path from there on.

    ``pdf_tables`` holds the decoded tables of the folder's PDFs: path, page, tbl, bbox, grid.
    """
    listing = list_folder(spark, folder)
    pieces = pdf_tables.join(listing.select("path", "upload_id"), "path").drop("path")
    return run_corpus(listing, pieces, **options)


def write_tasks(layers: Layers, output_dir: str) -> None:
    """Write silver (CSV and JSON) and gold (JSON) in source order, and the issues.

    Read in name order, the files give documents by id, and each one's rows as in its source. The layer
    silver is stored on the way, so that later readers don't compute it again.
    """
    layers.silver = materialize(layers.silver, "silver")
    # Both formats are written from rows that are put in order once.
    silver = writers.in_order(layers.silver, ["doc_id", "row_ord"]).persist(StorageLevel.DISK_ONLY)
    try:
        writers.write_silver_csv(silver, os.path.join(output_dir, "silver_csv"))
        writers.write_silver_json(silver, os.path.join(output_dir, "silver_json"))
    finally:
        silver.unpersist()
    gold = materialize(reports.nest_groups(layers.silver), "gold")
    writers.write_json(writers.in_order(gold, ["doc_id", "group_ord", "part"]), os.path.join(output_dir, "gold_json"))
    layers.issues.write.parquet(os.path.join(output_dir, "issues"))


def write_layers(layers: Layers, output_dir: str) -> None:
    writers.write_bronze(layers.bronze, os.path.join(output_dir, "bronze"))
    write_tasks(layers, output_dir)


def annotated_with_places(listing: DataFrame, pdf_tables: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Annotated bronze rows of the corpus, and the places of each row in its source."""
    read = materialize(read_versions(listing, pdf_tables, latest_only=True).bronze(["places"]), "placed_bronze")
    return annotate(read.drop("places")), read.select("doc_id", "row_ord", "places")


def replay_from_bronze(store: DataFrame, output_dir: str | None = None) -> Layers:
    """Stored bronze -> silver, gold and issues, without opening any source file."""
    bronze = materialize(replay_bronze(store), "replayed_bronze")
    layers = layers_from_bronze(bronze)
    if output_dir:
        write_tasks(layers, output_dir)
    return layers


def replay_folder(spark: SparkSession, folder: str, output_dir: str) -> DataFrame:
    """Rebuild silver and gold from a folder of stored bronze files, whatever their size.

    A document's id is its file's path below the folder. The layers are written by write_tasks; ``unreadable``
    lists the files that can't be replayed. Returns silver as written, with ``pos``, its position over all files.
    """
    files = add_contents(list_folder(spark, folder))
    store = files.select(
        F.expr("substring(path, 2)").alias("file_path"), F.col("modified_at").alias("written_at"), F.col("content").cast("string").alias("body")
    )
    validate_bronze_store(store).filter(F.col("kind").isin("invalid_json", "not_array")).write.parquet(f"{output_dir}/unreadable")
    layers = layers_from_bronze(materialize(parse_bodies(store), "replayed_bronze"))
    write_tasks(layers, output_dir)
    return writers.read_in_order(spark, f"{output_dir}/silver_json", writers.SILVER_SCHEMA)


def run_all_sheets(listing: DataFrame, output_dir: str, sheet_name: str | None = None) -> DataFrame:
    """Tasks of every sheet of the latest workbooks, or of the sheet with exactly that name.

    Each sheet is a document of its own: codes, groups and inherited values never cross sheets. Returns silver
    with sheet_index and sheet_name, and writes bronze, silver, gold and issues with them below ``output_dir``.
    """
    docs = materialize(pb.latest_of_format(listing, tuple(DEFAULT_READERS)), "workbooks").withColumn("sheet_name", F.lit(sheet_name))
    stages = pb.workbook_stages(listing, docs, every_sheet=sheet_name is None)
    # Until the end, a sheet's id is its workbook's path, a # and its index.
    sheets = stages.chosen.join(docs.drop("sheet_name"), "upload_id").select(
        F.concat_ws("#", "path", "sheet_index").alias("sheet_id"), F.col("path").alias("workbook"), "sheet_index", "sheet_name"
    )
    rows = stages.rows.withColumn("doc_id", F.concat_ws("#", "doc_id", "sheet_index")).select(writers.BRONZE_SCHEMA.names)
    layers = layers_from_bronze(materialize(rows, "sheet_bronze"))
    layers.silver = materialize(layers.silver, "silver")

    def named(layer: DataFrame) -> DataFrame:
        joined = layer.withColumnRenamed("doc_id", "sheet_id").join(sheets, "sheet_id")
        rest = [c for c in layer.columns if c != "doc_id"]
        return joined.select(F.col("workbook").alias("doc_id"), "sheet_index", "sheet_name", *rest)

    silver = materialize(named(layers.silver).withColumn("source_file", lst.file_name(F.col("doc_id"))), "sheet_silver")
    named(layers.bronze).write.parquet(f"{output_dir}/bronze")
    writers.write_silver_json(silver, f"{output_dir}/silver_json")
    writers.write_json(named(reports.nest_groups(layers.silver)), f"{output_dir}/gold_json")
    pb.workbook_issues(stages, docs).write.parquet(f"{output_dir}/file_issues")
    named(layers.issues).write.parquet(f"{output_dir}/issues")
    return silver


def store_bronze(listing: DataFrame, pdf_tables: DataFrame, store: LayerStore) -> DataFrame:
    """Bronze of all latest supported documents, in place of what the store held of them; returns all it holds."""
    latest = materialize(lst.scan_corpus(listing).filter("is_latest and format is not null"), "latest")
    documents = latest.select(F.col("path").alias("doc_id"), "upload_id", "modified_at")
    store.add(documents, {"bronze": pb.corpus_bronze(listing, pdf_tables)})
    return store.read("bronze").select(writers.BRONZE_SCHEMA.names)


def replay_equivalence(listing: DataFrame, pdf_tables: DataFrame, bronze_dir: str) -> DataFrame:
    """Run the corpus, store its bronze, rebuild from the stored bronze and list differing rows."""
    first = run_corpus(listing, pdf_tables)
    writers.write_bronze(first.bronze, bronze_dir)
    return differing_tasks(first.silver, bronze_to_silver(writers.read_bronze(listing.sparkSession, bronze_dir)))


def differing_tasks(first: DataFrame, replay: DataFrame) -> DataFrame:
    """Tasks (doc_id, row_ord) that only one side has, or whose values differ; source_file is not compared.

    The sides are joined by SHA-256 digests of the values, so that whole tasks need not be moved."""
    values = F.struct(*[c for c in SILVER_COLUMNS if c not in ("doc_id", "row_ord", "source_file")])
    # Nulls are written out, which keeps them apart from empty texts.
    digest = F.unhex(F.sha2(F.to_json(values, {"ignoreNullFields": "false"}), 256))
    a = first.select("doc_id", "row_ord", digest.alias("_a"))
    b = replay.select("doc_id", "row_ord", digest.alias("_b"))
    side = (
        F.when(F.col("_b").isNull(), F.lit("first_only"))
        .when(F.col("_a").isNull(), F.lit("replay_only"))
        .when(F.col("_a") != F.col("_b"), F.lit("different"))
    )
    joined = a.join(b, ["doc_id", "row_ord"], "full_outer")
    return joined.select("doc_id", "row_ord", side.alias("side")).filter(F.col("side").isNotNull())


def user_profiles(profiles_df: DataFrame | None) -> list[Profile]:
    return load_profiles(profiles_df) if profiles_df is not None else []


def replay_requests(requests: DataFrame) -> DataFrame:
    """Distinct requests (one row per request_id)."""
    return requests.dropDuplicates(["request_id"])


def forced_replay_documents(requests: DataFrame) -> DataFrame:
    """Stored-bronze documents named by replay requests with a forced scheme; latest request wins."""
    r = replay_requests(requests).filter(F.col("from_bronze") & F.col("profile_name").isNotNull())
    stem = F.regexp_replace(lst.file_name(F.col("source_path")), r"\.[^.]*$", "")
    r = r.withColumn("doc_id", F.concat(F.lit("data/bronze/"), stem, F.lit(".json")))
    return r.groupBy("doc_id").agg(
        F.max_by(F.struct("profile_name", "request_id"), F.struct("requested_at", "request_id")).alias("_r")
    ).select("doc_id", F.col("_r.profile_name").alias("profile"), F.col("_r.request_id").alias("request_id"))


def build_tasks_forced_profile(store: DataFrame, profiles_df: DataFrame, requests: DataFrame) -> DataFrame:
    """Tasks of stored-bronze documents with the scheme the latest replay request names."""
    supported, _ = outline.split_supported(all_profiles(user_profiles(profiles_df)))
    forced = forced_replay_documents(requests)
    bronze = materialize(replay_bronze(store).join(forced.select("doc_id"), "doc_id", "left_semi"), "forced_bronze")
    return bronze_to_silver(bronze, supported, forced=forced)


def plan_revision_diff(listing: DataFrame) -> DataFrame:
    """Tasks added, removed or changed between the two latest versions of re-uploaded workbooks."""
    versions = lst.scan_corpus(listing).filter(F.col("format").isin("xlsx", "xlsm"))
    w = Window.partitionBy("path").orderBy(F.col("modified_at").desc(), F.col("upload_id").desc())
    ranked = versions.withColumn("_rk", F.row_number().over(w)).withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("path")))
    pair = ranked.filter((F.col("_n") >= 2) & (F.col("_rk") <= 2)).select(
        "upload_id", "path", F.when(F.col("_rk") == 1, "latest").otherwise("previous").alias("_which")
    )
    docs = pair.select("upload_id", F.concat_ws("#", "path", F.col("upload_id").cast("string")).alias("path"))
    st = pb.workbook_stages(listing, docs=docs)
    silver = bronze_to_silver(materialize(st.bronze, "version_bronze"))
    silver = silver.withColumn("upload_id", F.substring_index("doc_id", "#", -1).cast("bigint"))
    tasks = silver.join(pair, "upload_id").filter(F.col("task_code").isNotNull())
    vals = F.struct("title", "lead_unit", "support_unit", "deliverable", "deadline")
    firsts = tasks.groupBy("path", "task_code", "_which").agg(F.min_by(vals, F.col("row_ord")).alias("_v"))
    latest = firsts.filter(F.col("_which") == "latest").select("path", "task_code", F.col("_v").alias("_l"))
    prev = firsts.filter(F.col("_which") == "previous").select("path", "task_code", F.col("_v").alias("_p"))
    j = latest.join(prev, ["path", "task_code"], "full_outer")
    change = (
        F.when(F.col("_p").isNull(), F.lit("added"))
        .when(F.col("_l").isNull(), F.lit("removed"))
        .when(~F.col("_l").eqNullSafe(F.col("_p")), F.lit("changed"))
    )
    return j.select("path", "task_code", change.alias("change")).filter(F.col("change").isNotNull())


def task_history(listing: DataFrame, pdf_tables: DataFrame) -> DataFrame:
    """What each task of a plan said, from which version on and until when.

    A row stands for a longest run of versions that hold the task's code with the same values. Of a
    code repeated within a version the first row counts. ``valid_to`` is when the next version came, or
    null for tasks of the latest one.
    """
    order = Window.partitionBy("path").orderBy("modified_at", "upload_id")
    versions = materialize(
        lst.scan_corpus(listing).select(
            "upload_id", "path", "format", "modified_at",
            F.row_number().over(order).alias("number"), F.lead("modified_at").over(order).alias("next_at"),
        ),
        "versions",
    )
    # Every version is read as a document of its own.
    docs = versions.select("upload_id", F.concat_ws("#", "path", "upload_id").alias("path"), "format")
    pdf = pb.pdf_stages(listing, pdf_tables, docs=docs.filter("format = 'pdf'")).bronze
    sheets = pb.workbook_stages(listing, docs=docs.filter("format in ('xlsx', 'xlsm')")).bronze
    silver = bronze_to_silver(materialize(pdf.unionByName(sheets), "version_bronze"))
    values = F.struct("title", "lead_unit", "support_unit", "deliverable", "deadline")
    tasks = (
        silver.filter("task_code is not null")
        .groupBy(F.substring_index("doc_id", "#", -1).cast("bigint").alias("upload_id"), "task_code")
        .agg(F.min_by(values, "row_ord").alias("said"))
        .join(versions, "upload_id")
    )
    in_order = Window.partitionBy("path", "task_code").orderBy("number")
    goes_on = (F.lag("number").over(in_order) == F.col("number") - 1) & F.lag("said").over(in_order).eqNullSafe(F.col("said"))
    runs = tasks.withColumn("begins", (~F.coalesce(goes_on, F.lit(False))).cast("int"))
    return (
        runs.withColumn("run", F.sum("begins").over(in_order))
        .groupBy("path", "task_code", "run")
        .agg(
            F.min(F.struct("number", "upload_id", "modified_at", "said")).alias("first"),
            F.max(F.struct("number", "next_at")).alias("last"),
        )
        .select(
            "path", "task_code", F.col("first.upload_id").alias("from_upload_id"),
            F.col("first.modified_at").alias("valid_from"), F.col("last.next_at").alias("valid_to"), "first.said.*",
        )
    )


def layer_counts(listing: DataFrame, layers: Layers) -> DataFrame:
    docs = lst.latest_supported(listing).select(F.col("path").alias("doc_id"))
    b = layers.bronze.groupBy("doc_id").agg(F.count(F.lit(1)).alias("bronze_rows"))
    s = layers.silver.groupBy("doc_id").agg(F.count(F.lit(1)).alias("silver_tasks"))
    out = docs.join(b, "doc_id", "left").join(s, "doc_id", "left")
    return out.select(
        "doc_id",
        F.coalesce("bronze_rows", F.lit(0)).cast("bigint").alias("bronze_rows"),
        F.coalesce("silver_tasks", F.lit(0)).cast("bigint").alias("silver_tasks"),
    )


def document_quality_summary(rows: DataFrame) -> DataFrame:
    """Scheme, sizes and issues of each document, from annotated rows."""
    per_doc = rows.groupBy("doc_id").agg(
        F.first("profile").alias("profile"),
        F.count(F.lit(1)).alias("bronze_rows"),
        F.count_if(~F.col("is_label")).alias("silver_tasks"),
        F.count_if(F.col("is_label")).alias("labels"),
    )
    iss = quality_issues(rows).groupBy("doc_id").agg(
        F.count_if(F.col("kind") == "duplicate_code").alias("duplicate_codes"),
        F.count_if(F.col("kind") == "missing_parent").alias("missing_parents"),
        F.count_if(F.col("kind") == "sparse_deliverable").alias("sparse_deliverable"),
    )
    out = per_doc.join(iss, "doc_id", "left")
    return out.select(
        "doc_id", "profile",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in
          ("bronze_rows", "silver_tasks", "labels", "duplicate_codes", "missing_parents", "sparse_deliverable")],
    )


def corpus_profile_mix(rows: DataFrame) -> DataFrame:
    return rows.groupBy("profile").agg(
        F.countDistinct("doc_id").cast("bigint").alias("documents"),
        F.count_if(~F.col("is_label")).cast("bigint").alias("tasks"),
    )


def silver_invariants_check(layers: Layers) -> DataFrame:
    """Dangling parents, overwritten values and lost rows; an empty result is expected."""
    silver = layers.silver
    codes = silver.filter(F.col("task_code").isNotNull()).select("doc_id", F.col("task_code").alias("parent_code")).distinct()
    dangling = silver.filter(F.col("parent_code").isNotNull()).join(codes, ["doc_id", "parent_code"], "left_anti").select(
        "doc_id", "row_ord", F.lit("dangling_parent").alias("kind")
    )
    b = layers.bronze.alias("b")
    rows = layers.annotated.filter(~F.col("is_label")).select(
        "doc_id", "row_ord", *[F.col(f).alias("_s_" + f) for f in ("lead_unit", "support_unit", "deliverable", "deadline")]
    )
    joined = b.join(rows, ["doc_id", "row_ord"], "inner")
    over = F.lit(False)
    for f in ("lead_unit", "support_unit", "deliverable", "deadline"):
        over = over | ((F.col(f).isNotNull() & (F.col(f) != "")) & ~F.col(f).eqNullSafe(F.col("_s_" + f)))
    overwritten = joined.filter(over).select("doc_id", "row_ord", F.lit("overwritten_value").alias("kind"))
    labels = layers.annotated.filter("is_label").select("doc_id", "row_ord")
    lost = layers.bronze.join(
        silver.select("doc_id", "row_ord").unionByName(labels), ["doc_id", "row_ord"], "left_anti"
    ).select("doc_id", "row_ord", F.lit("lost_row").alias("kind"))
    return dangling.unionByName(overwritten).unionByName(lost)


# ---------------------------------------------------------------- incremental ingest

#: Documents that are processed and committed together.
BATCH_DOCUMENTS = 10_000
#: Batches that are processed side by side, since the many short steps of one leave most of a cluster idle.
PARALLEL_BATCHES = 4


def _stage(documents: DataFrame, listing: DataFrame, pdf_tables: DataFrame, batches: int) -> tuple[DataFrame, DataFrame]:
    """Lay out all file versions of ``documents`` by batch, so that each batch reads only its own part."""
    number = F.pmod(F.xxhash64("path"), F.lit(batches)).cast("int")
    paths = documents.select(F.col("doc_id").alias("path"))
    versions = listing.join(paths, "path", "left_semi").withColumn("batch", number)
    pieces = pdf_tables.join(versions.select("upload_id", "batch").distinct(), "upload_id")
    return materialize(versions, "staged_files", ["batch"]), materialize(pieces, "staged_tables", ["batch"])


def _ingest(store: LayerStore, documents: DataFrame, files: DataFrame, pdf_tables: DataFrame) -> None:
    """Write all layers of ``documents`` and commit them."""
    read = read_versions(files, pdf_tables)
    layers = layers_from_bronze(materialize(read.bronze(), "ingest_bronze"))
    silver = materialize(layers.silver, "ingest_silver")
    store.add(
        documents,
        {
            "bronze": layers.bronze,
            "silver": silver,
            "gold": reports.nest_groups(silver),
            "issues": layers.issues,
            "quarantine": read.quarantine().withColumnRenamed("path", "doc_id"),
        },
    )


def incremental_ingest(
    listing: DataFrame, pdf_tables: DataFrame, state_dir: str, batch_documents: int = BATCH_DOCUMENTS
) -> DataFrame:
    """Process only documents with a version not processed before; replace them in every layer.

    Documents are processed in batches, several at a time, and each batch is committed by itself. A run that stopped
    midway leaves its finished batches in place, and the next run goes on with the other documents.
    Files are read from the listing once, however many batches there are.
    """
    spark = listing.sparkSession
    store = LayerStore(spark, state_dir)
    latest = lst.scan_corpus(listing).filter("is_latest").select("upload_id", F.col("path").alias("doc_id"), "modified_at")
    todo = materialize(latest.join(store.commits().select("upload_id"), "upload_id", "left_anti"), "ingest_todo")
    batches = -(-todo.count() // batch_documents)
    if batches:
        with scratch_tables(spark):
            files, pieces = _stage(todo, listing, pdf_tables, batches)

            def ingest(number: int) -> None:
                documents = todo.filter(F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == number)
                own = [rows.filter(F.col("batch") == number).drop("batch") for rows in (files, pieces)]
                with scratch_tables(spark):
                    _ingest(store, documents, *own)

            # Each batch has a context of its own, which knows the tables to delete after it.
            runs = [(copy_context(), inheritable_thread_target(spark)(ingest)) for _ in range(batches)]
            with ThreadPoolExecutor(PARALLEL_BATCHES) as pool:
                # An error is raised here; batches that haven't begun by then are left out.
                list(pool.map(lambda run, number: run[0].run(run[1], number), runs, range(batches)))
    return store.read("silver") if not latest.isEmpty() else spark.createDataFrame([], writers.SILVER_SCHEMA)
