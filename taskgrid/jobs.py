"""Entry points: each job takes a SparkSession and a folder holding the input tables as
``<folder>/<table>.parquet`` and returns a DataFrame. Jobs that write datasets write them under a
fresh folder below the session's checkpoint folder (see taskgrid.storage)."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskgrid.config import BUILTIN_PROFILES, DECIMAL_INDEX, DOTTED_CODE, FIELDS, NUMBER_LETTER, SYNONYMS, all_profiles
from taskgrid.functions.text import normalize_header
from taskgrid.functions.text import unwrap_text as unwrap
from taskgrid.layer_store import LayerStore
from taskgrid.operators import column_fields, layout, outline, reports, similar_tasks, tree
from taskgrid.operators.headers import HeaderRules
from taskgrid.plans import bronze as pb
from taskgrid.plans import citations
from taskgrid.plans import corpus as pc
from taskgrid.plans.silver import ISSUE_COLUMNS, annotate, annotate_once, deliverable_coverage as coverage_of, quality_issues as issues_of
from taskgrid.plans.silver import bronze_to_silver as silver_of
from taskgrid.plans.silver import silver_from_annotated
from taskgrid.sinks import writers
from taskgrid.sources import bronze_store as bs
from taskgrid.sources import listing as lst
from taskgrid.sources import workbook as wb
from taskgrid.storage import materialize, work_path

log = logging.getLogger(__name__)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def _listing(spark, d):
    return table(spark, d, "source_files")


def _pdf_tables(spark, d):
    return table(spark, d, "pdf_tables")


def _store(spark, d):
    return table(spark, d, "bronze_store")


def _pieces(spark, d):
    return _pdf_tables(spark, d)


# ---------------------------------------------------------------- listing


def scan_corpus(spark, d):
    return lst.scan_corpus(_listing(spark, d)).drop("modified_at")


def latest_file_versions(spark, d):
    return lst.latest_file_versions(_listing(spark, d))


def quarantine_bad_files(spark, d):
    out = materialize(pc.quarantine_bad_files(_listing(spark, d), _pdf_tables(spark, d)), "quarantine")
    return out


# ---------------------------------------------------------------- PDF pieces


def filter_table_shape(spark, d):
    return layout.filter_table_shape(_pieces(spark, d)).select(*layout.PIECE, "n_cols")


def normalize_headers(spark, d):
    cells = layout.header_cells(_pieces(spark, d))
    return cells.select(*layout.PIECE, "row_idx", "col_idx", normalize_header("text").alias("norm"))


def match_headers(spark, d):
    return layout.read_piece_headers(_pieces(spark, d)).select(*layout.PIECE, F.inline("matches"))


def resolve_header_conflicts(spark, d):
    read = layout.read_piece_headers(_pieces(spark, d))
    return read.select(*layout.PIECE, F.explode("mapping").alias("col_idx", "field"))


def _classified(spark, d):
    return materialize(layout.classify_tables(layout.filter_table_shape(_pieces(spark, d))), "classified")


def classify_tables(spark, d):
    return _classified(spark, d).select(*layout.PIECE, "is_header", "fields")


def header_depth(spark, d):
    return _classified(spark, d).filter("is_header").select(*layout.PIECE, "header_rows")


def _accepted(spark, d):
    return materialize(layout.chain_continuations(_classified(spark, d)), "accepted")


def chain_continuations(spark, d):
    return _accepted(spark, d).select(*layout.PIECE, "is_continuation", "n_cols", "mapping")


def skip_header_rows(spark, d):
    rows = layout.skip_header_rows(_accepted(spark, d), _pieces(spark, d))
    return rows.select(*layout.PIECE, "row_idx", "cells")


def _records(spark, d):
    return layout.map_records(layout.skip_header_rows(_accepted(spark, d), _pieces(spark, d)))


def map_records(spark, d):
    return _records(spark, d)


def drop_blank_rows(spark, d):
    return layout.drop_blank_rows(_records(spark, d)).select(*layout.PIECE, "row_idx")


def concat_pieces(spark, d):
    kept = layout.drop_blank_rows(_records(spark, d))
    return layout.concat_pieces(kept).select("upload_id", F.col("pos").cast("bigint"), "page", "tbl", "row_idx")


def merge_fragments(spark, d):
    kept = materialize(layout.concat_pieces(layout.drop_blank_rows(_records(spark, d))), "records")
    docs = pb.latest_of_format(_listing(spark, d), ("pdf",)).withColumnRenamed("path", "doc_id")
    return layout.merge_fragments(kept).join(docs, "upload_id").select("doc_id", "row_ord", *FIELDS)


def task_page_range(spark, d):
    listing = _listing(spark, d)
    docs = pb.latest_of_format(listing, ("pdf",))
    st = pb.pdf_stages(listing, _pdf_tables(spark, d), docs=docs)
    pages = layout.task_page_range(st.accepted)
    return docs.select("upload_id").join(pages, "upload_id", "left").select(
        "upload_id", F.col("first_page").cast("int"), F.col("last_page").cast("int")
    )


def pdf_to_bronze(spark, d):
    return pb.pdf_to_bronze(_listing(spark, d), _pdf_tables(spark, d))


def unmapped_header_texts(spark, d):
    classified = _classified(spark, d).filter("is_header")
    cells = layout.header_cells(_pieces(spark, d).join(classified.select(*layout.PIECE), layout.PIECE, "left_semi"))
    cells = cells.join(classified.select(*layout.PIECE, "header_rows", "mapping"), layout.PIECE)
    cells = cells.filter(F.col("row_idx") < F.col("header_rows")).filter(~F.map_contains_key("mapping", F.col("col_idx").cast("int")))
    cells = cells.withColumn("text", normalize_header("text")).filter(F.col("text") != "")
    return cells.groupBy("text").agg(
        F.count(F.lit(1)).cast("bigint").alias("cells"), F.countDistinct("upload_id").cast("bigint").alias("documents")
    )


def suggest_column_fields(spark, d):
    """The field that each table column's contents suggest; likely task tables that were missed are also written."""
    accepted = _accepted(spark, d)
    found = column_fields.suggest_column_fields(layout.filter_table_shape(_pieces(spark, d)), accepted)
    found = materialize(found, "column_fields")
    column_fields.likely_task_tables(found, accepted).write.parquet(work_path(spark, "missed_task_tables"))
    return found


# ---------------------------------------------------------------- workbooks


def _workbook_docs(spark, d, latest=True):
    listing = _listing(spark, d)
    if latest:
        return pb.latest_of_format(listing, ("xlsx", "xlsm"))
    return lst.scan_corpus(listing).filter(F.col("format").isin("xlsx", "xlsm")).select("upload_id", "path")


def scan_workbooks(spark, d):
    decoded = pb.decoded_workbooks(_listing(spark, d), _workbook_docs(spark, d, latest=False))
    wb.write_side_outputs(decoded, work_path(spark, "workbooks"))
    return wb.cells_of(decoded)


def survey_workbook_sheets(spark, d):
    """Every sheet of every current workbook; issues are also written as a dataset."""
    docs = _workbook_docs(spark, d)
    decoded = pb.decoded_workbooks(_listing(spark, d), docs)
    survey = materialize(pb.survey_sheets(decoded, docs), "sheets")
    pb.sheet_issues(decoded, docs, survey).write.parquet(work_path(spark, "sheet_issues"))
    return survey


def fill_merged_cells(spark, d):
    listing = _listing(spark, d)
    st = pb.workbook_stages(listing, docs=_workbook_docs(spark, d, latest=False))
    return st.filled.select("upload_id", "row_idx", "col_idx", "kind", "text", "number", "time")


def cells_to_text(spark, d):
    decoded = pb.decoded_workbooks(_listing(spark, d), _workbook_docs(spark, d, latest=False))
    return layout.cells_to_text(wb.cells_of(decoded)).select("upload_id", "sheet_index", "row_idx", "col_idx", "text_out")


def find_header_row(spark, d):
    st = pb.workbook_stages(_listing(spark, d))
    return st.header.select("upload_id", "header_row", "mapping")


def workbook_to_bronze(spark, d):
    return pb.workbook_to_bronze(_listing(spark, d), issues_path=work_path(spark, "workbook_issues"))


def run_all_sheets(spark, d):
    """Tasks of every workbook sheet, not only the first ones."""
    return pc.run_all_sheets(_listing(spark, d), work_path(spark, "sheets"))


def write_bronze(spark, d):
    return pc.store_bronze(_listing(spark, d), _pdf_tables(spark, d), LayerStore(spark, work_path(spark, "bronze_layers")))


# ---------------------------------------------------------------- stored bronze and silver


def replay_bronze(spark, d):
    return bs.replay_bronze(_store(spark, d))


def validate_bronze_store(spark, d):
    """Problems of stored bodies; those that give no rows are also written apart."""
    bs.quarantine_bodies(_store(spark, d), work_path(spark, "bad_bodies"))
    return bs.validate_bronze_store(_store(spark, d))


def _bronze(spark, d):
    return materialize(bs.replay_bronze(_store(spark, d)), "bronze")


def _annotated(spark, d):
    return annotate(_bronze(spark, d))


def _annotated_once(spark, d):
    """As _annotated, for jobs that read the rows once: columns that they don't ask for are never moved."""
    return annotate_once(_bronze(spark, d))


def absolute_paths(spark, d):
    profiles = [DOTTED_CODE, DECIMAL_INDEX]
    rows = outline.add_profile_paths(_bronze(spark, d), profiles)
    return outline.long_paths(rows, profiles)


def relative_paths(spark, d):
    rows = outline.add_profile_path(_bronze(spark, d), NUMBER_LETTER, "path")
    return rows.select("doc_id", "row_ord", "path")


def _supported_profiles(spark, d):
    user = pc.user_profiles(table(spark, d, "numbering_profiles"))
    ok, bad = outline.split_supported(all_profiles(user))
    for p, reason in bad:
        log.error("numbering scheme rejected: %s", reason)
    return ok


def profile_paths(spark, d):
    profiles = _supported_profiles(spark, d)
    rows = outline.add_profile_paths(_bronze(spark, d), profiles)
    return outline.long_paths(rows, profiles)


def score_profiles(spark, d):
    profiles = _supported_profiles(spark, d)
    rows = materialize(outline.add_profile_paths(_bronze(spark, d), profiles), "paths")
    return outline.score_profiles(rows, profiles)


def detect_profile(spark, d):
    rows = outline.add_profile_paths(_bronze(spark, d), BUILTIN_PROFILES)
    return outline.detect_profile(rows, BUILTIN_PROFILES)


def number_flat_documents(spark, d):
    return _annotated_once(spark, d).select("doc_id", "row_ord", F.col("orig_path").alias("path"))


def dedupe_codes(spark, d):
    return _annotated_once(spark, d).select("doc_id", "row_ord", "path", "is_renamed")


def parent_paths(spark, d):
    return tree.parent_paths(_annotated(spark, d))


def flag_parents(spark, d):
    return _annotated_once(spark, d).select("doc_id", "row_ord", "has_children")


def column_presence(spark, d):
    b = _bronze(spark, d)
    docs = b.groupBy("doc_id").agg(F.array_distinct(F.flatten(F.collect_set("present_fields"))).alias("_p"))
    fields = F.array(*[F.lit(f) for f in FIELDS])
    out = docs.select("doc_id", "_p", F.explode(fields).alias("field"))
    return out.select("doc_id", "field", F.array_contains("_p", F.col("field")).alias("present"))


def drop_group_labels(spark, d):
    return _annotated_once(spark, d).select("doc_id", "row_ord", "is_label")


def inherit_fields(spark, d):
    return _annotated_once(spark, d).select("doc_id", "row_ord", "lead_unit", "support_unit", "deliverable", "deadline")


def _silver(spark, d):
    return silver_of(_bronze(spark, d))


def link_parents(spark, d):
    return _silver(spark, d).select("doc_id", "row_ord", "parent_code")


def attach_group(spark, d):
    return _silver(spark, d).select("doc_id", "row_ord", "group_code", "group_title")


def find_missing_parents(spark, d):
    return tree.find_missing_parents(annotate(_bronze(spark, d), columns=["doc_id", "path", "joiner"])).select("doc_id", "code", "missing")


def project_task_codes(spark, d):
    return _annotated_once(spark, d).select("doc_id", "row_ord", "task_code", "group_code", "depth")


def drop_code_columns(spark, d):
    return _silver(spark, d)


def unwrap_text(spark, d):
    b = bs.replay_bronze(_store(spark, d))
    cleaned = [unwrap(c).alias(c) for c in ("title", "lead_unit", "support_unit", "deliverable", "deadline")]
    return b.select("doc_id", "row_ord", *cleaned)


def bronze_to_silver(spark, d):
    return _silver(spark, d)


def deliverable_coverage(spark, d):
    return coverage_of(_annotated_once(spark, d))


def quality_issues(spark, d):
    rows = annotate(_bronze(spark, d), columns=ISSUE_COLUMNS)
    out = materialize(issues_of(rows), "issues")
    return out


def order_groups(spark, d):
    return reports.order_groups(materialize(_silver(spark, d), "silver"))


def review_sample(spark, d):
    return reports.review_sample(_silver(spark, d), k=5, seed=42)


def silver_invariants_check(spark, d):
    # The check compares neither titles nor remarks, so these texts stay behind.
    unread = {c: F.lit(None).cast("string") for c in ("title", "outcome", "note")}
    bronze = materialize(bs.replay_bronze(_store(spark, d)).withColumns(unread), "bronze")
    return pc.silver_invariants_check(pc.layers_from_bronze(bronze))


def replay_from_bronze(spark, d):
    layers = pc.replay_from_bronze(_store(spark, d), output_dir=work_path(spark, "replay"))
    return layers.silver


def lead_unit_task_counts(spark, d):
    return reports.lead_unit_task_counts(_silver(spark, d))


def approx_unit_reach(spark, d):
    return reports.approx_unit_reach(_silver(spark, d))


def unit_collaboration_pairs(spark, d):
    return reports.unit_collaboration_pairs(_silver(spark, d))


def deadline_month_counts(spark, d):
    return reports.deadline_month_counts(_silver(spark, d))


def subtree_sizes(spark, d):
    rows = _annotated(spark, d).filter(~F.col("is_label"))
    return reports.subtree_sizes(rows)


def task_ancestry_closure(spark, d):
    return reports.task_ancestry_closure(materialize(_silver(spark, d), "silver"))


def task_breadcrumbs(spark, d):
    silver = materialize(_silver(spark, d), "silver")
    return reports.task_breadcrumbs(silver, reports.task_ancestry_closure(silver))


def document_quality_summary(spark, d):
    return pc.document_quality_summary(annotate(_bronze(spark, d), columns=[*ISSUE_COLUMNS, "profile", "is_label"]))


def corpus_profile_mix(spark, d):
    return pc.corpus_profile_mix(_annotated_once(spark, d))


def task_code_collisions(spark, d):
    return reports.task_code_collisions(_silver(spark, d))


def write_silver_csv(spark, d):
    path = work_path(spark, "silver_csv")
    writers.write_silver_csv(_silver(spark, d), path)
    return writers.read_silver_csv(spark, path)


def write_silver_json(spark, d):
    path = work_path(spark, "silver_json")
    writers.write_silver_json(_silver(spark, d), path)
    return writers.read_silver_json(spark, path)


def build_tasks_forced_profile(spark, d):
    return pc.build_tasks_forced_profile(
        _store(spark, d), table(spark, d, "numbering_profiles"), table(spark, d, "run_requests")
    )


# ---------------------------------------------------------------- corpus


def run_corpus(spark, d):
    layers = pc.run_corpus(_listing(spark, d), _pdf_tables(spark, d), output_dir=work_path(spark, "corpus"))
    return layers.silver


def run_corpus_configured(spark, d):
    """The corpus with the schemes of numbering_profiles as candidates and one more header text for deadlines."""
    deadline = (*SYNONYMS["deadline"], "Tiến độ (nếu có)")
    layers = pc.run_corpus(
        _listing(spark, d),
        _pdf_tables(spark, d),
        output_dir=work_path(spark, "corpus"),
        schemes=pc.user_profiles(table(spark, d, "numbering_profiles")),
        rules=HeaderRules({**SYNONYMS, "deadline": deadline}),
    )
    return silver_from_annotated(layers.annotated, ["profile"])


def _corpus_tasks(spark, d):
    return pc.run_corpus(_listing(spark, d), _pdf_tables(spark, d)).silver


def publish_stored_names(spark, d):
    """All tasks under the stored field names, as written."""
    silver = materialize(_corpus_tasks(spark, d), "silver")
    return writers.publish_tasks(silver, reports.nest_groups(silver), work_path(spark, "published"))


def unit_task_lists(spark, d):
    """The tasks of each unit, written in order of units so that reading one unit skips the others."""
    path = work_path(spark, "unit_tasks")
    lists = reports.unit_task_lists(_corpus_tasks(spark, d))
    lists.repartitionByRange("unit", "doc_id").sortWithinPartitions("unit", "doc_id", "row_ord").write.parquet(path)
    return spark.read.parquet(path)


def match_tasks_across_plans(spark, d):
    """For each task the most similar one of another document."""
    return similar_tasks.match_tasks(_corpus_tasks(spark, d))


def shared_work(spark, d):
    """Tasks by which several documents assign the same work, and where these disagree."""
    return similar_tasks.shared_work(_corpus_tasks(spark, d))


def cite_values(spark, d):
    """Every value of every task with its place in the source."""
    return citations.cite_values(*pc.annotated_with_places(_listing(spark, d), _pdf_tables(spark, d)))


def report_plan_errors(spark, d):
    """Every document's errors with their places, written in order of documents so that one can be read alone."""
    path = work_path(spark, "plan_errors")
    errors = citations.cite_issues(*pc.annotated_with_places(_listing(spark, d), _pdf_tables(spark, d)))
    writers.in_order(errors, ["doc_id", "row_ord"]).write.parquet(path)
    return spark.read.parquet(path)


def task_history(spark, d):
    """Each task through all versions of its plan."""
    return pc.task_history(_listing(spark, d), _pdf_tables(spark, d))


def tag_provenance(spark, d):
    return run_corpus(spark, d).select("doc_id", "row_ord", "source_file")


def layer_counts(spark, d):
    listing = _listing(spark, d)
    layers = pc.run_corpus(listing, _pdf_tables(spark, d))
    return pc.layer_counts(listing, layers)


def replay_equivalence(spark, d):
    return pc.replay_equivalence(_listing(spark, d), _pdf_tables(spark, d), work_path(spark, "bronze"))


def plan_revision_diff(spark, d):
    return pc.plan_revision_diff(_listing(spark, d))


def incremental_ingest(spark, d):
    """Two runs over a growing listing: versions up to the median modification time, then all."""
    listing = _listing(spark, d)
    state = work_path(spark, "ingest")
    cut = listing.select(F.percentile_approx(F.col("modified_at").cast("long"), 0.5).alias("c")).first()["c"]
    early = listing.filter(F.col("modified_at").cast("long") <= F.lit(cut))
    pc.incremental_ingest(early, _pdf_tables(spark, d), state)
    return pc.incremental_ingest(listing, _pdf_tables(spark, d), state)


# ---------------------------------------------------------------- streams


def stream_file_arrivals(spark, d):
    from taskgrid.streaming import feeds

    root = work_path(spark, "arrivals")
    return feeds.stream_file_arrivals(
        spark, os.path.join(d, "source_files.parquet"), _pdf_tables(spark, d),
        os.path.join(root, "state"), os.path.join(root, "checkpoint"),
    )


def stream_run_requests(spark, d):
    from taskgrid.streaming import feeds

    root = work_path(spark, "requests")
    return feeds.stream_run_requests(
        spark, os.path.join(d, "run_requests.parquet"), _listing(spark, d), _pdf_tables(spark, d), _store(spark, d),
        pc.user_profiles(table(spark, d, "numbering_profiles")), os.path.join(root, "state"),
        os.path.join(root, "checkpoint"),
    )


def rejected_requests(spark, d):
    """Requests of the feed that cannot be served, each with its reason; also written as a dataset."""
    from taskgrid.streaming import feeds

    root = work_path(spark, "requests")
    effective = feeds.effective_requests(spark, os.path.join(d, "run_requests.parquet"), f"{root}/state", f"{root}/checkpoint")
    rejected = feeds.reject_requests(
        effective, _listing(spark, d), _store(spark, d), pc.user_profiles(table(spark, d, "numbering_profiles"))
    )
    return materialize(rejected, "rejected_requests")


def nest_groups(spark, d):
    """Gold layer of the stored bronze: one row per document and group, tasks nested in order."""
    return reports.nest_groups(materialize(_silver(spark, d), "silver"))
