"""Bronze rows -> one row per real task (silver), plus the annotations other reports need.

Per document: choose a numbering scheme (or take a forced one), read codes into paths, number flat
documents, make repeated paths distinct, flag parents and group labels, inherit shared values
from ancestors, link each task to its nearest surviving ancestor, attach the group, and clean
wrapped text. All steps are joins, aggregations and windows keyed by doc_id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taskgrid.config import BUILTIN_PROFILES, CLEANED_FIELDS, FIELDS, SILVER_COLUMNS, Profile
from taskgrid.functions.paths import join_path
from taskgrid.functions.text import non_empty, unwrap_text
from taskgrid.operators import outline, tree
from taskgrid.storage import materialize


def _by_profile(name: Column, values: dict[str, Column]) -> Column:
    out = None
    for k, v in values.items():
        out = F.when(name == F.lit(k), v) if out is None else out.when(name == F.lit(k), v)
    return out


def _add_derived(rows: DataFrame, profiles: Sequence[Profile]) -> DataFrame:
    """Add the columns of annotated rows that follow from others of the same row, and so need not be moved or written."""
    key = F.col("_key")
    own = {"deliverable": "raw_deliverable"}
    named = {p.key: F.col(own.get(p.deliverable_field, p.deliverable_field)) for p in profiles if p.deliverable_field in FIELDS}
    rows = rows.withColumns({
        "profile": _by_profile(key, {p.key: F.lit(p.name) for p in profiles}),
        "fills_deliverable": F.coalesce(non_empty(_by_profile(key, named)), F.lit(False)) if named else F.lit(False),
        "orig_path": F.when(F.col("is_renamed"), F.col("orig_path")).otherwise(F.col("path")),
        "raw_title": F.col("title"),
    })
    return tree.project_task_codes(rows).drop("_key")


def _resolve(
    bronze: DataFrame,
    profiles: Sequence[Profile],
    candidates: Sequence[Profile] | None = None,
    forced: DataFrame | None = None,
) -> DataFrame:
    """Annotated rows (see annotate_once) without the columns of _add_derived."""
    profiles = list(profiles)
    # Paths only need the codes; the other fields stay behind until the paths are known.
    code_fields = sorted({p.code_field for p in profiles})
    rows = materialize(outline.add_profile_paths(bronze.select("doc_id", "row_ord", *code_fields), profiles), "paths")
    fields = F.array_distinct(F.flatten(F.collect_set("present_fields"))).alias("_doc_fields")
    docs = rows.groupBy("doc_id").agg(*outline.score_columns(profiles)).join(bronze.groupBy("doc_id").agg(fields), "doc_id")
    detected = outline.choose_profile(list(candidates or profiles))["key"]
    if forced is None:
        docs = docs.withColumn("_key", detected)
    else:
        # Forced documents only; a null forced scheme falls back to detection.
        docs = docs.join(forced.select("doc_id", F.col("profile").alias("_forced")), "doc_id", "inner")
        named = _by_profile(F.col("_forced"), {p.name: F.lit(p.key) for p in reversed(profiles)})
        docs = docs.withColumn("_key", F.when(F.col("_forced").isNull(), detected).otherwise(named))
        docs = docs.filter("_key is not null")
    key = F.col("_key")
    deliverable = _by_profile(key, {p.key: F.lit(p.deliverable_field) for p in profiles})
    has_deliverable = F.when(deliverable.isNotNull(), F.array_contains("_doc_fields", deliverable)).otherwise(F.lit(False))
    docs = docs.select(
        "doc_id",
        "_key",
        _by_profile(key, {p.key: F.col("_npaths__" + p.key) for p in profiles}).alias("_npaths"),
        has_deliverable.alias("has_deliverable_col"),
    )
    rows = rows.join(docs, "doc_id", "inner")
    chosen = _by_profile(key, {p.key: F.col(outline.path_col_name(p)) for p in profiles})
    flat = F.array(F.col("row_ord").cast("string"))
    rows = rows.withColumn("path", F.when(F.col("_npaths") == 0, flat).otherwise(chosen))
    rows = rows.drop("_npaths", *code_fields, *[outline.path_col_name(p) for p in profiles])
    rows = outline.dedupe_paths(materialize(rows, "chosen_paths"))
    # From here on whole rows move, so what follows from other columns is left to _add_derived.
    rows = rows.withColumn("orig_path", F.when(F.col("is_renamed"), F.col("orig_path")))
    # Both sides have a row for each one of the corpus, so neither is broadcast.
    rows = bronze.drop("present_fields").join(tree.flag_parents(rows).hint("merge"), ["doc_id", "row_ord"])
    of_scheme = {
        "keep_parents": _by_profile(key, {p.key: F.lit(p.keep_parent_as_task) for p in profiles}),
        "deliverable_field": deliverable,
    }
    rows = rows.withColumn("joiner", _by_profile(key, {p.key: F.lit(p.join_with) for p in profiles}))
    return tree.resolve_ancestors(materialize(tree.flag_labels(rows.withColumns(of_scheme)).drop(*of_scheme), "flagged")).drop("raw_title")


def annotate_once(
    bronze: DataFrame,
    profiles: Sequence[Profile] = BUILTIN_PROFILES,
    candidates: Sequence[Profile] | None = None,
    forced: DataFrame | None = None,
) -> DataFrame:
    """All bronze rows with the chosen scheme, paths, flags and resolved values.

    ``candidates`` are the schemes detection chooses from (default: all ``profiles``). ``forced`` is an optional (doc_id, profile) table: only those documents are
    processed, each with its named scheme (null: detection); unknown names give no rows. Schemes must
    already be supported (see outline.split_supported).

    Columns added: profile, joiner, has_deliverable_col, fills_deliverable, path
    (after flat numbering and deduplication), orig_path, is_renamed, has_children, is_label,
    parent_code, group_title_raw, task_code, group_code, depth; the inherited fields hold their
    resolved values and ``raw_<field>`` their values as read.

    ``bronze`` should be a written table with distinct (doc_id, row_ord); its present_fields are not kept. Intermediate
    results are written under the checkpoint folder, which bounds the lineage of this long chain of joins and windows.
    The result is not, so it suits jobs that read it once; see ``annotate`` for the others.
    """
    profiles = list(profiles)
    return _add_derived(_resolve(bronze, profiles, candidates, forced), profiles)


def annotate(
    bronze: DataFrame,
    profiles: Sequence[Profile] = BUILTIN_PROFILES,
    forced: DataFrame | None = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """As ``annotate_once``, written out for jobs that read the result several times.

    Jobs that need only some ``columns`` may name them; the others are then neither moved nor written."""
    if columns:
        return materialize(annotate_once(bronze, profiles, forced=forced).select(*columns), "annotated")
    return _add_derived(materialize(_resolve(bronze, profiles, forced=forced), "annotated"), profiles)


def silver_from_annotated(rows: DataFrame, more: Sequence[str] = ()) -> DataFrame:
    """Keep tasks (drop group labels), clean wrapped text and fix the silver schema.

    ``more``: further columns of ``rows`` to keep."""
    tasks = rows.filter(~F.col("is_label"))
    for f in CLEANED_FIELDS:
        tasks = tasks.withColumn(f, unwrap_text(f))
    tasks = tasks.withColumn("group_title", unwrap_text("group_title_raw"))
    tasks = tasks.withColumn("group_code", F.when(F.col("path").isNotNull(), F.col("group_code")))
    tasks = tasks.withColumn("source_file", F.substring_index("doc_id", "/", -1))
    return tasks.select(
        *[
            F.col(c).cast("bigint").alias(c) if c == "row_ord" else F.col(c).cast("int").alias(c) if c == "depth" else F.col(c)
            for c in (*SILVER_COLUMNS, *more)
        ]
    )


def bronze_to_silver(
    bronze: DataFrame,
    profiles: Sequence[Profile] = BUILTIN_PROFILES,
    forced: DataFrame | None = None,
) -> DataFrame:
    """Bronze rows -> silver tasks, detecting each document's scheme among ``profiles``."""
    return silver_from_annotated(annotate_once(bronze, profiles, forced=forced))


def deliverable_coverage(rows: DataFrame) -> DataFrame:
    """Share of coded leaf rows that fill the deliverable column, per document.

    Only documents whose scheme names a deliverable field and that have that column; values are
    taken before inheritance. A share below one half is flagged.
    """
    leaves = rows.filter(
        F.col("has_deliverable_col") & F.col("path").isNotNull() & ~F.col("has_children")
    )
    agg = leaves.groupBy("doc_id").agg(
        F.count_if("fills_deliverable").alias("filled"), F.count(F.lit(1)).alias("leaves")
    )
    return agg.select(
        "doc_id",
        F.col("filled").cast("bigint"),
        F.col("leaves").cast("bigint"),
        (F.col("filled") / F.col("leaves")).cast("double").alias("coverage"),
        ((F.col("filled") / F.col("leaves")) < F.lit(0.5)).alias("is_sparse"),
    )


#: What quality_issues reads of annotated rows.
ISSUE_COLUMNS = (
    "doc_id", "row_ord", "path", "orig_path", "joiner", "is_renamed", "has_children", "has_deliverable_col", "fills_deliverable"
)


def quality_issues(rows: DataFrame) -> DataFrame:
    """Duplicate codes, missing parent levels and sparse deliverables in one issues table."""
    dup = rows.filter(F.col("is_renamed")).select(
        "doc_id",
        F.lit("duplicate_code").alias("kind"),
        F.col("row_ord").cast("bigint").alias("row_ord"),
        join_path("orig_path", F.col("joiner")).alias("code"),
        join_path("path", F.col("joiner")).alias("detail"),
    )
    missing = tree.find_missing_parents(rows).select(
        "doc_id",
        F.lit("missing_parent").alias("kind"),
        F.lit(None).cast("bigint").alias("row_ord"),
        "code",
        F.col("missing").alias("detail"),
    )
    sparse = deliverable_coverage(rows).filter("is_sparse").select(
        "doc_id",
        F.lit("sparse_deliverable").alias("kind"),
        F.lit(None).cast("bigint").alias("row_ord"),
        F.lit(None).cast("string").alias("code"),
        F.concat_ws("/", F.col("filled").cast("string"), F.col("leaves").cast("string")).alias("detail"),
    )
    return dup.unionByName(missing).unionByName(sparse)
