"""Documents -> bronze rows (rows as read, before interpretation), for PDFs and workbooks."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskgrid.config import BRONZE_COLUMNS
from taskgrid.operators import layout
from taskgrid.operators.headers import DEFAULT_RULES, HeaderRules
from taskgrid.sources import listing as lst
from taskgrid.sources import workbook as wb
from taskgrid.sources.folder import add_contents
from taskgrid.sources.readers import DEFAULT_READERS, Reader, decode_files
from taskgrid.storage import materialize


def _bronze_select(df: DataFrame) -> DataFrame:
    return df.select(
        *[F.col(c).cast("bigint").alias(c) if c == "row_ord" else F.col(c) for c in BRONZE_COLUMNS]
    )


def latest_of_format(listing: DataFrame, formats: tuple[str, ...]) -> DataFrame:
    """Latest version of each path with one of the formats: upload_id, path."""
    return lst.latest_supported(listing).filter(F.col("format").isin(list(formats))).select("upload_id", "path")


@dataclass
class PdfStages:
    shaped: DataFrame
    classified: DataFrame
    accepted: DataFrame
    records: DataFrame
    #: Bronze rows with upload_id and the other columns of the documents.
    rows: DataFrame
    bronze: DataFrame


def pdf_stages(
    listing: DataFrame, pdf_tables: DataFrame, docs: DataFrame | None = None, rules: HeaderRules = DEFAULT_RULES
) -> PdfStages:
    """Run the PDF chain: shape filter, header classification, continuation chain, header skip,
    field mapping, blank-row drop, ordering and fragment folding."""
    if docs is None:
        docs = latest_of_format(listing, ("pdf",))
    pieces = pdf_tables.join(docs.select("upload_id"), "upload_id", "left_semi")
    shaped = layout.filter_table_shape(pieces)
    classified = materialize(layout.classify_tables(shaped, rules), "pdf_classified")
    accepted = materialize(layout.chain_continuations(classified), "pdf_accepted")
    # Accepted pieces are of the documents already, so the tables need not be joined to these again.
    data = layout.skip_header_rows(accepted, pdf_tables)
    records = materialize(layout.concat_pieces(layout.drop_blank_rows(layout.map_records(data))), "pdf_records")
    merged = layout.merge_fragments(records)
    present = layout.pdf_present_fields(accepted)
    rows = merged.join(present, "upload_id").join(docs.withColumnRenamed("path", "doc_id"), "upload_id")
    return PdfStages(shaped, classified, accepted, records, rows, _bronze_select(rows))


def pdf_to_bronze(listing: DataFrame, pdf_tables: DataFrame) -> DataFrame:
    return pdf_stages(listing, pdf_tables).bronze


@dataclass
class WorkbookStages:
    decoded: DataFrame
    chosen: DataFrame
    #: All cells with merged ranges filled in full.
    filled: DataFrame
    header: DataFrame
    #: Bronze rows with upload_id and the other columns of the documents.
    rows: DataFrame
    bronze: DataFrame


def decoded_workbooks(listing: DataFrame, docs: DataFrame, readers: Mapping[str, Reader] = DEFAULT_READERS) -> DataFrame:
    """Read the files of the given uploads once and keep their sheet records.

    ``listing`` has the files' ``content``, or comes from ``list_folder``; then they are read here.
    """
    # Files without a reader are left out first, so that their bytes aren't moved by the join.
    files = listing.withColumn("format", lst.file_format(F.col("path"), readers)).filter("format is not null")
    files = files.join(docs.select("upload_id"), "upload_id", "left_semi")
    files = files.dropDuplicates(["upload_id"]) if "content" in files.columns else add_contents(files)
    return decode_files(files, readers)


def choose_sheets(decoded: DataFrame, docs: DataFrame) -> DataFrame:
    """Per upload the sheet to read: the one named by ``sheet_name`` (exact) or the first one."""
    sheets = wb.sheets_of(decoded)
    d = docs.select("upload_id", "sheet_name") if "sheet_name" in docs.columns else docs.select(
        "upload_id", F.lit(None).cast("string").alias("sheet_name")
    )
    j = sheets.join(d.withColumnRenamed("sheet_name", "_want"), "upload_id")
    return j.filter(
        F.when(F.col("_want").isNull(), F.col("sheet_index") == 0).otherwise(F.col("sheet_name") == F.col("_want"))
    ).select("upload_id", "sheet_index", "sheet_name", "max_row", "max_col")


def read_task_sheets(cells: DataFrame, merges: DataFrame, rules: HeaderRules = DEFAULT_RULES) -> tuple[DataFrame, DataFrame]:
    """The header row of each sheet that has one, and the records below it.

    Merged ranges are filled only where headers are looked for and in the columns that a header maps.
    """
    cells = materialize(layout.text_cells(cells), "sheet_texts")
    header = materialize(layout.find_header_row(layout.fill_top_rows(cells, merges), rules), "sheet_headers")
    return header, layout.sheet_records(layout.fill_mapped_columns(cells, merges, header))


def workbook_stages(
    listing: DataFrame,
    docs: DataFrame | None = None,
    decoded: DataFrame | None = None,
    rules: HeaderRules = DEFAULT_RULES,
    readers: Mapping[str, Reader] = DEFAULT_READERS,
    every_sheet: bool = False,
) -> WorkbookStages:
    """Run the workbook chain on the chosen sheet, or each one: merge fill, cell text, header row, mapping."""
    if docs is None:
        docs = latest_of_format(listing, tuple(readers))
    if decoded is None:
        decoded = decoded_workbooks(listing, docs, readers)
    chosen = wb.sheets_of(decoded) if every_sheet else choose_sheets(decoded, docs)
    keys = ["upload_id", "sheet_index"]
    cells = wb.cells_of(decoded).join(chosen.select(*keys), keys, "left_semi")
    merges = wb.merges_of(decoded).join(chosen.select(*keys), keys, "left_semi")
    header, records = read_task_sheets(cells, merges, rules)
    rows = records.join(docs.withColumnRenamed("path", "doc_id"), "upload_id")
    filled = layout.fill_merged_cells(cells, merges)
    return WorkbookStages(decoded, chosen, filled, header, rows, _bronze_select(rows))


def workbook_issues(stages: WorkbookStages, docs: DataFrame) -> DataFrame:
    """What keeps workbooks (upload_id, path) from giving rows: doc_id, sheet_index, sheet_name, kind, detail.

    unreadable_file (the package or a sheet), missing_sheet (a readable workbook lacks the chosen one), or
    no_task_table (on a sheet that was read).
    """
    named = docs.select("upload_id", F.col("path").alias("doc_id"))
    nothing = {c: F.lit(None).cast(t) for c, t in (("sheet_index", "int"), ("sheet_name", "string"), ("detail", "string"))}
    errors = wb.errors_of(stages.decoded)
    missing = named.join(stages.chosen.select("upload_id").union(errors.select("upload_id")), "upload_id", "left_anti")
    without = stages.chosen.join(stages.header.select(*layout.CELL_KEY), layout.CELL_KEY, "left_anti")
    found = {
        "unreadable_file": errors.join(named, "upload_id"),
        "missing_sheet": missing.withColumns(nothing),
        "no_task_table": without.join(named, "upload_id").withColumn("detail", nothing["detail"]),
    }
    columns = ["doc_id", "sheet_index", "sheet_name"]
    return reduce(DataFrame.unionByName, (rows.select(*columns, F.lit(kind).alias("kind"), "detail") for kind, rows in found.items()))


def workbook_to_bronze(listing: DataFrame, issues_path: str | None = None) -> DataFrame:
    """Bronze of the first sheet of each latest workbook; the others' issues are written to ``issues_path``."""
    docs = materialize(latest_of_format(listing, tuple(DEFAULT_READERS)), "workbooks")
    stages = workbook_stages(listing, docs)
    if issues_path:
        workbook_issues(stages, docs).write.parquet(issues_path)
    return stages.bronze


def survey_sheets(decoded: DataFrame, docs: DataFrame, rules: HeaderRules = DEFAULT_RULES) -> DataFrame:
    """Every sheet of the decoded workbooks: whether it holds a task table, and its merged ranges.

    ``status``: no_task_table, read (the first sheet) or missed (a task table on another sheet).
    """
    keys = layout.CELL_KEY
    merges = wb.merges_of(decoded)
    header, records = read_task_sheets(wb.cells_of(decoded), merges, rules)
    rows = records.groupBy(*keys).agg(F.count("*").alias("n"))
    ranges = merges.groupBy(*keys).agg(
        F.sort_array(F.collect_set(F.struct("min_row", "min_col", "max_row", "max_col"))).alias("ranges")
    )
    merged = F.transform(
        F.coalesce("ranges", F.array().cast(ranges.schema["ranges"].dataType)),
        lambda r: F.struct(*(r[c].alias(c) for c in ("min_row", "max_row", "min_col", "max_col"))),
    )
    status = F.when(F.col("header_row").isNull(), "no_task_table").when(F.col("sheet_index") == 0, "read").otherwise("missed")
    return (
        wb.sheets_of(decoded)
        .join(docs.select("upload_id", F.col("path").alias("doc_id")), "upload_id")
        .join(header.select(*keys, "header_row"), keys, "left")
        .join(rows, keys, "left")
        .join(ranges, keys, "left")
        .select(
            "doc_id", "sheet_index", "sheet_name", status.alias("status"), "header_row",
            F.coalesce("n", F.lit(0)).cast("bigint").alias("bronze_rows"), merged.alias("merged"),
        )
    )


def sheet_issues(decoded: DataFrame, docs: DataFrame, survey: DataFrame) -> DataFrame:
    """Unreadable workbooks and sheets, and sheets without a task table."""
    unreadable = wb.errors_of(decoded).join(docs.select("upload_id", F.col("path").alias("doc_id")), "upload_id")
    columns = ["doc_id", "sheet_index", "sheet_name"]
    return unreadable.select(*columns, F.lit("unreadable_file").alias("kind"), "detail").unionByName(
        survey.filter("status = 'no_task_table'").select(*columns, F.col("status").alias("kind"), F.lit(None).cast("string").alias("detail"))
    )


def corpus_bronze(
    listing: DataFrame, pdf_tables: DataFrame, decoded: DataFrame | None = None, rules: HeaderRules = DEFAULT_RULES
) -> DataFrame:
    """Bronze of every latest supported document of the listing.

    ``decoded`` may hold already decoded workbook records (a superset of the latest versions).
    """
    wb_bronze = workbook_stages(listing, decoded=decoded, rules=rules).bronze
    return pdf_stages(listing, pdf_tables, rules=rules).bronze.unionByName(wb_bronze)
