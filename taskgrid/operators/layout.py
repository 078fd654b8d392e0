"""Table layout operators: from decoded PDF table pieces and workbook cells to bronze rows.

PDF pieces are keyed by (upload_id, page, tbl); a piece's ``grid`` is an array of rows of cells.
Workbook cells are long-form (upload_id, sheet_index, row_idx, col_idx, ...).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taskgrid.config import FIELDS, IDENTIFIER_FIELDS, MIN_COLUMNS, PDF_HEADER_ROWS, SHEET_HEADER_SCAN
from taskgrid.functions.text import non_empty, strip_ws
from taskgrid.operators import headers
from taskgrid.operators.scan import running_count

PIECE = ["upload_id", "page", "tbl"]
#: Pages of a document whose pieces and rows are counted together.
PAGE_BLOCK = 256


# ---------------------------------------------------------------- PDF pieces


def filter_table_shape(pieces: DataFrame, min_columns: int = MIN_COLUMNS) -> DataFrame:
    """Keep pieces whose first row has at least ``min_columns`` cells; adds ``n_cols``."""
    first = F.get(F.col("grid"), 0)
    return pieces.withColumn("n_cols", F.coalesce(F.size(first), F.lit(0)).cast("int")).filter(
        (F.size("grid") >= 1) & first.isNotNull() & (F.col("n_cols") >= min_columns)
    )


def header_cells(pieces: DataFrame, n_rows: int = PDF_HEADER_ROWS) -> DataFrame:
    """Cells of the first ``n_rows`` grid rows: piece key, row_idx, col_idx, text."""
    rows = pieces.select(*PIECE, F.posexplode(F.slice("grid", 1, n_rows)).alias("row_idx", "_row"))
    return rows.select(*PIECE, "row_idx", F.posexplode("_row").alias("col_idx", "text"))


def read_piece_headers(pieces: DataFrame, rules: headers.HeaderRules = headers.DEFAULT_RULES) -> DataFrame:
    """Add what the first rows of each piece say about its columns (see headers.read_headers)."""
    return headers.read_headers(pieces, headers.grid_cells(F.slice("grid", 1, PDF_HEADER_ROWS)), rules)


def classify_tables(shaped: DataFrame, rules: headers.HeaderRules = headers.DEFAULT_RULES) -> DataFrame:
    """Per shaped piece: mapping of its first two rows, fields in rank order, is_header, header_rows."""
    depth = F.when(F.col("is_header"), F.col("header_rows")).otherwise(0).alias("header_rows")
    return read_piece_headers(shaped, rules).select(*PIECE, "n_cols", "is_header", "fields", "mapping", depth)


def chain_continuations(classified: DataFrame) -> DataFrame:
    """Accepted pieces of each PDF's task table, with the mapping each one uses.

    In (page, tbl) order a header piece is accepted and sets the width and mapping; a later piece
    of that width continues the table with that mapping; other pieces are skipped. A page without
    any accepted piece (including a page with no pieces at all) ends the chain.

    Pieces are grouped by a running count of headers; a group ends before its first page that
    follows a page with accepted pieces and has none itself.
    """
    df = running_count(
        classified, ["upload_id"], ["page", "tbl"], F.col("is_header"), "_h", position_col="page", rows_per_block=PAGE_BLOCK
    ).filter("_h > 0")
    head = df.filter("is_header").select(
        "upload_id", "_h", F.col("n_cols").alias("_width"), F.col("mapping").alias("_hmap")
    )
    fitting = df.join(head, ["upload_id", "_h"]).filter("is_header or n_cols = _width")
    pages = fitting.select("upload_id", "_h", "page").distinct()
    following = pages.withColumn("page", F.col("page") + 1)
    breaks = following.join(pages, ["upload_id", "_h", "page"], "left_anti").groupBy("upload_id", "_h").agg(
        F.min("page").alias("_break")
    )
    return fitting.join(breaks, ["upload_id", "_h"]).filter("page < _break").select(
        *PIECE,
        (~F.col("is_header")).alias("is_continuation"),
        "n_cols",
        F.when(F.col("is_header"), F.col("mapping")).otherwise(F.col("_hmap")).alias("mapping"),
        "header_rows",
    )


def skip_header_rows(accepted: DataFrame, pieces: DataFrame) -> DataFrame:
    """Data rows of accepted pieces: grid rows at row_idx >= header_rows, cells unchanged."""
    df = accepted.join(pieces.select(*PIECE, "grid"), PIECE, "inner")
    rows = df.select(*PIECE, "mapping", "header_rows", F.posexplode("grid").alias("row_idx", "cells"))
    return rows.filter(F.col("row_idx") >= F.col("header_rows")).drop("header_rows")


def field_values(cells: Column, mapping: Column) -> list[Column]:
    """Value of every standard field from positional cells and a column->field mapping."""
    out = []
    for f in FIELDS:
        idx = F.get(F.map_keys(F.map_filter(mapping, lambda k, v: v == F.lit(f))), 0)
        out.append(F.when(idx.isNotNull(), F.try_element_at(cells, idx + 1)).alias(f))
    return out


def map_records(data_rows: DataFrame) -> DataFrame:
    """Positional cells -> named fields; short rows give null, unmapped columns vanish."""
    return data_rows.select(
        *PIECE,
        "row_idx",
        headers.rank_ordered_fields(F.map_values("mapping")).alias("present_fields"),
        *field_values(F.col("cells"), F.col("mapping")),
    )


def is_blank(present: Column) -> Column:
    """True when every mapped field is empty (null or "")."""
    out = F.lit(True)
    for f in FIELDS:
        out = out & ~(F.array_contains(present, F.lit(f)) & non_empty(f))
    return out


def drop_blank_rows(records: DataFrame) -> DataFrame:
    return records.filter(~is_blank(F.col("present_fields")))


def concat_pieces(records: DataFrame) -> DataFrame:
    """Add ``pos``: 1-based rank by (page, tbl, row_idx) within the upload."""
    return running_count(
        records, ["upload_id"], ["page", "tbl", "row_idx"], F.lit(True), "pos",
        position_col="page", rows_per_block=PAGE_BLOCK,
    )


def merge_fragments(rows: DataFrame) -> DataFrame:
    """Fold rows split at page breaks into the row before.

    A row is a fragment when it maps at least one identifier field and all of them are empty,
    and it is not the document's first row. Each fragment joins the nearest earlier anchor: its
    non-empty values are appended after a line break to a non-empty anchor value, or set it.
    ``row_ord`` numbers the anchors 1..n; ``places`` lists the page, tbl and grid row of the anchor, then of
    its fragments. Needs ``pos`` from concat_pieces.
    """
    present = F.col("present_fields")
    has_ident = F.lit(False)
    all_empty = F.lit(True)
    for f in IDENTIFIER_FIELDS:
        mapped = F.array_contains(present, F.lit(f))
        has_ident = has_ident | mapped
        all_empty = all_empty & ~(mapped & non_empty(f))
    rows = rows.withColumn("_frag", has_ident & all_empty & (F.col("pos") > 1))
    rows = running_count(
        rows, ["upload_id"], ["page", "tbl", "row_idx"], ~F.col("_frag"), "row_ord",
        position_col="page", rows_per_block=PAGE_BLOCK,
    )
    place = F.struct("page", "tbl", F.col("row_idx").cast("int").alias("row"))
    parts = F.sort_array(F.collect_list(F.struct("pos", place.alias("place"), *FIELDS)))
    g = rows.groupBy("upload_id", "row_ord").agg(parts.alias("_parts"))
    anchor = F.get("_parts", 0)
    cols = []
    for f in FIELDS:
        vals = F.transform(F.filter("_parts", lambda x: non_empty(x[f])), lambda x: x[f])
        cols.append(
            F.when((F.size("_parts") > 1) & (F.size(vals) > 0), F.array_join(vals, "\n")).otherwise(anchor[f]).alias(f)
        )
    places = F.transform("_parts", lambda part: part["place"]).alias("places")
    return g.select("upload_id", F.col("row_ord").cast("bigint").alias("row_ord"), *cols, places)


def pdf_present_fields(accepted: DataFrame) -> DataFrame:
    """Per upload: the mapped fields of its accepted pieces, in rank order."""
    return accepted.groupBy("upload_id").agg(
        headers.rank_ordered_fields(F.flatten(F.collect_set(F.map_values("mapping")))).alias("present_fields")
    )


def task_page_range(accepted: DataFrame) -> DataFrame:
    return accepted.groupBy("upload_id").agg(F.min("page").alias("first_page"), F.max("page").alias("last_page"))


# ---------------------------------------------------------------- workbook cells

CELL_KEY = ["upload_id", "sheet_index"]
_PLACE = [*CELL_KEY, "row_idx", "col_idx"]


def _value_columns(cells: DataFrame) -> list[str]:
    """What a cell holds: its text alone once that is known, else its typed value."""
    return ["text_out"] if "text_out" in cells.columns else ["kind", "text", "number", "time"]


def text_cells(cells: DataFrame) -> DataFrame:
    """The place and text of each cell (see cells_to_text), which take its typed value's place in the filling steps."""
    return cells_to_text(cells).select(*_PLACE, "text_out")


def _ranges_with_values(cells: DataFrame, merges: DataFrame) -> DataFrame:
    """Merged ranges with the value ``_v`` of their top-left cell (null where it is empty)."""
    anchor = cells.select(
        *CELL_KEY, F.col("row_idx").alias("min_row"), F.col("col_idx").alias("min_col"),
        F.struct(*_value_columns(cells)).alias("_v"),
    )
    return merges.join(anchor, [*CELL_KEY, "min_row", "min_col"], "left")


def _overlay(cells: DataFrame, positions: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Cells with the covered ``positions`` in place of their own values; ``extra`` columns depend on the column.

    Where ranges overlap, the one whose top-left cell comes first in reading order wins.
    """
    covered = positions.groupBy(*_PLACE).agg(
        F.min_by(F.struct("_v", *extra), F.struct("min_row", "min_col")).alias("_first")
    ).select(*_PLACE, "_first.*")
    own = cells.join(covered, _PLACE, "left_anti")
    filled = covered.filter(F.col("_v").isNotNull()).select(*_PLACE, "_v.*", *extra)
    return own.select(*_PLACE, *_value_columns(cells), *extra).unionByName(filled)


def fill_merged_cells(cells: DataFrame, merges: DataFrame) -> DataFrame:
    """Every position of a merged range takes the top-left cell's value and kind.

    Ranges are filled in full, also beyond the last stored row or column; positions outside ranges
    keep their own value. One row per position with a value after filling. Where ranges overlap, the
    one whose top-left cell comes first in reading order wins.
    """
    positions = (
        _ranges_with_values(cells, merges)
        .withColumn("row_idx", F.explode(F.sequence("min_row", "max_row")))
        .withColumn("col_idx", F.explode(F.sequence("min_col", "max_col")))
    )
    return _overlay(cells, positions)


def fill_top_rows(cells: DataFrame, merges: DataFrame, n_rows: int = SHEET_HEADER_SCAN) -> DataFrame:
    """fill_merged_cells for the first ``n_rows`` rows of each sheet, however far its ranges reach down."""
    top = merges.filter(F.col("min_row") < n_rows).withColumn("max_row", F.least("max_row", F.lit(n_rows - 1)))
    return fill_merged_cells(cells.filter(F.col("row_idx") < n_rows), top)


def fill_mapped_columns(cells: DataFrame, merges: DataFrame, header: DataFrame) -> DataFrame:
    """fill_merged_cells below each sheet's header row, for its mapped columns only.

    A range gives at most one cell for each of its rows and field, however wide it is. Adds the ``field``
    of each cell and the sheet's ``present_fields``.
    """
    mapped = header.select(*CELL_KEY, "header_row", "present_fields", F.explode("mapping").alias("col_idx", "field"))
    below = F.greatest("min_row", F.col("header_row") + 1)
    positions = (
        _ranges_with_values(cells, merges)
        .join(mapped, CELL_KEY)
        .filter(F.col("col_idx").between(F.col("min_col"), F.col("max_col")) & (F.col("max_row") > F.col("header_row")))
        .withColumn("row_idx", F.explode(F.sequence(below, "max_row")))
    )
    own = cells.join(mapped, [*CELL_KEY, "col_idx"]).filter(F.col("row_idx") > F.col("header_row"))
    return _overlay(own, positions, ("field", "present_fields"))


def cells_to_text(cells: DataFrame) -> DataFrame:
    """Add ``text_out``: bronze text of a typed cell.

    date -> dd/MM/yyyy; a number stored as an integer literal -> its digits; other numbers ->
    shortest round-trip decimal with at least one fractional digit; boolean -> True/False;
    string -> stripped. "" becomes null. Doubles from 1e16 on and below 1e-4 take an exponent.
    """
    from taskgrid.functions.cells import shortest_decimal

    literal = strip_ws("text")
    # An integer's own digits: no plus sign, no leading zeros, no minus before zero.
    integer = F.regexp_replace(literal, r"^(?:\+|-(?=0+$))?(-?)0*(?=\d)", "$1")
    number = F.when(literal.rlike(r"^[+-]?\d+$"), integer).otherwise(shortest_decimal(F.col("number")))
    out = (
        F.when(F.col("kind") == "date", F.date_format(F.col("time"), "dd/MM/yyyy"))
        .when(F.col("kind") == "number", number)
        .when(F.col("kind") == "boolean", F.col("text"))
        .otherwise(strip_ws(F.col("text")))
    )
    return cells.withColumn("text_out", F.when(out != F.lit(""), out))


def find_header_row(text_cells: DataFrame, rules: headers.HeaderRules = headers.DEFAULT_RULES) -> DataFrame:
    """Per sheet: the first of the top rows that qualifies as a task header by itself."""
    cell = F.struct(F.lit(0).alias("row_idx"), "col_idx", F.col("text_out").alias("text"))
    top = (
        text_cells.filter(F.col("row_idx") < SHEET_HEADER_SCAN)
        .groupBy(*CELL_KEY, F.col("row_idx").alias("header_row"))
        .agg(F.sort_array(F.collect_list(cell)).alias("cells"))
    )
    found = headers.read_headers(top, F.col("cells"), rules)
    # A filter on is_header would read the headers anew for each use of what they say; the aggregate reads them once.
    first = F.min_by(F.struct("header_row", "mapping", "fields"), F.when(F.col("is_header"), F.col("header_row")))
    return found.groupBy(*CELL_KEY).agg(first.alias("_h")).filter("_h is not null").select(
        *CELL_KEY, "_h.header_row", "_h.mapping", F.col("_h.fields").alias("present_fields")
    )


def sheet_records(mapped_cells: DataFrame) -> DataFrame:
    """Text cells of fill_mapped_columns as one row of fields each; rows without any text vanish.

    ``places`` holds each row's place in its sheet, in the form that merge_fragments gives."""
    c = mapped_cells.filter(non_empty("text_out"))
    g = c.groupBy(*CELL_KEY, "row_idx").agg(
        F.first("present_fields").alias("present_fields"),
        *[F.max(F.when(F.col("field") == F.lit(f), F.col("text_out"))).alias(f) for f in FIELDS],
    )
    place = F.struct(F.lit(0).alias("page"), F.lit(0).alias("tbl"), F.col("row_idx").cast("int").alias("row"))
    g = g.withColumn("places", F.array(place))
    return running_count(g, CELL_KEY, ["row_idx"], F.lit(True), "row_ord", position_col="row_idx")


# DuckDB statement of filter_table_shape over the pdf_tables view.
FILTER_TABLE_SHAPE_SQL = """
SELECT DISTINCT upload_id, page, tbl, len(grid[1]) AS n_cols
FROM pdf_tables
WHERE len(grid) >= 1 AND grid[1] IS NOT NULL AND len(grid[1]) >= 4
"""
