"""Workbook packages (.xlsx / .xlsm, Office Open XML) as long-form records.

Only the opening of the package runs in Python: it is unzipped and its sheets' XML becomes one record
per stored cell, merged range, or unreadable part, row by row, so memory doesn't grow with a sheet's
length. Every later step (merging, stringifying, header search, mapping) is a Spark operator.
"""

from __future__ import annotations

import sys

import io
import posixpath
import re
import zipfile
from datetime import datetime, timedelta
from xml.etree import ElementTree as ET

from pyspark.sql import DataFrame
from pyspark import cloudpickle
from pyspark.sql import functions as F

# Functions of this module run in Python workers; ship them by value so the workers do not need
# the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


DECODED_SCHEMA = (
    "upload_id bigint, rec string, sheet_index int, sheet_name string, row_idx int, col_idx int, "
    "kind string, text string, number double, time timestamp_ntz, "
    "max_row int, max_col int, detail string"
)

#: The columns of DECODED_SCHEMA with their Arrow types.
RECORD_FIELDS = [
    ("upload_id", "int64"), ("rec", "string"), ("sheet_index", "int32"), ("sheet_name", "string"), ("row_idx", "int32"),
    ("col_idx", "int32"), ("kind", "string"), ("text", "string"), ("number", "float64"), ("time", "timestamp[us]"),
    ("max_row", "int32"), ("max_col", "int32"), ("detail", "string"),
]

# Built-in number formats that display dates or times.
BUILTIN_DATE_FORMATS = set(range(14, 23)) | set(range(27, 37)) | set(range(45, 48)) | set(range(50, 59))
EPOCH_1900 = datetime(1899, 12, 30)
EPOCH_1904 = datetime(1904, 1, 1)
_CELL_REF = re.compile(r"^([A-Za-z]+)(\d+)$")
_QUOTED = re.compile(r'"[^"]*"|\\.|\[[^\]]*\]')
_DATE_CHARS = re.compile(r"[dmyhs]", re.IGNORECASE)


def _local(tag: str) -> str:
    return tag.rsplit("}", 1)[-1]


def col_index(letters: str) -> int:
    n = 0
    for ch in letters.upper():
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def parse_ref(ref: str) -> tuple[int, int]:
    m = _CELL_REF.match(ref.replace("$", ""))
    if not m:
        raise ValueError(f"bad cell reference {ref!r}")
    return int(m.group(2)) - 1, col_index(m.group(1))


def is_date_format(code: str | None) -> bool:
    if not code or code.lower() == "general":
        return False
    return bool(_DATE_CHARS.search(_QUOTED.sub("", code)))


def serial_to_datetime(serial: float, date1904: bool) -> datetime:
    if date1904:
        base = EPOCH_1904
    else:
        # Serials before 1900-03-01 sit before the 1900 leap-year slot.
        base = EPOCH_1900 + timedelta(days=1) if serial < 60 else EPOCH_1900
    return base + timedelta(microseconds=round(serial * 86_400_000_000))


def _text_of(elem) -> str:
    """Concatenated text of <t> runs (rich text), skipping phonetic runs."""
    phon = set()
    for node in elem.iter():
        if _local(node.tag) == "rPh":
            for t in node.iter():
                phon.add(id(t))
    return "".join(n.text for n in elem.iter() if _local(n.tag) == "t" and n.text and id(n) not in phon)


def _resolve(base_dir: str, target: str) -> str:
    if target.startswith("/"):
        return target.lstrip("/")
    return posixpath.normpath(posixpath.join(base_dir, target))


def _workbook_parts(z: zipfile.ZipFile):
    names = set(z.namelist())
    wb_path = "xl/workbook.xml"
    rels_root = ET.fromstring(z.read("_rels/.rels")) if "_rels/.rels" in names else None
    if rels_root is not None:
        for rel in rels_root:
            if rel.get("Type", "").endswith("/officeDocument"):
                wb_path = _resolve("", rel.get("Target"))
    wb = ET.fromstring(z.read(wb_path))
    wb_dir = posixpath.dirname(wb_path)
    rels_path = posixpath.join(wb_dir, "_rels", posixpath.basename(wb_path) + ".rels")
    rels = {}
    shared_path = styles_path = None
    if rels_path in names:
        for rel in ET.fromstring(z.read(rels_path)):
            target = _resolve(wb_dir, rel.get("Target", ""))
            rels[rel.get("Id")] = target
            t = rel.get("Type", "")
            if t.endswith("/sharedStrings"):
                shared_path = target
            elif t.endswith("/styles"):
                styles_path = target
    date1904 = False
    sheets = []
    for node in wb.iter():
        name = _local(node.tag)
        if name == "workbookPr":
            date1904 = (node.get("date1904") or "").lower() in ("1", "true")
        elif name == "sheet":
            rid = next((v for k, v in node.attrib.items() if _local(k) == "id"), None)
            sheets.append((node.get("name"), rels.get(rid)))
    return sheets, shared_path, styles_path, date1904


def _shared_strings(z, path) -> list[str]:
    if not path or path not in z.namelist():
        return []
    root = ET.fromstring(z.read(path))
    return [_text_of(si) for si in root if _local(si.tag) == "si"]


def _date_styles(z, path) -> set[int]:
    if not path or path not in z.namelist():
        return set()
    root = ET.fromstring(z.read(path))
    custom = {}
    xfs = []
    for node in root:
        name = _local(node.tag)
        if name == "numFmts":
            for f in node:
                custom[int(f.get("numFmtId"))] = f.get("formatCode")
        elif name == "cellXfs":
            xfs = [int(x.get("numFmtId") or 0) for x in node if _local(x.tag) == "xf"]
    out = set()
    for i, fmt in enumerate(xfs):
        if fmt in custom:
            if is_date_format(custom[fmt]):
                out.add(i)
        elif fmt in BUILTIN_DATE_FORMATS:
            out.add(i)
    return out


def _sheet_records(index, name, part, shared, date_styles, date1904):
    """Yield cell and merge records of one worksheet part."""
    max_row = max_col = -1
    next_row = 0
    rows = None
    for event, elem in ET.iterparse(part, events=("start", "end")):
        tag = _local(elem.tag)
        if event == "start":
            rows = elem if tag == "sheetData" else rows
            continue
        if tag == "row":
            r = elem.get("r")
            row = int(r) - 1 if r else next_row
            next_row = row + 1
            next_col = 0
            for c in elem:
                if _local(c.tag) != "c":
                    continue
                ref = c.get("r")
                if ref:
                    _, col = parse_ref(ref)
                else:
                    col = next_col
                next_col = col + 1
                t = c.get("t") or "n"
                v = is_ = None
                for ch in c:
                    cn = _local(ch.tag)
                    if cn == "v":
                        v = ch.text if ch.text is not None else ""
                    elif cn == "is":
                        is_ = ch
                if v is None and is_ is None:
                    continue
                kind, text, number, time = "string", None, None, None
                if t == "s":
                    text = shared[int(v)]
                elif t == "inlineStr":
                    text = _text_of(is_) if is_ is not None else (v or "")
                elif t in ("str", "e"):
                    text = v
                elif t == "b":
                    kind, text = "boolean", "True" if v.strip() in ("1", "true") else "False"
                elif t == "d":
                    kind = "date"
                    time = datetime.fromisoformat(v.strip().rstrip("Z"))
                else:
                    if v.strip() == "":
                        continue
                    number = float(v)
                    text = v
                    style = int(c.get("s") or 0)
                    if style in date_styles:
                        kind, time = "date", serial_to_datetime(number, date1904)
                        text = number = None
                    else:
                        kind = "number"
                max_row, max_col = max(max_row, row), max(max_col, col)
                yield dict(rec="cell", sheet_index=index, sheet_name=name, row_idx=row,
                           col_idx=col, kind=kind, text=text, number=number, time=time)
            # Rows that were read are dropped from their parent too.
            (rows if rows is not None else elem).clear()
        elif tag == "mergeCell":
            ref = elem.get("ref") or ""
            a, _, b = ref.partition(":")
            r0, c0 = parse_ref(a)
            r1, c1 = parse_ref(b or a)
            yield dict(rec="merge", sheet_index=index, sheet_name=name,
                       row_idx=min(r0, r1), col_idx=min(c0, c1), max_row=max(r0, r1), max_col=max(c0, c1))
    yield dict(rec="sheet", sheet_index=index, sheet_name=name, max_row=max_row, max_col=max_col)


def read_workbook(content: bytes):
    """All records of one package; an unreadable package or sheet gives an 'error' record.

    The error of a sheet may come after some of its records, which then don't count.
    """
    try:
        z = zipfile.ZipFile(io.BytesIO(content))
        sheets, shared_path, styles_path, date1904 = _workbook_parts(z)
        shared = _shared_strings(z, shared_path)
        date_styles = _date_styles(z, styles_path)
    except Exception as exc:  # any failure to open the package makes the whole file unreadable
        yield dict(rec="error", detail=f"package: {type(exc).__name__}: {exc}")
        return
    if not sheets:
        yield dict(rec="error", detail="package has no sheets")
        return
    for index, (name, part) in enumerate(sheets):
        try:
            yield from _sheet_records(index, name, z.open(part), shared, date_styles, date1904)
        except Exception as exc:  # one unreadable sheet is reported, other sheets still count
            yield dict(rec="error", sheet_index=index, sheet_name=name,
                       detail=f"sheet: {type(exc).__name__}: {exc}")


def cells_of(decoded: DataFrame) -> DataFrame:
    return decoded.filter(F.col("rec") == "cell").select(
        "upload_id", "sheet_index", "sheet_name", "row_idx", "col_idx", "kind", "text", "number", "time"
    )


def merges_of(decoded: DataFrame) -> DataFrame:
    return decoded.filter(F.col("rec") == "merge").select(
        "upload_id", "sheet_index", F.col("row_idx").alias("min_row"), F.col("max_row"),
        F.col("col_idx").alias("min_col"), F.col("max_col"),
    )


def write_side_outputs(decoded: DataFrame, path: str) -> None:
    """Write the merged ranges of all sheets, and the packages and sheets that can't be read."""
    merges_of(decoded).write.parquet(f"{path}/merged_ranges")
    errors_of(decoded).write.parquet(f"{path}/unreadable")


def sheets_of(decoded: DataFrame) -> DataFrame:
    return decoded.filter(F.col("rec") == "sheet").select("upload_id", "sheet_index", "sheet_name", "max_row", "max_col")


def errors_of(decoded: DataFrame) -> DataFrame:
    return decoded.filter(F.col("rec") == "error").select("upload_id", "sheet_index", "sheet_name", "detail")
