"""Build small Office Open XML workbooks in memory for tests (contents are made up)."""

from __future__ import annotations

import io
import zipfile
from xml.sax.saxutils import escape

NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RNS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def col_letters(i: int) -> str:
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def build_xlsx(sheets, date1904=False, merges=None) -> bytes:
    """sheets: list of (name, {(row, col): cell}) with 0-based positions.

    A cell is ("s", text) shared string, ("inline", text), ("n", number), ("date", serial),
    ("b", bool) or ("str", cached formula text).
    """
    merges = merges or {}
    shared: list[str] = []
    buf = io.BytesIO()
    z = zipfile.ZipFile(buf, "w")
    sheet_xml = []
    for si, (name, cells) in enumerate(sheets):
        rows = {}
        for (r, c), v in cells.items():
            rows.setdefault(r, []).append((c, v))
        parts = []
        for r in sorted(rows):
            cs = []
            for c, (kind, val) in sorted(rows[r]):
                ref = f"{col_letters(c)}{r + 1}"
                if kind == "s":
                    shared.append(val)
                    cs.append(f'<c r="{ref}" t="s"><v>{len(shared) - 1}</v></c>')
                elif kind == "inline":
                    cs.append(f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(val)}</t></is></c>')
                elif kind == "n":
                    cs.append(f'<c r="{ref}"><v>{val}</v></c>')
                elif kind == "date":
                    cs.append(f'<c r="{ref}" s="1"><v>{val}</v></c>')
                elif kind == "b":
                    cs.append(f'<c r="{ref}" t="b"><v>{1 if val else 0}</v></c>')
                elif kind == "str":
                    cs.append(f'<c r="{ref}" t="str"><f>A1</f><v>{escape(val)}</v></c>')
            parts.append(f'<row r="{r + 1}">{"".join(cs)}</row>')
        mc = merges.get(si, [])
        merge_xml = ""
        if mc:
            merge_xml = f'<mergeCells count="{len(mc)}">' + "".join(f'<mergeCell ref="{m}"/>' for m in mc) + "</mergeCells>"
        sheet_xml.append(f'<worksheet xmlns="{NS}"><sheetData>{"".join(parts)}</sheetData>{merge_xml}</worksheet>')
    for i, xml in enumerate(sheet_xml):
        z.writestr(f"xl/worksheets/sheet{i + 1}.xml", xml)
    sst = "".join(f'<si><t xml:space="preserve">{escape(s)}</t></si>' for s in shared)
    z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{NS}">{sst}</sst>')
    z.writestr(
        "xl/styles.xml",
        f'<styleSheet xmlns="{NS}"><cellXfs count="2"><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs></styleSheet>',
    )
    # Sheet parts are listed in reverse so that order comes from the workbook, not the part names.
    rels = "".join(
        f'<Relationship Id="rId{i + 10}" Type="{RNS}/worksheet" Target="worksheets/sheet{i + 1}.xml"/>'
        for i in reversed(range(len(sheets)))
    )
    rels += f'<Relationship Id="rId1" Type="{RNS}/sharedStrings" Target="sharedStrings.xml"/>'
    rels += f'<Relationship Id="rId2" Type="{RNS}/styles" Target="styles.xml"/>'
    z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}</Relationships>')
    sheet_list = "".join(
        f'<sheet name="{escape(name)}" sheetId="{i + 1}" r:id="rId{i + 10}"/>' for i, (name, _) in enumerate(sheets)
    )
    z.writestr(
        "xl/workbook.xml",
        f'<workbook xmlns="{NS}" xmlns:r="{RNS}"><workbookPr date1904="{1 if date1904 else 0}"/><sheets>{sheet_list}</sheets></workbook>',
    )
    z.close()
    return buf.getvalue()
