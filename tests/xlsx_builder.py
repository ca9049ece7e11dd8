"""Build small .xlsx files with zipfile for the workbook decoder tests.

The workbooks and every value in them are made up for the tests. They cover
shared and inline strings, XML escapes, skipped empty cells, serial and ISO
dates, the 1904 date system, formula cells with cached values, either sheet
order, a footer row and extra target columns.
"""

from __future__ import annotations

import io
import zipfile
from xml.sax.saxutils import escape

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RNS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def _col(i: int) -> str:
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def sheet_xml(rows: list[list], shared: list[str] | None) -> str:
    """rows: lists of cells; a cell is None (left out), str, number, or ('f', formula, cached)."""
    out = [f'<?xml version="1.0" encoding="UTF-8"?><worksheet {NS}><sheetData>']
    for r, row in enumerate(rows, start=1):
        out.append(f'<row r="{r}">')
        for c, v in enumerate(row):
            ref = f"{_col(c)}{r}"
            if v is None:
                continue
            if isinstance(v, tuple) and v[0] == "f":
                out.append(f'<c r="{ref}"><f>{escape(v[1])}</f><v>{v[2]}</v></c>')
            elif isinstance(v, str):
                if shared is not None:
                    if v not in shared:
                        shared.append(v)
                    out.append(f'<c r="{ref}" t="s"><v>{shared.index(v)}</v></c>')
                else:
                    out.append(f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(v)}</t></is></c>')
            else:
                out.append(f'<c r="{ref}"><v>{v}</v></c>')
        out.append("</row>")
    out.append("</sheetData></worksheet>")
    return "".join(out)


def build_xlsx(sheets: list[tuple[str, list[list]]], shared_strings: bool = False, date1904: bool = False) -> bytes:
    shared: list[str] | None = [] if shared_strings else None
    parts = {f"xl/worksheets/sheet{i}.xml": sheet_xml(rows, shared) for i, (_, rows) in enumerate(sheets, start=1)}
    pr = '<workbookPr date1904="1"/>' if date1904 else "<workbookPr/>"
    sheet_tags = "".join(f'<sheet name="{escape(n)}" sheetId="{i}" r:id="rId{i}"/>'
                         for i, (n, _) in enumerate(sheets, start=1))
    parts["xl/workbook.xml"] = f'<?xml version="1.0"?><workbook {NS} {RNS}>{pr}<sheets>{sheet_tags}</sheets></workbook>'
    rels = "".join(
        f'<Relationship Id="rId{i}" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet"'
        f' Target="worksheets/sheet{i}.xml"/>' for i in range(1, len(sheets) + 1))
    parts["xl/_rels/workbook.xml.rels"] = (
        '<?xml version="1.0"?><Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
        f"{rels}</Relationships>")
    if shared is not None:
        items = "".join(f'<si><t xml:space="preserve">{escape(s)}</t></si>' for s in shared)
        parts["xl/sharedStrings.xml"] = f'<?xml version="1.0"?><sst {NS} count="{len(shared)}">{items}</sst>'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("[Content_Types].xml", '<?xml version="1.0"?><Types/>')
        for name, xml in parts.items():
            z.writestr(name, xml)
    return buf.getvalue()
