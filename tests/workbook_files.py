"""A writer of small .xlsx files, with contents made up for the tests."""

from __future__ import annotations

import io
import zipfile
from xml.sax.saxutils import escape

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
OFFICE = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
LINKS = 'xmlns="http://schemas.openxmlformats.org/package/2006/relationships"'


def _cell(row: int, column: int, value: object, shared: list[str]) -> str:
    place = f'r="{chr(65 + column)}{row}"'
    if value is None:
        return ""
    if isinstance(value, tuple):  # a day number in a date cell
        return f'<c {place} s="1"><v>{value[0]}</v></c>'
    if isinstance(value, str) and column % 2:
        return f'<c {place} t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>'
    if isinstance(value, str):
        shared.append(value)
        return f'<c {place} t="s"><v>{len(shared) - 1}</v></c>'
    return f"<c {place}><v>{value}</v></c>"


def workbook(rows: list[list]) -> bytes:
    """A workbook whose first sheet holds ``rows`` and lies behind the second one in the file."""
    shared: list[str] = []
    lines = "".join(f'<row r="{i}">{"".join(_cell(i, j, x, shared) for j, x in enumerate(row))}</row>' for i, row in enumerate(rows, 1))
    parts = {
        "xl/worksheets/sheet1.xml": f'<worksheet {MAIN}><sheetData><row r="1"><c r="A1"><v>7</v></c></row></sheetData></worksheet>',
        "xl/worksheets/sheet2.xml": f"<worksheet {MAIN}><sheetData>{lines}</sheetData></worksheet>",
        "xl/workbook.xml": f'<workbook {MAIN} xmlns:r="{OFFICE}"><sheets><sheet name="Data" sheetId="2" r:id="r2"/>'
                           '<sheet name="Notes" sheetId="1" r:id="r1"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": f'<Relationships {LINKS}><Relationship Id="r1" Target="worksheets/sheet1.xml"/>'
                                      '<Relationship Id="r2" Target="/xl/worksheets/sheet2.xml"/></Relationships>',
        "xl/sharedStrings.xml": f'<sst {MAIN}>{"".join(f"<si><r><t>{escape(x)}</t></r></si>" for x in shared)}</sst>',
        "xl/styles.xml": f'<styleSheet {MAIN}><numFmts><numFmt numFmtId="170" formatCode="&quot;day&quot; mmm\\-yyyy"/></numFmts>'
                         '<cellXfs><xf numFmtId="0"/><xf numFmtId="170"/></cellXfs></styleSheet>',
    }
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as book:
        for name, text in parts.items():
            book.writestr(name, text)
    return out.getvalue()
