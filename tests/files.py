"""Builders for synthetic file share inputs: CSV snapshots and XLSX workbooks."""

import io
import zipfile
from collections.abc import Mapping, Sequence
from xml.sax.saxutils import escape

from crossfoot.sources.delimited import BYTE_ORDER_MARK
from crossfoot.sources.schemas import ANOMALY_HISTORY_SCHEMA

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_DOCUMENT_RELS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"


def make_snapshot_csv(rows: Sequence[dict]) -> str:
    """Build a CSV snapshot in the format used on the file share, including an unnamed index column."""
    records = [["", *ANOMALY_HISTORY_SCHEMA]] + [
        [i, *map(row.get, ANOMALY_HISTORY_SCHEMA)] for i, row in enumerate(rows)
    ]
    lines = (
        ",".join("" if value is None else str(value) for value in record)
        for record in records
    )
    return BYTE_ORDER_MARK + "\r\n".join(lines) + "\r\n"


def make_sheet_xml(rows: Sequence[Sequence], start: int = 1) -> str:
    """Build worksheet XML, writing strings inline, omitting None cells and treating other values as numbers."""

    def render_cell(address: str, value: object) -> str:
        if isinstance(value, str):
            return f'<c r="{address}" t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>'
        return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'

    def render_row(row_number: int, values: Sequence) -> str:
        cells = "".join(
            render_cell(f"{chr(65 + i)}{row_number}", value)
            for i, value in enumerate(values)
        )
        return f'<row r="{row_number}">{cells}</row>'

    return "".join(
        render_row(row_number, values) for row_number, values in enumerate(rows, start)
    )


def workbook(sheets: Mapping[str, str], shared_strings: Sequence[str] = ()) -> bytes:
    """Build an XLSX workbook from the given sheets, numbering the worksheet parts in reverse tab order."""
    sheet_paths = {
        name: f"worksheets/sheet{len(sheets) - i}.xml" for i, name in enumerate(sheets)
    }
    sheets_xml = "".join(
        f'<sheet name="{name}" sheetId="{i + 1}" r:id="id{i}"/>'
        for i, name in enumerate(sheets)
    )
    rels_xml = "".join(
        f'<Relationship Id="id{i}" Type="{_DOCUMENT_RELS_NS}/worksheet" Target="{part}"/>'
        for i, part in enumerate(sheet_paths.values())
    )
    rels_xml += f'<Relationship Id="texts" Type="{_DOCUMENT_RELS_NS}/sharedStrings" Target="/xl/texts.xml"/>'
    strings_xml = "".join(f"<si>{item}</si>" for item in shared_strings)
    contents = {
        "workbook.xml": f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_DOCUMENT_RELS_NS}"><sheets>{sheets_xml}</sheets></workbook>',
        "_rels/workbook.xml.rels": f'<Relationships xmlns="{_PACKAGE_RELS_NS}">{rels_xml}</Relationships>',
        "texts.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{strings_xml}</sst>',
    }
    for name, rows_xml in sheets.items():
        contents[sheet_paths[name]] = (
            f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'
        )

    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for part, xml in contents.items():
            archive.writestr(f"xl/{part}", xml)
    return buffer.getvalue()
