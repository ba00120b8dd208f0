"""Unpacking one sheet of an XLSX workbook inside a task.

This module is sent to the Python workers by value, so it imports nothing from the package.
"""

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from decimal import Decimal
from functools import reduce
from xml.etree import ElementTree

UNREADABLE = "unreadable"
NO_SHEET = "no_sheet"

# What a truncated, encrypted or malformed workbook raises, from the archive down to a cell.
_DAMAGE = (
    zipfile.BadZipFile,
    zlib.error,
    EOFError,
    OSError,
    RuntimeError,
    ElementTree.ParseError,
    LookupError,
    ValueError,
)
_ESCAPED_CHARACTER = re.compile(r"_x(00[0-9A-Fa-f]{2})_")
_PADDED_OR_SCIENTIFIC = re.compile(
    r"-?[0-9]+(\.[0-9]*0|(\.[0-9]+)?[eE][-+]?[0-9]{1,3})"
)


class _SheetNotFoundError(Exception):
    pass


def _unescape_text(text: str) -> str:
    """Text with the characters restored that XML cannot hold, such as a carriage return."""
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)


def _extract_text(item: ElementTree.Element) -> str:
    """A plain string or all runs of a rich one, without pronunciation hints."""
    pieces = item.findall("{*}t") + item.findall("{*}r/{*}t")
    return _unescape_text("".join(piece.text or "" for piece in pieces))


def _normalize_number(stored: str) -> str:
    """A stored number in its shortest plain notation, so that 101.0 and 1.01E2 both read 101."""
    return (
        f"{Decimal(stored).normalize():f}"
        if _PADDED_OR_SCIENTIFIC.fullmatch(stored)
        else stored
    )


def _parse_cell_value(
    cell: ElementTree.Element, namespace: str, shared: list[str]
) -> str | None:
    kind = cell.get("t", "n")
    if kind == "inlineStr":
        return "".join(map(_extract_text, cell.findall(f"{namespace}is")))
    stored = cell.findtext(f"{namespace}v")
    if not stored:
        return None
    if kind == "s":
        return shared[int(stored)]
    return _normalize_number(stored) if kind == "n" else _unescape_text(stored)


def _parse_column_number(address: str) -> int:
    return reduce(
        lambda number, letter: number * 26 + ord(letter) - 64,
        address.rstrip("0123456789"),
        0,
    )


def _read_sheet_path_and_shared_strings(
    archive: zipfile.ZipFile, sheet: str | None
) -> tuple[str, list[str]]:
    """The part that holds the sheet, found through the tab order, and the workbook's shared strings."""
    parts, shared = {}, []
    for link in ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels")):
        part = posixpath.normpath(posixpath.join("/xl", link.attrib["Target"])).lstrip(
            "/"
        )
        parts[link.attrib["Id"]] = part
        if link.attrib["Type"].endswith("/sharedStrings"):
            shared = [
                _extract_text(item)
                for item in ElementTree.fromstring(archive.read(part))
            ]
    for tab in ElementTree.fromstring(archive.read("xl/workbook.xml")).iterfind(
        "{*}sheets/{*}sheet"
    ):
        attributes = {name.rpartition("}")[2]: value for name, value in tab.items()}
        if sheet in (None, attributes["name"]):
            return parts[attributes["id"]], shared
    raise _SheetNotFoundError


def _iter_non_empty_rows(
    content: bytes, sheet: str | None
) -> Iterator[tuple[int, dict[int, str]]]:
    """Each row that has a value: its number, and its values by column number."""
    archive = zipfile.ZipFile(io.BytesIO(content))
    part, shared = _read_sheet_path_and_shared_strings(archive, sheet)
    row_no = 0
    for _, row in ElementTree.iterparse(archive.open(part)):
        if not row.tag.endswith("}row"):
            continue
        namespace = row.tag.removesuffix("row")
        row_no = int(row.get("r", row_no + 1))
        values, column = {}, 0
        for cell in row.findall(f"{namespace}c"):
            column = _parse_column_number(cell.get("r", "")) or column + 1
            if value := _parse_cell_value(cell, namespace, shared):
                values[column] = value
        row.clear()
        if values:
            yield row_no, values


def read_sheet(content: bytes, sheet: str | None, columns: Sequence[str]) -> list[dict]:
    """The rows below row 1 of the named sheet, or of the first, with ``row_no`` and the named columns.

    A workbook that is damaged anywhere, or lacks the sheet, gives one row with only a ``problem``.
    """
    places, rows = {}, []
    try:
        for row_no, values in _iter_non_empty_rows(content, sheet):
            if row_no == 1:
                places = {
                    name: column
                    for column, name in reversed(values.items())
                    if name in columns
                }
            else:
                rows.append(
                    {"row_no": row_no}
                    | {name: values.get(at) for name, at in places.items()}
                )
    except _SheetNotFoundError:
        return [{"problem": NO_SHEET}]
    except _DAMAGE:
        return [{"problem": UNREADABLE}]
    return rows
