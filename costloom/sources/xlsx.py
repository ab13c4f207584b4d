"""The cell values of one XLSX sheet (ECMA-376), read or written inside a task."""

import io
import math
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterable, Iterator, Sequence
from datetime import datetime, timedelta
from xml.etree import ElementTree
from xml.etree.ElementTree import Element
from xml.sax.saxutils import escape, quoteattr

SheetRow = tuple[int, list[str | None]]

MAX_COLUMNS = 16_384
MAX_ROWS = 1_048_576

_DAMAGE = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

# Characters that XML can't carry are stored as _xHHHH_, and so is an underscore that would start such a code.
_ESCAPED_CHARACTER = re.compile("_x(00[0-9A-Fa-f]{2}|FFF[EF])_")
_NEEDS_ESCAPE = re.compile(
    r"[\x00-\x08\x0b-\x1f\U0000FFFE\U0000FFFF]|_(?=x[0-9A-Fa-f]{4})"
)

# The standard's formats for dates and times, and the parts of a custom format that are shown as they are.
_BUILT_IN_DATE_FORMATS = tuple(map(str, range(14, 23)))
_FORMAT_LITERAL = re.compile(r'"[^"]*"|\[[^]]*]|[\\_*].')
_LAST_DAY = (datetime.max - datetime(1904, 1, 1)).days

_SCHEMAS = "http://schemas.openxmlformats.org"
_MAIN = f"{_SCHEMAS}/spreadsheetml/2006/main"
_LINKS = f"{_SCHEMAS}/officeDocument/2006/relationships"
_MEDIA = "application/vnd.openxmlformats-"


class UnreadableWorkbookError(Exception):
    """The workbook is damaged or lacks the wanted sheet."""


def read_sheet_rows(
    content: bytes, sheet_name: str | None, dates: bool = False
) -> list[SheetRow]:
    """Number and cells of each stored row of the named sheet, or of the first. Empty cells are None.

    A date is stored as a day number with a date format. With `dates` it reads as '2025-04-01 00:00:00'.
    """
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            parts = _find_parts(archive, sheet_name)
            strings = [
                _extract_text(item)
                for item in _iter_elements(archive, parts.get("sharedStrings"), "si")
            ]
            day_zero = _date_styles(archive, parts.get("styles")) if dates else {}
            rows, row_no = [], 0
            for row in _iter_elements(archive, parts["worksheet"], "row"):
                row_no = int(row.get("r", row_no + 1))
                if not 0 < row_no <= MAX_ROWS:
                    raise ValueError(f"no such row: {row_no}")
                rows.append((row_no, _parse_row(row, strings, day_zero)))
            return rows
    except _DAMAGE as error:
        raise UnreadableWorkbookError(f"damaged: {error}") from error


def _name(element: Element) -> str:
    return element.tag.rpartition("}")[2]


def _iter_elements(
    archive: zipfile.ZipFile, part: str | None, name: str
) -> Iterator[Element]:
    if part is None:
        return
    with archive.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if _name(element) == name:
                yield element
                element.clear()


def _find_parts(archive: zipfile.ZipFile, sheet_name: str | None) -> dict[str, str]:
    """Where the workbook's parts are, by their kind. 'worksheet' is the wanted sheet."""
    by_id, by_kind = {}, {}
    for link in _iter_elements(archive, "xl/_rels/workbook.xml.rels", "Relationship"):
        part = posixpath.normpath(posixpath.join("/xl", link.attrib["Target"])).lstrip(
            "/"
        )
        by_id[link.attrib["Id"]] = by_kind[link.attrib["Type"].rpartition("/")[2]] = (
            part
        )
    for sheet in _iter_elements(archive, "xl/workbook.xml", "sheet"):
        attributes = {key.rpartition("}")[2]: value for key, value in sheet.items()}
        if sheet_name in (None, attributes["name"]):
            return by_kind | {"worksheet": by_id[attributes["id"]]}
    raise UnreadableWorkbookError(f"no sheet named {sheet_name!r}")


def _date_styles(archive: zipfile.ZipFile, styles: str | None) -> dict[str, datetime]:
    """The cell styles that show a date, each with the day from which the workbook counts."""
    formats = set(_BUILT_IN_DATE_FORMATS)
    for custom in _iter_elements(archive, styles, "numFmt"):
        if re.search(
            "(?i)[dmyhs]", _FORMAT_LITERAL.sub("", custom.attrib["formatCode"])
        ):
            formats.add(custom.attrib["numFmtId"])
    calendars = {
        options.get("date1904")
        for options in _iter_elements(archive, "xl/workbook.xml", "workbookPr")
    }
    day_zero = (
        datetime(1904, 1, 1) if calendars & {"1", "true"} else datetime(1899, 12, 30)
    )
    used = [
        style.get("numFmtId")
        for listing in _iter_elements(archive, styles, "cellXfs")
        for style in listing
    ]
    return {
        str(style): day_zero
        for style, number_format in enumerate(used)
        if number_format in formats
    }


def _extract_text(item: Element) -> str:
    """Plain text or formatted runs, without phonetic guides."""
    pieces = [
        piece for child in item for piece in (child if _name(child) == "r" else [child])
    ]
    text = "".join(piece.text or "" for piece in pieces if _name(piece) == "t")
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)


def _column_index(address: str) -> int:
    number = 0
    for letter in address.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    if not 0 < number <= MAX_COLUMNS:
        raise ValueError(f"no such cell: {address}")
    return number - 1


def _parse_row(
    row: Element, strings: list[str], day_zero: dict[str, datetime]
) -> list[str | None]:
    values, position = {}, -1
    for cell in row:
        address = cell.get("r")
        position = _column_index(address) if address else position + 1
        if value := _parse_cell(cell, strings, day_zero):
            values[position] = value
    return [values.get(place) for place in range(max(values, default=-1) + 1)]


def _parse_cell(
    cell: Element, strings: list[str], day_zero: dict[str, datetime]
) -> str | None:
    kind, style = cell.get("t", "n"), cell.get("s")
    for child in cell:
        if _name(child) == "is":
            return _extract_text(child)
        if _name(child) == "v" and child.text:
            if kind == "n" and style in day_zero and 0 <= float(child.text) < _LAST_DAY:
                return str(
                    day_zero[style]
                    + timedelta(seconds=round(float(child.text) * 86_400))
                )
            return strings[int(child.text)] if kind == "s" else child.text
    return None


def serialise_workbook(
    rows: Iterable[Sequence[str | float | None]], sheet_name: str = "Sheet1"
) -> bytes:
    """A workbook with one sheet of text and numbers. Infinity has no number form and is written as text."""
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w", zipfile.ZIP_DEFLATED) as archive:
        for part, text in _static_parts(sheet_name).items():
            archive.writestr(part, text)
        with archive.open("xl/worksheets/sheet1.xml", "w") as sheet:
            sheet.write(f'<worksheet xmlns="{_MAIN}"><sheetData>'.encode())
            for row in rows:
                sheet.write(f"<row>{''.join(map(_cell_xml, row))}</row>".encode())
            sheet.write(b"</sheetData></worksheet>")
    return content.getvalue()


def _cell_xml(value: str | float | None) -> str:
    if value is None:
        return "<c/>"
    if not isinstance(value, str) and math.isfinite(value):
        return f"<c><v>{value}</v></c>"
    text = escape(
        _NEEDS_ESCAPE.sub(lambda match: f"_x{ord(match[0]):04X}_", str(value))
    )
    return f'<c t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'


def _static_parts(sheet_name: str) -> dict[str, str]:
    def link(kind: str, target: str) -> str:
        return f"""<Relationships xmlns="{_SCHEMAS}/package/2006/relationships">
            <Relationship Id="rId1" Type="{_LINKS}/{kind}" Target="{target}"/></Relationships>"""

    def override(part: str, kind: str) -> str:
        return f'<Override PartName="/xl/{part}" ContentType="{_MEDIA}officedocument.spreadsheetml.{kind}+xml"/>'

    return {
        "[Content_Types].xml": f"""<Types xmlns="{_SCHEMAS}/package/2006/content-types">
            <Default Extension="rels" ContentType="{_MEDIA}package.relationships+xml"/>
            {override("workbook.xml", "sheet.main")}{override("worksheets/sheet1.xml", "worksheet")}</Types>""",
        "_rels/.rels": link("officeDocument", "xl/workbook.xml"),
        "xl/_rels/workbook.xml.rels": link("worksheet", "worksheets/sheet1.xml"),
        "xl/workbook.xml": f"""<workbook xmlns="{_MAIN}" xmlns:r="{_LINKS}">
            <sheets><sheet name={quoteattr(sheet_name)} sheetId="1" r:id="rId1"/></sheets></workbook>""",
    }
