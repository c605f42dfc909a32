"""Minimal XLSX writer and reader, kept independent of the library so tests do not validate it against itself."""

import io
import re
import zipfile
from datetime import datetime, timedelta
from xml.dom import minidom

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"

# Style 1 is a built-in date, 2 a custom date, and 3 a number format that could be misdetected as a date.
STYLES = (
    '<numFmts><numFmt numFmtId="170" formatCode="dd/mm/yyyy\\ hh:mm"/>'
    '<numFmt numFmtId="171" formatCode="[Red]0.0&quot; days&quot;"/></numFmts>'
    '<cellXfs><xf/><xf numFmtId="14"/><xf numFmtId="170"/><xf numFmtId="171"/></cellXfs>'
)


def build_workbook(
    sheets: dict[str, str], shared_strings: str = "", properties: str = ""
) -> bytes:
    """Build an XLSX file from row XML. Sheet parts are numbered in reverse, so readers must resolve relationships."""
    parts = {
        name: f"worksheets/part{len(sheets) - i}.xml" for i, name in enumerate(sheets)
    }
    targets = [("worksheet", f"/xl/{part}") for part in parts.values()]
    targets += [("styles", "s.xml"), ("sharedStrings", "t.xml")]
    relationships_xml = "".join(
        f'<Relationship Id="r{i}" Type="{RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for i, (rel_type, target) in enumerate(targets)
    )
    sheets_xml = "".join(
        f'<sheet name="{name}" r:id="r{i}"/>' for i, name in enumerate(sheets)
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        workbook_xml = f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}">{properties}<sheets>{sheets_xml}</sheets></workbook>'
        archive.writestr("xl/workbook.xml", workbook_xml)
        archive.writestr(
            "xl/_rels/workbook.xml.rels",
            f"<Relationships>{relationships_xml}</Relationships>",
        )
        archive.writestr(
            "xl/s.xml", f'<styleSheet xmlns="{SPREADSHEET_NS}">{STYLES}</styleSheet>'
        )
        archive.writestr(
            "xl/t.xml", f'<sst xmlns="{SPREADSHEET_NS}">{shared_strings}</sst>'
        )
        for name, rows_xml in sheets.items():
            worksheet_xml = f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'
            archive.writestr(f"xl/{parts[name]}", worksheet_xml)
    return buffer.getvalue()


def build_row_xml(*values: str | float | None) -> str:
    """Build row XML without cell references, using inline strings, numeric cells, and empty cells for None."""

    def build_cell_xml(value: str | float | None) -> str:
        if isinstance(value, str):
            return f'<c t="inlineStr"><is><t>{value}</t></is></c>'
        return "<c/>" if value is None else f"<c><v>{value}</v></c>"

    return f"<row>{''.join(map(build_cell_xml, values))}</row>"


def parse_sheets(content: bytes) -> dict[str, minidom.Document]:
    archive = zipfile.ZipFile(io.BytesIO(content))
    targets = {
        relationship.getAttribute("Id"): relationship.getAttribute("Target")
        for relationship in _read_elements(
            archive, "xl/_rels/workbook.xml.rels", "Relationship"
        )
    }
    return {
        sheet.getAttribute("name"): minidom.parseString(
            archive.read("xl/" + targets[sheet.getAttribute("r:id")])
        )
        for sheet in _read_elements(archive, "xl/workbook.xml", "sheet")
    }


def read_sheet_values(content: bytes, sheet_name: str) -> dict[int, dict[str, object]]:
    """Return a sheet's cells as Python values, keyed by row number and column letter."""
    archive = zipfile.ZipFile(io.BytesIO(content))
    shared_strings = [
        _extract_text(item, "t")
        for item in _read_elements(archive, "xl/sharedStrings.xml", "si")
    ]
    format_ids = [
        style.getAttribute("numFmtId")
        for style in _read_elements(archive, "xl/styles.xml", "cellXfs")[0].childNodes
    ]
    rows = {}
    for cell in parse_sheets(content)[sheet_name].getElementsByTagName("c"):
        cell_type = cell.getAttribute("t")
        raw_value = _extract_text(cell, "v")
        if cell_type == "inlineStr":
            value = _extract_text(cell, "t")
        elif not raw_value:
            continue
        elif cell_type in ("s", "b"):
            value = (
                shared_strings[int(raw_value)] if cell_type == "s" else raw_value == "1"
            )
        elif format_ids[int(cell.getAttribute("s") or 0)] in ("14", "164", "165"):
            value = datetime(1899, 12, 30) + timedelta(
                seconds=round(float(raw_value) * 86400)
            )
        else:
            value = float(raw_value)
        column_letters, row_number = re.fullmatch(
            r"([A-Z]+)(\d+)", cell.getAttribute("r")
        ).groups()
        rows.setdefault(int(row_number), {})[column_letters] = value
    return rows


def read_provider_records(content: bytes) -> dict[int, dict[str, object]]:
    """Return the Providers sheet's non-empty rows by row number, each as a dict keyed by header name."""
    try:
        rows = read_sheet_values(content, "Providers")
    except (zipfile.BadZipFile, KeyError):
        return {}
    header = rows.pop(1, {})
    records = {
        n: {header.get(c, c): value for c, value in cells.items() if value != ""}
        for n, cells in rows.items()
    }
    return {row_number: record for row_number, record in records.items() if record}


def as_text(value: object, width: int = 0) -> str | None:
    if value is None:
        return None
    return str(
        int(value) if isinstance(value, float) and value.is_integer() else value
    ).rjust(width, "0")


def _read_elements(archive: zipfile.ZipFile, part: str, tag: str) -> list:
    return (
        minidom.parseString(archive.read(part)).getElementsByTagName(tag)
        if part in archive.namelist()
        else []
    )


def _extract_text(element: minidom.Element, tag: str) -> str:
    return "".join(
        node.data
        for match in element.getElementsByTagName(tag)
        for node in match.childNodes
    )
