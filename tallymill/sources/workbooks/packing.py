"""Stream rows that Spark has already rendered into one .xlsx archive. Runs inside Spark tasks."""

import io
import re
import zipfile
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import BinaryIO
from xml.sax.saxutils import quoteattr

# Placeholder for the row number in a rendered cell reference. Escaped text can never contain it.
ROW_NUMBER_PLACEHOLDER = "<>"
DATE_STYLE = 1
DATE_TIME_STYLE = 2
COMMENT_STYLE = 3

# The layout of a report sheet: a comment in merged cells, the header below it, and columns A to J widened.
REPORT_HEADER_ROW = 8
_REPORT_COMMENT_CELLS = '<mergeCells count="1"><mergeCell ref="A1:F6"/></mergeCells>'
_REPORT_WIDTHS = '<cols><col min="1" max="10" width="20" customWidth="1"/></cols>'

_XML_PROLOG = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006"
_STYLES = (
    f'<styleSheet xmlns="{_SPREADSHEET_NS}"><numFmts count="2"><numFmt numFmtId="164" formatCode="yyyy-mm-dd"/>'
    '<numFmt numFmtId="165" formatCode="yyyy-mm-dd hh:mm:ss"/></numFmts>'
    '<fonts count="1"><font><sz val="11"/><name val="Calibri"/></font></fonts>'
    '<fills count="2"><fill><patternFill patternType="none"/></fill>'
    '<fill><patternFill patternType="gray125"/></fill></fills>'
    '<borders count="1"><border/></borders><cellStyleXfs count="1"><xf/></cellStyleXfs>'
    '<cellXfs count="4"><xf/><xf numFmtId="164" applyNumberFormat="1"/><xf numFmtId="165" applyNumberFormat="1"/>'
    '<xf applyAlignment="1"><alignment vertical="top" wrapText="1"/></xf></cellXfs></styleSheet>'
)
_ILLEGAL_XML_CHARACTERS = re.compile("[\x00-\x08\x0b\x0c\x0e-\x1f\ufffe\uffff]")


@dataclass(frozen=True)
class Layout:
    """A sheet's name and whether it uses the report layout, where the first row is a comment."""

    name: str
    is_report: bool = False


def column_letters(column_number: int) -> str:
    """Convert a 1-based column number to Excel column letters: 1 is A and 27 is AA."""
    quotient, remainder = divmod(column_number - 1, 26)
    return (column_letters(quotient) if quotient else "") + chr(ord("A") + remainder)


def write_xlsx(
    stream: BinaryIO, layouts: Sequence[Layout], rows: Iterable[tuple[int, str]]
) -> None:
    """Write a workbook from (sheet index, cell XML) pairs, which must be in order and cover every sheet."""
    with zipfile.ZipFile(stream, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as archive:
        for name, xml in _render_static_parts(layouts):
            archive.writestr(name, _XML_PROLOG + xml)
        for sheet_index, sheet_rows in groupby(rows, key=lambda row: row[0]):
            member = archive.open(_sheet_part_path(sheet_index), "w", force_zip64=True)
            with io.TextIOWrapper(member, "utf-8", newline="") as writer:
                writer.writelines(
                    _render_sheet(
                        layouts[sheet_index], (cells for _, cells in sheet_rows)
                    )
                )


def _render_sheet(layout: Layout, rows: Iterable[str]) -> Iterator[str]:
    yield f'{_XML_PROLOG}<worksheet xmlns="{_SPREADSHEET_NS}">{_REPORT_WIDTHS if layout.is_report else ""}<sheetData>'
    row_number = 1
    for cells in rows:
        cells = _ILLEGAL_XML_CHARACTERS.sub(
            lambda match: f"_x{ord(match[0]):04X}_", cells
        )
        yield f'<row r="{row_number}">{cells.replace(ROW_NUMBER_PLACEHOLDER, str(row_number))}</row>'
        row_number = (
            max(row_number + 1, REPORT_HEADER_ROW)
            if layout.is_report
            else row_number + 1
        )
    yield f"</sheetData>{_REPORT_COMMENT_CELLS if layout.is_report else ''}</worksheet>"


def _render_static_parts(layouts: Sequence[Layout]) -> Iterator[tuple[str, str]]:
    parts = [
        *((_sheet_part_path(index), "worksheet") for index in range(len(layouts))),
        ("xl/styles.xml", "styles"),
    ]
    type_overrides = "".join(
        f'<Override PartName="/{part}" '
        f'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.{part_type}+xml"/>'
        for part, part_type in [("xl/workbook.xml", "sheet.main"), *parts]
    )
    rels_type = '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
    sheets = "".join(
        f'<sheet name={quoteattr(layout.name)} sheetId="{sheet_id}" r:id="rId{sheet_id}"/>'
        for sheet_id, layout in enumerate(layouts, start=1)
    )
    yield "[Content_Types].xml", f'<Types xmlns="{_PACKAGE_NS}/content-types">{rels_type}{type_overrides}</Types>'
    yield "_rels/.rels", _render_relationships([("xl/workbook.xml", "officeDocument")])
    yield "xl/workbook.xml", f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{sheets}</sheets></workbook>'
    yield "xl/_rels/workbook.xml.rels", _render_relationships(
        [(part.removeprefix("xl/"), part_type) for part, part_type in parts]
    )
    yield "xl/styles.xml", _STYLES


def _render_relationships(targets: Sequence[tuple[str, str]]) -> str:
    relationships = (
        f'<Relationship Id="rId{rel_id}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, (target, rel_type) in enumerate(targets, start=1)
    )
    return f'<Relationships xmlns="{_PACKAGE_NS}/relationships">{"".join(relationships)}</Relationships>'


def _sheet_part_path(sheet_index: int) -> str:
    return f"xl/worksheets/sheet{sheet_index + 1}.xml"
