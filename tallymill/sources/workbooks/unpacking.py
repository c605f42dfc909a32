"""Parse cells from a single .xlsx archive. Runs inside Spark tasks."""

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from datetime import datetime, timedelta
from functools import lru_cache
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

TEXT = "text"
NUMBER = "number"
BOOLEAN = "boolean"
DATE = "date"

# (column number, cell type, value as a string)
Cell = tuple[int, str, str]

# The number formats that ECMA-376 reserves for dates and times.
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_ESCAPED_CHARACTER = re.compile(r"_x((?![Dd][89A-Fa-f])[0-9A-Fa-f]{4})_")


class WorkbookArchive:
    """Reader for an .xlsx archive. `sheets` maps sheet names to their paths in the archive, in workbook order."""

    def __init__(self, content: bytes):
        self._zip = zipfile.ZipFile(io.BytesIO(content))
        workbook = self._part("xl/workbook.xml")
        rels = self._part("xl/_rels/workbook.xml.rels")
        parts_by_id = {
            rel.get("Id"): posixpath.normpath(posixpath.join("/xl", rel.get("Target")))[
                1:
            ]
            for rel in rels
        }
        parts_by_type = {
            posixpath.basename(rel.get("Type")): parts_by_id[rel.get("Id")]
            for rel in rels
        }

        self.sheets = {
            sheet.get("name"): next(
                parts_by_id[value]
                for name, value in sheet.items()
                if name.endswith("}id")
            )
            for sheet in workbook.iterfind("{*}sheets/{*}sheet")
        }
        shared_strings = (
            self._stream(parts_by_type["sharedStrings"], "}si")
            if "sharedStrings" in parts_by_type
            else []
        )
        self._strings = [_join_text_runs(item) for item in shared_strings]
        self._date_styles = (
            _date_styles(self._part(parts_by_type["styles"]))
            if "styles" in parts_by_type
            else set()
        )
        uses_1904_epoch = any(
            props.get("date1904") in ("1", "true")
            for props in workbook.iterfind("{*}workbookPr")
        )
        self._day_zero = (
            datetime(1904, 1, 1) if uses_1904_epoch else datetime(1899, 12, 30)
        )

    def rows(self, sheet: str) -> Iterator[tuple[int, list[Cell]]]:
        """Yield `(row_no, cells)` for each row, skipping cells that have no value."""
        row_no = 0
        for row in self._stream(self.sheets[sheet], "}row"):
            row_no = int(row.get("r", row_no + 1))
            yield row_no, list(self._cells(row, row.tag.removesuffix("row")))

    def _stream(self, part_path: str, tag_suffix: str) -> Iterator[Element]:
        """Stream matching elements from a large XML part, clearing each one after use to free memory."""
        with self._zip.open(part_path) as stream:
            for _, element in ElementTree.iterparse(stream):
                if element.tag.endswith(tag_suffix):
                    yield element
                    element.clear()

    def _cells(self, row: Element, namespace: str) -> Iterator[Cell]:
        column_no = 0
        for cell in row:
            cell_ref = cell.get("r")
            cell_type = cell.get("t", "n")
            value = cell.findtext(f"{namespace}v")
            column_no = (
                _column_number(cell_ref.rstrip("0123456789"))
                if cell_ref
                else column_no + 1
            )
            if cell_type == "inlineStr":
                yield column_no, TEXT, "".join(
                    map(_join_text_runs, cell.findall(f"{namespace}is"))
                )
            elif value and cell_type != "e":
                yield column_no, *self._value(cell_type, value, cell.get("s", "0"))

    def _value(self, cell_type: str, value: str, style_id: str) -> tuple[str, str]:
        if cell_type == "s":
            return TEXT, self._strings[int(value)]
        if cell_type == "str":
            return TEXT, _unescape(value)
        if cell_type == "b":
            return BOOLEAN, str(value in ("1", "true"))
        if cell_type == "d":
            return DATE, value
        if style_id in self._date_styles:
            try:
                return DATE, str(
                    self._day_zero
                    + timedelta(milliseconds=round(float(value) * 86_400_000))
                )
            except OverflowError:
                return NUMBER, value
        return NUMBER, value

    def _part(self, part_path: str) -> Element:
        return ElementTree.fromstring(self._zip.read(part_path))


def _date_styles(styles: Element) -> set[str]:
    format_codes = {
        int(fmt.get("numFmtId")): fmt.get("formatCode", "")
        for fmt in styles.iterfind("{*}numFmts/*")
    }

    def is_date(format_id: int) -> bool:
        if format_id in format_codes:
            return bool(
                re.search(
                    "[dmyhs]",
                    _FORMAT_LITERALS.sub("", format_codes[format_id]),
                    re.IGNORECASE,
                )
            )
        return format_id in _DATE_FORMAT_IDS

    return {
        str(i)
        for i, style in enumerate(styles.iterfind("{*}cellXfs/*"))
        if is_date(int(style.get("numFmtId", 0)))
    }


def _join_text_runs(item: Element) -> str:
    """Concatenate a string's rich text runs, skipping phonetic hints."""
    runs = (child for child in item if child.tag.endswith(("}t", "}r")))
    texts = (
        run.text if run.tag.endswith("}t") else run.findtext("{*}t") for run in runs
    )
    return _unescape("".join(filter(None, texts)))


def _unescape(text: str) -> str:
    return (
        _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


@lru_cache(maxsize=1024)
def _column_number(letters: str) -> int:
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number
