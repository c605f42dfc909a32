"""Read and write .xlsx workbooks.

A workbook is an unsplittable zip archive, so parallelism comes from processing many workbooks at once. Tasks only
unpack and pack the archives; Spark expressions handle cell type conversion and rendering.
"""

from tallymill.sources.workbooks.reading import (
    SheetCells,
    read_workbook,
    read_workbooks,
    unpack,
)
from tallymill.sources.workbooks.writing import (
    DEFAULT_SHEET,
    REPORT_HEADER_ROW,
    SheetTooLarge,
    Workbook,
    write_workbook,
    write_workbooks_by_key,
)

__all__ = [
    "DEFAULT_SHEET",
    "REPORT_HEADER_ROW",
    "SheetCells",
    "SheetTooLarge",
    "Workbook",
    "read_workbook",
    "read_workbooks",
    "unpack",
    "write_workbook",
    "write_workbooks_by_key",
]
