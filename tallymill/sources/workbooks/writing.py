"""Write DataFrames to Excel workbooks.

Cells are rendered in parallel. Row counts are validated before each file's rows are shuffled to the task that
streams them into the archive, so a writer task never receives more rows than its sheets can hold.
"""

import posixpath
import re
from collections.abc import Sequence
from functools import partial
from itertools import groupby

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    count,
    datediff,
    desc,
    encode,
    lit,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    regexp_replace,
    replace,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    FloatType,
    NumericType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tallymill import storage
from tallymill.functions.columns import named
from tallymill.functions.text import safe_name
from tallymill.functions.dates import SECONDS_PER_DAY
from tallymill.operators.selection import union_all
from tallymill.parallelism import task_count
from tallymill.sources.files import Batches, map_with_filesystem
from tallymill.sources.workbooks.packing import (
    COMMENT_STYLE,
    DATE_STYLE,
    DATE_TIME_STYLE,
    REPORT_HEADER_ROW,
    ROW_NUMBER_PLACEHOLDER,
    Layout,
    column_letters,
    write_xlsx,
)
from tallymill.workspace import checkpoint, checkpoint_with_metric

DEFAULT_SHEET = "Sheet"
MAX_COLUMNS = 16_384
MAX_ROWS = 1_048_576
MAX_CELL_CHARACTERS = 32_767

_SHEET_NAME = re.compile(r"(?!')[^\x00-\x1f\\/*?:\[\]]{1,31}(?<!')")
_EXCEL_EPOCH = "1899-12-30"
_COMMENT_ORDER, _HEADER_ORDER = -2, -1


class SheetTooLarge(ValueError):
    """Raised when a DataFrame exceeds Excel's row or column limit for a sheet."""


class Workbook:
    """Builder for a multi-sheet workbook file. Each sheet is computed eagerly when it is added."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._layouts: list[Layout] = []
        self._parts: list[DataFrame] = []

    def add_sheet(self, name: str, df: DataFrame, comment: str | None = None) -> None:
        """Add a DataFrame as a sheet, preserving its row order, with the header in row 1.

        Passing a comment, even an empty one, enables the report layout: the comment goes in the merged cells
        A1:F6, the header goes in row 8, and columns A to J are widened.
        """
        _check_sheet_name(name)
        if any(name.lower() == layout.name.lower() for layout in self._layouts):
            raise ValueError(f"there already is a sheet named {name!r}")
        sheet = lit(len(self._layouts))
        positional_df = df.toDF(*map(str, range(len(df.columns))))
        rendered_df = positional_df.select(
            *_row(sheet, monotonically_increasing_id(), _cells(positional_df.schema))
        )
        data_df, row_count = checkpoint_with_metric(rendered_df, count("*"))
        _check_size(
            name,
            row_count + (1 if comment is None else REPORT_HEADER_ROW),
            len(df.columns),
        )

        single_row_df = self._spark.range(1, numPartitions=1)
        self._parts += [
            data_df,
            single_row_df.select(*_row(sheet, _HEADER_ORDER, _header(df.columns))),
        ]
        if comment is not None:
            cell = (
                _text_cell(_cell_start_tag(1, COMMENT_STYLE), lit(comment))
                if comment
                else lit("")
            )
            self._parts.append(single_row_df.select(*_row(sheet, _COMMENT_ORDER, cell)))
        self._layouts.append(Layout(name, is_report=comment is not None))

    def save(self, path: str) -> None:
        """Write the workbook. An existing file is replaced only after the write completes."""
        if not self._layouts:
            raise ValueError("a workbook needs at least one sheet")
        folder, file_name = posixpath.split(storage.qualify(self._spark, path))
        _save(
            union_all(*self._parts).withColumn("file_name", lit(file_name)),
            folder,
            self._layouts,
            tasks=1,
        )


def write_workbook(df: DataFrame, path: str, sheet: str = DEFAULT_SHEET) -> None:
    """Write a DataFrame as a single-sheet workbook."""
    workbook = Workbook(df.sparkSession)
    workbook.add_sheet(sheet, df)
    workbook.save(path)


def write_workbooks_by_key(
    df: DataFrame, key: str, folder: str, sheet: str = DEFAULT_SHEET
) -> DataFrame:
    """Write one workbook per `key` value, omitting the key column. Return each key's `file_name` and `rows` count."""
    _check_sheet_name(sheet)
    file_name = concat(safe_name(named(key)), lit(".xlsx")).alias("file_name")

    files_df = checkpoint(
        df.groupBy(named(key))
        .agg(count("*").alias("rows"))
        .select(named(key), file_name, "rows")
    )
    data_schema = df.drop(key).schema
    if largest_file := files_df.orderBy(desc("rows")).first():
        _check_size(
            f"{key} {largest_file[key]!r}", largest_file.rows + 1, len(data_schema)
        )
    headers_df = files_df.select(
        *_row(0, _HEADER_ORDER, _header(data_schema.names)), "file_name"
    )
    rows_df = headers_df.union(df.select(*_row(0, 0, _cells(data_schema)), file_name))
    _save(rows_df, folder, [Layout(sheet)], task_count(df.sparkSession))
    return files_df


def _save(
    rows_df: DataFrame, folder: str, layouts: Sequence[Layout], tasks: int
) -> None:
    storage.make_folder(rows_df.sparkSession, folder)
    sorted_df = rows_df.repartition(tasks, "file_name").sortWithinPartitions(
        "file_name", "sheet", "order"
    )
    files_df = map_with_filesystem(
        sorted_df,
        folder,
        partial(_write_xlsx_files, layouts=layouts),
        "file_name string",
    )
    files_df.write.format("noop").mode("append").save()


def _write_xlsx_files(
    batches: Batches, filesystem: fs.FileSystem, folder: str, layouts: Sequence[Layout]
) -> Batches:
    columns = ("file_name", "sheet", "cells")
    rows = (
        row
        for batch in batches
        for row in zip(*(batch[name].to_pylist() for name in columns))
    )
    for name, file_rows in groupby(rows, key=lambda row: row[0]):
        with storage.publishing(filesystem, f"{folder}/{name}") as stream:
            write_xlsx(stream, layouts, (row[1:] for row in file_rows))
        yield pa.record_batch({"file_name": [name]})


def _check_sheet_name(name: str) -> None:
    if not _SHEET_NAME.fullmatch(name):
        raise ValueError(
            f"{name!r} cannot name a sheet: use 1 to 31 characters and none of \\ / * ? : [ ]"
        )


def _check_size(label: str, row_count: int, col_count: int) -> None:
    if row_count > MAX_ROWS or col_count > MAX_COLUMNS:
        raise SheetTooLarge(
            f"{label} needs {row_count:,} rows and {col_count:,} columns; a sheet holds {MAX_ROWS:,} and {MAX_COLUMNS:,}"
        )


def _row(sheet: Column | int, order: Column | int, cells: Column) -> list[Column]:
    return [
        lit(sheet).alias("sheet"),
        lit(order).cast("bigint").alias("order"),
        cells.alias("cells"),
    ]


def _header(names: Sequence[str]) -> Column:
    return concat(
        *(
            _text_cell(_cell_start_tag(i), lit(name))
            for i, name in enumerate(names, start=1)
        )
    )


def _cells(schema: StructType) -> Column:
    """Render a row's cells as XML, omitting null values."""
    return concat_ws("", *(_cell(i, field) for i, field in enumerate(schema, start=1)))


def _cell(column_no: int, field: StructField) -> Column:
    value = named(field.name)
    match field.dataType:
        case BooleanType():
            return _value_cell(_cell_start_tag(column_no) + ' t="b"', value.cast("int"))
        case DoubleType() | FloatType():
            is_finite = F.abs(value) < float("inf")
            start_tag = _cell_start_tag(column_no)
            return when(is_finite, _value_cell(start_tag, value)).otherwise(
                _text_cell(start_tag, value)
            )
        case NumericType():
            return _value_cell(_cell_start_tag(column_no), value)
        case DateType():
            return _value_cell(
                _cell_start_tag(column_no, DATE_STYLE),
                datediff(value, lit(_EXCEL_EPOCH)),
            )
        case TimestampType() | TimestampNTZType():
            seconds = (
                value.cast("timestamp_ntz") - lit(_EXCEL_EPOCH).cast("timestamp_ntz")
            ).cast("decimal(20,6)")
            return _value_cell(
                _cell_start_tag(column_no, DATE_TIME_STYLE),
                seconds.cast("double") / SECONDS_PER_DAY,
            )
        case _:
            return _text_cell(_cell_start_tag(column_no), value)


def _cell_start_tag(column_no: int, style_id: int | None = None) -> str:
    return f'<c r="{column_letters(column_no)}{ROW_NUMBER_PLACEHOLDER}"' + (
        f' s="{style_id}"' if style_id else ""
    )


def _value_cell(start_tag: str, value: Column) -> Column:
    return concat(lit(f"{start_tag}><v>"), value.cast("string"), lit("</v></c>"))


def _text_cell(start_tag: str, value: Column) -> Column:
    """Render an inline string cell, which is never interpreted as a formula.

    Underscores that could start an `_xHHHH_` escape sequence are escaped.
    """
    text = value.cast("string")
    is_too_long = (octet_length(text) > MAX_CELL_CHARACTERS) & (
        octet_length(encode(text, "UTF-16LE")) > 2 * MAX_CELL_CHARACTERS
    )
    length_error = raise_error(
        f"a cell holds at most {MAX_CELL_CHARACTERS:,} characters"
    )
    escaped = when(is_too_long, length_error).otherwise(text)
    for character, entity in (
        ("&", "&amp;"),
        ("<", "&lt;"),
        (">", "&gt;"),
        ("\r", "&#13;"),
    ):
        escaped = replace(escaped, lit(character), lit(entity))
    escaped = regexp_replace(escaped, "_(?=x[0-9A-Fa-f]{4})", "_x005F_")
    return concat(
        lit(f'{start_tag} t="inlineStr"><is><t xml:space="preserve">'),
        escaped,
        lit("</t></is></c>"),
    )
