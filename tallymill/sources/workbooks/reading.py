"""Read Excel workbooks into typed DataFrames."""

import json
import posixpath
import zipfile
import zlib
from collections.abc import Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched
from xml.etree.ElementTree import ParseError

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    count_if,
    exists,
    explode,
    format_string,
    from_json,
    lit,
    map_from_arrays,
    map_keys,
    map_values,
    size,
    sort_array,
    substring_index,
    timestamp_add,
    transform,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegralType,
    LongType,
    NumericType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from tallymill.session import ship_package
from tallymill.sources.files import Batches, list_files, read_files
from tallymill.sources.workbooks.packing import column_letters
from tallymill.sources.workbooks.unpacking import BOOLEAN, DATE, NUMBER, WorkbookArchive
from tallymill.storage import qualify
from tallymill.workspace import materialize

_CELL_SCHEMA = "struct<column_no: int, kind: string, value: string>"
_PARSED_ROW_SCHEMA = f"problem string, torn boolean, sheet string, row_no int, cells map<string, {_CELL_SCHEMA}>"
_BATCH_ROWS = 2_000
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ParseError,
    EOFError,
    OSError,
    LookupError,
    RuntimeError,
    StopIteration,
    TypeError,
    ValueError,
)


@dataclass(frozen=True)
class SheetCells:
    """Parsed rows from one or more workbooks, materialized so that derived DataFrames do not re-parse the files.

    Each row's `cells` map is keyed by its sheet's header names, so column order does not matter.
    """

    rows: DataFrame
    header_row: int

    def problems(self) -> DataFrame:
        """Return the `path` and `problem` of each file that is unreadable or missing the requested sheet."""
        return self.rows.where(col("problem").isNotNull()).select("path", "problem")

    def grid(self) -> DataFrame:
        """Return one row per non-empty cell, including header and comment cells, with its `value` as a string."""
        cells_df = self.rows.select(
            "path", "sheet", "row_no", explode(map_values("cells")).alias("cell")
        )
        values_df = cells_df.select(
            "path",
            "sheet",
            "row_no",
            "cell.column_no",
            _as_text(col("cell")).alias("value"),
        )
        return values_df.where(col("value") != "")

    def table(
        self,
        schema: StructType | str,
        origin: Iterable[str] = ("path", "row_no"),
        keep_empty_text: bool = False,
    ) -> DataFrame:
        """Return the non-empty rows below the header, with the `origin` columns followed by the `schema` columns.

        `origin` may include `sheet`, `row_no` and file metadata columns such as `path`.
        String columns accept any cell type. Other columns are null on a type mismatch. Missing cells and
        missing columns are null, as are empty strings unless `keep_empty_text` is set.
        """
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        origin = list(origin)

        def has_value(cell: Column) -> Column:
            return cell.isNotNull() if keep_empty_text else cell["value"] != ""

        data_df = self.rows.where(
            (col("row_no") > self.header_row) & exists(map_values("cells"), has_value)
        )
        wide_df = data_df.select(
            *origin,
            *(col("cells")[name].alias(f"_{i}") for i, name in enumerate(schema.names)),
        )
        cells = map(col, wide_df.columns[len(origin) :])
        values = (
            when(has_value(cell), _cast_cell(cell, field.dataType))
            for cell, field in zip(cells, schema)
        )
        return wide_df.select(*origin, *values).toDF(
            *_deduplicate_names([*origin, *schema.names], str.lower)
        )

    def text_table(
        self, names: Sequence[str], origin: Sequence[str] = ("path", "row_no")
    ) -> DataFrame:
        """Like `table` with an all-string schema, but keeps the query plan small for thousands of columns."""
        data_df = self.rows.where((col("row_no") > self.header_row) & _has_data())
        names_array = from_json(lit(json.dumps(list(names))), "array<string>")
        texts = transform(
            transform(names_array, lambda name: col("cells")[name]), _non_empty_text
        )
        column_exprs = (f"texts[{i}]" for i in range(len(names)))
        wide_df = data_df.withColumn("texts", texts).selectExpr(*origin, *column_exprs)
        return wide_df.toDF(*_deduplicate_names([*origin, *names], str.lower))

    def text_rows(self) -> DataFrame:
        """Return all rows, including headers, with `texts` keyed by column number. Row 0 marks each sheet's start."""
        cells = map_values("cells")
        texts = map_from_arrays(cells["column_no"], transform(cells, _non_empty_text))
        return self.rows.where(col("problem").isNull()).select(
            "path", "sheet", "row_no", texts.alias("texts")
        )

    def summary(self) -> DataFrame:
        """Return the `problem` (if any), `header` names and `data_rows` count for each `path` and `sheet`."""
        return self.rows.groupBy("path", "sheet", "problem").agg(
            F.max(when(col("row_no") == self.header_row, map_keys("cells"))).alias(
                "header"
            ),
            count_if((col("row_no") > self.header_row) & _has_data()).alias(
                "data_rows"
            ),
        )

    def columns(self) -> DataFrame:
        """Return each `column_name` across all sheets, with a `data_type` inferred from all its cells.

        `sheets` counts the headers containing the column, `filled` counts its non-empty cells, and `position` is
        its average column number.
        """
        cells_df = self.rows.where(col("row_no") >= self.header_row).select(
            "row_no", explode("cells")
        )
        cell = col("value")
        is_header = col("row_no") == self.header_row
        has_value = ~is_header & (cell["value"] != "")
        return cells_df.groupBy(col("key").alias("column_name")).agg(
            _common_type(collect_set(when(has_value, _narrowest_type(cell)))).alias(
                "data_type"
            ),
            count_if(is_header).alias("sheets"),
            count_if(has_value).alias("filled"),
            avg(cell["column_no"]).alias("position"),
        )

    def column_names(self) -> list[str]:
        """List the column names of all sheets, ordered by average position, without inspecting cell values."""
        cells_df = self.rows.where(col("row_no") >= self.header_row).select(
            explode("cells")
        )
        positions = cells_df.groupBy("key").agg(avg("value.column_no")).collect()
        return [
            name for _, name in sorted((position, name) for name, position in positions)
        ]

    def infer_schema(self, text_columns: Collection[str] = ()) -> StructType:
        """Infer a merged schema for all sheets. `text_columns` come first and are always strings."""
        column_types = dict.fromkeys(text_columns, "string")
        for column in sorted(
            self.columns().collect(), key=lambda row: (row.position, row.column_name)
        ):
            column_types.setdefault(column.column_name, column.data_type)
        parsed_types = {
            ddl: DataType.fromDDL(ddl) for ddl in set(column_types.values())
        }
        return StructType(
            [StructField(name, parsed_types[ddl]) for name, ddl in column_types.items()]
        )


def read_workbooks(
    spark: SparkSession, folder: str, sheet: str | None = None, header_row: int = 1
) -> SheetCells:
    """Read the named sheet, or all sheets, from every file under a folder."""
    return unpack(read_files(list_files(spark, folder), folder), sheet, header_row)


def read_workbook(
    spark: SparkSession, path: str, sheet: str | None = None, header_row: int = 1
) -> SheetCells:
    """Read a single workbook. Raise `ValueError` if the file is unreadable or the sheet is missing."""
    folder, file_name = posixpath.split(qualify(spark, path))
    path_df = spark.range(1, numPartitions=1).select(lit(file_name).alias("path"))
    cells = unpack(read_files(path_df, folder, tasks=1), sheet, header_row)
    if error_row := cells.problems().first():
        raise ValueError(f"{path}: {error_row.problem}")
    return cells


def unpack(df: DataFrame, sheet: str | None = None, header_row: int = 1) -> SheetCells:
    """Parse workbooks from a DataFrame of `path` and `content`, passing other columns through to each file's rows.

    A corrupt file produces a `problem` row and no data rows. Tasks emit rows in small batches while parsing, so
    if a file fails partway through (flagged as `torn`), its partial output is removed afterwards.
    """
    ship_package(df.sparkSession)
    schema = StructType(
        [*df.drop("content").schema, *StructType.fromDDL(_PARSED_ROW_SCHEMA)]
    )
    parse = partial(
        _parse_files, sheet=sheet, header_row=header_row, schema=to_arrow_schema(schema)
    )
    observation = Observation()
    rows_df = materialize(
        df.mapInArrow(parse, schema).observe(
            observation, count_if("torn").alias("torn")
        ),
        "cells",
    )
    if observation.get["torn"]:
        corrupt_df = rows_df.where("torn")
        rows_df = rows_df.join(corrupt_df.select("path"), "path", "anti").unionByName(
            corrupt_df
        )
    return SheetCells(rows_df.drop("torn"), header_row)


def _parse_files(
    batches: Batches, sheet: str | None, header_row: int, schema: pa.Schema
) -> Batches:
    def iter_rows() -> Iterator[dict]:
        for batch in batches:
            for metadata, content in zip(
                batch.drop_columns("content").to_pylist(), batch["content"]
            ):
                has_rows = False
                try:
                    for row in _iter_workbook_rows(content.as_py(), sheet, header_row):
                        has_rows = True
                        yield metadata | row
                except _CORRUPT_FILE_ERRORS as error:
                    yield metadata | {
                        "problem": f"unreadable: {error!r}",
                        "torn": has_rows,
                    }

    for chunk in batched(iter_rows(), _BATCH_ROWS):
        yield from pa.Table.from_pylist(chunk, schema).to_batches()


def _iter_workbook_rows(
    content: bytes | None, sheet: str | None, header_row: int
) -> Iterator[dict]:
    if content is None:
        yield {"problem": "no such file"}
        return
    archive = WorkbookArchive(content)
    if sheet is not None and sheet not in archive.sheets:
        yield {"problem": f"no sheet named {sheet}"}
        return
    for sheet_name in archive.sheets if sheet is None else [sheet]:
        yield {"sheet": sheet_name, "row_no": 0, "cells": []}
        header = {}
        for row_no, cells in archive.rows(sheet_name):
            if row_no == header_row:
                raw_header = {
                    column_no: value for column_no, _, value in cells if value
                }
                header = dict(zip(raw_header, _deduplicate_names(raw_header.values())))
            if unnamed := {
                cell[0]: f"column_{column_letters(cell[0])}"
                for cell in cells
                if cell[0] not in header
            }:
                header = dict(
                    zip(
                        header | unnamed,
                        _deduplicate_names((header | unnamed).values()),
                    )
                )
            yield {
                "sheet": sheet_name,
                "row_no": row_no,
                "cells": {header[cell[0]]: cell for cell in cells},
            }


def _deduplicate_names(names: Iterable[str], normalize=str) -> list[str]:
    """Add a numeric suffix to duplicate names, e.g. the second `beds` becomes `beds_2`."""
    seen = {}
    for name in names:
        candidate, suffix = name, 1
        while normalize(candidate) in seen:
            suffix += 1
            candidate = f"{name}_{suffix}"
        seen[normalize(candidate)] = candidate
    return list(seen.values())


def _narrowest_type(cell: Column) -> Column:
    kind = cell["kind"]
    return (
        when(_cast_cell(cell, LongType()).isNotNull(), "bigint")
        .when(kind == NUMBER, "double")
        .when((kind == DATE) & cell["value"].endswith(" 00:00:00"), "date")
        .when(kind == DATE, "timestamp_ntz")
        .when(kind == BOOLEAN, "boolean")
        .otherwise("string")
    )


def _common_type(types: Column) -> Column:
    """Find the common type, widening bigint to double and date to timestamp. Fall back to string if there is none."""
    types = sort_array(types)
    return (
        when(size(types) == 1, types[0])
        .when(types == lit(["bigint", "double"]), "double")
        .when(types == lit(["date", "timestamp_ntz"]), "timestamp_ntz")
        .otherwise("string")
    )


def _has_data() -> Column:
    return exists(map_values("cells"), lambda cell: cell["value"] != "")


def _non_empty_text(cell: Column) -> Column:
    return when(cell["value"] != "", _as_text(cell))


def _is_integer(cell: Column) -> Column:
    return (cell["kind"] == NUMBER) & (cell["value"].try_cast("double") % 1 == 0)


def _as_text(cell: Column) -> Column:
    """Format integers as plain digits and dates as yyyy-MM-dd HH:mm:ss. Return other values unchanged."""
    value = cell["value"]
    exact_digits = value.try_cast("decimal(38,0)").cast("string")
    digits = coalesce(exact_digits, format_string("%.0f", value.try_cast("double")))
    nearest_second = timestamp_add(
        "MILLISECOND", lit(500), value.try_cast("timestamp_ntz")
    )
    timestamp_str = substring_index(nearest_second.cast("string"), ".", 1)
    return (
        when(_is_integer(cell), digits)
        .when(cell["kind"] == DATE, timestamp_str)
        .otherwise(value)
    )


def _cast_cell(cell: Column, data_type: DataType) -> Column:
    kind, value = cell["kind"], cell["value"]
    match data_type:
        case IntegralType():
            return when(
                _is_integer(cell), value.try_cast("decimal(38,0)").try_cast(data_type)
            )
        case NumericType():
            return when(kind == NUMBER, value.try_cast(data_type))
        case BooleanType():
            return when(kind == BOOLEAN, value.try_cast(data_type))
        case DateType() | TimestampType() | TimestampNTZType():
            return when(kind == DATE, value.try_cast(data_type))
        case _:
            return _as_text(cell)
