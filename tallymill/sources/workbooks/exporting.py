"""All sheets of many workbooks as CSV tables, one per sheet name.

The tables have different columns, and there may be very many of them. So their lines are rendered by expressions
and written by a single job, and not by one job per name.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    lit,
    map_from_arrays,
    map_from_entries,
    pmod,
    replace,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tallymill.functions.text import safe_name, zero_pad
from tallymill.operators.joins import join_using
from tallymill.parallelism import task_count
from tallymill.sources.workbooks.reading import SheetCells
from tallymill.workspace import checkpoint

_SOURCE_COLUMNS = ["path", "row_no"]


def export_sheets(
    cells: SheetCells, output: str, padded: Collection[str], width: int
) -> DataFrame:
    """Write a folder `table=<name>` of CSV files per sheet name, and return each `sheet`, `table` and its `columns`.

    A table holds each row's path and number, and the columns that its sheets name. Unnamed columns are left out,
    and of a repeated name the leftmost counts. The `padded` columns are padded with zeros to `width`.
    """
    tasks = task_count(cells.rows.sparkSession)
    rows = cells.text_rows().withColumn("task", pmod(F.hash("path"), lit(tasks)))
    titles = (
        rows.filter(col("row_no") == cells.header_row)
        .select("path", "sheet", explode("texts"))
        .dropna()
    )
    places = checkpoint(
        titles.groupBy("path", "sheet", col("value").alias("name")).agg(
            F.min("key").alias("place")
        )
    )
    tables = checkpoint(_build_table_metadata(rows.select("sheet").distinct(), places))

    def field(name: Column) -> Column:
        text = col("texts")[col("places")[name]]
        return when(name.isin(*padded), zero_pad(text, width)).otherwise(text)

    by_name = map_from_entries(collect_list(struct("name", "place"))).alias("places")
    body = rows.filter(col("row_no") > cells.header_row)
    placed = body.join(places.groupBy("path", "sheet").agg(by_name), ["path", "sheet"])
    records = join_using(placed, tables, "sheet", spread_by="path").withColumn(
        "fields", transform("columns", field)
    )
    origin = array("path", col("row_no").cast("string"))
    lines = records.select(
        "table",
        "task",
        "path",
        "row_no",
        _format_csv_record(concat(origin, "fields")).alias("line"),
    )

    files = rows.select("sheet", "task").distinct().join(tables, "sheet")
    headers = files.select(
        "table",
        "task",
        lit(None),
        lit(0),
        _format_csv_record(concat(lit(_SOURCE_COLUMNS), "columns")),
    )
    ordered = (
        lines.union(headers)
        .repartitionById(tasks, "task")
        .sortWithinPartitions("table", "path", "row_no")
    )
    ordered.select("table", "line").write.option("maxRecordsPerFile", 0).partitionBy(
        "table"
    ).text(output)
    return tables


def read_exported_cells(tables: DataFrame, output: str) -> DataFrame:
    """Read all tables of an export back in one scan, as `path`, `sheet`, `row_no`, `column_name` and `value`."""
    widest = tables.agg(F.max(size("columns"))).first()[0] or 1
    fields = [f"field_{number}" for number in range(widest)]
    schema = ", ".join(
        [
            "path string",
            "row_no int",
            *(f"{name} string" for name in fields),
            "table string",
        ]
    )
    dialect = {
        "header": True,
        "multiLine": True,
        "escape": '"',
        "lineSep": "\n",
        "maxColumns": widest + 3,
    }
    records = tables.sparkSession.read.csv(output, schema, **dialect)
    values = records.selectExpr(
        "table", *_SOURCE_COLUMNS, f"array({', '.join(fields)}) AS fields"
    )
    named = explode(map_from_arrays("columns", F.slice("fields", 1, size("columns"))))
    cells = join_using(values, tables, "table", spread_by="path")
    return cells.select(
        "path", "sheet", "row_no", named.alias("column_name", "value")
    ).filter(col("value") != "")


def _build_table_metadata(sheets: DataFrame, places: DataFrame) -> DataFrame:
    """Give each sheet name its `table`, and its `columns` in the order of their mean places."""
    mean_places = places.groupBy("sheet", "name").agg(avg("place").alias("place"))
    in_order = sort_array(collect_list(struct("place", "name")))["name"].alias(
        "columns"
    )
    named = sheets.join(mean_places.groupBy("sheet").agg(in_order), "sheet", "left")
    return named.select(
        "sheet",
        safe_name("sheet").alias("table"),
        coalesce("columns", array()).alias("columns"),
    )


def _format_csv_record(fields: Column) -> Column:
    """Render a record as RFC 4180 asks, with nothing for null."""

    def quoted(text: Column) -> Column:
        in_quotes = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
        return when(text.rlike(r'[",\x00-\x1f]'), in_quotes).otherwise(text)

    return array_join(transform(fields, quoted), ",", "")
