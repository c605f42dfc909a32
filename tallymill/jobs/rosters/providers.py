"""Convert uploaded roster workbooks to CSV, a typed table or a deduplicated current roster."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tallymill.functions.columns import named
from tallymill.functions.text import zero_pad
from tallymill.jobs.findings import report_findings
from tallymill.jobs.tables import read_for_parsing
from tallymill.operators.counts import latest_per_key
from tallymill.sources.delimited import read_export, write_csv
from tallymill.sources.workbooks import SheetCells, read_workbooks, unpack
from tallymill.sources.workbooks.exporting import export_sheets, read_exported_cells
from tallymill.workspace import materialize

SHEET = "Providers"

# Code and date columns that must remain strings, and the programme codes that are zero-padded to four characters.
TEXT_COLUMNS = (
    "prov_plan_cd",
    "prov_npi",
    "bcbs_provi_id",
    "bdc_pgm",
    "bdc_sub_pgm",
    "eff_dt",
    "end_dt",
)
PADDED_COLUMNS = ("bdc_pgm", "bdc_sub_pgm")
CODE_WIDTH = 4

PROVIDER_SCHEMA = "prov_npi string, bdc_pgm string, eff_dt string, prov_name string, beds bigint, score double, active boolean"


def read_providers(
    spark: SparkSession, input_dir: str, sheet: str = SHEET
) -> DataFrame:
    """Read providers from all workbooks in a directory into a typed table, with each row's `path` and `row_no`."""
    return _report_skipped_inputs(read_workbooks(spark, input_dir, sheet)).table(
        PROVIDER_SCHEMA
    )


def convert_to_csv(
    spark: SparkSession,
    input_dir: str,
    sheet: str,
    output_path: str,
    text_columns: Sequence[str] = (),
    padded: Collection[str] = PADDED_COLUMNS,
    width: int = CODE_WIDTH,
    schema: str | None = None,
) -> DataFrame:
    """Export one sheet from all workbooks in a directory to CSV, and return the exported rows.

    The output columns are `path`, then `text_columns` (even if absent from every sheet), then the remaining sheet
    columns. Cells are written as strings to avoid lossy casts. If `schema` is given, it selects and casts the
    columns instead. Any `padded` columns present are zero-padded to `width`.
    """
    cells = _report_skipped_inputs(read_workbooks(spark, input_dir, sheet))
    if schema:
        df = cells.table(schema, origin=["path"])
    else:
        df = cells.text_table(
            list(dict.fromkeys([*text_columns, *cells.column_names()])), origin=["path"]
        )
    df = _zero_pad_columns(df, padded, width)
    write_csv(df, output_path)
    return read_export(spark, output_path, df.schema)


def export_all_sheets(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    padded: Collection[str] = (),
    width: int = CODE_WIDTH,
) -> DataFrame:
    """Export all workbooks in a directory to one CSV table per sheet name, and return the non-empty cells."""
    return read_exported_cells(
        export_sheets(
            _report_skipped_inputs(read_workbooks(spark, input_dir)),
            output_dir,
            padded,
            width,
        ),
        output_dir,
    )


def consolidate_uploads(uploads: DataFrame, sheet: str = SHEET) -> DataFrame:
    """Return the latest row per provider and programme from uploads with `path`, `uploaded_at` and `content`.

    Ties are broken by the greatest path, then the last row in the sheet. `versions` is the row count per key
    before deduplication.
    """
    keys = ["prov_npi", "bdc_pgm"]
    lineage_columns = ["uploaded_at", "path", "row_no"]
    schema = "prov_npi string, bdc_pgm string, bdc_sub_pgm string, prov_name string"
    df = _zero_pad_columns(
        _report_skipped_inputs(unpack(uploads, sheet))
        .table(schema, lineage_columns)
        .dropna(subset=keys)
    )
    latest = latest_per_key(
        df,
        keys,
        [*lineage_columns, "bdc_sub_pgm", "prov_name"],
        count("*").alias("versions"),
    )
    return latest.select(*keys, "bdc_sub_pgm", "prov_name", "path", "versions")


def current_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate all uploads into one roster and materialize it as a table."""
    return materialize(
        consolidate_uploads(read_for_parsing(spark, data_dir, "workbooks")), "roster"
    )


def _zero_pad_columns(
    df: DataFrame, columns: Collection[str] = PADDED_COLUMNS, width: int = CODE_WIDTH
) -> DataFrame:
    return df.withColumns(
        {name: zero_pad(named(name), width) for name in df.columns if name in columns}
    )


def _report_skipped_inputs(cells: SheetCells) -> SheetCells:
    report_findings(cells.problems(), "workbooks gave no rows")
    return cells
