"""Export the results of labelled SQL queries to a workbook, with one commented sheet per query."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallymill.operators.selection import normalize_column_case
from tallymill.plans.arguments import NO_FILE_VALUES
from tallymill.plans.scripts import Statement, read_script, run_statements
from tallymill.sources.workbooks import Workbook
from tallymill.storage import SettingsFile, read_settings_lines


def read_comments(source: SettingsFile | None) -> dict[str, str]:
    """Read sheet comments from `label=text` lines, splitting on the first `=`."""
    lines = [] if source in NO_FILE_VALUES else read_settings_lines(source)
    return dict(line.split("=", 1) for line in lines if "=" in line)


def run_report(
    spark: SparkSession,
    script: SettingsFile,
    comment_file: SettingsFile | None,
    arguments: Sequence[object],
    output_path: str,
) -> None:
    """Run a script and write each query result to a sheet named after its label, with uppercase column names.

    Statements without result columns run but produce no sheet. On failure, any existing workbook is left unchanged.
    """
    comments = read_comments(comment_file)
    workbook = Workbook(spark)

    def add_sheet(statement: Statement, result: DataFrame) -> None:
        comment = comments.get(statement.label, "")
        workbook.add_sheet(
            statement.label, normalize_column_case(result, upper=True), comment
        )

    run_statements(spark, read_script(script), arguments, add_sheet)
    workbook.save(output_path)
