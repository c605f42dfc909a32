"""Save or preview the result of each statement in a SQL script."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallymill.operators.selection import normalize_column_case
from tallymill.plans.scripts import Statement, read_script, run_statements
from tallymill.plans.views import PREVIEW_ROWS
from tallymill.storage import SettingsFile
from tallymill.workspace import store


@dataclass(frozen=True)
class SavedResult:
    """A statement, its output directory and a DataFrame of the saved rows."""

    statement: Statement
    folder: str
    rows: DataFrame


def save_results(
    spark: SparkSession,
    script: SettingsFile,
    output_dir: str,
    arguments: Sequence[object] = (),
) -> list[SavedResult]:
    """Run a script and save each full result, with lowercase column names, to a new `statement_<number>` directory.

    Statements without result columns are logged and save nothing. On failure, results already saved are kept.
    """
    saved_results = []

    def save_result(statement: Statement, result: DataFrame) -> None:
        result_dir = f"{output_dir}/statement_{statement.number}"
        saved_results.append(
            SavedResult(
                statement, result_dir, store(normalize_column_case(result), result_dir)
            )
        )

    run_statements(spark, read_script(script), arguments, save_result)
    return saved_results


def preview_results(
    spark: SparkSession,
    script: SettingsFile,
    arguments: Sequence[object] = (),
    rows: int = PREVIEW_ROWS,
) -> None:
    """Run a script and print the first rows of each result under its label."""

    def preview_result(statement: Statement, result: DataFrame) -> None:
        print(statement.label)
        normalize_column_case(result).show(rows, truncate=False)

    run_statements(spark, read_script(script), arguments, preview_result)
