"""Backfill historical data by running a load for each day, week or month in a date range."""

import logging
import threading
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from functools import partial

from dateutil.relativedelta import relativedelta
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_sub, datediff, expr, get, lit

from tallymill import storage
from tallymill.plans.scripts import (
    Statement,
    StatementFailed,
    read_script,
    run_statements,
)
from tallymill.sources.datasets import Dataset, replace_days

log = logging.getLogger(__name__)

STEPS = {
    "daily": timedelta(days=1),
    "weekly": timedelta(weeks=1),
    "monthly": relativedelta(months=1),
}


class BackfillFailed(RuntimeError):
    """Raised when a backfill run fails. Completed runs are not rolled back, and no further runs are started."""

    def __init__(self, run_date: date, error: StatementFailed):
        super().__init__(f"run date {run_date}: {error}")
        self.run_date = run_date
        self.statement = error.statement


def run_dates(start: date, end: date, step: str) -> list[date]:
    """List the run dates from `start` to `end`, inclusive.

    Each step is added to the previous date, so month-end dates can drift: January 31, February 29, March 29.
    """
    if step not in STEPS:
        raise ValueError(f"unknown step {step!r}; use one of {', '.join(STEPS)}")
    dates = [start]
    while dates[-1] <= end:
        dates.append(dates[-1] + STEPS[step])
    return dates[:-1]


def read_run_dates(argument_file: storage.SettingsFile, step: str) -> list[date]:
    """List the run dates for an argument file whose first two lines are the start and end dates."""
    lines = storage.read_settings_lines(argument_file)
    if len(lines) < 2:
        raise ValueError("a backfill needs a start date and an end date, one per line")
    return run_dates(*(date.fromisoformat(line.strip()) for line in lines[:2]), step)


def run_backfill(
    spark: SparkSession,
    script: storage.SettingsFile,
    argument_file: storage.SettingsFile,
    step: str,
    max_workers: int = 1,
    progress_folder: str | None = None,
    before_each: Callable[[date, Statement], None] | None = None,
) -> list[date]:
    """Run a script once per run date, in ascending order, with that date as its only argument.

    The script should overwrite its run date's rows so that reruns are idempotent. If `progress_folder` is set,
    completed dates are recorded there and skipped on retry. For independent runs, `max_workers` sets how many
    execute concurrently; the first always runs alone so that it can create the tables.
    Returns the dates that were run.
    """
    statements = list(read_script(script))
    done_markers = (
        set(storage.list_child_names(spark, progress_folder))
        if progress_folder
        else set()
    )
    pending = [
        day
        for day in read_run_dates(argument_file, step)
        if f"{day}.done" not in done_markers
    ]
    stop_event = threading.Event()

    def load_date(run_date: date) -> None:
        if stop_event.is_set():
            return
        log.info("loading %s", run_date)
        try:
            run_statements(
                spark,
                statements,
                [run_date],
                before_each=before_each and partial(before_each, run_date),
            )
        except StatementFailed as error:
            stop_event.set()
            raise BackfillFailed(run_date, error) from error.__cause__
        if progress_folder:
            storage.write_text(spark, f"{progress_folder}/{run_date}.done", "")

    num_serial = 1 if max_workers > 1 else len(pending)
    for run_date in pending[:num_serial]:
        load_date(run_date)
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(load_date), run_date)
            for run_date in pending[num_serial:]
        ]
        try:
            for future in futures:
                future.result()
        finally:
            stop_event.set()
    return pending


def with_run_date(
    df: DataFrame,
    date_col: str,
    dates: list[date],
    step: str,
    output_col: str = "run_date",
) -> DataFrame:
    """Filter on `date_col` to the periods covered by consecutive run dates, and add each row's run date."""
    period_ends = [*dates[1:], dates[-1] + STEPS[step]]
    day_offsets = [
        offset
        for start, end in zip(dates, period_ends)
        for offset in range((end - start).days)
    ]
    lookup = expr(f"array({', '.join(map(str, day_offsets))})")
    filtered_df = df.filter(
        (col(date_col) >= dates[0]) & (col(date_col) < period_ends[-1])
    )
    return filtered_df.withColumn(
        output_col, date_sub(date_col, get(lookup, datediff(date_col, lit(dates[0]))))
    )


def backfill_in_one_pass(
    df: DataFrame,
    date_col: str,
    dates: list[date],
    step: str,
    transform: Callable[[DataFrame], DataFrame],
    target: Dataset,
) -> None:
    """Backfill any number of independent periods with a single query plan and write.

    `transform` receives the source rows with their run date in the target's date column, and returns the rows to
    write. The target's partitions for all `dates` are overwritten.
    """
    if dates:
        replace_days(
            transform(with_run_date(df, date_col, dates, step, target.date_column)),
            target,
            dates,
        )
