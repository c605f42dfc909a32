"""Discover jobs and the reference DuckDB queries they are tested against."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from datetime import date
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from tallymill import jobs

Job = Callable[[SparkSession, str], DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return all jobs, keyed by dotted name relative to `jobs`.

    A job is a public function that requires exactly `(spark, data_dir)` and returns a DataFrame.
    """
    jobs_by_name = {}
    for module_info in pkgutil.walk_packages(jobs.__path__, f"{jobs.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if (
                function.__module__ == module.__name__
                and not name.startswith("_")
                and _is_job(function)
            ):
                jobs_by_name[
                    f"{module.__name__}.{name}".removeprefix(f"{jobs.__name__}.")
                ] = function
    return jobs_by_name


def get_configurable_parameters(job: Job) -> dict[str, str | int | date]:
    """Return the default values of the job parameters that can be parsed from strings."""
    defaults = {
        name: parameter.default
        for name, parameter in inspect.signature(job).parameters.items()
    }
    return {
        name: default
        for name, default in defaults.items()
        if isinstance(default, str | int | date)
    }


def read_equivalent_sql(job: Job) -> str | None:
    """Read `duckdb/<job name>.sql` next to the job's module, or return None if it does not exist."""
    sql_file = (
        resources.files(inspect.getmodule(job)) / "duckdb" / f"{job.__name__}.sql"
    )
    return sql_file.read_text("utf-8") if sql_file.is_file() else None


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    required = [
        name
        for name, parameter in signature.parameters.items()
        if parameter.default is parameter.empty
    ]
    return (
        required == ["spark", "data_dir"] and signature.return_annotation is DataFrame
    )
