"""Run ETL, SQL, spreadsheet and text jobs on Spark."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallymill import storage
from tallymill.jobs.codebase.definitions import search_dumps
from tallymill.jobs.codebase.editing import reconcile, rewrite_files, search_files
from tallymill.jobs.index import Job, discover_jobs, get_configurable_parameters
from tallymill.jobs.music.reports import run_label_report
from tallymill.jobs.rosters.providers import (
    CODE_WIDTH,
    PADDED_COLUMNS,
    convert_to_csv,
    export_all_sheets,
)
from tallymill.jobs.sandbox import empty_sandbox
from tallymill.jobs.tables import SCHEMAS, read_table
from tallymill.jobs.tickets.weekly import Team, write_open_report, write_verify_report
from tallymill.operators.profile import profile_datasets
from tallymill.plans.arguments import read_arguments
from tallymill.plans.backfill import BackfillFailed
from tallymill.plans.etl import run_etl
from tallymill.plans.results import preview_results, save_results
from tallymill.plans.scripts import StatementFailed
from tallymill.plans.sql_jobs import JOB_TYPES, run_sql_job
from tallymill.plans.views import ALL_ROWS, PREVIEW_ROWS, register_views
from tallymill.session import HIVE_METASTORE, build_session
from tallymill.sources.datasets import Registry, read_days

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand. Any resulting DataFrame is written as Parquet if `--save` is given, and previewed otherwise."""
    parser = build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        result = options.command(
            build_session(options.master, HIVE_METASTORE if options.hive else None),
            options,
        )
    except (ValueError, OSError, StatementFailed, BackfillFailed) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    if result is None:
        return
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(options.rows, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(prog="tallymill", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master URL; by default that of spark-submit"
    )
    parser.add_argument(
        "--hive",
        action="store_true",
        help="keep SQL tables in the Hive metastore, between runs",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    tables_parser = argparse.ArgumentParser(add_help=False)
    tables_parser.add_argument(
        "--data-dir", help="folder of input tables to make visible as views"
    )
    tables_parser.add_argument(
        "--registry", help="JSON file of datasets to make visible as views"
    )
    result_parser = argparse.ArgumentParser(add_help=False)
    result_parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="store the whole result as Parquet in this new folder",
    )
    result_parser.add_argument(
        "--rows",
        type=_parse_row_count,
        default=PREVIEW_ROWS,
        help="rows to preview: a number, or 'all'",
    )

    def add_command(
        name: str, command: Command, *arguments: str, parents=()
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__, parents=parents
        )
        subparser.set_defaults(command=command)
        for argument in arguments:
            subparser.add_argument(argument)
        return subparser

    etl = add_command("etl", _etl, "config")
    etl.add_argument(
        "--base",
        default="",
        help="folder from which the configuration's relative paths are taken",
    )

    sql = add_command("sql", _sql, "script", parents=[tables_parser])
    sql.add_argument("--type", choices=JOB_TYPES, default="insert")
    sql.add_argument(
        "--arguments", help="file with one argument per line; by default today's date"
    )
    sql.add_argument("--comments", help="file of label=text lines, for a select job")
    sql.add_argument("--output", help="workbook of a select job")
    sql.add_argument(
        "--parallel",
        type=int,
        default=1,
        help="backfill runs that may be under way at once",
    )
    sql.add_argument(
        "--progress", help="folder in which a backfill records its finished dates"
    )
    output_group = sql.add_mutually_exclusive_group()
    output_group.add_argument(
        "--save-results",
        metavar="FOLDER",
        help="store each result of an insert job as Parquet",
    )
    output_group.add_argument(
        "--preview",
        metavar="ROWS",
        type=_parse_row_count,
        help="print the first rows of each such result",
    )

    label_report = add_command(
        "label-report", _label_report, "output", parents=[tables_parser]
    )
    label_report.add_argument(
        "--arguments", help="file with the run date; by default today"
    )
    label_report.add_argument(
        "--database", help="database for the intermediate tables; by default a new one"
    )

    tickets = add_command(
        "ticket-reports", _ticket_reports, "data_dir", "output_folder"
    )
    tickets.add_argument("--as-of", type=date.fromisoformat, default=date.today())
    tickets.add_argument("--component", default=Team.component)
    tickets.add_argument("--link-prefix", default=Team.link_prefix)
    tickets.add_argument(
        "--plain-names",
        action="store_true",
        help="groups and people are not in wrappers",
    )

    datasets = add_command("datasets", _datasets, "registry", parents=[result_parser])
    datasets.add_argument(
        "--inventory",
        action="store_true",
        help="count the rows and files of every folder",
    )
    datasets.add_argument(
        "--profile",
        action="store_true",
        help="show the nulls, range and top value of every column",
    )

    padding_parser = argparse.ArgumentParser(add_help=False)
    padding_parser.add_argument(
        "--pad",
        nargs="*",
        default=PADDED_COLUMNS,
        metavar="COLUMN",
        help="codes to pad with zeros",
    )
    padding_parser.add_argument(
        "--width", type=int, default=CODE_WIDTH, help="width of the padded codes"
    )
    to_csv = add_command(
        "xlsx-to-csv",
        _xlsx_to_csv,
        "folder",
        "sheet",
        "output",
        parents=[padding_parser],
    )
    to_csv.add_argument(
        "--text-columns",
        nargs="*",
        default=(),
        metavar="COLUMN",
        help="columns that come first",
    )
    to_csv.add_argument(
        "--schema", help="the only columns to write, with their types, as DDL"
    )
    add_command(
        "xlsx-export", _xlsx_export, "folder", "output", parents=[padding_parser]
    )

    add_command(
        "grep", _grep, "manifest", "root", "wanted", parents=[result_parser]
    ).add_argument("--exclude")
    add_command(
        "definitions", _extract_definitions, "folder", "wanted", parents=[result_parser]
    )
    add_command("replace", _replace, "rules", "manifest", "root", "output")
    add_command(
        "reconcile",
        _reconcile_manifest,
        "manifest",
        "root",
        "wanted",
        parents=[result_parser],
    )
    add_command("query", _run_query, "sql", parents=[tables_parser, result_parser])

    job = add_command("job", _run_job, "name", "data_dir", parents=[result_parser])
    job.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job",
    )
    job.formatter_class = argparse.RawDescriptionHelpFormatter
    job.epilog = "\n".join(
        _describe_job(name, job_fn) for name, job_fn in discover_jobs().items()
    )
    return parser


def _etl(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the ETL steps defined in a JSON config file."""
    run_etl(spark, options.config, options.base)


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a SQL script as a load, a workbook report or a backfill."""
    _register_tables(spark, options)
    if not options.save_results and not options.preview:
        paths = (options.script, options.arguments, options.comments, options.output)
        run_sql_job(
            spark,
            options.type,
            *paths,
            parallel=options.parallel,
            progress_folder=options.progress,
        )
    elif options.type != "insert":
        raise ValueError("only an insert job can save or preview its results")
    elif options.save_results:
        save_results(
            spark,
            options.script,
            options.save_results,
            read_arguments(options.arguments),
        )
    else:
        preview_results(
            spark, options.script, read_arguments(options.arguments), options.preview
        )


def _label_report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the weekly music label workbook."""
    if options.database:
        spark.catalog.setCurrentDatabase(options.database)
    else:
        spark = empty_sandbox(spark)
    _register_tables(spark, options)
    run_label_report(spark, options.arguments, options.output)


def _ticket_reports(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write workbooks of a team's open and recently completed tickets."""
    tickets = read_table(spark, options.data_dir, "tickets")
    team = Team(
        options.component, options.link_prefix, wrapped_names=not options.plain_names
    )
    write_open_report(tickets, f"{options.output_folder}/open_tickets.xlsx", team)
    write_verify_report(
        tickets, f"{options.output_folder}/verified_tickets.xlsx", options.as_of, team
    )


def _datasets(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """List the registered datasets, their partitions or their column profiles."""
    registry = Registry.from_file(options.registry)
    if options.inventory:
        return registry.inventory(spark).orderBy("dataset", "partition_date")
    if options.profile:
        return profile_datasets(spark, registry)
    return registry.describe(spark)


def _grep(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Find lines containing a search string in the files listed in a manifest."""
    return search_files(
        spark, options.manifest, options.root, options.wanted, options.exclude
    )


def _reconcile_manifest(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Reconcile a manifest with its directory tree and count occurrences of a search string per file."""
    return reconcile(spark, options.manifest, options.root, options.wanted)


def _extract_definitions(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Extract table definitions containing a search string from a directory of dumps."""
    return search_dumps(spark, options.folder, options.wanted)


def _replace(spark: SparkSession, options: argparse.Namespace) -> None:
    """Apply old=new replacement rules to the files in a manifest, writing to a separate directory."""
    rewrite_files(spark, options.rules, options.manifest, options.root, options.output)


def _xlsx_to_csv(spark: SparkSession, options: argparse.Namespace) -> None:
    """Convert the given sheet from a directory of workbooks to CSV."""
    column_options = (options.text_columns, options.pad, options.width, options.schema)
    convert_to_csv(
        spark, options.folder, options.sheet, options.output, *column_options
    )


def _xlsx_export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export all sheets from a directory of workbooks, writing one CSV table per sheet name."""
    export_all_sheets(spark, options.folder, options.output, options.pad, options.width)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run one SQL query."""
    _register_tables(spark, options)
    return spark.sql(options.sql)


def _run_job(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a named job on a directory of input tables."""
    job = discover_jobs().get(options.name)
    if job is None:
        raise ValueError(f"there is no job {options.name!r}; `job --help` lists them")
    defaults = get_configurable_parameters(job)
    overrides = {}
    for name, _, raw_value in (setting.partition("=") for setting in options.set):
        if name not in defaults:
            raise ValueError(
                f"{options.name} has no parameter {name!r}; `job --help` lists them"
            )
        param_type = type(defaults[name])
        overrides[name] = (
            param_type.fromisoformat(raw_value)
            if issubclass(param_type, date)
            else param_type(raw_value)
        )
    return job(spark, options.data_dir, **overrides)


def _describe_job(name: str, job: Job) -> str:
    parameters = "".join(
        f" [{parameter}={default}]"
        for parameter, default in get_configurable_parameters(job).items()
    )
    return f"{name}{parameters}\n    {inspect.getdoc(job).splitlines()[0]}"


def _register_tables(spark: SparkSession, options: argparse.Namespace) -> None:
    if options.data_dir:
        dir_entries = storage.list_child_names(spark, options.data_dir)
        table_names = [name for name in SCHEMAS if f"{name}.parquet" in dir_entries]
        register_views(
            {name: read_table(spark, options.data_dir, name) for name in table_names}
        )
    if options.registry:
        registry = Registry.from_file(options.registry)
        register_views(
            {f"`{name}`": read_days(spark, registry[name]) for name in registry}
        )


def _parse_row_count(text: str) -> int:
    return ALL_ROWS if text == "all" else int(text)
