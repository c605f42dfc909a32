"""ETL jobs configured as a JSON list of steps.

Each step is an object whose `op` selects the step class and whose other keys are that class's fields:

    [{"op": "load", "inputs": {"people": "in/people", "depts": "in/depts"}},
     {"op": "join", "right": "depts", "on": ["dept"], "how": "left"},
     {"op": "count", "by": ["site"]},
     {"op": "save", "format": "csv", "path": "out/per_site"}]

Steps transform the current DataFrame lazily. Spark optimises and executes the whole plan at each save step.
"""

import json
import logging
import posixpath
import types
import typing
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, fields
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallymill import storage
from tallymill.operators.counts import group_count
from tallymill.operators.joins import normalize_join_type, join_using
from tallymill.operators.ordering import order_by
from tallymill.operators.selection import select_existing
from tallymill.plans.views import query
from tallymill.sources.delimited import BACKSLASH, load_csv, read_export, write_csv
from tallymill.sources.workbooks import read_workbook, write_workbook

log = logging.getLogger(__name__)

CURRENT_VIEW = "df"
SAVE_FORMATS = ("csv", "text", "excel")


class InvalidSteps(ValueError):
    """Raised when the step configuration fails validation, before any data is read or written."""


@dataclass
class EtlRun:
    """The state of a job: its named inputs, current DataFrame and saved outputs."""

    spark: SparkSession
    base: str = ""
    inputs: dict[str, DataFrame] = field(default_factory=dict)
    current: DataFrame | None = None
    saves: list[tuple["Save", DataFrame]] = field(default_factory=list)

    def locate(self, path: str) -> str:
        """Resolve a configured path against the job's base directory."""
        return path if storage.is_absolute(path) else posixpath.join(self.base, path)

    def saved_rows(self, schema_ddl: str | None = None) -> DataFrame:
        """Read back the last saved output, using `schema_ddl` if given or its original schema otherwise."""
        step, df = self.saves[-1]
        schema = StructType.fromDDL(schema_ddl) if schema_ddl else df.schema
        if step.is_workbook:
            return read_workbook(self.spark, self.locate(step.path)).table(
                schema, origin=()
            )
        return read_export(
            self.spark, self.locate(step.path), schema, step.sep, step.escape
        )


@dataclass(frozen=True)
class Load:
    """Loads each CSV input as a named DataFrame and makes the first one current.

    `schemas` optionally maps input names to DDL schemas, which avoids the schema inference scan.
    """

    inputs: dict[str, str | list[str]]
    schemas: dict[str, str] | None = None
    sep: str = ","
    escape: str = BACKSLASH
    multiline: bool = False
    doubled_backslashes: bool = False

    def apply(self, run: EtlRun) -> DataFrame:
        for name, paths in self.inputs.items():
            resolved_paths = [run.locate(path) for path in _as_list(paths)]
            schema = (self.schemas or {}).get(name)
            dialect = (self.sep, self.escape, self.multiline, self.doubled_backslashes)
            run.inputs[name] = load_csv(run.spark, resolved_paths, schema, *dialect)
        return run.inputs[next(iter(self.inputs))]


@dataclass(frozen=True)
class Join:
    """Joins the current DataFrame (alias `t1`) to the input named by `right` (alias `t2`). See `join_using`."""

    right: str
    on: list[str]
    how: str = "inner"
    select: list[str] | None = None
    spread_by: str | None = None

    def __post_init__(self) -> None:
        normalize_join_type(self.how)

    def apply(self, run: EtlRun) -> DataFrame:
        return join_using(
            run.current,
            run.inputs[self.right],
            self.on,
            self.how,
            self.select,
            self.spread_by,
        )


@dataclass(frozen=True)
class Select:
    """Selects the listed columns in schema order, ignoring any that are missing."""

    columns: list[str]

    def apply(self, run: EtlRun) -> DataFrame:
        return select_existing(run.current, self.columns)


@dataclass(frozen=True)
class Filter:
    """Filters rows by a SQL predicate."""

    where: str

    def apply(self, run: EtlRun) -> DataFrame:
        return run.current.filter(self.where)


@dataclass(frozen=True)
class Count:
    """Groups by the listed columns and returns each group's row count as `count`."""

    by: list[str]

    def apply(self, run: EtlRun) -> DataFrame:
        return group_count(run.current, self.by)


@dataclass(frozen=True)
class OrderBy:
    """Sorts by `column`, breaking ties with the `then_by` columns."""

    column: str
    direction: str = "asc"
    then_by: list[str] | None = None

    def apply(self, run: EtlRun) -> DataFrame:
        return order_by(run.current, self.column, self.direction, self.then_by or ())


@dataclass(frozen=True)
class Sql:
    """Runs a query (a string or list of lines) with the current DataFrame as view `df` and inputs as named views."""

    query: str | list[str]

    def apply(self, run: EtlRun) -> DataFrame:
        views = {f"`{name}`": df for name, df in run.inputs.items()}
        return query(
            run.spark,
            "\n".join(_as_list(self.query)),
            {**views, CURRENT_VIEW: run.current},
        )


@dataclass(frozen=True)
class Save:
    """Saves the current DataFrame. `csv` and `text` write a new directory; `excel` creates or overwrites a workbook."""

    format: str
    path: str
    sep: str = ","
    escape: str = BACKSLASH
    single_file: bool = False

    def __post_init__(self) -> None:
        if self.format.lower() not in SAVE_FORMATS:
            raise ValueError(
                f"unknown format {self.format!r}; use one of {', '.join(SAVE_FORMATS)}"
            )

    @property
    def is_workbook(self) -> bool:
        return self.format.lower() == "excel"

    def apply(self, run: EtlRun) -> DataFrame:
        if self.is_workbook:
            write_workbook(run.current, run.locate(self.path))
        else:
            write_csv(
                run.current,
                run.locate(self.path),
                self.sep,
                self.escape,
                self.single_file,
            )
        run.saves.append((self, run.current))
        return run.current


Step = Load | Join | Select | Filter | Count | OrderBy | Sql | Save

STEP_KINDS: dict[str, type[Step]] = {
    "load": Load,
    "join": Join,
    "select": Select,
    "filter": Filter,
    "count": Count,
    "order_by": OrderBy,
    "sql": Sql,
    "save": Save,
}


def run_etl(
    spark: SparkSession, config: storage.SettingsFile, base_dir: str = ""
) -> EtlRun:
    """Run the steps in a JSON config file, resolving relative paths against `base_dir`."""
    return run_steps(spark, json.loads(storage.read_settings(config)), base_dir)


def run_steps(
    spark: SparkSession,
    steps: Sequence[Mapping],
    base_dir: str = "",
    inputs: Mapping[str, DataFrame] | None = None,
) -> EtlRun:
    """Validate all steps and output paths, then run the steps, starting from the first of `inputs` if given."""
    inputs = dict(inputs or {})
    parsed_steps = parse_steps(steps, inputs)
    run = EtlRun(spark, base_dir, inputs, next(iter(inputs.values()), None))
    output_dirs = [
        run.locate(step.path)
        for step in parsed_steps
        if isinstance(step, Save) and not step.is_workbook
    ]
    _require_new_folders(spark, output_dirs)
    for step_number, step in enumerate(parsed_steps, start=1):
        log.info("step %d/%d: %s", step_number, len(parsed_steps), step)
        run.current = step.apply(run)
    return run


def parse_steps(
    steps: Sequence[Mapping], input_names: Iterable[str] = ()
) -> list[Step]:
    """Parse step configs into step objects, validating their types, fields and input names."""
    if not isinstance(steps, list | tuple) or not steps:
        raise InvalidSteps("the configuration must be a list of at least one step")
    known_inputs, parsed_steps = set(input_names), []
    for step_number, step_config in enumerate(steps, start=1):
        try:
            step = _parse_step(step_config)
            if isinstance(step, Load):
                known_inputs.update(step.inputs)
            if not known_inputs:
                raise ValueError("no table has been loaded yet")
            if isinstance(step, Join) and step.right not in known_inputs:
                raise ValueError(f"there is no input named {step.right!r}")
        except (TypeError, ValueError) as error:
            raise InvalidSteps(f"step {step_number}: {error}") from error
        parsed_steps.append(step)
    return parsed_steps


def _require_new_folders(spark: SparkSession, output_dirs: Sequence[str]) -> None:
    for first, second in combinations(output_dirs, 2):
        if storage.overlap(spark, first, second):
            raise InvalidSteps(f"the output paths {first} and {second} overlap")
    for output_dir in output_dirs:
        if storage.exists(spark, output_dir):
            raise FileExistsError(f"the output path {output_dir} already exists")


def _parse_step(step_config: Mapping) -> Step:
    step_config = dict(step_config)
    op = step_config.pop("op", None)
    if op not in STEP_KINDS:
        raise ValueError(f"unknown kind {op!r}; use one of {', '.join(STEP_KINDS)}")
    for step_field in fields(STEP_KINDS[op]):
        if step_field.name in step_config and not _matches_type(
            step_config[step_field.name], step_field.type
        ):
            raise ValueError(
                f"{step_field.name} cannot be {step_config[step_field.name]!r}"
            )
    return STEP_KINDS[op](**step_config)


def _matches_type(value: object, hint: object) -> bool:
    """Return whether a JSON value matches a type hint. Empty strings, lists and objects never match."""
    origin = typing.get_origin(hint)
    type_args = typing.get_args(hint)
    if origin is types.UnionType:
        return any(_matches_type(value, type_arg) for type_arg in type_args)
    if not isinstance(value, origin or hint) or value in ("", [], {}):
        return False
    items = value.values() if origin is dict else value if origin is list else ()
    return all(_matches_type(item, type_args[-1]) for item in items)


def _as_list(value: str | list[str]) -> list[str]:
    return [value] if isinstance(value, str) else value
