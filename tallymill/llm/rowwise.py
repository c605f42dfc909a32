"""Helpers for applying a Python function to one column in size-limited Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymill.functions.columns import named
from tallymill.session import ship_package

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 3 << 20
_SLICE_BYTES = 1 << 20


def map_values(
    df: DataFrame,
    input_col: str,
    func: Callable[[Any], tuple],
    output_ddl: str,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Apply `func` to one value of `input_col` at a time. See `map_slices` for details."""
    return map_slices(df, input_col, partial(map, func), output_ddl, keep)


def map_slices(
    df: DataFrame,
    input_col: str,
    func: Callable[[list], Iterable],
    output_ddl: str,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Apply `func` to batches of `input_col` and append the results to the `keep` columns (default: all).

    `func` takes a list of values and yields one row per value, with the schema `output_ddl`. An output column
    replaces a `keep` column of the same name. `func` must be picklable. It is broadcast along with any model bound
    to it, so the model is loaded once per worker rather than once per task.

    Sets the session's Arrow batch byte limit if none is configured. Spark's default suits narrow rows; with full
    documents it uses hundreds of megabytes of off-heap memory per core.
    """
    spark = df.sparkSession
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    added_schema = StructType.fromDDL(output_ddl)
    passthrough_cols = exclude_names(
        df.columns if keep is None else keep, added_schema.names
    )
    selected_cols = list(dict.fromkeys([*passthrough_cols, input_col]))
    # Use temporary positional aliases, because Spark would parse a dot in a column name as nested field access.
    input_df = df.select(
        *(named(name).alias(f"_{i}") for i, name in enumerate(selected_cols))
    )
    schema = StructType(
        [*input_df.schema.fields[: len(passthrough_cols)], *added_schema.fields]
    )
    arrow_types = to_arrow_schema(added_schema).types
    ship_package(spark)
    broadcast_func = spark.sparkContext.broadcast(func)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            results = zip(
                *broadcast_func.value(
                    _values(batch.column(selected_cols.index(input_col)))
                )
            )
            arrays = [
                pa.array(values, arrow_type)
                for values, arrow_type in zip(results, arrow_types, strict=True)
            ]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[: len(passthrough_cols)], *arrays], schema.names
            )

    return input_df.mapInArrow(process_batches, schema).toDF(
        *passthrough_cols, *added_schema.names
    )


def exclude_names(names: Iterable[str], excluded: Iterable[str]) -> list[str]:
    """Return the names not in `excluded`, compared case-insensitively to match Spark's column resolution."""
    excluded_lower = {name.lower() for name in excluded}
    return [name for name in names if name.lower() not in excluded_lower]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    while not exclude_names([name], df.columns):
        name += "_"
    return name


def sliced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about 1 MB to limit memory use when converting them to Python objects."""
    for batch in batches:
        rows_per_slice = max(1, batch.num_rows * _SLICE_BYTES // max(1, batch.nbytes))
        for offset in range(0, batch.num_rows, rows_per_slice):
            yield batch.slice(offset, rows_per_slice)


def _values(column: pa.Array) -> list:
    """Convert an Arrow array to a list. Spark strings may contain invalid UTF-8, which is replaced with U+FFFD."""
    try:
        return column.to_pylist()
    except UnicodeDecodeError:
        return [
            None if raw is None else raw.decode(errors="replace")
            for raw in column.cast("binary").to_pylist()
        ]
