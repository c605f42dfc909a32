"""Exact column profiling: null count, distinct count, min, max and mode."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    stack,
    struct,
    substring_index,
    when,
    zeroifnull,
)
from pyspark.sql.types import (
    AtomicType,
    DataType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from tallymill.functions.columns import named
from tallymill.operators.selection import union_all
from tallymill.session import create_local_dataframe
from tallymill.sources.datasets import Registry, read_days, list_stored_days


def profile_datasets(spark: SparkSession, registry: Registry) -> DataFrame:
    """Profile each registered dataset's stored columns, or its declared columns if it has no date partitions."""
    profiles = []
    for name in registry:
        dataset = registry[name]
        has_files = dataset.date_column is None or list_stored_days(spark, dataset)
        df = read_days(spark, replace(dataset, schema=None) if has_files else dataset)
        profiles.append(profile_columns(df).select(lit(name).alias("dataset"), "*"))
    return union_all(*profiles)


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row of exact statistics per column, with values formatted as strings.

    The input is scanned once and unpivoted into one value column (slot) per data type, preserving each type's sort
    order. Duplicate values are pre-aggregated before the shuffle. Ties for the mode resolve to the smallest value.
    Arrays, maps and structs only get row and null counts.
    """
    atomic_types = {
        field.name: field.dataType
        for field in df.schema
        if isinstance(field.dataType, AtomicType)
    }
    slots = {
        f"slot_{n}": dtype
        for n, dtype in enumerate(dict.fromkeys([StringType(), *atomic_types.values()]))
    }

    def build_stack_row(position: int, name: str) -> list[Column]:
        values = (
            named(name) if atomic_types.get(name) == dtype else lit(None).cast(dtype)
            for dtype in slots.values()
        )
        return [lit(position), named(name).isNull(), *values]

    def format_stat(struct_col: str) -> Column:
        return coalesce(
            *(
                _format_value(col(f"{struct_col}.{slot}"), dtype)
                for slot, dtype in slots.items()
            )
        )

    stack_exprs = (
        expr
        for position, name in enumerate(df.columns)
        for expr in build_stack_row(position, name)
    )
    unpivoted = df.select(
        stack(lit(len(df.columns)), *stack_exprs).alias("position", "is_null", *slots)
    )
    value = struct(*slots)
    is_not_null = ~col("is_null")
    stats = (
        unpivoted.groupBy(*unpivoted.columns)
        .count()
        .groupBy("position")
        .agg(
            F.sum("count").alias("rows"),
            F.sum(when(~is_not_null, col("count"))).alias("nulls"),
            count_if(is_not_null).alias("values"),
            F.min(when(is_not_null, value)).alias("least"),
            F.max(when(is_not_null, value)).alias("greatest"),
            F.min(
                when(is_not_null, struct(-col("count"), value.alias("value"), "count"))
            ).alias("top"),
        )
    )
    metadata = [
        (position, name, name in atomic_types)
        for position, name in enumerate(df.columns)
    ]
    metadata_df = create_local_dataframe(
        df.sparkSession, metadata, "position int, column_name string, is_simple boolean"
    )
    return metadata_df.join(stats, "position", "left").select(
        "column_name",
        zeroifnull("rows").alias("row_count"),
        zeroifnull("nulls").alias("null_count"),
        when(col("is_simple"), zeroifnull("values")).alias("distinct_count"),
        format_stat("least").alias("min_value"),
        format_stat("greatest").alias("max_value"),
        format_stat("top.value").alias("top_value"),
        when(col("is_simple"), zeroifnull("top.count")).alias("top_count"),
    )


def _format_value(value: Column, dtype: DataType) -> Column:
    """Cast a value to string, dropping fractional seconds from timestamps."""
    text = value.try_cast("string")
    return (
        substring_index(text, ".", 1)
        if isinstance(dtype, TimestampType | TimestampNTZType)
        else text
    )
