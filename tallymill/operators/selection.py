"""Column selection and renaming, row filters and unions."""

from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import date, timedelta

from dateutil.relativedelta import relativedelta
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallymill.functions.columns import named


def select_existing(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select the given columns in schema order. Names must match exactly, and missing columns are ignored."""
    requested = set(columns)
    indexed_df = df.toDF(*map(str, range(len(df.columns))))
    return indexed_df.select(
        *(
            named(str(i)).alias(name)
            for i, name in enumerate(df.columns)
            if name in requested
        )
    )


def normalize_column_case(df: DataFrame, upper: bool = False) -> DataFrame:
    """Convert all column names to lowercase or uppercase. Raises `ValueError` if the resulting names collide."""
    names = [name.upper() if upper else name.lower() for name in df.columns]
    duplicates = [name for name, count in Counter(names).items() if count > 1]
    if duplicates:
        raise ValueError(
            f"column names are equal or differ only by case: {', '.join(duplicates)}"
        )
    return df.toDF(*names)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column position, keeping duplicates. Column names come from the first DataFrame."""
    if not dfs:
        raise ValueError("there is no table to stack")
    column_counts = [len(df.columns) for df in dfs]
    if len(set(column_counts)) > 1:
        raise ValueError(
            f"tables of different widths cannot be stacked: {column_counts}"
        )
    if len(dfs) == 1:
        return dfs[0]
    middle = len(dfs) // 2
    return union_all(*dfs[:middle]).union(union_all(*dfs[middle:]))


def filter_in(df: DataFrame, criteria: Mapping[str, object]) -> DataFrame:
    """Keep rows where each column in `criteria` equals the given value or is in the given list.

    Values are bound as literals, so they need no quoting. Null and an empty list match nothing. For very large
    lists, use a semi join instead.
    """
    for column, allowed in criteria.items():
        is_collection = isinstance(allowed, Iterable) and not isinstance(
            allowed, str | bytes
        )
        df = df.filter(
            named(column).isin(list(allowed) if is_collection else [allowed])
        )
    return df


def filter_since_last_week(
    df: DataFrame, column: str, as_of: date, days_before_monday: int = 2
) -> DataFrame:
    """Keep rows dated on or after a cutoff, by default the Saturday before the week containing `as_of`."""
    return _filter_from_day(
        df, column, as_of - timedelta(days=as_of.weekday() + days_before_monday)
    )


def filter_trailing_months(
    df: DataFrame, column: str, as_of: date, months: int = 6
) -> DataFrame:
    """Keep rows dated strictly after `as_of` minus `months` calendar months."""
    return _filter_from_day(
        df, column, as_of - relativedelta(months=months) + timedelta(days=1)
    )


def _filter_from_day(df: DataFrame, column: str, start_date: date) -> DataFrame:
    """Keep rows on or after `start_date`, which is cast to the column's type to allow predicate pushdown."""
    column_type = df.select(named(column)).schema[0].dataType
    return df.filter(named(column) >= lit(start_date).cast(column_type))
