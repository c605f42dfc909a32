"""Join operators. No broadcast hints are added; Spark broadcasts automatically when one side is small enough."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct

from tallymill.functions.columns import named
from tallymill.operators.skew import (
    MATCHED,
    SALT,
    SLICED,
    is_broadcast,
    salt_skewed_keys,
)

_JOIN_TYPES = {
    "inner": "inner",
    "cross": "inner",
    "left": "left",
    "leftouter": "left",
    "right": "right",
    "rightouter": "right",
    "full": "full",
    "fullouter": "full",
    "outer": "full",
    "semi": "semi",
    "leftsemi": "semi",
    "anti": "anti",
    "leftanti": "anti",
}


def normalize_join_type(name: str) -> str:
    """Map a Spark join type alias to its canonical name. With join keys, `cross` is an inner join."""
    try:
        return _JOIN_TYPES[name.lower().replace("_", "")]
    except KeyError:
        raise ValueError(f"unknown join type {name!r}") from None


def join_using(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    select: Sequence[str] | None = None,
    spread_by: str | None = None,
) -> DataFrame:
    """Join on columns that have the same name on both sides. Null keys never match.

    `select` lists the output columns (all by default) and can reference the aliases `t1` and `t2`.
    To salt skewed left keys in a shuffle join, set `spread_by` to a left column that varies within each key.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if not join_keys:
        raise ValueError("a join needs at least one key")
    how = normalize_join_type(how)
    if how in ("semi", "anti"):
        right = _distinct_keys(right, join_keys)
    joined = left.alias("t1").join(right.alias("t2"), join_keys, how)
    if spread_by is None or is_broadcast(joined):
        return joined.select(*select) if select else joined

    left, right = salt_skewed_keys(left, right, join_keys, spread_by)
    joined = (
        left.withColumn(MATCHED, lit(True))
        .alias("t1")
        .join(right.alias("t2"), [*join_keys, SALT], how)
    )
    if how in ("right", "full"):
        # A salted key always exists on the left, so replicas with no matching salt are not real unmatched rows.
        joined = joined.filter(col(MATCHED) | ~col(SLICED))
    return (joined.select(*select) if select else joined).drop(SALT, SLICED, MATCHED)


def left_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str] | Column,
    busy_key: str | None = None,
    spread_by: str | None = None,
) -> DataFrame:
    """Left-join on column names or an arbitrary condition, which can reference the aliases `df1` and `df2`.

    To salt a skewed key, set `busy_key` to a column that the join requires to be equal on both sides,
    and `spread_by` to a left column that varies within each skewed value.
    """
    joined = left.alias("df1").join(right.alias("df2"), on, "left")
    if busy_key is None or is_broadcast(joined):
        return joined
    left, right = salt_skewed_keys(left, right, [busy_key], spread_by or busy_key)
    if isinstance(on, Column):
        on = on & (col(f"df1.{SALT}") == col(f"df2.{SALT}"))
    else:
        on = [on, SALT] if isinstance(on, str) else [*on, SALT]
    return left_join(left, right, on).drop(SALT, SLICED)


def _distinct_keys(df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Deduplicate join keys. Grouping them as a struct forces the separate shuffle that Spark's skew join needs."""
    return (
        df.select(struct(*map(named, join_keys)).alias("key"))
        .distinct()
        .select("key.*")
    )
