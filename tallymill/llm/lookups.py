"""Joins between a large table and a computed lookup table whose size is only known at runtime."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    col,
    lit,
    octet_length,
    struct,
    xxhash64,
    zeroifnull,
)

from tallymill.functions.columns import named
from tallymill.llm.rowwise import unique_column_name
from tallymill.operators.joins import join_using
from tallymill.workspace import checkpoint_with_metric

BROADCAST_SETTING = "spark.tallymill.llm.broadcastBytes"

_BROADCAST_BYTES = 16 << 20
_BYTES_PER_FIELD = 24


@dataclass(frozen=True)
class Lookup:
    """A checkpointed lookup table and its estimated size in bytes, which is 0 only if the table is empty."""

    table: DataFrame
    size: int

    @classmethod
    def of(cls, df: DataFrame) -> "Lookup":
        """Checkpoint `df` and estimate its size. Assumes string, binary, numeric array or other small-valued columns."""
        sizes = [
            octet_length(named(name))
            for name, dtype in df.dtypes
            if dtype in ("string", "binary")
        ]
        sizes += [
            array_size(named(name)).cast("long") * 8
            for name, dtype in df.dtypes
            if dtype.startswith("array")
        ]
        row_overhead = lit(_BYTES_PER_FIELD * len(df.columns)).cast("long")
        checkpointed, size_bytes = checkpoint_with_metric(
            df, F.sum(sum(map(zeroifnull, sizes), row_overhead))
        )
        return cls(checkpointed, size_bytes or 0)

    def renamed(self, *names: str) -> "Lookup":
        """Return a copy of this lookup with its columns renamed."""
        return Lookup(self.table.toDF(*names), self.size)

    def join(
        self, left: DataFrame, keys: Sequence[str], how: str, spread_by: str
    ) -> DataFrame:
        """Join `left` to this table, broadcasting it if it fits within `spark.tallymill.llm.broadcastBytes`.

        Otherwise use a shuffle join, salting the skewed keys of `left` by its `spread_by` column.
        """
        if self.size <= int(
            left.sparkSession.conf.get(BROADCAST_SETTING, str(_BROADCAST_BYTES))
        ):
            return left.join(broadcast(self.table), list(keys), how)
        return join_using(left, self.table, keys, how, spread_by=spread_by)


def document_key() -> Column:
    """Return a composite key of id and text hash, which distinguishes documents even with null or duplicate ids."""
    return struct(col("doc_id").alias("doc_id"), xxhash64("text").alias("text_hash"))


def filter_documents(docs: DataFrame, keys: Lookup, how: str) -> DataFrame:
    """Keep (`semi`) or drop (`anti`) the documents whose `document_key` is in a single-column lookup."""
    key_col = unique_column_name(docs, "key")
    return (
        keys.renamed(key_col)
        .join(
            docs.withColumn(key_col, document_key()), [key_col], how, spread_by=key_col
        )
        .drop(key_col)
    )
