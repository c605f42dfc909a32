"""Case-insensitive literal replacements, each applied to the output of the previous rule.

Rules run as vectorized Arrow kernels. Chained `regexp_replace` calls give the same result, but decode and encode
every string once per rule and take about seven times as long. Long rule lists are applied in chunks, with a
checkpoint between them, so a task never holds more than one chunk.
"""

import re
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import batched

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, instr, max_by, split

from tallymill.functions.columns import ColumnOrName
from tallymill.operators.selection import union_all
from tallymill.session import create_local_dataframe
from tallymill.workspace import checkpoint

RULES_PER_CHUNK = 5_000


@dataclass(frozen=True)
class Rules:
    """Ordered (old, new) replacement pairs, plus any rejected input lines with their line numbers."""

    pairs: tuple[tuple[str, str], ...]
    rejected: tuple[tuple[int, str], ...] = ()

    @classmethod
    def parse(cls, lines: Iterable[str]) -> "Rules":
        """Split `old=new` lines at the first `=`. A duplicate `old` keeps its first position and last `new` value."""
        pairs, rejected = {}, []
        for line_no, line in enumerate(lines, start=1):
            old, separator, new = line.partition("=")
            if old and separator:
                pairs[old] = new
            else:
                rejected.append((line_no, line))
        return cls(tuple(pairs.items()), tuple(rejected))

    def chunks(self, size: int = RULES_PER_CHUNK) -> Iterator["Rules"]:
        """Split the rules into consecutive chunks."""
        return map(Rules, batched(self.pairs, size))

    def as_regexes(self) -> list[tuple[str, str]]:
        """Return each rule as a case-insensitive regex pattern and a replacement, with special characters escaped."""
        return [
            ("(?i)" + re.escape(old), new.replace("\\", "\\\\"))
            for old, new in self.pairs
        ]


def iter_rule_chunks(lines: DataFrame, size: int = RULES_PER_CHUNK) -> Iterator[Rules]:
    """Parse a DataFrame of `line_no` and `line` like `Rules.parse`, streaming the rules to the driver in chunks."""
    parts = split("line", "=", 2)
    grouped = lines.filter(instr("line", "=") > 1).groupBy(parts[0].alias("old"))
    rules = grouped.agg(
        max_by(parts[1], "line_no").alias("new"), F.min("line_no").alias("place")
    ).orderBy("place")
    return map(
        Rules, batched(((rule.old, rule.new) for rule in rules.toLocalIterator()), size)
    )


def replace_many(text: ColumnOrName, rules: Rules) -> Column:
    """Apply replacement rules to a string column, preserving nulls."""
    return arrow_udf(_make_replacer(rules), "string")(text)


def with_replacements(
    df: DataFrame, column: str, output_col: str, chunks: Iterable[Rules]
) -> DataFrame:
    """Apply all rule chunks to a string column and add the result as `output_col`."""
    df, last_chunk = _apply_all_but_last_chunk(df, column, output_col, chunks)
    return df.withColumn(output_col, replace_many(output_col, last_chunk))


def replace_and_filter_changed(
    df: DataFrame, column: str, output_col: str, chunks: Iterable[Rules]
) -> DataFrame:
    """Like `with_replacements`, but return only changed rows. A separate filter would evaluate the rules twice."""
    df, last_chunk = _apply_all_but_last_chunk(df, column, output_col, chunks)
    replace = _make_replacer(last_chunk)

    def filter_changed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            replaced = batch.set_column(
                batch.schema.get_field_index(output_col),
                output_col,
                replace(batch[output_col]),
            )
            yield replaced.filter(pc.not_equal(replaced[output_col], replaced[column]))

    return df.mapInArrow(filter_changed, df.schema)


def count_rule_hits(df: DataFrame, column: str, chunks: Iterable[Rules]) -> DataFrame:
    """Count the `replacements` each rule would make and the number of rows (`files`) it matches."""
    chunk_counts, first_rule_no = [], 1
    for input_df, rules in _iter_chunk_passes(df.select(column), column, chunks):
        chunk_counts.append(_count_chunk_hits(input_df, rules, first_rule_no))
        first_rule_no += len(rules.pairs)
    return union_all(*chunk_counts)


def _iter_chunk_passes(
    df: DataFrame, column: str, chunks: Iterable[Rules]
) -> Iterator[tuple[DataFrame, Rules]]:
    """Yield (DataFrame, chunk) pairs with all earlier chunks applied. Yields one empty chunk if there are none."""
    chunks = iter(chunks)
    rules = next(chunks, Rules(()))
    yield df, rules
    for next_rules in chunks:
        df = checkpoint(df.withColumn(column, replace_many(column, rules)))
        rules = next_rules
        yield df, rules


def _apply_all_but_last_chunk(
    df: DataFrame, column: str, output_col: str, chunks: Iterable[Rules]
) -> tuple[DataFrame, Rules]:
    return deque(
        _iter_chunk_passes(df.withColumn(output_col, col(column)), output_col, chunks),
        maxlen=1,
    ).pop()


def _make_replacer(rules: Rules) -> Callable[[pa.Array], pa.Array]:
    regexes = rules.as_regexes()

    def apply_rules(texts: pa.Array) -> pa.Array:
        for pattern, replacement in regexes:
            texts = pc.replace_substring_regex(texts, pattern, replacement)
        return texts

    return apply_rules


def _count_chunk_hits(df: DataFrame, rules: Rules, first_rule_no: int) -> DataFrame:
    regexes = rules.as_regexes()

    def count_batch_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch[0]
            for rule_no, (pattern, replacement) in enumerate(
                regexes, start=first_rule_no
            ):
                hits = pc.count_substring_regex(texts, pattern).drop_null().to_numpy()
                if hits.any():
                    yield pa.record_batch(
                        {
                            "number": [rule_no],
                            "hits": [hits.sum()],
                            "files": [(hits > 0).sum()],
                        }
                    )
                    texts = pc.replace_substring_regex(texts, pattern, replacement)

    counts = df.mapInArrow(count_batch_hits, "number bigint, hits bigint, files bigint")
    totals = counts.groupBy("number").agg(
        F.sum("hits").alias("replacements"), F.sum("files").alias("files")
    )
    rule_rows = [
        (rule_no, *pair)
        for rule_no, pair in enumerate(rules.pairs, start=first_rule_no)
    ]
    rules_df = create_local_dataframe(
        df.sparkSession, rule_rows, "rule_no int, old_text string, new_text string"
    )
    return (
        rules_df.join(totals, col("rule_no") == col("number"), "left")
        .drop("number")
        .fillna(0)
    )
