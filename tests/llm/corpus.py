"""Helpers for building small test corpora. All texts are synthetic, generated from random syllables."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallymill.llm.lookups import BROADCAST_SETTING
from tests.support import NO_BROADCAST, settings

SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "two words",
    "…!?",
    "İSTANBUL ΟΔΟΣ 東京 🙂\x00\x1c\u00a0end",
]
# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = [
    "row",
    "KEY",
    "key_",
    "words",
    "fingerprint",
    "count",
    "bucket",
    "rank",
    "label",
    "_salt",
    "a.b",
]


def generate_text(seed: object, num_words: int) -> str:
    rng = Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(2)


def with_clashing_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    return df.select(
        "*",
        *(lit("mine").alias(name) for name in (*INTERNAL_COLUMN_NAMES, *extra_names))
    )


@contextmanager
def without_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Disable broadcast joins so that every lookup uses the code path for large tables."""
    spark.conf.set(BROADCAST_SETTING, "-1")
    try:
        with settings(spark, NO_BROADCAST):
            yield
    finally:
        spark.conf.unset(BROADCAST_SETTING)
