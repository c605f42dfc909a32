"""Read text files listed in a manifest, a UTF-8 text file with one path per line."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, regexp_replace

from tallymill import storage
from tallymill.sources.files import read_files


def read_manifest(
    spark: SparkSession, manifest_path: str, root: str, exact: bool = False
) -> DataFrame:
    """Return each distinct `path` in a manifest, relative to `root`, with its `times_listed` count.

    `a/b`, `./a//b` and `<root>/a/b` normalize to the same path, and empty lines are skipped. With `exact`, every
    line is used verbatim, and only the first of those forms resolves to the file.
    """
    entries_df = spark.read.text(manifest_path).select(col("value").alias("path"))
    if not exact:
        entries_df = entries_df.filter(col("path") != "").withColumn(
            "path", _to_relative_path(spark, col("path"), root)
        )
    return entries_df.groupBy("path").agg(count("*").alias("times_listed"))


def read_listed_files(
    spark: SparkSession, manifest_path: str, root: str, exact: bool = False
) -> DataFrame:
    """Return the manifest's entries with each file's full `text`, which is null for missing files.

    Only the listed files are opened; `root` is not traversed, and nothing outside it is read.
    """
    files_df = read_files(read_manifest(spark, manifest_path, root, exact), root)
    return files_df.select(
        "path", "times_listed", col("content").cast("string").alias("text")
    )


def _to_relative_path(spark: SparkSession, path: Column, root: str) -> Column:
    """Remove empty and `.` path segments, then strip the root prefix in either path or URI form."""
    uri = storage.qualify(spark, root)
    redundant_segments = r"/(?:\.?/)++"
    root_prefixes = (
        re.escape(re.sub(redundant_segments, "/", f"{prefix}/"))
        for prefix in (uri, storage.resolve(uri)[1], ".")
    )
    return regexp_replace(
        regexp_replace(path, redundant_segments, "/"),
        rf"\A(?:{'|'.join(root_prefixes)})",
        "",
    )
