"""Search and rewrite the files listed in a manifest.

Manifest paths may contain `./`, repeated slashes or the root prefix, unless `exact` is set.
"""

import logging
import re
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    array_size,
    coalesce,
    col,
    length,
    lit,
    regexp_count,
    transform,
    when,
    zeroifnull,
)

from tallymill import storage
from tallymill.functions.text import split_lines
from tallymill.jobs.findings import report_findings
from tallymill.jobs.tables import read_for_parsing, read_table
from tallymill.operators.replace import (
    Rules,
    replace_and_filter_changed,
    iter_rule_chunks,
    count_rule_hits,
    with_replacements,
)
from tallymill.operators.search import grep_lines, split_numbered_lines
from tallymill.sources.files import list_files, read_files, write_files
from tallymill.sources.manifests import read_listed_files, read_manifest
from tallymill.workspace import materialize

log = logging.getLogger(__name__)


def audit_manifest_files(
    spark: SparkSession, manifest: str, root: str, exact: bool = False
) -> DataFrame:
    """Report how often each manifest path is listed, whether the file exists, and its size statistics."""
    line_lengths = transform(split_lines("text"), length)
    files = read_listed_files(spark, manifest, root, exact).withColumn(
        "widths", line_lengths
    )
    file_exists = col("text").isNotNull()
    return files.select(
        "path",
        "times_listed",
        file_exists.alias("found"),
        length("text").cast("bigint").alias("characters"),
        array_size("widths").cast("bigint").alias("lines"),
        when(file_exists, coalesce(array_max("widths"), lit(0)))
        .cast("bigint")
        .alias("longest_line"),
    )


def reconcile(
    spark: SparkSession, manifest: str, root: str, search_text: str
) -> DataFrame:
    """Reconcile a manifest against `root` before a bulk rename, marking each path `listed`, `unlisted` or `missing`.

    `mentions` counts the occurrences of `search_text` in each file, ignoring case for ASCII letters only.
    """
    text = col("content").cast("string")
    match_count = (
        regexp_count(text, lit(f"(?i){re.escape(search_text)}"))
        .cast("bigint")
        .alias("mentions")
    )
    files = read_files(list_files(spark, root), root).select("path", match_count)
    status = (
        when(col("mentions").isNull(), "missing")
        .when(col("times_listed").isNull(), "unlisted")
        .otherwise("listed")
    )
    paths = read_manifest(spark, manifest, root).join(files, "path", "full")
    return paths.select(
        "path",
        status.alias("status"),
        zeroifnull("times_listed").alias("times_listed"),
        "mentions",
    )


def search_files(
    spark: SparkSession,
    manifest: str,
    root: str,
    search_text: str,
    exclude_text: str | None = None,
    exact: bool = False,
) -> DataFrame:
    """Return lines in the manifest's files that contain `search_text` but not `exclude_text`."""
    has_match = col("text").contains(search_text)
    files = read_listed_files(spark, manifest, root, exact)
    matched_or_missing_df = materialize(
        files.filter(has_match | col("text").isNull()), "matches"
    )
    _report_missing(matched_or_missing_df, "text")
    return grep_lines(matched_or_missing_df, search_text, exclude_text)


def rewrite_files(
    spark: SparkSession,
    rule_file: storage.SettingsFile,
    manifest: str,
    root: str,
    output_dir: str,
    exact: bool = False,
) -> DataFrame:
    """Apply replacement rules to the manifest's files and write them to `output_dir`, preserving relative paths.

    Source files are not modified. Returns each file's `path`, `new_text` and `changed` flag.
    """
    if storage.overlap(spark, output_dir, root) and storage.list_child_names(
        spark, output_dir
    ):
        raise ValueError(
            f"writing to {output_dir} could overwrite originals; choose a new or separate folder"
        )
    rules = Rules.parse(storage.read_settings_lines(rule_file))
    for line_no, line in rules.rejected:
        log.warning("line %d of the rule file is no rule: %r", line_no, line)
    files = with_replacements(
        read_listed_files(spark, manifest, root, exact),
        "text",
        "new_text",
        rules.chunks(),
    )
    is_changed = (col("new_text") != col("text")).alias("changed")
    results = materialize(files.select("path", "new_text", is_changed), "rewritten")
    _report_missing(results, "changed")
    rewritten_df = results.filter(col("changed").isNotNull())
    write_files(rewritten_df.withColumnRenamed("new_text", "content"), output_dir)
    return rewritten_df


def rule_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the rules on the manifest's files, counting matches and matching files for each rule."""
    return count_rule_hits(
        _read_manifest_scripts(spark, data_dir),
        "text",
        _read_rule_chunks(spark, data_dir),
    )


def changed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line the rules would change in the manifest's files, before and after, for manual review."""
    lines = split_numbered_lines(_read_manifest_scripts(spark, data_dir))
    return replace_and_filter_changed(
        lines, "line", "new_line", _read_rule_chunks(spark, data_dir)
    )


def rewritten_scripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply `replace_rules` to every file in `script_files`, including files not listed in the manifest."""
    files = read_for_parsing(spark, data_dir, "script_files")
    return with_replacements(
        files, "text", "new_text", _read_rule_chunks(spark, data_dir)
    ).drop("text")


def _read_rule_chunks(spark: SparkSession, data_dir: str) -> Iterator[Rules]:
    return iter_rule_chunks(read_table(spark, data_dir, "replace_rules"))


def _read_manifest_scripts(spark: SparkSession, data_dir: str) -> DataFrame:
    manifest_paths = (
        read_table(spark, data_dir, "file_manifest").select("path").distinct()
    )
    return read_for_parsing(spark, data_dir, "script_files").join(
        manifest_paths, "path", "semi"
    )


def _report_missing(files: DataFrame, null_check_col: str) -> None:
    report_findings(
        files.filter(col(null_check_col).isNull()).select("path"),
        "listed paths have no file",
    )
