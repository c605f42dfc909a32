"""URL allowlist and blocklist matching using hashed lookup expressions.

An expression is a host suffix followed by a path prefix, such as `example.org/fr/`. Each URL is expanded into its
expressions, which are equi-joined to the rules on a 32-bit prefix of their SHA-256. Candidate matches are then
verified against the full digest. The cost per URL therefore scales with rule depth rather than rule count.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    conv,
    explode,
    least,
    left,
    length,
    lit,
    regexp_extract,
    replace,
    sequence,
    sha2,
    struct,
    substring,
    transform,
    when,
)

from tallymill.functions.columns import named
from tallymill.functions.text import lower_ascii
from tallymill.llm.arrays import let
from tallymill.llm.lookups import Lookup
from tallymill.llm.rowwise import exclude_names

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "host string, path string, verdict string"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    url_col: str = "url",
    default: str = ALLOW,
    prefix_digits: int = 8,
) -> DataFrame:
    """Add the URL's `host` and `path`, the best matching `rule` and its `verdict` to each row.

    The host extends from the first `://` to `/`, `?`, `#` or the end, with A-Z lowercased. The path extends from
    there to `?`, `#` or the end. Both are empty if the URL is null or has no `://`.

    A rule (`host`, `path`, `verdict`) matches its host and all subdomains if its path is a prefix of the URL's path.
    The longest match takes precedence; ties go to the longer host, then to block. If no rule matches, `rule` is null
    and the verdict is `default`. A null rule path is treated as empty; rules missing a host or verdict are ignored.
    `prefix_digits` is the length of the join key in hex digits and does not affect the result.

    Duplicate rows are preserved and empty input yields empty output. The four output columns replace any existing
    columns with the same names.
    """
    if not 1 <= prefix_digits <= 15:
        raise ValueError("a hash prefix has 1 to 15 hex digits")
    url = coalesce(named(url_col), lit(""))
    parsed = pages.select(
        struct(
            *map(
                named, exclude_names(pages.columns, ["host", "path", "rule", "verdict"])
            )
        ).alias("row"),
        lower_ascii(regexp_extract(url, _HOST_AND_PATH, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
    )
    matches = Lookup.of(
        _match_rules(parsed.select("host", "path"), rules, prefix_digits)
    )
    classified = matches.join(parsed, ["host", "path"], "left", spread_by="path")
    return classified.select(
        "row.*",
        "host",
        "path",
        "rule",
        coalesce("verdict", lit(default)).alias("verdict"),
    )


def _match_rules(urls: DataFrame, rules: DataFrame, prefix_digits: int) -> DataFrame:
    """Return the highest-precedence `rule` and `verdict` for each distinct host and path that matches a rule."""
    index = Lookup.of(_build_rule_index(rules, prefix_digits))
    max_labels, max_slashes = index.table.agg(F.max("labels"), F.max("slashes")).first()
    expressions = (
        urls.withColumn("suffix", explode(_host_suffixes(col("host"), max_labels or 1)))
        .withColumn("folder", explode(_path_prefixes(col("path"), max_slashes or 0)))
        .withColumn("prefix", _hash_prefix(concat("suffix", "folder"), prefix_digits))
    )
    candidates = index.join(expressions, ["prefix"], "inner", spread_by="path")
    full_expression = concat("suffix", left("path", "path_length"))
    matches = candidates.filter(sha2(full_expression, 256) == col("digest"))
    precedence = struct(
        length("rule"), length("suffix"), col("verdict") == BLOCK, "rule", "verdict"
    )
    best_matches = matches.groupBy("host", "path").agg(
        F.max(precedence).alias("winner")
    )
    return best_matches.select("host", "path", "winner.rule", "winner.verdict")


def _build_rule_index(rules: DataFrame, prefix_digits: int) -> DataFrame:
    """Index each rule by its host and its path up to the last slash, matching how URLs are expanded."""
    host = lower_ascii(col("host"))
    path = coalesce("path", lit(""))
    rule = concat(host, path)
    return (
        rules.filter((host != "") & col("verdict").isNotNull())
        .select(
            _hash_prefix(
                concat(host, _path_prefix(path, _count_occurrences(path, "/"))),
                prefix_digits,
            ).alias("prefix"),
            sha2(rule, 256).alias("digest"),
            length(path).alias("path_length"),
            (_count_occurrences(host, ".") + 1).alias("labels"),
            _count_occurrences(path, "/").alias("slashes"),
            rule.alias("rule"),
            "verdict",
        )
        .distinct()
    )


def _host_suffixes(host: Column, max_labels: int) -> Column:
    """Return the host suffixes with 1 to `max_labels` labels. Longer suffixes cannot match any rule."""
    label_counts = sequence(
        lit(1), least(_count_occurrences(host, ".") + 1, lit(max_labels))
    )
    return let(
        host,
        lambda hostname: transform(
            label_counts, lambda count: _substring_index(hostname, ".", -count)
        ),
    )


def _path_prefixes(path: Column, max_slashes: int) -> Column:
    """Return the empty prefix and each path prefix ending at one of the first `max_slashes` slashes."""
    depths = sequence(lit(0), least(_count_occurrences(path, "/"), lit(max_slashes)))
    return let(
        path,
        lambda full_path: transform(
            depths, lambda depth: _path_prefix(full_path, depth)
        ),
    )


def _path_prefix(path: Column, depth: Column) -> Column:
    return when(
        depth > 0, concat(_substring_index(path, "/", depth), lit("/"))
    ).otherwise("")


def _substring_index(text: Column, separator: str, count: Column) -> Column:
    return call_function("substring_index", text, lit(separator), count)


def _count_occurrences(text: Column, character: str) -> Column:
    return length(text) - length(replace(text, lit(character)))


def _hash_prefix(expression: Column, digits: int) -> Column:
    return conv(substring(sha2(expression, 256), 1, digits), 16, 10).cast("long")
