"""Find the files that define, load and read each table.

Table names are extracted by regex from lowercased SQL after stripping labels, comments and string literals.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    concat,
    count_if,
    explode,
    flatten,
    lit,
    lower,
    map_from_arrays,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
)

from tallymill.jobs.codebase.definitions import extract_named_definitions
from tallymill.jobs.tables import read_for_parsing
from tallymill.plans.scripts import LABEL

USAGE_TYPES = ("defined_in", "loaded_in", "read_in")

_NOT_CODE = "|".join(
    [
        rf"(?m:^|(?<=;)){LABEL}",
        r"--[^\r\n]*+",
        r"(?s:/\*.*?\*/)",
        *(rf"{quote}(?:[^{quote}\\]++|\\.)*+{quote}" for quote in "'\""),
    ]
)
_NAME = r"([\w.]++)"
# Matches balanced parentheses and their contents, up to eight levels deep.
_NESTED_PARENS = reduce(
    lambda inner, _: rf"\((?:[^()]++|{inner})*+\)", range(7), r"\([^()]*+\)"
)
# Matches uses of FROM that do not introduce a table.
_NON_TABLE_FROM = (
    r"\bdistinct from\b"
    r"|\b(?:extract|trim|substring|substr|overlay) ?\((?:(?!\bfrom\b)[^()]|\([^()]*+\))*+from\b"
)
_CREATE = r"\bcreate (?:or replace )?(?:\w++ ){0,2}?(?:table|view) (?:if not exists )?+"

_DEFINED = _CREATE + _NAME
_LOADED = (
    r"(?:\binsert (?:into|overwrite) (?:table )?+(?!(?:local )?directory\b)|\bmerge into |\A ?(?:update|delete from) "
    rf"|{_CREATE}(?=.*\bas[ (]++(?:select|with)\b)){_NAME}"
)
_SOURCE = rf"(?!(?:values|lateral)\b){_NAME}(?! ?\()"
_READ = rf"(?:(?<!\bdelete )\bfrom|\bjoin|\bmerge into [\w. ]+? using) {_SOURCE}"
_CLAUSE_END = r"\b(?:where|by|having|window|limit|union|intersect|except|select|insert|set|lateral view)\b"
_FROM_CLAUSE = rf"\bfrom\b(?=((?:(?!{_CLAUSE_END})[^()]|{_NESTED_PARENS})*+))"
_CTE_NAME = rf"(?:\bwith (?:recursive )?+|\) ?, ?){_NAME} ?(?:\([^()]*+\) ?)?\bas ?\("


def extract_table_references(files: DataFrame) -> DataFrame:
    """Extract table references from the .sql files as (`path`, `table_name`, `use`) rows."""
    stripped_sql = regexp_replace(
        replace(regexp_replace("text", _NOT_CODE, " "), lit("`")), r"\s++", " "
    )
    normalized_sql = regexp_replace(lower(stripped_sql), _NON_TABLE_FROM, "$0_value")
    statements = files.filter(col("path").endswith(".sql")).select(
        "path", explode(split(normalized_sql, ";")).alias("sql")
    )

    def find_all(pattern: str, column: Column | str = "sql") -> Column:
        return regexp_extract_all(column, lit(pattern), 1)

    def find_comma_joined_tables(clause: Column) -> Column:
        return find_all(rf", ?{_SOURCE}", regexp_replace(clause, _NESTED_PARENS, "()"))

    sources = concat(
        find_all(_READ),
        flatten(transform(find_all(_FROM_CLAUSE), find_comma_joined_tables)),
    )
    tables = array(
        find_all(_DEFINED),
        find_all(_LOADED),
        array_except(sources, find_all(_CTE_NAME)),
    )
    usages = statements.select(
        "path",
        explode(map_from_arrays(lit(list(USAGE_TYPES)), tables)).alias("use", "tables"),
    )
    return usages.select("path", explode("tables").alias("table_name"), "use")


def table_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files that define, load and read each table, to identify unused or undefined tables."""
    files = read_for_parsing(spark, data_dir, "script_files")
    dump_definitions = extract_named_definitions(files).select(
        "path", lower("table_name"), lit("defined_in")
    )
    references = extract_table_references(files).union(dump_definitions).distinct()
    return references.groupBy("table_name").agg(
        *(count_if(col("use") == usage).alias(usage) for usage in USAGE_TYPES)
    )
