"""String cleaning functions and word predicates."""

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    coalesce,
    concat_ws,
    greatest,
    left,
    length,
    lit,
    lower,
    lpad,
    nullif,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    split,
    translate,
    when,
)

from tallymill.functions.columns import ColumnOrName, as_column

# Matches a run of uppercase letters followed by lowercase letters or the end of the string.
_CAMEL_WORD = r"(?<![A-Z])[A-Z]++(?:[a-z]++|(?=\n?\z))"
_LETTERS_IN_ORDER = (
    r"\A" + "".join(f"{letter}*+" for letter in string.ascii_lowercase) + r"\z"
)


def strip_newlines(text: ColumnOrName) -> Column:
    """Replace each line feed with a space, preserving carriage returns."""
    return replace(text, lit("\n"), lit(" "))


def split_camel_case(text: ColumnOrName) -> Column:
    """Turn `MossKnightII` into `Moss Knight II`. Whatever is not part of a capitalised word is dropped."""
    return array_join(regexp_extract_all(text, lit(_CAMEL_WORD), 0), " ")


def zero_pad(code: ColumnOrName, width: int = 4) -> Column:
    """Left-pad a code with zeros. Unlike `lpad`, this never truncates longer values."""
    code = as_column(code).cast("string")
    return lpad(code, greatest(lit(width), length(code)), "0")


def unwrap_text(text: ColumnOrName, prefix_length: int) -> Column:
    """Strip a fixed-length prefix and the last character. Return an empty string if the input is null or too short."""
    inner = F.substring(text, prefix_length + 1, length(text) - prefix_length - 1)
    return coalesce(inner, lit(""))


def concat_nonempty(*texts: ColumnOrName, separator: str = ",") -> Column:
    """Concatenate strings with a separator, skipping null and empty values."""
    return concat_ws(separator, *(nullif(text, lit("")) for text in texts))


def lower_ascii(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def safe_name(value: ColumnOrName) -> Column:
    """Build a safe filename from a value: a slug plus a hash to avoid collisions, including case-insensitive ones."""
    text = as_column(value).cast("string")
    slug = btrim(left(regexp_replace(text, "[^A-Za-z0-9]+", "-"), lit(48)), lit("-"))
    digest = coalesce(left(sha2(text, 256), lit(32)), lit("null"))
    return concat_nonempty(slug, digest, separator="-")


def split_literal(text: ColumnOrName, separator: str) -> Column:
    """Split on a literal separator rather than a regex."""
    return split(text, re.escape(separator))


def count_literal(text: ColumnOrName, substring: str) -> Column:
    """Count non-overlapping occurrences of a literal substring."""
    removed_bytes = octet_length(text) - octet_length(replace(text, lit(substring)))
    return (removed_bytes / len(substring.encode())).cast("bigint")


def split_lines(text: ColumnOrName) -> Column:
    """Split on LF, CRLF or CR. A trailing newline adds no extra line, and an empty string yields an empty array."""
    text = as_column(text)
    normalized = replace(replace(text, lit("\r\n"), lit("\n")), lit("\r"), lit("\n"))
    has_trailing_newline = text.endswith("\n") | text.endswith("\r")
    body = left(normalized, length(normalized) - has_trailing_newline.cast("int"))
    return when(text == "", array()).otherwise(split(body, "\n"))


def split_words(text: ColumnOrName) -> Column:
    """Split on spaces, tabs and line breaks, dropping empty tokens. Punctuation stays attached to its word."""
    return regexp_extract_all(text, lit(r"[^ \t\r\n]+"), 0)


def is_ascii_word(word: ColumnOrName) -> Column:
    """Check whether the lowercased word contains only the letters a to z."""
    return lower(word).rlike(r"\A[a-z]++\z")


def is_alphabetical(word: ColumnOrName) -> Column:
    """Check whether a word's letters are in alphabetical order. Return null unless it passes `is_ascii_word`."""
    return when(is_ascii_word(word), lower(word).rlike(_LETTERS_IN_ORDER))
