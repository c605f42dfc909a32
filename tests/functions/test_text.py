import re
import string

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit, struct

from tallymill.functions import text
from tests.support import evaluate_expression


def texts(alphabet: str):
    return st.lists(st.text(alphabet, max_size=9), min_size=40, max_size=60)


def test_strip_newlines_preserves_other_line_terminators(spark):
    assert evaluate_expression(
        spark, text.strip_newlines("v"), ["a\r\nb\n", "a\u2028\tb", None]
    ) == ["a\r b ", "a\u2028\tb", None]


def test_split_camel_case_examples(spark):
    cases = {
        "MossKnightII": "Moss Knight II",
        "VRMoss": "VRMoss",
        "Moss3D": "Moss D",
        "moss": "",
        None: None,
    }
    cases |= {
        "MossXL\n": "Moss XL",
        "MossXL\r": "Moss",
        "MossXL\n\n": "Moss",
        "ÉtéFort": "Fort",
    }
    assert evaluate_expression(spark, text.split_camel_case("v"), cases) == list(
        cases.values()
    )


@given(texts("ABab1é \n\r"))
def test_split_camel_case_matches_python_regex(spark, values):
    def reference_impl(value):
        matches = re.finditer("([A-Z]+)([a-z]*)", value)
        return " ".join(
            match[0]
            for match in matches
            if match[2] or value[match.end() :] in ("", "\n")
        )

    assert evaluate_expression(spark, text.split_camel_case("v"), values) == list(
        map(reference_impl, values)
    )


def test_zero_pad_does_not_truncate(spark):
    codes = ["7", "0012", "12345", "-5", "", "🎧", None]
    assert evaluate_expression(spark, text.zero_pad("v"), codes) == [
        "0007",
        "0012",
        "12345",
        "00-5",
        "0000",
        "000🎧",
        None,
    ]
    assert evaluate_expression(spark, text.zero_pad("v", 3), [7, 1234], "int") == [
        "007",
        "1234",
    ]


def test_unwrap_text_counts_code_points(spark):
    values = ["<P:Ann>", "🎧🎧🎧𝔃é>", "<P:>", "<P:", "<P", "", None]
    assert evaluate_expression(spark, text.unwrap_text("v", 3), values) == [
        "Ann",
        "𝔃é",
        "",
        "",
        "",
        "",
        "",
    ]


def test_concat_nonempty_preserves_duplicates(spark):
    actual = evaluate_expression(
        spark, text.concat_nonempty("v", lit("Bo")), ["Ann", "Bo", "", None]
    )
    assert actual == ["Ann,Bo", "Bo,Bo", "Bo", "Bo"]


@given(texts("a🎧\r\n\u2028"))
def test_split_lines_matches_python(spark, values):
    expected = [
        [line.decode() for line in value.encode().splitlines()] for value in values
    ]
    assert evaluate_expression(spark, text.split_lines("v"), values) == expected


@given(texts("é.x"))
def test_count_literal_and_split_literal_match_python(spark, values):
    actual = evaluate_expression(
        spark,
        struct(text.count_literal("v", "é.é"), text.split_literal("v", ".")),
        values,
    )
    assert list(map(tuple, actual)) == [
        (value.count("é.é"), value.split(".")) for value in values
    ]


def test_split_words_splits_only_on_ascii_whitespace(spark):
    assert evaluate_expression(
        spark, text.split_words("v"), [" a,\tb\r\nc\u00a0d ", ""]
    ) == [["a,", "b", "c\u00a0d"], []]


@given(texts("aBbZ1\n"))
def test_is_alphabetical_matches_python_sort_order(spark, values):
    def reference_impl(word):
        return (
            list(word) == sorted(word)
            if word and set(word) <= set(string.ascii_lowercase)
            else None
        )

    assert evaluate_expression(spark, text.is_alphabetical("v"), values) == [
        reference_impl(value.lower()) for value in values
    ]
