import re

from hypothesis import given
from hypothesis import strategies as st

from tallymill.operators.replace import (
    Rules,
    replace_and_filter_changed,
    replace_many,
    iter_rule_chunks,
    count_rule_hits,
    with_replacements,
)
from tests.support import assert_rows_equal, evaluate_expression, get_query_plan

ALPHABET = "aAbéÉ.$\\(\n🎧"


def test_rule_lines_split_on_first_equals_sign():
    rules = Rules.parse(["a=1", "no rule", "b=x=y", "=empty", "a= 2", "A=", ""])
    assert rules.pairs == (("a", " 2"), ("b", "x=y"), ("A", ""))
    assert rules.rejected == ((2, "no rule"), (4, "=empty"), (7, ""))


def test_rules_apply_sequentially_as_literals(spark):
    rules = Rules.parse(["cat=dog", "DOG=fox", "a.b=$1\\E", "é=e", "straße=street"])
    texts = ["Cat dog concat", "a.b axb É", "STRASSE STRAßE e\u0301", "", None]
    expected = ["fox fox confox", "$1\\E axb e", "STRASSE street e\u0301", "", None]
    assert evaluate_expression(spark, replace_many("v", rules), texts) == expected


def test_handles_empty_and_large_rule_sets(spark):
    assert evaluate_expression(spark, replace_many("v", Rules(())), ["a"]) == ["a"]
    chained_rules = Rules.parse(f"<{n}>=<{n + 1}>" for n in range(1500))
    assert evaluate_expression(
        spark, replace_many("v", chained_rules), ["<0> <700>"]
    ) == ["<1500> <1500>"]


@given(
    st.dictionaries(
        st.text(ALPHABET, min_size=1, max_size=2),
        st.text(ALPHABET, max_size=3),
        min_size=3,
        max_size=6,
    ),
    st.lists(st.text(ALPHABET, max_size=15), min_size=20, max_size=30),
)
def test_replacements_and_hit_counts_match_python_reference(spark, replacements, texts):
    rules, expected_texts, expected_hits = Rules(tuple(replacements.items())), texts, []
    for rule_no, (old, new) in enumerate(rules.pairs, start=1):
        split_texts = [
            re.split(re.escape(old), text, flags=re.IGNORECASE)
            for text in expected_texts
        ]
        expected_hits.append(
            (
                rule_no,
                old,
                new,
                sum(len(parts) - 1 for parts in split_texts),
                sum(len(parts) > 1 for parts in split_texts),
            )
        )
        expected_texts = [new.join(parts) for parts in split_texts]
    assert evaluate_expression(spark, replace_many("v", rules), texts) == expected_texts
    assert_rows_equal(
        count_rule_hits(
            spark.createDataFrame([(text,) for text in texts], "t string"), "t", [rules]
        ),
        expected_hits,
    )


def test_count_rule_hits_reports_zero_for_empty_input(spark):
    assert_rows_equal(
        count_rule_hits(
            spark.createDataFrame([], "t string"), "t", [Rules.parse(["a=b"])]
        ),
        [(1, "a", "b", 0, 0)],
    )


def test_large_rule_table_is_chunked_and_applied_in_order(spark):
    lines = [
        "<0>=wrong",
        "no rule",
        "=",
        *(f"<{n}>=<{n + 1}>" for n in range(1, 10_002)),
        "<0>=<1>=",
    ]
    rules_df = spark.createDataFrame(
        list(enumerate(lines))[::-1], "line_no long, line string"
    )
    chunks = list(iter_rule_chunks(rules_df))
    assert chunks == list(Rules.parse(lines).chunks()) and len(chunks) == 3
    texts_df = spark.createDataFrame(
        [("<0>",), ("same",), (None,)], "t string"
    ).coalesce(1)
    assert_rows_equal(
        with_replacements(texts_df, "t", "new", chunks),
        [("<0>", "<10002>="), ("same", "same"), (None, None)],
    )
    assert_rows_equal(
        count_rule_hits(texts_df, "t", chunks).select("rule_no", "replacements"),
        [(n, 1) for n in range(1, 10_003)],
    )


def test_replace_and_filter_changed_compares_to_original_and_evaluates_rules_once(
    spark,
):
    texts_df = spark.createDataFrame([("a",), ("b",), (None,)], "t string")
    changed_df = replace_and_filter_changed(
        texts_df, "t", "new", Rules.parse(["a=x", "x=a", "b=c"]).chunks(1)
    )
    assert (
        len(re.findall(r"^\(\d+\) \w*Arrow", get_query_plan(changed_df), re.MULTILINE))
        == 1
    )
    assert_rows_equal(changed_df, [("b", "c")])
    assert_rows_equal(replace_and_filter_changed(texts_df, "t", "new", []), [])
