import re
from random import Random

from xxhash import xxh64

from tallymill.llm.sketches import DEFAULT_WIDTH, compare_versions
from tests.llm.corpus import EDGE_CASE_TEXTS, with_clashing_columns
from tests.support import get_query_plan


def digests(text):
    lines = re.findall(r"[^\r\n]+", text or "")
    return {
        int.from_bytes(xxh64(line.encode(), 42).digest(), signed=True) for line in lines
    }


def make_numbered_paragraphs(numbers):
    return "\n".join(f"paragraph {number}" for number in numbers)


def versions(spark, pairs):
    return spark.createDataFrame(pairs, "old string, new string")


def collect_flattened_rows(diff_df):
    return diff_df.select("*", "new_difference.*").collect()


def assert_equals_set_difference(rows):
    for row in rows:
        old, new = digests(row.old), digests(row.new)
        assert (row.removed, row.added) == (sorted(old - new), sorted(new - old))
        assert row.likeness == (len(old & new) / len(old | new) if old | new else 1)
        assert (row.old_fingerprint == row.new_fingerprint) == (old == new)


def test_recovers_set_differences_of_varying_sizes(spark):
    rng = Random(1)
    texts = [
        make_numbered_paragraphs(rng.choices(range(size), k=size))
        for size in range(1, 120)
        for _ in "ab"
    ]
    rows = collect_flattened_rows(
        compare_versions(
            versions(spark, list(zip(texts[::2], texts[1::2]))), "old", "new"
        )
    )
    assert_equals_set_difference(rows)
    assert {row.width for row in rows} >= {DEFAULT_WIDTH, 4 * DEFAULT_WIDTH}


def test_sketch_width_scales_with_difference_size_not_text_length(spark):
    long_text = make_numbered_paragraphs(range(20_000))
    pairs = [
        (long_text, make_numbered_paragraphs(range(2, 20_001))),
        (long_text, make_numbered_paragraphs(range(10_000, 30_000))),
    ]
    small_diff, large_diff = collect_flattened_rows(
        compare_versions(versions(spark, pairs), "old", "new")
    )
    assert_equals_set_difference([small_diff, large_diff])
    assert small_diff.width == DEFAULT_WIDTH and large_diff.width > 20_000 / 3
    assert len(small_diff.old_fingerprint) < 3 * DEFAULT_WIDTH * 45


def test_handles_edge_case_rows(spark):
    texts = [*EDGE_CASE_TEXTS, "a\nb", "b\r\n\r\na\na\n"]
    pairs = [(old, new) for old in texts for new in texts] * 2
    df = with_clashing_columns(versions(spark, pairs), "sketch_0", "New_Difference")
    diff_df = compare_versions(df, "old", "new", width=1)
    assert diff_df.columns[: len(df.columns) - 1] == df.columns[:-1]
    rows = collect_flattened_rows(diff_df)
    assert len(rows) == len(pairs)
    assert_equals_set_difference(rows)
    assert compare_versions(df.limit(0), "old", "new").count() == 0
    assert not re.search("EvalPython|InArrow|Exchange", get_query_plan(diff_df))
