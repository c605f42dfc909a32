import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallymill.operators.search import (
    BlockMarkers,
    extract_blocks,
    grep_lines,
    count_markers,
)
from tests.support import assert_rows_equal

BRACKETS = BlockMarkers("[", "]")


def files(spark, texts):
    return spark.createDataFrame(
        [(str(i), text) for i, text in enumerate(texts)], "path string, text string"
    )


def test_grep_numbers_lines_with_mixed_line_endings(spark):
    files_df = files(spark, ["tbl_a\r\ntbl_old\rTBL_b\n\n tbl tbl \n", "", "none"])
    assert_rows_equal(
        grep_lines(files_df, "tbl", "_old"), [("0", 1, "tbl_a"), ("0", 5, " tbl tbl ")]
    )
    assert grep_lines(files_df, "tbl").count() == 3


def test_missing_marker_does_not_affect_later_blocks(spark):
    blocks_df = extract_blocks(
        files(spark, ["][a key[b key] key][c][d key"]), BRACKETS, "key"
    )
    assert_rows_equal(blocks_df, [("0", 2, "[b key")])


@given(st.lists(st.text("[]k\n", max_size=12), min_size=30, max_size=40))
def test_blocks_and_marker_counts_match_regex_reference(spark, texts):
    expected_blocks = [
        (str(i), text.count("[", 0, match.end()), match[0])
        for i, text in enumerate(texts)
        for match in re.finditer(r"\[[^\[\]]*(?=\])", text)
    ]
    expected_counts = [
        (
            str(i),
            markers.count("["),
            markers.count("]"),
            markers.count("[]"),
            not markers.replace("[]", ""),
        )
        for i, markers in enumerate(re.sub("[k\n]", "", text) for text in texts)
        if markers
    ]
    assert_rows_equal(extract_blocks(files(spark, texts), BRACKETS), expected_blocks)
    assert_rows_equal(count_markers(files(spark, texts), BRACKETS), expected_counts)


@pytest.mark.parametrize(
    ("start", "end"), [("", "]"), ("[", ""), ("TABLE", "END TABLE")]
)
def test_rejects_empty_or_ambiguous_markers(start, end):
    with pytest.raises(ValueError, match="marker"):
        BlockMarkers(start, end)
