import pytest

from tallymill.operators.histogram import bucket_shares, histogram
from tests.support import assert_rows_equal


def numbers(spark, values, data_type="int"):
    return spark.createDataFrame([(value,) for value in values], f"n {data_type}")


def test_returns_sorted_buckets_with_share_of_total(spark):
    result = histogram(
        numbers(spark, [0, 1, 1, 2, 5, 7, None]), "n", "sum", (1, 3), keep_sort_key=True
    )
    assert result.columns == ["histogram", "histogram_sort", "sum(n)", "%"]
    assert list(map(tuple, result.collect())) == [
        ("1", 1, 2, "0.125"),
        ("2", 2, 2, "0.125"),
        ("4+", 5, 12, "0.750"),
    ]


def test_drops_sort_key_and_sorts_numerically_by_default(spark):
    result = histogram(numbers(spark, [11, 10, 2]), "n")
    assert result.columns == ["histogram", "count(n)", "%"]
    assert [row.histogram for row in result.collect()] == ["2", "10", "11+"]


def test_fractional_and_extreme_values_go_to_overflow_bucket(spark):
    df = numbers(spark, [1.0, 1.5, 1e300, float("nan"), None], "double")
    assert_rows_equal(histogram(df, "n", with_share=False), [("1", 1), ("11+", 3)])


def test_avg_and_min_shares_are_relative_to_global_aggregate(spark):
    shares = bucket_shares(numbers(spark, [1, 1, 1, 13]), "n", ["avg", "min"]).drop(
        "histogram_sort"
    )
    assert_rows_equal(
        shares,
        [
            ("avg", "1", 1, "0.250"),
            ("avg", "11+", 13, "3.250"),
            ("min", "1", 1, "1.000"),
            ("min", "11+", 13, "13.000"),
        ],
    )


@pytest.mark.parametrize(
    ("values", "shares"),
    [
        ([1, -1], [None, None]),
        ([None], [None]),
        ([], []),
        ([1, 15], ["0.062", "0.938"]),
        ([5] * 400 + [-1999], ["2,000.000", "-1,999.000"]),
    ],
)
def test_share_edge_cases(spark, values, shares):
    assert [
        row["%"] for row in histogram(numbers(spark, values), "n", "sum").collect()
    ] == shares
