from datetime import date, timedelta

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, count, count_distinct

from tallymill.operators import timeline
from tests.support import assert_rows_equal


def day(offset):
    return None if offset is None else date(2024, 2, 25) + timedelta(days=offset)


def test_expand_days_includes_endpoints_and_skips_invalid_ranges(spark):
    rows = [
        (1, day(3), day(5)),
        (2, day(1), day(1)),
        (3, day(2), day(1)),
        (4, None, day(1)),
        (5, day(1), None),
    ]
    days_df = timeline.expand_days(
        spark.createDataFrame(rows, "k int, a date, b date"), "a", "b", "d"
    ).select("k", "d")
    assert_rows_equal(
        days_df, [(1, day(3)), (1, date(2024, 2, 29)), (1, day(5)), (2, day(1))]
    )


def test_expand_days_covers_full_date_range_without_gaps(spark):
    full_range_df = spark.sql("SELECT DATE '0001-01-01' AS a, DATE '9999-12-31' AS b")
    counts = (
        timeline.expand_days(full_range_df, "a", "b", "d")
        .agg(count("d"), count_distinct("d"))
        .first()
    )
    assert tuple(counts) == (date.max.toordinal(),) * 2


def test_find_missing_days_reports_leading_interior_and_trailing_gaps(spark):
    rows = (
        [(1, day(n)) for n in (1, 1, 4)]
        + [(2, day(n)) for n in range(7)]
        + [(None, day(0)), (9, day(6))]
    )
    observed_df = spark.createDataFrame(rows, "id bigint, d date")
    expected_keys_df = spark.range(1, 4)
    assert_rows_equal(
        timeline.find_missing_days(observed_df, expected_keys_df, "id", "d"),
        [
            (1, day(0), day(0), 1),
            (1, day(2), day(3), 2),
            (1, day(5), day(6), 2),
            (3, day(0), day(6), 7),
        ],
    )
    assert_rows_equal(
        timeline.find_missing_days(observed_df.limit(0), expected_keys_df, "id", "d"),
        [],
    )


optional_day = st.none() | st.integers(-4, 12)


@given(
    st.lists(
        st.tuples(st.integers(0, 9), optional_day, optional_day),
        min_size=25,
        max_size=40,
    )
)
def test_count_open_per_day_matches_brute_force(spark, intervals):
    intervals_df = spark.createDataFrame(
        [(k, day(start), day(end)) for k, start, end in intervals],
        "k int, a date, b date",
    )
    expected = [
        (
            key,
            day(n),
            sum(
                k == key
                and start is not None
                and start <= n
                and (end is None or n < end)
                for k, start, end in intervals
            ),
        )
        for key in {interval[0] for interval in intervals}
        for n in range(8)
    ]
    assert_rows_equal(
        timeline.count_open_per_day(intervals_df, "k", "a", "b", day(0), day(7)),
        expected,
    )


@given(
    st.lists(
        st.tuples(st.integers(0, 3), st.integers(-90, 90)), min_size=40, max_size=70
    )
)
def test_sessionize_matches_python_reference(spark, events):
    events = [*events, (4, -(2**63)), (4, 2**63 - 1), (5, 0), (5, 10), (5, 21)]
    expected = []
    for key, event_time in sorted(events):
        if not expected or expected[-1][0] != key or event_time - expected[-1][2] > 10:
            expected.append([key, event_time, event_time, 0])
        expected[-1][2:] = event_time, expected[-1][3] + (event_time % 2 == 0)
    events_df = spark.createDataFrame(
        [*events, (None, 1), (1, None)], "k int, t bigint"
    )
    assert_rows_equal(
        timeline.sessionize(events_df, "k", "t", 10, {"even": col("t") % 2 == 0}),
        expected,
    )
