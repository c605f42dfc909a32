from datetime import date, datetime, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit, struct

from tallymill.functions import dates
from tests.support import evaluate_expression

EXTREMES = [-(2**63), -1001, -1000, -1, 0, 999, 2**63 - 1]


def test_floor_div_is_exact_for_boundary_values(spark):
    assert evaluate_expression(
        spark, dates.floor_div("v", 1000), EXTREMES, "bigint"
    ) == [n // 1000 for n in EXTREMES]


@given(
    st.lists(st.integers(-62 * 10**12, 253 * 10**12), min_size=30, max_size=40),
    st.integers(-840, 840),
)
def test_local_time_matches_python(spark, epoch_millis, offset):
    time_parts = struct(
        dates.epoch_to_local("v", offset_minutes=lit(offset)),
        dates.epoch_to_local("v", dates.DATE_TIME_FORMAT, lit(offset)),
        dates.local_weekday("v", lit(offset)),
        dates.local_hour("v", lit(offset)),
    )
    local_times = [
        datetime(1970, 1, 1) + timedelta(seconds=ms // 1000 - offset * 60)
        for ms in epoch_millis
    ]
    expected = [
        (str(dt.date()), str(dt), dt.isoweekday(), dt.hour) for dt in local_times
    ]
    assert (
        list(map(tuple, evaluate_expression(spark, time_parts, epoch_millis, "bigint")))
        == expected
    )


@pytest.mark.parametrize("offset", [None, "NA", "null column"])
def test_missing_offset_defaults_to_utc(spark, offset):
    offset = lit(None).cast("int") if offset == "null column" else offset
    formatted = dates.epoch_to_local("v", dates.DATE_TIME_FORMAT, offset)
    assert evaluate_expression(spark, formatted, [-1, None, 2**63 - 1], "bigint") == [
        "1969-12-31 23:59:59",
        None,
        None,
    ]


def test_custom_pattern_ignores_session_dst_gap(spark):
    formatted = dates.epoch_to_local("v", 'EEE, d MMM "HH:mm" ')
    assert evaluate_expression(spark, formatted, [1710037800000, None], "bigint") == [
        'Sun, 10 Mar "02:30" ',
        None,
    ]


def test_parse_iso_date_accepts_only_strict_iso_dates(spark):
    invalid = [
        "2023-02-29",
        "2024-2-9",
        " 2024-02-09",
        "2024-02-09\n",
        "2024-02-09T00",
        "0000-01-01",
        "",
        None,
    ]
    assert (
        evaluate_expression(spark, dates.parse_iso_date("v"), ["2024-02-29", *invalid])
        == [date(2024, 2, 29)] + [None] * 8
    )


def test_week_start_is_on_or_before_input_date(spark):
    days = [date(2024, 5, 23), date(2024, 5, 24), date(2024, 5, 25)]
    assert evaluate_expression(
        spark, dates.week_start("v", "Friday"), days, "date"
    ) == [date(2024, 5, 17), days[1], days[1]]


def test_valid_times_round_trip_and_invalid_times_are_null(spark):
    valid = ["00:00", "09:05", "23:59", "24:00"]
    invalid = ["24:01", "9:00", "12:60", "tbd", "10:00\n", "", None]
    assert (
        evaluate_expression(
            spark, dates.format_clock_time(dates.minute_of_day("v")), valid + invalid
        )
        == valid + [None] * 7
    )
