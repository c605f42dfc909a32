import random
from itertools import groupby

import pytest

from tallymill.operators import intervals
from tests.support import assert_rows_equal

SCHEMA = "k int, owner string, pos int, start_time string, end_time string"
GROUPS = range(120)


def format_time(minute):
    return f"{minute // 60:02}:{minute % 60:02}"


@pytest.fixture(scope="module")
def slots():
    """Generate slots on a 15-minute grid so that many are adjacent or identical. Some are empty or reversed."""
    rng = random.Random(7)
    starts = [
        (key, rng.randrange(0, 1440, 15)) for key in GROUPS for _ in range(key % 40)
    ]
    durations = [-15, 0, 15, 29, 30, 31, 60, 240]
    return [
        (
            key,
            rng.choice("abc"),
            start,
            max(0, min(1440, start + rng.choice(durations))),
        )
        for key, start in starts
    ]


@pytest.fixture(scope="module")
def table(spark, slots):
    invalid_rows = [
        (key, "z", 0, *times)
        for key in GROUPS
        for times in [("9:00", "17:00"), ("10:00", None)]
    ]
    return spark.createDataFrame(
        [
            (k, owner, 0, format_time(start), format_time(end))
            for k, owner, start, end in slots
        ]
        + invalid_rows,
        SCHEMA,
    )


def get_busy_minutes(slots, key):
    return {
        minute for k, _, start, end in slots if k == key for minute in range(start, end)
    }


def runs(minutes):
    for _, run in groupby(
        enumerate(sorted(minutes)), key=lambda pair: pair[1] - pair[0]
    ):
        run_minutes = [minute for _, minute in run]
        yield run_minutes[0], run_minutes[-1] + 1


def test_find_common_free_slots_matches_brute_force(table, slots):
    expected = []
    for key in GROUPS:
        if busy := get_busy_minutes(slots, key):
            expected += [
                (key, format_time(start), format_time(end), end - start)
                for start, end in runs(set(range(min(busy), max(busy))) - busy)
            ]
    assert_rows_equal(intervals.find_common_free_slots(table, "k"), expected)


def test_merge_busy_slots_matches_brute_force(table, slots):
    expected = []
    for key in GROUPS:
        for run_start, run_end in runs(get_busy_minutes(slots, key)):
            owners = [
                owner
                for k, owner, start, end in slots
                if k == key and run_start <= start < end <= run_end
            ]
            expected.append(
                (
                    key,
                    format_time(run_start),
                    format_time(run_end),
                    len(owners),
                    len(set(owners)),
                )
            )
    assert_rows_equal(intervals.merge_busy_slots(table, "k"), expected)


def test_find_first_free_slot_matches_brute_force(table, slots):
    expected = []
    for key in GROUPS:
        busy = get_busy_minutes(slots, key)
        free_slots = [
            (format_time(m), format_time(m + 30))
            for m in range(540, 751)
            if busy.isdisjoint(range(m, m + 30))
        ]
        expected.append((key, *(free_slots[0] if free_slots else (None, None))))
    assert any(start is None for _, start, _ in expected)
    assert_rows_equal(
        intervals.find_first_free_slot(table, "k", 30, "09:00", "13:00"), expected
    )


def test_pairwise_earliest_compares_times_lexicographically(spark):
    rows = [
        (1, "a", 0, "9:00", "09:30"),
        (1, "b", 0, "10:00", "11:00"),
        (1, "a", 1, None, None),
        (1, "b", 1, "10:15", None),
        (1, "a", 2, "13:00", "14:00"),
        (1, "B", 2, "01:00", "02:00"),
    ]
    earliest_df = intervals.pairwise_earliest(
        spark.createDataFrame(rows, SCHEMA), "k", "a", "b"
    )
    assert_rows_equal(earliest_df, [(1, 0, "10:00", "09:30"), (1, 1, "10:15", None)])
