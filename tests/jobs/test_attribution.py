"""Search attribution tests for non-skewed and skewed devices. All events are synthetic."""

import re

import pytest

from tallymill.jobs.clickstream import attribution
from tallymill.workspace import checkpoint
from tests.support import assert_rows_equal, write_tables

COLUMNS = [
    "event_id",
    "account_id",
    "device_id",
    "event_ms",
    "event_type",
    "search_term",
]
EARLIEST, LATEST = -(2**63), 2**63 - 1

# Each case pairs input events with expected rows of (term, searches, converted searches, downloads, buys).
CASES = {
    "no events": ([], []),
    "null keys and terms": (
        [
            (1, None, "a", 1, "search", "no account"),
            (2, 7, None, 1, "search", "no device"),
            (3, 7, "a", None, "search", "no time"),
            (4, 7, "a", 1, "search", None),
            (5, 7, "a", 2, None, "no type"),
            (6, 7, "a", 2, "Search", "other type"),
            (7, 7, "a", 3, "buy", "ignored"),
            (8, 7, "", 1, "search", ""),
            (9, 7, "", 3, "download", None),
        ],
        [(None, 1, 1, 0, 1), ("", 1, 1, 1, 0)],
    ),
    "copies and ties": (
        [
            (1, 7, "a", 5, "download", None),
            (2, 7, "a", 5, "download", None),
            (3, 7, "a", 5, "search", "moss"),
            (4, 7, "a", 5, "search", "fern"),
            (None, 7, "a", 5, "search", "reed"),
        ]
        * 3,
        [("moss", 1, 0, 0, 0), ("fern", 1, 1, 2, 0), ("reed", 1, 0, 0, 0)],
    ),
    "one id on different rows": (
        [
            (1, 7, "a", 5, "search", "fern"),
            (1, 7, "a", 5, "search", "moss"),
            (2, 7, "a", 6, "buy", None),
            (2, 7, "a", 6, "buy", ""),
            (2, 7, "a", 6, "download", None),
            (1, 8, "b", 5, "search", "moss"),
            (2, 8, "b", 6, "buy", None),
        ],
        [("fern", 1, 0, 0, 0), ("moss", 2, 1, 1, 3)],
    ),
    "ends of the window": (
        [
            (1, 7, "a", -2, "buy", None),
            (2, 7, "a", -1, "search", "moss"),
            (3, 7, "a", 1_799_999, "download", None),
            (4, 7, "a", 1_800_000, "buy", None),
        ],
        [("moss", 1, 1, 1, 0)],
    ),
    "ends of time": (
        [
            (1, 7, "a", EARLIEST, "search", "moss"),
            (2, 7, "a", LATEST - 1, "buy", None),
            (3, 7, "a", LATEST, "search", "fern"),
            (4, 7, "a", LATEST, "download", None),
        ],
        [("moss", 1, 0, 0, 0), ("fern", 1, 1, 1, 0)],
    ),
}
# Purchases that match no search in CASES but make their device a skewed key.
SAME_TIMESTAMP_EVENTS = [(100 + i, 7, "a", 10**12, "buy", None) for i in range(5_000)]


@pytest.fixture
def attribute(spark, tmp_path):
    def run_attribution(events):
        rows = [dict(zip(COLUMNS, event, strict=True)) for event in events]
        return attribution.search_attribution(
            spark, write_tables(spark, tmp_path, store_events=rows)
        )

    return run_attribution


@pytest.mark.parametrize("crowd", [[], SAME_TIMESTAMP_EVENTS], ids=["ordinary", "busy"])
@pytest.mark.parametrize("case", CASES)
def test_attribution_edge_cases_with_and_without_skew(attribute, case, crowd):
    events, expected = CASES[case]
    assert_rows_equal(attribute(events + crowd), expected)


def test_non_skewed_devices_are_shuffled_and_sorted_once(
    attribute, monkeypatch, capsys
):
    captured_dfs = []

    def checkpoint_spy(df):
        captured_dfs.append(df)
        return checkpoint(df)

    def get_executed_plan(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    monkeypatch.setattr(attribution, "checkpoint", checkpoint_spy)
    captured_dfs.append(
        attribute([(1, 7, "a", 1, "search", "moss"), (2, 7, "a", 2, "buy", None)])
    )
    plan = "".join(map(get_executed_plan, captured_dfs))
    assert len(re.findall(r"hashpartitioning\(.*device_id", plan)) == 1
    assert plan.count("Sort [") == 1


def test_skewed_device_bypasses_per_device_sort(attribute, monkeypatch):
    captured_event_ids = []
    original_credit_by_device = attribution._credit_by_device

    def credit_by_device_spy(events, window_ms):
        captured_event_ids.extend(row.event_id for row in events.collect())
        return original_credit_by_device(events, window_ms)

    monkeypatch.setattr(attribution, "_credit_by_device", credit_by_device_spy)
    searches = [
        (1, 7, "a", 10**12, "search", "moss"),
        (2, 7, "b", 10**12, "search", "moss"),
    ]
    assert_rows_equal(
        attribute(searches + SAME_TIMESTAMP_EVENTS),
        [("moss", 2, 1, 0, len(SAME_TIMESTAMP_EVENTS))],
    )
    assert captured_event_ids == [2]
