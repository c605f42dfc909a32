"""Test jobs against hand-computed results on small inputs with nulls, ties and boundary values."""

from datetime import UTC, date, datetime
from decimal import Decimal

import pytest

from tallymill.jobs.clickstream import (
    activity,
    attribution,
    delivery,
    preprocessing,
    visits,
)
from tallymill.jobs.music import history, listening, reports
from tallymill.jobs.tables import dataset_at
from tallymill.jobs.tickets import changes, weekly, workload
from tallymill.sources.datasets import Registry, day_range, read_days, write_days
from tests.support import assert_rows_equal, write_tables, make_input_table, write_tree

MONDAY = date(2024, 3, 11)
TUESDAY = date(2024, 3, 12)
CLOSE = datetime(2024, 4, 1)
JUST_BEFORE_CLOSE = datetime(2024, 3, 31, 23, 59, 59)


def ms(*datetime_parts):
    return int(datetime(*datetime_parts, tzinfo=UTC).timestamp()) * 1000


def rows(columns, *values):
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def pad_name(name, prefix_length=19):
    return f"{'<' * prefix_length}{name}>"


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: job(spark, write_tables(spark, tmp_path, **tables))


def test_tab_summary(run):
    events = rows(
        "event_id report_date tab account_id event_type impressions",
        *[(1, MONDAY, "games", 7, "click", ["a", None])] * 2,
        (2, MONDAY, "games", 7, "buy", None),
        (3, MONDAY, "games", None, "download", []),
        (4, MONDAY, None, None, "Click", ["a"]),
        (5, TUESDAY, "games", 8, None, None),
    )
    expected = [
        (MONDAY, "games", 3, 1, 2, 1, 2),
        (MONDAY, None, 1, 0, 1, 0, 0),
        (TUESDAY, "games", 1, 1, 0, 0, 0),
    ]
    assert_rows_equal(run(activity.tab_summary, store_events=events), expected)


def test_usage_bundle_histogram(run):
    store = [
        (1, "a"),
        (1, "a"),
        (1, "A"),
        (2, None),
        *((3, f"d{n}") for n in range(10)),
    ]
    music = [
        (1, "a"),
        (1, None),
        (3, "d10"),
        *((4, f"d{n}") for n in range(10)),
        (None, "x"),
    ]
    tables = {
        "store_events": rows("account_id device_id", *store),
        "music_plays": rows("account_id device_id", *music),
    }
    assert_rows_equal(
        run(activity.usage_bundle_histogram, **tables),
        [
            ("both", "2", 2, 1, 2, 2 / 13),
            ("both", "11+", 12, 1, 11, 11 / 13),
            ("store", "11+", 12, 1, 0, None),
            ("music", "10", 10, 1, 10, 1.0),
        ],
    )


DELIVERED_EVENTS = rows(
    "event_id report_date event_ms tz_offset_min",
    *[(1, MONDAY, ms(2024, 3, 11), None)] * 3,
    (2, MONDAY, ms(2024, 3, 11), 1),
    (3, MONDAY, ms(2024, 3, 8), 0),
    (4, MONDAY, ms(2024, 3, 8) - 1, 0),
    (5, MONDAY, ms(2024, 3, 11, 23), -60),
    (6, TUESDAY, None, 60),
    (7, TUESDAY, ms(2024, 3, 11, 12), 0),
)


def test_late_arrival_audit(run):
    expected = [(MONDAY, 1, 2, 1, 1, 0, 2), (TUESDAY, 0, 1, 0, 0, 1, 0)]
    assert_rows_equal(
        run(delivery.late_arrival_audit, store_events=DELIVERED_EVENTS), expected
    )


def test_preprocess_merges_late_events_into_their_partition_idempotently(
    spark, tmp_path
):
    tables = make_input_table(
        spark, "store_events", DELIVERED_EVENTS
    ), make_input_table(spark, "storefronts", [])
    target = preprocessing.Preprocessed.at(str(tmp_path))
    for day in (MONDAY, TUESDAY, MONDAY):
        preprocessing.preprocess(*tables, target, day, day)
    published = [
        (1, MONDAY),
        (7, MONDAY),
        (2, date(2024, 3, 10)),
        (3, date(2024, 3, 8)),
    ]
    assert_rows_equal(
        read_days(spark, target.published).select("event_id", "local_date"), published
    )
    quarantined = [(4, "too_late"), (5, "clock_ahead"), (6, "no_time")]
    assert_rows_equal(
        read_days(spark, target.set_aside).select("event_id", "status"), quarantined
    )


def test_local_hour_activity(run):
    events = rows(
        "event_id event_ms tz_offset_min account_id storefront_id",
        *[(1, ms(2024, 3, 11), 1, 7, 1)] * 2,
        (2, ms(2024, 3, 10, 23), None, None, 1),
        (3, ms(2024, 3, 10, 1, 30), -60, 7, 99),
        (4, -1, 0, 7, None),
        (5, None, 0, 7, 1),
    )
    actual = run(
        activity.local_hour_activity,
        store_events=events,
        storefronts=rows("storefront_id market", (1, "N")),
    )
    assert_rows_equal(
        actual, [("N", 7, 23, 2, 1), (None, 7, 2, 1, 1), (None, 3, 23, 1, 1)]
    )


def test_same_day_visits_handles_boundary_and_extreme_timestamps(run):
    noon = ms(2024, 3, 11, 12)
    night = ms(2024, 3, 11, 23, 59)
    far_future = 2**62
    timestamps = [
        noon,
        noon + 1_800_000,
        noon + 3_600_001,
        night,
        night + 60_000,
        -5,
        far_future,
    ]
    events = rows(
        "event_id account_id event_ms",
        *((n, 7, ts) for n, ts in enumerate(timestamps)),
        (9, None, noon),
    )
    assert_rows_equal(
        run(visits.same_day_visits, store_events=events).select(
            "start_ms", "events", "visit_date"
        ),
        [
            (noon, 2, MONDAY),
            (noon + 3_600_001, 1, MONDAY),
            (-5, 1, date(1969, 12, 31)),
            (far_future, 1, date.max),
        ],
    )


def test_search_attribution(run):
    events = rows(
        "event_id account_id device_id event_ms event_type search_term",
        (1, 7, "a", 1_000, "search", "loses the tie"),
        *[(2, 7, "a", 1_000, "search", "")] * 2,
        (3, 7, "a", 1_000, "download", None),
        *[(4, 7, "a", 1_801_000, "buy", None)] * 2,
        (5, 7, "a", 1_801_001, "buy", None),
        (6, 7, "a ", 2_000, "buy", None),
        (7, 8, "a", -9, "search", None),
        (8, 8, "a", -10, "buy", None),
        (9, 8, "a", 5, "download", "ignored"),
        (10, None, "a", 1, "search", "signed out"),
    )
    expected = [("loses the tie", 1, 0, 0, 0), ("", 1, 1, 1, 1), (None, 1, 1, 1, 0)]
    assert_rows_equal(
        run(attribution.search_attribution, store_events=events), expected
    )


def test_turnaround_by_owner(run):
    def jan(day):
        return datetime(2024, 1, day, 23 - day)

    tickets = rows(
        "id modified_at state created_at owner priority",
        (1, jan(2), "Closed", jan(1), pad_name("Al"), 1),
        *[(2, jan(3), "VERIFY", jan(1), pad_name("Al"), 1)] * 2,
        (3, jan(4), "closed", jan(1), pad_name("Al"), 1),
        (4, jan(11), "Verify", jan(1), pad_name("Al"), 1),
        (4, jan(11), "Build", jan(1), pad_name("Al"), 1),
        (5, jan(2), "Closed", jan(1), pad_name("Al"), 1),
        (5, jan(3), "Closed ", jan(1), pad_name("Al"), 1),
        (6, jan(1), "Closed", jan(3), "short", None),
    )
    assert_rows_equal(
        run(workload.turnaround_by_owner, tickets=tickets),
        [("Al", 1, 4, 4.0, 2.5), ("", None, 1, -2.0, -2.0)],
    )


def test_ticket_history_within_and_across_days(run):
    t1, t2, t3, t4, t5 = (
        datetime(2024, 1, day, hour)
        for day, hour in [(1, 8), (1, 9), (2, 0), (5, 8), (5, 9)]
    )
    tickets = rows(
        "id modified_at state owner resolved_by event",
        (1, t1, "Build", None, None, pad_name("ops", 38)),
        (1, t2, "Closed", pad_name("Al"), pad_name("Al"), None),
        (1, t2, "Closed", None, None, None),
        (1, t3, "CLOSED", pad_name("Al"), pad_name("Al"), "short"),
        *[(1, t4, "Build", None, pad_name("Bo"), None)] * 2,
        (1, t5, "build", "", pad_name("Bo"), None),
        (2, t5, "Verify", None, None, None),
    )
    assert_rows_equal(
        run(changes.ticket_history, tickets=tickets),
        [
            (1, t1, t2, "build", False, "ops", ""),
            (1, t2, t4, "closed", False, "", "Al,Al"),
            (1, t4, None, "build", True, "", "Bo"),
            (2, t5, None, "verify", False, "", ""),
        ],
    )


def test_ticket_report_does_not_truncate_unwrapped_names(spark):
    tickets = make_input_table(
        spark,
        "tickets",
        rows("owner resolved_by event", ("Al", "Bo", "ops"), (None, "Bo", None)),
    )
    report = weekly.report_rows(tickets, weekly.Team(wrapped_names=False))
    assert_rows_equal(
        report.select("Assignee", "Event"), [("Al,Bo", "ops"), ("Bo", "")]
    )


def test_heavy_listeners(run):
    plays_by_account = {1: [1, 2, 3], 2: [4, 4, 4], 3: [5, 6], 4: [7, 8], 5: [9]}
    plays = [
        (play, account, 30_000)
        for account in plays_by_account
        for play in plays_by_account[account]
    ]
    actual = run(
        listening.heavy_listeners,
        music_plays=rows(
            "play_id account_id play_ms",
            *plays,
            (10, 3, 29_999),
            (11, 6, None),
            (12, None, 40_000),
        ),
        accounts=rows(
            "account_id storefront_id", (1, 1), (2, 1), (3, 1), (4, 2), (5, 2), (6, 1)
        ),
        storefronts=rows("storefront_id market", (1, "N"), (2, None)),
    )
    assert_rows_equal(actual, [(1, "N", 3, 2.0)])


def test_label_days(run):
    start, end = date(2024, 1, 5), date(2024, 5, 23)
    plays = rows(
        "play_date account_id storefront_id track_id royalty",
        *[(start, 7, 1, 1, Decimal("0.5"))] * 2,
        (start, None, 2, 1, None),
        (end, 7, 99, 99, None),
        (date(2024, 1, 4), 7, 1, 1, Decimal(1)),
        (date(2024, 5, 24), 7, 1, 1, Decimal(1)),
    )
    actual = run(
        reports.label_days,
        music_plays=plays,
        tracks=rows("track_id label_name", (1, "A")),
        storefronts=rows("storefront_id country_code", (1, "US"), (2, "us")),
    )
    assert_rows_equal(
        actual,
        [
            ("WW", start, "A", 3, 1, 1),
            ("US", start, "A", 2, 1, 1),
            ("WW", end, None, 1, 1, None),
        ],
    )


PLAY_VERSIONS = rows(
    "play_id play_date track_id royalty loaded_at",
    (1, MONDAY, 1, Decimal(1), JUST_BEFORE_CLOSE),
    (1, MONDAY, 1, Decimal(2), JUST_BEFORE_CLOSE),
    (2, MONDAY, 1, Decimal(4), JUST_BEFORE_CLOSE),
    (2, MONDAY, 1, None, CLOSE),
    *[(3, MONDAY, 1, Decimal(8), CLOSE)] * 2,
    (4, date(2024, 2, 29), 99, Decimal(16), JUST_BEFORE_CLOSE),
    (4, date(2024, 2, 29), 99, Decimal(16), CLOSE),
    (5, CLOSE.date(), 1, Decimal(32), CLOSE),
)


@pytest.mark.parametrize("runs", [7, 8])
def test_backfill_lookback_reads_partitions_before_start_date(
    spark, tmp_path, monkeypatch, runs
):
    days = day_range("2024-03-01", "2024-03-20")
    plays = dataset_at(str(tmp_path / "plays"), "music_plays")
    write_days(
        make_input_table(
            spark, "music_plays", rows("play_date play_ms", *((day, 1) for day in days))
        ),
        plays,
    )
    script = (history.SCRIPTS / "daily_storefront_totals.sql").read_text()
    lookback_script = script.replace(
        "play_date = {0}", "play_date BETWEEN date_sub({0}, 6) AND {0} AND play_ms = 1"
    )
    write_tree(
        tmp_path,
        {
            "daily_storefront_totals.sql": lookback_script,
            "period": f"{days[9]}\n{days[8 + runs]}",
        },
    )
    monkeypatch.setattr(history, "SCRIPTS", tmp_path)
    totals = history.rebuild_totals(
        spark, Registry({"music_plays": plays}), "daily", tmp_path / "period"
    )
    assert_rows_equal(
        totals.select("run_date", "plays"), [(day, 7) for day in days[9 : 9 + runs]]
    )
