import random
from collections import Counter
from datetime import date

import pytest

from tallymill.jobs.index import read_equivalent_sql
from tallymill.jobs.music import charts, listening, reports
from tallymill.jobs.sandbox import sandbox
from tallymill.sources.datasets import Dataset, read_days
from tests.sheets import parse_sheets, read_sheet_values
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    to_multiset,
    connect_duckdb,
    read_tree,
    write_tables,
    make_input_table,
    write_tree,
)


def test_approx_distinct_listeners_within_tolerance(spark, data_dir):
    exact_counts = (
        connect_duckdb(data_dir)
        .sql("""
        SELECT label_name, unnest([strftime(play_date, '%Y-%m'), 'all']) AS period, account_id
        FROM music_plays LEFT JOIN tracks USING (track_id) WHERE account_id IS NOT NULL
    """)
        .aggregate("label_name, period, count(*), count(DISTINCT account_id)")
        .fetchall()
    )
    estimates = {
        row[:3]: row.listeners
        for row in listening.approx_distinct_listeners(spark, data_dir).collect()
    }
    assert set(estimates) == {row[:3] for row in exact_counts}
    assert all(
        abs(estimates[row[:3]] - row[3]) <= max(3, 0.05 * row[3])
        for row in exact_counts
    )


def test_approx_quantiles_within_tolerance(spark, data_dir):
    lengths = dict(connect_duckdb(data_dir).sql("""
        SELECT genre, list(play_ms ORDER BY play_ms)
        FROM music_plays LEFT JOIN tracks USING (track_id) WHERE play_ms >= 0 GROUP BY genre
    """).fetchall())
    rows = listening.approx_play_length_quantiles(spark, data_dir).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        (genre, len(values)) for genre, values in lengths.items()
    )
    for genre, n, *estimates in rows:
        for q, estimate in zip((0.25, 0.5, 0.95), estimates):
            assert estimate in {
                value
                for rank, value in enumerate(lengths[genre], 1)
                if abs(rank - q * n) <= 0.01 * n + 1
            }


@pytest.fixture
def odd_music(spark, tmp_path):
    """Write tables with labels differing only by case, a duplicate play, an unknown track, a negative length and nulls."""
    tracks = [
        {
            "track_id": 1,
            "title": "=1+1",
            "label_name": "A/b",
            "genre": "folk",
            "released_on": date(1999, 12, 31),
        },
        {
            "track_id": 2,
            "title": " 007\r\n",
            "label_name": "a/b",
            "genre": "",
            "duration_ms": 0,
        },
        {"track_id": 3, "title": ""},
    ]
    plays = [
        (1, 7, 1, 100),
        (1, 7, 1, 100),
        (1, 7, 2, 300),
        (1, None, 2, 900),
        (2, 7, 1, -5),
        (99, 8, 1, 0),
    ]
    rows = [
        {
            "track_id": track_id,
            "account_id": account_id,
            "play_date": date(2024, month, 1),
            "play_ms": play_ms,
        }
        for track_id, account_id, month, play_ms in [*plays, (None, 9, 1, None)]
    ]
    return write_tables(spark, tmp_path, tracks=tracks, music_plays=rows)


def test_estimates_are_exact_on_small_edge_case_dataset(spark, odd_music):
    monthly = [
        ("A/b", "2024-01", 2, 1),
        ("A/b", "2024-02", 1, 1),
        ("a/b", "2024-01", 1, 1),
        (None, "2024-01", 2, 2),
    ]
    overall = [("A/b", "all", 3, 1), ("a/b", "all", 1, 1), (None, "all", 2, 2)]
    assert_rows_equal(
        listening.approx_distinct_listeners(spark, odd_music), monthly + overall
    )
    quantiles_df = listening.approx_play_length_quantiles(spark, odd_music)
    assert_rows_equal(quantiles_df, [("folk", 4, 100, 100, 900), (None, 1, 0, 0, 0)])


def test_chart_carries_scores_forward_and_resumes_from_last_run(spark, tmp_path):
    weeks = [date(2024, 1, day) for day in (5, 12, 19, 26)]
    plays = [(0, 1), (0, 1), (0, 2), (0, 3), (0, None), (2, 3), (3, 2)]
    plays_df = make_input_table(
        spark,
        "music_plays",
        [{"play_date": weeks[week], "track_id": track} for week, track in plays],
    )
    chart = Dataset(str(tmp_path), "run_date", charts.CHART_SCHEMA)
    charts.extend_chart(plays_df, chart, weeks[0], weeks[1], size=2)
    initial_files = read_tree(tmp_path)
    charts.extend_chart(plays_df, chart, weeks[0], weeks[3], size=2)
    assert initial_files.items() <= read_tree(tmp_path).items()
    expected_by_week = [
        [(1, 1, 2, 20, 1), (2, 2, 1, 10, 1)],
        [(1, 1, 0, 10, 2), (2, 2, 0, 5, 2)],
        [(3, 1, 1, 10, 1), (1, 2, 0, 5, 3)],
        [(2, 1, 1, 10, 1), (3, 2, 0, 5, 2)],
    ]
    assert_rows_equal(
        read_days(spark, chart),
        [(*row, week) for week, rows in zip(weeks, expected_by_week) for row in rows],
    )


def test_chart_matches_brute_force_scoring(spark, tmp_path):
    rng, chart_size = random.Random(3), 4
    weeks = [date(2024, 1, 5) + i * charts.WEEK for i in range(20)]
    plays_by_week = {
        week: rng.choices(range(60), k=rng.choice([0, 3, 40, 200])) for week in weeks
    }
    expected, scores, streaks = [], {}, {}
    for week, tracks in plays_by_week.items():
        counts = Counter(tracks)
        all_scores = {
            track: 10 * counts[track] + scores.get(track, 0) // 2 for track in range(60)
        }
        scores = dict(
            sorted(
                (item for item in all_scores.items() if item[1]),
                key=lambda item: -item[1],
            )[:chart_size]
        )
        streaks = {track: streaks.get(track, 0) + 1 for track in scores}
        expected += [
            (t, rank, counts[t], scores[t], streaks[t], week)
            for rank, t in enumerate(scores, start=1)
        ]
    rows = [
        {"play_date": week, "track_id": track}
        for week, tracks in plays_by_week.items()
        for track in tracks
    ]
    chart = Dataset(str(tmp_path), "run_date", charts.CHART_SCHEMA)
    charts.extend_chart(
        make_input_table(spark, "music_plays", rows),
        chart,
        weeks[0],
        weeks[-1],
        chart_size,
    )
    assert_rows_equal(read_days(spark, chart), expected)


def test_multi_pass_chart_matches_equivalent_sql(spark, data_dir, monkeypatch):
    monkeypatch.setattr(charts, "RUNS_PER_PASS", 8)
    assert_matches_sql(
        charts.carried_chart(spark, data_dir),
        read_equivalent_sql(charts.carried_chart),
        data_dir,
    )


def test_label_report_can_be_retried_after_second_stage_failure(
    spark, data_dir, tmp_path
):
    session = sandbox(spark, data_dir, *reports.TABLES)
    write_tree(tmp_path, {"date": "2024-05-24\n"})
    with pytest.raises(Exception, match="Not a directory|non-directory"):
        reports.run_label_report(
            session, tmp_path / "date", str(tmp_path / "date" / "labels.xlsx")
        )
    reports.run_label_report(session, tmp_path / "date", str(tmp_path / "labels.xlsx"))

    content = (tmp_path / "labels.xlsx").read_bytes()
    assert list(parse_sheets(content)) == ["US", "WW"]
    totals = (
        connect_duckdb(data_dir)
        .sql(read_equivalent_sql(reports.weekly_label_report))
        .aggregate("sheet, sum(total_plays)")
    )
    for sheet, expected_plays in totals.fetchall():
        cells = read_sheet_values(content, sheet)
        assert (
            cells[1]["A"].startswith("Plays and royalties")
            and cells[8]["D"] == "TOTAL_PLAYS"
        )
        assert (
            sum(row["D"] for row_no, row in cells.items() if row_no > 8)
            == expected_plays
        )
