"""Tests for the physical plan optimizations that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql.functions import col, lit, when, xxhash64
from tallymill.jobs.clickstream import extracts, impressions
from tallymill.jobs.codebase import definitions
from tallymill.jobs.music import listening, reports
from tallymill.jobs.tickets import weekly
from tallymill.plans.scripts import read_script, run_sql
from tallymill.plans.views import register_views
from tests.support import AGGRESSIVE_SKEW_JOIN, NO_BROADCAST, get_query_plan, settings


@pytest.mark.parametrize(
    ("job", "pushed", "unread"),
    [
        (extracts.main_tab_clicks, "EqualTo(event_type,click)", "impressions"),
        (weekly.trend_by_month, "GreaterThanOrEqual(created_at,", "title"),
        (weekly.changed_since_last_week, "GreaterThanOrEqual(modified_at,", "title"),
        (listening.heavy_listeners, "GreaterThanOrEqual(play_ms,30000)", "royalty"),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, small_data_dir, job, pushed, unread
):
    plan = get_query_plan(job(spark, small_data_dir))
    assert pushed in plan and unread not in plan


@pytest.fixture
def with_a_hit(session):
    """Yield a session with skewed data, where one track accounts for half of all plays."""
    id_col = col("id")
    play_columns = {
        "track_id": when(id_col % 2 == 0, 0).otherwise(id_col % 997),
        "account_id": xxhash64(id_col),
        "storefront_id": id_col % 40,
        "play_date": lit("2024-03-01").cast("date"),
        "royalty": lit(1),
        **dict.fromkeys(["play_id", "device_id", "play_ms", "loaded_at"], id_col),
    }
    register_views(
        {
            "music_plays": session.range(40_000, numPartitions=8).withColumns(
                play_columns
            ),
            "tracks": session.range(997).selectExpr(
                "id AS track_id", "hex(id) AS genre", "bin(id) AS label_name"
            ),
            "storefronts": session.range(40).selectExpr(
                "id storefront_id", "hex(id) market", "bin(id) country_code"
            ),
        }
    )
    with settings(session, AGGRESSIVE_SKEW_JOIN):
        yield session


def get_final_plan(df):
    df.collect()
    return get_query_plan(df)


def test_label_plays_query_uses_skew_join(with_a_hit):
    plays_stmt = next(
        stmt
        for stmt in read_script(reports.SCRIPTS / "label_days.sql")
        if stmt.label == "plays"
    )
    assert "skew=true" in get_final_plan(
        run_sql(with_a_hit, plays_stmt.sql.split("\n", 1)[1], ["2024-03-01"] * 2)
    )


@pytest.mark.parametrize(
    ("job", "scans"),
    [(listening.heavy_listeners, 3), (definitions.drifting_columns, 1)],
)
def test_each_table_is_scanned_once(spark, small_data_dir, job, scans):
    with settings(spark, NO_BROADCAST):
        executed_plan = get_final_plan(job(spark, small_data_dir)).partition(
            "== Initial Plan =="
        )[0]
    assert executed_plan.count("Scan parquet") == scans


def test_listening_report_uses_skew_join_and_eliminates_unused_joins(with_a_hit):
    statements = read_script(reports.SCRIPTS / "listening_report.sql")
    _, genre_df, market_df = (
        run_sql(with_a_hit, stmt.sql, ["2024-03-01"]) for stmt in statements
    )
    assert "skew=true" in get_final_plan(genre_df)
    assert "genre" not in get_query_plan(market_df) and "market" not in get_query_plan(
        genre_df
    )
