"""Weekly music charts."""

from datetime import date, timedelta
from itertools import dropwhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    array_union,
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count_distinct,
    date_add,
    date_sub,
    desc,
    element_at,
    get,
    lit,
    map_from_entries,
    posexplode,
    shiftright,
    sort_array,
    struct,
    transform,
    try_element_at,
)

from tallymill.jobs.music.plays import MIN_LISTEN_MS, report_week
from tallymill.jobs.tables import read_table
from tallymill.operators.ordering import rank_items, top_n_per_group
from tallymill.plans.backfill import run_dates, with_run_date
from tallymill.sources.datasets import Dataset, read_days, list_stored_days, write_days
from tallymill.workspace import checkpoint, work_folder

WEEK = timedelta(weeks=1)
CHART_SCHEMA = (
    "run_date date, track_id bigint, place int, plays bigint, score bigint, streak int"
)
POINTS_PER_PLAY = 10
RUNS_PER_PASS = 52

_CHART_ENTRIES_TYPE = (
    "array<struct<track_id: bigint, plays: bigint, score: bigint, streak: int>>"
)


def top_tracks_by_week(spark: SparkSession, data_dir: str, size: int = 5) -> DataFrame:
    """Return each label's top tracks by listens per report week, with each track's rank in the previous week."""
    group_cols = ["week_start", "label_name"]
    labels = (
        read_table(spark, data_dir, "tracks").select("track_id", "label_name").dropna()
    )
    weekly_counts = checkpoint(
        read_table(spark, data_dir, "music_plays")
        .filter(col("play_ms") >= MIN_LISTEN_MS)
        .groupBy(report_week(), "track_id")
        .agg(count_distinct("play_id").alias("plays"))
        .join(labels, "track_id")
    )
    top_tracks = checkpoint(
        top_n_per_group(
            weekly_counts, group_cols, [desc("plays"), asc("track_id")], size
        )
    )
    previous_week_keys = top_tracks.withColumn("week_start", date_sub("week_start", 7))
    previous_ranks = rank_items(
        previous_week_keys, weekly_counts, group_cols, "track_id", "plays"
    ).select(
        date_add("week_start", 7).alias("week_start"),
        "track_id",
        col("place").alias("previous_place"),
    )
    ranked_df = top_tracks.join(previous_ranks, ["week_start", "track_id"], "left")
    return ranked_df.select(*group_cols, "place", "track_id", "plays", "previous_place")


def carried_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the weekly charts from January 5 to May 24, 2024."""
    dataset = Dataset(work_folder(spark, "chart"), "run_date", CHART_SCHEMA)
    extend_chart(
        read_table(spark, data_dir, "music_plays"),
        dataset,
        date(2024, 1, 5),
        date(2024, 5, 24),
    )
    return read_days(spark, dataset).select(
        "run_date", "track_id", "place", "plays", "score", "streak"
    )


def extend_chart(
    plays: DataFrame, dataset: Dataset, start: date, end: date, size: int = 100
) -> None:
    """Backfill charts from the first missing week. A charted track carries half its score into the next week.

    Each run depends on the previous one, but a batch of up to a year of runs shares one scan of `plays` and one write.
    """
    spark = plays.sparkSession
    existing_dates = set(list_stored_days(spark, dataset))
    pending_dates = list(
        dropwhile(lambda day: day in existing_dates, run_dates(start, end, "weekly"))
    )
    for offset in range(0, len(pending_dates), RUNS_PER_PASS):
        dates = pending_dates[offset : offset + RUNS_PER_PASS]
        previous_chart = read_days(spark, dataset, [dates[0] - WEEK])
        write_days(
            _compute_charts_sequentially(
                _count_candidate_plays(plays, previous_chart, dates, size),
                previous_chart,
                dates,
                size,
            ),
            dataset,
            "overwrite",
        )


def _count_candidate_plays(
    plays: DataFrame, previous_chart: DataFrame, dates: list[date], size: int
) -> DataFrame:
    """Count plays per run for every track that could chart on one of `dates`.

    A track with no carried-over score ranks below all tracks with more plays, so it can only enter a chart if it is
    in that week's top `size` by plays. The number of candidates is therefore bounded regardless of catalog size.
    """
    valid_plays = plays.filter(col("track_id").isNotNull())
    counts = checkpoint(
        with_run_date(valid_plays, "play_date", dates, "weekly")
        .groupBy("run_date", "track_id")
        .count()
    )
    top_tracks = top_n_per_group(
        counts, ["run_date"], [desc("count"), asc("track_id")], size
    )
    candidate_ids = top_tracks.select("track_id").union(
        previous_chart.select("track_id")
    )
    return counts.join(broadcast(candidate_ids), "track_id", "semi").withColumnRenamed(
        "count", "plays"
    )


def _compute_charts_sequentially(
    candidates: DataFrame, previous_chart: DataFrame, dates: list[date], size: int
) -> DataFrame:
    """Compute each chart in order, starting from `previous_chart`. Both inputs are bounded by `size` and `dates`."""
    entry = struct("track_id", "plays", "score", "streak").alias("entry")
    entries_by_plays_desc = sort_array(collect_list(struct(-col("plays"), entry)))[
        "entry"
    ]
    combined_df = candidates.unionByName(previous_chart, allowMissingColumns=True)
    weekly_entries = combined_df.groupBy("run_date").agg(
        entries_by_plays_desc.alias("entries")
    )
    entries_by_date = weekly_entries.agg(
        map_from_entries(collect_list(struct("run_date", "entries"))).alias("weeks")
    )

    def get_entries(run_date: Column) -> Column:
        return coalesce(try_element_at("weeks", run_date), array()).cast(
            _CHART_ENTRIES_TYPE
        )

    def append_chart(acc: Column, run_date: Column) -> Column:
        return concat(
            acc,
            array(_rank_next_chart(get_entries(run_date), element_at(acc, -1), size)),
        )

    previous_run_date = lit(dates[0] - WEEK)
    charts = aggregate(
        lit(dates),
        array(get_entries(previous_run_date)).cast(f"array<{_CHART_ENTRIES_TYPE}>"),
        append_chart,
    )
    runs = entries_by_date.select(posexplode(charts).alias("run", "chart")).filter(
        col("run") > 0
    )
    ranked_df = runs.select("run", posexplode("chart").alias("index", "entry"))
    run_date = date_add(previous_run_date, col("run") * WEEK.days)
    return ranked_df.select(
        run_date.alias("run_date"), (col("index") + 1).alias("place"), "entry.*"
    )


def _rank_next_chart(week_entries: Column, previous_chart: Column, size: int) -> Column:
    """Score and rank the week's most played tracks together with the tracks on the previous chart."""

    def score_track(track_id: Column) -> Column:
        def get_metric(entries: Column, field_name: str) -> Column:
            index = array_position(entries["track_id"], track_id).cast("int") - 1
            return coalesce(get(entries, index)[field_name], lit(0))

        plays = get_metric(week_entries, "plays")
        score = plays * POINTS_PER_PLAY + shiftright(
            get_metric(previous_chart, "score"), 1
        )
        entry = struct(track_id, plays, score, get_metric(previous_chart, "streak") + 1)
        return struct((-score).alias("rank"), entry.alias("entry"))

    track_ids = array_union(
        F.slice(week_entries, 1, size)["track_id"], previous_chart["track_id"]
    )
    ranked_entries = sort_array(transform(track_ids, score_track))
    return F.slice(F.filter(ranked_entries, lambda x: x["rank"] < 0), 1, size)[
        "entry"
    ].cast(_CHART_ENTRIES_TYPE)
