import json
from dataclasses import replace

import pytest
from pyspark.errors import AnalysisException

from tallymill.sources import datasets
from tallymill.sources.datasets import Dataset, Registry, day_range, read_days
from tallymill.sources.scratch import Scratch
from tests.support import assert_rows_equal, get_query_plan, read_tree

SCHEMA = "id int, note string, dt date"
JAN_1, JAN_2, JAN_3 = day_range("2024-01-01", "2024-01-03")
ROWS = [(1, "a", JAN_1), (2, "b", JAN_1), (3, "c", JAN_3)]


@pytest.fixture
def events(spark, tmp_path):
    dataset = Dataset(str(tmp_path / "events"), "dt")
    datasets.write_days(spark.createDataFrame(ROWS, SCHEMA), dataset)
    return dataset


def test_reversed_day_range_is_empty():
    assert day_range(JAN_3, JAN_1) == []


def test_load_skips_missing_partitions_and_deduplicates_dates(spark, events):
    loaded_df = Registry({"events": events}).load(
        spark, "events", [JAN_1, "2024-01-01", JAN_2]
    )
    assert_rows_equal(loaded_df, [(1, "a"), (2, "b")])
    assert all("dt=2024-01-01" in path for path in loaded_df.inputFiles())


@pytest.mark.parametrize("schema", [None, SCHEMA])
def test_load_returns_empty_dataframe_when_all_requested_partitions_are_missing(
    spark, events, schema
):
    loaded_df = Registry({"events": replace(events, schema=schema)}).load(
        spark, "events", [JAN_2]
    )
    assert loaded_df.columns == ["id", "note"] and loaded_df.count() == 0


def test_load_rejects_unknown_dataset(spark, events):
    with pytest.raises(KeyError, match="registered are events"):
        Registry({"events": events}).load(spark, "other")


def test_load_range_filters_before_projection_in_single_scan(spark, events):
    loaded_df = datasets.load_range(
        spark, events, [JAN_1, JAN_3, JAN_3], "id > 1", ["note"]
    )
    assert_rows_equal(loaded_df, [("b", "2024-01-01"), ("c", "2024-01-03")])
    assert "GreaterThan(id,1)" in get_query_plan(
        loaded_df
    ) and "Union" not in get_query_plan(loaded_df)
    assert datasets.load_range(spark, events, [JAN_1], append_day=False).columns == [
        "id",
        "note",
    ]


def test_load_range_raises_on_missing_partition(spark, events):
    with pytest.raises(FileNotFoundError, match="2024-01-02"):
        datasets.load_range(spark, events, [JAN_1, JAN_2])


def test_subfolder_restricts_read_to_subpartition(spark, tmp_path):
    spark.createDataFrame(ROWS, SCHEMA).write.parquet(
        str(tmp_path / "d"), partitionBy=["dt", "note"]
    )
    dataset = Dataset(str(tmp_path / "d"), "dt", subfolder="note=b")
    assert_rows_equal(read_days(spark, dataset).select("id", "dt"), [(2, JAN_1)])


def test_registry_file_and_inventory(spark, events, tmp_path):
    spark.range(6, numPartitions=2).write.parquet(str(tmp_path / "static"))
    entries = {
        "events": {"path": events.path, "date_column": "dt", "title": "Events"},
        "static": {"path": str(tmp_path / "static")},
    }
    (tmp_path / "registry.json").write_text(json.dumps(entries))
    registry = Registry.from_file(tmp_path / "registry.json")
    assert_rows_equal(
        registry.describe(spark).select("dataset", "title"),
        [("events", "Events"), ("static", "")],
    )
    assert_rows_equal(
        registry.inventory(spark),
        [("events", JAN_1, 2, 1), ("events", JAN_3, 1, 1), ("static", None, 6, 2)],
    )


def test_replace_days_clears_emptied_partitions_and_preserves_others(
    spark, events, tmp_path
):
    original_files = read_tree(tmp_path / "events/dt=2024-01-03")
    replacement_df = spark.createDataFrame(
        [(8, "x", JAN_2), (9, "outside", JAN_3)], SCHEMA
    )
    for _ in range(2):
        datasets.replace_days(replacement_df, events, [JAN_1, JAN_2])
        assert_rows_equal(read_days(spark, events), [(8, "x", JAN_2), (3, "c", JAN_3)])
    assert read_tree(tmp_path / "events/dt=2024-01-03") == original_files
    assert datasets.list_stored_days(spark, events) == [JAN_2, JAN_3]
    assert_rows_equal(
        Registry({"events": events}).inventory(spark).select("partition_date"),
        [(JAN_2,), (JAN_3,)],
    )


def test_replace_days_evaluates_input_once(spark, events):
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(batch.num_rows)
            yield batch

    datasets.replace_days(
        spark.createDataFrame(ROWS[:2], SCHEMA).mapInArrow(count_rows, SCHEMA),
        events,
        [JAN_1, JAN_3],
    )
    assert row_counter.value == 2
    assert_rows_equal(read_days(spark, events), ROWS[:2])


def newest(stored, arrivals):
    return stored.join(arrivals, "id", "anti").unionByName(arrivals)


def test_merge_moves_row_between_partitions(spark, events, tmp_path):
    original_files = read_tree(tmp_path / "events/dt=2024-01-01")
    datasets.merge_rows(
        spark.createDataFrame([(3, "moved", JAN_2)], SCHEMA), events, ["id"], newest
    )
    assert_rows_equal(read_days(spark, events), [*ROWS[:2], (3, "moved", JAN_2)])
    assert read_tree(tmp_path / "events/dt=2024-01-01") == original_files


def test_next_merge_recovers_from_interrupted_partition_swap(
    spark, events, monkeypatch
):
    def truncate_partition_and_fail(df, dataset, days):
        df.drop("dt").limit(0).write.parquet(dataset.folder(JAN_1), "overwrite")
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(datasets, "replace_days", truncate_partition_and_fail)
        datasets.merge_rows(
            spark.createDataFrame([(1, "first", JAN_1)], SCHEMA), events, ["id"], newest
        )
    datasets.merge_rows(
        spark.createDataFrame([(3, "second", JAN_3)], SCHEMA), events, ["id"], newest
    )
    assert_rows_equal(
        read_days(spark, events),
        [(1, "first", JAN_1), (2, "b", JAN_1), (3, "second", JAN_3)],
    )


def test_scratch_write_overwrites_unless_fail_if_exists(spark, tmp_path):
    scratch = Scratch.of_user(spark, str(tmp_path))
    scratch.write(spark.range(5), "t", fail_if_exists=True)
    scratch.write(spark.range(2), "t")
    with pytest.raises(AnalysisException, match="already exists"):
        scratch.write(spark.range(9), "t", fail_if_exists=True)
    assert_rows_equal(scratch.read(spark, "t"), [(0,), (1,)])


def test_scratch_write_can_overwrite_its_source_table(spark, tmp_path):
    scratch = Scratch(str(tmp_path / "my scratch"))
    scratch.write(spark.range(5), "t")
    scratch.write(scratch.read(spark, "t").filter("id > 2"), "t")
    assert_rows_equal(scratch.read(spark, "t"), [(3,), (4,)])


@pytest.mark.parametrize(
    "name", ["", ".", "..", "../t", "a/../..", "/t", "a/", "file:/t", "*", "{..,a}"]
)
def test_scratch_rejects_path_traversal_and_invalid_names(name):
    with pytest.raises(ValueError, match="inside the scratch root"):
        Scratch("/scratch").path(name)
