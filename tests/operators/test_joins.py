import pytest
from pyspark.sql.functions import col, get, lit, spark_partition_id, when

from tallymill.operators.joins import join_using, left_join
from tallymill.operators.skew import SALT, find_skewed_keys
from tests.support import (
    AGGRESSIVE_SKEW_JOIN,
    NO_BROADCAST,
    assert_rows_equal,
    get_query_plan,
    count_rows_per_partition,
    settings,
)

ROWS = 30_000
NO_BROADCAST_NO_AQE = {**NO_BROADCAST, "spark.sql.adaptive.enabled": "false"}


@pytest.fixture(scope="module")
def people(spark):
    rows = [(1, "Ann", "eng"), (2, "Bo", "eng"), (3, "Cy", "ops"), (4, "Di", None)]
    return spark.createDataFrame(rows, "id int, name string, dept string")


@pytest.fixture(scope="module")
def depts(spark):
    return spark.createDataFrame(
        [("eng", "north"), ("hr", "south"), (None, "east")], "dept string, site string"
    )


@pytest.fixture(scope="module")
def skewed(spark):
    """Build a DataFrame with four skewed keys: 7 (matched), 8 (exact duplicate rows), 900 (unmatched) and null."""
    bucket = col("id") % 10
    key = (
        when(bucket < 3, 7)
        .when(bucket < 5, 8)
        .when(bucket < 6, 900)
        .when(bucket < 8, None)
        .otherwise(col("id") % 503)
    )
    return spark.range(ROWS, numPartitions=16).select(
        key.alias("k"), when(key != 8, col("id")).alias("id")
    )


@pytest.fixture(scope="module")
def lookup(spark):
    rows = [(k, f"v{k}") for k in range(4, 600, 2)] + [
        (7, "a"),
        (7, "b"),
        (None, "none"),
    ]
    return spark.createDataFrame(rows, "k int, v string")


@pytest.mark.parametrize(
    ("how", "rows"),
    [
        ("inner", 2),
        ("cross", 2),
        ("LEFT", 4),
        ("right_outer", 4),
        ("outer", 6),
        ("semi", 2),
        ("LeftAnti", 2),
    ],
)
def test_join_types_and_null_keys(people, depts, how, rows):
    assert join_using(people, depts, "dept", how).count() == rows


def test_rejects_unknown_join_type_and_empty_join_keys(people, depts):
    with pytest.raises(ValueError, match="unknown join type"):
        join_using(people, depts, "dept", "sideways")
    with pytest.raises(ValueError, match="at least one key"):
        join_using(people, depts, [])


@pytest.mark.parametrize("spread_by", [None, "id"])
def test_selects_columns_by_table_alias(people, depts, spread_by):
    joined_df = join_using(
        people, depts, ["dept"], select=["t1.id", "t2.site"], spread_by=spread_by
    )
    assert (SALT in get_query_plan(joined_df)) == bool(spread_by)
    assert_rows_equal(joined_df, [(1, "north"), (2, "north")])


def test_salt_bucket_count_scales_with_key_frequency(skewed):
    salt_buckets = dict(find_skewed_keys(skewed, col("k")).collect())
    assert (
        set(salt_buckets) == {7, 8, 900, None}
        and salt_buckets[7] > salt_buckets[900] > 1
    )
    assert find_skewed_keys(skewed.limit(0), col("k")).collect() == []


def test_right_join_splits_all_100_skewed_keys(spark):
    events_df = spark.range(1_000_000).withColumn("k", col("id") % 100)
    keys_df = spark.range(101).toDF("k")
    with settings(
        spark, {**NO_BROADCAST_NO_AQE, "spark.sql.shuffle.partitions": "200"}
    ):
        joined_df = join_using(events_df, keys_df, "k", "right", spread_by="id")
        counts_pdf = (
            joined_df.groupBy("k", spark_partition_id().alias("task"))
            .count()
            .toPandas()
        )
    assert counts_pdf["count"].sum() == 1_000_001
    assert (counts_pdf.groupby("k").size()[:100] >= 4).all()
    assert counts_pdf.groupby("task")["count"].sum().max() < 3.5 * 1_000_000 / 200


@pytest.mark.parametrize(
    ("kind", "values"), [("string", ["7", "07", "8"]), ("double", [7.0, 8.5, 9.0])]
)
def test_salting_respects_join_key_type_coercion(spark, lookup, kind, values):
    events_df = spark.range(9000).withColumn(
        "k", get(lit(values), (col("id") % 3).cast("int")).cast(kind)
    )
    with settings(spark, NO_BROADCAST):
        salted_df = join_using(
            events_df, lookup, "k", "full", ["id", "v"], spread_by="id"
        )
        assert_rows_equal(
            salted_df, events_df.join(lookup, "k", "full").select("id", "v")
        )


@pytest.mark.parametrize("how", ["inner", "left", "right", "full", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, lookup, how):
    with settings(spark, NO_BROADCAST):
        salted_df = join_using(skewed, lookup, "k", how, spread_by="id")
        unsalted_df = skewed.join(lookup, "k", how)
        assert salted_df.columns == unsalted_df.columns
        assert_rows_equal(salted_df, unsalted_df)


def test_salting_reduces_partition_skew(spark, lookup):
    events_df = spark.range(ROWS).withColumn(
        "k", when(col("id") % 10 < 7, 8).otherwise(col("id"))
    )
    with settings(spark, NO_BROADCAST_NO_AQE):
        assert (
            max(count_rows_per_partition(join_using(events_df, lookup, "k", "left")))
            > 0.7 * ROWS
        )
        assert (
            max(
                count_rows_per_partition(
                    join_using(events_df, lookup, "k", "left", spread_by="id")
                )
            )
            < 0.25 * ROWS
        )


def test_broadcast_join_is_not_salted(spark, skewed):
    assert SALT not in get_query_plan(
        join_using(skewed, spark.range(9).toDF("k"), "k", "left", spread_by="id")
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_aqe_skew_handling_applies_to_unsalted_join(spark, skewed, lookup, how):
    with settings(spark, AGGRESSIVE_SKEW_JOIN):
        joined_df = join_using(skewed, lookup, "k", how)
        joined_df.collect()
        assert "skew=true" in get_query_plan(joined_df)


@pytest.mark.parametrize("on", ["name", "list", "condition"])
def test_salted_left_join_accepts_column_name_list_or_expression(skewed, lookup, on):
    on = {
        "name": "k",
        "list": ["k"],
        "condition": (col("df1.k") == col("df2.k")) & (col("df2.v") != "a"),
    }[on]
    assert_rows_equal(
        left_join(skewed, lookup, on, busy_key="k", spread_by="id"),
        left_join(skewed, lookup, on),
    )
