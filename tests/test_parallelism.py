from tallymill.parallelism import repartition_by_hash, repartition_if_needed
from tests.support import get_query_plan, count_rows_per_partition


def make_parquet_scan(spark, base_dir, files):
    spark.range(100 * files + 1000, numPartitions=files).write.parquet(
        str(base_dir / "numbers")
    )
    return spark.read.parquet(str(base_dir / "numbers"))


def test_unsplittable_file_is_repartitioned_to_default_parallelism(spark, tmp_path):
    repartitioned_df = repartition_if_needed(
        make_parquet_scan(spark, tmp_path, files=1)
    )
    assert (
        len(count_rows_per_partition(repartitioned_df))
        == spark.sparkContext.defaultParallelism
    )
    assert "GreaterThan(id,5)" in get_query_plan(repartitioned_df.filter("id > 5"))


def test_scan_with_enough_files_is_not_shuffled(spark, tmp_path):
    scan_df = make_parquet_scan(
        spark, tmp_path, files=spark.sparkContext.defaultParallelism
    )
    assert "Exchange" not in get_query_plan(repartition_if_needed(scan_df))


def test_repartition_by_hash_fills_all_partitions_after_group_by_on_same_key(spark):
    assert (
        len(
            count_rows_per_partition(
                repartition_by_hash(
                    spark.range(1000).groupBy("id").count(), "id", tasks=8
                )
            )
        )
        == 8
    )
