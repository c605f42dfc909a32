import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr

from tallymill.llm.queries import document_shards
from tallymill.llm.sharding import assign_shards, write_shards
from tallymill.llm.tables import read_table
from tests.llm.corpus import with_clashing_columns
from tests.support import assert_rows_equal, to_multiset, get_query_plan, settings


@pytest.fixture
def mixture(spark):
    """Return a skewed source mixture: half the rows from one source, the rest from smaller ones, including null."""
    source = expr(
        "CASE WHEN id < 3000 THEN 'big' WHEN id < 5000 THEN 'mid' WHEN id < 5100 THEN 'small' END"
    )
    return spark.range(6007).select(col("id").alias("doc_id"), source.alias("source"))


def assert_shards_balanced_and_contiguous(rows, num_shards):
    sizes = Counter(row.shard for row in rows)
    assert set(sizes) <= set(range(num_shards)) and {
        sizes[n] - len(rows) // num_shards for n in range(num_shards)
    } <= {0, 1}
    assert {(row.shard, row.slot) for row in rows} == {
        (n, slot) for n in sizes for slot in range(sizes[n])
    }


def test_shards_and_their_prefixes_preserve_source_distribution(mixture):
    rows = assign_shards(mixture, 7).collect()
    assert_shards_balanced_and_contiguous(rows, 7)
    totals = Counter(row.source for row in rows)
    for shard in range(7):
        for prefix_length in (100, len(rows)):
            counts = Counter(
                row.source
                for row in rows
                if row.shard == shard and row.slot < prefix_length
            )
            assert all(
                abs(counts[source] - totals[source] * counts.total() / len(rows)) <= 2
                for source in totals
            )


def test_shard_assignment_depends_on_seed_not_partitioning(spark, mixture):
    assignments = to_multiset(assign_shards(mixture, 7))
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert to_multiset(assign_shards(mixture.repartition(5), 7)) == assignments
    assert (to_multiset(assign_shards(mixture, 7, seed=1)) & assignments).total() < 50


def test_handles_edge_case_rows(spark):
    rows = [(None, None), (None, "a"), (1, "a"), (1, "a"), (1, "b")]
    df = with_clashing_columns(
        spark.createDataFrame(rows, "doc_id long, source string"), "Shard", "slot"
    )
    for num_shards in (2, 24):
        sharded_df = assign_shards(df, num_shards)
        assert_shards_balanced_and_contiguous(sharded_df.collect(), num_shards)
    assert_rows_equal(sharded_df.drop("shard", "slot"), df.drop("shard", "slot"))
    assert assign_shards(df.limit(0), 3).collect() == []
    with pytest.raises(ValueError):
        assign_shards(df, 0)


def test_shard_files_are_sorted_by_slot(mixture, tmp_path):
    write_shards(assign_shards(mixture, 3), f"{tmp_path}/out")
    files = sorted(tmp_path.glob("out/shard=1/*.parquet"))
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == list(range(2002))


def test_computes_shards_sizes_and_checksums_without_python_udfs(spark, data_dir):
    sharded_df = document_shards(spark, data_dir)
    assert "Python" not in get_query_plan(sharded_df) and "Arrow" not in get_query_plan(
        sharded_df
    )
    rows = sharded_df.collect()
    assert_shards_balanced_and_contiguous(rows, 24)
    texts = (
        read_table(spark, data_dir, "documents")
        .select("doc_id", col("text").cast("binary"))
        .collect()
    )
    expected = {
        doc_id: (len(text or b"") + 8, zlib.crc32(text or b""))
        for doc_id, text in texts
    }
    assert {row.doc_id: (row.size, row.text_crc32) for row in rows} == expected
