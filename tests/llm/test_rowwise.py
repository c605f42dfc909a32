from pyspark.sql.functions import col

from tallymill.llm.lookups import Lookup
from tallymill.llm.pii import default_detector, redact_personal_data
from tallymill.llm.quality import fit_quality, score_quality
from tests.llm.corpus import documents, without_broadcasts
from tests.support import assert_rows_equal, get_query_plan


def test_handles_invalid_utf8(spark):
    # The Latin-1 text is synthetic test data.
    raw_df = spark.createDataFrame(
        [("café".encode("latin-1"),), (b"",), (None,)], "text binary"
    ).coalesce(1)
    docs = raw_df.withColumn("text", col("text").cast("string"))
    assert_rows_equal(
        redact_personal_data(docs, default_detector()), [("caf\ufffd",), ("",), (None,)]
    )


def test_preserves_passthrough_columns_of_any_type(spark):
    extra_exprs = [
        "NULL",
        "map('k', array(1))",
        "named_struct('a', 1.50)",
        "TIMESTAMP '2024-03-10 12:00'",
        "X'00FF'",
    ]
    docs = documents(spark, [(1, "word")]).selectExpr("*", *extra_exprs)
    model = fit_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert (
        score_quality(docs, model).drop("score", "predicted").collect()
        == docs.collect()
    )


def test_lookup_is_broadcast_only_within_size_threshold(spark):
    lookup = Lookup.of(documents(spark, [(1, "é" * 500), (2, None)]))
    left = spark.range(9).toDF("doc_id")
    assert lookup.size > 1000
    assert "BroadcastHashJoin" in get_query_plan(
        lookup.join(left, ["doc_id"], "left", "doc_id")
    )
    with without_broadcasts(spark):
        assert "BroadcastHashJoin" not in get_query_plan(
            lookup.join(left, ["doc_id"], "left", "doc_id")
        )
