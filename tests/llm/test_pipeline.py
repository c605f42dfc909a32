import pytest
from pyspark.sql.functions import count, count_distinct

import corpus_pipeline
from tallymill.llm.bpe import Codec
from tallymill.llm.tables import SCHEMAS, read_table
from tallymill.workspace import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, with_clashing_columns
from tests.support import assert_rows_equal


def run_stages(spark, docs, data_dir):
    """Yield each stage's name with its input and output."""
    for name, stage in corpus_pipeline.STAGES:
        input_docs = docs
        docs = materialize(stage(spark, docs, data_dir), name)
        yield name, input_docs, docs


@pytest.fixture
def good_words(spark, small_data_dir):
    """Return words from documents labelled high quality, in reverse order to avoid matching benchmark items."""
    docs, labels = (
        read_table(spark, small_data_dir, name) for name in ("documents", "labels")
    )
    rows = docs.join(labels.filter("quality = 1"), "doc_id").orderBy("doc_id").collect()
    return [
        word
        for row in rows
        for word in reversed(row.text.split())
        if word.strip(".,").isalpha()
    ]


def test_each_stage_affects_only_its_target_documents(
    spark, small_data_dir, good_words
):
    clean, contaminated, pii, noisy = (
        " ".join(good_words[n * 300 : (n + 1) * 300]) for n in range(4)
    )
    item = read_table(spark, small_data_dir, "benchmark").first().text
    # The email address is synthetic test data.
    texts = [
        clean,
        noisy.upper().replace(" ", "!! "),
        f" {clean}\n",
        f"{contaminated} {item}",
        f"{pii} jo@example.org",
    ]
    rows = [(n, text, "en", "web", len(text)) for n, text in enumerate(texts)]
    expected_ids = {
        "quality": [0, 2, 3, 4],
        "near_dedup": [0, 3, 4],
        "decontamination": [0, 4],
        "pii": [0, 4],
        "bpe": [0, 4],
    }
    for name, _, docs in run_stages(
        spark, spark.createDataFrame(rows, SCHEMAS["documents"]), small_data_dir
    ):
        assert_rows_equal(docs.select("doc_id"), [(n,) for n in expected_ids[name]])
    assert (
        docs.filter("doc_id = 4").first().token_ids
        == Codec().encode(f"{pii} [EMAIL]").tolist()
    )


@pytest.mark.parametrize("copies", [0, 2])
def test_stages_preserve_schema_for_edge_case_and_empty_inputs(
    spark, small_data_dir, good_words, copies
):
    texts = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, " ".join(good_words[:200])),
        (9, " ".join(good_words * 3)),
    ]
    rows = [(n, text, None, None, None) for n, text in texts] * copies
    df = with_clashing_columns(
        spark.createDataFrame(rows, SCHEMAS["documents"]), "score", "spans", "token_ids"
    )
    for name, input_docs, docs in run_stages(spark, df, small_data_dir):
        assert name == "bpe" or docs.dtypes == input_docs.dtypes
    assert docs.filter("doc_id IS NULL OR doc_id = 9").count() == copies


def test_full_pipeline_retains_most_documents_without_duplicates(spark, small_data_dir):
    num_rows, num_ids = (
        corpus_pipeline.run(spark, small_data_dir)
        .agg(count("*"), count_distinct("doc_id"))
        .first()
    )
    assert (
        num_rows == num_ids
        and 0.6
        < num_rows / read_table(spark, small_data_dir, "documents").count()
        < 0.95
    )
