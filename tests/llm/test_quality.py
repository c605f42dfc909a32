import pytest
from pyspark.sql.functions import avg, col, when

from tallymill.llm.quality import drop_rejected, fit_quality, score_quality
from tallymill.llm.queries import quality_scores
from tallymill.llm.tables import read_table
from tallymill.llm.training import in_fold
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_rows_equal


def generate_low_quality_text(seed, num_words=60):
    """Generate synthetic text deliberately corrupted with all caps, symbol noise or repeated words."""
    corrupt = [
        lambda word: f"{word.upper()}!!",
        lambda word: f"{word}$$$",
        lambda word: " ".join([word] * 9),
    ][seed % 3]
    return " ".join(map(corrupt, generate_text(seed, num_words).split()))


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(
        spark,
        [
            *(
                (n, generate_low_quality_text(n) if n < 30 else generate_text(n, 60))
                for n in range(120)
            ),
            (120, None),
        ],
    )
    label_rows = [
        *((n, int(n >= 30)) for n in range(121)),
        (31, 1),
        (32, None),
        (33, 7),
        (None, 0),
        (999, 0),
    ]
    return fit_quality(
        with_clashing_columns(docs, "quality"), labels(spark, label_rows), steps=3000
    )


def test_classifies_unseen_texts(model):
    assert {model.score(generate_low_quality_text(n))[1] for n in range(200, 230)} == {
        0
    }
    assert {model.score(generate_text(n, 60))[1] for n in range(200, 230)} == {1}


def test_scores_long_text_without_truncation(model):
    assert (
        model.score(
            generate_text(0, 45_000) + " " + generate_low_quality_text(0, 150_000)
        )[1]
        == 0
    )


def test_handles_edge_case_rows(spark, model):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_text(1, 50)),
        (8, generate_low_quality_text(300)),
        (8, generate_text(2, 50)),
        (8, generate_text(2, 50)),
    ]
    docs = with_clashing_columns(documents(spark, rows), "score", "predicted")
    scored = score_quality(docs, model).collect()
    assert len(scored) == len(rows) and all(
        0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in scored
    )
    assert len({row.score for row in scored if row.doc_id in (0, 1, 2)}) == 1
    accepted = documents(
        spark, [(row.doc_id, row.text) for row in scored if row.predicted]
    )
    assert_rows_equal(
        drop_rejected(docs, model),
        with_clashing_columns(accepted, "score", "predicted"),
    )
    assert (
        accepted.filter("doc_id = 8").count() == 2
        and drop_rejected(docs.limit(0), model).count() == 0
    )


def test_fit_with_single_label_or_no_labels(spark):
    docs = documents(spark, [(1, "some words")])
    assert fit_quality(docs, labels(spark, [])).score("text") == (0.5, 1)
    assert [
        fit_quality(docs, labels(spark, [(1, label)])).score("text")[1]
        for label in (0, 1)
    ] == [0, 1]


def test_held_out_accuracy_per_class(spark, data_dir):
    held_out = (
        quality_scores(spark, data_dir)
        .filter("held_out")
        .join(read_table(spark, data_dir, "labels"), "doc_id")
    )
    acceptance_rates = dict(held_out.groupBy("quality").agg(avg("predicted")).collect())
    assert acceptance_rates[1] >= 0.98 and acceptance_rates[0] <= 0.1


def test_held_out_labels_do_not_leak_into_training(spark, small_data_dir, tmp_path):
    read_table(spark, small_data_dir, "documents").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped = when(in_fold(3, 1), 1 - col("quality")).otherwise(col("quality"))
    labels_df = read_table(spark, small_data_dir, "labels").withColumn(
        "quality", flipped
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    assert_rows_equal(
        quality_scores(spark, str(tmp_path)), quality_scores(spark, small_data_dir)
    )
