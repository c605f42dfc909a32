from tallymill.operators.classify import predict_labels
from tests.support import assert_rows_equal

EXAMPLES = [
    *[("Fix invoice totals", "finance")] * 3,
    ("Fix licence terms", "legal"),
    ("Check LICENCE", "legal"),
    ("?", "x"),
]


def predict(spark, examples, texts):
    unlabelled_df = spark.createDataFrame(
        list(enumerate(texts)), "id int, title string"
    )
    train_df = spark.createDataFrame(examples, "title string, team string")
    return unlabelled_df.join(
        predict_labels(train_df, unlabelled_df, "id", "title", "team"), "id"
    ).drop("id")


def test_discriminative_words_outweigh_class_prior(spark):
    texts = ["fix licence", "fix licence", "invoice", "unheard of", "", None]
    assert_rows_equal(
        predict(spark, EXAMPLES, texts), zip(texts, ["legal"] * 2 + ["finance"] * 4)
    )


def test_predicts_null_without_training_data(spark):
    assert_rows_equal(predict(spark, [], ["anything"]), [("anything", None)])
