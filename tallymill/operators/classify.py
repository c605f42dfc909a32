"""A naive Bayes text classifier. The model is a DataFrame, so the vocabulary and labels need not fit in memory."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    coalesce,
    col,
    count_distinct,
    explode,
    explode_outer,
    lit,
    log,
    lower,
    min_by,
    regexp_extract_all,
    size,
    struct,
    when,
)

from tallymill.operators.joins import join_using
from tallymill.workspace import checkpoint

# Log values are summed as fixed-point integers (millionths), so results do not depend on row order.
_LOG_SCALE = 1_000_000


def predict_labels(
    examples: DataFrame,
    unlabelled: DataFrame,
    key_col: str,
    text_col: str,
    label_col: str,
    smoothing: float = 0.5,
) -> DataFrame:
    """Train on the `text_col` and `label_col` of `examples`, and predict a label per unique key in `unlabelled`.

    A text's candidate labels are those seen in training with any of its words. A text with no known words gets the
    most frequent label, or null if there are no examples. `unlabelled` is read more than once.
    """
    # Append a null sentinel word to each example, so its count gives the number of examples per label.
    words_and_null = explode(
        array_append(_distinct_words(text_col), lit(None).cast("string"))
    )
    occurrences = (
        examples.dropna(subset=[text_col, label_col])
        .select(label_col, words_and_null)
        .toDF("label", "word")
    )
    counts = checkpoint(occurrences.groupBy("word", "label").count())
    is_total = col("word").isNull()
    frequency_order = when(is_total, struct(-col("count"), "label"))
    vocab_size, most_frequent_label = counts.agg(
        count_distinct("word"), min_by("label", frequency_order)
    ).first()
    label_totals = counts.groupBy("label").agg(
        F.sum(when(is_total, col("count"))).alias("examples"),
        F.sum(when(~is_total, col("count"))).alias("words"),
    )

    # A label's score is its log prior, plus the unseen-word log likelihood for every word, plus a gain per seen word.
    model = join_using(counts.filter(~is_total), label_totals, "label").select(
        "word",
        "label",
        _scaled_log(col("examples")).alias("prior"),
        _scaled_log(smoothing / (col("words") + smoothing * vocab_size)).alias(
            "unseen"
        ),
        _scaled_log(1 + col("count") / smoothing).alias("gain"),
    )
    tokenized = unlabelled.select(
        col(key_col).alias("key"), _distinct_words(text_col).alias("words")
    )
    words = tokenized.select(
        "key", size("words").alias("length"), explode_outer("words").alias("word")
    )
    score = F.max(col("prior") + col("length") * col("unseen")) + F.sum("gain")
    scores = (
        join_using(words, model, "word", "left", spread_by="key")
        .groupBy("key", "label")
        .agg(score.alias("score"))
    )
    predictions = scores.groupBy("key").agg(
        F.max(struct("score", "label")).alias("best")
    )
    return predictions.select(
        col("key").alias(key_col),
        coalesce("best.label", lit(most_frequent_label)).alias(label_col),
    )


def _distinct_words(text_col: str) -> Column:
    return array_distinct(
        regexp_extract_all(lower(text_col), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    )


def _scaled_log(value: Column) -> Column:
    return (log(value) * _LOG_SCALE).cast("bigint")
