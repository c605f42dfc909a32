"""A quality classifier that learns embeddings for hashed word and character n-grams.

A document embedding is the mean of its n-gram embeddings, and a softmax layer maps it to probabilities for the
labels 0 and 1. The embeddings and the softmax layer are trained jointly by stochastic gradient descent. Case and
punctuation are preserved because they are strong signals of low-quality text.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallymill.llm.features import (
    SparseVector,
    count_hashed_features,
    code_points,
    ngram_hashes,
)
from tallymill.llm.rowwise import map_values, unique_column_name
from tallymill.llm.training import Sample, draw_sample
from tallymill.operators.joins import join_using

LABELS = (0, 1)
ACCEPTANCE_THRESHOLD = 0.5

_BUCKET_BITS = 18
_DIMENSIONS = 8
_CHARACTER_ORDERS = range(3, 6)
_REPEAT_TOKEN = b"<ditto>"
_LEARNING_RATE = 0.1
# A document's gradient is split across thousands of n-grams, so the embeddings need a much higher learning rate.
_EMBEDDING_LEARNING_RATE = 200.0


@dataclass(frozen=True)
class QualityModel:
    """One embedding per hash bucket, plus the weights and bias of the softmax layer."""

    vectors: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def embed(self, features: SparseVector) -> np.ndarray:
        """Return the mean of a document's n-gram embeddings."""
        buckets, frequencies = features
        return frequencies @ self.vectors.take(buckets, axis=0)

    def probabilities(self, embedding: np.ndarray) -> np.ndarray:
        """Return the probability of each label."""
        logits = self.output @ embedding + self.bias
        exp_logits = np.exp(logits - logits.max())
        return exp_logits / exp_logits.sum()

    def score(self, text: str | None) -> tuple[float, int]:
        """Return the probability of label 1 and the predicted label."""
        score = float(self.probabilities(self.embed(ngram_shares(text or "")))[1])
        return score, int(score >= ACCEPTANCE_THRESHOLD)


def fit_quality(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_examples: int = 2000,
    max_bytes: int = 8 << 20,
    steps: int = 12_000,
    seed: int = 0,
) -> QualityModel:
    """Train a model for `labels_df.quality` on a sample of at most `max_examples` full texts and about `max_bytes`.

    Labels other than 0 and 1, labels with no matching document and null ids are ignored. A document with both
    labels counts as an example of each. If only one class is present, the model always predicts it. If neither is,
    every text scores 0.5.
    """
    valid_labels_df = labels_df.filter(col("quality").isin(*LABELS)).select(
        "doc_id", col("quality").alias("label")
    )
    texts_df = docs_df.select("doc_id", "text")
    sample = draw_sample(
        texts_df,
        join_using(valid_labels_df, texts_df, "doc_id", "semi"),
        ngram_shares,
        max_examples,
        max_bytes,
        seed,
    )
    return _fit_sgd(sample, steps, seed)


def score_quality(
    docs_df: DataFrame, model: QualityModel, keep: Sequence[str] | None = None
) -> DataFrame:
    """Return the `keep` columns (default: all) plus `score` and `predicted`, computed from the full `text` only.

    Null or blank text has no n-grams, so its score depends only on the bias. A score of exactly 0.5 predicts 1.
    Rows are processed independently, so duplicates are preserved and empty input gives empty output. Existing
    `score` and `predicted` columns are replaced.
    """
    return map_values(docs_df, "text", model.score, "score double, predicted int", keep)


def drop_rejected(docs_df: DataFrame, model: QualityModel) -> DataFrame:
    """Filter to the rows for which `score_quality` predicts 1, leaving their columns unchanged."""
    score_col = unique_column_name(docs_df, "score")
    predicted_col = unique_column_name(docs_df, "predicted")
    scored_df = map_values(
        docs_df, "text", model.score, f"{score_col} double, {predicted_col} int"
    )
    return scored_df.filter(col(predicted_col) == 1).drop(score_col, predicted_col)


def ngram_shares(text: str) -> SparseVector:
    """Return the relative frequency of a text's n-grams in each hash bucket."""
    buckets, counts = count_hashed_features(text, _ngram_hashes, _BUCKET_BITS)
    return buckets, (counts / max(1, counts.sum())).astype(np.float32)


def _ngram_hashes(text: str) -> Iterator[np.ndarray]:
    """Hash word unigrams, word bigrams and the character 3- to 5-grams of each space-padded word.

    Consecutive repeats of a word are replaced with `_REPEAT_TOKEN`, so repetition is detected even in unseen words.
    """
    words = [
        _REPEAT_TOKEN if word == prev_word else word
        for prev_word, word in pairwise([b"", *text.encode().split()])
    ]
    yield from ngram_hashes(np.fromiter(map(crc32, words), np.uint32, len(words)), 2)
    characters = code_points(f" {b' '.join(words).decode()} ")
    cumulative_spaces = np.cumsum(characters == ord(" "), dtype=np.int32)
    for order, hashes in enumerate(
        ngram_hashes(characters, max(_CHARACTER_ORDERS)), start=1
    ):
        if order in _CHARACTER_ORDERS:
            yield hashes.compress(
                cumulative_spaces[order - 2 : -1] == cumulative_spaces[: len(hashes)]
            )


def _fit_sgd(sample: Sample, steps: int, seed: int) -> QualityModel:
    """Run SGD on alternating classes with linear learning rate decay, then adjust the bias for the class priors."""
    rng = np.random.default_rng(seed)
    model = QualityModel(
        np.zeros((1 << _BUCKET_BITS, _DIMENSIONS), np.float32),
        rng.normal(0, _DIMENSIONS**-0.5, (len(LABELS), _DIMENSIONS)).astype(np.float32),
        np.zeros(len(LABELS), np.float32),
    )
    examples_by_label = [
        [
            vector
            for vector, example_label in zip(sample.vectors, sample.labels)
            if example_label == label
        ]
        for label in LABELS
    ]
    for step in range(steps if all(examples_by_label) else 0):
        label = LABELS[step % len(LABELS)]
        buckets, frequencies = features = examples_by_label[label][
            rng.integers(len(examples_by_label[label]))
        ]
        embedding = model.embed(features)
        error = model.probabilities(embedding)
        error[label] -= 1
        error *= _LEARNING_RATE * (1 - step / steps)
        model.vectors[buckets] -= np.outer(
            frequencies, _EMBEDDING_LEARNING_RATE * error @ model.output
        )
        model.output[:] -= np.outer(error, embedding)
        model.bias[:] -= error
    model.bias[:] += np.log1p([sample.population.get(label, 0) for label in LABELS])
    return model
