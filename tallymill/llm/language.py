"""Two-stage language identification with linear support vector machines (SVMs) over character n-grams.

One-vs-rest SVMs select the language family, then one-vs-one SVMs vote on the language within it. Each pairwise
SVM is trained on only its two languages, so its weights focus on the features that distinguish them.
"""

import sys
import unicodedata
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallymill.llm.features import (
    SparseVector,
    count_hashed_features,
    code_points,
    ngram_hashes,
)
from tallymill.llm.rowwise import map_values
from tallymill.llm.training import draw_sample

UNDETERMINED = "und"
# Families of closely related languages, by ISO 639-1 code.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "finnic": ("et", "fi"),
    "indic": ("bn", "hi", "mr", "ne", "ur"),
    "malayic": ("id", "ms"),
    "turkic": ("az", "kk", "tr", "uz"),
}

_BUCKET_BITS = 16
_LONGEST_NGRAM = 4
_PENALTY = 4.0
_EPOCHS = 6
# Maps an SVM margin of 1 to 95% confidence.
_CONFIDENCE_SLOPE = 3.0


@dataclass(frozen=True)
class FamilyModel:
    """A language family with its one-vs-rest weights and its one-vs-one weights (`duels`) in `combinations` order."""

    name: str
    languages: list[str]
    against_rest: np.ndarray
    duels: list[np.ndarray]

    def vote(self, vector: SparseVector) -> tuple[str, float]:
        """Return the language with the most one-vs-one votes, and a confidence based on its smallest margin."""
        margins = np.full((len(self.languages),) * 2, np.inf)
        for (i, j), weights in zip(
            combinations(range(len(self.languages)), 2), self.duels
        ):
            margins[i, j] = _margin(weights, vector)
            margins[j, i] = -margins[i, j]
        _, min_margin, language = max(
            zip((margins > 0).sum(axis=1), margins.min(axis=1), self.languages)
        )
        return language, _margin_to_confidence(min_margin)


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier with one model per language family."""

    families: list[FamilyModel]

    def predict(self, text: str | None) -> tuple[str, float, str | None]:
        """Return the predicted language, a confidence from 0 to 1, and the language family."""
        if not self.families or not any(map(str.isalpha, text or "")):
            return UNDETERMINED, 0.0, None
        vector = letter_ngrams(text)
        margins = [_margin(family.against_rest, vector) for family in self.families]
        best, runner_up, *_ = sorted([*margins, -np.inf], reverse=True)
        family = self.families[margins.index(best)]
        language, confidence = family.vote(vector)
        return (
            language,
            confidence * _margin_to_confidence((best - runner_up) / 2),
            family.name,
        )


def fit_languages(
    docs: DataFrame,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    max_examples: int = 4000,
    max_bytes: int = 16 << 20,
    seed: int = 0,
) -> LanguageModel:
    """Train a classifier for `lang` on a sample of at most `max_examples` whole texts and about `max_bytes`.

    A language not listed in `families` forms its own family. Rows with a null id, text or language are ignored.
    """
    labelled = docs.select("doc_id", "text", col("lang").alias("label"))
    sample = draw_sample(
        labelled, labelled, letter_ngrams, max_examples, max_bytes, seed
    )
    family_by_language = {
        language: name for name, languages in families.items() for language in languages
    }
    languages_by_family: dict[str, list[str]] = {}
    for language in sorted(set(sample.labels)):
        languages_by_family.setdefault(
            family_by_language.get(language, language), []
        ).append(language)

    def fit_binary(positive_labels: set[str], negative_labels: set[str]) -> np.ndarray:
        targets = [
            (label in positive_labels) - (label in negative_labels)
            for label in sample.labels
        ]
        return _fit_svm(
            [
                (vector, target)
                for vector, target in zip(sample.vectors, targets)
                if target
            ],
            seed,
        )

    def fit_family(name: str, languages: list[str]) -> FamilyModel:
        one_vs_one = [
            fit_binary({first}, {second})
            for first, second in combinations(languages, 2)
        ]
        return FamilyModel(
            name,
            languages,
            fit_binary(set(languages), set(sample.labels) - set(languages)),
            one_vs_one,
        )

    return LanguageModel(
        [fit_family(name, languages) for name, languages in languages_by_family.items()]
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, keep: Sequence[str] | None = None
) -> DataFrame:
    """Return the `keep` columns (default: all) plus `lang_pred`, `score` and `family`, based only on the full `text`.

    Null texts and texts without letters get `und`, a score of 0 and a null family, as do all texts if the model is
    empty. Ties go to the first family and the alphabetically last language. Rows are scored independently, so
    duplicates are preserved and empty input gives empty output. Existing columns with the output names are replaced.
    """
    return map_values(
        docs,
        "text",
        model.predict,
        "lang_pred string, score double, family string",
        keep,
    )


def letter_ngrams(text: str) -> SparseVector:
    """Return the square roots of the relative frequencies of a text's letter n-grams, a vector with unit L2 norm."""
    buckets, counts = count_hashed_features(text, _hash_letters, _BUCKET_BITS)
    return buckets, np.sqrt(counts / counts.sum(), dtype=np.float32)


def _hash_letters(text: str) -> list[np.ndarray]:
    """Hash character n-grams after lower-casing and collapsing each run of non-letters to a single space."""
    symbols = _build_letter_lookup().take(code_points(f" {text.lower()} "))
    is_letter = symbols != ord(" ")
    return list(
        ngram_hashes(
            symbols[np.append(is_letter[:-1] | is_letter[1:], True)], _LONGEST_NGRAM
        )
    )


@cache
def _build_letter_lookup() -> np.ndarray:
    codes = range(sys.maxunicode + 1)
    return np.fromiter(
        (
            code if unicodedata.category(chr(code))[0] in "LM" else ord(" ")
            for code in codes
        ),
        np.uint32,
    )


def _fit_svm(examples: list[tuple[SparseVector, int]], seed: int) -> np.ndarray:
    """Minimise the hinge loss by dual coordinate descent. All vectors have unit norm, so each step is exact."""
    weights = np.zeros(1 << _BUCKET_BITS, np.float32)
    alphas = [0.0] * len(examples)
    rng = np.random.default_rng(seed)
    for _ in range(_EPOCHS):
        for index in rng.permutation(len(examples)):
            (buckets, values), target = examples[index]
            new_alpha = min(
                max(
                    alphas[index] + 1 - target * _margin(weights, (buckets, values)), 0
                ),
                _PENALTY,
            )
            if new_alpha != alphas[index]:
                weights[buckets] += (new_alpha - alphas[index]) * target * values
                alphas[index] = new_alpha
    return weights


def _margin(weights: np.ndarray, vector: SparseVector) -> float:
    buckets, values = vector
    return float(weights.take(buckets) @ values)


def _margin_to_confidence(margin: float) -> float:
    return float(1 + np.tanh(_CONFIDENCE_SLOPE * margin / 2)) / 2
