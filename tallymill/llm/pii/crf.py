"""A semi-Markov conditional random field (CRF).

A token sequence is split into segments. Each is either a single non-entity token (label 0) or a candidate of
bounded length with an entity label. A segmentation's score is the sum of its candidates' feature weights for their
labels, plus a transition weight for each pair of consecutive labels. Dynamic programming over segment end positions
finds the best segmentation, so boundaries and labels are predicted jointly.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from heapq import merge
from typing import NamedTuple

import numpy as np

MAX_SEGMENT_TOKENS = 16
OUTSIDE = 0

_LEARNING_RATE = 0.6


class Segment(NamedTuple):
    """The token range `[first, stop)`. A segment without features is a single non-entity token."""

    first: int
    stop: int
    features: Sequence[str] = ()


class Example(NamedTuple):
    """A training example: token count, candidate segments, and gold entity labels keyed by `(first, stop)`."""

    length: int
    candidates: Sequence[Segment]
    entities: Mapping[tuple[int, int], int]


@dataclass(frozen=True)
class SemiMarkovField:
    """A CRF with feature-by-label `weights` and label `transitions`. `rows` maps each feature to its weight row."""

    rows: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls, examples: Sequence[Example], num_labels: int, epochs: int, seed: int
    ) -> "SemiMarkovField":
        """Maximise the conditional likelihood of the gold segmentations with per-example AdaGrad updates."""
        feature_index: dict[str, int] = {}
        incidences = [
            _build_incidence_matrix(example.candidates, feature_index)
            for example in examples
        ]
        model = cls(
            feature_index,
            np.zeros((len(feature_index), num_labels)),
            np.zeros((num_labels, num_labels)),
        )
        weight_grad_sq = np.full_like(model.weights, 0.1)
        transition_grad_sq = np.ones_like(model.transitions)
        rng = np.random.default_rng(seed)
        for _ in range(epochs):
            for index in rng.permutation(len(examples)):
                active_rows, incidence = incidences[index]
                score_grad, transition_grad = model.gradient(
                    examples[index], incidence @ model.weights[active_rows]
                )
                weight_grad = incidence.T @ score_grad
                weight_grad_sq[active_rows] += weight_grad**2
                model.weights[active_rows] += (
                    _LEARNING_RATE * weight_grad / np.sqrt(weight_grad_sq[active_rows])
                )
                transition_grad_sq += transition_grad**2
                model.transitions[:] += (
                    _LEARNING_RATE * transition_grad / np.sqrt(transition_grad_sq)
                )
        return model

    def scores(self, segment: Segment) -> np.ndarray:
        """Return a segment's score for each label, with `-inf` for invalid labels."""
        if not segment.features:
            return self._outside_only()
        scores = self.weights[
            [self.rows[feature] for feature in segment.features if feature in self.rows]
        ].sum(axis=0)
        scores[OUTSIDE] = -np.inf
        return scores

    def decode(
        self, length: int, candidates: Iterable[Segment]
    ) -> list[tuple[int, int, int]]:
        """Return `(start, stop, label)` for each entity on the Viterbi path. Candidates must be sorted by `stop`."""
        best_scores = np.full((length + 1, len(self.transitions)), -np.inf)
        best_scores[0, OUTSIDE] = 0
        backpointers = np.zeros(best_scores.shape, np.int32)
        outside_segments = (Segment(start, start + 1) for start in range(length))
        for segment in merge(outside_segments, candidates, key=lambda seg: seg.stop):
            path_scores = (best_scores[segment.first, :, None] + self.transitions).max(
                axis=0
            ) + self.scores(segment)
            backpointers[segment.stop, path_scores > best_scores[segment.stop]] = (
                segment.first
            )
            np.maximum(
                best_scores[segment.stop], path_scores, out=best_scores[segment.stop]
            )

        entities = []
        stop = length
        label = int(best_scores[length].argmax())
        while stop:
            start = int(backpointers[stop, label])
            if label != OUTSIDE:
                entities.append((start, stop, label))
            stop = start
            label = int((best_scores[start] + self.transitions[:, label]).argmax())
        return entities[::-1]

    def _outside_only(self) -> np.ndarray:
        scores = np.full(len(self.transitions), -np.inf)
        scores[OUTSIDE] = 0
        return scores

    def gradient(
        self, example: Example, scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return observed minus expected counts of candidate labels and of transitions, using forward-backward.

        `band[stop]` holds the scores of the segments that end at `stop`, longest first. It aligns with
        `incoming[stop : stop + max_span]` because `incoming` and `outgoing` are offset by `max_span`.
        """
        length = example.length
        max_span = MAX_SEGMENT_TOKENS
        num_labels = len(self.transitions)
        starts, stops = np.array([segment[:2] for segment in example.candidates]).T
        scores[:, OUTSIDE] = -np.inf
        band = np.full((length + 1, max_span, num_labels), -np.inf)
        band[stops, max_span - (stops - starts)] = scores
        band[:, -1, OUTSIDE] = 0

        forward = np.empty((length + 1, num_labels))
        backward = np.zeros((length + 1, num_labels))
        incoming, outgoing = np.full((2, length + max_span, num_labels), -np.inf)
        forward[0] = self._outside_only()
        for stop in range(1, length + 1):
            incoming[stop - 1 + max_span] = np.logaddexp.reduce(
                forward[stop - 1, :, None] + self.transitions
            )
            forward[stop] = np.logaddexp.reduce(
                incoming[stop : stop + max_span] + band[stop]
            )
        for stop in range(length, 0, -1):
            outgoing[stop : stop + max_span] = np.logaddexp(
                outgoing[stop : stop + max_span], band[stop] + backward[stop]
            )
            backward[stop - 1] = np.logaddexp.reduce(
                self.transitions + outgoing[stop - 1 + max_span], axis=1
            )

        log_z = backward[0, OUTSIDE]
        score_grad = -np.exp(
            incoming[starts + max_span] + scores + backward[stops] - log_z
        )
        transition_grad = -np.exp(
            forward[:-1, :, None] + self.transitions + outgoing[max_span:, None] - log_z
        ).sum(axis=0)
        gold_labels = [OUTSIDE] * length
        for (start, stop), label in sorted(example.entities.items(), reverse=True):
            score_grad[(starts == start) & (stops == stop), label] += 1
            gold_labels[start:stop] = [label]
        np.add.at(transition_grad, ([OUTSIDE, *gold_labels[:-1]], gold_labels), 1)
        return score_grad, transition_grad


def _build_incidence_matrix(
    candidates: Sequence[Segment], feature_index: dict[str, int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the active weight rows and a candidate-by-feature matrix, adding unseen features to `feature_index`."""
    rows = [
        feature_index.setdefault(feature, len(feature_index))
        for segment in candidates
        for feature in segment.features
    ]
    candidate_indices = np.repeat(
        np.arange(len(candidates)), [len(segment.features) for segment in candidates]
    )
    active_rows, columns = np.unique(rows, return_inverse=True)
    incidence = np.zeros((len(candidates), len(active_rows)), bool)
    incidence[candidate_indices, columns] = True
    return active_rows, incidence
