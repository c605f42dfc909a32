"""PII detection and redaction for document DataFrames."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cache, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from tallymill.functions.columns import named
from tallymill.llm.pii.crf import Example, SemiMarkovField
from tallymill.llm.pii.examples import generate_synthetic_examples
from tallymill.llm.pii.patterns import Span, find_base_spans
from tallymill.llm.pii.segments import candidates, tokenize_anchor_windows
from tallymill.llm.rowwise import map_values

_DEFAULT_EXAMPLES = 2000


@dataclass(frozen=True)
class Detector:
    """A PII detector backed by a trained semi-Markov CRF. Each label `i >= 1` maps to `kinds[i - 1]`."""

    kinds: list[str]
    field: SemiMarkovField

    @classmethod
    def fit(
        cls,
        annotated_texts: Iterable[tuple[str, Sequence[Span]]],
        epochs: int = 2,
        seed: int = 0,
    ) -> "Detector":
        """Train on annotated texts. Entities that are not candidate segments, such as base spans, are skipped."""
        kind_to_label: dict[str, int] = {}
        examples = []
        for text, spans in annotated_texts:
            span_labels = {
                (span.start, span.end): kind_to_label.setdefault(
                    span.kind, len(kind_to_label) + 1
                )
                for span in spans
            }
            for tokens in tokenize_anchor_windows(text, find_base_spans(text)):
                if segments := list(candidates(text, tokens)):
                    char_offsets = {
                        (start, stop): (tokens[start].start, tokens[stop - 1].end)
                        for start, stop, _ in segments
                    }
                    entities = {
                        token_range: span_labels[offsets]
                        for token_range, offsets in char_offsets.items()
                        if offsets in span_labels
                    }
                    examples.append(Example(len(tokens), segments, entities))
        return cls(
            list(kind_to_label),
            SemiMarkovField.fit(examples, len(kind_to_label) + 1, epochs, seed),
        )

    def spans(self, text: str) -> list[Span]:
        """Return base and CRF-predicted spans, sorted by start offset. Predicted spans never overlap another span."""
        base_spans = find_base_spans(text)
        predicted_spans = [
            Span(self.kinds[label - 1], tokens[start].start, tokens[stop - 1].end)
            for tokens in tokenize_anchor_windows(text, base_spans)
            for start, stop, label in self.field.decode(
                len(tokens), candidates(text, tokens)
            )
        ]
        return sorted(base_spans + predicted_spans, key=lambda span: span.start)

    def redact(self, text: str) -> str:
        """Replace each span with a `[KIND]` placeholder. Overlapping spans share the first span's placeholder."""
        parts, cursor = [], 0
        for span in self.spans(text):
            if span.start >= cursor:
                parts += text[cursor : span.start], f"[{span.kind.upper()}]"
            cursor = max(cursor, span.end)
        return "".join([*parts, text[cursor:]])


@cache
def default_detector() -> Detector:
    """Return a detector trained on synthetic sentences. Prefer fitting one on annotated corpus texts if available."""
    return Detector.fit(generate_synthetic_examples(_DEFAULT_EXAMPLES))


def find_personal_data(
    docs_df: DataFrame, detector: Detector, keep: Sequence[str] | None = None
) -> DataFrame:
    """Return the `keep` columns (default: all) plus the PII `spans` (`kind`, `start`, `end`) in the full `text`.

    Offsets are in code points, with an exclusive end. Spans are sorted by start offset, with ties ordered as email,
    ip, card, phone. Null and empty texts have no spans. Rows are processed independently, so duplicates are
    preserved and empty input gives empty output. An existing `spans` column is replaced.
    """
    output_ddl = "spans array<struct<kind: string, start: int, end: int>>"
    return map_values(
        docs_df, "text", partial(_detect_spans, detector), output_ddl, keep
    )


def redact_personal_data(docs_df: DataFrame, detector: Detector) -> DataFrame:
    """Replace PII spans in `text` with placeholders such as `[EMAIL]`. Null texts stay null, and no row is dropped.

    If present, `n_chars` is updated to the redacted length. All other columns are unchanged.
    """
    redacted_df = map_values(
        docs_df, "text", partial(_redact_text, detector), "text string"
    ).select(*map(named, docs_df.columns))
    if "n_chars" not in docs_df.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars", length("text").cast(docs_df.schema["n_chars"].dataType)
    )


def _detect_spans(detector: Detector, text: str | None) -> tuple[list[Span]]:
    return (detector.spans(text or ""),)


def _redact_text(detector: Detector, text: str | None) -> tuple[str | None]:
    return (text and detector.redact(text),)
