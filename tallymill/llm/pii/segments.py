"""Candidate segment generation and span-level feature extraction.

An entity fits on one line, has a bounded length and contains an anchor: a digit, a literal or obfuscated `@`, an
access key prefix, the word after a title, or the value assigned to a secret keyword. The full text is scanned for
anchors. Tokens far from an anchor cannot belong to an entity, so only the windows around anchors need decoding.
"""

import re
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

from tallymill.llm.pii.crf import MAX_SEGMENT_TOKENS, Segment
from tallymill.llm.pii.patterns import Span, extract_digits, is_card

TITLES = ("Mr", "Mrs", "Ms", "Dr", "Prof")
STREETS = ("Street", "St", "Road", "Rd", "Avenue", "Ave", "Lane", "Drive", "Boulevard")
SECRET_NAMES = ("password", "passwd", "token", "secret", "key", "apikey", "bearer")
KEY_PREFIXES = ("AKIA", "ASIA", "AIza")

# Keywords with a dedicated token shape. The shape of any other word encodes only its capitalization.
_WORD_CLASSES = {
    **dict.fromkeys(map(str.lower, TITLES), "<title>"),
    **dict.fromkeys(map(str.lower, STREETS), "<street>"),
    **dict.fromkeys(SECRET_NAMES, "<secret>"),
    **{word: f"<{word}>" for word in ("at", "dot", "isbn")},
}
# The anchor is the last character of a match, or the one captured by a lookahead, where another match may start.
# Every alternative starts with a literal, which keeps the search fast.
_ANCHOR = re.compile(
    "|".join(
        [
            *"0123456789@",
            r"\[(?i:at)\]",
            r"\((?i:at)\)",
            *(rf"{prefix}(?=[^\W_]{{16}})" for prefix in KEY_PREFIXES),
            *(rf"{title}\.? (?=(\w))" for title in TITLES),
            *(
                rf"{initial}(?<![^\W_].)(?i:{name[1:]})[\"']?[^\S\n]*+[=:][^\S\n]*+[\"']?(?=(\w))"
                for name in SECRET_NAMES
                for initial in (name[0], name[0].upper())
            ),
        ]
    )
)
_TOKEN = re.compile(r"(\s*+)([^\W_]+|\S)")
_LENGTHS = re.compile(r"[0-9]+")
_MAX_WORDS = 7
_MAX_CHARACTERS = 128
_ANCHOR_RADIUS = _MAX_CHARACTERS + 32
_TAKEN, _EDGE = "<taken>", "\n"


class Token(NamedTuple):
    """An alphanumeric run or a single symbol. `gap` is the preceding whitespace, collapsed to at most one character."""

    start: int
    end: int
    gap: str
    shape: str
    is_word: bool
    is_anchor: bool


def tokenize_anchor_windows(
    text: str, masked_spans: Sequence[Span]
) -> Iterator[list[Token]]:
    """Yield the tokens in the window around each cluster of anchors. Anchors inside `masked_spans` are ignored."""
    is_masked = bytearray(len(text))
    for span in masked_spans:
        is_masked[span.start : span.end] = b"\1" * (span.end - span.start)
    offsets = (match.end(match.lastindex or 0) - 1 for match in _ANCHOR.finditer(text))
    anchors = [offset for offset in offsets if not is_masked[offset]]

    def build_token(match: re.Match) -> Token:
        start, end = match.span(2)
        gap = _EDGE if "\n" in match[1] else " " * bool(match[1])
        shape = _TAKEN if 1 in is_masked[start:end] else _token_shape(match[2])
        is_anchor = bisect_left(anchors, start) < bisect_left(anchors, end)
        return Token(start, end, gap, shape, match[2].isalnum(), is_anchor)

    cluster_start = 0
    for i, anchor in enumerate(anchors):
        if i + 1 == len(anchors) or anchors[i + 1] - anchor > 2 * _ANCHOR_RADIUS:
            yield [
                build_token(match)
                for match in _TOKEN.finditer(
                    text,
                    max(0, anchors[cluster_start] - _ANCHOR_RADIUS),
                    anchor + _ANCHOR_RADIUS,
                )
            ]
            cluster_start = i + 1


def candidates(text: str, tokens: Sequence[Token]) -> Iterator[Segment]:
    """Yield all candidate entity segments, ordered by end position."""
    for stop, last_token in enumerate(tokens, start=1):
        word_count, has_anchor = 1, False
        for start in reversed(
            range(max(0, stop - MAX_SEGMENT_TOKENS), stop if last_token.is_word else 0)
        ):
            token = tokens[start]
            if (
                token.shape == _TAKEN
                or word_count > _MAX_WORDS
                or last_token.end - token.start > _MAX_CHARACTERS
            ):
                break
            has_anchor |= token.is_anchor
            if has_anchor and (token.is_word or token.shape in ("+", "(")):
                yield Segment(start, stop, _extract_features(text, tokens, start, stop))
            if token.gap == _EDGE:
                break
            word_count += bool(token.gap)


def _token_shape(token: str) -> str:
    if token.isdigit():
        return f"N{min(len(token), 20)}"
    if token.startswith(KEY_PREFIXES) and len(token) >= 20:
        return "<key>"
    if token.isalpha():
        return _WORD_CLASSES.get(token.lower()) or (
            "A" if token.isupper() else "Aa" if token[0].isupper() else "a"
        )
    if token.isalnum():
        kind = (
            "C"
            if token[:2].isalpha() and token.isupper() and token[2:].isdigit()
            else "X"
        )
        return f"{kind}{min(len(token) // 8, 3)}"
    return token


def _extract_features(
    text: str, tokens: Sequence[Token], start: int, stop: int
) -> list[str]:
    span_tokens = tokens[start:stop]
    span_text = text[span_tokens[0].start : span_tokens[-1].end]
    shape = "".join(token.gap + token.shape for token in span_tokens).lstrip()
    short_shape = _LENGTHS.sub("", shape)
    digit_count = len(extract_digits(span_text))
    left_context = (
        tokens[start - 1].shape + span_tokens[0].gap
        if start and span_tokens[0].gap != _EDGE
        else _EDGE
    )
    right_context = (
        tokens[stop].gap + tokens[stop].shape
        if stop < len(tokens) and tokens[stop].gap != _EDGE
        else _EDGE
    )
    preceding_shapes = "".join(
        token.shape for token in tokens[max(0, start - 4) : start]
    )
    cue = (
        preceding_shapes[preceding_shapes.rfind("<") :]
        if "<" in preceding_shapes
        else ""
    )
    return [
        "entity",
        f"shape {shape}",
        f"outline {short_shape}",
        f"digits {digit_count}",
        f"outline and digits {short_shape} {digit_count}",
        f"luhn {is_card(span_text)}",
        f"luhn and shape {is_card(span_text)} {shape}",
        f"first {span_tokens[0].shape}",
        f"last {span_tokens[-1].shape}",
        f"before {left_context}",
        f"after {right_context}",
        f"cue {cue}",
        f"cue and outline {cue} {short_shape}",
        f"runs on {_is_joined(tokens, start - 2, start)} {_is_joined(tokens, stop - 1, stop + 1)}",
        *{
            f"inner {left.shape}{right.gap}{right.shape}": None
            for left, right in pairwise(span_tokens)
        },
    ]


def _is_joined(tokens: Sequence[Token], left: int, right: int) -> bool:
    """Return whether two words are joined by one separator and no whitespace, like the parts of a longer number."""
    if left < 0 or right >= len(tokens):
        return False
    return (
        tokens[left].is_word
        and tokens[right].is_word
        and not tokens[right - 1].gap
        and not tokens[right].gap
    )
