"""Regex detection of the base spans: e-mail addresses, IPv4 addresses, card numbers and international phone numbers.

Each kind uses its leftmost non-overlapping matches. A match that fails validation is discarded and not retried.
All searches run in linear time, even on long runs of digits or letters.
"""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

BASE_KINDS = ("email", "ip", "card", "phone")

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NON_DIGIT = re.compile(r"[^0-9]")


class Span(NamedTuple):
    """A labelled text range `[start, end)`, with offsets in code points."""

    kind: str
    start: int
    end: int


def find_base_spans(text: str) -> list[Span]:
    """Return the spans of all four kinds, sorted by start offset and then in `BASE_KINDS` order."""
    spans = list(_find_emails(text))
    for kind, pattern, is_valid in (
        ("ip", _IP, _is_ip),
        ("card", _CARD, is_card),
        ("phone", _PHONE, _is_phone),
    ):
        spans += (
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )
    return sorted(spans, key=lambda span: span.start)


def extract_digits(text: str) -> str:
    """Remove all characters except ASCII digits."""
    return _NON_DIGIT.sub("", text)


def is_card(text: str) -> bool:
    """Return whether the text has 14 to 19 digits that pass the Luhn check."""
    digits = extract_digits(text)[::-1]
    if not 14 <= len(digits) <= 19:
        return False
    return (
        sum(
            sum(divmod(int(digit) << index % 2, 10))
            for index, digit in enumerate(digits)
        )
        % 10
        == 0
    )


def _find_emails(text: str) -> Iterator[Span]:
    """Match each domain, then scan backwards over the local part, no further than the previous address or `@`."""
    lower_bound = 0
    for domain in _DOMAIN.finditer(text):
        start = lower_bound + len(
            text[lower_bound : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        lower_bound = domain.start()
        if start < lower_bound:
            lower_bound = domain.end()
            yield Span("email", start, lower_bound)


def _is_ip(text: str) -> bool:
    octets = [octet.lstrip("0") for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_phone(text: str) -> bool:
    return 10 <= len(extract_digits(text)) <= 15
