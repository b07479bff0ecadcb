"""Rule-based PII detection using regular expressions and validation checks. Every search runs in linear time."""

import re
import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone")

_EMAIL_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# Only try the first digit of a run: if no address starts there, none starts at a later digit of that run.
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SEPARATORS = str.maketrans("", "", "+ ().-")


class Span(NamedTuple):
    """A range of code points in a text, from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int
    learned: bool = False
    """Whether the span was detected by the model rather than a pattern."""


def find_pattern_spans(text: str, checksums: bool = True) -> list[Span]:
    """Return the leftmost non-overlapping matches of each PII kind, excluding those that fail validation.

    IPv4 octets must be at most 255. Card numbers need 14 to 19 digits and, with ``checksums``, a valid Luhn checksum.
    International phone numbers need 10 to 15 digits. Spans of different kinds may overlap.
    """

    def is_valid_card(digits: str) -> bool:
        return 14 <= len(digits) <= 19 and (not checksums or _passes_luhn(digits))

    matches = {
        "ip": (
            match
            for match in _IP_PATTERN.finditer(text)
            if all(map(_is_valid_octet, match[0].split(".")))
        ),
        "card": (
            match
            for match in _CARD_PATTERN.finditer(text)
            if is_valid_card(match[0].translate(_SEPARATORS))
        ),
        "phone": (
            match
            for match in _PHONE_PATTERN.finditer(text)
            if 10 <= len(match[0].translate(_SEPARATORS)) <= 15
        ),
    }
    return sort_spans(
        [
            *_find_email_spans(text),
            *(Span(kind, *match.span()) for kind in matches for match in matches[kind]),
        ]
    )


def sort_spans(spans: Iterable[Span]) -> list[Span]:
    """Sort spans by start offset, then by kind in :data:`PII_KINDS` order, then by end offset."""
    return sorted(
        spans, key=lambda span: (span.start, PII_KINDS.index(span.kind), span.end)
    )


def _find_email_spans(text: str) -> Iterator[Span]:
    # Anchor the search at the @, since matching the local part first would take quadratic time on long words.
    min_start = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_EMAIL_LOCAL_PART_CHARS)
        )
        min_start = domain.start() + 1
        if start < domain.start():
            min_start = domain.end()
            yield Span("email", start, min_start)


def _is_valid_octet(digits: str) -> bool:
    return int(digits.lstrip("0")[:4] or 0) <= 255


def _passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) << index % 2, 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )
