"""Detect email addresses, IP addresses, card numbers and phone numbers in text, in linear time."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

IDENTIFIER_KINDS = ("email", "ip", "card", "phone")

# Every identifier contains a match for this pattern, so texts without one can be skipped. It starts with a single
# character class, which is several times faster to search for than an alternation.
PREFILTER_PATTERN = r"[@+0-9](?:(?<=@)|(?<=\+)[0-9]|\.[0-9]|(?:[ -]?[0-9]){11})"

_EMAIL_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++((?:\.[A-Za-z0-9-]++)*+)")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NON_DIGIT = re.compile(r"[^0-9]")


class Span(NamedTuple):
    """A half-open range ``[start, end)`` of code points."""

    kind: str
    start: int
    end: int


def find_identifiers(text: str) -> list[Span]:
    """Return each kind's valid leftmost non-overlapping matches, sorted by start and then in ``IDENTIFIER_KINDS`` order."""
    spans = list(_find_emails(text))
    for kind, pattern, is_valid in (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    ):
        spans += [
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return sorted(spans, key=lambda span: span.start)


def normalize_identifier(text: str, span: Span) -> str:
    """Return a canonical ``kind:value`` key for the identifier, ignoring case and number formatting."""
    value = text[span.start : span.end]
    return f"{span.kind}:{_extract_digits(value) if span.kind in ('card', 'phone') else value.lower()}"


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by scanning outwards from each ``@``; a left-to-right search would be quadratic on long words."""
    search_start = 0
    for domain_match in _DOMAIN.finditer(text):
        start = search_start + len(
            text[search_start : domain_match.start()].rstrip(_EMAIL_LOCAL_PART_CHARS)
        )
        search_start = domain_match.start() + 1
        if domain_match[1] and start < domain_match.start():
            search_start = domain_match.end()
            yield Span("email", start, domain_match.end())


def _extract_digits(value: str) -> str:
    return _NON_DIGIT.sub("", value)


def _is_ip(value: str) -> bool:
    return all(
        not octet[:-3].strip("0") and int(octet[-3:]) <= 255
        for octet in value.split(".")
    )


def _is_card(value: str) -> bool:
    digits = _extract_digits(value)
    luhn_digits = (
        sum(divmod(int(digit) * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(digits))
    )
    return 12 <= len(digits) <= 19 and sum(luhn_digits) % 10 == 0


def _is_phone(value: str) -> bool:
    return 9 <= len(_extract_digits(value)) <= 15
