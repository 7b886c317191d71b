"""Pattern-based detection of high-confidence PII: email and IP addresses, card and phone numbers.

Matches of each kind are leftmost and non-overlapping. A match that fails validation is dropped, and
its substrings are not retried. All patterns run in linear time on any input.
"""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

HIGH_CONFIDENCE_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARS = f"{string.ascii_letters}{string.digits}._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# The lookbehind follows the first digit so the search can skip to digits and try each run once.
_IPV4_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_STRIP_SEPARATORS = str.maketrans("", "", "+ ().-")
# Maps each digit d to the digit sum of 2 * d.
_LUHN_DOUBLE_TABLE = str.maketrans(string.digits, "0246813579")


class Span(NamedTuple):
    """A text range in code points, from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def find_high_confidence_spans(text: str) -> list[Span]:
    """Return the matching spans, ordered by kind as in ``HIGH_CONFIDENCE_KINDS``, then by start."""
    spans = [
        Span("email", *offsets)
        for offsets in find_email_offsets(text, _EMAIL_DOMAIN_PATTERN)
    ]
    for kind, pattern, is_valid in (
        ("ip", _IPV4_PATTERN, _is_ip),
        ("card", _CARD_PATTERN, _is_card),
        ("phone", _PHONE_PATTERN, _is_phone),
    ):
        spans += [
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return spans


def find_email_offsets(
    text: str, domain_pattern: re.Pattern
) -> Iterator[tuple[int, int]]:
    """Yield (start, end) for each address: a local part followed by a ``domain_pattern`` match.

    Searching for the local part first would attempt a match at every letter of the text.
    """
    min_start = 0
    for match in domain_pattern.finditer(text):
        start = min_start + len(
            text[min_start : match.start()].rstrip(_LOCAL_PART_CHARS)
        )
        if start < match.start():
            yield start, match.end()
        min_start = match.end() if start < match.start() else match.start()


def _is_ip(found: str) -> bool:
    octets = [octet.lstrip("0") for octet in found.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(found: str) -> bool:
    """Return whether the match has 13 to 19 digits and a valid Luhn checksum."""
    digits = found.translate(_STRIP_SEPARATORS)
    if not 13 <= len(digits) <= 19:
        return False
    return (
        sum(map(int, digits[::-2] + digits[-2::-2].translate(_LUHN_DOUBLE_TABLE))) % 10
        == 0
    )


def _is_phone(found: str) -> bool:
    return 9 <= len(found.translate(_STRIP_SEPARATORS)) <= 15
