"""Regex detection of fixed-format PII: email and IP addresses, card and phone numbers."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

# (PII kind, start, exclusive end), with offsets in code points.
Span = tuple[str, int, int]

PATTERN_KINDS = ("email", "ip", "card", "phone")
# Every match contains one of these characters, so texts without them can be skipped.
PREFILTER_PATTERN = "[0-9@]"

_LOCAL_PART_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def find_pattern_spans(text: str) -> list[Span]:
    """Return the leftmost matches of each kind that pass validation, ordered by kind and start.

    Matches of the same kind never overlap, and rejected matches are not rescanned. Runs in time
    linear in the text length, even for very long words or numbers.
    """
    spans = [("email", start, end) for start, end in _find_emails(text)]
    detectors = (
        ("ip", _IP, _is_ip),
        ("card", _CARD, is_card),
        ("phone", _PHONE, _is_phone),
    )
    for kind, pattern, is_valid in detectors:
        spans += [
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return spans


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield email offsets by matching each domain, then scanning backwards for the local part."""
    min_start = 0
    for domain in _DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARACTERS)
        )
        min_start = domain.start()
        if start < domain.start():
            yield start, (min_start := domain.end())


def _is_ip(match: str) -> bool:
    octets = (octet.lstrip("0") for octet in match.split("."))
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _extract_digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]


def is_card(match: str) -> bool:
    """Return whether the match has 13 to 19 digits and a valid Luhn checksum."""
    digits = _extract_digits(match)[::-1]
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 13 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= len(_extract_digits(match)) <= 15
