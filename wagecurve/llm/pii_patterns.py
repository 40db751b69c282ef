"""Regex patterns for PII, and the validation checks that every detection of a kind must pass."""

import ipaddress
import re
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone", "secret")

# Group 1 captures the candidate. The second alternative consumes a run that cannot start a match,
# which keeps the search linear.
PATTERNS = {
    "email": re.compile(
        r"([A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++)|[A-Za-z0-9._%+-]+"
    ),
    "ip": re.compile(r"([0-9]++(?:\.[0-9]++){3})|[0-9]+"),
    "card": re.compile(r"([0-9](?:[ -]?[0-9])++)"),
    "phone": re.compile(r"(\+[0-9][ ().0-9-]+[0-9])"),
}
CARD_DIGITS = range(14, 20)
PHONE_DIGITS = range(10, 16)
MIN_SECRET_LENGTH = 12

_DIGIT = re.compile("[0-9]")
_OCTET = re.compile("0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])")
_AT_SIGN = re.compile(r"\S ?(?:@|[(\[]at[)\]]) ?\S")
_LETTER = re.compile("[A-Za-z]")


class Span(NamedTuple):
    """A detected PII span, from code point ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int

    def order(self) -> tuple[int, int, int]:
        return self.start, KINDS.index(self.kind), self.end


def find_pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind, excluding implausible ones."""
    has_digit = _DIGIT.search(text)
    spans = (
        Span(kind, *match.span())
        for kind, pattern in PATTERNS.items()
        if ("@" in text if kind == "email" else has_digit)
        for match in pattern.finditer(text)
        if match[1] and is_plausible(kind, match[1])
    )
    return sorted(spans, key=Span.order)


def is_plausible(kind: str, value: str) -> bool:
    digits = _DIGIT.findall(value)
    match kind:
        case "email":
            return bool(_AT_SIGN.search(value))
        case "ip":
            parts = value.split(".")
            return (
                len(parts) == 4 and all(map(_OCTET.fullmatch, parts)) or _is_ipv6(value)
            )
        case "card":
            return len(digits) in CARD_DIGITS and _passes_luhn(digits)
        case "phone":
            return (
                len(digits) in PHONE_DIGITS
                and not value.isdigit()
                and not _LETTER.search(value)
            )
        case _:
            return len(value) >= MIN_SECRET_LENGTH and bool(
                digits and _LETTER.search(value)
            )


def _passes_luhn(digits: list[str]) -> bool:
    weighted = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return sum(value // 10 + value % 10 for value in weighted) % 10 == 0


def _is_ipv6(value: str) -> bool:
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return True
