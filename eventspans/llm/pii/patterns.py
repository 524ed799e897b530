"""Strict patterns for well-formed PII and loose patterns for candidate spans. All searches run in linear time."""

import ipaddress
import re
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

BASE_KINDS = ["email", "ip", "card", "phone"]
KINDS = [*BASE_KINDS, "iban", "national_id", "birth_date", "secret"]


class Span(NamedTuple):
    """A range of code points from `start` (inclusive) to `end` (exclusive)."""

    kind: str
    start: int
    end: int


_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_EMAIL_FROM_WORD_START = re.compile(rf"(?<![A-Za-z0-9._%+-]){_EMAIL.pattern}")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_AT = r"(?: ?@ ?| ?[\[({]at[\])}] ?| at )"
_DOT = r"(?:\.| ?[\[({]dot[\])}] ?| dot )"
_LOOSE_EMAIL = re.compile(
    rf"(?<![\w.+-])[\w.+-]++{_AT}[\w-]++(?:{_DOT}[\w-]++)++", re.IGNORECASE
)
_DIGITS = "0123456789"
# (kind, prefilter characters, pattern). If given, a match needs one of the characters, so texts with none are skipped.
_LOOSE_PATTERNS = [
    ("email", "", _LOOSE_EMAIL),
    (
        "ip",
        ":",
        re.compile(r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}+:){2,7}+[0-9A-Fa-f]{1,4}+(?![\w:])"),
    ),
    (
        "iban",
        _DIGITS,
        re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b"),
    ),
    (
        "birth_date",
        _DIGITS,
        re.compile(
            r"\b[0-9]{1,4}+(?:([./-])[0-9]{1,2}\1|\.? [^\W\d]{3,9} )[0-9]{2,4}\b"
        ),
    ),
    ("birth_date", _DIGITS, re.compile(r"\b[A-Z][a-z]{2,8} [0-9]{1,2}, [0-9]{4}\b")),
    ("secret", "", re.compile(r"(?<![\w+/-])[A-Za-z0-9_+/-]{16,}+={0,2}")),
    ("secret", "=:", re.compile(r"""[=:]\s?["']?(?P<value>[^\s"',;]{6,}+)""")),
]
_NON_DIGITS = re.compile("[^0-9]+")
_DIGIT_GROUP = re.compile(r"\([0-9]++\)|\+?[0-9]+")
# Allowed digit counts for each numeric kind.
_DIGIT_COUNTS = {
    "phone": range(7, 16),
    "card": range(13, 20),
    "national_id": range(9, 12),
}
_MAX_DIGITS = max(map(max, _DIGIT_COUNTS.values()))


def find_base_spans(text: str) -> list[Span]:
    """Find well-formed emails, IPv4 addresses, card numbers and international phone numbers, ordered by kind and start.

    Within a kind, matches are leftmost and non-overlapping. A match that fails validation is dropped entirely.
    """
    spans = list(_find_email_spans(text)) if "@" in text else []
    if _has_digit(text):
        for kind, pattern in (("ip", _IP), ("card", _CARD), ("phone", _PHONE)):
            spans += [
                Span(kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(kind, match[0])
            ]
    return spans


def candidates(text: str) -> Iterator[Span]:
    """Yield candidate PII spans, favouring recall. Most are false positives, and many overlap.

    Whether a span is a candidate depends only on its content and the adjacent characters.
    """
    for kind, prefilter_chars, pattern in _LOOSE_PATTERNS:
        if not prefilter_chars or any(char in text for char in prefilter_chars):
            group = "value" if "value" in pattern.groupindex else 0
            yield from (
                Span(kind, *match.span(group)) for match in pattern.finditer(text)
            )
    if _has_digit(text):
        yield from _find_number_spans(text)


def is_valid(kind: str, value: str) -> bool:
    """Return whether `value` passes the checksum or range check for `kind`, or False if the kind has no check."""
    digits = extract_digits(value)
    match kind:
        case "card":
            return 13 <= len(digits) <= 19 and luhn_remainder(digits) == 0
        case "phone":
            return 9 <= len(digits) <= 15
        case "iban":
            return iban_remainder(value.replace(" ", "")) == 1
        case "ip" if ":" in value:
            try:
                return not ipaddress.IPv6Address(value).is_loopback
            except ValueError:
                return False
        case "ip":
            return all(
                int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split(".")
            )
    return False


def extract_digits(value: str) -> str:
    return _NON_DIGITS.sub("", value)


def luhn_remainder(digits: str) -> int:
    return (
        sum(
            sum(divmod(int(digit) << (i & 1), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
    )


def iban_remainder(compact_iban: str) -> int:
    return (
        int("".join(str(int(char, 36)) for char in compact_iban[4:] + compact_iban[:4]))
        % 97
    )


def _has_digit(text: str) -> bool:
    return any(digit in text for digit in _DIGITS)


def _find_email_spans(text: str) -> Iterator[Span]:
    """Yield emails that begin a word or directly follow another email. Searching inside words would be quadratic."""
    offset = 0
    while match := _EMAIL.match(text, offset) or _EMAIL_FROM_WORD_START.search(
        text, offset
    ):
        yield Span("email", *match.span())
        offset = match.end()


def _find_number_spans(text: str) -> Iterator[Span]:
    """Yield every sequence of adjacent digit groups, once for each kind that allows its digit count."""
    groups, end = deque(maxlen=_MAX_DIGITS), 0
    for group in _DIGIT_GROUP.finditer(text):
        if group.start() - end > 1 or text[end : group.start()] not in " .-/":
            groups.clear()
        end = group.end()
        groups.appendleft((group.start(), len(group[0].strip("+()"))))
        total_digits = 0
        for start, n_digits in groups:
            total_digits += n_digits
            yield from (
                Span(kind, start, end)
                for kind, counts in _DIGIT_COUNTS.items()
                if total_digits in counts
            )
