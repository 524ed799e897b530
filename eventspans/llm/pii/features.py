"""Extract classifier features from a candidate span's format and surrounding context."""

import math
import re
from collections import Counter

from eventspans.llm.pii.patterns import KINDS, Span, extract_digits, is_valid

# Cue words for each kind of PII, in English, German, French and Spanish.
CUES = {
    "email": "email mail contact write reach kontakt courriel correo",
    "ip": "ip address host client login adresse dirección",
    "card": "card visa mastercard amex credit kreditkarte carte tarjeta",
    "phone": "phone tel call mobile cell fax telefon handy téléphone portable teléfono móvil",
    "iban": "iban account bank transfer konto compte cuenta",
    "national_id": "ssn security passport taxpayer identity ausweis sécurité dni",
    "birth_date": "born birth birthday dob geboren geburtsdatum née naissance nacimiento",
    "secret": "token key secret password passwd pwd bearer apikey passwort contraseña",
}
# Cue words for numbers and codes that are not PII.
NON_PII_CUES = (
    "order invoice isbn sku serial tracking ref item part version build commit sha checksum hash uuid total price "
    "published updated released bestellung rechnung commande facture pedido factura"
)

_CUE_SETS = {kind: frozenset(words.split()) for kind, words in CUES.items()}
_ALL_CUES = frozenset().union(*_CUE_SETS.values())
_NON_PII_CUE_SET = frozenset(NON_PII_CUES.split())
_CONTEXT_CHARS = 48
_MAX_CUE_DISTANCE = 20
_WORD = re.compile(r"[^\W\d_]+|[0-9]+")
_PART = re.compile(r"[^\W_]+")
_NUMBER_BEFORE = re.compile(r"[0-9)]([ ./:,-]?)\Z")
_NUMBER_AFTER = re.compile(r"([ ./:,-]?)[0-9]")
_ASSIGNMENT = re.compile(r"""[=:]\s?["']?\Z""")
_SEPARATORS = " .-/:("


def extract_features(text: str, span: Span) -> list[float]:
    """Return the feature vector for a candidate span. Its length is the same for every kind."""
    value = text[span.start : span.end]
    before = text[max(span.start - _CONTEXT_CHARS, 0) : span.start]
    after = text[span.end : span.end + _CONTEXT_CHARS]
    return [
        *(span.kind == kind for kind in KINDS),
        *_format_features(span.kind, value),
        *_context_features(span.kind, before, after),
    ]


def _format_features(kind: str, value: str) -> list[float]:
    digits = extract_digits(value)
    parts = _PART.findall(value) or [""]
    char_counts = Counter(value)

    def char_fraction(predicate) -> float:
        return sum(
            count for char, count in char_counts.items() if predicate(char)
        ) / len(value)

    return [
        is_valid(kind, value),
        len(value),
        len(digits),
        int(digits[0]) if digits else -1,
        len(digits) / len(value),
        char_fraction(str.isupper),
        char_fraction("0123456789abcdefABCDEF".__contains__),
        -sum(count * math.log2(count / len(value)) for count in char_counts.values())
        / len(value),
        len(parts),
        len(parts[0]),
        len(parts[len(parts) // 2]),
        len(parts[-1]),
        parts[-1].isalpha(),
        value.startswith("+"),
        any(char in char_counts for char in "@[{"),
        " dot " in value.lower(),
        *(char_counts[separator] for separator in _SEPARATORS),
    ]


def _context_features(kind: str, before: str, after: str) -> list[float]:
    words_before = _WORD.findall(before.lower())[::-1]
    words_after = _WORD.findall(after.lower())

    def cue_distance(words: list[str], cues: frozenset[str]) -> int:
        return next(
            (i for i, word in enumerate(words) if word in cues), _MAX_CUE_DISTANCE
        )

    def encode_adjacency(number_match: re.Match | None) -> int:
        return 0 if number_match is None else 1 if number_match[1] == " " else 2

    return [
        cue_distance(words_before, _CUE_SETS[kind]),
        cue_distance(words_after, _CUE_SETS[kind]),
        cue_distance(words_before, _ALL_CUES - _CUE_SETS[kind]),
        cue_distance(words_before, _NON_PII_CUE_SET),
        encode_adjacency(_NUMBER_BEFORE.search(before)),
        encode_adjacency(_NUMBER_AFTER.match(after)),
        before[-1:].isalpha() or after[:1].isalpha(),
        before.endswith(("'", '"')),
        _ASSIGNMENT.search(before) is not None,
    ]
