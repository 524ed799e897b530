"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eventspans.llm import queries
from eventspans.llm.pii.boosting import fit_calibration, fit_forest, sigmoid
from eventspans.llm.pii.detector import detect_pii, fit_detector
from eventspans.llm.pii.examples import generate_synthetic_examples
from eventspans.llm.pii.patterns import find_base_spans, candidates
from tests.llm.support import EDGE_CASE_TEXTS, column, documents, read_sample_rows

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def brute_force_pii_matches(text: str) -> list[tuple[str, int, int]]:
    def is_valid(kind: str, value: str) -> bool:
        digits = [int(char) for char in reversed(value) if char.isdigit()]
        luhn_sum = sum(digits[::2]) + sum(
            2 * digit - 9 * (digit > 4) for digit in digits[1::2]
        )
        if kind == "ip":
            return max(map(int, value.split("."))) <= 255
        if kind == "card":
            return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    matches = (
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


@pytest.fixture(scope="module")
def corpus(spark, sample_dir):
    return queries.read_table(spark, sample_dir, "documents")


@pytest.fixture(scope="module")
def detector(corpus):
    return fit_detector(generate_synthetic_examples(corpus))


@pytest.fixture(scope="module")
def redact(spark, detector):
    return lambda texts: column(
        detect_pii(documents(spark, list(texts)), detector), "personal.redacted"
    )


@settings(deadline=None, database=None, max_examples=2000)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a_@.+- (é01",
                "a@b.c",
                "1.2",
                "00255",
                "256",
                "+4712345",
                "4111111111111111",
            ]
        )
    )
)
def test_base_spans_match_reference_patterns(fragments):
    assert find_base_spans("".join(fragments)) == brute_force_pii_matches(
        "".join(fragments)
    )


def test_trees_learn_feature_interaction_and_calibration_recovers_probabilities():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(8000, 5))
    true_probabilities = np.where(
        (features[:, 0] > 0.3) ^ (features[:, 1] > -0.3), 0.9, 0.1
    )
    labels = rng.random(8000) < true_probabilities
    margins = fit_forest(features[:6000], labels[:6000]).margins(features[6000:])
    slope, intercept = fit_calibration(margins, labels[6000:])
    assert (
        np.abs(sigmoid(slope * margins + intercept) - true_probabilities[6000:]).mean()
        < 0.1
    )


def test_classifier_detects_pii_missed_by_strict_patterns(redact):
    cases = {
        "Write to kari [at] example [dot] org today.": "Write to [EMAIL] today.",
        "We answer on (415) 555-0134, day and night.": "We answer on [PHONE], day and night.",
        "Paid with 4111 1111 1111 1111 12/27 at last.": "Paid with [CARD] 12/27 at last.",
        "It came from 2001:db8:85a3::8a2e:7334 again.": "It came from [IP] again.",
        "Send it to DE89 3704 0044 0532 0130 00 please.": "Send it to [IBAN] please.",
        "Their SSN: 219-09-9999 was lost.": "Their SSN: [NATIONAL_ID] was lost.",
        "Kim was born 14/03/1982 in Oslo.": "Kim was born [BIRTH_DATE] in Oslo.",
        '😀 token = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b" 😀': '😀 token = "[SECRET]" 😀',
        "My phone is 4155550134 now.": "My phone is [PHONE] now.",
        'password = "correcthorsebattery"': 'password = "[SECRET]"',
        "Email kari at example.com today": "Email [EMAIL] today",
        "Ring 00 33 1 42 68 53 00 today.": "Ring [PHONE] today.",
        "Mail kari [at] a.b.c.d.e.f.example.org now.": "Mail [EMAIL] now.",
    }
    assert redact(cases) == list(cases.values())


def test_context_prevents_false_positives(redact):
    texts = [
        "My order is 4155550134 now.",
        "It was published 14/03/1982 in Oslo.",
        "See commit 9f86d081884c7d659a2feaa0c55ad015a3bf4f1b for more.",
        "ISBN 978-3-161-48410-0, printed 1990-2004, cost 1 250 000 in all.",
        "Licensed under the Apache License, Version 2.0. We met at 12:30:45 at example.com.",
        "The count was 4111111111111112 and pi is 3.14159265.",
        "Their key responsibilities are these: internationalisation and documentation.",
    ]
    assert redact(texts) == texts


@pytest.mark.parametrize(
    "text",
    [
        "Email kari at example.com",
        "pwd: correcthorse",
        "from dead:beef::cafe",
        "aZ" * 12,
    ],
)
def test_candidates_do_not_depend_on_distant_text(text):
    spans = set(candidates(text))
    assert spans and spans == {
        span
        for span in candidates(f"{text}\n\nFollow @kari: 1 dot")
        if span.end <= len(text)
    }


def test_high_precision_and_recall_on_unseen_examples(corpus, detector):
    rows = detect_pii(
        generate_synthetic_examples(corpus, examples=3000, seed=7), detector
    ).collect()
    true_spans = {(i, *span) for i, row in enumerate(rows) for span in row.spans}
    predicted_spans = {
        (i, *span[:3]): span.base
        for i, row in enumerate(rows)
        for span in row.personal.spans
    }
    assert len(true_spans & predicted_spans.keys()) > 0.95 * len(true_spans)
    assert (
        np.mean(
            [
                span in true_spans
                for span, is_base in predicted_spans.items()
                if not is_base
            ]
        )
        > 0.97
    )


def test_overlapping_base_spans_are_preserved_and_redacted_once(spark, detector):
    (result,) = column(
        detect_pii(documents(spark, ["é a@10.0.0.1 é"]), detector), "personal"
    )
    assert result == (
        [("email", 2, 12, True, 1), ("ip", 4, 12, True, 1)],
        "é [EMAIL] é",
    )


def test_edge_case_and_adversarial_texts_without_pii_are_unchanged(redact):
    texts = [
        *EDGE_CASE_TEXTS,
        "7" * 300_000,
        "a" * 300_000 + "@",
        "1." + "9" * 9000 + ".1.1",
        "a." * 100_000 + "@",
    ]
    assert redact(texts) == texts
    assert redact(["word " * 200_000 + "a@b.no"]) == ["word " * 200_000 + "[EMAIL]"]


def test_rejects_insufficient_training_examples(corpus):
    with pytest.raises(ValueError):
        fit_detector(generate_synthetic_examples(corpus).limit(0))


def test_personal_data_query_matches_brute_force_without_false_positives(
    spark, sample_dir
):
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_rows(sample_dir, "documents")
    }
    rows = queries.personal_data(spark, sample_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        expected = brute_force_pii_matches(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in expected]
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in expected) for kind in REFERENCE_PATTERNS
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        # The corpus also contains PII the base patterns miss: secrets, and valid card numbers next to another number.
        text = texts[row.doc_id]
        secrets = [
            f"secret:{match.start(1)}:{match.end(1)}"
            for match in re.finditer(r'(?i)token = "(\w+)"', text)
        ]
        card_matches = re.finditer(r"\b[0-9]{16}\b", text)
        cards = [
            f"card:{match.start()}:{match.end()}"
            for match in card_matches
            if brute_force_pii_matches(match[0])
        ]
        assert set(row.spans.split(",")) - {""} == {*serialized_spans, *secrets, *cards}
