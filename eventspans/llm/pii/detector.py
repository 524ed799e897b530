"""Classify candidate spans as PII using gradient-boosted trees and calibrated thresholds."""

from collections.abc import Iterator
from functools import partial
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from eventspans.llm.columns import (
    as_matrix,
    limit_arrow_batch_size,
    map_text_chunks,
    unique_column_name,
    valid_text,
)
from eventspans.llm.pii.boosting import Forest, fit_calibration, fit_forest, sigmoid
from eventspans.llm.pii.features import extract_features
from eventspans.llm.pii.patterns import KINDS, Span, find_base_spans, candidates

_SPAN_FIELDS = {"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}
SPANS_TYPE = pa.list_(pa.struct(_SPAN_FIELDS))

_DETECTED_SPANS_TYPE = pa.list_(
    pa.struct(_SPAN_FIELDS | {"base": pa.bool_(), "probability": pa.float64()})
)
_RESULT_TYPE = pa.struct({"spans": _DETECTED_SPANS_TYPE, "redacted": pa.string()})
_TRAINING_SCHEMA = pa.schema(
    {
        "example": pa.int64(),
        "kind": pa.string(),
        "point": pa.list_(pa.float64()),
        "label": pa.bool_(),
    }
)
_CANDIDATE_BATCH_SIZE = 4096


class PiiDetector(NamedTuple):
    forest: Forest
    calibration: np.ndarray
    thresholds: dict[str, float]

    def probability(self, features: np.ndarray) -> np.ndarray:
        slope, intercept = self.calibration
        return sigmoid(slope * self.forest.margins(features) + intercept)


def fit_detector(
    labelled_df: DataFrame, precision: float = 0.99, max_candidates: int = 50_000
) -> PiiDetector:
    """Train a detector on rows of `text` and its complete ground-truth `spans` (`kind`, `start`, `end`).

    The trees are fitted on a hash sample of at most `max_candidates` candidates. A quarter of the texts are held out
    to calibrate the scores and select, per kind, the lowest threshold of at least 0.5 that reaches `precision`.
    If a kind never reaches it, only its base spans are detected. Null `spans` are treated as empty.
    """
    examples_df = labelled_df.select(
        F.xxhash64("text").alias("example"), valid_text("text").alias("text"), "spans"
    )
    candidates_df = examples_df.mapInArrow(
        _label_candidates, from_arrow_schema(_TRAINING_SCHEMA)
    )
    sample = (
        candidates_df.orderBy(F.xxhash64(*_TRAINING_SCHEMA.names))
        .limit(max_candidates)
        .toArrow()
    )
    held_out = sample["example"].to_numpy() % 4 == 0
    if held_out.all() or not held_out.any():
        raise ValueError(
            "the labelled texts hold too few candidates to fit and calibrate on"
        )

    features, labels = (
        as_matrix(sample["point"], len(sample["point"][0])),
        sample["label"].to_numpy(),
    )
    forest = fit_forest(features[~held_out], labels[~held_out])
    features, labels, kinds = (
        features[held_out],
        labels[held_out],
        sample["kind"].to_numpy()[held_out],
    )
    detector = PiiDetector(
        forest, fit_calibration(forest.margins(features), labels), {}
    )
    scores = detector.probability(features)
    thresholds = {
        kind: _select_threshold(scores[kinds == kind], labels[kinds == kind], precision)
        for kind in KINDS
    }
    return detector._replace(thresholds=thresholds)


def detect_pii(
    docs: DataFrame, detector: PiiDetector, text: str = "text", into: str = "personal"
) -> DataFrame:
    """Add a struct column with the detected PII `spans` and the `redacted` text, without a shuffle.

    Each span has a `kind`, a `start` and an exclusive `end` in code points, a `base` flag and a `probability`.
    Spans are sorted by kind, in `KINDS` order, and then by start. Base spans are always included and may overlap
    across kinds. Candidates above their threshold are added greedily if they overlap no selected span: highest
    probability first, with ties going to the longest and then the leftmost. `redacted` replaces each span with a tag
    such as [EMAIL], merging overlapping spans into one tag. Text without spans, including null, is unchanged.
    """
    limit_arrow_batch_size(docs.sparkSession)
    detection_col = unique_column_name(docs, f"{into}_found")
    result = F.col(detection_col).withField(
        "redacted", F.coalesce(F.col(detection_col)["redacted"], text)
    )
    detected_df = docs.withColumn(
        detection_col,
        map_text_chunks(partial(_detect_in_chunk, detector), _RESULT_TYPE, text),
    )
    return detected_df.withColumn(into, result).drop(detection_col)


def _label_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def generate_rows() -> Iterator[dict]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            true_spans = {
                Span(span["kind"], span["start"], span["end"])
                for span in row["spans"] or []
                if span
            }
            for span in candidates(row["text"]):
                features = [
                    float(value) for value in extract_features(row["text"], span)
                ]
                yield {
                    "example": row["example"],
                    "kind": span.kind,
                    "point": features,
                    "label": span in true_spans,
                }

    for row_batch in batched(generate_rows(), _CANDIDATE_BATCH_SIZE):
        yield pa.RecordBatch.from_pylist(list(row_batch), _TRAINING_SCHEMA)


def _select_threshold(
    scores: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    for threshold in np.unique(np.append(scores[~labels & (scores > 0.5)], 0.5)):
        accepted_labels = labels[scores > threshold]
        if len(accepted_labels) and accepted_labels.mean() >= precision:
            return float(threshold)
    return 1.0


def _detect_in_chunk(detector: PiiDetector, chunk: pa.Array) -> dict:
    texts = chunk.to_pylist()
    accepted_scores = [{} for _ in texts]
    candidate_spans = (
        (row_idx, span)
        for row_idx, text in enumerate(texts)
        for span in candidates(text)
    )
    for batch in batched(candidate_spans, _CANDIDATE_BATCH_SIZE):
        scores = detector.probability(
            np.array(
                [extract_features(texts[row_idx], span) for row_idx, span in batch],
                float,
            )
        )
        for (row_idx, span), score in zip(batch, scores):
            if score > detector.thresholds[span.kind]:
                accepted_scores[row_idx][span] = round(score, 6)

    spans = [
        _select_spans(text, span_scores)
        for text, span_scores in zip(texts, accepted_scores)
    ]
    return {
        "spans": spans,
        "redacted": [
            _redact(text, row_spans) if row_spans else None
            for text, row_spans in zip(texts, spans)
        ],
    }


def _select_spans(text: str, scores: dict[Span, float]) -> list[tuple]:
    selected = [(*span, True, 1.0) for span in find_base_spans(text)]
    if scores:
        covered = np.zeros(len(text), bool)
        for _, start, end, *_ in selected:
            covered[start:end] = True
        for span in sorted(
            scores,
            key=lambda span: (
                -scores[span],
                span.start - span.end,
                span.start,
                span.kind,
            ),
        ):
            if not covered[span.start : span.end].any():
                covered[span.start : span.end] = True
                selected.append((*span, False, scores[span]))
    return sorted(selected, key=lambda span: (KINDS.index(span[0]), span[1]))


def _redact(text: str, spans: list[tuple]) -> str:
    parts, offset = [], 0
    for kind, start, end, *_ in sorted(spans, key=lambda span: span[1]):
        if start >= offset:
            parts += [text[offset:start], f"[{kind.upper()}]"]
        offset = max(offset, end)
    return "".join([*parts, text[offset:]])
