"""A quality classifier: regularised quadratic discriminant analysis (Friedman, 1989) over document statistics.

Good and poor documents are modelled as Gaussians with separate covariance matrices. This suits the task because the
statistics of good text cluster tightly, while low-quality text deviates from them in many directions.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventspans.llm.columns import as_matrix, map_text_chunks, matrix_to_list_array
from eventspans.llm.words import (
    Words,
    byte_class,
    flatten_to_bytes,
    in_class,
    segment_ids,
    reduce_segments,
    split_words,
)

_BYTE_CLASSES = {
    "capitals": byte_class(rb"[A-Z]"),
    "digits": byte_class(rb"[0-9]"),
    "punctuation": byte_class(rb"[.,;:]"),
    "exclamations": byte_class(rb"[!?]"),
    "symbols": byte_class(rb"[#$%&*+/<=>@\[\\\]^_`{|}~]"),
}
_NON_WHITESPACE = byte_class(rb"\S")
_NON_NEWLINE = byte_class(rb"[^\r\n]")
_ALPHANUMERIC = byte_class(rb"[A-Za-z0-9\x80-\xff]")

STATISTICS = [
    "words",
    "word_length",
    "line_length",
    "commonest_word",
    "repeated_words",
    "doubled_words",
    "bare_signs",
    "repeated_lines",
    *_BYTE_CLASSES,
]
_NUM_FEATURES = len(STATISTICS)


class Gaussian(NamedTuple):
    """The distribution of one class. `whitener` is the inverse Cholesky factor of its covariance, computed at fit time."""

    mean: np.ndarray
    whitener: np.ndarray
    log_weight: float

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return log(prior * density) up to a constant: `log_weight` minus half the squared Mahalanobis distance."""
        return (
            self.log_weight
            - np.square((features - self.mean) @ self.whitener.T).sum(axis=1) / 2
        )


class QualityModel(NamedTuple):
    poor: Gaussian
    good: Gaussian

    def probability(self, features: np.ndarray) -> np.ndarray:
        return np.exp(
            -np.logaddexp(
                0, self.poor.log_density(features) - self.good.log_density(features)
            )
        )


def compute_quality_statistics(
    docs: DataFrame, text: str = "text", into: str = "statistics"
) -> DataFrame:
    """Add an array column of `STATISTICS` over each full text. Values are always finite; null text is treated as empty.

    Sizes are log-transformed and proportions are arcsine-square-root-transformed to make them closer to Gaussian.
    """
    return docs.withColumn(
        into,
        map_text_chunks(
            _compute_chunk_statistics,
            pa.struct({"values": pa.list_(pa.float64())}),
            text,
        )["values"],
    )


def fit_quality_model(
    stats_df: DataFrame,
    label: str = "quality",
    statistics: str = "statistics",
    pooling: float = 0.05,
    shrinkage: float = 0.05,
) -> QualityModel:
    """Fit on all rows whose `label` is 0 (poor) or 1 (good). Only sufficient statistics are collected to the driver.

    Each class covariance is shrunk towards the pooled covariance by `pooling`, then towards the diagonal of overall
    variances by `shrinkage`, so it is invertible even for a single-row class. If either class has no rows, every
    document gets the same score: the smoothed fraction of good rows.
    """
    labelled_df = stats_df.select(
        F.col(label).cast("long").alias("label"), F.col(statistics).alias("point")
    )
    moments_df = (
        labelled_df.filter("label IN (0, 1) AND point IS NOT NULL")
        .mapInArrow(_compute_gram_matrices, "cell long, total double")
        .groupBy("cell")
        .sum("total")
    )
    moments = np.zeros((2, _NUM_FEATURES + 1, _NUM_FEATURES + 1))
    for flat_idx, total in moments_df.collect():
        moments.flat[flat_idx] = total

    class_counts = moments[:, 0, 0]
    log_priors = np.log((class_counts + 1) / (class_counts.sum() + 2))
    if not class_counts.all():
        return QualityModel(
            *(
                Gaussian(
                    np.zeros(_NUM_FEATURES),
                    np.zeros((_NUM_FEATURES, _NUM_FEATURES)),
                    prior,
                )
                for prior in log_priors
            )
        )

    pooled_cov = np.average(
        [_covariance(class_moments) for class_moments in moments],
        axis=0,
        weights=class_counts,
    )
    diagonal_cov = np.diag(np.diag(_covariance(moments.sum(axis=0))) + 1e-4)
    gaussians = []
    for class_moments, log_prior in zip(moments, log_priors):
        blended_cov = (1 - pooling) * _covariance(class_moments) + pooling * pooled_cov
        cholesky_factor = np.linalg.cholesky(
            (1 - shrinkage) * blended_cov + shrinkage * diagonal_cov
        )
        log_weight = log_prior - np.log(np.diag(cholesky_factor)).sum()
        gaussians.append(
            Gaussian(
                class_moments[0, 1:] / class_moments[0, 0],
                np.linalg.inv(cholesky_factor),
                log_weight,
            )
        )
    return QualityModel(*gaussians)


def score_quality(
    stats_df: DataFrame,
    model: QualityModel,
    statistics: str = "statistics",
    into: str = "score",
) -> DataFrame:
    """Add the probability that each document is good, rounded to nine decimals, without a shuffle.

    Expects the output of `compute_quality_statistics`. Rows with null `statistics` get a null score.
    """

    def score_batch(features: pa.Array) -> pa.Array:
        scores = np.zeros(len(features))
        null_mask = features.is_null().to_numpy(zero_copy_only=False)
        scores[~null_mask] = model.probability(
            as_matrix(features, _NUM_FEATURES)
        ).round(9)
        return pa.array(scores, mask=null_mask)

    return stats_df.withColumn(into, F.arrow_udf(score_batch, "double")(statistics))


def _covariance(moments: np.ndarray) -> np.ndarray:
    averages = moments / moments[0, 0]
    return averages[1:, 1:] - np.outer(averages[0, 1:], averages[0, 1:])


def _compute_gram_matrices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute each class's Gram matrix, prepending a column of ones to also capture the row count and feature sums."""
    moments = np.zeros((2, _NUM_FEATURES + 1, _NUM_FEATURES + 1))
    for batch in batches:
        features = np.insert(as_matrix(batch["point"], _NUM_FEATURES), 0, 1, axis=1)
        for label in (0, 1):
            class_features = features[batch["label"].to_numpy() == label]
            moments[label] += class_features.T @ class_features
    yield pa.record_batch({"cell": np.arange(moments.size), "total": moments.ravel()})


def _sum_per_document(words: Words, values: np.ndarray) -> np.ndarray:
    return reduce_segments(np.add, values, words.offsets)


def _smoothed_ratio(
    numerator: np.ndarray, denominator: np.ndarray, smoothing: int
) -> np.ndarray:
    """Return the ratio's arcsine square root, adding `smoothing` to the denominator to reduce noise in short texts."""
    return np.arcsin(np.sqrt(numerator / (denominator + smoothing)))


def _compute_chunk_statistics(texts: pa.Array) -> dict:
    text_bytes, text_offsets = flatten_to_bytes(texts)
    words = split_words(texts, _NON_WHITESPACE)
    lines = split_words(texts, _NON_NEWLINE)
    (word_bags, word_counts), (line_bags, line_counts) = words.bags(), lines.bags()
    n_bytes = np.diff(text_offsets)
    n_words = words.sizes
    vocab_bytes, vocab_offsets = flatten_to_bytes(words.vocabulary)
    is_symbol_only = (
        reduce_segments(np.add, in_class(vocab_bytes, _ALPHANUMERIC), vocab_offsets)
        == 0
    )
    repeats_previous = np.diff(segment_ids(n_words) << 32 | words.ids, prepend=-1) == 0

    values = {
        "words": np.log(n_words + 20),
        "word_length": np.log(
            (_sum_per_document(words, words.word_bytes[words.ids]) + 100)
            / (n_words + 20)
        ),
        "line_length": np.log((n_words + 20) / (lines.sizes + 1)),
        "commonest_word": _smoothed_ratio(
            reduce_segments(np.maximum, word_counts - 1, word_bags.offsets), n_words, 20
        ),
        "repeated_words": _smoothed_ratio(n_words - word_bags.sizes, n_words, 20),
        "doubled_words": _smoothed_ratio(
            _sum_per_document(words, repeats_previous), n_words, 20
        ),
        "bare_signs": _smoothed_ratio(
            _sum_per_document(words, is_symbol_only[words.ids]), n_words, 20
        ),
        "repeated_lines": _smoothed_ratio(
            _sum_per_document(
                line_bags, (line_counts - 1) * lines.word_bytes[line_bags.ids]
            ),
            n_bytes,
            100,
        ),
    }
    for name, char_class in _BYTE_CLASSES.items():
        values[name] = _smoothed_ratio(
            reduce_segments(np.add, in_class(text_bytes, char_class), text_offsets),
            n_bytes,
            100,
        )
    return {
        "values": matrix_to_list_array(
            np.column_stack([values[name] for name in STATISTICS])
        )
    }
