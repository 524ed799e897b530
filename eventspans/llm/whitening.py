"""PCA whitening: centre embeddings, project them onto their principal components and scale to unit variance.

Raw embeddings share a few dominant directions, which inflate the similarity of unrelated texts. After whitening, all
retained components contribute equally to distances. Fitting never builds the covariance matrix or shuffles vectors.
"""

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventspans.llm.columns import matrix_to_list_array
from eventspans.llm.lanczos import leading_singular_vectors
from eventspans.llm.row_matrix import RowMatrix, finite_rows


class WhiteningModel(NamedTuple):
    """A fitted PCA whitening transform.

    rows, totals: the number of training vectors and their per-dimension sums.
    remainder: correction for rounding error in the mean `totals / rows`. Matters for vectors far from the origin.
    components, deviations: unit covariance eigenvectors (as columns) and their standard deviations, in descending order.
    explained: the explained variance ratio of each component.
    identity_error: the maximum absolute difference between the measured whitened covariance and the identity matrix.
    """

    rows: int
    totals: np.ndarray
    remainder: np.ndarray
    components: np.ndarray
    deviations: np.ndarray = np.empty(0)
    explained: np.ndarray = np.empty(0)
    identity_error: float = 0.0

    def centre(self, vectors: np.ndarray) -> np.ndarray:
        return vectors - self.totals / self.rows - self.remainder

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return self.centre(vectors) @ self.components / self.deviations

    def integer_totals(self) -> list[int]:
        """Return the sums of integer vectors, using `remainder` to recover precision beyond a double's 53 bits."""
        means = (
            Fraction(total / self.rows) + Fraction(error)
            for total, error in zip(self.totals, self.remainder)
        )
        return [round(mean * self.rows) for mean in means]


def is_finite_vector(vector: Column | str) -> Column:
    """Check that a vector is non-null and contains no null, infinite or NaN entries."""
    return F.coalesce(
        F.forall(vector, lambda entry: F.abs(entry) < float("inf")), F.lit(False)
    )


def fit_whitening(
    vectors: DataFrame, column: str = "embedding", components: int = 32, block: int = 8
) -> WhiteningModel:
    """Fit the top `components` of the population covariance (divisor n), processing `block` directions per pass.

    Null, empty and non-finite vectors are ignored, as are those whose length is not the most common one. Duplicates
    are not removed. Zero-variance directions are dropped, so the model may have fewer components than requested, and
    has none if the input is empty or all vectors are identical. Components with equal variance form an arbitrary
    orthonormal basis of their eigenspace. Signs are chosen so each component's largest-magnitude entry is positive.
    """
    if components < 1 or block < 1:
        raise ValueError("components and block must be positive")
    matrix = RowMatrix.of(vectors, column)
    if not matrix.rows:
        return WhiteningModel(0, np.empty(0), np.empty(0), np.empty((0, 0)))
    (totals,) = matrix.total(lambda rows: rows.sum(axis=0, keepdims=True))
    approx_mean = totals / matrix.rows
    remainder, mean_squares = (
        matrix.total(lambda rows: _power_sums(rows - approx_mean)) / matrix.rows
    )
    variance = (mean_squares - remainder**2).sum()
    centring_model = WhiteningModel(
        matrix.rows, totals, remainder, np.empty((matrix.width, 0))
    )
    if variance <= 1e-12 * mean_squares.sum():
        return centring_model

    singular_values, axes = leading_singular_vectors(
        lambda map_fn: matrix.total(lambda rows: map_fn(centring_model.centre(rows))),
        matrix.width,
        np.sqrt(variance * matrix.rows),
        components,
        block,
    )
    axes *= np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(len(singular_values))])
    std_devs = singular_values / np.sqrt(matrix.rows)
    model = centring_model._replace(
        components=axes, deviations=std_devs, explained=std_devs**2 / variance
    )
    moments = matrix.total(lambda rows: _product_sums(model.apply(rows))) / matrix.rows
    covariance = moments[1:] - np.outer(moments[0], moments[0])
    return model._replace(
        identity_error=float(np.abs(covariance - np.eye(len(singular_values))).max())
    )


def whiten(
    df: DataFrame,
    model: WhiteningModel,
    column: str = "embedding",
    output_col: str = "whitened",
) -> DataFrame:
    """Add a column of whitened vectors. Null, non-finite or wrong-length vectors map to null."""

    def transform(batch: pa.Array) -> pa.Array:
        is_valid, matrix = finite_rows(batch, len(model.totals))
        return matrix_to_list_array(model.apply(matrix)).take(
            pa.array(np.cumsum(is_valid) - 1, mask=~is_valid)
        )

    # Mark the UDF nondeterministic so the optimiser does not duplicate it in every filter that uses its result.
    return df.withColumn(
        output_col, F.arrow_udf(transform, "array<double>").asNondeterministic()(column)
    )


def _power_sums(rows: np.ndarray) -> np.ndarray:
    return np.vstack([rows.sum(axis=0), np.square(rows).sum(axis=0)])


def _product_sums(rows: np.ndarray) -> np.ndarray:
    return np.vstack([rows.sum(axis=0), rows.T @ rows])
