"""Compute the leading singular vectors of a tall distributed matrix X by Golub-Kahan-Lanczos bidiagonalisation.

Alternating products X v and X'u build orthonormal bases V and U such that U'XV is bidiagonal. Each new vector is
reorthogonalised against all previous vectors in its basis. The SVD of the small bidiagonal matrix gives the result.

Scanning the rows costs far more than the arithmetic, so each pass processes several vectors and the matrix is block
bidiagonal (Golub, Luk and Overton, 1981). U has as many rows as X and is never materialised: each task recomputes its
own rows as X times a small weight matrix, so a failed task can simply be retried.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np

# Applies a function to each row block of the matrix and sums the results.
BlockAggregator = Callable[[Callable[[np.ndarray], np.ndarray]], np.ndarray]

# An identity matrix scaled by this fraction of X's norm is stacked below X to keep the weights of U small when X is
# rank-deficient. The singular vectors are unchanged, and the shift in the singular values is removed exactly.
_DAMPING = 1e-3
_CONVERGENCE_TOLERANCE = 1e-14
# Singular values below this fraction of X's norm are numerically zero.
_ZERO_TOLERANCE = 1e-7


class Bidiagonal(NamedTuple):
    """Factorisation of damped X: X @ `right` = U @ `matrix`, where U = X @ `weights` and `right` are orthonormal."""

    matrix: np.ndarray
    right: np.ndarray
    weights: np.ndarray
    damping: float


def leading_singular_vectors(
    aggregate: BlockAggregator, num_cols: int, norm: float, k: int, block: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to `k` non-zero singular values in descending order, and their right singular vectors as columns.

    `norm` is the Frobenius norm of X.
    """
    bidiagonal = bidiagonalise(aggregate, num_cols, norm, k, block)
    _, damped_values, vt = np.linalg.svd(bidiagonal.matrix)
    values = _remove_damping(damped_values[:k], norm)
    return values, bidiagonal.right @ vt[: len(values)].T


def bidiagonalise(
    aggregate: BlockAggregator, num_cols: int, norm: float, k: int, block: int
) -> Bidiagonal:
    """Bidiagonalise X, adding `block` vectors per pass until the top `k` converge or V is a complete basis."""
    rng = np.random.default_rng(0)
    damping = _DAMPING * norm
    right = weights = images = np.empty((num_cols, 0))
    new_vectors = _extend_basis(right, rng.standard_normal((num_cols, block)), rng)
    matrix = np.empty((0, 0))
    coupling = np.empty((0, new_vectors.shape[1]))
    while True:
        compute_products = partial(
            _partial_products, fresh=new_vectors, weights=weights, coupling=coupling
        )
        products = aggregate(compute_products) + compute_products(
            damping * np.eye(num_cols)
        )
        image, overlap, gram = np.split(products, [num_cols, num_cols + len(matrix)])

        diagonal = np.linalg.cholesky(gram - overlap.T @ overlap).T
        diagonal_inv = np.linalg.inv(diagonal)
        image = (image - images @ overlap) @ diagonal_inv
        weights = np.hstack(
            [weights, (new_vectors - weights @ (coupling + overlap)) @ diagonal_inv]
        )
        matrix = np.block([[matrix, coupling], [np.zeros_like(coupling.T), diagonal]])
        right = np.hstack([right, new_vectors])
        images = np.hstack([images, image])
        if len(matrix) == num_cols:
            break

        new_vectors = _extend_basis(right, image / norm, rng)
        coupling = np.vstack(
            [
                np.zeros((len(matrix) - len(diagonal_inv), new_vectors.shape[1])),
                image.T @ new_vectors,
            ]
        )
        if _has_converged(matrix, coupling, norm, k, block):
            break
    return Bidiagonal(matrix, right, weights, damping)


def _partial_products(
    rows: np.ndarray, fresh: np.ndarray, weights: np.ndarray, coupling: np.ndarray
) -> np.ndarray:
    """Return this row block's contributions to X'u, U'u and u'u for the next unnormalised u = X v - U b.

    `fresh` holds the new right vectors v, and `coupling` is b.
    """
    left_basis = rows @ weights
    new_left = rows @ fresh - left_basis @ coupling
    return np.vstack(
        [rows.T @ new_left, left_basis.T @ new_left, new_left.T @ new_left]
    )


def _extend_basis(
    basis: np.ndarray, directions: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Return `directions` orthonormalised against `basis`, replacing linearly dependent columns with random ones."""
    dim, rank = basis.shape
    for vector in directions.T[: dim - rank]:
        vector = vector - basis @ (basis.T @ vector)
        if np.linalg.norm(vector) < _CONVERGENCE_TOLERANCE:
            vector = rng.standard_normal(dim)
        for _ in range(2):
            vector = vector - basis @ (basis.T @ vector)
            vector /= np.linalg.norm(vector)
        basis = np.column_stack([basis, vector])
    return basis[:, rank:]


def _has_converged(
    matrix: np.ndarray, coupling: np.ndarray, norm: float, k: int, block: int
) -> bool:
    """Check whether the top `k` singular vectors have converged.

    A singular value found `block` times may have a higher multiplicity, so it prevents convergence.
    """
    left, damped_values, _ = np.linalg.svd(matrix)
    values = _remove_damping(damped_values[:k], norm)
    may_repeat = any(
        high - low < _ZERO_TOLERANCE * norm
        for high, low in zip(values, values[block - 1 :])
    )
    residuals = np.linalg.norm(left[:, :k].T @ coupling, axis=1)
    return (
        len(matrix) >= k
        and residuals.max() < _CONVERGENCE_TOLERANCE * norm
        and not may_repeat
    )


def _remove_damping(damped_values: np.ndarray, norm: float) -> np.ndarray:
    squares = damped_values**2 - (_DAMPING * norm) ** 2
    return np.sqrt(squares[squares > (_ZERO_TOLERANCE * norm) ** 2])
