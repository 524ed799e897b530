"""Exact squared distances between fixed-point vectors and their mean.

The mean of n integer vectors is fractional, but a squared distance from it is an integer once scaled by n squared.
The scaled value overflows a long at tens of millions of vectors, so it is returned as a decimal.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_PRECISION = 38


def scaled_squared_distance(
    vector: Column | str, totals: Sequence[int], n_rows: int
) -> Column:
    """Return the sum of (`n_rows` * x - total) squared over a `vector` of longs, as a decimal.

    Returns null if the result exceeds 38 digits, or if the vector is null, contains a null or differs in length from
    `totals`.
    """

    def compute_distances(batch: pa.Array) -> pa.Array:
        is_valid = pc.list_value_length(batch).fill_null(-1).to_numpy() == len(totals)
        values = batch.filter(is_valid).flatten()
        shape = (is_valid.sum(), len(totals))
        has_no_nulls = (
            values.is_valid().to_numpy(zero_copy_only=False).reshape(shape).all(axis=1)
        )
        is_valid[is_valid] = has_no_nulls
        distances = _scaled_squared_distances(
            values.fill_null(0).to_numpy().reshape(shape)[has_no_nulls], totals, n_rows
        )
        decimals = pa.array(
            [dist if dist < 10**_DECIMAL_PRECISION else None for dist in distances],
            pa.decimal128(_DECIMAL_PRECISION),
        )
        return decimals.take(pa.array(np.cumsum(is_valid) - 1, mask=~is_valid))

    # Mark the UDF nondeterministic so the optimiser does not copy it into each projection that uses its result.
    return F.arrow_udf(
        compute_distances, f"decimal({_DECIMAL_PRECISION}, 0)"
    ).asNondeterministic()(vector)


def _scaled_squared_distances(
    points: np.ndarray, totals: Sequence[int], n_rows: int
) -> np.ndarray:
    """Compute n * n * (d . d) - 2 * n * (d . r) + r . r for each vector, where total = n * q + r and d = x - q.

    The dot products d . d and d . r almost always fit in a long, leaving only a few big-integer operations per vector.
    """
    totals = np.array(totals, object)
    quotients = totals // n_rows
    remainders = totals % n_rows
    if not points.size:
        return np.zeros(len(points), object)
    max_offset = np.abs(
        np.array([points.min(axis=0), points.max(axis=0)]).astype(object) - quotients
    ).max()
    dtype = (
        np.int64
        if max(
            len(totals) * max_offset * max(max_offset, n_rows), np.abs(quotients).max()
        )
        < 1 << 63
        else object
    )
    offsets = points.astype(dtype) - quotients.astype(dtype)
    squared_norms = (offsets * offsets).sum(axis=1).astype(object)
    cross_terms = (offsets @ remainders.astype(dtype)).astype(object)
    return (
        n_rows * n_rows * squared_norms
        - 2 * n_rows * cross_terms
        + remainders @ remainders
    )
