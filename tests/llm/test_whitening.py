"""Test whitening against a dense eigendecomposition."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from eventspans.llm import queries
from eventspans.llm.exact_distances import scaled_squared_distance
from eventspans.llm.lanczos import bidiagonalise, leading_singular_vectors
from eventspans.llm.whitening import fit_whitening, whiten
from tests.llm.support import get_physical_plan, read_sample_rows

INVALID_VECTORS = [
    None,
    [1.0, None, 2.0],
    [1.0, float("nan"), 2.0],
    [float("-inf"), 1.0, 2.0],
]


def make_matrix_with_spectrum(spectrum, rows: int = 300) -> np.ndarray:
    rng = np.random.default_rng(1)
    left, right = (
        np.linalg.qr(rng.standard_normal((size, len(spectrum))))[0]
        for size in (rows, len(spectrum))
    )
    return left * spectrum @ right.T


def embeddings(vectors: list) -> pa.Table:
    ids = pa.array(range(len(vectors)), pa.int64())
    return pa.table(
        {"vec_id": ids, "embedding": pa.array(vectors, pa.list_(pa.float64()))}
    )


def test_block_size_one_yields_bidiagonal_matrix_and_orthonormal_bases():
    matrix = make_matrix_with_spectrum(np.linspace(9, 1, 20))
    reduced = bidiagonalise(
        lambda fn: fn(matrix), 20, np.linalg.norm(matrix), 20, block=1
    )
    damped = np.vstack([matrix, reduced.damping * np.eye(20)])
    left = damped @ reduced.weights
    assert np.count_nonzero(reduced.matrix) == 20 + 19
    assert left.T @ damped @ reduced.right == pytest.approx(reduced.matrix, abs=1e-12)
    for basis in (left, reduced.right):
        assert basis.T @ basis == pytest.approx(np.eye(20), abs=1e-13)


@pytest.mark.parametrize("block", [1, 5, 8, 100])
@pytest.mark.parametrize(
    "values",
    [
        np.linspace(1.01, 1, 64),
        10.0 ** np.linspace(3, -5, 64),
        np.repeat([3.0, 1.0], 32),
        np.repeat([2, 0], [3, 61]),
    ],
    ids=["flat", "steep", "tied", "low rank"],
)
def test_singular_vectors_are_accurate_to_double_precision(values, block):
    matrix = make_matrix_with_spectrum(values)
    singular_values, vectors = leading_singular_vectors(
        lambda fn: fn(matrix), 64, np.linalg.norm(matrix), 32, block
    )
    assert singular_values == pytest.approx(values[values > 0][:32], rel=1e-8)
    assert vectors.T @ vectors == pytest.approx(np.eye(len(singular_values)), abs=1e-13)
    assert (
        np.abs(matrix.T @ matrix @ vectors - vectors * singular_values**2).max()
        < 1e-12 * values[0] ** 2
    )


def test_top_components_of_high_dimensional_vectors_converge_in_few_passes():
    matrix = make_matrix_with_spectrum(1 / np.arange(1, 513), rows=600)
    passes = []
    norm = np.linalg.norm(matrix)
    singular_values, _ = leading_singular_vectors(
        lambda fn: passes.append(1) or fn(matrix), 512, norm, 8, 8
    )
    assert singular_values == pytest.approx(1 / np.arange(1, 9), rel=1e-12)
    assert len(passes) < 20


def test_invalid_vectors_are_excluded_from_fit_and_whiten_to_null(spark):
    valid_vectors = np.random.default_rng(2).integers(-9, 9, (40, 3)) * [1, 0, 3] + 1e12
    vectors = [
        *valid_vectors.tolist(),
        *valid_vectors[:5].tolist(),
        *INVALID_VECTORS,
        [],
        [1.0, 2.0],
    ]
    df = spark.createDataFrame(embeddings(vectors)).withColumns(
        dict.fromkeys(["width", "numbers"], F.lit("kept"))
    )
    model = fit_whitening(df)
    assert (model.rows, model.components.shape) == (45, (3, 2))
    assert model.explained.sum() == pytest.approx(1) and model.identity_error < 1e-12

    result_df = whiten(df, model)
    assert "Exchange" not in get_physical_plan(result_df) and result_df.columns == [
        *df.columns,
        "whitened",
    ]
    actual = [row.whitened for row in sorted(result_df.collect())]
    assert actual[45:] == [None] * 6
    assert np.array(actual[40:45]) == pytest.approx(np.array(actual[:5]), abs=1e-14)
    assert np.mean(actual[:45], axis=0) == pytest.approx([0, 0], abs=1e-12)
    assert np.cov(np.transpose(actual[:45]), bias=True) == pytest.approx(
        np.eye(2), abs=1e-12
    )


@pytest.mark.parametrize("vectors", [[], INVALID_VECTORS, [[], []], [[0.1, 0.7]] * 3])
def test_zero_variance_yields_no_components(spark, tmp_path, vectors):
    pq.write_table(embeddings(vectors), tmp_path / "embeddings.parquet")
    assert queries.whitened_embeddings(spark, str(tmp_path)).collect() == []


def test_query_matches_dense_eigendecomposition(spark, sample_dir):
    rows = sorted(
        read_sample_rows(sample_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    quantised = (
        np.floor(64 * np.array([row["embedding"] for row in rows])).astype(np.int64)
        + 1_000_000
    )
    scaled = len(rows) * quantised - quantised.sum(axis=0)
    centred = scaled / len(rows)
    variances, eigenvectors = (
        array[..., ::-1] for array in np.linalg.eigh(centred.T @ centred / len(rows))
    )
    expected = centred @ eigenvectors[:, :32] / np.sqrt(variances[:32])

    table = (
        queries.whitened_embeddings(spark, sample_dir)
        .orderBy("vec_id", "component")
        .toArrow()
    )
    actual = {
        name: table[name].to_numpy().reshape(len(rows), 32)
        for name in table.column_names
    }
    assert (actual["component"] == np.arange(1, 33)).all() and (
        actual["n"] == len(rows)
    ).all()
    assert (actual["deviation"] == np.square(scaled).sum(axis=1, keepdims=True)).all()
    assert (
        np.abs(
            actual["whitened"] - expected * np.sign(actual["whitened"][0] * expected[0])
        ).max()
        < 1e-10
    )
    assert actual["explained"][0] == pytest.approx(
        variances[:32] / variances.sum(), rel=1e-12
    )
    assert actual["identity_error"].max() < 1e-12


def test_distances_are_exact_for_a_trillion_vectors(spark):
    row_count = 10**12 + 1
    totals = [10**18 + 12_345, -(10**18) - 7]
    near, far = [10**6 + 3, -(10**6)], [2 * 10**6, 5]
    df = spark.createDataFrame(
        enumerate([near, far, [2**62, 0], None, [1, None], [1]]),
        "at int, x array<long>",
    )
    actual = [
        value
        for _, value in sorted(
            df.select("at", scaled_squared_distance("x", totals, row_count)).collect()
        )
    ]
    assert actual[:2] == [
        sum((row_count * x - total) ** 2 for x, total in zip(vec, totals))
        for vec in (near, far)
    ]
    assert actual[2:] == [None] * 4


def test_deviations_stay_exact_beyond_double_precision_and_long_range(spark, tmp_path):
    quantised = [2**50 + 1 + offset for offset in [*range(40), 10**10, -(10**10)]]
    pq.write_table(
        embeddings([[value / 64] for value in quantised]),
        tmp_path / "embeddings.parquet",
    )
    expected = [(len(quantised) * value - sum(quantised)) ** 2 for value in quantised]
    actual = sorted(queries.whitened_embeddings(spark, str(tmp_path)).collect())
    assert [row.deviation for row in actual] == [*expected[:40], None, None]
    assert [row.wide_deviation for row in actual] == [None] * 40 + expected[40:]
