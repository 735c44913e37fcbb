"""Test whitening against a dense singular value decomposition and exact integer arithmetic."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from demandloom.literals import create_local_df
from demandloom.llm import queries, whitening
from tests.llm.corpus import read_table_rows


def create_vectors_df(spark, vectors, element_type="double"):
    schema = (
        f"vec_id long, embedding array<{element_type}>, whitened string, vector string"
    )
    rows = [(vec_id, vector, "old", "mine") for vec_id, vector in enumerate(vectors)]
    return create_local_df(spark, rows, schema).coalesce(3)


def whitened(df, model):
    return [
        row.whitened for row in whitening.whiten(df, model).orderBy("vec_id").collect()
    ]


def generate_rows_with_stddevs(stddevs, num_rows=400):
    """Generate zero-mean rows with the given standard deviations along random orthogonal axes."""
    rng, dim = np.random.default_rng(1), len(stddevs)
    noise = rng.normal(size=(num_rows, dim))
    basis = np.linalg.qr(noise - noise.mean(0))[0]
    rotation = np.linalg.qr(noise[:dim])[0]
    return basis * stddevs * math.sqrt(num_rows) @ rotation


def run_whitening_job(spark, data_dir, embeddings):
    columns = {"vec_id": range(len(embeddings)), "embedding": embeddings}
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})
    pq.write_table(pa.table(columns, schema), f"{data_dir}/embeddings.parquet")
    return (
        queries.cholesky_whitening(spark, str(data_dir))
        .orderBy("vec_id", "component")
        .collect()
    )


@pytest.mark.parametrize("size", [1, 2, 7, 16])
def test_solve_triangular_inverts_matrix_product(size):
    rng = np.random.default_rng(size)
    rows = rng.normal(size=(9, size))
    upper = np.triu(rng.random((size, size))) + np.eye(size)
    assert np.allclose(
        whitening.solve_triangular(rows @ upper, upper), rows, atol=1e-12
    )


def test_components_and_coordinates_match_dense_svd(spark):
    rows = generate_rows_with_stddevs([5, 4, 3, 2, 1, 0.5]) + 7
    df = create_vectors_df(spark, rows.tolist())
    model = whitening.fit(df, components=4)
    u, s, vt = np.linalg.svd(rows - rows.mean(0), full_matrices=False)
    signs = np.sign((model.components * vt[:4]).sum(1))
    assert np.abs(model.components - vt[:4] * signs[:, None]).max() < 1e-12
    assert np.abs(whitened(df, model) - u[:, :4] * signs * 20).max() < 1e-12
    assert model.explained() == pytest.approx((s**2 / (s**2).sum())[:4], rel=1e-12)
    assert (model.components.max(1) == np.abs(model.components).max(1)).all()
    assert model.passes == 2 and whitening.identity_error(df, model) < 1e-13


def test_extra_passes_recover_small_variances_of_ill_conditioned_data(spark):
    stddevs = np.logspace(0, -10, 6)
    rows = generate_rows_with_stddevs(stddevs)
    naive_variances = np.linalg.eigvalsh(rows.T @ rows / len(rows))[::-1]
    assert abs(naive_variances[-1] / stddevs[-1] ** 2 - 1) > 1

    df = create_vectors_df(spark, rows.tolist())
    model = whitening.fit(df)
    assert np.abs(model.variances / stddevs**2 - 1).max() < 1e-5
    assert model.passes > 2 and whitening.identity_error(df, model) < 1e-5


def test_large_mean_does_not_reduce_precision(spark):
    rows = np.random.default_rng(2).integers(0, 9, (70, 3))
    base_df, shifted_df = (
        create_vectors_df(spark, (rows + shift).tolist(), "long")
        for shift in (0, 10**15)
    )
    expected, actual = (
        np.array(whitened(df, whitening.fit(df))) for df in (base_df, shifted_df)
    )
    assert np.abs(expected - actual).max() < 1e-12


def test_drops_zero_variance_components(spark):
    x, y = np.random.default_rng(3).integers(0, 50, (2, 30))
    df = create_vectors_df(
        spark, np.column_stack([x, y, x + y, 0 * x + 4, x]).tolist(), "long"
    )
    model = whitening.fit(df, components=16)
    expected = np.linalg.eigvalsh(np.cov([x, y, x + y, x], bias=True))[:1:-1]
    assert model.variances == pytest.approx(expected, rel=1e-12)
    assert whitening.identity_error(df, model) < 1e-12


def test_equal_variances_yield_identity_covariance(spark):
    df = create_vectors_df(spark, [[1.0, 0.0], [-1.0, 0.0], [0.0, 1.0], [0.0, -1.0]])
    model = whitening.fit(df)
    assert model.explained() == pytest.approx([0.5, 0.5])
    assert np.allclose(np.cov(np.transpose(whitened(df, model)), bias=True), np.eye(2))


def test_fit_skips_invalid_vectors_and_counts_duplicates(spark):
    valid = [[0.0, 1.0], [0.0, 1.0], [3.0, 1.0]]
    invalid = [
        None,
        [],
        [None, 1.0],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1e200, 0.0],
        [1.0] * 5000,
    ]
    df = create_vectors_df(spark, invalid + valid)
    model = whitening.fit(df)
    assert (model.centre.count, model.variances.tolist()) == (3, pytest.approx([2]))
    actual = whitened(df, model)
    assert actual[: len(invalid)] == [None] * len(invalid)
    assert np.allclose(
        actual[len(invalid) :], np.array([[-1], [-1], [2]]) / math.sqrt(2)
    )
    assert whitening.whiten(df, model).columns == df.columns


def test_fit_uses_largest_dimension_when_frequencies_tie(spark):
    model = whitening.fit(
        create_vectors_df(spark, [[1.0], [2.0], [1.0, 0.0], [2.0, 5.0]])
    )
    assert model.centre == whitening.Centroid(2, [3.0, 5.0])


@pytest.mark.parametrize("embeddings", [[], [None, []], [[0.5, 0.25]] * 3])
def test_job_returns_no_rows_without_variance(spark, tmp_path, embeddings):
    assert run_whitening_job(spark, tmp_path, embeddings) == []


def test_job_drops_invalid_rows_and_fits_on_distinct_vectors(spark, tmp_path):
    embeddings = [[0.0], [0.001], [1.0], None, [None], [math.inf], [math.nan], [3e38]]
    actual = run_whitening_job(spark, tmp_path, embeddings)
    assert [row[:4] for row in actual] == [(vec_id, 1, 2, 64**2) for vec_id in range(3)]
    assert [row.whitened for row in actual] == pytest.approx([-1, -1, 1])


def test_deviation_is_null_on_long_overflow(spark, tmp_path):
    actual = run_whitening_job(spark, tmp_path, [[-1e9], [0.0], [1e9]])
    assert [row.deviation for row in actual] == [None, 0, None]


def test_job_matches_exact_sums_and_dense_svd(spark, small_dir):
    rows = sorted(
        read_table_rows(small_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    points = (
        np.floor(64 * np.array([row["embedding"] for row in rows])).astype(int) + 10**6
    )
    distinct = np.unique(points, axis=0)
    n, sums = len(distinct), distinct.sum(0)
    _, s, vt = np.linalg.svd((n * distinct - sums) / n, full_matrices=False)
    expected = (n * points - sums) / n @ vt[:16].T / s[:16] * math.sqrt(n)

    pdf = (
        queries.cholesky_whitening(spark, small_dir)
        .orderBy("vec_id", "component")
        .toPandas()
    )
    actual = {name: pdf[name].to_numpy().reshape(len(rows), 16) for name in pdf}
    assert (actual["component"] == np.arange(1, 17)).all() and (actual["n"] == n).all()
    assert (actual["deviation"].T == ((n * points - sums) ** 2).sum(1)).all()
    signs = np.sign((actual["whitened"] * expected).sum(0))
    assert np.abs(actual["whitened"] - expected * signs).max() < 1e-10
    assert np.allclose(actual["explained"], (s**2 / (s**2).sum())[:16], rtol=1e-12)
    assert actual["identity_error"].max() < 1e-13
