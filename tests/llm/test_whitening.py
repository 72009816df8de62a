"""Tests for whitening against an in-memory singular value decomposition of the full matrix."""

import numpy as np
import pytest

from footlights.llm.queries import whitened_embeddings
from footlights.llm.whitening import fit_whitening, identity_error, whiten


def create_vectors_df(spark, rows):
    vectors = spark.createDataFrame(list(rows), "vec_id long, embedding array<double>")
    return vectors.selectExpr("*", "'clash' AS whitened", "0 AS size", "1 AS count")


def generate_gaussian_vectors(count, std_devs, seed=0):
    rng = np.random.default_rng(seed)
    rotation = np.linalg.qr(rng.normal(size=(len(std_devs), len(std_devs))))[0]
    return rng.normal(size=(count, len(std_devs))) * std_devs @ rotation


def test_matches_numpy_svd_with_large_mean_offset(spark):
    points = generate_gaussian_vectors(400, np.linspace(9, 1, 11)) + 1e6
    vectors = create_vectors_df(spark, enumerate(points.tolist()))
    model = fit_whitening(vectors, 4)
    u, sigma, _ = np.linalg.svd(points - points.mean(axis=0), full_matrices=False)
    assert model.explained == pytest.approx((sigma**2 / (sigma**2).sum())[:4], rel=1e-9)
    actual = np.array(
        [row.whitened for row in whiten(vectors, model).orderBy("vec_id").collect()]
    )
    expected = u[:, :4] * 20
    assert actual == pytest.approx(
        expected * np.sign(actual[0] * expected[0]), abs=1e-7
    )


def test_preserves_small_components_lost_by_covariance_eigendecomposition(spark):
    points = generate_gaussian_vectors(500, np.logspace(0, -11, 12))
    vectors = create_vectors_df(spark, enumerate(points.tolist()))
    model = fit_whitening(vectors)
    expected = np.linalg.svd(points - points.mean(axis=0), compute_uv=False) ** 2 / 500
    assert model.variances == pytest.approx(expected, rel=1e-4, abs=0)
    assert identity_error(whiten(vectors, model), model) < 1e-4
    assert (
        abs(np.linalg.eigvalsh(np.cov(points.T, bias=True))[0] / expected[-1] - 1) > 1
    )


def test_drops_zero_variance_components(spark):
    points = np.repeat(
        generate_gaussian_vectors(4, np.ones(9)) + 1000.1, [40, 1, 1, 1], axis=0
    )
    vectors = create_vectors_df(spark, enumerate(points.tolist()))
    model = fit_whitening(vectors, 8)
    assert len(model.components) == 3 and model.explained.sum() == pytest.approx(1)
    assert identity_error(whiten(vectors, model), model) < 1e-9


def test_skips_invalid_vectors_and_handles_tied_variances(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [-1.0, 0.0]),
        (None, [0.0, 1.0]),
        (2**63 - 1, [0.0, -1.0]),
    ]
    invalid = [
        None,
        [],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
        [1.0, 2.0, 3.0],
    ]
    vectors = create_vectors_df(spark, [*valid_rows, *valid_rows, *enumerate(invalid)])
    model = fit_whitening(vectors)
    assert (model.count, model.variances.tolist()) == (8, pytest.approx([0.5, 0.5]))
    norms = [np.linalg.norm(row.whitened) for row in whiten(vectors, model).collect()]
    assert norms == pytest.approx([2**0.5] * 8)


@pytest.mark.parametrize("count", [0, 1, 30])
def test_empty_or_constant_input_has_no_components(spark, count):
    vectors = create_vectors_df(spark, [(7, [0.1, 0.7, -3.3])] * count)
    model = fit_whitening(vectors)
    assert [row.whitened for row in whiten(vectors, model).collect()] == [[]] * count
    assert identity_error(whiten(vectors, model), model) == 0


def test_whitened_embeddings_have_identity_covariance(spark, corpus_dir):
    actual = np.array(
        [row.whitened for row in whitened_embeddings(spark, corpus_dir).collect()]
    )
    assert np.cov(actual.T, bias=True) == pytest.approx(
        np.eye(actual.shape[1]), abs=1e-9
    )
