"""Whitening against an eigendecomposition of the covariance. All vectors are made up for the tests."""

import numpy as np
import pytest

from siterisk.llm import whitening


def vectors(spark, rows, kind="array<double>"):
    return spark.createDataFrame(list(enumerate(rows)), f"vec_id long, embedding {kind}")


def coordinates(df, model, most=None):
    return np.array([r.whitened for r in whitening.whiten(df, model, most).orderBy("vec_id").collect()])


def test_far_from_the_origin(spark):
    rng = np.random.default_rng(1)
    x = np.floor(rng.normal(size=(500, 6)) @ np.diag([90, 50, 30, 9, 5, 3]) @ rng.normal(size=(6, 6))) + 1e6
    df = vectors(spark, x.tolist()).repartition(40)
    model = whitening.fit(df)
    centred = x - x.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    values, axes = values[::-1], axes[:, ::-1]
    assert np.allclose(model.variances, values, rtol=1e-9)
    assert np.allclose(np.abs((model.components * axes).sum(0)), 1, atol=1e-12)
    assert np.allclose(np.abs(coordinates(df, model, 4)), np.abs((centred @ axes / np.sqrt(values))[:, :4]), atol=1e-8)
    assert np.allclose(model.explained().sum(), 1)
    assert whitening.identity_error(df, model) < 1e-10


def test_small_variances_keep_their_digits(spark):
    """Variances differ by a factor of 10^18, more than the digits of a covariance in double precision."""
    rng = np.random.default_rng(2)
    q, _ = np.linalg.qr(rng.normal(size=(300, 3)) - 0.0)
    q -= q.mean(0)
    q, _ = np.linalg.qr(q)
    x = q * [1e4, 1.0, 1e-5]
    model = whitening.fit(vectors(spark, x.tolist()))
    assert np.allclose(np.sqrt(model.variances * 300), [1e4, 1.0, 1e-5], rtol=1e-4)


def test_directions_without_variance(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(50, 2))
    df = vectors(spark, np.column_stack([x, x.sum(1), np.full(50, 7.0)]).tolist())
    model = whitening.fit(df)
    assert model.components.shape == (4, 2)
    assert whitening.identity_error(df, model) < 1e-10
    assert {len(r) for r in coordinates(df, model)} == {2}


@pytest.mark.parametrize("rows", [[], [[1.0, 2.0]], [[1.0, 2.0]] * 30])
def test_too_few_different_vectors(spark, rows):
    df = vectors(spark, rows)
    model = whitening.fit(df)
    assert model.n == len(rows) and len(model.variances) == 0
    assert whitening.whiten(df, model).count() == len(rows)
    assert whitening.identity_error(df, model) == 0


def test_unusable_vectors_and_clashing_columns(spark):
    nan, inf = float("nan"), float("inf")
    rows = [[1.0, 2.0], None, [], [1.0, None], [nan, 1.0], [1.0, -inf], [1.0, 2.0, 3.0], [3.0, 1.0], [3.0, 1.0]]
    df = vectors(spark, rows, "array<float>").selectExpr("*", "'a' as whitened", "null as _more", "vec_id as n")
    good = whitening.usable(df)
    assert {r.vec_id for r in good.collect()} == {0, 7, 8}
    found = whitening.whiten(good, whitening.fit(good))
    assert found.columns == ["vec_id", "embedding", "_more", "n", "whitened"]
    assert np.allclose(sorted(abs(r.whitened[0]) for r in found.collect()), [0.5**0.5, 0.5**0.5, 2**0.5])
