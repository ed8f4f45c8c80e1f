"""Model checks: closed forms, brute force, gradients and planted signals."""

import numpy as np
import pytest

from loadscope.models import linear
from loadscope.models.knn import knn_predict


def _frame(spark, X, y):
    rows = [(i, *map(float, x), float(t)) for i, (x, t) in enumerate(zip(X, y))]
    cols = ", ".join(f"x{j} double" for j in range(X.shape[1]))
    return spark.createDataFrame(rows, f"id int, {cols}, y double")


def test_least_squares_matches_numpy(spark):
    rng = np.random.default_rng(1)
    X = rng.normal(size=(200, 3)) * [1, 10, 2] + [0, 15, 1]
    y = X @ [0.5, -0.3, 2.0] + 4 + rng.normal(scale=0.1, size=200)
    m = linear.moments(_frame(spark, X, y), ["x0", "x1", "x2"], "y")
    b, w = linear.least_squares(m)
    ref = np.linalg.lstsq(np.c_[np.ones(200), X], y, rcond=None)[0]
    assert np.allclose([b, *w], ref, rtol=1e-9, atol=1e-9)


def test_collinear_features_give_minimum_norm(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=100)
    X = np.c_[x, 2 * x]
    y = 3 * x + 1
    b, w = linear.least_squares(linear.moments(_frame(spark, X, y), ["x0", "x1"], "y"))
    assert np.allclose(w, [0.6, 1.2], atol=1e-9) and b == pytest.approx(1.0)


def test_ridge_and_lasso_optimality(spark):
    rng = np.random.default_rng(3)
    X = rng.normal(size=(150, 3))
    y = X @ [1.0, 0.0, -2.0] + rng.normal(scale=0.5, size=150)
    m = linear.moments(_frame(spark, X, y), ["x0", "x1", "x2"], "y")
    mean, std = linear.standardization(m)
    Z = (X - mean) / std
    _, w = linear.ridge(m, 1.0)
    assert np.allclose(w, np.linalg.solve(Z.T @ Z + np.eye(3), Z.T @ (y - y.mean())), atol=1e-9)
    _, wl = linear.lasso(m, 0.2)
    grad = Z.T @ (y - y.mean() - Z @ wl) / len(y)  # subgradient conditions
    for g, wj in zip(grad, wl):
        assert abs(g - 0.2 * np.sign(wj)) < 1e-8 if wj != 0 else abs(g) <= 0.2 + 1e-8


def test_knn_matches_brute_force(spark):
    rng = np.random.default_rng(4)
    X = np.round(rng.normal(size=(120, 2)), 1)  # rounded to create distance ties
    y = rng.normal(size=120)
    df = _frame(spark, X, y)
    train, test = df.where("id < 90"), df.where("id >= 90")
    got = {r["id"]: r["predicted"] for r in knn_predict(train, test, ["x0", "x1"], ["id"], "y", k=5, radius=0.05).collect()}
    for i in range(90, 120):
        d = ((X[:90] - X[i]) ** 2).sum(axis=1)
        order = sorted(range(90), key=lambda j: (d[j], j))[:5]
        assert got[i] == pytest.approx(y[order].mean(), rel=1e-12)


def test_few_or_distant_neighbours(spark):
    """All training rows count when there are fewer than five, however far away they are."""
    df = _frame(spark, np.array([[0.0, 0.0], [1e9, 0.0], [0.0, -1e9], [5.0, 5.0]]), np.array([1.0, 2.0, 6.0, 0.0]))
    got = knn_predict(df.where("id < 3"), df.where("id = 3"), ["x0", "x1"], ["id"], "y").collect()
    assert [r["predicted"] for r in got] == [3.0]
    assert knn_predict(df.where("id < 0"), df, ["x0", "x1"], ["id"], "y").count() == 0
