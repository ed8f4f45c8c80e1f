"""Least-squares, ridge and lasso fits from distributed cross-product sums.

One aggregate pass computes n, the feature sums and all pairwise products
(partial sums combine map-side, so the pass scales with the table and
returns a (k+1) x (k+1) matrix regardless of row count). The small system
is then solved on the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Moments:
    """Sums over complete rows: n, sum x, sum y, sum x x', sum x y, sum y y."""

    def __init__(self, n: int, sx: np.ndarray, sy: float, sxx: np.ndarray, sxy: np.ndarray, syy: float):
        self.n, self.sx, self.sy, self.sxx, self.sxy, self.syy = n, sx, sy, sxx, sxy, syy

    @property
    def mean_x(self) -> np.ndarray:
        return self.sx / self.n

    @property
    def mean_y(self) -> float:
        return self.sy / self.n

    def centered(self) -> tuple[np.ndarray, np.ndarray]:
        """Centered Gram matrix and cross vector (sums, not means)."""
        m = self.mean_x
        gram = self.sxx - self.n * np.outer(m, m)
        cross = self.sxy - self.n * m * self.mean_y
        return gram, cross


def moments(df: DataFrame, features: list[str], label: str) -> Moments:
    """Cross-product sums over rows where every feature and the label are present."""
    k = len(features)
    rows = df.select(*[F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(features)],
                     F.col(label).cast("double").alias("y")).dropna()
    aggs = [F.count(F.lit(1)).alias("n"), F.sum("y").alias("sy"), F.sum(F.col("y") * F.col("y")).alias("syy")]
    for i in range(k):
        aggs.append(F.sum(f"x{i}").alias(f"sx{i}"))
        aggs.append(F.sum(F.col(f"x{i}") * F.col("y")).alias(f"sxy{i}"))
        for j in range(i, k):
            aggs.append(F.sum(F.col(f"x{i}") * F.col(f"x{j}")).alias(f"sxx{i}_{j}"))
    r = rows.agg(*aggs).first()
    n = int(r["n"])
    sx = np.array([r[f"sx{i}"] or 0.0 for i in range(k)])
    sxy = np.array([r[f"sxy{i}"] or 0.0 for i in range(k)])
    sxx = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            sxx[i, j] = sxx[j, i] = r[f"sxx{i}_{j}"] or 0.0
    return Moments(n, sx, r["sy"] or 0.0, sxx, sxy, r["syy"] or 0.0)


def least_squares(m: Moments) -> tuple[float, np.ndarray]:
    """Intercept and weights minimizing SSE; minimum-norm when features are collinear.

    Solved on centered sums (the intercept absorbs the means), which keeps
    the system well conditioned.
    """
    if m.n == 0:
        return float("nan"), np.full(len(m.sx), np.nan)
    gram, cross = m.centered()
    # Sums of products carry the rounding of their terms; directions this weak
    # relative to the strongest one are collinear features, not signal.
    w = np.linalg.lstsq(gram, cross, rcond=1e-10)[0]
    b = m.mean_y - float(m.mean_x @ w)
    return b, w


def standardization(m: Moments) -> tuple[np.ndarray, np.ndarray]:
    """Feature means and population standard deviations (0 becomes 1)."""
    mean = m.mean_x
    var = np.maximum(np.diag(m.sxx) / m.n - mean * mean, 0.0)
    std = np.sqrt(var)
    std[std == 0] = 1.0
    return mean, std


def ridge(m: Moments, alpha: float = 1.0) -> tuple[float, np.ndarray]:
    """Ridge on standardized features: min SSE + alpha |w|^2, intercept unpenalized."""
    mean, std = standardization(m)
    gram, cross = m.centered()
    gz = gram / np.outer(std, std)
    cz = cross / std
    w = np.linalg.solve(gz + alpha * np.eye(len(std)), cz)
    return m.mean_y, w


def lasso(m: Moments, alpha: float = 1.0, tol: float = 1e-14, max_iter: int = 100_000) -> tuple[float, np.ndarray]:
    """Lasso on standardized features: min SSE/(2n) + alpha |w|_1, by coordinate descent.

    Works on the k x k standardized Gram matrix only, so each sweep costs
    k^2 regardless of the number of rows.
    """
    mean, std = standardization(m)
    gram, cross = m.centered()
    g = gram / np.outer(std, std) / m.n
    c = cross / std / m.n
    k = len(c)
    w = np.zeros(k)
    for _ in range(max_iter):
        delta = 0.0
        for j in range(k):
            if g[j, j] <= 0:
                continue
            rho = c[j] - g[j] @ w + g[j, j] * w[j]
            new = np.sign(rho) * max(abs(rho) - alpha, 0.0) / g[j, j]
            delta = max(delta, abs(new - w[j]))
            w[j] = new
        if delta < tol:
            break
    return m.mean_y, w
