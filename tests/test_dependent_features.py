"""The solver on features that depend on each other."""

from __future__ import annotations

import numpy as np

from solarcast.operators.lasso import enumerate_signs, settle_signs, solve_lasso


def test_dependent_features_are_solved():
    """Made-up features, nine of them, of which several are sums of others."""
    draw = np.random.default_rng(5)
    G, c = [], []
    for n in range(200):
        x = draw.normal(size=(60, 9)) * 10.0 ** draw.integers(-2, 3, 9)
        x[:, 6:] = x[:, :3] + x[:, 3:6] * draw.integers(0, 2, 3)
        x = (x - x.mean(axis=0)) / x.std(axis=0)
        G.append(x.T @ x / 60)
        c.append(x.T @ (1000 * draw.normal(size=60) + 500 * x[:, n % 9]) / 60)
    alphas = np.tile((0.001, 0.1, 10.0), 200)
    G, c = np.repeat(G, 3, axis=0), np.repeat(c, 3, axis=0)
    w = solve_lasso(G, c, alphas)
    slope = c - np.einsum("bjk,bk->bj", G, w)
    a = alphas[:, None]
    off = np.where(w != 0, np.abs(slope - a * np.sign(w)), np.maximum(np.abs(slope) - a, 0))
    assert off.max() < 1e-6


def test_corrected_signs_solve_nearly_equal_features():
    """Made-up features that differ little, on which coordinate descent creeps."""
    draw = np.random.default_rng(7)
    x = draw.normal(size=(300, 80, 1)) + 0.05 * draw.normal(size=(300, 80, 6))
    x = (x - x.mean(axis=1, keepdims=True)) / x.std(axis=1, keepdims=True)
    y = x @ draw.normal(size=6) + draw.normal(size=(300, 80))
    G, c = np.einsum("bni,bnj->bij", x, x) / 80, np.einsum("bni,bn->bi", x, y) / 80
    alphas = np.resize((0.001, 0.01, 0.1), 300)
    w, ok = settle_signs(G, c, alphas, np.sign(c))
    expected, solved = enumerate_signs(G, c, alphas)
    assert solved.all() and ok.mean() > 0.9
    np.testing.assert_allclose(w[ok], expected[ok], rtol=1e-9, atol=1e-9)
