"""Lasso regression fitted per series from aggregated moments.

The Lasso on standardised features depends on the data only through the row
count, the means and the covariances of the features and target (the
covariance-update form of coordinate descent; Friedman, Hastie and Tibshirani,
J. Stat. Software 33(1), 2010). So every fit is two steps:

1. Spark aggregates moments per (series, block): the count, the sums of the
   variables and of their pairwise products. This is the only work that grows
   with the data; it is one code-generated hash aggregate with map-side
   partial aggregation.
2. A vectorised NumPy solver, run by ``mapInPandas`` over the small moment
   rows, merges blocks into the training window of each fold, standardises,
   and solves every (series, fold, alpha) problem of an Arrow batch together.

Blocks are the expanding-window pieces of a training set: fold f trains on
blocks 0..f. A fit on all training rows merges all blocks. Each block's sums
become a mean and co-moments about that mean; blocks are merged with the
pairwise update of co-moments (Chan, Golub and LeVeque), so no row is read
twice and no series is gathered into one task.

Objective, per series and alpha, with z the standardised features:
``(1 / 2m) * sum (y - b - z.w)^2 + alpha * sum |w_j|``. The intercept b is the
mean of y. Coordinate descent finds the signs of the solution; the active set
is then solved exactly from its optimality conditions and verified, so the
result is the exact optimum, not an early-stopped approximation.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from solarcast.constants import ALPHAS, FEATURES, N_FOLDS, TARGET
from solarcast.session import ship_package

REFIT_FOLD = N_FOLDS  # fold index of the fit on all training rows



def _pairs(k: int):
    return [(i, j) for i in range(k) for j in range(i, k)]


def block_moments(
    rows: DataFrame,
    keys: Sequence[str],
    block: str | None = "block",
    features: Sequence[str] = FEATURES,
    target: str = TARGET,
) -> DataFrame:
    """Moments per (keys, block): ``n``, ``sums`` and ``products``.

    ``sums`` holds the sum of each variable (features then target) and
    ``products`` the sums of pairwise products over the upper triangle, row
    by row. Plain sums keep the aggregation buffer small (one field each), so
    the aggregate stays inside whole-stage code generation; the solver turns
    them into means and co-moments. With ``block=None`` every row is in
    block 0.
    """
    cols = [*features, target]
    dbl = [F.col(c).cast("double") for c in cols]
    group = [*keys, (F.col(block) if block else F.lit(0)).cast("int").alias("block")]
    aggs = [F.count("*").alias("n")]
    aggs += [f(x).alias(f"_{n}{i}") for n, f in (("l", F.min), ("h", F.max)) for i, x in enumerate(dbl[:-1])]
    aggs += [F.sum(x).alias(f"_s{i}") for i, x in enumerate(dbl)]
    aggs += [F.sum(dbl[i] * dbl[j]).alias(f"_p{i}_{j}") for i, j in _pairs(len(cols))]
    agg = rows.groupBy(*group).agg(*aggs)
    return agg.select(
        *keys,
        "block",
        "n",
        F.array(*[F.col(f"_s{i}") for i in range(len(cols))]).alias("sums"),
        F.array(*[F.col(f"_p{i}_{j}") for i, j in _pairs(len(cols))]).alias("products"),
        F.array(*[F.col(f"_l{i}") for i in range(len(features))]).alias("low"),
        F.array(*[F.col(f"_h{i}") for i in range(len(features))]).alias("high"),
    )


def merge_moments(moments: DataFrame, keys: Sequence[str], features: int = len(FEATURES)) -> DataFrame:
    """Moment rows added up per ``keys``, in block 0: those of all the rows behind them together."""
    k = features + 1
    parts = {"sums": (F.sum, k), "products": (F.sum, len(_pairs(k))), "low": (F.min, features), "high": (F.max, features)}
    arrays = [F.array(*[f(F.col(c)[i]) for i in range(size)]).alias(c) for c, (f, size) in parts.items()]
    return moments.groupBy(*keys).agg(F.sum("n").alias("n"), *arrays).withColumn("block", F.lit(0)).select(*keys, "block", "n", *parts)


def _soft(u, a):
    return np.sign(u) * np.maximum(np.abs(u) - a, 0.0)


def _stationary(grad, wanted, c):
    """Whether the active set was really solved; with features that depend on each other it may not have been."""
    return np.all(np.abs(grad - wanted) <= 1e-10 * (1 + np.abs(c).max(axis=1, keepdims=True)), axis=1)


def _kkt_solve(G, c, alpha, w):
    """Solve each problem's active set exactly and keep the solutions that verify.

    Also returns the signs to try next: without the coefficients that changed
    their sign, and with the features that break the optimality conditions.
    """
    B, p = c.shape
    sign = np.sign(w)
    active = sign != 0
    codes = active.astype(np.int64) @ (1 << np.arange(p))
    out = w.copy()
    following = np.zeros((B, p))
    ok = np.zeros(B, dtype=bool)
    for code in np.unique(codes):
        sel = np.nonzero(codes == code)[0]
        A = np.nonzero(active[sel[0]])[0]
        cand = np.zeros((sel.size, p))
        if A.size:
            GAA = G[sel][:, A][:, :, A]
            rhs = c[sel][:, A] - alpha[sel, None] * sign[sel][:, A]
            try:
                cand[:, A] = np.linalg.solve(GAA, rhs[..., None])[..., 0]
            except np.linalg.LinAlgError:
                for r, b in enumerate(sel):
                    try:
                        cand[r, A] = np.linalg.solve(GAA[r], rhs[r])
                    except np.linalg.LinAlgError:
                        cand[r, A] = np.nan
        grad = c[sel] - np.einsum("bjk,bk->bj", G[sel], cand)
        a = alpha[sel, None]
        kept = np.sign(cand) == sign[sel]
        signs_hold = np.all(np.where(active[sel], kept, True), axis=1)
        bound = a * (1 + 1e-9) + 1e-12 * (1 + np.abs(c[sel]))
        following[sel] = np.where(active[sel], kept * sign[sel], np.where(np.abs(grad) > bound, np.sign(grad), 0.0))
        inactive_hold = np.all(np.where(active[sel], True, np.abs(grad) <= bound), axis=1)
        active_hold = _stationary(grad[:, A], a * sign[sel][:, A], c[sel])
        good = signs_hold & inactive_hold & active_hold & np.all(np.isfinite(cand), axis=1)
        out[sel[good]] = cand[good]
        ok[sel[good]] = True
    return out, ok, following


def settle_signs(G, c, alpha, signs, steps: int = 12):
    """Exact solutions reached from guessed ``signs`` by correcting them a few times, and which problems were solved.

    Ill-conditioned problems, on which coordinate descent creeps, mostly need a
    few corrections. The guesses of some problems go round in circles; those stay unsolved.
    """
    w, left = np.zeros_like(c), np.arange(len(c))
    for _ in range(steps):
        solved, ok, signs = _kkt_solve(G[left], c[left], alpha[left], signs)
        w[left[ok]] = solved[ok]
        left, signs = left[~ok], signs[~ok]
        if not left.size:
            break
    return w, ~np.isin(np.arange(len(c)), left)


def _objective(G, c, alpha, w):
    return 0.5 * w @ G @ w - c @ w + alpha * np.abs(w).sum()


def feature_sign_search(G, c, alpha, w0=None, max_steps: int = 10_000):
    """Exact Lasso solution of one problem by feature-sign search.

    Lee, Battle, Raina and Ng, "Efficient sparse coding algorithms", NIPS 2006:
    guess the signs, solve the equality-constrained quadratic on the active
    set, line-search over the sign changes, and repeat until the optimality
    conditions hold. The objective decreases at every step, so it ends in a
    finite number of steps. Warm-started from ``w0`` when given.

    Features that depend on each other leave directions in which only the
    penalty changes; such a direction is followed until a coefficient is zero.
    The search also ends when rounding in ``G`` lets no step lower the objective.
    """
    p = c.shape[0]
    w = np.zeros(p) if w0 is None else w0.astype(float).copy()
    usable = np.diag(G) > 0
    w[~usable] = 0.0
    tol = 1e-11 * (1.0 + np.abs(c).max() + alpha)
    lowest, lowest_w, stalled = _objective(G, c, alpha, w), w, 0
    for _ in range(max_steps):
        grad = G @ w - c
        theta = np.sign(w)
        active = theta != 0
        if np.all(np.abs(grad[active] + alpha * theta[active]) <= tol):
            viol = np.where(~active & usable, np.abs(grad) - alpha, -np.inf)
            i = int(np.argmax(viol))
            if viol[i] <= tol:
                return w
            theta[i] = -np.sign(grad[i])
            active[i] = True
        A = np.nonzero(active)[0]
        GAA = G[np.ix_(A, A)]
        rhs = c[A] - alpha * theta[A]
        target = np.linalg.lstsq(GAA, rhs, rcond=1e-13)[0]
        unsolved = rhs - GAA @ target
        endless = np.abs(unsolved).max() > tol
        d = np.zeros(p)
        d[A] = unsolved if endless else target - w[A]
        steps = [] if endless else [1.0]
        for j in A:
            if d[j] != 0:
                t = -w[j] / d[j]
                if t > 0 and (endless or t < 1):
                    steps.append(t)
        best_t, best_obj = None, np.inf
        for t in steps:
            cand = w + t * d
            for j in A:
                if d[j] != 0 and abs(t + w[j] / d[j]) <= 1e-15 * max(1.0, t):
                    cand[j] = 0.0
            val = _objective(G, c, alpha, cand)
            if val < best_obj:
                best_t, best_obj, best_w = t, val, cand
        if best_t is None:
            return w
        w = best_w
        stalled = 0 if best_obj < lowest - 1e-14 * abs(lowest) else stalled + 1
        if best_obj < lowest:
            lowest, lowest_w = best_obj, w
        if stalled > 4 * p:
            return lowest_w
    raise ArithmeticError(f"no Lasso solution verified after {max_steps} steps")


def enumerate_signs(G, c, alpha, max_features: int = 7):
    """Exact solutions by trying every sign pattern at once, for few features.

    Each feature is negative, zero or positive: 3^p patterns. For every
    pattern the active set is solved for all problems in one batched call and
    checked against the optimality conditions; the pattern that verifies is
    the solution. Returns the solutions and which problems were solved.
    """
    B, p = c.shape
    w = np.zeros((B, p))
    ok = np.zeros(B, dtype=bool)
    if p > max_features or B == 0:
        return w, ok
    usable = np.einsum("bjj->bj", G) > 0
    for code in range(3 ** p):
        signs = np.array([(code // 3 ** j) % 3 - 1 for j in range(p)], dtype=float)
        A = np.nonzero(signs)[0]
        todo = np.nonzero(~ok & np.all(usable[:, A], axis=1))[0] if A.size else np.nonzero(~ok)[0]
        if todo.size == 0:
            continue
        cand = np.zeros((todo.size, p))
        if A.size:
            GAA = G[todo][:, A][:, :, A]
            rhs = c[todo][:, A] - alpha[todo, None] * signs[A]
            det_ok = np.abs(np.linalg.det(GAA)) > 1e-300
            sol = np.zeros((todo.size, A.size))
            if det_ok.any():
                sol[det_ok] = np.linalg.solve(GAA[det_ok], rhs[det_ok][..., None])[..., 0]
            sol[~det_ok] = np.nan
            cand[:, A] = sol
        grad = c[todo] - np.einsum("bjk,bk->bj", G[todo], cand)
        a = alpha[todo, None]
        signs_hold = np.all(np.sign(cand[:, A]) == signs[A], axis=1) if A.size else np.ones(todo.size, bool)
        inactive = np.ones(p, dtype=bool)
        inactive[A] = False
        bound = a * (1 + 1e-9) + 1e-12 * (1 + np.abs(c[todo]))
        inactive_hold = np.all(np.where(inactive, np.abs(grad) <= bound, True), axis=1)
        active_hold = _stationary(grad[:, A], a * signs[A], c[todo])
        good = signs_hold & inactive_hold & active_hold & np.all(np.isfinite(cand), axis=1)
        w[todo[good]] = cand[good]
        ok[todo[good]] = True
        if ok.all():
            break
    return w, ok


def solve_lasso(G, c, alpha, cd_checks=(5, 20, 60)):
    """Exact Lasso solutions of ``min 0.5 w'Gw - c'w + alpha |w|_1`` for a stack of problems.

    ``G`` is (B, p, p) positive semi-definite with zero rows for constant
    features, ``c`` is (B, p) and ``alpha`` (B,). A short coordinate-descent
    pass runs on all problems at once and the signs it finds are corrected,
    solved exactly and verified. Problems whose signs are not settled by then (ill
    conditioned ones) are solved by trying every sign pattern in batched
    solves when there are few features, else one by one by feature-sign
    search.
    """
    B, p = c.shape
    w = np.zeros((B, p))
    done = np.zeros(B, dtype=bool)
    diag = np.einsum("bjj->bj", G)
    safe_diag = np.where(diag > 0, diag, 1.0)
    for sweep in range(1, max(cd_checks) + 1):
        idx = np.nonzero(~done)[0]
        if idx.size == 0:
            break
        Gi, ci, ai, di, si = G[idx], c[idx], alpha[idx], diag[idx], safe_diag[idx]
        wi = w[idx]
        for j in range(p):
            rho = ci[:, j] - np.einsum("bk,bk->b", Gi[:, j, :], wi) + di[:, j] * wi[:, j]
            wi[:, j] = np.where(di[:, j] > 0, _soft(rho, ai) / si[:, j], 0.0)
        w[idx] = wi
        if sweep in cd_checks:
            solved, ok = settle_signs(Gi, ci, ai, wi)
            w[idx[ok]] = solved[ok]
            done[idx[ok]] = True
    rest = np.nonzero(~done)[0]
    if rest.size:
        solved, ok = enumerate_signs(G[rest], c[rest], alpha[rest])
        w[rest[ok]] = solved[ok]
        for b in rest[~ok]:
            w[b] = feature_sign_search(G[b], c[b], alpha[b], w[b])
    return w


def standardised_problem(n, mean, comoment, p: int, constant):
    """Scaler and Lasso inputs from merged moments of p features and a target.

    Returns ``scale`` (population deviation, 1 for constant features), the
    correlation-form Gram matrix ``G`` and ``c = cov(x, y) / scale``.
    """
    var = np.einsum("bjj->bj", comoment)[:, :p] / n[:, None]
    # Sums that nearly cancel can leave no variance for a feature that varies by less than rounding.
    constant = constant | (var <= 0)
    scale = np.where(constant, 1.0, np.sqrt(np.maximum(var, 0.0)))
    cov = comoment / n[:, None, None]
    keep = (~constant).astype(float)
    G = cov[:, :p, :p] / (scale[:, :, None] * scale[:, None, :])
    G = G * keep[:, :, None] * keep[:, None, :]
    c = cov[:, :p, p] / scale * keep
    return scale, G, c


def _merge(ns, means, comoments):
    """Each series' blocks (n, mean, co-moment) merged into one set, exactly."""
    n = ns.sum(axis=1)
    mu = (ns[..., None] * means).sum(axis=1) / n[:, None]
    d = means - mu[:, None]
    return n, mu, comoments.sum(axis=1) + np.einsum("rb,rbi,rbj->rij", ns, d, d)


# Series whose moments are merged side by side; bounds the memory for series of many blocks.
MERGED_AT_ONCE = 1_000


def _training_sets(series: Sequence[list], k: int, with_folds: bool) -> Iterator[tuple]:
    """The merged moments of every fold's training blocks and of all blocks.

    ``series`` holds each series' blocks. Yields the series' positions, the fold, n, means, co-moments and which
    features are constant, each for many series at once: those with equally many blocks.
    """
    upper = np.triu_indices(k)
    sizes = np.array([len(blocks) for blocks in series])
    for size in np.unique(sizes):
        alike = np.flatnonzero(sizes == size)
        for start in range(0, alike.size, MERGED_AT_ONCE):
            at = alike[start:start + MERGED_AT_ONCE]
            blocks = [b for r in at for b in sorted(series[r], key=lambda b: b["block"])]
            part = lambda name: np.array([b[name] for b in blocks], dtype=float).reshape(at.size, size, -1)
            n, products, low, high = part("n")[..., 0], part("products"), part("low"), part("high")
            means = part("sums") / n[..., None]
            comoments = np.empty((at.size, size, k, k))
            comoments[..., upper[0], upper[1]] = comoments[..., upper[1], upper[0]] = products
            # Co-moments of each block about its own mean.
            comoments -= n[..., None, None] * (means[..., :, None] * means[..., None, :])
            whole = np.ones(at.size, dtype=bool)
            folded = (part("block")[..., 0] == np.arange(size)).all(axis=1) if with_folds and size == N_FOLDS + 1 else ~whole
            for fold, upto, of in [*[(f, f + 1, folded) for f in range(N_FOLDS)], (REFIT_FOLD, size, whole)]:
                if of.any():
                    constant = low[of, :upto].min(axis=1) == high[of, :upto].max(axis=1)
                    yield at[of], np.full(of.sum(), fold), *_merge(n[of, :upto], means[of, :upto], comoments[of, :upto]), constant


def fit_schema(key_fields: Sequence[T.StructField]) -> T.StructType:
    return T.StructType(
        [
            *key_fields,
            T.StructField("fold", T.IntegerType()),
            T.StructField("n_train", T.LongType()),
            T.StructField("intercept", T.DoubleType()),
            T.StructField("mean", T.ArrayType(T.DoubleType())),
            T.StructField("scale", T.ArrayType(T.DoubleType())),
            T.StructField("coefs", T.ArrayType(T.ArrayType(T.DoubleType()))),
        ]
    )


def moment_solver(keys: Sequence[str], p: int, alphas: Sequence[float], with_folds: bool):
    """A function that fits every fold and alpha for frames of ``keys`` and ``blocks``, the moments per block."""
    n_alpha = len(alphas)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if pdf.empty:
                continue
            at, fold, n, mu, C, constant = (np.concatenate(c) for c in zip(*_training_sets(list(pdf["blocks"]), p + 1, with_folds)))
            scale, G, c = standardised_problem(n, mu, C, p, constant)
            Grep = np.repeat(G, n_alpha, axis=0)
            crep = np.repeat(c, n_alpha, axis=0)
            arep = np.tile(np.asarray(alphas, dtype=float), len(at))
            w = solve_lasso(Grep, crep, arep).reshape(-1, n_alpha, p)
            w = w + 0.0  # no negative zeros
            out = pdf[list(keys)].iloc[at].reset_index(drop=True)
            out["fold"] = fold
            out["n_train"] = n.astype(np.int64)
            out["intercept"] = mu[:, p]
            out["mean"] = list(mu[:, :p])
            out["scale"] = list(scale)
            out["coefs"] = [list(x) for x in w]
            yield out

    return run


def fit_from_moments(
    moments: DataFrame,
    keys: Sequence[str],
    alphas: Sequence[float] = ALPHAS,
    p: int = len(FEATURES),
    with_folds: bool = True,
) -> DataFrame:
    """Fit every fold and alpha of every series from its block moments.

    Output: one row per (keys, fold) with ``n_train``, ``intercept``, ``mean``,
    ``scale`` and ``coefs`` (one coefficient array per alpha, grid order).
    Fold ``REFIT_FOLD`` is the fit on all training rows; folds 0..4 exist only
    when ``with_folds`` and the series has all six blocks.
    """
    keys = list(keys)
    packed = moments.groupBy(*keys).agg(
        F.collect_list(F.struct("block", "n", "sums", "products", "low", "high")).alias("blocks")
    )
    # The moment rows are tiny but the solve is CPU work: spread the series
    # over the configured number of shuffle partitions so that adaptive
    # execution does not coalesce them into one Python worker.
    n_parts = int(moments.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    packed = packed.repartition(n_parts, *keys) if keys else packed
    key_fields = [moments.schema[c] for c in keys]
    ship_package(moments.sparkSession)  # the solver runs in Python workers
    return packed.mapInPandas(moment_solver(keys, p, alphas, with_folds), fit_schema(key_fields))


def predict(
    features: Sequence[str] = FEATURES,
    coef: Column | str = "coef",
    mean: str = "mean",
    scale: str = "scale",
    intercept: str = "intercept",
) -> Column:
    """``intercept + sum coef_j * (x_j - mean_j) / scale_j``; NULL if any feature is NULL."""
    w = F.col(coef) if isinstance(coef, str) else coef
    out = F.col(intercept)
    for j, x in enumerate(features):
        out = out + w[j] * (F.col(x).cast("double") - F.col(mean)[j]) / F.col(scale)[j]
    return out


def model_rows(fits: DataFrame, keys: Sequence[str], alpha_index: Column | int, alpha: Column | float,
               features: Sequence[str] = FEATURES) -> DataFrame:
    """The refit of each series at one alpha, in the model-table layout."""
    idx = F.lit(alpha_index) if isinstance(alpha_index, int) else alpha_index
    a = F.lit(float(alpha)) if isinstance(alpha, (int, float)) else alpha
    return fits.filter(F.col("fold") == REFIT_FOLD).select(
        *keys,
        a.cast("double").alias("alpha"),
        "n_train",
        "intercept",
        F.array(*[F.lit(f) for f in features]).alias("features"),
        "mean",
        "scale",
        F.element_at("coefs", idx + 1).alias("coef"),
    )


def lasso_fit(train_rows: DataFrame, keys: Sequence[str], alpha: float = 1.0,
              features: Sequence[str] = FEATURES, target: str = TARGET) -> DataFrame:
    """One Lasso model per series on all of ``train_rows`` at a single alpha."""
    moments = block_moments(train_rows, keys, None, features, target)
    fits = fit_from_moments(moments, keys, (alpha,), len(features), with_folds=False)
    return model_rows(fits, keys, 0, alpha, features)
