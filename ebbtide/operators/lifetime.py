"""Probabilistic lifetime value: transaction summaries, BG/NBD and Gamma-Gamma.

The models follow Fader, Hardie and Lee (2005) for BG/NBD and Fader and Hardie
(2013) for Gamma-Gamma. The log-likelihood is summed by Spark; the driver only
holds the few parameters. Each optimiser step is one aggregate that evaluates
a batch of candidate parameter sets (the centre, central-difference points for
the gradient, or the trial steps of a line search) over the buyers, replicated
once per candidate by exploding a literal array. BG/NBD rows are first grouped
into distinct (x, t_x, T) with a count, which shrinks the data without changing
the likelihood.

The per-row log-likelihood is numpy inside ``mapInPandas`` tasks: a literal-heavy
SQL expression would be recompiled for every new candidate batch. Log-gamma
uses the recurrence up to argument ≥ 8, then Stirling's series (error below
1e-12); ``lgamma`` is the same formula as a column expression.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.session import ship_package

from ebbtide.operators.features import as_cutoff_list, qualifying_orders

PENALTY = 0.01
HALF_LOG_2PI = 0.5 * math.log(2 * math.pi)


def lgamma(z: Column) -> Column:
    """ln Γ(z) for z > 0."""
    shift = sum((F.log(z + F.lit(float(i))) for i in range(8)), F.lit(0.0))
    w = z + F.lit(8.0)
    inv = F.lit(1.0) / w
    inv2 = inv * inv
    series = inv * (F.lit(1 / 12) - inv2 * (F.lit(1 / 360) - inv2 * (F.lit(1 / 1260) - inv2 * F.lit(1 / 1680))))
    return (w - 0.5) * F.log(w) - w + F.lit(HALF_LOG_2PI) + series - shift


def transaction_summary(purchases: DataFrame, cutoff=None) -> DataFrame:
    """Per buyer: x = purchase days − 1, t_x and T in days, m = mean spend of the repeat days."""
    days = (qualifying_orders(purchases, cutoff)
            .groupBy("customer_id", F.to_date("order_date").alias("day"))
            .agg(F.sum(F.coalesce(F.col("amount"), F.lit(0.0))).alias("spend")))
    t_day = F.lit(as_cutoff_list(cutoff)[0].date())
    per = days.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_days"), F.min("day").alias("first"), F.max("day").alias("last"),
        F.sum("spend").alias("total"), F.min_by("spend", "day").alias("first_spend"))
    x = (F.col("n_days") - 1).cast("long")
    return per.select("customer_id", x.alias("x"),
                      F.datediff("last", "first").cast("long").alias("t_x"),
                      F.datediff(t_day, "first").cast("long").alias("T"),
                      F.when(x > 0, (F.col("total") - F.col("first_spend")) / x).otherwise(F.lit(0.0)).alias("m"))


def lgamma_np(z: np.ndarray) -> np.ndarray:
    """ln Γ(z) for z > 0, vectorised (same recurrence and series as ``lgamma``)."""
    z = np.asarray(z, dtype=float)
    shift = np.zeros_like(z)
    for i in range(8):
        shift += np.log(z + i)
    w = z + 8.0
    inv = 1.0 / w
    inv2 = inv * inv
    series = inv * (1 / 12 - inv2 * (1 / 360 - inv2 * (1 / 1260 - inv2 * (1 / 1680))))
    return (w - 0.5) * np.log(w) - w + HALF_LOG_2PI + series - shift


def _evaluate(data: DataFrame, loglik: Callable[[np.ndarray, dict], np.ndarray], columns: Sequence[str],
              weight: str, points: np.ndarray) -> np.ndarray:
    """Weighted mean negative log-likelihood plus the penalty at each log-parameter vector.

    Each task sums the log-likelihood of its rows for every candidate; Spark adds the partial sums.
    """
    ship_package(data.sparkSession)
    params = np.exp(points)
    k = len(params)
    cols = list(columns)

    def partial(batches):
        ll = np.zeros(k)
        total_w = 0.0
        for b in batches:
            arrays = {c: b[c].to_numpy(dtype=float) for c in cols}
            w = b[weight].to_numpy(dtype=float)
            total_w += float(w.sum())
            with np.errstate(all="ignore"):
                for i in range(k):
                    ll[i] += float(np.sum(w * loglik(params[i], arrays)))
        yield pd.DataFrame({"cand": np.arange(k, dtype=np.int32), "ll": ll, "w": np.full(k, total_w)})

    rows = (data.select(*cols, weight).mapInPandas(partial, "cand int, ll double, w double")
            .groupBy("cand").agg(F.sum("ll").alias("ll"), F.sum("w").alias("w")).collect())
    got = {r["cand"]: (r["ll"], r["w"]) for r in rows}
    out = np.full(k, np.inf)
    for i in range(k):
        ll, w = got.get(i, (None, 0.0))
        if ll is not None and w and math.isfinite(ll):
            out[i] = -ll / w + PENALTY * float(np.sum(params[i] ** 2))
    return out


def minimise(data: DataFrame, loglik: Callable[[np.ndarray, dict], np.ndarray], columns: Sequence[str],
             weight: str, start: Sequence[float], max_iter: int = 200, tol: float = 1e-10) -> np.ndarray:
    """BFGS over log-parameters with central-difference gradients.

    One Spark job per iteration: it evaluates every line-search trial together
    with the central-difference points around it, so the accepted trial's
    gradient is already known.
    """
    theta = np.log(np.asarray(start, dtype=float))
    dim = len(theta)
    h = 1e-5
    steps = np.array([2.0 ** -k for k in range(8)])
    basis = np.eye(dim)

    def stencil(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        pts = []
        for th in points:
            pts += [th] + [th + h * e for e in basis] + [th - h * e for e in basis]
        vals = _evaluate(data, loglik, columns, weight, np.array(pts)).reshape(len(points), 1 + 2 * dim)
        grads = (vals[:, 1:dim + 1] - vals[:, dim + 1:]) / (2 * h)
        return vals[:, 0], grads

    fs, gs = stencil(np.array([theta]))
    f, g = fs[0], gs[0]
    inv_h = np.eye(dim)
    for _ in range(max_iter):
        direction = -inv_h @ g
        if direction @ g >= 0:
            inv_h = np.eye(dim)
            direction = -g
        trials = np.array([theta + s * direction for s in steps])
        vals, grads = stencil(trials)
        ok = [i for i, v in enumerate(vals) if v <= f + 1e-4 * steps[i] * (direction @ g)]
        i = ok[0] if ok else int(np.argmin(vals))
        if not vals[i] < f:
            break
        new_theta, new_f, new_g = trials[i], vals[i], grads[i]
        s_vec, y_vec = new_theta - theta, new_g - g
        sy = s_vec @ y_vec
        if sy > 1e-12:
            rho = 1.0 / sy
            inv_h = (basis - rho * np.outer(s_vec, y_vec)) @ inv_h @ (basis - rho * np.outer(y_vec, s_vec)) \
                + rho * np.outer(s_vec, s_vec)
        converged = abs(f - new_f) < tol * max(1.0, abs(f)) and np.max(np.abs(new_g)) < 1e-6
        theta, f, g = new_theta, new_f, new_g
        if converged:
            break
    return np.exp(theta)


def bgnbd_loglik(p: np.ndarray, d: dict) -> np.ndarray:
    r, alpha, a, b = p
    x, tx, T = d["x"], d["t_x"], d["T"]
    head = (lgamma_np(r + x) - lgamma_np(r) + r * np.log(alpha)
            + lgamma_np(a + b) + lgamma_np(b + x) - lgamma_np(b) - lgamma_np(a + b + x))
    u = -(r + x) * np.log(alpha + T)
    v = np.log(a) - np.log(np.where(x > 0, b + x - 1, 1.0)) - (r + x) * np.log(alpha + tx)
    both = np.maximum(u, v) + np.log1p(np.exp(-np.abs(u - v)))
    return head + np.where(x > 0, both, u)


def bgnbd_data(summary: DataFrame) -> tuple[DataFrame, float]:
    """Distinct (x, t_x, T) with counts, times in units of max(T)/10; and that unit in days."""
    max_t = summary.agg(F.max("T")).first()[0] or 0
    unit = max(max_t / 10.0, 1e-9)
    grouped = (summary.groupBy("x", "t_x", "T").agg(F.count(F.lit(1)).cast("double").alias("w"))
               .select("x", (F.col("t_x") / unit).alias("t_x"), (F.col("T") / unit).alias("T"), "w"))
    return grouped.cache(), unit


def fit_bgnbd(summary: DataFrame, start: Sequence[float] = (1.0, 1.0, 1.0, 1.0)) -> tuple[np.ndarray, float]:
    data, unit = bgnbd_data(summary)
    params = minimise(data, bgnbd_loglik, ("x", "t_x", "T"), "w", start)
    data.unpersist()
    return params, unit


def gamma_gamma_loglik(p: np.ndarray, d: dict) -> np.ndarray:
    pp, q, v = p
    x, m = d["x"], d["m"]
    px = pp * x
    return (lgamma_np(px + q) - lgamma_np(px) - lgamma_np(q) + q * np.log(v) + (px - 1) * np.log(m)
            + px * np.log(x) - (px + q) * np.log(v + x * m))


def gamma_gamma_data(summary: DataFrame) -> tuple[DataFrame, float]:
    repeat = summary.where((F.col("x") > 0) & (F.col("m") > 0))
    max_m = repeat.agg(F.max("m")).first()[0] or 0.0
    unit = max(max_m / 10.0, 1e-12)
    return repeat.select("x", (F.col("m") / unit).alias("m"), F.lit(1.0).alias("w")).cache(), unit


def fit_gamma_gamma(summary: DataFrame, start: Sequence[float] = (1.0, 1.0, 1.0)) -> tuple[np.ndarray, float, int]:
    data, unit = gamma_gamma_data(summary)
    n = data.count()
    params = minimise(data, gamma_gamma_loglik, ("x", "m"), "w", start) if n else np.array([np.nan] * 3)
    data.unpersist()
    return params, unit, n


def hyp2f1(a: float, b: float, c: Column, z: Column) -> Column:
    """Gauss hypergeometric series for 0 <= z < 1 and c >= a, summed until terms are below 1e-20 of the first.

    No factor (a + j) / (c + j) is above 1, so a term is at most about j^(b - 2) z^j, and b and z give the number of terms.
    """
    decay = -F.log(z)
    terms = F.coalesce(F.ceil((60.0 + 12.0 * max(b, 0.0)) / decay), F.lit(0)) + 50
    init = F.struct(F.lit(1.0).alias("t"), F.lit(1.0).alias("s"))

    def step(acc, j):
        jd = j.cast("double")
        t = acc["t"] * (a + jd) * (b + jd) / ((c + jd) * (jd + 1.0)) * z
        return F.struct(t.alias("t"), (acc["s"] + t).alias("s"))
    return F.aggregate(F.sequence(F.lit(0).cast("long"), terms), init, step, lambda acc: acc["s"])


def expected_purchases(summary: DataFrame, params: Sequence[float], unit: float, horizon_days: float) -> DataFrame:
    """Expected purchase days within the horizon per buyer (times in the fit's units).

    The series is evaluated once per distinct (x, t_x, T) and joined back. Its usual form has both upper parameters grow
    with x, so that for frequent buyers terms rise for long before they fall, and nearly cancel the power before it. Euler's
    transformation F(p, q; c; z) = (1 - z)^(c - p - q) F(c - p, c - q; c; z) takes x out of both.
    """
    r, alpha, a, b = (float(v) for v in params)
    h = horizon_days / unit
    triples = summary.select("x", "t_x", "T").distinct()
    x = F.col("x").cast("double")
    tx = F.col("t_x") / unit
    T = F.col("T") / unit
    z = F.lit(h) / (F.lit(alpha) + T + F.lit(h))
    f21 = hyp2f1(a + b - 1 - r, a - 1, F.lit(a + b - 1) + x, z)
    num = (F.lit(a + b - 1) + x) / F.lit(a - 1) * (1 - F.pow(1 - z, F.lit(a - 1)) * f21)
    den = 1 + F.when(F.col("x") > 0, F.lit(a) / (F.lit(b - 1) + x)
                     * F.pow((F.lit(alpha) + T) / (F.lit(alpha) + tx), F.lit(r) + x)).otherwise(F.lit(0.0))
    valued = triples.select("x", "t_x", "T", F.greatest(num / den, F.lit(0.0)).alias("expected_purchases"))
    return summary.join(valued, ["x", "t_x", "T"]).select("customer_id", "expected_purchases")


def expected_order_value(summary: DataFrame, params: Sequence[float], unit: float, fallback: float) -> DataFrame:
    p, q, v = (float(t) for t in params)
    x = F.col("x").cast("double")
    m = F.col("m") / unit
    repeat = (F.col("x") > 0) & (F.col("m") > 0)
    denom = F.lit(p) * x + F.lit(q) - 1
    gg = F.when(denom > 0, F.lit(p) * (F.lit(v) + x * m) / denom * F.lit(unit))
    return summary.select("customer_id", F.when(repeat, gg).otherwise(F.lit(fallback)).alias("expected_order_value"),
                          (~repeat).alias("used_fallback"))
