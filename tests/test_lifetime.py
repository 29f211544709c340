"""Log-gamma, transaction summaries and optimiser stability of the probabilistic value models."""

import datetime as dt
import math
from decimal import Decimal, localcontext
from fractions import Fraction

import numpy as np
import pytest

from builders import purchases
from ebbtide.operators import lifetime as lt


def test_log_gamma_matches_math():
    z = np.array([1e-3, 0.1, 0.5, 1.0, 2.5, 7.9, 8.0, 30.0, 1e4])
    assert np.allclose(lt.lgamma_np(z), [math.lgamma(v) for v in z], rtol=0, atol=1e-10)


def test_transaction_summary(spark):
    orders = purchases(spark, [
        ("1", "A", dt.datetime(2025, 1, 1, 9), 10.0), ("2", "A", dt.datetime(2025, 1, 1, 18), 5.0),
        ("3", "A", dt.datetime(2025, 1, 11), 20.0), ("4", "A", dt.datetime(2025, 2, 1), 40.0),
        ("5", "B", dt.datetime(2025, 12, 1), 7.0), ("6", "B", dt.datetime(2026, 1, 5), 9.0)])
    got = {r["customer_id"]: r for r in lt.transaction_summary(orders, "2025-12-31").collect()}
    a = got["A"]
    assert (a["x"], a["t_x"], a["T"], a["m"]) == (2, 31, 364, 30.0)
    b = got["B"]
    assert (b["x"], b["t_x"], b["T"], b["m"]) == (0, 0, 30, 0.0)


def plain_expectation(x, t_x, age, params, horizon):
    """The expectation with its series summed in exact fractions until terms vanish."""
    r, alpha, a, b = (Fraction(v) for v in params)
    z = Fraction(horizon) / (alpha + age + horizon)
    term = total = Fraction(1)
    j = 0
    while j < 10 * x + 100 or term > Fraction(1, 10 ** 25) * total:
        term *= (r + x + j) * (b + x + j) * z / ((a + b - 1 + x + j) * (j + 1))
        term = Fraction(round(term * 2 ** 400), 2 ** 400)
        total += term
        j += 1
    with localcontext() as context:
        context.prec = 200
        number = lambda f: Decimal(f.numerator) / Decimal(f.denominator)
        left = 1 - number(1 - z) ** number(r + x) * number(total)
        top = number((a + b + x - 1) / (a - 1)) * left
        return float(top / (1 + (number(a / (b + x - 1)) * number((alpha + age) / (alpha + t_x)) ** number(r + x) if x else 0)))


@pytest.mark.parametrize("params", [(0.5, 0.75, 0.25, 2.5), (1.5, 0.25, 3.5, 1.25)])
def test_expected_purchases_match_the_summed_series(spark, params):
    """Buyers from none to 700 repeat days, seen for up to ten time units, made up for the test."""
    buyers = [(f"C{i}", x, t_x, age, 1.0) for i, (x, t_x, age) in enumerate(
        [(0, 0, 9), (0, 0, 0), (1, 3, 9), (12, 8, 8), (90, 7, 9), (700, 10, 10), (700, 9, 10)])]
    summary = spark.createDataFrame(buyers, "customer_id string, x long, t_x long, T long, m double")
    got = {r.customer_id: r.expected_purchases for r in lt.expected_purchases(summary, params, 1.0, 2).collect()}
    for name, x, t_x, age, _ in buyers:
        assert got[name] == pytest.approx(plain_expectation(x, t_x, age, params, 2), rel=1e-8, abs=1e-12), (x, t_x, age)


def test_fits_reach_the_same_optimum_from_another_start(spark, sf):
    from ebbtide.sources.tables import Tables
    summary = lt.transaction_summary(Tables(spark, sf("sf0.01")).purchases, "2025-12-31").cache()
    gg_a, _, _ = lt.fit_gamma_gamma(summary, start=(1.0, 1.0, 1.0))
    gg_b, _, _ = lt.fit_gamma_gamma(summary, start=(3.0, 0.5, 2.0))
    assert np.allclose(gg_a, gg_b, rtol=1e-3)
    bg_a, unit = lt.fit_bgnbd(summary, start=(1.0, 1.0, 1.0, 1.0))
    bg_b, _ = lt.fit_bgnbd(summary, start=(0.5, 2.0, 0.5, 3.0))
    assert np.allclose(bg_a, bg_b, rtol=1e-2)
    ep = lt.expected_purchases(summary, bg_a, unit, 180).toPandas()
    assert (ep["expected_purchases"] >= 0).all() and ep["expected_purchases"].notna().all()
