"""Distributed ranking, rank buckets and exact quantiles against plain Python."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ebbtide.functions.ranking import exact_quantiles, ordered_positions, rank_bucket


def test_seven_rows_fall_in_quintiles(spark):
    df = spark.range(1, 8).select(F.col("id").alias("p"))
    got = [r["b"] for r in df.select(rank_bucket(F.col("p"), F.lit(7), 5).alias("b")).orderBy("p").collect()]
    assert got == [1, 1, 2, 3, 4, 5, 5]
    assert df.limit(1).select(rank_bucket(F.lit(1), F.lit(1), 5).alias("b")).first()["b"] == 1


def test_positions_with_hot_group_and_ties(spark):
    rng = np.random.default_rng(7)
    # Group "hot" holds a third of the rows; values repeat heavily.
    groups = np.where(rng.random(3000) < 0.34, "hot", rng.choice(["a", "b", "c", None], 3000))
    values = rng.integers(0, 20, 3000).astype(float)
    rows = [(str(g) if g is not None else None, float(v), f"k{i:05d}") for i, (g, v) in enumerate(zip(groups, values))]
    df = spark.createDataFrame(rows, "g string, v double, k string")
    got = {(r["g"], r["k"]): r["position"] for r in
           ordered_positions(df, ["v", "k"], group_by=["g"], num_partitions=7).collect()}
    expected = {}
    by_group = {}
    for g, v, k in rows:
        by_group.setdefault(g, []).append((v, k))
    for g, items in by_group.items():
        for pos, (_, k) in enumerate(sorted(items), start=1):
            expected[(g, k)] = pos
    assert got == expected
    flat = {r["k"]: r["position"] for r in ordered_positions(df, [F.col("v").desc(), "k"], num_partitions=5).collect()}
    order = sorted(rows, key=lambda r: (-r[1], r[2]))
    assert flat == {r[2]: i for i, r in enumerate(order, start=1)}


def test_exact_quantiles_match_linear_interpolation(spark):
    rng = np.random.default_rng(3)
    rows = [("x", float(v)) for v in rng.normal(size=101)] + [("y", float(v)) for v in [1, 2, 4, 10]] \
        + [("z", 5.0), ("y", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 1.0]
    got = {(r["g"], r["prob"]): r["quantile"] for r in exact_quantiles(df, "v", probs, ["g"]).collect()}
    for g in ("x", "y", "z"):
        vals = np.array([v for gg, v in rows if gg == g and v is not None])
        for p in probs:
            assert got[(g, p)] == pytest.approx(float(np.quantile(vals, p)), abs=1e-12)
    assert got[("y", 0.5)] == 3.0


def test_equal_values_are_one_row_before_they_are_sorted(spark):
    """Nine tenths of the values are 0; groups may be null."""
    rng = np.random.default_rng(4)
    values = np.where(rng.random(5000) < 0.9, 0.0, rng.integers(-40, 60, 5000))
    groups = rng.choice(["a", "b", None], 5000)
    rows = [(None if g is None else str(g), float(v)) for g, v in zip(groups, values)]
    probs = [0.0, 0.03, 0.5, 0.93, 0.955, 1.0]
    found = exact_quantiles(spark.createDataFrame(rows, "g string, v double"), "v", probs, ["g"], num_partitions=6)
    got = {(r["g"], r["prob"]): r["quantile"] for r in found.collect()}
    assert len(got) == 18
    for (g, p), q in got.items():
        assert q == pytest.approx(float(np.quantile([v for h, v in rows if h == g], p)), abs=1e-12)
    ranged = spark.createDataFrame(rows, "g string, v double")
    assert exact_quantiles(ranged, "v", [0.5]).first()["quantile"] == 0.0
    assert exact_quantiles(ranged.limit(0), "v", [0.5]).collect() == []
