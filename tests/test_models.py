"""Planted-signal, calibration and attribution laws on synthetic rows built in the test."""

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from ebbtide.operators import models as mo
from ebbtide.operators.encoding import FeatureEncoder


def _subscribers(spark):
    """Made-up bread subscribers on a fixed grid: who was idle for 26 weeks or more leaves."""
    rows = [(f"s{i}", float(i % 40), i * 7 % 23, ("small", "family", "office")[i % 3], ("north", "south")[i // 5 % 2], int(i % 40 >= 26))
            for i in range(280)]
    rows.append(("unknown", None, 3, None, "north", 0))
    return spark.createDataFrame(rows, "customer_id string, idle_weeks double, loaves long, box string, region string, churned int")


def test_encoder_fills_and_standardises(spark):
    df = _subscribers(spark)
    enc = FeatureEncoder(numericCols=["idle_weeks", "loaves"], categoricalCols=["box", "region"]).fit(df)
    names = enc.feature_names()
    assert names[:2] == ["numeric__idle_weeks", "numeric__loaves"]
    assert {"categorical__box_small", "categorical__box_office", "categorical__region_north"} <= set(names)
    long = enc.long_form(df)
    assert long.where(F.col("value").isNull()).count() == 0
    stats = long.where(F.col("feature") == "numeric__loaves").agg(F.avg("value"), F.stddev_pop("value")).first()
    assert stats[0] == pytest.approx(0.0, abs=1e-9) and stats[1] == pytest.approx(1.0, abs=1e-9)
    unseen = spark.createDataFrame([("x", 1.0, 1, "castle", "west", 0)], df.schema)
    row = {r["feature"]: r["value"] for r in enc.long_form(unseen).collect()}
    assert all(row[n] == 0.0 for n in names if n.startswith("categorical__box_"))


def test_platt_calibration_of_three_score_levels(spark):
    # Scores 0.2, 0.5 and 0.8 where 35, 50 and 65 % are positive: the log-odds shrink by ln(65/35) / ln 4.
    rows = [(f"{s}-{i}", s, int(i < rate)) for s, rate in ((0.2, 35), (0.5, 50), (0.8, 65)) for i in range(100)]
    df = spark.createDataFrame(rows, "k string, s double, y int")
    a, b = mo.fit_platt(df, "s", "y")
    assert a == pytest.approx(np.log(65 / 35) / np.log(4), abs=0.01)
    assert b == pytest.approx(0.0, abs=0.01)
    levels = df.select("s", mo.platt_probability(F.col("s"), a, b).alias("c")).distinct().orderBy("s").collect()
    assert [r["c"] for r in levels] == pytest.approx([0.35, 0.5, 0.65], abs=0.01)
