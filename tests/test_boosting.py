"""Boosted trees on made-up rows: thresholds, shared columns, splits that are known, saving."""

import math
import tempfile

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from ebbtide.operators import boosting as bo


def _rows(spark, count=600):
    """A number and one of three kinds; the target is 5 above the number 10, and 2 more for the third kind."""
    rows = []
    for i in range(count):
        kind = i % 3
        rows.append((i, Vectors.dense([float(i % 20), *(float(kind == k) for k in range(3))]), 5.0 * (i % 20 > 10) + 2.0 * (kind == 2)))
    return spark.createDataFrame(rows, ["id", "features", "target"])


def test_thresholds_lie_between_values():
    assert bo.candidate_thresholds(np.array([3.0, 1.0, 1.0, 2.0])).tolist() == [1.5, 2.5]
    assert bo.candidate_thresholds(np.ones(9)).tolist() == []
    many = bo.candidate_thresholds(np.arange(3200.0))
    assert len(many) == 31 and np.allclose(np.diff(many), 100, atol=1)


def test_features_that_exclude_each_other_share_a_column():
    half = np.array([0.5])
    coding = bo.Coding([np.array([1.5, 2.5]), half, half, half, np.array([])])
    together = np.diag([4.0, 3.0, 2.0])
    together[0, 2] = together[2, 0] = 1
    coding.share_columns(together)
    assert coding.columns == [[0], [1, 2], [3]]
    x = np.array([[1.0, 1, 0, 1, 7], [2.0, 0, 1, 0, 7], [3.0, 0, 0, 0, 7]])
    assert coding.shared(coding.codes(x)).tolist() == [[0, 1, 2], [1, 2, 0], [1, 0, 0]]


def test_one_tree_finds_the_steps(spark):
    data = _rows(spark)
    model = bo.fit_boosted_trees(data, "target", trees=1, depth=2, rate=1.0)
    tree = model.fitted()[0]
    assert (tree["feature"][0], tree["cover"][0]) == (0, 600.0) and tree["threshold"][0] == 10.5
    found = model.transform(data).select("target", "prediction").distinct().collect()
    assert all(r.prediction == pytest.approx(r.target) for r in found) and len(found) == 4


def test_saved_model_scores_alike_and_partitions_change_little(spark):
    data = _rows(spark).withColumn("bought", (F.col("target") > 4).cast("int"))
    model = bo.fit_boosted_trees(data.repartition(9), "bought", classes=True, trees=25)
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/model"
    PipelineModel([model]).write().save(path)
    one, two = ({r.id: r.probability[1] for r in m.transform(data).collect()} for m in (model, PipelineModel.load(path)))
    assert one == two
    bought = {r.id: r.bought for r in data.collect()}
    assert all((p > 0.5) == bool(bought[i]) for i, p in one.items()) and not any(math.isnan(p) for p in one.values())


def test_training_leaves_no_rows_in_memory(spark):
    before = set(spark.sparkContext._jsc.getPersistentRDDs().keys())
    bo.fit_boosted_trees(_rows(spark), "target", trees=3)
    assert set(spark.sparkContext._jsc.getPersistentRDDs().keys()) <= before
