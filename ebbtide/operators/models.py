"""Churn and lifetime-value model fitting on encoded snapshot pools.

Class weights are computed with one aggregate and attached as a column, so the
estimators see a weight. A boosted ensemble's nodes are kept as a Parquet node
table, which gives split-gain importances and the trees for exact attributions.
"""

from __future__ import annotations

import math

from pyspark import keyword_only
from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.operators.boosting import BoostedTreesModel, fit_boosted_trees

SEED = 42
CLIP = 1e-6


def class_counts(df: DataFrame, label: str) -> tuple[int, int]:
    row = df.agg(F.count_if(F.col(label) == 1).alias("p"), F.count_if(F.col(label) != 1).alias("n")).first()
    return int(row["p"] or 0), int(row["n"] or 0)


def with_balanced_weight(df: DataFrame, label: str, weight: str = "weight") -> DataFrame:
    """weight = n / (2 · n_class): both classes carry half of the total weight."""
    pos, neg = class_counts(df, label)
    n = pos + neg
    wp = n / (2.0 * pos) if pos else 0.0
    wn = n / (2.0 * neg) if neg else 0.0
    return df.withColumn(weight, F.when(F.col(label) == 1, F.lit(wp)).otherwise(F.lit(wn)))


def with_positive_weight(df: DataFrame, label: str, weight: str = "weight") -> DataFrame:
    """Positives weighted negatives / max(positives, 1), others 1."""
    pos, neg = class_counts(df, label)
    return df.withColumn(weight, F.when(F.col(label) == 1, F.lit(neg / max(pos, 1))).otherwise(F.lit(1.0)))


def positive_probability(scored: DataFrame, column: str = "probability") -> Column:
    return vector_to_array(F.col(column))[1]


def fit_logistic(train: DataFrame, label: str, features: str = "features"):
    """Class-balanced L2 logistic regression minimising Σ w·logloss + ½‖β‖².

    MLlib minimises (1/Σw)·Σ w·logloss + λ/2·‖β‖², and Σw = n for balanced
    weights, so λ = 1/n; the intercept is not penalised.
    """
    data = with_balanced_weight(train.withColumn(label, F.col(label).cast("double")), label)
    n = data.count()
    lr = LogisticRegression(featuresCol=features, labelCol=label, weightCol="weight",
                            regParam=1.0 / max(n, 1), elasticNetParam=0.0, standardization=False,
                            maxIter=1000, tol=1e-10, fitIntercept=True)
    return lr.fit(data)


def fit_forest(train: DataFrame, label: str, features: str = "features", num_trees: int = 300):
    data = with_balanced_weight(train.withColumn(label, F.col(label).cast("double")), label)
    rf = RandomForestClassifier(featuresCol=features, labelCol=label, weightCol="weight", numTrees=num_trees,
                                maxDepth=8, minInstancesPerNode=20, seed=SEED, featureSubsetStrategy="sqrt")
    return rf.fit(data)


def fit_boosted_classifier(train: DataFrame, label: str, features: str = "features", trees: int = 300) -> BoostedTreesModel:
    return fit_boosted_trees(with_positive_weight(train, label), label, features, "weight", classes=True, trees=trees, seed=SEED)


def fit_boosted_regressor(train: DataFrame, target: str, features: str = "features", trees: int = 300) -> BoostedTreesModel:
    """Boosted regression trees on ln(1 + target)."""
    data = train.withColumn("_log_target", F.log1p(F.greatest(F.col(target), F.lit(0.0))))
    return fit_boosted_trees(data, "_log_target", features, trees=trees, seed=SEED)


def clipped_logit(p: Column) -> Column:
    s = F.least(F.greatest(p, F.lit(CLIP)), F.lit(1 - CLIP))
    return F.log(s / (1 - s))


def fit_platt(scores: DataFrame, score: str, label: str) -> tuple[float, float]:
    """Unpenalised logistic fit of the label on the clipped log-odds of the score: (a, b)."""
    data = scores.select(clipped_logit(F.col(score)).alias("_z"), F.col(label).cast("double").alias("_y"))
    data = VectorAssembler(inputCols=["_z"], outputCol="_f").transform(data)
    lr = LogisticRegression(featuresCol="_f", labelCol="_y", regParam=0.0, maxIter=1000, tol=1e-12,
                            standardization=False)
    m = lr.fit(data)
    return float(m.coefficients[0]), float(m.intercept)


def platt_probability(score: Column, a: float, b: float) -> Column:
    return 1.0 / (1.0 + F.exp(-(F.lit(a) * clipped_logit(score) + F.lit(b))))


def tree_nodes(spark: SparkSession, model: BoostedTreesModel, path: str) -> DataFrame:
    """Save a boosted model's node table (treeID, nodeData) to a new folder and read it back."""
    model.nodes(spark).write.parquet(f"{path}/data")
    return spark.read.parquet(f"{path}/data")


def split_gain_importance(nodes: DataFrame, feature_names: list[str]) -> DataFrame:
    """Share of the total split gain (gain × weighted node size) per encoded feature."""
    internal = nodes.where(F.col("nodeData.leftChild") >= 0)
    gain = F.col("nodeData.gain") * F.col("nodeData.impurityStats")[0]
    per = internal.groupBy(F.col("nodeData.split.featureIndex").alias("idx")).agg(F.sum(gain).alias("g"))
    total = per.agg(F.sum("g")).first()[0] or 0.0
    names = F.create_map(*[x for i, n in enumerate(feature_names) for x in (F.lit(i), F.lit(n))])
    return per.select(names[F.col("idx")].alias("feature"),
                      (F.col("g") / F.lit(total) if total else F.lit(0.0)).alias("importance"))


def logistic(x: float) -> float:
    return 1.0 / (1.0 + math.exp(-x))


class _PlattParams(Params):
    a = Param(Params._dummy(), "a", "slope on the clipped log-odds", TypeConverters.toFloat)
    b = Param(Params._dummy(), "b", "intercept", TypeConverters.toFloat)
    inputCol = Param(Params._dummy(), "inputCol", "probability vector column", TypeConverters.toString)
    outputCol = Param(Params._dummy(), "outputCol", "calibrated probability column", TypeConverters.toString)


class PlattModel(Model, _PlattParams, DefaultParamsReadable, DefaultParamsWritable):
    """Pipeline stage applying a fitted Platt curve to a classifier's positive-class probability."""

    @keyword_only
    def __init__(self, *, a: float = 1.0, b: float = 0.0, inputCol: str = "probability",
                 outputCol: str = "calibrated_probability"):
        super().__init__()
        self._setDefault(a=1.0, b=0.0, inputCol="probability", outputCol="calibrated_probability")
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        p = vector_to_array(F.col(self.getOrDefault("inputCol")))[1]
        return df.withColumn(self.getOrDefault("outputCol"),
                             platt_probability(p, self.getOrDefault("a"), self.getOrDefault("b")))
