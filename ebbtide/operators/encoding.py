"""Exact feature encoding as a Spark ML estimator.

Numbers: nulls become the training median (interpolated), then
z = (x − mean) / sd with the mean and population sd of the filled training
column (sd 1 when 0). Categories: nulls become the most frequent training value
(ties: smallest), then one indicator per training value as written, so unseen
values encode as all zeros. Encoded names are ``numeric__<column>`` and
``categorical__<column>_<value>``.

MLlib's ``Imputer`` uses an approximate median and ``StandardScaler`` the sample
deviation, so the statistics are computed here with exact Spark aggregates and
kept as a small JSON parameter; the fitted model saves and loads like any
other pipeline stage.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.functions.ranking import exact_quantiles


class _EncoderParams(Params):
    numericCols = Param(Params._dummy(), "numericCols", "numeric input columns", TypeConverters.toListString)
    categoricalCols = Param(Params._dummy(), "categoricalCols", "categorical input columns",
                            TypeConverters.toListString)
    outputCol = Param(Params._dummy(), "outputCol", "encoded vector column", TypeConverters.toString)

    def __init__(self):
        super().__init__()
        self._setDefault(numericCols=[], categoricalCols=[], outputCol="features")


class FeatureEncoder(Estimator, _EncoderParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fits medians, means, deviations, modes and category lists on the training rows."""

    @keyword_only
    def __init__(self, *, numericCols: Sequence[str] = (), categoricalCols: Sequence[str] = (),
                 outputCol: str = "features"):
        super().__init__()
        kwargs = self._input_kwargs
        self._set(**{k: (list(v) if isinstance(v, (list, tuple)) else v) for k, v in kwargs.items()})

    def _fit(self, df: DataFrame) -> "FeatureEncoderModel":
        num = self.getOrDefault("numericCols")
        cat = self.getOrDefault("categoricalCols")
        state: dict = {"numeric": {}, "categorical": {}}
        if num:
            long = df.select(F.explode(F.array(*[
                F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in num
            ])).alias("m")).select("m.*")
            medians = {r["feature"]: r["quantile"] for r in
                       exact_quantiles(long, "value", [0.5], ["feature"]).collect()}
            filled = long.withColumn("value", F.coalesce(
                F.col("value"), F.create_map(*[x for c in num for x in (F.lit(c), F.lit(medians.get(c)))])
                [F.col("feature")]))
            moments = {r["feature"]: (r["mean"], r["sd"]) for r in filled.groupBy("feature").agg(
                F.avg("value").alias("mean"), F.stddev_pop("value").alias("sd")).collect()}
            for c in num:
                mean, sd = moments.get(c, (0.0, 0.0))
                median = medians.get(c)
                state["numeric"][c] = {
                    "median": 0.0 if median is None else float(median),
                    "mean": 0.0 if mean is None else float(mean),
                    "sd": 1.0 if (sd is None or sd == 0) else float(sd),
                }
        if cat:
            long = df.select(F.explode(F.array(*[
                F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in cat
            ])).alias("m")).select("m.*").where(F.col("value").isNotNull())
            counts = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n")).collect()
            for c in cat:
                rows = [(r["value"], r["n"]) for r in counts if r["column"] == c]
                values = sorted(v for v, _ in rows)
                mode = min(rows, key=lambda t: (-t[1], t[0]))[0] if rows else None
                state["categorical"][c] = {"mode": mode, "values": values}
        model = FeatureEncoderModel(state=json.dumps(state))
        model._set(numericCols=num, categoricalCols=cat, outputCol=self.getOrDefault("outputCol"))
        return model


class FeatureEncoderModel(Model, _EncoderParams, DefaultParamsReadable, DefaultParamsWritable):
    state = Param(Params._dummy(), "state", "fitted statistics as JSON", TypeConverters.toString)

    @keyword_only
    def __init__(self, *, state: str = "{}"):
        super().__init__()
        self._setDefault(state="{}")
        self._set(**self._input_kwargs)

    def fitted(self) -> dict:
        return json.loads(self.getOrDefault("state"))

    def feature_names(self) -> list[str]:
        st = self.fitted()
        names = [f"numeric__{c}" for c in self.getOrDefault("numericCols")]
        for c in self.getOrDefault("categoricalCols"):
            names += [f"categorical__{c}_{v}" for v in st["categorical"][c]["values"]]
        return names

    def encoded_columns(self) -> list:
        st = self.fitted()
        cols = []
        for c in self.getOrDefault("numericCols"):
            s = st["numeric"][c]
            x = F.coalesce(F.col(c).cast("double"), F.lit(s["median"]))
            cols.append(((x - F.lit(s["mean"])) / F.lit(s["sd"])).alias(f"numeric__{c}"))
        for c in self.getOrDefault("categoricalCols"):
            s = st["categorical"][c]
            x = F.col(c).cast("string")
            if s["mode"] is not None:
                x = F.coalesce(x, F.lit(s["mode"]))
            for v in s["values"]:
                cols.append(F.when(x == F.lit(v), F.lit(1.0)).otherwise(F.lit(0.0))
                            .alias(f"categorical__{c}_{v}"))
        return cols

    def _transform(self, df: DataFrame) -> DataFrame:
        names = self.feature_names()
        tmp = [f"_enc{i}" for i in range(len(names))]
        staged = df.select("*", *[c.alias(t) for c, t in zip(self.encoded_columns(), tmp)])
        out = VectorAssembler(inputCols=tmp, outputCol=self.getOrDefault("outputCol")).transform(staged)
        return out.drop(*tmp)

    def long_form(self, df: DataFrame, key: str = "customer_id") -> DataFrame:
        """(key, feature, value) rows of the encoded features."""
        pairs = [F.struct(F.lit(n).alias("feature"), c.alias("value"))
                 for n, c in zip(self.feature_names(), self.encoded_columns())]
        return df.select(key, F.explode(F.array(*pairs)).alias("e")).select(key, "e.feature", "e.value")
