"""Reports over the stored scoring results: predictions, segments, explanations, runs and drift.

"The newest run" is the newest ``prediction_date`` of the whole table. It is
resolved first as a scalar, so the following read filters on a literal date,
which Parquet statistics or a date partition can prune.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DRIVER_SCHEMA = T.ArrayType(T.StructType([
    T.StructField("feature", T.StringType()),
    T.StructField("shap_value", T.DoubleType()),
    T.StructField("feature_value", T.DoubleType()),
]))

RISK_BANDS = (("Healthy", 0.0), ("Watch", 0.25), ("High", 0.5), ("Critical", 0.75))


def newest_date(df: DataFrame, column: str) -> dt.date | None:
    return df.agg(F.max(column).alias("d")).first()["d"]


def latest_predictions(predictions: DataFrame) -> DataFrame:
    newest = newest_date(predictions, "prediction_date")
    if newest is None:
        return predictions.limit(0)
    return predictions.where(F.col("prediction_date") == F.lit(newest))


def predictions_on(predictions: DataFrame, date: dt.date | str) -> DataFrame:
    return predictions.where(F.col("prediction_date") == F.lit(str(date)).cast("date"))


def portfolio_summary(total_customers: int, scores: DataFrame) -> DataFrame:
    p = F.col("churn_probability")
    high = p >= 0.5
    agg = scores.agg(
        F.count(F.lit(1)).alias("scored_customers"),
        F.avg(p).alias("mean_churn_probability"),
        F.avg("predicted_clv").alias("mean_predicted_clv"),
        F.count_if(high).alias("high_risk_customers"),
        F.sum(F.when(high, F.col("predicted_clv"))).alias("revenue_at_risk"))
    scored = F.col("scored_customers")
    return agg.select(
        F.lit(total_customers).cast("long").alias("total_customers"),
        scored.cast("long").alias("scored_customers"),
        F.coalesce("mean_churn_probability", F.lit(0.0)).alias("mean_churn_probability"),
        F.coalesce("mean_predicted_clv", F.lit(0.0)).alias("mean_predicted_clv"),
        F.col("high_risk_customers").cast("long").alias("high_risk_customers"),
        F.when(scored > 0, F.col("high_risk_customers") / scored).otherwise(F.lit(0.0)).alias("high_risk_share"),
        F.coalesce("revenue_at_risk", F.lit(0.0)).alias("revenue_at_risk"))


def risk_histogram(scores: DataFrame, bins: int = 20) -> DataFrame:
    b = F.least(F.floor(F.col("churn_probability") * bins).cast("int"), F.lit(bins - 1))
    counts = scores.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("customers"))
    grid = scores.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin"))
    # A fixed grid of `bins` rows.
    return (grid.join(F.broadcast(counts), "bin", "left")
            .select("bin", (F.col("bin") / bins).alias("lower"), ((F.col("bin") + 1) / bins).alias("upper"),
                    F.coalesce("customers", F.lit(0)).cast("long").alias("customers")))


def risk_band(p: Column) -> Column:
    out = F.lit(RISK_BANDS[0][0])
    for name, floor in RISK_BANDS[1:]:
        out = F.when(p >= floor, F.lit(name)).otherwise(out)
    return out


def risk_bands(scores: DataFrame) -> DataFrame:
    spark = scores.sparkSession
    counts = scores.groupBy(risk_band(F.col("churn_probability")).alias("band")).agg(
        F.count(F.lit(1)).alias("customers"))
    total = scores.count()
    bands = spark.createDataFrame([(n, i) for i, (n, _) in enumerate(RISK_BANDS)], "band string, _o int")
    return (bands.join(counts, "band", "left")
            .select("band", F.coalesce("customers", F.lit(0)).cast("long").alias("customers"),
                    (F.coalesce("customers", F.lit(0)) / F.lit(total) if total else F.lit(0.0)).alias("share")))


def segment_summary(scores: DataFrame, segments: DataFrame) -> DataFrame:
    joined = scores.join(segments.select("customer_id", "segment"), "customer_id")
    total = F.sum("customers").over(Window.partitionBy())
    per = joined.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("churn_probability").alias("mean_churn_probability"),
        F.avg("predicted_clv").alias("mean_predicted_clv"))
    # One row per segment: a handful of rows reach the unpartitioned window.
    return per.select("segment", F.col("customers").cast("long"), "mean_churn_probability",
                      "mean_predicted_clv", (F.col("customers") / total).alias("share"))


def top_per_group(df: DataFrame, group: str, order: Sequence[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """First k rows per group; Spark limits each group before the shuffle."""
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)


def campaign_economics(summary: DataFrame, cost: float = 150.0, target_pct: float = 100.0,
                       uplift_pct: Column | float = 15.0, keep: Sequence[str] = ()) -> DataFrame:
    up = uplift_pct if isinstance(uplift_pct, Column) else F.lit(float(uplift_pct))
    at_risk = F.col("customers") * F.col("mean_churn_probability")
    targeted = at_risk * F.lit(float(target_pct)) / 100.0
    retained = targeted * up / 100.0
    net = retained * F.col("mean_predicted_clv") - targeted * F.lit(float(cost))
    return summary.select("segment", *keep, at_risk.alias("at_risk"), targeted.alias("targeted"),
                          retained.alias("retained"), net.alias("net_value"))


def parsed_drivers(explanations: DataFrame) -> DataFrame:
    """One row per stored driver: customer, model, date, 1-based position and the driver fields."""
    parsed = explanations.select("customer_id", "model_version", "prediction_date",
                                 F.from_json("top_drivers_json", DRIVER_SCHEMA).alias("d"))
    return (parsed.select("customer_id", "model_version", "prediction_date",
                          F.posexplode("d").alias("pos", "e"))
            .select("customer_id", "model_version", "prediction_date",
                    (F.col("pos") + 1).cast("int").alias("position"),
                    F.col("e.feature").alias("feature"), F.col("e.shap_value").alias("shap_value"),
                    F.col("e.feature_value").alias("feature_value")))


def global_importance(explanations: DataFrame) -> DataFrame:
    n = explanations.count()
    drivers = parsed_drivers(explanations)
    return (drivers.groupBy("feature").agg(
        F.count_distinct("customer_id").alias("customers_listed"),
        F.sum(F.abs("shap_value")).alias("_abs"))
        .select("feature", F.col("customers_listed").cast("long"),
                (F.coalesce("_abs", F.lit(0.0)) / F.lit(float(n))).alias("mean_abs_shap")))


def feature_direction(explanations: DataFrame) -> DataFrame:
    d = parsed_drivers(explanations).where(F.col("feature_value").isNotNull() & F.col("shap_value").isNotNull())
    x, y = F.col("feature_value"), F.col("shap_value")
    agg = d.groupBy("feature").agg(F.count(F.lit(1)).alias("pairs"), F.covar_pop(x, y).alias("_c"),
                                   F.stddev_pop(x).alias("_sx"), F.stddev_pop(y).alias("_sy"))
    direction = (F.when(F.col("pairs") < 2, F.lit(None).cast("double"))
                 .when(F.col("_sx") == 0, F.lit(0.0))
                 .when(F.col("_sy") == 0, F.lit(None).cast("double"))
                 .otherwise(F.col("_c") / (F.col("_sx") * F.col("_sy"))))
    return agg.select("feature", F.col("pairs").cast("long"), direction.alias("direction"))


def ranked_drivers(drivers: DataFrame) -> DataFrame:
    w = Window.partitionBy("customer_id").orderBy(F.abs("shap_value").desc(), F.col("feature"))
    return drivers.withColumn("rank", F.row_number().over(w).cast("int"))
