"""Probabilistic lifetime-value jobs: summaries, BG/NBD and Gamma-Gamma fits, expected value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.operators import features as feat
from ebbtide.operators import labels as lab
from ebbtide.operators import lifetime as lt
from ebbtide.plans.models import remember
from ebbtide.session import materialize
from ebbtide.sources.tables import Tables

DEFAULT_DATE = "2025-12-31"
HORIZON_DAYS = 180


def _summary(spark: SparkSession, data_dir: str, cutoff=DEFAULT_DATE) -> DataFrame:
    return remember(spark, data_dir, f"txn_summary@{cutoff}", lambda: materialize(
        lt.transaction_summary(Tables(spark, data_dir).purchases, cutoff)))


def _bgnbd(spark: SparkSession, data_dir: str, cutoff=DEFAULT_DATE):
    return remember(spark, data_dir, f"bgnbd@{cutoff}", lambda: lt.fit_bgnbd(_summary(spark, data_dir, cutoff)))


def _gamma_gamma(spark: SparkSession, data_dir: str, cutoff=DEFAULT_DATE):
    return remember(spark, data_dir, f"gg@{cutoff}",
                    lambda: lt.fit_gamma_gamma(_summary(spark, data_dir, cutoff)))


def transaction_summary(spark: SparkSession, data_dir: str, cutoff=DEFAULT_DATE) -> DataFrame:
    """Per buyer: repeat purchase days, recency, age and mean repeat spend."""
    return _summary(spark, data_dir, cutoff)


def bgnbd_fit(spark: SparkSession, data_dir: str, cutoff=DEFAULT_DATE) -> DataFrame:
    """BG/NBD parameters (time unit: a tenth of the longest customer age)."""
    (r, alpha, a, b), _ = _bgnbd(spark, data_dir, cutoff)
    buyers = _summary(spark, data_dir, cutoff).count()
    return spark.createDataFrame([(float(r), float(alpha), float(a), float(b), buyers)],
                                 "r double, alpha double, a double, b double, buyers bigint")


def gamma_gamma_fit(spark: SparkSession, data_dir: str, cutoff=DEFAULT_DATE) -> DataFrame:
    """Gamma-Gamma spend parameters (money unit: a tenth of the largest mean repeat spend)."""
    (p, q, v), _, n = _gamma_gamma(spark, data_dir, cutoff)
    return spark.createDataFrame([(float(p), float(q), float(v), n)], "p double, q double, v double, buyers bigint")


def expected_purchases(spark: SparkSession, data_dir: str, cutoff=DEFAULT_DATE,
                       horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Expected purchase days of each buyer within the horizon."""
    params, unit = _bgnbd(spark, data_dir, cutoff)
    return lt.expected_purchases(_summary(spark, data_dir, cutoff), params, unit, horizon_days)


def _aov(spark: SparkSession, data_dir: str, cutoff) -> float:
    row = feat.qualifying_orders(Tables(spark, data_dir).purchases, cutoff).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.coalesce("amount", F.lit(0.0))).alias("s")).first()
    return (row["s"] / row["n"]) if row["n"] else 0.0


def expected_order_value(spark: SparkSession, data_dir: str, cutoff=DEFAULT_DATE) -> DataFrame:
    """Gamma-Gamma expected order value for repeat buyers, else the average order value up to the cutoff."""
    params, unit, _ = _gamma_gamma(spark, data_dir, cutoff)
    return lt.expected_order_value(_summary(spark, data_dir, cutoff), params, unit, _aov(spark, data_dir, cutoff))


def probabilistic_clv(spark: SparkSession, data_dir: str, cutoff=DEFAULT_DATE,
                      horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Six-month value from BG/NBD × Gamma-Gamma for the customers active at the cutoff."""
    t = Tables(spark, data_dir)
    pop = lab.clv_labels(t.customers, t.purchases, cutoff)
    ep = expected_purchases(spark, data_dir, cutoff, horizon_days)
    eov = expected_order_value(spark, data_dir, cutoff)
    value = ep.join(eov, "customer_id").select(
        "customer_id", (F.col("expected_purchases") * F.col("expected_order_value")).alias("value"), F.lit(True).alias("bought"))
    # An order value that the fit leaves undefined stays unknown; only customers without a summary are worth 0.
    return pop.join(value, "customer_id", "left").select(
        "customer_id", F.when(F.col("bought"), F.col("value")).otherwise(F.lit(0.0)).alias("predicted_clv"), "future_clv")
