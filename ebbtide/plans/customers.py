"""Jobs over the raw tables: point-in-time features, labels, snapshots and RFM.

Each job takes a session and the folder holding the tables and returns a
DataFrame; parameters default to the evaluation cutoff 2025-12-31.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.operators import features as feat
from ebbtide.operators import labels as lab
from ebbtide.operators import rfm as rfm_ops
from ebbtide.operators.features import CUTOFF
from ebbtide.sources.tables import Tables

POOL_COLUMNS = ("customer_id", CUTOFF, "tenure_days", "recency_days", "frequency", "monetary",
                "engagement_ratio", "interval_mean_days", "category_breadth", "ticket_count_90d",
                "refund_cancel_rate", "churned")


def tables(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)


def qualifying_orders(spark: SparkSession, data_dir: str, cutoff=None) -> DataFrame:
    """Completed orders at or before the cutoff: the base of every value feature and label."""
    return feat.qualifying_orders(tables(spark, data_dir).purchases, cutoff)


def rfm(spark: SparkSession, data_dir: str, cutoff=None, lookback_days: int | None = None) -> DataFrame:
    """Recency, frequency and monetary value of every customer."""
    t = tables(spark, data_dir)
    return feat.rfm(t.customers, t.purchases, cutoff, lookback_days)


def rfm_scores(spark: SparkSession, data_dir: str, cutoff=None) -> DataFrame:
    """RFM quintile scores 1 to 5 and their sum."""
    return rfm_ops.rfm_scores(rfm(spark, data_dir, cutoff))


def rfm_segments_full(spark: SparkSession, data_dir: str, cutoff=None) -> DataFrame:
    return rfm_ops.rfm_segments(rfm_scores(spark, data_dir, cutoff))


def rfm_segments(spark: SparkSession, data_dir: str, cutoff=None) -> DataFrame:
    """Rule-based RFM segment of every customer."""
    return rfm_segments_full(spark, data_dir, cutoff).select(
        "customer_id", "r_score", "f_score", "m_score", "segment")


def tenure(spark: SparkSession, data_dir: str, cutoff=None) -> DataFrame:
    """Days from signup to the cutoff."""
    return feat.tenure(tables(spark, data_dir).customers, cutoff)


def rolling_order_stats(spark: SparkSession, data_dir: str, cutoff=None) -> DataFrame:
    """Order counts and revenue in trailing 30/60/90/180-day windows."""
    t = tables(spark, data_dir)
    return feat.rolling_order_stats(t.customers, t.purchases, cutoff)


def engagement_trend(spark: SparkSession, data_dir: str, cutoff=None) -> DataFrame:
    """Recent against baseline order rate."""
    t = tables(spark, data_dir)
    return feat.engagement_trend(t.customers, t.purchases, cutoff)


def purchase_intervals(spark: SparkSession, data_dir: str, cutoff=None) -> DataFrame:
    """Mean and sample deviation of days between consecutive orders."""
    t = tables(spark, data_dir)
    return feat.purchase_intervals(t.customers, t.purchases, cutoff)


def category_breadth(spark: SparkSession, data_dir: str, cutoff=None) -> DataFrame:
    """Distinct product categories bought."""
    t = tables(spark, data_dir)
    return feat.category_breadth(t.customers, t.purchases, t.products, cutoff)


def support_features(spark: SparkSession, data_dir: str, cutoff=None) -> DataFrame:
    """Support tickets in trailing windows and cancellation requests."""
    t = tables(spark, data_dir)
    return feat.support_features(t.customers, t.support_tickets, cutoff)


def payment_behavior(spark: SparkSession, data_dir: str, cutoff=None) -> DataFrame:
    """Orders of any status and the refunded-or-cancelled share."""
    t = tables(spark, data_dir)
    return feat.payment_behavior(t.customers, t.purchases, cutoff)


def feature_matrix(spark: SparkSession, data_dir: str, cutoff=None) -> DataFrame:
    """The 27 point-in-time features of every customer."""
    t = tables(spark, data_dir)
    return feat.feature_matrix(t.customers, t.purchases, t.products, t.support_tickets, cutoff)


def churn_labels(spark: SparkSession, data_dir: str, cutoff=None) -> DataFrame:
    """Churn outcome of each customer active at the cutoff."""
    t = tables(spark, data_dir)
    return lab.churn_labels(t.customers, t.purchases, cutoff)


def clv_labels(spark: SparkSession, data_dir: str, cutoff=None) -> DataFrame:
    """Completed revenue in the 180 days after the cutoff, for active customers."""
    t = tables(spark, data_dir)
    return lab.clv_labels(t.customers, t.purchases, cutoff)


def historical_clv(spark: SparkSession, data_dir: str, cutoff=None) -> DataFrame:
    """Completed revenue of every buyer up to the cutoff."""
    return feat.historical_clv(tables(spark, data_dir).purchases, cutoff)


def churn_snapshot(spark: SparkSession, data_dir: str, cutoff=None) -> DataFrame:
    """Churn training rows at one cutoff."""
    t = tables(spark, data_dir)
    return lab.churn_snapshot(t.customers, t.purchases, t.products, t.support_tickets, cutoff)


def clv_snapshot(spark: SparkSession, data_dir: str, cutoff=None) -> DataFrame:
    """Lifetime-value training rows at one cutoff."""
    t = tables(spark, data_dir)
    return lab.clv_snapshot(t.customers, t.purchases, t.products, t.support_tickets, cutoff)


def training_pool(spark: SparkSession, data_dir: str,
                  cutoffs: Sequence[str] = lab.TRAINING_CUTOFFS) -> DataFrame:
    """Churn snapshots at several cutoffs, computed in one pass over the events."""
    t = tables(spark, data_dir)
    snap = lab.churn_snapshot(t.customers, t.purchases, t.products, t.support_tickets, list(cutoffs))
    return snap.select(*POOL_COLUMNS)


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, calibration and test assignment of pool rows by cutoff."""
    t = tables(spark, data_dir)
    cutoffs = [*lab.TRAINING_CUTOFFS, lab.TEST_CUTOFF]
    labels = lab.churn_labels_at(t.customers, t.purchases, cutoffs)
    split = lab.time_split_column(lab.TRAINING_CUTOFFS[:-1], lab.TRAINING_CUTOFFS[-1], lab.TEST_CUTOFF)
    return labels.select("customer_id", CUTOFF, split.alias("split"), "churned")


def latest_data_day(spark: SparkSession, data_dir: str, now: str = "2026-07-01") -> DataFrame:
    """Midnight of the newest event day, the default scoring date."""
    t = tables(spark, data_dir)
    as_of = lab.resolve_as_of(spark, t.purchases, t.interactions, t.support_tickets, None, now)
    return spark.range(1).select(F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz").alias("as_of"))


def scoring_date(spark: SparkSession, data_dir: str, requested: str | None = None) -> DataFrame:
    """The requested scoring date at midnight, else the latest data day."""
    t = tables(spark, data_dir)
    as_of = lab.resolve_as_of(spark, t.purchases, t.interactions, t.support_tickets, requested)
    return spark.range(1).select(F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz").alias("as_of"))


def scoring_snapshot(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Features of customers active in the 180 days before the scoring date."""
    t = tables(spark, data_dir)
    if as_of is None:
        as_of = lab.resolve_as_of(spark, t.purchases, t.interactions, t.support_tickets)
    return lab.scoring_snapshot(t.customers, t.purchases, t.products, t.support_tickets, as_of)


def rfm_segment_churn(spark: SparkSession, data_dir: str, cutoff=None) -> DataFrame:
    """Which RFM segments go on to churn: churn rate per rule segment among active customers."""
    t = tables(spark, data_dir)
    segs = rfm_segments(spark, data_dir, cutoff)
    labels = lab.churn_labels(t.customers, t.purchases, cutoff)
    return (segs.join(labels, "customer_id")
            .groupBy("segment")
            .agg(F.count(F.lit(1)).alias("customers"), F.sum("churned").cast("long").alias("churned"))
            .withColumn("churn_rate", F.col("churned") / F.col("customers")))
