"""Churn and lifetime-value labels, snapshots, pools and the scoring date.

A customer is eligible at cutoff t with a completed order in (t − lookback, t].
Labels look only at (t, t + horizon]; features only at or before t.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.functions.time import parse_cutoff
from ebbtide.operators.features import (
    CUTOFF, FEATURE_COLUMNS, Cutoffs, _amount, _lit_ts, as_cutoff_list, at_cutoffs, band, customer_ids,
    exact_sum, feature_matrix, is_completed)

CHURN_HORIZON = 90
CLV_HORIZON = 180
LOOKBACK = 180
TRAINING_CUTOFFS = ("2024-09-30", "2024-12-31", "2025-03-31", "2025-06-30", "2025-09-30")
TEST_CUTOFF = "2025-12-31"


def label_aggregates(customers: DataFrame, purchases: DataFrame, cutoffs: Cutoffs,
                     horizon_days: int, lookback_days: int = LOOKBACK,
                     with_amount: bool = False) -> DataFrame:
    """Per eligible (customer_id, snapshot_cutoff): whether and how much it bought in the horizon."""
    completed = purchases.where(is_completed() & F.col("customer_id").isNotNull())
    if with_amount:
        completed = completed.distinct()
    od = F.col("order_date")
    cs = as_cutoff_list(cutoffs)
    near = ((od > _lit_ts(min(cs) - dt.timedelta(days=lookback_days)))
            & (od <= _lit_ts(max(cs) + dt.timedelta(days=horizon_days))))
    sums = (completed.where(near).groupBy("customer_id", band("order_date", cutoffs, [-lookback_days, 0, horizon_days]).alias("_band"))
            .agg(F.max(od).alias("order_date"), *([exact_sum(_amount()).alias("_revenue")] if with_amount else [])))
    rows = at_cutoffs(sums.repartition("customer_id"), "order_date", cutoffs, after_days=lookback_days, ahead_days=horizon_days)
    future = od > F.col(CUTOFF)
    aggs = [F.bool_or(~future).alias("_eligible"), F.bool_or(future).alias("_bought")]
    if with_amount:
        aggs.append(F.coalesce(F.sum(F.when(future, F.col("_revenue"))).cast("double"), F.lit(0.0)).alias("future_clv"))
    agg = rows.groupBy("customer_id", CUTOFF).agg(*aggs).where(F.col("_eligible"))
    return agg.join(customer_ids(customers), "customer_id", "left_semi")


def churn_labels_at(customers: DataFrame, purchases: DataFrame, cutoffs: Cutoffs = None,
                    horizon_days: int = CHURN_HORIZON, lookback_days: int = LOOKBACK) -> DataFrame:
    agg = label_aggregates(customers, purchases, cutoffs, horizon_days, lookback_days)
    return agg.select("customer_id", CUTOFF,
                      F.when(F.col("_bought"), F.lit(0)).otherwise(F.lit(1)).alias("churned"))


def churn_labels(customers: DataFrame, purchases: DataFrame, cutoff: Cutoffs = None,
                 horizon_days: int = CHURN_HORIZON, lookback_days: int = LOOKBACK) -> DataFrame:
    return churn_labels_at(customers, purchases, cutoff, horizon_days, lookback_days).drop(CUTOFF)


def clv_labels_at(customers: DataFrame, purchases: DataFrame, cutoffs: Cutoffs = None,
                  horizon_days: int = CLV_HORIZON, lookback_days: int = LOOKBACK) -> DataFrame:
    agg = label_aggregates(customers, purchases, cutoffs, horizon_days, lookback_days, with_amount=True)
    return agg.select("customer_id", CUTOFF, F.col("future_clv").cast("double"))


def clv_labels(customers: DataFrame, purchases: DataFrame, cutoff: Cutoffs = None,
               horizon_days: int = CLV_HORIZON, lookback_days: int = LOOKBACK) -> DataFrame:
    return clv_labels_at(customers, purchases, cutoff, horizon_days, lookback_days).drop(CUTOFF)


def eligible_customers(customers: DataFrame, purchases: DataFrame, cutoffs: Cutoffs = None,
                       lookback_days: int = LOOKBACK) -> DataFrame:
    """(customer_id, snapshot_cutoff) of customers with a completed order in (t − lookback, t]."""
    rows = at_cutoffs(purchases.where(is_completed() & F.col("customer_id").isNotNull())
                      .select("customer_id", "order_date"), "order_date", cutoffs, after_days=lookback_days)
    return (rows.select("customer_id", CUTOFF).distinct()
            .join(customer_ids(customers), "customer_id", "left_semi"))


def _snapshot(features: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    return (features.join(labels, ["customer_id", CUTOFF], "inner")
            .select(*FEATURE_COLUMNS, CUTOFF, label))


def churn_snapshot(customers: DataFrame, purchases: DataFrame, products: DataFrame,
                   support_tickets: DataFrame, cutoffs: Cutoffs = None,
                   horizon_days: int = CHURN_HORIZON, lookback_days: int = LOOKBACK) -> DataFrame:
    """Features of eligible customers at each cutoff with their churn label."""
    feats = feature_matrix(customers, purchases, products, support_tickets, cutoffs, keep_cutoff=True)
    labels = churn_labels_at(customers, purchases, cutoffs, horizon_days, lookback_days)
    return _snapshot(feats, labels, "churned")


def clv_snapshot(customers: DataFrame, purchases: DataFrame, products: DataFrame,
                 support_tickets: DataFrame, cutoffs: Cutoffs = None,
                 horizon_days: int = CLV_HORIZON, lookback_days: int = LOOKBACK) -> DataFrame:
    """Features of eligible customers at each cutoff with their future value."""
    feats = feature_matrix(customers, purchases, products, support_tickets, cutoffs, keep_cutoff=True)
    labels = clv_labels_at(customers, purchases, cutoffs, horizon_days, lookback_days)
    return _snapshot(feats, labels, "future_clv")


def scoring_snapshot(customers: DataFrame, purchases: DataFrame, products: DataFrame,
                     support_tickets: DataFrame, as_of: Cutoffs = None,
                     lookback_days: int = LOOKBACK) -> DataFrame:
    """Features of the customers eligible at the scoring date, without a label."""
    feats = feature_matrix(customers, purchases, products, support_tickets, as_of, keep_cutoff=True)
    elig = eligible_customers(customers, purchases, as_of, lookback_days)
    return feats.join(elig, ["customer_id", CUTOFF], "left_semi").select(*FEATURE_COLUMNS)


def time_split_column(train: Sequence[Cutoffs], calibration: Cutoffs, test: Cutoffs):
    """``split`` label by cutoff: train, calibration or test; never a random draw."""
    cal = parse_cutoff(calibration)
    tst = parse_cutoff(test)
    col = F.col(CUTOFF)

    def lit(d: dt.datetime):
        return F.lit(d.isoformat(sep=" ")).cast("timestamp_ntz")

    train_list = [lit(c) for c in as_cutoff_list(list(train))]
    return (F.when(col == lit(tst), F.lit("test"))
            .when(col == lit(cal), F.lit("calibration"))
            .when(col.isin(*train_list), F.lit("train")))


def latest_data_day(purchases: DataFrame, interactions: DataFrame, support_tickets: DataFrame,
                    now: str | dt.datetime = "2026-07-01") -> DataFrame:
    """Midnight of the newest event at or before ``now`` across the three event tables."""
    limit = F.lit(parse_cutoff(now).isoformat(sep=" ")).cast("timestamp_ntz")
    maxima = [
        purchases.select(F.max(F.when(F.col("order_date") <= limit, F.col("order_date"))).alias("t")),
        interactions.select(F.max(F.when(F.col("event_time") <= limit, F.col("event_time"))).alias("t")),
        support_tickets.select(F.max(F.when(F.col("created_at") <= limit, F.col("created_at"))).alias("t")),
    ]
    union = maxima[0].unionByName(maxima[1]).unionByName(maxima[2])
    return union.agg(F.max("t").alias("t")).select(
        F.to_date("t").cast("timestamp_ntz").alias("as_of"))


def resolve_as_of(spark, purchases: DataFrame, interactions: DataFrame, support_tickets: DataFrame,
                  requested: str | None = None, now: str | dt.datetime = "2026-07-01") -> dt.datetime:
    """The requested date at midnight, else the latest data day; malformed dates raise."""
    if requested is not None:
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", str(requested)):
            raise ValueError(f"not a date of the form YYYY-MM-DD: {requested!r}")
        return dt.datetime.strptime(str(requested), "%Y-%m-%d")
    row = latest_data_day(purchases, interactions, support_tickets, now).first()
    if row is None or row["as_of"] is None:
        raise ValueError("no events at or before the given time: cannot choose a scoring date")
    return row["as_of"]
