"""RFM quintile scores and rule segments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.functions.ranking import ordered_positions, rank_bucket

NEVER_PURCHASED = "Never Purchased"


def rfm_scores(rfm: DataFrame) -> DataFrame:
    """Quintile scores of an ``rfm`` table (customer_id, recency_days, frequency, monetary).

    Frequency and monetary rank all customers ascending; recency ranks buyers
    only, and r_score = 6 − bucket so the most recent score 5. Customers without
    orders then get 1/1/1. Ties break by customer_id. The three rankings share
    one range shuffle by stacking them as (measure, value).
    """
    stacked = (
        rfm.select("customer_id", F.lit("f").alias("measure"), F.col("frequency").cast("double").alias("value"))
        .unionByName(rfm.select("customer_id", F.lit("m").alias("measure"),
                                F.col("monetary").cast("double").alias("value")))
        .unionByName(rfm.where(F.col("recency_days").isNotNull())
                     .select("customer_id", F.lit("r").alias("measure"),
                             F.col("recency_days").cast("double").alias("value")))
    )
    ranked = ordered_positions(stacked, ["value", "customer_id"], group_by=["measure"])
    sizes = stacked.groupBy("measure").agg(F.count(F.lit(1)).alias("n"))
    # Three measures: a fixed, tiny table.
    scored = ranked.join(F.broadcast(sizes), "measure").withColumn(
        "bucket", rank_bucket(F.col("position"), F.col("n"), 5))
    wide = scored.groupBy("customer_id").agg(
        F.max(F.when(F.col("measure") == "r", 6 - F.col("bucket"))).alias("_r"),
        F.max(F.when(F.col("measure") == "f", F.col("bucket"))).alias("_f"),
        F.max(F.when(F.col("measure") == "m", F.col("bucket"))).alias("_m"))
    out = rfm.join(wide, "customer_id", "left")
    buyer = F.col("recency_days").isNotNull()
    r = F.when(buyer, F.col("_r")).otherwise(F.lit(1)).cast("int")
    f = F.when(buyer, F.col("_f")).otherwise(F.lit(1)).cast("int")
    m = F.when(buyer, F.col("_m")).otherwise(F.lit(1)).cast("int")
    return out.select("customer_id", "recency_days", "frequency", "monetary",
                      r.alias("r_score"), f.alias("f_score"), m.alias("m_score"),
                      (r + f + m).cast("int").alias("rfm_score"))


def segment_rule(buyer, r, f, m):
    """First matching rule wins."""
    return (F.when(~buyer, F.lit(NEVER_PURCHASED))
            .when((r >= 4) & (f >= 4) & (m >= 4), F.lit("Champions"))
            .when((r >= 3) & (f >= 3), F.lit("Loyal"))
            .when((r >= 4) & (f <= 2), F.lit("New / Promising"))
            .when((r <= 2) & (f >= 3), F.lit("At Risk"))
            .when((r <= 2) & (f <= 2) & (m <= 2), F.lit("Hibernating"))
            .otherwise(F.lit("Needs Attention")))


def rfm_segments(scores: DataFrame) -> DataFrame:
    """Rule segment of each scored customer; keeps recency, frequency and monetary."""
    seg = segment_rule(F.col("recency_days").isNotNull(), F.col("r_score"), F.col("f_score"),
                       F.col("m_score"))
    return scores.withColumn("segment", seg)
