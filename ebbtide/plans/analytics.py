"""Descriptive analytics jobs: activity, revenue distribution, cohorts and churn breakdowns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.functions.text import trimmed
from ebbtide.operators import analytics as an
from ebbtide.operators import features as feat
from ebbtide.operators import labels as lab
from ebbtide.operators.attribution import last_touch
from ebbtide.operators.features import CUTOFF
from ebbtide.plans.customers import rfm_segments_full
from ebbtide.sources.tables import Tables


def _t(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)


def active_population(spark: SparkSession, data_dir: str, cutoff=None, lookback_days: int = 180) -> DataFrame:
    """Customers in total and those with a completed order in the lookback."""
    t = _t(spark, data_dir)
    elig = (lab.eligible_customers(t.customers, t.purchases, cutoff, lookback_days)
            .select("customer_id", F.lit(True).alias("_eligible")))
    agg = feat.customer_ids(t.customers).join(elig, "customer_id", "left").agg(
        F.count(F.lit(1)).alias("total_customers"), F.count_if(F.col("_eligible")).alias("eligible_customers"))
    return agg.select(F.col("total_customers").cast("long"), F.col("eligible_customers").cast("long"),
                      (F.col("eligible_customers") / F.col("total_customers")).alias("eligible_share"))


def revenue_distribution(spark: SparkSession, data_dir: str, cutoff=None) -> DataFrame:
    """Count, mean, deviation, quartiles, extremes and adjusted skew of revenue per buyer."""
    return an.revenue_distribution(feat.historical_clv(_t(spark, data_dir).purchases, cutoff))


def value_histogram(spark: SparkSession, data_dir: str, cutoff=None) -> DataFrame:
    """Equal-width histograms: revenue per buyer (60 bins); recency, frequency, monetary (40 bins)."""
    t = _t(spark, data_dir)
    rev = feat.historical_clv(t.purchases, cutoff).select(F.lit("revenue").alias("measure"),
                                                          F.col("historical_clv").alias("value"))
    r = feat.rfm(t.customers, t.purchases, cutoff)
    long = rev.unionByName(r.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value"))
        for c in ("recency_days", "frequency", "monetary")])).alias("m")).select("m.*"))
    return an.equal_width_histogram(long, {"revenue": 60, "recency_days": 40, "frequency": 40, "monetary": 40})


def revenue_concentration(spark: SparkSession, data_dir: str, cutoff=None) -> DataFrame:
    """Revenue share of the top 10, 20 and 50 percent of buyers."""
    vals = feat.historical_clv(_t(spark, data_dir).purchases, cutoff)
    return an.top_share(vals, "historical_clv", "customer_id", (10, 20, 50))


def feature_summary(spark: SparkSession, data_dir: str, cutoff=None) -> DataFrame:
    """Summary statistics of recency, frequency, monetary value and tenure over all customers."""
    t = _t(spark, data_dir)
    keys = ["customer_id", CUTOFF]
    base = feat.customer_profile(t.customers).withColumn(CUTOFF, feat.cutoff_column(cutoff))
    orders = feat.order_aggregates(t.purchases, cutoff, windows=())
    fm = (base.join(orders, keys, "left")
          .select(F.col("recency_days"), F.coalesce("frequency", F.lit(0)).alias("frequency"),
                  F.coalesce("monetary", F.lit(0.0)).alias("monetary"),
                  feat.tenure_days(F.col("signup_date")).alias("tenure_days")))
    long = fm.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value"))
        for c in ("recency_days", "frequency", "monetary", "tenure_days")])).alias("m")).select("m.*")
    stats = an.summary_stats(long, "value", ["feature"])
    names = spark.createDataFrame([(c,) for c in ("recency_days", "frequency", "monetary", "tenure_days")],
                                  "feature string")
    return (names.join(stats, "feature", "left")
            .select("feature", F.coalesce("count", F.lit(0)).cast("long").alias("count"), "mean", "std", "min",
                    "q25", "median", "q75", "max"))


def average_order_value(spark: SparkSession, data_dir: str, cutoff=None) -> DataFrame:
    """Average value of a completed order up to the cutoff."""
    q = feat.qualifying_orders(_t(spark, data_dir).purchases, cutoff)
    agg = q.agg(F.count(F.lit(1)).alias("orders"), F.sum(feat._amount()).alias("revenue"))
    return agg.select(F.col("orders").cast("long"), F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
                      F.when(F.col("orders") > 0, F.col("revenue") / F.col("orders")).alias("aov"))


def _labels_with_profile(t: Tables, cutoff) -> DataFrame:
    labels = lab.churn_labels(t.customers, t.purchases, cutoff)
    return labels.join(feat.customer_profile(t.customers), "customer_id")


def observed_churn_by(spark: SparkSession, data_dir: str, cutoff=None) -> DataFrame:
    """Actual churn rate overall, by acquisition channel and by plan."""
    t = _t(spark, data_dir)
    return an.churn_breakdown(_labels_with_profile(t, cutoff), ["acquisition_channel", "plan"])


def churn_correlations(spark: SparkSession, data_dir: str, cutoff=None) -> DataFrame:
    """Correlation of churn with ticket count and with the recent-versus-prior order ratio."""
    t = _t(spark, data_dir)
    labels = lab.churn_labels(t.customers, t.purchases, cutoff)
    pop = an.order_ratio_population(t.customers, t.purchases, t.support_tickets, labels, cutoff)
    y = F.col("churned").cast("double")
    agg = pop.agg(F.count(F.lit(1)).alias("n"),
                  an.guarded_corr(F.col("ticket_count"), y).alias("ticket_count"),
                  an.guarded_corr(F.col("order_ratio"), y).alias("order_ratio"))
    return agg.select(F.explode(F.array(
        F.struct(F.lit("ticket_count").alias("measure"), F.col("n").cast("long").alias("n"),
                 F.col("ticket_count").alias("correlation")),
        F.struct(F.lit("order_ratio").alias("measure"), F.col("n").cast("long").alias("n"),
                 F.col("order_ratio").alias("correlation")))).alias("m")).select("m.*")


def churn_by_quantile(spark: SparkSession, data_dir: str, cutoff=None) -> DataFrame:
    """Churn rate per quartile bin of the recent-versus-prior order ratio (right-closed bins)."""
    t = _t(spark, data_dir)
    labels = lab.churn_labels(t.customers, t.purchases, cutoff)
    pop = an.order_ratio_population(t.customers, t.purchases, t.support_tickets, labels, cutoff)
    edges = an.quantile_bins(pop, "order_ratio", (0.0, 0.25, 0.5, 0.75, 1.0))
    if not edges:
        return spark.createDataFrame([], "bin int, lower double, upper double, customers bigint, churn_rate double")
    inner = edges[1:-1]
    bin_col = sum((F.when(F.col("order_ratio") > F.lit(e), 1).otherwise(0) for e in inner), F.lit(0))
    bounds = [(i, edges[i], edges[i + 1]) for i in range(len(edges) - 1)] or [(0, edges[0], edges[0])]
    grid = spark.createDataFrame(bounds, "bin int, lower double, upper double")
    counts = pop.groupBy(bin_col.cast("int").alias("bin")).agg(
        F.count(F.lit(1)).alias("customers"), F.avg(F.col("churned").cast("double")).alias("churn_rate"))
    return grid.join(counts, "bin").select("bin", "lower", "upper", F.col("customers").cast("long"), "churn_rate")


def cohort_retention(spark: SparkSession, data_dir: str, max_age: int = 6) -> DataFrame:
    """Share of each signup-month cohort buying at each month of age 0..max_age (rounded half-even)."""
    if not 1 <= max_age <= 24:
        raise ValueError("max_age must be between 1 and 24")
    t = _t(spark, data_dir)
    sizes, buyers = an.cohort_activity(t.customers, t.purchases)
    return (buyers.where(F.col("age") <= max_age).join(sizes, "cohort")
            .select("cohort", "age", F.col("buyers").cast("long"),
                    F.bround(F.col("buyers") * 100.0 / F.col("cohort_size"), 2).alias("retention_pct")))


def cohort_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort retention over all ages 0..A with empty cells as zero (long form of the matrix)."""
    t = _t(spark, data_dir)
    sizes, buyers = an.cohort_activity(t.customers, t.purchases)
    top = buyers.agg(F.max("age").alias("a")).first()["a"]
    if top is None:
        return spark.createDataFrame([], "cohort string, age int, buyers bigint, retention_pct double")
    grid = sizes.select("cohort", "cohort_size", F.explode(F.sequence(F.lit(0), F.lit(int(top)))).alias("age"))
    return (grid.join(buyers, ["cohort", "age"], "left")
            .select("cohort", F.col("age").cast("int"), F.coalesce("buyers", F.lit(0)).cast("long").alias("buyers"),
                    (F.coalesce("buyers", F.lit(0)) * 100.0 / F.col("cohort_size")).alias("retention_pct")))


def revenue_outliers(spark: SparkSession, data_dir: str, cutoff=None) -> DataFrame:
    """Buyers above the upper fence Q3 + 1.5·IQR of revenue per buyer."""
    vals = feat.historical_clv(_t(spark, data_dir).purchases, cutoff)
    qs = {r["prob"]: r["quantile"] for r in
          an.exact_quantiles(vals, "historical_clv", (0.25, 0.75)).collect()}
    q1, q3 = qs.get(0.25), qs.get(0.75)
    if q1 is None:
        return spark.createDataFrame([(0, None, None, None, 0, None)],
                                     "n bigint, q1 double, q3 double, fence double, outliers bigint, "
                                     "outlier_share double")
    fence = q3 + 1.5 * (q3 - q1)
    agg = vals.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("historical_clv") > fence).alias("outliers"))
    return agg.select(F.col("n").cast("long"), F.lit(q1).alias("q1"), F.lit(q3).alias("q3"),
                      F.lit(fence).alias("fence"), F.col("outliers").cast("long"),
                      (F.col("outliers") / F.col("n")).alias("outlier_share"))


def rfm_segment_profile(spark: SparkSession, data_dir: str, cutoff=None) -> DataFrame:
    """Size and mean recency, frequency and monetary value of each RFM segment."""
    segs = rfm_segments_full(spark, data_dir, cutoff)
    return (segs.groupBy("segment").agg(
        F.count(F.lit(1)).cast("long").alias("customers"),
        F.avg("recency_days").alias("mean_recency_days"), F.avg("frequency").alias("mean_frequency"),
        F.avg("monetary").alias("mean_monetary")))


ENGAGEMENT_TYPES = ("login", "page_view", "add_to_cart", "email_open", "email_click")
ENGAGEMENT_CHANNELS = ("web", "mobile_app", "email")


def interaction_engagement(spark: SparkSession, data_dir: str, cutoff=None, window_days: int = 90) -> DataFrame:
    """Per customer: interactions in the last 30 and ``window_days`` days, by event type and channel,
    and days since the last interaction (null without any). Copies of an interaction count once."""
    t = _t(spark, data_dir)
    rows = feat.at_cutoffs(t.interactions.where(F.col("customer_id").isNotNull()).distinct(), "event_time", cutoff)
    et = F.col("event_time")
    recent = et > feat.days_ago(window_days)
    aggs = [F.count_if(et > feat.days_ago(30)).alias("interactions_30d"),
            F.count_if(recent).alias(f"interactions_{window_days}d"),
            F.max("event_time").alias("_last")]
    aggs += [F.count_if(recent & (F.col("event_type") == v)).alias(f"{v}_{window_days}d") for v in ENGAGEMENT_TYPES]
    aggs += [F.count_if(recent & (F.col("channel") == v)).alias(f"{v}_{window_days}d") for v in ENGAGEMENT_CHANNELS]
    per = rows.groupBy("customer_id", CUTOFF).agg(*aggs)
    counts = ["interactions_30d", f"interactions_{window_days}d",
              *[f"{v}_{window_days}d" for v in (*ENGAGEMENT_TYPES, *ENGAGEMENT_CHANNELS)]]
    out = feat.customer_cutoffs(t.customers, cutoff).join(per, ["customer_id", CUTOFF], "left")
    return out.select("customer_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts],
                      feat.days_between(F.col("_last"), F.col(CUTOFF)).alias("days_since_last_interaction"))


QUARTER_ENDS = ("2024-03-31", "2024-06-30", "2024-09-30", "2024-12-31", "2025-03-31", "2025-06-30",
                "2025-09-30", "2025-12-31", "2026-03-31")


def churn_rate_trend(spark: SparkSession, data_dir: str, cutoffs=QUARTER_ENDS, horizon_days: int = 90,
                     lookback_days: int = 180) -> DataFrame:
    """Eligible customers, churned customers and churn rate at each quarter end, in one pass."""
    t = _t(spark, data_dir)
    labels = lab.churn_labels_at(t.customers, t.purchases, list(cutoffs), horizon_days, lookback_days)
    return (labels.groupBy(F.to_date(CUTOFF).alias("cutoff"))
            .agg(F.count(F.lit(1)).cast("long").alias("eligible"), F.sum("churned").cast("long").alias("churned"))
            .withColumn("churn_rate", F.col("churned") / F.col("eligible")))


def engagement_churn_lift(spark: SparkSession, data_dir: str, cutoff=None, bands: int = 5) -> DataFrame:
    """Churn rate per band of 90-day interaction count among active customers: equal-count bands of the
    ranked count (ties by customer_id), 1 = least engaged."""
    t = _t(spark, data_dir)
    labels = lab.churn_labels(t.customers, t.purchases, cutoff)
    engaged = interaction_engagement(spark, data_dir, cutoff).select("customer_id", "interactions_90d")
    pop = labels.join(engaged, "customer_id", "left").fillna({"interactions_90d": 0})
    ranked = an.ordered_positions(pop, ["interactions_90d", "customer_id"])
    n = pop.count()
    banded = ranked.withColumn("band", an.rank_bucket(F.col("position"), F.lit(n), bands))
    return (banded.groupBy("band").agg(
        F.count(F.lit(1)).cast("long").alias("customers"),
        F.avg("interactions_90d").alias("mean_interactions_90d"),
        F.avg(F.col("churned").cast("double")).alias("churn_rate")))


def revenue_attribution(spark: SparkSession, data_dir: str, until: str = "2026-07-01", days: int = 30) -> DataFrame:
    """Orders and revenue per month and kind of the last interaction before each order."""
    t = Tables(spark, data_dir)
    touched = last_touch(feat.qualifying_orders(t.purchases, until), t.interactions, days)
    kind = lambda name: F.when(F.col("touch").isNull(), "none").otherwise(
        F.coalesce(F.lower(trimmed(F.col(f"touch.{name}"))), F.lit("unknown"))).alias(name)
    return (touched.groupBy(F.date_format("order_date", "yyyy-MM").alias("month"), kind("event_type"), kind("channel"))
            .agg(F.count("*").alias("orders"), F.coalesce(F.sum("amount"), F.lit(0.0)).alias("revenue")))
