"""Descriptive analytics: distributions, histograms, concentration, cohorts and churn breakdowns.

Quantiles are exact (linear interpolation between order statistics) and come
from the distributed ranking helper, never from a single aggregation buffer.
One-row statistics that parameterise a later step (a minimum, a maximum, a
count) are fetched as scalars, as a scalar subquery would be.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.functions.ranking import exact_quantiles, ordered_positions, rank_bucket
from ebbtide.operators.features import (
    CUTOFF, _amount, at_cutoffs, customer_profile, is_completed, order_rows)

QUARTILES = (0.25, 0.5, 0.75)


def summary_stats(values: DataFrame, value: str, group_by: Sequence[str] = (),
                  with_skew: bool = False) -> DataFrame:
    """count, mean, std (sample), min, q25, median, q75, max per group; nulls skipped."""
    v = F.col(value).cast("double")
    aggs = [F.count(v).alias("count"), F.avg(v).alias("mean"),
            F.when(F.count(v) >= 2, F.stddev_samp(v)).alias("std"),
            F.min(v).alias("min"), F.max(v).alias("max")]
    if with_skew:
        aggs.append(F.skewness(v).alias("_g1"))
    stats = values.groupBy(*group_by).agg(*aggs)
    qs = exact_quantiles(values, value, QUARTILES, group_by)
    wide = qs.groupBy(*group_by).agg(
        *[F.max(F.when(F.col("prob") == p, F.col("quantile"))).alias(name)
          for p, name in zip(QUARTILES, ("q25", "median", "q75"))])
    out = _attach(stats, wide, group_by)
    if with_skew:
        n = F.col("count").cast("double")
        adj = F.col("_g1") * F.sqrt(n * (n - 1)) / (n - 2)
        out = out.withColumn("skew", F.when((F.col("count") >= 3) & (F.col("std") > 0), adj)).drop("_g1")
    return out


def _attach(stats: DataFrame, wide: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Join per-group quantiles to per-group statistics; ungrouped, the three quantiles are scalars."""
    if group_by:
        return stats.join(wide, list(group_by), "left")
    row = wide.first()
    values = row.asDict() if row is not None else {}
    return stats.select("*", *[F.lit(values.get(c)).cast("double").alias(c) for c in ("q25", "median", "q75")])


def revenue_distribution(buyer_values: DataFrame) -> DataFrame:
    stats = summary_stats(buyer_values, "historical_clv", with_skew=True)
    return stats.select(F.col("count").cast("long").alias("n"), "mean", "std", "min", "q25", "median",
                        "q75", "max", "skew")


def equal_width_histogram(values: DataFrame, bins_per_measure: dict[str, int]) -> DataFrame:
    """Histogram of (measure, value) rows: bins [a + i·w, a + (i + 1)·w), the last closed; all bins listed."""
    vals = values.where(F.col("value").isNotNull())
    bounds = vals.groupBy("measure").agg(F.min("value").alias("a"), F.max("value").alias("b"))
    nbins = F.create_map(*[x for m, b in bins_per_measure.items() for x in (F.lit(m), F.lit(b))])
    bounds = bounds.withColumn("nb", nbins[F.col("measure")])
    width = (F.col("b") - F.col("a"))
    idx = F.when(width == 0, F.lit(0)).otherwise(
        F.least(F.floor((F.col("value") - F.col("a")) * F.col("nb") / width).cast("int"),
                (F.col("nb") - 1).cast("int")))
    # One row per measure: a handful of rows.
    counts = (vals.join(F.broadcast(bounds), "measure").withColumn("bin", idx)
              .groupBy("measure", "bin").agg(F.count(F.lit(1)).alias("count")))
    grid = bounds.select("measure", "a", "b", "nb",
                         F.explode(F.sequence(F.lit(0), (F.col("nb") - 1).cast("int"))).alias("bin"))
    lower = F.col("a") + F.col("bin") * (F.col("b") - F.col("a")) / F.col("nb")
    upper = F.col("a") + (F.col("bin") + 1) * (F.col("b") - F.col("a")) / F.col("nb")
    return (grid.join(counts, ["measure", "bin"], "left")
            .select("measure", F.col("bin").cast("int"), lower.alias("lower"), upper.alias("upper"),
                    F.coalesce("count", F.lit(0)).cast("long").alias("count")))


def top_share(buyer_values: DataFrame, value: str, key: str, percents: Sequence[int]) -> DataFrame:
    """Share of the total held by the floor(n·p) largest values, per percent p."""
    ranked = ordered_positions(buyer_values.select(key, F.col(value).cast("double").alias("_v")),
                               [F.col("_v").desc(), F.col(key)])
    n = ranked.count()
    aggs = [F.sum("_v").alias("_total")]
    for p in percents:
        k = (n * p) // 100
        aggs.append(F.sum(F.when(F.col("position") <= k, F.col("_v")).otherwise(F.lit(0.0))).alias(f"_s{p}"))
    sums = ranked.agg(*aggs)
    rows = []
    for p in percents:
        k = (n * p) // 100
        share = F.when((F.lit(k) == 0) | (F.col("_total") == 0) | F.col("_total").isNull(), F.lit(0.0)) \
            .otherwise(F.col(f"_s{p}") / F.col("_total"))
        rows.append(sums.select(F.lit(p).cast("int").alias("top_pct"), F.lit(k).cast("long").alias("buyers_in_top"),
                                share.alias("top_share")))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def month_no(c: Column) -> Column:
    return F.year(c) * 12 + F.month(c)


def cohort_activity(customers: DataFrame, purchases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(cohort sizes, distinct buyers per cohort and age in months) over completed orders."""
    prof = (customer_profile(customers).where(F.col("signup_date").isNotNull())
            .select("customer_id", F.col("signup_date")))
    sizes = (prof.groupBy(F.date_format("signup_date", "yyyy-MM").alias("cohort"))
             .agg(F.count(F.lit(1)).alias("cohort_size")))
    # Distinct (customer, order month) first: map-side combined, so a customer with
    # many orders contributes one row per active month to the join.
    active = (purchases.where(is_completed() & F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
              .select("customer_id", month_no(F.col("order_date")).alias("_om")).distinct())
    joined = active.join(prof, "customer_id").select(
        F.date_format("signup_date", "yyyy-MM").alias("cohort"),
        (F.col("_om") - month_no(F.col("signup_date"))).cast("int").alias("age"), "customer_id")
    buyers = (joined.where(F.col("age") >= 0).groupBy("cohort", "age")
              .agg(F.count(F.lit(1)).alias("buyers")))
    return sizes, buyers


def churn_breakdown(labels: DataFrame, dims: Sequence[str]) -> DataFrame:
    """Churn rate overall and per value of each dimension, in one aggregate."""
    pairs = [F.struct(F.lit("overall").alias("dimension"), F.lit("all").alias("value"))]
    pairs += [F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value")) for d in dims]
    exploded = labels.select(F.explode(F.array(*pairs)).alias("p"), "churned").select("p.*", "churned")
    return (exploded.groupBy("dimension", "value")
            .agg(F.count(F.lit(1)).alias("customers"), F.sum("churned").cast("long").alias("churned"))
            .withColumn("churn_rate", F.col("churned") / F.col("customers")))


def order_ratio_population(customers: DataFrame, purchases: DataFrame, support_tickets: DataFrame,
                           labels: DataFrame, cutoff) -> DataFrame:
    """Churn population with all-time ticket counts and recent30 / (prior150 / 5 + 0.1)."""
    orders = at_cutoffs(order_rows(purchases).where(is_completed()), "order_date", cutoff, after_days=180)
    od = F.col("order_date")
    recent = od > (F.col(CUTOFF) - F.expr("INTERVAL 30 DAYS"))
    counts = orders.groupBy("customer_id").agg(F.count_if(recent).alias("_recent"),
                                               F.count_if(~recent).alias("_prior"))
    tickets = (at_cutoffs(support_tickets.where(F.col("customer_id").isNotNull()).distinct(),
                          "created_at", cutoff)
               .groupBy("customer_id").agg(F.count(F.lit(1)).alias("ticket_count")))
    return (labels.join(counts, "customer_id", "left").join(tickets, "customer_id", "left")
            .select("customer_id", "churned",
                    F.coalesce("ticket_count", F.lit(0)).cast("double").alias("ticket_count"),
                    (F.coalesce("_recent", F.lit(0)) / (F.coalesce("_prior", F.lit(0)) / 5.0 + 0.1))
                    .alias("order_ratio")))


def guarded_corr(x: Column, y: Column) -> Column:
    """Pearson correlation, NULL when either side is constant (no division error)."""
    return F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))


def quantile_bins(values: DataFrame, value: str, probs: Sequence[float]) -> list[float]:
    """Distinct exact quantile edges, ascending (a handful of numbers)."""
    qs = exact_quantiles(values, value, probs).orderBy("prob").collect()
    edges: list[float] = []
    for row in qs:
        if not edges or row["quantile"] != edges[-1]:
            edges.append(row["quantile"])
    return sorted(set(edges))


def amount_or_zero() -> Column:
    return _amount()
