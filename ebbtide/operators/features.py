"""Point-in-time customer features.

Every function takes one or more cutoffs. Rows dated after a cutoff never reach
that cutoff's features. Several cutoffs are handled in one pass. Orders are first
summed up per customer and band, the time between two neighbouring limits of any
cutoff's windows. The sums are then dealt by customer and paired there with the
cutoffs they count for (an ``explode`` of a literal array, so no join), so what
is shuffled does not grow with the number of cutoffs. Scans are pruned to the
columns used and a literal bound on the time column is pushed into the Parquet
reader.

All aggregates are algebraic (count, sum, max) and combine map-side, so a
customer holding a large share of all events does not overload one task. The
gap statistics of consecutive orders use per-day aggregates: two orders on the
same calendar day are always 0 days apart, so only the first order of a day
needs the last order of the previous active day, and a customer contributes at
most one row per active day to the ordered window.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbtide.functions.time import days_between, midnight, parse_cutoff
from ebbtide.sources.schemas import COMPLETED

CUTOFF = "snapshot_cutoff"
ROLLING_WINDOWS = (30, 60, 90, 180)
SUPPORT_WINDOWS = (90, 180)

CATEGORICAL_FEATURES = ("country", "acquisition_channel", "plan")
NUMERIC_FEATURES = (
    "tenure_days", "recency_days", "frequency", "monetary",
    "order_count_30d", "order_count_60d", "order_count_90d", "order_count_180d",
    "revenue_30d", "revenue_60d", "revenue_90d", "revenue_180d",
    "recent_order_rate", "baseline_order_rate", "engagement_ratio",
    "interval_mean_days", "interval_std_days", "category_breadth",
    "ticket_count_90d", "ticket_count_180d", "cancellation_ticket_count",
    "total_order_count", "non_qualifying_count", "refund_cancel_rate",
)
FEATURE_COLUMNS = ("customer_id", *CATEGORICAL_FEATURES, *NUMERIC_FEATURES)

Cutoffs = Sequence[str | dt.date | dt.datetime] | str | dt.date | dt.datetime | None


def as_cutoff_list(cutoffs: Cutoffs) -> list[dt.datetime]:
    if cutoffs is None or isinstance(cutoffs, (str, dt.date, dt.datetime)):
        return [parse_cutoff(cutoffs)]
    return sorted({parse_cutoff(c) for c in cutoffs})


def _lit_ts(value: dt.datetime) -> Column:
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def cutoff_column(cutoffs: Cutoffs) -> Column:
    """A literal for one cutoff, or an exploded literal array for several."""
    cs = as_cutoff_list(cutoffs)
    if len(cs) == 1:
        return _lit_ts(cs[0])
    return F.explode(F.array(*[_lit_ts(c) for c in cs]))


def days_ago(days: int) -> Column:
    return F.col(CUTOFF) - F.expr(f"INTERVAL {int(days)} DAYS")


def days_ahead(days: int) -> Column:
    return F.col(CUTOFF) + F.expr(f"INTERVAL {int(days)} DAYS")


def at_cutoffs(df: DataFrame, time_col: str, cutoffs: Cutoffs,
               after_days: int | None = None, ahead_days: int = 0) -> DataFrame:
    """Rows of ``df`` paired with each cutoff t for which time ∈ (t − after_days, t + ahead_days].

    ``after_days=None`` means no lower bound (all history).
    """
    cs = as_cutoff_list(cutoffs)
    t = F.col(time_col)
    upper = max(cs) + dt.timedelta(days=ahead_days)
    out = df.where(t.isNotNull() & (t <= _lit_ts(upper)))
    if after_days is not None:
        out = out.where(t > _lit_ts(min(cs) - dt.timedelta(days=after_days)))
    out = out.withColumn(CUTOFF, cutoff_column(cs))
    cond = t <= (days_ahead(ahead_days) if ahead_days else F.col(CUTOFF))
    if after_days is not None:
        cond = cond & (t > days_ago(after_days))
    return out.where(cond)


def band(time_col: str, cutoffs: Cutoffs, days: Iterable[int] = (0,)) -> Column:
    """How many limits a time lies after; a limit is a cutoff moved by one of ``days``.

    Times of one band compare alike with every limit, so any of them can stand for all.
    """
    limits = sorted({c + dt.timedelta(days=d) for c in as_cutoff_list(cutoffs) for d in days})
    return reduce(Column.__add__, [(F.col(time_col) > _lit_ts(x)).cast("int") for x in limits])


def customer_ids(customers: DataFrame) -> DataFrame:
    return customers.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()


def customer_profile(customers: DataFrame) -> DataFrame:
    """One row per distinct customer_id: earliest signup, smallest non-null categorical values."""
    return (customers.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.min("signup_date").alias("signup_date"),
                 *[F.min(c).alias(c) for c in CATEGORICAL_FEATURES]))


def customer_cutoffs(customers: DataFrame, cutoffs: Cutoffs) -> DataFrame:
    """Every distinct customer paired with every cutoff."""
    return customer_ids(customers).withColumn(CUTOFF, cutoff_column(cutoffs))


def is_completed(status: Column | str = "status") -> Column:
    s = F.col(status) if isinstance(status, str) else status
    return s.eqNullSafe(F.lit(COMPLETED))


def _amount() -> Column:
    return F.coalesce(F.col("amount"), F.lit(0.0))


def exact_sum(value: Column) -> Column:
    """Sum of money as an exact decimal: the same total in any row order."""
    return F.sum(value.cast("decimal(38,10)"))


def money_sum(value: Column) -> Column:
    """``exact_sum`` returned as double."""
    return exact_sum(value).cast("double")


def order_rows(purchases: DataFrame) -> DataFrame:
    """Purchases with a customer and an order date, exact repeated rows once."""
    return (purchases.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
            .distinct())


def qualifying_orders(purchases: DataFrame, cutoff: Cutoffs = None) -> DataFrame:
    """Completed orders at or before the cutoff, exact repeats once."""
    t = _lit_ts(as_cutoff_list(cutoff)[0])
    return (purchases
            .where(is_completed() & F.col("customer_id").isNotNull()
                   & F.col("order_date").isNotNull() & (F.col("order_date") <= t))
            .select("order_id", "customer_id", "order_date", "product_id", "quantity", "amount", "discount")
            .distinct())


def _with_zero_defaults(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    return df.fillna({c: (0.0 if kind == "double" else 0) for c, kind in columns.items()})


def order_aggregates(purchases: DataFrame, cutoffs: Cutoffs,
                     windows: Sequence[int] = ROLLING_WINDOWS,
                     lookback_days: int | None = None) -> DataFrame:
    """Per (customer_id, snapshot_cutoff): RFM, rolling windows, engagement and payment counts.

    Customers without any order row are absent; callers left-join and default.
    """
    done, od = is_completed(), F.col("order_date")
    last = _lit_ts(max(as_cutoff_list(cutoffs)))
    limits = {0, 30, 180, *windows, lookback_days or 0}
    sums = (order_rows(purchases.select(
        "order_id", "customer_id", "order_date", "product_id", "quantity", "amount", "discount", "status")).where(od <= last)
        .groupBy("customer_id", band("order_date", cutoffs, [-d for d in limits]).alias("_band"))
        .agg(F.max(od).alias("order_date"), F.count(F.lit(1)).alias("_orders"), F.count_if(done).alias("_done"),
             F.max(F.when(done, od)).alias("_last"), exact_sum(F.when(done, _amount())).alias("_revenue")))
    rows = at_cutoffs(sums.repartition("customer_id"), "order_date", cutoffs)

    def orders(inside: Column) -> Column:
        return F.sum(F.when(inside, F.col("_done")).otherwise(F.lit(0)))

    def revenue(inside: Column) -> Column:
        return F.coalesce(F.sum(F.when(inside, F.col("_revenue"))).cast("double"), F.lit(0.0))

    in_lookback = F.lit(True) if lookback_days is None else od > days_ago(lookback_days)
    aggs = [
        F.sum("_orders").alias("total_order_count"),
        F.sum(F.col("_orders") - F.col("_done")).alias("non_qualifying_count"),
        orders(in_lookback).alias("frequency"),
        revenue(in_lookback).alias("monetary"),
        F.max("_last").alias("_last_order"),
        orders(od > days_ago(30)).alias("_recent_orders"),
        orders((od > days_ago(180)) & (od <= days_ago(30))).alias("_baseline_orders"),
    ]
    for w in windows:
        aggs.append(orders(od > days_ago(w)).alias(f"order_count_{w}d"))
        aggs.append(revenue(od > days_ago(w)).alias(f"revenue_{w}d"))
    agg = rows.groupBy("customer_id", CUTOFF).agg(*aggs)
    return agg.withColumn("recency_days", days_between(F.col("_last_order"), F.col(CUTOFF)))


def interval_aggregates(purchases: DataFrame, cutoffs: Cutoffs) -> DataFrame:
    """Per (customer_id, snapshot_cutoff): mean and sample deviation of floored day gaps."""
    last = _lit_ts(max(as_cutoff_list(cutoffs)))
    # A cutoff can fall within a day, so days are summed up by band.
    sums = (order_rows(purchases).where(is_completed() & (F.col("order_date") <= last))
            .groupBy("customer_id", F.to_date("order_date").alias("_day"), band("order_date", cutoffs).alias("_band"))
            .agg(F.min("order_date").alias("_first"), F.max("order_date").alias("_last"), F.count(F.lit(1)).alias("_orders")))
    per_day = (at_cutoffs(sums.repartition("customer_id"), "_last", cutoffs).groupBy("customer_id", CUTOFF, "_day")
               .agg(F.min("_first").alias("_first"), F.max("_last").alias("_last"), F.sum("_orders").alias("_orders")))
    by_day = Window.partitionBy("customer_id", CUTOFF).orderBy("_day")
    gaps = per_day.withColumn(
        "_gap", F.coalesce(days_between(F.lag("_last").over(by_day), F.col("_first")), F.lit(0)))
    sums = gaps.groupBy("customer_id", CUTOFF).agg(
        F.sum("_orders").alias("_n"),
        F.sum(F.col("_gap").cast("decimal(38,0)")).alias("_sg"),
        F.sum((F.col("_gap") * F.col("_gap")).cast("decimal(38,0)")).alias("_sg2"))
    k = (F.col("_n") - 1).cast("decimal(38,0)")
    mean = F.when(F.col("_n") >= 2, F.col("_sg").cast("double") / k.cast("double"))
    var_num = k * F.col("_sg2") - F.col("_sg") * F.col("_sg")
    var = F.when(F.col("_n") >= 3,
                 var_num.cast("double") / (k.cast("double") * (k - 1).cast("double")))
    return sums.select("customer_id", CUTOFF, mean.alias("interval_mean_days"),
                       F.sqrt(var).alias("interval_std_days"))


def product_categories(products: DataFrame) -> DataFrame:
    return (products.select("product_id", "category")
            .where(F.col("product_id").isNotNull() & F.col("category").isNotNull()).distinct())


def breadth_aggregates(purchases: DataFrame, products: DataFrame, cutoffs: Cutoffs) -> DataFrame:
    """Per (customer_id, snapshot_cutoff): distinct categories of completed orders' products."""
    bought = (purchases.where(is_completed() & F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
              .groupBy("customer_id", "product_id").agg(F.min("order_date").alias("_first")))
    # A category counts from its first order on.
    first = (bought.join(product_categories(products), "product_id")
             .groupBy("customer_id", "category").agg(F.min("_first").alias("_first")))
    return (at_cutoffs(first, "_first", cutoffs).groupBy("customer_id", CUTOFF)
            .agg(F.count(F.lit(1)).alias("category_breadth")))


def support_aggregates(support_tickets: DataFrame, cutoffs: Cutoffs,
                       windows: Sequence[int] = SUPPORT_WINDOWS) -> DataFrame:
    """Per (customer_id, snapshot_cutoff): tickets in trailing windows and cancellation requests."""
    tickets = (support_tickets.where(F.col("customer_id").isNotNull() & F.col("created_at").isNotNull())
               .distinct())
    rows = at_cutoffs(tickets, "created_at", cutoffs)
    ca = F.col("created_at")
    aggs = [F.count_if(ca > days_ago(w)).alias(f"ticket_count_{w}d") for w in windows]
    aggs.append(F.count_if(F.col("category").eqNullSafe(F.lit("cancellation_request")))
                .alias("cancellation_ticket_count"))
    return rows.groupBy("customer_id", CUTOFF).agg(*aggs)


def tenure_days(signup_date: Column) -> Column:
    return days_between(midnight(signup_date), F.col(CUTOFF))


def _finish_orders(df: DataFrame, windows: Sequence[int] = ROLLING_WINDOWS) -> DataFrame:
    zero_cols = {"frequency": "long", "monetary": "double", "total_order_count": "long",
                 "non_qualifying_count": "long", "_recent_orders": "long", "_baseline_orders": "long"}
    for w in windows:
        zero_cols[f"order_count_{w}d"] = "long"
        zero_cols[f"revenue_{w}d"] = "double"
    df = _with_zero_defaults(df, zero_cols)
    recent = F.col("_recent_orders") / F.lit(30.0)
    baseline = F.col("_baseline_orders") / F.lit(150.0)
    return (df.withColumn("recent_order_rate", recent)
            .withColumn("baseline_order_rate", baseline)
            .withColumn("engagement_ratio", recent / (baseline + F.lit(0.001)))
            .withColumn("refund_cancel_rate",
                        F.when(F.col("total_order_count") > 0,
                               F.col("non_qualifying_count") / F.col("total_order_count"))
                        .otherwise(F.lit(0.0))))


def feature_matrix(customers: DataFrame, purchases: DataFrame, products: DataFrame,
                   support_tickets: DataFrame, cutoffs: Cutoffs = None,
                   keep_cutoff: bool = False) -> DataFrame:
    """One row per distinct customer and cutoff: 3 categorical and 24 numeric features."""
    base = customer_profile(customers).withColumn(CUTOFF, cutoff_column(cutoffs))
    keys = ["customer_id", CUTOFF]
    joined = (base
              .join(order_aggregates(purchases, cutoffs), keys, "left")
              .join(interval_aggregates(purchases, cutoffs), keys, "left")
              .join(breadth_aggregates(purchases, products, cutoffs), keys, "left")
              .join(support_aggregates(support_tickets, cutoffs), keys, "left"))
    joined = _finish_orders(joined)
    joined = _with_zero_defaults(joined, {"category_breadth": "long", "ticket_count_90d": "long",
                                          "ticket_count_180d": "long",
                                          "cancellation_ticket_count": "long"})
    joined = joined.withColumn("tenure_days", tenure_days(F.col("signup_date")))
    cols = [F.col(c) for c in FEATURE_COLUMNS]
    if keep_cutoff:
        cols.append(F.col(CUTOFF))
    return joined.select(*cols)


# Single-feature views, one row per distinct customer_id at one cutoff.

def _per_customer(customers: DataFrame, cutoff: Cutoffs, agg: DataFrame) -> DataFrame:
    return customer_cutoffs(customers, cutoff).join(agg, ["customer_id", CUTOFF], "left")


def rfm(customers: DataFrame, purchases: DataFrame, cutoff: Cutoffs = None,
        lookback_days: int | None = None) -> DataFrame:
    aggs = order_aggregates(purchases, cutoff, windows=(), lookback_days=lookback_days)
    out = _per_customer(customers, cutoff, aggs).fillna({"frequency": 0, "monetary": 0.0})
    return out.select("customer_id", F.col("recency_days").cast("long"),
                      F.col("frequency").cast("long"), F.col("monetary").cast("double"))


def tenure(customers: DataFrame, cutoff: Cutoffs = None) -> DataFrame:
    prof = customer_profile(customers).withColumn(CUTOFF, cutoff_column(cutoff))
    return prof.select("customer_id", tenure_days(F.col("signup_date")).alias("tenure_days"))


def rolling_order_stats(customers: DataFrame, purchases: DataFrame, cutoff: Cutoffs = None,
                        windows: Sequence[int] = ROLLING_WINDOWS) -> DataFrame:
    out = _finish_orders(_per_customer(customers, cutoff, order_aggregates(purchases, cutoff, windows)), windows)
    return out.select("customer_id", *[f"order_count_{w}d" for w in windows],
                      *[f"revenue_{w}d" for w in windows])


def engagement_trend(customers: DataFrame, purchases: DataFrame, cutoff: Cutoffs = None) -> DataFrame:
    out = _finish_orders(_per_customer(customers, cutoff, order_aggregates(purchases, cutoff, ())), ())
    return out.select("customer_id", "recent_order_rate", "baseline_order_rate", "engagement_ratio")


def payment_behavior(customers: DataFrame, purchases: DataFrame, cutoff: Cutoffs = None) -> DataFrame:
    out = _finish_orders(_per_customer(customers, cutoff, order_aggregates(purchases, cutoff, ())), ())
    return out.select("customer_id", "total_order_count", "non_qualifying_count", "refund_cancel_rate")


def purchase_intervals(customers: DataFrame, purchases: DataFrame, cutoff: Cutoffs = None) -> DataFrame:
    out = _per_customer(customers, cutoff, interval_aggregates(purchases, cutoff))
    return out.select("customer_id", "interval_mean_days", "interval_std_days")


def category_breadth(customers: DataFrame, purchases: DataFrame, products: DataFrame,
                     cutoff: Cutoffs = None) -> DataFrame:
    out = _per_customer(customers, cutoff, breadth_aggregates(purchases, products, cutoff))
    return out.select("customer_id", F.coalesce("category_breadth", F.lit(0)).cast("long")
                      .alias("category_breadth"))


def support_features(customers: DataFrame, support_tickets: DataFrame, cutoff: Cutoffs = None,
                     windows: Sequence[int] = SUPPORT_WINDOWS) -> DataFrame:
    out = _per_customer(customers, cutoff, support_aggregates(support_tickets, cutoff, windows))
    cols = [*[f"ticket_count_{w}d" for w in windows], "cancellation_ticket_count"]
    out = out.fillna({c: 0 for c in cols})
    return out.select("customer_id", *cols)


def historical_clv(purchases: DataFrame, cutoff: Cutoffs = None) -> DataFrame:
    """Completed revenue per buyer up to the cutoff, unknown customers included."""
    return (qualifying_orders(purchases, cutoff).groupBy("customer_id")
            .agg(money_sum(_amount()).alias("historical_clv")))
