"""Dashboard, customer and model-health reports over the stored scoring results,
and backtests of stored scores against the outcomes that followed."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ebbtide.functions.time import parse_cutoff
from ebbtide.operators import drift as dr
from ebbtide.operators import features as feat
from ebbtide.operators import labels as lab
from ebbtide.operators import metrics as me
from ebbtide.operators import reports as rp
from ebbtide.operators.features import CUTOFF
from ebbtide.sources.tables import Tables

BACKTEST_DATE = "2025-12-31"


def _t(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)


def _latest(t: Tables) -> DataFrame:
    return rp.latest_predictions(t.predictions)


def latest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored scores of the newest scoring run (newest date of the whole table)."""
    return _latest(_t(spark, data_dir))


def portfolio_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, scored customers, mean risk and value, high-risk count and value at risk."""
    t = _t(spark, data_dir)
    total = feat.customer_ids(t.customers).count()
    return rp.portfolio_summary(total, _latest(t))


def segment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per stored segment, scored or not."""
    return (_t(spark, data_dir).customer_segments.groupBy("segment")
            .agg(F.count(F.lit(1)).cast("long").alias("customers")))


def risk_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current churn risk in 20 equal bins, empty bins included."""
    return rp.risk_histogram(_latest(_t(spark, data_dir)))


def risk_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and share per risk band: Healthy, Watch, High, Critical."""
    return rp.risk_bands(_latest(_t(spark, data_dir)))


def customer_search(spark: SparkSession, data_dir: str, search: str | None = None, segment: str | None = None,
                    plan: str | None = None, min_churn_probability: float | None = None,
                    max_churn_probability: float | None = None, min_predicted_clv: float | None = None,
                    sort_by: str = "churn_probability", page: int = 1, page_size: int = 25) -> DataFrame:
    """Filtered, sorted, paged customer list with current score and segment."""
    if sort_by not in ("churn_probability", "predicted_clv"):
        raise ValueError("sort_by must be churn_probability or predicted_clv")
    if page < 1 or not 1 <= page_size <= 200:
        raise ValueError("page must be >= 1 and page_size within 1..200")
    t = _t(spark, data_dir)
    cands = (feat.customer_profile(t.customers).select("customer_id", "plan")
             .join(_latest(t).select("customer_id", "churn_probability", "predicted_clv"), "customer_id", "left")
             .join(t.customer_segments.select("customer_id", "segment"), "customer_id", "left"))
    if search:
        cands = cands.where(F.col("customer_id").ilike(f"%{search}%"))
    if segment is not None:
        cands = cands.where(F.col("segment") == segment)
    if plan is not None:
        cands = cands.where(F.col("plan") == plan)
    if min_churn_probability is not None:
        cands = cands.where(F.col("churn_probability") >= min_churn_probability)
    if max_churn_probability is not None:
        cands = cands.where(F.col("churn_probability") <= max_churn_probability)
    if min_predicted_clv is not None:
        cands = cands.where(F.col("predicted_clv") >= min_predicted_clv)
    total = cands.count()
    start = (page - 1) * page_size
    ordered = cands.orderBy(F.col(sort_by).desc_nulls_last(), F.col("customer_id"))
    return (ordered.limit(start + page_size).offset(start)
            .select("customer_id", "plan", "segment", "churn_probability", "predicted_clv",
                    F.lit(total).cast("long").alias("total")))


def customer_360(spark: SparkSession, data_dir: str, customer_ids: Sequence[str] | None = None,
                 fallback_date: str = BACKTEST_DATE) -> DataFrame:
    """Profile, current score, segment and RFM at the scoring date, per customer."""
    t = _t(spark, data_dir)
    newest = rp.newest_date(t.predictions, "prediction_date")
    s = parse_cutoff(newest if newest is not None else fallback_date)
    prof = feat.customer_profile(t.customers)
    if customer_ids is not None:
        prof = prof.where(F.col("customer_id").isin(list(customer_ids)))
    r = feat.rfm(t.customers, t.purchases, s)
    return (prof.join(_latest(t).select("customer_id", "churn_probability", "predicted_clv", "prediction_date"),
                      "customer_id", "left")
            .join(t.customer_segments.select("customer_id", "segment"), "customer_id", "left")
            .join(r, "customer_id", "left")
            .select("customer_id", "signup_date", "country", "acquisition_channel", "plan", "churn_probability",
                    "predicted_clv", "prediction_date", "segment", "recency_days", "frequency", "monetary"))


def _none(c: str):
    return F.coalesce(F.col(c).cast("string"), F.lit("None"))


def customer_timeline(spark: SparkSession, data_dir: str, customer_ids: Sequence[str] | None = None,
                      limit: int = 100) -> DataFrame:
    """Each customer's newest events of all kinds with readable descriptions."""
    if not 1 <= limit <= 500:
        raise ValueError("limit must be within 1..500")
    t = _t(spark, data_dir)
    orders = t.purchases.select("customer_id", F.col("order_date").alias("event_time"),
                                F.lit("order").alias("source"), F.lit(0).alias("_o"),
                                F.col("order_id").alias("_id"),
                                F.format_string("order %s (%s)", _none("order_id"), _none("status"))
                                .alias("description"), F.col("amount"))
    inter = t.interactions.select("customer_id", "event_time", F.lit("interaction").alias("source"),
                                  F.lit(1).alias("_o"), F.col("interaction_id").alias("_id"),
                                  F.format_string("%s via %s", _none("event_type"), _none("channel"))
                                  .alias("description"), F.lit(None).cast("double").alias("amount"))
    tickets = t.support_tickets.select("customer_id", F.col("created_at").alias("event_time"),
                                       F.lit("support").alias("source"), F.lit(2).alias("_o"),
                                       F.col("ticket_id").alias("_id"),
                                       F.format_string("ticket (%s)", _none("category")).alias("description"),
                                       F.lit(None).cast("double").alias("amount"))
    events = orders.unionByName(inter).unionByName(tickets).where(
        F.col("customer_id").isNotNull() & F.col("event_time").isNotNull())
    if customer_ids is not None:
        events = events.where(F.col("customer_id").isin(list(customer_ids)))
    # Count and limit per customer first (both combine map-side): the join sees at most `limit` rows of each.
    totals = events.groupBy("customer_id").agg(F.count(F.lit(1)).alias("total_events"))
    newest = rp.top_per_group(events, "customer_id",
                              [F.col("event_time").desc(), F.col("_o"), F.col("_id"), F.col("description"),
                               F.col("amount").asc_nulls_first()],
                              limit, "position")
    return (newest.join(totals, "customer_id")
            .select("customer_id", F.col("position").cast("int"), "event_time", "source", "description",
                    "amount", F.col("total_events").cast("long")))


def _scored_segments(t: Tables) -> DataFrame:
    return _latest(t).join(t.customer_segments.select("customer_id", "segment"), "customer_id")


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per segment over scored customers: size, mean risk, mean value and share."""
    t = _t(spark, data_dir)
    return rp.segment_summary(_latest(t), t.customer_segments)


def segment_top_at_risk(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k riskiest scored customers of each segment."""
    t = _t(spark, data_dir)
    top = rp.top_per_group(_scored_segments(t), "segment",
                           [F.col("churn_probability").desc(), F.col("customer_id")], k)
    return top.select("segment", F.col("rank").cast("int"), "customer_id", "churn_probability", "predicted_clv")


def predicted_churn_by(spark: SparkSession, data_dir: str, dimension: str = "plan") -> DataFrame:
    """Count and mean predicted churn probability by plan, acquisition channel or country."""
    if dimension not in ("plan", "acquisition_channel", "country"):
        raise ValueError("dimension must be plan, acquisition_channel or country")
    t = _t(spark, data_dir)
    joined = _latest(t).join(feat.customer_profile(t.customers), "customer_id")
    return (joined.groupBy(F.col(dimension).alias("value"))
            .agg(F.count(F.lit(1)).cast("long").alias("customers"),
                 F.avg("churn_probability").alias("mean_churn_probability"))
            .select(F.lit(dimension).alias("dimension"), "value", "customers", "mean_churn_probability"))


def campaign_economics(spark: SparkSession, data_dir: str, cost: float = 150.0, target_pct: float = 100.0,
                       uplift_pct: float = 15.0) -> DataFrame:
    """Customers at risk, targeted, retained and net value of a retention campaign per segment."""
    summary = segment_summary(spark, data_dir)
    return rp.campaign_economics(summary, cost, target_pct, uplift_pct)


def campaign_sensitivity(spark: SparkSession, data_dir: str, cost: float = 150.0, target_pct: float = 100.0,
                         uplifts: Sequence[int] = (5, 10, 15, 20, 25, 30)) -> DataFrame:
    """Campaign economics per segment across uplift assumptions."""
    summary = segment_summary(spark, data_dir).withColumn(
        "uplift_pct", F.explode(F.array(*[F.lit(int(u)) for u in uplifts])))
    econ = rp.campaign_economics(summary, cost, target_pct, F.col("uplift_pct").cast("double"),
                                 keep=("uplift_pct",))
    return econ.select("segment", "uplift_pct", "retained", "net_value")


def latest_model_run(spark: SparkSession, data_dir: str, model_name: str = "churn") -> DataFrame:
    """Metrics of a model's newest training run, one row per metric."""
    runs = _t(spark, data_dir).model_runs.where(F.col("model_name") == model_name)
    newest = runs.orderBy(F.col("trained_at").desc(), F.col("run_id").desc()).limit(1)
    metrics = F.from_json("metrics_json", T.MapType(T.StringType(), T.DoubleType()))
    return (newest.select("model_name", "run_id", "model_version", "trained_at",
                          F.explode(metrics).alias("metric", "value")))


def table_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts and freshness of the stored tables."""
    t = _t(spark, data_dir)
    none = F.lit(None).cast("timestamp_ntz")
    parts = [
        t.customers.agg(F.count(F.lit(1)).alias("rows"), none.alias("newest")).withColumn("table_name", F.lit("customers")),
        t.purchases.agg(F.count(F.lit(1)).alias("rows"), F.max("order_date").alias("newest"))
        .withColumn("table_name", F.lit("purchases")),
        t.interactions.agg(F.count(F.lit(1)).alias("rows"), none.alias("newest"))
        .withColumn("table_name", F.lit("interactions")),
        t.support_tickets.agg(F.count(F.lit(1)).alias("rows"), none.alias("newest"))
        .withColumn("table_name", F.lit("support_tickets")),
        t.predictions.agg(F.count(F.lit(1)).alias("rows"),
                          F.max("prediction_date").cast("timestamp_ntz").alias("newest"))
        .withColumn("table_name", F.lit("predictions")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", F.col("rows").cast("long"), "newest")


def drift_report(spark: SparkSession, data_dir: str, model_name: str = "churn") -> DataFrame:
    """A model's newest stored drift report, ranked by PSI within kind."""
    reports = _t(spark, data_dir).drift_reports.where(F.col("model_name") == model_name)
    newest = rp.newest_date(reports, "report_date")
    if newest is None:
        return spark.createDataFrame([], "kind string, rank int, metric_name string, psi double, severity string, "
                                         "reference_mean double, current_mean double, "
                                         "has_prediction_baseline boolean")
    day = reports.where(F.col("report_date") == F.lit(newest))
    has_pred = day.where(F.col("kind") == "prediction").limit(1).count() > 0
    w = Window.partitionBy("kind").orderBy(F.col("psi").desc(), F.col("metric_name"))
    return day.select("kind", F.row_number().over(w).cast("int").alias("rank"), "metric_name", "psi", "severity",
                      "reference_mean", "current_mean", F.lit(has_pred).alias("has_prediction_baseline"))


def explanation_lookup(spark: SparkSession, data_dir: str, customer_ids: Sequence[str] | None = None) -> DataFrame:
    """A customer's stored churn drivers in stored order."""
    ex = _t(spark, data_dir).customer_explanations
    if customer_ids is not None:
        ex = ex.where(F.col("customer_id").isin(list(customer_ids)))
    return rp.parsed_drivers(ex)


def local_explanation(spark: SparkSession, data_dir: str, customer_ids: Sequence[str] | None = None) -> DataFrame:
    """A customer's stored drivers ranked by absolute attribution."""
    d = explanation_lookup(spark, data_dir, customer_ids)
    return rp.ranked_drivers(d).select("customer_id", "rank", "feature", "shap_value", "feature_value")


def global_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute attribution per feature over all stored explanations."""
    return rp.global_importance(_t(spark, data_dir).customer_explanations)


def feature_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of each feature's value with its attribution."""
    return rp.feature_direction(_t(spark, data_dir).customer_explanations)


def top_drivers(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The features that most raise and most lower churn risk."""
    ex = _t(spark, data_dir).customer_explanations
    j = rp.global_importance(ex).join(rp.feature_direction(ex), "feature")
    raises = rp.top_per_group(j.where(F.col("direction") > 0).withColumn("side", F.lit("raises")), "side",
                              [F.col("mean_abs_shap").desc(), F.col("feature")], n)
    lowers = rp.top_per_group(j.where(F.col("direction") < 0).withColumn("side", F.lit("lowers")), "side",
                              [F.col("direction"), F.col("feature")], n)
    return raises.unionByName(lowers).select("side", F.col("rank").cast("int"), "feature", "mean_abs_shap",
                                             "direction")


def importance_by_segment(spark: SparkSession, data_dir: str, top_n: int = 8) -> DataFrame:
    """Mean absolute attribution per segment for the most important features."""
    t = _t(spark, data_dir)
    ex = t.customer_explanations
    top = [r["feature"] for r in rp.global_importance(ex)
           .orderBy(F.col("mean_abs_shap").desc(), F.col("feature")).limit(top_n).collect()]
    members = ex.select("customer_id").join(t.customer_segments.select("customer_id", "segment"), "customer_id")
    sizes = members.groupBy("segment").agg(F.count(F.lit(1)).alias("customers"))
    drivers = (rp.parsed_drivers(ex).where(F.col("feature").isin(top))
               .join(members, "customer_id")
               .groupBy("segment", "feature").agg(F.sum(F.abs("shap_value")).alias("_abs")))
    grid = sizes.withColumn("feature", F.explode(F.array(*[F.lit(f) for f in top])) if top else F.lit(None))
    return (grid.join(drivers, ["segment", "feature"], "left")
            .select("segment", "feature", F.col("customers").cast("long"),
                    (F.coalesce("_abs", F.lit(0.0)) / F.col("customers")).alias("mean_abs_shap")))


def extreme_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drivers of the riskiest and the safest customer of the newest scoring run."""
    t = _t(spark, data_dir)
    explained = _latest(t).join(t.customer_explanations.select("customer_id"), "customer_id", "left_semi")
    hi = explained.orderBy(F.col("churn_probability").desc(), F.col("customer_id")).limit(1) \
        .select(F.lit("highest").alias("which"), "customer_id", "churn_probability")
    lo = explained.orderBy(F.col("churn_probability"), F.col("customer_id")).limit(1) \
        .select(F.lit("lowest").alias("which"), "customer_id", "churn_probability")
    picks = hi.unionByName(lo)
    ranked = rp.ranked_drivers(rp.parsed_drivers(
        t.customer_explanations.join(picks.select("customer_id"), "customer_id", "left_semi")))
    return picks.join(ranked, "customer_id").select("which", "customer_id", "churn_probability", "rank", "feature",
                                                    "shap_value")


# Backtests of stored scores.

def _churn_rows(t: Tables, date: str) -> DataFrame:
    preds = rp.predictions_on(t.predictions, date).select("customer_id", "churn_probability")
    return preds.join(lab.churn_labels(t.customers, t.purchases, date), "customer_id")


def _clv_rows(t: Tables, date: str) -> DataFrame:
    preds = rp.predictions_on(t.predictions, date).select("customer_id", "predicted_clv")
    return preds.join(lab.clv_labels(t.customers, t.purchases, date), "customer_id")


def churn_metrics(spark: SparkSession, data_dir: str, date: str = BACKTEST_DATE) -> DataFrame:
    """Ranking, calibration and threshold metrics of stored churn scores against realised churn."""
    rows = _churn_rows(_t(spark, data_dir), date)
    return me.classification_metrics(rows, "customer_id", "churned", "churn_probability")


def calibration_table(spark: SparkSession, data_dir: str, date: str = BACKTEST_DATE) -> DataFrame:
    """Predicted against observed churn in ten equal-count score bins."""
    rows = _churn_rows(_t(spark, data_dir), date)
    return me.calibration_table(rows, "customer_id", "churned", "churn_probability")


def segment_performance(spark: SparkSession, data_dir: str, date: str = BACKTEST_DATE) -> DataFrame:
    """Churn score accuracy per stored customer segment."""
    t = _t(spark, data_dir)
    rows = _churn_rows(t, date).join(t.customer_segments.select("customer_id", "segment"), "customer_id")
    return me.segment_performance(rows, "churned", "churn_probability", "segment")


def churn_by_dimension_backtest(spark: SparkSession, data_dir: str, date: str = BACKTEST_DATE) -> DataFrame:
    """Predicted against realised churn by plan and acquisition channel."""
    t = _t(spark, data_dir)
    rows = _churn_rows(t, date).join(feat.customer_profile(t.customers), "customer_id")
    pairs = [F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in ("plan", "acquisition_channel")]
    long = rows.select(F.explode(F.array(*pairs)).alias("p"), "churn_probability", "churned").select(
        "p.*", "churn_probability", "churned")
    agg = long.groupBy("dimension", "value").agg(
        F.count(F.lit(1)).cast("long").alias("customers"), F.avg("churn_probability").alias("mean_predicted"),
        F.avg(F.col("churned").cast("double")).alias("actual_rate"))
    return agg.withColumn("gap", F.col("mean_predicted") - F.col("actual_rate"))


def regression_metrics(spark: SparkSession, data_dir: str, date: str = BACKTEST_DATE) -> DataFrame:
    """Errors and rank correlation of stored value predictions against realised value."""
    rows = _clv_rows(_t(spark, data_dir), date)
    return me.regression_metrics(rows, "customer_id", "future_clv", "predicted_clv")


def value_deciles(spark: SparkSession, data_dir: str, date: str = BACKTEST_DATE) -> DataFrame:
    """Mean predicted and actual value per decile of predicted value."""
    rows = _clv_rows(_t(spark, data_dir), date)
    return me.value_deciles(rows, "customer_id", "future_clv", "predicted_clv")


def high_value_capture(spark: SparkSession, data_dir: str, date: str = BACKTEST_DATE) -> DataFrame:
    """Overlap of the actual and predicted top tenth by value."""
    rows = _clv_rows(_t(spark, data_dir), date)
    return me.high_value_capture(rows, "customer_id", "future_clv", "predicted_clv")


def prediction_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI of stored scores between the previous and the newest scoring run."""
    preds = _t(spark, data_dir).predictions
    dates = [r["prediction_date"] for r in
             preds.select("prediction_date").distinct().orderBy(F.col("prediction_date").desc()).limit(2).collect()]
    if len(dates) < 2:
        return spark.createDataFrame([], "metric_name string, psi double, severity string, "
                                         "reference_mean double, current_mean double")
    cols = ["churn_probability", "predicted_clv"]
    ref = dr.to_long(rp.predictions_on(preds, dates[1]), cols)
    cur = dr.to_long(rp.predictions_on(preds, dates[0]), cols)
    return dr.psi_table(ref, cur).withColumnRenamed("measure", "metric_name")


# Activity history of stored events (before any streamed rows).

def _history(t: Tables, cutoff) -> DataFrame:
    limit = feat._lit_ts(parse_cutoff(cutoff, "2026-06-30"))
    parts = []
    for name, key, time_col in (("purchases", "order_id", "order_date"), ("interactions", "interaction_id", "event_time"),
                                ("support_tickets", "ticket_id", "created_at")):
        df = t.read(name)
        parts.append(df.where(F.col(time_col).isNotNull() & (F.col(time_col) < limit))
                     .select(F.lit(name).alias("table_name"), F.col(key).alias("event_id"), "customer_id",
                             F.col(time_col).alias("event_time")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def history_before(spark: SparkSession, data_dir: str, cutoff: str = "2026-06-30") -> DataFrame:
    """Stored events strictly before the cutoff, of any status, repeats kept."""
    return _history(_t(spark, data_dir), cutoff)


def activity_rates(spark: SparkSession, data_dir: str, cutoff: str = "2026-06-30",
                   dormant_days: int = 90) -> DataFrame:
    """Daily rates of orders, interactions and tickets per customer, floored at 0.001."""
    t = _t(spark, data_dir)
    c = parse_cutoff(cutoff)
    limit = feat._lit_ts(c)
    counts = []
    for name, time_col, kind in (("purchases", "order_date", "orders"), ("interactions", "event_time", "inter"),
                                 ("support_tickets", "created_at", "support")):
        df = t.read(name)
        rows = df.where(F.col(time_col).isNotNull() & (F.col(time_col) < limit)).distinct()
        counts.append(rows.groupBy("customer_id").agg(F.count(F.lit(1)).alias(f"_{kind}"),
                                                      F.max(time_col).alias(f"_last_{kind}")))
    prof = feat.customer_profile(t.customers).withColumn(CUTOFF, limit)
    j = prof.join(counts[0], "customer_id", "left").join(counts[1], "customer_id", "left") \
        .join(counts[2], "customer_id", "left")
    days = F.greatest(feat.tenure_days(F.col("signup_date")), F.lit(1)).cast("double")
    last = F.greatest(F.col("_last_orders"), F.col("_last_inter"))
    dormant = last.isNull() | (last < feat._lit_ts(c - dt.timedelta(days=dormant_days))) \
        | F.col("signup_date").isNull()

    def rate(col: str):
        return F.when(dormant, F.lit(0.001)).otherwise(
            F.greatest(F.coalesce(F.col(col), F.lit(0)) / days, F.lit(0.001)))
    return j.select("customer_id", rate("_orders").alias("orders_per_day"),
                    rate("_inter").alias("interactions_per_day"), rate("_support").alias("support_per_day"))


def ingest_high_water(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest event id number per topic across stored and pending events, and the newest stored time."""
    t = _t(spark, data_dir)
    msgs = t.stream_messages

    def number(c):
        rest = F.substring(c, 2, 1 << 30)
        return F.when(rest.rlike("^[0-9]+$"), rest.cast("decimal(38,0)"))

    parts = []
    for topic, table, key, time_col in (("orders", "purchases", "order_id", "order_date"),
                                        ("interactions", "interactions", "interaction_id", "event_time"),
                                        ("support-tickets", "support_tickets", "ticket_id", "created_at")):
        parts.append(t.read(table).select(F.lit(topic).alias("topic"), number(F.col(key)).alias("_stored"),
                                          F.lit(None).cast("decimal(38,0)").alias("_pending"),
                                          F.col(time_col).alias("_time")))
        text_id = F.when(F.col("value").rlike(f'"{key}"\\s*:\\s*"'), F.get_json_object("value", f"$.{key}"))
        parts.append(msgs.where(F.col("topic") == topic).select(
            F.lit(topic).alias("topic"), F.lit(None).cast("decimal(38,0)").alias("_stored"),
            number(text_id).alias("_pending"), F.lit(None).cast("timestamp_ntz").alias("_time")))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    agg = rows.groupBy("topic").agg(F.max("_stored").alias("_s"), F.max("_pending").alias("_p"),
                                    F.max("_time").alias("newest_event"))
    stored = F.coalesce("_s", F.lit(0)).cast("long")
    pending = F.coalesce("_p", F.lit(0)).cast("long")
    return agg.select("topic", stored.alias("stored_max"), pending.alias("pending_max"),
                      F.greatest(stored, pending).alias("next_base"), "newest_event")
