"""Jobs over a growing store: scores that follow the event stream, and customers at risk who are active now."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.functions.time import cutoff_literal, parse_cutoff
from ebbtide.operators import drift as dr
from ebbtide.operators import features as feat
from ebbtide.operators import labels as lab
from ebbtide.operators import reports as rp
from ebbtide.plans import drift as drift_jobs
from ebbtide.plans.ingest import ingest_arrived
from ebbtide.plans.scoring import saved_models, score
from ebbtide.session import materialize
from ebbtide.sources.schemas import PREDICTIONS, STREAM_MESSAGES
from ebbtide.sources.store import BaseStore, data_store, seed_if_empty
from ebbtide.sources.tables import Tables
from ebbtide.streaming.activity import CustomerActivity
from ebbtide.streaming.ingest import Ingestor

RUN_TIMES = ("2026-07-07", "2026-07-14")
HIGH_RISK = 0.5


def _score_drift(previous: DataFrame, current: DataFrame, day) -> DataFrame:
    """Drift report rows of both models' scores between two runs."""
    parts = []
    for model, column in (("churn", "churn_probability"), ("clv", "predicted_clv")):
        parts.append(dr.psi_table(dr.to_long(previous, [column]), dr.to_long(current, [column])).select(
            F.lit(day).alias("report_date"), F.lit(model).alias("model_name"), F.lit("prediction").alias("kind"),
            F.col("measure").alias("metric_name"), "psi", "severity", "reference_mean", "current_mean"))
    return reduce(DataFrame.unionByName, parts)


def _scoring_run(store: BaseStore, run_time, models: tuple[PipelineModel, PipelineModel], version: str, first: DataFrame) -> DataFrame:
    """Score the customers eligible at a time over the stored tables, and refresh what the store keeps about scores."""
    t, day = store.as_tables(), run_time.date()
    features = materialize(lab.scoring_snapshot(t.customers, t.purchases, t.products, t.support_tickets, run_time))
    scores = materialize(features.select("customer_id", "recency_days", "frequency").join(score(*models, features), "customer_id"))
    kept = store.read(PREDICTIONS.name)
    # A run that was cut short may have replaced the predictions already; they are no previous scores.
    before = kept.where(F.col("prediction_date") < F.lit(day))
    previous = materialize(rp.latest_predictions(first if before.isEmpty() else before))
    if not previous.isEmpty() and not scores.isEmpty():
        drift_jobs.write_drift_report(store.spark, _score_drift(previous, scores, day), store.path("drift_reports"), ("churn", "clv"))
    store.write(PREDICTIONS, scores.withColumns({
        "prediction_id": F.xxhash64("customer_id", F.lit(day)), "model_version": F.lit(version), "prediction_date": F.lit(day)}))
    summary = rp.portfolio_summary(feat.customer_ids(t.customers).count(), rp.latest_predictions(store.read(PREDICTIONS.name)))
    summary.write.mode("overwrite").parquet(store.path(f"portfolio_summaries/{day}"))
    return scores.select(F.lit(day).alias("scoring_date"), "customer_id", "recency_days", "frequency", "churn_probability", "predicted_clv")


def continuous_scoring(spark: SparkSession, data_dir: str, run_times: Sequence[str] = RUN_TIMES,
                       models: tuple[PipelineModel, PipelineModel] | None = None) -> DataFrame:
    """Ingest what arrived before each run time, then score every customer eligible at it with the saved models.

    Each run works on a store of its own that starts as the given tables and grows. Messages are handed to the ingestion in
    the order in which they arrived; later ones wait. A finished run is kept and not repeated, so a job that was stopped goes
    on where it was. No run trains: ``models`` are the churn and value pipelines that batch scoring saved.
    """
    source = Tables(spark, data_dir)
    store = data_store(spark, data_dir, "live")
    seed_if_empty(source, store)
    version = "given"
    if models is None:
        models = saved_models(spark, data_dir)
        version = data_store(spark, data_dir).models.promoted()["churn"]
    landing = f"arrived-{store.load_id()}"

    def arrived() -> DataFrame:
        return spark.readStream.schema(STREAM_MESSAGES.schema).option("recursiveFileLookup", True).parquet(store.path(landing))

    runs, since = [], None
    for run_time in sorted(parse_cutoff(u) for u in run_times):
        at = F.col("timestamp")
        fresh = (at < cutoff_literal(run_time)) & (F.lit(True) if since is None else at >= cutoff_literal(since))

        def run() -> DataFrame:
            store.once(f"{landing}/{run_time:%Y-%m-%dT%H%M%S}", lambda: source.stream_messages.where(fresh))
            Ingestor(spark, store, arrived).run()
            return _scoring_run(store, run_time, models, version, source.predictions)

        runs.append(store.once(f"scoring-{store.load_id()}/{run_time:%Y-%m-%dT%H%M%S}", run))
        since = run_time
    return reduce(DataFrame.unionByName, runs)


def live_risk_watch(spark: SparkSession, data_dir: str, threshold: float = HIGH_RISK) -> DataFrame:
    """Customers with a high churn risk who have events on the stream, with what they did and when.

    Scores are those of the newest scoring run in the predictions table. Totals are kept by a streaming query over the
    ingested events, so calling the job again counts only what arrived since.
    """
    activity = CustomerActivity(ingest_arrived(spark, data_dir))
    activity.run()
    newest = rp.latest_predictions(Tables(spark, data_dir).predictions).groupBy("customer_id").agg(
        F.max_by(F.struct("churn_probability", "predicted_clv"), "prediction_id").alias("score"))
    risky = newest.select("customer_id", "score.*").where(F.col("churn_probability") >= threshold)
    return risky.join(activity.totals(), "customer_id").select(
        "customer_id", "churn_probability", "predicted_clv", "events", "orders", "cancellation_requests", "first_event", "last_event")
