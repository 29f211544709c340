"""Churn and lifetime-value model jobs: encoding, training, calibration, selection and scoring.

Training pools are stacked snapshots computed in one pass over the events and
materialised once. Fitted models are kept per session and data folder, so the
jobs of one run train each model once.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ebbtide.operators import labels as lab
from ebbtide.operators import metrics as me
from ebbtide.operators import models as mo
from ebbtide.operators.encoding import FeatureEncoder, FeatureEncoderModel
from ebbtide.operators.features import CATEGORICAL_FEATURES, CUTOFF, NUMERIC_FEATURES
from ebbtide.session import materialize, store_dir
from ebbtide.sources.store import data_store
from ebbtide.sources.tables import Tables

TRAIN_CUTOFFS = lab.TRAINING_CUTOFFS[:-1]
CALIBRATION_CUTOFF = lab.TRAINING_CUTOFFS[-1]
TEST_CUTOFF = lab.TEST_CUTOFF
CLV_TRAIN_CUTOFFS = lab.TRAINING_CUTOFFS[:-1]

_FITTED: dict[tuple, object] = {}


def remember(spark: SparkSession, data_dir: str, name: str, build):
    """Build once per session, data folder and name."""
    key = (spark.sparkContext.applicationId, data_dir.rstrip("/"), name)
    if key not in _FITTED:
        _FITTED[key] = build()
    return _FITTED[key]


def side_by_side(*fits) -> list:
    """Results of several model fits that run at the same time.

    Boosting is a long chain of short jobs, which leave cores idle; another fit's jobs fill them.
    """
    with ThreadPoolExecutor(max_workers=len(fits)) as pool:
        return [running.result() for running in [pool.submit(fit) for fit in fits]]


def _ts(value: str):
    return F.lit(value + " 00:00:00").cast("timestamp_ntz")


def churn_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn snapshots at the training, calibration and test cutoffs with a ``split`` column."""
    def build():
        t = Tables(spark, data_dir)
        cutoffs = [*lab.TRAINING_CUTOFFS, TEST_CUTOFF]
        snap = lab.churn_snapshot(t.customers, t.purchases, t.products, t.support_tickets, cutoffs)
        split = lab.time_split_column(TRAIN_CUTOFFS, CALIBRATION_CUTOFF, TEST_CUTOFF)
        return materialize(snap.withColumn("split", split))
    return remember(spark, data_dir, "churn_pool", build)


def clv_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    def build():
        t = Tables(spark, data_dir)
        snap = lab.clv_snapshot(t.customers, t.purchases, t.products, t.support_tickets,
                                [*CLV_TRAIN_CUTOFFS, TEST_CUTOFF])
        split = F.when(F.col(CUTOFF) == _ts(TEST_CUTOFF), F.lit("test")).otherwise(F.lit("train"))
        return materialize(snap.withColumn("split", split))
    return remember(spark, data_dir, "clv_pool", build)


def _split(pool: DataFrame, name: str) -> DataFrame:
    return pool.where(F.col("split") == name)


def churn_encoder(spark: SparkSession, data_dir: str) -> FeatureEncoderModel:
    return remember(spark, data_dir, "churn_encoder", lambda: FeatureEncoder(
        numericCols=list(NUMERIC_FEATURES), categoricalCols=list(CATEGORICAL_FEATURES))
        .fit(_split(churn_pool(spark, data_dir), "train")))


def clv_encoder(spark: SparkSession, data_dir: str) -> FeatureEncoderModel:
    return remember(spark, data_dir, "clv_encoder", lambda: FeatureEncoder(
        numericCols=list(NUMERIC_FEATURES), categoricalCols=list(CATEGORICAL_FEATURES))
        .fit(_split(clv_pool(spark, data_dir), "train")))


def encoded_churn(spark: SparkSession, data_dir: str, split: str) -> DataFrame:
    return churn_encoder(spark, data_dir).transform(_split(churn_pool(spark, data_dir), split))


def boosted_churn_model(spark: SparkSession, data_dir: str):
    return remember(spark, data_dir, "churn_boosted", lambda: mo.fit_boosted_classifier(
        encoded_churn(spark, data_dir, "train"), "churned"))


def logistic_churn_model(spark: SparkSession, data_dir: str):
    return remember(spark, data_dir, "churn_logistic", lambda: mo.fit_logistic(
        encoded_churn(spark, data_dir, "train"), "churned"))


def forest_churn_model(spark: SparkSession, data_dir: str):
    return remember(spark, data_dir, "churn_forest", lambda: mo.fit_forest(
        encoded_churn(spark, data_dir, "train"), "churned"))


def baseline_rate(spark: SparkSession, data_dir: str) -> float:
    return remember(spark, data_dir, "churn_baseline", lambda: float(
        _split(churn_pool(spark, data_dir), "train").agg(F.avg(F.col("churned").cast("double"))).first()[0]))


def platt_parameters(spark: SparkSession, data_dir: str) -> tuple[float, float]:
    def build():
        model = boosted_churn_model(spark, data_dir)
        cal = model.transform(encoded_churn(spark, data_dir, "calibration"))
        return mo.fit_platt(cal.select(mo.positive_probability(cal).alias("s"), "churned"), "s", "churned")
    return remember(spark, data_dir, "platt", build)


def boosted_clv_model(spark: SparkSession, data_dir: str):
    return remember(spark, data_dir, "clv_boosted", lambda: mo.fit_boosted_regressor(
        clv_encoder(spark, data_dir).transform(_split(clv_pool(spark, data_dir), "train")), "future_clv"))


def fit_both_models(spark: SparkSession, data_dir: str) -> None:
    """Fit the boosted churn and value models at the same time, for jobs that need both."""
    side_by_side(lambda: boosted_churn_model(spark, data_dir), lambda: boosted_clv_model(spark, data_dir))


def _scored(model, encoded: DataFrame) -> DataFrame:
    out = model.transform(encoded)
    return out.select("customer_id", mo.positive_probability(out).alias("churn_probability"), "churned")


def preprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encoded features of the test snapshot, with statistics fitted on the train split only."""
    enc = churn_encoder(spark, data_dir)
    return enc.long_form(_split(churn_pool(spark, data_dir), "test"))


def churn_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training churn rate for every test customer."""
    rate = baseline_rate(spark, data_dir)
    return _split(churn_pool(spark, data_dir), "test").select(
        "customer_id", F.lit(rate).alias("churn_probability"), "churned")


def churn_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-balanced L2 logistic regression scores of the test customers."""
    return _scored(logistic_churn_model(spark, data_dir), encoded_churn(spark, data_dir, "test"))


def churn_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-balanced random forest scores of the test customers."""
    return _scored(forest_churn_model(spark, data_dir), encoded_churn(spark, data_dir, "test"))


def churn_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-boosted tree scores (before calibration) of the test customers."""
    return _scored(boosted_churn_model(spark, data_dir), encoded_churn(spark, data_dir, "test"))


def calibrated_churn(spark: SparkSession, data_dir: str, features: DataFrame) -> DataFrame:
    """customer_id and calibrated churn probability for any feature rows."""
    enc = churn_encoder(spark, data_dir)
    model = boosted_churn_model(spark, data_dir)
    a, b = platt_parameters(spark, data_dir)
    out = model.transform(enc.transform(features))
    return out.select("customer_id", mo.platt_probability(mo.positive_probability(out), a, b)
                      .alias("churn_probability"))


def predicted_clv(spark: SparkSession, data_dir: str, features: DataFrame) -> DataFrame:
    enc = clv_encoder(spark, data_dir)
    model = boosted_clv_model(spark, data_dir)
    out = model.transform(enc.transform(features))
    return out.select("customer_id", F.greatest(F.expm1(F.col("prediction")), F.lit(0.0)).alias("predicted_clv"))


def _scoring_features(spark: SparkSession, data_dir: str, as_of: str = TEST_CUTOFF) -> DataFrame:
    t = Tables(spark, data_dir)
    return lab.scoring_snapshot(t.customers, t.purchases, t.products, t.support_tickets, as_of)


def churn_predict(spark: SparkSession, data_dir: str, as_of: str = TEST_CUTOFF) -> DataFrame:
    """Calibrated churn probability of the customers eligible at the scoring date."""
    return calibrated_churn(spark, data_dir, _scoring_features(spark, data_dir, as_of))


def platt_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw and Platt-calibrated churn scores of the test customers."""
    a, b = platt_parameters(spark, data_dir)
    raw = churn_boosted(spark, data_dir)
    s = F.col("churn_probability")
    return raw.select("customer_id", F.least(F.greatest(s, F.lit(mo.CLIP)), F.lit(1 - mo.CLIP)).alias("raw_probability"),
                      mo.platt_probability(s, a, b).alias("calibrated_probability"), "churned")


def _metrics_row(rows: DataFrame) -> dict:
    return me.classification_metrics(rows, "customer_id", "churned", "churn_probability").first().asDict()


def model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation and test metrics of the four churn models; the best validation PR-AUC wins."""
    pool = churn_pool(spark, data_dir)
    rate = baseline_rate(spark, data_dir)
    results = []
    candidates = {"baseline": None, "logistic": logistic_churn_model, "forest": forest_churn_model,
                  "boosted": boosted_churn_model}
    # All three read the encoded pool, so it is there before they start.
    churn_encoder(spark, data_dir)
    side_by_side(*[lambda fit=fit: fit(spark, data_dir) for fit in candidates.values() if fit])
    for name, builder in candidates.items():
        scores = {}
        for split in ("calibration", "test"):
            if builder is None:
                rows = _split(pool, split).select("customer_id", F.lit(rate).alias("churn_probability"), "churned")
            else:
                rows = _scored(builder(spark, data_dir), encoded_churn(spark, data_dir, split))
            scores[split] = _metrics_row(rows)
        results.append((name, scores["calibration"]["pr_auc"], scores["test"]["roc_auc"], scores["test"]["pr_auc"],
                        scores["test"]["brier"], scores["test"]["lift_at_10pct"]))
    ranked = sorted((r for r in results if r[0] != "baseline"), key=lambda r: (-(r[1] or 0.0), r[0]))
    best = ranked[0][0] if ranked else None
    return spark.createDataFrame(
        [(*r, r[0] == best) for r in results],
        "model string, val_pr_auc double, test_roc_auc double, test_pr_auc double, test_brier double, "
        "test_lift_at_10pct double, selected boolean")


def model_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic coefficient per encoded feature, plus the intercept."""
    model = logistic_churn_model(spark, data_dir)
    names = churn_encoder(spark, data_dir).feature_names()
    rows = [(n, float(c)) for n, c in zip(names, model.coefficients.toArray())] + [("intercept", float(model.intercept))]
    return spark.createDataFrame(rows, "feature string, coefficient double")


def tree_node_table(spark: SparkSession, data_dir: str, name: str, model) -> DataFrame:
    def build():
        path = f"{store_dir(spark)}/models/{name}-nodes-{uuid.uuid4().hex[:12]}"
        return mo.tree_nodes(spark, model, path).cache()
    return remember(spark, data_dir, f"{name}_nodes", build)


def tree_importances(spark: SparkSession, data_dir: str, top: int = 15) -> DataFrame:
    """Top features by share of total split gain in the boosted churn model."""
    model = boosted_churn_model(spark, data_dir)
    names = churn_encoder(spark, data_dir).feature_names()
    imp = mo.split_gain_importance(tree_node_table(spark, data_dir, "churn_boosted", model), names)
    top_rows = imp.where(F.col("importance") > 0).orderBy(F.col("importance").desc(), F.col("feature")).limit(top)
    # At most `top` rows reach the unpartitioned window.
    rank = F.row_number().over(Window.orderBy(F.col("importance").desc(), F.col("feature")))
    return top_rows.select(rank.cast("int").alias("rank"), "feature", "importance")


def clv_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-scale value predictions for the test snapshot."""
    model = boosted_clv_model(spark, data_dir)
    test = clv_encoder(spark, data_dir).transform(_split(clv_pool(spark, data_dir), "test"))
    return model.transform(test).select("customer_id", F.col("prediction").alias("log_prediction"), "future_clv")


def clv_predict(spark: SparkSession, data_dir: str, as_of: str = TEST_CUTOFF) -> DataFrame:
    """Predicted six-month value of the customers eligible at the scoring date."""
    return predicted_clv(spark, data_dir, _scoring_features(spark, data_dir, as_of))


def churn_pipeline(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The fitted churn model from raw features to calibrated probability."""
    a, b = platt_parameters(spark, data_dir)
    return PipelineModel(stages=[churn_encoder(spark, data_dir), boosted_churn_model(spark, data_dir), mo.PlattModel(a=a, b=b)])


def clv_pipeline(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The fitted value model from raw features to log-scale value."""
    return PipelineModel(stages=[clv_encoder(spark, data_dir), boosted_clv_model(spark, data_dir)])


def append_model_run(spark: SparkSession, data_dir: str, model_name: str, model_version: str, metrics: dict,
                     trained_at: dt.datetime | None = None) -> DataFrame:
    """Append one training run with its metrics to the stored model runs."""
    path = data_store(spark, data_dir).path("model_runs")
    try:
        last = spark.read.parquet(path).agg(F.max("run_id")).first()[0] or 0
    except AnalysisException:
        last = 0
    trained_at = trained_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    row = spark.createDataFrame([(last + 1, model_name, model_version, trained_at.isoformat(sep=" "),
                                  json.dumps({k: (None if v is None else float(v)) for k, v in metrics.items()}))],
                                "run_id bigint, model_name string, model_version string, trained_at string, "
                                "metrics_json string")
    row = row.withColumn("trained_at", F.col("trained_at").cast("timestamp_ntz"))
    row.write.mode("append").parquet(path)
    return row


def train_churn_model(spark: SparkSession, data_dir: str) -> tuple[str, DataFrame]:
    """Version under which the calibrated churn classifier is saved, and its test metrics."""
    test = encoded_churn(spark, data_dir, "test")
    a, b = platt_parameters(spark, data_dir)
    model = boosted_churn_model(spark, data_dir)
    out = model.transform(test)
    rows = out.select("customer_id", mo.platt_probability(mo.positive_probability(out), a, b)
                      .alias("churn_probability"), "churned")
    m = _metrics_row(rows)
    version = data_store(spark, data_dir).models.save("churn", churn_pipeline(spark, data_dir))
    metrics = {"n": m["n"], "base_rate": m["base_rate"], "roc_auc": m["roc_auc"], "pr_auc": m["pr_auc"],
               "brier": m["brier"], "precision_at_10pct": m["precision_at_10pct"],
               "lift_at_10pct": m["lift_at_10pct"], "precision": m["precision"], "recall": m["recall"], "f1": m["f1"],
               "platt_a": a, "platt_b": b}
    append_model_run(spark, data_dir, "churn", version, metrics)
    return version, spark.createDataFrame(
        [(m["n"], m["base_rate"], m["roc_auc"], m["pr_auc"], m["brier"], m["precision_at_10pct"], m["lift_at_10pct"],
          m["precision"], m["recall"], m["f1"])],
        "n_test bigint, base_rate double, roc_auc double, pr_auc double, brier double, precision_at_10pct double, "
        "lift_at_10pct double, precision double, recall double, f1 double")


def churn_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the calibrated churn classifier, save it, record the run and report its test metrics."""
    return train_churn_model(spark, data_dir)[1]


def train_clv_model(spark: SparkSession, data_dir: str) -> tuple[str, DataFrame]:
    """Version under which the value regressor is saved, and its test errors."""
    model = boosted_clv_model(spark, data_dir)
    test = clv_encoder(spark, data_dir).transform(_split(clv_pool(spark, data_dir), "test"))
    rows = model.transform(test).select(
        "customer_id", "future_clv", F.greatest(F.expm1("prediction"), F.lit(0.0)).alias("predicted_clv"))
    rows = materialize(rows)
    reg = me.regression_metrics(rows, "customer_id", "future_clv", "predicted_clv").first()
    cap = me.high_value_capture(rows, "customer_id", "future_clv", "predicted_clv").first()
    version = data_store(spark, data_dir).models.save("clv", clv_pipeline(spark, data_dir))
    metrics = {"mae": reg["mae"], "rmse": reg["rmse"], "median_ae": reg["median_ae"], "spearman": reg["spearman"],
               "capture_at_10pct": cap["capture"], "mean_actual": reg["mean_actual"],
               "mean_predicted": reg["mean_predicted"]}
    append_model_run(spark, data_dir, "clv", version, metrics)
    return version, spark.createDataFrame(
        [(reg["n"], reg["mean_actual"], reg["mean_predicted"], reg["mae"], reg["rmse"], reg["median_ae"],
          reg["spearman"], cap["capture"])],
        "n_test bigint, mean_actual double, mean_predicted double, mae double, rmse double, median_ae double, "
        "spearman double, capture_at_10pct double")


def clv_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the value regressor, save it, record the run and report its test errors."""
    return train_clv_model(spark, data_dir)[1]
