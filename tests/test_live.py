"""Scores over a growing store, on made-up customers, orders and messages."""

import datetime as dt
import json
import tempfile

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer

from builders import customers, interactions, products, purchases, tickets
from ebbtide.plans import live
from ebbtide.sources.registry import ModelRegistry
from ebbtide.sources.schemas import PREDICTIONS, STREAM_MESSAGES
from ebbtide.sources.store import data_store


def _message(offset, arrival, order_id, customer, day):
    value = {"order_id": order_id, "customer_id": customer, "order_date": f"{day}T00:00:00", "product_id": "P1", "quantity": 1,
             "amount": 5.0, "discount": 0.0, "status": "completed"}
    return "orders", 0, offset, dt.datetime.fromisoformat(arrival), customer, json.dumps(value)


@pytest.fixture()
def source(spark):
    """C1 ordered lately, C2 comes back on the stream, C3 only after the second run, C4 is long gone."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    day = dt.datetime
    people = [(f"C{i}", dt.date(2025, 1, 1)) for i in range(1, 5)]
    orders = [("O1", "C1", day(2026, 6, 27), 5.0), ("O2", "C2", day(2025, 3, 1), 5.0), ("O3", "C4", day(2025, 3, 1), 5.0)]
    messages = [_message(0, "2026-07-05T09:00:00", "O10", "C1", "2026-07-05"), _message(1, "2026-07-08T09:00:00", "O11", "C2", "2026-07-04"),
                _message(2, "2026-07-09T09:00:00", "O10", "C1", "2026-07-05"), _message(3, "2026-07-14T00:00:00", "O12", "C3", "2026-07-13")]
    scores = [(1, "C1", "old", 0.2, 10.0, dt.date(2026, 6, 30)), (2, "C2", "old", 0.9, 1.0, dt.date(2026, 6, 30))]
    for name, table in {"customers": customers(spark, people), "purchases": purchases(spark, orders), "products": products(spark),
                        "interactions": interactions(spark), "support_tickets": tickets(spark),
                        "stream_messages": spark.createDataFrame(messages, STREAM_MESSAGES.schema),
                        "predictions": spark.createDataFrame(scores, PREDICTIONS.schema)}.items():
        table.write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.fixture()
def models():
    """Pipelines that stand in for trained ones: scores follow from two features."""
    return (PipelineModel([SQLTransformer(statement="SELECT *, recency_days / 100.0D AS calibrated_probability FROM __THIS__")]),
            PipelineModel([SQLTransformer(statement="SELECT *, ln(1.0D + frequency) AS prediction FROM __THIS__")]))


EXPECTED = {(dt.date(2026, 7, 7), "C1", 2, 2, 0.02, 2.0), (dt.date(2026, 7, 14), "C1", 9, 2, 0.09, 2.0), (dt.date(2026, 7, 14), "C2", 10, 2, 0.1, 2.0)}


def _rounded(rows):
    return {(*tuple(r)[:4], round(r.churn_probability, 9), round(r.predicted_clv, 9)) for r in rows.collect()}


def test_each_run_sees_what_arrived_before_it(spark, source, models):
    assert _rounded(live.continuous_scoring(spark, source, models=models)) == EXPECTED
    store = data_store(spark, source, "live")
    assert {(r.customer_id, r.prediction_date) for r in store.read("predictions").collect()} == {("C1", dt.date(2026, 7, 14)), ("C2", dt.date(2026, 7, 14))}
    drift = {r.model_name: r for r in spark.read.parquet(store.path("drift_reports")).collect()}
    assert drift["churn"].reference_mean == pytest.approx(0.02) and drift["churn"].current_mean == pytest.approx(0.095)
    assert spark.read.parquet(store.path("portfolio_summaries/2026-07-14")).first().scored_customers == 2


def test_stopping_and_resuming_changes_nothing(spark, source, models, monkeypatch):
    first = live.continuous_scoring(spark, source, run_times=["2026-07-07"], models=models)
    assert _rounded(first) == {r for r in EXPECTED if r[0] == dt.date(2026, 7, 7)}

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(live, "_scoring_run", stop)
        with pytest.raises(InterruptedError):
            live.continuous_scoring(spark, source, models=models)
    assert _rounded(live.continuous_scoring(spark, source, models=models)) == EXPECTED
    assert _rounded(live.continuous_scoring(spark, source, models=models)) == EXPECTED


def test_promotion_names_all_models_at_once(spark, models):
    registry = ModelRegistry(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    assert registry.promoted() == {}
    old = {name: registry.save(name, model) for name, model in zip(("churn", "clv"), models)}
    registry.promote(**old)
    new = registry.save("churn", models[0])
    assert registry.promoted() == old
    registry.promote(churn=new)
    again = ModelRegistry(spark.newSession(), registry.root)
    assert again.promoted() == old | {"churn": new}
    assert again.load(new).transform(again.spark.sql("SELECT 50 AS recency_days")).first().calibrated_probability == 0.5
