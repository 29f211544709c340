"""Known answers, leakage and partitioning laws of the point-in-time features and labels."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import T, customers, days, one, products, purchases, tickets
from ebbtide.operators import features as feat
from ebbtide.operators import labels as lab

SIGNUP = dt.date(2024, 1, 1)


def test_rfm_known_answers(spark):
    cust = customers(spark, [("C1", SIGNUP), ("C2", SIGNUP), ("C3", SIGNUP), ("C4", SIGNUP)])
    orders = purchases(spark, [
        ("O1", "C1", dt.datetime(2025, 11, 1), 50.0), ("O2", "C1", dt.datetime(2025, 12, 1), 100.0),
        ("O3", "C1", dt.datetime(2025, 12, 20), 25.0),
        ("O4", "C3", dt.datetime(2025, 12, 1), 100.0), ("O5", "C3", dt.datetime(2025, 12, 15), 999.0, "refunded"),
        ("O6", "C4", dt.datetime(2025, 12, 30, 23, 0), 10.0),
        ("O7", "C1", dt.datetime(2026, 1, 5), 500.0),
    ])
    got = one(feat.rfm(cust, orders, T))
    assert (got["C1"]["recency_days"], got["C1"]["frequency"], got["C1"]["monetary"]) == (11, 3, 175.0)
    assert (got["C2"]["recency_days"], got["C2"]["frequency"], got["C2"]["monetary"]) == (None, 0, 0.0)
    assert (got["C3"]["recency_days"], got["C3"]["frequency"], got["C3"]["monetary"]) == (30, 1, 100.0)
    assert got["C4"]["recency_days"] == 0


def test_rfm_lookback_limits_frequency_not_recency(spark):
    cust = customers(spark, [("C1", SIGNUP)])
    orders = purchases(spark, [("O1", "C1", dt.datetime(2024, 1, 1), 100.0),
                               ("O2", "C1", dt.datetime(2025, 12, 15), 20.0)])
    got = one(feat.rfm(cust, orders, T, lookback_days=90))["C1"]
    assert (got["recency_days"], got["frequency"], got["monetary"]) == (16, 1, 20.0)


def test_exact_repeated_rows_count_once_and_other_rows_with_same_id_count(spark):
    cust = customers(spark, [("C1", SIGNUP)])
    row = ("O1", "C1", dt.datetime(2025, 12, 1), 10.0)
    orders = purchases(spark, [row, row, ("O1", "C1", dt.datetime(2025, 12, 1), 12.0)])
    got = one(feat.rfm(cust, orders, T))["C1"]
    assert (got["frequency"], got["monetary"]) == (2, 22.0)


@pytest.mark.parametrize("offset,expected", [(-30, 0), (-29, 1), (0, 1)])
def test_rolling_window_edges(spark, offset, expected):
    cust = customers(spark, [("C1", SIGNUP)])
    orders = purchases(spark, [("O1", "C1", days(offset), 10.0)])
    got = one(feat.rolling_order_stats(cust, orders, T))["C1"]
    assert got["order_count_30d"] == expected


def test_purchase_intervals(spark):
    cust = customers(spark, [("C1", SIGNUP), ("C2", SIGNUP), ("C3", SIGNUP)])
    orders = purchases(spark, [
        ("O1", "C1", dt.datetime(2025, 11, 1), 1.0), ("O2", "C1", dt.datetime(2025, 12, 1), 1.0),
        ("O3", "C2", dt.datetime(2025, 12, 1), 1.0),
        # C3: same-day pair (gap 0), then 2.5 days later (gap 2), then 23 hours later (gap 0).
        ("O4", "C3", dt.datetime(2025, 10, 1, 8), 1.0), ("O5", "C3", dt.datetime(2025, 10, 1, 20), 1.0),
        ("O6", "C3", dt.datetime(2025, 10, 4, 8), 1.0), ("O7", "C3", dt.datetime(2025, 10, 5, 7), 1.0),
    ])
    got = one(feat.purchase_intervals(cust, orders, T))
    assert got["C1"]["interval_mean_days"] == 30.0 and got["C1"]["interval_std_days"] is None
    assert got["C2"]["interval_mean_days"] is None
    gaps = [0, 2, 0]
    mean = sum(gaps) / 3
    std = (sum((g - mean) ** 2 for g in gaps) / 2) ** 0.5
    assert got["C3"]["interval_mean_days"] == pytest.approx(mean)
    assert got["C3"]["interval_std_days"] == pytest.approx(std)


def test_category_breadth_and_payment_behavior(spark):
    cust = customers(spark, [("C1", SIGNUP)])
    prods = products(spark, [("P1", "books", 1.0), ("P2", "books", 2.0), ("P3", "toys", 3.0)])
    orders = purchases(spark, [
        ("O1", "C1", days(-5), 1.0, "completed", "P1"), ("O2", "C1", days(-4), 1.0, "completed", "P2"),
        ("O3", "C1", days(-3), 1.0, "completed", "P3"), ("O4", "C1", days(-2), 1.0, "refunded", "P3"),
        ("O5", "C1", days(-1), 1.0, "cancelled", "P3"), ("O6", "C1", days(-1), 1.0, "completed", "UNKNOWN")])
    assert one(feat.category_breadth(cust, orders, prods, T))["C1"]["category_breadth"] == 2
    pay = one(feat.payment_behavior(cust, orders, T))["C1"]
    assert (pay["total_order_count"], pay["non_qualifying_count"]) == (6, 2)
    assert pay["refund_cancel_rate"] == pytest.approx(2 / 6)


def test_churn_label_edges(spark):
    cust = customers(spark, [(c, SIGNUP) for c in ("A", "B", "C", "D", "E", "F", "G")])
    orders = purchases(spark, [
        ("1", "A", days(-400), 1.0),                                     # not eligible
        ("2", "B", days(-10), 1.0), ("3", "B", days(30), 1.0),           # stays
        ("4", "C", days(-10), 1.0),                                      # churns
        ("5", "D", days(-10), 1.0), ("6", "D", days(95), 1.0),           # after the horizon
        ("7", "E", days(-10), 1.0), ("8", "E", days(5), 1.0, "refunded"),
        ("9", "F", days(-10), 1.0), ("10", "F", days(90), 1.0),          # exactly at t + h counts
        ("11", "G", days(-180), 1.0),                                    # exactly t − L: not eligible
    ])
    got = {r["customer_id"]: r["churned"] for r in lab.churn_labels(cust, orders, T).collect()}
    assert got == {"B": 0, "C": 1, "D": 1, "E": 1, "F": 0}


def test_clv_labels_and_historical_value(spark):
    cust = customers(spark, [("A", SIGNUP), ("B", SIGNUP)])
    orders = purchases(spark, [
        ("1", "A", days(-10), 40.0), ("2", "A", days(30), 100.0), ("3", "A", days(170), 50.0),
        ("4", "B", days(-10), 5.0), ("5", "B", days(200), 999.0), ("6", "A", days(10), None)])
    got = {r["customer_id"]: r["future_clv"] for r in lab.clv_labels(cust, orders, T).collect()}
    assert got == {"A": 150.0, "B": 0.0}
    hist = {r["customer_id"]: r["historical_clv"] for r in feat.historical_clv(orders, T).collect()}
    assert hist == {"A": 40.0, "B": 5.0}


def test_order_at_120_days_churns_but_has_value(spark):
    cust = customers(spark, [("A", SIGNUP)])
    orders = purchases(spark, [("1", "A", days(-10), 1.0), ("2", "A", days(120), 30.0)])
    assert lab.churn_labels(cust, orders, T).first()["churned"] == 1
    assert lab.clv_labels(cust, orders, T).first()["future_clv"] == 30.0


def _matrix(spark, orders, ticket_rows=()):
    cust = customers(spark, [("C1", SIGNUP, "IN", "email", "gold"), ("C2", dt.date(2026, 3, 1), None, None, None)])
    return feat.feature_matrix(cust, orders, products(spark), tickets(spark, ticket_rows), T).orderBy("customer_id")


def test_future_rows_never_change_features(spark):
    base = [("1", "C1", days(-40), 10.0), ("2", "C1", days(-3), 20.0), ("3", "C2", days(-1), 5.0)]
    before = _matrix(spark, purchases(spark, base), [("T1", "C1", days(-2), "billing")]).collect()
    future = base + [("4", "C1", days(1), 999.0), ("5", "C2", days(40), 1.0, "refunded")]
    after = _matrix(spark, purchases(spark, future),
                    [("T1", "C1", days(-2), "billing"), ("T2", "C1", days(3), "cancellation_request")]).collect()
    assert before == after
    changed = [("1", "C1", days(-40), 11.0)] + base[1:]
    assert _matrix(spark, purchases(spark, changed)).collect() != before


def test_feature_matrix_is_independent_of_partitioning(spark, sf):
    from ebbtide.sources.tables import Tables
    t = Tables(spark, sf("sf0.01"))
    a = feat.feature_matrix(t.customers, t.purchases, t.products, t.support_tickets, T)
    b = feat.feature_matrix(t.customers.repartition(3), t.purchases.repartition(11, "order_id"), t.products,
                            t.support_tickets.repartition(5), T)
    cols = a.columns
    assert sorted(a.select(*cols).collect()) == sorted(b.select(*cols).collect())


def test_pool_rows_equal_single_cutoff_snapshots(spark, sf):
    from ebbtide.sources.tables import Tables
    t = Tables(spark, sf("sf0.01"))
    cutoffs = ["2025-03-31", "2025-06-30"]
    pool = lab.churn_snapshot(t.customers, t.purchases, t.products, t.support_tickets, cutoffs)
    for c in cutoffs:
        single = lab.churn_snapshot(t.customers, t.purchases, t.products, t.support_tickets, c)
        part = pool.where(F.col(feat.CUTOFF) == F.lit(c + " 00:00:00").cast("timestamp_ntz"))
        assert sorted(part.collect()) == sorted(single.collect())


def test_latest_data_day(spark):
    from ebbtide.operators.labels import latest_data_day
    o = purchases(spark, [("1", "C1", dt.datetime(2026, 3, 5, 23, 59), 1.0), ("2", "C1", dt.datetime(2031, 1, 1), 1.0)])
    i = spark.createDataFrame([("I1", "C1", dt.datetime(2026, 3, 6, 0, 30), "login", "web")],
                              "interaction_id string, customer_id string, event_time timestamp_ntz, "
                              "event_type string, channel string")
    s = tickets(spark)
    assert latest_data_day(o, i, s).first()["as_of"] == dt.datetime(2026, 3, 6)


def test_orders_are_shuffled_once_whatever_the_number_of_cutoffs(spark):
    # Made-up orders of one baker on every day of a year; a limit of some window lies between any two bands.
    days = [dt.datetime(2025, 1, 1, 12) + dt.timedelta(days=d) for d in range(365)]
    orders = spark.createDataFrame([(i, "baker", d, 1, 1, 2.5, 0.0, "completed") for i, d in enumerate(days)],
                                   "order_id long, customer_id string, order_date timestamp_ntz, product_id long, quantity long, "
                                   "amount double, discount double, status string")
    cutoffs = ["2025-06-30", "2025-09-30", "2025-12-31"]
    bands = orders.groupBy(feat.band("order_date", cutoffs, [0, -30, -180])).count()
    assert bands.count() <= 10
    found = {str(r.snapshot_cutoff.date()): r for r in feat.order_aggregates(orders, cutoffs).collect()}
    for cutoff, r in found.items():
        end = dt.datetime.fromisoformat(cutoff)
        inside = lambda n: sum(end - dt.timedelta(days=n) < d <= end for d in days)
        assert (r.frequency, r.order_count_30d, r.order_count_180d, r.revenue_60d) == (inside(999), inside(30), inside(180), 2.5 * inside(60))
