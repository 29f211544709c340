"""Outcomes of made-up rows, each worked out by hand, and the laws on dirty tables."""

import datetime as dt

from pyspark.sql import functions as F

from ebbtide.operators.cleaning import judge_rows
from ebbtide.plans import quality
from ebbtide.sources.schemas import CUSTOMERS, PRODUCTS, PURCHASES, RAW_TABLES
from ebbtide.sources.store import data_store

DAY = dt.date(2025, 3, 1)
NOON = dt.datetime(2025, 3, 1, 12)


def outcomes(spark, spec, **rows):
    frames = {s.name: spark.createDataFrame(rows.get(s.name, []), s.schema) for s in (CUSTOMERS, PRODUCTS, PURCHASES)}
    judged = judge_rows(frames, spec, dt.date(2024, 1, 1), dt.date(2026, 6, 30)).collect()
    return sorted((r[0] or "", r.outcome, r.copies) for r in judged)


def test_first_outcome_that_applies(spark):
    people = [("C1", DAY, "IN", "email", "gold"), (" c1\t", DAY, "IN\u00a0", "Email ", "GOLD"),           # equal once cleaned
              ("C2", DAY, " ", "nowhere", "gold"),                                                        # blank country comes first
              ("C3", dt.date(2030, 1, 1), "IN", "nowhere", "gold"), ("C4", dt.date(2023, 12, 31), "IN", "email", "gold"),
              ("C5", DAY, "IN", "email", "gold"), ("C5", DAY, "IN", "email", "silver"), ("c5", DAY, "IN", "email", "lead"),
              ("C6", DAY, "IN", "email", "gold"), ("C6", DAY, "IN", "email", "lead")]                     # one refused, the other stands alone
    assert outcomes(spark, CUSTOMERS, customers=people) == [
        ("C1", "clean", 1), ("C1", "repeat", 1), ("C2", "missing", 1), ("C3", "not_allowed", 1), ("C4", "out_of_range", 1),
        ("C5", "conflict", 1), ("C5", "conflict", 1), ("C5", "not_allowed", 1), ("C6", "clean", 1), ("C6", "not_allowed", 1)]


def test_orders_need_their_customer_and_product(spark):
    order = lambda key, customer="C1", product="P1", when=NOON, quantity=1, amount=5.0, discount=0.0, status="completed": (
        key, customer, when, product, quantity, amount, discount, status)
    rows = [order("O1", "c1 "), order("O2", "C9"), order("O3", product="p9"), order("O4", "C2", quantity=0), order("O5", amount=float("nan")),
            order("O6", discount=1.5), order("O7", when=dt.datetime(2026, 6, 30, 23, 59)), order("O8", when=dt.datetime(2026, 7, 1)),
            order("O9", "C2"), order("O9"), order("O9", "C9"), order("O10", None)]
    people = [("C1", DAY, "IN", "email", "gold"), ("C2", None, None, None, None)]                         # C2 is refused but known
    assert outcomes(spark, PURCHASES, customers=people, products=[("P1", "toys", 1.0)], purchases=rows) == [
        ("O1", "clean", 1), ("O10", "missing", 1), ("O2", "orphan", 1), ("O3", "orphan", 1), ("O4", "out_of_range", 1), ("O5", "missing", 1),
        ("O6", "out_of_range", 1), ("O7", "clean", 1), ("O8", "out_of_range", 1), ("O9", "conflict", 1), ("O9", "conflict", 1), ("O9", "orphan", 1)]


def test_rows_add_up_and_clean_keys_are_unique(spark, sf):
    found = {}
    for r in quality.clean_tables(spark, sf("odd")).collect():
        found.setdefault(r.table_name, {})[r.outcome] = r.rows
    store = data_store(spark, sf("odd"))
    for spec in RAW_TABLES:
        read = spark.read.parquet(f"{sf('odd')}/{spec.name}.parquet").count()
        clean, refused = spark.read.parquet(store.path(f"clean/{spec.name}")), spark.read.parquet(store.path(f"refused/{spec.name}"))
        assert sum(found[spec.name].values()) == read
        assert clean.count() == clean.select(spec.key).distinct().count() == found[spec.name]["clean"]
        assert refused.agg(F.sum("copies")).first()[0] == read - clean.count()
