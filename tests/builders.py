"""Small typed tables built inside tests. All ids, dates and amounts are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ebbtide.sources.schemas import CUSTOMERS, PRODUCTS, PURCHASES, SUPPORT_TICKETS, INTERACTIONS
from ebbtide.sources.tables import from_frames

T = dt.datetime(2025, 12, 31)


def days(n: float) -> dt.datetime:
    """The evaluation cutoff shifted by n days."""
    return T + dt.timedelta(days=n)


def customers(spark: SparkSession, rows) -> DataFrame:
    full = [(r + (None,) * (5 - len(r))) if len(r) < 5 else r for r in rows]
    return spark.createDataFrame(full, CUSTOMERS.schema)


def purchases(spark: SparkSession, rows) -> DataFrame:
    """rows: (order_id, customer_id, order_date, amount[, status[, product_id]])."""
    out = []
    for r in rows:
        oid, cid, when, amount = r[:4]
        status = r[4] if len(r) > 4 else "completed"
        product = r[5] if len(r) > 5 else "P1"
        out.append((oid, cid, when, product, 1, amount, 0.0, status))
    return spark.createDataFrame(out, PURCHASES.schema)


def products(spark: SparkSession, rows=(("P1", "books", 10.0),)) -> DataFrame:
    return spark.createDataFrame(list(rows), PRODUCTS.schema)


def tickets(spark: SparkSession, rows=()) -> DataFrame:
    return spark.createDataFrame(list(rows), SUPPORT_TICKETS.schema)


def interactions(spark: SparkSession, rows=()) -> DataFrame:
    return spark.createDataFrame(list(rows), INTERACTIONS.schema)


def tables(spark: SparkSession, cust_rows, order_rows, product_rows=(("P1", "books", 10.0),), ticket_rows=()):
    return from_frames(spark, customers=customers(spark, cust_rows), purchases=purchases(spark, order_rows),
                       products=products(spark, product_rows), support_tickets=tickets(spark, ticket_rows),
                       interactions=interactions(spark))


def one(df: DataFrame, key: str = "customer_id") -> dict:
    return {r[key]: r.asDict() for r in df.collect()}
