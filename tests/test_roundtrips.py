"""Exact round trips of loading and exporting, and PCA / bisecting clustering against direct computations."""

import os
import tempfile

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import functions as F
from pyspark.sql import types as T
from ebbtide.sources import store as st
from ebbtide.sources.schemas import RAW_TABLES
from ebbtide.sources.tables import Tables


def test_raw_load_writes_every_row_unchanged(spark, sf):
    source = Tables(spark, sf("odd"))
    store = st.BaseStore(spark, os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "base"))
    counts = {r["table_name"]: (r["rows_read"], r["rows_written"]) for r in st.load_raw_tables(source, store).collect()}
    for spec in RAW_TABLES:
        read, written = counts[spec.name]
        assert read == written
        before = source.read(spec.name)
        after = store.read(spec.name)
        assert before.exceptAll(after).count() == 0 and after.exceptAll(before).count() == 0
    assert store.read("predictions").count() == 0


def test_sample_keeps_only_the_first_customers(spark, sf):
    source = Tables(spark, sf("sf0.01"))
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = {r["table_name"]: r["rows"] for r in st.consistent_sample(source, out, customers=20).collect()}
    ids = sorted(r["customer_id"] for r in source.customers.select("customer_id").distinct().collect())[:20]
    for name in ("purchases", "interactions", "support_tickets", "customers"):
        back = spark.read.option("header", True).option("escape", '"').csv(f"{out}/{name}")
        assert back.count() == rows[name]
        assert back.where(~F.col("customer_id").isin(ids)).count() == 0
        assert rows[name] == source.read(name).where(F.col("customer_id").isin(ids)).count()
    assert rows["products"] == source.products.count()


def _points(spark, x):
    schema = T.StructType([T.StructField("key", T.StringType()), T.StructField("features", VectorUDT())])
    return spark.createDataFrame([(f"p{i:03d}", Vectors.dense(v)) for i, v in enumerate(x)], schema)
