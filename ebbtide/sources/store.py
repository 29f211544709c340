"""The base-table store: raw tables loaded once, then grown by the stream.

Event tables are partitioned by calendar month of their time column
(``event_month``; rows without a time land in the null partition), so
time-bounded reads prune partitions. Loading replaces the five base tables and
empties the stored scoring results.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ebbtide.session import store_dir
from ebbtide.sources.registry import ModelRegistry
from ebbtide.sources.schemas import (
    ALL_TABLES, CUSTOMER_EXPLANATIONS, CUSTOMER_SEGMENTS, CUSTOMERS, PREDICTIONS, RAW_TABLES, TableSpec)
from ebbtide.sources.tables import Tables

MONTH = "event_month"
CLEARED_ON_LOAD = (PREDICTIONS, CUSTOMER_SEGMENTS, CUSTOMER_EXPLANATIONS)


class BaseStore:
    """Tables under one root folder, read and written with their declared schemas."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    @property
    def models(self) -> ModelRegistry:
        return ModelRegistry(self.spark, self.path("models"))

    def once(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """A result that is computed and written the first time only; a write that was cut short is repeated."""
        done = self.path(f"done/{name}")
        try:
            finished = not self.spark.read.schema("done boolean").parquet(done).isEmpty()
        except AnalysisException:
            finished = False
        if not finished:
            build().write.mode("overwrite").parquet(self.path(name))
            self.spark.createDataFrame([(True,)], "done boolean").coalesce(1).write.mode("overwrite").parquet(done)
        return self.spark.read.parquet(self.path(name))

    def load_id(self) -> str:
        """Names the load that the base tables came from; streams start anew after each."""
        try:
            return self.spark.read.schema("load_id string").parquet(self.path("loads")).first()["load_id"]
        except AnalysisException:
            return "unloaded"

    def _stored_schema(self, name: str) -> T.StructType:
        spec = ALL_TABLES[name]
        if spec.time_column:
            return T.StructType([*spec.schema.fields, T.StructField(MONTH, T.StringType())])
        return spec.schema

    def _raw(self, name: str) -> DataFrame:
        return self.spark.read.schema(self._stored_schema(name)).parquet(self.path(name))

    def exists(self, name: str) -> bool:
        try:
            self._raw(name)
            return True
        except AnalysisException:
            return False

    def read(self, name: str) -> DataFrame:
        """A stored table with its declared columns (an empty table reads as no rows)."""
        spec = ALL_TABLES[name]
        return self._raw(name).select(*[F.col(f.name) for f in spec.schema.fields])

    def as_tables(self) -> Tables:
        frames = {spec.name: self.read(spec.name) for spec in RAW_TABLES if self.exists(spec.name)}
        return Tables(self.spark, self.root, suffix="", overrides=frames)

    def _with_month(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        return df.withColumn(MONTH, F.date_format(F.col(spec.time_column), "yyyy-MM"))

    def write(self, spec: TableSpec, df: DataFrame) -> None:
        """Replace a table's contents."""
        out = df.select(*[F.col(f.name).cast(f.dataType) for f in spec.schema.fields])
        if spec.time_column:
            self._with_month(spec, out).write.mode("overwrite").partitionBy(MONTH).parquet(self.path(spec.name))
        else:
            out.write.mode("overwrite").parquet(self.path(spec.name))

    def append(self, spec: TableSpec, df: DataFrame) -> None:
        out = df.select(*[F.col(f.name).cast(f.dataType) for f in spec.schema.fields])
        if spec.time_column:
            self._with_month(spec, out).write.mode("append").partitionBy(MONTH).parquet(self.path(spec.name))
        else:
            out.write.mode("append").parquet(self.path(spec.name))

    def count(self, name: str) -> int:
        return self._raw(name).count() if self.exists(name) else 0


def data_store(spark: SparkSession, data_dir: str, name: str = "data") -> BaseStore:
    """The store of one data folder: base tables, models and all results that jobs keep for it."""
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:10]
    return BaseStore(spark, f"{store_dir(spark)}/{name}-{tag}")


def load_raw_tables(source: Tables, store: BaseStore) -> DataFrame:
    """Write the five raw tables unchanged as base tables and empty the stored results."""
    spark = store.spark
    rows = []
    for spec in RAW_TABLES:
        df = source.read(spec.name)
        read = df.count()
        store.write(spec, df)
        rows.append((spec.name, read, store.count(spec.name)))
    for spec in CLEARED_ON_LOAD:
        store.write(spec, spark.createDataFrame([], spec.schema))
    spark.createDataFrame([(uuid.uuid4().hex[:12],)], "load_id string").write.mode("overwrite").parquet(store.path("loads"))
    return spark.createDataFrame(rows, "table_name string, rows_read bigint, rows_written bigint")


def seed_if_empty(source: Tables, store: BaseStore) -> DataFrame:
    """Load only when no customers are stored, so rows added later survive a rerun."""
    empty = not store.exists(CUSTOMERS.name) or store.read(CUSTOMERS.name).isEmpty()
    if empty:
        load_raw_tables(source, store)
    return store.spark.createDataFrame([(empty, store.count(CUSTOMERS.name))],
                                       "loaded boolean, stored_customers bigint")


def consistent_sample(source: Tables, out_dir: str, customers: int = 200) -> DataFrame:
    """CSV export of the first customers by id, all products and only those customers' events."""
    spark = source.spark
    ids = (source.customers.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
           .orderBy("customer_id").limit(customers))
    # At most `customers` ids: a bounded broadcast.
    keep = F.broadcast(ids)
    rows = []
    for spec in RAW_TABLES:
        df = source.read(spec.name)
        if spec.name != "products":
            df = df.join(keep, "customer_id", "left_semi").select(*[f.name for f in spec.schema.fields])
        path = f"{out_dir.rstrip('/')}/{spec.name}"
        rows.append((spec.name, df.count()))
        (df.write.mode("overwrite").option("header", True).option("escape", '"')
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").csv(path))
    return spark.createDataFrame(rows, "table_name string, rows bigint")
