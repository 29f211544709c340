"""Data-quality jobs over the five raw tables."""

from __future__ import annotations

import datetime as dt

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.operators import quality as dq
from ebbtide.operators.cleaning import judge_rows
from ebbtide.session import materialize
from ebbtide.sources.schemas import ORDER_STATUSES, RAW_TABLES
from ebbtide.sources.store import data_store
from ebbtide.sources.tables import Tables

WINDOW_START = dt.date(2024, 1, 1)
WINDOW_END = dt.date(2026, 6, 30)


def _frames(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    t = Tables(spark, data_dir)
    return {spec.name: t.read(spec.name) for spec in RAW_TABLES}


def dq_row_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows failing required-field, allowed-value or bound rules, per table, key and rule."""
    return dq.row_contract(_frames(spark, data_dir))


def dq_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, duplicate keys, all-null columns and null-cell share per raw table."""
    return dq.table_profile(_frames(spark, data_dir))


def dq_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null and repeated primary keys per raw table."""
    return dq.primary_keys(_frames(spark, data_dir))


def dq_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event rows whose customer or product matches no parent row."""
    return dq.orphans(_frames(spark, data_dir))


def dq_value_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impossible amounts, quantities, discounts, prices and statuses."""
    f = _frames(spark, data_dir)
    return dq.value_ranges(f["purchases"], f["products"], ORDER_STATUSES)


def dq_date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signups and events outside the 2024-01-01..2026-06-30 data window."""
    return dq.date_bounds(_frames(spark, data_dir), WINDOW_START, WINDOW_END)


def dq_before_signup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, interactions and tickets dated before their customer's signup."""
    return dq.before_signup(_frames(spark, data_dir))


def dq_missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls per column, all-null flags and required customer fields."""
    return dq.missingness(_frames(spark, data_dir))


def status_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of orders per status value as recorded."""
    return dq.status_mix(_frames(spark, data_dir)["purchases"])


def clean_tables(spark: SparkSession, data_dir: str, first_day: dt.date = WINDOW_START, last_day: dt.date = WINDOW_END) -> DataFrame:
    """Write clean copies of the five raw tables, and every refused row with its reason; returns rows per table and outcome.

    The copies lie below ``clean`` in the data folder's store, refused rows below ``refused`` with ``outcome`` and ``copies``.
    """
    frames, store, counts = _frames(spark, data_dir), data_store(spark, data_dir), []
    for spec in RAW_TABLES:
        rows = materialize(judge_rows(frames, spec, first_day, last_day))
        rows.where("outcome = 'clean'").drop("outcome", "copies").write.mode("overwrite").parquet(store.path(f"clean/{spec.name}"))
        rows.where("outcome <> 'clean'").write.mode("overwrite").parquet(store.path(f"refused/{spec.name}"))
        counts.append(rows.groupBy("outcome").agg(F.sum("copies").alias("rows")).select(F.lit(spec.name).alias("table_name"), "outcome", "rows"))
    return reduce(DataFrame.unionByName, counts)
