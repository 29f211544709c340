"""Data-quality reports over the raw tables.

Every check returns a table of counts rather than raising, and covers every
row. Foreign-key and before-signup checks aggregate the child table by key
first, so a customer owning a large share of events adds one row (per day) to
the join, not all of its events.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.operators.features import customer_profile
from ebbtide.sources.schemas import ALLOWED_VALUES, RAW_TABLES, TableSpec

# Bounds checked per column: (table, column) -> predicate that a valid value satisfies.
BOUNDS = {
    ("products", "price"): lambda c: c > 0,
    ("purchases", "quantity"): lambda c: c > 0,
    ("purchases", "amount"): lambda c: c >= 0,
    ("purchases", "discount"): lambda c: (c >= 0) & (c <= 1),
}

REQUIRED_CUSTOMER_FIELDS = ("signup_date", "country", "acquisition_channel", "plan")


def _union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def row_contract(frames: Mapping[str, DataFrame],
                 allowed: Mapping[tuple[str, str], Sequence[str]] = ALLOWED_VALUES,
                 specs: Sequence[TableSpec] = RAW_TABLES) -> DataFrame:
    """Failed rules per table, row key and rule ('column:missing|not_allowed|out_of_range')."""
    outs = []
    for spec in specs:
        df = frames[spec.name]
        checks: list[Column] = []
        for field in spec.schema.fields:
            c = F.col(field.name)
            checks.append(F.when(c.isNull(), F.lit(f"{field.name}:missing")))
            values = allowed.get((spec.name, field.name))
            if values is not None:
                checks.append(F.when(c.isNotNull() & ~c.isin(*values), F.lit(f"{field.name}:not_allowed")))
            bound = BOUNDS.get((spec.name, field.name))
            if bound is not None:
                checks.append(F.when(c.isNotNull() & ~bound(c), F.lit(f"{field.name}:out_of_range")))
        failed = df.select(F.col(spec.key).cast("string").alias("row_key"),
                           F.explode(F.array_compact(F.array(*checks))).alias("rule"))
        outs.append(failed.groupBy("row_key", "rule").agg(F.count(F.lit(1)).alias("failures"))
                    .select(F.lit(spec.name).alias("table_name"), "row_key", "rule", "failures"))
    return _union_all(outs)


def table_profile(frames: Mapping[str, DataFrame], specs: Sequence[TableSpec] = RAW_TABLES) -> DataFrame:
    outs = []
    for spec in specs:
        df = frames[spec.name]
        cols = [f.name for f in spec.schema.fields]
        agg = df.agg(F.count(F.lit(1)).alias("rows"),
                     F.count_distinct(F.col(spec.key)).alias("_keys"),
                     *[F.count(F.col(c)).alias(f"_nn_{c}") for c in cols])
        null_cells = sum((F.col("rows") - F.col(f"_nn_{c}") for c in cols), F.lit(0))
        any_all_null = F.greatest(*[F.col(f"_nn_{c}") == 0 for c in cols])
        pct = F.when(F.col("rows") > 0, F.bround(null_cells * 100.0 / (F.col("rows") * len(cols)), 3)) \
            .otherwise(F.lit(0.0))
        outs.append(agg.select(F.lit(spec.name).alias("table_name"), F.col("rows").cast("long"),
                               (F.col("rows") - F.col("_keys")).cast("long").alias("duplicate_keys"),
                               any_all_null.alias("any_all_null_column"), pct.alias("null_cell_pct")))
    return _union_all(outs)


def primary_keys(frames: Mapping[str, DataFrame], specs: Sequence[TableSpec] = RAW_TABLES) -> DataFrame:
    outs = []
    for spec in specs:
        df = frames[spec.name]
        per_key = df.groupBy(spec.key).agg(F.count(F.lit(1)).alias("_n"))
        k = F.col(spec.key)
        agg = per_key.agg(
            F.coalesce(F.sum(F.when(k.isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("null_keys"),
            F.count_if(k.isNotNull() & (F.col("_n") > 1)).cast("long").alias("repeated_keys"),
            F.coalesce(F.sum(F.when(k.isNotNull() & (F.col("_n") > 1), F.col("_n"))), F.lit(0))
            .cast("long").alias("rows_in_repeats"))
        outs.append(agg.select(F.lit(spec.name).alias("table_name"), F.lit(spec.key).alias("key_column"),
                               "null_keys", "repeated_keys", "rows_in_repeats",
                               ((F.col("null_keys") == 0) & (F.col("repeated_keys") == 0)).alias("passed")))
    return _union_all(outs)


FOREIGN_KEYS = (
    ("purchases", "customer_id", "customers", "customer_id"),
    ("interactions", "customer_id", "customers", "customer_id"),
    ("support_tickets", "customer_id", "customers", "customer_id"),
    ("purchases", "product_id", "products", "product_id"),
)


def orphans(frames: Mapping[str, DataFrame], relations=FOREIGN_KEYS) -> DataFrame:
    outs = []
    for child, fk, parent, pk in relations:
        per_key = frames[child].groupBy(F.col(fk).alias("_fk")).agg(F.count(F.lit(1)).alias("_n"))
        parents = (frames[parent].select(F.col(pk).alias("_fk")).where(F.col("_fk").isNotNull()).distinct()
                   .withColumn("_known", F.lit(True)))
        tagged = per_key.join(parents, "_fk", "left")
        orphan = F.col("_fk").isNotNull() & F.col("_known").isNull()
        outs.append(tagged.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
            F.coalesce(F.sum(F.when(F.col("_fk").isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("null_rows"),
            F.coalesce(F.sum(F.when(orphan, F.col("_n"))), F.lit(0)).cast("long").alias("orphan_rows"),
            F.count_if(orphan).cast("long").alias("orphan_keys"))
            .select(F.lit(f"{child}.{fk}").alias("relation"), "rows", "null_rows", "orphan_rows", "orphan_keys"))
    return _union_all(outs)


def value_ranges(purchases: DataFrame, products: DataFrame, statuses: Sequence[str]) -> DataFrame:
    """One pass over both tables (a union feeding one aggregate)."""
    none = F.lit(None)
    rows = purchases.select(F.col("amount"), F.col("quantity"), F.col("discount"), F.col("status"),
                            none.cast("double").alias("price")).unionByName(
        products.select(none.cast("double").alias("amount"), none.cast("int").alias("quantity"),
                        none.cast("double").alias("discount"), none.cast("string").alias("status"), F.col("price")))
    return rows.agg(
        F.count_if(F.col("amount") < 0).cast("long").alias("bad_amount"),
        F.count_if(F.col("quantity") <= 0).cast("long").alias("bad_quantity"),
        F.count_if((F.col("discount") < 0) | (F.col("discount") > 1)).cast("long").alias("bad_discount"),
        F.count_if(F.col("price") <= 0).cast("long").alias("bad_price"),
        F.count_if(F.col("status").isNotNull() & ~F.col("status").isin(*statuses)).cast("long").alias("bad_status"))


def date_bounds(frames: Mapping[str, DataFrame], start: dt.date, end: dt.date) -> DataFrame:
    """Rows outside [start, end] (dates) or [start 00:00, end + 1 day 00:00) (times)."""
    lo = F.lit(dt.datetime(start.year, start.month, start.day).isoformat(sep=" ")).cast("timestamp_ntz")
    after = end + dt.timedelta(days=1)
    hi = F.lit(dt.datetime(after.year, after.month, after.day).isoformat(sep=" ")).cast("timestamp_ntz")
    checked = [("customers", "signup_date"), ("purchases", "order_date"),
               ("interactions", "event_time"), ("support_tickets", "created_at")]
    outs = []
    for table, column in checked:
        t = F.col(column).cast("timestamp_ntz")
        outs.append(frames[table].agg(
            F.count_if(t.isNotNull() & ((t < lo) | (t >= hi))).cast("long").alias("rows_outside"),
            F.min(t).alias("earliest"), F.max(t).alias("latest"))
            .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                    "rows_outside", "earliest", "latest"))
    return _union_all(outs)


EVENT_TIMES = (("purchases", "order_date"), ("interactions", "event_time"), ("support_tickets", "created_at"))


def before_signup(frames: Mapping[str, DataFrame]) -> DataFrame:
    """Events dated before their customer's signup (midnight of the earliest signup date)."""
    signup = (customer_profile(frames["customers"]).where(F.col("signup_date").isNotNull())
              .select("customer_id", "signup_date"))
    outs = []
    for table, column in EVENT_TIMES:
        # A time is before midnight of day D exactly when its date is before D.
        per_day = (frames[table].where(F.col("customer_id").isNotNull() & F.col(column).isNotNull())
                   .groupBy("customer_id", F.to_date(column).alias("_day"))
                   .agg(F.count(F.lit(1)).alias("_n")))
        early = per_day.join(signup, "customer_id").where(F.col("_day") < F.col("signup_date"))
        outs.append(early.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows_before_signup"),
                              F.count_distinct("customer_id").cast("long").alias("customers_affected"))
                    .select(F.lit(table).alias("table_name"), "rows_before_signup", "customers_affected"))
    return _union_all(outs)


def missingness(frames: Mapping[str, DataFrame], specs: Sequence[TableSpec] = RAW_TABLES) -> DataFrame:
    outs = []
    for spec in specs:
        cols = [f.name for f in spec.schema.fields]
        agg = frames[spec.name].agg(F.count(F.lit(1)).alias("_rows"),
                                    *[F.count(F.col(c)).alias(f"_nn_{c}") for c in cols])
        for c in cols:
            nulls = (F.col("_rows") - F.col(f"_nn_{c}")).cast("long")
            required = spec.name == "customers" and c in REQUIRED_CUSTOMER_FIELDS
            ok = (nulls == 0) if required else F.lit(True)
            outs.append(agg.select(F.lit(spec.name).alias("table_name"), F.lit(c).alias("column_name"),
                                   nulls.alias("null_count"), (F.col(f"_nn_{c}") == 0).alias("all_null"),
                                   ok.alias("required_ok")))
    return _union_all(outs)


def status_mix(purchases: DataFrame) -> DataFrame:
    counts = purchases.groupBy("status").agg(F.count(F.lit(1)).alias("orders"))
    total = purchases.count()
    return counts.select("status", F.col("orders").cast("long"),
                         (F.col("orders") * 100.0 / F.lit(total)).alias("pct"))
