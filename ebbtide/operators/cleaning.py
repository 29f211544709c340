"""Clean rows apart from refused ones, each with the first reason that applies."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ebbtide.functions.text import trimmed
from ebbtide.operators.quality import BOUNDS
from ebbtide.sources.schemas import ALLOWED_VALUES, CUSTOMERS, PRODUCTS, RAW_TABLES, TableSpec

ID_COLUMNS = {spec.key for spec in RAW_TABLES}
PARENTS = (CUSTOMERS, PRODUCTS)


def normalised(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Trimmed text, upper-case ids, lower-case listed values; blanks and NaN are null."""
    def column(field: T.StructField) -> Column:
        c = F.col(field.name)
        if isinstance(field.dataType, T.StringType):
            c = trimmed(c)
            if field.name in ID_COLUMNS:
                c = F.upper(c)
            elif (spec.name, field.name) in ALLOWED_VALUES:
                c = F.lower(c)
        elif isinstance(field.dataType, T.DoubleType):
            c = F.when(~F.isnan(c), c)
        return c.alias(field.name)

    return df.select(*[column(f) for f in spec.schema.fields])


def _any(checks: list[Column]) -> Column:
    """True when at least one check is true; a null check is not."""
    return F.exists(F.array(F.lit(False), *[F.coalesce(c, F.lit(False)) for c in checks]), lambda failed: failed)


def judge_rows(frames: Mapping[str, DataFrame], spec: TableSpec, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """The normalised rows of one table with ``outcome`` and ``copies``, how many rows of the table each stands for.

    Of equal rows one is judged and the others are 'repeat'. Outcomes in order: 'missing', 'not_allowed', 'out_of_range' (also
    days outside the window), 'orphan' (its customer or product is in no row of the parent table), 'conflict' (another row
    that passed so far has the same key), 'clean'.
    """
    fields = spec.schema.fields
    names = [f.name for f in fields]
    rows = normalised(frames[spec.name], spec).groupBy(*names).agg(F.count("*").alias("copies"))
    for parent in PARENTS:
        if parent.key in names and parent is not spec:
            known = normalised(frames[parent.name], parent).select(parent.key).where(F.col(parent.key).isNotNull()).distinct()
            rows = rows.join(known.withColumn(f"_{parent.key}", F.lit(True)), parent.key, "left")
        else:
            rows = rows.withColumn(f"_{parent.key}", F.lit(True))
    times = [F.to_date(f.name) for f in fields if isinstance(f.dataType, (T.DateType, T.TimestampNTZType))]
    outside = [~BOUNDS[spec.name, n](F.col(n)) for n in names if (spec.name, n) in BOUNDS] + [~t.between(F.lit(first_day), F.lit(last_day)) for t in times]
    unlisted = [~F.col(n).isin(*ALLOWED_VALUES[spec.name, n]) for n in names if (spec.name, n) in ALLOWED_VALUES]
    refused = (F.when(_any([F.col(n).isNull() for n in names]), "missing").when(_any(unlisted), "not_allowed").when(_any(outside), "out_of_range")
               .when(_any([F.col(f"_{parent.key}").isNull() for parent in PARENTS]), "orphan"))
    rows = rows.withColumn("outcome", refused)
    passed = F.count_if(F.col("outcome").isNull()).over(Window.partitionBy(spec.key))
    rows = rows.withColumn("outcome", F.coalesce("outcome", F.when(passed > 1, "conflict").otherwise("clean")))
    both = F.array(F.struct("outcome", F.lit(1).cast("long").alias("copies")), F.struct(F.lit("repeat").alias("outcome"), (F.col("copies") - 1).alias("copies")))
    return rows.select(*names, F.inline(both)).where("copies > 0")
