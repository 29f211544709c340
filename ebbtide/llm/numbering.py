"""Gapless numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def numbered(df: DataFrame, keys: list[str], order: str, name: str = "rank") -> DataFrame:
    """Add ``name``, gapless from 0 within each group of ``keys``; ``order`` must differ between rows.

    Rows of a group are dealt into as many slices as the session has shuffle partitions, numbered there, and moved up
    by the size of the slices before, so that no task holds a whole group.
    """
    slices = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cut = df.withColumn("_slice", F.pmod(F.xxhash64(order), F.lit(slices)))
    sizes = cut.groupBy(*keys, "_slice").agg(F.count("*").alias("_n"))
    before = sizes.select(*keys, "_slice", (F.sum("_n").over(Window.partitionBy(*keys).orderBy("_slice")) - F.col("_n")).alias("_before"))
    ranked = cut.withColumn("_at", F.row_number().over(Window.partitionBy(*keys, "_slice").orderBy(order)) - 1)
    return (ranked.join(before, [*keys, "_slice"]).withColumn(name, (F.col("_before") + F.col("_at")).cast("long"))
            .drop("_slice", "_before", "_at"))
