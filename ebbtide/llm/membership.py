"""A cheap first look at whether an id is in a large set, so that few rows are shuffled for the exact answer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of the table that goes to every task: 8 MB, however many ids the set has.
SLOTS = 1 << 26


def with_likely(rows: DataFrame, id_column: str, ids: DataFrame, name: str = "_likely") -> DataFrame:
    """Add ``name``: false where the id is surely not among ``ids`` (one column), true where it may be.

    Every id of the set marks one of ``SLOTS`` bits. The more ids, the more other rows are true as well; none is ever
    wrongly false. A null id is false.
    """
    (source,) = ids.columns
    slot = lambda column: F.pmod(F.xxhash64(F.col(column).cast("long")), F.lit(SLOTS)) + 1
    bits = (ids.where(F.col(source).isNotNull()).select(slot(source).alias("_slot"))
            .groupBy(F.bitmap_bucket_number("_slot").alias("_bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("_slot")).alias("_bits")))
    at = F.bitmap_bit_position(slot(id_column)).cast("int")
    byte = F.conv(F.hex(F.substr("_bits", F.shiftright(at, 3) + 1, F.lit(1))), 16, 10).cast("long")
    found = F.col(id_column).isNotNull() & F.coalesce(F.getbit(byte, at % 8) == 1, F.lit(False))
    return (rows.withColumn("_bucket", F.bitmap_bucket_number(slot(id_column))).join(F.broadcast(bits), "_bucket", "left")
            .withColumn(name, found).drop("_bucket", "_bits"))
