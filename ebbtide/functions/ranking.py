"""Distributed ranking, rank buckets and exact quantiles.

An unpartitioned window puts every row into one task, and ``percentile``
holds a whole group's values in one aggregation buffer. Both break down when a
table has billions of rows. The helpers here rank with a range shuffle instead:
rows are range-partitioned on the sort key (ties split across partitions by the
remaining key columns), numbered inside each partition, materialised once with
``checkpoint()`` so the numbering cannot move on recomputation, and offset by the
row counts of the earlier partitions. Only per-partition counts reach a window.

Without a configured checkpoint folder the numbering is not materialised; the
numbered rows are then used only within one query, where the range exchange is
planned once and reused by both of its consumers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbtide.session import configured_checkpoint_dir, materialize


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ordered_positions(df: DataFrame, order_by: Sequence[Column | str],
                      group_by: Sequence[str] = (), name: str = "position",
                      num_partitions: int | None = None) -> DataFrame:
    """Add the 1-based position of each row within its group under ``order_by``.

    ``order_by`` should end with a unique key so that positions are reproducible.
    A hot group is spread over several range partitions, so no task holds more
    than about 1/num_partitions of the rows.
    """
    sort_cols = [F.col(g) for g in group_by] + [_col(c) for c in order_by]
    pid = F.spark_partition_id()
    # Without an explicit count, adaptive execution may merge small neighbouring ranges.
    ranged = (df.repartitionByRange(num_partitions, *sort_cols) if num_partitions
              else df.repartitionByRange(*sort_cols))
    tagged = (
        ranged
        .sortWithinPartitions(*sort_cols)
        .select("*", pid.alias("_pid"),
                (F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33)).alias("_idx"))
    )
    if configured_checkpoint_dir(df.sparkSession):
        tagged = tagged.checkpoint(eager=True)
    if not group_by:
        counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
        before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
        offsets = counts.select("_pid", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_before"))
        # One row per range partition: bounded by num_partitions.
        out = tagged.join(F.broadcast(offsets), "_pid")
        return out.withColumn(name, F.col("_before") + F.col("_idx") + 1).drop("_pid", "_idx", "_before")

    pieces = tagged.groupBy("_pid", *group_by).agg(
        F.min("_idx").alias("_first"), F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy(*group_by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.select("_pid", *[F.col(g).alias(f"_g_{g}") for g in group_by], "_first",
                           F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_before"))
    cond = tagged["_pid"] == pieces["_pid"]
    for g in group_by:
        cond = cond & tagged[g].eqNullSafe(pieces[f"_g_{g}"])
    out = tagged.join(pieces, cond).select(
        *[tagged[c] for c in tagged.columns if c not in ("_pid", "_idx")],
        (tagged["_idx"] - pieces["_first"] + pieces["_before"] + 1).alias(name))
    return out


def rank_bucket(position: Column, n: Column, buckets: int) -> Column:
    """Quantile bucket 1..buckets of a 1-based position among n ranked rows.

    ``max(1, ceil((p − 1)·q / (n − 1)))`` and 1 when n = 1; seven rows fall in
    quintiles 1, 1, 2, 3, 4, 5, 5.
    """
    p = position.cast("long")
    nn = n.cast("long")
    raw = F.ceil(((p - 1) * buckets).cast("double") / (nn - 1).cast("double")).cast("int")
    return F.when(nn <= 1, F.lit(1)).otherwise(F.greatest(F.lit(1), raw))


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float],
                    group_by: Sequence[str] = (), num_partitions: int | None = None) -> DataFrame:
    """Quantiles by linear interpolation between order statistics (position p·(n − 1)).

    Nulls are skipped. Returns one row per group and probability:
    ``group..., prob, quantile``. Groups without values are absent.

    Rows are counted per value before anything is sorted, so equal values are one row however many there are. The values
    are range-partitioned; totals per range show which ranges hold the wanted positions, and only those are looked into.
    """
    group = F.struct(*group_by) if group_by else F.lit(True)
    counts = (df.select(group.alias("_g"), F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
              .groupBy("_g", "_v").agg(F.count("*").alias("_rows")))
    ranged = counts.repartitionByRange(num_partitions, "_g", "_v") if num_partitions else counts.repartitionByRange("_g", "_v")
    ranged = materialize(ranged.withColumn("_range", F.spark_partition_id()))

    in_group = Window.partitionBy("_g")
    before = in_group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranged.groupBy("_g", "_range").agg(F.sum("_rows").alias("_held")).select(
        "_g", "_range", "_held", F.coalesce(F.sum("_held").over(before), F.lit(0)).alias("_before"), F.sum("_held").over(in_group).alias("_n"))
    at = F.col("prob") * (F.col("_n") - 1).cast("double")
    wanted = (ranges.withColumn("prob", F.explode(F.array(*[F.lit(float(p)) for p in probs])))
              .select("_g", "_range", "_held", "_before", "prob", (at - F.floor(at)).alias("_part"),
                      F.posexplode(F.array(F.floor(at) + 1, F.ceil(at) + 1)).alias("_upper", "_position"))
              .where("_position > _before and _position <= _before + _held"))

    running = Window.partitionBy("_g", "_range").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    looked_into = (ranged.join(wanted.select("_g", "_range").distinct(), ["_g", "_range"], "left_semi")
                   .withColumn("_reach", F.sum("_rows").over(running)))
    found = looked_into.join(wanted, ["_g", "_range"]).where(
        "_position <= _before + _reach and _position > _before + _reach - _rows")
    pick = lambda upper: F.max(F.when(F.col("_upper") == upper, F.col("_v")))
    both = found.groupBy("_g", "prob").agg(pick(0).alias("_low"), pick(1).alias("_high"), F.first("_part").alias("_part"))
    return both.select(*[F.col("_g")[g].alias(g) for g in group_by], "prob",
                       (F.col("_low") + F.col("_part") * (F.col("_high") - F.col("_low"))).alias("quantile"))
