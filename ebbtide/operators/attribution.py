"""Which touchpoint came last before an order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def last_touch(orders: DataFrame, interactions: DataFrame, days: int) -> DataFrame:
    """``orders`` with ``touch``: the customer's latest interaction in the ``days`` days up to the order, else null.

    Equal times go to the largest interaction id. An as-of join in two steps, so that no customer's history has to fit into
    one task, however long it is: interactions of the order's own day are compared by time, those of earlier days through
    the last one of each day.
    """
    touches = interactions.where("customer_id is not null and event_time is not null").select(
        "customer_id", F.unix_date(F.to_date("event_time")).alias("day"), F.col("event_time").alias("at"),
        F.struct("event_time", "interaction_id", "event_type", "channel").alias("touch"))
    placed = orders.select("customer_id", F.unix_date(F.to_date("order_date")).alias("day"), F.col("order_date").alias("at"),
                           F.struct(*orders.columns).alias("row"))
    so_far = Window.partitionBy("customer_id", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    same_day = (placed.unionByName(touches, allowMissingColumns=True).withColumn("same_day", F.max("touch").over(so_far))
                .where("row is not null").select("customer_id", "day", "row", "same_day"))

    # One row for each day on which the customer did anything.
    daily = (touches.select("customer_id", "day", "touch").unionByName(placed.select("customer_id", "day"), allowMissingColumns=True)
             .groupBy("customer_id", "day").agg(F.max("touch").alias("touch")))
    before = Window.partitionBy("customer_id").orderBy("day").rangeBetween(-days, -1)
    earlier = daily.select("customer_id", "day", F.max("touch").over(before).alias("earlier"))
    found = same_day.join(earlier, ["customer_id", "day"], "left").select("row.*", F.coalesce("same_day", "earlier").alias("touch"))
    recent = F.col("touch.event_time") >= F.col("order_date") - F.make_dt_interval(F.lit(days))
    return found.withColumn("touch", F.when(recent, F.col("touch")))
