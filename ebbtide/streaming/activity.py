"""Running totals per customer over the events that ingestion inserts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.sources.schemas import TOPIC_TABLES
from ebbtide.streaming.ingest import Ingestor

TOTALS = ("customer_id string, events bigint, orders bigint, cancellation_requests bigint, first_event timestamp_ntz, "
          "last_event timestamp_ntz, epoch bigint")


class CustomerActivity:
    """Counts each customer's inserted events with a stateful streaming query.

    The state, one row per customer, and the files already counted are committed together in the checkpoint, and each batch
    writes new totals, not increments. So a stop or a batch that is run again counts no event twice.
    """

    def __init__(self, ingestor: Ingestor):
        self.ingestor = ingestor
        self.store = ingestor.store
        self.name = f"activity-{ingestor.load}"

    def run(self) -> None:
        """Count everything inserted since the last call, then stop."""
        streams = []
        for topic, table in TOPIC_TABLES.items():
            cancels = F.col("category") == "cancellation_request" if topic == "support-tickets" else F.lit(False)
            streams.append(self.ingestor.inserted(topic, table).select(
                "customer_id", F.lit(topic == "orders").alias("is_order"), cancels.alias("cancels"), F.col(table.time_column).alias("at")))
        totals = reduce(DataFrame.union, streams).groupBy("customer_id").agg(
            F.count("*").alias("events"), F.count_if("is_order").alias("orders"), F.count_if("cancels").alias("cancellation_requests"),
            F.min("at").alias("first_event"), F.max("at").alias("last_event"))

        def write(changed: DataFrame, epoch_id: int) -> None:
            changed.withColumn("epoch", F.lit(epoch_id).cast("long")).write.mode("overwrite").parquet(self.store.path(f"{self.name}/{epoch_id}"))

        (totals.writeStream.outputMode("update").foreachBatch(write).trigger(availableNow=True)
         .option("checkpointLocation", self.store.path(f"{self.name}-checkpoint")).start().awaitTermination())

    def totals(self) -> DataFrame:
        """The newest totals of each customer with an event."""
        rows = self.store.spark.read.schema(TOTALS).option("recursiveFileLookup", True).parquet(self.store.path(self.name))
        newest = rows.groupBy("customer_id").agg(F.max_by(F.struct(*[c for c in rows.columns if c != "customer_id"]), "epoch").alias("newest"))
        return newest.select("customer_id", "newest.*").drop("epoch")
