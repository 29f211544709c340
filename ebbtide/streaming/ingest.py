"""Insert-once ingestion of the event topics with Structured Streaming.

Each topic is its own streaming query with its own checkpoint; the topics run side by side. A micro-batch is handled in
``foreachBatch``:

1. decode the JSON value against the topic's table schema; a message is malformed when the value is null, not one JSON
   object, or any column is missing, null or of the wrong type (text must be a JSON string, numbers JSON numbers, times
   ISO-8601 text that parses);
2. refuse events of customers that are not stored (exact match);
3. keep the earliest message per event id (timestamp, partition, offset) whose id is absent from the stored table;
4. write these events to the batch's log, and append the log to the stored table.

Refused messages go to a quarantine table with their reason. A batch that is run again finds its log and appends only what
is still missing from the table, so a stop at any point, a replay or a fresh checkpoint adds nothing twice. The logs hold
every inserted event once, for streams that follow (see ``activity``). No streaming state is kept here, so late events are
inserted like any other, and the first write of an id wins.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ebbtide.sources.schemas import STREAM_MESSAGES, TOPIC_TABLES, TableSpec
from ebbtide.sources.store import BaseStore

QUARANTINE_SCHEMA = "topic string, partition int, offset bigint, reason string"


@dataclass(frozen=True)
class TopicSpec:
    topic: str
    table: TableSpec

    @property
    def key(self) -> str:
        return self.table.key

    @property
    def time_column(self) -> str:
        return self.table.time_column


_ISO_TIME = r"^\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?)?$"
_JSON_TYPES = {"string": "STRING", "timestamp_ntz": "STRING", "int": "BIGINT", "bigint": "BIGINT", "double": "(BIGINT|DOUBLE|DECIMAL.*)"}


def _field(event: Column, name: str, kind: str) -> Column:
    """A column of a JSON object, null where it is missing or not of the JSON type that ``kind`` needs."""
    path = f"$.{name}"
    typed = F.schema_of_variant(F.try_variant_get(event, path, "variant")).rlike(f"^{_JSON_TYPES[kind]}$")
    if kind == "timestamp_ntz":
        text = F.try_variant_get(event, path, "string")
        return F.when(typed & text.rlike(_ISO_TIME), text.try_cast(kind))
    return F.when(typed, F.try_variant_get(event, path, kind))


def decode(messages: DataFrame, topic: TopicSpec) -> DataFrame:
    """Messages of one topic with the decoded columns, and ``_ok`` where all of them are well formed."""
    # In brackets, text behind the object makes the whole value invalid.
    parsed = messages.where(F.col("topic") == topic.topic).withColumn("_all", F.try_parse_json(F.concat(F.lit("["), "value", F.lit("]"))))
    single = F.try_variant_get("_all", "$[1]", "variant").isNull()
    event = parsed.withColumn("_event", F.when(single, F.try_variant_get("_all", "$[0]", "variant")))
    fields = [_field(F.col("_event"), f.name, f.dataType.simpleString()).alias(f.name) for f in topic.table.schema.fields]
    names = [f.name for f in topic.table.schema.fields]
    rows = event.select("topic", "partition", "offset", "timestamp", *fields)
    return rows.withColumn("_ok", F.forall(F.array(*[F.col(n).isNotNull() for n in names]), lambda present: present))


def classify(decoded: DataFrame, customers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted events with message coordinates, refused messages with a reason)."""
    known = customers.select("customer_id").where(F.col("customer_id").isNotNull()).distinct() \
        .withColumn("_known", F.lit(True))
    tagged = decoded.join(known, "customer_id", "left")
    reason = (F.when(~F.col("_ok"), F.lit("malformed"))
              .when(F.col("_known").isNull(), F.lit("unknown_customer")))
    tagged = tagged.withColumn("reason", reason)
    refused = tagged.where(F.col("reason").isNotNull()).select("topic", "partition", "offset", "reason")
    accepted = tagged.where(F.col("reason").isNull()).drop("_ok", "_known", "reason")
    return accepted, refused


def first_per_id(accepted: DataFrame, topic: TopicSpec) -> DataFrame:
    """The earliest message per event id by (timestamp, partition, offset)."""
    w = Window.partitionBy(topic.key).orderBy("timestamp", "partition", "offset")
    return accepted.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def new_events(events: DataFrame, topic: TopicSpec, stored: DataFrame) -> DataFrame:
    ids = stored.select(topic.key).where(F.col(topic.key).isNotNull()).distinct()
    return events.join(ids, topic.key, "left_anti").select(*[f.name for f in topic.table.schema.fields])


def file_messages(spark: SparkSession, path_glob: str) -> DataFrame:
    """Messages landed as Parquet files with the broker's columns (offline or replay source)."""
    return spark.readStream.schema(STREAM_MESSAGES.schema).parquet(path_glob)


def kafka_messages(spark: SparkSession, bootstrap_servers: str, topics: list[str],
                   starting_offsets: str = "earliest") -> DataFrame:
    """Messages read from Kafka, shaped like ``file_messages`` (needs the Spark Kafka connector)."""
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
           .option("subscribe", ",".join(topics)).option("startingOffsets", starting_offsets).load())
    return raw.select("topic", "partition", "offset", F.col("timestamp").cast("timestamp_ntz").alias("timestamp"),
                      F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))


class Ingestor:
    """Runs the per-topic streaming queries against a base-table store.

    ``messages`` is a path glob of landed Parquet files or a function returning a
    streaming DataFrame with the broker's columns (for example ``kafka_messages``).
    """

    def __init__(self, spark: SparkSession, store: BaseStore, messages, checkpoint_root: str | None = None):
        self.spark = spark
        self.store = store
        self.messages = messages
        self.load = store.load_id()
        self.checkpoint_root = (checkpoint_root or store.path(f"checkpoints-{self.load}")).rstrip("/")
        self._tag = hashlib.sha1(self.checkpoint_root.encode()).hexdigest()[:10]

    def _stream(self) -> DataFrame:
        if isinstance(self.messages, str):
            return file_messages(self.spark, self.messages)
        return self.messages()

    def _log(self, topic: str) -> str:
        return f"inserted-{self.load}/{topic}"

    def _batch_writer(self, topic: TopicSpec):
        def write(batch: DataFrame, epoch_id: int) -> None:
            decoded = decode(batch, topic).persist(StorageLevel.MEMORY_AND_DISK)

            def insertable() -> DataFrame:
                accepted, refused = classify(decoded, self.store.read("customers"))
                self._quarantine(topic, refused)
                return new_events(first_per_id(accepted, topic), topic, self.store.read(topic.table.name))

            logged = self.store.once(f"{self._log(topic.topic)}/{self._tag}-{epoch_id}", insertable)
            self.store.append(topic.table, new_events(logged, topic, self.store.read(topic.table.name)))
            decoded.unpersist()
        return write

    def _quarantine(self, topic: TopicSpec, refused: DataFrame) -> None:
        """Append refused messages not already recorded (a replayed batch adds nothing)."""
        known = self.quarantine().select("topic", "partition", "offset")
        fresh = refused.join(known, ["topic", "partition", "offset"], "left_anti")
        fresh.write.mode("append").parquet(self.store.path(f"quarantine-{self.load}/{topic.topic}"))

    def run(self, topics: dict[str, TableSpec] = TOPIC_TABLES) -> None:
        """Process everything available on all topics at the same time, then stop (resumable)."""
        queries = []
        for name, table in topics.items():
            self.store.once(f"{self._log(name)}/start", lambda: self.spark.createDataFrame([], table.schema))
            queries.append(self._stream().where(F.col("topic") == name).writeStream
                           .foreachBatch(self._batch_writer(TopicSpec(name, table)))
                           .option("checkpointLocation", f"{self.checkpoint_root}/{name}")
                           .trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()

    def inserted(self, topic: str, table: TableSpec) -> DataFrame:
        """A stream of the events that were inserted into a topic's table, each once."""
        return (self.spark.readStream.schema(table.schema).option("recursiveFileLookup", True)
                .parquet(self.store.path(self._log(topic))))

    def quarantine(self) -> DataFrame:
        """All refused messages with their reason."""
        try:
            return (self.spark.read.schema(QUARANTINE_SCHEMA).option("recursiveFileLookup", True)
                    .parquet(self.store.path(f"quarantine-{self.load}")))
        except AnalysisException:
            return self.spark.createDataFrame([], QUARANTINE_SCHEMA)
