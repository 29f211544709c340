"""Base-table loading, sample export and stream ingestion jobs.

Jobs that write use the folder of ``ebbtide.session.store_dir``: the
``spark.ebbtide.store.dir`` setting, or a new folder for the run inside the
shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.sources import store as st
from ebbtide.sources.schemas import STREAM_MESSAGES, TOPIC_TABLES
from ebbtide.sources.tables import Tables
from ebbtide.streaming.ingest import Ingestor


def raw_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the five raw tables unchanged as base tables (event tables by month); clear stored results."""
    return st.load_raw_tables(Tables(spark, data_dir), st.data_store(spark, data_dir))


def seed_if_empty(spark: SparkSession, data_dir: str, base_dir: str | None = None) -> DataFrame:
    """Load the raw tables only when the store holds no customers yet (by default a store of its own)."""
    store = st.BaseStore(spark, base_dir) if base_dir else st.data_store(spark, data_dir, "seeded")
    return st.seed_if_empty(Tables(spark, data_dir), store)


def consistent_sample(spark: SparkSession, data_dir: str, customers: int = 200) -> DataFrame:
    """CSV export of the first customers, all products and only those customers' events."""
    out = st.data_store(spark, data_dir).path("sample")
    return st.consistent_sample(Tables(spark, data_dir), out, customers)


def ingest_arrived(spark: SparkSession, data_dir: str) -> Ingestor:
    """Ingest the messages that arrived since the last call into the data folder's store."""
    store = st.data_store(spark, data_dir)
    st.seed_if_empty(Tables(spark, data_dir), store)
    ingestor = Ingestor(spark, store, f"{data_dir.rstrip('/')}/{STREAM_MESSAGES.name}*.parquet")
    ingestor.run()
    return ingestor


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert each new streamed event once into the stored event tables; one row per inserted event."""
    store = ingest_arrived(spark, data_dir).store
    raw = Tables(spark, data_dir)
    out = None
    for topic, spec in TOPIC_TABLES.items():
        ids = raw.read(spec.name).select(spec.key).distinct()
        added = store.read(spec.name).join(ids, spec.key, "left_anti").select(
            F.lit(topic).alias("topic"), F.col(spec.key).alias("event_id"), "customer_id",
            F.col(spec.time_column).alias("event_time"))
        out = added if out is None else out.unionByName(added)
    return out


def stream_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream messages refused by ingestion, with the reason."""
    return ingest_arrived(spark, data_dir).quarantine()
