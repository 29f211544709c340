"""Reading the raw and stored tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ebbtide.sources.schemas import ALL_TABLES


class Tables:
    """Lazy access to the tables of one folder.

    A table ``name`` is read from ``{root}/{name}{suffix}``: a Parquet file or a
    folder of Parquet files. Reading with the declared schema skips schema
    inference and lets Catalyst prune columns and push filters into the scan.
    """

    def __init__(self, spark: SparkSession, root: str, suffix: str = ".parquet",
                 overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.suffix = suffix
        self._overrides = dict(overrides or {})

    def path(self, name: str) -> str:
        return f"{self.root}/{name}{self.suffix}"

    def read(self, name: str) -> DataFrame:
        if name in self._overrides:
            return self._overrides[name]
        spec = ALL_TABLES.get(name)
        reader = self.spark.read
        if spec is not None:
            reader = reader.schema(spec.schema)
        return reader.parquet(self.path(name))

    def with_tables(self, **frames: DataFrame) -> "Tables":
        """The same folder with some tables replaced by given DataFrames."""
        merged = {**self._overrides, **frames}
        return Tables(self.spark, self.root, self.suffix, merged)

    @property
    def customers(self) -> DataFrame:
        return self.read("customers")

    @property
    def products(self) -> DataFrame:
        return self.read("products")

    @property
    def purchases(self) -> DataFrame:
        return self.read("purchases")

    @property
    def interactions(self) -> DataFrame:
        return self.read("interactions")

    @property
    def support_tickets(self) -> DataFrame:
        return self.read("support_tickets")

    @property
    def stream_messages(self) -> DataFrame:
        return self.read("stream_messages")

    @property
    def predictions(self) -> DataFrame:
        return self.read("predictions")

    @property
    def customer_segments(self) -> DataFrame:
        return self.read("customer_segments")

    @property
    def customer_explanations(self) -> DataFrame:
        return self.read("customer_explanations")

    @property
    def model_runs(self) -> DataFrame:
        return self.read("model_runs")

    @property
    def drift_reports(self) -> DataFrame:
        return self.read("drift_reports")


def from_frames(spark: SparkSession, **frames: DataFrame) -> Tables:
    """Tables backed only by given DataFrames (no folder), for tests and notebooks."""
    return Tables(spark, "", overrides=frames)
