"""Intermediate tables in the shared folder, and the package on the workers."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ebbtide.session import checkpoint_dir, ship_package


def stored(df: DataFrame) -> DataFrame:
    """Write an intermediate result below ``spark.checkpoint.dir`` and read it back, which cuts its lineage.

    The files survive lost executors. They stay until the checkpoint folder is cleared.
    """
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def prepare_workers(spark: SparkSession) -> None:
    """Let Python workers import this package."""
    ship_package(spark)
