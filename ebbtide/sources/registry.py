"""Saved models of a store, and which of them score at present."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

_PROMOTIONS = "promoted_at timestamp_ntz, promotion bigint, versions map<string,string>"


class ModelRegistry:
    """Fitted pipelines under one folder. Each version stays as it was saved.

    A promotion is one row that names a version for every model, so readers never see a mix of old and new ones.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def save(self, name: str, pipeline: PipelineModel) -> str:
        """Store a new version of a model and return the version's name."""
        version = f"{name}-{dt.datetime.now(dt.timezone.utc):%Y%m%d%H%M%S}-{uuid.uuid4().hex[:6]}"
        pipeline.write().save(f"{self.root}/{version}")
        return version

    def load(self, version: str) -> PipelineModel:
        return PipelineModel.read().session(self.spark).load(f"{self.root}/{version}")

    def _newest(self) -> tuple[int, dict[str, str]]:
        try:
            rows = self.spark.read.schema(_PROMOTIONS).parquet(f"{self.root}/promotions")
        except AnalysisException:
            return 0, {}
        newest = rows.orderBy(F.desc("promotion"), F.desc("promoted_at")).first()
        return (newest.promotion, dict(newest.versions)) if newest else (0, {})

    def promoted(self) -> dict[str, str]:
        """The version that scores for each model, empty before the first promotion."""
        return self._newest()[1]

    def promote(self, **versions: str) -> None:
        """Let the given versions score from now on; models that aren't named keep theirs."""
        number, current = self._newest()
        row = [(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), number + 1, current | versions)]
        self.spark.createDataFrame(row, _PROMOTIONS).coalesce(1).write.mode("append").parquet(f"{self.root}/promotions")
