"""Versioned model storage: every save is a new version, marked complete afterwards.

A version is saved under ``<location>/<algorithm>/<version>`` and only then
recorded in ``<location>/<algorithm>/_complete`` (a small Parquet table written
by Spark). Readers take the newest recorded version, so a reader never loads a
half-written model, and a later save replaces the earlier one for every reader
that looks afterwards. Versions sort by save time.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from motionkit.ml import classifiers as clf


class ModelStore:
    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")

    def of_device(self, imei: int) -> ModelStore:
        """The store of one device's own models, apart from the shared ones."""
        return ModelStore(self.spark, f"{self.location}/devices/{imei}")

    def _marks(self, algorithm: str) -> str:
        return f"{self.location}/{algorithm}/_complete"

    def save(self, algorithm: str, model) -> str:
        version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        model.write().save(f"{self.location}/{algorithm}/{version}")
        mark = self.spark.range(1, numPartitions=1).select(F.lit(version).alias("version"))
        mark.write.mode("append").parquet(self._marks(algorithm))
        return version

    def latest_version(self, algorithm: str) -> str | None:
        try:
            marks = self.spark.read.schema("version string").parquet(self._marks(algorithm))
        except AnalysisException:
            return None
        row = marks.agg(F.max("version")).first()
        return None if row is None else row[0]

    def load_latest(self, algorithm: str):
        """(version, model) of the newest complete save, or (None, None)."""
        version = self.latest_version(algorithm)
        if version is None:
            return None, None
        return version, clf.load(algorithm, f"{self.location}/{algorithm}/{version}")
