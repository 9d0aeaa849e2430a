"""Lookups and scans of the stored tables.

Device lookups take the device id as a literal so the predicate reaches the
Parquet scan (row-group statistics, and partition pruning when the table is
partitioned by device bucket). Ordered lookups rank through time slices, since
the looked-up device may well be the one holding most rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motionkit.config import DEFAULT_PARAMS, Params
from motionkit.functions.ordering import order_in_groups
from motionkit.schemas import FEATURE_COLUMNS, FEATURE_TABLE_COLUMNS, SAMPLE_COLUMNS


def busiest_device(table: DataFrame) -> int | None:
    """The imei with the most rows (ties to the smallest), or None for an empty table.

    A partial aggregate per device followed by a top-1: only one row reaches the driver.
    """
    row = (table.groupBy("imei").count().orderBy(F.desc("count"), F.asc("imei")).limit(1).first())
    return None if row is None else int(row["imei"])


def busiest_activity(samples: DataFrame, imei: int) -> int | None:
    """The activity with the most rows of one device (ties to the lowest)."""
    row = (samples.where(F.col("imei") == F.lit(imei)).groupBy("activity").count()
           .orderBy(F.desc("count"), F.asc("activity")).limit(1).first())
    return None if row is None else int(row["activity"])


def scan_samples(samples: DataFrame) -> DataFrame:
    """Every stored sample with the columns windowing needs: imei, activity, timestamp, x, y, z."""
    return samples.select("imei", "activity", "timestamp", "x", "y", "z")


def scan_training_features(features: DataFrame) -> DataFrame:
    """The label and the 11 features of every stored window."""
    return features.select("activity", *FEATURE_COLUMNS)


def samples_by_device(samples: DataFrame, imei: int) -> DataFrame:
    """All stored samples of one device, columns by name."""
    return samples.where(F.col("imei") == F.lit(imei).cast("long")).select(*SAMPLE_COLUMNS)


def features_by_device(features: DataFrame, imei: int) -> DataFrame:
    """All stored feature rows of one device, columns by name."""
    return features.where(F.col("imei") == F.lit(imei).cast("long")).select(*FEATURE_TABLE_COLUMNS)


def samples_in_range(samples: DataFrame, imei: int, lo: int, hi: int) -> DataFrame:
    """One device's samples with lo <= timestamp < hi (half-open)."""
    cond = (F.col("imei") == F.lit(imei).cast("long")) & (F.col("timestamp") >= F.lit(lo)) & (
        F.col("timestamp") < F.lit(hi))
    return samples.where(cond).select(*SAMPLE_COLUMNS)


def time_ordered_samples(samples: DataFrame, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """Every sample numbered by time within its device (all activities): imei, timestamp, seq."""
    ranked = order_in_groups(samples.select("imei", "timestamp"), ["imei"], "timestamp", params.order_bucket_ms,
                             rank=True)
    return ranked.select("imei", "timestamp", "seq")


def activity_timestamps(samples: DataFrame, imei: int, activity: int, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """Timestamps of one device's samples of one activity, with their 1-based rank: timestamp, seq."""
    picked = samples.where((F.col("imei") == F.lit(imei).cast("long")) & (F.col("activity") == F.lit(activity)))
    ranked = order_in_groups(picked.select("imei", "timestamp"), ["imei"], "timestamp", params.order_bucket_ms,
                             rank=True)
    return ranked.select("timestamp", "seq")


def distinct_devices_activities(samples: DataFrame) -> DataFrame:
    """Distinct devices (kind 'imei') and distinct activity values (kind 'activity'): kind, value."""
    devices = samples.select(F.lit("imei").alias("kind"), F.col("imei").cast("long").alias("value")).distinct()
    activities = samples.select(F.lit("activity").alias("kind"), F.col("activity").cast("long").alias("value")).distinct()
    return devices.unionByName(activities)
