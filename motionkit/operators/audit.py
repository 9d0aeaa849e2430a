"""Audit of the stored feature windows against the stored samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motionkit.config import DEFAULT_PARAMS, Params
from motionkit.operators.sessions import in_buckets
from motionkit.schemas import FEATURE_KEY

FINDING_NO_SAMPLES = "no_samples"          # nothing is stored in the window's time range
FINDING_OTHER_ACTIVITY = "other_activity"  # most samples there carry another label than the window
FINDING_OK = "ok"


def audit_feature_windows(features: DataFrame, samples: DataFrame, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """Each stored feature window with the number and the usual activity of its device's samples in its time range.

    Samples count whatever their activity, in every window that they lie in; of equally frequent
    activities the lowest is named. Windows and samples meet by device and time bucket, so no join
    key covers more than ``window_ms`` of one device. Columns: imei, timestamp_start, timestamp_stop,
    activity, n_samples, sample_activity (null without samples) and finding.
    """
    width = params.window_ms
    windows = in_buckets(features.select(*FEATURE_KEY), "timestamp_start", "timestamp_stop", width)
    held = samples.select("imei", F.col("activity").alias("sample_activity"), "timestamp",
                          F.floor(F.col("timestamp") / F.lit(width)).cast("long").alias("_bucket"))
    inside = windows.join(held, ["imei", "_bucket"]).where("timestamp >= timestamp_start and timestamp < timestamp_stop")
    by_activity = inside.groupBy(*FEATURE_KEY, "sample_activity").agg(F.count("*").alias("n"))
    usual = by_activity.groupBy(*FEATURE_KEY).agg(
        F.sum("n").alias("n_samples"), F.max_by("sample_activity", F.struct("n", -F.col("sample_activity"))).alias("sample_activity"))
    finding = (F.when(F.col("n_samples").isNull(), FINDING_NO_SAMPLES)
               .when(F.col("sample_activity") != F.col("activity"), FINDING_OTHER_ACTIVITY).otherwise(FINDING_OK))
    return features.select(*FEATURE_KEY, "activity").join(usual, FEATURE_KEY, "left").select(
        *FEATURE_KEY, "activity", F.coalesce("n_samples", F.lit(0)).cast("long").alias("n_samples"), "sample_activity",
        finding.alias("finding"))
