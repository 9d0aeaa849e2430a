"""Fixed schemas of the sample and feature tables and of decoded uploads."""

from __future__ import annotations

from pyspark.sql import types as T

# Profile and label columns shared by samples and feature rows.
PROFILE_COLUMNS = ["height", "weight", "age", "gender", "activity"]

# The sample table, key (imei, timestamp).
SAMPLE_COLUMNS = ["imei", "height", "weight", "age", "gender", "activity", "timestamp", "x", "y", "z"]
SAMPLE_KEY = ["imei", "timestamp"]
SAMPLE_SCHEMA = T.StructType(
    [T.StructField("imei", T.LongType())]
    + [T.StructField(c, T.IntegerType()) for c in PROFILE_COLUMNS]
    + [T.StructField("timestamp", T.LongType())]
    + [T.StructField(c, T.FloatType()) for c in ("x", "y", "z")]
)

# The 11 motion features, in model-vector order.
FEATURE_COLUMNS = [
    "mean_x", "mean_y", "mean_z",
    "variance_x", "variance_y", "variance_z",
    "avg_abs_diff_x", "avg_abs_diff_y", "avg_abs_diff_z",
    "resultant",
    "avg_time_peak",
]

# Feature groups used for model selection, in naming order: a subset is named by its letters.
FEATURE_GROUPS = {
    "M": ["mean_x", "mean_y", "mean_z"],
    "V": ["variance_x", "variance_y", "variance_z"],
    "A": ["avg_abs_diff_x", "avg_abs_diff_y", "avg_abs_diff_z"],
    "R": ["resultant"],
    "P": ["avg_time_peak"],
}

# The feature table, key (imei, timestamp_start, timestamp_stop).
FEATURE_TABLE_COLUMNS = ["imei"] + PROFILE_COLUMNS + FEATURE_COLUMNS + ["timestamp_start", "timestamp_stop"]
FEATURE_KEY = ["imei", "timestamp_start", "timestamp_stop"]
FEATURE_SCHEMA = T.StructType(
    [T.StructField("imei", T.LongType())]
    + [T.StructField(c, T.IntegerType()) for c in PROFILE_COLUMNS]
    + [T.StructField(c, T.DoubleType()) for c in FEATURE_COLUMNS]
    + [T.StructField("timestamp_start", T.LongType()), T.StructField("timestamp_stop", T.LongType())]
)

# Raw upload bodies as received.
UPLOAD_SCHEMA = T.StructType([
    T.StructField("upload_id", T.StringType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

# Fields of one JSON sample object, by the numbers they may hold.
JSON_INT_FIELDS = ["height", "weight", "age", "gender", "activity"]
JSON_LONG_FIELDS = ["imei", "timestamp"]
JSON_FLOAT_FIELDS = ["x", "y", "z"]

# Decoded upload elements: one row per array element.
ELEMENT_COLUMNS = ["upload_id", "endpoint", "pos"] + SAMPLE_COLUMNS
