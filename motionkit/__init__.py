"""motionkit: human-activity recognition from phone accelerometer data on Spark.

Devices upload JSON arrays of three-axis samples. motionkit validates and decodes
them, stores samples and per-window motion features in keyed Parquet tables
(first write wins), cuts recordings into gap sessions and 5-second windows,
computes 11 motion features per window, and trains, evaluates and applies
decision-tree and random-forest classifiers. Everything is a DataFrame
transformation, so batch jobs and Structured Streaming jobs share one code path.
"""

from motionkit.config import Params, DEFAULT_PARAMS

__all__ = ["Params", "DEFAULT_PARAMS"]
