"""The 11 motion features of a window, as one grouped aggregation.

Both windowing schemes (upload windows and session windows) end here: rows of
samples tagged with a window key go in, one row per window comes out with

    mean_x, mean_y, mean_z            arithmetic mean of each axis
    variance_x, variance_y, variance_z sample variance (n - 1), 0 for one sample
    avg_abs_diff_x/_y/_z              mean |c - window mean of c|
    resultant                         mean of sqrt(x^2 + y^2 + z^2)
    avg_time_peak                     mean time between distinct peak times, 0 below two

A sample is a peak when its peak signal (by default x truncated towards zero)
exceeds ``peak_ratio * max(y)`` of its window. It is a threshold test, not a
search for local maxima. Consecutive distinct peak times telescope, so their
mean gap is (last - first) / (count - 1).

Axis values are stored as float and widened to double before any arithmetic.
Two statistics depend on window-wide values (the mean and max(y)); they are
attached with an unordered window over the key, and the same partitioning then
serves the grouped aggregate, so a window costs one shuffle at most.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motionkit.config import DEFAULT_PARAMS, Params
from motionkit.schemas import FEATURE_COLUMNS

PeakSignal = Callable[[DataFrame], Column]


def truncated_x(df: DataFrame) -> Column:
    """Default peak signal: x truncated towards zero. From 2^53 on every float is whole."""
    x = df["x"].cast("double")
    return F.when(F.abs(x) < 2.0**53, x.cast("long").cast("double")).otherwise(x)


def plain_y(df: DataFrame) -> Column:
    """Alternative peak signal: y itself, widened to double."""
    return df["y"].cast("double")


def with_window_stats(samples: DataFrame, keys: Sequence[str], peak_signal: PeakSignal = truncated_x,
                      params: Params = DEFAULT_PARAMS) -> DataFrame:
    """Attach per-window means and the peak test to every sample row.

    Adds xd, yd, zd (axes as double), mean_x/mean_y/mean_z of the window,
    threshold = peak_ratio * max(y) of the window, and is_peak.
    """
    w = Window.partitionBy(*keys)
    signal = peak_signal(samples)
    df = samples.withColumn("_signal", signal)
    df = df.select(
        "*",
        F.col("x").cast("double").alias("xd"),
        F.col("y").cast("double").alias("yd"),
        F.col("z").cast("double").alias("zd"),
    )
    df = df.select(
        "*",
        F.avg("xd").over(w).alias("_mean_x"),
        F.avg("yd").over(w).alias("_mean_y"),
        F.avg("zd").over(w).alias("_mean_z"),
        (F.lit(params.peak_ratio) * F.max("yd").over(w)).alias("threshold"),
    )
    return df.withColumn("is_peak", F.col("_signal") > F.col("threshold")).drop("_signal")


def feature_aggregates(time_col: str = "timestamp") -> list[Column]:
    """Aggregate expressions over rows prepared by :func:`with_window_stats`."""
    peak_time = F.when(F.col("is_peak"), F.col(time_col))
    out = [F.count(F.lit(1)).cast("int").alias("n_samples")]
    for axis in ("x", "y", "z"):
        out.append(F.min(f"_mean_{axis}").alias(f"mean_{axis}"))
    for axis in ("x", "y", "z"):
        out.append(F.coalesce(F.var_samp(f"{axis}d"), F.lit(0.0)).alias(f"variance_{axis}"))
    for axis in ("x", "y", "z"):
        out.append(F.avg(F.abs(F.col(f"{axis}d") - F.col(f"_mean_{axis}"))).alias(f"avg_abs_diff_{axis}"))
    out.append(F.avg(F.sqrt(F.col("xd") * F.col("xd") + F.col("yd") * F.col("yd") + F.col("zd") * F.col("zd")))
               .alias("resultant"))
    span = F.max(peak_time) - F.min(peak_time)
    # distinct peak times of one window: at most one per millisecond of the window, so the
    # set is small; collect_set avoids the row-doubling Expand of count(DISTINCT ...)
    distinct_peaks = F.size(F.collect_set(peak_time))
    out.append(F.coalesce(F.try_divide(span, distinct_peaks - 1), F.lit(0.0)).alias("avg_time_peak"))
    out.append(F.count(peak_time).cast("int").alias("n_peaks"))
    return out


def window_features(samples: DataFrame, keys: Sequence[str], peak_signal: PeakSignal = truncated_x,
                    params: Params = DEFAULT_PARAMS, carry: Sequence[str] = (),
                    time_col: str = "timestamp") -> DataFrame:
    """One row per window key: the keys, any ``carry`` columns (constant within a
    window), n_samples, the 11 features in vector order and n_peaks.

    ``samples`` needs the key columns, ``time_col`` and x, y, z.
    """
    prepared = with_window_stats(samples, keys, peak_signal, params)
    # carry columns depend on the key only, so grouping by them adds no shuffle
    agg = prepared.groupBy(*keys, *carry).agg(*feature_aggregates(time_col))
    return agg.select(*keys, *carry, "n_samples", *FEATURE_COLUMNS, "n_peaks")
