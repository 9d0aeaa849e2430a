"""Operational reports over uploads, stored features and recognition results.

They reduce large inputs to small per-day or per-hour summaries. Each first
aggregates on its full key, so Spark combines partial counts and sums on the map
side before the shuffle: a device holding a large share of the rows contributes
one partial row per task and key, not its rows. The per-group comparisons that
follow (shares, day-over-day changes) run on those summaries only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motionkit.config import DEFAULT_PARAMS, Params
from motionkit.functions.ordering import runs_in_groups
from motionkit.sources.uploads import upload_outcomes

DAY_MS = 86_400_000
HOUR_MS = 3_600_000
_DAY_US = DAY_MS * 1000

# Day-level averages of these stored features are tracked for drift.
DRIFT_FEATURES = ["mean_x", "mean_y", "mean_z", "resultant", "avg_time_peak"]


def utc_day_of_millis(ms: Column) -> Column:
    """UTC calendar day of a time in epoch milliseconds, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(ms / F.lit(DAY_MS)).cast("int"))


def upload_outcome_report(bodies: DataFrame) -> DataFrame:
    """Per UTC day of arrival, endpoint and outcome: uploads, bytes and share of the day's uploads.

    Outcomes are ``ok`` or the reason a body was set aside (see
    :func:`motionkit.sources.uploads.upload_outcomes`). Columns: day, endpoint,
    outcome, n_uploads, n_bytes, share.
    """
    outcomes = upload_outcomes(bodies)
    day = F.date_from_unix_date(F.floor(F.unix_micros("received_at") / F.lit(_DAY_US)).cast("int"))
    counts = outcomes.groupBy(day.alias("day"), "endpoint", "outcome").agg(
        F.count(F.lit(1)).alias("n_uploads"),
        F.sum("n_bytes").cast("long").alias("n_bytes"),
    )
    per_day = Window.partitionBy("day", "endpoint")
    return counts.select(
        "day", "endpoint", "outcome", "n_uploads", "n_bytes",
        (F.col("n_uploads") / F.sum("n_uploads").over(per_day)).alias("share"),
    )


def device_feature_drift(features: DataFrame) -> DataFrame:
    """How each device's stored feature averages move from one recorded day to the next.

    One row per (imei, activity, UTC day of timestamp_start) with windows: the
    number of windows, the day's average of each drift feature, the previous
    recorded day of the same device and activity (null on its first day), the days
    between them, and the change of each average since that day. A sudden change
    in a device's resultant or axis means for the same activity points at a moved
    phone, a new sensor or mislabelled recordings.

    Columns: imei, activity, day, n_windows, day_<feature>..., prev_day, days_since_prev,
    delta_<feature>...
    """
    day = utc_day_of_millis(F.col("timestamp_start"))
    daily = features.groupBy("imei", "activity", day.alias("day")).agg(
        F.count(F.lit(1)).alias("n_windows"),
        *[F.avg(c).alias(f"day_{c}") for c in DRIFT_FEATURES],
    )
    # a (device, activity) series holds at most one row per calendar day
    series = Window.partitionBy("imei", "activity").orderBy("day")
    prev = {c: F.lag(f"day_{c}").over(series) for c in DRIFT_FEATURES}
    prev_day = F.lag("day").over(series)
    return daily.select(
        "imei", "activity", "day", "n_windows",
        *[f"day_{c}" for c in DRIFT_FEATURES],
        prev_day.alias("prev_day"),
        F.datediff("day", prev_day).alias("days_since_prev"),
        *[(F.col(f"day_{c}") - prev[c]).alias(f"delta_{c}") for c in DRIFT_FEATURES],
    )


def recognition_rollup(predicted: DataFrame) -> DataFrame:
    """Share of each predicted activity per device and hour of window start.

    ``predicted`` holds one classified window per row with imei, window_start and
    prediction (null when no model was available). Columns: imei, hour_start
    (epoch ms of the UTC hour), prediction, n_windows, share of the device's
    windows in that hour.
    """
    hour_start = F.col("window_start") - F.pmod(F.col("window_start"), F.lit(HOUR_MS))
    counts = predicted.groupBy("imei", hour_start.alias("hour_start"), "prediction").agg(
        F.count(F.lit(1)).alias("n_windows"))
    per_hour = Window.partitionBy("imei", "hour_start")
    return counts.select(
        "imei", "hour_start", "prediction", "n_windows",
        (F.col("n_windows") / F.sum("n_windows").over(per_hour)).alias("share"),
    )


def first_received(predicted: DataFrame, *columns: str) -> DataFrame:
    """Each device's windows once, with ``columns`` from the upload that brought them first."""
    first = F.min_by(F.struct(*columns), F.struct("received_at", "upload_id"))
    return predicted.groupBy("imei", "window_start").agg(first.alias("first")).select("imei", "window_start", "first.*")


def activity_timeline(predicted: DataFrame, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """Unbroken stretches of one recognised activity per device.

    ``predicted`` holds recognised windows with imei, window_start, prediction, received_at and
    upload_id. A window that was sent more than once counts once, as first received. A stretch
    goes on while the prediction stays the same (null is one too) and the next window starts at
    most ``window_ms`` after the last one's end. Columns: imei, activity, stretch_start,
    stretch_end, n_windows.
    """
    windows = first_received(predicted, "prediction").select("imei", "window_start", F.try_add("window_start", F.lit(params.window_ms)).alias("window_end"),
                           F.col("prediction").alias("activity"))
    stretches = runs_in_groups(windows, ["imei"], "window_start", "window_end", params.window_ms, params.order_bucket_ms,
                               same=["activity"])
    return stretches.select("imei", "activity", F.col("run_start").alias("stretch_start"), F.col("run_end").alias("stretch_end"),
                            F.col("n_rows").alias("n_windows"))
