"""Upload windows: 5-second tumbling windows anchored at each upload's first sample time.

For one upload with smallest time t0 and largest tmax, window k covers
[t0 + 5000k, t0 + 5000(k + 1)). A window is kept when it holds at least one
element and starts before tmax - 2500. Elements of an upload are pooled whatever
device or label they carry, and their order in the body does not matter.

Stored feature rows are stamped differently: the k-th kept window of an upload
gets [f + 5000k, f + 5000(k + 1)), f being the time of the body's first element.
Stamps therefore drift from the true bounds after an empty window or when the body
is out of time order; that is how the feature table is keyed.

Everything upload-level (t0, tmax, the first element) is read off the decoded
array before it is exploded, so no aggregation is needed for it. The elements are
then hash-partitioned once by upload_id; the per-window statistics, the grouped
features and the window ranking all reuse that partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from motionkit.config import DEFAULT_PARAMS, Params
from motionkit.schemas import PROFILE_COLUMNS
from motionkit.sources.uploads import explode_samples

HEAD_COLUMNS = ["imei"] + PROFILE_COLUMNS
#: What windows and their features are made of, without the identity of element 0.
SIGNAL_COLUMNS = ["timestamp", "x", "y", "z"]


def with_upload_bounds(uploads: DataFrame, with_head: bool = True) -> DataFrame:
    """Add t0, tmax, first_ts (time of element 0) and, ``with_head``, the identity of element 0
    (head_imei, head_height, ...) to parsed uploads; all null unless the upload is ok.
    Array functions only: no shuffle."""
    times = F.transform("samples", lambda e: e["timestamp"])
    head = F.element_at("samples", 1)
    return uploads.select(
        "*",
        F.array_min(times).alias("t0"),
        F.array_max(times).alias("tmax"),
        head["timestamp"].alias("first_ts"),
        *[head[c].alias(f"head_{c}") for c in (HEAD_COLUMNS if with_head else [])],
    )


def windowed_elements(uploads: DataFrame, params: Params = DEFAULT_PARAMS, with_head: bool = False) -> DataFrame:
    """Elements of ok uploads that fall in a kept window, tagged with window_start,
    partitioned by upload_id. Repeated elements stay separate rows."""
    carry = ["t0", "tmax"] + (["first_ts"] + [f"head_{c}" for c in HEAD_COLUMNS] if with_head else [])
    elements = explode_samples(with_upload_bounds(uploads, with_head), *carry)
    # remainders first: the span between two timestamps may not fit 64 bits
    width = F.lit(params.window_ms)
    into_window = F.pmod(F.pmod("timestamp", width) - F.pmod("t0", width), width)
    window_start = (F.col("timestamp") - into_window).cast("long")
    tagged = elements.withColumn("window_start", window_start)
    # written null-safe so that Spark infers no not-null filter on tmax: such a filter
    # would be pushed below the explode and re-run the whole JSON parse to evaluate it
    keep = F.coalesce(F.col("window_start") < F.try_subtract("tmax", F.lit(params.min_tail_ms)), F.lit(False))
    return tagged.where(keep)


def upload_windows(uploads: DataFrame, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """One row per kept window: upload_id, window_start, window_end, n_samples."""
    elements = windowed_elements(uploads, params)
    return elements.groupBy("upload_id", "window_start").agg(F.count(F.lit(1)).cast("int").alias("n_samples")).select(
        "upload_id",
        "window_start",
        F.try_add("window_start", F.lit(params.window_ms)).alias("window_end"),
        "n_samples",
    )


def stamp_windows(windows: DataFrame, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """Add timestamp_start / timestamp_stop: first_ts + window_ms * rank of the window
    among its upload's kept windows. ``windows`` needs upload_id, window_start, first_ts."""
    k = F.row_number().over(Window.partitionBy("upload_id").orderBy("window_start")) - 1
    start = F.try_add("first_ts", k * params.window_ms)  # null beyond 64 bits
    return windows.withColumn("timestamp_start", start.cast("long")).withColumn(
        "timestamp_stop", F.try_add("timestamp_start", F.lit(params.window_ms)).cast("long")
    )


def feature_timestamps(uploads: DataFrame, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """One row per kept window: upload_id, window_start, timestamp_start, timestamp_stop."""
    elements = windowed_elements(uploads, params, with_head=True)
    windows = elements.select("upload_id", "window_start", "first_ts").distinct()
    return stamp_windows(windows, params).select("upload_id", "window_start", "timestamp_start", "timestamp_stop")


def attach_upload_profile(uploads: DataFrame, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """One row per kept window with the device, profile and label of the upload's element 0."""
    elements = windowed_elements(uploads, params, with_head=True)
    heads = [f"head_{c}" for c in HEAD_COLUMNS]
    windows = elements.select("upload_id", "window_start", *heads).distinct()
    return windows.select("upload_id", "window_start", *[F.col(f"head_{c}").alias(c) for c in HEAD_COLUMNS])
