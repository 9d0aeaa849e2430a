"""Gap sessions over the stored sample table, and the windows laid over them.

A recording is the samples of one (imei, activity) group in time order; samples of
the same device with another activity do not interrupt it. A gap larger than
``max_gap_ms`` (400) between consecutive samples is a jump, and jumps split the
recording into sessions, maximal runs of consecutive samples.

Each session gets a window count: its span divided by ``window_ms`` rounded half
up when the group has at least one jump, but floored when it has none (the stored
training data was built that way; ``always_round`` gives the rounded count
everywhere). Windows then start at session_start + window_ms * j for j below that
count. They are not clipped to the session, so a window can run past its
session's end, into the next session or over samples of another activity.

All ordered steps go through :mod:`motionkit.functions.ordering`, so no device's history
is ever sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from motionkit.config import DEFAULT_PARAMS, Params
from motionkit.functions.features import PeakSignal, truncated_x, window_features
from motionkit.functions.ordering import order_in_groups, runs_in_groups
from motionkit.schemas import FEATURE_COLUMNS

GROUP = ["imei", "activity"]
SESSION_KEY = ["imei", "activity", "window_start"]


def time_bounds(samples: DataFrame) -> DataFrame:
    """One row per (imei, activity): first_ts, last_ts, n_samples."""
    return samples.groupBy(*GROUP).agg(
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.count(F.lit(1)).alias("n_samples"),
    )


def eligible_groups(samples: DataFrame, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """(imei, activity) groups with more than ``min_samples`` rows: imei, activity, n_samples."""
    counts = samples.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("n_samples"))
    return counts.where(F.col("n_samples") > params.min_samples)


def sample_gaps(samples: DataFrame, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """Every sample but each group's first, with its predecessor in the group.

    Columns: imei, activity, prev_ts, timestamp, gap_ms.
    """
    ordered = order_in_groups(samples.select(*GROUP, "timestamp"), GROUP, "timestamp", params.order_bucket_ms, previous=True)
    ordered = ordered.where(F.col("prev").isNotNull())
    return ordered.select(
        *GROUP,
        F.col("prev").alias("prev_ts"),
        "timestamp",
        (F.col("timestamp") - F.col("prev")).alias("gap_ms"),
    )


def recording_jumps(samples: DataFrame, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """Gaps above ``max_gap_ms``: imei, activity, earlier, later, gap_ms."""
    gaps = sample_gaps(samples, params).where(F.col("gap_ms") > params.max_gap_ms)
    return gaps.select(*GROUP, F.col("prev_ts").alias("earlier"), F.col("timestamp").alias("later"), "gap_ms")


def _window_count(span: F.Column, has_jump: F.Column, params: Params, always_round: bool) -> F.Column:
    w = params.window_ms
    rounded = F.floor((span * 2 + w) / F.lit(2 * w))
    floored = F.floor(span / F.lit(w))
    if always_round:
        return rounded.cast("int")
    return F.when(has_jump, rounded).otherwise(floored).cast("int")


def all_sessions(samples: DataFrame, params: Params = DEFAULT_PARAMS, always_round: bool = False) -> DataFrame:
    """Sessions of every group, eligible or not.

    Columns: imei, activity, session_start, session_end, n_samples, n_windows,
    has_jump (the group has at least one jump) and group_samples.

    The samples are read once and shuffled once, by time slice; what is joined across slices
    are sessions. A group has a jump if it has more than one.
    """
    runs = runs_in_groups(samples, GROUP, "timestamp", "timestamp", params.max_gap_ms, params.order_bucket_ms)
    group = Window.partitionBy(*GROUP)
    sessions = runs.withColumns({"has_jump": F.max("run").over(group) > 1, "group_samples": F.sum("n_rows").over(group)})
    span = F.col("run_end") - F.col("run_start")
    return sessions.select(
        *GROUP,
        F.col("run_start").alias("session_start"),
        F.col("run_end").alias("session_end"),
        F.col("n_rows").cast("int").alias("n_samples"),
        _window_count(span, F.col("has_jump"), params, always_round).alias("n_windows"),
        "has_jump",
        "group_samples",
    )


def recording_sessions(samples: DataFrame, params: Params = DEFAULT_PARAMS, always_round: bool = False) -> DataFrame:
    """Sessions of eligible groups: imei, activity, session_start, session_end, n_samples, n_windows."""
    sessions = all_sessions(samples, params, always_round)
    return sessions.where(F.col("group_samples") > params.min_samples).select(
        *GROUP, "session_start", "session_end", "n_samples", "n_windows"
    )


def device_activity_summary(samples: DataFrame, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """Per (imei, activity): n_samples, first_ts, last_ts, n_jumps, n_sessions, n_windows, eligible.

    Window counts are summed over all sessions of every group, eligible or not.
    """
    per_group = all_sessions(samples, params).groupBy(*GROUP).agg(
        F.max("group_samples").alias("n_samples"),
        F.min("session_start").alias("first_ts"),
        F.max("session_end").alias("last_ts"),
        (F.count(F.lit(1)) - 1).cast("long").alias("n_jumps"),
        F.sum("n_windows").cast("long").alias("n_windows"),
    )
    return per_group.select(
        *GROUP,
        "n_samples",
        "first_ts",
        "last_ts",
        "n_jumps",
        (F.col("n_jumps") + 1).alias("n_sessions"),
        "n_windows",
        (F.col("n_samples") > params.min_samples).alias("eligible"),
    )


def session_windows(sessions: DataFrame, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """Windows of sessions with n_windows > 0: imei, activity, session_start, session_end,
    window_start, window_end. Not clipped at the session end."""
    w = params.window_ms
    live = sessions.where(F.col("n_windows") > 0)
    exploded = live.select(*GROUP, "session_start", "session_end",
                           F.explode(F.sequence(F.lit(0), F.col("n_windows") - 1)).alias("j"))
    start = F.col("session_start") + F.col("j").cast("long") * w
    return exploded.select(*GROUP, "session_start", "session_end", start.alias("window_start"),
                           (start + w).alias("window_end"))


def in_buckets(df: DataFrame, lo: str, hi: str, width: int) -> DataFrame:
    """Tag a range [lo, hi) with every ``width`` bucket it overlaps (one or two for a window)."""
    first = F.floor(F.col(lo) / F.lit(width))
    last = F.floor((F.col(hi) - 1) / F.lit(width))
    return df.select("*", F.explode(F.sequence(first.cast("long"), last.cast("long"))).alias("_bucket"))


def window_sample_join(windows: DataFrame, samples: DataFrame, params: Params = DEFAULT_PARAMS,
                       same_activity: bool = False, clip_to_session: bool = False) -> DataFrame:
    """Pair each window with every sample of its device inside [window_start, window_end).

    A range join done as an equi-join on (imei, time bucket of window_ms) with the
    range as a residual, so every join key covers at most window_ms of one device.
    Samples of any activity pair by default; ``same_activity`` and ``clip_to_session``
    restrict them to the window's own activity and session.
    Columns: imei, activity, window_start, window_end, timestamp, sample_activity, x, y, z.
    """
    w = params.window_ms
    keys = ["imei", "_bucket"] + (["activity"] if same_activity else [])
    win = in_buckets(windows.select(*GROUP, "session_end", "window_start", "window_end"), "window_start", "window_end", w)
    smp = samples.select("imei", F.col("activity").alias("sample_activity"), "timestamp", "x", "y", "z")
    smp = smp.withColumn("_bucket", F.floor(F.col("timestamp") / F.lit(w)).cast("long"))
    if same_activity:
        smp = smp.withColumn("activity", F.col("sample_activity"))
    cond = [win[k] == smp[k] for k in keys]
    cond.append(smp["timestamp"] >= win["window_start"])
    cond.append(smp["timestamp"] < win["window_end"])
    if clip_to_session:
        cond.append(smp["timestamp"] <= win["session_end"])
    joined = win.join(smp, cond, "inner")
    return joined.select(
        win["imei"], win["activity"], "window_start", "window_end", "timestamp", "sample_activity", "x", "y", "z"
    )


def session_window_features(samples: DataFrame, params: Params = DEFAULT_PARAMS, clipped: bool = False,
                            peak_signal: PeakSignal = truncated_x) -> DataFrame:
    """Labelled feature rows from stored samples (the raw training set).

    Eligible groups, gap sessions, session windows, their samples, then the 11
    features. ``clipped`` keeps only samples of the window's own activity up to its
    session's end. Columns: imei, activity, window_start, window_end, n_samples, features.
    """
    windows = session_windows(recording_sessions(samples, params), params)
    paired = window_sample_join(windows, samples, params, same_activity=clipped, clip_to_session=clipped)
    feats = window_features(paired, SESSION_KEY, peak_signal, params, carry=["window_end"])
    return feats.select(*SESSION_KEY, "window_end", "n_samples", *FEATURE_COLUMNS)
