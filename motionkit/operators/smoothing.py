"""Recognised activities without flicker: the cheapest sequence that explains the trees' votes.

A window costs one for each tree that chose another class than its activity, and each change of
activity between neighbours of one run costs ``change_cost``. The best sequence follows from the
least cost of everything behind a window (backwards in time), then from choosing window by window
(forwards). A device may record for months, so both passes work on time slices. What crosses a
slice is small: backwards, the cost of leaving it by each activity; forwards, the activity of the
next slice's first window by that of its own.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motionkit.config import DEFAULT_PARAMS, Params
from motionkit.functions.checkpoints import reliable_checkpoint
from motionkit.functions.ordering import SLICE, order_in_groups
from motionkit.operators.monitoring import first_received


def costs_from(misses: np.ndarray, changes: np.ndarray, behind: np.ndarray) -> np.ndarray:
    """Least cost of each window with all later ones, by (window, its activity, column of ``behind``).

    ``behind`` gives the cost from the window after the last one on; each column is priced on its own.
    """
    costs = np.empty((len(misses) + 1, *behind.shape))
    costs[-1] = behind
    for i in range(len(misses) - 1, -1, -1):
        costs[i] = misses[i][:, None] + np.minimum(costs[i + 1], costs[i + 1].min(axis=0) + changes[i])
    return costs


def choices_from(costs: np.ndarray, changes: np.ndarray) -> np.ndarray:
    """Cheapest activity of each window and of the one behind, by that of the first; ties to the lower."""
    others = 1 - np.eye(costs.shape[1])
    chosen = np.empty(costs.shape[:2], dtype=np.int64)
    chosen[0] = np.arange(costs.shape[1])
    for i, change in enumerate(changes):
        chosen[i + 1] = (costs[i + 1][:, None] + change * others).argmin(axis=0)[chosen[i]]
    return chosen


def _misses(rows: pd.DataFrame) -> np.ndarray:
    votes = np.stack(rows["votes"])
    return votes.sum(axis=1, keepdims=True) - votes


def _price_slice(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("window_start")
    misses = _misses(rows)
    classes = misses.shape[1]
    leaving_by = np.where(np.eye(classes) == 1, 0.0, np.inf)
    prices = costs_from(misses, rows["change"].to_numpy(), leaving_by)[0]
    return pd.DataFrame({"imei": rows["imei"].iloc[:1], SLICE: rows[SLICE].iloc[:1], "prices": [prices.ravel()]})


def _price_device(slices: pd.DataFrame) -> pd.DataFrame:
    """The cost behind each slice; costs are kept relative to their least, so they stay small."""
    slices = slices.sort_values(SLICE, ascending=False)
    behind, found = None, []
    for prices in slices["prices"]:
        classes = int(len(prices) ** 0.5)
        behind = np.zeros(classes) if behind is None else behind
        found.append(behind)
        start = (np.reshape(prices, (classes, classes)) + behind).min(axis=1)
        behind = start - start.min()
    return slices[["imei", SLICE]].assign(behind=found, cheapest=int(behind.argmin()))


def _choose_in_slice(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("window_start")
    changes = rows["change"].to_numpy()
    costs = costs_from(_misses(rows), changes, np.asarray(rows["behind"].iloc[0])[:, None])[:, :, 0]
    chosen = choices_from(costs, changes)
    return rows[["imei", SLICE, "window_start", "cheapest"]].assign(options=list(chosen[:-1]), following=list(chosen[1:]))


def _enter_slices(slices: pd.DataFrame) -> pd.DataFrame:
    slices = slices.sort_values(SLICE)
    activity, entered = int(slices["cheapest"].iloc[0]), []
    for following in slices["following"]:
        entered.append(activity)
        activity = int(following[activity])
    return slices[["imei", SLICE]].assign(entered=entered)


def smooth_activities(predicted: DataFrame, change_cost: int = 10, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """Give each device the activity sequence that fits the votes of its windows with few changes.

    ``predicted`` holds recognised windows with imei, window_start, votes, prediction, received_at and
    upload_id. A window that was sent more than once counts once, as first received. A run ends where
    the next window starts more than ``window_ms`` after the last one's end; changing there is free. Of
    equally cheap sequences the one with the lower activity at their first difference holds. Windows
    without votes get no activity. Columns: imei, window_start, upload_id, votes, prediction, activity.
    """
    windows = reliable_checkpoint(first_received(predicted, "upload_id", "votes", "prediction"))
    pause = F.try_subtract("next", "window_start")  # null for the last window, and beyond 64 bits
    no_votes = F.array(*[F.lit(0)] * params.num_classes)
    sliced = order_in_groups(windows, ["imei"], "window_start", params.order_bucket_ms, following=True).select(
        "imei", F.floor(F.col("window_start") / F.lit(params.order_bucket_ms)).cast("long").alias(SLICE), "window_start",
        F.coalesce("votes", no_votes).alias("votes"),
        F.when(pause <= 2 * params.window_ms, change_cost).otherwise(0).alias("change"))

    prices = sliced.groupBy("imei", SLICE).applyInPandas(_price_slice, f"imei long, {SLICE} long, prices array<double>")
    behind = prices.groupBy("imei").applyInPandas(
        _price_device, f"imei long, {SLICE} long, behind array<double>, cheapest long")
    options = reliable_checkpoint(sliced.join(behind, ["imei", SLICE]).groupBy("imei", SLICE).applyInPandas(
        _choose_in_slice,
        f"imei long, {SLICE} long, window_start long, cheapest long, options array<long>, following array<long>"))
    slices = options.groupBy("imei", SLICE).agg(
        F.first("cheapest").alias("cheapest"), F.max_by("following", "window_start").alias("following"))
    entered = slices.groupBy("imei").applyInPandas(_enter_slices, f"imei long, {SLICE} long, entered long")
    chosen = options.join(entered, ["imei", SLICE]).select(
        "imei", "window_start", F.get("options", F.col("entered").cast("int")).alias("activity"))
    return windows.join(chosen, ["imei", "window_start"]).select(
        "imei", "window_start", "upload_id", "votes", "prediction",
        F.when(F.col("votes").isNotNull(), F.col("activity")).alias("activity"))
