"""Ordered operations within a group that never sort a whole group in one task.

A device can hold a large share of all samples, so ``Window.partitionBy("imei")
.orderBy("timestamp")`` would sort that device's full history in a single task.
Instead rows are cut into time slices (``order_bucket_ms`` wide) and every window
runs per (group, slice). What crosses a slice boundary comes from a per-slice
summary, which has one row per non-empty slice and so stays small:

* previous row: the last value of the nearest earlier non-empty slice
* next row:     the first value of the nearest later non-empty slice
* rank:         the number of rows in earlier slices plus the rank in the slice

A slice holds at most one sample per millisecond per device, which bounds every
sort whatever the skew. The summary is joined back on (group, slice), which is
also the partitioning the per-slice window needs, so the rows shuffle once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICE = "_slice"


def runs_in_groups(df: DataFrame, keys: Sequence[str], start: str, end: str, max_gap: int, bucket_ms: int,
                   same: Sequence[str] = ()) -> DataFrame:
    """Unbroken runs of rows within ``keys``, in order of ``start``.

    A row goes on with the run before it if it starts at most ``max_gap`` after the latest
    ``end`` and agrees in the columns ``same`` (nulls agree). Rows are first joined to runs
    within their time slice; only these runs, one or more a slice, are then joined across.
    Columns: the keys and ``same``, ``run`` (from 1), ``run_start``, ``run_end`` and ``n_rows``.
    """
    def join_up(rows: DataFrame, within: list[str]) -> DataFrame:
        order = Window.partitionBy(*within).orderBy("run_start")
        gap = F.try_subtract("run_start", F.lag("run_end").over(order))  # null for the first row, and beyond 64 bits
        goes_on = F.coalesce(gap <= max_gap, F.lit(False))
        for column in same:
            goes_on = goes_on & F.lag(column).over(order).eqNullSafe(F.col(column))
        numbered = rows.withColumn("_new", F.when(goes_on, 0).otherwise(1)).withColumn("run", F.sum("_new").over(order))
        return numbered.groupBy(*within, "run", *same).agg(
            F.min("run_start").alias("run_start"), F.max("run_end").alias("run_end"), F.sum("n_rows").alias("n_rows"))

    rows = df.select(*keys, *same, F.floor(F.col(start) / F.lit(bucket_ms)).cast("long").alias(SLICE),
                     F.col(start).alias("run_start"), F.col(end).alias("run_end"), F.lit(1).cast("long").alias("n_rows"))
    return join_up(join_up(rows, [*keys, SLICE]).drop("run"), list(keys)).drop(SLICE)


def order_in_groups(df: DataFrame, keys: Sequence[str], order: str, bucket_ms: int, *,
                    value: Column | None = None, previous: bool = False, following: bool = False,
                    rank: bool = False, then: Sequence[str] = ()) -> DataFrame:
    """Attach neighbours and ranks of each row within ``keys`` ordered by ``order``.

    ``order`` must be unique within a group, or for a mere rank be so together with the
    columns ``then``. ``value`` (default: the order column) is what the neighbour columns carry. Adds ``prev`` and/or ``next`` (null at the
    group's ends) and ``seq``, the 1-based rank within the group.
    """
    keys = list(keys)
    val = F.col(order) if value is None else value
    tagged = df.withColumn(SLICE, F.floor(F.col(order) / F.lit(bucket_ms)).cast("long")).withColumn("_val", val)

    summary_aggs = []
    if previous:
        summary_aggs.append(F.max_by("_val", order).alias("_last"))
    if following:
        summary_aggs.append(F.min_by("_val", order).alias("_first"))
    if rank:
        summary_aggs.append(F.count(F.lit(1)).alias("_n"))
    summary = tagged.groupBy(*keys, SLICE).agg(*summary_aggs)

    across = Window.partitionBy(*keys).orderBy(SLICE)
    carried = [*keys, SLICE]
    if previous:
        carried.append(F.lag("_last").over(across).alias("_carry_prev"))
    if following:
        carried.append(F.lead("_first").over(across).alias("_carry_next"))
    if rank:
        before = across.rowsBetween(Window.unboundedPreceding, -1)
        carried.append(F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    summary = summary.select(*carried)

    joined = tagged.join(summary, [*keys, SLICE], "inner")
    within = Window.partitionBy(*keys, SLICE).orderBy(order, *then)
    out = joined
    if previous:
        out = out.withColumn("prev", F.coalesce(F.lag("_val").over(within), F.col("_carry_prev")))
    if following:
        out = out.withColumn("next", F.coalesce(F.lead("_val").over(within), F.col("_carry_next")))
    if rank:
        out = out.withColumn("seq", (F.col("_offset") + F.row_number().over(within)).cast("long"))
    return out.drop(SLICE, "_val", "_carry_prev", "_carry_next", "_offset")
