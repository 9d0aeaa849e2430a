"""Repairs of the stored tables: recover what rejected uploads hold, take faulty uploads back, and
add features that a crash left out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motionkit.config import DEFAULT_PARAMS, Params
from motionkit.functions.checkpoints import reliable_checkpoint
from motionkit.functions.features import window_features
from motionkit.functions.json_text import json_objects
from motionkit.functions.ordering import runs_in_groups
from motionkit.operators.sessions import in_buckets
from motionkit.plans.ingest import ingest_uploads
from motionkit.plans.upload_features import upload_features
from motionkit.schemas import FEATURE_KEY, FEATURE_TABLE_COLUMNS, PROFILE_COLUMNS, SAMPLE_COLUMNS, SAMPLE_KEY
from motionkit.sources.tables import FEATURES, SAMPLES, TableStore
from motionkit.sources.uploads import explode_samples, keep_sound, parse_by_upload, rejected_bodies


def repaired_bodies(bodies: DataFrame) -> DataFrame:
    """Rejected uploads reduced to their sound objects, in order; those without any are left out.

    An object is sound if an upload of it alone would be valid. What else a body holds, such as
    a last object that is cut off, is dropped. Columns as in ``bodies``.
    """
    # the objects are judged once, before the filter could be pushed below
    sound = reliable_checkpoint(rejected_bodies(bodies).withColumn("_sound", keep_sound(json_objects("body"))))
    whole = F.concat(F.lit("["), F.array_join("_sound", ","), F.lit("]"))
    return sound.where(F.size("_sound") > 0).withColumn("body", whole).drop("_sound")


def salvage_rejected(store: TableStore, bodies: DataFrame, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """Store the sound samples inside rejected labelled uploads, and the features of what is left of them.

    They are stored like any upload, so rows stored before stay and a rerun appends nothing.
    Returns the samples appended, each with its upload_id.
    """
    repaired = repaired_bodies(bodies.where(F.col("endpoint") == "data"))
    return ingest_uploads(store, repaired, params).samples_added.select("upload_id", *SAMPLE_COLUMNS)


def _handovers(rows: DataFrame, key: list[str], columns: list[str], arrival: Column) -> DataFrame:
    """Keys whose first row in ``arrival`` order came from an upload that is gone, and the first row
    from one that isn't (``next``, null if there is none).

    One grouped aggregate: a key keeps two rows, however often it was sent.
    """
    stays = F.when(~F.col("gone"), arrival)
    first = rows.groupBy(*key).agg(
        F.min_by(F.struct("upload_id", "gone"), arrival).alias("first"),
        F.min_by(F.struct("upload_id", *[c for c in columns if c not in key]), stays).alias("next"))
    return first.where("first.gone").select(*key, F.col("first.upload_id").alias("old_upload_id"), "next")


def retract_uploads(store: TableStore, bodies: DataFrame, faulty: DataFrame, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """Take ``faulty`` uploads (``upload_id``) back, as if they had never arrived.

    ``bodies`` is the archive that the tables were filled from, faulty uploads included. Stored
    rows don't name their upload, but the first upload with a key in arrival order wrote its row.
    Only such rows of faulty uploads are replaced, by the next upload's, or removed.
    One row for each: table_name, imei, timestamp, old_upload_id, new_upload_id (null if removed).
    """
    gone = faulty.select("upload_id", F.lit(True).alias("_gone")).distinct()
    uploads = parse_by_upload(bodies.where(F.col("endpoint") == "data")).join(gone, "upload_id", "left")
    uploads = reliable_checkpoint(uploads.withColumn("gone", F.coalesce("_gone", F.lit(False))).drop("_gone"))
    flags = uploads.select("upload_id", "gone")
    features = upload_features(uploads, params, with_arrival=True).join(flags, "upload_id")
    reports = []
    for name, rows, key, columns, order in (
        (SAMPLES, explode_samples(uploads, "gone"), SAMPLE_KEY, SAMPLE_COLUMNS, ["received_at", "upload_id", "pos"]),
        (FEATURES, features, FEATURE_KEY, FEATURE_TABLE_COLUMNS, ["received_at", "upload_id"]),
    ):
        changed = reliable_checkpoint(_handovers(rows, key, columns, F.struct(*order)))
        replaced = changed.where("next is not null").select(*key, "next.*")
        store.replace_rows(name, changed, replaced)
        reports.append(changed.select(F.lit(name).alias("table_name"), "imei", F.col(key[1]).alias("timestamp"),
                                      "old_upload_id", F.col("next.upload_id").alias("new_upload_id")))
    return reports[0].unionByName(reports[1])


def _uncovered_stretches(samples: DataFrame, features: DataFrame, params: Params) -> DataFrame:
    """Unbroken runs of samples of one activity that no stored feature window of their device covers."""
    width = params.window_ms
    windows = in_buckets(features.select("imei", "timestamp_start", "timestamp_stop"), "timestamp_start", "timestamp_stop", width)
    held = samples.select("imei", "activity", "timestamp", F.floor(F.col("timestamp") / F.lit(width)).cast("long").alias("_bucket"))
    within = ((windows["imei"] == held["imei"]) & (windows["_bucket"] == held["_bucket"])
              & (held["timestamp"] >= windows["timestamp_start"]) & (held["timestamp"] < windows["timestamp_stop"]))
    # covered samples break a run, so they take part
    marked = held.join(windows, within, "left_anti").withColumn("covered", F.lit(False)).unionByName(
        held.join(windows, within, "left_semi").withColumn("covered", F.lit(True)))
    runs = runs_in_groups(marked, ["imei"], "timestamp", "timestamp", params.max_gap_ms, params.order_bucket_ms,
                          same=["activity", "covered"])
    return runs.where(~F.col("covered") & (F.col("run_end") - F.col("run_start") > params.min_tail_ms)).select(
        "imei", "run_start", "run_end")


def backfill_missing_features(store: TableStore, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """Complete the feature table where samples were stored but their features were not.

    Each stretch of samples without a feature window counts as one labelled upload of these samples
    in time order, with the profile of its first. It has no gap that could leave a window empty, so
    the stamps of its windows are their true bounds. Returns the rows appended.
    """
    samples, width = store.samples(), params.window_ms
    stretches = reliable_checkpoint(_uncovered_stretches(samples, store.features(), params))
    spread = in_buckets(stretches.withColumn("_after", F.col("run_end") + 1), "run_start", "_after", width)
    held = samples.withColumn("_bucket", F.floor(F.col("timestamp") / F.lit(width)).cast("long"))
    inside = held.join(spread, ["imei", "_bucket"]).where(F.col("timestamp").between(F.col("run_start"), F.col("run_end")))
    start = F.col("timestamp") - (F.col("timestamp") - F.col("run_start")) % width
    kept = inside.withColumn("timestamp_start", start).where(F.col("timestamp_start") < F.col("run_end") - params.min_tail_ms)
    windows = window_features(kept, ["imei", "run_start", "timestamp_start"], params=params)
    first = samples.select("imei", F.col("timestamp").alias("run_start"), *PROFILE_COLUMNS)
    rows = windows.join(first, ["imei", "run_start"]).withColumn("timestamp_stop", F.col("timestamp_start") + width)
    return store.insert_if_absent(FEATURES, rows, ["run_start"])
