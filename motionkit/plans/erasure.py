"""Erase a device from all tables on its owner's request, raw uploads and CSV exports included."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motionkit.functions.checkpoints import reliable_checkpoint
from motionkit.functions.json_text import json_objects
from motionkit.sources.uploads import STATUS_OK, parse_uploads


def _number(imei: int) -> str:
    """Pattern of the device's number, not within a longer run of digits."""
    return rf"(?<![0-9]){imei}(?![0-9])"


def names_device(text: Column, imei: int) -> Column:
    """Whether a text holds the device's number."""
    return text.rlike(_number(imei))


def uploads_without_device(bodies: DataFrame, imei: int) -> DataFrame:
    """What becomes of every upload: its columns as they are to be kept, with ``removed`` and ``altered``.

    Valid uploads lose the device's elements; the text of the others stays as it was sent. They
    are removed if no element is left. Uploads without valid elements are removed if their id or
    body names the device. A kept upload whose id names it gets a new id, which can't be traced
    back, as the secret that it is made with isn't stored.
    """
    parsed = parse_uploads(bodies)
    theirs = F.transform("samples", lambda e: e["imei"] == F.lit(imei).cast("long"))
    judged = parsed.select("upload_id", (F.col("status") == STATUS_OK).alias("_ok"), theirs.alias("_theirs"))
    rows = bodies.join(judged, "upload_id")
    loses = F.coalesce(F.exists("_theirs", lambda t: t), F.lit(False))
    named = names_device(F.col("upload_id"), imei)
    removed = F.when(F.col("_ok"), ~F.exists("_theirs", lambda t: ~t)).otherwise(named | names_device(F.col("body"), imei))
    rows = rows.withColumns({"removed": removed, "altered": ~removed & (loses | named), "_loses": ~removed & loses})
    # only bodies that lose elements go through Python
    cut = rows.where("_loses").withColumn("_objects", json_objects("body"))
    others = F.filter("_objects", lambda text, at: ~F.get("_theirs", at))
    cut = cut.withColumn("body", F.concat(F.lit("["), F.array_join(others, ","), F.lit("]"))).drop("_objects")
    rows = rows.where("not _loses").unionByName(cut)
    unlinked = F.concat(F.lit("erased-"), F.substring(F.sha2(F.concat(F.lit(uuid.uuid4().hex), "upload_id"), 256), 1, 32))
    new_id = F.when(names_device(F.col("upload_id"), imei) & ~F.col("removed"),
                    F.regexp_replace("upload_id", F.lit(_number(imei)), unlinked)).otherwise(F.col("upload_id"))
    return rows.withColumn("upload_id", new_id).select(*bodies.columns, "removed", "altered")


def erase_device(samples: DataFrame, features: DataFrame, bodies: DataFrame, exports: DataFrame, imei: int,
                 output: str) -> DataFrame:
    """Write the four tables without the device to the folder ``output``.

    They keep their names there: sample_store, feature_store, upload_bodies and csv_exports. One
    row for each: table_name, rows_before, rows_removed, rows_altered. Erasing again changes nothing.
    """
    kept = F.lit(False)
    judged = {
        "sample_store": samples.withColumns({"removed": F.col("imei") == imei, "altered": kept}),
        "feature_store": features.withColumns({"removed": F.col("imei") == imei, "altered": kept}),
        "upload_bodies": reliable_checkpoint(uploads_without_device(bodies, imei)),
        "csv_exports": exports.withColumns({"removed": names_device(F.col("path"), imei), "altered": kept}),
    }
    reports = []
    for name, rows in judged.items():
        rows.where("not removed").drop("removed", "altered").write.parquet(f"{output}/{name}.parquet")
        reports.append(rows.agg(F.lit(name).alias("table_name"), F.count("*").alias("rows_before"),
                                F.count_if("removed").alias("rows_removed"), F.count_if("altered").alias("rows_altered")))
    return reduce(DataFrame.unionByName, reports)
