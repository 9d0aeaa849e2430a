"""Rewrite a table that is scattered over many small files as few files in key order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def compact(rows: DataFrame, key: list[str], output: str, file_rows: int) -> DataFrame:
    """Write ``rows`` to the new folder ``output``, ordered by ``key`` (device first, then time).

    Key ranges of files don't overlap, none holds more than ``file_rows`` rows, and there are at most
    twice as many as the rows need: one for each range, plus those that a full file is cut into.
    What ``rows`` is read from is not touched. One row per file: file_no, first_imei,
    first_timestamp, last_imei, last_timestamp, n_rows.
    """
    ranges = max(1, -(-rows.count() // file_rows))
    ordered = rows.repartitionByRange(ranges, *key).sortWithinPartitions(*key)
    ordered.write.option("maxRecordsPerFile", file_rows).parquet(output)
    device, time = key[:2]
    place = F.struct(*key)
    files = rows.sparkSession.read.schema(rows.schema).parquet(output).groupBy(F.col("_metadata.file_path").alias("file")).agg(
        F.min(place).alias("first"), F.max(place).alias("last"), F.count("*").alias("n_rows"))
    return files.select(
        F.row_number().over(Window.orderBy("first")).alias("file_no"),  # one row a file
        F.col(f"first.{device}").alias("first_imei"), F.col(f"first.{time}").alias("first_timestamp"),
        F.col(f"last.{device}").alias("last_imei"), F.col(f"last.{time}").alias("last_timestamp"), "n_rows")
