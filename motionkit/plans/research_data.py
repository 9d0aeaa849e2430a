"""A copy of the stored samples that can be shared for research.

Three things could give a person away: the device id, the time of a recording and a rare profile.
Device ids become random numbers, times count from the device's first sample, and a profile is
coarsened until enough devices share it. Which number stands for which device is stored apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Profile columns in the order in which they are given up, and the width of the steps they are rounded down to.
STEPS = {"weight": 10, "height": 10, "age": 10, "gender": 1}


def shared_profiles(devices: DataFrame, least: int = 5) -> DataFrame:
    """Distinct profiles of ``devices`` (one row each) with ``given_up``, the number of columns to blank.

    A profile that ``least`` devices share stays as it is. The others lose their weight and are
    compared again, among themselves only; then likewise height, age and gender.
    """
    columns = list(STEPS)
    profiles = devices.groupBy(*columns).agg(F.count("*").alias("n"), F.lit(None).cast("int").alias("given_up"))
    for step in range(len(columns)):
        undecided = F.sum(F.when(F.col("given_up").isNull(), F.col("n")))
        alike = undecided.over(Window.partitionBy(*columns[step:]))
        profiles = profiles.withColumn("given_up", F.coalesce("given_up", F.when(alike >= least, F.lit(step))))
    return profiles.select(*columns, F.coalesce("given_up", F.lit(len(columns))).alias("given_up"))


def publish_samples(samples: DataFrame, output: str, keys: str, least: int = 5) -> DataFrame:
    """Write the samples without device ids, real times and rare profiles to the folder ``output``.

    The folder ``keys`` gets imei and device, the number that stands for it. Both folders must be new.
    A device's profile is that of its latest sample. Numbers follow the order of random ids, so nothing
    can be worked out from an imei. Columns: device, height, weight, age, gender, timestamp (ms since
    the device's first sample), activity, x, y, z.
    """
    spark = samples.sparkSession
    latest = samples.groupBy("imei").agg(
        F.min("timestamp").alias("first_ts"), F.max_by(F.struct(*STEPS), "timestamp").alias("latest"))
    random_id = F.reflect(F.lit("java.util.UUID"), F.lit("randomUUID"))
    latest.select("imei", "first_ts", *[(F.floor(F.col(f"latest.{c}") / step) * step).cast("int").alias(c)
                                        for c, step in STEPS.items()], random_id.alias("random_id")
                  ).write.mode("error").parquet(f"{keys}/drawn")
    devices = spark.read.parquet(f"{keys}/drawn")
    devices.orderBy("random_id").select("imei", F.monotonically_increasing_id().alias("device")).write.mode(
        "error").parquet(f"{keys}/devices")

    profiles = shared_profiles(devices, least).select("given_up", *[F.col(c).alias(f"_{c}") for c in STEPS])
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in STEPS]
    blanked = [F.when(F.col("given_up") <= i, F.col(c)).alias(c) for i, c in enumerate(STEPS)]
    public = devices.join(profiles, same).select("imei", "first_ts", *blanked).join(
        spark.read.parquet(f"{keys}/devices"), "imei")
    samples.select("imei", "timestamp", "activity", "x", "y", "z").join(public, "imei").select(
        "device", "height", "weight", "age", "gender", F.try_subtract("timestamp", "first_ts").alias("timestamp"),
        "activity", "x", "y", "z").write.mode("error").parquet(output)
    return spark.read.parquet(output)
