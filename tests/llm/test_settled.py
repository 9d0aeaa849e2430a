"""What is left on disk once a table is settled."""

from __future__ import annotations

from pyspark.sql import functions as F

from motionkit.llm.common import CLEAN_SHUFFLES, settled


def test_shuffle_files_go_once_the_table_is_written(spark):
    manager = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffle_files() -> set[str]:
        files = manager.getAllFiles()
        return {name for i in range(files.size()) if (name := files.apply(i).getName()).startswith("shuffle_")}

    before, setting = shuffle_files(), spark.conf.get(CLEAN_SHUFFLES)
    table = settled(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "counts")
    assert sorted(r["count"] for r in table.collect()) == [142] + [143] * 6
    assert shuffle_files() <= before
    assert spark.conf.get(CLEAN_SHUFFLES) == setting
