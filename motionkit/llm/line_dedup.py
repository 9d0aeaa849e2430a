"""Remove lines that many documents share.

Each line has a key: the line without outer white space, A-Z in lower case. The number of
documents that hold each key is kept in levelled runs of line hashes. A batch is first
anti-joined with the lines already known to be common, which need no more counting, and
the rest is added as a sorted run; when a level is full its runs are merged into one run
of the next level, so that a long history stays a few runs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motionkit.llm.common import beside_other_columns, ascii_lower, let, settled, text_keys

MIN_DOCUMENTS = 10
BATCHES = 4
#: Runs that a level holds before they are merged.
FANOUT = 2
OUTER_SPACE = " \t\n\x0b\x0c\r"


def line_hash(line: Column) -> Column:
    """MD5 of the line's key; the empty text where nothing is left of the line."""
    key = ascii_lower(F.btrim(line, F.lit(OUTER_SPACE)))
    return F.when(F.length(key) == 0, F.lit("")).otherwise(F.md5(key))


class LineRuns:
    """Levelled sorted runs of (``line``, ``n``): hashes and the documents that hold them."""

    def __init__(self, min_documents: int = MIN_DOCUMENTS, fanout: int = FANOUT):
        self.min_documents = min_documents
        self.fanout = fanout
        self.levels: list[list[DataFrame]] = []

    def add(self, counts: DataFrame) -> None:
        """Add a batch of (``line``, ``n``), one row per line."""
        known = [run.where(F.col("n") >= self.min_documents).select("line") for level in self.levels for run in level]
        for common in known:
            counts = counts.join(common.hint("merge"), "line", "left_anti")
        self._put(counts, 0)

    def _put(self, run: DataFrame, level: int) -> None:
        if len(self.levels) == level:
            self.levels.append([])
        stored = settled(run.sortWithinPartitions("line"), f"line-run-{level}")
        self.levels[level].append(stored)
        if len(self.levels[level]) == self.fanout:
            full, self.levels[level] = self.levels[level], []
            self._put(_merged(full), level + 1)

    def common_lines(self) -> DataFrame:
        """The lines (``line``) that enough documents of all batches hold."""
        runs = [run for level in self.levels for run in level]
        return _merged(runs).where(F.col("n") >= self.min_documents).select("line")


def _merged(runs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, runs).groupBy("line").agg(F.sum("n").alias("n"))


def _without(lines: Column, dropped: Column) -> Column:
    """``lines`` without those at the sorted positions ``dropped``: the runs between them."""
    def between(ends: Column) -> Column:
        return F.transform(ends, lambda end, k: F.slice(
            lines, F.coalesce(F.get(ends, k - 1), F.lit(-1)) + 2, end - F.coalesce(F.get(ends, k - 1), F.lit(-1)) - 1))
    return F.flatten(let(F.concat(dropped, F.array(F.size(lines))), between))


@beside_other_columns("text")
def drop_common_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, batches: int = BATCHES) -> DataFrame:
    """Add ``n_lines``, ``n_dropped`` and ``kept_text`` to every row of ``docs``, in place of any columns of these names.

    A null text counts as empty: one empty line, which stays, as all blank lines do.
    Repeated rows count as documents of their own. Text that loses all its lines is empty.
    """
    text = F.coalesce(docs["text"], F.lit(""))
    hashed = settled(docs.select(*text_keys(docs["text"]), F.transform(F.split(text, "\n"), line_hash).alias("lines")),
                     "line-hashes")
    held = hashed.select("k1", F.explode(F.array_distinct("lines")).alias("line")).where("line != ''")
    batch = F.pmod("k1", F.lit(batches)).alias("batch")
    counts = settled(held.groupBy(batch, "line").agg(F.count("*").alias("n")), "line-counts")
    runs = LineRuns(min_documents)
    for number in range(batches):
        runs.add(counts.where(F.col("batch") == number).select("line", "n"))
    common = settled(runs.common_lines(), "common-lines")

    places = hashed.select("k1", "k2", F.posexplode("lines").alias("at", "line")).join(common, "line", "left_semi")
    drops = (places.select("k1", "k2", "at").distinct().groupBy("k1", "k2")
             .agg(F.sort_array(F.collect_list("at")).alias("dropped")).withColumnsRenamed({"k1": "d1", "k2": "d2"}))
    # Written first, so that the join can divide a text that very many documents hold.
    drops = settled(drops, "dropped-lines")
    k1, k2 = text_keys(docs["text"])
    joined = docs.join(drops, (k1 == F.col("d1")) & (k2 == F.col("d2")), "left")
    lines = F.split(F.coalesce(docs["text"], F.lit("")), "\n")
    kept = F.when(F.col("dropped").isNull(), F.coalesce(docs["text"], F.lit(""))).otherwise(
        F.array_join(let(lines, lambda all_lines: _without(all_lines, F.col("dropped"))), "\n"))
    return joined.withColumns({
        "n_lines": F.size(lines).cast("long"),
        "n_dropped": F.coalesce(F.size("dropped"), F.lit(0)).cast("long"),
        "kept_text": kept,
    }).drop("d1", "d2", "dropped")


def line_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines before, lines dropped and the hash of what is kept, for every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return drop_common_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
