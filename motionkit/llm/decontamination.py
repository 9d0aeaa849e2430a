"""Find benchmark passages in documents by winnowing.

Of every 7 successive runs of 7 words, the one with the least hash is a fingerprint. Any
13 words shared by two texts hold the same 7 runs in both, hence a shared fingerprint, so
joining fingerprints misses no shared passage. Hits are then extended: every 13-word
window of a text that shares a fingerprint is compared with the benchmark's windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motionkit.llm.common import ASIDE, beside_other_columns, join_hashes, let, plain_words, settled, text_keys

WINDOW = 13
#: A document is contaminated when at least one word in this many is hit.
HIT_SHARE = 20


def _slide_min(items: Column, step: int) -> Column:
    left = F.slice(items, F.lit(1), F.greatest(F.size(items) - step, F.lit(0)))
    right = F.slice(items, F.lit(step + 1), F.greatest(F.size(items) - step, F.lit(0)))
    return F.zip_with(left, right, lambda a, b: F.least(a, b))


def fingerprints(words: Column) -> Column:
    """The distinct least hashes of 7 successive 7-word runs; none below 13 words."""
    runs = let(join_hashes(words, 1), lambda two: let(join_hashes(two, 2), lambda four: join_hashes(four, 3)))
    least = let(runs, lambda r: let(_slide_min(r, 1), lambda two: let(_slide_min(two, 2), lambda four: _slide_min(four, 3))))
    return F.array_distinct(least)


def _runs(words: Column, length: int) -> Column:
    """Hashes of all runs of ``length`` words, the length included."""
    return F.when(
        F.size(words) >= length,
        F.transform(F.sequence(F.lit(1), F.size(words) - (length - 1)),
                    lambda i: F.xxhash64(F.lit(length), F.slice(words, i, length))),
    ).otherwise(F.array().cast("array<bigint>"))


def _windows(words: Column, length: int) -> Column:
    """Two independent hashes of each window with its place and length."""
    return F.when(
        F.size(words) >= length,
        F.transform(F.sequence(F.lit(1), F.size(words) - (length - 1)), lambda i: F.struct(
            F.xxhash64(F.lit(length), F.slice(words, i, length)).alias("w1"),
            F.xxhash64(F.lit(-length), F.slice(words, i, length)).alias("w2"),
            i.alias("at"), F.lit(length).alias("length"))),
    ).otherwise(F.array().cast("array<struct<w1:bigint,w2:bigint,at:int,length:int>>"))


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Measure how much of each text stands in the benchmark.

    ``benchmark`` has ``item_id`` and ``text``. An item of fewer than 13 words is one
    window of its own length; an item without words matches nothing. Returns two tables:
    all rows of ``docs`` with their other columns, ``k1``, ``k2`` (the text's key) and
    ``n_words``; and one row for each distinct text that is hit, with ``h1``, ``h2``,
    ``n_hit`` and ``items`` (ids as sorted strings).
    """
    items = settled(benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"),
                                     plain_words(F.col("text")).alias("words")).where("size(words) > 0"), "benchmark-words")
    # At most 12 values: the lengths of items that are too short to be winnowed.
    short = sorted(r[0] for r in items.where(F.size("words") < WINDOW).select(F.size("words")).distinct().collect())
    lengths = [*short, WINDOW]

    def marks(words: Column, wanted: list[int]) -> Column:
        return F.concat(fingerprints(words), *[F.array_distinct(_runs(words, n)) for n in wanted])

    whole = F.when(F.size("words") >= WINDOW, fingerprints(F.col("words"))).otherwise(
        F.array(F.xxhash64(F.size("words"), F.col("words"))))
    known = settled(items.select(F.explode(whole).alias("mark")).distinct(), "benchmark-marks")
    own = F.lit(False)
    for n in lengths:
        own = own | ((F.col("window.length") == n) & ((F.size("words") == n) | (F.lit(n == WINDOW) & (F.size("words") > n))))
    windows = items.select("item", "words", F.explode(F.concat(*[_windows(F.col("words"), n) for n in lengths])).alias("window"))
    windows = settled(windows.where(own).select("item", "window.w1", "window.w2").distinct(), "benchmark-windows")

    @beside_other_columns("text")
    def marked_texts(texts: DataFrame) -> DataFrame:
        split = texts.select(ASIDE, *text_keys(texts["text"]), plain_words(texts["text"]).alias("words"))
        return split.select(ASIDE, "k1", "k2", F.size("words").cast("long").alias("n_words"),
                            marks(F.col("words"), short).alias("marks"))

    marked = settled(marked_texts(docs), "document-marks")
    near = marked.select("k1", "k2", F.explode("marks").alias("mark")).join(known, "mark", "left_semi")
    near = settled(near.select("k1", "k2").distinct(), "near-benchmark").toDF("n1", "n2")

    k1, k2 = text_keys(docs["text"])
    texts = docs.join(near, (k1 == near["n1"]) & (k2 == near["n2"])).select(near["n1"], near["n2"], plain_words(docs["text"]).alias("words"))
    places = texts.select("n1", "n2", F.explode(F.concat(*[_windows(F.col("words"), n) for n in lengths])).alias("window"))
    places = places.select("n1", "n2", "window.*")
    found = settled(places.join(windows.select("w1", "w2").distinct(), ["w1", "w2"], "left_semi").distinct(), "benchmark-hits")
    hit = found.select("n1", "n2", F.explode(F.sequence("at", F.col("at") + F.col("length") - 1)).alias("word")).distinct()
    hit = hit.groupBy("n1", "n2").agg(F.count("*").alias("n_hit"))
    named = found.select("n1", "n2", "w1", "w2").distinct().join(windows, ["w1", "w2"]).select("n1", "n2", "item").distinct()
    named = named.groupBy("n1", "n2").agg(F.sort_array(F.collect_list("item")).alias("items"))
    hits = settled(hit.join(named, ["n1", "n2"]), "contamination").withColumnsRenamed({"n1": "h1", "n2": "h2"})
    return marked.drop("marks"), hits


def _contaminated() -> Column:
    return (F.col("n_hit") > 0) & (HIT_SHARE * F.col("n_hit") >= F.col("n_words"))


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words, hit words and benchmark items of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    rows, hits = find_contamination(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    joined = rows.join(hits, (F.col("k1") == F.col("h1")) & (F.col("k2") == F.col("h2")), "left")
    joined = joined.withColumn("n_hit", F.coalesce("n_hit", F.lit(0)).cast("long"))
    return joined.select(
        "doc_id", "n_words", "n_hit", F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.sha2(F.coalesce(F.array_join("items", ","), F.lit("")), 256).alias("items_sha256"),
        _contaminated().alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with all their columns."""
    rows, hits = find_contamination(docs.select("text"), benchmark)
    bad = rows.join(hits, (F.col("k1") == F.col("h1")) & (F.col("k2") == F.col("h2"))).where(_contaminated())
    bad = settled(bad.select("h1", "h2").distinct(), "contaminated")
    k1, k2 = text_keys(docs["text"])
    return docs.join(bad, (k1 == bad["h1"]) & (k2 == bad["h2"]), "left_anti")
