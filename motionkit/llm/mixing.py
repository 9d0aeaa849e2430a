"""Mix sources to target weights by repeating documents.

Tokens are summed per source, each source gets a target and so a repetition rate, and
every document is emitted floor(rate) times plus once more with probability equal to the
fraction. The draw is a hash of the document and a seed, so reruns agree and no state
is shared between tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from motionkit.llm.common import settled

#: Sources take these weights in turn, in the order of their names.
CYCLE_WEIGHTS = (1, 2, 3)
#: No source is repeated more than this many times.
MAX_REPEATS = 3
SEEDS = 32


def count_tokens(text: Column) -> Column:
    """Number of words between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def weights_in_turn(sizes: DataFrame) -> DataFrame:
    """Add ``weight`` to one row per source: 1, 2, 3, repeating, by name, null last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in CYCLE_WEIGHTS])
    return sizes.withColumn("weight", F.get(cycle, (F.row_number().over(order) - 1) % len(CYCLE_WEIGHTS)))


def mixing_rates(weighted: DataFrame) -> DataFrame:
    """Targets and rates for one row per source (``source``, ``source_size``, ``weight``).

    Targets share the total by weight, stop at MAX_REPEATS times a source's size, and
    what is over is shared again. In the end every source below its stop has the same
    target per weight, so sorting sources by stop per weight finds that level in one
    pass. The windows see one row per source, never documents.
    """
    stop = MAX_REPEATS * F.col("source_size").cast("double")
    by_level = Window.orderBy(F.col("full_at"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    levels = (
        weighted.withColumn("full_at", stop / F.col("weight"))
        .withColumn("level", (F.sum("source_size").over(everything) - F.coalesce(F.sum(stop).over(before), F.lit(0.0)))
                    / F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing)))
    )
    # The first source, in that order, whose stop is above the level left for it sets the level.
    level = F.min(F.when(F.col("full_at") >= F.col("level"), F.struct("full_at", "level"))).over(everything)["level"]
    target = F.least(stop, F.col("weight") * F.coalesce(level, F.lit(0.0)))
    return levels.withColumn("target", target).select(
        "source", "source_size", "target",
        F.when(F.col("source_size") > 0, F.least(F.lit(float(MAX_REPEATS)), F.col("target") / F.col("source_size")))
        .otherwise(F.lit(0.0)).alias("rate"),
    )


def measure(docs: DataFrame) -> list[Column]:
    """What the mix needs of each document: source, size in tokens, and what it is drawn by."""
    return [docs["source"], count_tokens(docs["text"]).alias("size"), F.xxhash64(docs["doc_id"], docs["text"]).alias("ticket")]


def copies(seed: Column) -> Column:
    """floor(rate) copies, and one more with probability equal to the fraction."""
    draw = F.pmod(F.xxhash64(seed, F.col("ticket")), F.lit(1 << 40)) / float(1 << 40)
    return (F.floor("rate") + F.when(draw < F.col("rate") - F.floor("rate"), 1).otherwise(0)).cast("int")


def _at_rates(measured: DataFrame, rates: DataFrame) -> DataFrame:
    named = rates.withColumnRenamed("source", "rate_source")
    return measured.join(named, measured["source"].eqNullSafe(named["rate_source"])).drop("rate_source")


def plan_mix(measured: DataFrame) -> DataFrame:
    """One row per source: ``source``, ``source_size``, ``target``, ``rate``, ``seed``.

    ``measured`` has the columns of :func:`measure`. A null source is a source of its own.
    A few long documents can carry a draw far from its mean, so each source uses, of
    SEEDS seeds, the one whose total comes nearest to the target.
    """
    sizes = measured.groupBy("source").agg(F.sum("size").alias("source_size"))
    rates = settled(mixing_rates(weights_in_turn(sizes)), "mixing-rates")
    tries = _at_rates(measured, rates).groupBy("source").agg(
        *[F.sum(F.col("size") * copies(F.lit(seed))).alias(f"s{seed}") for seed in range(SEEDS)]
    )
    totals = rates.withColumnRenamed("source", "rate_source").join(tries, F.col("rate_source").eqNullSafe(F.col("source")))
    misses = F.array(*[F.struct(F.abs(F.col(f"s{seed}") - F.col("target")).alias("miss"), F.lit(seed).alias("seed"))
                       for seed in range(SEEDS)])
    chosen = F.array_min(misses)["seed"].alias("seed")
    return settled(totals.select("source", "source_size", "target", "rate", chosen), "mixing-plan")


def mixing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the mix takes of each document, next to its source's size and target."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    measured = settled(docs.select("doc_id", *measure(docs)), "mixing-sizes")
    taken = (F.col("size") * copies(F.col("seed"))).alias("taken")
    return _at_rates(measured, plan_mix(measured)).select("doc_id", "size", "source_size", "target", taken)


def mix_documents(docs: DataFrame) -> DataFrame:
    """The mixed corpus: each document as many times as the mix takes it, columns unchanged.

    Rows that agree in id and text are drawn alike. An empty table stays empty.
    """
    plan = plan_mix(settled(docs.select(*measure(docs)), "mixing-sizes"))
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), *measure(docs))
    times = F.explode(F.array_repeat(F.lit(0), copies(F.col("seed"))))
    return _at_rates(rows, plan).select("row", times.alias("copy")).select("row.*")
