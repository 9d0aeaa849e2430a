"""Quality rules: fixed rules on word statistics, then robust multivariate outliers.

Every text gets a vector of transformed statistics. For each language and source a
minimum-covariance-determinant estimate gives a centre and a covariance that junk cannot
drag along while it is less than half of the group: concentration steps run from several
starts, and the result with the least determinant counts. It is blended with the estimate
of the whole language, the more so the fewer texts the source has. Texts whose Mahalanobis
distance from the blend is too large are rejected.

Everything is DataFrame expressions: the statistics are one pass over the texts, the
estimate only aggregates over the narrow statistics table, and a group of any size
contributes partial sums and quantile sketches, never its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motionkit.llm.common import beside_other_columns, join_hashes, let, settled, space_words, text_keys

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

#: Transformed statistics, each with the least spread a group is credited with. The floor
#: keeps a group whose central texts all agree (no symbols at all, say) from rejecting
#: every text that differs slightly. Where duplicate lines are rare, a text with 60% of them is
#: rejected for that alone: (0.6 / 0.084)^2 is above MAX_DISTANCE. A third of them adds 16.
FEATURES = {"word_length": 0.06, "symbols": 0.04, "dup_lines": 0.084, "repeats": 0.15}
#: Part of each group that the estimate concentrates on. With half, junk stays out of the
#: estimate until it is nearly half of the group.
SUPPORT = 0.5
#: Covariance of the central half of a 4-variate normal times this estimates the whole:
#: 0.5 / P(chi2_6 <= q), with q the 0.5 quantile of chi2_4.
CONSISTENCY = 2.109
CONCENTRATION_STEPS = 3
#: Squared distance beyond which a text is rejected; a normal text passes it with
#: probability below 1e-9.
MAX_DISTANCE = 50.0
#: Quantiles of each statistic that the estimate starts from.
STARTS = (0.5, 0.25, 0.75)
#: A source with this many texts is judged half by its own estimate, half by its language's.
HALF_TRUSTED = 50


def _repeat_words(words: Column) -> Column:
    """Words inside windows of eight words that occur twice or more in the text."""

    def covered(hashes: Column) -> Column:
        ranked = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = let(
            ranked,
            lambda r: F.filter(
                r,
                lambda e, k: F.coalesce(F.get(r, k - 1)["h"] == e["h"], F.lit(False))
                | F.coalesce(F.get(r, k + 1)["h"] == e["h"], F.lit(False)),
            ),
        )
        starts = F.array_sort(F.transform(repeated, lambda e: e["i"]))
        steps = let(
            starts,
            lambda s: F.transform(
                s, lambda x, k: F.least(F.lit(REPEAT_WINDOW), F.coalesce(F.get(s, k + 1) - x, F.lit(REPEAT_WINDOW)))
            ),
        )
        return F.aggregate(steps, F.lit(0), lambda a, x: a + x)

    pairs = join_hashes(words, 1)
    hashes = let(pairs, lambda p: let(join_hashes(p, 2), lambda q: join_hashes(q, 4)))
    found = let(
        hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(F.lit(0))
    )
    return F.when(F.size(words) >= REPEAT_WINDOW, found).otherwise(F.lit(0)).cast("long")


def text_statistics(texts: DataFrame) -> DataFrame:
    """Replace the column ``text`` by its word, symbol, line and repetition counts."""
    rest = [c for c in texts.columns if c != "text"]
    text = F.coalesce("text", F.lit(""))
    split = texts.select(
        *rest,
        space_words(F.col("text")).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
    )
    return split.select(
        *rest,
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeat_words(F.col("words")).alias("n_repeat_words"),
    )


def _vectors(stats: DataFrame) -> DataFrame:
    words = F.greatest("n_words", F.lit(1))
    return stats.withColumns(
        {
            "base_failed": (F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")),
            "word_length": F.log(F.greatest("word_chars", F.lit(1)) / words),
            "symbols": F.sqrt(F.col("n_symbols") / F.greatest("word_chars", F.lit(1))),
            "dup_lines": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
            "repeats": F.sqrt(F.col("n_repeat_words") / words),
        }
    )


def _with_distance(rows: DataFrame) -> DataFrame:
    """Add ``distance``, the squared Mahalanobis distance, by forward substitution with
    the group's Cholesky factor ``l_i_j``."""
    for i, name in enumerate(FEATURES):
        rest = F.col(name) - F.col(f"m_{i}")
        for j in range(i):
            rest = rest - F.col(f"l_{i}_{j}") * F.col(f"z_{j}")
        rows = rows.withColumn(f"z_{i}", rest / F.col(f"l_{i}_{i}"))
    total = sum((F.col(f"z_{i}") * F.col(f"z_{i}") for i in range(len(FEATURES))), F.lit(0.0))
    return rows.withColumn("distance", total)


def _pairs() -> list[tuple[int, int]]:
    return [(i, j) for i in range(len(FEATURES)) for j in range(i + 1)]


def _factor(groups: DataFrame) -> DataFrame:
    """Add the Cholesky factor ``l_i_j`` of each group's covariance ``c_i_j``, floors included."""
    floors = list(FEATURES.values())
    for i in range(len(FEATURES)):
        for j in range(i + 1):
            rest = F.col(f"c_{i}_{j}") + (F.lit(floors[i] ** 2) if i == j else F.lit(0.0))
            for k in range(j):
                rest = rest - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
            rest = F.sqrt(F.greatest(rest, F.lit(floors[i] ** 2))) if i == j else rest / F.col(f"l_{j}_{j}")
            groups = groups.withColumn(f"l_{i}_{j}", rest)
    return groups


def _with_group(rows: DataFrame, groups: DataFrame, by: list[str]) -> DataFrame:
    """Join each row with what is known of its group; missing names are a group too."""
    right = groups.withColumnsRenamed({c: f"g_{c}" for c in by})
    on = [F.col(c).eqNullSafe(F.col(f"g_{c}")) for c in by]
    return rows.join(right, on).drop(*[f"g_{c}" for c in by])


def robust_estimate(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Centre ``m_i`` and covariance ``c_i_j`` of each group by minimum covariance determinant, and its size ``n``."""
    names = list(FEATURES)
    quantiles = rows.groupBy(keys).agg(
        F.count("*").alias("n"), *[F.percentile_approx(n, [0.25, 0.75, *STARTS], 1000).alias(n) for n in names])
    groups = quantiles.select(*keys, "n", F.explode(F.sequence(F.lit(2), F.lit(1 + len(STARTS)))).alias("start"), *names).select(
        *keys, "n", "start", *[F.get(n, "start").alias(f"m_{i}") for i, n in enumerate(names)],
        *[(F.pow((F.get(names[i], F.lit(1)) - F.get(names[i], F.lit(0))) / 1.349, 2) if i == j else F.lit(0.0)).alias(f"c_{i}_{j}")
          for i, j in _pairs()])
    groups = settled(_factor(groups), "quality-groups")
    each = [*keys, "start"]
    for _ in range(CONCENTRATION_STEPS):
        near = _with_distance(_with_group(rows, groups, keys)).select(*each, "n", *names, "distance")
        cuts = near.groupBy(each).agg(F.percentile_approx("distance", SUPPORT, 1000).alias("cut"))
        core = _with_group(near, cuts, each).where("distance <= cut")
        sums = core.groupBy(each).agg(
            F.first("n").alias("n"), *[F.avg(n).alias(f"m_{i}") for i, n in enumerate(names)],
            *[(CONSISTENCY * F.covar_pop(names[i], names[j])).alias(f"c_{i}_{j}") for i, j in _pairs()])
        groups = settled(_factor(sums), "quality-groups")
    size = sum((F.log(f"l_{i}_{i}") for i in range(len(names))), F.lit(0.0))  # half the determinant's logarithm
    kept = [*[f"m_{i}" for i in range(len(names))], *[f"c_{i}_{j}" for i, j in _pairs()]]
    least = groups.groupBy(keys).agg(F.first("n").alias("n"), F.min_by(F.struct(*kept), F.struct(size, F.col("start"))).alias("best"))
    return least.select(*keys, "n", "best.*")


def blended_estimate(rows: DataFrame) -> DataFrame:
    """Centre and Cholesky factor per (lang, source): those of a mixture of the source and its language.

    The source's share grows smoothly with its number of texts.
    """
    names = ["n", *[f"m_{i}" for i in range(len(FEATURES))], *[f"c_{i}_{j}" for i, j in _pairs()]]
    whole = robust_estimate(rows, ["lang"]).withColumnsRenamed({c: f"w_{c}" for c in names})
    both = _with_group(robust_estimate(rows, ["lang", "source"]), whole, ["lang"])
    share = F.col("n") / (F.col("n") + HALF_TRUSTED)

    def mixed(name: str) -> Column:
        return share * F.col(name) + (1 - share) * F.col(f"w_{name}")

    def apart(i: int) -> Column:
        return F.col(f"m_{i}") - F.col(f"w_m_{i}")

    blend = both.select("lang", "source", *[mixed(f"m_{i}").alias(f"m_{i}") for i in range(len(FEATURES))],
                        *[(mixed(f"c_{i}_{j}") + share * (1 - share) * apart(i) * apart(j)).alias(f"c_{i}_{j}") for i, j in _pairs()])
    return settled(_factor(blend), "quality-groups")


@beside_other_columns("text", "lang", "source")
def judge_quality(texts: DataFrame) -> DataFrame:
    """Judge every row of ``texts`` (columns ``text``, ``lang``, ``source``, others kept).

    Returns the other columns with the statistics, ``base_failed``, ``distance`` (null
    where the fixed rules already reject) and ``kept``. A null or empty text has no words
    and fails. Columns named like a statistic are replaced. Rows whose language or source is null form groups of their own.
    """
    rows = settled(_vectors(text_statistics(texts)), "quality-statistics")
    good = rows.where("not base_failed")
    judged = _with_distance(_with_group(good, blended_estimate(good), ["lang", "source"]))
    failed = rows.where("base_failed").withColumn("distance", F.lit(None).cast("double"))
    result = judged.select(failed.columns).unionByName(failed)
    return result.withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= MAX_DISTANCE)).drop(*FEATURES)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The statistics and the verdict of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    judged = judge_quality(docs.select("doc_id", "text", "lang", "source"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "distance")


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass, with all their columns."""
    judged = judge_quality(docs.select("text", "lang", "source", *text_keys(docs["text"])))
    bad = judged.where("not kept").select("k1", "k2", "lang", "source").distinct()
    bad = settled(bad, "quality-rejected").toDF("b1", "b2", "b_lang", "b_source")
    k1, k2 = text_keys(docs["text"])
    on = (k1 == bad["b1"]) & (k2 == bad["b2"]) & docs["lang"].eqNullSafe(bad["b_lang"]) & docs["source"].eqNullSafe(bad["b_source"])
    return docs.join(bad, on, "left_anti")
