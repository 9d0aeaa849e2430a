"""Column expressions and materialisation shared by the corpus operators.

Texts are identified by a 128-bit content key (two seeded 64-bit hashes), so every
decision that depends on the text alone is computed once per distinct text and joined
back by key: repeated rows and repeated or missing document ids need no special case.
"""

from __future__ import annotations

import sys
from collections.abc import Callable
from functools import wraps

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motionkit.functions.checkpoints import new_workspace

#: Has Spark delete the shuffle files of a query when it ends, not when the JVM happens to collect garbage.
CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE_CLASS = r"[\x20\x09-\x0D]"
#: Column that holds what an operator doesn't need to see.
ASIDE = "_aside"
#: What separates words once letters are lower case: ASCII that is neither letter nor digit.
NON_WORD_CLASS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def send_with_tasks(module: str) -> None:
    """Send a module's functions with the tasks that run them, so that executors work
    without this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module])


def settled(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder that all executors share and read it back.

    This cuts the lineage, survives lost executors, and gives the planner the real
    size, so that it broadcasts the table only when it is below the session's limit.
    The shuffle files behind the table are deleted, as nothing reads them again.
    """
    spark = df.sparkSession
    path = new_workspace(spark, name)
    before = spark.conf.get(CLEAN_SHUFFLES)
    spark.conf.set(CLEAN_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEAN_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once per row, also where lambdas use it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def beside_other_columns(*needed: str) -> Callable:
    """For operators whose first argument is a table: let them see the columns ``needed`` alone.

    All other columns are kept aside in one, so that none can clash with what the operator works
    with. They come back under their names, but for those that the operator itself adds.
    """
    def wrap(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @wraps(operator)
        def run(table: DataFrame, *args, **options) -> DataFrame:
            others = [c for c in table.columns if c not in needed]
            # the constant is there for tables without other columns
            aside = F.struct(F.lit(0).alias("_"), *[table[c] for c in others]).alias(ASIDE)
            done = operator(table.select(*needed, aside), *args, **options)
            back = [F.col(ASIDE)[c].alias(c) for c in others if c not in done.columns]
            return done.select(*back, *[c for c in done.columns if c != ASIDE])
        return run
    return wrap


def text_keys(text: Column) -> list[Column]:
    """The content key of a text (null counts as empty) as columns ``k1`` and ``k2``."""
    whole = F.coalesce(text, F.lit(""))
    return [F.xxhash64(whole).alias("k1"), F.xxhash64(F.lit(1), whole).alias("k2")]


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else. Pure ASCII takes the fast built-in."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, LOWER)
    )


def space_words(text: Column) -> Column:
    """The words between ASCII white space; null has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE_CLASS + "+"), "")


def plain_words(text: Column) -> Column:
    """Lower-cased words of ASCII letters, digits and all non-ASCII characters; null has none."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), NON_WORD_CLASS + "+"), "")


def join_hashes(items: Column, step: int) -> Column:
    """Hash each item with the one ``step`` places on: hashes of runs from hashes of shorter runs.

    Doubling runs this way costs a few steps a run, where slicing each out costs its length.
    """
    left = F.slice(items, F.lit(1), F.greatest(F.size(items) - step, F.lit(0)))
    right = F.slice(items, F.lit(step + 1), F.greatest(F.size(items) - step, F.lit(0)))
    return F.zip_with(left, right, lambda a, b: F.xxhash64(a, b))
