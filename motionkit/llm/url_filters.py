"""Block and allow lists for URLs: expansions, short-hash equi-join, full-digest check.

A rule names a host, with all its subdomains, and a path prefix that ends in ``/`` or is
a whole path. Each URL is expanded into the host-suffix and path-prefix pairs that some
rule could name, the pairs meet the rules on a short hash prefix, and the full digest
then confirms. The longest confirmed rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from motionkit.llm.common import beside_other_columns, ascii_lower, settled

#: (action, host, path).
DEFAULT_RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]
#: Hex digits of the digest that the join compares.
SHORT_DIGITS = 8


def url_host(url: Column) -> Column:
    """What lies between the first ``://`` and the next ``/``, ``?`` or ``#``; empty without one."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _up_to(text: Column, mark: str, count: Column) -> Column:
    return F.call_function("substring_index", text, F.lit(mark), count)


def _expansions(host: Column, path: Column, labels: int, folders: int) -> Column:
    """All ``host/path`` texts that a rule of at most these many labels and slashes could name."""
    parts = F.split(host, r"\.")
    hosts = F.transform(
        F.sequence(F.lit(1), F.least(F.size(parts), F.lit(labels))),
        lambda n: _up_to(host, ".", -n),
    )
    slashes = F.size(F.split(path, "/")) - 1
    prefixes = F.when(
        slashes > 0,
        F.transform(F.sequence(F.lit(1), F.least(slashes, F.lit(folders))),
                    lambda n: F.concat(_up_to(path, "/", n), F.lit("/"))),
    ).otherwise(F.array().cast("array<string>"))
    prefixes = F.array_distinct(F.concat(prefixes, F.array(path)))
    return F.flatten(F.transform(hosts, lambda h: F.transform(prefixes, lambda p: F.concat(h, p))))


@beside_other_columns("url")
def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``, in place of any columns of these names.

    ``rules`` has ``action``, ``host`` and ``path``. Of rules of equal length, a blocking
    one wins. A null URL or one without ``://`` has an empty host and path, which no rule
    names, and gets ``default``, as does any URL that no rule fits.
    """
    named = rules.select(
        F.concat("host", "path").alias("rule"), "action",
        F.size(F.split("host", r"\.")).alias("labels"), (F.size(F.split("path", "/")) - 1).alias("folders"),
    ).where("rule is not null")
    most = named.agg(F.max("labels"), F.max("folders")).first()
    digest = F.sha2("rule", 256)
    listed = settled(named.select("rule", "action", F.substring(digest, 1, SHORT_DIGITS).alias("short"),
                                  digest.alias("digest")), "url-rules")

    places = pages.select(url_host(pages["url"]).alias("at_host"), url_path(pages["url"]).alias("at_path")).distinct()
    tried = places.select("at_host", "at_path", F.explode(
        _expansions(F.col("at_host"), F.col("at_path"), most[0] or 0, most[1] or 0)).alias("tried"))
    tried = tried.select("at_host", "at_path", F.sha2("tried", 256).alias("tried_digest"))
    hits = tried.join(listed, F.substring("tried_digest", 1, SHORT_DIGITS) == F.col("short")).where(
        "tried_digest = digest")
    rank = F.struct(F.length("rule"), F.col("action") == "block", F.col("rule"))
    best = hits.groupBy("at_host", "at_path").agg(F.max_by(F.struct("rule", "action"), rank).alias("best"))

    located = pages.withColumns({"host": url_host(pages["url"]), "path": url_path(pages["url"])})
    joined = located.join(best, (F.col("host") == F.col("at_host")) & (F.col("path") == F.col("at_path")), "left")
    return joined.withColumns(
        {"rule": F.col("best.rule"), "verdict": F.coalesce("best.action", F.lit(default))}
    ).drop("at_host", "at_path", "best")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    rules = spark.createDataFrame(DEFAULT_RULES, "action string, host string, path string")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")
